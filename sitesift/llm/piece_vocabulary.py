"""Array-backed SentencePiece vocabulary with a byte trie, log probabilities and a decoder."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sitesift.llm.arrays import from_byte_buffers, to_byte_buffers, lengths_to_offsets

_SPACE_MARK = "▁"
# This string is unchanged only if the model preserves whitespace and skips Unicode normalization.
_NORMALIZATION_PROBE = "A  ﬁ\tx "


@dataclass(frozen=True)
class PieceVocabulary:
    """The pieces of a lossless model, stored as their decoded bytes.

    Trie node 0 is the dead state and node 1 is the root. The child of ``node`` for ``byte`` is
    ``children[branch[node, byte // 16], byte % 16]``, and ``piece_at[node]`` is a piece id or -1.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    branch: np.ndarray
    children: np.ndarray
    piece_at: np.ndarray

    @staticmethod
    def parse(model: bytes) -> "PieceVocabulary":
        """Parse a model. Raises ``ValueError`` if it normalizes text or lacks byte fallback."""
        processor = SentencePieceProcessor(model_proto=model)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        expected_probe = f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            n: processor.id_to_piece(n).replace(_SPACE_MARK, " ").encode()
            for n in range(len(processor))
            if not any(check(n) for check in (*special_checks, processor.is_byte))
        }
        if (
            not all(map(processor.is_byte, byte_ids))
            or processor.normalize(_NORMALIZATION_PROBE) != expected_probe
            or any(b" " in piece.lstrip(b" ") for piece in pieces.values())
        ):
            raise ValueError(
                "the model must be lossless, and its pieces must not span words"
            )
        surfaces = pieces | {n: bytes([byte]) for byte, n in enumerate(byte_ids)}
        scores = np.array([processor.get_score(n) for n in range(len(processor))])
        return PieceVocabulary(
            pa.array(
                [surfaces.get(n, b"") for n in range(len(processor))], pa.binary()
            ),
            _log_probs(scores, list(pieces)),
            np.array(byte_ids, np.int32),
            *_build_trie(pieces),
        )

    def child(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        blocks = self.branch.take(nodes * 16 + (data >> 4))
        return self.children.take(blocks * 16 + (data & 15))

    @property
    def id_type(self) -> np.dtype:
        """The dtype of packed ids: little-endian uint16 if the vocabulary fits, else uint32."""
        return np.dtype("<u2" if len(self.surfaces) <= 1 << 16 else "<u4")

    def pack(self, id_lists: Sequence[np.ndarray]) -> pa.Array:
        ids = np.concatenate(id_lists, dtype=self.id_type, casting="unsafe")
        return from_byte_buffers(
            ids, lengths_to_offsets(list(map(len, id_lists))) * self.id_type.itemsize
        )

    def unpack(self, packed: pa.Array) -> pa.Array:
        """Unpack bytes into lists of ids. Raises ``ValueError`` if a value has a truncated id."""
        data, offsets = to_byte_buffers(packed.cast(pa.binary()).fill_null(b""))
        if (offsets % self.id_type.itemsize).any():
            raise ValueError(f"packed ids take {self.id_type.itemsize} bytes each")
        offsets = (offsets // self.id_type.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, data.view(self.id_type), mask=packed.is_null()
        )

    def decode(self, packed: pa.Array) -> list[bytes | None]:
        """Decode packed ids to bytes, removing the leading space added during encoding."""
        lists = self.unpack(packed)
        ids = lists.values.to_numpy()
        is_unknown = ids >= len(self.surfaces)
        surfaces = self.surfaces.take(
            pa.array(ids, mask=is_unknown if is_unknown.any() else None)
        )
        _, offsets, data = surfaces.buffers()
        bounds = np.frombuffer(offsets, np.int32)[lists.offsets].tolist()
        texts = (
            data[start:end].to_pybytes().removeprefix(b" ")
            for start, end in pairwise(bounds)
        )
        return [
            text if valid else None
            for text, valid in zip(texts, lists.is_valid().to_pylist())
        ]


def _log_probs(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    """Return a unigram model's scores, or estimate them from a BPE model's ranks by Zipf's law."""
    normal_scores = scores[normal_ids]
    if (normal_scores == np.rint(normal_scores)).all():
        zipf_weights = 1 / np.arange(1, len(normal_scores) + 1)
        normal_scores = np.log(zipf_weights / zipf_weights.sum())
    log_probs = np.full(len(scores), normal_scores.min())
    log_probs[normal_ids] = normal_scores
    return log_probs


def _build_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prefixes = sorted(
        {piece[:n] for piece in pieces.values() for n in range(len(piece) + 1)}
    )
    prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes, 1)}
    slots = np.array(
        [prefix_to_node[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
    )
    used_blocks, block_idx = np.unique(slots // 16, return_inverse=True)
    branch = np.zeros((len(prefixes) + 1, 16), np.int32)
    branch.flat[used_blocks] = np.arange(1, len(used_blocks) + 1)
    children = np.zeros((len(used_blocks) + 1, 16), np.int32)
    children[block_idx + 1, slots % 16] = np.arange(2, len(prefixes) + 1)
    piece_at = np.full(len(prefixes) + 1, -1, np.int32)
    piece_at[[prefix_to_node[piece] for piece in pieces.values()]] = list(pieces)
    return branch, children, piece_at
