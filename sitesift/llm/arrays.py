"""Numpy and Arrow helpers for the work that runs inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 << 20
# What a row counts for besides its text, which bounds the rows of a slice too.
_ROW_BYTES = 256

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes sum to at most ``limit``. A larger row stands alone."""
    ends, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, limit: int = _SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Runs of texts small enough to work on at once, with nulls as empty texts."""
    texts = texts.fill_null("").cast(pa.string())
    for rows in bounded_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit):
        yield rows, texts[rows]


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets of its values."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values, np.subtract(offsets, offsets[0], dtype=np.int64)


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive values."""
    n_runs = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_runs]
    for shift in range(1, width):
        combined = mix64(combined) + hashes[shift : shift + n_runs]
    return combined


@dataclass(frozen=True)
class Words:
    """The words of some texts: text ``n`` is ``vocabulary[codes[offsets[n]:offsets[n + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def split(texts: pa.Array) -> "Words":
        """Split texts at ASCII white space."""
        lists = pc.ascii_split_whitespace(texts)
        encoded = lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """The same words in other spellings. Those that become empty are left out."""
        kept = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            vocabulary, self.codes[kept], lengths_to_offsets(kept)[self.offsets]
        )

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def rows(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
