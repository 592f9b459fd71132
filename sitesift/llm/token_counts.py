"""Exact token counting with a tokenizer compiled to transducers, without materializing tokens."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sitesift.llm import bpe_transducers as bpe
from sitesift.llm.arrays import bounded_slices
from sitesift.llm.columns import annotate
from sitesift.llm.prefix_scan import compute_outputs, scan
from sitesift.llm.tokenizer_files import read_tokenizer

_PART_BYTES = 1 << 19
_WORD_START_RE = re.compile(rb" (?<=[!-~] )")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, replacing existing columns with those names.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer. Counts equal the length
    of the ``tokenizers`` library's encoding without added special tokens: a special token in
    the text counts as one, and nothing is truncated. Both counts are 0 for null or empty text.
    Every row is preserved and counted independently, so empty input gives empty output. Runtime
    is linear even for a single arbitrarily long word.
    """
    spark = docs.sparkSession
    definition = bpe.read_byte_bpe(read_tokenizer(spark, tokenizer_path).decode())
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def count_batch(texts: pa.Array) -> list:
        # Workers cache broadcast values, so later tasks on the same worker reuse the transitions.
        cache = tokenizer_broadcast.value
        if "counter" not in cache:
            cache["counter"] = TokenCounter(*cache["definition"])
        return [pc.binary_length(texts).to_numpy(), cache["counter"].count(texts)]

    return annotate(docs, count_batch, "n_bytes long, n_tokens long", text_col)


class TokenCounter:
    """Chained pre-tokenizer and merge transducers, vectorized over chunks of ``chunk_size`` symbols."""

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        special_tokens: list[bytes],
        chunk_size: int = 128,
    ):
        self._splitter = bpe.PreTokenizer()
        self._merger = bpe.MergeCounter(merges)
        self._chunk = chunk_size
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Long texts are scanned in parts to bound memory."""
        indexed_texts = enumerate(texts.cast(pa.binary()).to_pylist())
        row_indices, parts = zip(
            *((i, part) for i, text in indexed_texts for part in self._parts(text))
        )
        batch_slices = bounded_slices(
            np.array([len(part) for part in parts]), 4 * _PART_BYTES
        )
        counts = np.concatenate(
            [self._scan(parts[batch_slice]) for batch_slice in batch_slices]
        )
        return np.bincount(row_indices, counts).astype(np.int64)

    def _parts(self, text: bytes) -> Iterator[bytes]:
        """Split before spaces that follow a visible character, since no token spans that boundary."""
        marked = self._special.sub(bytes([bpe.SPECIAL_BYTE]), text)
        start = 0
        while boundary := _WORD_START_RE.search(marked, start + _PART_BYTES):
            yield marked[start : boundary.start()]
            start = boundary.start()
        yield marked[start:]

    def _scan(self, texts: Sequence[bytes]) -> np.ndarray:
        """Count tokens by padding each text to whole chunks and differencing the prefix sums."""
        end_byte = bytes([bpe.END_BYTE])
        padded = [
            text + end_byte * (self._chunk - len(text) % self._chunk) for text in texts
        ]
        symbols = self._mark_words(b"".join(padded))
        self._merger.trim()
        _, prefix_sums = scan(self._merger.step, symbols.reshape(-1, self._chunk))
        last_chunks = np.cumsum([len(text) // self._chunk for text in padded]) - 1
        return np.diff(prefix_sums[last_chunks], prepend=0)

    def _mark_words(self, data: bytes) -> np.ndarray:
        classes = self._splitter.classes(data)
        chunks = np.pad(
            classes, (0, -len(classes) % self._chunk), constant_values=bpe.CharClass.END
        )
        split_flags = compute_outputs(
            self._splitter.step, chunks.reshape(-1, self._chunk)
        )[: len(classes)]
        is_word_start = (split_flags & bpe.CUT_HERE) > 0
        is_word_start[:-1] |= (split_flags[1:] & bpe.CUT_BEFORE) > 0
        raw_bytes = np.frombuffer(data, np.uint8)
        word_start_flags = np.zeros(len(raw_bytes), np.uint16)
        word_start_flags[raw_bytes >> 6 != 0b10] = is_word_start
        return word_start_flags * bpe.NEW_WORD + raw_bytes
