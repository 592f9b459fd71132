"""Tokenizer shared by indexing, queries and snippets.

A run is a maximal sequence of alphanumeric characters. Runs are numbered from 0 before overlong
ones are dropped, which leaves gaps in the positions. The remaining runs are the tokens, and a
token's term is formed by lowercasing each character independently.

Tokenization is vectorized over Arrow batches because it processes every byte of the corpus.
This is several times faster than applying a regular expression to each text.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, arrow_udf, make_valid_utf8

from sitesift.functions.text import null_to_empty
from sitesift.limits import OVERLONG_TOKEN_BYTES

# Scan texts in chunks of about this size to bound memory use per task.
CHUNK_BYTES = 2 << 20

TOKEN_CHARACTER = regex.compile(r"[\p{Alphabetic}\p{N}]")
_ASCII_TOKEN_BYTES = bytes(byte < 128 and chr(byte).isalnum() for byte in range(256))


class Tokens(NamedTuple):
    """Ordered tokens for a batch of texts. Every field except ``terms`` has one entry per token."""

    row: np.ndarray  # index of the source text
    pos: np.ndarray
    start: np.ndarray  # byte offsets within the source text
    end: np.ndarray
    code: np.ndarray  # the token's term, as an index into ``terms``
    terms: pa.Array

    def row_bounds(self, n_rows: int) -> np.ndarray:
        """Return the offset of each row's first token, followed by the total token count."""
        return np.searchsorted(self.row, np.arange(n_rows + 1))


def sanitize_text(text: Column | str) -> Column:
    """Make a text column non-null and valid UTF-8, as ``scan_tokens`` requires."""
    return make_valid_utf8(null_to_empty(text))


def split_into_chunks(texts: pa.Array) -> list[slice]:
    """Split a batch at row boundaries into slices of about ``CHUNK_BYTES``."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
    starts = 1 + np.flatnonzero(np.diff(chunk_ids))
    return [slice(*bounds) for bounds in pairwise([0, *starts.tolist(), len(texts)])]


def scan_tokens(texts: pa.Array) -> Tokens:
    """Tokenize a batch of texts prepared by ``sanitize_text``."""
    # Append a space to each text to terminate its last run.
    empty = pa.scalar("", pa.large_string())
    space = pa.scalar(" ", pa.large_string())
    padded = pc.binary_join_element_wise(texts.cast(pa.large_string()), empty, space)
    _, offset_buffer, byte_buffer = padded.buffers()
    text_starts = np.frombuffer(offset_buffer, np.int64, len(padded) + 1)
    in_run = _token_byte_mask(byte_buffer[: text_starts[-1]].to_pybytes())

    edges = np.flatnonzero(np.diff(in_run, prepend=False))
    start, end = edges[0::2], edges[1::2]
    first_run = np.searchsorted(start, text_starts)
    valid_idx = np.flatnonzero(end - start < OVERLONG_TOKEN_BYTES)
    row = np.repeat(np.arange(len(texts)), np.diff(first_run))[valid_idx]

    bounds = pa.py_buffer(np.append(edges, text_starts[-1]))
    runs_and_gaps = pa.LargeStringArray.from_buffers(len(edges), bounds, byte_buffer)
    raw_tokens = runs_and_gaps.take(2 * valid_idx).dictionary_encode()
    terms = _lower(raw_tokens.dictionary).dictionary_encode()
    code = terms.indices.to_numpy()[raw_tokens.indices.to_numpy()]
    base = text_starts[row]
    return Tokens(
        row,
        valid_idx - first_run[row],
        start[valid_idx] - base,
        end[valid_idx] - base,
        code,
        terms.dictionary,
    )


def _token_byte_mask(utf8: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to alphanumeric characters."""
    data = np.frombuffer(utf8, np.uint8)
    mask = np.frombuffer(utf8.translate(_ASCII_TOKEN_BYTES), np.bool_).copy()
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    is_alnum = np.array(
        [bool(TOKEN_CHARACTER.match(chr(c))) for c in distinct.tolist()], np.bool_
    )
    mask[non_ascii] = np.repeat(
        is_alnum[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return mask


def _lower(raw_tokens: pa.Array) -> pa.Array:
    # Arrow's case mapping is one-to-one. Only dotted capital I lowercases to two characters.
    return pc.utf8_lower(pc.replace_substring(raw_tokens, "İ", "i̇")).cast(pa.string())


def _tokenize_batch(texts: pa.Array) -> pa.Array:
    tokenized = scan_tokens(texts)
    entries = pa.StructArray.from_arrays(
        [pa.array(tokenized.pos, pa.int32()), tokenized.terms.take(tokenized.code)],
        ["pos", "term"],
    )
    return pa.ListArray.from_arrays(
        pa.array(tokenized.row_bounds(len(texts)), pa.int32()), entries
    )


def tokens(text: Column | str) -> Column:
    """Tokenize text into ``array<struct<pos, term>>``. Null yields an empty array."""

    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_tokenize_batch(texts[chunk]) for chunk in split_into_chunks(texts)]
        )

    return arrow_udf(tokenize, "array<struct<pos: int, term: string>>")(
        sanitize_text(text)
    )


def distinct_terms(text: Column | str) -> Column:
    """Return the distinct terms in the text."""
    return array_distinct(tokens(text)["term"])
