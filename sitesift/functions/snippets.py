"""Extract the body snippet that best matches a query, as plain text and highlighted HTML."""

import html

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from sitesift.functions.expressions import batch_udf
from sitesift.functions.text import trim_start
from sitesift.functions.tokens import split_into_chunks, scan_tokens, sanitize_text
from sitesift.limits import SNIPPET_BYTES

_SNIPPET_SCHEMA = "struct<fragment: string, start_byte: int, n_matches: int, body_snippet_html: string>"
_EMPTY_SNIPPET = {
    "fragment": "",
    "start_byte": 0,
    "n_matches": 0,
    "body_snippet_html": "",
}
_TIE_TOLERANCE = 1e-12


def best_snippet(
    body: Column, weights: Column, max_bytes: int = SNIPPET_BYTES
) -> Column:
    """Return the best snippet as ``struct<fragment, start_byte, n_matches, body_snippet_html>``.

    ``weights`` holds the query terms as ``array<struct<term, weight>>``. The trimmed body is
    split at token boundaries into fragments of at most ``max_bytes``. The fragment with the
    highest total token weight is selected, with ties going to the earliest. All fields are
    empty or 0 if the body contains no query terms.
    """

    def extract_batch(bodies: pa.Array, queries: pa.Array) -> list[dict]:
        chunks = (
            _build_snippets(bodies[rows], queries[rows], max_bytes)
            for rows in split_into_chunks(bodies)
        )
        return [snippet for chunk in chunks for snippet in chunk]

    return batch_udf(extract_batch, _SNIPPET_SCHEMA)(
        trim_start(sanitize_text(body)), coalesce(weights, array())
    )


def _build_snippets(
    bodies: pa.Array, queries: pa.ListArray, max_bytes: int
) -> list[dict]:
    # A page often matches many queries, so tokenize and split each distinct body only once.
    bodies = bodies.dictionary_encode()
    texts = bodies.dictionary.cast(pa.large_binary()).to_pylist()
    tokenized = scan_tokens(bodies.dictionary)
    bounds = tokenized.row_bounds(len(texts))
    spans = [slice(first, last) for first, last in zip(bounds[:-1], bounds[1:])]
    fragments = [
        _split_fragments(tokenized.start[span], tokenized.end[span], max_bytes)
        for span in spans
    ]

    unknown_code = len(tokenized.terms)
    query_terms = queries.flatten()
    codes = (
        pc.index_in(query_terms.field("term"), tokenized.terms)
        .fill_null(unknown_code)
        .to_numpy()
    )
    weights = query_terms.field("weight").to_numpy()
    offsets = [0, *np.cumsum(queries.value_lengths()).tolist()]
    weight_by_code = np.zeros(unknown_code + 1)

    snippets = []
    for body_idx, first, last in zip(bodies.indices.to_pylist(), offsets, offsets[1:]):
        span = spans[body_idx]
        weight_by_code[codes[first:last]] = weights[first:last]
        token_weights = weight_by_code[tokenized.code[span]]
        weight_by_code[codes[first:last]] = 0
        starts = tokenized.start[span]
        ends = tokenized.end[span]
        snippets.append(
            _select_best_fragment(
                texts[body_idx], starts, ends, fragments[body_idx], token_weights
            )
        )
    return snippets


def _split_fragments(
    starts: np.ndarray, ends: np.ndarray, max_bytes: int
) -> tuple[np.ndarray, list]:
    """Return the fragments' token offsets (ending with the token count) and start byte offsets."""
    token_offsets, byte_offsets, token_idx = [], [], 0
    while token_idx < len(starts):
        start = 0 if token_idx == 0 and ends[0] <= max_bytes else int(starts[token_idx])
        token_offsets.append(token_idx)
        byte_offsets.append(start)
        token_idx = max(
            int(ends.searchsorted(start + max_bytes, "right")), token_idx + 1
        )
    return np.array([*token_offsets, len(starts)]), byte_offsets


def _select_best_fragment(
    text: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    fragments: tuple,
    weights: np.ndarray,
) -> dict:
    if not weights.any():
        return _EMPTY_SNIPPET
    token_offsets, byte_offsets = fragments
    scores = np.add.reduceat(weights, token_offsets[:-1])
    best_idx = (scores > max(scores.max() - _TIE_TOLERANCE, 0)).argmax()
    first = token_offsets[best_idx]
    last = token_offsets[best_idx + 1]
    matches = first + weights[first:last].nonzero()[0]
    start = byte_offsets[best_idx]
    end = ends[last - 1]
    return {
        "fragment": text[start:end].decode(),
        "start_byte": start,
        "n_matches": len(matches),
        "body_snippet_html": _highlight(
            text, start, end, starts[matches], ends[matches]
        ),
    }


def _highlight(
    text: bytes, start: int, end: int, token_starts: np.ndarray, token_ends: np.ndarray
) -> str:
    """Render ``text[start:end]`` as HTML with the given tokens in bold."""
    parts = []
    for token_start, token_end in zip(token_starts.tolist(), token_ends.tolist()):
        parts.append(html.escape(text[start:token_start].decode()))
        parts.append(f"<b>{text[token_start:token_end].decode()}</b>")
        start = token_end
    return "".join(parts) + html.escape(text[start:end].decode())
