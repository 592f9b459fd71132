"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text.

Such runs come from looping generators, keyword stuffing and broken scrapers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    transform,
    when,
)

from sitesift.functions.expressions import evaluate_once
from sitesift.llm.arrays import Words, lengths_to_offsets
from sitesift.llm.columns import annotate
from sitesift.llm.suffix_classes import maximal_runs

_RUN_FIELDS = ("start", "length", "period")


def find_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4, text: str = "text"
) -> DataFrame:
    """Add ``runs``, an array of ``start, length, period``, and the ``collapsed`` text.

    Texts are split on ASCII whitespace into words indexed from 0. A run is a maximal span that
    repeats every ``period`` words, where ``period`` is the smallest such value. It must cover at
    least ``min_length`` words and ``min_repeats`` periods. All runs are returned, including nested
    and overlapping ones, sorted by start and then period. ``collapsed`` omits every word that
    falls in a run after its first period, and joins the rest with single spaces.

    Every row is kept and processed independently, so there is no shuffle, duplicate rows get
    identical results, and empty input produces empty output. A null, empty or blank text has no
    runs and collapses to an empty string. Long texts are not truncated: n words take about
    O(n log n) time and O(n) memory. Existing ``runs`` or ``collapsed`` columns are replaced.
    """
    if min_length < 1 or min_repeats < 2:
        raise ValueError(
            "a run needs a min_length of 1 or more, and a min_repeats of 2 or more"
        )

    def process_batch(texts: pa.Array) -> list:
        words = Words.split(texts)
        row, start, length, period = _find_runs_in_batch(words, min_length, min_repeats)
        runs = pa.StructArray.from_arrays([start, length, period], _RUN_FIELDS)
        start_in_batch = words.offsets[row] + start
        return [
            _to_list_array(
                lengths_to_offsets(np.bincount(row, minlength=len(texts))), runs
            ),
            _without(words, start_in_batch + period, start_in_batch + length),
        ]

    schema = (
        "runs array<struct<start long, length long, period long>>, collapsed string"
    )
    return annotate(docs, process_batch, schema, text)


def _find_runs_in_batch(
    words: Words, min_length: int, min_repeats: int
) -> tuple[np.ndarray, ...]:
    """Return ``row, start, length, period`` for each run by searching the concatenated texts."""
    # Each text gets its own symbols and a unique end sentinel, so runs cannot span texts.
    n_texts = len(words.offsets) - 1
    n_codes = len(words.vocabulary)
    encoded_words = pa.array(words.rows() * n_codes + words.codes).dictionary_encode()
    sentinels = len(encoded_words.dictionary) + np.arange(n_texts)
    symbols = np.insert(encoded_words.indices.to_numpy(), words.offsets[1:], sentinels)

    runs = np.array(
        list(maximal_runs(symbols, min_length, min_repeats)), np.int64
    ).reshape(-1, 3)
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    text_offsets = words.offsets[:-1] + np.arange(n_texts)
    row = np.searchsorted(text_offsets, start, "right") - 1
    return row, start - text_offsets[row], length, period


def _without(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given batch-relative spans and join each text's remaining words with spaces."""
    n_bounds = len(words.codes) + 1
    deltas = np.bincount(starts, minlength=n_bounds) - np.bincount(
        ends, minlength=n_bounds
    )
    keep_mask = np.cumsum(deltas[:-1]) == 0
    lists = _to_list_array(
        lengths_to_offsets(keep_mask)[words.offsets],
        words.vocabulary.take(words.codes[keep_mask]),
    )
    return pc.binary_join(lists, " ")


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize ``find_periodic_runs`` output as one audit row per document, without its text.

    Returns ``doc_id, n_runs``; the ``start, length, period`` and ``exponent_milli``
    (``1000 * length // period``) of the first run with the most repeats, or nulls if there are no
    runs; and the digests ``runs_sha256`` (over one ``start,length,period`` line per run) and
    ``collapsed_sha256``.
    """

    def pick_most_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", *(run[name] for name in _RUN_FIELDS)), lit("\n"))

    return runs_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        evaluate_once(
            aggregate("runs", get("runs", 0), pick_most_repeated), "strongest"
        ),
    ).selectExpr(
        "doc_id",
        "n_runs",
        "strongest.*",
        "1000 * strongest.length div strongest.period AS exponent_milli",
        "runs_sha256",
        "collapsed_sha256",
    )
