"""Build tokens, postings and term counts from documents.

A posting depends on one document only, so it is built in the task that reads the document, and
term counts are pre-aggregated per batch in that task. Individual tokens are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    explode,
    inline,
    lit,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesift.functions.tokens import (
    Tokens,
    split_into_chunks,
    scan_tokens,
    sanitize_text,
)

FIELDS = ("title", "body")

_BLOCK_SCHEMA = "term string, block array<struct<doc_id: bigint, tf: int, dl: int, positions: array<int>>>"
# Small enough that partitions with the same number of blocks are similar in size.
_POSTINGS_PER_BLOCK = 32


def map_tokens(
    docs: DataFrame,
    process_chunk: Callable[[pa.Array, Tokens], Iterator[list]],
    columns_ddl: str,
) -> DataFrame:
    """Tokenize each field of ``docs`` in chunks and map the tokens to rows.

    ``process_chunk`` receives a chunk's ``doc_id`` values and tokens, and yields lists of arrays
    that match ``columns_ddl``. A ``field`` column is prepended to the result.
    """
    schema = StructType.fromDDL(f"field string, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for field in FIELDS:
                for chunk in (
                    batch[row_slice] for row_slice in split_into_chunks(batch[field])
                ):
                    for arrays in process_chunk(
                        chunk["doc_id"], scan_tokens(chunk[field])
                    ):
                        field_array = pa.repeat(field, len(arrays[0]))
                        yield pa.record_batch(
                            [field_array, *arrays], schema=arrow_schema
                        )

    text_columns = (sanitize_text(field).alias(field) for field in FIELDS)
    return docs.select(col("doc_id").cast("long"), *text_columns).mapInArrow(
        process_batches, schema
    )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal non-negative values, then the total length."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values))


def tokenize(docs: DataFrame) -> DataFrame:
    """Return one ``doc_id, field, pos, term`` row per token of ``title`` and ``body``."""

    def emit_tokens(doc_ids: pa.Array, tokens: Tokens) -> Iterator[list]:
        yield [doc_ids.take(tokens.row), tokens.pos, tokens.terms.take(tokens.code)]

    return map_tokens(docs, emit_tokens, "doc_id bigint, pos int, term string").select(
        "doc_id", "field", "pos", "term"
    )


def _build_blocks(doc_ids: pa.Array, tokens: Tokens, token_indices: np.ndarray) -> list:
    """Group the tokens at ``token_indices`` into postings, and each term's postings into blocks."""
    order = (
        np.sort(tokens.code[token_indices].astype(np.int64) << 32 | token_indices)
        & 0xFFFFFFFF
    )
    row, code = tokens.row[order], tokens.code[order]
    token_offsets = _run_bounds(row << 32 | code).astype(np.int32)
    row = row[token_offsets[:-1]]
    code = code[token_offsets[:-1]]
    lengths = np.diff(tokens.row_bounds(len(doc_ids))).astype(np.int32)
    positions = pa.ListArray.from_arrays(
        token_offsets, tokens.pos[order].astype(np.int32)
    )
    postings = pa.StructArray.from_arrays(
        [doc_ids.take(row), np.diff(token_offsets), lengths[row], positions],
        ["doc_id", "tf", "dl", "positions"],
    )
    is_block_start = np.diff(code, prepend=-1) != 0
    is_block_start[::_POSTINGS_PER_BLOCK] = True
    block_offsets = np.append(np.flatnonzero(is_block_start), len(code)).astype(
        np.int32
    )
    return [
        tokens.terms.take(code[is_block_start]),
        pa.ListArray.from_arrays(block_offsets, postings),
    ]


def posting_blocks(docs: DataFrame) -> DataFrame:
    """Build the positional inverted index in packed form: ``field, term, block``.

    A block holds a few postings of one term. Filtering, joining and sorting by term are many
    times cheaper on blocks, so ``unpack`` them as late as possible.
    """

    def emit_blocks(doc_ids: pa.Array, tokens: Tokens) -> Iterator[list]:
        yield _build_blocks(doc_ids, tokens, np.arange(len(tokens.row)))

    # Blocks are shuffled whole, so sort the input to ensure a retried task builds identical ones.
    return map_tokens(docs.sortWithinPartitions("doc_id"), emit_blocks, _BLOCK_SCHEMA)


def unpack(postings: DataFrame) -> DataFrame:
    """Explode blocks into one row per posting, with ``doc_id, tf, dl, positions``.

    ``tf`` is the term's frequency in that field of the document, and ``dl`` is the field's length
    in tokens. Postings that are already unpacked are returned unchanged.
    """
    if "block" not in postings.columns:
        return postings
    return postings.select("*", inline("block")).drop("block")


def blocks_with_counts(
    docs: DataFrame,
    terms: Sequence[str],
    spans: Sequence[tuple[str | None, str | None]] = (),
) -> DataFrame:
    """Build ``posting_blocks`` with counts for ``terms`` and for any term within ``spans``.

    ``df`` and ``total_tf`` are as in ``partial_term_counts``, so the rows with a null ``term``
    give the size of the whole corpus in the same pass.
    """
    requested_terms = pa.array(terms, pa.string())

    def emit_blocks_with_counts(doc_ids: pa.Array, tokens: Tokens) -> Iterator[list]:
        term_mask = np.array(pc.is_in(tokens.terms, requested_terms))
        for lower, upper in spans:
            within_upper = upper is None or np.asarray(
                pc.less_equal(tokens.terms, upper)
            )
            term_mask |= (
                np.asarray(pc.greater_equal(tokens.terms, lower or "")) & within_upper
            )
        term, block = _build_blocks(
            doc_ids, tokens, np.flatnonzero(term_mask[tokens.code])
        )
        token_offsets = block.values.field("positions").offsets.take(block.offsets)
        yield [term, block, np.diff(block.offsets), np.diff(token_offsets)]
        yield [[None], [None], [len(doc_ids)], [len(tokens.row)]]

    return map_tokens(
        docs, emit_blocks_with_counts, f"{_BLOCK_SCHEMA}, df bigint, total_tf bigint"
    )


def partial_term_counts(docs: DataFrame) -> DataFrame:
    """Compute ``field, term, df, total_tf`` per chunk of documents, with the chunk's ``n_tokens``.

    Each chunk also has a row with a null ``term`` that counts all its documents and tokens.
    """

    def emit_term_counts(doc_ids: pa.Array, tokens: Tokens) -> Iterator[list]:
        n_terms = len(tokens.terms)
        n_tokens = len(tokens.row)
        pairs = np.sort(tokens.row << 32 | tokens.code)
        doc_freq = np.bincount(
            pairs[_run_bounds(pairs)[:-1]] & 0xFFFFFFFF, minlength=n_terms
        )
        total_tf = np.bincount(tokens.code, minlength=n_terms)
        yield [tokens.terms, doc_freq, total_tf, np.full(n_terms, n_tokens)]
        yield [[None], [len(doc_ids)], [n_tokens], [n_tokens]]

    return map_tokens(
        docs,
        emit_term_counts,
        "term string, df bigint, total_tf bigint, n_tokens bigint",
    )


def sum_term_counts(counts: DataFrame) -> DataFrame:
    """Sum ``df`` and ``total_tf`` per field and term."""
    return counts.groupBy("field", "term").agg(
        F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
    )


def term_stats(docs: DataFrame) -> DataFrame:
    """Build the term dictionary, with one row per ``field`` and ``term``.

    ``df`` is the document frequency and ``total_tf`` is the total number of occurrences.
    """
    return sum_term_counts(partial_term_counts(docs).where(col("term").isNotNull()))


def term_stats_from_postings(postings: DataFrame) -> DataFrame:
    """Compute ``term_stats`` from existing postings."""
    return postings.groupBy("field", "term").agg(
        count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def document_lengths(postings: DataFrame) -> DataFrame:
    """Compute ``doc_id, n_tokens`` from the complete postings of a set of documents.

    Each posting stores its field's length, and the field's last token is at position ``dl - 1`` or
    later. Only postings that reach that position are shuffled, usually one per field.
    """
    last_postings = postings.where(element_at("positions", -1) >= col("dl") - 1)
    lengths = (
        F.max(when(col("field") == field, col("dl")).otherwise(0)) for field in FIELDS
    )
    return last_postings.groupBy("doc_id").agg(
        sum(n.cast("long") for n in lengths).alias("n_tokens")
    )


def field_stats(docs: DataFrame) -> DataFrame:
    """Compute ``n_docs``, ``total_tokens`` and the mean length ``avgdl`` per ``field``.

    ``n_docs`` includes documents in which the field is empty.
    """

    def emit_totals(doc_ids: pa.Array, tokens: Tokens) -> Iterator[list]:
        yield [[len(doc_ids)], [len(tokens.row)]]

    return sum_field_totals(
        map_tokens(docs, emit_totals, "n_docs bigint, total_tokens bigint")
    )


def field_stats_from_terms(dictionary: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute ``field_stats`` from the documents' existing ``term_stats``."""
    token_counts = dictionary.selectExpr(
        "field", "0 AS n_docs", "total_tf AS total_tokens"
    )
    doc_counts = docs.select(explode(lit(list(FIELDS))), lit(1), lit(0))
    return sum_field_totals(token_counts.union(doc_counts))


def sum_field_totals(subtotals: DataFrame) -> DataFrame:
    """Sum ``field, n_docs, total_tokens`` rows into ``field_stats``, always one row per field."""
    zero_totals = subtotals.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(FIELDS))).alias("field"),
        lit(0).alias("n_docs"),
        lit(0).alias("total_tokens"),
    )
    return (
        subtotals.select(*zero_totals.columns)
        .unionByName(zero_totals)
        .groupBy("field")
        .agg(
            F.sum("n_docs").alias("n_docs"), F.sum("total_tokens").alias("total_tokens")
        )
        .withColumn("avgdl", coalesce(try_divide("total_tokens", "n_docs"), lit(0.0)))
    )
