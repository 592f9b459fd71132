"""Sketches with known error bounds, for queries whose exact answer needs a large shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    posexplode_outer,
    shiftright,
    struct,
    xxhash64,
)

from sitesift.functions.tokens import distinct_terms
from sitesift.limits import BODY_BYTES, TITLE_BYTES
from sitesift.operators.postings import partial_term_counts
from sitesift.scaling import lookup_join, materialize

# Each Bloom filter block is four 64-bit words, and a URL sets two bits in each. At twelve URLs per
# block, that is 3.3 bytes per URL including the block index, and about 0.04% false positives.
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_URLS_PER_BLOCK = 12

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_HLL_MERGE_GROUPS = 256


def required_filter_blocks(n_urls: int) -> int:
    """Return the number of Bloom filter blocks needed for ``n_urls`` URLs."""
    return max(math.ceil(n_urls / _URLS_PER_BLOCK), 1)


def build_visited_filter(visited: DataFrame, n_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter (Putze et al., 2007) of ``visited.url``, one row per block.

    The filter is a table, so it is built and probed in parallel and need not fit on one machine.
    """
    words = (bit_or(_bit_mask(word)).alias(word) for word in _WORD_COLUMNS)
    return visited.groupBy(_block_index(n_blocks)).agg(*words)


def filter_definitely_unvisited(
    urls: DataFrame, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Return the rows whose ``url`` is not in the Bloom filter.

    False positives drop a few unvisited URLs, but a visited URL is never returned.
    """
    missing = [
        _bit_mask(w).bitwiseAND(bitwise_not(coalesce(w, lit(0)))) != 0
        for w in _WORD_COLUMNS
    ]
    probed = lookup_join(
        urls.select("*", _block_index(n_blocks)), blocks, ["block"], "left"
    )
    return probed.where(greatest(*missing)).select(urls.columns)


def _block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("url"), lit(n_blocks)).alias("block")


def _bit_mask(word: str) -> Column:
    """Return the two bits a URL sets in ``word``. Shifts use the low six bits of the distance."""
    url_hash = F.hash(lit(word), "url")
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function("shiftleft", one, shiftright(url_hash, n)) for n in (0, 6)
    )
    return first_bit.bitwiseOR(second_bit)


def host_vocabulary(docs: DataFrame) -> DataFrame:
    """Estimate distinct term counts with HyperLogLog, per host and across ``all`` hosts.

    Returns ``scope, host, n_docs, n_terms``.
    """
    terms = posexplode_outer(distinct_terms(concat_ws(" ", "title", "body")))
    # Every document has exactly one row whose position (``place``) is 0 or null.
    n_docs = count_if(coalesce("place", lit(0)) == 0).alias("n_docs")
    host_sketches = materialize(
        docs.select("host", terms.alias("place", "term"))
        .groupBy("host")
        .agg(n_docs, hll_sketch_agg("term", _HLL_PRECISION).alias("sketch"))
    )
    merge_aggs = F.sum("n_docs").alias("n_docs"), hll_union_agg("sketch").alias(
        "sketch"
    )
    # Merge sketches in two stages, so the final task does not receive one from every task.
    merge_group = pmod(F.hash("host"), lit(_HLL_MERGE_GROUPS))
    global_sketch = host_sketches.groupBy(merge_group).agg(*merge_aggs).agg(*merge_aggs)

    def summarize(sketches: DataFrame, scope: str, host: Column) -> DataFrame:
        n_terms = hll_sketch_estimate("sketch").alias("n_terms")
        return sketches.select(
            lit(scope).alias("scope"), host.alias("host"), "n_docs", n_terms
        )

    estimates = summarize(host_sketches, "host", col("host")).union(
        summarize(global_sketch, "all", lit(""))
    )
    return estimates.fillna(0, ["n_docs", "n_terms"])


def frequent_terms(
    docs: DataFrame, min_support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find the terms that make up at least ``min_support`` of a field's tokens.

    Each chunk of documents emits only terms with a relative frequency of at least ``error`` (lossy
    counting, Manku and Motwani, 2002), so the long tail of the vocabulary is never shuffled.
    Estimates undercount by less than ``error`` of the field's tokens, and terms within ``error``
    of ``min_support`` may be included. Returns ``field, term, estimate, total_tokens``.
    """
    term_count = col("total_tf")
    estimates = materialize(
        partial_term_counts(docs)
        .where(term_count >= error * col("n_tokens"))
        .groupBy("field", "term")
        .agg(F.sum(term_count).alias("estimate"))
    )
    # One row per field.
    totals = estimates.where(col("term").isNull()).select("field", "estimate")
    return (
        estimates.where(col("term").isNotNull())
        .join(broadcast(totals.withColumnRenamed("estimate", "total_tokens")), "field")
        .where(col("estimate") >= (min_support - error) * col("total_tokens"))
    )


def size_quantiles(
    docs: DataFrame,
    title_bytes: int = TITLE_BYTES,
    body_bytes: int = BODY_BYTES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute exact counts and approximate ``p50, p90, p99`` byte sizes per host and field."""

    def summarize_field(field: str, limit: int) -> Column:
        size = coalesce(octet_length(field), lit(0)).cast("long")
        return struct(
            lit(field).alias("field"),
            count("*").alias("n_docs"),
            F.max(size).alias("max_bytes"),
            count_if(size > limit).alias("n_over_cap"),
            percentile_approx(size, [0.5, 0.9, 0.99], math.ceil(1 / rank_error)).alias(
                "at"
            ),
        )

    summaries = array(
        summarize_field("title", title_bytes), summarize_field("body", body_bytes)
    )
    stats = (
        docs.groupBy("host")
        .agg(summaries.alias("fields"))
        .select("host", inline("fields"))
    )
    quantiles = {name: col("at")[i] for i, name in enumerate(("p50", "p90", "p99"))}
    return stats.withColumns(quantiles).drop("at")
