"""Range-partition and sort postings by term, with one pass over the text and one shuffle.

Spark's built-in range partitioning reads its input twice, so the postings would have to be
persisted or recomputed. Instead, range bounds are computed from a sample of the documents. The
sample affects only the file boundaries, never the postings themselves.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from sitesift.functions.expressions import count_at_most
from sitesift.operators.postings import posting_blocks, unpack
from sitesift.scaling import materialize, measure
from sitesift.session import get_shuffle_partitions

# Target sample size in documents, and the maximum sampling stride for a large corpus.
_AMPLE_DOCS, _WIDEST_STRIDE = 400, 32
_MIN_POSTINGS = 32_000
_KEYS_PER_RANGE, _MOST_KEYS = 1_000, 1_000_000
# A string key that sorts by term, field and first doc_id. Flipping the sign bit sorts negative ids
# first, and the space separator sorts before every character of a term.
_SORT_KEY_EXPR = "concat_ws(' ', term, field, lpad(hex(block[0].doc_id ^ shiftleft(1L, 63)), 16, '0')) AS key"


def postings_by_term(docs: DataFrame) -> DataFrame:
    """Build postings from a persisted document table, in sorted partitions of about equal size.

    The range key includes the document id, so a very common term spans several partitions.
    """
    stride = min(1 + docs.count() // _AMPLE_DOCS, _WIDEST_STRIDE)
    if stride == 1:
        # A small corpus is sampled in full; materialize it to avoid tokenizing twice.
        all_blocks = sample_blocks = materialize(posting_blocks(docs))
    else:
        all_blocks = posting_blocks(docs)
        sample_blocks = posting_blocks(
            docs.where(pmod(xxhash64("doc_id"), lit(stride)) == 0)
        )
    blocks = all_blocks.selectExpr("*", _SORT_KEY_EXPR)
    bounds = _range_bounds(sample_blocks, stride)
    partitioned = blocks.repartitionById(len(bounds) + 1, count_at_most("key", bounds))
    return unpack(partitioned.sortWithinPartitions("key").drop("key"))


def _range_bounds(sample_blocks: DataFrame, stride: int) -> list[str]:
    """Compute the lower bound of each range but the first, from a 1-in-``stride`` document sample."""
    spark = sample_blocks.sparkSession
    sample = measure(
        sample_blocks.selectExpr(_SORT_KEY_EXPR, "size(block) AS n"), n=F.sum("n")
    )
    n_postings = sample.metrics["n"] or 0
    n_ranges = get_shuffle_partitions(spark)
    # AQE never coalesces partitions assigned by id, so do it here if coalescing is enabled.
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        n_ranges = min(n_ranges, n_postings * stride // _MIN_POSTINGS)
    if n_ranges < 2 or not n_postings:
        return []
    # Sample blocks with probability proportional to size. Blocks of at least ``step`` postings are
    # always selected and keep their size as their weight.
    step = math.ceil(n_postings / min(_KEYS_PER_RANGE * n_ranges, _MOST_KEYS))
    sampled_keys = sample.rows.where(f"pmod(xxhash64(key), {step}) < n")
    keys, sizes = zip(*sorted(sampled_keys.collect()))
    cum_weights = np.maximum(sizes, step).cumsum()
    bound_indices = cum_weights.searchsorted(
        cum_weights[-1] * np.arange(1, n_ranges) / n_ranges
    )
    return sorted({keys[i] for i in bound_indices})
