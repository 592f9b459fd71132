"""Top-k selection per group, where a single group may contain every document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, rint, row_number

from sitesift.limits import RESULTS_PER_QUERY
from sitesift.scaling import stable_hash
from sitesift.session import get_shuffle_partitions

SCORE_DECIMALS = 6
# Scores that differ by more than this cannot tie after rounding.
TIE_MARGIN = 2 * 10**-SCORE_DECIMALS


def score_sort_key(score: Column) -> Column:
    """Return a descending sort key, rounded so that float summation order cannot break ties."""
    return -rint(score * 10**SCORE_DECIMALS)


def top_k(
    hits: DataFrame, k: int = RESULTS_PER_QUERY, by: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Return the top ``k`` hits per query with a 1-based ``rank``; lower ``doc_id`` wins ties."""
    ranked = top_k_per_group(hits, by, [score_sort_key(col("score")), "doc_id"], k)
    return ranked.select(*by, "rank", "doc_id", "score")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` per group before the shuffle. Spark does this
    automatically up to ``windowGroupLimitThreshold``; a larger ``k`` uses a salted first pass.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def rank_and_limit(candidates: DataFrame, *salt: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*by, *salt).orderBy(*order_by))
        return candidates.withColumn("rank", rank).where(col("rank") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, pmod(stable_hash(df), lit(get_shuffle_partitions(spark)))
        )
    return rank_and_limit(df)
