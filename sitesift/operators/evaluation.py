"""NDCG evaluation against relevance judgments (Järvelin and Kekäläinen, 2002)."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    log2,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from sitesift.functions.bm25 import Bm25
from sitesift.limits import RESULTS_PER_QUERY
from sitesift.operators.index import Index
from sitesift.operators.matching import match_words, total_score
from sitesift.operators.top import SCORE_DECIMALS, top_k_per_group, top_k
from sitesift.scaling import lookup_join, materialize, measure

MAX_GRADE = 3
BM25_GRID = tuple(Bm25(k1, b) for k1 in (0.6, 1.2, 2.0) for b in (0.25, 0.75, 1.0))

_QUERY_DOC_KEY = ["query_id", "doc_id"]


def judged_pairs(ratings: DataFrame, queries: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``query_id, doc_id, relevance`` (the mean grade) for known queries and documents."""
    pairs = (
        ratings.where(col("grade").between(0, MAX_GRADE))
        .groupBy(_QUERY_DOC_KEY)
        .agg(avg("grade").alias("relevance"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    return materialize(
        lookup_join(pairs, queries.select("query_id"), ["query_id"], "left_semi")
    )


def _discounted_gain() -> Column:
    return col("relevance") / log2(col("rank") + 1)


def _ideal_dcg(judgments: DataFrame, k: int) -> DataFrame:
    ideal_ranking = top_k_per_group(judgments, ["query_id"], [desc("relevance")], k)
    return ideal_ranking.groupBy("query_id").agg(
        F.sum(_discounted_gain()).alias("ideal")
    )


def ranking_quality(
    rankings: DataFrame,
    judgments: DataFrame,
    queries: DataFrame,
    k: int = RESULTS_PER_QUERY,
) -> DataFrame:
    """Compute ``n_judged, n_judged_top, dcg, ndcg`` for every query.

    ``ndcg`` is null for queries with no relevant document.
    """
    actual_dcg = (
        judgments.join(rankings, _QUERY_DOC_KEY, "left")
        .groupBy("query_id")
        .agg(
            count("*").alias("n_judged"),
            count("rank").cast("int").alias("n_judged_top"),
            F.sum(_discounted_gain()).alias("dcg"),
        )
    )
    return (
        queries.select("query_id")
        .join(actual_dcg.join(_ideal_dcg(judgments, k), "query_id"), "query_id", "left")
        .fillna(0, ["n_judged", "n_judged_top", "dcg"])
        .withColumn("ndcg", try_divide("dcg", "ideal"))
        .drop("ideal")
    )


def tune_bm25(
    index: Index,
    queries: DataFrame,
    judgments: DataFrame,
    param_grid: Sequence[Bm25] = BM25_GRID,
    k: int = RESULTS_PER_QUERY,
) -> DataFrame:
    """Grid-search the BM25 parameters by mean NDCG.

    Returns ``setting, k1, b, n_queries, mean_ndcg, best`` for each entry of ``param_grid``.
    Queries are matched once, and every match is scored under all settings in a single pass.
    """
    idcg = measure(_ideal_dcg(judgments, k).where(col("ideal") > 0))
    n_queries = idcg.metrics["n_rows"]
    matches = match_words(index, queries.join(idcg.rows, "query_id", "left_semi"))
    scores = matches.groupBy(_QUERY_DOC_KEY).agg(
        array(*map(total_score, param_grid)).alias("scores")
    )
    hits = scores.select(*_QUERY_DOC_KEY, posexplode("scores").alias("place", "score"))
    rankings = top_k(hits, k, by=["query_id", "place"])
    judged_hits = rankings.join(judgments, _QUERY_DOC_KEY).join(idcg.rows, "query_id")

    def evaluate(grid_index: int, bm25: Bm25) -> Column:
        ndcg_sum = F.sum(
            when(col("place") == grid_index, _discounted_gain() / col("ideal"))
        )
        return struct(
            lit(grid_index + 1).alias("setting"),
            lit(bm25.k1).alias("k1"),
            lit(bm25.b).alias("b"),
            lit(n_queries).cast("long").alias("n_queries"),
            coalesce(ndcg_sum / max(n_queries, 1), lit(0.0)).alias("mean_ndcg"),
        )

    results = judged_hits.agg(
        array(*starmap(evaluate, enumerate(param_grid))).alias("outcomes")
    )
    rounded_ndcg = transform(
        "outcomes.mean_ndcg", lambda mean: F.round(mean, SCORE_DECIMALS)
    )
    is_best = col("setting") == array_position(rounded_ndcg, array_max(rounded_ndcg))
    return (
        results.select("*", inline("outcomes"))
        .withColumn("best", is_best)
        .drop("outcomes")
    )
