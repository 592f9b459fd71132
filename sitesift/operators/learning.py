"""Feature engineering and linear regression models for relevance and latency.

Each model is fitted in a single aggregation, so training scales like a sum and is reproducible.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    covar_pop,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sin,
    size,
    sqrt,
    unix_seconds,
)

from sitesift.functions.text import words
from sitesift.functions.tokens import tokens
from sitesift.limits import LATENCY_BUDGET_MS
from sitesift.operators.evaluation import MAX_GRADE
from sitesift.operators.index import Index
from sitesift.operators.matching import field_scores, match_words, query_terms
from sitesift.operators.requests import deduplicate_queries
from sitesift.scaling import lookup_join, materialize

# Round predictions to this precision to hide differences from floating-point summation order.
_DECIMALS = 6
_SECONDS_PER_DAY = 86_400
_MAX_LATENCY_MS = 2**31


def is_held_out(key: str, modulus: int = 5) -> Column:
    """Return whether a row is in the test set of a deterministic train/test split on ``key``."""
    return col(key) % modulus == 0


def score_pairs(index: Index, queries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``title_score, body_score, score`` to ``query_id, doc_id`` rows, or 0 if unmatched."""
    index = index.narrow(query_terms(queries)).only_documents(pairs)
    scores = field_scores(match_words(index, queries))
    return pairs.join(scores, ["query_id", "doc_id"], "left").fillna(
        0, scores.columns[2:]
    )


def fit_field_weights(scored_pairs: DataFrame, reg_param: float = 1.0) -> DataFrame:
    """Fit a ridge regression of ``relevance`` on the two field scores, solved from their moments.

    Returns one row: ``n_pairs, intercept, title_weight, body_weight, rmse``.
    """
    title = "title_score"
    body = "body_score"
    target = "relevance"
    n = count("*")

    def moment(x: str, y: str) -> Column:
        return covar_pop(x, y) * n

    tt = moment(title, title) + reg_param
    bb = moment(body, body) + reg_param
    tb = moment(title, body)
    ty = moment(title, target)
    by = moment(body, target)
    determinant = tt * bb - tb * tb
    w_title = (bb * ty - tb * by) / determinant
    w_body = (tt * by - tb * ty) / determinant
    explained = w_title * (ty + reg_param * w_title) + w_body * (
        by + reg_param * w_body
    )
    return scored_pairs.agg(
        n.alias("n_pairs"),
        (avg(target) - w_title * avg(title) - w_body * avg(body)).alias("intercept"),
        w_title.alias("title_weight"),
        w_body.alias("body_weight"),
        sqrt(F.abs(moment(target, target) - explained) / greatest(n, lit(1))).alias(
            "rmse"
        ),
    ).fillna(0)


def fit_linear(
    examples: DataFrame, is_train: Column, reg_param: float
) -> LinearRegressionModel:
    """Fit a ridge regression of ``label`` on ``features`` using the rows matching ``is_train``.

    If the training set is empty, the model predicts 0.
    """
    train_df = examples.where(is_train).select("features", "label")
    if train_df.isEmpty():
        sample = examples.select("features").first()
        zero_vector = Vectors.dense([0.0] * (len(sample.features) if sample else 1))
        train_df = examples.sparkSession.createDataFrame(
            [(zero_vector, 0.0)], train_df.schema
        )
    return LinearRegression(solver="normal", regParam=reg_param).fit(train_df)


def build_relevance_examples(
    index: Index, queries: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Add ``features`` to the judged pairs, with their relevance as ``label``.

    The features are the field scores, their logarithms, and the scores normalized by the query's
    total IDF, which makes long and short queries comparable.
    """
    terms = materialize(query_terms(queries))
    index = index.narrow(terms)
    idf_totals = lookup_join(terms, index.weights, ["term"]).groupBy("query_id")
    idf_totals = idf_totals.agg(F.sum("idf").alias("mass"))
    pairs = lookup_join(
        score_pairs(index, queries, judgments), idf_totals, ["query_id"], "left"
    )
    scores = [col("title_score"), col("body_score")]
    normalized_scores = [score / (1 + coalesce("mass", lit(0.0))) for score in scores]
    features = array_to_vector(array(*scores, *map(log1p, scores), *normalized_scores))
    return pairs.withColumns({"label": col("relevance"), "features": features})


def predict_relevance(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` relevance, clamped to the range of valid grades."""
    predicted = _clamp(col("prediction"), MAX_GRADE)
    return model.transform(examples).withColumn(
        "predicted", F.round(predicted, _DECIMALS)
    )


def build_latency_examples(index: Index, searches: DataFrame) -> DataFrame:
    """Build ``features`` for each search, with its log-transformed latency as ``label``.

    The log transform keeps rare, very slow requests from dominating the fit. The features are
    derived from query length, number of postings read and time of day.
    """
    terms = deduplicate_queries(searches).select(
        "text", explode(tokens("text")["term"]).alias("term")
    )
    posting_counts = lookup_join(index.term_stats, terms, ["term"]).groupBy("text")
    posting_counts = posting_counts.agg(F.sum("df").alias("n_postings"))
    enriched = lookup_join(searches, posting_counts, ["text"], "left")
    enriched = enriched.withColumn("n_words", size(words("text")))

    n_postings = coalesce("n_postings", lit(0))
    postings_per_doc = n_postings / max(index.docs.count(), 1)
    phase = unix_seconds("received_at") * (2 * math.pi / _SECONDS_PER_DAY)
    features = array(
        log1p("n_words"),
        1 / (1 + col("n_words")),
        log1p(postings_per_doc),
        postings_per_doc / (1 + col("n_words")),
        log1p(n_postings),
        sin(phase),
        cos(phase),
    )
    return enriched.select(
        "request_id",
        "latency_ms",
        log1p(greatest("latency_ms", lit(0))).alias("label"),
        array_to_vector(features).alias("features"),
    )


def predict_latency(
    model: LinearRegressionModel,
    examples: DataFrame,
    budget_ms: int = LATENCY_BUDGET_MS,
) -> DataFrame:
    """Add ``predicted_ms`` and a ``slow`` flag for predictions that exceed ``budget_ms``."""
    predicted_ms = F.round(_clamp(expm1("prediction"), _MAX_LATENCY_MS), _DECIMALS)
    predictions = model.transform(examples).withColumn("predicted_ms", predicted_ms)
    return predictions.withColumn("slow", col("predicted_ms") > budget_ms)


def _clamp(value: Column, upper_bound: float) -> Column:
    return least(greatest(value, lit(0.0)), lit(float(upper_bound)))
