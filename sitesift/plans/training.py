"""Training jobs: fit a model, publish it, and evaluate the published model on a holdout set."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitesift.operators import learning
from sitesift.operators.index import Index
from sitesift.operators.numbering import number_rows
from sitesift.scaling import materialize
from sitesift.sources.store import Store

# Relevance judgments are few and noisy, so regularize more than for the large request log.
RELEVANCE_PENALTY = 0.02
LATENCY_PENALTY = 0.001

_MODEL = "model"


def publish_model(model: LinearRegressionModel, store: Store) -> None:
    """Save a model as the store's next version."""
    draft = store.rebuild()
    model.save(draft.attach(_MODEL))
    draft.publish()


def load_model(store: Store) -> LinearRegressionModel:
    """Load the latest published model."""
    return LinearRegressionModel.load(store.open().attachment(_MODEL))


def train_relevance(
    index: Index, queries: DataFrame, judgments: DataFrame, store: Store
) -> DataFrame:
    """Train and publish a relevance model, then rerank the judged pages of held-out queries."""
    is_holdout = learning.is_held_out("query_id")
    examples = materialize(learning.build_relevance_examples(index, queries, judgments))
    publish_model(learning.fit_linear(examples, ~is_holdout, RELEVANCE_PENALTY), store)
    predictions = learning.predict_relevance(
        load_model(store), examples.where(is_holdout)
    )
    columns = "query_id", "doc_id", "relevance", "predicted"
    predictions = predictions.select(*columns, (-col("predicted")).alias("standing"))
    ranked = number_rows(predictions, "query_id", ["standing", "doc_id"], "rank")
    return ranked.select(*columns, col("rank").cast("int"))


def train_latency(index: Index, search_requests: DataFrame, store: Store) -> DataFrame:
    """Train and publish a latency model on timed searches, then predict on the holdout set."""
    is_holdout = learning.is_held_out("request_id")
    timed_requests = materialize(search_requests.where(col("latency_ms").isNotNull()))
    examples = materialize(learning.build_latency_examples(index, timed_requests))
    publish_model(learning.fit_linear(examples, ~is_holdout, LATENCY_PENALTY), store)
    predictions = learning.predict_latency(
        load_model(store), examples.where(is_holdout)
    )
    return predictions.select("request_id", "latency_ms", "predicted_ms", "slow")
