"""Streaming search jobs: request processing, hourly load metrics and saved-query alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sitesift.limits import PREFIX_EXPANSIONS, RESULTS_PER_QUERY
from sitesift.operators.index import ScannedIndex
from sitesift.operators.matching import match_every_term
from sitesift.operators.ranking import fetch_stored_fields, search_top_k
from sitesift.operators.requests import (
    parse_requests,
    deduplicate_queries,
    hourly_load,
    merge_hourly_load,
    filter_search_requests,
)
from sitesift.operators.structured import search_typed
from sitesift.plans.indexing import open_index
from sitesift.scaling import lookup_join, materialize
from sitesift.sources.store import Draft, Store
from sitesift.streaming.runner import publish_batches


def stream_search(
    requests: DataFrame,
    index_store: Store,
    store: Store,
    k: int = RESULTS_PER_QUERY,
    trigger_interval: str | None = None,
    syntax: bool = False,
    expansions: int | None = PREFIX_EXPANSIONS,
) -> StreamingQuery:
    """Append each search request's results to ``answers`` once, using the index opened at startup.

    With ``syntax``, quotes, signs, brackets, etc. are parsed as operators rather than plain text.
    A prefix then expands to its first ``expansions`` matching terms, or to all of them if None.
    """
    index = open_index(index_store)

    def append_results(draft: Draft, batch_df: DataFrame) -> None:
        searches_df = filter_search_requests(parse_requests(batch_df)).select(
            "request_id", "text"
        )
        queries_df = materialize(deduplicate_queries(searches_df))
        if syntax:
            hits_df = search_typed(index, queries_df, k, expansions=expansions).join(
                queries_df, "query_id"
            )
        else:
            hits_df = fetch_stored_fields(
                index, search_top_k(index, queries_df, k).join(queries_df, "query_id")
            )
        results_df = hits_df.select("text", "rank", "doc_id", "score", "url", "title")
        draft.append(
            "answers", lookup_join(searches_df, results_df, ["text"]).drop("text")
        )

    return publish_batches(
        _deduplicate_requests(requests), store, append_results, trigger_interval
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Only the IDs are kept in streaming state."""
    return requests.dropDuplicates(["request_id"])


def stream_hourly_load(
    requests: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly load in the ``hours`` table. Late requests update their event-time hour."""

    def update_hourly_load(draft: Draft, batch_df: DataFrame) -> None:
        load_df = hourly_load(parse_requests(batch_df))
        draft.accumulate("hours", load_df, ["hour_start"], merge_hourly_load)

    return publish_batches(
        _deduplicate_requests(requests), store, update_hourly_load, trigger_interval
    )


def stream_alerts(
    changes: DataFrame,
    queries: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Record in ``alerts`` when each page first matched all terms of each saved query."""

    def aggregate_first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy("query_id", "doc_id").agg(
            F.min("first_seen").alias("first_seen")
        )

    def update_alerts(draft: Draft, batch_df: DataFrame) -> None:
        upserts_df = batch_df.where(~col("gone")).dropDuplicates(["change_id"])
        # Match each change as a separate document.
        change_index = ScannedIndex(upserts_df.withColumn("doc_id", col("change_id")))
        matches_df = match_every_term(change_index, queries).withColumnRenamed(
            "doc_id", "change_id"
        )
        crawl_times_df = upserts_df.select(
            "change_id", "doc_id", col("crawled_at").alias("first_seen")
        )
        alerts_df = aggregate_first_seen(matches_df.join(crawl_times_df, "change_id"))
        draft.accumulate(
            "alerts", alerts_df, ["query_id", "doc_id"], aggregate_first_seen
        )

    return publish_batches(changes, store, update_alerts, trigger_interval)
