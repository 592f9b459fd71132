"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitesift.limits import MAX_VISITS_PER_HOST, TRIAL_PAGES_PER_HOST
from sitesift.plans.index_reports import domain_summary
from sitesift.plans.indexing import build_index
from sitesift.plans.page_store import pages_with_history
from sitesift.queries import inputs
from sitesift.sources.store import Store
from sitesift.sources.tables import load_table, stream_table, table_path
from sitesift.streaming import crawling, indexing, searching


def _load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, table), table)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store pages from a stream of responses, deduplicating by URL."""
    store = Store.scratch(spark, "pages")
    crawling.stream_ingest(
        _load_stream(spark, data_dir, "fetches"), store
    ).awaitTermination()
    return store.open().read("pages")


def stream_visit_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming URLs accepted and rejected per host under the full and trial budgets."""
    store = Store.scratch(spark, "budget")
    budgets = (MAX_VISITS_PER_HOST, TRIAL_PAGES_PER_HOST)
    fetches = _load_stream(spark, data_dir, "fetches")
    crawling.stream_visit_budget(fetches, store, budgets).awaitTermination()
    return crawling.get_budget_usage(store)


def stream_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fetch queue from a link stream, enqueuing each new, allowed URL exactly once."""
    store = Store.scratch(spark, "frontier")
    crawling.stream_frontier(
        _load_stream(spark, data_dir, "page_links"),
        load_table(spark, data_dir, "page_records"),
        load_table(spark, data_dir, "robots_files"),
        store,
    ).awaitTermination()
    return store.open().read("queue")


def stream_recrawl_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into the page store, handling late, duplicate and out-of-order events."""
    store = Store.scratch(spark, "pages")
    store.publish(pages=load_table(spark, data_dir, "page_records"))
    crawling.stream_recrawl(
        _load_stream(spark, data_dir, "recrawl_records"), store
    ).awaitTermination()
    return pages_with_history(store.open()).drop("outcome")


def stream_index_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index incoming record files and report indexed and rejected counts by domain."""
    store = Store.scratch(spark, "index")
    indexing.stream_index(
        _load_stream(spark, data_dir, "record_files"), store
    ).awaitTermination()
    total_tokens = (col("title_tokens") + col("body_tokens")).alias("total_tokens")
    summary = domain_summary(store.open())
    return summary.select(
        "domain", "n_rejected", "pages_indexed", total_tokens, "n_postings"
    )


def stream_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of search requests from an index that is opened once."""
    index_store = Store.scratch(spark, "index")
    store = Store.scratch(spark, "answers")
    build_index(inputs.load_pages(spark, data_dir), index_store)
    requests = _load_stream(spark, data_dir, "search_requests")
    searching.stream_search(requests, index_store, store).awaitTermination()
    return store.open().read("answers")


def stream_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each recrawled page that contains all terms of a saved query."""
    store = Store.scratch(spark, "alerts")
    queries = load_table(spark, data_dir, "saved_queries")
    changes = _load_stream(spark, data_dir, "recrawl_records")
    searching.stream_alerts(changes, queries, store).awaitTermination()
    return store.open().read("alerts")


def stream_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search traffic and latency budget violations in hourly windows."""
    store = Store.scratch(spark, "load")
    requests = _load_stream(spark, data_dir, "search_requests")
    searching.stream_hourly_load(requests, store).awaitTermination()
    columns = (
        "hour_start",
        "n_requests",
        "n_searches",
        "n_over_budget",
        "mean_ms",
        "max_ms",
    )
    return store.open().read("hours").select(*columns)
