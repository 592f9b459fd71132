"""Approximate queries with known error bounds, for crawl and index planning."""

from pyspark.sql import DataFrame, SparkSession

from sitesift.operators import sketches
from sitesift.plans import crawling
from sitesift.queries import inputs
from sitesift.sources.store import Store
from sitesift.sources.tables import load_table


def approx_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frontier using an approximate visited-URL filter. No URL is ever repeated."""
    store = Store.scratch(spark, "visited")
    crawling.publish_visited_filter(load_table(spark, data_dir, "page_records"), store)
    return crawling.filtered_frontier(load_table(spark, data_dir, "page_links"), store)


def approx_host_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per host and overall, for sizing the term dictionary."""
    return sketches.host_vocabulary(inputs.load_pages(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each field's most frequent terms, whose long posting lists slow down queries."""
    return sketches.frequent_terms(inputs.load_pages(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate title and body size quantiles per host, for tuning the indexer's byte limits."""
    return sketches.size_quantiles(load_table(spark, data_dir, "page_records"))
