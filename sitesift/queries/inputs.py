"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from sitesift.operators import requests, robots, visits
from sitesift.operators.index import Index, ScannedIndex
from sitesift.scaling import Measured
from sitesift.sources.tables import load_table


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched responses, partitioned across all cores."""
    return load_table(spark, data_dir, "fetches", spread=True)


def load_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated fetches with canonical URLs and response classifications."""
    return visits.build_fetch_log(fetches(spark, data_dir))


def starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the start URLs."""
    return visits.start_urls(load_table(spark, data_dir, "start_sites"))


def rule_books(spark: SparkSession, data_dir: str) -> Measured:
    """Load and compile each host's robots.txt rules for URL matching."""
    return robots.compile_robots_rules(
        robots.parse_robots_rules(load_table(spark, data_dir, "robots_files"))
    )


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored pages, partitioned across all cores."""
    return load_table(spark, data_dir, "page_records", spread=True)


def build_scanned_index(spark: SparkSession, data_dir: str) -> Index:
    """Return an index of the stored pages that is computed on demand rather than written out."""
    return ScannedIndex(load_pages(spark, data_dir))


def load_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated search requests with their query text."""
    request_log = load_table(spark, data_dir, "search_requests", spread=True)
    return requests.filter_search_requests(requests.parse_requests(request_log))
