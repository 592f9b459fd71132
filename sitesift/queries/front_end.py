"""Queries that serve and analyze the front end's request log."""

from pyspark.sql import DataFrame, SparkSession

from sitesift.operators import requests, spelling, structured
from sitesift.operators.postings import term_stats
from sitesift.plans import searching
from sitesift.plans.indexing import build_index
from sitesift.queries import inputs
from sitesift.scaling import union_all
from sitesift.sources.store import Store
from sitesift.sources.tables import load_table


def assemble_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw request into its action and query text."""
    parsed = requests.parse_requests(
        load_table(spark, data_dir, "search_requests", spread=True)
    )
    return parsed.selectExpr(
        "request_id", "action", "text", "size(bad_pairs) AS n_bad_pairs"
    )


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to each request with ranked results, the domain report or the empty search form."""
    index_store = Store.scratch(spark, "index")
    output = Store.scratch(spark, "answers")
    build_index(
        inputs.load_pages(spark, data_dir),
        index_store,
        listed=inputs.starts(spark, data_dir),
    )
    request_log = load_table(spark, data_dir, "search_requests", spread=True)
    return searching.serve_requests(index_store, request_log, output).read("answers")


def check_query_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the syntax of each saved, typed or logged query and count its occurrences."""
    tables = [
        load_table(spark, data_dir, table)
        for table in ("saved_queries", "typed_queries")
    ]
    query_texts = [
        df.select("text")
        for df in (*tables, inputs.load_search_requests(spark, data_dir))
    ]
    return structured.syntax_report(union_all(query_texts))


def zero_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged searches that return no results."""
    index = inputs.build_scanned_index(spark, data_dir)
    return requests.zero_result_queries(
        index, inputs.load_search_requests(spark, data_dir)
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an indexed term for each out-of-vocabulary query term."""
    dictionary = term_stats(inputs.load_pages(spark, data_dir))
    return spelling.spelling_suggestions(
        dictionary, inputs.load_search_requests(spark, data_dir)
    )


def latency_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency by query length and how often it exceeds the latency budget."""
    return requests.latency_report(inputs.load_search_requests(spark, data_dir))
