"""Parsing of the front end's request log, and reports on search traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    lit,
    pmod,
    size,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from sitesift.functions.expressions import expand_struct, let
from sitesift.functions.forms import parse_query_params
from sitesift.functions.text import words
from sitesift.functions.tokens import tokens
from sitesift.limits import LATENCY_BUDGET_MS
from sitesift.operators.index import Index
from sitesift.operators.matching import queries_with_hits
from sitesift.scaling import materialize

# Query parameter names used by the front end's form.
QUERY_KEY = "query"
REPORT_KEY = "show_indexed_domains"

_MICROS_PER_HOUR = 3_600_000_000


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and extract ``action``, search ``text`` and malformed ``bad_pairs``.

    The action is ``domains`` if the report is requested, ``search`` if the text is non-empty,
    and ``form`` otherwise. Multiple query values are joined with spaces.
    """

    def extract_fields(pairs: Column) -> Column:
        text = array_join(
            F.filter(pairs, lambda pair: pair["key"] == QUERY_KEY)["value"], " "
        )
        action = (
            when(array_contains(pairs["key"], REPORT_KEY), "domains")
            .when(text != "", "search")
            .otherwise("form")
        )
        bad_pairs = F.filter(pairs, lambda pair: pair["key"].isNull())["raw"]
        return struct(
            action.alias("action"), text.alias("text"), bad_pairs.alias("bad_pairs")
        )

    parsed_fields = expand_struct(
        let(parse_query_params(col("raw_query")), extract_fields)
    )
    return (
        requests.dropDuplicates(["request_id"])
        .select("*", parsed_fields)
        .drop("raw_query")
    )


def filter_search_requests(parsed_requests: DataFrame) -> DataFrame:
    """Return the requests whose action is ``search``."""
    return parsed_requests.where(col("action") == "search")


def deduplicate_queries(search_requests: DataFrame, *aggregations: Column) -> DataFrame:
    """Return one ``query_id, text`` row per distinct text, so repeated queries run only once."""
    return search_requests.groupBy("text").agg(
        F.min("request_id").alias("query_id"), *aggregations
    )


def zero_result_queries(index: Index, search_requests: DataFrame) -> DataFrame:
    """Return the queries with no results, with request counts and first and last seen times."""
    queries = materialize(
        deduplicate_queries(
            search_requests,
            count("*").alias("n_requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    unmatched = queries.join(queries_with_hits(index, queries), "query_id", "left_anti")
    return unmatched.drop("query_id").withColumn("n_tokens", size(tokens("text")))


def latency_report(
    search_requests: DataFrame, budget_ms: int = LATENCY_BUDGET_MS
) -> DataFrame:
    """Aggregate latency by ``n_words``, with exact percentiles from a histogram of 1 ms buckets."""
    latency = col("latency_ms")
    frequency = col("n")
    histogram = (
        search_requests.where(latency.isNotNull())
        .groupBy(size(words("text")).alias("n_words"), latency)
        .agg(count("*").alias("n"))
    )
    window = Window.partitionBy("n_words")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(frequency).over(window.orderBy(latency)),
            "total": F.sum(frequency).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("up_to") * 100 >= col("total") * percent
        return F.min(when(reaches_percentile, latency)).alias(f"p{percent}_ms")

    return cumulative.groupBy("n_words").agg(
        F.sum(frequency).alias("n_requests"),
        F.sum(when(latency > budget_ms, frequency).otherwise(0)).alias("n_over_budget"),
        percentile(50),
        percentile(95),
        F.max(latency).alias("max_ms"),
    )


def hourly_load(
    parsed_requests: DataFrame, budget_ms: int = LATENCY_BUDGET_MS
) -> DataFrame:
    """Aggregate requests, searches and search latency by UTC hour, in any session time zone."""
    micros = unix_micros("received_at")
    hour_start = timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))
    is_search = col("action") == "search"
    latency = when(is_search, col("latency_ms"))
    return merge_hourly_load(
        parsed_requests.select(
            hour_start.alias("hour_start"),
            lit(1).alias("n_requests"),
            is_search.cast("int").alias("n_searches"),
            when(latency > budget_ms, 1).otherwise(0).alias("n_over_budget"),
            latency.isNotNull().cast("int").alias("n_timed"),
            latency.alias("total_ms"),
            latency.alias("max_ms"),
        )
    )


def merge_hourly_load(parts: DataFrame) -> DataFrame:
    """Merge partial ``hourly_load`` aggregates into one row per hour."""
    sum_columns = "n_requests", "n_searches", "n_over_budget", "n_timed", "total_ms"
    return (
        parts.groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("max_ms").alias("max_ms"),
        )
        .withColumn("mean_ms", try_divide("total_ms", "n_timed"))
    )
