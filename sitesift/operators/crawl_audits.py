"""Audit reports on crawl outcomes, content types and politeness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    least,
    lower,
    substring_index,
    trim,
    unix_micros,
)

from sitesift.functions.text import null_to_empty
from sitesift.functions.urls import file_extension
from sitesift.limits import CRAWL_DELAY_MS
from sitesift.operators.numbering import slice_groups
from sitesift.operators.robots import check_robots
from sitesift.operators.visits import OUTCOMES, is_successful_fetch
from sitesift.scaling import Measured, materialize


def crawl_funnel(outcomes: DataFrame) -> DataFrame:
    """Count ``n_fetches`` per host, plus ``n_<outcome>`` for each outcome of ``assign_outcomes``.

    Invalid URLs are counted under an empty host string.
    """
    counts = (count_if(col("outcome") == name).alias(f"n_{name}") for name in OUTCOMES)
    by_host = outcomes.groupBy(null_to_empty("host").alias("host"))
    return by_host.agg(count("*").alias("n_fetches"), *counts)


def content_type_audit(fetch_log: DataFrame) -> DataFrame:
    """Aggregate successful fetches by declared content type, file extension and detected type."""
    declared_type = lower(trim(substring_index(null_to_empty("content_type"), ";", 1)))
    type_cols = declared_type.alias("declared_type"), file_extension(col("url")).alias(
        "ending"
    )
    return (
        fetch_log.where(is_successful_fetch())
        .groupBy(*type_cols, "verdict")
        .agg(
            count("*").alias("n_fetches"),
            count_distinct("host").alias("n_hosts"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def crawl_delay_audit(
    fetch_log: DataFrame, robots: Measured, delay_ms: int = CRAWL_DELAY_MS
) -> DataFrame:
    """Count the fetches per host that violated the crawl delay or the robots.txt rules.

    Gaps between fetches are computed within each time slice of a host and then across slice
    boundaries, so a high-volume host is never sorted in a single task.
    """
    valid = fetch_log.where(col("url").isNotNull()).select(
        "host", "url", "fetched_at", "fetch_id"
    )
    checked = materialize(check_robots(valid, robots).drop("url"))
    order = ["fetched_at", "fetch_id"]
    n_delay_violations = count_if(col("gap") < delay_ms * 1_000)

    prev_ts = lag("fetched_at").over(
        Window.partitionBy("host", "rows_before").orderBy(*order)
    )
    slice_stats = (
        slice_groups(checked, "host", order)
        .withColumn("gap", unix_micros("fetched_at") - unix_micros(prev_ts))
        .groupBy("host", "rows_before")
        .agg(
            count("*").alias("n_fetches"),
            n_delay_violations.alias("n_too_soon"),
            F.min("gap").alias("min_gap_us"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count_if(~col("allowed")).alias("n_disallowed"),
        )
    )
    prev_ts = lag("last_at").over(Window.partitionBy("host").orderBy("rows_before"))
    return (
        slice_stats.withColumn("gap", unix_micros("first_at") - unix_micros(prev_ts))
        .groupBy("host")
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            (F.sum("n_too_soon") + n_delay_violations).alias("n_too_soon"),
            F.min(least("min_gap_us", "gap")).alias("min_gap_us"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_disallowed").alias("n_disallowed"),
        )
    )
