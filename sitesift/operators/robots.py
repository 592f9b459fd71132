"""Parsing of robots.txt files (RFC 9309) and filtering of URLs by their rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from sitesift.functions.expressions import evaluate_once
from sitesift.functions.urls import path_and_query
from sitesift.limits import CRAWLER_NAME
from sitesift.scaling import Measured, lookup_join, measure

_DIRECTIVE_PATTERN = r"(?is)^[ \t]*+(user-agent|allow|disallow)[ \t]*+:([^#]*)"


def parse_robots_rules(
    robots_files: DataFrame, crawler: str = CRAWLER_NAME
) -> DataFrame:
    """Return the distinct ``host, allow, pattern`` rules that apply to ``crawler``.

    Rules come from the groups with the longest user agent that is a prefix of the crawler name,
    falling back to ``*``. Each window partition is limited to the lines of a single file.
    """
    lines = robots_files.select(
        "host", posexplode(split("robots_txt", r"[\r\n]+")).alias("line_no", "line")
    )
    directives = lines.where(col("line").rlike(_DIRECTIVE_PATTERN)).select(
        "host",
        "line_no",
        lower(regexp_extract("line", _DIRECTIVE_PATTERN, 1)).alias("name"),
        btrim(regexp_extract("line", _DIRECTIVE_PATTERN, 2), lit(" \t")).alias("value"),
    )
    file_window = Window.partitionBy("host").orderBy("line_no")
    value = col("value")
    is_agent = col("name") == "user-agent"
    is_group_start = is_agent & ~lag(is_agent, default=False).over(file_window)
    matches_crawler = (value != "") & lit(crawler.lower()).startswith(lower(value))
    specificity = when(
        is_agent, when(matches_crawler, length(value)).when(value == "*", 0)
    )
    return (
        directives.withColumn("opens_group", is_group_start)
        .withColumn("group", count_if("opens_group").over(file_window))
        .withColumn(
            "closeness", F.max(specificity).over(Window.partitionBy("host", "group"))
        )
        .withColumn("closest", F.max("closeness").over(Window.partitionBy("host")))
        .where(~is_agent & (value != "") & (col("closeness") == col("closest")))
        .select("host", (col("name") == "allow").alias("allow"), value.alias("pattern"))
        .distinct()
    )


def compile_robots_rules(rules: DataFrame) -> Measured:
    """Compile rules for ``check_robots`` into one regex per host, which grows with its file.

    Each rule is an alternative, ordered longest first with allow winning ties, so the first match
    takes precedence. Only a disallow rule consumes a character.
    """
    pattern, allow = col("pattern"), col("allow")
    alternative = concat(
        lit("(?="), _pattern_to_regex(pattern), when(allow, ")").otherwise(").")
    )
    rule = struct(length(pattern), allow, alternative.alias("alternative"))
    sorted_alternatives = sort_array(collect_list(rule), asc=False)["alternative"]
    host_regex = concat(lit("(?s)^(?:"), array_join(sorted_alternatives, "|"), lit(")"))
    return measure(rules.groupBy("host").agg(host_regex.alias("book")))


def check_robots(urls: DataFrame, compiled_rules: Measured) -> DataFrame:
    """Add ``allowed`` to rows with ``host`` and ``url``, defaulting to true if no rule matches."""
    allowed = expr("coalesce(regexp_extract(path, book, 0), '') = ''")
    return (
        # A task caches only its last compiled regex, so sort by host to avoid recompiling.
        urls.sortWithinPartitions("host")
        .select("*", evaluate_once(path_and_query(col("url")), "path"))
        .transform(lookup_join, compiled_rules, ["host"], "left")
        .select(*urls.columns, allowed.alias("allowed"))
    )


def allowed_urls(urls: DataFrame, compiled_rules: Measured) -> DataFrame:
    """Return the rows that ``check_robots`` allows."""
    return check_robots(urls, compiled_rules).where("allowed").drop("allowed")


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert an untrusted robots.txt pattern to a regex safe from catastrophic backtracking.

    Each ``*`` matches lazily up to the next literal segment, inside an atomic group so that it
    is never retried.
    """
    unanchored = regexp_replace(pattern, r"\$\z", "")
    escaped = regexp_replace(unanchored, r"[\p{Punct}&&[^*/]]", r"\\$0")
    anchored = concat(escaped, when(pattern.endswith("$"), r"\z").otherwise(""))
    return regexp_replace(anchored, r"\*+([^*]*)", "(?>.*?$1)")
