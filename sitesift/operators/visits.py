"""Deduplicate a fetch log into visits, and extract pages from those visits.

All filtering decisions are made on narrow rows. A response is parsed in the task that reads it,
so only its text or links are ever shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    first,
    lit,
    min_by,
    struct,
    when,
)

from sitesift.functions.expressions import built_once, expand_struct
from sitesift.functions.pages import page_text, response_bytes, response_verdict
from sitesift.functions.urls import canonical_url
from sitesift.limits import MAX_VISITS_PER_HOST
from sitesift.operators.id_filter import prefilter_by_ids
from sitesift.operators.numbering import number_rows
from sitesift.scaling import Measured, unskewed_lookup_join, materialize, measure

# Possible outcomes of a fetch, in order of precedence.
OUTCOMES = (
    "bad_url",
    "failed",
    "blocked",
    "repeat",
    "over_budget",
    "too_short",
    "not_html",
    "stored",
)
TRIAGE_COLUMNS = ["fetch_id", "raw_url", "url", "host", "status", "verdict"]
_PAGES_PER_PART = 20_000
_MAX_SPLIT_HOSTS = 100_000

# Parses a response's bytes into ``struct<title, body>``.
Extractor = Callable[[Column], Column]


def normalize_urls(df: DataFrame, column: str = "url") -> DataFrame:
    """Rename ``column`` to ``raw_url`` and add canonical ``url`` and ``host`` (null if invalid)."""
    return df.withColumnRenamed(column, "raw_url").select("*", _canonicalize_raw_url())


@built_once
def _canonicalize_raw_url() -> Column:
    return expand_struct(canonical_url(col("raw_url")))


def site_urls(sites: DataFrame) -> DataFrame:
    """Return each seed list entry with its canonical ``url`` and ``host`` (null if invalid)."""
    with_urls = sites.select("site", concat(lit("https://"), "site").alias("url"))
    return normalize_urls(with_urls).drop("raw_url")


def start_urls(sites: DataFrame) -> DataFrame:
    """Return each distinct seed ``url, host``, with its count in the list as ``n_entries``."""
    valid = site_urls(sites).where(col("url").isNotNull())
    return valid.groupBy("url", "host").agg(count("*").alias("n_entries"))


def invalid_sites(sites: DataFrame) -> DataFrame:
    """Return the seed list entries with no valid URL, for the list's maintainer to review."""
    invalid = site_urls(sites).where(col("url").isNull())
    return invalid.groupBy("site").agg(count("*").alias("n_entries"))


def classify_responses(fetches: DataFrame) -> DataFrame:
    """Replace ``html`` with ``n_bytes`` and ``verdict``, and deduplicate by ``fetch_id``."""
    content = col("html")
    derived_columns = {
        "n_bytes": response_bytes(content),
        "verdict": response_verdict(content),
    }
    return (
        fetches.withColumns(derived_columns).drop("html").dropDuplicates(["fetch_id"])
    )


def build_fetch_log(fetches: DataFrame) -> DataFrame:
    """Apply ``classify_responses`` and normalize URLs. Unused columns are never computed."""
    return normalize_urls(classify_responses(fetches))


def is_successful_fetch() -> Column:
    """Return whether a fetch log row has a valid URL and a 2xx status; never null."""
    ok = col("url").isNotNull() & col("status").between(200, 299)
    return coalesce(ok, lit(False))


def first_visits(log: DataFrame) -> DataFrame:
    """Return the visited set: ``url, host, fetch_id`` of each URL's first successful fetch."""
    return (
        log.where(is_successful_fetch())
        .groupBy("url", "host")
        .agg(F.min("fetch_id").alias("fetch_id"))
    )


def visit_history(log: DataFrame) -> DataFrame:
    """Return ``first_visits`` plus ``fetched_at`` and each URL's ``n_fetches, n_spellings``."""
    return (
        log.where(is_successful_fetch())
        .groupBy("url", "host")
        .agg(
            F.min("fetch_id").alias("fetch_id"),
            min_by("fetched_at", "fetch_id").alias("fetched_at"),
            count("*").alias("n_fetches"),
            count_distinct("raw_url").alias("n_spellings"),
        )
    )


def limit_to_budget(visits: DataFrame, budget: int = MAX_VISITS_PER_HOST) -> DataFrame:
    """Keep each host's first ``budget`` visits by ``fetch_id``, with a 1-based ``visit_no``."""
    return number_rows(
        materialize(visits), "host", ["fetch_id"], "visit_no", first=budget
    )


def latest_fetches(log: DataFrame) -> DataFrame:
    """Return each URL's latest fetch as ``url, fetched_at, fetch_id, status, redirect_to``."""
    state = struct("fetched_at", "fetch_id", "status", "redirect_to")
    latest = (
        log.where(col("url").isNotNull())
        .groupBy("url")
        .agg(F.max(state).alias("state"))
    )
    return latest.select("url", "state.*")


def assign_outcomes(
    log: DataFrame, budget: int | None = MAX_VISITS_PER_HOST, keep: Column | None = None
) -> DataFrame:
    """Label each fetch log row with the first of the ``OUTCOMES`` that applies.

    ``keep`` is a predicate on the canonical ``url`` and ``host``. URLs that fail it are
    ``blocked`` and do not count against the budget; non-HTML visits do count.
    Returns the ``TRIAGE_COLUMNS`` and ``outcome``.
    """
    is_allowed = lit(True) if keep is None else coalesce(keep, lit(False))
    log = materialize(log.select(*TRIAGE_COLUMNS, is_allowed.alias("kept")))
    visits = first_visits(log.where("kept"))
    over_budget = lit(False)
    if budget is not None:
        visits = number_rows(visits, "host", ["fetch_id"], "visit_no")
        over_budget = col("visit_no") > budget
    visits = visits.select("fetch_id", over_budget.alias("over_budget"))
    outcome = outcome_column(
        col("over_budget").isNotNull(), col("kept"), col("over_budget")
    )
    return log.join(visits, "fetch_id", "left").select(*TRIAGE_COLUMNS, outcome)


def outcome_column(
    is_visit: Column, kept: Column | bool = True, over_budget: Column | bool = False
) -> Column:
    """Build the fetch log's ``outcome`` column, given which rows are visits."""
    return (
        when(col("url").isNull(), "bad_url")
        .when(~is_successful_fetch(), "failed")
        .when(~lit(kept), "blocked")
        .when(~is_visit, "repeat")
        .when(lit(over_budget), "over_budget")
        .when(col("verdict") != "html", col("verdict"))
        .otherwise("stored")
        .alias("outcome")
    )


def stored_fetches(outcomes: DataFrame) -> DataFrame:
    """Return the ``assign_outcomes`` rows that are stored as pages."""
    return outcomes.where(col("outcome") == "stored").drop("outcome")


def filter_visits(outcomes: DataFrame) -> DataFrame:
    """Return the ``assign_outcomes`` rows that count as visits, whether or not they are stored."""
    return outcomes.where(
        col("outcome").isin("over_budget", "too_short", "not_html", "stored")
    )


def dropped_fetches(outcomes: DataFrame) -> DataFrame:
    """Return the rejected ``assign_outcomes`` rows, with ``outcome`` renamed to ``reason``."""
    return outcomes.where(col("outcome") != "stored").withColumnRenamed(
        "outcome", "reason"
    )


def html_responses(fetches: DataFrame) -> DataFrame:
    """Return the fetches classified as ``html``, including duplicate rows."""
    return fetches.where(response_verdict(col("html")) == "html")


def select_html_responses(selected: Measured, fetches: DataFrame) -> DataFrame:
    """Return ``fetch_id, url, html`` for the successful HTML fetches in ``selected.fetch_id``.

    Rows are filtered in the task that reads them. The result includes duplicates and, if the ids
    are too many to broadcast, a few false positives; see ``prefilter_by_ids``.
    """
    responses = html_responses(fetches.where(col("status").between(200, 299)))
    return prefilter_by_ids(
        responses.select("fetch_id", "url", "html"), selected.ids("fetch_id")
    )


def _parse_responses(responses: DataFrame, parse: Extractor) -> DataFrame:
    parsed = responses.select("fetch_id", expand_struct(parse(col("html"))))
    return parsed.dropDuplicates(["fetch_id"])


def add_parsed_fields(
    selected: DataFrame, fetches: DataFrame, parse: Extractor
) -> DataFrame:
    """Add the fields from ``parse``. Each row must reference a distinct successful HTML fetch."""
    measured = measure(selected)
    return unskewed_lookup_join(
        _parse_responses(select_html_responses(measured, fetches), parse),
        measured,
        "fetch_id",
        "inner",
    )


def extract_text(fetches: DataFrame, extract: Extractor = page_text) -> DataFrame:
    """Extract ``fetch_id, title, body`` from each distinct HTML response, regardless of status."""
    return _parse_responses(html_responses(fetches), extract)


def to_pages(
    visits: DataFrame, fetches: DataFrame, extract: Extractor = page_text
) -> DataFrame:
    """Add ``title`` and ``body`` to visits, and rename ``fetch_id`` to ``doc_id``."""
    return add_parsed_fields(visits, fetches, extract).withColumnRenamed(
        "fetch_id", "doc_id"
    )


def extract_numbered_pages(
    visits: DataFrame,
    fetches: DataFrame,
    extract: Extractor = page_text,
    first_by: tuple[str, ...] = (),
) -> DataFrame:
    """Extract ``doc_id, host, page_no, url, title, body`` for a persisted table of HTML visits.

    Each host's pages are numbered from 0, ordered by the ``first_by`` columns (also returned) and
    then by ``doc_id``. A single shuffle of the text partitions it by host for the store (salting
    large hosts), deduplicates it, and combines it with its page number.
    """
    numbered = number_rows(visits, "host", [*first_by, "fetch_id"], "page_no", start=0)
    metadata = numbered.select("fetch_id", "host", "page_no", "url", *first_by)
    measured = measure(metadata, highest=F.max("page_no"))
    text = expand_struct(extract(col("html")))
    if measured.small:
        responses = unskewed_lookup_join(
            fetches.select("fetch_id", "html"), measured, "fetch_id", "inner"
        )
        page_rows = responses.select(*metadata.columns, text)
    else:
        texts = normalize_urls(select_html_responses(measured, fetches)).select(
            "fetch_id", "host", text
        )
        page_rows = texts.unionByName(measured.rows, allowMissingColumns=True)
    value_columns = ("page_no", "url", "title", "body", *first_by)
    return (
        _add_host_salt(page_rows, measured)
        .repartition("host", "part")
        .groupBy("host", "part", "fetch_id")
        .agg(*(first(name, ignorenulls=True).alias(name) for name in value_columns))
        .where("page_no IS NOT NULL")
        .selectExpr("fetch_id AS doc_id", "host", *value_columns)
    )


def _add_host_salt(df: DataFrame, numbered: Measured) -> DataFrame:
    """Add a salt column ``part`` that splits large hosts by a hash of ``fetch_id``.

    The first salt value is null, so those rows go to the same partition as the unsalted host.
    """
    part_size = max(_PAGES_PER_PART, numbered.metrics["n_rows"] // _MAX_SPLIT_HOSTS)
    if (numbered.metrics["highest"] or 0) < part_size:
        return df.withColumn("part", lit(None).cast("long"))
    n_parts = expr(f"1 + max(page_no) div {part_size} AS n_parts")
    skewed_hosts = (
        numbered.rows.where(f"page_no >= {part_size}").groupBy("host").agg(n_parts)
    )
    salt = expr("nullif(pmod(xxhash64(fetch_id), n_parts), 0)")
    return df.join(broadcast(skewed_hosts), "host", "left").withColumn("part", salt)


def ingest(
    fetches: DataFrame,
    budget: int = MAX_VISITS_PER_HOST,
    keep: Column | None = None,
    extract: Extractor = page_text,
) -> DataFrame:
    """Return one numbered page per HTML visit within its host's budget.

    See ``assign_outcomes`` for ``keep``.
    """
    outcomes = assign_outcomes(build_fetch_log(fetches), budget, keep)
    return extract_numbered_pages(
        materialize(stored_fetches(outcomes)), fetches, extract
    )
