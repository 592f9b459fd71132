"""Link extraction, link reports and crawl frontier scheduling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    struct,
    when,
)

from sitesift.functions.urls import canonical_url, url_host, is_web_url
from sitesift.limits import CRAWL_DELAY_MS, MAX_VISITS_PER_HOST
from sitesift.operators.chains import resolve_chains
from sitesift.operators.link_resolution import resolve_link_targets
from sitesift.operators.numbering import number_rows
from sitesift.operators.robots import allowed_urls
from sitesift.operators.top import score_sort_key
from sitesift.operators.visits import (
    select_html_responses,
    build_fetch_log,
    latest_fetches,
    stored_fetches,
    assign_outcomes,
    filter_visits,
)
from sitesift.scaling import (
    Measured,
    unskewed_lookup_join,
    lookup_join,
    materialize,
    measure,
)


def extract_links(sources: DataFrame, fetches: DataFrame) -> DataFrame:
    """Extract the distinct links ``src_url, dst_url, src_host, dst_host`` from visited pages.

    ``sources`` has one row per page: ``fetch_id, url, host``. Links are resolved against the
    URL as fetched, since canonicalization strips the trailing slash. Resolution runs map-side,
    so only each page's final list of targets is shuffled.
    """
    pages = measure(
        sources.selectExpr("fetch_id", "url AS src_url", "host AS src_host")
    )
    targets = resolve_link_targets(
        select_html_responses(pages, fetches)
    ).dropDuplicates(["fetch_id"])
    return (
        unskewed_lookup_join(targets, pages, "fetch_id", "inner")
        .select("src_url", explode("targets").alias("dst_url"), "src_host")
        .withColumn("dst_host", url_host(col("dst_url")))
    )


def is_same_host_link() -> Column:
    """Return whether a link is a same-host web link, the only kind the crawler follows."""
    return (col("dst_host") == col("src_host")) & is_web_url(col("dst_url"))


def same_host_links(links: DataFrame) -> DataFrame:
    """Count same-host links as ``n_links``, grouped by ``host, src_url, dst_url``."""
    internal_links = links.where(is_same_host_link()).withColumnRenamed(
        "src_host", "host"
    )
    return internal_links.groupBy("host", "src_url", "dst_url").agg(
        count("*").alias("n_links")
    )


def link_targets(links: DataFrame) -> DataFrame:
    """Return each same-host link's target ``host, url``, keeping duplicates. Supports streaming."""
    internal_links = links.where(is_same_host_link())
    return internal_links.select(
        col("src_host").alias("host"), col("dst_url").alias("url")
    )


def next_frontier(links: DataFrame, visited: DataFrame) -> DataFrame:
    """Return ``host, url, n_sources`` for the same-host link targets not in ``visited.url``."""
    targets = (
        same_host_links(links)
        .groupBy("host", col("dst_url").alias("url"))
        .agg(count("*").alias("n_sources"))
    )
    unvisited = targets.join(visited.select("url").distinct(), "url", "left_anti")
    return unvisited.select("host", "url", "n_sources")


def prioritize_frontier(frontier: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``host, url, score, priority``, numbered from 1 per host by descending PageRank."""
    scored = frontier.select("host", "url").join(ranks.select("url", "score"), "url")
    # PageRank scores shrink as the graph grows, so compare them on a log scale.
    scored = scored.withColumn("standing", score_sort_key(log("score")))
    prioritized = number_rows(
        materialize(scored), "host", ["standing", "url"], "priority"
    )
    return prioritized.select("host", "url", "score", "priority")


def schedule_fetches(
    seeds: DataFrame,
    fetches: DataFrame,
    robots: Measured,
    budget: int = MAX_VISITS_PER_HOST,
    delay_ms: int = CRAWL_DELAY_MS,
) -> DataFrame:
    """Build the next fetch schedule: ``url, host, slot, offset_ms``.

    Seed URLs and same-host link targets that have never been requested and are allowed by
    robots.txt are scheduled ``delay_ms`` apart, up to each host's remaining crawl budget.
    """
    outcomes = materialize(assign_outcomes(build_fetch_log(fetches), budget))
    discovered = link_targets(extract_links(stored_fetches(outcomes), fetches))
    requested = outcomes.where(col("url").isNotNull()).select("host", "url")
    new_urls = (
        discovered.unionByName(seeds.select("host", "url"))
        .distinct()
        .join(requested.distinct(), ["host", "url"], "left_anti")
    )
    visit_counts = (
        filter_visits(outcomes).groupBy("host").agg(count("*").alias("n_visits"))
    )
    allowed = materialize(allowed_urls(new_urls, robots))
    numbered = number_rows(allowed, "host", ["url"], "slot", start=0, first=budget)
    slot = col("slot")
    return (
        numbered.join(visit_counts, "host", "left")
        .where(slot < budget - coalesce("n_visits", lit(0)))
        .select("url", "host", slot.cast("int"), (slot * delay_ms).alias("offset_ms"))
    )


def resolve_redirects(fetch_log: DataFrame) -> DataFrame:
    """Resolve each redirecting URL to ``url, final_url, hops, final_status, loops``.

    A URL's latest fetch determines whether it redirects. For redirect loops, ``final_url``,
    ``hops`` and ``final_status`` are null.
    """
    target = when(
        col("status").between(300, 399), canonical_url(col("redirect_to"))["url"]
    )
    latest = materialize(
        latest_fetches(fetch_log).select("url", "status", target.alias("next"))
    )
    redirects = latest.where(col("next").isNotNull()).select(
        col("url").alias("node"), "next"
    )
    terminal_urls = latest.where(col("next").isNull()).select(
        col("url").alias("end"), "status"
    )
    return lookup_join(
        resolve_chains(redirects), terminal_urls, ["end"], "left"
    ).select(
        col("node").alias("url"),
        col("end").alias("final_url"),
        col("hops").cast("int"),
        col("status").alias("final_status"),
        col("end").isNull().alias("loops"),
    )


def broken_links(links: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return link targets whose latest fetch failed, with counts of referring pages and hosts."""
    is_failed = col("status").isNull() | (col("status") >= 400)
    broken_urls = (
        latest_fetches(fetch_log).where(is_failed).select("url", "status", "fetched_at")
    )
    inbound_links = links.select(col("dst_url").alias("url"), "src_url", "src_host")
    return (
        lookup_join(inbound_links, broken_urls, ["url"])
        .groupBy("url", "status", "fetched_at")
        .agg(
            count_distinct("src_url").alias("n_sources"),
            count_distinct("src_host").alias("n_source_hosts"),
        )
    )


def unlisted_hosts(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return linked hosts not in ``seeds``, with referrer counts and most-linked ``best_url``."""
    external = links.where(
        is_web_url(col("dst_url")) & (col("dst_host") != col("src_host"))
    )
    external = external.withColumnRenamed("dst_host", "host")
    sources = external.groupBy("host").agg(
        count_distinct("src_host").alias("n_source_hosts"),
        count_distinct("src_url").alias("n_source_pages"),
    )
    most_linked_url = F.min(struct(-col("n_sources"), "dst_url"))["dst_url"]
    targets = (
        external.groupBy("host", "dst_url")
        .agg(count_distinct("src_url").alias("n_sources"))
        .groupBy("host")
        .agg(count("*").alias("n_targets"), most_linked_url.alias("best_url"))
    )
    return sources.join(targets, "host").join(
        seeds.select("host").distinct(), "host", "left_anti"
    )
