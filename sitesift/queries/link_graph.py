"""Queries for link extraction, the crawl frontier, robots.txt rules and link graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from sitesift.operators import links, robots, site_graph
from sitesift.operators.link_rank import link_rank as rank_by_links
from sitesift.plans.crawling import publish_links
from sitesift.queries import inputs
from sitesift.sources.store import Store
from sitesift.sources.tables import load_table


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from ingested pages, with canonical target URLs."""
    store = Store.scratch(spark, "links")
    return publish_links(inputs.fetches(spark, data_dir), store).read("links")


def same_host_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links the crawler follows: web links within the same host."""
    return links.same_host_links(load_table(spark, data_dir, "page_links"))


def next_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs discovered on the crawled hosts that are not yet stored."""
    stored_pages = load_table(spark, data_dir, "page_records")
    return links.next_frontier(load_table(spark, data_dir, "page_links"), stored_pages)


def robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse this crawler's allow and disallow rules from each host's robots.txt."""
    return robots.parse_robots_rules(load_table(spark, data_dir, "robots_files"))


def robots_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether robots.txt allows each frontier URL to be fetched."""
    frontier = next_frontier(spark, data_dir).select("host", "url")
    return robots.check_robots(frontier, inputs.rule_books(spark, data_dir))


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL reachable from the start sites via same-host links, with its click depth."""
    edges = same_host_links(spark, data_dir)
    return site_graph.reachable_pages(inputs.starts(spark, data_dir), edges)


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored pages no longer reachable from any start URL, which a new crawl would miss."""
    pages = load_table(spark, data_dir, "page_records")
    edges = same_host_links(spark, data_dir)
    return site_graph.orphan_pages(pages, inputs.starts(spark, data_dir), edges)


def link_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's connected components to find sections that need their own start URL."""
    return site_graph.link_islands(
        same_host_links(spark, data_dir), inputs.starts(spark, data_dir)
    )


def link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every known URL to prioritize crawling and retention."""
    return rank_by_links(load_table(spark, data_dir, "page_links"))


def prioritized_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each host's allowed frontier URLs by PageRank to make the best use of its budget."""
    allowed_urls = robots_filter(spark, data_dir).where("allowed")
    return links.prioritize_frontier(allowed_urls, link_rank(spark, data_dir))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final URL, or flag it as a loop."""
    return links.resolve_redirects(inputs.load_fetch_log(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets whose latest fetch failed and count the pages still linking to them."""
    fetch_log = inputs.load_fetch_log(spark, data_dir)
    return links.broken_links(load_table(spark, data_dir, "page_links"), fetch_log)


def unlisted_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for the start list: unlisted hosts that crawled pages link to."""
    return links.unlisted_hosts(
        load_table(spark, data_dir, "page_links"), inputs.starts(spark, data_dir)
    )
