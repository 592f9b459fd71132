"""Crawl queries that build the page store from the start list and the fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from sitesift.functions.pages import readable_text
from sitesift.limits import MAX_VISITS_PER_HOST, TRIAL_PAGES_PER_HOST
from sitesift.operators import crawl_audits, visits
from sitesift.plans import crawling
from sitesift.plans.page_store import (
    merge_recrawl,
    pages_with_history,
    publish_changes,
    save_pages,
)
from sitesift.queries import inputs
from sitesift.sources.store import Store
from sitesift.sources.tables import load_table, table_path

# Example blocklist: URLs with a query string, and file downloads.
BLOCKED_URLS = r"(?i)\?|\.(pdf|zip|phar)\z"


def start_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate the start URLs, reporting invalid entries separately."""
    sites = load_table(spark, data_dir, "start_sites")
    return crawling.publish_start_urls(sites, Store.scratch(spark, "starts")).read(
        "start_urls"
    )


def normalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's raw URL and the canonical form used to match equivalent URLs."""
    return inputs.load_fetch_log(spark, data_dir).select(
        "fetch_id", "raw_url", "url", "host"
    )


def dedup_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visited set: each URL's first successful fetch and its fetch count."""
    return visits.visit_history(inputs.load_fetch_log(spark, data_dir))


def visit_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits within the per-host budget, for both the full and trial crawls."""
    budgets = [MAX_VISITS_PER_HOST, TRIAL_PAGES_PER_HOST]
    first_visits = visits.first_visits(inputs.load_fetch_log(spark, data_dir))
    return (
        visits.limit_to_budget(first_visits, max(budgets))
        .withColumn("budget", explode(lit(budgets)))
        .where(col("visit_no") <= col("budget"))
        .select("budget", "fetch_id", "host", "url", col("visit_no").cast("int"))
    )


def screen_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's size and whether its leading bytes identify it as HTML."""
    classified = visits.classify_responses(load_table(spark, data_dir, "fetches"))
    return classified.select("fetch_id", "n_bytes", "verdict")


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and body text from each HTML response."""
    return visits.extract_text(inputs.fetches(spark, data_dir))


def crawl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetch log into a page store with one numbered record per HTML visit."""
    store = Store.scratch(spark, "pages")
    return crawling.ingest_fetches(inputs.fetches(spark, data_dir), store).read("pages")


def ingest_with_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetches with a URL blocklist and an extractor that strips scripts and menus."""
    snapshot = crawling.ingest_fetches(
        inputs.fetches(spark, data_dir),
        Store.scratch(spark, "pages"),
        keep=~col("url").rlike(BLOCKED_URLS),
        extract=readable_text,
    )
    return snapshot.read("pages")


def crawl_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl from the start sites and return the pages reached, with their click depth."""
    paths = (
        table_path(data_dir, table)
        for table in ("start_sites", "fetches", "robots_files")
    )
    return crawling.crawl_sites(*paths, Store.scratch(spark, "crawl")).read("pages")


def crawl_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch of URLs to fetch, each with its politeness delay."""
    snapshot = crawling.publish_fetch_list(
        load_table(spark, data_dir, "start_sites"),
        inputs.fetches(spark, data_dir),
        load_table(spark, data_dir, "robots_files"),
        Store.scratch(spark, "fetch-list"),
    )
    return snapshot.read("fetch_list")


def page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number extracted pages within each host and save them for efficient per-host reads."""
    records = load_table(spark, data_dir, "page_records")
    return save_pages(records, Store.scratch(spark, "pages")).read("pages")


def recrawl_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a recrawl into the page store and return each remaining page with its outcome."""
    store = Store.scratch(spark, "pages")
    store.publish(pages=load_table(spark, data_dir, "page_records"))
    return pages_with_history(
        merge_recrawl(load_table(spark, data_dir, "recrawl_records"), store)
    )


def detect_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes found by a new crawl and return each stored or new page's status."""
    fetches = inputs.fetches(spark, data_dir)
    pages = load_table(spark, data_dir, "page_records")
    snapshot = publish_changes(fetches, pages, Store.scratch(spark, "changes"))
    return snapshot.read("compared").drop("fetched_at")


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per host, the fetches dropped at each ingestion step and those stored."""
    outcomes = visits.assign_outcomes(inputs.load_fetch_log(spark, data_dir))
    return crawl_audits.crawl_funnel(outcomes).drop("n_blocked")


def content_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared types and file extensions with actual content to gauge blocklist savings."""
    return crawl_audits.content_type_audit(inputs.load_fetch_log(spark, data_dir))


def crawl_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compliance with the crawl delay and robots.txt rules for each host."""
    fetch_log = inputs.load_fetch_log(spark, data_dir)
    return crawl_audits.crawl_delay_audit(fetch_log, inputs.rule_books(spark, data_dir))
