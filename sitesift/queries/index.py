"""Queries that build the index tables and maintain a published index."""

from pyspark.sql import DataFrame, SparkSession

from sitesift.operators import postings
from sitesift.operators.index import domain_stats as count_domains
from sitesift.operators.recrawl import pages_after
from sitesift.plans import indexing, purging
from sitesift.plans.index_reports import dictionary_changes, field_summary
from sitesift.plans.page_store import save_pages
from sitesift.queries import inputs
from sitesift.session import run_concurrently, scratch_path
from sitesift.sources.domain_report import read_domain_report, write_domain_report
from sitesift.sources.store import Store
from sitesift.sources.tables import load_table


def tokenize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title and body, returning every token with its position."""
    return postings.tokenize(inputs.load_pages(spark, data_dir))


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the positional inverted index and write it for efficient single-term lookups."""
    draft = Store.scratch(spark, "postings").rebuild()
    indexing.write_postings(draft, inputs.load_pages(spark, data_dir))
    return draft.publish().read("postings")


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary: document frequency and occurrence count per term and field."""
    return postings.term_stats(inputs.load_pages(spark, data_dir))


def field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corpus size and average field lengths used for ranking."""
    return postings.field_stats(inputs.load_pages(spark, data_dir))


def domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per domain, including listed sites with no pages."""
    return count_domains(
        load_table(spark, data_dir, "page_records"), inputs.starts(spark, data_dir)
    )


def domain_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-domain page counts as JSON for the front end and read them back."""
    path = f"{scratch_path(spark, 'report')}/{indexing.DOMAIN_REPORT_FILE}"
    write_domain_report(domain_stats(spark, data_dir), path)
    return read_domain_report(spark, path)


def index_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index after a recrawl and summarize the old and new snapshots."""
    store = Store.scratch(spark, "index")
    pages = inputs.load_pages(spark, data_dir)
    indexing.build_index(pages, store)
    old_snapshot = store.open()
    indexing.build_index(
        pages_after(pages, load_table(spark, data_dir, "recrawl_records")), store
    )
    return field_summary(old_snapshot).union(field_summary(store.open()))


def index_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the index from a recrawl and return the terms whose counts changed."""
    store = Store.scratch(spark, "index")
    old_snapshot = indexing.build_index(inputs.load_pages(spark, data_dir), store)
    new_snapshot = indexing.apply_recrawl(
        load_table(spark, data_dir, "recrawl_records"), store
    )
    return dictionary_changes(old_snapshot, new_snapshot)


def purge_barred_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the current start list and robots.txt rules and return each stored page's outcome."""
    page_store = Store.scratch(spark, "pages")
    index_store = Store.scratch(spark, "index")
    pages = inputs.load_pages(spark, data_dir)
    run_concurrently(
        spark,
        lambda: save_pages(pages, page_store),
        lambda: indexing.build_index(pages, index_store),
    )
    rules = load_table(spark, data_dir, "start_sites"), load_table(
        spark, data_dir, "robots_files"
    )
    return purging.get_purge_outcomes(
        *purging.purge_barred_pages(page_store, index_store, *rules)
    )
