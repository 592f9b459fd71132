"""Purge pages that may no longer be crawled from the page store and the index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from sitesift.functions.urls import is_web_url
from sitesift.limits import CRAWLER_NAME
from sitesift.operators.recrawl import next_page_numbers
from sitesift.operators.robots import (
    check_robots,
    parse_robots_rules,
    compile_robots_rules,
)
from sitesift.operators.visits import start_urls
from sitesift.plans.indexing import update_index, write_domains
from sitesift.scaling import Measured, lookup_join, measure
from sitesift.sources.store import Snapshot, Store


def purge_barred_pages(
    page_store: Store,
    index_store: Store,
    sites: DataFrame,
    robots_files: DataFrame,
    crawler: str = CRAWLER_NAME,
) -> tuple[Snapshot, Snapshot]:
    """Delete pages whose host is not in ``sites`` or whose URL robots.txt now disallows.

    Deleted pages are logged with a ``reason`` in the page store's ``removed`` table. The index is
    published with a domain report covering exactly the listed hosts. Each store is checked
    independently, so an interrupted job is safe to rerun. Returns the new snapshots of the page
    store and the index.
    """
    hosts = measure(
        start_urls(sites).select("host", lit(True).alias("listed")).distinct()
    )
    robots_rules = compile_robots_rules(parse_robots_rules(robots_files, crawler))
    pages_draft = page_store.open().amend()
    index_draft = index_store.open().amend()

    # Purge the index first, since that is where these pages are visible to users.
    docs = index_draft.read("docs")
    if not (to_purge := measure(find_pages_to_purge(docs, hosts, robots_rules))).empty:
        update_index(index_draft, docs.limit(0), removed=to_purge.rows, report=False)
    write_domains(index_draft, hosts.rows)
    index_snapshot = index_draft.publish()

    to_purge = measure(
        find_pages_to_purge(pages_draft.read("pages"), hosts, robots_rules)
    )
    if "page_no" in pages_draft.read("pages").columns:
        numbers = next_page_numbers(
            pages_draft.read("pages"), pages_draft.read_if_present("numbers")
        )
        pages_draft.write("numbers", numbers)
    pages_draft.delete("pages", to_purge.ids("doc_id"))
    pages_draft.append("removed", to_purge.rows)
    return pages_draft.publish(), index_snapshot


def find_pages_to_purge(
    pages: DataFrame, hosts: Measured, robots_rules: Measured
) -> DataFrame:
    """Return ``doc_id, host, url, reason`` for pages that are ``unlisted``, else ``disallowed``."""
    checked = check_robots(pages.select("doc_id", "host", "url"), robots_rules)
    is_disallowed = is_web_url(col("url")) & ~col("allowed")
    reason = when(col("listed").isNull(), "unlisted").when(is_disallowed, "disallowed")
    classified = lookup_join(checked, hosts, ["host"], "left").withColumn(
        "reason", reason
    )
    return classified.select("doc_id", "host", "url", "reason").dropna(subset="reason")


def get_purge_outcomes(pages: Snapshot, index: Snapshot) -> DataFrame:
    """Return each retained or removed page with its ``outcome`` and remaining ``n_postings``."""
    retained = pages.read("pages").select(
        "doc_id", "host", "url", lit("kept").alias("outcome")
    )
    counts = (
        index.read("postings").groupBy("doc_id").agg(count("*").alias("n_postings"))
    )
    return (
        retained.union(pages.read("removed"))
        .join(counts, "doc_id", "left")
        .fillna(0, "n_postings")
    )
