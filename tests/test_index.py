from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from sitesift.operators import index as indexes
from sitesift.operators.clauses import match_clauses
from sitesift.operators.matching import match_text
from sitesift.operators.structured import clauses_from_parsed_queries, parse_queries
from sitesift.plans import indexing
from sitesift.plans.searching import to_queries_df, search_index
from sitesift.queries import inputs
from sitesift.sources.store import NothingPublished
from sitesift.sources.tables import load_table
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    settings,
    stop_here,
    write_table,
)

TABLES = "docs", "postings", "term_stats", "field_stats", "domain_stats"


def test_open_index_is_pinned_to_snapshot_and_cacheable(
    spark, odd_dir, expected, store
):
    pages = load_table(spark, odd_dir, "page_records")
    pinned_index = indexing.index_from_snapshot(indexing.build_index(pages, store))
    indexing.build_index(pages.limit(0), store)
    with pinned_index.cached() as index:
        for text in ("walrus", "+walrus"):
            results = search_index(index, text, syntax=True)
            assert "InMemoryTableScan" in get_executed_plan(results)
            assert_same_rows(
                results.drop("query_id"), expected.corpus().search("walrus")
            )
    assert "InMemoryTableScan" not in get_executed_plan(
        search_index(pinned_index, "walrus")
    )
    assert search_index(store, "walrus").isEmpty()


def test_interrupted_rebuild_preserves_previous_index(
    spark, odd_dir, expected, store, monkeypatch
):
    with pytest.raises(NothingPublished):
        search_index(store, "walrus")
    pages = load_table(spark, odd_dir, "page_records")
    indexing.build_index(pages, store)
    monkeypatch.setattr(indexing, "write_postings", stop_here)
    with pytest.raises(InterruptedError):
        indexing.build_index(pages.limit(1), store)
    results = search_index(store, "walrus").drop("query_id")
    assert_same_rows(results, expected.corpus().search("walrus"))


def test_stored_index_search_pushes_down_filters_and_prunes_columns(
    spark, odd_dir, store
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index = indexing.index_from_snapshot(
            indexing.build_index(inputs.load_pages(spark, odd_dir), store)
        )
    tables = (
        pq.read_table(urlparse(file).path)
        for file in sorted(index.postings.inputFiles())
    )
    terms_per_file = [table["term"].to_pylist() for table in tables]
    assert len(terms_per_file) > 1 and all(
        a <= b for a, b in pairwise(sum(terms_per_file, []))
    )

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scoring_plan = get_executed_plan(
            match_text(index, to_queries_df(spark, "walrus"))
        )
        assert (
            "EqualTo(term,walrus)" in scoring_plan and "positions" not in scoring_plan
        )
        assert scoring_plan.count("Exchange hashpartitioning") == 1
        assert "In(doc_id" in get_executed_plan(search_index(store, "walrus"))
        range_queries = parse_queries(
            to_queries_df(spark, "title:[walk TO wam] body:[walk TO wam]")
        )
        range_hits = match_clauses(index, clauses_from_parsed_queries(range_queries))
        assert (
            "GreaterThanOrEqual(term,walk)" in get_executed_plan(range_hits)
            and range_hits.count() == 2
        )


def test_match_text_handles_terms_exceeding_pushdown_limits(
    spark, odd_dir, expected, monkeypatch
):
    monkeypatch.setattr(indexes, "MAX_SCANNED_TERMS", 2)
    monkeypatch.setattr(indexes, "MAX_PUSHED_VALUES", 2)
    hits = match_text(
        inputs.build_scanned_index(spark, odd_dir),
        load_table(spark, odd_dir, "saved_queries"),
    )
    assert_same_rows(hits, expected.match_text())
