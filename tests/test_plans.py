"""Tests for the execution cost of expensive jobs: text scan counts and shuffled data."""

import re
from contextlib import nullcontext

import pytest
from pyspark.sql.functions import udf

from sitesift.operators import link_rank, links, matching, visits
from sitesift.operators.boolean import boolean_search
from sitesift.operators.index import ScannedIndex
from sitesift.operators.ranges import covering_spans, range_candidates, range_join
from sitesift.operators.ranking import search
from sitesift.operators.structured import search_typed
from sitesift.plans.indexing import write_postings
from sitesift.scaling import materialize, measure
from sitesift.sources.tables import load_table
from tests.helpers import (
    force_large_table_plans,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    settings,
)


@pytest.fixture
def counted_pages(spark, odd_dir):
    """Return the pages and a callable that reports the number of passes over the body column."""
    pages = load_table(spark, odd_dir, "page_records")
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(body):
        read_count.add(1)
        return body

    return (
        pages.withColumn("body", count_reads("body")),
        lambda: read_count.value / pages.count(),
    )


def get_shuffled_columns(df):
    """Return the input column names of all Exchange nodes in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_writing_postings_tokenizes_once(counted_pages, store):
    pages, get_pass_count = counted_pages
    write_postings(store.rebuild(), pages)
    assert get_pass_count() == 1


def test_mixed_clauses_tokenize_once_without_broadcasts(
    spark, odd_dir, expected, counted_pages
):
    pages, get_pass_count = counted_pages
    clauses = load_table(spark, odd_dir, "query_clauses").where("search_id < 90")
    with force_large_table_plans(spark, rows_per_task=200):
        actual = collect_rows(boolean_search(ScannedIndex(pages), clauses))
    assert_same_rows(
        actual, [row[:4] for row in expected.boolean_search() if row[0] < 90]
    )
    assert get_pass_count() == 1


@pytest.mark.parametrize(
    ("answer", "table"), [(search, "saved"), (search_typed, "typed")]
)
def test_search_tokenizes_once_above_term_limit(
    spark, odd_dir, counted_pages, monkeypatch, answer, table
):
    pages, get_pass_count = counted_pages
    monkeypatch.setattr("sitesift.operators.index.MAX_SCANNED_TERMS", 3)
    answer(ScannedIndex(pages), load_table(spark, odd_dir, f"{table}_queries"))
    assert get_pass_count() == 1


@pytest.mark.parametrize("huge", [False, True])
def test_html_column_is_never_shuffled(spark, odd_dir, expected, huge):
    fetches = load_table(spark, odd_dir, "fetches")
    with force_large_table_plans(spark) if huge else nullcontext():
        stored_fetches = visits.stored_fetches(
            visits.assign_outcomes(visits.build_fetch_log(fetches))
        )
        jobs = {
            "crawl_ingest": visits.ingest(fetches),
            "extract_text": visits.extract_text(fetches),
            "extract_links": links.extract_links(stored_fetches, fetches),
        }
        assert "html" not in get_shuffled_columns(visits.build_fetch_log(fetches))
        for name, result in jobs.items():
            assert {"fetch_id", "html"} & get_shuffled_columns(result) == {"fetch_id"}
            assert_same_rows(result, getattr(expected, name)())


def test_range_join_limits_candidates_for_disjoint_url_ranges(spark, monkeypatch):
    def build_url_expr(id_expr):
        return f"format_string('http://a.test/%05d', {id_expr})"

    values = spark.range(10_000).selectExpr(f"{build_url_expr('id')} AS value")
    bounds = (
        f"{build_url_expr('10 * id')} AS lo",
        f"{build_url_expr('10 * id + 1')} AS hi",
    )
    ranges = spark.range(1_000).selectExpr(*bounds, "true AS lo_inc", "true AS hi_inc")
    assert range_candidates(values, ranges).count() <= 10_000 + 2_000
    assert 1 < len(covering_spans(ranges)) <= 64
    assert range_join(values, ranges).count() == 2_000
    monkeypatch.setattr("sitesift.operators.ranges._MOST_PIVOTS", 50)
    assert range_join(values, ranges).count() == 2_000


def test_scoring_partition_count_scales_with_task_count(spark):
    repartitioned = matching.repartition_by_document(
        spark.range(1).toDF("doc_id"), n_tasks=100_000
    )
    assert ", 100000)" in get_executed_plan(repartitioned)


def test_link_rank_shuffles_only_scores_between_iterations(spark):
    adjacency = spark.range(50).selectExpr(
        "id AS node", "0L AS row_no", "array(id) AS targets"
    )
    inflow = measure(spark.range(50).selectExpr("id AS node", "1D AS inflow"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with link_rank._inflow_joiner(
            materialize(adjacency), small=False
        ) as join_inflow:
            joined = join_inflow(inflow)
            assert len(joined.collect()) == 50
            final_plan = get_executed_plan(joined).split("\n+- == Initial Plan ==")[0]
    assert len(re.findall(r"row_no#\w+, \d+\), ENSURE_REQUIREMENTS", final_plan)) == 1
