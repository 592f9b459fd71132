"""Test that approximate queries stay within their documented error bounds."""

import pytest

from sitesift.operators import sketches
from sitesift.queries import estimates
from tests.brute_force import BruteForce
from tests.brute_force.common import group_rows, host_of
from tests.brute_force.corpus import terms
from tests.brute_force.indexing import BYTE_LIMITS
from tests.helpers import collect_rows


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def exact(request):
    return BruteForce(request.getfixturevalue(request.param))


def test_approx_frontier_is_distinct_subset_with_high_recall(spark, exact):
    actual = collect_rows(estimates.approx_frontier(spark, exact.data_dir))
    frontier = {row[:2] for row in exact.next_frontier()}
    assert set(actual) <= frontier and len(actual) == len(set(actual)) >= 0.99 * len(
        frontier
    )


def test_visited_filter_is_compact_with_low_false_positive_rate(spark):
    urls = spark.range(100_000).selectExpr("id", "'http://a.test/' || id AS url")
    n_blocks = sketches.required_filter_blocks(50_000)
    blocks = sketches.build_visited_filter(urls.where("id < 50000"), n_blocks)
    assert blocks.count() * len(blocks.columns) * 8 <= 4 * 50_000
    unvisited_stats = sketches.filter_definitely_unvisited(
        urls, blocks, n_blocks
    ).selectExpr("min(id)", "count(*)")
    min_id, n_unvisited = unvisited_stats.first()
    assert min_id >= 50_000 and n_unvisited >= 49_900


def test_approx_vocabulary_size_within_error_bounds(spark, exact):
    pages = exact.table("page_records")
    groups = {("host", host): rows for host, rows in group_rows(pages, host_of).items()}
    groups["all", ""] = pages
    rows = collect_rows(estimates.approx_host_vocabulary(spark, exact.data_dir))
    for scope, host, n_docs, n_terms in rows:
        docs = groups.pop((scope, host))
        vocabulary = {
            term for doc in docs for term in terms(doc.title) + terms(doc.body)
        }
        assert (n_docs, n_terms) == (
            len(docs),
            pytest.approx(len(vocabulary), rel=0.03),
        )
    assert not groups


def test_approx_frequent_terms_within_error_bounds(spark, exact):
    totals = exact.corpus().totals
    counts = {row[:2]: row[3] for row in exact.term_stats()}
    rows = collect_rows(estimates.approx_frequent_terms(spark, exact.data_dir))
    for field, term, estimate, total in rows:
        assert total == totals[field]
        assert (
            0.0009 * total
            <= estimate
            <= counts.pop((field, term))
            <= estimate + 0.0001 * total
        )
    assert all(count < 0.001 * totals[field] for (field, _), count in counts.items())


def test_approx_size_quantiles_within_error_bounds(spark, exact):
    pages_by_host = group_rows(exact.table("page_records"), host_of)
    rows = collect_rows(estimates.approx_size_quantiles(spark, exact.data_dir))
    assert len(rows) == 2 * len(pages_by_host)
    for host, field, n, max_size, n_over_limit, *quantiles in rows:
        sizes = [
            len((getattr(page, field) or "").encode()) for page in pages_by_host[host]
        ]
        assert (n, max_size, n_over_limit) == (
            len(sizes),
            max(sizes),
            sum(s > BYTE_LIMITS[field] for s in sizes),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sizes
            assert sum(size <= value for size in sizes) >= (probability - 0.001) * n
            assert sum(size < value for size in sizes) <= (probability + 0.001) * n
