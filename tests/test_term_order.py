"""Tests that all postings are sorted by term into balanced partitions without materialization."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from sitesift.operators.postings import posting_blocks, unpack
from sitesift.operators.term_order import postings_by_term
from sitesift.session import get_shuffle_partitions
from tests.helpers import get_executed_plan, collect_rows


def make_docs_df(spark, n_docs):
    """Create documents with IDs centered on zero and one term accounting for half the postings."""
    rare_term_expr = (
        "concat(array('a', 'mid', 'z', 'é', '語')[pmod(id, 5)], pmod(id, 997))"
    )
    ids = spark.range(-n_docs // 2, n_docs // 2)
    return ids.selectExpr(
        "id AS doc_id", "'' AS title", f"concat('mid ', {rare_term_expr}) AS body"
    )


def test_range_partitions_are_sorted_and_balanced_despite_term_skew(spark):
    postings = postings_by_term(make_docs_df(spark, 100_000))
    assert (
        "ExistingRDD" not in get_executed_plan(postings)
        and get_executed_plan(postings).count("MapInArrow") == 1
    )

    rows = collect_rows(postings.select("term", "doc_id", spark_partition_id()))
    terms, _, partition_ids = zip(*rows)
    assert len({row[:2] for row in rows}) == len(rows) == 200_000 and list(
        terms
    ) == sorted(terms)
    assert [doc_id for term, doc_id, _ in rows if term == "mid"] == list(
        range(-50_000, 50_000)
    )
    assert max(Counter(partition_ids).values()) < 1.25 * len(
        rows
    ) / get_shuffle_partitions(spark)


def test_input_too_small_to_sample_uses_single_partition(spark):
    for docs in (make_docs_df(spark, 0), make_docs_df(spark, 6)):
        postings = postings_by_term(docs)
        assert sorted(collect_rows(postings)) == sorted(
            collect_rows(unpack(posting_blocks(docs)))
        )
        assert postings.where(spark_partition_id() > 0).isEmpty()
