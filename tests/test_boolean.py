"""Test that boolean search handles any clause tree, with cost bounded by the rarest required clause."""

import random
from types import SimpleNamespace

import pytest

from sitesift.operators import boolean
from sitesift.operators.structured import clauses_from_parsed_queries, parse_queries
from sitesift.plans.indexing import build_index, index_from_snapshot
from sitesift.queries import structured_search
from sitesift.scaling import BROADCAST_BYTES_SETTING
from sitesift.sources.store import Store
from sitesift.sources.tables import SCHEMAS, load_table, table_path
from tests.brute_force import BruteForce
from tests.brute_force.corpus import rank_hits
from tests.brute_force.syntax import ParsedQuery
from tests.helpers import (
    assert_same_rows,
    count_jobs,
    get_executed_plan,
    collect_rows,
    settings,
    write_table,
)

N_DOCS = 2_000
# Each term appears in every document whose ID is a multiple of its interval.
TERM_INTERVALS = {
    "all": 1,
    "half": 2,
    "third": 3,
    "tenth": 10,
    "rare": 97,
    "rarer": 388,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    def make_body(n):
        words = [
            word for word, interval in TERM_INTERVALS.items() if n % interval == 0
        ] + [f"w{n % 1_000}"]
        return " ".join(words + ["early"] * (n < 1_500) + ["pad"] * (n % 7))

    data_dir = tmp_path_factory.mktemp("boolean")
    pages = [
        (n, "a.test", f"http://a.test/{n:04}", "", make_body(n)) for n in range(N_DOCS)
    ]
    write_table(table_path(data_dir, "page_records"), "page_records", pages)
    snapshot = build_index(
        load_table(spark, data_dir, "page_records"),
        Store(spark, str(data_dir / "index")),
    )
    return SimpleNamespace(
        folder=data_dir, index=index_from_snapshot(snapshot), exact=BruteForce(data_dir)
    )


@pytest.fixture
def tallied(monkeypatch):
    """Capture the DataFrame of clause hits aggregated in each search attempt."""
    captured_hits = []
    original_decided = boolean._decided

    def spy(hits, outlines):
        captured_hits.append(hits)
        return original_decided(hits, outlines)

    monkeypatch.setattr(boolean, "_decided", spy)
    return captured_hits


def assert_typed_query_results(spark, corpus, query_texts):
    queries = spark.createDataFrame(
        list(enumerate(query_texts)), SCHEMAS["typed_queries"]
    )
    actual = boolean.boolean_search(
        corpus.index, clauses_from_parsed_queries(parse_queries(queries))
    )
    expected_hits = (
        corpus.exact.typed_hits(ParsedQuery(text).members) for text in query_texts
    )
    assert_same_rows(
        actual,
        [(n, *hit) for n, hits in enumerate(expected_hits) for hit in rank_hits(hits)],
    )


def generate_clause_trees(rng, n_searches):
    leaves = [
        dict(kind="text", text=text)
        for text in [*TERM_INTERVALS, "early", "none", "rare half"]
    ]
    leaves += [dict(kind="all")] * 3 + [dict(kind="url", text="http://a.test/0194")]
    leaves += [dict(kind="phrase", text=text) for text in ("half third", "all rare")]
    leaves += [
        dict(kind="prefix", text="rare w"),
        dict(kind="set", terms=["w1", "third"]),
    ]
    leaves += [
        dict(kind="range", lo="w1", hi="w4"),
        dict(kind="near", text="rare all", slop=3),
    ]
    leaves += [
        dict(kind="range", field="url", lo=f"http://a.test/{n}") for n in (1, 199)
    ]
    rows = []
    for search_id in range(n_searches):
        group_ids = [None]
        for _ in range(rng.randint(1, 9)):
            clause = dict(clause_id=len(rows), search_id=search_id)
            clause["parent_id"] = rng.choice(group_ids[-2:])
            clause["occur"] = rng.choice(
                ["must", "must", "should", "should", "must_not"]
            )
            clause["boost"] = rng.choice([None, None, None, 2.0, 0.0, -0.5])
            rows.append(clause | rng.choice(leaves + [dict(kind="group")] * 9))
            group_ids += [clause["clause_id"]] * (rows[-1]["kind"] == "group")
    return rows


@pytest.mark.parametrize("mode", ["all hits", "top ten", "pruned", "wide ranges"])
def test_random_clause_trees_match_brute_force(spark, corpus, monkeypatch, mode):
    trees = generate_clause_trees(random.Random(mode), 120)
    write_table(table_path(corpus.folder, "query_clauses"), "query_clauses", trees)
    reference = BruteForce(corpus.folder)
    clauses = load_table(spark, corpus.folder, "query_clauses")
    expected_hits = {
        search_id: reference.group_hits(rows, None)
        for search_id, rows in reference.searches_by_id()
    }
    if mode == "all hits":
        expected_rows = [
            (search_id, *hit)
            for search_id, hits in expected_hits.items()
            for hit in hits.items()
        ]
        assert_same_rows(
            boolean.all_matches(corpus.index, clauses).drop("n_optional"), expected_rows
        )
        return
    if mode == "pruned":
        monkeypatch.setattr(boolean, "WORTHWHILE_TASKS", 0)
    if mode == "wide ranges":
        monkeypatch.setattr("sitesift.operators.clauses._LISTED_BYTES", 0)
    with settings(
        spark, {BROADCAST_BYTES_SETTING: "600000"} if mode == "wide ranges" else {}
    ):
        actual = collect_rows(boolean.boolean_search(corpus.index, clauses))
    assert_same_rows(
        actual,
        [(n, *hit) for n, hits in expected_hits.items() for hit in rank_hits(hits)],
    )


def test_common_clauses_are_evaluated_only_on_rare_clause_matches(
    spark, corpus, tallied
):
    query_texts = [
        "+rare +half -third",
        'all +(rare rarer) -"half third"',
        '+"all rare" +(half third)',
    ]
    assert_typed_query_results(spark, corpus, query_texts)
    (hits,) = tallied
    n_rare = len(range(0, N_DOCS, TERM_INTERVALS["rare"]))
    assert all(
        n_rows <= 3 * n_rare
        for _, n_rows in collect_rows(hits.groupBy("search_id").count())
    )
    assert set(collect_rows(hits.selectExpr("votes < 0", "score IS NULL"))) == {
        (1, 1),
        (0, 0),
    }


def test_large_match_all_batch_evaluates_only_first_documents(spark, corpus, tallied):
    assert_typed_query_results(
        spark,
        corpus,
        [f"* -w{n}" for n in range(997)] + ["* -half", "* rare -third", "*"],
    )
    (hits,) = tallied
    assert hits.count() < 1_000 * N_DOCS / 20


def test_retries_only_match_all_searches_with_too_few_results(spark, corpus, tallied):
    assert_typed_query_results(
        spark, corpus, ["* -early", "* -all", "* -half", "+rare"]
    )
    search_ids_by_attempt = [
        {row[0] for row in collect_rows(hits.select("search_id"))} for hits in tallied
    ]
    assert search_ids_by_attempt == [{0, 1, 2, 3}, {0, 1}]


def test_low_scoring_terms_do_not_generate_candidates_in_large_batches(
    spark, corpus, tallied, monkeypatch
):
    monkeypatch.setattr(boolean, "WORTHWHILE_TASKS", 0)
    assert_typed_query_results(
        spark, corpus, ['"all half"^0.1 all tenth -third', "all tenth -half"]
    )
    initial_ids, retried_ids = (
        {row[0] for row in collect_rows(hits.select("search_id"))} for hits in tallied
    )
    assert (initial_ids, retried_ids) == ({0, 1}, {1})
    assert (
        tallied[0].where("search_id = 0 AND votes > 0").count()
        <= 3 * N_DOCS // TERM_INTERVALS["tenth"]
    )


def test_job_count_is_independent_of_nesting_depth(spark, corpus):
    alternating = (
        "".join(f"({word} +" for word in list(TERM_INTERVALS) * 10) + "rare" + ")" * 60
    )
    branching = "".join(f"(w{n} (+all +" for n in range(30)) + "rare" + "))" * 30
    query_texts = [
        "(rare)^2",
        "(" * 60 + "rare" + ")" * 60 + "^2",
        alternating,
        branching,
    ]
    job_counts = [
        count_jobs(spark, lambda: assert_typed_query_results(spark, corpus, [text]))
        for text in query_texts
    ]
    assert job_counts[0] == job_counts[1] and job_counts[2] == job_counts[3]


def test_wide_range_preserves_predicate_pushdown_for_phrase_terms(
    spark, corpus, tallied, monkeypatch
):
    monkeypatch.setattr("sitesift.operators.lookups._FEW_SLOTS", 100)
    assert_typed_query_results(spark, corpus, ["body:[w1 TO w9]", '"rare rarer"'])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "In(term, [rare,rarer])" in get_executed_plan(tallied[0])


def test_batch_with_all_clause_types_runs_at_most_forty_jobs(spark, sample_dir):
    def run_search():
        assert collect_rows(structured_search.boolean_search(spark, sample_dir))

    assert count_jobs(spark, run_search) <= 40
