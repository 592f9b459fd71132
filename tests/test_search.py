import json
import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from sitesift.functions.bm25 import Bm25
from sitesift.operators import ranking
from sitesift.operators.boolean import add_clause_levels, find_clause_problems
from sitesift.operators.index import ScannedIndex
from sitesift.operators.matching import match_text, word_slots
from sitesift.operators.pruning import mark_non_essential_words, pruned_top_k
from sitesift.operators.requests import deduplicate_queries
from sitesift.operators.structured import (
    clauses_from_parsed_queries,
    parse_queries,
    search_typed,
)
from sitesift.operators.top import top_k
from sitesift.plans.indexing import DOMAIN_REPORT_FILE, build_index, index_from_snapshot
from sitesift.plans.searching import search_index, serve_requests
from sitesift.queries import inputs
from sitesift.scaling import ROWS_PER_TASK_SETTING
from sitesift.sources.tables import SCHEMAS, load_table
from tests.brute_force.corpus import rank_hits
from tests.brute_force.syntax import ParsedQuery
from tests.helpers import assert_same_rows, collect_rows, settings

TEXTS = [
    ("C fopen", "fopen opens a file in C"),
    ("Python open", "open a file then read the file"),
    ("C++ streams", "streams replace fopen and fopen_s"),
    ("", ""),
]

# Expected {doc_id: score} for each typed query, calculated by hand from the BM25 formula.
TYPED_QUERY_SCORES = {
    "c fopen": {1: 3.382200, 3: 1.497368},
    "fopen_s AND ?": {3: 1.712735},
    "? AND !": {},
    "c OR (fopen": {1: 3.382200, 3: 1.497368},
    "fopen_s": {3: 1.712735},
    "fopen::s": {3: 1.712735},
    "title:c": {1: 0.609970, 3: 0.609970},
    "title:(c file)": {1: 0.609970, 3: 0.609970},
    '"a file"': {1: 1.251557, 2: 1.161265},
    'title:"python': {},
    '-"python': {2: 1.059496},
    "fopen AND file": {1: 2.311053},
    "fopen AND file AND ?": {1: 2.311053},
    "+fopen file": {1: 2.311053, 3: 0.887398},
    "fopen -file": {3: 0.887398},
    "fopen AND NOT file": {3: 0.887398},
    "fopen AND (-file)": {3: 0.887398},
    "fopen file^3": {1: 3.562611, 2: 2.523096, 3: 0.887398},
    "(fopen AND file)^2": {1: 4.622106},
    "fopen_s OR fopen AND file": {1: 2.311053, 3: 1.712735},
    "fopen AND (zzz OR file)": {1: 2.311053},
    '"file a"': {},
    '"file a"~2': {1: 1.251557, 2: 1.161265},
    '"a fi"*': {1: 1, 2: 1},
    "title:[O TO q}": {2: 1},
    "title:{python TO *]": {3: 1},
    "title: IN [Python streams]": {2: 1, 3: 1},
    'url:"http://a.test/2"': {2: 1.203973},
    "*": {1: 1, 2: 1, 3: 1, 4: 1},
    "* -file": {3: 1, 4: 1},
    "-file": {},
    "zzz": {},
    ") AND": {3: 1.086956},
}


def make_scanned_index(spark, texts):
    rows = [
        (n, "a.test", f"http://a.test/{n}", *text) for n, text in enumerate(texts, 1)
    ]
    return ScannedIndex(spark.createDataFrame(rows, SCHEMAS["page_records"]))


def make_queries_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMAS["saved_queries"])


@pytest.mark.parametrize("stored", [False, True])
def test_typed_queries_return_expected_scores(spark, store, stored):
    index = make_scanned_index(spark, TEXTS)
    index = index_from_snapshot(build_index(index.docs, store)) if stored else index
    results = search_typed(index, make_queries_df(spark, TYPED_QUERY_SCORES))
    actual_scores = defaultdict(dict)
    for query_id, doc_id, score in collect_rows(
        results.select("query_id", "doc_id", "score")
    ):
        actual_scores[query_id][doc_id] = score
    for query_id, (text, expected_scores) in enumerate(TYPED_QUERY_SCORES.items()):
        assert actual_scores[query_id] == pytest.approx(expected_scores, abs=2e-6), text


def test_prefix_expansion_limit_is_configurable(spark):
    index = make_scanned_index(spark, [("", f"a s{n:02}") for n in range(60)])
    assert (
        search_typed(
            index, make_queries_df(spark, ['"a s"*']), k=99, expansions=None
        ).count()
        == 60
    )


def test_random_queries_match_reference_verdicts_and_produce_valid_clauses(spark):
    rng = random.Random(1)
    fragments = [
        *'()[]{}"+-*^~:\\.2aaa\x1c\xa0     ',
        "AND",
        "OR",
        "NOT ",
        " TO ",
        "IN",
    ]
    fragments += [
        "title:",
        "b:",
        "url: IN [",
        "body:[a TO ",
        '"a b"',
        " (a b)",
        "^1.5",
        "a]",
    ]
    texts = ["".join(rng.choices(fragments, k=1 + n % 8)) for n in range(20_000)]
    parsed = parse_queries(make_queries_df(spark, texts)).cache()
    assert_same_rows(
        parsed.select("text", "verdict"), [(t, ParsedQuery(t).verdict) for t in texts]
    )
    nested_query = spark.createDataFrame(
        [(-1, "(" * 1_500 + "a" + ")" * 1_500)], SCHEMAS["typed_queries"]
    )
    clauses = clauses_from_parsed_queries(parsed.union(parse_queries(nested_query)))
    clauses_with_levels = add_clause_levels(
        clauses.withColumnRenamed("level", "read_level")
    )
    assert find_clause_problems(clauses).isEmpty()
    assert clauses_with_levels.where("NOT level <=> read_level").isEmpty()


def test_single_query_search_matches_brute_force(spark, odd_dir, expected, store):
    build_index(load_table(spark, odd_dir, "page_records"), store)
    for text in (text for _, text in expected.queries() if text is not None):
        expected_rows = [(0, *result) for result in expected.corpus().search(text)]
        assert_same_rows(search_index(store, text), expected_rows)


def test_or_operator_is_not_treated_as_search_term(spark):
    index = make_scanned_index(spark, [("", "this or that"), ("", "walrus")])
    results = search_typed(index, make_queries_df(spark, ["walrus OR seal"]))
    assert collect_rows(results.select("doc_id")) == [(2,)]


def test_snippets_are_highlighted_escaped_and_truncated(spark):
    expected_snippets = {
        "fopen opens a file in C": "<b>fopen</b> opens a file in <b>C</b>",
        " \n'a' < b & \"fopen\".": "&#x27;a&#x27; &lt; b &amp; &quot;<b>fopen</b>",
        "x " * 100 + "fopen": "x " * 25 + "<b>fopen</b>",
        "nothing here": "",
    }
    index = make_scanned_index(spark, [("c", body) for body in expected_snippets])
    results = ranking.search(index, make_queries_df(spark, ["c fopen"]))
    assert_same_rows(
        results.select("doc_id", "body_snippet_html"),
        enumerate(expected_snippets.values(), 1),
    )


def test_bm25_parameters_and_top_k_are_configurable(spark, odd_dir, expected):
    index = inputs.build_scanned_index(spark, odd_dir)
    queries = load_table(spark, odd_dir, "saved_queries")
    expected_rows = expected.per_query(
        lambda t: rank_hits(expected.corpus().text_scores(t, k1=2, b=0.1), 3)
    )
    assert_same_rows(
        top_k(match_text(index, queries, Bm25(k1=2, b=0.1)), k=3), expected_rows
    )
    with pytest.raises(ValueError, match="BM25"):
        Bm25(b=2)


def test_pruning_falls_back_when_rare_term_has_low_score(spark):
    long_pages = [("", "walrus " + "filler " * 3_000)] * 50
    index = make_scanned_index(
        spark, long_pages + [("", "the the")] * 375 + [("", "other")] * 325
    )
    queries = make_queries_df(spark, ["the walrus", "walrus other zzz", "filler the"])
    exhaustive_hits = collect_rows(top_k(match_text(index, queries)))
    assert all(
        doc_id > 20 for query_id, _, doc_id, _ in exhaustive_hits if query_id == 0
    )
    slots = word_slots(queries)
    index = index.narrow(slots.rows)
    assert_same_rows(
        pruned_top_k(index, mark_non_essential_words(index, slots)), exhaustive_hits
    )


def test_large_search_uses_pruning_and_matches_exhaustive_search(
    spark, sample_dir, monkeypatch
):
    queries = deduplicate_queries(inputs.load_search_requests(spark, sample_dir))
    slots = word_slots(queries)
    index = inputs.build_scanned_index(spark, sample_dir).narrow(slots.rows)
    exhaustive_hits = collect_rows(top_k(match_text(index, queries), 3))
    spy = Mock(wraps=pruned_top_k)
    monkeypatch.setattr("sitesift.operators.pruning.pruned_top_k", spy)
    with settings(spark, {ROWS_PER_TASK_SETTING: "2000"}):
        assert_same_rows(ranking.search_top_k(index, queries, k=3), exhaustive_hits)
    assert spy.called


def test_exact_lengths_break_ties_between_similar_length_pages(spark):
    index = make_scanned_index(spark, [("", "a" + " x" * 100), ("", "a" + " x" * 99)])
    for bm25, expected_doc_id in (Bm25(), 1), (Bm25(exact_lengths=True), 2):
        assert (
            top_k(match_text(index, make_queries_df(spark, ["a"]), bm25), 1)
            .first()
            .doc_id
            == expected_doc_id
        )


def test_results_json_is_compact_and_round_trips(spark):
    results = [
        (1, 2, "http://a.test/é😀", "", "<b>x</b>"),
        (1, 1, "", '"\\\t\n\x01\x7f', ""),
    ]
    results_df = spark.createDataFrame(
        results, ["query_id", "rank", *ranking.RESULT_FIELDS]
    )
    json_df = ranking.results_to_json(
        results_df, make_queries_df(spark, ["none", "two"])
    )
    expected_objects = [
        dict(zip(ranking.RESULT_FIELDS, result[2:])) for result in sorted(results)
    ]
    expected_json = json.dumps(
        expected_objects, ensure_ascii=False, separators=(",", ":")
    )
    assert_same_rows(json_df, [(0, "[]"), (1, expected_json)])
    assert_same_rows(ranking.results_from_json(json_df), results)


def test_invalid_clauses_are_reported(spark):
    rows = [
        (1, 1, None, "must", "group", None),
        (2, 1, 1, "maybe", "fuzzy", "author"),
        (3, 1, 2, "must", "all", None),
        (4, 2, 1, "must", "all", None),
        (5, 1, 5, "must", "group", None),
    ]
    columns = ["clause_id", "search_id", "parent_id", "occur", "kind", "field"]
    problems = find_clause_problems(
        add_clause_levels(spark.createDataFrame(rows, columns))
    )
    unknown_value_errors = [
        (2, f"unknown_{column}") for column in ("kind", "occur", "field")
    ]
    assert_same_rows(
        problems.drop("search_id"),
        unknown_value_errors + [(n, "disconnected") for n in (3, 4, 5)],
    )


def test_serve_requests_writes_responses_and_side_outputs(
    spark, odd_dir, expected, store
):
    build_index(
        load_table(spark, odd_dir, "page_records"), store, inputs.starts(spark, odd_dir)
    )
    snapshot = serve_requests(
        store, load_table(spark, odd_dir, "search_requests"), store.child("served")
    )
    urls = [
        (request_id, [r["url"] for r in json.loads(response_json)])
        for request_id, response_json in collect_rows(snapshot.read("responses"))
    ]
    reference_search = expected.typed_search
    assert_same_rows(
        urls,
        [
            (r.request_id, [hit[3] for hit in reference_search(r.text)])
            for r in expected.searched()
        ],
    )
    bad_pair_counts = [
        (request_id, len(pairs))
        for request_id, pairs in collect_rows(snapshot.read("unreadable"))
    ]
    assert_same_rows(
        bad_pair_counts,
        [(r.request_id, r.n_bad) for r in expected.requests() if r.n_bad],
    )
    verdicts = [
        (r.request_id, r.text, ParsedQuery(r.text).verdict) for r in expected.searched()
    ]
    assert_same_rows(
        snapshot.read("bad_syntax"), [row for row in verdicts if row[2] != "ok"]
    )
    report = json.loads(store.files.read_text(snapshot.attachment(DOMAIN_REPORT_FILE)))
    assert len(report) == len(expected.domain_stats())
