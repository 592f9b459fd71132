"""Tests that large query batches match the exhaustive join's top-k without generating its rows."""

import random
from itertools import combinations

import pytest

from sitesift.operators import pruning, shards
from sitesift.operators.index import ScannedIndex
from sitesift.operators.matching import match_text
from sitesift.operators.ranking import search_top_k
from sitesift.operators.top import top_k
from sitesift.sources.tables import SCHEMAS
from tests.helpers import force_large_table_plans, assert_same_rows, collect_rows

WORDS = [f"w{n}" for n in range(24)]


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch):
    monkeypatch.setattr(pruning, "WORTHWHILE_TASKS", 0)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(shards, "HITS_PER_TASK", 2_000)
    monkeypatch.setattr(shards, "QUESTIONS_PER_TASK", 150)


def make_scanned_index(spark, pages):
    rows = [
        (doc_id, "a.test", f"http://a.test/{doc_id}", *fields)
        for doc_id, fields in pages
    ]
    return ScannedIndex(spark.createDataFrame(rows, SCHEMAS["page_records"]))


def make_queries_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMAS["saved_queries"])


def sample_words(rng, n):
    return rng.choices(
        WORDS, [1 / (1 + rank) ** 1.5 for rank in range(len(WORDS))], k=n
    )


def make_skewed_index(spark, rng):
    def generate_text(max_words):
        return " ".join(sample_words(rng, rng.randint(0, max_words)))

    return make_scanned_index(
        spark,
        enumerate(
            [(generate_text(3), generate_text(25)) for _ in range(400)] * 2, -100
        ),
    )


def count_shuffled_rows(spark, action):
    """Run an action and return the total number of shuffle records written by its stages."""
    sc = spark.sparkContext
    sc.setJobGroup(group_id := str(random.random()), "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_queries_with_shared_terms_do_not_shuffle_every_query_page_pair(spark):
    rng, n_pages = random.Random(1), 2_000
    pages = [("", " ".join(rng.sample(WORDS[:12], 6))) for _ in range(n_pages)]
    texts = [" ".join(words) for words in combinations(WORDS[:12], 3)]
    index = make_scanned_index(spark, enumerate(pages))
    queries = make_queries_df(spark, texts)

    def run_search():
        results = search_top_k(index, queries)
        assert len(collect_rows(results)) == 10 * len(texts)

    with force_large_table_plans(spark, rows_per_task=500_000):
        assert count_shuffled_rows(spark, run_search) < len(texts) * n_pages / 5


def test_free_text_top_k_matches_exhaustive_join(spark, small_tasks):
    rng = random.Random(2)
    templates = [
        "{}",
        "{} {}",
        "{} {} {} {}",
        "{}_{}",
        "{}_{}_{} {}",
        "{} none {}_none",
    ]
    texts = [rng.choice(templates).format(*sample_words(rng, 4)) for _ in range(400)]
    index = make_skewed_index(spark, rng)
    queries = make_queries_df(spark, [*texts, "none", "", None])
    assert_same_rows(
        search_top_k(index, queries, 4),
        collect_rows(top_k(match_text(index, queries), 4)),
    )


def test_top_k_with_duplicate_and_null_ids_matches_exhaustive_join(spark):
    pages = [
        (doc_id, ("", "w0 w1" if doc_id else "w0")) for doc_id in (None, -1, 0, 1, 1, 2)
    ]
    query_rows = [(None, "w0"), (1, "w1"), (1, "w0"), (2, "w1"), (2, "w1")]
    index = make_scanned_index(spark, pages)
    queries = spark.createDataFrame(query_rows, SCHEMAS["saved_queries"])
    assert_same_rows(
        search_top_k(index, queries, 3),
        collect_rows(top_k(match_text(index, queries), 3)),
    )


def test_batch_without_indexed_terms_returns_no_results(spark):
    index = make_scanned_index(spark, [(1, ("", "other"))])
    queries = make_queries_df(spark, [f"+{word}" for word in WORDS])
    assert not collect_rows(search_top_k(index, queries))
