"""The low-quality texts in these tests are synthetic."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sitesift.llm import queries, quality_voting
from sitesift.llm.decision_lists import learn_rules
from sitesift.llm.labels import training_labels
from sitesift.llm.quality_rules import (
    add_statistics,
    apply_quality_rules,
    learn_quality_rules,
)
from sitesift.llm.quality_voting import fit_quality_model, score_quality
from sitesift.sources.tables import table_path
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"
CORPUS = [
    (n, generate_text(n, 80).replace(" ", " " if n % 3 else "### ")) for n in range(120)
]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_labels_df(spark, rows):
    return training_labels(spark.createDataFrame(rows, LABELS_SCHEMA))


def held_out_accuracy(spark, sample_dir, predictions_df):
    labels_df = spark.read.parquet(table_path(sample_dir, "labels")).select(
        "doc_id", "quality"
    )
    eval_rows = [
        row
        for row in collect_rows(predictions_df.join(labels_df, "doc_id"))
        if held_out(row[0])
    ]
    correct_by_label = [
        [pred == label for _, pred, y in eval_rows if y == label] for label in (0, 1)
    ]
    return min(np.mean(correct) for correct in correct_by_label)


def test_training_labels_exclude_invalid_and_held_out_rows(spark):
    a, b, c = [n for n in range(20) if not held_out(n)][:3]
    held_out_id = next(filter(held_out, range(20)))
    rows = [
        (a, 0),
        (a, 1),
        (b, 0),
        (b, 0),
        (b, 1),
        (c, None),
        (c, 7),
        (None, 1),
        (held_out_id, 1),
    ]
    assert_same_rows(make_labels_df(spark, rows), [(a, 1), (b, 0)])


def test_knn_scores_match_brute_force(spark):
    docs_df = make_docs_df(spark, CORPUS + EDGE_CASE_ROWS, "score", "vector", "label")
    labels_df = make_labels_df(
        spark, [(n, random.Random(n).randrange(2)) for n in range(-8, 200)]
    )
    model = fit_quality_model(docs_df, labels_df, max_references=50)
    assert 45 <= len(model.labels) <= 50

    def compute_score(text):
        vector = quality_voting._embed(pa.array([text or ""]), model.projection)[0]
        cosines = [sum(vector * reference) for reference in model.vectors]
        neighbours = [
            pair
            for pair in zip(cosines, model.labels)
            if pair[0] >= sorted(cosines)[-5]
        ]
        return (
            sum(c * y for c, y in neighbours) / sum(c for c, _ in neighbours)
            if vector.any()
            else 0.0
        )

    scored_df = score_quality(docs_df, model, n_neighbours=5)
    expected = [
        (n, compute_score(text), int(compute_score(text) >= 0.7))
        for n, text in CORPUS + EDGE_CASE_ROWS
    ]
    assert_same_rows(scored_df.select("doc_id", "score", "predicted"), expected)
    assert "Exchange" not in get_executed_plan(scored_df)
    refit_model = fit_quality_model(
        docs_df.repartition(7), labels_df, max_references=50
    )
    assert np.array_equal(refit_model.vectors, model.vectors)


def test_knn_includes_all_tied_neighbours(spark):
    docs_df = make_docs_df(spark, [(n, "the same text") for n in range(40)])
    labels = [(n, n % 2) for n in range(40) if not held_out(n)]
    scored_df = score_quality(
        docs_df,
        fit_quality_model(docs_df, make_labels_df(spark, labels)),
        n_neighbours=1,
    )
    assert_same_rows(
        scored_df.select("score").distinct(), [(np.mean([y for _, y in labels]),)]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_model_without_labels_rejects_only_blank_texts(spark, rows):
    docs_df = make_docs_df(spark, rows)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, []))
    )
    expected = [(n, int(n not in (-1, -2, -3))) for n, _ in rows]
    assert_same_rows(scored_df.select("doc_id", "predicted"), expected)


def test_knn_is_accurate_on_held_out_documents(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    assert all(
        flag == held_out(n)
        for n, flag in collect_rows(scores_df.select("doc_id", "held_out"))
    )
    assert (
        held_out_accuracy(spark, sample_dir, scores_df.select("doc_id", "predicted"))
        >= 0.9
    )


def compute_expected_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_chars = sum(map(len, words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


@pytest.mark.parametrize("n_random", [600, None], ids=["odd", "empty"])
def test_statistics_match_brute_force_without_python_udfs_or_shuffle(spark, n_random):
    rng, fragments = random.Random(1), [*"aaab  \n\n\r\t#|é😀\xa0\x1c", "a b ", "A"]
    texts = ["".join(rng.choices(fragments, k=n % 300)) for n in range(n_random or 0)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS] if n_random else []
    stats_df = add_statistics(make_docs_df(spark, rows, "N_WORDS", "kept", "label"))
    result_df = apply_quality_rules(
        stats_df, learn_quality_rules(stats_df, make_labels_df(spark, []))
    )
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    expected = [
        (n, *(stats := compute_expected_stats(text or "")), not stats[-1])
        for n, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", *columns), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))


def test_sequential_covering_recovers_known_rules_and_prunes_noise(spark):
    rng = random.Random(1)
    points = [[rng.randrange(10) * 10 for _ in range(4)] for _ in range(6_000)]
    rows = [
        (
            *p,
            (p[0] >= 80 or (p[1] < 30 and p[2] >= 70)) != (rng.random() < 0.02),
            n % 3 == 0,
        )
        for n, p in enumerate(points)
    ]
    examples_df = spark.createDataFrame(
        rows, ["a", "b", "c", "noise", "target", "for_pruning"]
    )
    rules = learn_rules(examples_df.cache(), ["a", "b", "c", "noise"])
    assert [sorted(map(str, rule)) for rule in rules] == [
        ["a >= 75"],
        ["b < 25", "c >= 65"],
    ]


def test_rules_are_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.quality_verdicts(spark, sample_dir).where(
        "NOT base_failed"
    )
    assert (
        held_out_accuracy(spark, sample_dir, predictions_df.select("doc_id", "kept"))
        >= 0.9
    )
