import hashlib
import random
import re
from fractions import Fraction
from itertools import groupby

import pytest

from sitesift.llm.periodic_runs import find_periodic_runs, summarize_runs
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, generate_text


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_periodic_runs(words, min_length=6, min_repeats=4):
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_length, min_repeats * period):
                min_periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, min_period) for span, min_period in min_periods.items()),
        key=lambda run: run[::2],
    )


def remove_repeats(words, runs):
    repeat_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in repeat_indices)


def build_expected_report(doc_id, words):
    runs = brute_force_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), remove_repeats(words, runs)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


def generate_repetitive_words(rng, depth=3):
    """Generate a word list with nested, overlapping and adjacent periodic runs."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 2))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_repetitive_words(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(1, 6 * len(unit))]


def collect_runs(spark, texts, **options):
    rows = sorted(
        collect_rows(
            find_periodic_runs(make_docs_df(spark, list(enumerate(texts))), **options)
        )
    )
    return [
        ([tuple(run.values()) for run in runs], collapsed)
        for _, _, runs, collapsed in rows
    ]


@pytest.mark.parametrize(("min_length", "min_repeats"), [(6, 4), (1, 2), (20, 3)])
def test_runs_match_brute_force(spark, min_length, min_repeats):
    rng = random.Random(min_length)
    texts = [
        generate_repetitive_words(rng) + generate_repetitive_words(rng, 2)
        for _ in range(300)
    ]
    texts += [rng.choices("aab", k=rng.randrange(90)) for _ in range(600)]
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += map(list, fibonacci)
    actual = collect_runs(
        spark, map(" ".join, texts), min_length=min_length, min_repeats=min_repeats
    )
    for words, (runs, collapsed) in zip(texts, actual, strict=True):
        assert runs == brute_force_periodic_runs(words, min_length, min_repeats)
        assert collapsed == remove_repeats(words, runs)
    assert sum(len(runs) > 2 for runs, _ in actual) > 50


def test_summary_reports_first_run_with_most_repeats(spark):
    rng = random.Random(1)
    texts = [" ".join(generate_repetitive_words(rng)) for _ in range(100)]
    texts += ["x y " * 6 + "z " * 6, "\ta\n" * 5, "É\x0bé " * 4, "", None]
    summary_df = summarize_runs(
        find_periodic_runs(make_docs_df(spark, list(enumerate(texts))))
    )
    assert_same_rows(
        summary_df,
        [build_expected_report(n, split_words(text)) for n, text in enumerate(texts)],
    )
    assert {dtype for name, dtype in summary_df.dtypes if "sha256" not in name} == {
        "bigint"
    }


def test_handles_very_long_and_numerous_runs(spark):
    rng = random.Random(1)
    passage = " ".join(f"w{n}" for n in range(20_000))
    sizes = [rng.randint(6, 40) for _ in range(8_000)]
    many_runs_text = " ".join(f"{'a ' * size}b{n}" for n, size in enumerate(sizes))
    long_run, long_period, many_runs = collect_runs(
        spark, ["a " * 300_000, f"{passage} " * 5, many_runs_text]
    )
    assert long_run == ([(0, 300_000, 1)], "a")
    assert long_period == ([(0, 100_000, 20_000)], passage)
    assert [length for _, length, _ in many_runs[0]] == sizes


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "null", "empty"]
)
def test_edge_case_rows_are_preserved_with_no_runs(spark, rows):
    result_df = find_periodic_runs(
        make_docs_df(spark, rows, "RUNS", "collapsed", "start", "a.b")
    )
    assert result_df.columns == ["doc_id", "text", "start", "a.b", "runs", "collapsed"]
    passthrough = ["kept aside"] * 2
    assert_same_rows(
        result_df,
        [(*row, *passthrough, [], " ".join(split_words(row[1]))) for row in rows],
    )
    assert summarize_runs(result_df).where("start IS NULL").count() == len(rows)
    assert "Exchange" not in get_executed_plan(result_df)


def test_runs_do_not_cross_document_boundaries(spark):
    docs_df = make_docs_df(
        spark, [(1, "a a a")] * 40 + [(2, generate_text(1, 8))] * 40
    ).coalesce(1)
    assert find_periodic_runs(docs_df).where("size(runs) > 0").isEmpty()


def test_rejects_min_repeats_of_one(spark):
    with pytest.raises(ValueError, match="min_repeats"):
        find_periodic_runs(make_docs_df(spark, []), min_repeats=1)
