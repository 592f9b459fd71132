import random

import pytest

from sitesift.llm import decontamination, queries
from sitesift.llm.decontamination import find_benchmark_items
from sitesift.llm.edit_embedding import WalkHash, find_closest_passage
from sitesift.session import checkpoint_root
from sitesift.sources.files import HadoopFileSystem
from sitesift.sources.tables import SCHEMAS, load_table
from tests.helpers import (
    force_large_table_plans,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    stop_here,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    apply_random_edits,
    generate_text,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["benchmark"])


def min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for n, word in enumerate(item, 1):
        prev_row, row = row, [n]
        for m, other in enumerate(text):
            row.append(
                min(prev_row[m] + (word != other), prev_row[m + 1] + 1, row[m] + 1)
            )
    return min(row), row.index(min(row))


def split_words(text):
    return text.replace(".", "").split()


def test_bit_parallel_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(1_000):
        item, text = (rng.choices(range(3), k=rng.randint(1, n)) for n in (80, 40))
        assert find_closest_passage(item, text) == min_edit_distance(item, text)


def test_finds_edited_items_without_false_positives(spark):
    items = [generate_text(f"item {n}", 8 + 3 * n) for n in range(40)]
    rows = []
    for n in range(800):
        item = items[n % len(items)]
        n_edits = len(item.split()) // 5 + (0, 0, 0, 3)[n // 200]
        rows.append(
            (
                n,
                f"{generate_text(n, n % 3 * 20)}{apply_random_edits(item, n_edits, n)} {generate_text(-n, n % 7)}",
            )
        )
    result = find_benchmark_items(
        make_docs_df(spark, rows), make_benchmark_df(spark, list(enumerate(items)))
    )
    assert "Exchange" not in get_executed_plan(result)

    n_expected = n_found = 0
    for n, text, matches, contaminated in collect_rows(result):
        item = split_words(items[n % len(items)])
        edits, end = min_edit_distance(item, split_words(text))
        expected = (
            [(n % len(items), edits, len(item), end)] if edits <= len(item) // 5 else []
        )
        assert [tuple(match.values()) for match in matches] in (expected, [])
        n_expected = n_expected + len(expected)
        n_found = n_found + contaminated
    assert 600 <= n_expected < 700 and n_found >= 0.99 * n_expected


def test_handles_edge_case_items_in_partitioned_benchmark(spark):
    item = generate_text("item", 30)
    other = generate_text("other", 12)
    halves = item.split()[:15], item.split()[15:]
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, other),
        (4, "one"),
        (5, None),
        (None, other),
    ]
    rows = [
        (1, f"{generate_text(1, 30_000)} {item.upper().replace(' ', '!!  ')}"),
        (2, f"{other} {item} {other}"),
        (3, " ".join(halves[0])),
        (4, " ".join(halves[1])),
    ]
    docs = make_docs_df(
        spark, rows + EDGE_CASE_ROWS, "matches", "contaminated"
    ).coalesce(1)
    result = find_benchmark_items(
        docs, make_benchmark_df(spark, items), index_bytes=100
    )
    expected = {1: [1, 2], 2: [1, 2, 3]}
    leaks = result.select("doc_id", "matches.item_id", "contaminated")
    assert_same_rows(
        leaks,
        [(n, expected.get(n, []), n in expected) for n, _ in rows + EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("index_bytes", [4 << 20, 10])
def test_matches_short_items_and_cjk_text(spark, index_bytes):
    cjk_text = "".join(chr(0x4E00 + 7 * n) for n in range(30))
    items = [
        "Who wrote the tide table?",
        "red walrus",
        "Quokkajigsaw",
        cjk_text,
        "one",
        "?!",
    ]
    expected = {
        "so, WHO wrote\xa0the tide table then": [0],
        "who wrote the time table": [0],
        "who read the time table": [],
        "one red": [],
        "walrus, a red walrus and a quokkajigsaw.": [1, 2],
        f"前文{cjk_text}。后文": [3],
        f"前文{cjk_text[:12]}改，{cjk_text[13:]}": [3],
        "": [],
    }
    docs = make_docs_df(spark, [*enumerate(expected)])
    benchmark = make_benchmark_df(spark, [*enumerate(items)])
    with pytest.warns(UserWarning, match="2 benchmark item"):
        result = find_benchmark_items(
            docs.coalesce(1), benchmark, index_bytes=index_bytes
        )
    assert_same_rows(result.select("text", "matches.item_id"), expected.items())


def test_large_benchmark_uses_join_instead_of_local_index(spark, monkeypatch):
    items = [(n, generate_text(f"item {n}", 4 + 5 * n)) for n in range(30)]
    rows = [
        (
            n,
            f"{generate_text(n, 7 * n)}{apply_random_edits(item, n, n)} {generate_text(-n, n % 7)}",
        )
        for n, item in items
    ]
    docs = make_docs_df(spark, rows + rows[:2] + EDGE_CASE_ROWS)
    benchmark = make_benchmark_df(spark, items)
    expected = collect_rows(find_benchmark_items(docs, benchmark))
    assert sum(row[-1] for row in expected) >= len(items)
    monkeypatch.setattr("sitesift.llm.decontamination.ItemIndex", stop_here)
    with force_large_table_plans(spark):
        assert_same_rows(
            find_benchmark_items(docs, benchmark, index_bytes=1_000), expected
        )


def test_prefilters_join_keys_on_both_sides(spark, monkeypatch):
    # With this small vocabulary the benchmark contains every bigram, so only the hash keys can
    # distinguish a document window from an item.
    def sample_words(seed, n_words):
        return " ".join(
            random.Random(seed).choices([f"w{n}" for n in range(60)], k=n_words)
        )

    items = [(n, sample_words(f"item {n}", 24)) for n in range(600)]
    rows = [
        (n, f"{sample_words(n, 400)} {apply_random_edits(items[n][1], 2, n) * (n < 5)}")
        for n in range(50)
    ]
    row_counts = []
    lookup_join = decontamination.lookup_join

    def lookup_join_spy(df, lookup, on, *how):
        if on == ["key"]:
            row_counts.extend([df.count(), lookup.count()])
        return lookup_join(df, lookup, on, *how)

    monkeypatch.setattr(decontamination, "lookup_join", lookup_join_spy)
    result = find_benchmark_items(
        make_docs_df(spark, rows), make_benchmark_df(spark, items), index_bytes=1
    )
    leaks = result.select("doc_id", "matches.item_id")
    assert_same_rows(leaks, [(n, [n] * (n < 5)) for n, _ in rows])
    n_keys = WalkHash.for_recall(24, 5, 0.99).n_keys
    assert (
        row_counts[0] < 0.05 * 50 * 400 * n_keys
        and row_counts[1] < 0.5 * len(items) * n_keys
    )


def test_join_skips_corpus_checkpoint_and_verifies_duplicate_texts_once(
    spark, monkeypatch
):
    item = generate_text("item", 30)
    root = checkpoint_root(spark)
    rows = [(n, generate_text(n, 1_000)) for n in range(200)] + [
        (None, f"{generate_text(1, 20)} {item}")
    ] * 100
    pair_counts = []
    original_verify = decontamination._verified

    def verify_spy(pairs):
        pair_counts.append(pairs.count())
        return original_verify(pairs)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    docs = make_docs_df(spark, rows).selectExpr(
        "*", "1 AS digest", "2 AS text_hash", "3 AS `a.b`"
    )
    fs = HadoopFileSystem(spark, root)
    existing_names = set(fs.names(root))
    result = find_benchmark_items(
        docs, make_benchmark_df(spark, [(7, item)]), index_bytes=1
    )
    bytes_written = sum(
        fs.size(f"{root}/{name}") for name in set(fs.names(root)) - existing_names
    )

    leaks = result.select("doc_id", "digest", "text_hash", "`a.b`", "matches.item_id")
    assert_same_rows(leaks, [(n, 1, 2, 3, [7] * (n is None)) for n, _ in rows])
    assert (
        pair_counts == [1] and bytes_written < sum(len(text) for _, text in rows) / 20
    )


def test_short_items_allow_edits_and_single_word_matching_is_configurable(spark):
    items = [(n, " ".join(f"w{n}x{m}" for m in range(5 + n % 3))) for n in range(300)]
    rows = [
        (
            n,
            f"{generate_text(n, n % 9)}{apply_random_edits(item, 1, n)} {generate_text(-n, n % 4)}",
        )
        for n, item in items
    ]
    docs = make_docs_df(spark, [*rows, (300, "just one")]).coalesce(1)
    benchmark = make_benchmark_df(spark, [*items, (300, "One")])
    result = find_benchmark_items(docs, benchmark, min_lone_letters=1)
    leaks = dict(collect_rows(result.selectExpr("doc_id", "explode(matches.item_id)")))
    assert (
        list(leaks) == list(leaks.values())
        and 300 in leaks
        and len(leaks) >= 0.98 * 301
    )


def test_matches_very_long_item_in_full(spark):
    item = generate_text("item", 5_000)
    rows = [
        (1, generate_text(1, 99) + apply_random_edits(item, 900, 1)),
        (2, " ".join(item.split()[:3_900])),
    ]
    result = find_benchmark_items(
        make_docs_df(spark, rows), make_benchmark_df(spark, [(7, item)])
    )
    assert_same_rows(result.select("doc_id", "matches.item_id"), [(1, [7]), (2, [])])


def test_empty_tables(spark):
    items = make_benchmark_df(spark, [(1, generate_text(1, 20))])
    assert find_benchmark_items(make_docs_df(spark, []), items).count() == 0
    result = find_benchmark_items(make_docs_df(spark, EDGE_CASE_ROWS), items.limit(0))
    assert result.where("NOT contaminated").count() == len(EDGE_CASE_ROWS)


def test_finds_all_verbatim_leaks_in_sample_data(spark, sample_dir):
    items = collect_rows(load_table(spark, sample_dir, "benchmark"))
    texts = dict(
        collect_rows(
            load_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    verbatim = {
        (n, item_id) for n, text in texts.items() for item_id, i in items if i in text
    }
    leaks = queries.benchmark_leaks(spark, sample_dir).selectExpr(
        "doc_id", "inline(matches)"
    )
    actual = set(collect_rows(leaks.select("doc_id", "item_id")))
    assert verbatim and verbatim <= actual and len(actual) <= 1.2 * len(verbatim)
