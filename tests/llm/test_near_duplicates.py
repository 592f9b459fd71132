import random
import re
from itertools import combinations, pairwise

import pytest

from sitesift.llm import near_duplicates, queries
from sitesift.llm.components import connected_components
from sitesift.llm.near_duplicates import find_near_duplicates
from sitesift.sources.tables import load_table
from tests.helpers import force_large_table_plans, assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    apply_random_edits,
    generate_text,
)


def shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, shingle_size):
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in doc_shingles
        if doc_id is not None and ngrams
    ]
    roots = find_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    labeled = (
        (doc_id, len(ngrams), roots.get(doc_id, doc_id))
        for doc_id, ngrams in doc_shingles
    )
    return [
        (doc_id, size, root, doc_id is not None and root == doc_id)
        for doc_id, size, root in labeled
    ]


def test_sparse_clusters_spanning_many_blocks_match_brute_force(spark):
    original = generate_text("original", 150)
    passage = generate_text("passage", 60)
    words = [f"w{n}" for n in range(400)]
    texts = [
        *(apply_random_edits(original, 1 + n % 7, n) for n in range(150)),
        *(original.upper().replace(" ", "\t ") for _ in range(100)),
        *(passage + generate_text(n, 4 + n % 12) for n in range(80)),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join(words[380:end]) for end in (391, 392, 394)),
        *["a b", "A  b", "b a", "É", "é"],
    ]
    ids = random.Random(1).sample(range(10**12), len(texts))
    rows = [
        *zip(ids, texts),
        *EDGE_CASE_ROWS,
        (ids[0], "a b"),
        (-9, ""),
        (None, original),
    ]
    docs_df = make_docs_df(spark, rows, "label", "signature", "kept")
    with force_large_table_plans(spark, rows_per_task=40):
        assert_same_rows(
            find_near_duplicates(docs_df, block_size=16),
            brute_force_near_duplicates(rows, 5),
        )


def test_block_comparisons_are_bounded_for_template_pages(spark, monkeypatch):
    texts = [
        generate_text("template", 170) + generate_text(n, 32) for n in range(2_000)
    ]
    texts += [apply_random_edits(text, 3, 1) for text in texts[100:110]]
    row_counts = {}
    map_groups = near_duplicates.map_groups

    def map_groups_spy(df, key, *args):
        row_counts[key] = df.count()
        return map_groups(df, key, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    result_df = find_near_duplicates(
        make_docs_df(spark, list(enumerate(texts))), block_size=50
    )
    expected = enumerate([*range(2_000), *range(100, 110)])
    assert_same_rows(result_df.select("doc_id", "component_id"), expected)
    # An all-pairs comparison of the 40 blocks would replicate each text 40 times.
    assert row_counts["meeting"] <= 4 * len(texts) and row_counts["tile"] <= 32 * len(
        texts
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = collect_rows(
        load_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_near_duplicates(rows, 4),
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((999, n) for n in range(100, 400)),
        (50, 51),
        (51, 50),
        (50, 51),
    ]
    edges_df = spark.createDataFrame([*edges, (60, 60), (61, None)], "a long, b long")
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(make_docs_df(spark, []), threshold=80)
