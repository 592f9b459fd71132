import numpy as np
import pyarrow as pa

from sitesift.llm import minhash
from tests.llm.corpora import apply_random_edits, generate_text
from tests.llm.test_near_duplicates import brute_force_near_duplicates


def compute_class_labels(texts):
    hasher = minhash.MinHasher(5, 0.8, 32, 5)
    ids = np.arange(len(texts))
    columns = {
        "label": ids,
        "centrality": -ids,
        "signature": hasher.sketch(pa.array(texts))[2],
    }
    return hasher.merge_classes(pa.record_batch(columns | {"text": texts})).tolist()


def test_block_near_similarity_threshold_matches_brute_force():
    texts = [
        generate_text(n % 9, 100) + generate_text(n, n % 31) for n in range(10, 200)
    ]
    texts += [
        apply_random_edits(generate_text(n % 40, 120), 1 + n % 4, n) for n in range(120)
    ]
    expected = [
        root for _, _, root, _ in brute_force_near_duplicates(list(enumerate(texts)), 5)
    ]
    assert compute_class_labels(texts) == expected and 50 < len(set(expected)) < 250


def test_avoids_all_pairs_comparison_for_pages_sharing_a_template(monkeypatch):
    texts = [
        generate_text("template", 170) + generate_text(n, 32) for n in range(2_000)
    ]
    texts += [apply_random_edits(text, 1, 1) for text in texts[100:110]]
    comparisons = []
    original_similar = minhash._ShingleSetTable.similar

    def similar_spy(table, row, others, threshold):
        comparisons.extend(others)
        return original_similar(table, row, others, threshold)

    monkeypatch.setattr(minhash._ShingleSetTable, "similar", similar_spy)
    assert compute_class_labels(texts) == [*range(2_000), *range(100, 110)]
    assert len(comparisons) < 2 * len(texts)
