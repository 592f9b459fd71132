import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sitesift.llm.piece_sampling import decode_pieces, sample_segmentations, unpack_ids
from sitesift.llm.piece_vocabulary import PieceVocabulary
from sitesift.llm.stages import PIECE_MODEL
from tests.brute_force.common import group_rows
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df

ALPHA = 0.2
TEXT = "into  it\n"


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def exact(model):
    """Enumerate all segmentations of ``TEXT`` and return the exact probability of each."""
    processor = SentencePieceProcessor(model)
    log_probs = PieceVocabulary.parse(Path(model).read_bytes()).log_probs

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for n in range(1, len(suffix) + 1):
            piece_id = processor.piece_to_id(suffix[:n].replace("\n", "<0x0A>"))
            if piece_id != processor.unk_id():
                yield from (
                    (piece_id, *tail) for tail in enumerate_segmentations(suffix[n:])
                )

    paths = enumerate_segmentations(f" {TEXT}".replace(" ", "▁"))
    weights = {ids: math.exp(ALPHA * log_probs[list(ids)].sum()) for ids in paths}
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_requesting_excess_samples_returns_each_segmentation_once(spark, model, exact):
    samples_df = sample_segmentations(
        make_docs_df(spark, [(1, TEXT)]), model, len(exact) + 5, ALPHA
    )
    expected = [(list(ids), math.log(p), 0.0) for ids, p in exact.items()]
    assert_same_rows(
        unpack_ids(samples_df, model).select("ids", "log_prob", "log_inclusion"),
        expected,
    )


@pytest.mark.parametrize("near_steps", [1, 64])
def test_distribution_matches_sampling_without_replacement(
    spark, model, exact, monkeypatch, near_steps
):
    monkeypatch.setattr("sitesift.llm.piece_lattice._NEAR_STEPS", near_steps)
    n_keys = 12_000
    docs_df = make_docs_df(spark, [(n, TEXT) for n in range(n_keys)])
    samples_df = sample_segmentations(docs_df, model, 3, ALPHA).select(
        "sample", "ids", "log_inclusion"
    )
    freqs = [Counter() for _ in range(3)]
    estimates = Counter()
    for sample_index, ids, log_inclusion in collect_rows(unpack_ids(samples_df, model)):
        freqs[sample_index][tuple(ids)] += 1 / n_keys
        estimates[tuple(ids)] += exact[tuple(ids)] / math.exp(log_inclusion) / n_keys
    for ids, p in exact.items():
        p_second = sum(
            q * p / (1 - q) for other_ids, q in exact.items() if other_ids != ids
        )
        for actual, expected in (
            (freqs[0][ids], p),
            (freqs[1][ids], p_second),
            (estimates[ids], p),
        ):
            assert actual == pytest.approx(
                expected, abs=5 * math.sqrt(expected / n_keys) + 2e-4
            )
    assert estimates.total() == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, "  <s> a  ")], []], ids=["odd", "empty"]
)
def test_edge_case_samples_round_trip_and_are_independent_of_partitioning(
    spark, model, rows
):
    docs_df = make_docs_df(spark, rows, "key", "ids")
    texts = {n: text or "" for n, text in rows}
    samples_df = sample_segmentations(docs_df, model)
    assert "Exchange" not in get_executed_plan(samples_df)
    decoded_df = unpack_ids(decode_pieces(samples_df, model), model)
    decoded_rows = collect_rows(
        decoded_df.select("doc_id", "ids", "text", "round_trip")
    )
    processor = SentencePieceProcessor(model)
    for doc_id, ids, text, round_trip in decoded_rows:
        assert round_trip and text == texts[doc_id] == processor.decode(ids)
    distinct_by_doc = group_rows(
        {(row[0], *row[1]) for row in decoded_rows}, lambda row: row[0]
    )
    expected_counts = {-1: 1, -2: 1, -3: 2, -5: 2}
    assert {n: len(group) for n, group in distinct_by_doc.items()} == {
        n: expected_counts.get(n, 3) for n in texts
    }
    assert_same_rows(
        sample_segmentations(docs_df.coalesce(1), model), collect_rows(samples_df)
    )


def test_different_seeds_produce_different_samples(spark, model):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS[-1:])
    first, second = (
        collect_rows(sample_segmentations(docs_df, model, seed=n)) for n in (1, 2)
    )
    assert first != second


def test_decode_handles_null_empty_special_and_invalid_ids(spark, model):
    word_ids = SentencePieceProcessor(model).encode("word")
    id_rows = [(2, []), (3, [1, *word_ids, 0, 65_535, 2]), (4, [3 + 0xFF])]
    packed_rows = [
        (1, None),
        *((n, np.array(ids, "<u2").tobytes()) for n, ids in id_rows),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(packed_rows, "n int, ids binary"), model
    )
    assert_same_rows(unpack_ids(decoded_df, model).drop("text"), [(1, None), *id_rows])
    assert_same_rows(
        decoded_df.drop("ids"), [(1, None), (2, ""), (3, "word"), (4, "�")]
    )


def test_piece_probabilities_decrease_with_rank_and_sum_to_one(model):
    regular_log_probs = PieceVocabulary.parse(Path(model).read_bytes()).log_probs[259:]
    assert (
        np.exp(regular_log_probs).sum() == pytest.approx(1)
        and (np.diff(regular_log_probs) < 0).all()
    )
