import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sitesift.llm import queries
from sitesift.llm.bpe_transducers import MergeCounter, read_byte_bpe
from sitesift.llm.prefix_scan import scan
from sitesift.llm.token_counts import TokenCounter, count_tokens
from sitesift.sources.tables import load_table
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


def test_scan_is_exact_for_non_synchronizing_transducer():
    chunks = np.random.default_rng(1).integers(0, 7, (300, 5))
    entry_states, totals = scan(
        lambda states, symbols: ((states + symbols) % 7, states), chunks
    )
    states = np.concatenate([[0], np.cumsum(chunks) % 7])[:-1]
    assert entry_states.tolist() == states[::5].tolist()
    assert totals.tolist() == np.cumsum(states)[4::5].tolist()


@pytest.mark.parametrize("chunk", [3, 128])
def test_counts_match_reference_tokenizer_across_chunk_boundaries(
    path, library_counts, chunk
):
    rng = random.Random(chunk)
    fragments = [
        *"   \n\t'''stmdrvelLa1é!.\xa0　日😀\x1c\x85",
        "<|endoftext|>",
        "<|end",
        "'re",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)]
    code_points = [n for n in range(0, sys.maxunicode, 97) if not 0xD800 <= n <= 0xDFFF]
    texts += [f"the{chr(n)}s 1{chr(n)}'s {chr(n)} a" for n in code_points[:3_000]]
    counter = TokenCounter(*read_byte_bpe(path.read_text()), chunk)
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_long_text_is_counted_in_parts(path, library_counts, monkeypatch):
    monkeypatch.setattr("sitesift.llm.token_counts._PART_BYTES", 200)
    text = "".join(
        random.Random(1).choices([*"    \n'sa1é!\xa0", "<|endoftext|>"], k=20_000)
    )
    counter = TokenCounter(*read_byte_bpe(path.read_text()))
    assert counter.count(pa.array([text, "", text])).tolist() == library_counts(
        [text, "", text]
    )


def test_handles_very_long_words_and_state_table_resets(
    path, library_counts, monkeypatch
):
    monkeypatch.setattr(MergeCounter, "_MOST_STATES", 10)
    counter = TokenCounter(*read_byte_bpe(path.read_text()))
    for text in ("a" * 100_001, "-" * 30_001, " " * 9_000 + "x", "01" * 40_000):
        assert counter.count(pa.array([text])).tolist() == library_counts([text])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, path, library_counts, rows
):
    counts_df = count_tokens(make_docs_df(spark, rows, "n_tokens"), str(path))
    expected = [(n, t, len((t or "").encode()), *library_counts([t])) for n, t in rows]
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_sample_document_counts_match_reference_tokenizer(
    spark, sample_dir, library_counts
):
    ids, texts = zip(
        *collect_rows(
            load_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    reference_rows = zip(ids, texts, library_counts(texts))
    expected = [
        (doc_id, len(text.encode()), n, n > 512) for doc_id, text, n in reference_rows
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_bpe(path.with_name("word_bpe_49k.json").read_text())
