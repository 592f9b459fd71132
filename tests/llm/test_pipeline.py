"""The low-quality text, benchmark contamination and credential in this corpus are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sitesift.llm import stages
from sitesift.llm.piece_sampling import decode_pieces
from sitesift.llm.tokenizer_files import get_tokenizer_path
from sitesift.scaling import materialize_table
from sitesift.sources.tables import table_path
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows, write_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    apply_random_edits,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(n, generate_text(n, 200)) for n in range(60)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 200).upper().replace(" ", "!! ")) for n in range(100, 140)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, apply_random_edits(CLEAN_DOCS[1][1], 1, 1)),
]
CONTAMINATED_DOC = (
    300,
    generate_text(300, 200) + apply_random_edits(BENCHMARK_ITEM, 2, 1),
)
SECRET_DOC = (400, generate_text(400, 200) + 'token = "made-up-value"')
REDACTED_DOC = (400, generate_text(400, 200) + 'token = "[REDACTED]"')


@pytest.fixture
def data_dir(tmp_path):
    write_table(table_path(tmp_path, "benchmark"), "benchmark", [(1, BENCHMARK_ITEM)])
    labels = [
        {"doc_id": n, "quality": int(n < 100)} for n, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    pq.write_table(pa.Table.from_pylist(labels), table_path(tmp_path, "labels"))
    return str(tmp_path)


def test_each_stage_returns_expected_rows_and_preserves_columns(spark, data_dir):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        SECRET_DOC,
        *EDGE_CASE_ROWS,
    ]
    conflicting_cols = ("score", "row", "kept", "matches", "spans", "count", "a.b")
    docs_df = make_docs_df(spark, rows, *conflicting_cols).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    non_blank_rows = EDGE_CASE_ROWS[3:]
    deduplicated_rows = EDGE_CASE_ROWS[3:-2]
    expected_by_stage = [
        [*CLEAN_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, SECRET_DOC, *non_blank_rows],
        [*CLEAN_DOCS, CONTAMINATED_DOC, SECRET_DOC, *deduplicated_rows],
        [*CLEAN_DOCS, SECRET_DOC, *deduplicated_rows],
        [*CLEAN_DOCS, REDACTED_DOC, *deduplicated_rows],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_df = docs_df
        docs_df = materialize_table(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        passthrough = ["kept aside"] * len(conflicting_cols)
        assert_same_rows(
            docs_df, [(*row, *passthrough, len(row[1])) for row in expected]
        )

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded_df = decode_pieces(encoded_df, get_tokenizer_path(stages.PIECE_MODEL))
    assert set(collect_rows(decoded_df.select("doc_id", "text"))) == set(
        expected_by_stage[-1]
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, data_dir):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS, "masked")
    expected_by_stage = {
        stages.keep_one_of_each_group: EDGE_CASE_ROWS[:-2],
        stages.drop_benchmark_leaks: EDGE_CASE_ROWS,
        stages.redact_secrets: EDGE_CASE_ROWS,
    }
    for stage, expected in expected_by_stage.items():
        assert_same_rows(
            stage(spark, docs_df, data_dir), [(*row, "kept aside") for row in expected]
        )
    encoded_df = stages.encode_pieces(spark, docs_df, data_dir).where("sample = 0")
    assert_same_rows(
        encoded_df.select("doc_id", "round_trip"),
        [(n, True) for n, _ in EDGE_CASE_ROWS],
    )


def test_secrets_are_redacted_in_one_python_pass(spark, data_dir):
    plan = get_executed_plan(
        stages.redact_secrets(spark, make_docs_df(spark, [SECRET_DOC]), data_dir)
    )
    assert plan.count("Arrow") == 1


def test_pipeline_handles_empty_corpus(spark, data_dir):
    write_table(table_path(data_dir, "documents"), "documents", [])
    assert corpus_pipeline.run(spark, data_dir).count() == 0
