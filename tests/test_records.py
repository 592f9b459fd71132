"""Tests for record file indexing. The corrupt files and malicious hostnames are synthetic."""

import pytest
from pyspark.sql.functions import lit

from sitesift.operators import postings, records
from sitesift.plans import indexing
from sitesift.plans.index_reports import domain_summary
from sitesift.sources.tables import load_table
from tests.helpers import assert_same_rows, collect_rows

RECORD = bytes.fromhex("0d00 0200 07000000") + b"http://a.testHic fopen"


def test_document_lengths_exclude_position_gaps_from_overlong_tokens(spark):
    long_token = "x" * 300
    rows = [
        (1, "a b", "c c"),
        (2, None, f"{long_token} a {long_token} b a c {long_token}"),
        (3, "a", long_token),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, title string, body string")
    lengths = postings.document_lengths(postings.unpack(postings.posting_blocks(docs)))
    assert_same_rows(lengths, [(1, 4), (2, 4), (3, 1)])


def test_folder_indexing_applies_domain_limit_and_quarantines_invalid_files(
    tmp_path, store
):
    root = tmp_path / "a crawl"
    files = {f"a.test/{n}.rec": RECORD for n in range(3)}
    files |= {
        "b.test/_0": RECORD,
        "b.test/1.rec": RECORD[:-1],
        "b.test/2.rec": b"",
        "stray": RECORD,
    }
    for host in ("a.test", "b.test", "c.test"):
        (root / host).mkdir(parents=True)
    for path, content in files.items():
        (root / path).write_bytes(content)

    snapshot = indexing.index_record_folder(str(root), store, max_pages=2)
    domain_stats = snapshot.read("domain_stats").drop("listed")
    assert_same_rows(domain_stats, [("a.test", 2), ("b.test", 1), ("c.test", 0)])
    assert_same_rows(snapshot.read("over_limit"), [("a.test/2.rec", "a.test")])
    assert_same_rows(
        snapshot.read("quarantine"),
        [
            ("b.test/1.rec", "b.test", "wrong_size", 30, 29, RECORD[:-1]),
            ("b.test/2.rec", "b.test", "no_header", None, 0, b""),
            ("stray", None, "stray", None, 30, RECORD),
        ],
    )


def test_only_valid_files_count_towards_the_domain_limit(
    spark, odd_dir, expected, store
):
    snapshot = indexing.index_record_files(
        load_table(spark, odd_dir, "record_files"), store, max_pages=5
    )
    assert_same_rows(domain_summary(snapshot), expected.index_record_files(max_pages=5))


def test_colliding_doc_ids_are_reassigned(spark):
    files = spark.createDataFrame([("a/1",), ("a/2",)], "path string")
    initial_ids = dict(collect_rows(records.assign_doc_ids(files)))
    existing_ids = spark.createDataFrame([(initial_ids["a/1"],)], "doc_id long")
    new_ids = dict(collect_rows(records.assign_doc_ids(files, existing_ids)))
    assert (
        new_ids["a/2"] == initial_ids["a/2"]
        and new_ids["a/1"] not in initial_ids.values()
    )
    with pytest.raises(ValueError, match="more than once"):
        records.assign_doc_ids(files.union(files))


def test_truncation_inside_multibyte_character_blanks_or_trims_field(spark):
    page = spark.range(1).select(lit("ab😀").alias("title"), lit("abé!").alias("body"))
    assert collect_rows(records.truncate_fields(page, 5, 4)) == [
        ("", "abé", "blanked", "cut", 7)
    ]
    assert collect_rows(records.truncate_fields(page, 5, 5, "trim")) == [
        ("ab", "abé!", "cut", "whole", 4)
    ]
