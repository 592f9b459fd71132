"""Tests for reading WARC files. All pages and deliberately corrupted archives are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from sitesift.llm import queries
from sitesift.llm.warc_files import format_record, read_records
from tests.helpers import assert_same_rows, write_table

PAGES = [
    (
        1,
        "http://a.test/é \r\nWARC-Type: x",
        "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (2, None, None),
    (3, "http://a.test/3?q", ""),
    (4, "", "x" * 3_000_000),
    (5, "http://a.test/twice", "twice"),
    (5, "http://a.test/twice", "twice"),
    *((n, f"http://b.test/{n}", "<p>a copy") for n in range(10, 60)),
]


def make_record(kind, name, *concurrent_ids, block=b"", **fields):
    concurrent_to = "\r\nWARC-Concurrent-To: ".join(concurrent_ids)
    header = {"WARC-Type": kind, "warc-record-id": name} | fields
    return format_record(
        header | ({"WARC-Concurrent-To": concurrent_to} if concurrent_to else {}), block
    )


def write_and_read_records(spark, directory, *contents):
    paths = [directory / f"{n}.warc" for n in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content)
    path_rows = [(f"file:{path}",) for path in paths * 2] + [(None,)]
    return read_records(spark.createDataFrame(path_rows, "path string"))


def test_reports_corruption_and_preserves_earlier_records(spark, tmp_path):
    valid = make_record("resource", "whole", block=b"data")
    bad_digest = make_record(
        "resource", "wrong", block=b"x", **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
    )
    contents = (
        gzip.decompress(valid * 2)[:-6],
        valid + valid[:-20],
        b"junk",
        b"",
        bad_digest,
    )
    actual = write_and_read_records(spark, tmp_path, *contents).selectExpr(
        "record_id", "problem IS NOT NULL"
    )
    assert_same_rows(
        actual, [("whole", False)] * 2 + [(None, True)] * 3 + [("wrong", True)]
    )


@pytest.mark.parametrize("unpack", [bytes, gzip.decompress], ids=["gzipped", "plain"])
def test_reading_resumes_after_corrupt_record(spark, tmp_path, unpack):
    members = [
        unpack(make_record("resource", f"r{n}", block=b"data " * 20))
        for n in range(100)
    ]
    truncated = members[3][:40]
    bad_magic = b"\0" + members[0][1:]
    oversized = unpack(gzip.compress(b"WARC/1.1\r\nContent-Length: 3000000000\r\n\r\n"))
    bit_flipped = bytearray(members[3])
    bit_flipped[
        -len(bit_flipped) // 2 if unpack is bytes else bit_flipped.index(b"100")
    ] ^= 0x08
    contents = [
        b"".join([*members[:3], corrupt, *members[4:]])
        for corrupt in (bit_flipped, oversized, bad_magic)
    ]
    contents += [
        b"".join([bad_magic, *members[1:]]),
        b"".join([*members[:-1], truncated]),
    ]
    actual = (
        write_and_read_records(spark, tmp_path, *contents)
        .groupBy(col("problem").isNull())
        .count()
    )
    assert_same_rows(actual, [(True, 99 * len(contents)), (False, len(contents))])
