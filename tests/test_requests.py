"""Tests for search requests. Query strings are synthetic, and many are deliberately malformed."""

import random
from datetime import UTC, datetime
from types import SimpleNamespace

from sitesift.operators.requests import parse_requests, hourly_load
from sitesift.sources.tables import SCHEMAS
from tests.brute_force.searching import parse_request
from tests.helpers import assert_same_rows, settings

QUERY_STRING_PARTS = (
    "query= query= &query= & & = + ; % %2 %26 %3D %2B %00 %C3 %A9 %C3%A9 %EF%BF%BD %ED%A0%80 "
    "%F0%9F%98%80 é 😀 � a show_indexed_domains"
).split()


def test_parsing_matches_stdlib_on_random_query_strings(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(QUERY_STRING_PARTS, k=rng.randrange(8))))
        for n in range(5_000)
    ]
    parsed = parse_requests(
        spark.createDataFrame(rows, "request_id long, raw_query string")
    )
    expected_requests = (
        parse_request(SimpleNamespace(request_id=n, raw_query=raw)) for n, raw in rows
    )
    assert_same_rows(
        parsed.selectExpr("request_id", "action", "text", "size(bad_pairs)"),
        [(r.request_id, r.action, r.text, r.n_bad) for r in expected_requests],
    )


def test_hourly_load_uses_utc_regardless_of_session_time_zone(spark):
    request = 1, datetime(2025, 3, 3, 10, 45, tzinfo=UTC), "query=a", 51
    request_log = spark.createDataFrame([request], SCHEMAS["search_requests"])
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        hourly_stats = hourly_load(parse_requests(request_log)).select(
            "hour_start", "n_over_budget"
        )
        assert_same_rows(hourly_stats, [(datetime(2025, 3, 3, 10, tzinfo=UTC), 1)])
