"""Tests for map-side response processing: filtering, parsing and link resolution."""

import random
import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, format_string, lit, size, udf

from sitesift.functions.expressions import evaluate_once
from sitesift.operators import id_filter, link_resolution, links, visits
from sitesift.scaling import measure
from sitesift.sources.tables import load_table
from tests.brute_force import web
from tests.helpers import (
    force_large_table_plans,
    assert_same_rows,
    collect_rows,
    settings,
)

RESPONSES_SCHEMA = "fetch_id long, url string, html binary"


def make_html_page(*hrefs, base=None):
    head = "" if base is None else f"<base href='{base}'>"
    return f"<html>{head}{''.join(f'<a href="{href}">' for href in hrefs)}".ljust(
        512
    ).encode()


def extract_all_links(responses):
    sources = responses.selectExpr(
        "fetch_id", "string(fetch_id) AS url", "'a.test' AS host"
    )
    return links.extract_links(
        sources.distinct(), responses.withColumn("status", lit(200))
    )


def test_shared_hrefs_resolve_relative_to_each_page(spark):
    rng = random.Random(1)
    urls = ["http://a.test", "https://a.test:443/d/", "http://a.test/d/e?x=/1"]
    urls += ["http://b.test?q/#f", "http://a.test/d/e?y", "http://a.test/d/f#g/h"]
    urls += ["HTTP://u@B.test/d/../é/"]
    hrefs = [
        "/x",
        "//c.test:443",
        "x",
        "../y?z",
        "?q",
        ".",
        "http://d.test/",
        "mailto:x",
        "a b:c",
    ]
    bases = [None] * 4 + [
        "",
        "#top",
        "?b",
        "sub/",
        "/root/",
        "//e.test/f",
        "https://g.test/h/i",
    ]
    pages = [(url, base, rng.sample(hrefs, 3)) for url in urls * 12 for base in bases]
    rows = [
        (n, url, make_html_page(*page_hrefs, base=base))
        for n, (url, base, page_hrefs) in enumerate(pages)
    ]
    expected_links = {
        (str(n), target)
        for n, (url, base, page_hrefs) in enumerate(pages)
        for href in page_hrefs
        if (target := web.canonical(web.resolve(web.resolve(url, base or ""), href))[0])
    }
    actual = extract_all_links(spark.createDataFrame(rows + rows[:9], RESPONSES_SCHEMA))
    assert_same_rows(actual.select("src_url", "dst_url"), expected_links)


def test_shared_links_are_deduplicated_within_a_bundle(spark):
    nav_hrefs = ["/", "/about", "https://b.test/", "next"]
    rows = [
        (n, f"http://a.test/docs/{n}", make_html_page(*nav_hrefs, "?print"))
        for n in range(100)
    ]
    bundles = link_resolution.build_link_bundles(
        spark.createDataFrame(rows, RESPONSES_SCHEMA).coalesce(1)
    )
    assert collect_rows(bundles.select(size("pages"), size("links"))) == [
        (100, len(nav_hrefs) + 100)
    ]


def test_link_resolution_preserves_scan_parallelism(spark, monkeypatch):
    @udf("array<string>")
    def resolve_to_partition_url(bundle_links):
        return [f"http://{TaskContext.get().partitionId()}.test"] * len(bundle_links)

    resolver_stub = evaluate_once(resolve_to_partition_url("links"), "resolved")
    monkeypatch.setattr(link_resolution, "_resolved_links", lambda: resolver_stub)
    fetch_ids = spark.range(70, numPartitions=7).toDF("fetch_id")
    responses = fetch_ids.withColumns(
        {"url": lit("http://a.test"), "html": lit(make_html_page("/x"))}
    )
    assert extract_all_links(responses).select("dst_host").distinct().count() == 7


def test_extracts_distinct_links_from_large_page(spark):
    html = make_html_page(
        *(f"/{n}{suffix}" for n in range(40_000) for suffix in ("", "/"))
    )
    responses = spark.createDataFrame([(1, "http://a.test", html)], RESPONSES_SCHEMA)
    assert extract_all_links(responses).count() == 40_000


def test_ingest_rarely_parses_rejected_pages_without_broadcasts(spark):
    n_parsed = spark.sparkContext.accumulator(0)

    @udf("struct<title: string, body: string>")
    def count_parse_calls(html):
        n_parsed.add(1)
        return "", ""

    url = format_string("http://h%d.test/%d", col("id") % 20, col("id") % 4_000)
    fetches = spark.range(12_000).select("id", url, lit(200), lit(make_html_page()))
    fetches = fetches.toDF("fetch_id", "url", "status", "html")
    with force_large_table_plans(spark, rows_per_task=1_000):
        pages = visits.ingest(
            fetches, budget=100, keep=col("host") < "h2", extract=count_parse_calls
        )
        assert len(pages.collect()) == 1_200
    assert 1_200 <= n_parsed.value <= 1.02 * 1_200


@pytest.mark.parametrize("shards_per_batch", [32, 2])
def test_sharded_id_filter_has_no_false_negatives(spark, monkeypatch, shards_per_batch):
    monkeypatch.setattr(id_filter, "_IDS_PER_SHARD", 500)
    monkeypatch.setattr(id_filter, "_SHARDS_PER_BATCH", shards_per_batch)
    df = spark.range(40_000).selectExpr(
        "id AS n", "nullif(xxhash64(id), xxhash64(1L)) AS key"
    )
    with force_large_table_plans(spark):
        filtered = id_filter.prefilter_by_ids(
            df, measure(df.where("n % 10 = 0").select("key"))
        )
    true_positives, false_positives = filtered.selectExpr(
        "count_if(n % 10 = 0)", "count_if(n % 10 > 0)"
    ).first()
    assert true_positives == 4_000 and false_positives < (
        80 if shards_per_batch > 8 else 30_000
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_page_text_is_shuffled_once(
    spark, odd_dir, expected, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(visits, "_PAGES_PER_PART", 4)
    with settings(spark, {"spark.sitesift.broadcastBytes": broadcast_bytes}):
        pages = visits.ingest(load_table(spark, odd_dir, "fetches"))
    plan = spark._jvm.PythonSQLUtils.explainString(
        pages._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: .*(?:body|first)#", plan)) == 1
    assert_same_rows(pages, expected.crawl_ingest())
