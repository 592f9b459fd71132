import random
from itertools import pairwise
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from sitesift.operators import crawl_audits, links, robots, site_graph, visits
from sitesift.operators.link_rank import link_rank
from sitesift.plans import crawling
from sitesift.queries import inputs
from sitesift.scaling import ROWS_PER_TASK_SETTING, measure
from sitesift.sources.tables import load_table, table_path
from tests.brute_force.web import is_allowed_by_robots
from tests.helpers import (
    force_large_table_plans,
    assert_same_rows,
    collect_rows,
    settings,
    stop_here,
)

BUDGET = 7


def run_crawl(data_dir, store, **options):
    paths = (
        table_path(data_dir, table)
        for table in ("start_sites", "fetches", "robots_files")
    )
    return crawling.crawl_sites(*paths, store, **options)


def test_ingest_enforces_budget_and_accounts_for_every_fetch(
    spark, odd_dir, expected, store
):
    snapshot = crawling.ingest_fetches(
        load_table(spark, odd_dir, "fetches"), store, BUDGET
    )
    assert_same_rows(snapshot.read("pages"), expected.crawl_ingest(BUDGET))
    reject_reasons = dict(
        collect_rows(snapshot.read("rejects").select("fetch_id", "reason"))
    )
    stored_ids = {row[0] for row in expected.crawl_ingest(BUDGET)}
    assert (
        reject_reasons.keys()
        == {fetch.fetch_id for fetch in expected.fetches()} - stored_ids
    )
    assert set(reject_reasons.values()) == set(visits.OUTCOMES) - {"stored", "blocked"}


def test_crawl_funnel_with_small_budget(spark, odd_dir, expected):
    funnel = crawl_audits.crawl_funnel(
        visits.assign_outcomes(inputs.load_fetch_log(spark, odd_dir), BUDGET)
    )
    assert_same_rows(funnel.drop("n_blocked"), expected.crawl_funnel(BUDGET))


def test_schedule_fetches_respects_remaining_budget(spark, odd_dir, expected):
    tables = (
        load_input(spark, odd_dir)
        for load_input in (inputs.starts, inputs.fetches, inputs.rule_books)
    )
    expected_rows = expected.crawl_next_batch(24)
    assert 0 < len(expected_rows) < len(expected.crawl_next_batch())
    assert_same_rows(links.schedule_fetches(*tables, budget=24), expected_rows)


def test_interrupted_crawl_resumes(odd_dir, expected, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(crawling, "write_pages", stop_here)
        run_crawl(odd_dir, store, budget=BUDGET)
    monkeypatch.setattr(crawling, "reachable_pages", stop_here)
    assert_same_rows(
        run_crawl(odd_dir, store, budget=BUDGET).read("pages"),
        expected.crawl_sites(BUDGET),
    )
    assert run_crawl(odd_dir, store, budget=BUDGET).version == 1


def test_crawls_only_selected_sites(odd_dir, expected, store):
    pages = run_crawl(odd_dir, store, only_sites=["www.a.test"]).read("pages")
    assert_same_rows(
        pages, [row for row in expected.crawl_sites() if row[1] == "a.test"]
    )


def test_site_graph_handles_hosts_too_large_for_one_task(spark, odd_dir, expected):
    edges = links.same_host_links(load_table(spark, odd_dir, "page_links"))
    seeds = inputs.starts(spark, odd_dir)
    with force_large_table_plans(spark, rows_per_task=15):
        assert_same_rows(
            site_graph.reachable_pages(seeds, edges), expected.reachable_pages()
        )
        assert_same_rows(site_graph.link_islands(edges, seeds), expected.link_islands())
        within_max_depth = [page for page in expected.reachable_pages() if page[2] <= 2]
        assert_same_rows(
            site_graph.reachable_pages(seeds, edges, max_depth=2), within_max_depth
        )


def test_long_chain_in_large_host_converges_in_few_iterations(spark, monkeypatch):
    urls = [f"{n:04}" for n in random.Random(1).sample(range(4_000), 4_000)]
    chain = ["root", *urls[:400]]
    depth_one_urls = urls[400:]
    pairs = [
        *pairwise(chain),
        *(("root", page) for page in depth_one_urls),
        *pairwise(depth_one_urls),
    ]
    edges = spark.createDataFrame(
        [("a.test", *p) for p in pairs], ["host", "src_url", "dst_url"]
    )
    seeds = spark.createDataFrame([("a.test", "root")], ["host", "url"])
    explore_spy = Mock(wraps=site_graph._explore_blocks)
    monkeypatch.setattr(site_graph, "_explore_blocks", explore_spy)
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        depths = dict(
            collect_rows(site_graph.reachable_pages(seeds, edges).drop("host"))
        )
    assert depths == dict.fromkeys(depth_one_urls, 1) | {
        page: depth for depth, page in enumerate(chain)
    }
    assert explore_spy.call_count < 10


def test_large_host_iteration_writes_only_updated_depths(spark, monkeypatch):
    depth_one_urls = [f"{n:04}" for n in range(3_000)]
    chain = ["0000", "2999+", "0000+", "2998+", "0001+"]
    pairs = [
        *pairwise(chain),
        *(
            (src, dst)
            for page in depth_one_urls
            for src, dst in [("-", page), (page, "-")]
        ),
    ]
    pairs += [(page, "-") for page in chain[1:]]
    edges = spark.createDataFrame(
        [("a.test", *p) for p in pairs], ["host", "src_url", "dst_url"]
    )
    seeds = spark.createDataFrame([("a.test", "-")], ["host", "url"])
    measured_tables = []

    def measure_spy(df, **metrics):
        measured_tables.append(measure(df, **metrics))
        return measured_tables[-1]

    monkeypatch.setattr(site_graph, "measure", measure_spy)
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        depths = dict(
            collect_rows(site_graph.reachable_pages(seeds, edges).drop("host"))
        )
    assert depths == dict.fromkeys(depth_one_urls, 1) | {
        p: n for n, p in enumerate(["-", *chain])
    }
    row_counts = [
        table.metrics["n_rows"]
        for table in measured_tables
        if "depth" in table.rows.columns
    ]
    assert (
        row_counts[3] >= len(depth_one_urls)
        and len(row_counts) >= 10
        and max(row_counts[5:]) < 5
    )


def test_link_rank_without_broadcasts(spark, odd_dir, expected):
    with force_large_table_plans(spark):
        ranks = link_rank(load_table(spark, odd_dir, "page_links"), iterations=3)
        assert_same_rows(ranks, expected.link_rank(iterations=3))


def test_robots_rules_depend_on_user_agent(spark, odd_dir):
    rules = robots.parse_robots_rules(
        load_table(spark, odd_dir, "robots_files"), "ExampleBot-Images/2"
    )
    assert_same_rows(rules.where("host = 'a.test'"), [("a.test", False, "/p")])


def test_robots_matching_avoids_catastrophic_backtracking(spark):
    rule = "a.test", False, "/" + "*a" * 40 + "*b$"
    compiled_rules = robots.compile_robots_rules(
        spark.createDataFrame([rule], ["host", "allow", "pattern"])
    )
    urls = [
        ("a.test", "http://a.test/" + "a" * 2_000 + suffix) for suffix in ("bc", "bcb")
    ]
    actual = robots.check_robots(
        spark.createDataFrame(urls, ["host", "url"]), compiled_rules
    )
    assert_same_rows(actual, [(*urls[0], True), (*urls[1], False)])


def test_random_robots_rules_match_brute_force(spark):
    rng = random.Random(1)

    def random_text(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(1, 5)))

    hosts = [f"{n}.test" for n in range(150)]
    rules = {
        h: {(rng.random() < 0.4, random_text("///**$a.|\\é😀")) for _ in range(12)}
        for h in hosts
    }
    rows = [(host, *rule) for host in hosts for rule in rules[host]]
    compiled_rules = robots.compile_robots_rules(
        spark.createDataFrame(rows, ["host", "allow", "pattern"])
    )
    urls = [(host, f"http://{host}/{random_text('/*$a.|é😀')}") for host in hosts * 30]
    actual = robots.check_robots(
        spark.createDataFrame(urls, ["host", "url"]), compiled_rules
    )
    assert_same_rows(
        actual,
        [(host, url, is_allowed_by_robots(rules[host], url)) for host, url in urls],
    )
