"""Tests for URL filtering and host reputation scoring. All hosts and pages are synthetic."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from sitesift.llm import queries
from sitesift.llm.host_reputation import beta_quantile, score_hosts
from sitesift.llm.url_filter import content_quality_label, classify_urls
from sitesift.sources.tables import load_table, table_path
from tests.helpers import (
    force_large_table_plans,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    write_table,
)
from tests.llm.corpora import generate_text

OUTCOMES_SCHEMA = "url string, good boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/de/",
    "://",
    "HTTP://WWW.Example.NET/en/É?q#f",
    "http://example.net/EN/",
    "http://example.net",
    "http://net/",
    "http://magnet/",
    "http://notexample.net/en/",
    "http://example.net:80/",
    "http://É.org/fr/\n://a.net/",
    "a?b://c.org#/fr/",
    "http://a.example.com/de/" + "x" * 200_000,
]


def make_page_outcomes(host, n_good, n_bad):
    return [(f"http://{host}/{n}", n < n_good) for n in range(n_good + n_bad)]


def match_url_rules(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in rules
        for domain, prefix in [rule.split("/", 1)]
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(f"/{prefix}")
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, rules.get(rule)


def simulate_hosts(seed=1):
    """Return each host's true good-page rate, drawn from the model's prior, and sampled pages."""
    rng = random.Random(seed)
    true_rates = {}
    rows = []
    for suffix, mean in {"com": 0.8, "org": 0.7, "co.uk": 0.6, "biz": 0.3}.items():
        for domain in range(40):
            domain_rate = rng.betavariate(4 * mean, 4 * (1 - mean))
            for host in (f"h{n}.d{domain}.{suffix}" for n in range(6)):
                true_rates[host] = rng.betavariate(
                    20 * domain_rate + 1e-3, 20 * (1 - domain_rate) + 1e-3
                )
                rows.append((f"http://{host}/unrated", None))
                for _ in range(rng.choice([0, 1, 2, 5, 30])):
                    rows.append((f"http://{host}/", rng.random() < true_rates[host]))
    return true_rates, rows


def estimate_prior_strength(counts):
    nodes_by_parent = defaultdict(list)
    for key, (n, n_good) in counts.items():
        if n:
            nodes_by_parent[key[:-1]].append((n, n_good / n, (n / (n + 10)) ** 2))
    nodes = [node for siblings in nodes_by_parent.values() for node in siblings]
    within_variance = sum(w * p * (1 - p) for _, p, w in nodes) / sum(
        w * (n - 1) / n for n, _, w in nodes
    )
    excess_sum_squares = effective_weight = 0
    for siblings in nodes_by_parent.values():
        group_weight = sum(w for *_, w in siblings)
        mean = sum(w * p for _, p, w in siblings) / group_weight
        for n, p, w in siblings:
            excess_sum_squares += (
                w * (p - mean) ** 2 - w * (1 - w / group_weight) * within_variance / n
            )
            effective_weight += w * (1 - w / group_weight)
    return within_variance * effective_weight / excess_sum_squares


def compute_expected_posteriors(counts):
    """Compute the reference ``(alpha, beta)`` for each node in ``{(suffix, ...): (n, n_good)}``."""
    if () in counts:
        return {(): (1 + counts[()][1], 1 + counts[()][0] - counts[()][1])}
    correlation = 1 / (estimate_prior_strength(counts) + 1)
    effective_counts = {
        key: np.divide(raw, 1 + (raw[0] - 1) * correlation)
        for key, raw in counts.items()
    }
    parent_counts = defaultdict(float)
    for key, node_counts in effective_counts.items():
        parent_counts[key[:-1]] += node_counts
    parent_posteriors = compute_expected_posteriors(parent_counts)
    posteriors = {}
    for key, (n, n_good) in counts.items():
        leave_one_out_count = (
            sum(parent_posteriors[key[:-1]]) - effective_counts[key][0]
        )
        prior_mean = (
            parent_posteriors[key[:-1]][0] - effective_counts[key][1]
        ) / leave_one_out_count
        strength = (leave_one_out_count + 1) / (
            1 + leave_one_out_count * correlation
        ) - 1
        posteriors[key] = (
            strength * prior_mean + n_good,
            strength * (1 - prior_mean) + n - n_good,
        )
    return posteriors


def test_posteriors_match_reference_and_have_lower_error_than_raw_rates(spark):
    true_rates, rows = simulate_hosts()
    counts = defaultdict(lambda: np.zeros(2))
    for url, good in rows:
        host = url.split("/")[2]
        counts[
            host.split(".", 2)[2], host.split(".", 1)[1], host
        ] += good is not None, bool(good)
    with force_large_table_plans(spark, rows_per_task=30):
        scores = score_hosts(spark.createDataFrame(rows, OUTCOMES_SCHEMA)).collect()
    expected_rows = [
        (*key, *map(float, shapes))
        for key, shapes in compute_expected_posteriors(counts).items()
    ]
    assert_same_rows(
        [(r.suffix, r.domain, r.host, r.alpha, r.beta) for r in scores],
        expected_rows,
        1e-6,
    )

    assert 12 < estimate_prior_strength(counts) < 35
    labelled = [r for r in scores if r.n_labelled]
    posterior_error = sum((r.good_share - true_rates[r.host]) ** 2 for r in labelled)
    assert 3 * posterior_error < sum(
        (r.n_good / r.n_labelled - true_rates[r.host]) ** 2 for r in labelled
    )
    assert np.mean([true_rates[r.host] <= r.bound for r in scores]) > 0.85


@pytest.mark.parametrize("quantile", [0.05, 0.5, 0.95, 0.999])
def test_beta_quantiles_match_empirical_quantiles(spark, quantile):
    shape_values = (0.5, 1.0, 2.5, 20.0, 3e9)
    rng = np.random.default_rng(1)
    shapes = [(a, b) for a in shape_values for b in shape_values]
    df = spark.createDataFrame([(str(ab), *ab) for ab in shapes], ["name", "a", "b"])
    expected_rows = [
        (str(ab), float(np.quantile(rng.beta(*ab, 400_000), quantile))) for ab in shapes
    ]
    assert_same_rows(
        df.select("name", beta_quantile(df.a, df.b, quantile)), expected_rows, 0.03
    )


def test_domain_prior_dominates_until_host_has_enough_labels(spark):
    _, rows = simulate_hosts()
    for n in range(30):
        rows += make_page_outcomes(f"s{n}.farm.com", 0, 12) + make_page_outcomes(
            f"s{n}.sound.com", 12, 0
        )
    cases = {
        "new.farm.com": (0, 0, "block"),
        "lucky.farm.com": (1, 1, "block"),
        "honest.farm.com": (200, 10, "allow"),
        "unlucky.sound.com": (0, 2, "allow"),
        "hijacked.sound.com": (0, 20_000, "block"),
        "new.sound.com": (0, 0, "allow"),
        "unheard.of": (0, 0, "allow"),
    }
    candidates = [(f"http://{host}/next", None) for host in cases]
    rows += [
        page
        for host, case in cases.items()
        for page in make_page_outcomes(host, *case[:2])
    ]
    reputations = score_hosts(spark.createDataFrame(rows + candidates, OUTCOMES_SCHEMA))
    classified = classify_urls(
        spark.createDataFrame(candidates, OUTCOMES_SCHEMA), reputations
    )
    assert_same_rows(
        classified.select("host", "verdict"),
        [(h, case[2]) for h, case in cases.items()],
    )
    overridden = classify_urls(
        classified, reputations, {"farm.com/n": "allow", "new.sound.com": "block"}
    )
    blocked = overridden.where("verdict = 'block'").select("host")
    assert_same_rows(blocked, [("hijacked.sound.com",), ("new.sound.com",)])


def test_extracts_domains_and_suffixes(spark):
    expected_rows = [
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("me:pw@www.shop.com.:8080", "shop.com", "com"),
        ("a.ann.blogs.test", "ann.blogs.test", "blogs.test"),
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("[::1]", "[::1]", ""),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    outcomes = spark.createDataFrame(
        [(f"http://{row[0]}/", 7) for row in expected_rows], ["url", "good"]
    )
    scores = score_hosts(
        outcomes.selectExpr("*", "1 host", "2 n"), shared_suffixes=["blogs.test"]
    )
    actual = scores.select("host", "domain", "suffix", "n_labelled", "good_share")
    assert_same_rows(actual, [(*row, 0, 0.5) for row in expected_rows])


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS * 2, []], ids=["odd", "empty"])
def test_handles_edge_case_urls_and_column_name_collisions(spark, urls):
    pages = spark.createDataFrame([(url, True) for url in urls], OUTCOMES_SCHEMA)
    pages = pages.selectExpr("*", "1 HOST", "2 verdict", "3 `a.b`", "4 _0")
    with force_large_table_plans(spark, rows_per_task=2):
        classified = classify_urls(pages, score_hosts(pages), queries.URL_RULES)
    assert classified.columns[:8] == [
        "url",
        "good",
        "a.b",
        "_0",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    rule_matches = ((url, *match_url_rules(url, queries.URL_RULES)) for url in urls)
    expected_rows = [
        (url, True, 3, 4, *parts, verdict or "allow")
        for url, *parts, verdict in rule_matches
    ]
    assert_same_rows(classified.drop("good_share", "bound"), expected_rows)


def test_thin_and_repetitive_content_is_labelled_low_quality(spark):
    boilerplate = f"<head><title>{generate_text(1, 60)}</title></head><nav>{generate_text(2, 60)}</nav>"
    expected_labels = {
        f"{boilerplate}<p>{generate_text(3, 60)}": True,
        generate_text(4, 40_000): True,
        f"{boilerplate}<p>{generate_text(3, 20)}<script>{generate_text(5, 90)}": False,
        "<p>buy cheap pills now</p>" * 50: False,
        "<" * 200_000: False,
        "": False,
        None: None,
    }
    df = spark.createDataFrame([(html,) for html in expected_labels], "html string")
    assert_same_rows(
        df.select("html", content_quality_label("html")), expected_labels.items()
    )


def test_classifies_sample_pages_without_python_udfs(spark, sample_dir, tmp_path):
    pages = collect_rows(load_table(spark, sample_dir, "pages"))
    pages += [
        (-n, f"http://thin.example.org/{n}", "<p>nothing here") for n in range(1, 40)
    ]
    write_table(table_path(tmp_path, "pages"), "pages", pages)
    classified = queries.url_verdicts(spark, str(tmp_path))
    rule_matches = (
        (n, *match_url_rules(url, queries.URL_RULES)) for n, url, _ in pages
    )
    expected_rows = [
        (n, *parts, verdict or ("allow", "block")[n < 0])
        for n, *parts, verdict in rule_matches
    ]
    assert_same_rows(classified.drop("good_share", "bound"), expected_rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(classified))


def test_rejects_invalid_arguments(spark):
    pages = spark.createDataFrame([], OUTCOMES_SCHEMA)
    with pytest.raises(ValueError, match="quantile"):
        score_hosts(pages, quantile=95)
    reputations = pages.select(
        *(col("url").alias(name) for name in ("host", "good_share", "bound"))
    )
    with pytest.raises(ValueError, match="deny"):
        classify_urls(pages, reputations, {"net/": "deny"})
