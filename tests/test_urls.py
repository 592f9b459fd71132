import random

from pyspark.sql.functions import col

from sitesift.functions.urls import resolve_url, url_parts
from sitesift.operators.visits import normalize_urls, invalid_sites
from tests.brute_force import web
from tests.helpers import assert_same_rows, collect_rows

CANONICAL_URL_CASES = {
    "HTTPS://WWW.A.test/Docs/#top": ("http://a.test/Docs", "a.test"),
    "http://a.test:80/x/../Docs/index.html": ("http://a.test/Docs", "a.test"),
    "https://a.test:80/": ("http://a.test:80", "a.test"),
    "http://a.test//p?b=2&a=10&a=1&a-b=0": (
        "http://a.test/p?a=1&a=10&a-b=0&b=2",
        "a.test",
    ),
    "http://blog.a.test:8080/%7eu%2f?": (
        "http://blog.a.test:8080/~u%2F",
        "blog.a.test",
    ),
    "http://a.test./für x": ("http://a.test/f%C3%BCr%20x", "a.test"),
    "http://3221225985": ("http://192.0.2.1", "192.0.2.1"),
    "http://0xC0000201": ("http://192.0.2.1", "192.0.2.1"),
    "http://0300.00.02.01": ("http://192.0.2.1", "192.0.2.1"),
    "http://a.test/50%zz": (None, None),
    "http:///docs": (None, None),
    "mailto:someone@a.test": (None, None),
}

# Examples from RFC 3986, section 5.4.
RESOLVED_URL_CASES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g?y#s": "http://a/b/c/g?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "http:g": "http:g",
}

URL_PARTS = [
    *"////..??&&==#:@ +\n$\\üa",
    "..",
    "%2e",
    "%2F",
    "%c3",
    "%",
    "index.php",
    "www.",
    "80",
]


def random_urls(seed, prefixes):
    rng = random.Random(seed)
    suffixes = (
        "".join(rng.choices(URL_PARTS, k=rng.randrange(9))) for _ in range(4_000)
    )
    return [rng.choice(prefixes) + suffix for suffix in suffixes]


def collect_canonical_urls(spark, urls):
    rows = collect_rows(
        normalize_urls(spark.createDataFrame([(url,) for url in urls], "url string"))
    )
    return {raw_url: (url, host) for raw_url, url, host in rows}


def resolve_url_pairs(spark, pairs):
    absolute_url = resolve_url(url_parts(col("base")), col("link"))
    return spark.createDataFrame(pairs, "base string, link string").withColumn(
        "url", absolute_url
    )


def test_normalizes_urls_to_canonical_form(spark):
    assert collect_canonical_urls(spark, CANONICAL_URL_CASES) == CANONICAL_URL_CASES


def test_url_normalization_matches_brute_force(spark):
    urls = random_urls(
        1, ["http://", "https://a.test", "HTTP://www.B.test/", "http://0"]
    )
    assert collect_canonical_urls(spark, urls) == {
        url: web.canonical(url) for url in urls
    }


def test_normalizes_very_long_urls(spark):
    canonical = "http://a.test" + "/x" * 30_000
    assert set(
        collect_canonical_urls(
            spark, [canonical, canonical + "/", canonical + "/y/.."]
        ).values()
    ) == {(canonical, "a.test")}


def test_link_resolution_follows_rfc_3986(spark):
    base_url = "http://a/b/c/d;p?q"
    links_df = resolve_url_pairs(
        spark, [(base_url, link) for link in RESOLVED_URL_CASES]
    )
    assert_same_rows(links_df.drop("base"), RESOLVED_URL_CASES.items())


def test_link_resolution_matches_brute_force(spark):
    base_urls = random_urls(2, ["http://a.test", "https://a.test/b/c"])
    pairs = list(zip(base_urls, random_urls(3, ["", "", "/", "http://b.test"])))
    assert_same_rows(
        resolve_url_pairs(spark, pairs), [(*pair, web.resolve(*pair)) for pair in pairs]
    )


def test_reports_invalid_sites(spark):
    sites_df = spark.createDataFrame(
        [("a.test",), ("",), ("",), ("/docs",)], "site string"
    )
    assert_same_rows(invalid_sites(sites_df), [("", 2), ("/docs", 1)])
