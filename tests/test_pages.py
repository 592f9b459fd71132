"""Tests for HTML parsing. All markup is synthetic, and some is deliberately malformed."""

import random
import re

import pytest
from pyspark.sql.functions import col

from sitesift.functions.pages import (
    links_of,
    page_text,
    readable_text,
    response_verdict,
)
from tests.brute_force.web import ParsedPage
from tests.helpers import collect_rows

VERDICT_CASES = {
    b"<html>".ljust(511): "too_short",
    None: "too_short",
    b"<html>".ljust(512): "html",
    b"\n<!doctype html>".ljust(600): "html",
    b"<p>caf\xe9".ljust(600): "html",
    b"<html>".rjust(512): "html",
    b"<html>".rjust(513): "not_html",
    b"<html\n>".ljust(600): "not_html",
    b"<article>".ljust(600): "not_html",
    b"\xef\xbb\xbf<html>".ljust(600): "not_html",
}

TEXT_CASES = {
    b"<title>A &amp; B</title><body><p>x</p><p>y</p></body> z": ("A & B", "xy z"),
    b'<body>a<!-- c --><script>t="</p>&lt;"</script>b': ("", 'at="</p>&lt;"b'),
    b"<head><style>p{}</style></head> <p><b>x<br>y": ("", "xy"),
    b"<title>A</title><body><svg><title>B</title></svg>": ("AB", "B"),
    b"<title>vector<int></title><body>x": ("vector<int>", "x"),
    b"<body><svg><title/></svg>x<p>y": ("", "xy"),
    b"<head><noscript><img src=x></noscript> <script>s</script></head><body>x": (
        "",
        "x",
    ),
    b"<html><head><title>t</title><noscript><link></head><p>hello world</p>": (
        "t",
        "hello world",
    ),
    b"<html><head></head><noscript>Enable JS</noscript><p>x": ("", "Enable JSx"),
    b"<template><p>never closed<body>!": ("", "never closed!"),
    b"<textarea>a<b>c</b></textarea>": ("", "ac"),
    b"<p alt='>' b=\">\" c=d'e>1 < 2<!-->x<!-- never closed": ("", "1 < 2x"),
    b"<p>&#1;&#128;&#x110000;&notit;&#" + b"9" * 5_000 + b";": ("", "\x01€�¬it;�"),
    b"<title>caf\xe9</title><p>fine": ("", "fine"),
    b"<title>fine</title><p x='\xe9'>caf\xc3\xa9<!--\xe9-->": ("fine", "café"),
    b"<p>x" + b"<a b='" * 50_000: ("", "x"),
}

READABLE_TEXT_CASES = {
    b"<title>T</title><li>a</li><li>b&nbsp;c</li>": ("T", "a b\xa0c"),
    b"<p>a<!-- -->b<script>s</script>c<nav>d<nav>e</nav>f</nav>g<footer>h": (
        "",
        "ab c g",
    ),
    b"<p>clean</nav> text<footer>caf\xe9</footer>": ("", "clean text"),
}

LINK_CASES = {
    b"<A HREF=' /a '><a href=/a><a href='#top'><a href><a data-href=/no>": ("", ["/a"]),
    b'<a href="?a=1&amp;b=2&copy=3&lt">': ("", ["?a=1&b=2&copy=3<"]),
    b'<a title="href=/no" href=/first href=/second>': ("", ["/first"]),
    b"<base target=x><base href=/b/><base href=/c/><link href=/no>": ("/b/", []),
    b"<!-- <a href=/no> --><script><a href=/no></script><a href='/caf\xe9'>": ("", []),
    b"<a href=/whole><a href=/cut": ("", ["/whole"]),
}


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (response_verdict, VERDICT_CASES),
        (page_text, TEXT_CASES),
        (readable_text, READABLE_TEXT_CASES),
    ],
)
def test_html_functions_return_expected_values(spark, function, cases):
    pages = spark.createDataFrame([(html,) for html in cases], "html binary")
    actual = [value for (value,) in collect_rows(pages.select(function(col("html"))))]
    assert [tuple(v.values()) if isinstance(v, dict) else v for v in actual] == list(
        cases.values()
    )


def test_extracts_base_url_and_hrefs():
    assert list(map(links_of, LINK_CASES)) == list(LINK_CASES.values())


def test_parsing_matches_stdlib_on_random_markup(spark):
    fragments = (
        b"<p>|</p>|<BODY class='a>b'>|</body>|<nav>|</nav>|<footer>|</FOOTER>|<meta x=1>|<br/>|"
        b"<title>a &amp; b</title>|<script>1<2 && '</p>'</script>|<style>a>b{}</style>|"
        b'<a href=" /x?a=1&amp;b=2 ">|<A HREF=y>|<a href="#z">|</a>|<base href=/b/>|<!-- <p> -->|'
        b"<head>|</head>|<noscript>|</noscript>|<noframes>|</noframes>|<template>|</template>|"
        b"<textarea>|</textarea>|"
        b"word|two words| |\n|&eacute;|&#x3a3;|&lt;|1 < 2|caf\xc3\xa9|\xff"
    ).split(b"|")
    rng = random.Random(1)
    pages = [
        b"".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)
    ]
    head_fragments = [
        fragment
        for fragment in fragments
        if re.search(b"head|no|template|BODY|word|<p>$", fragment)
    ]
    pages += [
        b"".join(rng.choices(head_fragments, k=rng.randrange(10))) for _ in range(3_000)
    ]
    html = col("html")
    pages_df = spark.createDataFrame([(page,) for page in pages], "html binary")
    actual = collect_rows(pages_df.select(page_text(html), readable_text(html)))
    for markup, (text, readable) in zip(pages, actual, strict=True):
        reference = ParsedPage(markup)
        assert text == {"title": reference.title, "body": reference.body}, markup
        assert readable["body"] == reference.readable, markup
        assert set(links_of(markup)[1]) == set(reference.hrefs) - {"#z"}, markup
