"""Map-side resolution of the links in HTML responses to canonical target URLs.

Pages on a site share navigation links, and most links depend on only part of the page URL: its
origin, its directory or none of it. Pages are therefore parsed in bundles that deduplicate links
by href and that URL part, so the expensive URL rules run once per distinct link in a bundle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesift.functions.expressions import built_once, evaluate_once, let
from sitesift.functions.pages import links_of
from sitesift.functions.urls import canonical_url, resolve_url, url_parts

_BUNDLE_SCHEMA = (
    "bases array<struct<url binary, href string>>, links array<struct<base_no int, href string>>, "
    "pages array<struct<fetch_id long, link_nos array<int>>>"
)
_ENTRIES_PER_BUNDLE = 20_000

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*:"
_ABSOLUTE_URL_RE = re.compile(_SCHEME_PATTERN)
_DIRECTORY_AND_ORIGIN_RE = re.compile(
    rf"(((?:{_SCHEME_PATTERN})?(?://[^/?#]*+)?)(?:[^?#]*/)?)".encode()
)


def resolve_link_targets(responses: DataFrame) -> DataFrame:
    """Map each ``fetch_id, url, html`` row to ``fetch_id, targets`` (distinct canonical links)."""
    return (
        build_link_bundles(responses)
        .select("links", "pages", _base_parts())
        .select("pages", _resolved_links())
        .select(inline(transform("pages", _with_targets)))
    )


def _with_targets(page: Column) -> Column:
    targets = transform(
        page["link_nos"], lambda link_index: col("resolved")[link_index]
    )
    distinct_targets = array_distinct(array_compact(targets))
    return struct(page["fetch_id"].alias("fetch_id"), distinct_targets.alias("targets"))


@built_once
def _base_parts() -> Column:
    def parse_base(base: Column) -> Column:
        def apply_base_href(page_parts: Column) -> Column:
            resolved_parts = url_parts(resolve_url(page_parts, base["href"]))
            return when(base["href"] == "", page_parts).otherwise(resolved_parts)

        return let(url_parts(base["url"].cast("string")), apply_base_href)

    return evaluate_once(transform("bases", parse_base), "parts")


@built_once
def _resolved_links() -> Column:
    def resolve_link(link: Column) -> Column:
        return canonical_url(resolve_url(col("parts")[link["base_no"]], link["href"]))[
            "url"
        ]

    return evaluate_once(transform("links", resolve_link), "resolved")


def build_link_bundles(responses: DataFrame) -> DataFrame:
    """Parse responses into bundles of ``pages`` with deduplicated ``links`` and ``bases``.

    Pages reference links, and links reference bases, by array index.
    """
    schema = to_arrow_schema(StructType.fromDDL(_BUNDLE_SCHEMA))

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        while (bundle := _next_bundle(rows))["pages"]:
            yield pa.RecordBatch.from_pylist([bundle], schema)

    # Cast to binary because a fetched URL may not be valid UTF-8.
    raw = responses.select("fetch_id", coalesce("url", lit("")).cast("binary"), "html")
    return raw.toDF("fetch_id", "url", "html").mapInArrow(
        bundle_partition, _BUNDLE_SCHEMA
    )


def _next_bundle(rows: Iterator[tuple[int, bytes, bytes]]) -> dict:
    bases, links, pages, n_entries = {}, {}, [], 0
    for fetch_id, url, html in rows:
        (base_href, hrefs), (directory, origin) = (
            links_of(html),
            _DIRECTORY_AND_ORIGIN_RE.match(url).groups(),
        )
        prefix_by_char, link_indices = {"/": origin, "?": url, "#": url}, []
        for href in hrefs:
            ref = base_href or href
            prefix = (
                b""
                if _ABSOLUTE_URL_RE.match(ref)
                else prefix_by_char.get(ref[0], directory)
            )
            base_index = bases.setdefault((prefix, base_href), len(bases))
            link_indices.append(links.setdefault((base_index, href), len(links)))
        pages.append((fetch_id, link_indices))
        if (n_entries := n_entries + 1 + len(link_indices)) >= _ENTRIES_PER_BUNDLE:
            break
    return {"bases": list(bases), "links": list(links), "pages": pages}
