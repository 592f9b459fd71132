"""Detect HTML responses and extract their title, text and links.

Markup is tokenized into tags and text in one linear pass. No DOM is built: text and link
extraction do not need one, and this avoids losing content to unclosed elements.
"""

import html
import html.entities
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, decode, lit, octet_length, substring, when

from sitesift.functions.expressions import batch_udf
from sitesift.limits import SNIFF_BYTES

# Prefixes that identify an HTML document, per the WHATWG MIME Sniffing standard.
HTML_SIGNATURES = "<(!DOCTYPE HTML|HTML|HEAD|SCRIPT|IFRAME|H1|DIV|FONT|TABLE|A|STYLE|TITLE|B|BODY|BR|P|!--)[ >]"

# Elements that can precede the body without implicitly opening it, per the HTML standard.
_HEAD_TAGS = frozenset(
    "html head base basefont bgsound link meta script style title".split()
)
_HEAD_CONTAINERS = frozenset(("noframes", "noscript", "template"))
_CODE_TAGS = frozenset(("script", "style"))
_BOILERPLATE_TAGS = frozenset(("nav", "footer"))

_WHITESPACE = "\t\n\f\r "
_VALUE = rf"""(?:"[^"]*+"?|'[^']*+'?|[^{_WHITESPACE}>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=[{_WHITESPACE}]*+{_VALUE})*+"
_NAME_END = rf"(?=[{_WHITESPACE}/>])"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))"
# Exclude self-closing <title/> (common in inline SVG) so it does not consume the rest of the page.
_TEXT_ONLY_ELEMENT = (
    rf"<(?!title[{_WHITESPACE}]*/>)(script|style|title){_NAME_END}{_ATTRIBUTES}>?"
    rf"(.*?)(?:</\1{_NAME_END}{_ATTRIBUTES}>?|\Z)"
)
_TAG = rf"<(/?[a-z][^{_WHITESPACE}/>]*+)({_ATTRIBUTES})>"
_UNFINISHED_TAG = r"</?[a-z].*"
_DECLARATION = r"<(?:[!?]|/(?!\Z))[^>]*+>?"
_MARKUP = re.compile(
    "|".join((_COMMENT, _TEXT_ONLY_ELEMENT, _TAG, _UNFINISHED_TAG, _DECLARATION)),
    re.I | re.S | re.ASCII,
)
_ATTRIBUTE_NAME = rf"[^{_WHITESPACE}/][^{_WHITESPACE}/=]*+"
_ATTRIBUTE = re.compile(
    rf"({_ATTRIBUTE_NAME})(?:[{_WHITESPACE}]*+=[{_WHITESPACE}]*+({_VALUE}))?"
)
_ENTITY = re.compile(r"&(?:#([0-9]+);?|#[xX]([0-9A-Fa-f]+);?|([A-Za-z0-9]+[;=]?))")
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")

# (tag, attributes, text), where tag is "/name" for an end tag and "" for plain text. Only plain
# text and text-only elements (script, style, title) have text.
_HtmlToken = tuple[str, str, str]


def response_bytes(content: Column) -> Column:
    """Return the response size in bytes, or 0 for null."""
    return coalesce(octet_length(content), lit(0)).cast("long")


def response_verdict(content: Column, min_bytes: int = SNIFF_BYTES) -> Column:
    """Classify a response as ``too_short``, ``html`` or ``not_html`` by sniffing its first bytes.

    Headers and file extensions are too unreliable to use.
    """
    prefix = decode(substring(content, 1, SNIFF_BYTES), "ISO-8859-1")
    return (
        when(response_bytes(content) < min_bytes, "too_short")
        .when(prefix.rlike(rf"(?i)^[\t\n\f\r ]*+{HTML_SIGNATURES}"), "html")
        .otherwise("not_html")
    )


def page_text(content: Column) -> Column:
    """Extract all text, including scripts, as ``struct<title, body>``.

    Text is concatenated across tags without a separator. A field that is missing or contains
    invalid UTF-8 is empty.
    """
    return _extract_page_fields(content, _extract_all_text)


def readable_text(content: Column) -> Column:
    """Like ``page_text``, but drop scripts, styles and boilerplate, and split words at tags."""
    return _extract_page_fields(content, _extract_readable_text)


def links_of(page: bytes | None) -> tuple[str, list[str]]:
    """Return a page's ``<base>`` URL (empty if absent) and its distinct link targets."""
    tokens = list(_tokenize_html(page or b""))

    def get_hrefs(element: str) -> list[str]:
        hrefs = (
            _extract_href(attributes) for tag, attributes, _ in tokens if tag == element
        )
        return [_valid_text_or_empty(href) for href in hrefs if href is not None]

    targets = dict.fromkeys(
        href for href in get_hrefs("a") if href and not href.startswith("#")
    )
    return next(iter(get_hrefs("base")), ""), list(targets)


def _extract_page_fields(
    content: Column, extract: Callable[[list[_HtmlToken]], dict]
) -> Column:
    def extract_batch(pages: pa.Array) -> list[dict]:
        return [
            extract(list(_tokenize_html(page or b""))) for page in pages.to_pylist()
        ]

    return batch_udf(extract_batch, "struct<title: string, body: string>")(content)


def _tokenize_html(page: bytes) -> Iterator[_HtmlToken]:
    leading_text, *parts = _MARKUP.split(page.decode(errors="surrogateescape"))
    yield "", "", _unescape(leading_text)
    for element, content, tag, attributes, text in batched(parts, _MARKUP.groups + 1):
        if tag:
            yield tag.lower(), attributes, ""
        elif element:
            element = element.lower()
            yield element, "", content if element in _CODE_TAGS else _unescape(content)
        if text:
            yield "", "", _unescape(text)


def _unescape(text: str, in_attribute: bool = False) -> str:
    if "&" not in text:
        return text

    def decode_entity(entity: re.Match) -> str:
        decimal, hexadecimal, name = entity.groups()
        if name:
            # In a URL, "&copy=1" is a query parameter, not a copyright sign.
            is_literal = in_attribute and name not in html.entities.html5
            return entity[0] if is_literal else html.unescape(entity[0])
        # Truncating is safe because eight digits already exceed the maximum code point.
        code_point = int(
            (decimal or hexadecimal).lstrip("0")[:8] or "0", 10 if decimal else 16
        )
        # The HTML standard preserves the control characters that ``html.unescape`` drops.
        return html.unescape(f"&#{code_point};") or chr(code_point)

    return _ENTITY.sub(decode_entity, text)


def _get_body_tokens(pieces: list[_HtmlToken]) -> list[_HtmlToken]:
    """Return the body tokens, starting at the first token that cannot belong to the head.

    A container such as ``noscript`` counts as head content only if it is closed within the head
    and the page has a body tag. Otherwise its content may be the entire body.
    """
    tags = [tag for tag, _, _ in pieces]
    head_end = next(
        (i for i, tag in enumerate(tags) if tag in ("/head", "body")), len(tags)
    )
    last_index_in_head = dict(zip(tags, range(head_end))) if "body" in tags else {}
    closing_tag = None
    for index, (tag, _, text) in enumerate(pieces):
        if closing_tag:
            closing_tag = None if tag == closing_tag else closing_tag
        elif tag in _HEAD_CONTAINERS and index < head_end:
            closing_tag = (
                f"/{tag}" if last_index_in_head.get(f"/{tag}", 0) > index else None
            )
        elif not tag and text.strip(_WHITESPACE):
            return [("", "", text.lstrip(_WHITESPACE)), *pieces[index + 1 :]]
        elif tag and tag not in _HEAD_TAGS and not tag.startswith("/"):
            return pieces[index:]
    return []


def _valid_text_or_empty(text: str) -> str:
    return text if text.isascii() or not _UNDECODED_BYTE.search(text) else ""


def _extract_title(pieces: list[_HtmlToken]) -> str:
    return _valid_text_or_empty(
        "".join([text for tag, _, text in pieces if tag == "title"])
    )


def _extract_all_text(pieces: list[_HtmlToken]) -> dict:
    body = "".join([text for _, _, text in _get_body_tokens(pieces)])
    return {"title": _extract_title(pieces), "body": _valid_text_or_empty(body)}


def _extract_readable_text(pieces: list[_HtmlToken]) -> dict:
    text_parts, boilerplate_depth = [], Counter()
    for tag, _, text in _get_body_tokens(pieces):
        name = tag.removeprefix("/")
        if name in _BOILERPLATE_TAGS:
            boilerplate_depth[name] = max(
                boilerplate_depth[name] + (1 if tag == name else -1), 0
            )
        filtered_text = "" if tag in _CODE_TAGS or boilerplate_depth.total() else text
        text_parts.append(f" {filtered_text} " if tag else filtered_text)
    body = re.sub(f"[{_WHITESPACE}]+", " ", "".join(text_parts)).strip(" ")
    return {"title": _extract_title(pieces), "body": _valid_text_or_empty(body)}


def _extract_href(attributes: str) -> str | None:
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "href":
            unquoted = value[1:-1] if value.startswith(("'", '"')) else value
            return _unescape(unquoted, in_attribute=True).strip(_WHITESPACE)
    return None
