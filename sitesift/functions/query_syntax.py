"""Parse search query syntax into clause table rows. Matching is done with joins elsewhere.

==========================  =================================================
``word``  ``title:word``    a word in title or body, or in a specific field
``"a b"``  ``"a b"~2``      an exact phrase, or a phrase with a slop of 2
``"a b"*``                  a phrase whose last word is a prefix
``url:"http://a.test"``     an exact URL
``title:[a TO c}``          a range; ``[]`` is inclusive, ``*`` is unbounded
``title: IN [a b]``  ``*``  any listed term; all pages
``+a``  ``-a``  ``NOT a``   required; excluded
``a AND b OR (c d)^2``      AND binds tighter than OR; groups; boosts
==========================  =================================================

Parsing never fails. ``malformed`` and ``unknown_field`` queries fall back to plain-text search.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from sitesift.functions.expressions import batch_udf
from sitesift.functions.tokens import TOKEN_CHARACTER, sanitize_text

_PARSED_QUERY_SCHEMA = (
    "struct<verdict: string, clauses: array<struct<clause_no: int, parent_no: int, level: int, "
    "occur: string, kind: string, field: string, text: string, terms: array<string>, slop: int, "
    "lo: string, hi: string, lo_inc: boolean, hi_inc: boolean, boost: double>>>"
)
_FIELDS = (None, "title", "body", "url")
_OCCUR_BY_OPERATOR = {"+": "must", "-": "must_not", "NOT": "must_not", None: None}

# Unicode whitespace. Python's \s also matches four control characters, excluded here.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_WORD_CHAR = r"""(?:[^\s:^"()\[\]{}]|[\x1c-\x1f])"""
_WORD = rf"(?![+-]|(?:AND|OR|NOT|IN)(?!{_WORD_CHAR})){_WORD_CHAR}++"
_VALUE = rf'(?:"[^"]*+"|{_WORD})'
_BOOST = r"(?:\^(?P<boost>[0-9]++(?:\.[0-9]++)?))?"
_ITEM = re.compile(
    rf"""
    (?: (?P<sign>[+-]|NOT) (?:(?<=T){_WHITESPACE}++|(?<!T)) )?
    (?: (?P<field>{_WORD}) : {_WHITESPACE}*+ )?
    (?: (?P<open>\() {_WHITESPACE}*+
      | (?: (?P<word>{_WORD})
          | "(?P<phrase>[^"]*+)" (?:~(?P<slop>[0-9]++)|(?P<begun>\*))?
          | (?(field)|(?!)) (?:
              (?P<opening>[\[{{]) {_WHITESPACE}*+ (?P<lo>{_VALUE}) {_WHITESPACE}++ TO {_WHITESPACE}++
                (?P<hi>{_VALUE}) {_WHITESPACE}*+ (?P<closing>[\]}}])
              | IN {_WHITESPACE}++ \[ {_WHITESPACE}*+ (?P<members>(?:{_VALUE}(?:{_WHITESPACE}++|(?=\])))*) \]
            )
        ) {_BOOST}
    )
    """,
    re.VERBOSE,
)
_CLOSE = re.compile(rf"{_WHITESPACE}*+\){_BOOST}")
_SEPARATOR = re.compile(rf"{_WHITESPACE}++(?:(AND|OR){_WHITESPACE}++)?")
_SYNTAX = re.compile(r"\b(?:AND|OR|NOT)\b|[:^~]")
_PADDING = re.compile(rf"{_WHITESPACE}*+")


def parse_query_syntax(text: Column) -> Column:
    """Parse a query into ``struct<verdict, clauses>``.

    ``verdict`` is ``ok``, ``malformed`` or ``unknown_field``. ``clauses`` is null if the query
    should be searched as plain text. Otherwise ``clause_no`` is each clause's zero-based index,
    and ``parent_no`` and ``level`` describe the nesting.
    """

    def parse_batch(texts: pa.Array) -> list[dict]:
        return list(map(_build_parse_result, texts.to_pylist()))

    return batch_udf(parse_batch, _PARSED_QUERY_SCHEMA)(sanitize_text(text))


def has_operators(text: str) -> bool:
    """Return whether the text parses as a structured query rather than plain text."""
    return _build_parse_result(text)["clauses"] is not None


def _build_parse_result(text: str) -> dict:
    verdict, query = _parse_query_tree(text)
    clauses = list(_flatten_clauses(query)) if verdict == "ok" else []
    # Some syntax, such as OR, is not visible in the clauses but would become a term in plain text.
    is_plain = verdict != "ok" or (
        all(map(_is_plain, clauses)) and not _SYNTAX.search(text)
    )
    return {"verdict": verdict, "clauses": None if is_plain else clauses}


def _is_plain(clause: dict) -> bool:
    signature = (
        clause["kind"],
        clause["occur"],
        clause.get("field"),
        clause.get("boost"),
    )
    return signature == ("text", "should", None, None)


def _parse_query_tree(text: str) -> tuple[str, dict]:
    """Return the verdict and the root group, whose ``runs`` are lists of clauses joined by AND."""
    group_stack = [{"runs": [], "field": None}]
    verdict = "ok"
    follows_and = False
    if (pos := _PADDING.match(text).end()) == len(text):
        return verdict, group_stack[0]
    while item := _ITEM.match(text, pos):
        pos, group = item.end(), group_stack[-1]
        verdict = verdict if item["field"] in _FIELDS else "unknown_field"
        field = item["field"] or group["field"]
        occur = _OCCUR_BY_OPERATOR[item["sign"]]
        clause = _parse_clause_args(item, field) | {
            "field": field,
            "occur": occur,
            "boost": _parse_boost(item),
        }
        if not follows_and:
            group["runs"].append([])
        group["runs"][-1].append(clause)
        if item["open"]:
            group_stack.append(clause)
            follows_and = False
            continue
        while len(group_stack) > 1 and (close_match := _CLOSE.match(text, pos)):
            pos, closed_group = close_match.end(), group_stack.pop()
            has_members = any(
                member["kind"] for run in closed_group["runs"] for member in run
            )
            closed_group |= {
                "boost": _parse_boost(close_match),
                "kind": "group" if has_members else None,
            }
        if len(group_stack) == 1 and _PADDING.fullmatch(text, pos):
            return verdict, group_stack[0]
        if not (separator := _SEPARATOR.match(text, pos)):
            break
        pos = separator.end()
        follows_and = separator[1] == "AND"
    return "malformed", group_stack[0]


def _parse_boost(match: re.Match) -> float | None:
    return float(match["boost"]) if match["boost"] else None


def _parse_clause_args(item: re.Match, field: str | None) -> dict:
    """Return a clause's kind and arguments. Text without tokens gets no kind and is ignored."""

    def parse_value(raw: str) -> str | None:
        unquoted = raw.strip('"')
        return (
            None
            if raw == "*"
            else unquoted if field == "url" else "".join(map(str.lower, unquoted))
        )

    if item["open"]:
        return {"kind": "group", "runs": []}
    if item["members"] is not None:
        return {
            "kind": "set",
            "terms": [parse_value(m) for m in re.findall(_VALUE, item["members"])],
        }
    if item["opening"]:
        inclusive = {"lo_inc": item["opening"] == "[", "hi_inc": item["closing"] == "]"}
        return {
            "kind": "range",
            "lo": parse_value(item["lo"]),
            "hi": parse_value(item["hi"]),
            **inclusive,
        }
    if item["word"] == "*":
        return {"kind": "range" if field else "all"}
    text = item["word"] or item["phrase"]
    if field == "url":
        return {"kind": "url", "text": text}
    if not TOKEN_CHARACTER.search(text):
        return {"kind": None}
    if item["slop"]:
        return {
            "kind": "near",
            "text": text,
            "slop": int(min(float(item["slop"]), 1e9)),
        }
    kind = "text" if item["word"] else "prefix" if item["begun"] else "phrase"
    return {"kind": kind, "text": text}


def _members(group: dict) -> list[dict]:
    """Return a group's child clauses with ``occur`` resolved.

    Clauses joined by AND are required together and all others are optional, unless overridden
    by ``+``, ``-`` or ``NOT``.
    """

    def with_default_occur(run: list[dict], occur: str) -> list[dict]:
        return [
            clause | {"occur": clause["occur"] or occur}
            for clause in run
            if clause["kind"]
        ]

    runs, members = group["runs"], []
    for run in runs:
        if len(run) == 1 or len(runs) == 1:
            members += with_default_occur(run, "should" if len(run) == 1 else "must")
        else:
            members.append({"kind": "group", "occur": "should", "runs": [run]})
    return members


def _flatten_clauses(query: dict) -> Iterator[dict]:
    queue = [(clause, None, 0) for clause in _members(query)]
    for clause_no, (clause, parent_no, level) in enumerate(queue):
        yield clause | {"clause_no": clause_no, "parent_no": parent_no, "level": level}
        members = _members(clause) if clause["kind"] == "group" else []
        # "a AND (-b)" means a without b, so a required negative-only group needs a match-all clause.
        if clause["occur"] == "must" and {member["occur"] for member in members} == {
            "must_not"
        }:
            members.append({"kind": "all", "occur": "should", "boost": 0.0})
        queue.extend((member, clause_no, level + 1) for member in members)
