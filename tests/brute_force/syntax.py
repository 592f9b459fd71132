"""Recursive descent parser that converts query strings into clause trees."""

from types import SimpleNamespace

import regex

from tests.brute_force.corpus import SPACE

GAP, PAD = f"{SPACE}+", f"{SPACE}*"
WORD = rf"""[^{SPACE}:^"()\[\]{{}}]+"""


def clause(kind, **attrs):
    attr_names = "occur field text terms slop lo hi lo_inc hi_inc boost members".split()
    return SimpleNamespace(**dict.fromkeys(attr_names) | attrs, kind=kind)


class ParsedQuery:
    """A query's parse status (``verdict``), top-level ``members`` and all its ``leaves``."""

    def __init__(self, text):
        self.rest = text or ""
        self.verdict = "ok"
        self.members = []
        self.leaves = []
        try:
            self.take(PAD)
            self.members = self.query(None) if self.rest else []
            self.need(rf"{PAD}\Z")
        except SyntaxError:
            self.verdict = "malformed"
        if self.verdict != "ok":
            self.members = self.leaves = [clause("text", occur="should", text=text)]

    def take(self, pattern):
        if match := regex.match(pattern, self.rest):
            self.rest = self.rest[match.end() :]
        return match

    def need(self, pattern):
        if not (match := self.take(pattern)):
            raise SyntaxError
        return match

    def word(self):
        word = self.need(WORD)[0]
        if word[0] in "+-" or word in ("AND", "OR", "NOT", "IN"):
            raise SyntaxError
        return word

    def bound(self, field):
        value = quoted[1] if (quoted := self.take('"([^"]*)"')) else self.word()
        return (
            None
            if value == "*" and not quoted
            else value if field == "url" else value.lower()
        )

    def query(self, field):
        and_groups = [[self.item(field)]]
        while not regex.match(rf"{PAD}(\)|\Z)", self.rest):
            if self.need(f"{GAP}(?:(AND|OR){GAP})?")[1] != "AND":
                and_groups.append([])
            and_groups[-1].append(self.item(field))
        members = []
        for and_group in and_groups:
            clauses = [item for item in and_group if item.kind]
            for item in clauses:
                item.occur = item.occur or ("must" if len(and_group) > 1 else "should")
                if item.occur == "must" and {m.occur for m in item.members or ()} == {
                    "must_not"
                }:
                    item.members.append(clause("all", occur="should", boost=0.0))
            is_nested = len(and_group) > 1 and len(and_groups) > 1
            members += (
                [clause("group", occur="should", members=clauses)]
                if is_nested
                else clauses
            )
        return members

    def item(self, field):
        modifier = self.take(f"[+-]|NOT{GAP}")
        if field_prefix := regex.match(f"{WORD}:", self.rest):
            field = self.word()
            self.take(f":{PAD}")
            self.verdict = (
                self.verdict if field in ("title", "body", "url") else "unknown_field"
            )
        item = self.value(field, field_prefix)
        boost = self.take(r"\^([0-9]+(\.[0-9]+)?)")
        item.field, item.boost = field, boost and float(boost[1])
        item.occur = modifier and ("must" if modifier[0] == "+" else "must_not")
        self.leaves.append(item)
        return item

    def value(self, field, field_prefix):
        if self.take(rf"\({PAD}"):
            members = self.query(field)
            _ = self.need(rf"{PAD}\)")
            return clause("group" if members else None, members=members)
        if field_prefix and (opening := self.take(rf"([\[{{]){PAD}")):
            lo = self.bound(field)
            _ = self.need(f"{GAP}TO{GAP}")
            hi = self.bound(field)
            closing = self.need(rf"{PAD}([\]}}])")
            return clause(
                "range",
                lo=lo,
                hi=hi,
                lo_inc=opening[1] == "[",
                hi_inc=closing[1] == "]",
            )
        if field_prefix and self.take(rf"IN{GAP}\["):
            terms = []
            while not self.take(rf"{PAD}\]"):
                self.need(GAP if terms else PAD)
                terms.append(self.bound(field))
            return clause("set", terms=terms)
        if phrase := self.take(r'"([^"]*)"(?:~([0-9]+)|(\*))?'):
            kind = "prefix" if phrase[3] else "near"
            text = phrase[1]
            slop = int(phrase[2] or 0)
        elif (text := self.word()) == "*":
            return clause("range" if field else "all")
        else:
            kind, slop = "text", None
        has_tokens = regex.search(r"[\p{Alphabetic}\p{N}]", text)
        return clause(
            "url" if field == "url" else has_tokens and kind, text=text, slop=slop
        )
