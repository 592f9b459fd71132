"""Reference implementations of tokenization, scoring and snippet generation."""

import html
import math
from collections import Counter, defaultdict
from functools import cache

import regex

FIELDS = ("title", "body")
SPACE = r"\p{White_Space}"


@cache
def spans(text):
    """Return ``(pos, term, start, end)`` for each token, with offsets in characters."""
    matches = enumerate(
        regex.finditer(r"[\p{Alphabetic}\p{Nd}\p{Nl}\p{No}]+", text or "")
    )
    valid_matches = ((pos, m) for pos, m in matches if len(m[0].encode()) < 40)
    return [
        (pos, "".join(c.lower() for c in m[0]), *m.span()) for pos, m in valid_matches
    ]


def tokens(text):
    return tuple((pos, term) for pos, term, _, _ in spans(text))


def terms(text):
    return [term for _, term in tokens(text)]


def words(text):
    return [word for word in regex.split(SPACE, text or "") if word]


def decoded(raw):
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return ""


def truncate_to_bytes(text, limit):
    return decoded((text or "").encode()[:limit])


def stored_length(dl):
    bits = f"{dl - 24:b}"
    return dl if dl < 40 else 24 + int(bits[:4].ljust(len(bits), "0"), 2)


def sort_by_score(scores):
    return sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))


def rank_hits(scores, k=10):
    """Return ``(rank, doc_id, score)`` for the top ``k`` hits."""
    return [(rank, *hit) for rank, hit in enumerate(sort_by_score(scores)[:k], 1)]


def sum_scores(score_maps):
    total = Counter()
    for scores in score_maps:
        total.update(scores)
    return total


class Corpus:
    def __init__(self, docs):
        self.docs = {doc.doc_id: doc for doc in docs}
        self.lengths = {field: Counter() for field in FIELDS}
        positions = defaultdict(lambda: defaultdict(list))
        for doc in docs:
            for field in FIELDS:
                for pos, term in tokens(getattr(doc, field)):
                    positions[field, term][doc.doc_id].append(pos)
                    self.lengths[field][doc.doc_id] += 1
        self.positions = {key: dict(postings) for key, postings in positions.items()}
        self.totals = {field: self.lengths[field].total() for field in FIELDS}

    def holders(self, field, term):
        return self.positions.get((field, term), {})

    def dictionary(self):
        return {
            key: (len(postings), sum(map(len, postings.values())))
            for key, postings in self.positions.items()
        }

    def idf(self, field, phrase):
        doc_freqs = (len(self.holders(field, term)) for _, term in phrase)
        return sum(
            math.log(1 + (len(self.docs) - df + 0.5) / (df + 0.5)) for df in doc_freqs
        )

    @cache
    def occurrences(self, field, phrase, slop=0):
        """Return the phrase frequency for each matching document."""

        def matches_remaining(doc_id, offset, remaining_tokens, remaining_slop):
            if remaining_slop < 0 or not remaining_tokens:
                return remaining_slop >= 0
            (pos, term), *tail = remaining_tokens
            offsets = (
                doc_pos - pos for doc_pos in self.holders(field, term).get(doc_id, ())
            )
            return any(
                matches_remaining(doc_id, o, tail, remaining_slop - abs(o - offset))
                for o in offsets
            )

        counts = Counter()
        for pos, term in phrase[:1]:
            for doc_id, positions in self.holders(field, term).items():
                counts[doc_id] = sum(
                    matches_remaining(doc_id, p - pos, phrase[1:], slop)
                    for p in positions
                )
        return +counts

    @cache
    def scores(self, field, phrase, slop=0, k1=1.2, b=0.75):
        idf, doc_scores = self.idf(field, phrase), {}
        for doc_id, tf in self.occurrences(field, phrase, slop).items():
            avg_length = self.totals[field] / len(self.docs)
            length_ratio = stored_length(self.lengths[field][doc_id]) / avg_length
            doc_scores[doc_id] = (
                idf * (k1 + 1) * tf / (tf + k1 * (1 - b + b * length_ratio))
            )
        return doc_scores

    def text_scores(self, text, fields=FIELDS, **bm25_params):
        return sum_scores(
            self.scores(f, tokens(word), **bm25_params)
            for word in words(text)
            for f in fields
        )

    def snippet(self, text, doc_id):
        """Return ``(fragment, start_byte, n_matches, html)`` for the top-scoring body fragment."""
        weights = {
            term: 1 / (1 + len(self.holders("body", term))) for term in terms(text)
        }
        body = self.trimmed_body(doc_id)
        best_fragment = None
        best_score = 0
        for fragment in self.fragments(doc_id):
            score = sum(weights.get(term, 0) for _, term, _, _ in fragment[1])
            if score > best_score + 1e-12:
                best_fragment, best_score = fragment, score
        if not best_fragment:
            return "", 0, 0, ""
        offset, token_spans = best_fragment
        fragment = body[offset : token_spans[-1][3]]
        highlighted = [html.escape(character) for character in fragment]
        matches = [
            (start, end) for _, term, start, end in token_spans if term in weights
        ]
        for start, end in matches:
            highlighted[start - offset] = "<b>" + highlighted[start - offset]
            highlighted[end - offset - 1] += "</b>"
        return fragment, len(body[:offset].encode()), len(matches), "".join(highlighted)

    @cache
    def trimmed_body(self, doc_id):
        return regex.sub(f"^{SPACE}+", "", self.docs[doc_id].body or "")

    @cache
    def fragments(self, doc_id):
        body = self.trimmed_body(doc_id)
        fragments = [(0, [])]
        for token in spans(body):
            if len(body[fragments[-1][0] : token[3]].encode()) > 150:
                fragments.append((token[2], []))
            fragments[-1][1].append(token)
        return fragments

    def stored(self, doc_id):
        return self.docs[doc_id].url, self.docs[doc_id].title or ""

    @cache
    def top(self, text):
        return rank_hits(self.text_scores(text))

    @cache
    def search(self, text):
        """Return ``(rank, doc_id, score, url, title, html)`` for each search result."""
        return [
            (*hit, *self.stored(hit[1]), self.snippet(text, hit[1])[3])
            for hit in self.top(text)
        ]

    def clause_scores(self, clause):
        fields = [field for field in FIELDS if clause.field in (None, field)]
        phrase = tokens(clause.text)
        match clause.kind:
            case "text":
                return self.text_scores(clause.text, fields)
            case "phrase" | "near":
                slop = max(clause.slop or 0, 0) if clause.kind == "near" else 0
                return sum_scores(self.scores(field, phrase, slop) for field in fields)
            case "prefix" if len(phrase) > 1:
                return sum_scores(
                    dict.fromkeys(self.completions(f, phrase), 1.0) for f in fields
                )
            case "url":
                matched_ids = [
                    doc_id
                    for doc_id, doc in self.docs.items()
                    if doc.url == clause.text
                ]
                idf_ratio = (len(self.docs) - len(matched_ids) + 0.5) / (
                    len(matched_ids) + 0.5
                )
                return dict.fromkeys(matched_ids, math.log(1 + idf_ratio))
            case "set":
                return self.with_value(
                    clause, fields, lambda value: value in (clause.terms or ())
                )
            case "range":
                return self.with_value(
                    clause, fields, lambda value: in_range(value, clause)
                )
            case "all":
                return dict.fromkeys(self.docs, 1.0)
        return {}

    def completions(self, field, phrase):
        pos, prefix = phrase[-1]
        expansions = sorted(
            term for f, term in self.positions if f == field and term.startswith(prefix)
        )
        phrases = ((*phrase[:-1], (pos, term)) for term in expansions[:50])
        return {
            doc_id
            for expanded in phrases
            for doc_id in self.occurrences(field, expanded)
        }

    def with_value(self, clause, fields, predicate):
        if clause.field == "url":
            return {
                doc_id: 1.0 for doc_id, doc in self.docs.items() if predicate(doc.url)
            }
        keys = (key for key in self.positions if key[0] in fields and predicate(key[1]))
        return {doc_id: 1.0 for key in keys for doc_id in self.positions[key]}


def in_range(value, clause):
    if clause.lo is not None and value < clause.lo:
        return False
    if clause.hi is not None and value > clause.hi:
        return False
    return (value, False) not in (
        (clause.lo, clause.lo_inc),
        (clause.hi, clause.hi_inc),
    )
