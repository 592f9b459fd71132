"""Brute-force reference implementations of the search, request log and evaluation queries."""

import math
import re
from collections import Counter
from functools import cache
from itertools import product
from statistics import fmean
from types import SimpleNamespace
from urllib.parse import unquote_plus

import numpy as np

from tests.brute_force import crawl
from tests.brute_force.common import group_rows
from tests.brute_force.corpus import (
    FIELDS,
    Corpus,
    sum_scores,
    sort_by_score,
    truncate_to_bytes,
    rank_hits,
    spans,
    terms,
    tokens,
    words,
)
from tests.brute_force.syntax import ParsedQuery


def build_truncated_corpus(rows):
    """Build a corpus from ``(doc_id, ..., url, title, body)`` rows, truncated to indexer limits."""
    return Corpus(
        [
            SimpleNamespace(
                doc_id=doc_id,
                url=url,
                title=truncate_to_bytes(title, 1_024),
                body=truncate_to_bytes(body, 51_200),
            )
            for doc_id, *_, url, title, body in rows
        ]
    )


def get_boost(clause):
    return (
        clause.boost
        if clause.boost is not None and math.isfinite(clause.boost)
        else 1.0
    )


def combine_hits(members):
    """Combine the ``(occur, hits)`` pairs of a boolean group's members into the group's hits."""
    by_occur = (
        [hits for o, hits in members if o == occur]
        for occur in ("must", "should", "must_not")
    )
    required, optional, excluded = by_occur
    return {
        doc_id: score
        for doc_id, score in sum_scores(required + optional).items()
        if all(doc_id in hits for hits in required)
        and not any(doc_id in hits for hits in excluded)
    }


def parse_request(request):
    pairs, n_malformed = [], 0
    for raw in (request.raw_query or "").split("&"):
        try:
            if re.search(";|%(?![0-9a-fA-F]{2})", raw):
                raise ValueError(raw)
            pairs.append(
                [
                    unquote_plus(part, errors="strict")
                    for part in raw.partition("=")[::2]
                ]
            )
        except ValueError:
            n_malformed += 1
    text = " ".join(value for key, value in pairs if key == "query")
    action = (
        "domains"
        if "show_indexed_domains" in dict(pairs)
        else "search" if text else "form"
    )
    return SimpleNamespace(**vars(request), action=action, text=text, n_bad=n_malformed)


def one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def dcg(relevances):
    return sum(
        relevance / math.log2(rank + 1) for rank, relevance in enumerate(relevances, 1)
    )


class Searching:
    def queries(self):
        return [(query.query_id, query.text) for query in self.table("saved_queries")]

    def per_query(self, get_rows):
        return [
            (query_id, *row)
            for query_id, text in self.queries()
            for row in get_rows(text)
        ]

    def term_lookup(self):
        corpus = self.corpus()

        def get_postings(text):
            for (term, query_tf), field in product(
                Counter(terms(text)).items(), FIELDS
            ):
                postings = corpus.holders(field, term)
                lengths = corpus.lengths[field]
                for doc_id, positions in postings.items():
                    yield term, field, doc_id, len(positions), lengths[doc_id], len(
                        postings
                    ), query_tf

        return self.per_query(get_postings)

    def bm25_score(self):
        def score_docs(text):
            unigrams = [((0, term),) for term in terms(text)]
            title, body = (
                sum_scores(self.corpus().scores(f, u) for u in unigrams) for f in FIELDS
            )
            return [(d, title[d], body[d], title[d] + body[d]) for d in {*title, *body}]

        return self.per_query(score_docs)

    def match_text(self):
        return self.per_query(lambda text: self.corpus().text_scores(text).items())

    def top_k(self):
        return self.per_query(self.corpus().top)

    def approx_top_k(self):
        return [
            (query_id, doc_id, rank, score)
            for query_id, rank, doc_id, score in self.top_k()
        ]

    def best_snippets(self):
        corpus = self.corpus()
        return self.per_query(
            lambda t: [(d, *corpus.snippet(t, d)[:3]) for _, d, _ in corpus.top(t)]
        )

    def search_batch(self):
        return self.per_query(self.corpus().search)

    def results_json(self):
        """Return each query's JSON array, representing each object as a list of key-value pairs."""

        def build_results(text):
            keys = "url", "title", "body_snippet_html"
            results = [
                list(zip(keys, result[3:])) for result in self.corpus().search(text)
            ]
            return [(len(results), results)]

        return self.per_query(build_results)

    def explain_scores(self):
        corpus = self.corpus()

        def get_score_contributions(text):
            top_doc_ids = [doc_id for _, doc_id, _ in corpus.top(text)]
            for doc_id, (n, word), field in product(
                top_doc_ids, enumerate(words(text)), FIELDS
            ):
                query = field, tokens(word)
                if tf := corpus.occurrences(*query)[doc_id]:
                    yield doc_id, n, field, word, tf, corpus.idf(*query), corpus.scores(
                        *query
                    )[doc_id]

        return self.per_query(get_score_contributions)

    def hits_by_host(self):
        corpus = self.corpus()

        def aggregate_by_host(text):
            by_host = group_rows(
                sort_by_score(corpus.text_scores(text)),
                lambda h: corpus.docs[h[0]].host,
            )
            return [
                (h, len(hits), *hits[0], n)
                for n, (h, hits) in enumerate(by_host.items(), 1)
            ]

        return self.per_query(aggregate_by_host)

    def ranking_drift(self):
        return self.drift(self.corpus(), self.recrawled_corpus())

    def cap_impact(self):
        return self.drift(self.corpus(), build_truncated_corpus(self.page_store()))

    def drift(self, *corpora):
        def get_rank_changes(text):
            before, after = (
                {doc_id: rank for rank, doc_id, _ in c.top(text)} for c in corpora
            )
            for doc_id in before | after:
                old, new = before.get(doc_id), after.get(doc_id)
                if old and new:
                    yield doc_id, old, new, (
                        "up" if new < old else "down" if new > old else "same"
                    )
                else:
                    yield doc_id, old, new, "left" if old else "entered"

        return self.per_query(get_rank_changes)

    def fetch_to_search(self):
        return self.per_query(build_truncated_corpus(self.crawl_ingest()).search)

    def passage_results(self, rows):
        corpus = build_truncated_corpus(rows)
        return [
            (q.item_id, *row)
            for q in self.table("benchmark")
            for row in corpus.search(q.text)
        ]

    def search_web_pages(self):
        fetches = crawl.build_fetch_log(
            SimpleNamespace(
                fetch_id=p.page_id, url=p.url, status=200, html=(p.html or "").encode()
            )
            for p in self.table("pages")
        )
        return self.passage_results(
            crawl.build_page_rows(
                crawl.select_admitted_pages(crawl.get_first_visits(fetches))
            )
        )

    def search_documents(self):
        docs = self.table("documents")
        rows = [
            (d.doc_id, d.source, (d.text or "").split("\n")[0], d.text) for d in docs
        ]
        return [(*result[:5], result[6]) for result in self.passage_results(rows)]

    @cache
    def clause_hits(self):
        return {
            c.clause_id: self.corpus().clause_scores(c)
            for c in self.table("query_clauses")
        }

    def boosted(self, clause):
        hits = self.clause_hits()[clause.clause_id]
        return {doc_id: score * get_boost(clause) for doc_id, score in hits.items()}

    def hits_of_kind(self, kind):
        ids = [
            clause.clause_id
            for clause in self.table("query_clauses")
            if clause.kind == kind
        ]
        return [(key, *hit) for key in ids for hit in self.clause_hits()[key].items()]

    def match_field(self):
        return self.hits_of_kind("text")

    def match_url(self):
        return self.hits_of_kind("url")

    def match_phrase(self):
        return self.hits_of_kind("phrase")

    def match_near(self):
        return self.hits_of_kind("near")

    def match_phrase_prefix(self):
        return self.hits_of_kind("prefix")

    def match_range(self):
        return self.hits_of_kind("range")

    def match_set(self):
        return self.hits_of_kind("set")

    def match_all(self):
        return self.hits_of_kind("all")

    def boost_clauses(self):
        return [
            (clause.clause_id, doc_id, score, score * get_boost(clause))
            for clause in self.table("query_clauses")
            for doc_id, score in self.clause_hits()[clause.clause_id].items()
        ]

    def searches_by_id(self):
        return group_rows(
            self.table("query_clauses"), lambda clause: clause.search_id
        ).items()

    def flat_hits(self, *occurs):
        rows = []
        for search_id, clauses in self.searches_by_id():
            is_flat = all(
                clause.kind != "group" and clause.parent_id is None
                for clause in clauses
            )
            if is_flat and any(clause.occur == occurs[0] for clause in clauses):
                members = [
                    (c.occur, self.boosted(c)) for c in clauses if c.occur in occurs
                ]
                n_should = Counter(
                    d for occur, hits in members if occur == "should" for d in hits
                )
                rows += [
                    (search_id, d, score, n_should[d])
                    for d, score in combine_hits(members).items()
                ]
        return rows

    def any_of(self):
        return self.flat_hits("should")

    def all_of(self):
        return self.flat_hits("must", "should")

    def exclude_hits(self):
        return [row[:3] for row in self.flat_hits("must_not", "must", "should")]

    def group_hits(self, clauses, parent_id):
        def get_hits(clause):
            if clause.kind != "group":
                return self.boosted(clause)
            nested_hits = self.group_hits(clauses, clause.clause_id)
            return {
                doc_id: score * get_boost(clause)
                for doc_id, score in nested_hits.items()
            }

        return combine_hits(
            [(c.occur, get_hits(c)) for c in clauses if c.parent_id == parent_id]
        )

    def boolean_search(self):
        return [
            (search_id, *hit, *self.corpus().stored(hit[1]))
            for search_id, clauses in self.searches_by_id()
            for hit in rank_hits(self.group_hits(clauses, None))
        ]

    @cache
    def requests(self):
        return list(
            {
                r.request_id: parse_request(r) for r in self.table("search_requests")
            }.values()
        )

    def searched(self):
        return [request for request in self.requests() if request.action == "search"]

    def assemble_queries(self):
        return [(r.request_id, r.action, r.text, r.n_bad) for r in self.requests()]

    def typed_hits(self, members):
        def get_hits(c):
            hits = (
                self.typed_hits(c.members)
                if c.members
                else self.corpus().clause_scores(c)
            )
            return {doc_id: score * get_boost(c) for doc_id, score in hits.items()}

        return combine_hits([(member.occur, get_hits(member)) for member in members])

    @cache
    def typed_search(self, text):
        parsed, corpus = ParsedQuery(text), self.corpus()
        body_leaves = (leaf for leaf in parsed.leaves if leaf.field in (None, "body"))
        spans_and_text = (
            spans(c.text)[: -1 if c.kind == "prefix" else None] + [c.text]
            for c in body_leaves
        )
        highlight_text = " ".join(
            source[start:end]
            for *token_spans, source in spans_and_text
            for _, _, start, end in token_spans
        )
        return [
            (*hit, *corpus.stored(hit[1]), corpus.snippet(highlight_text, hit[1])[3])
            for hit in rank_hits(self.typed_hits(parsed.members))
        ]

    def search_query_strings(self):
        return self.per_query(self.typed_search)

    def search_typed_queries(self):
        queries = self.table("typed_queries")
        return [
            (q.query_id, *result)
            for q in queries
            for result in self.typed_search(q.text)
        ]

    def check_query_syntax(self):
        queries = (
            self.table("saved_queries") + self.table("typed_queries") + self.searched()
        )
        counts = Counter(query.text or "" for query in queries)
        return [(text, n, ParsedQuery(text).verdict) for text, n in counts.items()]

    def serve_requests(self):
        rows, n_domains = [], len(self.domain_stats())
        for r in self.requests():
            results = self.typed_search(r.text) if r.action == "search" else []
            domain_count = n_domains if r.action == "domains" else None
            for rank, _, _, *display_fields in results or [(0, *[None] * 5)]:
                rows.append(
                    (r.request_id, rank, r.action, *display_fields, domain_count)
                )
        return rows

    def stream_search(self):
        search = self.corpus().search
        return [
            (r.request_id, *result[:5])
            for r in self.searched()
            for result in search(r.text)
        ]

    def zero_result_queries(self):
        by_text = group_rows(
            sorted(self.searched(), key=lambda r: r.received_at), lambda r: r.text
        )
        return [
            (
                text,
                len(group),
                group[0].received_at,
                group[-1].received_at,
                len(tokens(text)),
            )
            for text, group in by_text.items()
            if not self.corpus().top(text)
        ]

    def spelling_suggestions(self):
        doc_freqs = sum_scores({term: df} for _, term, df, _ in self.term_stats())
        rows = []
        for term, n in Counter(
            t for r in self.searched() for t in set(terms(r.text))
        ).items():
            if term not in doc_freqs:
                candidates = sorted(
                    (-df, other)
                    for other, df in doc_freqs.items()
                    if one_edit_apart(term, other)
                )
                rows.append(
                    (term, n, len(candidates), candidates[0][1] if candidates else None)
                )
        return rows

    def latency_budget_report(self):
        rows = []
        timed_requests = [r for r in self.searched() if r.latency_ms is not None]
        for n_words, group in group_rows(
            timed_requests, lambda r: len(words(r.text))
        ).items():
            ms = sorted(request.latency_ms for request in group)
            percentiles = (
                ms[math.ceil(len(ms) * percent / 100) - 1] for percent in (50, 95, 100)
            )
            rows.append(
                (n_words, len(ms), sum(value > 50 for value in ms), *percentiles)
            )
        return rows

    def stream_latency_windows(self):
        def get_window_start(request):
            return request.received_at.replace(minute=0, second=0, microsecond=0)

        rows = []
        for start, requests in group_rows(self.requests(), get_window_start).items():
            searches = [r for r in requests if r.action == "search"]
            ms = [r.latency_ms for r in searches if r.latency_ms is not None]
            counts = len(requests), len(searches), sum(value > 50 for value in ms)
            rows.append(
                (start, *counts, fmean(ms) if ms else None, max(ms, default=None))
            )
        return rows

    def stream_query_alerts(self):
        alerts = {}
        queries = [(query_id, set(terms(text))) for query_id, text in self.queries()]
        for change in sorted(
            self.table("recrawl_records"), key=lambda change: change.crawled_at
        ):
            doc_terms = (
                set() if change.gone else {*terms(change.title), *terms(change.body)}
            )
            for query_id, query_terms in queries:
                if query_terms and query_terms <= doc_terms:
                    alerts.setdefault((query_id, change.doc_id), change.crawled_at)
        return [(*pair, first_seen) for pair, first_seen in alerts.items()]

    @cache
    def judgments(self):
        """Return the mean relevance grade of each judged page, keyed by query and document ID."""
        judged = {query_id: {} for query_id, _ in self.queries()}
        graded = [
            rating
            for rating in self.table("result_ratings")
            if rating.grade in (0, 1, 2, 3)
        ]
        for (query_id, doc_id), ratings in group_rows(
            graded, lambda r: (r.query_id, r.doc_id)
        ).items():
            if query_id in judged and doc_id in self.corpus().docs:
                judged[query_id][doc_id] = fmean(rating.grade for rating in ratings)
        return judged

    def ranking_quality(self, **bm25):
        rows = []
        for query_id, text in self.queries():
            judged = self.judgments()[query_id]
            top = [
                doc_id
                for _, doc_id, _ in rank_hits(self.corpus().text_scores(text, **bm25))
            ]
            gain = dcg(judged.get(doc_id, 0) for doc_id in top)
            idcg = dcg(sorted(judged.values(), reverse=True)[:10])
            n_top_judged = len(judged.keys() & top)
            rows.append(
                (
                    query_id,
                    len(judged),
                    n_top_judged,
                    gain,
                    gain / idcg if idcg else None,
                )
            )
        return rows

    def tune_bm25(self):
        rows = []
        for setting_id, (k1, b) in enumerate(
            product((0.6, 1.2, 2.0), (0.25, 0.75, 1.0)), 1
        ):
            ndcgs = [
                row[-1]
                for row in self.ranking_quality(k1=k1, b=b)
                if row[-1] is not None
            ]
            rows.append((setting_id, k1, b, len(ndcgs), fmean(ndcgs or [0])))
        best = max(rows, key=lambda row: round(row[-1], 6))
        return [(*row, row is best) for row in rows]

    def judged_scores(self):
        """Return ``(query_id, 1, title score, body score, relevance)`` for each judged pair."""
        rows = []
        for query_id, text in self.queries():
            title, body = (self.corpus().text_scores(text, [field]) for field in FIELDS)
            rows += [
                (query_id, 1, title[d], body[d], r)
                for d, r in self.judgments()[query_id].items()
            ]
        return np.array(rows).reshape(-1, 5)

    def learn_field_weights(self, pairs=None):
        pairs = self.judged_scores() if pairs is None else pairs
        if not len(pairs):
            return [(0, 0, 0, 0, 0)]
        x, y = pairs[:, 1:4], pairs[:, 4]
        weights = np.linalg.solve(x.T @ x + np.diag([0, 1, 1]), x.T @ y)
        return [(len(y), *weights, math.sqrt(np.mean((x @ weights - y) ** 2)))]
