"""Reference implementations of the page store, record file and index queries."""

import struct
from collections import Counter
from functools import cache
from types import SimpleNamespace

from tests.brute_force.common import group_rows, host_of, enumerate_within_groups
from tests.brute_force.corpus import (
    FIELDS,
    Corpus,
    truncate_to_bytes,
    decoded,
    terms,
    tokens,
)

BYTE_LIMITS = {"title": 1_024, "body": 51_200}


def values(page):
    return page.host, page.url, page.title, page.body


def pack_record(url: bytes, title: bytes, body: bytes) -> bytes:
    return struct.pack("<HHI", len(url), len(title), len(body)) + url + title + body


def unpack_record(content):
    lengths = struct.unpack("<HHI", content[:8])
    return struct.unpack("".join(f"{length}s" for length in lengths), content[8:])


def validate_record_file(file):
    path_parts = file.path.split("/")
    size = len(file.content)
    if len(path_parts) != 2 or not all(path_parts):
        domain = None
        verdict = "stray"
        expected_size = None
    elif size < 8:
        domain = path_parts[0]
        verdict = "no_header"
        expected_size = None
    else:
        expected_size = 8 + sum(struct.unpack("<HHI", file.content[:8]))
        domain = path_parts[0]
        verdict = "valid" if expected_size == size else "wrong_size"
    return SimpleNamespace(
        **vars(file), domain=domain, verdict=verdict, expected=expected_size
    )


class Indexing:
    @cache
    def corpus(self):
        return Corpus(self.table("page_records"))

    @cache
    def recrawled_corpus(self):
        columns = "doc_id", "host", "url", "title", "body"
        return Corpus(
            [SimpleNamespace(**dict(zip(columns, row))) for row in self.recrawl_merge()]
        )

    def files(self):
        return [validate_record_file(file) for file in self.table("record_files")]

    def page_store(self):
        pages = enumerate_within_groups(
            self.table("page_records"), host_of, lambda page: page.doc_id
        )
        return [
            (p.doc_id, p.host, n, p.url, p.title or "", p.body or "") for n, p in pages
        ]

    def export_record_files(self):
        rows = []
        for doc_id, host, page_no, *texts in self.page_store():
            url, title, body = (text.encode() for text in texts)
            if max(len(url), len(title)) <= 65_535:
                content = pack_record(url, title, body)
                rows.append((doc_id, f"{host}/{page_no}.rec", len(content), content))
        return rows

    def recrawl_merge(self):
        stored_pages = {
            page.doc_id: values(page) for page in self.table("page_records")
        }
        rows = {doc_id: (*page, None, "kept") for doc_id, page in stored_pages.items()}
        for change in sorted(
            self.table("recrawl_records"), key=lambda c: (c.crawled_at, c.change_id)
        ):
            existing = stored_pages.get(change.doc_id)
            outcome = (
                "added"
                if not existing
                else "same" if existing == values(change) else "updated"
            )
            rows[change.doc_id] = (
                None if change.gone else (*values(change), change.change_id, outcome)
            )
        return [(doc_id, *row) for doc_id, row in rows.items() if row]

    def stream_recrawl_upsert(self):
        return [row[:-1] for row in self.recrawl_merge()]

    def validate_records(self):
        return [
            (f.path, f.domain, f.verdict, f.expected, len(f.content))
            for f in self.files()
        ]

    def import_records(self):
        """Return the imported records, omitting ``doc_id`` as it may be any unique number."""
        valid_records = (
            (f, unpack_record(f.content)) for f in self.files() if f.verdict == "valid"
        )
        return [
            (
                f.path,
                f.domain,
                *map(len, raw_fields),
                *map(decoded, raw_fields),
                sum(raw != decoded(raw).encode() for raw in raw_fields),
            )
            for f, raw_fields in valid_records
        ]

    def index_crawl_folder(self, budget=10_000):
        files, truncated_bytes = [], Counter()
        for _, host, page_no, *texts in self.crawl_ingest(budget):
            content = pack_record(*map(str.encode, texts))
            files.append(
                validate_record_file(
                    SimpleNamespace(path=f"{host}/{page_no}.rec", content=content)
                )
            )
            for text, limit in zip(texts[1:], BYTE_LIMITS.values()):
                truncated_bytes[host] += len(text.encode()) - len(
                    truncate_to_bytes(text, limit).encode()
                )
        index_stats = {
            domain: counts for domain, *counts in self.indexed(files, len(files))
        }
        return [
            (
                host,
                *index_stats.get(host, [0] * 6),
                n_fetches - stage_counts[-1],
                stage_counts[3],
                truncated_bytes[host],
            )
            for host, n_fetches, *stage_counts in self.crawl_funnel(budget)
            if host
        ]

    def recrawl_handover(self):
        page_numbers = {(doc_id, host): n for doc_id, host, n, *_ in self.page_store()}
        next_page_no = Counter(host for _, host in page_numbers)
        rows = []
        for doc_id, host, url, title, body, *_ in sorted(self.recrawl_merge()):
            if (doc_id, host) not in page_numbers:
                page_numbers[doc_id, host], next_page_no[host] = (
                    next_page_no[host],
                    next_page_no[host] + 1,
                )
            if max(len(url.encode()), len((title or "").encode())) <= 65_535:
                texts = truncate_to_bytes(
                    title, BYTE_LIMITS["title"]
                ), truncate_to_bytes(body, BYTE_LIMITS["body"])
                n_tokens = sum(len(tokens(text)) for text in texts)
                rows.append(
                    (host, page_numbers[doc_id, host], doc_id, url, *texts, n_tokens)
                )
        return rows

    def index_record_files(self, max_pages=10_000):
        return self.indexed(self.files(), max_pages)

    def indexed(self, all_files, max_pages):
        rows = []
        files_with_domain = [file for file in all_files if file.domain]
        for domain, files in group_rows(
            files_with_domain, lambda file: file.domain
        ).items():
            valid_files = sorted(
                (f.path, f.content) for f in files if f.verdict == "valid"
            )
            docs = [unpack_record(content) for _, content in valid_files[:max_pages]]
            titles = [
                terms(decoded(title[: BYTE_LIMITS["title"]])) for _, title, _ in docs
            ]
            bodies = [
                terms(decoded(body[: BYTE_LIMITS["body"]])) for _, _, body in docs
            ]
            counts = (
                sum(map(len, doc_terms))
                for doc_terms in (titles, bodies, map(set, titles + bodies))
            )
            rows.append(
                (domain, len(files), len(files) - len(valid_files), len(docs), *counts)
            )
        return rows

    def stream_index_records(self):
        return [
            (domain, n_rejected, n_pages, n_title_tokens + n_body_tokens, n_postings)
            for domain, _, n_rejected, n_pages, n_title_tokens, n_body_tokens, n_postings in (
                self.index_record_files(max_pages=None)
            )
        ]

    def cap_fields(self):
        rows = []
        for page in self.table("page_records"):
            before = [getattr(page, field) or "" for field in FIELDS]
            after = [
                truncate_to_bytes(text, limit)
                for text, limit in zip(before, BYTE_LIMITS.values())
            ]
            statuses = (
                "whole" if new == old else "cut" if new else "blanked"
                for new, old in zip(after, before)
            )
            truncated_bytes = len("".join(before).encode()) - len(
                "".join(after).encode()
            )
            rows.append((page.doc_id, *after, *statuses, truncated_bytes))
        return rows

    def cap_per_domain(self):
        return [
            (limit, doc_id, host, url, page_no + 1)
            for limit in (10_000, 10)
            for doc_id, host, page_no, url, _, _ in self.page_store()
            if page_no < limit
        ]

    def tokenize_fields(self):
        texts = (
            (p.doc_id, f, getattr(p, f))
            for p in self.table("page_records")
            for f in FIELDS
        )
        return [
            (doc_id, field, *token)
            for doc_id, field, text in texts
            for token in tokens(text)
        ]

    def build_postings(self):
        return [
            (
                field,
                term,
                doc_id,
                len(positions),
                self.corpus().lengths[field][doc_id],
                positions,
            )
            for (field, term), postings in self.corpus().positions.items()
            for doc_id, positions in postings.items()
        ]

    def term_stats(self):
        return [(*key, *counts) for key, counts in self.corpus().dictionary().items()]

    def field_stats(self):
        n_docs = len(self.corpus().docs)
        return [
            (field, n_docs, total, total / (n_docs or 1))
            for field, total in self.corpus().totals.items()
        ]

    def domain_stats(self):
        counts = Counter(page.host for page in self.table("page_records"))
        seed_hosts = {host for host, _ in self.starts()}
        return [
            (host, counts[host], host in seed_hosts)
            for host in seed_hosts | set(counts)
        ]

    def domain_report_json(self):
        return [
            (host, i, n) for i, (host, n, _) in enumerate(sorted(self.domain_stats()))
        ]

    def index_republish(self):
        rows = []
        for version, corpus in enumerate((self.corpus(), self.recrawled_corpus()), 1):
            for field, total in corpus.totals.items():
                doc_freqs = [
                    df for (f, _), (df, _) in corpus.dictionary().items() if f == field
                ]
                rows.append(
                    (
                        version,
                        field,
                        len(corpus.docs),
                        total,
                        len(doc_freqs),
                        sum(doc_freqs),
                        version == 2,
                    )
                )
        return rows

    def index_apply_changes(self):
        before = self.corpus().dictionary()
        after = self.recrawled_corpus().dictionary()
        joined_stats = (
            (key, before.get(key, (0, 0)), after.get(key, (0, 0)))
            for key in before | after
        )
        return [
            (*key, old[0], new[0], old[1], new[1])
            for key, old, new in joined_stats
            if old != new
        ]

    def purge_barred_pages(self):
        seed_hosts = {host for host, _ in self.starts()}
        rows = []
        for page in self.table("page_records"):
            n_postings = sum(len(set(terms(getattr(page, f)))) for f in FIELDS)
            outcome = "kept"
            if page.host not in seed_hosts:
                n_postings, outcome = 0, "unlisted"
            elif page.url.startswith(("http://", "https://")):
                if not self.allows(page.host, page.url):
                    n_postings, outcome = 0, "disallowed"
            rows.append((page.doc_id, page.host, page.url, outcome, n_postings))
        return rows
