"""Reference implementations of the crawl and link queries."""

import math
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import pairwise
from types import SimpleNamespace

from tests.brute_force import web
from tests.brute_force.common import group_rows, host_of, enumerate_within_groups

BUDGET = 10_000
BUDGETS = (BUDGET, 10)


def fetch_id(fetch):
    return fetch.fetch_id


def build_fetch_log(rows):
    """Deduplicate fetches by ``fetch_id`` and add the canonical URL and response verdict."""
    fetches = {}
    for row in rows:
        url, host = web.canonical(row.url)
        ok = url is not None and row.status is not None and 200 <= row.status <= 299
        derived_fields = dict(
            raw_url=row.url, url=url, host=host, ok=ok, verdict=web.verdict(row.html)
        )
        fetches[row.fetch_id] = SimpleNamespace(**vars(row) | derived_fields)
    return list(fetches.values())


def get_first_visits(fetches):
    by_url = group_rows(
        (fetch for fetch in fetches if fetch.ok), lambda fetch: fetch.url
    )
    return [min(url_fetches, key=fetch_id) for url_fetches in by_url.values()]


def select_admitted_pages(visits, sort_key=fetch_id, budget=BUDGET):
    admitted = [
        visit
        for rank, visit in enumerate_within_groups(visits, host_of, sort_key)
        if rank < budget
    ]
    return enumerate_within_groups(
        [visit for visit in admitted if visit.verdict == "html"], host_of, sort_key
    )


def build_page_rows(numbered_visits, body_attr="body"):
    parsed = (
        (page_no, visit, web.ParsedPage(visit.html))
        for page_no, visit in numbered_visits
    )
    return [
        (v.fetch_id, v.host, n, v.url, page.title, getattr(page, body_attr))
        for n, v, page in parsed
    ]


def extract_link_targets(visit):
    page = web.ParsedPage(visit.html)
    base_url = (
        web.resolve(visit.raw_url, page.bases[0]) if page.bases else visit.raw_url
    )
    hrefs = (href for href in page.hrefs if href and not href.startswith("#"))
    return {web.canonical(web.resolve(base_url, href)) for href in hrefs} - {
        (None, None)
    }


def compute_depths(seeds, get_neighbours):
    depths, frontier, depth = {}, set(seeds), 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            target
            for node in frontier
            for target in get_neighbours(node)
            if target not in depths
        }
        depth += 1
    return depths


def is_http_link(link):
    return (link.dst_url or "").startswith(("http://", "https://"))


def count_distinct(rows, column):
    return len({getattr(row, column) for row in rows})


class Crawl:
    @cache
    def fetches(self):
        return build_fetch_log(self.table("fetches"))

    def visits(self):
        return get_first_visits(self.fetches())

    def states(self):
        sorted_fetches = sorted(
            self.fetches(), key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
        )
        return {fetch.url: fetch for fetch in sorted_fetches if fetch.url}

    def starts(self):
        return {(host, url) for url, host, _ in self.start_urls()}

    @cache
    def rules(self):
        return {
            file.host: web.parse_robots_rules(file.robots_txt)
            for file in self.table("robots_files")
        }

    def allows(self, host, url):
        return web.is_allowed_by_robots(self.rules().get(host, ()), url)

    def start_urls(self):
        counts = Counter(
            web.canonical("https://" + row.site) for row in self.table("start_sites")
        )
        return [(url, host, n) for (url, host), n in counts.items() if url]

    def normalize_urls(self):
        return [(f.fetch_id, f.raw_url, f.url, f.host) for f in self.fetches()]

    def dedup_urls(self):
        by_url = group_rows((f for f in self.fetches() if f.ok), lambda f: f.url)
        counts = {
            url: (len(rows), count_distinct(rows, "raw_url"))
            for url, rows in by_url.items()
        }
        return [
            (v.url, v.host, v.fetch_id, v.fetched_at, *counts[v.url])
            for v in self.visits()
        ]

    def visit_budget(self):
        visits = enumerate_within_groups(self.visits(), host_of, fetch_id)
        return [
            (b, v.fetch_id, v.host, v.url, n + 1)
            for b in BUDGETS
            for n, v in visits
            if n < b
        ]

    def screen_responses(self):
        return [(f.fetch_id, len(f.html or b""), f.verdict) for f in self.fetches()]

    def extract_text(self):
        pages = (
            (f, web.ParsedPage(f.html)) for f in self.fetches() if f.verdict == "html"
        )
        return [(f.fetch_id, page.title, page.body) for f, page in pages]

    @cache
    def crawl_ingest(self, budget=BUDGET):
        return build_page_rows(select_admitted_pages(self.visits(), budget=budget))

    def ingest_with_hooks(self):
        def is_blocked(url):
            return "?" in url or url.lower().endswith((".pdf", ".zip", ".phar"))

        return build_page_rows(
            select_admitted_pages([v for v in self.visits() if not is_blocked(v.url)]),
            "readable",
        )

    @cache
    def extract_links(self, budget=BUDGET):
        admitted = select_admitted_pages(self.visits(), budget=budget)
        return [
            (v.url, url, v.host, host)
            for _, v in admitted
            for url, host in extract_link_targets(v)
        ]

    def crawl_sites(self, budget=BUDGET):
        allowed_visits = {v.url: v for v in self.visits() if self.allows(v.host, v.url)}

        def get_crawlable_links(url):
            visit = allowed_visits[url]
            targets = extract_link_targets(visit) if visit.verdict == "html" else ()
            return [
                url
                for url, host in targets
                if host == visit.host and url in allowed_visits
            ]

        depths = compute_depths(
            {url for _, url in self.starts()} & set(allowed_visits), get_crawlable_links
        )
        visited = [allowed_visits[url] for url in depths]
        admitted = select_admitted_pages(
            visited, lambda v: (depths[v.url], v.fetch_id), budget
        )
        return [(*row, depths[row[3]]) for row in build_page_rows(admitted)]

    def crawl_next_batch(self, budget=BUDGET):
        discovered = {
            (dst_host, url)
            for _, url, src_host, dst_host in self.extract_links(budget)
            if src_host == dst_host
        }
        frontier = (discovered | self.starts()) - {
            (f.host, f.url) for f in self.fetches()
        }
        visit_counts = Counter(visit.host for visit in self.visits())
        slots = enumerate_within_groups(
            [page for page in frontier if self.allows(*page)],
            lambda page: page[0],
            None,
        )
        return [
            (url, host, n, 50 * n)
            for n, (host, url) in slots
            if n < budget - visit_counts[host]
        ]

    def detect_page_changes(self):
        latest_by_url = {}
        rows = []
        stored_pages = self.table("page_records")
        for f in sorted(self.fetches(), key=lambda f: (f.fetched_at, f.fetch_id)):
            if f.ok and f.verdict == "html":
                page = web.ParsedPage(f.html)
                latest_by_url[f.url] = f.fetch_id, page.title, page.body, f.host
            elif f.url and f.status in (404, 410):
                latest_by_url[f.url] = f.fetch_id, None, None, f.host
        for p in stored_pages:
            latest_fetch_id, title, body, _ = latest_by_url.get(p.url, [None] * 4)
            content_status = (
                "same" if (title, body) == (p.title or "", p.body or "") else "changed"
            )
            outcome = (
                "unseen"
                if latest_fetch_id is None
                else "gone" if title is None else content_status
            )
            rows.append(
                (p.doc_id, p.host, p.url, outcome, latest_fetch_id, title, body)
            )
        stored_urls = {page.url for page in stored_pages}
        content_status = {
            url: state for url, state in latest_by_url.items() if state[1] is not None
        }
        new_pages = sorted(
            (*state, url)
            for url, state in content_status.items()
            if url not in stored_urls
        )
        first_id = max((page.doc_id for page in stored_pages), default=0) + 1
        for doc_id, (latest_fetch_id, title, body, host, url) in enumerate(
            new_pages, first_id
        ):
            rows.append((doc_id, host, url, "new", latest_fetch_id, title, body))
        return rows

    def crawl_funnel(self, budget=BUDGET):
        visit_ranks = {
            visit.fetch_id: n
            for n, visit in enumerate_within_groups(self.visits(), host_of, fetch_id)
        }

        def get_funnel_stage(f):
            rank = visit_ranks.get(f.fetch_id, -1)
            drop_conditions = not f.url, not f.ok, rank < 0, rank >= budget
            return (
                *drop_conditions,
                f.verdict == "too_short",
                f.verdict == "not_html",
                True,
            ).index(True)

        by_host = group_rows(self.fetches(), lambda f: f.host or "")
        stages_by_host = {
            host: [get_funnel_stage(fetch) for fetch in rows]
            for host, rows in by_host.items()
        }
        return [
            (host, len(stages), *map(stages.count, range(7)))
            for host, stages in stages_by_host.items()
        ]

    def content_type_audit(self):
        def get_audit_key(fetch):
            _, dot, extension = (
                web.split_url(fetch.url)[2].split("/")[-1].rpartition(".")
            )
            declared_type = (fetch.content_type or "").split(";")[0].strip(" ").lower()
            return declared_type, extension.lower() if dot else "", fetch.verdict

        return [
            (
                *key,
                len(rows),
                count_distinct(rows, "host"),
                sum(len(f.html or b"") for f in rows),
            )
            for key, rows in group_rows(
                (f for f in self.fetches() if f.ok), get_audit_key
            ).items()
        ]

    def crawl_delay_audit(self):
        audits = []
        for host, rows in group_rows(
            (f for f in self.fetches() if f.url), host_of
        ).items():
            times = sorted(fetch.fetched_at for fetch in rows)
            gaps_us = [
                (curr - prev) // timedelta(microseconds=1)
                for prev, curr in pairwise(times)
            ]
            timing_stats = (
                sum(gap < 50_000 for gap in gaps_us),
                min(gaps_us, default=None),
                times[0],
                times[-1],
            )
            audits.append(
                (
                    host,
                    len(rows),
                    *timing_stats,
                    sum(not self.allows(host, f.url) for f in rows),
                )
            )
        return audits

    @cache
    def same_host_links(self):
        internal_links = [
            link
            for link in self.table("page_links")
            if is_http_link(link) and link.src_host == link.dst_host
        ]
        counts = Counter(
            (link.src_host, link.src_url, link.dst_url) for link in internal_links
        )
        return [(*link, n) for link, n in counts.items()]

    def next_frontier(self):
        stored_urls = {page.url for page in self.table("page_records")}
        counts = Counter((host, url) for host, _, url, _ in self.same_host_links())
        return [
            (host, url, n)
            for (host, url), n in counts.items()
            if url not in stored_urls
        ]

    def robots_rules(self):
        return [(host, *rule) for host, rules in self.rules().items() for rule in rules]

    def robots_filter(self):
        return [
            (host, url, self.allows(host, url)) for host, url, _ in self.next_frontier()
        ]

    def neighbours(self, both_ways):
        edges = [
            ((host, src), (host, dst)) for host, src, dst, _ in self.same_host_links()
        ]
        edges += [edge[::-1] for edge in edges if both_ways]
        return {
            page: [e[1] for e in out_edges]
            for page, out_edges in group_rows(edges, lambda e: e[0]).items()
        }

    def reachable_pages(self):
        neighbours = self.neighbours(both_ways=False)
        depths = compute_depths(self.starts(), lambda page: neighbours.get(page, ()))
        return [(*page, depth) for page, depth in depths.items()]

    def orphan_pages(self):
        reachable = {(host, url) for host, url, _ in self.reachable_pages()}
        in_degree = Counter(
            (host, dst) for host, src, dst, _ in self.same_host_links() if src != dst
        )
        pages = (
            (page.doc_id, (page.host, page.url)) for page in self.table("page_records")
        )
        return [
            (doc_id, *page, in_degree[page])
            for doc_id, page in pages
            if page not in reachable
        ]

    def link_islands(self):
        neighbours, seeds, component_by_page = (
            self.neighbours(both_ways=True),
            self.starts(),
            {},
        )
        for page in neighbours:
            if page not in component_by_page:
                component = set(compute_depths([page], neighbours.get))
                component_by_page |= dict.fromkeys(
                    component,
                    (min(component)[1], len(component), bool(component & seeds)),
                )
        return [(*page, *component) for page, component in component_by_page.items()]

    def link_rank(self, iterations=20):
        pairs = {
            (link.src_url, link.dst_url)
            for link in self.table("page_links")
            if is_http_link(link)
        }
        nodes = {url for pair in pairs for url in pair}
        edges = [(src, dst) for src, dst in pairs if src != dst]
        out_degree = Counter(src for src, _ in edges)
        in_degree = Counter(dst for _, dst in edges)
        scores = {url: 1 / len(nodes) for url in nodes}
        for _ in range(iterations):
            dangling_mass = sum(
                score for url, score in scores.items() if not out_degree[url]
            )
            next_scores = {
                url: (0.15 + 0.85 * dangling_mass) / len(nodes) for url in nodes
            }
            for src, dst in edges:
                next_scores[dst] += 0.85 * scores[src] / out_degree[src]
            scores = next_scores
        return [(url, scores[url], in_degree[url], out_degree[url]) for url in nodes]

    def prioritized_frontier(self):
        scores = {url: score for url, score, _, _ in self.link_rank()}
        allowed = [(host, url, scores[url]) for host, url in self.stream_frontier()]
        ranked = enumerate_within_groups(
            allowed, lambda p: p[0], lambda p: (-round(math.log(p[2]), 6), p[1])
        )
        return [(*page, rank + 1) for rank, page in ranked]

    def resolve_redirects(self):
        latest_fetches = self.states()
        redirects = (
            fetch
            for fetch in latest_fetches.values()
            if 300 <= (fetch.status or 0) <= 399
        )
        targets = {
            f.url: url for f in redirects if (url := web.canonical(f.redirect_to)[0])
        }

        def follow_redirects(url):
            seen = set()
            while url in targets:
                if url in seen:
                    return None, None, None, True
                seen.add(url)
                url = targets[url]
            return (
                url,
                len(seen),
                latest_fetches[url].status if url in latest_fetches else None,
                False,
            )

        return [(url, *follow_redirects(url)) for url in targets]

    def broken_links(self):
        inlinks = group_rows(self.table("page_links"), lambda link: link.dst_url)
        return [
            (
                url,
                f.status,
                f.fetched_at,
                *(count_distinct(inlinks[url], c) for c in ("src_url", "src_host")),
            )
            for url, f in self.states().items()
            if url in inlinks and (f.status is None or f.status >= 400)
        ]

    def unlisted_hosts(self):
        excluded_hosts = {None, *(host for host, _ in self.starts())}
        external_links = [
            link
            for link in self.table("page_links")
            if is_http_link(link) and link.dst_host != link.src_host
        ]
        rows = []
        for host, links in group_rows(
            external_links, lambda link: link.dst_host
        ).items():
            by_target = group_rows(links, lambda link: link.dst_url)
            top_url = min(
                (-count_distinct(inlinks, "src_url"), url)
                for url, inlinks in by_target.items()
            )[1]
            counts = (
                count_distinct(links, column)
                for column in ("src_host", "src_url", "dst_url")
            )
            rows.append((host, *counts, top_url))
        return [row for row in rows if row[0] not in excluded_hosts]

    def stream_ingest(self):
        rows = build_page_rows(
            select_admitted_pages(self.visits(), budget=float("inf"))
        )
        return [
            (url, host, doc_id, title, body)
            for doc_id, host, _, url, title, body in rows
        ]

    def stream_visit_budget(self):
        visit_counts = Counter(visit.host for visit in self.visits()).items()
        return [
            (b, host, min(n, b), max(n - b, 0))
            for b in BUDGETS
            for host, n in visit_counts
        ]

    def stream_frontier(self):
        return [(host, url) for host, url, allowed in self.robots_filter() if allowed]
