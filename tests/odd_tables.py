"""Generate small input tables that cover edge cases.

All data is synthetic, including the corrupt files and the malformed text.
"""

import random
from datetime import UTC, datetime, timedelta
from urllib.parse import urlencode

from tests.brute_force.indexing import pack_record
from tests.helpers import write_table

LONG_RUN = "q" * 40
WORDS = (
    "the the the a a of file file open fopen fopen_s read Read stream streams std::vec c C++ für "
    f"ΟΔΟΣ οδοσ İz 漢字 किताब x² ½ 3.14 a&b <tag> it's \"said\" {LONG_RUN} {'é' * 19} {'é' * 20} 𝐀𝐁"
).split()
HOSTS = ["a.test"] * 4 + ["b.test", "b.test", "blog.a.test", "c.test"]
SITES = ["a.test", "WWW.A.test/", "a.test", "b.test/p/3", "", "a%.test", "z.test:8080"]
GRADES = [0, 0, 1, 2, 3, 9, None]

URLS = [
    "HTTPS://WWW.A.test/Docs/#top",
    "http://a.test:80/x/../Docs/index.html",
    "https://a.test:80/p",
    "http://a.test:443/p",
    "http://.www.www.a.test.:/",
    "http://a.test//p?b=2&a=1&a=&a-b=0&a",
    "http://a.test/p?",
    "http://a.test?x=%7e%2f+ü#%41",
    "http://blog.a.test:8080/%7eu/%2e%2E/%c3%bc",
    "http://a.test/für alle/😀.PDF",
    "http://a.test/a//../b/./default.aspx",
    "http://a.test/index.html/",
    "http://a.test/index.xhtml",
    "http://a.test/go/http://b.test/x",
    "http://a.test/a.b/c",
    "http://a.test/$1\\",
    "http://someone@A.test/inbox",
    "http://[2001:DB8::1]:8080/x",
    "http://3221225985/",
    "http://0xC0000201/x",
    "http://0300.00.02.01/y",
    "http://99999999999/",
    "http://4294967296/",
    "http://0300.00.02.0400/",
    "http://a.test/50%zz",
    "http://a.test/#100%",
    "http:///docs",
    "http://.../",
    "ftp://a.test/pub",
    " http://a.test/",
    "/relative",
    "",
    None,
]

MARKUP = [
    b"<title>A &amp; B</title><body><p>x</p><p>y</p></body> tail</html> end",
    b'<body>a<!-- <a href="/hidden"> --><script>t="</p><a href=/no>&amp;"</script>b',
    b"<head><style>p{}</style></head>\n<p><b>x<br>y",
    b"<title>A</title><body><svg><title>B</title></svg>",
    b"<html><head><title>caf\xe9</title></head><body>fine <a href='/caf\xe9'>x</a>",
    b"<html><title>fine</title><nav>caf\xe9</nav>clean <nav>a<nav>b</nav>c</nav>d<footer>open",
    b'<p title="a > b">1 < 2 &eacute;&#x2192;&#931;&nbsp;&amp &am &#150; &#0;</p>',
    b'<html><base href="../up/"><base href="/no/"><A HREF=" one ">1</A><a href=?b=2&amp;a=1>2</a>',
    b'<a href="//b.test">x</a><a href="mailto:x@a.test"></a><a href="#top"></a><a href=""></a><a>',
    b"\n\t<!doctype HTML><html><head></head>  bare text<script>never closed",
    b"\xef\xbb\xbf<html>marked",
    b'<?xml version="1.0"?><html>',
    b"<article>no signature",
    b"%PDF-1.7",
]

ROBOTS = {
    "a.test": (
        "Disallow: /early\r\nUSER-AGENT: other\nUser-agent : Example # us\n\nCrawl-delay: 1\n"
        "Disallow: /p/1\nAllow: /p/1$\nallow:/p/12\rDisallow: /*.PDF$\nDisallow:\n"
        "User-agent: *\nDisallow: /\nUser-agent: example\nDisallow: /*?*b=\nDisallow: /new/2\n"
        "Allow: /new/2\nDisallow: /new/*3\nDisallow: /(a|b)+\\E$x\n"
        "User-agent: examplebot-images\nDisallow: /p"
    ),
    "b.test": "User-agent:\nDisallow: /\nUser-agent: *\nDisallow: *7$\nDisallow: *7$\nDisallow: $",
    "blog.a.test": "User-agent: *\nDisallow: /\nUser-agent: examplebot",
    "c.test": "<html>Not found</html>",
    "d.test": None,
    "e.test": "",
}

QUERIES = [
    "c fopen",
    "C FOPEN",
    "fopen_s",
    "the file the",
    "a_file read the_file",
    "οδοσ ΟΔΟΣ",
    "İz　für\xa0漢字",
    f"open_{LONG_RUN}_file",
    f"{LONG_RUN}_file",
    '+"std::vec" -stream AND',
    "the_the किताब",
    "walrus the a of",
    "zzz",
    "?! ++",
    " ",
    "",
    None,
]

TYPED_QUERIES = [
    '+(file OR stream)^2 -"the file" title:c',
    'fopen AND NOT read OR body:[c TO f} AND "a fi"*',
    '* -the url:"http://a.test/p/1"^0.5',
    "title: IN [File read] AND ?",
    '"file the"~2 AND (-walrus)',
    "author:file",
    "file AND",
    "c fopen",
    None,
]

RAW_QUERIES = [
    *(urlencode({"query": text}) for text in TYPED_QUERIES if text),
    "query=c+fopen",
    "query=c%20fopen&ref=x&",
    "query=file&query=&query=fil",
    "query=&query=",
    "query",
    "Query=file",
    "qu%65ry=f%C3%BCr=a",
    "query=file&show_indexed_domains",
    "show_indexed_domains=%zz&query=streamss+stream%2B",
    "query=a;b&query=50%&query=%FF&%E2=%82%AC&query=raed+thee+filx",
    "query=%EF%BF%BD+漢",
    "query=read_walrus_read",
    "query=%3F%21",
    "query=open_file",
    "",
    None,
]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    pages = _generate_pages(rng)
    fetches = _generate_fetches(rng)
    tables = {
        "start_sites": [(site,) for site in SITES],
        "robots_files": ROBOTS.items(),
        "fetches": fetches,
        "page_records": pages,
        "page_links": _generate_links(rng),
        "record_files": _generate_record_files(pages),
        "recrawl_records": _generate_changes(rng, pages),
        "saved_queries": list(enumerate(QUERIES)),
        "typed_queries": list(enumerate(TYPED_QUERIES)),
        "query_clauses": _generate_clauses(rng),
        "search_requests": _generate_requests(rng),
        "result_ratings": [
            (
                n,
                _make_timestamp(n),
                rng.randrange(19),
                rng.randrange(75),
                rng.choice(GRADES),
            )
            for n in range(400)
        ],
        "pages": {
            (f[0], f[2], f[6] and f[6].decode(errors="replace")) for f in fetches
        },
        "documents": [(page[0], page[4], rng.choice(["web", None])) for page in pages],
        "benchmark": [(n, _generate_text(rng, 30)) for n in range(3)] + [(3, None)],
    }
    for table, rows in tables.items():
        write_table(f"{data_dir}/{table}.parquet", table, rows)
    return str(data_dir)


def _make_timestamp(offset_ms):
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(milliseconds=offset_ms)


def _generate_text(rng, max_words):
    words = rng.choices(WORDS, k=rng.randint(0, max_words))
    return "".join(word + rng.choice([" ", " ", " ", ", ", ".\n"]) for word in words)


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_pages(rng):
    texts = [(_generate_text(rng, 4), _generate_text(rng, 150)) for _ in range(50)]
    texts += [
        texts[0],
        (None, None),
        ("", " 　\n"),
        ("walrus", "title only"),
        ('tab\t"quote" \\ \x01/😀', f" \xa0{'-' * 149} walrus open {LONG_RUN} file"),
        ("a" * 1023 + "é", "a " * 25_599 + "é"),
        ("b " * 512 + "c", "of " * 17_066 + "aé"),
        ("t " * 32_768, "a title too long for a record"),
        ("many endings", " ".join(f"the s{n:02}" for n in range(45))),
        ("later endings", " ".join(f"s{n}" for n in range(45, 60)) + " the s59"),
    ]
    hosts = rng.choices(HOSTS, k=len(texts) - 3) + ['q"\\é.test', "..", "../up"]
    return [
        (n * 7 % 61, host, f"http://{host}/p/{n % 25}", *text)
        for n, (host, text) in enumerate(zip(hosts, texts))
    ]


def _generate_page_with_links(rng, page_number):
    targets = [page_number + 1, *rng.sample(range(30), 2)]
    href_templates = [
        "/p/{}",
        "/p/{}/",
        "/x/../p/{}#part",
        "/new/{}",
        "{}",
        "http://b.test/p/{}",
    ]
    links = "".join(
        f'<li><a href="{rng.choice(href_templates).format(n)}">go</a>' for n in targets
    )
    text = _generate_text(rng, 60).replace("<", "&lt;")
    return f"<html><title>Page {page_number} file</title><nav>{links}</nav><p>{text}".encode()


def _generate_fetches(rng):
    responses = [(url, 200, None, rng.choice(MARKUP)) for url in URLS]
    responses += [
        (f"http://c.test/m/{n}/", 200, None, html) for n, html in enumerate(MARKUP)
    ]
    responses.append(
        ("https://a.test", 200, None, b'<a href="p/0"></a><a href="/p/4"></a>')
    )
    for host, page_number in [
        (host, n) for host in ("a.test", "b.test") for n in (*range(24), 3, 5)
    ]:
        status = rng.choice([200] * 12 + [299, 404, 500, None])
        responses.append(
            (
                f"https://{host}/p/{page_number}",
                status,
                None,
                _generate_page_with_links(rng, page_number),
            )
        )
    redirects = [(n, n + 1) for n in range(9)] + [
        (20, 21),
        (21, 22),
        (22, 21),
        (30, "30/"),
    ]
    responses += [
        (f"http://r.test/{src}", 301, f"https://r.test/{dst}", None)
        for src, dst in redirects
    ]
    responses += [
        ("http://r.test/a", 302, dst, None) for dst in (None, "/b", "http://a.test/p/2")
    ]
    responses += [
        (f"http://a.test/p/{n}", status, None, None)
        for n, status in ((26, 404), (27, None))
    ]
    content_types = [
        "text/html; charset=utf-8",
        " TEXT/HTML ",
        "application/pdf",
        "",
        None,
    ]
    rows = []
    for n, (url, status, redirect_url, html) in enumerate(
        rng.sample(responses, len(responses))
    ):
        padded = html and html.ljust(511 if n % 17 == 0 else 512)
        rows.append(
            (
                n,
                _make_timestamp(rng.randrange(400) * 25),
                url,
                status,
                rng.choice(content_types),
                redirect_url,
                padded,
            )
        )
    return _shuffle_with_duplicates(rng, rows)


def _generate_links(rng):
    def make_link(src_host, src_path, dst_host, dst_path):
        return (
            f"http://{src_host}{src_path}",
            src_host,
            f"http://{dst_host}{dst_path}",
            dst_host,
        )

    rows = [
        make_link("a.test", "", "a.test", path)
        for path in ("/p/0", "/chain/0", "/p/26", "/p/27")
    ]
    for src_host in rng.choices(HOSTS, k=150):
        dst_host = rng.choice([src_host] * 5 + ["x.test", "blog.a.test"])
        prefix = rng.choice(["p", "p", "new"])
        rows.append(
            make_link(
                src_host,
                f"/p/{rng.randrange(30)}",
                dst_host,
                f"/{prefix}/{rng.randrange(30)}",
            )
        )
    rows += [
        make_link("a.test", f"/chain/{n}", "a.test", f"/chain/{n + 1}")
        for n in range(12)
    ]
    rows += [
        make_link("a.test", "/p/0", "a.test", path)
        for path in ("?b=1", "/x.PDF", "/(a|b)+\\E$x")
    ]
    rows += [
        make_link("c.test", "/alone", "c.test", "/alone"),
        make_link("c.test", "/😀", "c.test", "/￮"),
    ]
    source = "http://a.test/p/1", "a.test"
    rows += [(*source, None, None), (*source, "mailto:x@a.test", "a.test")]
    rows += [
        (*source, "http://a.test/p/2", None),
        (*source, "http://b.test/p/2", "a.test"),
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_record_files(pages):
    valid_record = pack_record(b"http://a.test", b"Hi", b"c fopen")
    files = {
        f"{host}/{doc_id}.rec": pack_record(
            url.encode(), (title or "").encode(), (body or "").encode()
        )
        for doc_id, host, url, title, body in pages[:-3]
    }
    files |= {
        "a.test/zeros.bak": bytes(8),
        "a.test/latin.rec": pack_record(b"\xff", b"\xff\xfe", b"fine"),
        "a.test/surrogate.rec": pack_record(b"u", b"\xc0\xaf", b"\xed\xa0\x80"),
        "a.test/bad-tail.rec": pack_record(b"u", b"word " * 300 + b"\xff", b""),
        "broken.test/empty.rec": b"",
        "broken.test/short.rec": valid_record[:7],
        "broken.test/cut.rec": valid_record[:-1],
        "b.test/padded.rec": valid_record + b"\0",
        "b.test/garbage.rec": b"\xff" * 9,
    }
    files |= dict.fromkeys(
        ["stray.rec", "a.test/old/1.rec", "/1.rec", "a.test/"], valid_record
    )
    return [
        (path, _make_timestamp(n), content)
        for n, (path, content) in enumerate(files.items())
    ]


def _generate_changes(rng, pages):
    rows = []
    for n in range(50):
        doc_id = rng.randrange(45, 75)
        is_deleted = rng.random() < 0.3
        text = (
            (None, None)
            if is_deleted
            else (rng.choice([None, "new file"]), _generate_text(rng, 40))
        )
        rows.append(
            (
                n,
                _make_timestamp(rng.randrange(5)),
                doc_id,
                is_deleted,
                "new.test",
                "http://new.test",
                *text,
            )
        )
    rows += [
        (50 + n, _make_timestamp(9), page[0], False, *page[1:])
        for n, page in enumerate(pages[49:53])
    ]
    rows.append((60, _make_timestamp(9), pages[-1][0], True, *pages[-1][1:]))
    return _shuffle_with_duplicates(rng, rows)


def _generate_requests(rng):
    query_strings = RAW_QUERIES + rng.choices(RAW_QUERIES, k=70)
    latencies = [None, 0, 7, 20, 50, 51, 900]
    rows = [
        (
            n,
            _make_timestamp(rng.randrange(30) * 1_800_000),
            query_string,
            rng.choice(latencies),
        )
        for n, query_string in enumerate(query_strings)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_leaf_clauses():
    texts = ["the file", "File, open a", "the the", "fopen", f"open {LONG_RUN} file"]
    texts += ["a_file c c", "--", None]
    leaves = [
        dict(kind=kind, text=text, slop=1)
        for kind in ("text", "phrase")
        for text in texts
    ]
    leaves += [
        dict(kind="near", text=t, slop=slop)
        for t in texts[:5]
        for slop in (None, -1, 1, 2, 5)
    ]
    leaves += [
        dict(kind="prefix", text=t)
        for t in ("the s", "the f", "a the fo", "fo", "a zz", None)
    ]
    leaves += [
        dict(kind="url", text=f"http://a.test/p/{n}") for n in (0, 1, 2, 3, "3/")
    ]
    term_lists = (
        ["file", "file", None, "Read"],
        ["it's", "http://a.test/p/1", "οδοσ"],
        [],
        None,
    )
    leaves += [dict(kind="set", terms=terms) for terms in term_lists]
    bounds = [
        ("file", "open"),
        ("open", "file"),
        ("of", "of"),
        ("é", None),
        (None, "3"),
    ]
    bounds += [("", "http://b"), (None, None)]
    leaves += [
        dict(kind="range", lo=lo, hi=hi, lo_inc=inclusive, hi_inc=inclusive)
        for lo, hi in bounds
        for inclusive in (None, False)
    ]
    return leaves + [dict(kind="all"), dict(kind="url"), dict(kind="Text", text="file")]


def _generate_clauses(rng):
    rows = []

    def add_clause(search_id, parent_id, overrides):
        occur = rng.choice(["should"] * 5 + ["must"] * 2 + ["must_not", "maybe"])
        boost = rng.choice(
            [None, 1.0, 0.5, 3.0, 0.0, -1.0, float("nan"), float("-inf")]
        )
        id_fields = dict(clause_id=len(rows), search_id=search_id, parent_id=parent_id)
        rows.append(id_fields | dict(occur=occur, boost=boost) | overrides)
        return len(rows) - 1

    for leaf in _generate_leaf_clauses():
        for field in (None, "title", "body", "url", "author"):
            add_clause(rng.randrange(90), None, leaf | dict(field=field))
    for search_id in range(100, 130):
        group_ids = [None]
        for _ in range(10):
            if rng.random() < 0.3:
                group_ids.append(
                    add_clause(search_id, rng.choice(group_ids), dict(kind="group"))
                )
            add_clause(
                search_id, rng.choice(group_ids), rng.choice(_generate_leaf_clauses())
            )

    match_all = dict(kind="all", occur="must")
    group = dict(kind="group", occur="must", boost=2.0)
    parent_id = None
    for _ in range(10):
        parent_id = add_clause(200, parent_id, group)
    add_clause(200, parent_id, dict(kind="text", text="walrus", occur="must"))
    leaf_id = add_clause(201, None, dict(kind="text", text="file", occur="should"))
    self_loop_id = add_clause(201, len(rows), group)
    for invalid_parent_id in (leaf_id, self_loop_id, parent_id, 99_999):
        add_clause(201, invalid_parent_id, match_all)
    return rows
