"""Row-at-a-time URL, HTML and robots.txt parsing using the standard library."""

import ipaddress
import re
import string
from functools import cache
from html.parser import HTMLParser
from urllib.parse import quote

WHITESPACE = "\t\n\f\r "
UNRESERVED = string.ascii_letters + string.digits + "-._~"
OPENING_TAGS = (
    "html head script iframe h1 div font table a style title b body br p !--".split()
)


def split_url(url):
    pattern = (
        r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(#.*)?"
    )
    return re.fullmatch(pattern, url, re.S).groups()


def remove_dot_segments(path):
    resolved, segments = [], path.split("/")
    for segment in segments[1:]:
        if segment == "..":
            resolved = resolved[:-1]
        elif segment != ".":
            resolved.append(segment)
    return "/".join([segments[0], *resolved, *[""] * (segments[-1] in (".", ".."))])


def normalize_numeric_host(host):
    try:
        if re.fullmatch("[0-9]+|0x[0-9a-f]+", host):
            return str(ipaddress.IPv4Address(int(host, 16 if "x" in host else 10)))
        if re.fullmatch(r"0[0-9]*(\.0[0-9]*){3}", host):
            return str(
                ipaddress.IPv4Address(bytes(int(part, 8) for part in host.split(".")))
            )
    except ValueError:
        pass
    return host


def normalize_percent_encoding(text):
    def normalize_escape(match):
        character = chr(int(match[1], 16))
        return character if character in UNRESERVED else match[0].upper()

    return "".join(
        c if c.isascii() and c != " " else quote(c)
        for c in re.sub("%(..)", normalize_escape, text)
    )


@cache
def canonical(url):
    """Return the canonical ``(url, host)``, or ``(None, None)`` if not a valid HTTP(S) URL."""
    scheme, authority, path, query, _ = split_url(url or "")
    scheme = (scheme or "").lower()
    if (
        scheme not in ("http", "https")
        or not authority
        or re.search("%(?![0-9a-fA-F]{2})", url)
    ):
        return None, None
    user, at, address = authority.rpartition("@")
    host, port = re.fullmatch(r"(\[.*?\]|[^:]*):?(.*)", address, re.S).groups()
    port = "" if port in ("", {"http": "80", "https": "443"}[scheme]) else f":{port}"
    host = normalize_numeric_host(host.lower().strip(".").removeprefix("www."))
    if not host:
        return None, None
    directory, _, filename = (path := normalize_percent_encoding(path)).rpartition("/")
    if re.fullmatch(r"(index|default)\.[A-Za-z0-9]{1,4}", filename):
        path = directory + "/"
    path = "".join(
        f"/{segment}" for segment in remove_dot_segments(path).split("/") if segment
    )
    pairs = sorted(
        normalize_percent_encoding(query or "").split("&"),
        key=lambda pair: pair.partition("="),
    )
    return (
        f"http://{user}{at}{host}{port}{path}{'?' if query else ''}{'&'.join(pairs)}",
        host,
    )


def resolve(base, link):
    scheme, authority, path, query, fragment = split_url(link)
    base_scheme, base_authority, base_path, base_query, _ = split_url(base)
    if scheme or authority is not None:
        path = remove_dot_segments(path)
    elif not path:
        authority = base_authority
        path = base_path
        query = base_query if query is None else query
    else:
        directory = "" if path.startswith("/") else base_path.rpartition("/")[0] + "/"
        authority = base_authority
        path = remove_dot_segments(directory + path)
    origin = f"{scheme or base_scheme}:" + (
        "" if authority is None else f"//{authority}"
    )
    return origin + path + ("" if query is None else f"?{query}") + (fragment or "")


def verdict(content):
    if len(content or b"") < 512:
        return "too_short"
    prefix = content[:512].lstrip(WHITESPACE.encode()).lower()
    signatures = [
        f"<{tag}{end}".encode()
        for tag in ["!doctype html", *OPENING_TAGS]
        for end in " >"
    ]
    return "html" if prefix.startswith(tuple(signatures)) else "not_html"


def valid(text):
    return "" if any("\udc80" <= character <= "\udcff" for character in text) else text


class ParsedPage(HTMLParser):
    """Extract ``title``, ``body``, ``readable`` text, ``bases`` and ``hrefs`` from a response."""

    CDATA_CONTENT_ELEMENTS, RCDATA_CONTENT_ELEMENTS = ("script", "style"), ("title",)

    def __init__(self, content):
        super().__init__()
        self.head_over, self.containers = False, []
        self.has_body_tag = b"<body" in content.lower()
        self.title = self.body = self.readable = ""
        self.bases = []
        self.hrefs = []
        self.open = []
        self.in_body = False
        self.feed(content.decode(errors="surrogateescape"))
        if self.cdata_elem:
            self.feed(f"</{self.cdata_elem}>")
        self.close()
        self.title, self.body = valid(self.title), valid(self.body)
        self.readable = valid(
            " ".join(filter(None, re.split(f"[{WHITESPACE}]", self.readable)))
        )

    def handle_starttag(self, tag, attrs):
        self.head_over |= tag == "body"
        if tag in ("noscript", "noframes", "template") and not (
            self.head_over or self.in_body
        ):
            self.containers.append(tag)
        else:
            self.in_body |= (
                tag not in "html head title meta link base script style".split()
            )
        self.open.append(tag)
        self.readable += " "
        hrefs = [
            (value or "").strip(WHITESPACE) for name, value in attrs if name == "href"
        ]
        if tag in ("a", "base"):
            (self.hrefs if tag == "a" else self.bases).extend(map(valid, hrefs[:1]))

    def handle_endtag(self, tag):
        self.head_over |= tag == "head"
        if tag in self.containers and self.has_body_tag and not self.head_over:
            self.body, self.readable, self.in_body = "", "", False
            self.open = [name for name in self.open if name not in ("nav", "footer")]
            del self.containers[self.containers.index(tag) :]
        self.readable += " "
        if tag in self.open:
            self.open.remove(tag)

    def handle_data(self, data):
        if "title" in self.open:
            self.title += data
        if not self.in_body and not {"title", "script", "style"} & set(self.open):
            data = data.lstrip(WHITESPACE)
            self.in_body = bool(data)
        if self.in_body:
            self.body += data
            if not {"script", "style", "nav", "footer"} & set(self.open):
                self.readable += data


def parse_robots_rules(text, user_agent="examplebot"):
    """Return the set of ``(allow, pattern)`` rules that apply to ``user_agent``."""
    groups, after_agent = [], False
    for line in re.split("\r\n|\r|\n", text or ""):
        name, colon, value = (
            part.strip(" \t") for part in line.split("#")[0].partition(":")
        )
        name = name.lower()
        if colon and name == "user-agent":
            if not after_agent:
                groups.append(([], []))
            groups[-1][0].append(value.lower())
            after_agent = True
        elif colon and name in ("allow", "disallow"):
            after_agent = False
            if groups and value:
                groups[-1][1].append((name == "allow", value))
    matching_agents = [
        name
        for agents, _ in groups
        for name in agents
        if name and user_agent.startswith(name)
    ]
    agent = max(matching_agents, key=len, default="*")
    return {rule for agents, rules in groups if agent in agents for rule in rules}


def is_allowed_by_robots(rules, url):
    path = re.sub("^[^/]*//[^/?#]*", "", url)
    path = path if path.startswith("/") else "/" + path

    def matches(pattern):
        ends = {0}
        for character in pattern.removesuffix("$"):
            if character == "*":
                ends = set(range(min(ends), len(path) + 1))
            elif not (
                ends := {end + 1 for end in ends if path[end : end + 1] == character}
            ):
                return False
        return len(path) in ends or not pattern.endswith("$")

    return max(
        ((len(p), allow) for allow, p in rules if matches(p)), default=(0, True)
    )[1]
