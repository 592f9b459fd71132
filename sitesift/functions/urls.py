"""Column expressions for URL canonicalization and link resolution."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_url_decode,
    url_encode,
    when,
)

from sitesift.functions.expressions import let

# Groups: scheme, userinfo, host, port, path, query.
_WEB_URL = r"(?is)^(https?)://([^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*):?([^/?#]*)([^?#]*)\??([^#]*).*"
# Groups: scheme, authority, path, query, each with its delimiter (RFC 3986, appendix B).
_ANY_URL = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?.*"
# Fast path: most links are already canonical except for their scheme and skip all other rules.
_ALREADY_CANONICAL_URL = (
    r"^https?://(?!www\.)[a-z][a-z0-9-]*+(?:\.[a-z0-9-]++)*+"
    r"(?:/(?!index\.|default\.)[\w~-][\w.~-]*+)*+\z"
)
BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_ESCAPED_UNRESERVED = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_DIRECTORY_INDEX = r"/(index|default)\.[A-Za-z0-9]{1,4}\z"


def canonical_url(raw_url: Column) -> Column:
    """Canonicalize a URL into ``struct<url, host>``, or return null if it is invalid.

    A valid URL is http or https, with a host and no malformed escapes. The canonical form uses
    http, a lowercase host, normalized percent-encoding and sorted query parameters. It omits
    ``www.``, the default port, the fragment, the directory index, dot segments, and repeated or
    trailing slashes. Numeric hosts become dotted decimal. ``host`` excludes the port.
    """

    def canonicalize(url: Column) -> Column:
        address = substring_index(url, "://", -1)
        host = substring_index(address, "/", 1)
        fast_path_result = _url_and_host(concat(lit("http://"), address), host)
        is_valid = url.rlike("(?i)^https?://") & ~url.rlike(BAD_ESCAPE)
        return when(url.rlike(_ALREADY_CANONICAL_URL), fast_path_result).when(
            is_valid, let(_extract_groups(url, _WEB_URL, 6), _canonical_from_parts)
        )

    return let(raw_url, canonicalize)


def url_parts(url: Column) -> Column:
    """Split any URL into an array of scheme, authority, path and query, keeping delimiters."""
    return _extract_groups(url, _ANY_URL, 4)


def resolve_url(base_parts: Column, link: Column) -> Column:
    """Resolve ``link`` against the ``url_parts`` of a base URL, per RFC 3986, section 5.2."""
    base_scheme, base_authority, base_path, base_query = (
        base_parts[n] for n in range(4)
    )

    def resolve_parts(link_parts: Column) -> Column:
        scheme, authority, path, query = (link_parts[n] for n in range(4))
        has_origin = (scheme != "") | (authority != "")
        origin = concat(
            when(scheme != "", scheme).otherwise(base_scheme),
            when(has_origin, authority).otherwise(base_authority),
        )
        merged_path = concat(regexp_extract(base_path, "(?s)^(.*)/", 1), lit("/"), path)
        full_path = when(has_origin | path.startswith("/"), path).otherwise(merged_path)
        same_page = concat(base_path, when(query != "", query).otherwise(base_query))
        other_page = concat(let(full_path, _remove_dot_segments), query)
        fragment_pos = instr(link, "#")
        return concat(
            origin,
            when(~has_origin & (path == ""), same_page).otherwise(other_page),
            when(fragment_pos > 0, substr(link, fragment_pos)).otherwise(""),
        )

    # Fast path: most links are simple root-relative paths that need no parsing.
    is_root_relative = (
        link.startswith("/") & ~link.startswith("//") & ~link.contains("/.")
    )
    fast_path_result = concat(base_scheme, base_authority, link)
    return when(is_root_relative, fast_path_result).otherwise(
        let(url_parts(link), resolve_parts)
    )


def is_web_url(url: Column) -> Column:
    """Return whether a URL starts with ``http://`` or ``https://`` (case-sensitive)."""
    return url.startswith("http://") | url.startswith("https://")


def url_host(url: Column) -> Column:
    """Extract the unnormalized host of a web URL, excluding the port."""
    return regexp_extract(url, _WEB_URL, 3)


def path_and_query(url: Column) -> Column:
    """Return everything after the host and port, always with a leading slash."""
    return regexp_replace(url, r"^[^:/?#]*://[^/?#]*/?", "/")


def file_extension(url: Column) -> Column:
    """Return the lowercase extension of the last path segment, or an empty string if absent."""
    path = substring_index(path_and_query(url), "?", 1)
    return lower(regexp_extract(path, r"\.([^./]*+)\z", 1))


def _url_and_host(url: Column, host: Column) -> Column:
    return struct(url.alias("url"), host.alias("host"))


def _extract_groups(url: Column, pattern: str, n_groups: int) -> Column:
    """Extract all capture groups as an array in a single match. Groups must not contain ``#``."""
    template = "#".join(f"${group}" for group in range(1, n_groups + 1))
    return split(regexp_replace(url, pattern, template), "#")


def _canonical_from_parts(parts: Column) -> Column:
    scheme, user, host, port, path, query = (parts[n] for n in range(6))
    default_port = when(length(scheme) == len("https"), "443").otherwise("80")
    port_suffix = when((port != "") & (port != default_port), concat(lit(":"), port))
    query_suffix = when(
        query != "", concat(lit("?"), _sort_query_params(_normalize_escapes(query)))
    )

    def build_url(hostname: Column) -> Column:
        components = (
            lit("http://"),
            user,
            hostname,
            port_suffix,
            _canonical_path(path),
            query_suffix,
        )
        return when(hostname != "", _url_and_host(concat_ws("", *components), hostname))

    bare_host = regexp_replace(btrim(lower(host), lit(".")), r"^www\.", "")
    return let(let(bare_host, _normalize_ipv4), build_url)


def _normalize_ipv4(host: Column) -> Column:
    """Convert integer, hex and dotted-octal IPv4 hosts to dotted decimal. Leave others unchanged."""
    number = when(host.rlike(r"^0*[0-9]{1,10}\z"), conv(host, 10, 10)).when(
        host.rlike(r"^0x0*[0-9a-f]{1,8}\z"), conv(substr(host, lit(3)), 16, 10)
    )

    def to_dotted_decimal(address: Column) -> Column:
        octets = (
            (shiftright(address, bits) % 256).cast("string") for bits in (24, 16, 8, 0)
        )
        return when(address < 2**32, concat_ws(".", *octets))

    octal = "0+[0-3]?[0-7]{0,2}"
    from_octal = when(
        host.rlike(rf"^{octal}(\.{octal}){{3}}\z"),
        array_join(transform(split(host, r"\."), lambda part: conv(part, 8, 10)), "."),
    )
    dotted_decimal = coalesce(let(number.cast("long"), to_dotted_decimal), from_octal)
    return coalesce(when(host.rlike("^[0-9]"), dotted_decimal), host)


def _normalize_escapes(text: Column) -> Column:
    """Decode unreserved characters, uppercase other escapes, and encode spaces and non-ASCII."""

    def normalize_part(part: Column) -> Column:
        return (
            when(part.rlike(_ESCAPED_UNRESERVED), try_url_decode(part))
            .when(part.startswith("%"), translate(part, "abcdef", "ABCDEF"))
            .when(F.ascii(part) > 0x7F, url_encode(part))
            .otherwise(replace(part, lit(" "), lit("%20")))
        )

    parts = regexp_extract_all(text, lit(r"%..|\P{ASCII}+|[\p{ASCII}&&[^%]]+"), 0)
    normalized = array_join(transform(parts, normalize_part), "")
    return when(text.rlike(r"[% \P{ASCII}]"), normalized).otherwise(text)


def _canonical_path(path: Column) -> Column:
    without_index = regexp_replace(_normalize_escapes(path), _DIRECTORY_INDEX, "/")
    return regexp_replace(let(without_index, _remove_dot_segments), r"/(?=/|\z)", "")


def _remove_dot_segments(path: Column) -> Column:
    def merge_part(acc: Column, part: Column) -> Column:
        return (
            when(part == "/.", acc)
            .when(part == "/..", regexp_extract(acc, "(?s)^(.*)/", 1))
            .otherwise(concat(acc, part))
        )

    # A trailing "." or ".." refers to a directory, so the result ends in a slash.
    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    # Each part is either a dot segment or everything up to the next one.
    parts = regexp_extract_all(
        terminated_path, lit(r"(?s)/\.\.?(?=/)|.+?(?=/\.\.?/|\z)"), 0
    )
    resolved = aggregate(parts, lit(""), merge_part)
    return when(path.startswith("/") & path.contains("/."), resolved).otherwise(path)


def _sort_query_params(query: Column) -> Column:
    def with_sort_key(pair: Column) -> Column:
        return struct(substring_index(pair, "=", 1).alias("key"), pair.alias("pair"))

    return array_join(
        sort_array(transform(split(query, "&"), with_sort_key))["pair"], "&"
    )
