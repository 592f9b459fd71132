"""Allow or block URLs using manual rules, falling back to host reputation.

Uses only built-in Spark expressions.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from sitesift.functions.expressions import let
from sitesift.functions.text import null_to_empty
from sitesift.llm.columns import columns_except
from sitesift.scaling import lookup_join

VERDICTS = ("block", "allow")

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "good_share", "bound")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(head|script|style|nav|footer)\b.*?(?:</\1>|\z)|<[^<>]*+>"
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path that follows ``url_host``, up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def content_quality_label(
    html: Column | str, min_words: int = 50, min_unique_ratio: float = 0.25
) -> Column:
    """Return a heuristic label for unrated pages: whether the page contains usable text.

    After stripping markup, scripts and navigation, a page needs at least ``min_words`` words and
    a unique bigram ratio of at least ``min_unique_ratio``. Null HTML gives a null label.
    """

    def is_usable(words: Column) -> Column:
        bigrams = transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
        n_words = size(words)
        return (n_words >= min_words) & (
            size(array_distinct(bigrams)) >= min_unique_ratio * n_words
        )

    content_text = regexp_replace(html, _NON_CONTENT_PATTERN, " ")
    return let(array_remove(split(content_text, r"\s+"), ""), is_usable)


def classify_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Mapping[str, str] | None = None,
    min_good_share: float = 0.5,
) -> DataFrame:
    """Add ``host, path, rule, verdict, good_share, bound`` for each row's ``url``.

    ``rules`` maps a host and path prefix, such as ``example.net/en/``, to ``allow`` or
    ``block``. A rule matches that host and its subdomains. The longest matching rule takes
    precedence, and ties resolve to ``block``. If no rule matches, a URL is blocked when its host's
    ``bound`` in ``reputations`` (see ``score_hosts``) is below ``min_good_share``.

    Every row is preserved, so duplicates get the same verdict and empty input gives empty output.
    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated.
    Hosts missing from ``reputations`` are allowed by default. Existing columns with the output
    names are replaced. Rows are shuffled only if ``reputations`` is too large to broadcast, in
    which case skewed hosts are salted.
    """
    passthrough_cols = columns_except(pages, _OUTPUT_COLUMNS)
    temp_names = [f"_{i}" for i in range(len(passthrough_cols))]
    parsed = pages.select(*passthrough_cols.values(), url_host("url"), url_path("url"))
    host_scores = reputations.select("host", "good_share", "bound")
    scored = lookup_join(
        parsed.toDF(*temp_names, "host", "path"), host_scores, ["host"], "left"
    )

    reputation_verdict = when(col("bound") < min_good_share, "block").otherwise("allow")
    rule, rule_verdict = _match_rule(rules or {})
    classified = scored.withColumns(
        {"rule": rule, "verdict": coalesce(rule_verdict, reputation_verdict)}
    )
    return classified.select(*temp_names, *_OUTPUT_COLUMNS).toDF(
        *passthrough_cols, *_OUTPUT_COLUMNS
    )


def _match_rule(rules: Mapping[str, str]) -> tuple[Column, Column]:
    """Return the highest-priority rule matching ``host`` and ``path`` and its verdict, or nulls."""
    if invalid_verdicts := set(rules.values()) - set(VERDICTS):
        raise ValueError(
            f"a rule must be one of {VERDICTS}, not {sorted(invalid_verdicts)}"
        )

    def matches_url(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        return host_matches & col("path").startswith(slash + path)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), VERDICTS.index(rules[rule]), rule)
    )
    null_string = lit(None).cast("string")
    return (
        coalesce(
            *(when(matches_url(rule), rule) for rule in sorted_rules), null_string
        ),
        coalesce(
            *(when(matches_url(rule), rules[rule]) for rule in sorted_rules),
            null_string,
        ),
    )
