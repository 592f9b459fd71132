"""Detect credentials using known patterns and compression-based novelty scores.

An identifier such as ``get_access_token`` compresses to a few bytes given the surrounding code
and a dictionary of identifiers. A random key is incompressible.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, isnotnull

from sitesift.llm.arrays import text_slices
from sitesift.llm.columns import annotate, map_batches
from sitesift.llm.spans import MASK, mask_spans

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

# Maps each kind to (regex, minimum value length). The last capture group is the secret value.
_PATTERNS = {
    "assign": (
        re.compile(
            r"(?:password|passwd|secret|token|api_?key)"
            r"""["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Keywords that indicate a nearby credential.
_SENSITIVE = "passw|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie"
_SENSITIVE_WORD = re.compile(_SENSITIVE, re.IGNORECASE | re.ASCII)
_MIN_CANDIDATE_LENGTH = 16
_KEY_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = f"{_KEY_CHAR_CLASS}{{{_MIN_CANDIDATE_LENGTH},}}"
_CANDIDATE_SUFFIX_PATTERN = rf"(?:\.{_KEY_CHAR_CLASS}{{8,}})*=?=?"
_CANDIDATE_RE = re.compile(_CANDIDATE_PATTERN + _CANDIDATE_SUFFIX_PATTERN)
_SINGLE_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_IDENTIFIER_PART_RE = re.compile(r"[A-Z]?[a-z]{3,20}|[A-Z]{3,20}")
_IDENTIFIER_RE = re.compile(r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)[0-9]{0,3}+|[_/.-])++")
# A string that mixes cases or letters and digits, such as a request id or a truncated key.
_MIXED_ALNUM_RE = re.compile(
    r"\b(?![A-Z]?[a-z]++\b|[A-Z]++\b|[0-9]++\b)[A-Za-z0-9]{6,}+\b", re.ASCII
)
_DIGIT_RUN_RE = re.compile(r"[0-9]+")
# Key alphabets as (regex, alphabet size), smallest first.
_KEY_ALPHABETS = (
    (re.compile(r"[0-9a-f-]+|[0-9A-F-]+"), 16),
    (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 36),
    (re.compile(r"[0-9A-Za-z]+"), 62),
)

# Key files are base64-encoded and contain padding and a public part as well as random bytes.
_PRIVATE_KEY_COST = 0.7

_SECRET_ASSIGNMENT_PATTERN = (
    rf"""(?ai:{_SENSITIVE})\w{{0,40}}+["']?[ \t]*+(?:=>|:=|[:=])\s*+"""
)
_URL_PASSWORD_PATTERN = r"://[^\s/:@]*:([^\s/]+)@"
# Delimited values are scored in full, regardless of the characters they contain.
_DELIMITED_VALUE_RE = re.compile(
    rf"""{_SECRET_ASSIGNMENT_PATTERN}(?:"([^"\s]++)"|'([^'\s]++)')|{_URL_PASSWORD_PATTERN}"""
)
_PRIVATE_KEY_RE = re.compile(
    r"PRIVATE KEY(?: BLOCK)?-----\s*+((?:[\w+/=:,.\\\"'\s]|-(?!--))++)", re.A
)
_FORMATTING_RE = re.compile(r"""\\[nr]|[\s"']""")
_COLLECTION_ASSIGNMENT_RE = re.compile(
    rf"{_SECRET_ASSIGNMENT_PATTERN}[\[({{][^\])}}]*+"
)
_SENSITIVE_PREFIX_RE = re.compile(
    rf"(?ai)[a-z_-]{{0,24}}?(?:{_SENSITIVE})[a-z]{{0,8}}[_-]"
)
_SEPARATORS_RE = re.compile(r"\W*")

_CONTEXT_SIZE = 512
_CHUNK_SIZE = 48
# Prepended to every scored text, because very short inputs would be stored uncompressed.
_PREAMBLE = (
    "def load(config, name):\n    return config.get(name) or os.environ[name.upper()]\n"
    * 2
)
_HAS_CANDIDATE_PATTERN = rf"(?is)(?:{_SENSITIVE}).*{_CANDIDATE_PATTERN}"
_PREFILTER_PATTERN = rf"(?i:{_SENSITIVE})|AKIA|[0-9a-f]{{24}}|{_URL_PASSWORD_PATTERN}"

# Words commonly used in identifiers and placeholders near credentials.
COMMON_IDENTIFIERS = tuple(
    """access account admin algorithm api application authentication authorization base bearer
    builder cache callback certificate change client cluster config configuration connection
    constant context cookie create credentials current database decode decrypt default
    development digest dummy encode encryption endpoint environment error example exception
    expiration expires factory fetch field file format from generate get handler hash header here
    identifier identity index insert instance internal invalid key length load local login
    management manager master message missing name number object options parameter parse password
    path placeholder prefix private production profile project properties provider public read
    redacted refresh replace repository request required reset resource response result sample
    secret secure security server service session settings signature signing storage store string
    system test timeout token type update user username validate value variable vault verify
    version with your access_token api_key client_secret goes_here private_key
    your_api_key""".split()
)


def learn_identifiers(
    docs: DataFrame, n_words: int = 2_000, text_col: str = "text"
) -> list[str]:
    """Return the top identifier parts in documents with candidates, by document frequency.

    Only alphabetic sequences are counted, so a widely leaked key cannot enter the dictionary and
    suppress its own detection. Ties are broken alphabetically. Empty input returns no words.
    """

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                candidate_texts = texts.filter(
                    pc.match_substring_regex(texts, _HAS_CANDIDATE_PATTERN)
                )
                words = [
                    word
                    for text in candidate_texts.to_pylist()
                    for word in _extract_identifier_parts(text)
                ]
                yield pa.record_batch({"word": pa.array(words, pa.string())})

    counts_df = (
        map_batches(docs.select(text_col), extract_words, "word string")
        .groupBy("word")
        .count()
    )
    top_words_df = (
        counts_df.where("count > 1").orderBy(desc("count"), "word").limit(n_words)
    )
    return [row.word for row in top_words_df.collect()]


def _extract_identifier_parts(text: str) -> set[str]:
    without_candidates = _CANDIDATE_RE.sub(" ", text)
    return {part.lower() for part in _IDENTIFIER_PART_RE.findall(without_candidates)}


@dataclass(frozen=True)
class Sensitivity:
    """Thresholds for reporting a string not covered by any fixed pattern as a ``novel`` secret.

    The string must cost at least ``min_novelty`` compressed bytes per character. If it mixes the
    digits and letters of a key alphabet, the threshold is scaled by the alphabet's entropy, which
    is the cost of a random key in any context. The string must also be one of the following:

    - At least ``min_chars`` consecutive key characters that start with a sensitive keyword, appear
      in brackets assigned to one, or follow one within ``reach`` characters on the same or next
      line. A detected secret also acts as a keyword, so lists of any length are fully scanned.
    - A value of at least ``min_value_chars`` characters with letters and digits, either quoted
      and assigned to a sensitive keyword or used as a URL password.
    - The entire body of a private key.
    """

    min_novelty: float = 0.85
    min_chars: int = _MIN_CANDIDATE_LENGTH
    min_value_chars: int = 8
    reach: int = 48


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    sensitivity: Sensitivity = Sensitivity(),
    text_col: str = "text",
) -> DataFrame:
    """Add a ``spans`` array of detected secrets, ordered by position and then by ``KINDS``.

    Each span has ``kind, start, end`` (code point offsets, end exclusive); ``value_start``, which
    skips the name in an assignment; ``plain``, true for fixed-pattern matches; and ``novelty``.
    Novelty is the value's marginal compressed bytes per character, given its context and a
    dictionary of ``COMMON_IDENTIFIERS`` and ``identifiers``. See ``Sensitivity`` for how
    ``novel`` spans are detected.

    Every row is kept and scanned independently regardless of length, so empty input gives empty
    output. Null or empty text has no spans. An existing ``spans`` column is replaced.
    """
    scan = _make_scanner(identifiers, sensitivity)
    schema = (
        "spans array<struct<kind string, start int, end int, value_start int, plain boolean, "
        "novelty double>>"
    )
    return annotate(docs, lambda texts: [scan(texts)], schema, text_col)


def mask_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    sensitivity: Sensitivity = Sensitivity(),
    mask: str = MASK,
) -> DataFrame:
    """Replace the values ``find_secrets`` would detect with ``mask``, in one pass over ``text``.

    Adds or replaces ``masked``, which flags rows that had secrets. Other texts are unchanged.
    """
    scan = _make_scanner(identifiers, sensitivity)

    def mask_batch(texts: pa.Array) -> list:
        value_spans = (
            [(start, end) for _, _, end, start, *_ in spans] for spans in scan(texts)
        )
        return [
            [
                mask_spans(text.as_py(), row_spans, mask) if row_spans else None
                for text, row_spans in zip(texts, value_spans)
            ]
        ]

    return annotate(docs, mask_batch, "masked string").withColumns(
        {"text": coalesce("masked", "text"), "masked": isnotnull("masked")}
    )


def _make_scanner(
    identifiers: Sequence[str], sensitivity: Sensitivity
) -> Callable[[pa.Array], list]:
    dictionary = _build_compression_dictionary(
        [*reversed(identifiers), *COMMON_IDENTIFIERS]
    )

    def scan(texts: pa.Array) -> list[list[tuple]]:
        scorer = NoveltyScorer(dictionary)
        spans_by_row = [[] for _ in range(len(texts))]
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ):
            spans_by_row[row_idx] = _spans(texts[row_idx].as_py(), scorer, sensitivity)
        return spans_by_row

    return scan


def _build_compression_dictionary(words: Sequence[str]) -> bytes:
    """Build a raw compression dictionary of the words in upper, camel and snake case."""
    snake_case = "_".join(words)
    return (
        f"{snake_case.upper()} {''.join(map(str.title, words))} {snake_case}_".encode()
    )


class NoveltyScorer:
    """Scores a string by how much it increases the compressed size of its context."""

    def __init__(self, dictionary: bytes):
        # Identifier parts are short, so the compressor must accept three-byte matches.
        parameters = zstandard.ZstdCompressionParameters.from_level(
            19, source_size=4 * _CONTEXT_SIZE, dict_size=len(dictionary), min_match=3
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=parameters)
        self._compressor = zstandard.ZstdCompressor(dict_data=zstd_dict)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed bytes per character of ``text[start:end]``.

        Copies of the value are removed from the context so that repeated keys are still detected.
        Other candidates are removed too, or the compressor would learn the alphabet from a list
        of keys. If the value is an identifier, identifiers that share a word with it are kept.
        Long values are scored in chunks so the entropy coder cannot adapt to their alphabet.
        Formatting such as line breaks and quotes is ignored.
        """
        value = _FORMATTING_RE.sub("", text[start:end]) or text[start:end]
        before = _strip_candidate_keys(
            text[max(0, start - _CONTEXT_SIZE) : start], value
        )
        after = _strip_candidate_keys(text[end : end + _CONTEXT_SIZE], value)
        baseline_size = self._size(before + after)
        chunks = (
            value[offset : offset + _CHUNK_SIZE]
            for offset in range(0, len(value), _CHUNK_SIZE)
        )
        return sum(
            self._size(before + chunk + after) - baseline_size for chunk in chunks
        ) / len(value)

    def _size(self, text: str) -> int:
        return len(self._compressor.compress((_PREAMBLE + text).encode()))


def _strip_candidate_keys(context: str, value: str) -> str:
    """Remove copies of ``value`` and other potentially random strings from ``context``."""
    context = context.replace(value, "")
    if words := _split_identifier(value):
        return _CANDIDATE_RE.sub(
            lambda m: m[0] if words & _split_identifier(m[0]) else "", context
        )
    context = _CANDIDATE_RE.sub("", context)
    return _MIXED_ALNUM_RE.sub(
        lambda m: m[0] if _IDENTIFIER_RE.fullmatch(m[0]) else "", context
    )


def _split_identifier(value: str) -> set[str]:
    """Return the lowercased words of an identifier, or an empty set for any other value."""
    parts = (
        _IDENTIFIER_PART_RE.findall(value) if _IDENTIFIER_RE.fullmatch(value) else ()
    )
    return {part.lower() for part in parts}


def _random_key_cost(value: str) -> float:
    """Return the entropy of the value's alphabet in bytes per character, or 1 if not key-like."""
    if len(_DIGIT_RUN_RE.findall(value)) > 2 and any(map(str.isalpha, value)):
        for alphabet, alphabet_size in _KEY_ALPHABETS:
            if alphabet.fullmatch(value):
                return math.log2(alphabet_size) / 8
    return 1.0


def _spans(text: str, scorer: NoveltyScorer, sensitivity: Sensitivity) -> list[tuple]:
    spans, is_secret = [], np.zeros(len(text), bool)
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                novelty = scorer.novelty(text, *match.span(1))
                spans.append((kind, *match.span(), match.start(1), True, novelty))
                is_secret[match.start() : match.end()] = True
    for start, end, cost in chain(
        _find_delimited_values(text, sensitivity),
        _find_candidate_runs(text, is_secret, sensitivity),
    ):
        if not is_secret[start:end].all():
            novelty = scorer.novelty(text, start, end)
            if novelty >= sensitivity.min_novelty * cost:
                spans.append(("novel", start, end, start, False, novelty))
                is_secret[start:end] = True
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_delimited_values(
    text: str, sensitivity: Sensitivity
) -> Iterator[tuple[int, int, float]]:
    """Yield start, end and random-key cost of private keys, quoted values and URL passwords."""
    for match in _PRIVATE_KEY_RE.finditer(text):
        if _CANDIDATE_RE.search(body := match[1].rstrip()):
            yield match.start(1), match.start(1) + len(body), _PRIVATE_KEY_COST
    for match in _DELIMITED_VALUE_RE.finditer(text):
        value = match[match.lastindex]
        has_digits_and_letters = _DIGIT_RUN_RE.search(value) and any(
            map(str.isalpha, value)
        )
        if has_digits_and_letters and len(value) >= sensitivity.min_value_chars:
            yield *match.span(match.lastindex), _random_key_cost(value)


def _find_candidate_runs(
    text: str, is_secret: np.ndarray, sensitivity: Sensitivity
) -> Iterator[tuple[int, int, float]]:
    """Yield start, end and random-key cost of long key-like strings in sensitive contexts.

    Single words are skipped. ``is_secret`` marks reported characters and is updated by the caller.
    """
    in_collection = np.zeros(len(text), bool)
    previous_end = None
    for match in _COLLECTION_ASSIGNMENT_RE.finditer(text):
        in_collection[match.start() : match.end()] = True
    for match in re.finditer(
        f"{_KEY_CHAR_CLASS}{{{sensitivity.min_chars},}}{_CANDIDATE_SUFFIX_PATTERN}",
        text,
    ):
        (start, end), prefix = match.span(), _SENSITIVE_PREFIX_RE.match(match[0])
        if prefix and len(match[0]) - prefix.end() >= sensitivity.min_chars:
            start += 0 if _IDENTIFIER_RE.fullmatch(match[0]) else prefix.end()
        preceding_text = "\n".join(
            text[max(0, start - sensitivity.reach) : start].split("\n")[-2:]
        )
        is_sensitive = (
            in_collection[start]
            or _SENSITIVE_WORD.search(preceding_text)
            or is_secret[start - len(preceding_text) : start].any()
            or (previous_end and _SEPARATORS_RE.fullmatch(text, previous_end, start))
        )
        previous_end = end if is_sensitive else None
        if is_sensitive and not _SINGLE_WORD_RE.fullmatch(text, start, end):
            yield start, end, _random_key_cost(text[start:end])
