"""PII detection for email addresses, IPs, card and phone numbers, including obfuscated ones."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sitesift.llm import deobfuscation
from sitesift.llm.arrays import to_byte_buffers
from sitesift.llm.columns import annotate
from sitesift.llm.deobfuscation import AlignedText, Transducer

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, an array of ``kind, start, end, plain`` sorted by ``PII_KINDS`` and position.

    Patterns are matched against the original text (``plain``), and again after transducers have
    normalized homoglyphs, spelled-out digits and at/dot obfuscation. Offsets are always code
    points in the original text, end exclusive, so they can be passed to ``spans.redact``.

    Rows are processed independently, regardless of length, and none are dropped. Empty input
    gives empty output. Null or empty text has no spans. An existing ``spans`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> list:
        masks = _select_transducers(texts)
        may_contain_pii = _regex_mask(texts, "[0-9@]") | np.logical_or.reduce(
            list(masks.values())
        )
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(may_contain_pii):
            transducers = [
                transducer for transducer, mask in masks.items() if mask[row]
            ]
            spans[row] = _spans(texts[row].as_py(), transducers)
        return [spans]

    schema = "spans array<struct<kind string, start int, end int, plain boolean>>"
    return annotate(docs, detect_batch, schema, text)


def _regex_mask(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _select_transducers(texts: pa.Array) -> dict[Transducer, np.ndarray]:
    """Map each transducer, in application order, to a mask of the texts it may change."""
    data, _ = to_byte_buffers(texts)
    non_ascii_chars = set(data[data > 127].tobytes().decode())
    homoglyphs = "".join(
        c for c in non_ascii_chars if deobfuscation.fold_to_ascii(c) != c
    )
    fold_mask = (
        _regex_mask(texts, f"[{homoglyphs}]")
        if homoglyphs
        else np.zeros(len(texts), bool)
    )
    digit_mask = fold_mask | _regex_mask(texts, deobfuscation.SPELLED_DIGITS_HINT)
    return {
        deobfuscation.fold_homoglyphs: fold_mask,
        deobfuscation.spell_out_digits: digit_mask,
        deobfuscation.reveal_signs: digit_mask
        | _regex_mask(texts, deobfuscation.OBFUSCATED_SYMBOLS_HINT),
    }


def _spans(
    text: str, transducers: Sequence[Transducer]
) -> list[tuple[str, int, int, bool]]:
    is_plain = dict.fromkeys(_find_identifiers(text), True)
    if transducers:
        normalized = AlignedText.of(text)
        for transducer in transducers:
            normalized = normalized.through(transducer)
        for kind, start, end in _find_identifiers(normalized.text):
            if kind == "email":
                end = deobfuscation.find_email_end(text, normalized, start, end)
            if end:
                is_plain.setdefault((kind, *normalized.source_span(start, end)), False)
    sorted_spans = sorted(
        is_plain, key=lambda span: (PII_KINDS.index(span[0]), span[1:])
    )
    return [(*span, is_plain[span]) for span in sorted_spans]


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost matches of each PII kind that pass validation, in linear time."""
    yield from _find_emails(text)
    checks = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in checks:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Extend each ``@domain`` leftwards; matching local parts first is quadratic on long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _NOT_DIGITS.sub("", candidate)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", candidate)) <= 15
