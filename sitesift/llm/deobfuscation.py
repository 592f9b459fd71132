"""Text transducers that undo obfuscation while tracking each character's source offsets."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import add

import numpy as np

from sitesift.llm.arrays import ranges

# A transducer reads a text and emits ``start, end, replacement`` rewrites from left to right.
Rewrite = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Rewrite]]

# Maps Cyrillic and Greek letters, and punctuation, to their ASCII lookalikes.
_HOMOGLYPHS = dict(
    zip(
        "аеорсухіјѕԁһӏԛԝАВЕКМНОРСТУХІЈЅ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "ıɑɡ" "‐‑‒–—−。｡·•‧∙",
        "aeopcyxijsdhlqwABEKMHOPCTYXIJS" "aikvopuABEZHIKMNOPTYX" "iag" "------......",
        strict=True,
    )
)

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DOT_NAMES = ("dot", "point", "punkt", "punto")
_SYMBOLS_BY_NAME = {"plus": "+", "dash": "-"} | dict.fromkeys(_DOT_NAMES, ".")

# Common top-level domains, excluding those that are also words, such as "in", "it" and "to".
_TOP_LEVEL_DOMAINS = frozenset(
    """com org net edu gov mil biz info io ai app dev eu au br ca ch cl cn co cz de dk es fi fr gr
    hk hu ie il jp kr mx nl nz pl pt ro ru se sg tr tw ua uk za""".split()
)

# A single "one" or "un" is ordinary prose, even next to a number.
_MIN_SPELLED_DIGITS = 2

_DIGIT = "|".join(_DIGITS)
_DOT = "|".join(_DOT_NAMES)
_AT = "at|arroba"
_NUMBER_PART = rf"(?:{_DIGIT}|{'|'.join(_SYMBOLS_BY_NAME)}|[0-9]++)\b"
_SPELLED_NUMBER = re.compile(
    rf"\b{_NUMBER_PART}(?:[ (),.-]{{1,3}}{_NUMBER_PART})++", re.I
)
_GAP_AND_PART = re.compile(r"(\W*)(\w+)")


def _marked(names: str) -> str:
    """Build a regex for a symbol delimited by brackets or underscores, as in ``a [at] b``."""
    return rf" ?[\[({{<] ?(?:{names}) ?[\])}}>] ?|_(?:{names})_"


_MARKED_AT = _marked(f"{_AT}|@")
_MARKED_DOT = _marked(rf"{_DOT}|\.")
_NAMED_DOT = rf"{_MARKED_DOT}| (?:{_DOT}) "
_OBFUSCATED_DOT = rf"{_NAMED_DOT}| \. "
# "Look at example.com" is prose. A bare "at" means "@" only before a domain with a spelled-out dot.
_BEFORE_NAMED_DOT = rf"[a-z0-9.-]+(?:{_NAMED_DOT})"
_UNAMBIGUOUS_AT = rf"{_MARKED_AT}| @ |(?-i: AT )[a-z0-9-]+\.(?-i:[a-z])"
_OBFUSCATED_SYMBOL = re.compile(
    rf"(?<=[a-z0-9])(?:(?P<at>{_MARKED_AT}| @ |(?-i: AT (?=[a-z0-9-]+\.[a-z]))"
    rf"| (?:{_AT}) (?={_BEFORE_NAMED_DOT}))|{_OBFUSCATED_DOT})(?=[a-z0-9])",
    re.I,
)

# These prefilters match every text that ``spell_out_digits`` or ``reveal_signs`` would rewrite.
# They use no lookaround, so a linear-time regex engine can apply them to whole batches.
SPELLED_DIGITS_HINT = (
    rf"(?i)\b(?:{_DIGIT})[ (),.-]+(?:{_DIGIT}|{'|'.join(_SYMBOLS_BY_NAME)}|[0-9])"
)
OBFUSCATED_SYMBOLS_HINT = rf"(?i){_UNAMBIGUOUS_AT}|{_OBFUSCATED_DOT}"


def fold_to_ascii(char: str) -> str:
    """Return a character's ASCII equivalent: empty if invisible, unchanged if it has none."""
    if char in _HOMOGLYPHS:
        return _HOMOGLYPHS[char]
    if unicodedata.category(char) == "Cf":
        return ""
    if (digit := unicodedata.digit(char, None)) is not None:
        return str(digit)
    normalized = unicodedata.normalize("NFKC", char)
    return normalized if normalized.isascii() else char


def fold_homoglyphs(text: str) -> Iterator[Rewrite]:
    """Rewrite full-width, styled and lookalike characters as ASCII, and remove invisible ones."""
    replacements = {
        char: folded for char in set(text) if (folded := fold_to_ascii(char)) != char
    }
    if replacements:
        for match in re.finditer(f"[{''.join(replacements)}]", text):
            yield *match.span(), replacements[match[0]]


def spell_out_digits(text: str) -> Iterator[Rewrite]:
    """Rewrite spelled-out numbers as digits, so ``one nine two dot 168`` becomes ``192.168``."""
    for number in _SPELLED_NUMBER.finditer(text):
        tokens = list(_GAP_AND_PART.finditer(text, *number.span()))
        if sum(token[2].lower() in _DIGITS for token in tokens) < _MIN_SPELLED_DIGITS:
            continue
        for token in tokens:
            if token[1] not in ("", "."):
                yield *token.span(1), ""
            if symbol := _DIGITS.get(token[2].lower()) or _SYMBOLS_BY_NAME.get(
                token[2].lower()
            ):
                yield *token.span(2), symbol


def reveal_signs(text: str) -> Iterator[Rewrite]:
    """Rewrite obfuscated forms of ``@`` and ``.``, as in ``ann [at] example dot org``."""
    for match in _OBFUSCATED_SYMBOL.finditer(text):
        yield *match.span(), "@" if match["at"] else "."


@dataclass(frozen=True)
class AlignedText:
    """Text with source offsets: character ``n`` maps to ``source[sources[n, 0]:sources[n, 1]]``."""

    text: str
    sources: np.ndarray

    @staticmethod
    def of(source: str) -> "AlignedText":
        return AlignedText(
            source, np.arange(len(source), dtype=np.int32)[:, None] + [0, 1]
        )

    def through(self, transducer: Transducer) -> "AlignedText":
        """Apply a transducer and return its output, aligned with the same source."""
        if not (rewrites := list(transducer(self.text))):
            return self
        starts, ends, replacements = map(list, zip(*rewrites))
        unchanged = (
            self.text[pos:start] for pos, start in zip([0, *ends], [*starts, None])
        )
        text = "".join(map(add, unchanged, [*replacements, ""]))
        # Store each rewrite's full span on its first character, repeated per replacement character.
        sources = self.sources.copy()
        repeats = np.ones(len(self.text), np.int64)
        sources[starts, 1] = self.sources[np.subtract(ends, 1), 1]
        repeats[ranges(np.array(starts), np.subtract(ends, starts))] = 0
        repeats[starts] = list(map(len, replacements))
        return AlignedText(text, np.repeat(sources, repeats, axis=0))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span of ``text[start:end]``, which must not be empty."""
        return int(self.sources[start, 0]), int(self.sources[end - 1, 1])


def find_email_end(
    source: str, aligned: AlignedText, start: int, end: int
) -> int | None:
    """Return the end offset of an email address in deobfuscated text, or None if it is prose.

    "Arrived at the point where" looks like an address after deobfuscation. A final dot that was a
    bare word or surrounded by spaces is therefore accepted only before a top-level domain or
    after an unambiguous at sign. A spaced dot after an unspaced one is treated as a sentence end.
    """

    def source_at(pos: int) -> str:
        return source[slice(*aligned.source_span(pos, pos + 1))]

    def is_bare(pos: int) -> bool:
        return re.fullmatch(r"\s[\w.@]+\s", source_at(pos)) is not None

    at_pos = aligned.text.index("@", start)
    dots = [pos for pos in range(at_pos, end) if aligned.text[pos] == "."]
    end = next(
        (b for a, b in pairwise(dots) if source_at(b) == " . " != source_at(a)), end
    )
    dots, delimited_at = [dot for dot in dots if dot < end], len(
        source_at(at_pos)
    ) > 1 and not is_bare(at_pos)
    while dots and is_bare(dots[-1]) and not (delimited_at and len(dots) == 1):
        if aligned.text[dots[-1] + 1 : end].lower() in _TOP_LEVEL_DOMAINS:
            break
        end = dots.pop()
    ambiguous_at = is_bare(at_pos) and source_at(at_pos).strip() not in ("@", "AT")
    return (
        end
        if dots and not (ambiguous_at and all(source_at(dot) == "." for dot in dots))
        else None
    )
