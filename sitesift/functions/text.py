"""Column helpers for byte truncation, strict UTF-8 decoding and whitespace handling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring,
    try_validate_utf8,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def decode_utf8_or_null(raw: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any sequence is invalid."""
    return try_validate_utf8(raw.cast("string"))


def truncate_bytes(value: Column, limit: int, on_split: str = "blank") -> Column:
    """Truncate a string or binary value to ``limit`` bytes and decode it as UTF-8.

    Invalid UTF-8 yields an empty string. This includes truncation inside a multibyte character,
    unless ``on_split="trim"``, which drops only the partial character.
    """
    if on_split not in ("blank", "trim"):
        raise ValueError(f"on_split must be 'blank' or 'trim', not {on_split!r}")
    if limit < 0:
        raise ValueError(f"a byte limit cannot be negative: {limit}")
    min_size = limit if on_split == "blank" else max(limit - 3, 0)
    sizes = range(limit, min_size - 1, -1)
    prefixes = (
        decode_utf8_or_null(substring(value.cast("binary"), 1, size)) for size in sizes
    )
    return coalesce(*prefixes, lit(""))


def words(text: Column | str) -> Column:
    """Split text on Unicode whitespace, omitting empty strings."""
    return regexp_extract_all(null_to_empty(text), lit(r"\P{IsWhite_Space}+"), 0)


def trim_start(text: Column | str) -> Column:
    """Strip leading Unicode whitespace."""
    leading_whitespace = regexp_extract(text, r"^\p{IsWhite_Space}*+", 0)
    return substr(text, length(leading_whitespace) + 1)
