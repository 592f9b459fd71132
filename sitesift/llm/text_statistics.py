"""Document-level text statistics, computed with built-in Spark expressions and no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sitesift.functions.expressions import let

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"


def text_statistics(text_col: str = "text") -> Column:
    """Return a struct of the ``STATISTICS`` as longs, all 0 for null text.

    Words are split on ASCII whitespace, and only lines containing a word are counted.
    ``word_chars`` counts code points in words, ``n_symbols`` counts ``#*$%&|<>`` and
    ``n_capitals`` counts A to Z. ``n_dup_lines`` counts lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once.
    """
    text = coalesce(text_col, lit(""))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_statistics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        values = (
            size(words),
            length(array_join(words, "")),
            count_chars(_SYMBOLS),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            size(array_distinct(words)),
            count_chars("A-Z"),
        )
        return struct(
            *(v.cast("long").alias(name) for v, name in zip(values, STATISTICS))
        )

    words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(struct(words.alias("words"), lines.alias("lines")), compute_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigram(start: Column) -> Column:
        gram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(gram.alias("gram"), start.alias("at"))

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["gram"].isin(
                get(trigrams, i - 1)["gram"], get(trigrams, i + 1)["gram"]
            )

        return sort_array(F.filter(trigrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(lit(3), start - get(starts, i - 1))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram))
    return when(
        size(words) > 3, let(let(trigrams, find_duplicate_starts), count_covered_words)
    ).otherwise(0)
