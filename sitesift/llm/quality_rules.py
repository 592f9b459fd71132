"""Interpretable quality filter: two fixed rules, followed by rules learned from labels.

Uses only built-in Spark expressions and aggregations, so no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from sitesift.llm.columns import with_fields
from sitesift.llm.decision_lists import Rule, first_matching_rule, learn_rules
from sitesift.llm.text_statistics import STATISTICS, text_statistics
from sitesift.scaling import loop_state

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the ``STATISTICS`` columns, computed over each full text."""
    return with_fields(docs, text_statistics(text), STATISTICS)


def rule_features() -> dict[str, Column]:
    """Return the integer features available to rules, derived from the text statistics."""

    def ratio(numerator: str, denominator: str, scale: int) -> Column:
        return expr(f"{scale} * {numerator} div greatest({denominator}, 1)")

    return {
        "n_words": col("n_words"),
        "chars_per_10_words": ratio("word_chars", "n_words", 10),
        "words_per_10_lines": ratio("n_words", "n_lines", 10),
        "symbols_per_1000_words": ratio("n_symbols", "n_words", 1000),
        "capitals_per_1000_chars": ratio("n_capitals", "word_chars", 1000),
        "percent_duplicate_lines": ratio("n_dup_lines", "n_lines", 100),
        "percent_repeated_words": ratio("n_repeat_words", "n_words", 100),
        "percent_distinct_words": ratio("n_distinct_words", "n_words", 100),
    }


def learn_quality_rules(
    stats_df: DataFrame, labels: DataFrame, **options
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed rules but have label 0.

    ``stats_df`` comes from ``add_statistics`` and ``labels`` from ``labels.training_labels``.
    All labels are used, and duplicate rows count once. Returns no rules if no example has
    label 0. ``options`` are forwarded to ``decision_lists.learn_rules``.
    """
    features = rule_features()
    passed_df = (
        stats_df.where(~_fails_fixed_rules()).select("doc_id", *STATISTICS).distinct()
    )
    training_df = passed_df.join(labels, "doc_id").select(
        (col("label") == 0).alias("target"),
        (xxhash64("doc_id") % 3 == 0).alias("for_pruning"),
        *(value.alias(name) for name, value in features.items()),
    )
    with loop_state() as materialize:
        return learn_rules(materialize(training_df), list(features), **options)


def apply_quality_rules(stats_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace the ``base_failed``, ``rejected_by`` and ``kept`` columns.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or
    more than 50% repeated words. For other rows, ``rejected_by`` is the first matching learned
    rule. ``kept`` is true if neither applies. Rows are evaluated independently, regardless of
    length. Empty input gives empty output.
    """
    failed = _fails_fixed_rules()
    rejected_by = when(~failed, first_matching_rule(rules, rule_features()))
    return stats_df.withColumns(
        {
            "base_failed": failed,
            "rejected_by": rejected_by,
            "kept": ~failed & rejected_by.isNull(),
        }
    )


def _fails_fixed_rules() -> Column:
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return (n_words < MIN_WORDS) | is_repetitive
