"""Learn an ordered list of threshold rules by sequential covering, using Spark aggregations.

Each rule is grown on two thirds of the rows by FOIL gain and pruned on the other third, as in
Cohen's "Fast Effective Rule Induction" (1995). The rows it covers are then removed, and the next
rule is learned from the rest. Each step collects only a fixed-size histogram to the driver.
"""

import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    lit,
    rpad,
    struct,
    substring,
    when,
)


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test: ``feature >= threshold`` or ``feature < threshold``."""

    feature: str
    at_least: bool
    threshold: int

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"


Rule = tuple[Condition, ...]


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a single ``CASE WHEN`` that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _rule_predicate(rule, features), " AND ".join(map(str, rule))
        )
    return case_expr


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    max_rules: int = 12,
    max_conditions: int = 3,
    min_support: int = 3,
    min_precision: float = 0.75,
) -> list[Rule]:
    """Learn rules that match the rows whose boolean ``target`` is true.

    ``examples`` should be materialized. It must contain the ``features`` columns (non-negative
    integers) and a boolean ``for_pruning``. Learning stops at the first rule with fewer than
    ``min_support`` true positives or a precision below ``min_precision``. Ties between conditions
    go to the widest margin around the threshold, then to the feature name that sorts last.

    ``max_rules`` and ``max_conditions`` keep the list readable. A warning is issued if either limit
    stops learning, since a longer list might cover more positives.
    """
    columns = {name: col(name) for name in features}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        uncovered = examples.where(first_matching_rule(rules, columns).isNull())
        grown_rule = _grow_rule(
            uncovered.where(~col("for_pruning")), columns, max_conditions
        )
        if not grown_rule:
            break
        rule, n_pos, n_neg = _prune_rule(uncovered, grown_rule, columns)
        if n_pos < min_support or n_pos < min_precision * (n_pos + n_neg):
            if n_pos >= min_support and len(rule) == max_conditions:
                warnings.warn(
                    f"a rule was imprecise at {max_conditions=}", stacklevel=2
                )
            break
        rules.append(rule)
    else:
        warnings.warn(f"learning stopped at {max_rules=}", stacklevel=2)
    return rules


def _rule_predicate(rule: Rule, features: Mapping[str, Column]) -> Column:
    predicates = (
        (
            features[c.feature] >= c.threshold
            if c.at_least
            else features[c.feature] < c.threshold
        )
        for c in rule
    )
    return reduce(and_, predicates, lit(True))


def _grow_rule(
    df: DataFrame, features: Mapping[str, Column], max_conditions: int
) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        histogram = _histogram(
            df.where(_rule_predicate(rule, features)), list(features)
        )
        gain, _, condition, n_neg = max(
            _candidate_splits(histogram), default=(0, 0, None, 0)
        )
        if gain <= 0:
            break
        rule += (condition,)
        if not n_neg:
            break
    return rule


def _histogram(df: DataFrame, features: list[str]) -> list[tuple[str, int, int, int]]:
    """Return sorted ``feature, value, positives, negatives`` bins.

    Values are truncated to two significant digits.
    """
    digits = col("value").cast("string")
    truncated = rpad(substring(digits, 1, 2), length(digits), "0").cast("long")
    bins = df.unpivot("target", features, "feature", "value").groupBy(
        "feature", truncated
    )
    counts = bins.agg(count_if("target"), count_if(~col("target")))
    return sorted(map(tuple, counts.collect()))


def _candidate_splits(
    histogram: list[tuple],
) -> Iterator[tuple[float, float, Condition, int]]:
    """Yield ``gain, margin, condition, negatives`` for both sides of each split between bins."""
    for feature, group in groupby(histogram, lambda row: row[0]):
        _, values, positives, negatives = zip(*group)
        total_pos = sum(positives)
        total_neg = sum(negatives)
        pos_below = 0
        neg_below = 0
        for lower, upper, bin_pos, bin_neg in zip(
            values, values[1:], positives, negatives
        ):
            pos_below = pos_below + bin_pos
            neg_below = neg_below + bin_neg
            counts_by_side = {
                False: (pos_below, neg_below),
                True: (total_pos - pos_below, total_neg - neg_below),
            }
            for at_least, (p, n) in counts_by_side.items():
                if p:
                    gain = p * math.log2(
                        p * (total_pos + total_neg) / ((p + n) * total_pos)
                    )
                    condition = Condition(
                        feature, at_least, _midpoint_threshold(lower, upper)
                    )
                    yield gain, 1 - lower / upper, condition, n


def _midpoint_threshold(lower: int, upper: int) -> int:
    """Return a threshold midway between two bins, truncated to two significant digits."""
    digits = str((lower + upper + 1) // 2)
    midpoint = int(digits[:2].ljust(len(digits), "0"))
    return midpoint if midpoint > lower else upper


def _prune_rule(
    df: DataFrame, rule: Rule, features: Mapping[str, Column]
) -> tuple[Rule, int, int]:
    """Return the shortest prefix of ``rule`` with the best score on the pruning set.

    Also returns the prefix's true and false positive counts over all rows.
    """
    prefixes = [rule[: i + 1] for i in range(len(rule))]
    target = col("target")

    def build_metrics(prefix: Rule) -> Column:
        covered = _rule_predicate(prefix, features)
        held_out = covered & col("for_pruning")
        return struct(
            (count_if(held_out & target) - count_if(held_out & ~target)).alias("worth"),
            count_if(covered & target).alias("hits"),
            count_if(covered & ~target).alias("misses"),
        )

    metrics = df.agg(*map(build_metrics, prefixes)).first()
    best_prefix, best_metrics = max(
        zip(prefixes, metrics), key=lambda pair: pair[1].worth
    )
    return best_prefix, best_metrics.hits, best_metrics.misses
