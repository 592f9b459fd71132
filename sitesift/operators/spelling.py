"""Spelling suggestions: indexed terms at edit distance 1 from a query term.

Two terms are one edit apart if and only if they share one of the keys below, so candidate lookup
is an equi-join. The dictionary is pre-aggregated by key, so term pairs are never enumerated.

=====================  ============================  ============================
edit                   key of the query term         key of the indexed term
=====================  ============================  ============================
replace at position i  term without character i      term without character i
insert                 whole term                    term without one character
delete                 term without one character    whole term
=====================  ============================  ============================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    overlay,
    sequence,
    struct,
    transform,
)

from sitesift.functions.tokens import distinct_terms
from sitesift.scaling import lookup_join, materialize, measure

# Replacements use their 1-based position as the edit code.
_INSERT, _DELETE = -1, -2
_JOIN_KEY = ["edit", "rest"]


def spelling_suggestions(term_stats: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``term, n_requests, n_candidates, suggestion`` for each query term not in the index.

    The suggestion is the candidate with the highest document frequency summed over title and
    body, or null if there are no candidates.
    """
    dictionary = materialize(term_stats.groupBy("term").agg(F.sum("df").alias("df")))
    unknown_terms = (
        queries.groupBy("text")
        .count()
        .select("count", explode(distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(F.sum("count").alias("n_requests"))
        .join(dictionary, "term", "left_anti")
    )
    query_keys = measure(
        unknown_terms.select(
            "*", inline(_deletion_keys(whole=_INSERT, shortened=_DELETE))
        )
    )
    dictionary_keys = dictionary.select(
        "*", inline(_deletion_keys(whole=_DELETE, shortened=_INSERT))
    )
    candidates_per_key = (
        lookup_join(
            dictionary_keys, query_keys.select(*_JOIN_KEY), _JOIN_KEY, "left_semi"
        )
        .groupBy(_JOIN_KEY)
        .agg(count("*").alias("n"), F.min(struct(-col("df"), "term")).alias("best"))
    )
    return (
        query_keys.rows.join(candidates_per_key, _JOIN_KEY, "left")
        .groupBy("term", "n_requests")
        .agg(
            coalesce(F.sum("n"), lit(0)).cast("int").alias("n_candidates"),
            F.min("best")["term"].alias("suggestion"),
        )
    )


def _deletion_keys(whole: int, shortened: int) -> Column:
    term = col("term")

    def make_key(edit: Column | int, variant: Column) -> Column:
        return struct(lit(edit).alias("edit"), variant.alias("rest"))

    positions = sequence(lit(1), length(term))
    deletions = transform(positions, lambda pos: overlay(term, lit(""), pos, 1))
    return concat(
        transform(deletions, lambda variant, index: make_key(index + 1, variant)),
        transform(
            array_distinct(deletions), lambda variant: make_key(shortened, variant)
        ),
        array(make_key(whole, term)),
    )
