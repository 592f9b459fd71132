"""Ranked results for structured searches, given as a clause table or in query syntax."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    size,
)

from sitesift.functions.bm25 import Bm25
from sitesift.functions.expressions import expand_struct
from sitesift.functions.query_syntax import parse_query_syntax
from sitesift.functions.text import null_to_empty
from sitesift.functions.tokens import tokens
from sitesift.limits import PREFIX_EXPANSIONS, RESULTS_PER_QUERY
from sitesift.operators.boolean import boolean_search
from sitesift.operators.clauses import get_lookup_terms_and_ranges, searched_fields
from sitesift.operators.index import Index
from sitesift.operators.matching import query_terms
from sitesift.operators.ranking import (
    RESULT_COLUMNS,
    add_snippets,
    fetch_stored_fields,
    search_top_k,
    search,
)
from sitesift.scaling import materialize, measure


def parse_queries(queries: DataFrame) -> DataFrame:
    """Parse each ``text`` and add its ``verdict`` and ``clauses``; see ``query_syntax``."""
    return queries.select("*", expand_struct(parse_query_syntax(col("text"))))


def syntax_report(query_log: DataFrame) -> DataFrame:
    """Return ``text, n_uses, verdict`` for each distinct query text. Null is treated as empty."""
    query_counts = query_log.groupBy(null_to_empty("text").alias("text")).agg(
        count("*").alias("n_uses")
    )
    return parse_queries(query_counts).drop("clauses")


def clauses_from_parsed_queries(parsed_queries: DataFrame) -> DataFrame:
    """Flatten ``parse_queries`` output into a clause table with nesting levels.

    The ``query_id`` becomes the ``search_id``.
    """
    clauses = parsed_queries.select(
        col("query_id").alias("search_id"), inline("clauses")
    )
    # A query's clauses are consecutive in one partition, so id offsets equal ``clause_no`` offsets.
    with_ids = materialize(
        clauses.withColumn("clause_id", monotonically_increasing_id())
    )
    parent_id = col("clause_id") - col("clause_no") + col("parent_no")
    return with_ids.withColumn("parent_id", parent_id).drop("clause_no", "parent_no")


def search_typed(
    index: Index,
    queries: DataFrame,
    k: int = RESULTS_PER_QUERY,
    bm25: Bm25 = Bm25(),
    expansions: int | None = PREFIX_EXPANSIONS,
) -> DataFrame:
    """Search like ``ranking.search``, but apply the operators in each query's ``text``.

    Most queries have no operators and still use the pruned free-text search.
    """
    parsed = measure(parse_queries(queries), n_typed=count("clauses"))
    if not parsed.metrics["n_typed"]:
        return search(index, parsed.rows, k, bm25).select(RESULT_COLUMNS)
    clauses = clauses_from_parsed_queries(parsed.rows)
    plain_queries = parsed.rows.where("clauses IS NULL")

    def get_required_lookups() -> tuple[DataFrame, DataFrame]:
        terms, ranges = get_lookup_terms_and_ranges(clauses)
        return terms.union(query_terms(plain_queries).select("term")), ranges

    index = index.covering(get_required_lookups)
    ranked = boolean_search(index, clauses, k, bm25, expansions)
    ranked, terms = ranked.withColumnRenamed("search_id", "query_id"), _snippet_terms(
        clauses
    )
    if parsed.metrics["n_typed"] < parsed.metrics["n_rows"]:
        ranked = ranked.union(search_top_k(index, plain_queries, k, bm25))
        terms = terms.union(query_terms(plain_queries))
    return add_snippets(
        index, fetch_stored_fields(index, ranked), measure(terms)
    ).select(RESULT_COLUMNS)


def _snippet_terms(clauses: DataFrame) -> DataFrame:
    """Return the complete tokens of the clauses that search the body, including negated ones."""
    terms = tokens("text")["term"]
    n_complete = greatest(size(terms) - (col("kind") == "prefix").cast("int"), lit(0))
    return clauses.where(array_contains(searched_fields(), "body")).select(
        col("search_id").alias("query_id"),
        explode(F.slice(terms, 1, n_complete)).alias("term"),
    )
