"""Structured search queries: individual clause types and their boolean combinations."""

from pyspark.sql import DataFrame, SparkSession

from sitesift.operators import boolean
from sitesift.operators.clauses import boost, match_clauses
from sitesift.operators.index import Index, ScannedIndex
from sitesift.operators.structured import search_typed
from sitesift.plans.indexing import build_index
from sitesift.plans.searching import run_structured_searches, search_index
from sitesift.queries import inputs
from sitesift.sources.store import Store
from sitesift.sources.tables import load_table


def _load_index_and_clauses(
    spark: SparkSession, data_dir: str
) -> tuple[Index, DataFrame]:
    index = ScannedIndex(
        load_table(spark, data_dir, "page_records"), inputs.load_pages(spark, data_dir)
    )
    return index, load_table(spark, data_dir, "query_clauses")


def _match_clauses_by_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    index, clauses = _load_index_and_clauses(spark, data_dir)
    return match_clauses(index, clauses.where(clauses.kind == kind))


def match_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages containing any of a clause's terms in the specified field."""
    return _match_clauses_by_kind(spark, data_dir, "text")


def match_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages by exact URL."""
    return _match_clauses_by_kind(spark, data_dir, "url")


def match_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages containing an exact phrase, scored by phrase frequency."""
    return _match_clauses_by_kind(spark, data_dir, "phrase")


def match_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages containing a phrase's terms within the allowed slop (proximity search)."""
    return _match_clauses_by_kind(spark, data_dir, "near")


def match_phrase_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages containing a phrase whose last term is a prefix (search-as-you-type)."""
    return _match_clauses_by_kind(spark, data_dir, "prefix")


def match_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages with a term or URL in a range, such as all pages under a URL prefix."""
    return _match_clauses_by_kind(spark, data_dir, "range")


def match_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages against any term or URL in a list."""
    return _match_clauses_by_kind(spark, data_dir, "set")


def match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every page, as the base for searches that only filter or exclude."""
    return _match_clauses_by_kind(spark, data_dir, "all")


def boost_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all clause types in one job and apply each clause's boost."""
    index, clauses = _load_index_and_clauses(spark, data_dir)
    return boost(match_clauses(index, clauses), clauses)


def any_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages matching any optional clause of a search (OR), summing the scores."""
    return boolean.match_any(*_load_index_and_clauses(spark, data_dir))


def all_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages matching all required clauses (AND); optional clauses only add to the score."""
    return boolean.all_of(*_load_index_and_clauses(spark, data_dir))


def exclude_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's hits, excluding pages that match a negated clause (NOT)."""
    return boolean.match_excluding(*_load_index_and_clauses(spark, data_dir))


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages per nested boolean search, reporting invalid clauses separately."""
    index, clauses = _load_index_and_clauses(spark, data_dir)
    return run_structured_searches(
        index, clauses, Store.scratch(spark, "results")
    ).read("results")


def search_query_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries, parsing quotes, signs, brackets and field names as operators."""
    queries = load_table(spark, data_dir, "saved_queries")
    return search_typed(inputs.build_scanned_index(spark, data_dir), queries)


def search_typed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run user-typed queries against a published index, as a front end would."""
    store = Store.scratch(spark, "index")
    build_index(inputs.load_pages(spark, data_dir), store)
    return search_index(
        store, load_table(spark, data_dir, "typed_queries"), syntax=True
    )
