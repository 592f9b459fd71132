"""Search jobs over a published index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, size, when

from sitesift.functions.bm25 import Bm25
from sitesift.functions.query_syntax import has_operators
from sitesift.limits import PREFIX_EXPANSIONS, RESULTS_PER_QUERY
from sitesift.operators import structured
from sitesift.operators.boolean import (
    boolean_search,
    add_clause_levels,
    find_clause_problems,
    measure_clauses,
)
from sitesift.operators.index import Index, StoredIndex
from sitesift.operators.ranking import (
    RESULT_COLUMNS,
    RESULT_FIELDS,
    fetch_stored_fields,
    results_to_json,
    search,
)
from sitesift.operators.requests import (
    parse_requests,
    deduplicate_queries,
    filter_search_requests,
)
from sitesift.operators.single_search import search_one
from sitesift.plans.indexing import (
    DOMAIN_REPORT_FILE,
    domain_report_path,
    index_from_snapshot,
    open_index,
)
from sitesift.scaling import lookup_join, materialize, measure
from sitesift.session import run_concurrently
from sitesift.sources.store import Snapshot, Store


def to_queries_df(spark: SparkSession, queries: DataFrame | str) -> DataFrame:
    """Wrap a query string in a ``query_id, text`` DataFrame, or return a DataFrame unchanged."""
    if not isinstance(queries, str):
        return queries
    return (
        spark.range(1, numPartitions=1)
        .toDF("query_id")
        .withColumn("text", lit(queries))
    )


def search_index(
    index: Store | StoredIndex,
    queries: DataFrame | str,
    k: int = RESULTS_PER_QUERY,
    bm25: Bm25 = Bm25(),
    syntax: bool = False,
    max_expansions: int | None = PREFIX_EXPANSIONS,
) -> DataFrame:
    """Run a query DataFrame or string against a store's latest index or an already open index.

    An index from ``open_index`` is pinned to its version and avoids listing files on each search.

    With ``syntax``, quotes, signs, brackets, etc. are parsed as operators rather than plain text.
    A prefix then expands to the first ``max_expansions`` matching terms, or all of them if None.
    """
    if isinstance(index, Store):
        index = open_index(index)
    if isinstance(queries, str) and not (syntax and has_operators(queries)):
        return search_one(index, queries, k, bm25)
    queries = to_queries_df(index.docs.sparkSession, queries)
    if syntax:
        return structured.search_typed(index, queries, k, bm25, max_expansions)
    return search(index, queries, k, bm25).select(RESULT_COLUMNS)


def run_structured_searches(
    index: Index, clauses: DataFrame, output: Store, k: int = RESULTS_PER_QUERY
) -> Snapshot:
    """Run structured searches and publish their ``results`` and any clause ``problems``."""
    measured_clauses = measure_clauses(clauses)
    results = fetch_stored_fields(index, boolean_search(index, measured_clauses, k))
    return output.publish(
        results=results.select("search_id", "rank", "doc_id", "score", "url", "title"),
        problems=find_clause_problems(
            add_clause_levels(measured_clauses.gathered().rows)
        ),
    )


def serve_requests(
    index_store: Store,
    requests: DataFrame,
    output: Store,
    max_expansions: int | None = PREFIX_EXPANSIONS,
) -> Snapshot:
    """Serve a raw request log from one index snapshot, running each distinct query once.

    Query operators are supported. Publishes ``answers`` (one row per result, or a rank 0 row for
    a request with no results), ``responses`` (one JSON array per search), ``unreadable`` (requests
    with malformed key-value pairs), ``bad_syntax`` (searches that fell back to plain text) and a
    copy of the domain report. See ``search_index`` for ``max_expansions``.
    """
    snapshot = index_store.open()
    parsed_requests = materialize(parse_requests(requests))
    queries = measure(deduplicate_queries(filter_search_requests(parsed_requests)))
    hits = structured.search_typed(
        index_from_snapshot(snapshot), queries.rows, expansions=max_expansions
    )
    results = measure(hits.select("query_id", "rank", *RESULT_FIELDS))

    query_lookup = queries.view(lambda df: df.withColumn("action", lit("search")))
    request_queries = materialize(
        lookup_join(parsed_requests, query_lookup, ["action", "text"], "left").select(
            "request_id", "action", "query_id"
        )
    )
    n_domains = snapshot.read("domain_stats").agg(count("*")).scalar()
    answers = lookup_join(request_queries, results, ["query_id"], "left").select(
        "request_id",
        coalesce("rank", lit(0)).alias("rank"),
        "action",
        *RESULT_FIELDS,
        when(col("action") == "domains", n_domains).alias("n_domains"),
    )
    responses = lookup_join(
        request_queries, results_to_json(results.rows, queries.rows), ["query_id"]
    )
    malformed = parsed_requests.where(size("bad_pairs") > 0)
    invalid_queries = (
        structured.parse_queries(queries.rows).where("verdict != 'ok'").drop("clauses")
    )
    bad_syntax = lookup_join(request_queries, invalid_queries, ["query_id"]).select(
        "request_id", "text", "verdict"
    )

    draft = output.rebuild()
    report_paths = [domain_report_path(snapshot)]
    run_concurrently(
        output.spark,
        lambda: draft.write("answers", answers),
        lambda: draft.write("responses", responses.select("request_id", "json")),
        lambda: draft.write("unreadable", malformed.select("request_id", "bad_pairs")),
        lambda: draft.write("bad_syntax", bad_syntax),
        lambda: output.files.write_whole(
            draft.attach(DOMAIN_REPORT_FILE), report_paths, replace=False
        ),
    )
    return draft.publish()
