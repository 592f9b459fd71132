"""Build ranked search results with snippets, and explain, summarize and compare rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from sitesift.functions.bm25 import Bm25
from sitesift.functions.expressions import expand_struct, is_in_values
from sitesift.functions.snippets import best_snippet
from sitesift.functions.text import words
from sitesift.functions.tokens import tokens
from sitesift.limits import RESULTS_PER_QUERY, SNIPPET_BYTES
from sitesift.operators.index import MAX_PUSHED_VALUES, Index
from sitesift.operators.matching import (
    with_default_fields,
    match_slots,
    measure_slots,
    to_slots,
    word_slots,
)
from sitesift.operators.numbering import number_rows
from sitesift.operators.postings import FIELDS
from sitesift.operators.pruning import top_k_with_pruning
from sitesift.operators.top import score_sort_key
from sitesift.scaling import (
    Measured,
    collect_if_small,
    lookup_join,
    materialize,
    measure,
)
from sitesift.session import run_concurrently

# The result fields sent to the front end, in this order.
RESULT_FIELDS = ["url", "title", "body_snippet_html"]
RESULT_COLUMNS = ["query_id", "rank", "doc_id", "score", *RESULT_FIELDS]


def search_top_k(
    index: Index, queries: DataFrame, k: int = RESULTS_PER_QUERY, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the ``top_k`` of ``match_text``. Large searches prune non-competitive documents."""
    slots = word_slots(queries)
    return top_k_with_pruning(index.narrow(slots.rows), slots, k, bm25)


def fetch_stored_fields(index: Index, ranked: DataFrame) -> DataFrame:
    """Join ranked hits with their stored document columns. Null text becomes an empty string."""
    hits, docs = measure(ranked), index.docs.fillna("", list(FIELDS))
    if hits.metrics["n_rows"] <= MAX_PUSHED_VALUES:
        doc_ids = collect_if_small(hits.rows.select("doc_id"), MAX_PUSHED_VALUES)
        docs = docs.where(is_in_values("doc_id", set(doc_ids)))
    stored_columns = [column for column in docs.columns if column != "doc_id"]
    return lookup_join(docs, hits, ["doc_id"]).select(*ranked.columns, *stored_columns)


def add_snippets(
    index: Index, results: DataFrame, terms: Measured, max_bytes: int = SNIPPET_BYTES
) -> DataFrame:
    """Replace each result's ``body`` with the fields of ``best_snippet``.

    ``terms`` holds the ``query_id, term`` pairs to highlight. Rarer terms get higher weights.
    """
    weight = (1 / (1 + col("df"))).alias("weight")
    body_weights = (
        index.narrow(terms.rows).weights.where("field = 'body'").select("term", weight)
    )

    def group_weights_by_query(query_terms: DataFrame) -> DataFrame:
        weighted_terms = lookup_join(
            query_terms.select("query_id", "term"), body_weights, ["term"]
        )
        weights = collect_set(struct("term", "weight")).alias("weights")
        return weighted_terms.groupBy("query_id").agg(weights)

    snippet = expand_struct(best_snippet(col("body"), col("weights"), max_bytes))
    passthrough_columns = [column for column in results.columns if column != "body"]
    with_weights = lookup_join(
        results, terms.view(group_weights_by_query, growth=2), ["query_id"], "left"
    )
    return with_weights.select(*passthrough_columns, snippet)


def search(
    index: Index, queries: DataFrame, k: int = RESULTS_PER_QUERY, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Run an end-to-end free-text search for a table of ``query_id, text``.

    Returns ``top_k`` with the stored columns, and the fields of ``best_snippet`` in place of
    the body. Snippets are generated only for the top ``k`` results.
    """
    slots = word_slots(queries)
    index = index.narrow(slots.rows)
    return add_snippets(
        index,
        fetch_stored_fields(index, top_k_with_pruning(index, slots, k, bm25)),
        slots,
    )


def results_to_json(results: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``query_id, json`` per query: a JSON array of its results in rank order, or ``[]``."""
    ranked_result = struct("rank", struct(*RESULT_FIELDS).alias("result"))
    json_array = to_json(sort_array(collect_list(ranked_result))["result"]).alias(
        "json"
    )
    json_results = results.groupBy("query_id").agg(json_array)
    return (
        queries.select("query_id")
        .join(json_results, "query_id", "left")
        .fillna("[]", ["json"])
    )


def results_from_json(json_results: DataFrame) -> DataFrame:
    """Parse the output of ``results_to_json`` into ``query_id, rank`` and the ``RESULT_FIELDS``."""
    schema = f"array<struct<{', '.join(f'{name}: string' for name in RESULT_FIELDS)}>>"
    results = posexplode(from_json("json", schema, {"mode": "FAILFAST"})).alias(
        "pos", "result"
    )
    rank = (col("pos") + 1).alias("rank")
    return json_results.select("query_id", results).select("query_id", rank, "result.*")


def explain_scores(
    index: Index, queries: DataFrame, k: int = RESULTS_PER_QUERY, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Break down the score of each of the top ``k`` results by query word and field."""
    query_words = with_default_fields(queries).select(
        "query_id", "fields", posexplode(words("text")).alias("word_no", "word")
    )
    probes = query_words.withColumns({"tokens": tokens("word"), "repeats": lit(1)})
    slots = measure_slots(to_slots(probes))
    index = index.narrow(slots.rows)
    top_hits = measure(top_k_with_pruning(index, slots, k, bm25))
    matches = match_slots(index.only_documents(top_hits.rows), slots)
    columns = "query_id", "doc_id", "word_no", "field", "word", "tf", "idf"
    top_matches = lookup_join(matches, top_hits, ["query_id", "doc_id"])
    return top_matches.select(*columns, bm25.score().alias("contribution"))


def hits_by_host(index: Index, hits: DataFrame) -> DataFrame:
    """Return ``n_hits``, the best hit and a ``host_rank`` based on that hit, per query and host."""
    sortable_hit = struct(
        score_sort_key(col("score")).alias("standing"), "doc_id", "score"
    )
    host_stats = materialize(
        hits.join(index.docs.select("doc_id", "host"), "doc_id")
        .groupBy("query_id", "host")
        .agg(count("*").alias("n_hits"), F.min(sortable_hit).alias("best"))
        .select("query_id", "host", "n_hits", "best.*")
    )
    return number_rows(
        host_stats, "query_id", ["standing", "doc_id"], "host_rank"
    ).select(
        "query_id",
        "host",
        "n_hits",
        col("doc_id").alias("best_doc_id"),
        col("score").alias("best_score"),
        col("host_rank").cast("int"),
    )


def ranking_drift(
    old_index: Index, new_index: Index, queries: DataFrame, k: int = RESULTS_PER_QUERY
) -> DataFrame:
    """Compare each query's top ``k`` results between two indexes.

    Returns the old rank, new rank and ``movement`` of every document in either ranking.
    """
    old_hits, new_hits = run_concurrently(
        queries.sparkSession,
        lambda: search_top_k(old_index, queries, k),
        lambda: search_top_k(new_index, queries, k),
    )
    join_keys = ["query_id", "doc_id"]
    old_rank = col("rank_before")
    new_rank = col("rank_after")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return (
        old_hits.select(*join_keys, col("rank").alias("rank_before"))
        .join(
            new_hits.select(*join_keys, col("rank").alias("rank_after")),
            join_keys,
            "full",
        )
        .withColumn("movement", movement)
    )
