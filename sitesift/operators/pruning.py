"""Top-k search with MaxScore pruning of non-competitive documents (Turtle and Flood, 1995).

Most hits for a query such as "the walrus" contain only its common word. A threshold (``bar``) for
the k-th best score is estimated from the term dictionary. Words whose combined maximum score is
below it are *non-essential* (``is_weak``), and are looked up only in the candidate documents of
the essential words. If the threshold turns out to be too high, the query is ranked again with
every word treated as essential, so the result is always exact.

Each distinct word is scored once per batch, and queries with the same words are deduplicated
before ranking. No intermediate row is produced per query and hit; see ``shards``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from sitesift.functions.bm25 import Bm25, quantize_length
from sitesift.functions.clause_trees import ROOT_PARENT_ID
from sitesift.functions.expressions import is_in_values
from sitesift.limits import RESULTS_PER_QUERY
from sitesift.operators.index import MAX_PUSHED_VALUES, NarrowIndex
from sitesift.operators.matching import (
    match_slots,
    measure_slots,
    phrase_matches,
    sum_scores,
    estimate_join_tasks,
)
from sitesift.operators.postings import unpack
from sitesift.operators.shards import (
    top_k_per_shard,
    count_postings,
    join_phrase_postings,
)
from sitesift.operators.top import TIE_MARGIN, top_k
from sitesift.scaling import (
    Measured,
    collect_if_small,
    unskewed_lookup_join,
    lookup_join,
    materialize,
    measure,
)

_TERM_KEY = ["field", "term"]
_OR_GROUP_EXPR = f"array(struct(0 group_no, {ROOT_PARENT_ID} parent_no, 0 votes, 1 quorum, 0D bonus))"
# If a term is in PRUNING_FACTOR * k documents, its k-th best score is expected to reach its idf.
PRUNING_FACTOR = 5
# Pruning runs a few extra jobs, which pay off once the unpruned join needs this many tasks.
WORTHWHILE_TASKS = 32


def top_k_with_pruning(
    index: NarrowIndex, slots: Measured, k: int = RESULTS_PER_QUERY, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the ``top_k`` hits for the given ``word_slots``, pruning only if the join is large."""
    n_tasks = estimate_join_tasks(index, slots)
    if n_tasks >= WORTHWHILE_TASKS:
        return pruned_top_k(
            index, mark_non_essential_words(index, slots, k, bm25), k, bm25
        )
    return top_k(sum_scores(match_slots(index, slots, n_tasks), bm25), k)


def pruned_top_k(
    index: NarrowIndex, slots: Measured, k: int = RESULTS_PER_QUERY, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Run the pruned top-k search on slots returned by ``mark_non_essential_words``."""
    slot = struct(*_TERM_KEY, "pos", "n_slots")
    query_words = materialize(
        slots.rows.groupBy("query_id", "word_no", "repeats", "is_weak", "slack").agg(
            sort_array(collect_list(slot)).alias("slots")
        )
    )
    words = _add_unique_id(query_words.select("slots").distinct(), "list_id")
    leaf = expr(
        "struct(list_id, double(repeats) factor, 1 votes, 0 group_no, !is_weak leads)"
    )
    queries = materialize(
        lookup_join(query_words, words, ["slots"])
        .groupBy("query_id")
        .agg(
            sort_array(collect_list(leaf)).alias("leaves"),
            F.max("slack").alias("slack"),
        )
    )
    searches = _add_unique_id(
        queries.groupBy("leaves").agg(F.max("slack").alias("slack")), "search_id"
    )
    ranked = materialize(_rank_candidates(index, words.rows, searches, k, bm25))

    # A document that matches only non-essential words scores at most `slack`.
    kth_scores = ranked.where(col("rank") == k).select(
        "search_id", col("score").alias("floor")
    )
    pruned_searches = unskewed_lookup_join(
        searches.rows.where("slack > 0"), kth_scores, "search_id", "left"
    )
    all_essential = transform("leaves", lambda x: x.withField("leads", lit(True)))
    retry_searches = measure(
        pruned_searches.where(f"nvl(floor, 0) <= slack + {TIE_MARGIN}").withColumn(
            "leaves", all_essential
        )
    )
    if not retry_searches.empty:
        list_ids = retry_searches.rows.select(
            explode("leaves.list_id").alias("list_id")
        ).distinct()
        reranked = _rank_candidates(
            index, words.rows.join(list_ids, "list_id"), retry_searches, k, bm25
        )
        ranked = unskewed_lookup_join(
            ranked, retry_searches.ids("search_id"), "search_id", "left_anti"
        ).union(reranked)
    query_to_search = lookup_join(queries, searches, ["leaves"]).select(
        "query_id", "search_id"
    )
    return lookup_join(query_to_search, ranked, ["search_id"]).select(
        "query_id", "rank", "doc_id", "score"
    )


def _add_unique_id(df: DataFrame, name: str) -> Measured:
    return measure(df.withColumn(name, monotonically_increasing_id()))


def _rank_candidates(
    index: NarrowIndex, words: DataFrame, searches: Measured, k: int, bm25: Bm25
) -> DataFrame:
    """Return each search's ``top_k`` among the documents that match an essential word."""
    slots = measure_slots(
        lookup_join(words.select("list_id", inline("slots")), index.weights, _TERM_KEY),
        n_word_hits=expr("nvl(sum(if(n_slots = 1, df, 0)), 0)"),
    )
    postings = index.postings
    posting_counts = index.weights.rows.withColumnRenamed("df", "count")
    if slots.metrics["n_rows"] <= MAX_PUSHED_VALUES:
        terms = collect_if_small(slots.rows.select("term"), MAX_PUSHED_VALUES)
        postings = postings.where(is_in_values("term", set(terms)))

    hit_columns = ["list_id", "doc_id", bm25.score().alias("score")]
    n_hits = slots.metrics["n_word_hits"]
    matches = unpack(
        lookup_join(
            postings, slots.where("n_slots = 1"), _TERM_KEY, sizes=posting_counts
        )
    )
    hits = matches.withColumn("coarse_dl", quantize_length(col("dl"))).select(
        hit_columns
    )
    if slots.metrics["has_phrases"]:
        phrase_slots = slots.where("n_slots > 1")
        probe_columns = ["list_id", "field"]
        term_postings = unpack(
            lookup_join(postings, phrase_slots, _TERM_KEY, "left_semi", posting_counts)
        )
        n_postings = count_postings(phrase_slots.rows)
        phrase_postings = join_phrase_postings(
            term_postings, n_postings, phrase_slots.rows, probe_columns
        )
        matches = phrase_matches(
            phrase_postings, ["doc_id", *probe_columns, "dl", "coarse_dl", "avgdl"]
        )
        hits = hits.union(matches.select(hit_columns))
        n_hits = n_hits + n_postings
    or_searches = searches.view(
        lambda rows: rows.withColumn("groups", expr(_OR_GROUP_EXPR)), growth=2
    )
    return top_k(top_k_per_shard(hits, n_hits, or_searches, k), k, by=["search_id"])


def mark_non_essential_words(
    index: NarrowIndex, slots: Measured, k: int = RESULTS_PER_QUERY, bm25: Bm25 = Bm25()
) -> Measured:
    """Flag non-essential words with ``is_weak`` and add their maximum combined score as ``slack``.

    Each window partition holds at most the slots of one query.
    """
    query_window = Window.partitionBy("query_id")
    word_window = Window.partitionBy("query_id", "word_no")
    expected_score = col("repeats") * col("idf")
    max_score = expected_score * (bm25.k1 + 1)
    threshold = F.max(
        when(
            expr(f"n_slots = 1 AND df >= {PRUNING_FACTOR * k}"), expected_score
        ).otherwise(0.0)
    )
    cumulative_bound = F.sum(max_score).over(query_window.orderBy("bound", "word_no"))
    non_essential_bound = F.sum(when(col("is_weak"), max_score).otherwise(0.0)).over(
        query_window
    )
    return measure_slots(
        lookup_join(slots.rows, index.weights, ["field", "term"])
        .repartition("query_id")
        .withColumns(
            {
                "bound": F.sum(max_score).over(word_window),
                "bar": threshold.over(query_window),
            }
        )
        .withColumn("is_weak", cumulative_bound < col("bar"))
        .select(*slots.rows.columns, "is_weak", non_essential_bound.alias("slack"))
    )
