"""Match a table of words and phrases against the postings in a single join.

A *probe* is a word or phrase to look up in one field, and a *slot* is one of its tokens:

    <probe columns>, field, n_slots, pos, term

Slots are joined with postings on field and term. Postings are first repartitioned by ``doc_id``,
which avoids skew from frequent terms. When the slots are broadcast, each document is then scored
within a single task, so the many intermediate rows per query and document are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline_outer,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sitesift.functions.bm25 import Bm25, quantize_length
from sitesift.functions.expressions import evaluate_once
from sitesift.functions.proximity import count_exact_matches, count_sloppy_matches
from sitesift.functions.text import words
from sitesift.functions.tokens import distinct_terms, tokens
from sitesift.operators.index import Index, NarrowIndex
from sitesift.operators.postings import FIELDS, unpack
from sitesift.scaling import Measured, lookup_join, materialize, measure, rows_per_task
from sitesift.session import get_shuffle_partitions

_SLOT_COLUMNS = ("n_slots", "pos", "term")
_TERM_KEY = ["field", "term"]
_SMALL_JOIN_MAX_TASKS = 128


def query_terms(queries: DataFrame) -> DataFrame:
    """Return ``query_id, term`` for each distinct term in each query's ``text``."""
    return queries.select("query_id", explode(distinct_terms("text")).alias("term"))


def to_slots(probes: DataFrame) -> DataFrame:
    """Explode each probe's ``fields`` and ``tokens`` arrays into one slot per field and token."""
    per_field = probes.withColumn("field", explode("fields"))
    # An outer generator keeps Spark from tokenizing a second time to filter out empty arrays.
    slots = per_field.select(
        "*", size("tokens").alias("n_slots"), inline_outer("tokens")
    )
    return slots.drop("fields", "tokens").where(col("term").isNotNull())


def measure_slots(slots: DataFrame, **metrics: Column) -> Measured:
    """Measure slots, adding the ``has_phrases`` metric that ``match_slots`` requires."""
    return measure(slots, has_phrases=expr("bool_or(n_slots > 1)"), **metrics)


def word_probes(texts: DataFrame, word_array: Column) -> DataFrame:
    """Build one probe per distinct tokenized word, with its first ``word_no`` and ``repeats``."""
    key_columns = [column for column in texts.columns if column != "text"]
    return (
        texts.select(*key_columns, posexplode(word_array).alias("word_no", "word"))
        .withColumn("tokens", tokens("word"))
        .groupBy(*key_columns, "tokens")
        .agg(F.min("word_no").alias("word_no"), count("*").alias("repeats"))
    )


def with_default_fields(queries: DataFrame) -> DataFrame:
    """Return ``query_id, text, fields``, with ``fields`` set to title and body."""
    return queries.select("query_id", "text", lit(list(FIELDS)).alias("fields"))


def word_slots(queries: DataFrame) -> Measured:
    """Build the title and body slots for the words in each query's ``text``."""
    return measure_slots(
        to_slots(word_probes(with_default_fields(queries), words("text")))
    )


def estimate_join_tasks(index: NarrowIndex, slots: Measured) -> int:
    """Estimate the tasks needed to join slots with postings, or return 0 if known to be small.

    Spark would size the stage from the postings, but the join emits a row per posting and slot,
    which is often many times more. The term dictionary gives that row count in advance.
    """
    task_capacity = rows_per_task(slots.rows)
    max_rows = slots.metrics["n_rows"] * (index.weights.metrics["max_df"] or 0)
    # This upper bound is very loose, but it lets small searches skip the counting job.
    if max_rows <= _SMALL_JOIN_MAX_TASKS * task_capacity:
        return 0
    n_rows = (
        lookup_join(slots.rows, index.weights, _TERM_KEY).agg(F.sum("df")).first()[0]
    )
    return (n_rows or 0) // task_capacity


def repartition_by_document(postings: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition by ``doc_id`` into about ``n_tasks`` partitions.

    The count is rounded down to a multiple of the cluster's cores, with the number of shuffle
    partitions as a minimum.
    """
    spark = postings.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return postings.repartition(
        max(n_tasks // cores * cores, get_shuffle_partitions(spark)), "doc_id"
    )


def _join_slots(index: NarrowIndex, slots: Measured, n_tasks: int) -> DataFrame:
    """Join each slot with its term's postings, adding ``df, idf, avgdl, coarse_dl``."""
    weighted_slots = slots.view(
        lambda rows: lookup_join(rows, index.weights, _TERM_KEY), growth=2
    )
    postings = index.postings
    if slots.small:
        postings = lookup_join(postings, slots, _TERM_KEY, "left_semi")
    postings = unpack(postings).withColumn("coarse_dl", quantize_length(col("dl")))
    if weighted_slots.small:
        postings = repartition_by_document(postings, n_tasks)
    posting_counts = index.weights.rows.withColumnRenamed("df", "count")
    return lookup_join(postings, weighted_slots, _TERM_KEY, sizes=posting_counts)


def match_slots(
    index: NarrowIndex, slots: Measured, n_tasks: int | None = None
) -> DataFrame:
    """Return one row per probe and matching document, with the inputs of ``Bm25.score``.

    For a phrase, ``tf`` counts its occurrences and ``idf`` is summed over its slots. Several
    terms may share its last ``pos``, in which case any of them can match there. An optional
    ``slop`` column on the slots sets the number of position moves allowed. Pass the result of
    ``estimate_join_tasks`` as ``n_tasks`` if it is already known.
    """
    probe_columns = [
        column for column in slots.rows.columns if column not in _SLOT_COLUMNS
    ]
    match_columns = ["doc_id", *probe_columns, "dl", "coarse_dl", "avgdl"]
    if n_tasks is None:
        n_tasks = estimate_join_tasks(index, slots)
    matches = _join_slots(index, slots.where("n_slots = 1"), n_tasks).select(
        *match_columns, "idf", "tf"
    )
    if not slots.metrics["has_phrases"]:
        return matches
    phrase_postings = _join_slots(index, slots.where("n_slots > 1"), n_tasks)
    return matches.union(phrase_matches(phrase_postings, match_columns))


def phrase_matches(phrase_postings: DataFrame, match_columns: list[str]) -> DataFrame:
    """Aggregate joined slots and postings into phrase matches: ``match_columns``, ``idf, tf``."""
    n_slots = col("n_slots")
    shifts = col("places.shifts")
    slot_shifts = transform("positions", lambda position: position - col("pos")).alias(
        "shifts"
    )
    sorted_slots = sort_array(collect_list(struct("pos", slot_shifts))).alias("places")
    candidates = (
        phrase_postings.groupBy(*match_columns, "n_slots")
        .agg(F.sum("idf").alias("idf"), sorted_slots)
        .where(size(array_distinct("places.pos")) == n_slots)
    )
    last_slot_shifts = flatten(F.slice(shifts, n_slots, size(shifts)))
    shifts_by_slot = array_append(F.slice(shifts, 1, n_slots - 1), last_slot_shifts)
    tf = count_exact_matches(shifts_by_slot)
    if "slop" in match_columns:
        slop = col("slop")
        tf = coalesce(count_sloppy_matches(when(slop > 0, shifts_by_slot), slop), tf)
    return candidates.select(*match_columns, "idf", evaluate_once(tf, "tf")).where(
        "tf > 0"
    )


def match_words(index: Index, queries: DataFrame) -> DataFrame:
    """Run ``match_slots`` on the ``word_slots`` of the queries."""
    slots = word_slots(queries)
    return match_slots(index.narrow(slots.rows), slots)


def total_score(bm25: Bm25 = Bm25(), field: str | None = None) -> Column:
    """Return an aggregate that sums match scores, optionally for a single ``field``."""
    score = col("repeats") * bm25.score()
    return F.sum(
        score if field is None else when(col("field") == field, score).otherwise(0.0)
    )


def sum_scores(matches: DataFrame, bm25: Bm25 = Bm25()) -> DataFrame:
    """Aggregate matches into ``query_id, doc_id, score`` hits."""
    return matches.groupBy("query_id", "doc_id").agg(total_score(bm25).alias("score"))


def field_scores(matches: DataFrame, bm25: Bm25 = Bm25()) -> DataFrame:
    """Aggregate matches into ``query_id, doc_id, title_score, body_score, score``."""
    field_aggs = (total_score(bm25, field).alias(f"{field}_score") for field in FIELDS)
    scores = matches.groupBy("query_id", "doc_id").agg(*field_aggs)
    return scores.withColumn("score", col("title_score") + col("body_score"))


def match_text(index: Index, queries: DataFrame, bm25: Bm25 = Bm25()) -> DataFrame:
    """Return ``query_id, doc_id, score`` for documents matching any word of a free-text query.

    A multi-token word, such as ``fopen_s``, must match as a phrase. No query syntax is parsed.
    """
    return sum_scores(match_words(index, queries), bm25)


def term_lookup(index: Index, queries: DataFrame) -> DataFrame:
    """Return the weighted postings of each query term, with its ``repeats`` in the query."""
    term_counts = (
        queries.select("query_id", explode(tokens("text")["term"]).alias("term"))
        .groupBy("query_id", "term")
        .agg(count("*").alias("repeats"))
    )
    return _lookup_postings(index, term_counts)


def _lookup_postings(index: Index, terms: DataFrame) -> DataFrame:
    slots = measure(terms.withColumn("field", explode(lit(list(FIELDS)))))
    index = index.narrow(slots.rows)
    return _join_slots(index, slots, estimate_join_tasks(index, slots))


def bm25_score(index: Index, queries: DataFrame, bm25: Bm25 = Bm25()) -> DataFrame:
    """Compute ``field_scores`` for each query as a bag of terms, without phrase matching."""
    return field_scores(term_lookup(index, queries), bm25)


def queries_with_hits(index: Index, queries: DataFrame) -> DataFrame:
    """Return the ``query_id`` of each query that has at least one ``match_text`` hit.

    The term dictionary resolves most queries. Postings are read only for phrases in the rest.
    """
    slots = word_slots(queries)
    index = index.narrow(slots.rows)
    matched_slots = lookup_join(
        slots.rows.where("n_slots = 1"), index.weights, _TERM_KEY
    )
    matched_ids = matched_slots.select("query_id").distinct()
    remaining_slots = measure_slots(
        slots.rows.join(matched_ids, "query_id", "left_anti")
    )
    return matched_ids.unionByName(
        match_slots(index, remaining_slots).select("query_id").distinct()
    )


def match_every_term(index: Index, queries: DataFrame) -> DataFrame:
    """Return ``query_id, doc_id`` pairs where every query term is in the title or the body.

    Only documents that contain a query's rarest term are checked for its other terms.
    """
    terms = materialize(query_terms(queries))
    index = index.narrow(terms)
    frequencies = index.weights.view(
        lambda rows: rows.groupBy("term").agg(F.sum("df").alias("df"))
    )
    # A term that occurs in no document has a null frequency, which sorts first.
    rarest_term = F.min(struct("df", "term"))["term"].alias("term")
    by_query = lookup_join(terms, frequencies, ["term"], "left").groupBy("query_id")
    doc_terms = materialize(unpack(index.postings).select("doc_id", "term").distinct())
    candidates = lookup_join(
        doc_terms,
        by_query.agg(rarest_term, collect_list("term").alias("terms")),
        ["term"],
    )
    return (
        candidates.selectExpr(
            "query_id", "doc_id", "size(terms) AS n_terms", "explode(terms) AS term"
        )
        .join(doc_terms, ["doc_id", "term"], "left_semi")
        .groupBy("query_id", "doc_id", "n_terms")
        .count()
        .where("count = n_terms")
        .select("query_id", "doc_id")
    )
