"""Match structured search clauses independently. The ``boolean`` module combines their hits.

==========  ==================================================  ==========================
kind        matches                                             score
==========  ==================================================  ==========================
``text``    any word of ``text``                                BM25
``phrase``  the tokens of ``text`` consecutively                BM25 of the occurrences
``near``    those tokens within ``slop`` moves                  BM25 of the occurrences
``prefix``  a phrase whose last token is a prefix               1 per matching field
``url``     the URL ``text``, exactly                           its idf
``set``     a term or URL that is listed in ``terms``           1
``range``   a term or URL from ``lo`` to ``hi``                 1
``all``     every document                                      1
==========  ==================================================  ==========================

A null ``field`` means title and body. Every kind is first resolved into slots using the term
dictionary, treating a document's URL as the only term of a third field. A single join with the
postings therefore serves all kinds, and a clause's cost is known before any postings are read.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    octet_length,
    sequence,
    try_element_at,
    when,
)

from sitesift.functions.bm25 import Bm25, idf
from sitesift.functions.expressions import is_in_values, is_in_any_range
from sitesift.functions.text import words
from sitesift.functions.tokens import tokens
from sitesift.limits import OVERLONG_TOKEN_BYTES, PREFIX_EXPANSIONS
from sitesift.operators.index import Index, StoredIndex
from sitesift.operators.lookups import Lookups
from sitesift.operators.matching import phrase_matches, to_slots, word_probes
from sitesift.operators.postings import FIELDS, unpack
from sitesift.operators.ranges import Span, covering_spans, range_join
from sitesift.operators.top import top_k_per_group
from sitesift.scaling import Measured, lookup_join, measure, union_all

_RANKED_KINDS = ("text", "phrase", "near")
LEAF_KINDS = (*_RANKED_KINDS, "prefix", "url", "set", "range", "all")

_HIT_KEY = ["clause_id", "doc_id"]
_TERM_KEY = ["field", "term"]
_BOUND_COLUMNS = ["lo", "hi", "lo_inc", "hi_inc"]
_SLOT_COLUMNS = [
    "search_id",
    "clause_id",
    "kind",
    "word_no",
    "repeats",
    "n_slots",
    "pos",
    "begun",
    *_TERM_KEY,
]
_MAX_UNICODE_CHAR = chr(sys.maxunicode)
# For clause tables up to this size, collect terms and bounds during the tokenization pass.
_LISTED_BYTES = 1 << 20


def match_clauses(
    index: Index,
    clauses: DataFrame,
    bm25: Bm25 = Bm25(),
    expansions: int | None = PREFIX_EXPANSIONS,
) -> DataFrame:
    """Return unboosted hits as ``clause_id, doc_id, score`` for clauses of any kind.

    A prefix expands to its first ``expansions`` matching terms, or to all of them if None.
    """
    is_match_all = col("kind") == "all"
    measured = measure(clauses, n_all=count_if(is_match_all))
    match_all_hits = cross_join_documents(
        measured.where(is_match_all).select("clause_id"), index.docs
    )
    match_all_hits = match_all_hits.withColumn("score", lit(1.0))
    if measured.metrics["n_all"] == measured.metrics["n_rows"]:
        return match_all_hits
    hits = clause_hits(resolve_clauses(index, measured, expansions), bm25)
    return hits.union(match_all_hits) if measured.metrics["n_all"] else hits


def cross_join_documents(table: Measured, docs: DataFrame) -> DataFrame:
    """Pair each row with every ``doc_id``, for results that require the full Cartesian product."""
    keyed = table.view(lambda rows: rows.withColumn("every", lit(True)), growth=2)
    joined = lookup_join(
        docs.select("doc_id", lit(True).alias("every")), keyed, ["every"]
    )
    return joined.select(*table.rows.columns, "doc_id")


def resolve_clauses(index: Index, clauses: Measured, expansions: int | None) -> Lookups:
    """Resolve clauses into term slots, skipping ``group`` and ``all`` clauses."""
    unresolved = measure(
        _build_unresolved_slots(clauses.gathered().rows),
        kinds=collect_set("kind"),
        fields=collect_set("field"),
        **(
            _pushdown_aggregates()
            if clauses.small and clauses.max_bytes <= _LISTED_BYTES
            else {}
        ),
    )
    kinds = set(unresolved.metrics["kinds"])
    has_url_field = "url" in unresolved.metrics["fields"]
    text_slots = unresolved.where("field != 'url'").gathered().rows
    term_ranges = unresolved.metrics.get("stretches", text_slots.where("term IS NULL"))
    spans = covering_spans(term_ranges) if kinds & {"prefix", "range"} else []
    index = index.within(
        unresolved.metrics.get("terms", text_slots.select("term").dropna()), spans
    )

    postings = unpack(index.postings)
    term_stats = index.term_stats.select(*_TERM_KEY, "df")
    if has_url_field:
        url_postings = index.docs.selectExpr(
            "'url' AS field", "url AS term", "doc_id", "1 tf", "1 dl"
        )
        postings = postings.unionByName(url_postings, allowMissingColumns=True)
        term_stats = term_stats.union(url_postings.select(*_TERM_KEY, "tf"))
    resolved = [lookup_join(term_stats, unresolved, _TERM_KEY)]
    if "range" in kinds:
        range_slots = unresolved.where("kind = 'range'").view(
            lambda rows: rows.drop("term")
        )
        values = term_stats.withColumn("value", col("term"))
        resolved.append(
            range_join(values, range_slots, ["field"], unresolved.metrics.get("ranges"))
        )
    if "prefix" in kinds:
        resolved.append(
            _expand_prefixes(index, unresolved.where("begun"), spans, expansions)
        )

    slot_cols = [*_SLOT_COLUMNS, "slop"] if "near" in kinds else _SLOT_COLUMNS
    slots = union_all([rows.select(*slot_cols, "df") for rows in resolved])
    if has_url_field:
        slots = slots.groupBy(slot_cols).agg(F.sum("df").alias("df"))
    flags = (
        "n_slots > 1 in_phrase",
        "kind = 'range' in_range",
        "false leads",
        "false looked_up",
    )
    return Lookups.of(postings, _add_bm25_stats(slots, index).selectExpr("*", *flags))


def _pushdown_aggregates() -> dict[str, Column]:
    """Return aggregates that collect terms and ranges for predicate pushdown without extra jobs."""
    expressions = {
        "terms": "if(field != 'url', term, NULL)",
        "stretches": "if(field != 'url' AND term IS NULL, struct(lo, hi), NULL)",
        "beginnings": "if(begun, lo, NULL)",
        "ranges": "if(kind = 'range', struct(lo, hi), NULL)",
    }
    return {name: F.expr(f"collect_set({expr})") for name, expr in expressions.items()}


def clause_hits(lookups: Lookups, bm25: Bm25, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``clause_id, doc_id, score`` and the ``keep`` columns, which must be constant per clause.

    A slot whose ``repeats`` is null is matched, but not scored.
    """
    kind = col("kind")
    group_cols = [*_HIT_KEY, "kind", *keep]
    probe_cols = [
        name
        for name in ("field", "word_no", "slop")
        if name in lookups.slots.rows.columns
    ]
    match_cols = [*group_cols, *probe_cols, "repeats", "dl", "coarse_dl", "avgdl"]
    relevance = when(col("repeats").isNotNull(), col("repeats") * bm25.score())
    score = (
        when(kind.isin(*_RANKED_KINDS), F.sum(relevance))
        .when(kind == "url", F.sum("idf"))
        .when(kind == "prefix", count("*"))
        .otherwise(1.0)
    )

    def compute_hits(part: Lookups) -> DataFrame:
        matches = part.having(in_phrase=False).filled().select(*match_cols, "idf", "tf")
        if (phrases := part.having(in_phrase=True)).uses:
            matches = matches.union(phrase_matches(phrases.filled(), match_cols))
        return matches.groupBy(group_cols).agg(score.alias("score")).drop("kind")

    return union_all([compute_hits(part) for part in lookups.parts()])


def score_upper_bound(bm25: Bm25) -> Column:
    """Return an aggregate over a clause's slots that gives an upper bound on its hit scores."""
    kind = col("kind")
    return (
        when(
            kind.isin(*_RANKED_KINDS),
            F.sum(col("repeats") * col("idf")) * (bm25.k1 + 1),
        )
        .when(kind == "url", F.sum("idf"))
        .when(kind == "prefix", len(FIELDS))
        .otherwise(1.0)
    )


def get_lookup_terms_and_ranges(clauses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the exact terms and term ranges that the clauses may look up."""
    kind = col("kind")
    text_terms = tokens("text")["term"]
    terms = clauses.select(
        explode(when(kind == "set", col("terms")).otherwise(text_terms))
    )
    prefixes = clauses.where(kind == "prefix").withColumns(
        _prefix_range(try_element_at(text_terms, lit(-1)))
    )
    ranges = clauses.where((kind == "range") & searched_fields().isNotNull()).select(
        "lo", "hi"
    )
    return terms.toDF("term"), ranges.union(prefixes.select("lo", "hi").dropna())


def _prefix_range(prefix: Column) -> dict[str, Column]:
    """Return the ``lo`` and ``hi`` bounds of the terms that start with ``prefix``."""
    return {"lo": prefix, "hi": concat(prefix, lit(_MAX_UNICODE_CHAR))}


def searched_fields() -> Column:
    """Return the tokenized fields a clause searches, or null if ``field`` names any other field."""
    field = col("field")
    return when(field.isNull(), lit(list(FIELDS))).when(
        field.isin(*FIELDS), array(field)
    )


def boost_factor() -> Column:
    """Return a clause's ``boost``, or 1 if it is null or not finite."""
    return when(F.abs("boost") < float("inf"), col("boost")).otherwise(1.0)


def boost(hits: DataFrame, clauses: DataFrame) -> DataFrame:
    """Scale each hit's score by its clause's boost, keeping the original as ``base_score``."""
    factors = clauses.select("clause_id", boost_factor().alias("factor"))
    score = col("score")
    return lookup_join(hits, factors, ["clause_id"]).select(
        *_HIT_KEY, score.alias("base_score"), (score * col("factor")).alias("score")
    )


def _build_unresolved_slots(clauses: DataFrame) -> DataFrame:
    """Build slots for dictionary lookup, each with an exact ``term`` or a range in ``_BOUND_COLUMNS``."""
    kind = col("kind")
    clause_cols = ["search_id", "clause_id", "kind", "slop", "fields"]
    is_url_clause = (kind == "url") | (
        kind.isin("set", "range") & col("field").eqNullSafe("url")
    )
    fields = when(is_url_clause, lit(["url"])).otherwise(searched_fields())
    clauses = clauses.withColumns(
        {"fields": fields, "slop": when(kind == "near", col("slop"))}
    )

    text_clauses = clauses.where(kind.isin(*_RANKED_KINDS, "prefix")).select(
        *clause_cols, "text"
    )
    probes = word_probes(
        text_clauses, when(kind == "text", words("text")).otherwise(array("text"))
    )
    is_prefix = (kind == "prefix") & (col("pos") == col("last"))
    tokenized_slots = (
        to_slots(probes.withColumn("last", array_max("tokens.pos")))
        .where((kind != "prefix") | (col("n_slots") > 1))
        .withColumns(_prefix_range(when(is_prefix, col("term"))))
        .withColumns({"begun": is_prefix, "term": when(~is_prefix, col("term"))})
        .drop("last")
    )

    null_term = array(lit(None))
    values = when(kind == "set", array_distinct(array_compact("terms")))
    values = values.when(kind == "url", array("text")).when(kind == "range", null_term)
    # Lowercasing can lengthen a token, but never to twice its size.
    can_match = (
        (kind == "range")
        | is_url_clause
        | (octet_length("term") < 2 * OVERLONG_TOKEN_BYTES)
    )
    literal_slots = (
        clauses.withColumn("term", explode(values))
        .where(can_match)
        .withColumns(
            {"field": explode("fields"), "n_slots": lit(1), "begun": lit(False)}
        )
        .select(*clause_cols[:-1], *_TERM_KEY, *_BOUND_COLUMNS, "n_slots", "begun")
    )
    return tokenized_slots.unionByName(literal_slots, allowMissingColumns=True)


def _expand_prefixes(
    index: StoredIndex, prefix_slots: Measured, spans: list[Span], limit: int | None
) -> DataFrame:
    """Expand each prefix slot to the first ``limit`` dictionary terms that start with its ``lo``."""
    prefix_slots = prefix_slots.view(lambda rows: rows.drop("term"))
    # Terms are short, so explode each one into its prefixes to make this an equi-join.
    length = explode(sequence(lit(1), F.length("term"))).alias("length")
    term_stats = index.term_stats.where(is_in_any_range("term", spans)).select(
        *_TERM_KEY, "df", length
    )
    prefixes = term_stats.withColumn("lo", left("term", "length"))
    join_keys = ["field", "lo"]
    if limit is not None:
        if "beginnings" in prefix_slots.metrics:
            matched = prefixes.where(
                is_in_values("lo", prefix_slots.metrics["beginnings"])
            )
        else:
            matched = lookup_join(prefixes, prefix_slots, join_keys, "left_semi")
        prefixes = top_k_per_group(matched, join_keys, ["term"], limit)
    return lookup_join(prefixes, prefix_slots, join_keys)


def _add_bm25_stats(slots: DataFrame, index: StoredIndex) -> DataFrame:
    """Add ``idf`` and ``avgdl``. URLs share the title field's document count and are one term long."""
    fields = explode(F.expr("if(field = 'title', array('title', 'url'), array(field))"))
    field_stats = index.field_stats.select(fields.alias("field"), "n_docs", "avgdl")
    return slots.join(broadcast(field_stats), "field").select(
        *slots.columns,
        idf(col("df"), col("n_docs")).alias("idf"),
        F.expr("if(field = 'url', 1, avgdl) AS avgdl"),
    )
