"""Boolean search with required (``must``), optional (``should``) and prohibited (``must_not``) clauses.

The same few joins and aggregations evaluate any number of searches, nested to any depth:

1. Estimate each clause's cost from the term dictionary, flatten each search's clause tree and
   choose the lead clauses that generate its candidates; see ``clause_trees``.
2. Look up terms that are far more frequent than the lead terms only in candidate documents; see
   ``lookups``. Prohibited clauses are matched but never scored.
3. Aggregate hits by search, document and group within the document's partition, and evaluate any
   remaining nested groups bottom-up in the same task.
"""

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    from_json,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from sitesift.functions.bm25 import Bm25
from sitesift.functions.clause_trees import (
    ROOT_PARENT_ID,
    OCCURS,
    clause_depths,
    build_query_plan,
)
from sitesift.functions.expressions import evaluate_once, expand_struct
from sitesift.limits import PREFIX_EXPANSIONS, RESULTS_PER_QUERY
from sitesift.operators import clauses as leaves
from sitesift.operators.index import Index
from sitesift.operators.lookups import Lookups
from sitesift.operators.postings import FIELDS
from sitesift.operators.pruning import PRUNING_FACTOR, WORTHWHILE_TASKS
from sitesift.operators.top import top_k_per_group, score_sort_key
from sitesift.scaling import (
    Measured,
    unskewed_lookup_join,
    lookup_join,
    measure,
    rows_per_task,
    union_all,
)
from sitesift.session import get_shuffle_partitions

_HIT_KEY = ["search_id", "doc_id"]
_RANKED_COLUMNS = ["search_id", "rank", "doc_id", "score"]
# A lookup is cheaper when a term's document frequency exceeds the candidate count by this factor.
_LOOKUP_COST = 4
# An open search starts with _FIRST_TRY * k candidates, multiplied by _GROWTH on each retry.
_FIRST_TRY, _GROWTH = 8, 32
# Candidate budget shared by open searches. Evaluating this many documents is cheaper than a retry.
_CANDIDATE_ALLOWANCE = 4_096


def match_any(index: Index, clauses: DataFrame, bm25: Bm25 = Bm25()) -> DataFrame:
    """OR the optional clauses of flat searches, returning ``search_id, doc_id, score, n_clauses``."""
    should_clauses = filter_flat_searches(clauses, having="should").where(
        "occur = 'should'"
    )
    return all_matches(index, should_clauses, bm25).withColumnRenamed(
        "n_optional", "n_clauses"
    )


def all_of(index: Index, clauses: DataFrame, bm25: Bm25 = Bm25()) -> DataFrame:
    """AND the required clauses of flat searches, returning matching documents with ``n_optional``."""
    positive_clauses = filter_flat_searches(clauses, having="must").where(
        "occur != 'must_not'"
    )
    return all_matches(index, positive_clauses, bm25)


def match_excluding(index: Index, clauses: DataFrame, bm25: Bm25 = Bm25()) -> DataFrame:
    """Exclude ``must_not`` matches from the ``all_of`` (or else ``match_any``) hits of flat searches."""
    return all_matches(
        index, filter_flat_searches(clauses, having="must_not"), bm25
    ).drop("n_optional")


def filter_flat_searches(clauses: DataFrame, having: str) -> DataFrame:
    """Return the clauses of searches with no groups and at least one ``occur`` equal to ``having``."""
    is_nested = (col("kind") == "group") | col("parent_id").isNotNull()
    is_eligible = (~bool_or(is_nested) & bool_or(col("occur") == having)).alias(
        "wanted"
    )
    searches = clauses.groupBy("search_id").agg(is_eligible).where("wanted")
    return clauses.join(searches, "search_id", "left_semi")


def measure_clauses(clauses: DataFrame | Measured) -> Measured:
    """Collect the clause metrics needed for search. Call this first to read the table only once."""
    if isinstance(clauses, Measured):
        return clauses
    return measure(clauses, n_constants=expr("count_if(kind = 'all')"))


def all_matches(
    index: Index,
    clauses: DataFrame,
    bm25: Bm25 = Bm25(),
    expansions: int | None = PREFIX_EXPANSIONS,
) -> DataFrame:
    """Return all hits as ``search_id, doc_id, score``, with ``n_optional`` matching optional leaves."""
    searches = _Searches.of(index, clauses, bm25, expansions)
    return searches.matches(searches.outlines()).select(
        *_HIT_KEY, "score", "n_optional"
    )


def boolean_search(
    index: Index,
    clauses: DataFrame | Measured,
    k: int = RESULTS_PER_QUERY,
    bm25: Bm25 = Bm25(),
    expansions: int | None = PREFIX_EXPANSIONS,
) -> DataFrame:
    """Return the exact top ``k`` results of each search as ``search_id, rank, doc_id, score``.

    An open search can match documents without any leaf hit. These all tie on score, so only the
    lowest IDs are evaluated. In a large batch, terms that score too low to reach the top k alone
    do not generate candidates. In both cases, a search is complete once its k-th result outranks
    every non-candidate. The remaining searches are retried with more candidates.
    """
    searches = _Searches.of(index, clauses, bm25, expansions, k)
    completed = []
    n_candidates = max(
        _FIRST_TRY * k, _CANDIDATE_ALLOWANCE // max(searches.n_constants, 1)
    )
    prune = searches.lookups.n_tasks >= WORTHWHILE_TASKS
    while True:
        candidate_limit = (
            n_candidates if n_candidates <= rows_per_task(index.docs) else None
        )
        plans = searches.outlines(candidate_limit, prune)
        lowest_ids = (
            _collect_lowest_doc_ids(index.docs, candidate_limit)
            if plans.metrics["n_open"]
            else None
        )
        sort_keys = [score_sort_key(col("score")), "doc_id"]
        ranked = top_k_per_group(
            searches.matches(plans, lowest_ids), ["search_id"], sort_keys, k
        )

        last_id = (
            lowest_ids[-1]
            if lowest_ids and len(lowest_ids) == candidate_limit
            else None
        )
        needs_check = col("ceiling").isNotNull() & (
            ~col("is_open") | lit(last_id is not None)
        )
        n_unverified = plans.metrics["n_pruned"] + plans.metrics["n_open"] * (
            last_id is not None
        )
        if n_unverified:
            is_verified = (
                needs_check & (col("rank") == k) & _outranks_non_candidates(last_id)
            )
            checked = measure(ranked, n_proven=count_if(is_verified))
            ranked = checked.rows
            n_unverified = n_unverified - checked.metrics["n_proven"]
        if not n_unverified:
            return union_all([*completed, ranked]).select(_RANKED_COLUMNS)

        unverified = plans.rows.where(needs_check).join(
            ranked.where(is_verified), "search_id", "left_anti"
        )
        retry_ids = measure(unverified.select("search_id"))
        completed.append(
            unskewed_lookup_join(ranked, retry_ids, "search_id", "left_anti")
        )
        searches = searches.only(retry_ids)
        n_candidates = _GROWTH * n_candidates
        prune = False


def _collect_lowest_doc_ids(docs: DataFrame, n: int | None) -> list[int] | None:
    if n is None:
        return None
    return [
        row.doc_id for row in docs.select("doc_id").orderBy("doc_id").limit(n).collect()
    ]


def _outranks_non_candidates(last_id: int | None) -> Column:
    """Check whether a hit outranks every document outside its search's candidate set."""
    score_key = score_sort_key(col("score"))
    bound_key = score_sort_key(col("ceiling"))
    wins_ties = col("is_open") & (col("doc_id") <= lit(last_id))
    return (score_key < bound_key) | ((score_key == bound_key) & wins_ties)


def add_clause_levels(clauses: DataFrame) -> DataFrame:
    """Add the nesting depth as ``level``: 0 at the top level, null if disconnected from the root."""
    link = struct("clause_id", "parent_id", "kind", lit(1.0).alias("factor")).alias(
        "link"
    )
    links_and_clauses = collect_list(struct(link, struct("*").alias("clause"))).alias(
        "both"
    )
    searches = clauses.drop("level").groupBy("search_id").agg(links_and_clauses)
    with_levels = searches.select(
        "both.clause", clause_depths(col("both.link")).alias("level")
    )
    return with_levels.select(inline(arrays_zip("clause", "level"))).select(
        "clause.*", "level"
    )


def find_clause_problems(clauses_with_levels: DataFrame) -> DataFrame:
    """Return ``clause_id, search_id, problem`` for clauses that are silently ignored or cannot match."""
    checks = {
        "unknown_kind": ~col("kind").isin("group", *leaves.LEAF_KINDS),
        "unknown_occur": ~col("occur").isin(*OCCURS),
        "unknown_field": ~col("field").isin("url", *FIELDS),
        "disconnected": col("level").isNull(),
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return clauses_with_levels.select(
        "clause_id", "search_id", explode(problems).alias("problem")
    )


@dataclass(frozen=True)
class _Searches:
    """Searches with resolved leaf clauses. ``trees`` holds each search's ``clauses`` and ``sizes``."""

    docs: DataFrame
    lookups: Lookups
    slots: DataFrame
    trees: DataFrame
    bm25: Bm25
    n_constants: int

    @staticmethod
    def of(
        index: Index,
        clauses: DataFrame | Measured,
        bm25: Bm25,
        expansions: int | None,
        k: int = 0,
    ) -> "_Searches":
        measured = measure_clauses(clauses)
        clauses = measured.gathered().rows
        lookups = leaves.resolve_clauses(index, measured, expansions)
        # A phrase only matches where its rarest non-prefix token does. Partition by word or phrase.
        single_term = expr("if(in_phrase, '', term)")
        probe_window = Window.partitionBy("clause_id", "field", "word_no", single_term)
        is_rarest = row_number().over(probe_window.orderBy("begun", "df", "pos")) == 1
        slots = lookups.slots.gathered().rows.withColumn("rarest", is_rarest)

        stats = struct(
            "clause_id",
            expr("sum(if(rarest, df, 0)) AS n_docs"),
            F.max("df").alias("max_df"),
            leaves.score_upper_bound(bm25).alias("highest"),
            expr(
                f"nvl(max(if(in_phrase OR df < {PRUNING_FACTOR * k}, 0, repeats * idf)), 0) AS typical"
            ),
        )
        clause_stats = slots.groupBy("search_id", "clause_id", "kind").agg(
            stats.alias("size")
        )
        factor = when(col("occur") == "must_not", 0.0).otherwise(leaves.boost_factor())
        clause = struct(
            "clause_id", "parent_id", "occur", "kind", factor.alias("factor")
        )
        trees = (
            clauses.select("search_id", clause.alias("clause"))
            .unionByName(
                clause_stats.select("search_id", "size"), allowMissingColumns=True
            )
            .groupBy("search_id")
            .agg(sort_array(collect_list("clause")), collect_list("size"))
            .toDF("search_id", "clauses", "sizes")
        )
        return _Searches(
            index.docs, lookups, slots, trees, bm25, measured.metrics["n_constants"]
        )

    def only(self, ids: Measured) -> "_Searches":
        return replace(
            self, trees=unskewed_lookup_join(self.trees, ids, "search_id", "left_semi")
        )

    def outlines(
        self, candidate_limit: int | None = None, prune: bool = False
    ) -> Measured:
        """Build each search's query plan, with the ``df`` threshold, if any, for term lookups.

        An open search gets ``candidate_limit`` additional candidates, or all documents if None.
        """
        n_candidates = col("n_led") + when(
            col("is_open"), lit(candidate_limit)
        ).otherwise(0)
        lookup_threshold = _LOOKUP_COST * n_candidates
        n_constant_expr = "size(filter(clauses, c -> c.kind = 'all' AND c.occur = 'should')) AS n_constant"
        plans = self.trees.select(
            "search_id",
            expr(n_constant_expr),
            array_max("sizes.max_df").alias("max_df"),
            expand_struct(build_query_plan(col("clauses"), col("sizes"), prune)),
        )
        return measure(
            plans.withColumn(
                "max_streamed", when(lookup_threshold < col("max_df"), lookup_threshold)
            ),
            n_open=count_if("is_open"),
            n_pruned=expr("count_if(ceiling IS NOT NULL AND NOT is_open)"),
            n_nested=count_if(size("groups") > 1),
        )

    def matches(
        self, outlines: Measured, lowest_ids: list[int] | None = None
    ) -> DataFrame:
        """Return ``search_id, doc_id, score, n_optional, is_open, ceiling``, exact for all candidates."""
        candidates = (
            self._tried(outlines, lowest_ids) if outlines.metrics["n_open"] else None
        )
        lookups = self._with_roles(outlines).with_candidates(
            None
            if candidates is None
            else candidates.dropna(subset="max_streamed").select(_HIT_KEY)
        )
        role_cols = ["search_id", "group_no", "votes", "optional"]
        hits = leaves.clause_hits(lookups, self.bm25, keep=[*role_cols, "factor"])
        hits = hits.selectExpr("doc_id", *role_cols, "factor * score AS score")
        if candidates is not None:
            hits = hits.unionByName(
                lookups.spread(candidates.select(_HIT_KEY)), allowMissingColumns=True
            )
        return _decided(hits.fillna(0, ["group_no", "votes"]), outlines)

    def _with_roles(self, outlines: Measured) -> Lookups:
        roles = outlines.view(
            lambda rows: rows.selectExpr("max_streamed", "inline(leaves)"), 2
        )
        slots = lookup_join(self.slots.drop("leads"), roles, ["clause_id"]).withColumns(
            {
                "leads": expr("leads AND rarest AND max_streamed IS NOT NULL"),
                "looked_up": expr("coalesce(df > max_streamed, false)"),
                "repeats": expr("if(factor = 0, NULL, repeats)"),
            }
        )
        return self.lookups.with_slots(slots)

    def _tried(self, outlines: Measured, lowest_ids: list[int] | None) -> DataFrame:
        """Pair each open search with the candidate ``doc_id`` values to evaluate even without a hit."""
        open_searches = outlines.where("is_open").select("search_id", "max_streamed")
        if lowest_ids is None:
            return leaves.cross_join_documents(open_searches, self.docs)
        rows = open_searches.rows
        if outlines.metrics["n_open"] * len(lowest_ids) > rows_per_task(rows):
            rows = rows.repartition(
                get_shuffle_partitions(rows.sparkSession), "search_id"
            )
        doc_ids = from_json(lit(json.dumps(lowest_ids)), "array<long>")
        return rows.withColumn("doc_id", explode(doc_ids))


def _decided(hits: DataFrame, outlines: Measured) -> DataFrame:
    """Return the (search, document) pairs whose hits satisfy the search's root group."""
    group_totals = hits.groupBy(*_HIT_KEY, "group_no").agg(
        expr("sum(votes) AS votes"),
        expr("coalesce(sum(score), 0) AS score"),
        expr("count_if(optional) AS n_optional"),
    )
    plans = outlines.select("search_id", "groups", "n_constant", "is_open", "ceiling")
    if outlines.metrics["n_nested"]:
        doc_totals = group_totals.groupBy(_HIT_KEY).agg(
            expr("collect_list(struct(group_no, votes, score)) AS tallies"),
            expr("sum(n_optional) AS n_optional"),
        )
        last = element_at(aggregate("groups", "tallies", _propagate_to_parent), -1)
        evaluated = lookup_join(doc_totals, plans, ["search_id"]).select(
            "*", evaluate_once(last, "last")
        )
        matched = evaluated.where(col("last.group_no") == ROOT_PARENT_ID)
        score_expr = "last.score"
    else:
        matched = lookup_join(group_totals, plans, ["search_id"]).where(
            "votes >= groups[0].quorum"
        )
        score_expr = "score + groups[0].bonus"
    n_optional_expr = "int(n_optional + n_constant) AS n_optional"
    return matched.selectExpr(
        *_HIT_KEY, f"{score_expr} AS score", n_optional_expr, "is_open", "ceiling"
    )


def _propagate_to_parent(tallies: Column, group: Column) -> Column:
    """Append a group's contribution to its parent if its votes meet the ``quorum`` threshold."""

    def sum_field(name: str, initial_value: Column) -> Column:
        def accumulate(acc: Column, tally: Column) -> Column:
            return acc + when(
                tally["group_no"] == group["group_no"], tally[name]
            ).otherwise(0)

        return aggregate(tallies, initial_value, accumulate)

    contribution = struct(
        group["parent_no"].alias("group_no"),
        group["votes"].alias("votes"),
        sum_field("score", group["bonus"]).alias("score"),
    )
    meets_quorum = sum_field("votes", -group["quorum"]) >= 0
    return when(meets_quorum, array_append(tallies, contribution)).otherwise(tallies)
