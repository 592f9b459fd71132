"""Compile a Boolean query's clause tree into a flat plan for joins and aggregations.

Redundant groups are flattened into their parents, and boosts are pushed down to the leaves. In
each remaining group, a matching child contributes ``votes``, and the group matches if their sum
reaches ``quorum``. A ``must_not`` child has enough negative votes to prevent a match.

The *leads* are the lowest-cost set of leaves such that every result matches at least one, for
example the most selective required clause. The documents they match form the candidate set, and
the other leaves are evaluated only against those candidates.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from sitesift.functions.expressions import batch_udf

OCCURS = ("must", "should", "must_not")
ROOT_PARENT_ID = -1

_QUERY_PLAN_SCHEMA = (
    "struct<leaves: array<struct<clause_id: long, group_no: int, votes: long, factor: double, "
    "optional: boolean, leads: boolean>>, groups: array<struct<group_no: int, parent_no: int, "
    "votes: long, quorum: long, bonus: double>>, n_led: long, is_open: boolean, ceiling: double>"
)
_NO_MATCH_STATS = {"n_docs": 0, "highest": 0.0, "typical": 0.0}


def build_query_plan(clauses: Column, leaf_stats: Column, prune: bool) -> Column:
    """Build a query's plan as ``struct<leaves, groups, n_led, is_open, ceiling>``.

    ``clauses`` lists ``clause_id, parent_id, occur, kind, factor``. For each leaf that can match,
    ``leaf_stats`` gives an upper bound on its document count (``n_docs``) and its ``highest`` and
    ``typical`` scores.

    ``groups`` lists children before parents. ``n_led`` is an upper bound on the candidate count,
    or null without leads. ``is_open`` is true if documents matching no leaf are also results, as
    in ``* -word``. ``ceiling`` is an upper bound on non-candidate scores, or null if only
    candidates can match. With ``prune``, clauses that cannot reach a typical score are excluded
    from the leads.
    """

    def plan_batch(clauses_batch: pa.Array, stats_batch: pa.Array) -> list[dict]:
        queries = zip(clauses_batch.to_pylist(), stats_batch.to_pylist())
        return [_plan_from_tree(_build_clause_tree(*query), prune) for query in queries]

    return batch_udf(plan_batch, _QUERY_PLAN_SCHEMA)(clauses, leaf_stats)


def clause_depths(clauses: Column) -> Column:
    """Return each clause's nesting depth, or null if it is unreachable from the root."""

    def get_depths(query: list[dict]) -> list[int | None]:
        depths = {
            clause["clause_id"]: clause["level"]
            for clause in _get_reachable_clauses(query)
        }
        return [depths.get(clause["clause_id"]) for clause in query]

    return batch_udf(
        lambda rows: list(map(get_depths, rows.to_pylist())), "array<int>"
    )(clauses)


@dataclass(eq=False)
class _Node:
    """A clause tree node: either a leaf with a ``clause`` or a group of child nodes."""

    clause: dict | None = None
    must: list["_Node"] = field(default_factory=list)
    should: list["_Node"] = field(default_factory=list)
    must_not: list["_Node"] = field(default_factory=list)
    hits_all: bool = False  # Whether the group includes match-all clauses
    bonus: float = 0.0  # Total score of the match-all clauses
    default: float | None = (
        None  # Score when no leaf matches; None if the node then fails to match
    )
    highest: float = 0.0
    leads: list[dict] | None = None


def _get_reachable_clauses(clauses: Iterable[dict]) -> list[dict]:
    """Return reachable clauses, parents first, with their ``level`` and cumulative ``factor``."""
    children = defaultdict(list)
    for clause in clauses:
        children[clause["parent_id"]].append(clause)
    reachable = [clause | {"level": 0} for clause in children.pop(None, [])]
    for parent in (clause for clause in reachable if clause["kind"] == "group"):
        for clause in children.pop(parent["clause_id"], []):
            boost = clause["factor"] * parent["factor"]
            reachable.append(clause | {"level": parent["level"] + 1, "factor": boost})
    return reachable


def _build_clause_tree(clauses: list[dict], leaf_stats: list[dict]) -> _Node:
    stats_by_id = {stats["clause_id"]: stats for stats in leaf_stats}
    children = defaultdict(list)
    for clause in reversed(
        _get_reachable_clauses(c for c in clauses if c["occur"] in OCCURS)
    ):
        if clause["kind"] == "group":
            node = _build_group(children[clause["clause_id"]])
            if len(positive := node.must + node.should) == 1 and not (
                node.must_not or node.hits_all
            ):
                node = positive[0]
        elif clause["kind"] == "all":
            node = _aggregate_group_stats(_Node(hits_all=True, bonus=clause["factor"]))
        else:
            leaf = clause | stats_by_id.get(clause["clause_id"], _NO_MATCH_STATS)
            node = _Node(
                leaf, highest=max(leaf["factor"] * leaf["highest"], 0.0), leads=[leaf]
            )
        children[clause["parent_id"]].append((clause["occur"], node))
    return _build_group(children[None])


def _build_group(children: list[tuple[str, _Node]]) -> _Node:
    """Build a group node from its children, flattening redundant nested groups."""
    group = _Node()
    single_positive = sum(occur != "must_not" for occur, _ in children) == 1
    for occur, node in children:
        is_disjunction = not (node.clause or node.must or node.must_not)
        can_flatten = (
            is_disjunction if occur == "should" else node.must or node.hits_all
        )
        if occur == "must_not":
            group.must_not += (
                node.should if is_disjunction and not node.hits_all else [node]
            )
        elif can_flatten or (single_positive and not node.clause):
            for name in OCCURS:
                getattr(group, name).extend(getattr(node, name))
            group.hits_all, group.bonus = (
                group.hits_all or node.hits_all,
                group.bonus + node.bonus,
            )
        else:
            getattr(group, "must" if single_positive else occur).append(node)
    return _aggregate_group_stats(group)


def _aggregate_group_stats(group: _Node) -> _Node:
    def get_defaults(nodes: list[_Node]) -> list[float]:
        return [node.default for node in nodes if node.default is not None]

    positive = group.must + group.should
    if len(get_defaults(group.must or group.should)) >= _min_required_matches(
        group
    ) and not get_defaults(group.must_not):
        group.default = group.bonus + sum(get_defaults(positive))
    group.highest = max(group.bonus + sum(node.highest for node in positive), 0.0)
    if group.must:
        lead_sets = (node.leads for node in group.must if node.leads is not None)
        group.leads = min(lead_sets, key=_estimate_doc_count, default=None)
    elif not group.hits_all:
        group.leads = _union_leads(group.should)
    return group


def _min_required_matches(group: _Node) -> int:
    return len(group.must) or int(not group.hits_all)


def _union_leads(nodes: list[_Node]) -> list[dict] | None:
    if any(node.leads is None for node in nodes):
        return None
    return [leaf for node in nodes for leaf in node.leads]


def _estimate_doc_count(leads: list[dict] | None) -> float:
    return float("inf") if leads is None else sum(leaf["n_docs"] for leaf in leads)


def _plan_from_tree(root: _Node, prune: bool) -> dict:
    leads, is_open, score_bound = root.leads, root.default is not None, root.default
    if is_open:
        # Top-level must_not clauses only exclude documents, so they never generate candidates.
        positive_root = _Node(must=root.must, should=root.should)
        leads = [node.clause for node, _, _ in _walk(positive_root) if node.clause]
    if (
        prune
        and _estimate_doc_count((essential := _select_essential_leads(root))[0])
        < _estimate_doc_count(leads) / 2
    ):
        (leads, score_bound), is_open = essential, False

    lead_ids = {leaf["clause_id"] for leaf in leads or ()}
    leaves = []
    groups = []
    for node_no, (node, parent_no, votes) in enumerate(_walk(root)):
        if leaf := node.clause:
            leaf_fields = (
                leaf["factor"],
                leaf["occur"] == "should",
                leaf["clause_id"] in lead_ids,
            )
            leaves.append((leaf["clause_id"], parent_no, votes, *leaf_fields))
        else:
            groups.append(
                (node_no, parent_no, votes, _min_required_matches(node), node.bonus)
            )
    max_candidates = None if leads is None else _estimate_doc_count(leads)
    return dict(
        leaves=leaves,
        groups=groups[::-1],
        n_led=max_candidates,
        is_open=is_open,
        ceiling=score_bound,
    )


def _select_essential_leads(root: _Node) -> tuple[list[dict] | None, float]:
    """Return the essential clauses' leads and the maximum combined score of the other clauses."""
    children = sorted(root.must + root.should, key=lambda node: node.highest)
    leaves = (node.clause for node in children if node.clause)
    threshold = max((leaf["factor"] * leaf["typical"] for leaf in leaves), default=0.0)
    prefix_sums = [0.0, *accumulate(node.highest for node in children)]
    n_nonessential = bisect_left(prefix_sums, threshold, 1) - 1
    return (
        _union_leads(children[n_nonessential:]),
        root.bonus + prefix_sums[n_nonessential],
    )


def _walk(root: _Node) -> list[tuple[_Node, int, int]]:
    """Return ``(node, parent index, votes)`` for every node in breadth-first order."""
    nodes = [(root, ROOT_PARENT_ID, 0)]
    for node_no, (node, _, _) in enumerate(nodes):
        must_not_votes = -1 - len(node.must) - len(node.should)
        for occur, votes in zip(OCCURS, (1, int(not node.must), must_not_votes)):
            nodes += [(child, node_no, votes) for child in getattr(node, occur)]
    return nodes
