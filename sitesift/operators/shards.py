"""Execution of large search batches over document shards.

Joining searches to postings produces a row per search and document, and both grow with site size.
Instead, each word's hits are shuffled once, however many searches use it, and the searches are
replicated to the shards. Each task holds its shard's hits as sorted arrays and emits only
candidate rows: a search's top k, or the documents in which a phrase's words occur close together.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesift.functions.bm25 import quantize_length
from sitesift.operators.top import SCORE_DECIMALS, TIE_MARGIN
from sitesift.scaling import Measured, measure

# Approximate number of hits and queries (searches or phrases) that a task holds in memory.
HITS_PER_TASK = 4_000_000
QUESTIONS_PER_TASK = 200_000
# Memory footprint of a posting, including its term and positions, measured in hits.
_POSTING_SIZE = 3
_QUERIES_PER_BATCH = 5_000
# A binary search in a posting list costs as much as scanning this many of its hits.
_SEARCH_COST = 8
# A shard's tokens share one position space; this stride stops phrases from spanning documents.
_DOCUMENT_STRIDE = 1 << 34
_LIST_ID_EXPR = "concat(field, ' ', term) AS list_id"
_SLOT_FIELDS = ("list_id", "pos")
_LEAF_FIELDS = ("list_id", "factor", "votes", "group_no", "leads")
_GROUP_FIELDS = ("group_no", "parent_no", "votes", "quorum", "bonus")


def top_k_per_shard(
    hits: DataFrame, n_hits: int, searches: Measured, k: int
) -> DataFrame:
    """Return ``search_id, doc_id, score`` for each search's top ``k`` candidates in each shard.

    ``hits`` has about ``n_hits`` rows of ``list_id, doc_id, score``. Scores are positive and are
    summed per list and document. Each search has ``leaves`` and ``groups`` as in
    ``clause_trees.build_query_plan``, except that each leaf references a ``list_id``. Candidates
    are the documents of the lead leaves (those with ``leads`` set).
    """
    schema = StructType([searches.rows.schema["search_id"]])
    schema = schema.add("doc_id", "long").add("score", "double")
    query_plans = searches.select("search_id", "leaves", "groups")
    return _map_shards(hits, n_hits, query_plans, partial(_search_shard, k=k), schema)


def join_phrase_postings(
    postings: DataFrame, n_postings: int, slots: DataFrame, probe: list[str]
) -> DataFrame:
    """Join phrase slots to postings, keeping only documents that pass a proximity check.

    ``probe`` lists the columns that identify a phrase. ``n_postings`` is an upper bound on the
    number of postings.
    """
    slot = struct(expr(_LIST_ID_EXPR), "pos", struct(*slots.columns).alias("slot"))
    slop = expr("greatest(max(slop), 0)" if "slop" in slots.columns else "0").alias(
        "slop"
    )
    phrases = slots.groupBy(*probe, "n_slots").agg(
        collect_list(slot).alias("slots"), slop
    )
    complete = phrases.where("size(array_distinct(slots.pos)) = n_slots").select(
        "slots", "slop"
    )
    hits = postings.selectExpr(_LIST_ID_EXPR, "doc_id", "dl", "positions")
    schema = StructType().add("slot", slots.schema).add("doc_id", "long")
    schema = schema.add(hits.schema["dl"]).add(hits.schema["positions"])
    joined = _map_shards(
        hits,
        _POSTING_SIZE * n_postings,
        measure(complete),
        _match_phrases_in_shard,
        schema,
    )
    coarse_dl = quantize_length(col("dl")).alias("coarse_dl")
    return joined.select("slot.*", "doc_id", "dl", "positions", coarse_dl)


def count_postings(slots: DataFrame) -> int:
    """Return the total number of postings for the distinct terms in ``slots``."""
    return (
        slots.select("field", "term", "df").distinct().agg(F.sum("df")).first()[0] or 0
    )


class _Shard:
    """Hits sorted by posting list and document. ``docs`` holds their indices into ``doc_ids``."""

    def __init__(self, hits: pa.Table):
        lists = hits["list_id"].combine_chunks().dictionary_encode()
        docs = hits["doc_id"].combine_chunks().dictionary_encode("encode")
        id_order = pc.array_sort_indices(
            docs.dictionary, null_placement="at_start"
        ).to_numpy()
        self.doc_ids = docs.dictionary.take(id_order)
        codes = lists.indices.to_numpy()
        doc_indices = id_order.argsort()[docs.indices.to_numpy()]
        order = np.argsort(codes.astype(np.int64) << 32 | doc_indices)
        self.docs = doc_indices[order]
        self.values = hits.drop_columns(["list_id", "doc_id", "tile"]).take(order)
        ends = np.bincount(codes).cumsum().tolist()
        self._spans = dict(
            zip(lists.dictionary.to_pylist(), map(slice, [0, *ends], ends))
        )

    def span(self, list_id: int | str) -> slice:
        """Return the slice of rows that holds a posting list's hits."""
        return self._spans.get(list_id, slice(0, 0))

    def rows(self, list_id: int | str, docs: np.ndarray) -> np.ndarray:
        """Return the row indices of a posting list's hits for the given documents."""
        if not len(docs):
            return docs
        span = self.span(list_id)
        starts, ends = (
            self.docs[span].searchsorted(docs, side) for side in ("left", "right")
        )
        sizes = ends - starts
        return (
            span.start
            + np.repeat(ends - sizes.cumsum(), sizes)
            + np.arange(sizes.sum())
        )


def _map_shards(
    hits: DataFrame,
    n_hits: int,
    queries: Measured,
    shard_fn: Callable[[_Shard, list[pa.RecordBatch]], Iterator[list]],
    schema: StructType,
) -> DataFrame:
    """Run every query once on every shard. ``shard_fn`` yields arrays that match ``schema``."""
    schema = schema.toNullable()
    parallelism = hits.sparkSession.sparkContext.defaultParallelism
    arrow_schema = to_arrow_schema(schema)
    n_shards = parallelism * max(math.ceil(n_hits / HITS_PER_TASK / parallelism), 1)
    n_parts = max(math.ceil(queries.metrics["n_rows"] / QUESTIONS_PER_TASK), 1)

    def process_tile(tile_hits: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not (len(tile_hits) and len(tile_queries)):
            return arrow_schema.empty_table()
        results = shard_fn(
            _Shard(tile_hits), tile_queries.to_batches(_QUERIES_PER_BATCH)
        )
        return pa.concat_tables(
            pa.table(arrays, arrow_schema.names).cast(arrow_schema)
            for arrays in results
        )

    def group_by_tile(
        df: DataFrame, key: str, n_buckets: int, n_replicas: int, tile_expr: str
    ) -> GroupedData:
        bucket_expr = f"int(pmod(xxhash64({key}), {n_buckets})) AS own"
        replicated = df.selectExpr(
            "*", bucket_expr, f"explode(sequence(0, {n_replicas - 1})) AS other"
        )
        tiled = replicated.selectExpr(*df.columns, f"{tile_expr} AS tile")
        return tiled.repartitionById(n_buckets * n_replicas, "tile").groupBy("tile")

    hits = hits.withColumn("doc_id", col("doc_id").cast("long"))
    hit_tiles = group_by_tile(
        hits, "doc_id", n_shards, n_parts, f"own * {n_parts} + other"
    )
    query_tiles = group_by_tile(
        queries.rows, "*", n_parts, n_shards, f"other * {n_parts} + own"
    )
    return hit_tiles.cogroup(query_tiles).applyInArrow(process_tile, schema)


def _match_phrases_in_shard(
    shard: _Shard, phrases: list[pa.RecordBatch]
) -> Iterator[list]:
    positions = shard.values["positions"].combine_chunks()

    @cache
    def get_token_positions(list_id: str) -> np.ndarray:
        span = shard.span(list_id)
        doc_offsets = (shard.docs[span] * _DOCUMENT_STRIDE).repeat(
            positions[span].value_lengths()
        )
        return np.sort(doc_offsets + positions[span].flatten().to_numpy())

    for batch in phrases:
        rows_per_slot = []
        for slots, slop in zip(
            _structs_to_tuples(batch["slots"], _SLOT_FIELDS), batch["slop"].to_pylist()
        ):
            choices = defaultdict(list)
            for list_id, pos in slots:
                choices[pos].append(get_token_positions(list_id))
            docs = _find_docs_within_slop(choices, slop)
            rows_per_slot += [shard.rows(list_id, docs) for list_id, _ in slots]
        rows, slots = np.concatenate(rows_per_slot), batch["slots"].flatten().field(
            "slot"
        )
        doc_ids = shard.doc_ids.take(shard.docs[rows])
        yield [_owners(slots, rows_per_slot), doc_ids, *shard.values.take(rows).columns]


def _find_docs_within_slop(
    choices: dict[int, list[np.ndarray]], slop: int
) -> np.ndarray:
    """Return the documents that have a token within ``slop`` of every expected phrase position.

    ``choices`` maps each phrase position to the sorted token positions of its alternative terms.
    """
    tokens = {
        p: alts[0] if len(alts) == 1 else np.sort(np.hstack(alts))
        for p, alts in choices.items()
    }
    rarest_pos, *other_positions = sorted(tokens, key=lambda pos: len(tokens[pos]))
    starts = tokens[rarest_pos] - rarest_pos
    for pos in other_positions:
        nearest = tokens[pos].take(
            tokens[pos].searchsorted(starts + (pos - slop)), mode="clip"
        )
        starts = starts[abs(nearest - pos - starts) <= slop]
    return np.unique((starts + rarest_pos) // _DOCUMENT_STRIDE)


class _ScoredPostingList(NamedTuple):
    """A posting list's sorted documents and their scores, plus the highest and k-th highest."""

    docs: np.ndarray
    scores: np.ndarray
    highest: float
    kth: float


def _search_shard(
    shard: _Shard, searches: list[pa.RecordBatch], k: int
) -> Iterator[list]:
    all_scores = shard.values["score"].to_numpy()
    score_buffer = np.zeros(len(shard.doc_ids))
    is_doc_start = np.diff(shard.docs, prepend=-1) != 0

    @cache
    def score_list(list_id: int) -> _ScoredPostingList:
        span = shard.span(list_id)
        is_doc_start[span.start] = True
        starts = is_doc_start[span].nonzero()[0]
        scores = np.add.reduceat(all_scores[span], starts)
        kth = float(np.partition(scores, -k)[-k]) if len(scores) >= k else 0.0
        return _ScoredPostingList(
            shard.docs[span][starts], scores, float(scores.max(initial=0)), kth
        )

    for batch in searches:
        top_k = []
        for raw_leaves, groups in zip(
            _structs_to_tuples(batch["leaves"], _LEAF_FIELDS),
            _structs_to_tuples(batch["groups"], _GROUP_FIELDS),
        ):
            leaves = [
                (postings, *attrs)
                for list_id, *attrs in raw_leaves
                if len((postings := score_list(list_id)).docs)
            ]
            top_k.append(
                _top_k_candidates(
                    _select_candidates(leaves, groups), leaves, groups, k, score_buffer
                )
            )
        docs, scores = zip(*top_k)
        doc_ids = shard.doc_ids.take(np.concatenate(docs))
        yield [_owners(batch["search_id"], docs), doc_ids, np.concatenate(scores)]


def _owners(values: pa.Array, arrays: Sequence[np.ndarray]) -> pa.Array:
    """Repeat each value once per element of its corresponding array."""
    return values.take(np.arange(len(values)).repeat(list(map(len, arrays))))


def _structs_to_tuples(
    lists: pa.ListArray, fields: tuple[str, ...]
) -> Iterator[list[tuple]]:
    """Convert lists of structs to lists of ``fields`` tuples; far cheaper than ``to_pylist``."""
    structs = lists.flatten()
    ends = np.cumsum(lists.value_lengths()).tolist()
    rows = list(zip(*(np.asarray(structs.field(name)).tolist() for name in fields)))
    return (rows[start:end] for start, end in zip([0, *ends], ends))


def _select_candidates(leaves: list[tuple], groups: list[tuple]) -> list[np.ndarray]:
    """Return the lead leaves' documents, with MaxScore-style pruning for plain OR queries.

    In a plain OR, any leaf's k-th score is a lower bound for the top k. With leads ordered first,
    starting from the rarest, a document's score is at most its score in the first leaf it matches
    plus the maximum scores of all later leaves.
    """
    is_or = len(groups) == 1 and groups[0][3] == 1
    if not (
        is_or and all(factor > 0 and votes == 1 for _, factor, votes, _, _ in leaves)
    ):
        return [postings.docs for postings, *_, is_lead in leaves if is_lead]
    lower_bound = max(
        (factor * postings.kth for postings, factor, *_ in leaves), default=0.0
    )
    threshold = lower_bound * (1 - TIE_MARGIN) - TIE_MARGIN
    candidates = []
    reversed_leaves = sorted(leaves, key=lambda leaf: (leaf[-1], -len(leaf[0].docs)))
    for postings, factor, _, _, is_lead in reversed_leaves:
        if is_lead and not threshold > 0:
            candidates.append(postings.docs)
        elif is_lead and factor * postings.highest >= threshold:
            candidates.append(postings.docs[factor * postings.scores >= threshold])
        threshold -= factor * postings.highest
    return candidates


def _top_k_candidates(
    candidates: list[np.ndarray],
    leaves: list[tuple],
    groups: list[tuple],
    k: int,
    score_buffer: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidates that match the search's root group, and their scores."""
    if not candidates:
        return np.empty(0, np.intp), np.empty(0)
    docs = np.concatenate(candidates)
    group_votes = defaultdict(int)
    group_scores = defaultdict(float)
    for postings, factor, votes, group_no, _ in leaves:
        scores = _lookup_scores(docs, postings, score_buffer)
        is_match = scores > 0
        group_votes[group_no] += votes * is_match
        group_scores[group_no] += (
            scores if factor == 1 else np.where(is_match, factor * scores, 0.0)
        )
    for group_no, parent_no, votes, quorum, bonus in groups:
        is_match = group_votes[group_no] >= quorum
        scores = group_scores[group_no] + bonus
        if group_no:
            group_votes[parent_no] += votes * is_match
            group_scores[parent_no] = group_scores[parent_no] + np.where(
                is_match, scores, 0.0
            )
    docs, scores = docs[is_match], scores[is_match]
    sort_keys = -np.rint(scores * 10**SCORE_DECIMALS)
    # A document appears at most once per lead, so this many rows contain k distinct documents.
    if len(docs) > (max_rows := k * len(candidates)):
        top_indices = np.flatnonzero(
            ~(sort_keys > np.partition(sort_keys, max_rows)[max_rows])
        )
        docs = docs[top_indices]
        scores = scores[top_indices]
        sort_keys = sort_keys[top_indices]
    order = np.lexsort((docs, sort_keys))[:max_rows]
    is_first = np.ones(len(order), bool)
    is_first[1:] = docs[order[1:]] != docs[order[:-1]]
    top_k = order[is_first][:k]
    return docs[top_k], scores[top_k]


def _lookup_scores(
    docs: np.ndarray, postings: _ScoredPostingList, score_buffer: np.ndarray
) -> np.ndarray:
    """Return each document's score in a posting list, or 0 if it is absent.

    ``score_buffer`` is a zero-filled scratch array with one entry per document, reset after use.
    """
    if len(postings.docs) > _SEARCH_COST * len(docs):
        indices = postings.docs[:-1].searchsorted(docs)
        return postings.scores[indices] * (postings.docs[indices] == docs)
    score_buffer[postings.docs] = postings.scores
    scores = score_buffer[docs]
    score_buffer[postings.docs] = 0
    return scores
