"""Hard negative mining for contrastive training: find negatives that score just below a positive.

Each positive of an anchor defines a score window, and an anchor's windows overlap. Searching
each window separately would process most rows several times. Instead:

1. The windows' upper bounds split the score range into disjoint intervals, called *slots*, so
   each row falls into at most one.
2. Each task scores a block of anchors against a block of rows and keeps the top k per slot.
   These partial results are merged into the global top k per slot.
3. A window's result is the top k rows from its own slot and all lower slots that meet its lower
   bound.

Every anchor is compared with every row, so the result is exact. Blocks are hash-partitioned by
id, independently of labels and vectors, and nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sitesift.functions.expressions import evaluate_once
from sitesift.operators.top import top_k_per_group
from sitesift.scaling import materialize_table, scratch_tables

_SCORES_PER_STEP = 1 << 20
# Per-row overhead added to the vector dimension, which also caps the number of rows per block.
_ROW_VALUES = 16
# The dot product of two vectors with squared norms below this limit cannot overflow a long.
_SCORE_LIMIT = 1 << 62
_CANDIDATE_SCHEMA = "anchor_id long, slot long, vec_id long, score long"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[float, float] = (0.3, 0.9),
    scale: float = 256,
    block_values: int = 1 << 23,
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``, and ``is_anchor`` is a
    predicate on its columns. Components are quantized to ``floor(scale * x)``, so scores (dot
    products with the anchor) are exact integers. Rows are ranked by descending score, with ties
    broken by lowest id. An anchor's positives are the top ``n_positives`` other rows with the
    same label. Each positive gets the top ``n_negatives`` rows with a different label, ranked
    from 1, whose scores fall within ``window``: inclusive bounds given as fractions of the
    positive's score. ``block_values`` is the approximate number of components per block. It
    bounds task memory and does not affect the result.

    A row is dropped if its id, label, vector or any component is null, if a component is not
    finite, or if its squared norm after quantization would reach 2 ** 62. Shorter or empty
    vectors are treated as zero-padded. Rows are deduplicated by id, keeping the lowest
    (label, vector) pair. A positive with no negatives in its window produces no rows, and empty
    input produces empty output. Other columns are ignored.
    """
    if (
        min(n_positives, n_negatives, block_values) < 1
        or not 0 <= window[0] <= window[1] <= 1
    ):
        raise ValueError(
            "counts must be positive, and the window's shares rise within 0 to 1"
        )
    with scratch_tables() as persist:
        grid = _Grid.over(
            persist(_quantize_vectors(vectors, is_anchor, scale)), block_values
        )
        anchors = grid.points.where("is_anchor").drop("is_anchor")

        full_range = {"uppers": array(lit(_SCORE_LIMIT)), "lowest": lit(-_SCORE_LIMIT)}
        positives = grid.best_per_slot(
            anchors.withColumns(full_range), _same_label, n_positives
        )
        windows = persist(_build_score_windows(positives, *window))

        slots = windows.groupBy(col("anchor_id").alias("vec_id")).agg(
            sort_array(collect_set("upper"), asc=False).alias("uppers"),
            F.min("lower").alias("lowest"),
        )
        negatives = grid.best_per_slot(
            anchors.join(slots, "vec_id"), _other_label, n_negatives
        )
        return materialize_table(_select_top_negatives(windows, negatives, n_negatives))


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """Return ``vec_id, label, vector, is_anchor`` for valid rows, quantized and deduplicated."""
    # Flooring a double returns a long, which would mask NaN and infinite values.
    quantized = transform(
        "embedding",
        lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale)),
    )
    quantized_df = vectors.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
        evaluate_once(quantized, "vector"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = quantized_df.dropna(subset=["vec_id", "label"]).where(
        squared_norm < _SCORE_LIMIT
    )
    version = struct("label", col("vector").cast("array<int>").alias("vector"))
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min(version).alias("version"), bool_or("is_anchor").alias("is_anchor"))
        .select("vec_id", "version.*", "is_anchor")
    )


def _build_score_windows(
    positives: DataFrame, min_ratio: float, max_ratio: float
) -> DataFrame:
    """Compute each positive's integer ``lower`` and ``upper`` bounds and its highest ``slot``."""

    def score_bound(round_fn: Callable[[Column], Column], ratio: float) -> Column:
        fraction = Fraction(ratio).limit_denominator(10_000)
        product = col("score").cast("decimal(19, 0)") * fraction.numerator
        return round_fn(product / fraction.denominator).cast("long")

    # Each window partition holds only one anchor's positives.
    slot = dense_rank().over(Window.partitionBy("anchor_id").orderBy(desc("upper"))) - 1
    return (
        positives.select(
            "anchor_id",
            col("vec_id").alias("positive_id"),
            col("score").alias("positive_score"),
            score_bound(ceil, min_ratio).alias("lower"),
            score_bound(floor, max_ratio).alias("upper"),
        )
        .where("lower <= upper")
        .withColumn("slot", slot)
    )


def _select_top_negatives(
    windows: DataFrame, negatives: DataFrame, k: int
) -> DataFrame:
    """Select the top ``k`` negatives within each window, from its own slot and all lower slots.

    Slots are disjoint, so these candidates are a suffix of the anchor's negatives sorted by
    descending score.
    """
    sorted_negatives = sort_array(
        collect_list(struct("slot", "rank", "vec_id", "score"))
    )
    negatives_by_anchor = negatives.groupBy("anchor_id").agg(
        sorted_negatives.alias("best")
    )
    suffix = F.filter("best", lambda row: row["slot"] >= col("slot"))
    return (
        windows.join(negatives_by_anchor, "anchor_id")
        .select(
            *windows.columns,
            posexplode(F.slice(suffix, 1, k)).alias("place", "negative"),
        )
        .where("negative.score >= lower")
        .selectExpr(
            "anchor_id",
            "positive_id",
            "place + 1 AS rank",
            "negative.vec_id AS negative_id",
            "positive_score",
            "negative.score AS negative_score",
        )
    )


@dataclass(frozen=True)
class _Block:
    """A task-local block of points, sorted by label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, rows: slice) -> "_Block":
        return _Block(self.ids[rows], self.labels[rows], self.vectors[rows])


# Returns the rows to score a batch of anchors against, and a mask of eligible (anchor, row) pairs.
_EligibilityFilter = Callable[[_Block, _Block], tuple[_Block, np.ndarray]]


def _same_label(anchors: _Block, rows: _Block) -> tuple[_Block, np.ndarray]:
    start = np.searchsorted(rows.labels, anchors.labels[0])
    rows = rows[start : np.searchsorted(rows.labels, anchors.labels[-1], "right")]
    return rows, (anchors.labels[:, None] == rows.labels) & (
        anchors.ids[:, None] != rows.ids
    )


def _other_label(anchors: _Block, rows: _Block) -> tuple[_Block, np.ndarray]:
    return rows, anchors.labels[:, None] != rows.labels


@dataclass(frozen=True)
class _Grid:
    """A materialized table of points, tiled into (anchor block, row block) pairs."""

    points: DataFrame
    n_anchor_blocks: int
    n_row_blocks: int

    @staticmethod
    def over(points: DataFrame, block_values: int) -> "_Grid":
        width = f"coalesce(max(size(vector)), 0) + {_ROW_VALUES}"
        sizes = points.selectExpr(
            f"count_if(is_anchor) * ({width})", f"count(*) * ({width})"
        )
        n_anchor_blocks, n_row_blocks = (
            max(math.ceil(size / block_values), 1) for size in sizes.first()
        )
        cores = points.sparkSession.sparkContext.defaultParallelism
        return _Grid(
            points,
            n_anchor_blocks,
            max(n_row_blocks, math.ceil(cores / n_anchor_blocks)),
        )

    def best_per_slot(
        self, anchors: DataFrame, filter_fn: _EligibilityFilter, k: int
    ) -> DataFrame:
        """Return ``anchor_id, slot, vec_id, score, rank`` for the top ``k`` eligible rows per slot.

        ``uppers`` is sorted in descending order, and slot n of an anchor covers the scores in
        ``(uppers[n + 1], uppers[n]]``. The last slot extends down to ``lowest``.
        """

        def assign_tiles(
            rows: DataFrame, axis: str, n_blocks: int, other_axis: str, n_other: int
        ) -> DataFrame:
            block = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int").alias(axis)
            replicas = explode(sequence(lit(0), lit(n_other - 1))).alias(other_axis)
            tile = col("across") * self.n_row_blocks + col("down")
            tiled = rows.select("*", block, replicas).select(
                *rows.columns, tile.alias("tile")
            )
            # Tiles are compute-heavy for their size, so each gets a partition Spark can't coalesce.
            partitioned = tiled.repartitionById(n_blocks * n_other, "tile")
            # Both sides derive from one table, so re-alias the columns to avoid ambiguity.
            return partitioned.toDF(*partitioned.columns)

        anchor_axis = ("across", self.n_anchor_blocks)
        row_axis = ("down", self.n_row_blocks)
        anchor_tiles = assign_tiles(anchors, *anchor_axis, *row_axis).groupBy("tile")
        row_tiles = assign_tiles(
            self.points.drop("is_anchor"), *row_axis, *anchor_axis
        ).groupBy("tile")
        candidates = anchor_tiles.cogroup(row_tiles).applyInArrow(
            lambda left, right: _search_tile(left, right, filter_fn, k),
            _CANDIDATE_SCHEMA,
        )
        return top_k_per_group(
            candidates, ["anchor_id", "slot"], [desc("score"), "vec_id"], k
        )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, filter_fn: _EligibilityFilter, k: int
) -> pa.Table:
    """Return a tile's top ``k`` per slot as ``_CANDIDATE_SCHEMA``, scoring in bounded batches."""
    anchors = anchors.sort_by("label")
    anchor_block, row_block = _to_blocks(anchors, rows.sort_by("label"))
    uppers = _pad_to_matrix(anchors["uppers"], -_SCORE_LIMIT)
    lowest = anchors["lowest"].to_numpy()
    results = [np.empty((4, 0), np.int64)]
    batch_size = max(_SCORES_PER_STEP // max(len(rows), 1), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(anchors), batch_size)
    ):
        candidates, mask = filter_fn(anchor_block[batch], row_block)
        scores = (anchor_block.vectors[batch] @ candidates.vectors.T).astype(np.int64)
        mask &= (scores >= lowest[batch, None]) & (scores <= uppers[batch, :1])
        anchor, slot, row = _top_k_per_slot(
            scores, mask, uppers[batch], candidates.ids, k
        )
        results.append(
            [
                anchor_block.ids[batch][anchor],
                slot,
                candidates.ids[row],
                scores[anchor, row],
            ]
        )
    return pa.table(list(np.hstack(results)), ["anchor_id", "slot", "vec_id", "score"])


def _top_k_per_slot(
    scores: np.ndarray, mask: np.ndarray, uppers: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Return the ``anchor, slot, row`` indices of the top ``k`` eligible scores in each slot."""
    if scores.shape[1] > k:
        # Nearly all scores fall in an anchor's last slot, so prune it to its top k before sorting.
        last_upper = uppers.min(
            axis=1, where=uppers > -_SCORE_LIMIT, initial=_SCORE_LIMIT
        )
        last_slot_scores = np.where(
            mask & (scores <= last_upper[:, None]), scores, -_SCORE_LIMIT
        )
        last_slot_scores.partition(-k, axis=1)
        mask = mask & (scores >= last_slot_scores[:, [-k]])
    anchor, row = np.nonzero(mask)
    score = scores[anchor, row]
    slot = sum(upper[anchor] >= score for upper in uppers.T) - 1
    order = np.lexsort((ids[row], -score, anchor))
    group = (anchor * uppers.shape[1] + slot)[order]
    top_k = order[np.arange(len(group)) - np.searchsorted(group, group) < k]
    return (column[top_k] for column in (anchor, slot, row))


def _to_blocks(*tables: pa.Table) -> Iterator[_Block]:
    """Convert tables to equal-width blocks, using the fastest dtype that keeps scores exact."""
    matrices = [_pad_to_matrix(table["vector"], 0) for table in tables]
    width = min(matrix.shape[1] for matrix in matrices)
    max_score = width * math.prod(
        int(np.abs(matrix).max(initial=1)) for matrix in matrices
    )
    dtype = (
        np.float32
        if max_score < 1 << 24
        else np.float64 if max_score < 1 << 53 else np.int64
    )
    for table, matrix in zip(tables, matrices):
        ids = table["vec_id"].to_numpy()
        labels = table["label"].to_numpy()
        yield _Block(ids, labels, matrix[:, :width].astype(dtype))


def _pad_to_matrix(lists: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    """Stack variable-length lists into a matrix, right-padding each row with ``fill_value``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=0)), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
