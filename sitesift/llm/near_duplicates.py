"""Cluster near-duplicate documents using MinHash LSH, verifying matches on full shingle sets.

Candidate pairs are never materialized, and a dense cluster of any size costs about one comparison
per member:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative that shares an LSH bucket is assigned to the block of its anchor (``home``),
   the most central member of its buckets. Edges are verified within blocks, which resolves nearly
   all of them. Only these documents' texts are shuffled.
3. In buckets that are still oversized, as with pages that share a template, the members' shingles
   are counted. A member with too many shingles unique to its cluster is flagged ``distinctive``.
   Two such members of different clusters cannot be similar, so they are never compared.
4. Buckets that still contain unconnected members of different blocks are searched tile by tile,
   first on signatures and then on full sets. No bucket is capped or skipped.
5. The large-star/small-star algorithm computes connected components from the verified edges.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sitesift.llm.columns import annotate, unique_column_name
from sitesift.llm.components import connected_components
from sitesift.llm.groups import map_groups, salted_join, with_group_aggregates
from sitesift.llm.minhash import SKETCH_SCHEMA, MinHasher
from sitesift.scaling import (
    unskewed_lookup_join,
    lookup_join,
    materialize_table,
    measure,
    scratch_tables,
    union_all,
)
from sitesift.session import get_shuffle_partitions

_SHINGLES_PER_TEXT = 1_000
_PROBES_PER_STEP = 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_bands: int = 32,
    band_size: int = 5,
    block_size: int = 1_024,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set is its distinct
    n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two texts match if
    the Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and that document is ``kept``. There are no false
    positives; with the default bands, a pair at exactly 0.8 is missed about four times in a
    million. ``block_size`` is roughly how many texts a task compares at once, and does not affect
    recall.

    A null, empty or blank text has an empty set and matches nothing. Rows with the same id are
    treated as one document that can match through any of its texts, and each gets an output row.
    A row with a null id matches nothing, has no component and is not kept. Other columns are
    ignored. Long texts are not truncated, and empty input produces empty output.
    """
    hasher = MinHasher(shingle_words, threshold, n_bands, band_size)
    texts = docs.select(col("doc_id").cast("long"), "text")
    with scratch_tables() as persist:
        sketches = persist(annotate(texts, hasher.sketch, SKETCH_SCHEMA).drop("text"))
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        candidates = persist(
            _find_lsh_candidates(persist(_select_representatives(valid_sketches)))
        )
        texts = persist(
            unskewed_lookup_join(
                texts, candidates.select("doc_id"), "doc_id", "left_semi"
            ).distinct()
        )

        blocked = persist(
            _assign_blocks(
                persist(_assign_anchors(candidates)), "block", col("home"), block_size
            )
        )
        labels = persist(_link_within_blocks(blocked, texts, hasher))
        flagged = _flag_distinctive(
            blocked.join(labels, "doc_id"), texts, hasher, block_size, persist
        )
        # The few documents that are not connected to their anchor go into separate blocks.
        side_key = xxhash64("home", col("label") == col("home"), "distinctive")
        labelled = persist(_assign_blocks(flagged, "side", side_key, block_size))
        edges = [
            _label_exact_duplicates(valid_sketches),
            labels,
            _link_across_blocks(labelled, texts, hasher, block_size),
        ]

        roots = connected_components(union_all(edges)).toDF("doc_id", "root")
        component = coalesce("root", "doc_id")
        is_kept = coalesce(component == col("doc_id"), lit(False))
        columns = (
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            is_kept.alias("kept"),
        )
        return materialize_table(
            sketches.join(roots, "doc_id", "left").select(*columns)
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_near_duplicates`` cluster, keeping all columns.

    If several rows have the retained id, the one with the lowest text hash is kept. Rows with a
    null id are dropped.
    """
    id_counts = find_near_duplicates(docs, **options).groupBy("doc_id", "kept").count()
    duplicates = measure(
        id_counts.where("NOT kept OR count > 1"), n_repeated=count_if("kept")
    )
    valid_docs = docs.where("doc_id IS NOT NULL")
    unique_docs = unskewed_lookup_join(
        valid_docs, duplicates.ids("doc_id"), "doc_id", "left_anti"
    )
    if not duplicates.metrics["n_repeated"]:
        return unique_docs
    repeated = unskewed_lookup_join(
        docs, duplicates.where("kept").select("doc_id"), "doc_id", "left_semi"
    )
    # Spark pushes down the window limit, so each task shuffles only its first row per id.
    rank_col = unique_column_name(docs)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    )
    deduplicated = (
        repeated.withColumn(rank_col, row_number)
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )
    return unique_docs.union(deduplicated)


def _label_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id, label``, where the label is the smallest id with the same shingle set."""
    fingerprints = sketches.select("doc_id", "fingerprint").distinct()
    labelled = with_group_aggregates(
        fingerprints, "fingerprint", "doc_id", label=(F.min, "doc_id")
    )
    return labelled.select("doc_id", "label")


def _select_representatives(sketches: DataFrame) -> DataFrame:
    shared_columns = (
        first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    )
    deduplicated = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), *shared_columns
    )
    return deduplicated.drop("fingerprint")


def _find_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Return colliding sketches with their shared ``buckets`` and those buckets' total size."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = measure(entries.groupBy("bucket").count().where("count > 1"))
    shared_buckets = (
        lookup_join(entries, bucket_sizes, ["bucket"], sizes=bucket_sizes.rows)
        .groupBy("doc_id")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )
    return sketches.drop("buckets").join(shared_buckets, "doc_id")


def _assign_anchors(candidates: DataFrame) -> DataFrame:
    entries = candidates.select(
        "doc_id", "centrality", explode("buckets").alias("bucket")
    )
    centre_agg = (F.max, struct("centrality", "doc_id"))
    centres = with_group_aggregates(entries, "bucket", "doc_id", centre=centre_agg)
    anchors = centres.groupBy("doc_id").agg(F.max("centre")["doc_id"].alias("home"))
    return candidates.join(anchors, "doc_id")


def _assign_blocks(
    df: DataFrame, name: str, group: Column, block_size: int
) -> DataFrame:
    """Add a key column ``name`` that splits each group into blocks, weighting texts by length."""
    weight_agg = (F.sum, expr(f"1 + n_shingles div {_SHINGLES_PER_TEXT}"))
    weighted = with_group_aggregates(
        df.withColumn("group", group), "group", "doc_id", weight=weight_agg
    )
    salt = pmod(F.hash("doc_id"), ceil(col("weight") / block_size))
    return weighted.select(*df.columns, xxhash64("group", salt).alias(name))


def _link_within_blocks(
    blocked: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Label each document with its anchor if reachable in the block, else the lowest linked id."""

    def label_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = block["doc_id"].to_numpy()
        anchor_id = block["home"][0].as_py()
        labels = hasher.merge_classes(block)
        labels[np.isin(labels, labels[ids == anchor_id])] = anchor_id
        is_member = np.asarray(block["resident"])
        return ids[is_member], labels[is_member]

    members = blocked.select("doc_id", "home", "block", lit(True).alias("resident"))
    anchors = blocked.select("home", "home", "block", lit(False)).toDF(*members.columns)
    assignments = members.union(anchors).groupBy("doc_id", "home", "block")
    sketches = blocked.select(
        "doc_id", col("doc_id").alias("label"), "signature", "centrality"
    )
    block_rows = assignments.agg(F.max("resident").alias("resident")).join(
        sketches, "doc_id"
    )
    return map_groups(
        block_rows.join(texts, "doc_id"),
        "block",
        label_block,
        "doc_id long, label long",
    )


def _flag_distinctive(
    labelled: DataFrame,
    texts: DataFrame,
    hasher: MinHasher,
    block_size: int,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a ``distinctive`` flag. Two flagged documents with different labels are never similar.

    This is a prefix filter: with shingles ordered rarest first, a set's prefix must overlap any
    similar set of equal or greater size. It is applied to buckets with more than ``block_size``
    members outside their largest cluster, and costs one row per shingle of each member.
    """
    entries = labelled.select("doc_id", "label", explode("buckets").alias("bucket"))
    cluster_sizes = entries.groupBy("bucket", "label").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        expr("sum(count) - max(count) AS n_outside")
    )
    hot_buckets = measure(
        bucket_stats.where(col("n_outside") > block_size).select("bucket")
    )
    if hot_buckets.empty:
        return labelled.withColumn("distinctive", lit(False))
    members = lookup_join(entries, hot_buckets, ["bucket"], "left_semi")
    member_docs = (
        members.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts, "doc_id")
    )

    def compute_shingles(batch: pa.Array) -> list:
        return [[shingles.view(np.int64) for shingles in hasher.shingle_sets(batch)]]

    partitioned = member_docs.repartition(
        get_shuffle_partitions(member_docs.sparkSession), "doc_id"
    )
    shingle_sets = keep(
        annotate(partitioned, compute_shingles, "shingles array<long>").drop("text")
    )
    shingles = shingle_sets.withColumn("n", F.size("shingles")).select(
        "doc_id", "label", "n", explode("shingles").alias("shingle")
    )
    label_range_aggs = {"lowest": (F.min, "label"), "highest": (F.max, "label")}
    # Texts with the same id and size are counted together, which can only reduce distinctiveness.
    shared_counts = (
        with_group_aggregates(shingles, "shingle", "doc_id", **label_range_aggs)
        .groupBy("doc_id", "n")
        .agg(expr("count_if(lowest < highest) AS n_shared"))
    )
    containment = hasher.least_containment
    has_low_overlap = expr(
        f"n_shared * {containment.denominator} < n * {containment.numerator}L"
    )
    flags = keep(
        shared_counts.groupBy("doc_id").agg(
            bool_and(has_low_overlap).alias("distinctive")
        )
    )
    return labelled.join(flags, "doc_id", "left").fillna(False, "distinctive")


def _link_across_blocks(
    labelled: DataFrame, texts: DataFrame, hasher: MinHasher, block_size: int
) -> DataFrame:
    """Return edges between the labels of similar documents that share a bucket but not a block."""

    def route_candidates(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Assign both documents of each candidate pair a group key for their ``side`` blocks."""
        ids, labels, blocks = (
            tile[name].to_numpy() for name in ("doc_id", "label", "block")
        )
        sides, side_index = np.unique(tile["side"].to_numpy(), return_inverse=True)
        signatures = hasher.signature_matrix(tile["signature"])
        has_candidate = np.zeros((len(ids), len(sides)), bool)
        probes = np.flatnonzero(tile["asks"])
        distinctive = np.asarray(tile["distinctive"])
        for start in range(0, len(probes), _PROBES_PER_STEP):
            batch = probes[start : start + _PROBES_PER_STEP, None]
            eligible = (labels[batch] != labels) & (blocks[batch] != blocks)
            eligible &= ~(distinctive[batch] & distinctive)
            probe, candidate = np.nonzero(
                eligible & hasher.look_alike(signatures[batch], signatures)
            )
            probe = batch[probe, 0]
            has_candidate[probe, side_index[candidate]] = has_candidate[
                candidate, side_index[probe]
            ] = True
        row, other_side = np.nonzero(has_candidate)
        return ids[row], sides[side_index[row]] + sides[other_side]

    def find_edges(group: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        old_labels = group["label"].to_numpy()
        new_labels = hasher.merge_classes(group)
        return (
            old_labels[old_labels != new_labels],
            new_labels[old_labels != new_labels],
        )

    tiles = _build_unresolved_tiles(labelled, block_size)
    assignments = map_groups(
        tiles, "tile", route_candidates, "doc_id long, meeting long"
    ).distinct()
    sketches = labelled.select("doc_id", "label", "signature", "centrality")
    candidates = assignments.join(sketches, "doc_id").join(texts, "doc_id")
    return map_groups(candidates, "meeting", find_edges, "doc_id long, label long")


def _build_unresolved_tiles(labelled: DataFrame, size: int) -> DataFrame:
    """Assign members of unresolved buckets to tiles that cover every pair that could add an edge.

    A ``party`` is a group that needs no internal comparisons: either all distinctive members, or
    the non-distinctive members with one label. A bucket's largest group and its remaining members
    are split into slices. Each slice of the remaining members is the probe side (``asks``) of one
    tile with itself and one with each later slice.
    """
    columns = ("doc_id", "label", "distinctive", "block", "side", "signature")
    group_key = expr("if(distinctive, NULL, label) AS party")
    entries = labelled.select(*columns, group_key, explode("buckets").alias("bucket"))
    group_stats = entries.groupBy("bucket", "party").agg(
        count("*").alias("n"),
        F.min("block").alias("lowest"),
        F.max("block").alias("highest"),
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.sum("n").alias("total"),
        F.max(struct("n", "party")).alias("main"),
        (F.min("lowest") < F.max("highest")).alias("scattered"),
    )
    unresolved_buckets = bucket_stats.where("scattered AND total > main.n")
    entries = salted_join(entries, unresolved_buckets, "bucket", "doc_id")

    in_main = expr("party <=> main.party")
    fits_one_tile = col("total") <= size
    n_other_slices = ceil((col("total") - col("main.n")) / size)
    n_main_slices = when(fits_one_tile, 0).otherwise(ceil(col("main.n") / size))
    slice_id = when(
        fits_one_tile | ~in_main, pmod(F.hash("doc_id"), n_other_slices)
    ).otherwise(n_other_slices + pmod(F.hash("doc_id"), n_main_slices))
    n_replicas = n_other_slices + when(in_main, 0).otherwise(n_main_slices)
    replicated = entries.select(
        "*",
        slice_id.alias("own"),
        explode(sequence(lit(0), n_replicas - 1)).alias("partner"),
    )
    tile = xxhash64("bucket", least("own", "partner"), greatest("own", "partner"))
    is_probe = ~in_main & (col("own") <= col("partner"))
    return replicated.select(*columns, tile.alias("tile"), is_probe.alias("asks"))
