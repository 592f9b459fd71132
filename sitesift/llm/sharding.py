"""Build size-balanced shards that co-locate linked documents, using balanced label propagation.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents are first distributed evenly. Each sweep proposes moving them to the shard with
most of their neighbours, subject to a quota for each pair of shards. Unlinked documents are
assigned last to even out the shard sizes.
"""

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from sitesift.llm.groups import (
    hash_range_bucket,
    salted_join,
    with_group_aggregates,
    with_exclusive_prefix_sum,
)
from sitesift.scaling import loop_state, materialize_table, scratch_tables


def exact_duplicate_links(digests_df: DataFrame) -> DataFrame:
    """Link each duplicate ``doc_id`` to the lowest id with the same non-null ``digest``."""
    docs = digests_df.select("doc_id", "digest")
    with_min_id_df = with_group_aggregates(
        docs, "digest", "doc_id", first=(F.min, "doc_id")
    )
    return with_min_id_df.where("doc_id <> first").select("doc_id", "first")


def assign_shards(
    docs: DataFrame,
    links_df: DataFrame,
    n_shards: int = 16,
    tolerance: float = 0.02,
    max_sweeps: int = 10,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based pseudorandom position within its shard.

    ``docs`` needs ``doc_id`` and ``size``, and should be narrow because its rows are shuffled.
    ``links_df`` has two id columns. Shards are balanced to within about one document if enough
    documents are unlinked, and otherwise to within the fraction ``tolerance`` plus a few documents.
    Groups larger than a shard are split. Ties are broken by hash, so results are deterministic.

    Every row gets a unique slot, including duplicate rows and rows with a null id. Null or
    negative sizes count as 0. Duplicate links, self-loops and links with a null or unknown endpoint
    are ignored. Existing ``shard`` and ``slot`` columns are replaced, and empty input gives empty
    output. Iteration stops when no move is allowed. A warning is issued if it has not converged
    after ``max_sweeps``: the shards are still balanced, but more sweeps may reduce the edge cut.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    rows_df = docs.drop("shard", "slot").select(
        "doc_id", size, struct("*").alias("row")
    )
    with scratch_tables() as materialize:
        nodes_df = rows_df.groupBy("doc_id").agg(F.sum("size").alias("size"))
        edges_df = materialize(_symmetrize_links(links_df, nodes_df))
        degrees_df = edges_df.groupBy("doc_id").agg(count("*").alias("degree"))
        linked_df = materialize(nodes_df.join(degrees_df, "doc_id"))
        total_bytes, linked_bytes = (
            df.agg(F.sum("size")).first()[0] or 0 for df in (rows_df, linked_df)
        )

        unlinked_bytes = total_bytes - linked_bytes
        mean_linked_load = linked_bytes / n_shards
        max_load = max(total_bytes / n_shards, (1 + tolerance) * mean_linked_load)
        min_load = (1 - tolerance) * mean_linked_load - unlinked_bytes / n_shards
        initial_df = materialize(
            _fill_shards(linked_df, linked_bytes, np.zeros(n_shards))
        )
        propagated_df = _propagate_labels(
            initial_df, edges_df, n_shards, (min_load, max_load), max_sweeps
        )

        rows_df = materialize(
            rows_df.join(propagated_df.select("doc_id", "shard"), "doc_id", "left")
        )
        unlinked_df = rows_df.where("shard IS NULL").drop("shard")
        assigned_unlinked_df = _fill_shards(
            unlinked_df, unlinked_bytes, _collect_shard_loads(propagated_df, n_shards)
        )
        assignments_df = materialize(
            rows_df.where("shard IS NOT NULL").unionByName(assigned_unlinked_df)
        )
        with_slots_df = _add_shuffled_prefix_sum(
            assignments_df, "slot", lit(1), ["shard"]
        )
        return materialize_table(with_slots_df.select("row.*", "shard", "slot"))


def _symmetrize_links(links_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    valid_links_df = links_df.toDF("a", "b").where("a <> b")
    for endpoint in valid_links_df.columns:
        ids_df = nodes_df.select(col("doc_id").alias(endpoint))
        valid_links_df = salted_join(
            valid_links_df, ids_df, endpoint, "a" if endpoint == "b" else "b"
        )
    directed_edges = array(
        *(expr(f"({src} AS doc_id, {dst} AS neighbour)") for src, dst in ("ab", "ba"))
    )
    return valid_links_df.select(inline(directed_edges)).distinct()


def _add_shuffled_prefix_sum(
    df: DataFrame, output_col: str, value: Column, group_cols: list[str]
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` per group, in hash order."""
    hashed_df = df.withColumn("draw", xxhash64("doc_id", "size", lit(output_col)))
    bucket = hash_range_bucket(hashed_df, "draw")
    return with_exclusive_prefix_sum(
        hashed_df, output_col, value, group_cols, bucket, ["draw", "doc_id"]
    ).drop("draw")


def _fill_shards(df: DataFrame, total_bytes: int, loads: np.ndarray) -> DataFrame:
    """Add ``shard``, distributing ``total_bytes`` of rows to balance the existing ``loads``."""
    target_load = (
        (np.cumsum(np.sort(loads)) + total_bytes) / np.arange(1, len(loads) + 1)
    ).min()
    bounds = np.cumsum((target_load - loads).clip(0))[:-1].tolist()
    midpoint = col("offset") + col("size") / 2
    shard = F.size(
        F.filter(lit(bounds).cast("array<double>"), lambda bound: bound <= midpoint)
    )
    single_group_df = df.withColumn("shard", lit(0))
    offsets_df = _add_shuffled_prefix_sum(
        single_group_df, "offset", col("size"), ["shard"]
    )
    return offsets_df.withColumn("shard", shard).drop("offset")


def _collect_shard_loads(assignments_df: DataFrame, n_shards: int) -> np.ndarray:
    bytes_by_shard = dict(assignments_df.groupBy("shard").sum("size").collect())
    return np.array([bytes_by_shard.get(shard, 0) for shard in range(n_shards)], float)


def _propagate_labels(
    assignments_df: DataFrame,
    edges_df: DataFrame,
    n_shards: int,
    load_limits: tuple,
    max_sweeps: int,
) -> DataFrame:
    """Iterate until no move is allowed. Only shard-level aggregates are collected and broadcast."""
    with loop_state() as materialize_assignments, loop_state() as materialize_proposals:
        for sweep in range(max_sweeps):
            proposals_df = materialize_proposals(
                _propose_moves(assignments_df, edges_df, sweep)
            )
            flows = (
                proposals_df.groupBy("shard", "target")
                .agg(F.sum("size"), F.min("size"))
                .collect()
            )
            requested = np.zeros((n_shards, n_shards))
            for source, target, n_bytes, _ in flows:
                requested[source, target] = n_bytes
            allowed = _compute_move_quotas(
                requested, _collect_shard_loads(assignments_df, n_shards), *load_limits
            ).tolist()
            quotas = [
                (src, dst, allowed[src][dst])
                for src, dst, _, min_size in flows
                if min_size <= allowed[src][dst]
            ]
            if not quotas:
                break
            with_moves_df = assignments_df.join(
                _select_moves_within_quotas(proposals_df, quotas), "doc_id", "left"
            )
            shard = coalesce("target", "shard").alias("shard")
            assignments_df = materialize_assignments(
                with_moves_df.select("doc_id", "size", "degree", shard)
            )
        else:
            warnings.warn(
                f"shards had not settled after max_sweeps={max_sweeps}", stacklevel=3
            )
        return materialize_table(assignments_df)


def _propose_moves(
    assignments_df: DataFrame, edges_df: DataFrame, sweep: int
) -> DataFrame:
    """Return the documents whose move to shard ``target`` would reduce the edge cut by ``gain``.

    A document only moves towards a higher-ranked neighbour, which prevents pointless swaps.
    """
    rank = struct("degree", xxhash64("doc_id", lit(sweep)).alias("draw"))
    neighbours_df = assignments_df.select(
        col("doc_id").alias("neighbour"), "shard", rank.alias("rank")
    )
    votes_df = (
        salted_join(edges_df, neighbours_df, "neighbour", "doc_id")
        .groupBy("doc_id", col("shard").alias("target"))
        .agg(count("*").alias("votes"), F.max("rank").alias("leader"))
    )
    is_current_shard = col("target") == col("shard")
    candidate = when(col("leader") > rank, struct("votes", "leader", "target"))
    best_moves_df = (
        votes_df.join(assignments_df, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(candidate).alias("best"),
            F.sum(when(is_current_shard, col("votes"))).alias("now"),
        )
    )
    gain = col("best.votes") - coalesce("now", lit(0))
    columns = (
        "doc_id",
        "size",
        "shard",
        "best.target",
        "best.leader.degree",
        gain.alias("gain"),
    )
    return best_moves_df.select(*columns).where("gain > 0")


def _compute_move_quotas(
    requested: np.ndarray, loads: np.ndarray, min_load: float, max_load: float
) -> np.ndarray:
    """Scale down the byte flows between shards to keep loads within ``[min_load, max_load]``."""
    allowed = requested.copy()
    for _ in range(200):
        max_inflow = max_load - loads + allowed.sum(axis=1)
        allowed *= (max_inflow / np.maximum(allowed.sum(axis=0), 1e-9)).clip(0, 1)
        max_outflow = loads - min_load + allowed.sum(axis=0)
        allowed *= (max_outflow / np.maximum(allowed.sum(axis=1), 1e-9)).clip(0, 1)[
            :, None
        ]
    return allowed


def _select_moves_within_quotas(
    proposals_df: DataFrame, quotas: list[tuple[int, int, float]]
) -> DataFrame:
    """Return ``doc_id, target`` for moves within quota, prioritizing high gain, then low degree."""
    hashed_df = proposals_df.withColumn("draw", xxhash64("doc_id"))
    priority = -floor(log2("gain")), floor(log2("degree"))
    bucket = array(*priority, hash_range_bucket(hashed_df, "draw"))
    pair_cols = ["shard", "target"]
    cumulative_df = with_exclusive_prefix_sum(
        hashed_df, "ahead", col("size"), pair_cols, bucket, ["draw", "doc_id"]
    )
    quotas_df = proposals_df.sparkSession.createDataFrame(
        quotas, "shard int, target int, quota double"
    )
    accepted_df = cumulative_df.join(broadcast(quotas_df), pair_cols).where(
        "ahead + size <= quota"
    )
    return accepted_df.select("doc_id", "target")
