"""Assign row numbers within a group without sorting the whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from sitesift.scaling import materialize
from sitesift.session import get_shuffle_partitions

_SLICES_PER_STEP = 256
_MAX_SLICES = _SLICES_PER_STEP**2


def slice_groups(
    df: DataFrame, group_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Split large groups into contiguous slices by ``order_by``, and add ``rows_before``.

    ``rows_before`` counts the group's rows in earlier slices, so it also identifies the slice. No
    slice is larger than one range partition of the table. Only the keys are shuffled to find
    the slices, but ``df`` is read more than once, so it should be materialized.
    """
    n_ranges = min(get_shuffle_partitions(df.sparkSession), _MAX_SLICES)
    keyed = df.withColumns(
        {"_key": struct(*order_by), "_slice": lit(0), "rows_before": lit(0)}
    )
    slices = _compute_slice_boundaries(
        keyed.select(group_column, "_key").toDF("_group", "_key"), n_ranges
    )
    bucket_size = n_ranges
    if n_ranges > _SLICES_PER_STEP:
        # Each row is compared with every candidate slice, so assign it to a bucket of slices first.
        # Range bounds are sampled, so materialize them to ensure both steps use the same ones.
        slices = materialize(slices)
        bucket_size = _SLICES_PER_STEP
        keyed = _assign_slices(
            keyed,
            group_column,
            slices.where(col("_number") % bucket_size == 0),
            n_ranges,
        )
    return _assign_slices(keyed, group_column, slices, bucket_size).drop(
        "_key", "_slice"
    )


def _compute_slice_boundaries(keys: DataFrame, n_ranges: int) -> DataFrame:
    """Return the start key, number and row offset of every slice except each group's first.

    These slices start only at range partition boundaries, which limits their total count.
    """
    over_clause = "OVER (PARTITION BY _group ORDER BY _from)"
    return (
        keys.repartitionByRange(n_ranges, "_group", "_key")
        .groupBy("_group", spark_partition_id())
        .agg(expr("min(_key) AS _from"), expr("count(*) AS _size"))
        .selectExpr(
            "_group",
            "_from",
            f"row_number() {over_clause} - 1 AS _number",
            f"sum(_size) {over_clause} - _size AS _before",
        )
        .where("_number > 0")
    )


def _assign_slices(
    keyed: DataFrame, group_column: str, slices: DataFrame, bucket_size: int
) -> DataFrame:
    """Assign each row to the last slice that starts at or before its key.

    Only the row's current bucket of ``bucket_size`` consecutive slices is considered.
    """
    next_start = lead("_from").over(Window.partitionBy("_group").orderBy("_from"))
    join_condition = expr(
        f"`{group_column}` = _group AND _slice div {bucket_size} = _number div {bucket_size} "
        "AND _key >= _from AND (_until IS NULL OR _key < _until)"
    )
    # Safe to broadcast: there are fewer than _MAX_SLICES slices in total.
    return (
        keyed.join(
            broadcast(slices.withColumn("_until", next_start)), join_condition, "left"
        )
        .withColumn("_slice", coalesce("_number", "_slice"))
        .withColumn("rows_before", coalesce("_before", "rows_before"))
        .drop(*slices.columns, "_until")
    )


def number_rows(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[str],
    output_column: str,
    start: int = 1,
    first: int | None = None,
) -> DataFrame:
    """Add a per-group ``row_number`` as the long column ``output_column``, for groups of any size.

    If ``first`` is set, only that many rows per group are kept, and slices entirely past that
    limit are never shuffled. ``df`` should be materialized; see ``slice_groups``.
    """
    sliced = slice_groups(df, group_column, order_by)
    if first is not None:
        sliced = sliced.where(col("rows_before") < first)
    # A null key makes the first slice hash to the same partition as the group key alone.
    slice_key = expr("nullif(rows_before, 0)")
    row_in_slice = row_number().over(
        Window.partitionBy(group_column, slice_key).orderBy(*order_by)
    )
    numbered = sliced.select(
        *df.columns,
        (col("rows_before") + row_in_slice + start - 1).alias(output_column),
    )
    return (
        numbered
        if first is None
        else numbered.where(col(output_column) < first + start)
    )
