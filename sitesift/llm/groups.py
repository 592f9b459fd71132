"""Skew-resistant group operations for tables in which one key may hold many of the rows.

None of them broadcasts or collects data. Rows are salted and pre-aggregated by key and salt, so
only the partial aggregates of a hot key are shuffled to a single task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesift.llm.columns import map_batches
from sitesift.session import get_shuffle_partitions

Aggregate = tuple[Callable[[Column | str], Column], Column | str]

_ROWS_PER_BATCH = 10_000


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(4 * n_partitions)))


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Aggregate
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null ``key`` are dropped.

    Each aggregate is ``(F.min | F.max | F.sum, value)``. ``salt_by`` is a column that varies within
    a group. ``rows`` is scanned twice.
    """
    salted = _add_salt(rows, salt_by)
    group_window = Window.partitionBy(key)
    partial = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    merged = partial.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(merged, [key, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup table with about one row per key.

    ``how`` is ``inner`` or ``left``. Each ``lookup`` row is replicated only for the salts that
    occur with its key. ``rows`` is scanned twice.
    """
    salted = _add_salt(rows, salt_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def hash_range_bucket(rows: DataFrame, hash_col: str) -> Column:
    """Bucket a 64-bit hash by its leading bits, preserving order, with a few buckets per task."""
    return shiftright(
        hash_col, 62 - get_shuffle_partitions(rows.sparkSession).bit_length()
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over each group's preceding rows, ordered by ``bucket, order_by``.

    ``bucket`` must be non-null, have low cardinality and split each group evenly.
    ``rows`` is scanned twice.
    """
    bucketed = rows.withColumns({"_stripe": bucket, "_value": value})
    keys = [*group_by, "_stripe"]

    def sum_preceding(column: str, window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    bucket_offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum("_value").alias("_sum"))
        .select(
            *keys,
            sum_preceding(
                "_sum", Window.partitionBy(*group_by).orderBy("_stripe")
            ).alias("_start"),
        )
    )
    total = col("_start") + sum_preceding(
        "_value", Window.partitionBy(*keys).orderBy(*order_by)
    )
    return bucketed.join(bucket_offsets, keys).select(
        *rows.columns, total.alias(output_col)
    )


def map_groups(
    rows: DataFrame,
    key: str,
    process: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``process`` to each group, like ``applyInArrow`` but optimized for many small groups.

    Groups are sent to Python in shared batches. ``key`` must be a non-null long column, and the
    caller must bound the group size. ``process`` returns one numpy array per column of ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def concat_results(results: list) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(parts) for parts in zip(*results)], arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for group in _rebatch_by_key(batches, key):
            results.append(process(group))
            n_rows += 1 + len(results[-1][0])
            if n_rows >= _ROWS_PER_BATCH:
                yield concat_results(results)
                results, n_rows = [], 0
        if results:
            yield concat_results(results)

    partitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key)
    return map_batches(partitioned, process_partition, schema)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    parts, current_key = [], None
    for batch in batches:
        keys, starts, sizes = np.unique(
            batch[key].to_numpy(), return_index=True, return_counts=True
        )
        for group_key, start, size in zip(
            keys.tolist(), starts.tolist(), sizes.tolist()
        ):
            if parts and group_key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch.slice(start, size))
            current_key = group_key
    if parts:
        yield pa.concat_batches(parts)
