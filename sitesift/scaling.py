"""Utilities for processing large tables with heavily skewed keys.

* ``materialize`` and ``materialize_table`` truncate lineage by writing to shared storage, so
  losing an executor only reruns its active tasks.
* ``lookup_join`` broadcasts a table if its measured size allows, and salts hot keys otherwise.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from sitesift.session import checkpoint_root, scratch_path, get_shuffle_partitions
from sitesift.sources.files import scratch_folder

BROADCAST_BYTES_SETTING = "spark.sitesift.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.sitesift.rowsPerTask"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 64 << 20, ROWS_PER_TASK_SETTING: 500_000}

_BYTES_PER_VALUE = 16


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def rows_per_task(df: DataFrame) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return _get_int_setting(df, ROWS_PER_TASK_SETTING)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def stable_hash(rows: DataFrame) -> Column:
    """Return a deterministic row hash for salting, so retried tasks partition rows identically.

    Excludes floating-point columns, whose last digits can depend on summation order, and maps,
    which Spark cannot hash.
    """
    non_float_dtypes = (
        column for column in rows.dtypes if column[1] not in ("double", "float")
    )
    return xxhash64(*(name for name, dtype in non_float_dtypes if "map<" not in dtype))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and save it as a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch space and read it back.

    Slightly more expensive than ``materialize``, but allows column pruning and gives the planner
    the actual size instead of an estimate, which would grow without bound in iterative jobs.
    """
    return _write_and_read(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize_table`` whose tables are deleted on context exit."""
    with ExitStack() as stack:

        def materialize_temp_table(df: DataFrame) -> DataFrame:
            path = stack.enter_context(scratch_folder(df.sparkSession, "table"))
            return _write_and_read(df, path)

        yield materialize_temp_table


@contextmanager
def loop_state() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize_table`` for loops that deletes the previous table after each write."""
    with ExitStack() as stack:

        def materialize_state(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                path = stack.enter_context(scratch_folder(df.sparkSession, "state"))
                return _write_and_read(df, path)

        yield materialize_state


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A materialized table with a known upper bound on its size."""

    rows: DataFrame
    max_bytes: int
    metrics: dict

    @property
    def small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.max_bytes <= _get_int_setting(self.rows, BROADCAST_BYTES_SETTING)

    @property
    def empty(self) -> bool:
        return self.max_bytes == 0

    def view(
        self, transform: Callable[[DataFrame], DataFrame], growth: int = 1
    ) -> "Measured":
        """Apply ``transform``, whose output must be at most ``growth`` times the input size."""
        return Measured(transform(self.rows), self.max_bytes * growth, self.metrics)

    def ids(self, column: str) -> "Measured":
        """Select one fixed-width column, which may be broadcastable even if the table is not."""
        n_bytes = min(self.max_bytes, _BYTES_PER_VALUE * self.metrics["n_rows"])
        return Measured(self.rows.select(column), n_bytes, self.metrics)

    def gathered(self) -> "Measured":
        """Coalesce a small table to one partition so aggregations and windows avoid a shuffle."""
        return self.view(lambda rows: rows.coalesce(1)) if self.small else self

    def where(self, condition: Column | str) -> "Measured":
        return self.view(lambda rows: rows.where(condition))

    def select(self, *columns: Column | str) -> "Measured":
        return self.view(lambda rows: rows.select(*columns))


def measure(df: DataFrame, **metrics: Column) -> Measured:
    """Materialize ``df``, collecting its size, ``n_rows`` and ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        coalesce(F.sum(estimate_row_bytes(df)), lit(0)).alias("n_bytes"),
        expr("count(*) AS n_rows"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    rows = materialize(observed_df)
    observed_metrics = observation.get
    return Measured(rows, observed_metrics["n_bytes"], observed_metrics)


def ensure_measured(table: DataFrame | Measured) -> Measured:
    """Call ``measure`` on a table unless it is already measured."""
    return table if isinstance(table, Measured) else measure(table)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates the size in bytes of each row of ``df``."""
    payloads = filter(None, map(_build_payload_sql, df.schema))
    sizes = [f"coalesce(octet_length({payload}), 0)" for payload in payloads]
    return expr(" + ".join([f"{_BYTES_PER_VALUE * len(df.columns)}L", *sizes]))


def _build_payload_sql(field: StructField) -> str | None:
    """Return SQL for a value whose length approximates a variable-width field's size, or None."""
    if isinstance(field.dataType, ArrayType | StructType):
        return f"to_json(`{field.name}`)"
    return (
        f"`{field.name}`"
        if isinstance(field.dataType, StringType | BinaryType)
        else None
    )


def collect_if_small(df: DataFrame, limit: int) -> list | None:
    """Collect a single-column DataFrame's values, or return None if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    return [row[0] for row in rows] if len(rows) <= limit else None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Equi-join potentially skewed ``rows`` with ``lookup``, using a broadcast or salted join.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``lookup`` is too large
    to broadcast, finding the hot keys takes an extra scan of ``rows``, unless ``sizes`` provides
    a precomputed ``count`` per join key.
    """
    lookup = ensure_measured(lookup)
    if lookup.small:
        return rows.join(broadcast(lookup.rows), list(on), how)
    hot_keys = _find_hot_keys(
        rows.groupBy(*on).count() if sizes is None else sizes, on, lookup.rows
    )
    return _salted_join(rows, lookup.rows, on, how, hot_keys)


def unskewed_lookup_join(
    rows: DataFrame, lookup: DataFrame | Measured, join_key: str | list[str], how: str
) -> DataFrame:
    """Join like ``lookup_join`` without skew handling, so ``rows`` is only ever scanned once."""
    lookup = ensure_measured(lookup)
    return rows.join(
        broadcast(lookup.rows) if lookup.small else lookup.rows, join_key, how
    )


def _find_hot_keys(sizes: DataFrame, on: Sequence[str], lookup: DataFrame) -> DataFrame:
    """Return the keys whose join output exceeds ``rows_per_task``, with a salt count for each.

    The result is limited to the top N keys, where N is the number of shuffle partitions, since
    any key larger than an average partition must be among them.
    """
    n_partitions = get_shuffle_partitions(sizes.sparkSession)
    left_counts = sizes.select(*on, col("count").alias("_left"))
    right_counts = lookup.groupBy(*on).agg(count("*").alias("_right"))
    output_rows = col("_left").cast("double") * coalesce("_right", lit(1))
    return materialize(
        left_counts.join(right_counts, list(on), "left")
        .select(*on, ceil(output_rows / rows_per_task(sizes)).alias("_tasks"))
        .where(col("_tasks") > 1)
        .orderBy(desc("_tasks"))
        .limit(n_partitions)
        .select(
            struct(*on).alias("_key"),
            least("_tasks", lit(n_partitions)).alias("_salts"),
        )
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Join by salting each hot key's rows and replicating its lookup rows for every salt."""

    def with_salt_counts(df: DataFrame) -> DataFrame:
        # Struct comparison treats null fields as equal, so null join keys are salted too.
        return df.withColumn("_key", struct(*on)).join(
            broadcast(hot_keys), "_key", "left"
        )

    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(stable_hash(rows), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    left = with_salt_counts(rows).select(*rows.columns, row_salt.alias("_salt"))
    right = with_salt_counts(lookup).select(*lookup.columns, all_salts.alias("_salt"))
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")
