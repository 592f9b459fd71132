"""Helpers for adding computed columns to a DataFrame of documents."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesift.functions.expressions import expand_struct
from sitesift.llm.arrays import text_slices


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "w" * (1 + max(map(len, df.columns)))


def columns_except(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Return the columns of ``df`` keyed by name, excluding ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    remaining = (name for name in df.columns if name.lower() not in excluded)
    return {name: col(f"`{name.replace('`', '``')}`") for name in remaining}


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Expand an expensive struct with fields ``names`` into columns, replacing any of the same name."""
    return df.select(*columns_except(df, names).values(), expand_struct(struct))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing freed memory to the OS after each task.

    Python workers are reused across tasks. A worker would otherwise retain the peak memory of
    every operator it has run, twice over, since Arrow and NumPy use separate allocators.
    """

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return df.mapInArrow(run_and_release, schema)


def annotate(
    df: DataFrame,
    compute_columns: Callable[[pa.Array], Sequence],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to each document's full text.

    ``compute_columns`` receives a few megabytes of texts at a time, with nulls replaced by empty
    strings, and returns one array or list per column. Existing columns with the same names are
    replaced. No shuffle is required. Entire rows pass through Python because a scalar UDF would
    make the JVM buffer them on its heap.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = columns_except(df, added_schema.names)
    arrow_types = to_arrow_schema(added_schema).types
    # Column names that need quoting cannot be passed to Python, so alias the columns by position.
    aliased_df = df.select(
        *(column.alias(f"_{n}") for n, column in enumerate(passthrough_cols.values()))
    )
    text_idx = [name.lower() for name in passthrough_cols].index(text_col.lower())
    names = aliased_df.columns + added_schema.names

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in text_slices(batch.column(text_idx)):
                columns = map(pa.array, compute_columns(texts), arrow_types)
                yield pa.record_batch([*batch[row_slice].columns, *columns], names)

    annotated_df = map_batches(
        aliased_df, annotate_batches, StructType([*aliased_df.schema, *added_schema])
    )
    return annotated_df.toDF(*passthrough_cols, *added_schema.names)
