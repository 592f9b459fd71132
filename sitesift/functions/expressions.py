"""Helpers that keep large expressions cheap to build and to evaluate."""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, wraps

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, expr, inline_outer, lit, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into one column per field.

    Unlike ``struct.*``, this blocks predicate pushdown on those columns, which would otherwise
    duplicate the expression in each filter.
    """
    return inline_outer(array(struct))


def evaluate_once(value: Column, name: str) -> Column:
    """Select an expensive expression as ``name``, using ``expand_struct`` to evaluate it once."""
    return expand_struct(F.struct(value.alias(name)))


def built_once(build: Callable[[], Column]) -> Callable[[], Column]:
    """Cache an expression per SparkContext, since building it can take thousands of JVM calls."""
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached_build(SparkSession.active().sparkContext))


def batch_udf(func: Callable[..., list], result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps Arrow arrays to a list of Python values."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*columns), arrow_type)

    return arrow_udf(evaluate_batch, spark_type)


def is_in_values(column: str, values: Iterable[int | str]) -> Column:
    """Build an ``isin`` predicate for a long list in one JVM call instead of several per value."""
    literals = ", ".join(map(_to_sql_literal, values))
    return expr(f"`{column}` IN ({literals})" if literals else "false")


def is_in_any_range(
    column: str, ranges: Iterable[tuple[str | None, str | None]]
) -> Column:
    """Check whether a string is in any of ``ranges``. Bounds are inclusive; None is unbounded."""

    def compare(operator: str, bound: str | None) -> str:
        return (
            "true"
            if bound is None
            else f"`{column}` {operator} {_to_sql_literal(bound)}"
        )

    predicates = (
        f"{compare('>=', lower)} AND {compare('<=', upper)}" for lower, upper in ranges
    )
    return expr(" OR ".join(predicates) or "false")


def count_at_most(column: str, sorted_values: Sequence[str]) -> Column:
    """Count the ``sorted_values`` that are <= ``column`` by binary search. Return 0 for null."""
    if not sorted_values:
        return lit(0)
    literals = ", ".join(map(_to_sql_literal, sorted_values))
    steps = ", ".join(
        str(1 << n) for n in reversed(range(len(sorted_values).bit_length()))
    )
    step_expr = f"if(get(array({literals}), n + step - 1) <= `{column}`, n + step, n)"
    return expr(f"coalesce(aggregate(array({steps}), 0, (n, step) -> {step_expr}), 0)")


def _to_sql_literal(value: int | str) -> str:
    """Format a SQL literal. Strings come from user queries, so hex-encode to avoid escaping."""
    return (
        f"string(x'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
    )
