"""Test helpers for writing small tables and comparing results."""

import json
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesift.scaling import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from sitesift.sources.tables import SCHEMAS


def write_table(path, table, rows):
    """Write tuples or dicts to Parquet with the schema of ``table``. Missing keys become nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. Rows are aligned by their non-float columns."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = [tuple(row) for row in expected]
    float_cols = {
        n
        for row in actual + expected
        for n, v in enumerate(row)
        if isinstance(v, float)
    }

    def sort_key(row):
        return [
            (value is None, str(value))
            for n, value in enumerate(row)
            if n not in float_cols
        ]

    def values_match(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, abs_tol=tolerance)
        return a == b

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def force_large_table_plans(spark, rows_per_task=8):
    """Force large-table plans on small inputs: disable broadcasts and trigger hot-key handling."""
    return settings(
        spark, {BROADCAST_BYTES_SETTING: "0", ROWS_PER_TASK_SETTING: str(rows_per_task)}
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def stop_here(*args, **kwargs):
    """Raise ``InterruptedError``. Patch this over a job step to abort the job at that step."""
    raise InterruptedError
