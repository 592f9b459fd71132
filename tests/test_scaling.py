import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, nullif, row_number, spark_partition_id, when

from sitesift.operators.chains import resolve_chains
from sitesift.operators.numbering import number_rows, slice_groups
from sitesift.operators.top import top_k_per_group
from sitesift.scaling import BROADCAST_BYTES_SETTING, lookup_join, loop_state, measure
from tests.helpers import (
    force_large_table_plans,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    settings,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with skewed values and one hot key covering half of the rows."""
    key = when(col("id") % 2 == 0, "hot").otherwise((col("id") % 41).cast("string"))
    return spark.range(2_000).select(
        key.alias("key"), (col("id") ** 5).cast("long").alias("value")
    )


def test_number_rows_matches_row_number_window(skewed):
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(
        number_rows(skewed, "key", ["value"], "n"), collect_rows(expected_df)
    )
    limited_df = number_rows(skewed, "key", ["value"], "n", first=600)
    assert_same_rows(limited_df, collect_rows(expected_df.where("n <= 600")))


def test_number_rows_handles_slices_exceeding_step_limit(spark, skewed, monkeypatch):
    single_step_rows = collect_rows(number_rows(skewed, "key", ["value"], "n"))
    monkeypatch.setattr("sitesift.operators.numbering._SLICES_PER_STEP", 4)
    with settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        assert_same_rows(number_rows(skewed, "key", ["value"], "n"), single_step_rows)
        slice_sizes = Counter(
            collect_rows(slice_groups(skewed, "key", ["value"]).drop("value"))
        )
    assert max(slice_sizes.values()) < 100


def test_skewed_group_is_split_into_slices(skewed):
    slice_sizes = Counter(
        collect_rows(slice_groups(skewed, "key", ["value"]).drop("value"))
    )
    assert max(slice_sizes.values()) < 700


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = skewed.withColumn("key", nullif("key", lit("7")))
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4)], "key string, n int"
    )
    with force_large_table_plans(spark):
        assert_same_rows(
            lookup_join(df, lookup, ["key"], how),
            collect_rows(df.join(lookup, "key", how)),
        )


def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, no_coalesce_conf), force_large_table_plans(
        spark, rows_per_task=50
    ):
        joined = lookup_join(skewed, skewed.select("key").distinct(), ["key"])
        assert (
            max(Counter(collect_rows(joined.select(spark_partition_id()))).values())
            < 500
        )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    wide_lookup = measure(
        spark.range(3).selectExpr("'hot' AS key", "array(repeat('x', 400)) AS x")
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        assert "SortMergeJoin" not in get_executed_plan(
            lookup_join(skewed, wide_lookup, ["key"])
        )
        assert not wide_lookup.view(lambda df: df.union(df), growth=2).small
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert "SortMergeJoin" in get_executed_plan(
            lookup_join(skewed, wide_lookup, ["key"])
        )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, skewed):
    native_top_k = top_k_per_group(skewed, ["key"], ["value"], 5)
    assert "Partial" in get_executed_plan(native_top_k)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert_same_rows(
            top_k_per_group(skewed, ["key"], ["value"], 5), collect_rows(native_top_k)
        )


def test_loop_state_retains_only_latest_checkpoint(spark):
    def any_file_exists(files):
        return any(Path(urlparse(file).path).exists() for file in files)

    with loop_state() as checkpoint:
        first = checkpoint(spark.range(3))
        second = checkpoint(first.union(first))
        assert second.count() == 6 and not any_file_exists(first.inputFiles())
    assert not any_file_exists(second.inputFiles())


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    nodes = random.Random(1).sample(range(1_000), 300)
    cyclic_edges = [(-1, -2), (-2, -3), (-3, -2), (-4, -4)]
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), *cyclic_edges], "node int, next int"
    )
    expected_resolved = [
        (node, nodes[-1], hops) for hops, node in enumerate(reversed(nodes[:-1]), 1)
    ]
    assert_same_rows(
        resolve_chains(edges),
        expected_resolved + [(node, None, None) for node, _ in cyclic_edges],
    )
