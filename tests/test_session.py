from unittest.mock import Mock

import pytest

from sitesift.session import checkpoint_root, run_concurrently, scratch_path


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///scratch")
    checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(make_session("yarn", None))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "table")
    second = scratch_path(spark, "table")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
