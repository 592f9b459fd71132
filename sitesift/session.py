"""Spark session setup, shared scratch paths and parallelism helpers."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # IN filters with more terms or ids than this are pushed down only as a min/max range.
    # Pushdown nests one predicate per value, and a thousand of them overflow a task's stack.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
    # One micro-batch can generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each stream recompiles its code and starts new Python workers, and tasks
    # that compile code query the driver for every class name they try to resolve.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the plan for its listeners at each AQE step, and this mode is the cheapest.
    "spark.sql.ui.explainMode": "simple",
    # Long-running streams would otherwise keep the checkpoints of every finished batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # URLs and request ids are never evicted from streaming state, so it must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName("sitesift").config(map=merged).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session may leave the setting out and gets a temporary folder. A cluster must name
    a folder that all its machines share.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="sitesift-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
