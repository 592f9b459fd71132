"""Shared streaming helpers: publishing one store version per micro-batch, and deduplication.

The checkpoint is kept in the store, and each version records the last batch ID it includes. A
batch replayed after a restart is therefore either published for the first time or skipped.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from sitesift.sources.files import HadoopFileSystem, scratch_folder
from sitesift.sources.store import Draft, Store
from sitesift.sources.tables import repartition_scan

# Batches below this size per core are repartitioned, as their file sizes may be heavily skewed.
_SMALL_BATCH_BYTES = 4 << 20


def publish_batches(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the store exactly once.

    By default, the query stops after processing the available data. With a ``trigger_interval``
    such as ``"5 minutes"``, it keeps polling for new data.
    """
    spark = store.spark
    checkpoint = f"{store.root}/checkpoint"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.amend()
        stream_id = json.loads(store.files.read_text(f"{checkpoint}/metadata"))["id"]
        if draft.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{checkpoint} is not the one that has fed its store so far"
            )
        with scratch_folder(spark, "batch") as staging_dir:
            # Evaluating the batch updates streaming state, so do it exactly once, even on replay.
            batch_df.write.parquet(staging_dir)
            if batch_id > draft.notes.get("batch_id", -1):
                apply_batch(
                    draft,
                    _repartition_batch(
                        spark.read.schema(batch_df.schema).parquet(staging_dir),
                        staging_dir,
                    ),
                )
                draft.publish(stream_id=stream_id, batch_id=batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(publish_batch)
        .start()
    )


def _repartition_batch(df: DataFrame, path: str) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        HadoopFileSystem(df.sparkSession, path).size(path)
        < num_cores * _SMALL_BATCH_BYTES
    ):
        return df.repartition(num_cores, df.columns[0])
    return repartition_scan(df, path)


def deduplicate_stream(
    stream: DataFrame, key_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Emit each key only in the first micro-batch that contains it, with that batch's aggregates.

    State never expires, so duplicates are detected however late they arrive. This uses an
    aggregation because ``dropDuplicates`` would shuffle every row of a hot key to one task.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
    timestamped_df = stream.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        timestamped_df.groupBy(key_cols)
        .agg(is_new, *aggregates)
        .where("is_new")
        .drop("is_new")
    )
