"""Incremental indexing of record files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sitesift.operators import records
from sitesift.plans.indexing import update_index
from sitesift.session import run_concurrently
from sitesift.sources.store import Draft, Store
from sitesift.streaming.runner import publish_batches


def stream_index(
    files: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Add valid files to the index and invalid files to ``quarantine``.

    No per-domain limit applies. Every version is a complete, searchable index. The domain report
    is stored as a table and only exported to a file when ``domain_report_path`` is called.
    """
    return publish_batches(files, store, _index_batch, trigger_interval)


def _index_batch(draft: Draft, files: DataFrame) -> None:
    files_with_ids = records.assign_doc_ids(files, taken=draft.read_if_present("docs"))
    validated_files = records.validate_records(files_with_ids)
    docs = records.decode_documents(records.valid_files(validated_files))
    rejected_files = records.rejected_files(validated_files)
    file_counts = records.count_files(validated_files, rejected_files)
    hosts = file_counts.select(col("domain").alias("host"))
    run_concurrently(
        draft.spark,
        lambda: update_index(draft, docs, listed=hosts, report=False),
        lambda: draft.append("quarantine", rejected_files),
        lambda: draft.accumulate(
            "file_counts", file_counts, ["domain"], records.sum_file_counts
        ),
    )
