"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents."""

from pyspark.sql import DataFrame, SparkSession

from sitesift.llm import stages
from sitesift.scaling import loop_state, materialize_table
from sitesift.sources.tables import repartition_scan, table_path

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("minhash_near_dedup", stages.keep_one_of_each_group),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("secret_scans", stages.redact_secrets),
    ("sentencepiece_encoding", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Intermediate results are checkpointed to Parquet in shared scratch storage, so losing an
    executor only requires recomputing part of one stage. Each checkpoint is deleted once the
    next one is written.
    """
    path = table_path(sf_dir, "documents")
    docs = repartition_scan(spark.read.parquet(path), path)
    *initial_stages, last_cleaning_stage, encode = (stage for _, stage in STAGES)
    with loop_state() as checkpoint:
        for stage in initial_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        cleaned_docs = materialize_table(last_cleaning_stage(spark, docs, sf_dir))
    return encode(spark, cleaned_docs, sf_dir)
