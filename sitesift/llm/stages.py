"""Pipeline stages from raw documents to training tokens. Each takes ``(spark, docs, data_dir)``.

``docs`` must have ``doc_id`` and ``text``, and ``data_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage except the last preserves the columns of ``docs`` regardless of
their names. Empty input gives empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from sitesift.llm.decontamination import find_benchmark_items
from sitesift.llm.labels import training_labels
from sitesift.llm.near_duplicates import drop_near_duplicates
from sitesift.llm.piece_sampling import sample_segmentations
from sitesift.llm.quality_voting import fit_quality_model, score_quality
from sitesift.llm.secret_scan import learn_identifiers, mask_secrets
from sitesift.llm.tokenizer_files import get_tokenizer_path
from sitesift.sources.tables import load_table, table_path

PIECE_MODEL = "piece_bpe_32k.model"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training split of the quality labels."""
    return training_labels(spark.read.parquet(table_path(data_dir, "labels")))


def _preserve_extra_columns(stage: Stage) -> Stage:
    """Wrap a stage to rename extra columns while it runs, so that it cannot overwrite them."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        core_cols = ("doc_id", "text", "n_chars")
        aliases = [
            name if name in core_cols else f"aside_{i}"
            for i, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), data_dir)
            .select(aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_extra_columns
def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the neighbour-vote quality model, including null or blank ones."""
    model = fit_quality_model(docs, load_quality_labels(spark, data_dir))
    return score_quality(docs, model).where("predicted = 1")


@_preserve_extra_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate, keeping the lowest id per near-duplicate group and one copy of repeated rows.

    Texts without words are never treated as duplicates. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


@_preserve_extra_columns
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return find_benchmark_items(docs, load_table(spark, data_dir, "benchmark")).where(
        "NOT contaminated"
    )


@_preserve_extra_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask every secret value and update ``n_chars`` if the column exists.

    All rows are kept, and rows without secrets are unchanged.
    """
    masked_df = mask_secrets(docs, learn_identifiers(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    updated_n_chars = when(col("masked"), n_chars).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", updated_n_chars)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample SentencePiece segmentations of each text. See ``sample_segmentations`` for output."""
    return sample_segmentations(docs, get_tokenizer_path(PIECE_MODEL))
