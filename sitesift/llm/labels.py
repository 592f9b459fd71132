"""Holdout split and training label selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32

N_FOLDS = 4
HELD_OUT_FOLD = 2


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout fold reserved for model evaluation."""
    return crc32(col(doc_id).cast("string").cast("binary")) % N_FOLDS == HELD_OUT_FOLD


def training_labels(labels: DataFrame, column: str = "quality") -> DataFrame:
    """Return one ``doc_id, label`` row for each labelled document that is not held out.

    Rows with a null id or a label other than 0 or 1 are ignored. Multiple labels for a document
    are resolved by majority vote, with ties resolved to 1.
    """
    train_df = labels.where(~is_held_out() & col(column).isin(0, 1))
    return train_df.groupBy("doc_id").agg(
        (avg(column) >= 0.5).cast("int").alias("label")
    )
