"""Load tokenizer definitions. Contents are shipped to tasks, so executors need no file access."""

import os

from pyspark.sql import SparkSession

from sitesift.sources.files import HadoopFileSystem


def get_tokenizer_path(name: str) -> str:
    """Return the URI of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    base_dir = os.environ["TOKENIZER_DIR"]
    return (
        f"{base_dir}/{name}"
        if "://" in base_dir
        else f"file://{os.path.abspath(base_dir)}/{name}"
    )


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    return HadoopFileSystem(spark, path).read_bytes(path)
