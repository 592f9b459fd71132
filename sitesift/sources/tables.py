"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitesift.sources.files import HadoopFileSystem, escape_glob

SCHEMAS = {
    "start_sites": "site string",
    "robots_files": "host string, robots_txt string",
    "fetches": (
        "fetch_id bigint, fetched_at timestamp, url string, status int, content_type string, "
        "redirect_to string, html binary"
    ),
    "record_files": "path string, modified_at timestamp, content binary",
    "page_records": "doc_id bigint, host string, url string, title string, body string",
    "page_links": "src_url string, src_host string, dst_url string, dst_host string",
    "recrawl_records": (
        "change_id bigint, crawled_at timestamp, doc_id bigint, gone boolean, host string, "
        "url string, title string, body string"
    ),
    "saved_queries": "query_id bigint, text string",
    "typed_queries": "query_id bigint, text string",
    "query_clauses": (
        "clause_id bigint, search_id bigint, parent_id bigint, occur string, kind string, "
        "field string, text string, terms array<string>, slop int, lo string, hi string, "
        "lo_inc boolean, hi_inc boolean, boost double"
    ),
    "search_requests": "request_id bigint, received_at timestamp, raw_query string, latency_ms int",
    "result_ratings": (
        "rating_id bigint, rated_at timestamp, query_id bigint, doc_id bigint, grade int"
    ),
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, source string",
    "benchmark": "item_id bigint, text string",
}

# Spark's defaults for reading and writing Parquet.
_MIN_SPLIT_BYTES = 4 << 20
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the input ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, path: str, table: str, spread: bool = False
) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema declared for ``table``.

    Raises ``ValueError`` if a declared column is missing. Set ``spread`` when expensive per-row
    processing follows; see ``repartition_scan``.
    """
    df = spark.read.schema(_validate_schema(spark, path, table)).parquet(path)
    return repartition_scan(df, path) if spread else df


def load_table(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with ``read_table``."""
    return read_table(spark, table_path(data_dir, table), table, spread)


def repartition_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` by its first column if scanning ``path`` would use at most half the cores.

    This applies to small tables and files with few row groups. Otherwise, ``df`` is returned
    unchanged.
    """
    spark = df.sparkSession
    hadoop_fs = HadoopFileSystem(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    n_files, n_bytes = hadoop_fs.count_and_size(path)
    if hadoop_fs.is_file(path):
        n_tasks = min(hadoop_fs.row_groups(path), 1 + n_bytes // _MIN_SPLIT_BYTES)
    else:
        n_tasks = max(n_files, n_bytes // _ROW_GROUP_BYTES)
    return df if 2 * n_tasks > n_cores else df.repartition(n_cores, df.columns[0])


def stream_table(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet file or landing folder at ``path`` as a stream."""
    hadoop_fs = HadoopFileSystem(spark, path)
    schema = (
        _validate_schema(spark, path, table)
        if hadoop_fs.names(path)
        else SCHEMAS[table]
    )
    if hadoop_fs.is_file(path):
        # The file source requires a folder or a glob, so build a glob matching only this file.
        folder, name = escape_glob(hadoop_fs.qualified(path)).rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def compute_fingerprints(spark: SparkSession, *paths: str) -> list[str]:
    """Return fingerprints for detecting whether input tables changed since a stage read them."""
    return [HadoopFileSystem(spark, path).fingerprint(path) for path in paths]


def _validate_schema(spark: SparkSession, path: str, table: str) -> StructType:
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    actual_cols = set(spark.read.parquet(path).columns)
    missing_cols = [name for name in expected_schema.names if name not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"{path} is not a {table} table: it lacks {', '.join(missing_cols)}"
        )
    return expected_schema
