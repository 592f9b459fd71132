"""Read and write the front end's pages-per-domain report, a single file with a JSON array."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from sitesift.operators.numbering import number_rows
from sitesift.scaling import materialize, measure
from sitesift.sources.files import HadoopFileSystem, scratch_folder

_REPORT_SCHEMA = "array<struct<domain: string, pages_indexed: bigint>>"


def write_domain_report(stats: DataFrame, path: str) -> None:
    """Write ``domain, pages_indexed`` rows sorted by domain, replacing the file atomically.

    Executors sort and serialize the entries, and the driver only concatenates the part files.
    Writing one entry per line allows the array to be read back in parallel.
    """
    spark = stats.sparkSession
    entries = measure(stats.select("domain", "pages_indexed"), first=F.min("domain"))
    separator = when(col("domain") != lit(entries.metrics["first"]), ",").otherwise("")
    lines = entries.rows.orderBy("domain").select(
        concat(separator, to_json(struct("*")))
    )
    with scratch_folder(spark, "report") as staging_dir:
        lines.write.text(staging_dir, compression="none")
        # Part files are named part-<number>-<job>.
        part_names = sorted(
            HadoopFileSystem(spark, staging_dir).names(staging_dir),
            key=lambda name: int(name.split("-")[1]),
        )
        part_paths = [f"{staging_dir}/{name}" for name in part_names]
        HadoopFileSystem(spark, path).write_whole(
            path, [b"[\n", *part_paths, b"]\n"], replace=True
        )


def read_domain_report(spark: SparkSession, path: str) -> DataFrame:
    """Read ``domain, place, pages_indexed``. Warn and return no rows if the report is missing."""
    if not HadoopFileSystem(spark, path).exists(path):
        warnings.warn(f"there is no domain report at {path}", stacklevel=2)
        return spark.createDataFrame(
            [], "domain string, place bigint, pages_indexed bigint"
        )
    # Entries never span lines: a line has none, one (as written here), or the entire array.
    json_array = concat(lit("["), btrim("value", lit("[], \t")), lit("]"))
    parsed = from_json(json_array, _REPORT_SCHEMA, {"mode": "FAILFAST"})
    entries = spark.read.text(path).select(
        "_metadata.file_name", "_metadata.file_block_start", inline(parsed)
    )
    entries = materialize(entries.withColumn("seen", monotonically_increasing_id()))
    numbered_df = number_rows(
        entries, "file_name", ["file_block_start", "seen"], "place", start=0
    )
    return numbered_df.select("domain", "place", "pages_indexed")
