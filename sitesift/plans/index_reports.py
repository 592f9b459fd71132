"""Reports computed from the tables of a published index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from sitesift.operators.postings import FIELDS
from sitesift.sources.store import Snapshot


def domain_summary(snapshot: Snapshot) -> DataFrame:
    """Summarize indexed and rejected content per domain, for an index built from record files."""
    metrics = {f"{f}_tokens": when(col("field") == f, col("tf")) for f in FIELDS}
    metrics["n_postings"] = lit(1)
    sums = [F.sum(name).alias(name) for name in metrics]
    per_doc = (
        snapshot.read("postings").withColumns(metrics).groupBy("doc_id").agg(*sums)
    )
    domains = snapshot.read("docs").selectExpr("doc_id", "host AS domain")
    per_domain = per_doc.join(domains, "doc_id").groupBy("domain").agg(*sums)
    return (
        snapshot.read("domain_stats")
        .join(per_domain, "domain", "left")
        .join(snapshot.read("file_counts"), "domain", "left")
        .fillna(0)
        .select("domain", "n_files", "n_rejected", "pages_indexed", *metrics)
    )


def field_summary(snapshot: Snapshot) -> DataFrame:
    """Return per-field size statistics for an index version, with an ``is_current`` flag."""
    terms = (
        snapshot.read("term_stats").groupBy("field").agg(count("*").alias("n_terms"))
    )
    postings = (
        snapshot.read("postings").groupBy("field").agg(count("*").alias("n_postings"))
    )
    stats = snapshot.read("field_stats").join(
        terms.join(postings, "field"), "field", "left"
    )
    return stats.fillna(0).select(
        lit(snapshot.version).alias("version"),
        "field",
        "n_docs",
        "total_tokens",
        "n_terms",
        "n_postings",
        lit(snapshot.version == snapshot.store.current_version()).alias("is_current"),
    )


def dictionary_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the terms whose ``df`` or ``total_tf`` differs between two versions (0 if absent)."""

    def read_term_stats(snapshot: Snapshot, suffix: str) -> DataFrame:
        renames = {name: f"{name}_{suffix}" for name in ("df", "total_tf")}
        return snapshot.read("term_stats").withColumnsRenamed(renames)

    return (
        read_term_stats(before, "before")
        .join(read_term_stats(after, "after"), ["field", "term"], "full")
        .fillna(0)
        .where("df_before != df_after OR total_tf_before != total_tf_after")
        .select(
            "field",
            "term",
            "df_before",
            "df_after",
            "total_tf_before",
            "total_tf_after",
        )
    )
