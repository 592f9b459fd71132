"""Queries that apply each corpus operator to a full table. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size, unhex

from sitesift.llm import personal_data, secret_scan
from sitesift.llm.decontamination import find_benchmark_items
from sitesift.llm.host_reputation import score_hosts
from sitesift.llm.labels import is_held_out
from sitesift.llm.near_duplicates import find_near_duplicates
from sitesift.llm.quality_rules import (
    add_statistics,
    apply_quality_rules,
    learn_quality_rules,
)
from sitesift.llm.quality_voting import fit_quality_model, score_quality
from sitesift.llm.sharding import assign_shards, exact_duplicate_links
from sitesift.llm.spans import span_report
from sitesift.llm.stages import encode_pieces, load_quality_labels
from sitesift.llm.token_counts import count_tokens
from sitesift.llm.tokenizer_files import get_tokenizer_path
from sitesift.llm.url_filter import content_quality_label, classify_urls
from sitesift.llm.warc_files import read_records
from sitesift.scaling import materialize_table
from sitesift.session import scratch_path
from sitesift.sources.tables import load_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document: emails, IPs, card and phone numbers, even if obfuscated."""
    spans_df = personal_data.find_personal_data(_load_documents(spark, data_dir))
    return span_report(spans_df, personal_data.PII_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality by a vote of labelled neighbours and flag held-out documents."""
    docs = _load_documents(spark, data_dir)
    scored_df = score_quality(
        docs, fit_quality_model(docs, load_quality_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans per document, detected by known patterns or low compressibility."""
    docs = _load_documents(spark, data_dir)
    spans_df = secret_scan.find_secrets(docs, secret_scan.learn_identifiers(docs))
    return span_report(spans_df, secret_scan.PATTERN_KINDS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark item count and matches with edits."""
    matches_df = find_benchmark_items(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    n_items = size("matches").cast("long").alias("n_items")
    return matches_df.select("doc_id", "contaminated", n_items, "matches")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 size-balanced shards, co-locating duplicates."""
    content = coalesce("text", lit("")).cast("binary")
    docs = materialize_table(
        load_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(content).cast("long") + 1).alias("size"),
            crc32(content).alias("text_crc32"),
            unhex(sha2(content, 256)).alias("digest"),
        )
    )
    return assign_shards(docs.drop("digest"), exact_duplicate_links(docs)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned rules."""
    stats_df = materialize_table(
        add_statistics(_load_documents(spark, data_dir)).drop("text")
    )
    rules = learn_quality_rules(stats_df, load_quality_labels(spark, data_dir))
    return apply_quality_rules(stats_df, rules)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over ``TOKEN_LIMIT`` tokens."""
    counts_df = count_tokens(
        _load_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using four-word shingles and flag the documents to keep."""
    return find_near_duplicates(_load_documents(spark, data_dir), shingle_words=4)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with their inclusion scores."""
    return encode_pieces(spark, _load_documents(spark, data_dir), data_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to host reputation."""
    pages_df = load_table(spark, data_dir, "pages", spread=True)
    reputations = score_hosts(
        pages_df.select("url", content_quality_label("html").alias("good"))
    )
    return classify_urls(
        pages_df.select("page_id", "url"), reputations, URL_RULES
    ).drop("url")
