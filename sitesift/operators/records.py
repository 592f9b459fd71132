"""Conversion between pages and record files, and enforcement of indexing limits.

A files DataFrame has the columns ``path`` (relative to the crawl directory) and ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    substring_index,
    when,
    xxhash64,
)

from sitesift.functions.records import (
    HEADER_BYTES,
    LENGTH_BYTES,
    encode_record,
    field_bytes,
    fits_header,
    header_lengths,
)
from sitesift.functions.text import truncate_bytes, null_to_empty, decode_utf8_or_null
from sitesift.limits import BODY_BYTES, MAX_PAGES_PER_DOMAIN, TITLE_BYTES
from sitesift.operators.numbering import number_rows
from sitesift.scaling import (
    Measured,
    unskewed_lookup_join,
    lookup_join,
    materialize,
    measure,
)

_MAX_ID_ATTEMPTS = 4


def validate_records(files: DataFrame) -> DataFrame:
    """Validate files against their headers, adding ``domain, verdict, expected_size, actual_size``.

    The verdict is ``stray`` for a file that is not directly under a domain directory, and
    otherwise ``no_header``, ``wrong_size`` or ``valid``.
    """
    content = col("content")
    in_domain_dir = col("path").rlike(r"^[^/]+/[^/]+\z")
    actual_size = octet_length(content).cast("long")
    expected_size = HEADER_BYTES + sum(header_lengths(content).values())
    verdict = (
        when(~in_domain_dir, "stray")
        .when(actual_size < HEADER_BYTES, "no_header")
        .when(actual_size != expected_size, "wrong_size")
        .otherwise("valid")
    )
    return files.withColumns(
        {
            "domain": when(in_domain_dir, substring_index("path", "/", 1)),
            "verdict": verdict,
            "expected_size": when(
                in_domain_dir & (actual_size >= HEADER_BYTES), expected_size
            ),
            "actual_size": actual_size,
        }
    )


def valid_files(validated: DataFrame) -> DataFrame:
    """Return the files that passed ``validate_records``, with ``domain`` renamed to ``host``."""
    valid_df = validated.where(col("verdict") == "valid").withColumnRenamed(
        "domain", "host"
    )
    return valid_df.drop("verdict", "expected_size", "actual_size")


def rejected_files(validated: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their content and the verdict as ``reason``."""
    reason = col("verdict").alias("reason")
    rejected = validated.where(col("verdict") != "valid")
    return rejected.select(
        "path", "domain", reason, "expected_size", "actual_size", "content"
    )


def count_files(validated: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return ``domain, n_files, n_rejected``, excluding ``stray`` files, which have no domain."""
    counts = validated.selectExpr("domain", "1 AS n_files", "0 AS n_rejected")
    return sum_file_counts(
        counts.union(rejected.selectExpr("domain", "0", "1")).dropna()
    )


def last_indexed_paths(validated: DataFrame, max_pages: int) -> Measured | None:
    """Return ``host, last_path``: the last valid file within the limit of each oversized domain.

    Returns None if no domain has more than ``max_pages`` files. Oversized domains are identified
    from paths alone, so only their files need to be validated here.
    """
    if max_pages < 1:
        raise ValueError(f"max_pages must be at least 1, not {max_pages}")
    oversized = measure(
        validated.groupBy("domain").count().where(col("count") > max_pages)
    )
    if oversized.empty:
        return None
    valid_df = valid_files(
        lookup_join(validated.drop("content"), oversized, ["domain"], "left_semi")
    )
    ranked = limit_per_domain(
        materialize(valid_df.select("host", "path")), max_pages, order="path"
    )
    return measure(
        ranked.where(col("place") == max_pages).selectExpr("host", "path AS last_path")
    )


def sum_file_counts(counts: DataFrame) -> DataFrame:
    """Sum ``count_files`` rows by domain."""
    return counts.groupBy("domain").agg(
        *(F.sum(c).alias(c) for c in ("n_files", "n_rejected"))
    )


def assign_doc_ids(files: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Add a ``doc_id`` verified to be unique across ``files`` and the existing IDs in ``taken``.

    The ID is a hash of the path, so it is deterministic and avoids shuffling the content. A few
    hash collisions are expected among billions of files; colliding files are rehashed.
    """
    with_ids = files.withColumn("doc_id", xxhash64("path"))
    for _ in range(_MAX_ID_ATTEMPTS):
        ids = with_ids.select("doc_id")
        if taken is not None:
            ids = ids.unionByName(taken.select("doc_id"))
        id_counts = ids.groupBy("doc_id").agg(count("*").alias("n_uses"))
        collisions = measure(id_counts.where(col("n_uses") > 1))
        if collisions.empty:
            return with_ids
        rehashed_id = when(col("n_uses").isNotNull(), xxhash64("doc_id", "path"))
        flagged = unskewed_lookup_join(with_ids, collisions, "doc_id", "left")
        with_ids = flagged.select(
            *files.columns, coalesce(rehashed_id, "doc_id").alias("doc_id")
        )
    raise ValueError(
        "cannot give every file its own doc_id: some paths occur more than once"
    )


def _unpack_records(valid_df: DataFrame) -> DataFrame:
    """Replace ``content`` with the ``<field>_len`` columns and the three undecoded fields."""
    content = col("content")
    with_lengths = valid_df.withColumns(
        {f"{f}_len": n for f, n in header_lengths(content).items()}
    )
    lengths = {field: col(f"{field}_len") for field in LENGTH_BYTES}
    return with_lengths.withColumns(field_bytes(content, lengths)).drop("content")


def blank_invalid_utf8(df: DataFrame, columns: list[str]) -> DataFrame:
    """Decode binary columns. Invalid UTF-8 values become empty and are counted in ``n_blanked``."""
    decoded = df.withColumns(
        {column: decode_utf8_or_null(col(column)) for column in columns}
    )
    n_blanked = sum(col(column).isNull().cast("int") for column in columns)
    return decoded.withColumns(
        {"n_blanked": n_blanked} | {c: null_to_empty(c) for c in columns}
    )


def decode_records(valid_df: DataFrame) -> DataFrame:
    """Decode valid files into untruncated pages, with the header lengths and ``n_blanked``."""
    int_lengths = {name: col(name).cast("int") for name in ("url_len", "title_len")}
    return blank_invalid_utf8(
        _unpack_records(valid_df), list(LENGTH_BYTES)
    ).withColumns(int_lengths)


def decode_documents(
    valid_df: DataFrame, title_bytes: int = TITLE_BYTES, body_bytes: int = BODY_BYTES
) -> DataFrame:
    """Decode valid files that have a ``doc_id`` into documents for indexing.

    Fields are truncated before decoding, so invalid bytes beyond the limit are ignored.
    """
    return _unpack_records(valid_df).select(
        "doc_id",
        "host",
        null_to_empty(decode_utf8_or_null(col("url"))).alias("url"),
        truncate_bytes(col("title"), title_bytes).alias("title"),
        truncate_bytes(col("body"), body_bytes).alias("body"),
    )


def truncate_fields(
    pages: DataFrame,
    title_bytes: int = TITLE_BYTES,
    body_bytes: int = BODY_BYTES,
    on_split: str = "blank",
) -> DataFrame:
    """Truncate ``title`` and ``body`` to byte limits; see ``truncate_bytes`` for ``on_split``.

    Adds ``title_state`` and ``body_state`` (``whole``, ``cut`` or ``blanked``) and ``bytes_lost``.
    """
    truncated = {}
    states = {}
    bytes_lost = lit(0).cast("long")
    for field, limit in (("title", title_bytes), ("body", body_bytes)):
        text = null_to_empty(field)
        truncated[field] = truncate_bytes(text, limit, on_split)
        states[f"{field}_state"] = _truncation_state(text, truncated[field], limit)
        bytes_lost += octet_length(text) - octet_length(truncated[field])
    return pages.withColumns(truncated | states | {"bytes_lost": bytes_lost})


def _truncation_state(text: Column, truncated: Column, limit: int) -> Column:
    return (
        when(octet_length(text) <= limit, "whole")
        .when((truncated == "") & lit(limit > 0), "blanked")
        .otherwise("cut")
    )


def limit_per_domain(
    pages: DataFrame, max_pages: int = MAX_PAGES_PER_DOMAIN, order: str = "doc_id"
) -> DataFrame:
    """Return each host's first ``max_pages`` rows by ``order``, numbered from 1 in ``place``."""
    return number_rows(pages, "host", [order], "place", first=max_pages)


def number_pages(pages: DataFrame) -> DataFrame:
    """Number pages per host from 0, replacing null titles and bodies with empty strings.

    Returns ``doc_id, host, page_no, url, title, body``.
    """
    numbered = number_rows(pages, "host", ["doc_id"], "page_no", start=0)
    text_columns = (null_to_empty(field).alias(field) for field in ("title", "body"))
    return numbered.select("doc_id", "host", "page_no", "url", *text_columns)


def encode_records(numbered_pages: DataFrame) -> DataFrame:
    """Encode numbered pages as record files: ``doc_id, path, n_bytes, content``.

    Skips the pages reported by ``find_unencodable_pages``.
    """
    path = concat("host", lit("/"), "page_no", lit(".rec"))
    files = numbered_pages.where(fits_header("url") & fits_header("title")).select(
        "doc_id", path.alias("path"), encode_record().alias("content")
    )
    n_bytes = octet_length("content").cast("long")
    return files.select("doc_id", "path", n_bytes.alias("n_bytes"), "content")


def find_unencodable_pages(pages: DataFrame) -> DataFrame:
    """Return ``doc_id, host, reason`` for pages whose URL or title is too long for the header."""
    reason = coalesce(
        *(when(~fits_header(f), f"{f}_too_long") for f in ("url", "title"))
    )
    return pages.select("doc_id", "host", reason.alias("reason")).dropna(
        subset="reason"
    )
