"""Column functions for arrays of detected spans, ``struct<kind, start, end, ...>``.

Offsets are zero-based code point indices, and the end is exclusive.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    when,
)

from sitesift.functions.expressions import batch_udf

MASK = "[REDACTED]"


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Summarize each document's ``spans`` in an audit row without exposing the matched values.

    ``n_<kind>`` and ``base_sha256`` cover only the fixed-pattern (``plain``) spans, so they
    stay comparable when the other detectors change. ``n_added`` counts the remaining spans, and
    ``spans`` lists all of them.
    """
    plain_spans = F.filter("spans", lambda span: span["plain"])

    def count_kind(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return spans_df.select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_added"),
    )


def mask_spans(text: str, spans: Iterable[tuple[int, int]], mask: str = MASK) -> str:
    """Replace each span in ``text`` with ``mask``, merging overlapping or adjacent spans."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if not parts or start > cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact(spans_df: DataFrame, start: str = "start", mask: str = MASK) -> DataFrame:
    """Mask each row's ``spans`` in its ``text``. ``start`` names the span's start offset field.

    Texts without spans, including nulls, are unchanged.
    """

    def mask_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> list:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return [
            text and mask_spans(text, zip(row_starts, row_ends), mask)
            for text, row_starts, row_ends in rows
        ]

    # Most texts have no spans, so avoid serializing those to the Python UDF.
    text_to_mask = when(size("spans") > 0, col("text"))
    masked_text = batch_udf(mask_batch, "string")(
        text_to_mask, f"spans.{start}", "spans.end"
    )
    return spans_df.withColumn("text", coalesce(masked_text, "text"))
