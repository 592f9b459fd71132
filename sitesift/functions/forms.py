"""Parse the form-encoded query strings received by the search front end."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from sitesift.functions.text import null_to_empty
from sitesift.functions.urls import BAD_ESCAPE

_REPLACEMENT_CHARACTER = "�"


def parse_query_params(query_string: Column) -> Column:
    """Parse a query string into ``array<struct<raw, key, value>>``, preserving parameter order.

    ``key`` and ``value`` are null if the parameter contains a semicolon, a malformed percent
    escape or invalid UTF-8.
    """

    def decode(raw: Column) -> Column:
        key = substring_index(raw, "=", 1)
        value = substr(raw, length(key) + 2)
        null_str = lit(None).cast("string")
        decoded = _param_struct(raw, try_url_decode(key), try_url_decode(value))
        return when(_is_valid_param(raw), decoded).otherwise(
            _param_struct(raw, null_str, null_str)
        )

    return transform(split(null_to_empty(query_string), "&"), decode)


def _param_struct(raw: Column, key: Column, value: Column) -> Column:
    return struct(raw.alias("raw"), key.alias("key"), value.alias("value"))


def _is_valid_param(raw: Column) -> Column:
    # Decoding replaces invalid bytes with U+FFFD, so first mask any U+FFFD already in the input.
    masked = regexp_replace(raw, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_utf8 = ~try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return ~raw.contains(";") & (
        ~raw.contains("%") | (~raw.rlike(BAD_ESCAPE) & is_utf8)
    )
