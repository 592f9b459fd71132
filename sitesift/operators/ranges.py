"""Range joins on strings, implemented as equi-joins on intervals of the sort order."""

import math
from collections.abc import Sequence
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when, xxhash64

from sitesift.functions.expressions import count_at_most, is_in_any_range
from sitesift.scaling import Measured, lookup_join, ensure_measured

# The inclusive lower and upper bounds of a string range. None means unbounded.
Span = tuple[str | None, str | None]

_MOST_PIVOTS = 16_384
_MAX_SPANS = 64


def range_candidates(
    values: DataFrame,
    ranges: DataFrame | Measured,
    on: Sequence[str] = (),
    collected_bounds: list[Span] | None = None,
) -> DataFrame:
    """Join each row of ``values`` with the ``ranges`` that overlap the interval of its ``value``.

    The range bounds ``lo`` and ``hi`` split the sort order into intervals, so the join yields few
    false positives. If there are too many bounds, a random sample of them is used, which widens
    the intervals but loses no matches. If the ranges are already on the driver, pass them as
    ``collected_bounds`` to skip the job that collects their bounds.
    """
    ranges = ensure_measured(ranges)
    if collected_bounds is None:
        bounds = ranges.rows.select(explode(array("lo", "hi")).alias("bound")).dropna()
        collected_bounds = (
            bounds.orderBy(xxhash64("bound"), "bound").limit(_MOST_PIVOTS).collect()
        )
    pivots = sorted(set(chain.from_iterable(collected_bounds)) - {None})
    first_interval = count_at_most("lo", pivots)
    last_interval = when(col("hi").isNull(), len(pivots)).otherwise(
        count_at_most("hi", pivots)
    )

    def explode_intervals(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"first": first_interval, "last": last_interval}
        ).selectExpr(
            *df.columns,
            "explode(if(first <= last, sequence(first, last), NULL)) AS interval",
        )

    # A range row has at least two columns (its bounds), so one more grows it by at most 50%.
    binned_ranges = ranges.view(
        explode_intervals, growth=math.ceil(1.5 * (len(pivots) + 1))
    )
    binned_values = values.withColumn("interval", count_at_most("value", pivots))
    return lookup_join(
        binned_values,
        binned_ranges if binned_ranges.small else binned_ranges.rows,
        [*on, "interval"],
    )


def range_join(
    values: DataFrame,
    ranges: DataFrame | Measured,
    on: Sequence[str] = (),
    collected_bounds: list[Span] | None = None,
) -> DataFrame:
    """Return the ``range_candidates`` whose value falls within the range.

    A null ``lo_inc`` or ``hi_inc`` is treated as inclusive.
    """
    ranges = ensure_measured(ranges)
    prefiltered = values.where(
        is_in_any_range("value", covering_spans(collected_bounds or ranges.rows))
    )
    return range_candidates(prefiltered, ranges, on, collected_bounds).where(
        "(lo IS NULL OR value > lo OR (value = lo AND lo_inc IS NOT FALSE)) AND "
        "(hi IS NULL OR value < hi OR (value = hi AND hi_inc IS NOT FALSE))"
    )


def covering_spans(ranges: DataFrame | list[Span]) -> list[Span]:
    """Return a few spans that cover all ``lo, hi`` ranges, so that a scan can skip other values.

    If there are many ranges, neighbouring ones are merged. If there are too many to collect, only
    the lowest are collected, and a single open-ended span covers the rest.
    """
    if isinstance(ranges, list):
        sorted_spans = sorted(ranges, key=lambda span: (span[0] is not None, span[0]))
    else:
        sorted_spans = (
            ranges.select("lo", "hi").orderBy("lo").limit(_MOST_PIVOTS).collect()
        )
        if len(sorted_spans) == _MOST_PIVOTS:
            sorted_spans.append((sorted_spans[-1].lo, None))
    distinct = list(dict.fromkeys(map(tuple, sorted_spans)))
    groups = (
        list(zip(*group))
        for group in batched(distinct, 1 + len(distinct) // _MAX_SPANS)
    )
    return [(lows[0], None if None in highs else max(highs)) for lows, highs in groups]
