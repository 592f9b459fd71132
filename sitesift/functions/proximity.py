"""Count phrase matches within a field using term positions.

Both functions take *offsets*: a term's positions in the field minus its position in the phrase.
In an exact match, all terms have the same offset.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    coalesce,
    get,
    lit,
    size,
)

_PHRASE_SPACING = 1 << 34
_INFINITE_COST = 1 << 62


def count_exact_matches(offsets: Column) -> Column:
    """Count the offsets shared by all terms. ``offsets`` has one array per term."""
    return size(
        aggregate(offsets, get(offsets, 0), lambda acc, x: array_intersect(acc, x))
    )


def count_sloppy_matches(offsets: Column, slop: Column) -> Column:
    """Count the positions of the first term that start a match costing at most ``slop``.

    ``offsets`` has one ascending array per term, in phrase order. A match selects one offset per
    term, and its cost is the sum of the absolute differences between adjacent terms' offsets.
    Return null if ``offsets`` is null.
    """
    return arrow_udf(_count_sloppy_batch, "int")(offsets, coalesce(slop, lit(0)))


def _count_sloppy_batch(phrases: pa.Array, slops: pa.Array) -> pa.Array:
    terms = phrases.flatten()
    term_idx = pc.list_parent_indices(terms).to_numpy()
    phrase_idx = pc.list_parent_indices(phrases).to_numpy()[term_idx]
    n_terms = phrases.value_lengths().fill_null(0).to_numpy()
    terms_after = np.cumsum(n_terms)[phrase_idx] - 1 - term_idx
    # All phrases share one array, with offsets spaced far enough apart to prevent cross-matches.
    offsets = phrase_idx * _PHRASE_SPACING + terms.flatten().to_numpy()

    cost = np.zeros(len(offsets), np.int64)
    for step in range(1, n_terms.max(initial=0)):
        is_current = terms_after == step
        is_next = terms_after == step - 1
        cost[is_current] = _min_transition_costs(
            offsets[is_current], offsets[is_next], cost[is_next]
        )
    starts_match = (terms_after == n_terms[phrase_idx] - 1) & (
        cost <= slops.to_numpy()[phrase_idx]
    )
    counts = np.bincount(phrase_idx[starts_match], minlength=len(phrases))
    return pa.array(counts, pa.int32(), mask=n_terms == 0)


def _min_transition_costs(
    offsets: np.ndarray, next_offsets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """For each offset, return the minimum of distance plus cost over ``next_offsets``.

    Prefix and suffix minima give the best choice on either side, so a frequent term in a long
    page needs one binary search per position instead of a comparison per pair of positions.
    """
    prefix_min = np.minimum.accumulate(np.append(_INFINITE_COST, costs - next_offsets))
    suffix_min = np.minimum.accumulate(
        np.append(costs + next_offsets, _INFINITE_COST)[::-1]
    )[::-1]
    split_idx = next_offsets.searchsorted(offsets)
    return np.minimum(prefix_min[split_idx] + offsets, suffix_min[split_idx] - offsets)
