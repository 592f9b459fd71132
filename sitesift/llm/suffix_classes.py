"""Find runs (maximal repetitions) in a batch of word sequences using union-find over suffixes.

Adjacent suffixes in sorted order are joined by edges weighted by longest common prefix (LCP).
Processing edges by descending weight, as in Kruskal's algorithm, merges any two suffixes exactly
at their LCP. If they then become adjacent by position and are at most that LCP apart, the words
between them repeat and their distance is the smallest period. Every run is detected this way
from a seed pair: its first position and the position one period later.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np

_BLOCK_SIZE = 1_024


def maximal_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, period)`` for each run, in no particular order.

    ``symbols`` are integers in [0, 2 ** 31), and the last one must be a unique sentinel. A run
    has at least ``min_length`` symbols and ``min_repeats`` periods. ``min_repeats`` must be >= 2.
    """
    # A seed pair's LCP is the run length minus one period, so lower-LCP edges can be skipped.
    min_lcp = min(
        max(min_length, min_repeats * q) - q for q in range(1, min_length + 1)
    )
    left, right = _find_adjacent_suffixes(symbols, min_lcp)
    text = memoryview(symbols)
    lcps = _compute_lcp(text, left, right, min_lcp)
    order = np.argsort(-lcps, kind="stable")
    union_find = _UnionFind()
    for a, b, lcp in zip(
        *(memoryview(column[order]) for column in (left, right, lcps))
    ):
        for start, next_start in union_find.unite(a, b):
            period = next_start - start
            # Index -1 wraps to the unique sentinel, so a run at position 0 is also maximal.
            if text[start - 1] != text[next_start - 1]:
                if lcp + period >= max(min_length, min_repeats * period):
                    yield start, lcp + period, period


def _find_adjacent_suffixes(
    symbols: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return adjacent suffix array pairs with LCP >= ``min_lcp``, sorted by the right position.

    Uses prefix doubling. A suffix is skipped once its rank is unique, so in typical text almost
    none remain after a few words.
    """
    rank = np.zeros(len(symbols), np.int64)
    tied = _refine_ranks(rank, np.arange(len(symbols)), symbols)
    depth = 1
    while depth < min_lcp:
        step = min(depth, min_lcp - depth)
        tied = _refine_ranks(rank, tied, rank[tied + step])
        depth = depth + step
    candidates, prefix_ranks = tied, rank[tied]
    while len(tied):
        tied = _refine_ranks(rank, tied, rank[tied + depth])
        depth = 2 * depth
    order = np.argsort(rank[candidates])
    candidates = candidates[order]
    same_prefix = np.diff(prefix_ranks[order]) == 0
    left = candidates[:-1][same_prefix]
    right = candidates[1:][same_prefix]
    position_order = np.argsort(right)
    return left[position_order], right[position_order]


def _refine_ranks(
    rank: np.ndarray, tied: np.ndarray, secondary_keys: np.ndarray
) -> np.ndarray:
    """Break ties in ``rank`` in place using ``secondary_keys``, and return the suffixes still tied.

    A rank is the sorted index of the group's first suffix, so other groups are unaffected.
    """
    keys = rank[tied] << 32 | secondary_keys
    order = np.argsort(keys)
    tied, keys, indices = tied[order], keys[order], np.arange(len(tied))
    is_subgroup_start = np.diff(keys, prepend=-1) != 0
    is_group_start = np.diff(keys >> 32, prepend=-1) != 0
    rank[tied] += np.maximum.accumulate(
        indices * is_subgroup_start
    ) - np.maximum.accumulate(indices * is_group_start)
    return tied[~(is_subgroup_start & np.roll(is_subgroup_start, -1))]


def _compute_lcp(
    text: Sequence[int], left: np.ndarray, right: np.ndarray, min_lcp: int
) -> np.ndarray:
    """Compute each pair's LCP in linear time, as it drops by at most one per position (Kasai)."""
    lcps, match_end = [], 0
    for a, b in zip(memoryview(left), memoryview(right)):
        lcp = max(match_end - b, min_lcp)
        while text[a + lcp] == text[b + lcp]:
            lcp += 1
        lcps.append(lcp)
        match_end = b + lcp
    return np.array(lcps, np.int64)


class _SortedPositionSet:
    """A sorted set stored in blocks, so insertions shift few elements regardless of its size."""

    __slots__ = ("blocks", "bounds", "size")

    def __init__(self, position: int):
        self.blocks = [[position]]
        self.bounds = []
        self.size = 1

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Insert a new position and return its predecessor and successor."""
        block_idx = bisect_left(self.bounds, position)
        block = self.blocks[block_idx]
        insert_idx = bisect_left(block, position)
        predecessor = (
            block[insert_idx - 1]
            if insert_idx
            else self.bounds[block_idx - 1] if block_idx else None
        )
        successor = block[insert_idx] if insert_idx < len(block) else None
        block.insert(insert_idx, position)
        self.size += 1
        if len(block) == 2 * _BLOCK_SIZE:
            self.blocks[block_idx : block_idx + 1] = (
                block[:_BLOCK_SIZE],
                block[_BLOCK_SIZE:],
            )
            self.bounds.insert(block_idx, block[_BLOCK_SIZE - 1])
        return predecessor, successor


class _UnionFind:
    """Union-find with union by size, where each position maps directly to its sorted set."""

    def __init__(self):
        self._sets: dict[int, _SortedPositionSet] = {}

    def _find(self, position: int) -> _SortedPositionSet:
        return self._sets.get(position) or self._sets.setdefault(
            position, _SortedPositionSet(position)
        )

    def unite(self, a: int, b: int) -> list[tuple[int, int]]:
        """Merge two disjoint sets and return the position pairs that become adjacent."""
        small, large = self._find(a), self._find(b)
        if small.size > large.size:
            small, large = large, small
        adjacent_pairs, previous_position = [], None
        for position, next_position in pairwise(chain(*small.blocks, [None])):
            self._sets[position] = large
            predecessor, successor = large.add(position)
            if predecessor != previous_position:
                adjacent_pairs.append((predecessor, position))
            if successor is not None and (
                next_position is None or successor < next_position
            ):
                adjacent_pairs.append((position, successor))
            previous_position = position
        return adjacent_pairs
