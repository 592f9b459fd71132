"""Word shingling, MinHash signatures and similarity checks for a task-local block of texts."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sitesift.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    bounded_slices,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    ranges,
    hash_ngrams,
    text_slices,
)

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, signature binary, buckets array<long>"
)

_SHINGLES_PER_BLOCK = 512
_MEMBERS_PER_BLOCK = 1 << 20
# A pair at the threshold fails signature verification about once in a million times.
_STANDARD_DEVIATIONS = 5


class MinHasher:
    """MinHash using ``n_bands * band_size`` hashes from the universal multiply-add-shift family."""

    def __init__(
        self, shingle_words: int, threshold: float, n_bands: int, band_size: int
    ):
        if min(shingle_words, n_bands, band_size) < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )
        self._width = shingle_words
        self._n_bands = n_bands
        self._n_hashes = n_bands * band_size
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        # For two similar sets, at least this fraction of the smaller is contained in the larger.
        self.least_containment = 2 * self._threshold / (1 + self._threshold)
        seeds = np.arange(1, 2 * self._n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        self._factors, self._addends = mix64(seeds).reshape(2, -1, 1)
        stddev = math.sqrt(self._n_hashes * threshold * (1 - threshold))
        self.fewest_agreements = int(
            self._n_hashes * threshold - _STANDARD_DEVIATIONS * stddev
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        for _, batch in text_slices(texts):
            words = Words.split(pc.ascii_lower(batch))
            hashes = words.hashes()
            offsets = words.offsets.tolist()
            shingles = hash_ngrams(hashes, self._width)
            for start, end in zip(offsets, offsets[1:]):
                if end - start < self._width:
                    yield hash_ngrams(hashes[start:end], max(end - start, 1))
                else:
                    doc_shingles = np.sort(shingles[start : end - self._width + 1])
                    yield doc_shingles[
                        np.append(True, doc_shingles[1:] != doc_shingles[:-1])
                    ]

    def sketch(self, texts: pa.Array) -> list:
        """Compute the ``SKETCH_SCHEMA`` columns.

        The fingerprint identifies the whole shingle set. LSH buckets hash each band's full MinHash
        values, while the signature keeps only each value's lowest byte, which is enough to compare.
        """
        sets = list(self.shingle_sets(texts))
        minhashes = np.array([self._minima(shingles) for shingles in sets])
        by_band = mix64(minhashes + self._addends.T).reshape(
            len(sets), self._n_bands, -1
        )
        return [
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            [row.tobytes() for row in minhashes.astype(np.uint8)],
            list(by_band.sum(axis=2).view(np.int64)),
        ]

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        minhashes = np.full(self._n_hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
            hashed = self._factors * (
                shingles[start : start + _SHINGLES_PER_BLOCK] >> 32
            )
            hashed += self._addends
            np.minimum(minhashes, hashed.min(axis=1), out=minhashes)
        return minhashes >> 32

    def signature_matrix(self, signatures: pa.Array) -> np.ndarray:
        return to_byte_buffers(signatures.cast(pa.binary()))[0].reshape(
            -1, self._n_hashes
        )

    def look_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether enough signature values match for the sets to be potentially similar."""
        return (left == right).sum(axis=-1, dtype=np.uint16) >= self.fewest_agreements

    def merge_classes(self, block: pa.RecordBatch) -> np.ndarray:
        """Return the minimum ``label`` reachable from each row via verified edges in the block.

        Rows with the same label are already connected and are not compared, so a block of near
        duplicates costs about one full-set comparison per row. Pages that only share a template
        need almost none, because each has too many unique shingles.
        """
        labels = block["label"].to_numpy().copy()
        shingle_table = None
        signatures = self.signature_matrix(block["signature"])
        # Start with the most central text: as the likely original, it matches most of the others.
        order = np.argsort(-block["centrality"].to_numpy(), kind="stable")
        for n_visited, row in enumerate(order[:-1], 1):
            candidates = order[n_visited:][labels[order[n_visited:]] != labels[row]]
            if shingle_table:
                candidates = shingle_table.within_reach(
                    row, candidates, self._threshold
                )
            candidates = candidates[
                self.look_alike(signatures[candidates], signatures[row])
            ]
            if len(candidates):
                shingle_table = shingle_table or _ShingleSetTable(
                    list(self.shingle_sets(block["text"]))
                )
                matched_labels = labels[
                    [row, *shingle_table.similar(row, candidates, self._threshold)]
                ]
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels


class _ShingleSetTable:
    """Dictionary-encoded shingle sets for vectorized one-to-many intersections."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._starts = lengths_to_offsets(self._sizes)
        distinct, self._members = np.unique(np.concatenate(sets), return_inverse=True)
        self._marked = np.zeros(len(distinct), bool)
        is_shared = (np.bincount(self._members) > 1)[self._members]
        self._n_shareable = np.diff(lengths_to_offsets(is_shared)[self._starts])

    def within_reach(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Prune ``candidates`` using a Jaccard upper bound from set sizes and unique shingles."""
        max_overlaps = np.minimum(self._n_shareable[row], self._n_shareable[candidates])
        return self._sharing_enough(row, candidates, max_overlaps, threshold)

    def similar(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity with ``row`` is at least ``threshold``."""
        shingle_ids = self._members[self._starts[row] : self._starts[row + 1]]
        sizes = self._sizes[candidates]
        overlaps, self._marked[shingle_ids] = np.empty(len(candidates), np.int64), True
        for batch in bounded_slices(sizes, _MEMBERS_PER_BLOCK):
            hits = self._marked[
                self._members[ranges(self._starts[candidates[batch]], sizes[batch])]
            ]
            overlaps[batch] = np.diff(
                lengths_to_offsets(hits)[lengths_to_offsets(sizes[batch])]
            )
        self._marked[shingle_ids] = False
        return self._sharing_enough(row, candidates, overlaps, threshold)

    def _sharing_enough(
        self,
        row: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        union_sizes = np.maximum(
            self._sizes[row] + self._sizes[candidates] - overlaps, 1
        )
        return candidates[
            overlaps * threshold.denominator >= threshold.numerator * union_sizes
        ]
