"""Bit array filters that are built across executors and are small enough to broadcast.

A filter is sized for its contents, up to ``MAX_FILTER_BYTES``. Beyond that its false positive
rate increases, so matches must still be verified exactly.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitesift.llm.arrays import mix64
from sitesift.llm.columns import map_batches

MAX_FILTER_BYTES = 1 << 26
_STRIPE_BYTES = 1 << 16
_STRIPE_SCHEMA = "number long, bits binary"
_BYTES_PER_KEY, _BITS_PER_KEY = 4, 6


def build_bit_filter(
    df: DataFrame, n_bytes: int, set_bits: Callable[[pa.RecordBatch, np.ndarray], None]
) -> np.ndarray:
    """Build a bit array by calling ``set_bits`` on each batch of ``df``.

    The size is ``n_bytes`` rounded up to a power of two. Each task fills its own array, and these
    are merged stripe by stripe with bitwise OR, so the driver collects only one array.
    """
    n_bytes = min(1 << (max(n_bytes, _STRIPE_BYTES) - 1).bit_length(), MAX_FILTER_BYTES)

    def merge_stripes(batch: pa.RecordBatch, bits: np.ndarray) -> None:
        stripes = bits.reshape(-1, _STRIPE_BYTES)
        for stripe_idx, stripe in zip(batch["number"].to_pylist(), batch["bits"]):
            stripes[stripe_idx] |= np.frombuffer(stripe.as_buffer(), np.uint8)

    def build_bits(batches: Iterable[pa.RecordBatch], update: Callable) -> np.ndarray:
        bits = np.zeros(n_bytes, np.uint8)
        for batch in batches:
            update(batch, bits)
        return bits

    partial_df = map_batches(
        df,
        lambda batches: _nonempty_stripes(build_bits(batches, set_bits)),
        _STRIPE_SCHEMA,
    )
    shuffled_df = partial_df.repartition("number")
    merged_df = map_batches(
        shuffled_df,
        lambda batches: _nonempty_stripes(build_bits(batches, merge_stripes)),
        _STRIPE_SCHEMA,
    )
    return build_bits(merged_df.toArrow().to_batches(), merge_stripes)


def _nonempty_stripes(bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for stripe_idx, stripe in enumerate(bits.reshape(-1, _STRIPE_BYTES)):
        if stripe.any():
            yield pa.record_batch({"number": [stripe_idx], "bits": [stripe.tobytes()]})


@dataclass(frozen=True)
class KeyFilter:
    """Blocked Bloom filter for 64-bit keys that stores all of a key's bits in a single word."""

    words: np.ndarray

    @staticmethod
    def of(
        df: DataFrame,
        n_keys: int,
        extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    ) -> "KeyFilter":
        """Build a filter sized for about ``n_keys`` keys by applying ``extract_keys`` to each batch."""

        def set_bits(batch: pa.RecordBatch, bits: np.ndarray) -> None:
            local_filter = KeyFilter(bits.view(np.uint64))
            for keys in extract_keys(batch):
                np.bitwise_or.at(
                    local_filter.words, *local_filter._places(keys.ravel())
                )

        return KeyFilter(
            build_bit_filter(df, _BYTES_PER_KEY * n_keys, set_bits).view(np.uint64)
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test keys for membership, with no false negatives and about 0.1% false positives."""
        word_idx, mask = self._places(keys)
        return self.words.take(word_idx) & mask == mask

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.view(np.uint64))
        mask = np.uint64(0)
        for n in range(_BITS_PER_KEY):
            mask = mask | np.uint64(1) << (hashes >> 6 * n & 63)
        return (hashes >> 6 * _BITS_PER_KEY).view(np.int64) & len(self.words) - 1, mask
