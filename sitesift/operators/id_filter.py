"""Map-side filtering of rows by an id set of any size.

An id set too large to broadcast is range-partitioned into Bloom filters. Tasks write these shards
to shared scratch storage, and each scan task loads only the shards that cover its rows. No process
ever holds the whole filter, and the scanned rows are never joined.
"""

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame

from sitesift.scaling import Measured, unskewed_lookup_join
from sitesift.session import scratch_path
from sitesift.sources.files import HadoopFileSystem, get_arrow_file_system

# Two bytes per id give a false positive rate of about 1 in 2,000.
_BITS_PER_ID, _N_PROBES = 16, 8
_IDS_PER_SHARD, _MOST_SHARDS = 1 << 19, 1 << 14
_SHARDS_PER_BATCH = 32


def prefilter_by_ids(df: DataFrame, ids: Measured) -> DataFrame:
    """Filter ``df`` to the rows whose id is in ``ids``, allowing false positives.

    ``ids`` must have a single long column. The filter is most selective when rows are stored
    roughly in id order, as in a log. Each batch is tested only against the shards that cover the
    most of its rows; rows in any other shard pass through unfiltered.
    """
    (id_col,), spark = ids.rows.columns, df.sparkSession
    if ids.small:
        return unskewed_lookup_join(df, ids, id_col, "left_semi")
    filter_dir = scratch_path(spark, "filter")
    filter_uri = HadoopFileSystem(spark, filter_dir).qualified(filter_dir)
    min_ids, file_names = map(np.array, zip(*_write_shards(ids, filter_uri)))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_arrow_file_system(filter_uri)

        @lru_cache(_SHARDS_PER_BATCH)
        def load_shard(shard_id: int) -> np.ndarray:
            with fs.open_input_file(f"{base_path}/{file_names[shard_id]}") as file:
                return np.frombuffer(file.read(), np.uint8)

        for batch in batches:
            row_ids = batch[id_col].to_numpy()
            shard_ids = np.searchsorted(min_ids, row_ids, "right") - 1
            mask = shard_ids >= 0
            for i, _ in Counter(shard_ids[mask].tolist()).most_common(
                _SHARDS_PER_BATCH
            ):
                mask[shard_ids == i] = _might_contain(
                    load_shard(i), row_ids[shard_ids == i]
                )
            yield batch.filter(mask)

    return df.dropna(subset=id_col).mapInArrow(filter_batches, df.schema)


def _write_shards(ids: Measured, filter_uri: str) -> list[tuple[int, str]]:
    """Write up to ``_MOST_SHARDS`` Bloom filters; return sorted (minimum id, file name) pairs."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = pa.chunked_array(
            [batch.column(0) for batch in batches], pa.int64()
        ).to_numpy()
        if not len(keys):
            return
        bits = np.zeros(_BITS_PER_ID * len(keys), bool)
        for positions in _bit_positions(keys, len(bits)):
            bits[positions] = True
        (fs, base_path), file_name = get_arrow_file_system(filter_uri), uuid.uuid4().hex
        fs.create_dir(base_path)
        with fs.open_output_stream(f"{base_path}/{file_name}") as file:
            file.write(np.packbits(bits, bitorder="little"))
        yield pa.record_batch({"lowest": [keys.min()], "name": [file_name]})

    n_shards = min(math.ceil(ids.metrics["n_rows"] / _IDS_PER_SHARD), _MOST_SHARDS)
    partitioned_ids = ids.rows.repartitionByRange(n_shards, *ids.rows.columns)
    return sorted(
        partitioned_ids.mapInArrow(write_shard, "lowest long, name string").collect()
    )


def _bit_positions(ids: np.ndarray, n_bits: int) -> Iterator[np.ndarray]:
    hashes = ids
    for _ in range(_N_PROBES):
        hashes = hash_array(hashes)
        yield hashes % n_bits


def _might_contain(shard: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.all(
        [
            shard[pos >> 3] >> (pos & 7) & 1
            for pos in _bit_positions(ids, 8 * len(shard))
        ],
        axis=0,
    )
