"""Brute-force reference implementation of each query, independent of the library code."""

from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force.crawl import Crawl
from tests.brute_force.indexing import Indexing
from tests.brute_force.searching import Searching


class BruteForce(Crawl, Indexing, Searching):
    """Test oracle with one method per query, each returning the expected rows as tuples."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    @cache
    def table(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]
