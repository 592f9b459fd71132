import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from sitesift.llm import queries, sharding
from sitesift.llm.sharding import assign_shards
from sitesift.sources.tables import table_path
from tests.brute_force.common import group_rows
from tests.helpers import assert_same_rows, write_table
from tests.llm.corpora import generate_text

LINKS_SCHEMA = "a long, b long"


def get_shard_sizes(rows):
    """Assert that slots are contiguous within each shard, then return shard sizes in bytes."""
    shards = group_rows(rows, lambda row: row.shard).values()
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return [sum(max(row.size or 0, 0) for row in shard) for shard in shards]


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    texts = [generate_text(n, 5 + n % 40) for n in range(1_500)]
    texts += (
        texts[:200] + texts[:50] + [generate_text("hot", 25)] * 900 + [None, "", "é"]
    )
    write_table(table_path(tmp_path, "documents"), "documents", list(enumerate(texts)))
    rows = queries.document_shards(spark, str(tmp_path)).collect()

    content = [(text or "").encode() for text in texts]
    expected = [
        (n, len(data) + 1, zlib.crc32(data), "bytes") for n, data in enumerate(content)
    ]
    assert_same_rows([tuple(row[:4]) for row in rows], expected)
    loads = get_shard_sizes(rows)
    assert len(loads) == 16 and max(loads) - min(loads) <= 2 * max(
        row.size for row in rows
    )
    groups = group_rows(rows, lambda row: content[row.doc_id])
    split_texts = [
        text for text, group in groups.items() if len({row.shard for row in group}) > 1
    ]
    assert split_texts == [generate_text("hot", 25).encode()]


def test_reduces_edge_cut_and_balances_shards_without_unlinked_documents(spark):
    rng, n_docs = random.Random(1), 2_000
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(n_docs) for _ in range(3)
    ]
    docs_df = spark.createDataFrame(
        [(n, 5 + n % 7) for n in range(n_docs)], ["doc_id", "size"]
    )
    rows = assign_shards(
        docs_df, spark.createDataFrame(edges, LINKS_SCHEMA), 4, max_sweeps=3
    ).collect()
    loads = get_shard_sizes(rows)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert 0.97 * sum(loads) / 4 <= min(loads) <= max(loads) <= 1.03 * sum(loads) / 4
    # A random assignment cuts two thirds of these edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.2 * len(edges)


def spark_xxhash64(doc_id, *sweep):
    """Compute Spark's ``xxhash64`` of a long and an optional int."""
    state = 42
    for value, width in zip((doc_id, *sweep), (8, 4)):
        state = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), state)
    return state - (state >> 63 << 64)


def simulate_sweep(shard_by_doc, sizes, neighbours, sweep, n_shards, limits):
    """Run one label propagation sweep sequentially and return each document's shard."""
    rank = {n: (len(adj), spark_xxhash64(n, sweep)) for n, adj in neighbours.items()}
    move_queues = {}
    for n, adj in neighbours.items():
        votes = Counter(shard_by_doc[m] for m in adj)
        candidates = [
            (votes[shard_by_doc[m]], rank[m], shard_by_doc[m])
            for m in adj
            if rank[m] > rank[n]
        ]
        n_votes, (degree, _), target = max(candidates, default=(0, rank[n], None))
        if (gain := n_votes - votes[shard_by_doc[n]]) > 0:
            priority = (-gain.bit_length(), degree.bit_length(), spark_xxhash64(n), n)
            move_queues.setdefault((shard_by_doc[n], target), []).append(priority)
    requested_bytes = np.zeros((n_shards, n_shards))
    for pair, queue in move_queues.items():
        requested_bytes[pair] = sum(sizes[n] for *_, n in queue)
    loads = np.bincount(
        list(shard_by_doc.values()), [sizes[n] for n in shard_by_doc], n_shards
    )
    quotas = sharding._compute_move_quotas(requested_bytes, loads, *limits)
    new_shard_by_doc = dict(shard_by_doc)
    assert (quotas < requested_bytes).any() and (
        loads + quotas.sum(0) - quotas.sum(1) < limits[1] + 1
    ).all()
    for pair, queue in move_queues.items():
        n_bytes = 0
        for *_, n in sorted(queue):
            if (n_bytes := n_bytes + sizes[n]) <= quotas[pair]:
                new_shard_by_doc[n] = pair[1]
    return new_shard_by_doc


def test_label_propagation_with_tight_quotas_matches_sequential_simulation(spark):
    rng, neighbours = random.Random(2), {}
    for a, b in (
        rng.sample(range(n // 12 * 12, n // 12 * 12 + 14), 2) for n in range(600)
    ):
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    shard_by_doc, sizes = {n: n % 3 for n in neighbours}, {
        n: 1 + n % 7 for n in neighbours
    }
    limits = (0.99 * sum(sizes.values()) / 3, 1.01 * sum(sizes.values()) / 3)
    nodes = [(n, sizes[n], len(adj), shard_by_doc[n]) for n, adj in neighbours.items()]
    nodes_df = spark.createDataFrame(
        nodes, "doc_id long, size long, degree long, shard int"
    )
    edges = [(n, m) for n, adj in neighbours.items() for m in adj]
    edges_df = spark.createDataFrame(edges, "doc_id long, neighbour long")
    with pytest.warns(UserWarning, match="max_sweeps=2"):
        result_df = sharding._propagate_labels(
            nodes_df, edges_df, 3, limits, max_sweeps=2
        )
    for sweep in range(2):
        shard_by_doc = simulate_sweep(shard_by_doc, sizes, neighbours, sweep, 3, limits)
    assert sum(shard_by_doc[n] != n % 3 for n in shard_by_doc) > 100
    assert_same_rows(result_df.select("doc_id", "shard"), shard_by_doc.items())


def test_handles_edge_case_rows_and_links(spark):
    rows = [
        (1, 5),
        (1, 5),
        (2, None),
        (3, -4),
        (None, 7),
        (None, 7),
        (4, 10**12),
        (5, 1),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, size long")
    docs_df = docs_df.selectExpr("*", "'old' AS shard", "1 AS draw", "2 AS row")
    edges_df = spark.createDataFrame(
        [(1, 2), (2, 1), (3, 3), (5, None), (5, 99)], LINKS_SCHEMA
    )
    sharded_df = assign_shards(docs_df, edges_df, 3)
    assert sharded_df.columns == ["doc_id", "size", "draw", "row", "shard", "slot"]
    assert_same_rows(sharded_df.drop("shard", "slot"), [(*row, 1, 2) for row in rows])
    assert len(get_shard_sizes(sharded_df.collect())) <= 3
    assert assign_shards(docs_df.limit(0), edges_df).count() == 0
