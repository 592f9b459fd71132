"""PageRank (Brin and Page, 1998) over all known URLs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from sitesift.functions.urls import is_web_url
from sitesift.scaling import Measured, lookup_join, materialize, measure
from sitesift.session import get_shuffle_partitions

_TARGETS_PER_ROW = 1_000


def link_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for the source and target of every web link.

    Returns ``url, score, in_degree, out_degree``, with scores summing to 1. Self-links and
    duplicate links are ignored, and dangling nodes distribute their score evenly over all nodes.
    URLs are mapped to numeric ids up front, so the iterations shuffle only numeric data.
    """
    edges = materialize(
        links.where(is_web_url(col("dst_url"))).select("src_url", "dst_url").distinct()
    )
    nodes = measure(
        _compute_degrees(edges).withColumn("node", monotonically_increasing_id())
    )
    n_nodes = max(nodes.metrics["n_rows"], 1)
    out_links = materialize(_build_adjacency_lists(edges, nodes))

    # A node's score is the uniform ``base`` plus the damped ``inflow`` from its incoming links.
    # The two components are propagated separately. This keeps the changing ``base`` literal out of
    # the large stages, so their generated code is compiled only once.
    base = 1 / n_nodes
    damped_inflow = damping * coalesce("inflow", lit(0.0))
    inflow = nodes.view(lambda df: df.select("node", lit(0.0).alias("inflow")).limit(0))
    cols = "of_base", "of_inflow"
    exprs = 1 / col("out_degree"), damped_inflow / col("out_degree"), explode("targets")
    totals = {name: coalesce(F.sum(name), lit(0.0)) for name in cols}
    with _inflow_joiner(out_links, nodes.small) as join_inflow:
        for _ in range(iterations):
            contribs = join_inflow(inflow).select(*exprs)
            summed = (
                contribs.toDF(*cols, "node")
                .groupBy("node")
                .sum(*cols)
                .toDF("node", *cols)
            )
            incoming = measure(summed, **totals)
            total_inflow = (
                base * incoming.metrics["of_base"] + incoming.metrics["of_inflow"]
            )
            inflow = incoming.select(
                "node", expr(f"{base!r}D * of_base + of_inflow AS inflow")
            )
            # Redistribute the mass not propagated along links, so the scores still sum to 1.
            base = (1 - damping * total_inflow) / n_nodes
    return nodes.rows.join(inflow.rows, "node", "left").select(
        "url", (base + damped_inflow).alias("score"), "in_degree", "out_degree"
    )


@contextmanager
def _inflow_joiner(
    out_links: DataFrame, small: bool
) -> Iterator[Callable[[Measured], DataFrame]]:
    """Yield a function that joins each iteration's inflow to the links without reshuffling them.

    A large graph is partitioned once, by node and row number to avoid skew from pages with very
    many links. Partitions on a lost executor are recomputed from the checkpoint.
    """
    if small:
        yield lambda inflow: lookup_join(out_links, inflow, ["node"], "left")
        return
    key = ["node", "row_no"]
    n_partitions = get_shuffle_partitions(out_links.sparkSession)
    cached = out_links.repartition(n_partitions, *key).sortWithinPartitions(key)
    cached.persist(StorageLevel.DISK_ONLY).count()
    keys_df = materialize(out_links.select(key))
    try:
        yield lambda inflow: cached.join(
            keys_df.join(inflow.rows, "node").hint("merge"), key, "left"
        )
    finally:
        cached.unpersist()


def _compute_degrees(edges: DataFrame) -> DataFrame:
    not_self_link = col("src_url") != col("dst_url")
    endpoints = edges.select(
        not_self_link.alias("counts"),
        posexplode(array("src_url", "dst_url")).alias("end", "url"),
    )
    return endpoints.groupBy("url").agg(
        count_if(col("counts") & (col("end") == 1)).alias("in_degree"),
        count_if(col("counts") & (col("end") == 0)).alias("out_degree"),
    )


def _build_adjacency_lists(edges: DataFrame, nodes: Measured) -> DataFrame:
    """Return ``node, out_degree, row_no, targets``, splitting high-degree nodes across rows."""
    sources = nodes.view(
        lambda df: df.select(col("url").alias("src_url"), "node", "out_degree")
    )
    targets = nodes.view(lambda df: df.select("url", "node").toDF("dst_url", "target"))
    valid_edges = edges.where(col("src_url") != col("dst_url"))
    with_ids = lookup_join(
        lookup_join(valid_edges, targets, ["dst_url"]), sources, ["src_url"]
    )
    bucket = pmod(xxhash64("target"), ceil(col("out_degree") / _TARGETS_PER_ROW))
    grouped = with_ids.groupBy("node", "out_degree", bucket.alias("row_no"))
    return grouped.agg(collect_list("target").alias("targets"))
