"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are
never collected, so high-degree nodes do not become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from sitesift.llm.groups import with_group_aggregates
from sitesift.scaling import loop_state, materialize_table


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's smallest id.

    ``edges_df`` has two id columns. Edge direction, duplicate edges, self-loops and edges with a
    null endpoint are ignored.
    """
    with loop_state() as checkpoint:
        edges = checkpoint(_orient_edges(edges_df.toDF("node", "root"), "node", "root"))
        while not _has_converged(edges):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        return materialize_table(edges)


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return distinct edges directed from the larger id (``node``) to the smaller (``root``)."""
    endpoints = (greatest(src, dst).alias("node"), least(src, dst).alias("root"))
    return edges.where(col(src) != col(dst)).select(*endpoints).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node of its neighbourhood."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    min_node_agg = (F.min, least("centre", "neighbour"))
    with_min = with_group_aggregates(
        symmetric_edges, "centre", "neighbour", lowest=min_node_agg
    )
    return _orient_edges(with_min.where("neighbour > centre"), "neighbour", "lowest")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(edges, "node", "root", lowest=(F.min, "root"))
    member = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _orient_edges(with_min.withColumn("member", member), "member", "lowest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("is_node", "id"))
    degrees = nodes.groupBy("id").agg(
        F.max("is_node").alias("has_root"), count("*").alias("n")
    )
    return degrees.where("has_root = 1 AND n > 1").count() == 0
