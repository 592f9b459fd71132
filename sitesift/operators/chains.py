"""Resolve pointer chains, such as redirects or parent links, to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from sitesift.scaling import Measured, lookup_join, measure


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``node, next`` edge to ``node, end, hops``, where ``end`` has no outgoing edge.

    Nodes must be unique. ``end`` and ``hops`` are null for a chain that enters a cycle. Each
    iteration doubles the distance covered (pointer jumping), so n hops take log n joins.
    """
    hops = lit(1).cast("long").alias("hops")
    ended = lit(False).alias("ended")
    chains = _measure_open_chains(
        edges.select("node", col("next").alias("end"), hops, ended)
    )
    prev_n_open = None
    # Each iteration resolves at least one node per acyclic chain, so no progress means only cycles remain.
    while chains.metrics["n_open"] not in (0, prev_n_open):
        prev_n_open = chains.metrics["n_open"]
        chains = _measure_open_chains(
            chains.rows.where("ended").unionByName(_jump_pointers(chains))
        )
    return chains.rows.select(
        "node", *(when(col("ended"), col(name)).alias(name) for name in ("end", "hops"))
    )


def _measure_open_chains(chains: DataFrame) -> Measured:
    return measure(chains.hint("rebalance"), n_open=count_if(~col("ended")))


def _jump_pointers(chains: Measured) -> DataFrame:
    """Extend each unresolved chain with the chain that starts at its current end node."""
    successors = chains.view(
        lambda rows: rows.toDF("end", "next_end", "next_hops", "next_ended")
    )
    return lookup_join(
        chains.rows.where(~col("ended")), successors, ["end"], "left"
    ).select(
        "node",
        coalesce("next_end", "end").alias("end"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )
