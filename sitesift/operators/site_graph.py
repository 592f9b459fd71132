"""Per-site link graph analysis: click depths and connected components (islands).

Edges are ``host, src_url, dst_url`` and never cross hosts. Each task processes a block of at most
``rows_per_task`` edges without further shuffles. Nearly all hosts fit into one block and finish
in a single pass, regardless of depth. Only larger hosts are split across blocks and need
additional passes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    struct,
    xxhash64,
)

from sitesift.operators.numbering import number_rows
from sitesift.scaling import (
    Measured,
    unskewed_lookup_join,
    lookup_join,
    materialize,
    materialize_table,
    measure,
    rows_per_task,
    union_all,
)

_EDGE_COLUMNS = ["host", "src_url", "dst_url"]
_PAGE_KEY = ["host", "url"]
_BLOCK_KEY = ["host", "block"]
_INITIAL_PASSES = 4
_UNREACHED = np.iinfo(np.int32).max


def _find_large_hosts(edges: DataFrame) -> Measured:
    host_counts = edges.groupBy("host").count()
    return measure(
        host_counts.where(col("count") > rows_per_task(edges)).select("host")
    )


def _split_by_size(df: DataFrame, large_hosts: Measured) -> tuple[DataFrame, DataFrame]:
    """Split rows into those of single-block hosts and those of large hosts."""
    small_df = lookup_join(df, large_hosts, ["host"], "left_anti")
    return small_df, lookup_join(df, large_hosts, ["host"], "left_semi")


def reachable_pages(
    starts: DataFrame, edges: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Return every ``host, url`` reachable from ``starts``, with its minimum ``depth``."""
    depth_filter = lit(True) if max_depth is None else col("depth") <= max_depth
    starts = starts.select(*_PAGE_KEY, lit(0).alias("depth"))
    return _compute_min_depths(
        starts, materialize(edges.select(_EDGE_COLUMNS)), depth_filter, _INITIAL_PASSES
    )


def _compute_min_depths(
    starts: DataFrame, edges: DataFrame, depth_filter: Column, max_passes: int
) -> DataFrame:
    """Compute minimum depths from start pages that already have a ``depth``.

    Most of a large host converges within a few passes. The remainder, such as a long chain, is
    processed recursively as a smaller subgraph, which often fits into one block.
    """
    large_hosts = _find_large_hosts(
        edges.select("host").unionByName(starts.select("host"))
    )
    small_edges, large_edges = _split_by_size(edges, large_hosts)
    small_starts, large_starts = _split_by_size(starts, large_hosts)
    frontier = small_starts.withColumn("waiting", lit(True))
    small_depths = _explore_blocks(small_edges, frontier, ["host"]).where(depth_filter)
    if large_hosts.empty:
        return small_depths

    depths, frontier_depth = _search_across_blocks(
        large_starts, large_edges, depth_filter, max_passes
    )
    if frontier_depth is not None:
        is_unsettled = col("depth") >= frontier_depth
        settled = depths.where(~is_unsettled).selectExpr("host", "url AS src_url")
        subgraph = materialize_table(
            lookup_join(large_edges, settled, settled.columns, "left_anti")
        )
        updates = _compute_min_depths(
            depths.where(is_unsettled), subgraph, depth_filter, 2 * max_passes
        )
        depths = (
            depths.unionByName(updates)
            .groupBy(_PAGE_KEY)
            .agg(F.min("depth").alias("depth"))
        )
    return small_depths.unionByName(depths)


def _search_across_blocks(
    starts: DataFrame, edges: DataFrame, depth_filter: Column, max_passes: int
) -> tuple[DataFrame, int | None]:
    """Run a block-centric search (Tian et al., 2013), exchanging improved depths after each pass.

    Edges are range-partitioned into blocks by URL, since pages mostly link to nearby URLs. State
    is an append-only log with one table of updates per pass, which is never regrouped or
    rewritten. A block stops traversing once depths stop improving. Returns the depths found so
    far and the minimum depth of the remaining frontier, or None if the frontier is empty.
    """
    numbered = number_rows(edges, "host", ["src_url", "dst_url"], "edge_no", start=0)
    block = floor(col("edge_no") / rows_per_task(edges))
    blocks = materialize_table(numbered.select(*_EDGE_COLUMNS, block.alias("block")))
    sources = blocks.groupBy("host", col("src_url").alias("url"))
    routing_table = materialize_table(sources.agg(collect_set("block").alias("blocks")))

    log = [
        _find_improved_depths(
            starts.withColumn("block", lit(-1).cast("long")), routing_table, []
        )
    ]
    while len(log) <= max_passes and log[-1].metrics["least_waiting"] is not None:
        active_blocks = measure(
            log[-1].rows.selectExpr("host", "explode(waiting) AS block").distinct()
        )
        visited = [updates.rows.withColumn("waiting", array()) for updates in log[:-1]]
        pages = union_all([log[-1].rows, *visited]).withColumn(
            "block", explode("blocks")
        )
        pages = pages.withColumn("waiting", expr("array_contains(waiting, block)"))
        inputs = (
            lookup_join(df, active_blocks, _BLOCK_KEY, "left_semi")
            for df in (blocks, pages)
        )
        log.append(
            _find_improved_depths(
                _explore_blocks(*inputs, _BLOCK_KEY).where(depth_filter),
                routing_table,
                log,
            )
        )
    depths = (
        union_all([updates.rows for updates in log])
        .groupBy(_PAGE_KEY)
        .agg(expr("min(depth) depth"))
    )
    return materialize(depths), log[-1].metrics["least_waiting"]


def _find_improved_depths(
    reached: DataFrame, routing_table: DataFrame, log: list[Measured]
) -> Measured:
    """Return the pages that a ``block`` reached for the first time or below their logged ``depth``.

    ``blocks`` lists the blocks that hold a page's outgoing edges, and ``waiting`` lists those
    that have yet to traverse them.
    """
    best = F.min(struct("depth", "block")).alias("best")
    candidates = measure(
        reached.groupBy(_PAGE_KEY).agg(best).select(*_PAGE_KEY, "best.*")
    )
    logged = (
        entry.rows.selectExpr(*_PAGE_KEY, "blocks", "depth AS known") for entry in log
    )
    history = union_all(
        [routing_table.withColumn("known", lit(None).cast("int")), *logged]
    )
    state = (
        unskewed_lookup_join(
            history, candidates.select(*_PAGE_KEY), _PAGE_KEY, "left_semi"
        )
        .groupBy(_PAGE_KEY)
        .agg(F.min("known").alias("known"), first("blocks").alias("blocks"))
    )
    improved = candidates.rows.join(state, _PAGE_KEY, "left").where(
        "known IS NULL OR depth < known"
    )
    updates = improved.selectExpr(
        *_PAGE_KEY, "depth", "blocks", "array_remove(blocks, block) AS waiting"
    )
    return measure(
        updates, least_waiting=expr("min(if(size(waiting) > 0, depth, NULL))")
    )


def _explore_blocks(
    edges: DataFrame, entered: DataFrame, block: list[str]
) -> DataFrame:
    """Compute minimum depths within each block, starting from its ``waiting`` (frontier) pages.

    The other pages in ``entered`` were already visited and are omitted unless their depth improves.
    """

    def traverse_block(key: tuple, links: pa.Table, pages: pa.Table) -> pa.Table:
        urls, *endpoints, page_ids = _factorize_urls(
            links["src_url"], links["dst_url"], pages["url"]
        )
        page_depths = pages["depth"].to_numpy()
        waiting = pages["waiting"].to_numpy()
        old_depths = np.full(len(urls), _UNREACHED, np.int32)
        np.minimum.at(old_depths, page_ids[~waiting], page_depths[~waiting])
        depths = _relax_depths(
            old_depths.copy(), *endpoints, page_ids[waiting], page_depths[waiting]
        )
        improved = np.flatnonzero(depths < old_depths)
        key_columns = {
            name: pa.repeat(value, len(improved)) for name, value in zip(block, key)
        }
        return pa.table(
            key_columns | {"url": urls.take(improved), "depth": depths[improved]}
        )

    entered = entered.select(*block, "url", "depth", "waiting")
    blocks = edges.groupBy(block).cogroup(entered.groupBy(block))
    return blocks.applyInArrow(
        traverse_block, entered.drop("waiting").schema.toNullable()
    )


def _factorize_urls(*columns: pa.ChunkedArray) -> tuple:
    """Dictionary-encode URL columns, returning the distinct URLs and then each column's indices."""
    chunks = [chunk for column in columns for chunk in column.chunks]
    encoded = (
        pa.chunked_array(chunks, pa.string())
        .combine_chunks()
        .dictionary_encode("encode")
    )
    bounds = np.cumsum([len(column) for column in columns[:-1]])
    return encoded.dictionary, *np.split(encoded.indices.to_numpy(), bounds)


def _relax_depths(
    depths: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    entered: np.ndarray,
    entry_depths: np.ndarray,
) -> np.ndarray:
    """Relax the outgoing edges of pages whose depth just improved, until the depths converge."""
    targets = targets[np.argsort(sources)]
    out_degrees = np.bincount(sources, minlength=len(depths))
    ends = np.cumsum(out_degrees)
    while len(entered):
        np.minimum.at(depths, entered, entry_depths)
        frontier = np.unique(entered)
        n_links = out_degrees[frontier]
        links = np.repeat(ends[frontier] - np.cumsum(n_links), n_links) + np.arange(
            n_links.sum()
        )
        candidate_depths = np.repeat(depths[frontier] + 1, n_links)
        is_shorter = candidate_depths < depths[targets[links]]
        entered = targets[links[is_shorter]]
        entry_depths = candidate_depths[is_shorter]
    return depths


def orphan_pages(pages: DataFrame, starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``doc_id, host, url, n_sources`` for stored pages unreachable from any start URL.

    A recrawl would miss these pages. ``n_sources`` counts the other pages that link to each one.
    """
    edges = materialize(edges.select(_EDGE_COLUMNS))
    inlinks = edges.where("src_url != dst_url").selectExpr("host", "dst_url AS url")
    reachable = reachable_pages(starts, edges)
    link_stats = (
        inlinks.unionByName(reachable, allowMissingColumns=True)
        .groupBy(_PAGE_KEY)
        .agg(
            F.min("depth").alias("depth"),
            count_if(col("depth").isNull()).alias("n_sources"),
        )
    )
    enriched = lookup_join(
        pages.select("doc_id", *_PAGE_KEY), link_stats, _PAGE_KEY, "left"
    )
    return (
        enriched.where(col("depth").isNull())
        .select("doc_id", *_PAGE_KEY, "n_sources")
        .fillna(0)
    )


def link_islands(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Label each linked page with its weakly connected component (island).

    Returns ``host, url, island, island_size, has_start``, where ``island`` is the smallest URL
    in the component.
    """
    start_flags = starts.select(*_PAGE_KEY, lit(True).alias("is_start"))
    pages = materialize(
        _connected_components(edges.select(_EDGE_COLUMNS)).join(
            start_flags, _PAGE_KEY, "left"
        )
    )
    components = pages.groupBy("host", "leader").agg(
        F.min("url").alias("island"),
        count("*").alias("island_size"),
        (count("is_start") > 0).alias("has_start"),
    )
    return lookup_join(pages, components, ["host", "leader"]).drop("leader", "is_start")


def _connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return ``host, url, leader`` for every edge endpoint; ``leader`` identifies its component.

    A host too large for one block is contracted by merging pages into their neighbours, which
    preserves connectivity, and the contracted graph is solved recursively.
    """
    edges = materialize_table(edges) if level else materialize(edges)
    large_hosts = _find_large_hosts(edges)
    small_edges, large_edges = _split_by_size(edges, large_hosts)
    small_labels = small_edges.groupBy("host").applyInArrow(
        _label_host_components, "host string, url string, leader string"
    )
    if large_hosts.empty:
        return small_labels

    merges = measure(_random_merges(large_edges, level))
    contracted = _relabel_endpoint(
        materialize(_relabel_endpoint(large_edges, merges, "src_url")),
        merges,
        "dst_url",
    )
    components = _connected_components(
        contracted.where("src_url != dst_url"), level + 1
    )
    components = components.withColumnRenamed("url", "into")
    # A contracted vertex with no remaining edges represents an entire component.
    leader = coalesce("leader", "into").alias("leader")
    large_labels = lookup_join(
        merges.rows, components, ["host", "into"], "left"
    ).select(*_PAGE_KEY, leader)
    return small_labels.unionByName(large_labels)


def _random_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each page to the URL with the lowest hash among itself and its neighbours.

    Returns ``host, url, into``. In expectation, this randomised contraction removes a constant
    fraction of the pages (Bögeholz et al., 2020).
    """
    endpoints = ["src_url", "dst_url"]
    hashed = [struct(xxhash64(lit(seed), c), col(c).alias("url")) for c in endpoints]
    candidates = edges.select("host", explode(array(endpoints)), least(*hashed)).toDF(
        *_PAGE_KEY, "to"
    )
    return candidates.groupBy(_PAGE_KEY).agg(F.min("to")["url"].alias("into"))


def _relabel_endpoint(edges: DataFrame, merges: Measured, endpoint: str) -> DataFrame:
    mapping = merges.view(lambda df: df.withColumnRenamed("url", endpoint))
    relabelled = lookup_join(edges, mapping, ["host", endpoint]).withColumn(
        endpoint, col("into")
    )
    return relabelled.select(_EDGE_COLUMNS).distinct()


def _label_host_components(key: tuple, links: pa.Table) -> pa.Table:
    """Label one host's connected components using min-neighbour hooking and pointer jumping."""
    urls, left, right = _factorize_urls(links["src_url"], links["dst_url"])
    parents = np.arange(len(urls), dtype=np.int32)
    while len(cross_edges := np.flatnonzero(left != right)):
        left = left[cross_edges]
        right = right[cross_edges]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    hosts = pa.repeat(key[0], len(urls))
    return pa.table({"host": hosts, "url": urls, "leader": urls.take(parents)})
