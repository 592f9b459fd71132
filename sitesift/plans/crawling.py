"""Crawl jobs that decide what to fetch and store. An external fetcher makes the HTTP requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sitesift.functions.pages import page_text
from sitesift.limits import CRAWLER_NAME, MAX_VISITS_PER_HOST
from sitesift.operators import links, sketches, visits
from sitesift.operators.numbering import number_rows
from sitesift.operators.robots import (
    allowed_urls,
    parse_robots_rules,
    compile_robots_rules,
)
from sitesift.operators.site_graph import reachable_pages
from sitesift.plans.page_store import write_pages
from sitesift.scaling import lookup_join, materialize
from sitesift.session import run_concurrently
from sitesift.sources.store import Draft, Snapshot, Store
from sitesift.sources.tables import compute_fingerprints, read_table


def ingest_fetches(
    fetches: DataFrame,
    store: Store,
    budget: int = MAX_VISITS_PER_HOST,
    keep: Column | None = None,
    extract: visits.Extractor = page_text,
) -> Snapshot:
    """Publish a fetch log as a page store, with every dropped fetch in ``rejects``.

    ``keep`` is an optional predicate on the canonical ``url`` and ``host``, and ``extract``
    parses ``title`` and ``body`` from a response.
    """
    draft = store.rebuild()
    write_ingested(draft, fetches, budget, keep, extract)
    return draft.publish()


def write_ingested(
    draft: Draft,
    fetches: DataFrame,
    budget: int = MAX_VISITS_PER_HOST,
    keep: Column | None = None,
    extract: visits.Extractor = page_text,
) -> None:
    """Write the output tables of ``ingest_fetches`` to ``draft``."""
    outcomes = materialize(
        visits.assign_outcomes(visits.build_fetch_log(fetches), budget, keep)
    )
    stored = visits.stored_fetches(outcomes)
    run_concurrently(
        draft.spark,
        lambda: write_pages(
            draft, visits.extract_numbered_pages(stored, fetches, extract)
        ),
        lambda: draft.write("rejects", visits.dropped_fetches(outcomes)),
    )


def publish_links(
    fetches: DataFrame, store: Store, budget: int = MAX_VISITS_PER_HOST
) -> Snapshot:
    """Publish the ``links`` of the pages that ingestion stores."""
    stored = visits.stored_fetches(
        visits.assign_outcomes(visits.build_fetch_log(fetches), budget)
    )
    return store.publish(links=links.extract_links(stored, fetches))


def publish_start_urls(sites: DataFrame, store: Store) -> Snapshot:
    """Publish the ``start_urls`` of a seed list, with its invalid entries in ``unusable``."""
    return store.publish(
        start_urls=visits.start_urls(sites), unusable=visits.invalid_sites(sites)
    )


def publish_fetch_list(
    sites: DataFrame,
    fetches: DataFrame,
    robots_files: DataFrame,
    store: Store,
    budget: int = MAX_VISITS_PER_HOST,
    crawler: str = CRAWLER_NAME,
) -> Snapshot:
    """Publish the fetcher's next ``fetch_list``, partitioned by host and sorted by slot."""
    robots = compile_robots_rules(parse_robots_rules(robots_files, crawler))
    scheduled = links.schedule_fetches(
        visits.start_urls(sites), fetches, robots, budget
    )
    draft = store.rebuild()
    # The budget caps the rows per host, which bounds partition skew.
    draft.write("fetch_list", scheduled.repartition("host"), sort_by=["host", "slot"])
    return draft.publish()


def publish_visited_filter(visited: DataFrame, store: Store) -> Snapshot:
    """Publish a Bloom filter of the visited URLs, using about three bytes per URL."""
    n_blocks = sketches.required_filter_blocks(visited.count())
    draft = store.rebuild()
    draft.write(
        "blocks", sketches.build_visited_filter(visited, n_blocks), sort_by=["block"]
    )
    return draft.publish(n_blocks=n_blocks)


def filtered_frontier(page_links: DataFrame, store: Store) -> DataFrame:
    """Return the same-host link targets not in the published Bloom filter of visited URLs."""
    snapshot = store.open()
    blocks = snapshot.read("blocks")
    n_blocks = snapshot.notes["n_blocks"]
    return sketches.filter_definitely_unvisited(
        links.link_targets(page_links).distinct(), blocks, n_blocks
    )


def crawl_sites(
    sites_path: str,
    fetches_path: str,
    robots_path: str,
    store: Store,
    only_sites: Sequence[str] = (),
    budget: int = MAX_VISITS_PER_HOST,
    crawler: str = CRAWLER_NAME,
) -> Snapshot:
    """Crawl all listed sites, or just ``only_sites``, from recorded responses into a page store.

    The crawl follows same-host links from the start URLs, subject to robots rules, and applies
    each host's budget in order of link depth. Its stages are checkpointed under
    ``<store>/stages``, so an interrupted crawl resumes after the last completed stage.
    """
    spark = store.spark
    fetches = read_table(spark, fetches_path, "fetches", spread=True)
    robots_files = read_table(spark, robots_path, "robots_files")
    sites = read_table(spark, sites_path, "start_sites")
    if only_sites:
        sites = spark.createDataFrame([(site,) for site in only_sites], sites.schema)
    seeds = materialize(visits.start_urls(sites))
    inputs = {
        "tables": compute_fingerprints(spark, sites_path, fetches_path, robots_path),
        "sites": list(only_sites),
        "crawler": crawler,
    }

    def write_link_graph(draft: Draft) -> None:
        visitable = draft.write(
            "visitable", _allowed_visits(fetches, seeds, robots_files, crawler)
        )
        page_links = links.extract_links(
            visitable.where(col("verdict") == "html"), fetches
        )
        edges = page_links.where(links.is_same_host_link()).withColumnRenamed(
            "src_host", "host"
        )
        draft.write("edges", edges.drop("dst_host"))

    graph = store.child("stages/graph").build_once(inputs, write_link_graph)

    def write_reachable_visits(draft: Draft) -> None:
        depths = reachable_pages(seeds, graph.read("edges"))
        draft.write("visited", graph.read("visitable").join(depths, ["host", "url"]))

    visited = (
        store.child("stages/visited")
        .build_once(inputs, write_reachable_visits)
        .read("visited")
    )

    def write_pages_within_budget(draft: Draft) -> None:
        within_budget = number_rows(
            visited, "host", ["depth", "fetch_id"], "visit_no", first=budget
        )
        html_visits = materialize(within_budget.where(col("verdict") == "html"))
        write_pages(
            draft,
            visits.extract_numbered_pages(html_visits, fetches, first_by=("depth",)),
        )

    return store.build_once(inputs | {"budget": budget}, write_pages_within_budget)


def _allowed_visits(
    fetches: DataFrame, seeds: DataFrame, robots_files: DataFrame, crawler: str
) -> DataFrame:
    """Return the visits on the seed hosts that robots rules allow."""
    all_visits = visits.filter_visits(
        visits.assign_outcomes(visits.build_fetch_log(fetches), budget=None)
    )
    seed_host_visits = lookup_join(
        all_visits, seeds.select("host"), ["host"], "left_semi"
    )
    return allowed_urls(
        seed_host_visits,
        compile_robots_rules(parse_robots_rules(robots_files, crawler)),
    )
