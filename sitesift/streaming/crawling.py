"""Streaming jobs that process crawl responses, links and recrawl changes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sitesift.functions.pages import response_verdict
from sitesift.limits import CRAWLER_NAME, MAX_VISITS_PER_HOST
from sitesift.operators import visits
from sitesift.operators.links import link_targets
from sitesift.operators.numbering import number_rows
from sitesift.operators.robots import (
    allowed_urls,
    parse_robots_rules,
    compile_robots_rules,
)
from sitesift.plans.page_store import apply_changes
from sitesift.scaling import Measured, unskewed_lookup_join, lookup_join, measure
from sitesift.session import run_concurrently
from sitesift.sources.store import Draft, Store
from sitesift.streaming.runner import deduplicate_stream, publish_batches


def stream_ingest(
    fetches: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write the page from each URL's visit to ``pages`` and all other fetches to ``rejects``.

    Visited URLs are tracked in streaming state, so batches are append-only and identify visits
    without reading stored tables. The exception is a late-arriving fetch with a lower id, which
    supersedes its URL's visit: the folder containing the superseded page is rewritten without it.
    """
    fetches_and_updates = fetches.unionByName(
        _track_fetch_state(fetches), allowMissingColumns=True
    )
    return publish_batches(fetches_and_updates, store, _ingest_batch, trigger_interval)


def _track_fetch_state(fetches: DataFrame) -> DataFrame:
    """Return ``fetch_id, news`` state updates for the fetch ids and URLs in each batch.

    An id's update indicates whether it is new. A URL's update identifies its current visit, plus
    its original visit if superseded. With partial aggregation, each task emits one row per key
    regardless of how often the key occurs.
    """
    fetch_log = visits.normalize_urls(
        fetches.withColumn("verdict", response_verdict(col("html")))
    )
    # In a stream, current_timestamp() is the batch timestamp, which is preserved on replay.
    events = fetch_log.select(
        *visits.TRIAGE_COLUMNS,
        current_timestamp().alias("batch_time"),
        explode(lit([False, True])).alias("of_url"),
    ).where(~col("of_url") | visits.is_successful_fetch())
    visit = when(col("of_url"), struct(*visits.TRIAGE_COLUMNS)).alias("visit")
    state_keys = expr("if(of_url, url, NULL) AS page"), expr(
        "if(of_url, NULL, fetch_id) AS id"
    )
    states = events.groupBy(*state_keys).agg(
        F.min("fetch_id").alias("fetch_id"),
        F.min(struct("batch_time", visit)).alias("first"),
        F.max("batch_time").alias("last_time"),
    )
    state_update = struct(
        expr("page IS NULL AND first.batch_time = last_time AS is_new"),
        expr("page IS NOT NULL AS is_visit"),
        expr("if(first.visit.fetch_id > fetch_id, first.visit, NULL) AS displaced"),
    )
    return states.select("fetch_id", state_update.alias("news"))


def _ingest_batch(draft: Draft, batch: DataFrame) -> None:
    fetches = batch.where("news IS NULL").drop("news")
    state_updates = (
        batch.where("news IS NOT NULL")
        .groupBy("fetch_id")
        .agg(
            *(
                F.max(f"news.{name}").alias(name)
                for name in ("is_new", "is_visit", "displaced")
            )
        )
    )
    new_fetches = visits.build_fetch_log(fetches).join(
        state_updates.where("is_new"), "fetch_id"
    )
    classified = measure(
        new_fetches.select(
            *visits.TRIAGE_COLUMNS, visits.outcome_column(col("is_visit")), "displaced"
        ),
        n_late=count("displaced"),
    )
    outcomes = classified.rows.drop("displaced")
    if classified.metrics["n_late"]:
        superseded = _retract_superseded_visits(
            draft, classified.where("displaced IS NOT NULL")
        )
        outcomes = outcomes.union(superseded.withColumn("outcome", lit("repeat")))
    pages = visits.to_pages(visits.stored_fetches(outcomes), fetches)
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            "pages", pages.select("url", "host", "doc_id", "title", "body")
        ),
        lambda: draft.append("rejects", visits.dropped_fetches(outcomes)),
    )


def _retract_superseded_visits(draft: Draft, late_visits: Measured) -> DataFrame:
    """Retract and return the visits superseded by late-arriving ones.

    Streaming state holds each URL's original visit. Its occasional replacements are stored in
    the ``late_visits`` table.
    """
    prior_visits = late_visits.rows.select("displaced.*")
    if draft.has("late_visits"):
        prior_late_visits = unskewed_lookup_join(
            draft.read("late_visits"), late_visits.select("url"), "url", "left_semi"
        )
        prior_visits = prior_visits.unionByName(prior_late_visits)
    current_visits = prior_visits.groupBy("url").agg(
        F.min(struct(*visits.TRIAGE_COLUMNS)).alias("visit")
    )
    superseded = measure(current_visits.select("visit.*"))
    run_concurrently(
        draft.spark,
        lambda: draft.delete(
            "pages", superseded.select(col("fetch_id").alias("doc_id"))
        ),
        lambda: draft.delete("rejects", superseded.ids("fetch_id")),
        lambda: draft.append(
            "late_visits", late_visits.rows.select(visits.TRIAGE_COLUMNS)
        ),
    )
    return superseded.rows


def stream_visit_budget(
    fetches: DataFrame,
    store: Store,
    budgets: Sequence[int] = (MAX_VISITS_PER_HOST,),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """For each crawl budget, append new URLs to ``admissions`` until their host reaches it.

    The ``hosts`` table tracks the running count of candidate URLs per host in ``n_urls``.
    """
    successful_fetches = visits.normalize_urls(fetches).where(
        visits.is_successful_fetch()
    )
    new_urls = deduplicate_stream(
        successful_fetches, ["url", "host"], F.min("fetch_id").alias("fetch_id")
    )

    def sum_url_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("host").agg(F.sum("n_urls").alias("n_urls"))

    def admit_urls(draft: Draft, candidates: DataFrame) -> None:
        counts = candidates.groupBy("host").agg(count("*").alias("n_urls"))
        ranked_urls = number_rows(
            candidates, "host", ["fetch_id"], "visit_no", first=max(budgets)
        )
        if draft.has("hosts"):
            # The largest budget caps the rows per host, which limits skew in this join.
            ranked_urls = ranked_urls.join(draft.read("hosts"), "host", "left")
            ranked_urls = ranked_urls.withColumn(
                "visit_no", col("visit_no") + coalesce("n_urls", lit(0))
            )
        admitted_urls = ranked_urls.select(
            explode(lit(list(budgets))).alias("budget"),
            "host",
            "url",
            "fetch_id",
            "visit_no",
        ).where(col("visit_no") <= col("budget"))
        run_concurrently(
            draft.spark,
            lambda: draft.append("admissions", admitted_urls),
            lambda: draft.accumulate("hosts", counts, ["host"], sum_url_counts),
        )

    return publish_batches(new_urls, store, admit_urls, trigger_interval)


def get_budget_usage(store: Store) -> DataFrame:
    """Return ``budget, host, n_admitted, n_refused`` from the ``stream_visit_budget`` tables."""
    snapshot = store.open()
    return (
        snapshot.read("admissions")
        .groupBy("budget", "host")
        .agg(count("*").alias("n_admitted"))
        .join(snapshot.read("hosts"), "host")
        .selectExpr("budget", "host", "n_admitted", "n_urls - n_admitted AS n_refused")
    )


def stream_frontier(
    links: DataFrame,
    visited: DataFrame,
    robots_files: DataFrame,
    store: Store,
    user_agent: str = CRAWLER_NAME,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append every unvisited, allowed same-host link target to ``queue``, exactly once."""
    robots_rules = compile_robots_rules(parse_robots_rules(robots_files, user_agent))

    def enqueue_urls(draft: Draft, targets: DataFrame) -> None:
        visited_targets = lookup_join(
            visited.select("url"), targets.select("url"), ["url"], "left_semi"
        )
        unvisited_targets = targets.join(visited_targets.distinct(), "url", "left_anti")
        draft.append(
            "queue", allowed_urls(unvisited_targets, robots_rules).select("host", "url")
        )

    new_targets = deduplicate_stream(link_targets(links), ["url", "host"])
    return publish_batches(new_targets, store, enqueue_urls, trigger_interval)


def stream_recrawl(
    changes: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply recrawl changes, which may arrive out of order, to an existing page store.

    Fails if the store has no published version. Each batch rewrites the pages, so prefer large,
    infrequent batches.
    """
    store.open()
    return publish_batches(
        changes, store, partial(apply_changes, by_value=False), trigger_interval
    )
