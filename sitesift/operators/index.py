"""Search index tables, either read from storage or computed from the documents on demand."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, expr, lit

from sitesift.functions.bm25 import idf
from sitesift.functions.expressions import is_in_values, is_in_any_range
from sitesift.operators import postings as inverted
from sitesift.operators.ranges import Span, covering_spans
from sitesift.scaling import (
    Measured,
    collect_if_small,
    unskewed_lookup_join,
    lookup_join,
    materialize,
    measure,
    rows_per_task,
)

# Maximum number of terms or ids to push down as a predicate on Parquet statistics.
MAX_PUSHED_VALUES = 1_000
# Maximum number of terms to ship with the tasks that scan the documents. A longer list would match
# most postings anyway, so above this limit the scan keeps all of them.
MAX_SCANNED_TERMS = 100_000
_COUNTING_SPEEDUP = 4

# A single-column DataFrame, or a list of its distinct values.
Terms = DataFrame | list[str]


class Index(Protocol):
    """A positional index over titles and bodies. See ``operators.postings`` for the schemas."""

    docs: DataFrame  # doc_id, title, body, and stored-only columns such as host and url
    postings: DataFrame  # one row per posting or per block; ``unpack`` accepts either
    term_stats: DataFrame

    def narrow(self, terms: DataFrame) -> "NarrowIndex":
        """Filter the index to the values of ``terms.term``."""

    def within(self, terms: Terms, spans: list[Span]) -> "StoredIndex":
        """Return an index containing at least ``terms`` and all terms within ``spans``."""

    def covering(self, get_required_terms: "Needs") -> "Index":
        """Return an index that is cheap to reread and contains at least the required terms."""


# Returns DataFrames of ``term`` values and ``lo, hi`` ranges. Called only if the index needs them.
Needs = Callable[[], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class StoredIndex:
    """An index backed by stored tables. ``narrow`` uses predicate pushdown where possible."""

    docs: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    field_stats: DataFrame

    def narrow(self, terms: DataFrame) -> "NarrowIndex":
        distinct_terms = terms.select("term").distinct()
        if (
            term_list := collect_if_small(distinct_terms, MAX_PUSHED_VALUES)
        ) is not None:
            predicate = is_in_values("term", term_list)
            postings = self.postings.where(predicate)
            term_stats = self.term_stats.where(predicate)
        else:
            lookup = measure(distinct_terms)
            term_stats = unskewed_lookup_join(
                self.term_stats, lookup, "term", "left_semi"
            )
            posting_counts = term_stats.groupBy("term").agg(F.sum("df").alias("count"))
            postings = lookup_join(
                self.postings, lookup, ["term"], "left_semi", posting_counts
            )
        weights = _compute_term_weights(term_stats, self.field_stats)
        return NarrowIndex(self.docs, postings, term_stats, self.field_stats, weights)

    def within(self, terms: Terms, spans: list[Span]) -> "StoredIndex":
        if (term_list := _collect_terms_if_few(terms, MAX_PUSHED_VALUES)) is None:
            return self
        predicate = is_in_values("term", term_list) | is_in_any_range("term", spans)
        postings = self.postings.where(predicate)
        term_stats = self.term_stats.where(predicate)
        return replace(self, postings=postings, term_stats=term_stats)

    def covering(self, get_required_terms: Needs) -> Index:
        return self

    @contextmanager
    def cached(self, *tables: str) -> Iterator["StoredIndex"]:
        """Cache the named tables (all by default) on the executors until the context exits.

        Useful for running many small searches against an index on slow storage. Partitions
        cached on a lost executor are reread from storage.
        """
        cached_tables = [getattr(self, name).persist() for name in tables or vars(self)]
        try:
            yield self
        finally:
            for table in cached_tables:
                table.unpersist()


@dataclass(frozen=True)
class ScannedIndex:
    """An index computed on demand, for documents that are searched only once.

    ``narrow`` scans the text once and keeps only the requested postings. The scan reads ``texts``
    if given: the same rows as ``docs``, in more partitions than would be efficient for looking up
    ids, URLs and stored fields.
    """

    docs: DataFrame
    texts: DataFrame | None = None

    @property
    def postings(self) -> DataFrame:
        return inverted.posting_blocks(self.docs)

    @property
    def term_stats(self) -> DataFrame:
        return inverted.term_stats(self.docs)

    def narrow(self, terms: DataFrame) -> "NarrowIndex":
        term_list = collect_if_small(terms.select("term").distinct(), MAX_SCANNED_TERMS)
        index = self._scan(term_list, [])
        if term_list is None:
            return index.narrow(terms)
        weights = _compute_term_weights(index.term_stats, index.field_stats)
        return NarrowIndex(
            self.docs, index.postings, weights.rows, index.field_stats, weights
        )

    def within(self, terms: Terms, spans: list[Span]) -> StoredIndex:
        return self._scan(_collect_terms_if_few(terms, MAX_SCANNED_TERMS), spans)

    def covering(self, get_required_terms: Needs) -> Index:
        terms, ranges = get_required_terms()
        index = self.within(terms, covering_spans(ranges))
        return replace(index, term_stats=materialize(index.term_stats))

    def _scan(self, terms: list[str] | None, spans: list[Span]) -> StoredIndex:
        spans = [(None, None)] if terms is None else spans
        texts = self.docs if self.texts is None else self.texts
        observation = Observation()
        blocks = inverted.blocks_with_counts(texts, terms or [], spans)
        scanned = materialize(
            blocks.observe(observation, expr("nvl(sum(df), 0) AS n_postings"))
        )
        # Counts are summed per block, so one task can handle several times the usual postings.
        is_small = observation.get["n_postings"] <= _COUNTING_SPEEDUP * rows_per_task(
            scanned
        )
        stats_input = scanned.coalesce(1) if is_small else scanned
        is_total = col("term").isNull()
        totals = (
            stats_input.where(is_total)
            .groupBy("field")
            .agg(
                F.sum("df").alias("n_docs"),
                (F.sum("total_tf") / F.sum("df")).alias("avgdl"),
            )
        )
        counts = inverted.sum_term_counts(stats_input.where(~is_total))
        return StoredIndex(
            self.docs, scanned.where(~is_total).drop("df", "total_tf"), counts, totals
        )


@dataclass(frozen=True)
class NarrowIndex:
    """An index filtered to a subset of terms, with corpus-wide statistics.

    Call ``narrow`` once and reuse the result across operators to avoid recomputation. It contains
    no other terms, so use it only with the queries it was built for.
    """

    docs: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    field_stats: DataFrame
    weights: Measured  # field, term, df, total_tf, idf, avgdl

    def narrow(self, terms: DataFrame) -> "NarrowIndex":
        return self

    def within(self, terms: Terms, spans: list[Span]) -> StoredIndex:
        return StoredIndex(self.docs, self.postings, self.term_stats, self.field_stats)

    def covering(self, get_required_terms: Needs) -> Index:
        return self

    def only_documents(self, candidates: DataFrame) -> "NarrowIndex":
        """Restrict matches to the documents in ``candidates.doc_id`` without affecting scores."""
        postings = inverted.unpack(self.postings)
        ids = candidates.select("doc_id").distinct()
        return replace(
            self, postings=unskewed_lookup_join(postings, ids, "doc_id", "left_semi")
        )


def _collect_terms_if_few(terms: Terms, limit: int) -> list[str] | None:
    if isinstance(terms, list):
        return terms if len(terms) <= limit else None
    return collect_if_small(terms.distinct(), limit)


def _compute_term_weights(term_stats: DataFrame, field_stats: DataFrame) -> Measured:
    # Field statistics have one row per field, so they are safe to broadcast.
    stats = term_stats.join(broadcast(field_stats), "field")
    idf_col = idf(col("df"), col("n_docs")).alias("idf")
    weights = stats.select("field", "term", "df", "total_tf", idf_col, "avgdl")
    return measure(weights, max_df=F.max("df"))


def domain_stats(docs: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Return ``domain, pages_indexed, listed``, including hosts in ``listed`` with no pages."""

    def to_stats(df: DataFrame, n_pages: int, is_listed: bool) -> DataFrame:
        projected = df.select("host", lit(n_pages), lit(is_listed))
        return projected.toDF("domain", "pages_indexed", "listed")

    stats = to_stats(docs, 1, False)
    return sum_domain_stats(
        stats if listed is None else stats.union(to_stats(listed, 0, True))
    )


def sum_domain_stats(partial_stats: DataFrame) -> DataFrame:
    """Aggregate partial ``domain_stats`` results by domain."""
    return partial_stats.groupBy("domain").agg(
        F.sum("pages_indexed").alias("pages_indexed"), bool_or("listed").alias("listed")
    )
