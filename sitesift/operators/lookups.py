"""Joins of clause slots to postings, for all documents or only for candidate documents.

Each slot (see ``matching``) here refers to one term dictionary entry and carries its ``df``,
``idf`` and ``avgdl``. By default it is joined to that entry's full posting list. A slot flagged
``looked_up`` is joined only to the postings of its search's candidates: the documents that match
a slot flagged ``leads``. With this semi-join, a common term in a selective search costs only as
much as the rare term.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct, when

from sitesift.functions.bm25 import quantize_length
from sitesift.functions.expressions import is_in_values
from sitesift.operators.index import MAX_PUSHED_VALUES
from sitesift.operators.matching import repartition_by_document
from sitesift.scaling import (
    Measured,
    unskewed_lookup_join,
    lookup_join,
    measure,
    estimate_row_bytes,
    rows_per_task,
)

_TERM_KEY = ["field", "term"]
_FLAG_COLUMNS = ("in_phrase", "in_range", "leads", "looked_up")
# Maximum number of slots for which term filters are pushed down to each postings scan.
_FEW_SLOTS = 10 * MAX_PUSHED_VALUES


@dataclass(frozen=True)
class Lookups:
    """Slots with their size metrics, and a superset of the postings that match them."""

    postings: DataFrame
    slots: Measured
    uses: list[
        Row
    ]  # distinct flags and fields of the slots, plus terms if there are few slots
    asked: Measured | None = None  # posting lookup keys: asker, field, term, doc_id

    @staticmethod
    def of(
        postings: DataFrame, slots: DataFrame, term_predicate: str = "false"
    ) -> "Lookups":
        """Build ``Lookups`` by measuring slots that have ``search_id`` and the ``_FLAG_COLUMNS``.

        Terms are collected only for slots matching ``term_predicate``, a SQL condition that must
        select a small number of rows.
        """
        slots = slots.withColumn("asker", expr("if(looked_up, string(search_id), '')"))
        term = when(expr(term_predicate), col("term")).alias("term")
        measured = measure(
            slots,
            uses=collect_set(struct(*_FLAG_COLUMNS, "field", term)),
            n_streamed=expr("coalesce(sum(if(looked_up, 0, df)), 0)"),
            n_exact=expr("count_if(NOT in_range)"),
            exact_bytes=F.sum(
                when(~col("in_range"), estimate_row_bytes(slots)).otherwise(0)
            ),
        )
        return Lookups(postings, measured, measured.metrics["uses"])

    def with_slots(self, slots: DataFrame) -> "Lookups":
        """Return ``Lookups`` for a subset of these slots with updated flags.

        A range that expands to many terms does not prevent exact terms from being collected.
        """
        n_rows, n_exact = (self.slots.metrics[name] for name in ("n_rows", "n_exact"))
        term_predicate = f"if(in_range, {n_rows}, {n_exact}) <= {_FEW_SLOTS}"
        return Lookups.of(self.postings, slots, term_predicate)

    @property
    def n_tasks(self) -> int:
        """Estimated number of tasks needed for the joined slots and postings."""
        n_lookups = self.asked.metrics["n_rows"] if self.asked else 0
        return (self.slots.metrics["n_streamed"] + n_lookups) // rows_per_task(
            self.postings
        )

    def having(self, **flags: bool) -> "Lookups":
        """Filter to the slots with the given flag values."""
        uses = [
            use for use in self.uses if all(use[name] == flags[name] for name in flags)
        ]
        slots = self.slots.where(
            " AND ".join(f"{name} = {flags[name]}" for name in flags)
        )
        return replace(self, slots=slots, uses=uses)

    def parts(self) -> list["Lookups"]:
        """Split exact slots from range slots if together they are too large to broadcast."""
        ranges = self.having(in_range=True)
        exact = self.having(in_range=False)
        if self.slots.small or not (ranges.uses and exact.uses):
            return [self]
        exact_slots = replace(exact.slots, max_bytes=self.slots.metrics["exact_bytes"])
        return [replace(exact, slots=exact_slots), ranges]

    def with_candidates(self, extra_candidates: DataFrame | None) -> "Lookups":
        """Add posting lookup keys for documents matching a lead slot or in ``extra_candidates``."""
        lookups = self.having(looked_up=True)
        if not lookups.uses:
            return self
        leads = self.having(leads=True)
        hits = lookup_join(
            leads._listed_postings(),
            leads.slots,
            _TERM_KEY,
            sizes=leads._sizes(_TERM_KEY),
        )
        candidates = hits.select("search_id", "doc_id")
        if extra_candidates is not None:
            candidates = candidates.union(extra_candidates)
        terms = lookups.slots.select("search_id", "asker", *_TERM_KEY).gathered()
        distinct_terms = terms.view(lambda df: df.distinct())
        lookup_keys = lookup_join(candidates.distinct(), distinct_terms, ["search_id"])
        return replace(self, asked=measure(lookup_keys.drop("search_id")))

    def filled(self) -> DataFrame:
        """Join each slot to its postings, partitioned by ``doc_id`` if the slots are broadcast."""
        lookups = self.having(looked_up=True)
        join_keys = _TERM_KEY
        postings = self.having(looked_up=False)._own_postings()
        if lookups.uses:
            # A broadcast join has no shuffle, so prefiltering with a semi-join is unnecessary.
            source = (
                lookups._listed_postings()
                if self.asked.small
                else lookups._own_postings()
            )
            matched = unskewed_lookup_join(
                source, self.asked, [*_TERM_KEY, "doc_id"], "inner"
            )
            postings = matched.unionByName(postings.withColumn("asker", lit("")))
            join_keys = [*_TERM_KEY, "asker"]
        postings = postings.withColumn("coarse_dl", quantize_length(col("dl")))
        if self.slots.small:
            postings = self.spread(postings)
        return lookup_join(
            postings, self.slots, join_keys, sizes=self._sizes(join_keys)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by ``doc_id`` so that per-document aggregations need no further shuffle."""
        return repartition_by_document(df, self.n_tasks)

    def _terms(self) -> list[str] | None:
        terms = {use.term for use in self.uses}
        return (
            None if None in terms or len(terms) > MAX_PUSHED_VALUES else sorted(terms)
        )

    def _listed_postings(self) -> DataFrame:
        """Filter postings with the field and term predicates that can be pushed down."""
        fields = sorted({use.field for use in self.uses})
        terms = self._terms()
        postings = self.postings.where(is_in_values("field", fields))
        return (
            postings if terms is None else postings.where(is_in_values("term", terms))
        )

    def _own_postings(self) -> DataFrame:
        """Prefilter postings before a shuffle, using pushdown or a broadcast semi-join."""
        if self._terms() is not None or not self.slots.small:
            return self._listed_postings()
        return lookup_join(self._listed_postings(), self.slots, _TERM_KEY, "left_semi")

    def _sizes(self, join_keys: list[str]) -> DataFrame:
        return self.slots.rows.select(*join_keys, col("df").alias("count")).distinct()
