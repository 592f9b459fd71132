"""Build, open and update the stored index.

Each version contains ``docs``, ``postings``, ``term_stats``, ``field_stats`` and ``domain_stats``,
plus the domain report as an attachment. Postings are range-partitioned and sorted by term, so a
search reads few row groups, and by document within a term, so a common term spans many files.
The report file is optional; if it is missing, ``domain_report_path`` generates it on demand.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from sitesift.functions.text import null_to_empty
from sitesift.limits import BODY_BYTES, MAX_PAGES_PER_DOMAIN, TITLE_BYTES
from sitesift.operators import postings as inverted
from sitesift.operators import records
from sitesift.operators.index import StoredIndex, domain_stats, sum_domain_stats
from sitesift.operators.recrawl import CHANGE_ORDER, pending_changes, rows_of_pages
from sitesift.operators.term_order import postings_by_term
from sitesift.scaling import lookup_join, materialize
from sitesift.session import run_concurrently, scratch_path
from sitesift.sources.domain_report import write_domain_report
from sitesift.sources.record_folders import (
    domain_folders,
    list_record_folder,
    read_record_folder,
)
from sitesift.sources.store import Draft, Snapshot, Store

DOMAIN_REPORT_FILE = "domains.json"

_TERM_KEY = ["term", "field"]


def index_from_snapshot(snapshot: Snapshot) -> StoredIndex:
    """Load the index from a store snapshot."""
    return StoredIndex(
        *map(snapshot.read, ("docs", "postings", "term_stats", "field_stats"))
    )


def open_index(store: Store) -> StoredIndex:
    """Open the latest published index, isolated from later versions. Raises if none exists."""
    return index_from_snapshot(store.open())


def domain_report_path(version: Snapshot) -> str:
    """Return the domain report's path, generating it in scratch space if none is attached."""
    if DOMAIN_REPORT_FILE in version.attachments:
        return version.attachment(DOMAIN_REPORT_FILE)
    path = f"{scratch_path(version.spark, 'report')}/{DOMAIN_REPORT_FILE}"
    write_domain_report(version.read("domain_stats"), path)
    return path


def build_index(
    docs: DataFrame, store: Store, listed: DataFrame | None = None
) -> Snapshot:
    """Build an index from scratch and publish it, replacing the previous index.

    The hosts in ``listed`` appear in the domain report even if they have no documents.
    """
    draft = store.rebuild()
    write_index(draft, docs, listed)
    return draft.publish()


def write_index(
    draft: Draft, docs: DataFrame, listed: DataFrame | None = None, report: bool = True
) -> None:
    """Write the tables of ``build_index``, plus the domain report file if ``report`` is true."""
    docs = draft.write("docs", _select_stored_fields(docs), sort_by=["doc_id"])

    def write_postings_and_stats() -> None:
        postings = write_postings(draft, docs)
        term_stats = draft.write(
            "term_stats", inverted.term_stats_from_postings(postings), _TERM_KEY
        )
        draft.write("field_stats", inverted.field_stats_from_terms(term_stats, docs))

    run_concurrently(
        draft.spark,
        write_postings_and_stats,
        lambda: write_domains(draft, listed, report),
    )


def write_domains(draft: Draft, listed: DataFrame | None, report: bool = True) -> None:
    """Write document counts per domain, including hosts in ``listed`` that have no documents."""
    draft.write("domain_stats", domain_stats(draft.read("docs"), listed))
    _refresh_report(draft, report)


def write_postings(draft: Draft, docs: DataFrame) -> DataFrame:
    """Write the documents' ``postings`` sorted by term, and return the written table."""
    return draft.write("postings", postings_by_term(docs), _TERM_KEY, presorted=True)


def update_index(
    draft: Draft,
    added: DataFrame,
    removed: DataFrame | None = None,
    listed: DataFrame | None = None,
    report: bool = True,
) -> None:
    """Delete the documents in ``removed.doc_id`` and insert ``added``, creating the index if needed.

    Only those documents are tokenized: statistics are updated incrementally by adding the new
    counts and subtracting the old. Documents and postings are appended or, if ``removed`` is
    given, rewritten without the removed documents. See ``write_index`` for ``report``.
    """
    if not draft.has("docs"):
        write_index(draft, added, listed, report)
        return
    new_docs = materialize(_select_stored_fields(added))
    term_counts, domain_counts = inverted.partial_term_counts(new_docs), domain_stats(
        new_docs, listed
    )
    old_docs = None
    if removed is not None:
        old_docs = materialize(rows_of_pages(draft.read("docs"), removed))
        old_counts = inverted.partial_term_counts(old_docs)
        term_counts = term_counts.union(_negate_counts(old_counts, "df", "total_tf"))
        domain_counts = domain_counts.union(
            _negate_counts(domain_stats(old_docs), "pages_indexed")
        )

    def append_or_upsert(table: str, df: DataFrame) -> None:
        if old_docs is None:
            draft.append(table, df)
        else:
            draft.upsert(table, df, ["doc_id"], replaces=old_docs)

    run_concurrently(
        draft.spark,
        lambda: append_or_upsert("docs", new_docs),
        lambda: append_or_upsert("postings", postings_by_term(new_docs)),
        lambda: _update_term_statistics(draft, term_counts),
        lambda: _update_domain_counts(draft, domain_counts, report),
    )


def _select_stored_fields(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", "host", "url", *(null_to_empty(f).alias(f) for f in inverted.FIELDS)
    )


def _negate_counts(df: DataFrame, *count_columns: str) -> DataFrame:
    return df.withColumns({name: -col(name) for name in count_columns})


def _update_term_statistics(draft: Draft, term_counts: DataFrame) -> None:
    deltas = materialize(inverted.sum_term_counts(term_counts))
    is_total = col("term").isNull()
    term_deltas = deltas.where(~is_total & ((col("df") != 0) | (col("total_tf") != 0)))
    previous_totals = draft.read("field_stats").select(
        "field", "n_docs", "total_tokens"
    )
    totals = previous_totals.union(
        deltas.where(is_total).select("field", "df", "total_tf")
    )

    def merge_term_counts(counts: DataFrame) -> DataFrame:
        return inverted.sum_term_counts(counts).where(col("df") > 0)

    run_concurrently(
        draft.spark,
        lambda: draft.accumulate(
            "term_stats", term_deltas, _TERM_KEY, merge_term_counts
        ),
        lambda: draft.write("field_stats", inverted.sum_field_totals(totals)),
    )


def _update_domain_counts(draft: Draft, domain_counts: DataFrame, report: bool) -> None:
    def merge_domain_counts(counts: DataFrame) -> DataFrame:
        return sum_domain_stats(counts).where(
            col("listed") | (col("pages_indexed") > 0)
        )

    draft.accumulate("domain_stats", domain_counts, ["domain"], merge_domain_counts)
    _refresh_report(draft, report)


def _refresh_report(draft: Draft, report: bool) -> None:
    """Attach an updated domain report if ``report`` is true; otherwise detach the stale one."""
    if report:
        write_domain_report(
            draft.read("domain_stats"), draft.attach(DOMAIN_REPORT_FILE)
        )
    else:
        draft.attachments.pop(DOMAIN_REPORT_FILE, None)


def apply_recrawl(changes: DataFrame, store: Store) -> Snapshot:
    """Apply a recrawl's changes to the index and publish the next version.

    As in the page store, changes that were already applied or superseded are ignored.
    """
    draft = store.open().amend()
    pending = pending_changes(changes, draft.read_if_present("changes"))
    run_concurrently(
        store.spark,
        lambda: update_index(draft, pending.where(~col("gone")), removed=pending),
        lambda: draft.upsert(
            "changes", pending.select("doc_id", *CHANGE_ORDER), ["doc_id"]
        ),
    )
    return draft.publish()


def import_record_files(files: DataFrame, store: Store) -> Snapshot:
    """Publish valid record files as untruncated ``pages``, and invalid ones as ``quarantine``."""
    validated = records.validate_records(records.assign_doc_ids(files))
    pages = records.decode_records(records.valid_files(validated))
    return store.publish(pages=pages, quarantine=records.rejected_files(validated))


def index_record_files(
    files: DataFrame,
    store: Store,
    listed: DataFrame | None = None,
    max_pages: int | None = MAX_PAGES_PER_DOMAIN,
    title_bytes: int = TITLE_BYTES,
    body_bytes: int = BODY_BYTES,
) -> Snapshot:
    """Index each domain's first ``max_pages`` valid files; write invalid ones to ``quarantine``.

    Valid files beyond that limit are listed in ``over_limit``. The report covers every domain that
    has a file, plus the hosts in ``listed``. File contents are never shuffled.
    """
    validated = records.validate_records(records.assign_doc_ids(files))
    valid, over_limit = records.valid_files(validated), lit(False)
    if max_pages is not None and (
        last_paths := records.last_indexed_paths(validated, max_pages)
    ):
        valid = lookup_join(valid, last_paths, ["host"], "left")
        over_limit = coalesce(col("path") > col("last_path"), lit(False))
    docs = records.decode_documents(valid.where(~over_limit), title_bytes, body_bytes)
    domains = validated.select(col("domain").alias("host")).dropna()
    if listed is not None:
        domains = domains.union(listed.select("host"))
    draft = store.rebuild()

    def write_audit_tables() -> None:
        quarantine = draft.write("quarantine", records.rejected_files(validated))
        draft.write("file_counts", records.count_files(validated, quarantine))
        draft.write(
            "over_limit", valid.where(over_limit).selectExpr("path", "host AS domain")
        )

    run_concurrently(
        store.spark, lambda: write_index(draft, docs, domains), write_audit_tables
    )
    return draft.publish()


def index_record_folder(root: str, store: Store, **limits: int | None) -> Snapshot:
    """Run ``index_record_files`` on one folder per domain. Empty folders are reported too."""
    entries = list_record_folder(store.spark, root)
    files = read_record_folder(root, entries)
    return index_record_files(files, store, domain_folders(entries), **limits)
