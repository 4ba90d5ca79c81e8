"""Load payloads into the core tables as one run, or export them as plain Parquet."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formleaf.functions.outline import DEFAULT_RULES, TagRules
from formleaf.operators.audit import count_table_rows
from formleaf.operators.manifests import build_document_manifests
from formleaf.operators.parse import ensure_parallelism
from formleaf.operators.shred import Run, shred, build_table_rows
from formleaf.operators.skew import sum_by_key, collect_config_rows
from formleaf.schemas import (
    ERRORS,
    LEAVES,
    RECORDS,
    RUN_KEY,
    SUBMISSION_KEY,
    SUBMISSIONS,
    CoreTables,
)
from formleaf.sources.ledger import FINISHED, OPENED
from formleaf.sources.listing import MATCH_ALL_PREFIXES
from formleaf.sources.payloads import (
    DEFAULT_LAYOUT,
    PayloadLayout,
    SourceRowCounter,
    read_forms,
)
from formleaf.sources.stores import CoreStore
from formleaf.sources.tables import replace_table
from formleaf.sources.xml_files import DEFAULT_SOURCE, read_xml_files
from formleaf.workspace import run_concurrently, staged

_log = logging.getLogger(__name__)

# Store readers see nothing until the last step completes. For readers of the raw files, records
# are written after their leaves, so that a load never appears current while its leaves are missing.
WRITE_STEPS = ((LEAVES, ERRORS, SUBMISSIONS), (RECORDS,))


class WithdrawnRunError(RuntimeError):
    """Raised when loading under a withdrawn run's id, since readers would never see the rows."""


@dataclass(frozen=True)
class LoadReport:
    """Counts of the payloads that a run loaded and quarantined."""

    run_id: str
    loaded: int
    quarantined: int


def _progress_key(run_id: str) -> str:
    return f"runs/{run_id}"


def mark_run_started(store: CoreStore, run_id: str) -> None:
    """Write an empty checkpoint so that a load with this id checks the ledger for completion."""
    store.save_note(_progress_key(run_id), {})


def _build_load_report(run_id: str, manifest: Sequence) -> LoadReport:
    loaded, failed = (
        sum(entry[name] for entry in manifest)
        for name in ("parsed_rows", "errored_rows")
    )
    return LoadReport(run_id, loaded, failed)


def get_finished_run_report(store: CoreStore, run_id: str) -> LoadReport | None:
    """Return the run's report, or None if the run has not finished."""
    if not store.has_note(_progress_key(run_id)):
        return None
    if (progress := store.note(_progress_key(run_id))).get("finished"):
        return LoadReport(
            run_id, progress["input"]["loaded"], progress["input"]["quarantined"]
        )
    # The run may have been interrupted between its final ledger entry and its final checkpoint.
    entry = store.ledger.find(run_id)
    return (
        _build_load_report(run_id, entry.manifest)
        if entry and entry.finished_at
        else None
    )


def already_loaded(store: CoreStore, run: Run) -> LoadReport | None:
    """Like :func:`get_finished_run_report`, for a run about to start. Raises if it is withdrawn."""
    if run.run_id in store.ledger.withdrawn():
        raise WithdrawnRunError(
            f"Run {run.run_id} is withdrawn. Reinstate it, or use a new id."
        )
    return get_finished_run_report(store, run.run_id)


def _build_manifest_and_digest(
    documents: DataFrame, run_id: str
) -> tuple[list[dict], str]:
    """Return the run's manifest and a digest used to detect changed input on restart."""
    checksum = F.sum(F.xxhash64(*SUBMISSION_KEY).cast("decimal(38, 0)")).alias(
        "submitted"
    )
    manifest_rows = collect_config_rows(
        build_document_manifests(documents, run_id, checksum)
    )
    manifest = [row.asDict() for row in manifest_rows]
    return manifest, str(sum(int(entry.pop("submitted")) for entry in manifest))


def _source_row_counts(
    manifest: list[dict], rows_read: Mapping[str, int]
) -> list[dict]:
    counts = {
        entry["source_table"]: entry["parsed_rows"] + entry["errored_rows"]
        for entry in manifest
    }
    counts.update(rows_read)
    return [
        {"source_table": source, "source_rows": count}
        for source, count in counts.items()
    ]


def _write_tables(
    store: CoreStore, documents: DataFrame, run: Run, progress: dict, is_new: bool
):
    def write_table(table: str) -> None:
        store.write_run(
            table, build_table_rows(documents, table, run), run.run_id, is_new
        )

    for tables in WRITE_STEPS:
        if pending := [table for table in tables if table not in progress["written"]]:
            run_concurrently(documents.sparkSession, write_table, pending)
            progress["written"] += pending
            store.save_note(_progress_key(run.run_id), progress)
            _log.info("Run %s wrote %s", run.run_id, ", ".join(pending))


def write_run(
    store: CoreStore,
    documents: DataFrame,
    run: Run,
    rows_read: Mapping[str, int] | None = None,
) -> LoadReport:
    """Write staged documents to the core tables as one run, and record its manifest in the ledger.

    ``rows_read`` is the number of rows read from each source; it defaults to one per document.

    A restarted run keeps its original load time and writes only the missing tables, or all tables
    if its input has changed. If that would leave stale rows in a table that is not partitioned by
    run, it raises ``ChangedInputError`` before writing anything.
    """
    if report := get_finished_run_report(store, run.run_id):
        return report
    progress_key = _progress_key(run.run_id)
    progress = store.note(progress_key)
    is_new = not store.has_note(progress_key)
    loaded_at = progress.setdefault("loaded_at", run.loaded_at.isoformat())
    run = replace(run, loaded_at=datetime.fromisoformat(loaded_at))

    def check_restart(table: str) -> None:
        store.check_restart(table, build_table_rows(documents, table, run), run.run_id)

    manifest, digest = _build_manifest_and_digest(documents, run.run_id)
    report = _build_load_report(run.run_id, manifest)
    source_counts = _source_row_counts(manifest, rows_read or {})
    input_summary = {
        "loaded": report.loaded,
        "quarantined": report.quarantined,
        "digest": digest,
    }
    if input_summary != progress.get("input"):
        if not is_new:
            run_concurrently(store.spark, check_restart, chain(*WRITE_STEPS))
        progress.update(input=input_summary, written=[], finished=False)
    store.save_note(progress_key, progress)

    # A new run with no input only needs to ensure that the tables exist.
    if manifest or not is_new or not store.has(RECORDS):
        store.ledger.note_load(OPENED, run.run_id, source_counts, manifest)
        _write_tables(store, documents, run, progress, is_new)
    if progress["written"] or source_counts:
        store.ledger.note_load(FINISHED, run.run_id, source_counts, manifest)
    store.save_note(progress_key, {**progress, "finished": True})
    return report


def load_documents(
    store: CoreStore,
    documents: DataFrame,
    run: Run,
    row_counter: SourceRowCounter | None = None,
) -> LoadReport:
    """Store shredded documents, parsing each payload only once. No-op if the run has finished."""
    if report := already_loaded(store, run):
        return report
    with staged(documents) as parsed:
        return write_run(store, parsed, run, row_counter and row_counter.counts())


def load(
    store: CoreStore,
    payloads: DataFrame,
    run: Run | None = None,
    rules: TagRules = DEFAULT_RULES,
    sources: Sequence[str] = (),
) -> LoadReport:
    """Shred and store every payload, including duplicates. Unparseable payloads are quarantined.

    Rows from the listed ``sources`` are counted as they are read, so even an empty source is
    recorded. Rows from any other source are counted after parsing.
    """
    row_counter = SourceRowCounter(sources)
    return load_documents(
        store, shred(row_counter.watch(payloads), rules), run or Run(), row_counter
    )


def load_tables(
    store: CoreStore,
    sources: Mapping[str, str],
    layout: PayloadLayout = DEFAULT_LAYOUT,
    run: Run | None = None,
    rules: TagRules = DEFAULT_RULES,
) -> LoadReport:
    """Run the daily load. ``sources`` maps source names to catalog tables or Parquet paths."""
    if run and (report := already_loaded(store, run)):
        return report
    return load(
        store,
        ensure_parallelism(read_forms(store.spark, sources, layout)),
        run,
        rules,
        list(sources),
    )


def reconcile_row_counts(source_counts: DataFrame, tables: CoreTables) -> DataFrame:
    """Reconcile each run's source row counts with the rows that it stored.

    ``source_counts`` holds ``rows_seen`` per ``run_id`` and ``source_table``. Rows that a run
    neither loaded nor quarantined count as ``skipped``.
    """
    stored_counts = count_table_rows(tables).withColumnsRenamed(
        {"root_rows": "loaded", "error_rows": "errored"}
    )
    totals = sum_by_key(
        RUN_KEY, source_counts.select(*RUN_KEY, "rows_seen"), stored_counts
    )
    skipped = F.expr("rows_seen - loaded - errored").alias("skipped")
    return totals.select(
        *RUN_KEY,
        "rows_seen",
        "loaded",
        "errored",
        skipped,
        "record_rows",
        "attribute_rows",
    )


def export_parquet(
    payloads: DataFrame,
    folder: str,
    run: Run | None = None,
    rules: TagRules = DEFAULT_RULES,
) -> CoreTables:
    """Shred payloads into three plain Parquet tables under ``folder``, overwriting existing ones."""
    run = run or Run()
    with staged(shred(payloads, rules)) as parsed:

        def write_table(table: str) -> DataFrame:
            return replace_table(
                build_table_rows(parsed, table, run), f"{folder}/{table}"
            )

        return CoreTables(
            *run_concurrently(
                payloads.sparkSession, write_table, [RECORDS, LEAVES, ERRORS]
            )
        )


def export_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    source: str = DEFAULT_SOURCE,
    prefixes: Sequence[str] = MATCH_ALL_PREFIXES,
    recursive: bool = False,
) -> tuple[CoreTables, dict[str, int]]:
    """Export a folder of XML files as Parquet. Returns the tables and the row count of each."""
    tables = export_parquet(
        read_xml_files(spark, folder, source, prefixes, recursive), output
    )
    dfs_by_table = {
        RECORDS: tables.records,
        LEAVES: tables.leaves,
        ERRORS: tables.errors,
    }
    counts = dict(
        zip(
            dfs_by_table,
            run_concurrently(spark, lambda df: df.count(), dfs_by_table.values()),
        )
    )
    _log.info("Exported %s to %s: %s", folder, output, counts)
    return tables, counts
