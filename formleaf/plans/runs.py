"""Manage a store's runs: verify them, register runs from external writers, and withdraw them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators import manifests, validation
from formleaf.schemas import ERRORS, LEAVES, RECORDS, CoreTables
from formleaf.sources.dataset import Dataset
from formleaf.sources.ledger import FINISHED
from formleaf.sources.stores import CoreStore, is_in_runs
from formleaf.workspace import run_concurrently, staged


class ReconciliationError(RuntimeError):
    """Raised when the stored row counts do not reconcile with the source row counts."""


def _select_runs(store: CoreStore, run_ids: Collection[str] | None) -> DataFrame:
    runs = store.ledger.runs()
    return runs if run_ids is None else runs.where(is_in_runs(run_ids))


def reconcile_sources(
    store: CoreStore, run_ids: Collection[str] | None = None
) -> DataFrame:
    """Reconcile source row counts with stored row counts for the given runs (default: all)."""
    tables = store.tables(run_ids)
    return validation.source_reconciliation(
        tables.records, tables.errors, _select_runs(store, run_ids)
    )


def check_run_complete(store: CoreStore, run_id: str) -> None:
    """Raise unless the run stored a root record or an error for every source row it read.

    The sources are not reread.
    """
    if (
        mismatches := reconcile_sources(store, [run_id])
        .where("balanced IS NOT TRUE")
        .collect()
    ):
        raise ReconciliationError(f"Run {run_id} does not add up: {mismatches}")


def verify_runs(store: CoreStore, run_ids: Collection[str] | None = None) -> DataFrame:
    """Validate the rows of the given visible runs (default: all) against their manifests."""
    visible_runs = _select_runs(store, run_ids).where(F.col("state") == FINISHED)
    return manifests.compare_manifests(visible_runs, store.tables(run_ids))


def refresh_run_manifests(
    store: CoreStore, run_ids: Collection[str] | None = None
) -> int:
    """Recompute the manifests of the given visible runs (default: all) from their current rows.

    Call this after an external writer inserts, updates or deletes rows, so that jobs relying on
    the manifests detect the change. Recorded source row counts are preserved. Returns the number
    of manifests that changed.
    """
    visible_runs = _select_runs(store, run_ids).where(F.col("state") == FINISHED)
    recorded_df = visible_runs.select("run_id", F.col("manifest").alias("listed"))
    actual_df = manifests.group_manifests_by_run(
        manifests.build_table_manifests(store.tables(run_ids))
    )
    joined_df = actual_df.dropna(subset="run_id").join(recorded_df, "run_id", "full")
    filled_df = joined_df.withColumn("manifest", F.coalesce("manifest", F.array()))
    with staged(
        filled_df.where("NOT manifest <=> listed").drop("listed")
    ) as changed_df:
        if changed_count := changed_df.count():
            store.ledger.adopt(changed_df)
    return changed_count


def preview_withdrawal(store: CoreStore, run_ids: Collection[str]) -> DataFrame:
    """Dry-run :func:`withdraw_runs`: return its result without modifying the store."""
    remaining_tables = store.tables().where(~is_in_runs(run_ids))
    return manifests.compute_withdrawal_impact(remaining_tables, store.tables(run_ids))


def withdraw_runs(
    store: CoreStore, run_ids: Collection[str], reason: str | None = None
) -> DataFrame:
    """Soft-delete runs from the core tables, and return the load each document falls back to.

    The runs may be finished, partially written, empty or from an external writer. A single ledger
    entry hides their rows from all readers of the store and all views published over it, including
    in later sessions. Their forms count as unprocessed again, so an incremental load picks them up.
    The data files are retained, and :func:`reinstate_runs` can restore the rows.
    """
    withdrawn_tables = store.tables(run_ids)
    store.ledger.withdraw(run_ids, reason)
    return manifests.compute_withdrawal_impact(store.tables(), withdrawn_tables)


def reinstate_runs(
    store: CoreStore, run_ids: Collection[str], reason: str | None = None
) -> list[str]:
    """Restore withdrawn runs and return their ids. Runs that never finished stay hidden."""
    return store.ledger.reinstate(run_ids, reason)


def export_visible_rows(store: CoreStore, output_dir: str) -> CoreTables:
    """Export the visible rows to a new data directory, for readers that do not use the ledger."""
    data = Dataset(store.spark, output_dir)
    visible_tables = store.tables()
    tables = {
        RECORDS: visible_tables.records,
        LEAVES: visible_tables.leaves,
        ERRORS: visible_tables.errors,
    }
    run_concurrently(
        store.spark, lambda name: tables[name].write.parquet(data.path(name)), tables
    )
    return data.core
