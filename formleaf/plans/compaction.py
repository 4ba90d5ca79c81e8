"""Compact the visible rows of a store into a new store that is faster and safer to read.

Stores are append-only. Abandoned and withdrawn runs remain in the data files, where readers that
bypass the ledger can see them, and every run writes one file per task. Tables created by another
tool may also not be partitioned by run, so reading one run scans all of them. The compacted store
has none of these problems.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators import manifests
from formleaf.plans.load import WRITE_STEPS, mark_run_started
from formleaf.plans.runs import ReconciliationError
from formleaf.schemas import LEDGER_SCHEMAS, SOURCE_FILES, TABLE_SCHEMAS
from formleaf.sources.ledger import FINISHED
from formleaf.sources.stores import CoreStore
from formleaf.workspace import run_concurrently, pin, pin_scope, staged


def _copy_rows(source: CoreStore, target: CoreStore) -> DataFrame:
    """Copy the visible rows, verify that both stores' manifests match, and return the manifests."""
    with pin_scope():
        for tables in WRITE_STEPS:
            run_concurrently(
                source.spark,
                lambda table: target.fill(table, source.read(table)),
                tables,
            )
    actual = pin(manifests.build_table_manifests(target.tables()))
    with staged(manifests.build_table_manifests(source.tables())) as expected:
        if (
            mismatches := expected.exceptAll(actual)
            .union(actual.exceptAll(expected))
            .take(3)
        ):
            raise ReconciliationError(
                f"The copy differs from the store, for example in {mismatches}."
            )
    return actual


def _copy_load_metadata(
    source: CoreStore, target: CoreStore, target_manifests: DataFrame
) -> None:
    """Copy the metadata that prevents later loads from reprocessing earlier input."""
    runs = source.ledger.runs()
    target.ledger.take_over(source.ledger)
    target.append(SOURCE_FILES, source.read(SOURCE_FILES).hint("rebalance"))
    run_manifests = manifests.group_manifests_by_run(target_manifests).dropna(
        subset="run_id"
    )
    unregistered = run_manifests.join(
        runs.dropna(subset="manifest"), "run_id", "left_anti"
    )
    if not unregistered.isEmpty():
        target.ledger.adopt(unregistered)
    finished_runs = runs.where(
        (F.col("state") == FINISHED) & F.isnotnull("finished_at")
    )
    for run in finished_runs.select("run_id").toLocalIterator():
        mark_run_started(target, run.run_id)


def compact_store(source: CoreStore, target: CoreStore) -> DataFrame:
    """Copy the visible rows of ``source`` into the empty store ``target``. ``source`` is unchanged.

    Each run becomes a partition with evenly sized files; a large run is written by many tasks.
    Rows are not deduplicated. The stores may be of different types, so this can also migrate a
    folder to a catalog. Returns the row counts and digest per run and source, reconciled against
    ``source``.

    The ledger is compacted into a few files. Runs from external writers get a manifest, and the
    rest keep theirs, so existing corruption remains detectable. Loads, streams and refreshes resume
    in the new store where they left off. An abandoned run can be restarted, but a withdrawn run
    cannot be reinstated.

    Pause loads during compaction: this raises if the ledger changes. Switch to ``target`` only
    after this returns, and use a new target when retrying after a failure.
    """
    if existing := [
        table for table in (*TABLE_SCHEMAS, *LEDGER_SCHEMAS) if target.has(table)
    ]:
        raise FileExistsError(
            f"There is already a table at {target.place(existing[0])}."
        )
    if not any(map(source.has, TABLE_SCHEMAS)):
        raise FileNotFoundError("The store to compact has no tables.")
    event_count = source.ledger.events().count()
    target_manifests = _copy_rows(source, target)
    _copy_load_metadata(source, target, target_manifests)
    if source.ledger.events().count() != event_count:
        raise ReconciliationError("The store's runs changed while it was copied.")
    return target_manifests
