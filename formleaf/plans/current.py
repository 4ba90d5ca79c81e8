"""Incrementally maintain tables that hold the current version of each document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formleaf.operators import manifests
from formleaf.operators.copies import without_copies
from formleaf.operators.parse import filter_parseable
from formleaf.operators.pivot import (
    PivotColumn,
    current_loads,
    current_records,
    pivot_current,
)
from formleaf.operators.reports import LOCATION, LOCATION_FIELDS
from formleaf.operators.shred import Run, build_table_rows
from formleaf.operators.skew import semi_join, bloom_prefilter
from formleaf.plans.versions import newest_versions
from formleaf.schemas import (
    DOCUMENT_KEY,
    ERRORS,
    LEAVES,
    NODE_KEY,
    RECORDS,
    TABLE_SCHEMAS,
    CoreTables,
)
from formleaf.sources import filesystem
from formleaf.sources.ledger import OPEN
from formleaf.sources.stores import CoreStore, FolderStore
from formleaf.sources.tables import KeyedTable, replace_table
from formleaf.workspace import run_concurrently, pin, pin_scope, staged

# New run ids are inlined in the query plan. Above this limit, the table is fully rebuilt instead.
MAX_NEW_RUNS = 10_000
# A load with more record rows than this, such as a repeatedly resent form, is a hot key.
HOT_LOAD_MIN_ROWS = 10_000


class CurrentDocuments:
    """Record and leaf tables under ``folder`` that hold one version of each document.

    If a catalog ``schema`` is given, a view over each table is maintained in it.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str | None = None):
        def build_table(name: str) -> KeyedTable:
            view = schema and f"{schema}.{name}"
            return KeyedTable(
                spark, f"{folder}/{name}", TABLE_SCHEMAS[name], DOCUMENT_KEY, view
            )

        self.spark = spark
        self.tables = {name: build_table(name) for name in (RECORDS, LEAVES)}
        self.quarantine = FolderStore(spark, f"{folder}/quarantine")

    def start_from(self, records: DataFrame, leaves: DataFrame) -> None:
        """Bootstrap any missing tables with each document's latest load from the history tables."""
        if not (
            missing := [
                name for name, table in self.tables.items() if not table.exists()
            ]
        ):
            return
        with staged(
            records.groupBy(*DOCUMENT_KEY, "ingest_ts", "doc_key").count()
        ) as loads:
            latest_loads = current_loads(loads)
            latest_records = current_records(records, loads=latest_loads)
            if RECORDS in missing:
                self.tables[RECORDS].create(latest_records)
                latest_records = self.tables[RECORDS].read()
            if LEAVES in missing:
                # Deduplicate hot loads before the join, or their duplicates skew a few tasks.
                join_keys = (
                    NODE_KEY
                    if loads.where(F.col("count") > HOT_LOAD_MIN_ROWS).isEmpty()
                    else ()
                )
                leaves = without_copies(
                    bloom_prefilter(leaves, latest_loads, ["doc_key"]),
                    joined_on=join_keys,
                )
                # Leaves take their parent record's document key, so both are replaced together.
                parent_keys = latest_records.select(*NODE_KEY, *DOCUMENT_KEY)
                self.tables[LEAVES].create(
                    leaves.drop(*DOCUMENT_KEY).join(parent_keys, NODE_KEY)
                )

    def merge(self, payloads: DataFrame, run: Run | None = None) -> DataFrame:
        """Upsert each document's latest parseable payload, replacing all of its existing rows.

        Payloads that fail to parse are quarantined and leave the tables unchanged. The merge is
        idempotent, so a batch can be retried, for example after a failure between the two table
        writes. Returns each merged document with its ``action``: ``inserted`` or ``replaced``.
        """
        run = run or Run()
        stored_keys = (
            self.tables[RECORDS]
            .read()
            .select(*DOCUMENT_KEY, F.lit("replaced").alias("action"))
        )
        with newest_versions(payloads) as documents:
            incoming_keys = filter_parseable(documents).select(DOCUMENT_KEY)
            existing_keys = bloom_prefilter(
                stored_keys, incoming_keys, DOCUMENT_KEY
            ).distinct()
            actions = pin(
                incoming_keys.join(existing_keys, DOCUMENT_KEY, "left").fillna(
                    "inserted", ["action"]
                )
            )

            def write_table(name: str) -> None:
                df = build_table_rows(documents, name, run)
                if name == ERRORS:
                    self.quarantine.write_run(name, df, run.run_id)
                else:
                    self.tables[name].replace(actions, df)

            run_concurrently(self.spark, write_table, [RECORDS, LEAVES, ERRORS])
        return actions

    def contents(self, actions: DataFrame) -> DataFrame:
        """Summarize each stored document. Documents not in ``actions`` are marked ``kept``."""
        documents = (
            self.tables[RECORDS]
            .read()
            .groupBy(DOCUMENT_KEY)
            .agg(
                F.min_by("content_hash", "node_seq").alias("content_hash"),
                F.count("*").alias("record_count"),
            )
        )
        leaf_counts = (
            self.tables[LEAVES]
            .read()
            .groupBy(DOCUMENT_KEY)
            .agg(F.count("*").alias("leaf_count"))
        )
        return (
            documents.join(leaf_counts, DOCUMENT_KEY, "left")
            .join(actions, DOCUMENT_KEY, "left")
            .fillna({"action": "kept", "leaf_count": 0})
            .select(
                *DOCUMENT_KEY, "action", "content_hash", "record_count", "leaf_count"
            )
        )


def _find_new_runs(runs: DataFrame, processed_runs: DataFrame) -> list[Row] | None:
    """Return the ``runs`` not in ``processed_runs``, or None if a full rebuild is required."""
    previous = processed_runs.selectExpr(
        "run_id",
        "decision AS seen_decision",
        "manifest AS seen_manifest",
        "true AS seen",
    )
    is_revised = F.expr(
        "NOT decision <=> seen_decision OR manifest != seen_manifest"
    ).alias("revised")
    changed = runs.join(previous, "run_id", "left").where(is_revised | F.isnull("seen"))
    new_runs = (
        changed.select("run_id", "adopted_at", is_revised)
        .limit(MAX_NEW_RUNS + 1)
        .collect()
    )
    return (
        None
        if len(new_runs) > MAX_NEW_RUNS or any(run.revised for run in new_runs)
        else new_runs
    )


def _latest_ingest_ts_per_run(records: DataFrame) -> DataFrame:
    return records.groupBy("run_id").agg(
        F.unix_micros(F.max("ingest_ts")).alias("latest")
    )


def _read_competing_records(
    store: CoreStore, processed_runs: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Read only the processed runs whose ``ingest_ts`` is late enough to supersede a new load.

    There are none when runs arrive in timestamp order.
    """
    if (
        min_ingest_ts := new_records.select(F.unix_micros(F.min("ingest_ts"))).first()[
            0
        ]
    ) is None:
        return new_records
    has_records = F.exists("manifest", lambda source: source["record_rows"] > 0)
    competing_runs = processed_runs.where(
        F.coalesce(F.col("latest") >= min_ingest_ts, has_records)
    ).select("run_id")
    run_ids = [run.run_id for run in competing_runs.limit(MAX_NEW_RUNS + 1).collect()]
    return store.read(
        RECORDS, None if len(run_ids) > MAX_NEW_RUNS or None in run_ids else run_ids
    )


def _find_superseding_loads(
    competing_records: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Return the loads in ``new_records`` that are now their document's latest.

    ``new_records`` must contain complete loads.
    """
    latest_loads = current_loads(
        semi_join(competing_records, new_records, DOCUMENT_KEY).union(new_records)
    )
    return latest_loads.join(
        new_records.select("doc_key").distinct(), "doc_key", "left_semi"
    )


def _find_affected_loads(history: CoreTables, incoming: CoreTables) -> DataFrame:
    """Return the current load of each document that partial loads in ``incoming`` may affect."""
    doc_keys = incoming.records.select("doc_key").union(
        incoming.leaves.select("doc_key")
    )
    # Bloom filter false positives are harmless: those documents are rebuilt unchanged.
    affected = bloom_prefilter(history.records, doc_keys, ["doc_key"])
    return current_loads(semi_join(history.records, affected, DOCUMENT_KEY))


def refresh_pivot_table(
    store: CoreStore,
    folder: str,
    anchor: Column,
    pivot_columns: Sequence[PivotColumn],
    view: str | None = None,
) -> DataFrame:
    """Incrementally refresh a materialized pivot of the current documents and return the table.

    The manifests of processed runs are checkpointed and compared with the ledger. If there are no
    new runs, no core table files are opened. Otherwise a document is upserted when a new run holds
    its latest load, even if runs are timestamped or finish out of order. Leaves of earlier runs are
    not read, and their records only if they are timestamped no earlier than a new run. A withdrawal
    or a change to a processed run triggers a full rebuild. Runs from external writers are picked up
    once they have been adopted into the ledger.

    ``view`` is the name of a catalog view to maintain over the table.
    """
    spark = store.spark
    checkpoint_path = f"{folder}/_progress/manifests"
    key_columns = ["source_table", F.col("doc_id").alias("incident_id")]

    def build_pivot(
        core_tables: CoreTables, loads: DataFrame | None = None
    ) -> DataFrame:
        df = pivot_current(
            core_tables.records, core_tables.leaves, anchor, pivot_columns, loads
        )
        return df.select(
            *key_columns,
            "node_seq",
            *[column.name for column in pivot_columns],
            "ingest_ts",
        )

    def save_checkpoint(
        runs: DataFrame, fallback: DataFrame, records: DataFrame
    ) -> None:
        """Save each run's latest load time and its manifest, from the ledger or else ``fallback``."""
        for df in (
            fallback.select("*", F.col("manifest").alias("other")),
            _latest_ingest_ts_per_run(records),
        ):
            runs = runs.unionByName(
                df.drop("decision", "manifest"), allowMissingColumns=True
            )
        merged = runs.groupBy("run_id").agg(
            F.max("decision").alias("decision"),
            F.coalesce(F.max("manifest"), F.max("other")).alias("manifest"),
            F.max("latest").alias("latest"),
        )
        replace_table(pin(merged).coalesce(1), checkpoint_path)

    empty_dfs = [
        filesystem.create_empty_df(spark, TABLE_SCHEMAS[name])
        for name in (RECORDS, LEAVES, ERRORS)
    ]
    schema = build_pivot(CoreTables(*empty_dfs)).schema
    table = KeyedTable(spark, folder, schema, ["source_table", "incident_id"], view)
    with pin_scope():
        runs = pin(store.ledger.runs().where(F.col("state") != OPEN))
        checkpoint_schema = runs.selectExpr(
            "run_id", "decision", "manifest", "0L AS latest"
        ).schema
        processed_runs = filesystem.read_parquet_or_empty(
            spark, checkpoint_path, checkpoint_schema
        )
        is_built = table.exists() and bool(processed_runs.inputFiles())
        if not is_built or (new_runs := _find_new_runs(runs, processed_runs)) is None:
            history = store.tables()
            table.rewrite(build_pivot(history))
            save_checkpoint(
                runs,
                manifests.group_manifests_by_run(
                    manifests.build_table_manifests(history)
                ),
                history.records,
            )
        elif new_runs:
            pivot_input = incoming = store.tables([run.run_id for run in new_runs])
            if any(run.adopted_at for run in new_runs):
                pivot_input = store.tables()
                loads = pin(_find_affected_loads(pivot_input, incoming))
            else:
                competing_records = _read_competing_records(
                    store, processed_runs, incoming.records
                )
                loads = pin(
                    _find_superseding_loads(competing_records, incoming.records)
                )
            table.replace(loads.select(key_columns), build_pivot(pivot_input, loads))
            save_checkpoint(runs, processed_runs, incoming.records)
        else:
            table.publish()
    return table.read()


def refresh_locations(
    store: CoreStore, folder: str, view: str | None = None
) -> DataFrame:
    """Refresh and return the materialized table of each current report's locations."""
    pivot_columns = [
        PivotColumn(name, field) for name, field in LOCATION_FIELDS.items()
    ]
    return refresh_pivot_table(
        store, folder, F.col("field") == LOCATION, pivot_columns, view
    )
