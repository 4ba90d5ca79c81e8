"""Materialize reports as external Parquet tables that stay readable while they are replaced."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formleaf.functions.quoting import quote_qualified_name, literal
from formleaf.operators.reports import REPORTS, Report, build_id_linked_reports
from formleaf.operators.shred import Run
from formleaf.plans.incremental import load_new_files
from formleaf.plans.load import LoadReport, load_tables
from formleaf.plans.runs import check_run_complete
from formleaf.sources import filesystem
from formleaf.sources.payloads import DEFAULT_LAYOUT, PayloadLayout
from formleaf.sources.stores import CoreStore
from formleaf.sources.tables import claim_output_folder, replace_table
from formleaf.workspace import run_concurrently, pin_scope

TABLE_PREFIX = "gold_"


@dataclass(frozen=True)
class ExternalTable:
    """An external catalog table backed by plain Parquet files in ``folder``."""

    spark: SparkSession
    name: str
    folder: str

    def read(self) -> DataFrame:
        """Read the table from the catalog."""
        return self.spark.table(quote_qualified_name(self.name))

    def write(self, rows: DataFrame, path: str) -> DataFrame:
        """Write a snapshot to the table's own folder or a staging folder, and return the snapshot."""
        return replace_table(rows, path)

    def claim(self) -> None:
        """Raise unless both the table name and the folder are unused or hold previous output."""
        catalog = self.spark.catalog
        name = quote_qualified_name(self.name)
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{self.name} exists and is not an external table.")
        claim_output_folder(self.spark, self.folder)

    def point_at(self, path: str, written_df: DataFrame) -> None:
        """Set the table's location to ``path``, where ``written_df`` was written."""
        catalog = self.spark.catalog
        name = quote_qualified_name(self.name)
        location = filesystem.qualify_path(self.spark, path)
        if catalog.tableExists(name) and self.read().dtypes == written_df.dtypes:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
            catalog.refreshTable(name)
        else:
            # Recreate the table to allow schema changes. Dropping an external table keeps its data.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            catalog.createTable(name, location, "parquet", written_df.schema)


class _TableSwap:
    """The steps of swapping in a table's new data. Between steps, readers see a full snapshot."""

    def __init__(self, table: ExternalTable, rows: DataFrame):
        table.claim()
        self._table = table
        self._rows = rows
        self._folder = table.folder
        self._standby, self._standby_in_use = None, False

    def write_beside(self) -> None:
        spark = self._table.spark
        if filesystem.count_entries(spark, self._folder):
            parent, _, name = filesystem.qualify_path(spark, self._folder).rpartition(
                "/"
            )
            self._standby = f"{parent}/_standby-{uuid.uuid4().hex}"
            self._folder = f"{self._standby}/{name}"
        self._rows = self._table.write(self._rows, self._folder)

    def switch(self) -> None:
        self._standby_in_use = True
        self._table.point_at(self._folder, self._rows)

    def return_home(self) -> None:
        if self._standby:
            table_folder = self._table.folder
            self._table.point_at(
                table_folder, self._table.write(self._rows, table_folder)
            )
        self._standby_in_use = False

    def drop_standby(self) -> None:
        if self._standby and not self._standby_in_use:
            file_system, path = filesystem.resolve_hadoop_path(
                self._table.spark, self._standby
            )
            file_system.delete(path, True)


def replace_tables(
    spark: SparkSession, dfs_by_table: Mapping[ExternalTable, DataFrame]
) -> None:
    """Replace each table's data with no downtime for readers that query it by name.

    All new data is first written to staging folders, so a failure in that long step changes
    nothing. Then every table's location is switched to staging. Finally, each table's own folder is
    rewritten from staging, for readers that import it by path, and its location is switched back.
    A failure in that step leaves the table pointing at staging until the next replacement.
    """
    swaps = [_TableSwap(table, df) for table, df in dfs_by_table.items()]
    try:
        for step in (
            _TableSwap.write_beside,
            _TableSwap.switch,
            _TableSwap.return_home,
        ):
            run_concurrently(spark, step, swaps)
    finally:
        for swap in swaps:
            swap.drop_standby()


def materialize(view: DataFrame, name: str, folder: str) -> DataFrame:
    """Materialize a view as an external Parquet table, overwriting any previous output."""
    table = ExternalTable(view.sparkSession, name, folder)
    replace_tables(view.sparkSession, {table: view})
    return table.read()


def dashboard_tables(
    spark: SparkSession,
    folder: str,
    prefix: str = TABLE_PREFIX,
    reports: Sequence[Report] = REPORTS,
) -> dict[str, ExternalTable]:
    """Map each report name to the table ``<prefix><name>`` at ``<folder>/<name>``."""
    names = [report.name for report in reports]
    return {
        name: ExternalTable(spark, prefix + name, f"{folder}/{name}") for name in names
    }


def materialize_reports(
    store: CoreStore,
    tables: Mapping[str, ExternalTable],
    reports: Sequence[Report] = REPORTS,
) -> None:
    """Replace the tables of all ``reports`` together, from a single snapshot of the store."""
    core_tables = store.tables()
    with pin_scope():
        report_dfs = build_id_linked_reports(
            reports, core_tables.records, core_tables.leaves
        )
        replace_tables(
            store.spark, {tables[name]: df for name, df in report_dfs.items()}
        )


def refresh_dashboards(
    store: CoreStore,
    sources: Mapping[str, str],
    tables: Mapping[str, ExternalTable],
    run: Run,
    layout: PayloadLayout = DEFAULT_LAYOUT,
    reports: Sequence[Report] = REPORTS,
    incremental: bool = False,
) -> LoadReport:
    """Run the nightly job: load ``sources``, check completeness, and materialize the reports.

    After a failure, retry with the same run id. A load that already finished is not repeated.
    """
    report = (load_new_files if incremental else load_tables)(
        store, sources, layout, run
    )
    check_run_complete(store, report.run_id)
    materialize_reports(store, tables, reports)
    return report
