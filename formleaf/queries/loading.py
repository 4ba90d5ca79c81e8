"""Jobs that load, merge or repair tables, and return a summary of what they wrote."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from formleaf.operators.audit import count_table_rows
from formleaf.plans import load, recovery, reporting, retention
from formleaf.plans.current import CurrentDocuments
from formleaf.plans.publish import ViewSchemas
from formleaf.sources.dataset import FORM_TABLES, Dataset
from formleaf.sources.stores import FolderStore
from formleaf.workspace import create_scratch_folder

ARCHIVE_CUTOFF = datetime(2024, 6, 1, tzinfo=UTC)
ERASURE_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)


def export_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shred the forms into three plain Parquet tables, overwriting them, and return row counts."""
    output = output or create_scratch_folder(spark, "export")
    written_tables = load.export_parquet(Dataset(spark, data_dir).payloads, output)
    return count_table_rows(written_tables, ["source_table"])


def forms_to_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the forms into new core tables, publish the views, and return serialized report rows."""
    output = output or create_scratch_folder(spark, "reports")
    schemas = ViewSchemas("forms_validation", "forms_reporting", f"{output}/schemas")
    store = FolderStore(spark, f"{output}/core")
    payloads = Dataset(spark, data_dir).payloads
    views = reporting.load_and_publish_views(
        payloads, store, schemas, sources=list(FORM_TABLES)
    )
    return reporting.serialize_report_rows(views)


def forms_to_current_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write report tables from each form's latest version, and return the serialized rows."""
    output = output or create_scratch_folder(spark, "reports")
    store = FolderStore(spark, f"{output}/core")
    payloads = Dataset(spark, data_dir).payloads
    tables = reporting.load_and_write_current_reports(
        payloads, store, f"{output}/reports"
    )
    return reporting.serialize_report_rows(tables)


def upsert_current_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the forms into tables that hold only the current version of each stored document."""
    data = Dataset(spark, data_dir)
    target = CurrentDocuments(spark, output or create_scratch_folder(spark, "current"))
    target.start_from(data.records, data.leaves)
    return target.contents(target.merge(data.payloads))


def replay_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load quarantined forms that were resubmitted and now parse, and list the unresolved ones."""
    data = Dataset(spark, data_dir)
    store = FolderStore(spark, output or create_scratch_folder(spark, "replay"))
    return recovery.replay_quarantine(data.errors, data.records, data.forms, store)


def repair_core_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write copies of the core tables without duplicate rows or partially written loads."""
    data = Dataset(spark, data_dir)
    output = output or create_scratch_folder(spark, "repair")
    return recovery.repair_tables(data.records, data.leaves, output)


def archive_superseded_loads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Split the core tables into live tables and an archive of loads superseded before a cutoff."""
    data = Dataset(spark, data_dir)
    output = output or create_scratch_folder(spark, "archive")
    output_dirs = f"{output}/live", f"{output}/archive"
    return retention.archive_loads(data.records, data.leaves, cutoff, *output_dirs)


def erase_expired_persons(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = ERASURE_CUTOFF,
) -> DataFrame:
    """Write copies of the core tables without the people last referenced before a cutoff."""
    data = Dataset(spark, data_dir)
    output = output or create_scratch_folder(spark, "erasure")
    return retention.erase_expired_people(data.records, data.leaves, cutoff, output)
