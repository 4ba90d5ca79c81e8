"""The four validation views and the seven reporting views over the stored core tables."""

from pyspark.sql import DataFrame, SparkSession

from formleaf.operators import reports, validation
from formleaf.operators.parse import parse_payloads
from formleaf.operators.shred import Run, build_table_rows
from formleaf.plans import dashboards, publish
from formleaf.schemas import ERRORS, LEAVES, RECORDS
from formleaf.sources.dataset import Dataset
from formleaf.workspace import create_scratch_folder


def xml_parse_errors(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the stored parse errors plus those that loading the pending forms would add."""
    data = Dataset(spark, data_dir)
    new_errors = build_table_rows(parse_payloads(data.payloads), ERRORS, run or Run())
    return validation.parse_errors(data.errors.unionByName(new_errors))


def xml_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and documents per source and field."""
    return validation.field_coverage(Dataset(spark, data_dir).leaves)


def xml_sample_primitives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most recently loaded leaves."""
    return validation.recent_leaves(Dataset(spark, data_dir).leaves)


def xml_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed and failed documents per run and source."""
    data = Dataset(spark, data_dir)
    return validation.run_reconciliation(data.records, data.errors)


def _build_report(
    report: reports.Report, spark: SparkSession, data_dir: str
) -> DataFrame:
    data = Dataset(spark, data_dir)
    return reports.linked_by_id(report, data.records, data.leaves)


def va_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each va incident with its date, number, force and author."""
    return _build_report(reports.VA_INCIDENT, spark, data_dir)


def vc_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vc incident with its date, number and force."""
    return _build_report(reports.VC_INCIDENT, spark, data_dir)


def va_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people named on va reports, joined on record id."""
    return _build_report(reports.VA_PERSON, spark, data_dir)


def vc_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people named on vc reports, joined on record id."""
    return _build_report(reports.VC_PERSON, spark, data_dir)


def person_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each person's role in each incident, for all sources."""
    return _build_report(reports.PERSON_ROLE, spark, data_dir)


def incident_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses of each incident, for all sources."""
    return _build_report(reports.INCIDENT_LOCATION, spark, data_dir)


def risk_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the answers to each risk questionnaire, for all sources."""
    return _build_report(reports.RISK_ASSESSMENT, spark, data_dir)


def publish_views(
    spark: SparkSession,
    data_dir: str,
    schemas: publish.ViewSchemas = publish.DEFAULT_SCHEMAS,
) -> DataFrame:
    """Publish all eleven views to the catalog, and return each view's columns and row count."""
    paths = map(Dataset(spark, data_dir).path, (RECORDS, LEAVES, ERRORS))
    return publish.describe_views(spark, publish.publish_views(spark, *paths, schemas))


def materialize_va_person(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize ``va_person`` as the external table ``gold_va_person`` for dashboard imports."""
    location = f"{output or create_scratch_folder(spark, 'tables')}/gold/va_person"
    return dashboards.materialize(
        va_person(spark, data_dir), "gold_va_person", location
    )
