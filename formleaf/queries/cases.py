"""Jobs on the current version of each report: entities, incidents, people and locations."""

from pyspark.sql import DataFrame, SparkSession

from formleaf.operators import incidents, people
from formleaf.plans.reporting import (
    serialize_report_rows,
    write_current_reports,
    write_entity_tables,
)
from formleaf.sources.dataset import Dataset
from formleaf.workspace import create_scratch_folder


def entity_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one wide table per entity in the field map, and return their values unpivoted."""
    data = Dataset(spark, data_dir)
    output = output or create_scratch_folder(spark, "entities")
    return write_entity_tables(
        data.records, data.leaves, data.table("field_map"), output
    )


def current_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the seven reports from each document's latest load, and return the serialized rows."""
    data = Dataset(spark, data_dir)
    output = output or create_scratch_folder(spark, "reports")
    return serialize_report_rows(
        write_current_reports(data.records, data.leaves, output)
    )


def current_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people in each report's latest load, without mixing attributes between people."""
    data = Dataset(spark, data_dir)
    return people.current_people(data.records, data.leaves)


def person_value_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the id-linked views that are stale or belong to a different person."""
    data = Dataset(spark, data_dir)
    return people.find_value_leaks(data.records, data.leaves)


def person_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per known person, with their latest attributes and report counts."""
    data = Dataset(spark, data_dir)
    return people.build_person_register(data.records, data.leaves)


def person_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the people who are connected through shared reports."""
    data = Dataset(spark, data_dir)
    return people.find_person_networks(data.records, data.leaves)


def incident_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table of incident, location, person and risk data, one typed row per report."""
    data = Dataset(spark, data_dir)
    return incidents.build_incident_facts(data.records, data.leaves)


def incident_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, people and vulnerable cases by source, force and month, with subtotals."""
    return incidents.monthly_rollup(incident_fact(spark, data_dir))


def risk_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk answers by the subject's age at the time of the incident."""
    data = Dataset(spark, data_dir)
    return incidents.risk_by_age(data.records, data.leaves)


def repeat_involvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's incident timeline, with a rolling 90-day count of prior incidents."""
    data = Dataset(spark, data_dir)
    return incidents.repeat_involvements(data.records, data.leaves)


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that recur across reports, with their incidents and people."""
    data = Dataset(spark, data_dir)
    return incidents.find_repeat_locations(data.records, data.leaves)


def merged_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the reports that were merged into one another, so that each case is counted once."""
    data = Dataset(spark, data_dir)
    return incidents.group_merged_reports(data.records, data.leaves)
