"""Data quality jobs over the stored history: loads, runs, fields and structure."""

from pyspark.sql import DataFrame, SparkSession

from formleaf.operators import (
    audit,
    fields,
    hierarchy,
    history,
    mapping,
    sketches,
    structure,
)
from formleaf.operators.manifests import build_table_manifests
from formleaf.plans.summaries import update_run_summaries
from formleaf.sources.dataset import FORM_TABLES, Dataset
from formleaf.workspace import create_scratch_folder


def latest_document_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load of each document."""
    data = Dataset(spark, data_dir)
    return history.summarize_latest_loads(data.records, data.leaves)


def document_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's version history, with validity intervals, from its loads."""
    return history.build_version_history(Dataset(spark, data_dir).records)


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the fields that changed between consecutive loads of each document."""
    data = Dataset(spark, data_dir)
    return history.detect_field_changes(data.records, data.leaves)


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads that were loaded more than once, and count their redundant leaf rows."""
    data = Dataset(spark, data_dir)
    return history.find_duplicate_submissions(data.records, data.leaves)


def shared_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows missing from current reports because another key shares their root id."""
    return history.find_shadowed_source_rows(Dataset(spark, data_dir).records)


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run and source as idle, failed, incomplete, duplicated or healthy."""
    data = Dataset(spark, data_dir)
    return audit.run_health(data.core, data.table("load_runs"), list(FORM_TABLES))


def run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and checksums per run and source, for comparing copies of the tables."""
    return build_table_manifests(Dataset(spark, data_dir).core)


def parse_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise parse failures by week and reason, including the forms that fail repeatedly."""
    return audit.parse_error_summary(Dataset(spark, data_dir).errors)


def record_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record ids shared by distinct current records."""
    return audit.find_record_id_collisions(Dataset(spark, data_dir).records)


def xml_structure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parent-child tag pairs in stored documents that are not in the structure baseline."""
    data = Dataset(spark, data_dir)
    return structure.detect_structure_drift(
        data.records, data.leaves, data.table("structure_baseline")
    )


def field_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track by month when each field appears, disappears and reappears."""
    return fields.field_lifecycle(Dataset(spark, data_dir).leaves)


def field_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest which new field names have replaced old ones."""
    return fields.find_rename_candidates(Dataset(spark, data_dir).leaves)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's fill rate, cardinality, value length and inferred type."""
    return fields.profile_fields(Dataset(spark, data_dir).leaves)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of twenty answers per field, including rare fields."""
    return fields.sample_leaves_per_field(Dataset(spark, data_dir).leaves)


def approx_field_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each field's distinct document and value counts from stored per-run summaries."""
    output = output or create_scratch_folder(spark, "summaries")
    summaries = update_run_summaries(Dataset(spark, data_dir).leaves, output)
    return sketches.estimate_field_coverage(summaries)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each field's most frequent values, to identify pick lists, defaults and placeholders."""
    return sketches.find_frequent_values(Dataset(spark, data_dir).leaves)


def unmapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingested fields that the field map does not expose."""
    data = Dataset(spark, data_dir)
    return mapping.count_unmapped_fields(
        data.records, data.leaves, data.table("field_map")
    )


def field_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting values that violate the field map's validation rules."""
    data = Dataset(spark, data_dir)
    field_map = data.table("field_map")
    pick_lists = data.table("pick_lists")
    return mapping.find_rule_violations(
        data.records, data.leaves, field_map, pick_lists
    )


def pivot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with multiple values for a single-valued pivot column."""
    data = Dataset(spark, data_dir)
    return mapping.find_pivot_conflicts(
        data.records, data.leaves, data.table("field_map")
    )


def record_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's depth, its path of field names and the person it belongs to."""
    return hierarchy.record_ancestry(Dataset(spark, data_dir).records)


def subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record and answer counts by subtree to show each section's size and completeness."""
    data = Dataset(spark, data_dir)
    return hierarchy.subtree_totals(data.records, data.leaves)


def rebuild_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each current document from its stored rows as compact XML."""
    data = Dataset(spark, data_dir)
    return hierarchy.rebuild_documents(data.records, data.leaves)
