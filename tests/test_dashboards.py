"""Tests that materialized reports stay complete and readable if a refresh fails at any step."""

import uuid
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from formleaf.operators import reports
from formleaf.operators.shred import Run
from formleaf.plans import dashboards, load
from formleaf.plans.dashboards import ExternalTable, replace_tables
from formleaf.schemas import CoreTables
from formleaf.sources.dataset import Dataset
from formleaf.sources.stores import FolderStore
from tests.support.compare import (
    assert_rows,
    with_read_counter,
    get_final_plan,
    collect_rows,
    count_store_rows,
)
from tests.support.faults import unreadable
from tests.support.samples import TWO_PEOPLE_XML, make_arrow_table


@pytest.fixture
def tables(spark, tmp_path):
    """Return two external tables, each containing ids 0 and 1."""
    external_tables = [
        ExternalTable(spark, f"t_{uuid.uuid4().hex}", f"{tmp_path}/it's {suffix}")
        for suffix in "ab"
    ]
    replace_tables(spark, dict.fromkeys(external_tables, spark.range(2)))
    return external_tables


def count_rows_by_name(tables):
    return [table.read().count() for table in tables]


def count_rows_by_path(tables):
    return [table.spark.read.parquet(table.folder).count() for table in tables]


def count_standby_folders(folder):
    return len(list(folder.glob("_standby-*")))


def test_task_failure_leaves_tables_and_folders_unchanged(spark, tables, tmp_path):
    failing_df = spark.range(0, 9, 1, 3).where(
        "id < 8 OR isnull(raise_error('out of luck'))"
    )
    with pytest.raises(SparkRuntimeException, match="out of luck"):
        replace_tables(spark, dict(zip(tables, [spark.range(5), failing_df])))
    assert (
        count_rows_by_name(tables),
        count_rows_by_path(tables),
        count_standby_folders(tmp_path),
    ) == ([2, 2], [2, 2], 0)


def test_reads_by_table_name_never_see_partial_writes(spark, tables, monkeypatch):
    original_write = ExternalTable.write
    observed_counts = []

    def write_in_two_steps(table, df, folder):
        original_write(table, df.limit(1), folder)
        observed_counts.append(table.read().count())
        return original_write(table, df, folder)

    monkeypatch.setattr(ExternalTable, "write", write_in_two_steps)
    replace_tables(spark, dict.fromkeys(tables, spark.range(5)))
    assert (
        observed_counts,
        count_rows_by_name(tables),
        count_rows_by_path(tables),
    ) == ([2, 2, 5, 5], [5, 5], [5, 5])


def test_failed_write_to_primary_folder_keeps_standby_active(
    spark, tables, tmp_path, monkeypatch
):
    original_write = ExternalTable.write

    def fail_on_primary_folder(table, df, folder):
        if folder != tables[0].folder:
            return original_write(table, df, folder)
        original_write(table, df.limit(1), folder)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ExternalTable, "write", fail_on_primary_folder)
        replace_tables(spark, dict.fromkeys(tables, spark.range(5)))
    assert (count_rows_by_name(tables), count_standby_folders(tmp_path)) == ([5, 5], 1)
    replace_tables(spark, dict.fromkeys(tables, spark.range(7)))
    assert count_rows_by_name(tables) == count_rows_by_path(tables) == [7, 7]
    assert not any(
        "_standby" in file for table in tables for file in table.read().inputFiles()
    )


def test_table_can_be_rebuilt_from_itself_with_new_schema_or_location(
    spark, tables, tmp_path
):
    name, folder = tables[0].name, tables[0].folder
    doubled_df = dashboards.materialize(
        tables[0].read().selectExpr("id * 2 AS twice"), name, folder
    )
    assert sorted(row.twice for row in doubled_df.collect()) == [0, 2]
    moved_df = dashboards.materialize(doubled_df, name, f"{tmp_path}/elsewhere")
    assert (
        all("/elsewhere/" in file for file in moved_df.inputFiles())
        and moved_df.count() == 2
    )


def test_rejects_folder_with_unrelated_files_before_modifying_tables(
    spark, tables, tmp_path
):
    (tmp_path / "it's b" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        replace_tables(spark, dict.fromkeys(tables, spark.range(5)))
    assert (
        count_rows_by_name(tables[:1]) == [2]
        and (tmp_path / "it's b" / "notes.txt").exists()
    )


def test_nightly_job_resumes_without_reloading(spark, tmp_path, monkeypatch):
    store = FolderStore(spark, tmp_path / "core")
    forms_path = tmp_path / "forms.parquet"
    gold_tables = dashboards.dashboard_tables(
        spark, f"{tmp_path}/gold", f"g{uuid.uuid4().hex}_"
    )
    sources = {"va": str(forms_path)}
    pq.write_table(
        make_arrow_table("va_forms", [("k1", TWO_PEOPLE_XML, None)]), forms_path
    )
    dashboards.refresh_dashboards(store, sources, gold_tables, Run("monday"))
    assert count_rows_by_name(gold_tables.values()) == [1, 0, 2, 0, 2, 1, 1]

    new_rows = [
        ("k2", TWO_PEOPLE_XML.replace('"R1"', '"R2"'), None),
        ("bad", "<", None),
    ]
    pq.write_table(make_arrow_table("va_forms", new_rows), forms_path)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ExternalTable, "write")
        dashboards.refresh_dashboards(store, sources, gold_tables, Run("tuesday"))
    assert count_rows_by_name(gold_tables.values()) == [1, 0, 2, 0, 2, 1, 1]

    monkeypatch.delattr(load, "shred")
    with unreadable([forms_path]):
        for _ in range(2):
            load_report = dashboards.refresh_dashboards(
                store, sources, gold_tables, Run("tuesday")
            )
            assert (
                count_rows_by_name(gold_tables.values())
                == count_rows_by_path(gold_tables.values())
                == [2, 0, 4, 0, 4, 2, 2]
            )
    assert (load_report, count_store_rows(store)) == (
        load.LoadReport("tuesday", 1, 1),
        (18, 26, 1),
    )


def test_materialize_reports_scans_leaves_once(spark, data_dir, tmp_path):
    dataset = Dataset(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    core_tables = CoreTables(
        dataset.records,
        dataset.leaves.mapInArrow(count_batch_rows, dataset.leaves.schema),
        None,
    )
    gold_tables = dashboards.dashboard_tables(
        spark, f"{tmp_path}/gold", f"g{uuid.uuid4().hex}_"
    )
    dashboards.materialize_reports(
        SimpleNamespace(spark=spark, tables=lambda: core_tables), gold_tables
    )
    assert rows_read.value == dataset.leaves.count()
    for report in reports.REPORTS:
        actual_df = gold_tables[report.name].read()
        expected_df = reports.linked_by_id(report, dataset.records, dataset.leaves)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize("report", [reports.VA_INCIDENT, reports.PERSON_ROLE])
def test_shared_scan_supports_reports_of_single_depth(spark, messy_dir, report):
    dataset = Dataset(spark, messy_dir)
    actual_df = reports.build_id_linked_reports(
        [report], dataset.records, dataset.leaves
    )[report.name]
    assert_rows(
        actual_df,
        collect_rows(reports.linked_by_id(report, dataset.records, dataset.leaves)),
    )


def test_all_reports_share_two_scans_of_records(spark, messy_dir):
    dataset = Dataset(spark, messy_dir)
    records_df, rows_read = with_read_counter(dataset.records)
    report_dfs = reports.build_id_linked_reports(
        reports.REPORTS, records_df, dataset.leaves
    )
    reports_with_shuffle = [
        name for name, df in report_dfs.items() if "Exchange" in get_final_plan(df)
    ]
    assert rows_read.value == 2 * dataset.records.count()
    assert reports_with_shuffle == ["va_incident", "vc_incident"]


def test_shared_scan_matches_views_on_null_and_duplicate_ids(spark):
    # The sections and answers below are synthetic test data.
    section_tag = reports.SECTION_TAG
    sections = [
        ("p", None, "A", "va", section_tag, "Person", 1),
        ("p", None, "A", "va", section_tag, "Person", 2),
        ("p", None, None, None, None, "Person", None),
        ("p", "p", "B", "vc", section_tag, "Person", 3),
        ("childless", None, "A", "va", section_tag, "Person", 4),
        (None, None, "A", "va", section_tag, "Person", 5),
        (None, "p", "A", "va", section_tag, "Location", 5),
        ("home", "p", "A", "va", section_tag, "Location", 6),
        ("home", "p", "A", "va", "SimpleRecord", "Location", 9),
        ("home", "lost", None, "va", section_tag, "Location", None),
        ("bare", None, "A", "va", section_tag, "Location", 8),
        ("odd", None, "C", None, None, "VAQuestions", 7),
        ("odd", "lost", "C", "vc", None, None, 7),
    ]
    answers = [
        ("home", "IncidentDate", "2024-07-01"),
        ("home", "Forename", "Ann"),
        ("home", "Town", None),
        ("p", "Surname", ""),
        ("odd", None, "unnamed"),
        (None, "Town", "Nowhere"),
    ]
    columns = [
        "record_id",
        "parent_record_id",
        "doc_id",
        "source_table",
        "tag",
        "field",
        "second",
    ]
    records_df = spark.createDataFrame(sections * 2, columns)
    records_df = records_df.selectExpr("*", "timestamp_seconds(second) AS ingest_ts")
    leaves_df = spark.createDataFrame(answers * 2, ["record_id", "field", "value"])
    report_specs = [
        *reports.REPORTS,
        replace(reports.PERSON_ROLE, name="roles", pooled_on="ingest_ts"),
    ]
    report_dfs = reports.build_id_linked_reports(report_specs, records_df, leaves_df)
    for report in report_specs:
        assert_rows(
            report_dfs[report.name],
            collect_rows(reports.linked_by_id(report, records_df, leaves_df)),
        )
