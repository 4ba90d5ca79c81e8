"""Tests that incremental loads process each submission once and read each source file once."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formleaf.operators.shred import Run
from formleaf.plans import incremental, load, runs
from formleaf.plans.incremental import load_new_files, load_new_submissions
from formleaf.schemas import RECORDS, SOURCE_FILES, SUBMISSIONS
from formleaf.sources.payloads import PayloadLayout
from formleaf.sources.source_files import filter_unread_files
from formleaf.sources.stores import FolderStore
from tests.support.compare import settings, count_shuffled_rows, count_store_rows
from tests.support.faults import list_input_files, stopping_at, unreadable
from tests.support.samples import TWO_PEOPLE_XML, make_arrow_table, make_payload_df

ROWS = [
    ("k1", TWO_PEOPLE_XML),
    ("k1", TWO_PEOPLE_XML),
    (None, "<r/>"),
    ("bad", "<r>"),
    (None, None),
]


def test_incremental_runs_process_each_submission_once(spark, store):
    extended_rows = [
        *ROWS,
        ("k1", "<r/>"),
        ("", "<r/>"),
        (None, ""),
        ("k2", TWO_PEOPLE_XML),
    ]
    rows_by_run = {"r1": ROWS, "r2": extended_rows, "r3": extended_rows}
    reports = [
        load_new_submissions(store, make_payload_df(spark, rows), Run(run_id))
        for run_id, rows in rows_by_run.items()
    ]
    assert [(report.loaded, report.quarantined) for report in reports] == [
        (2, 2),
        (3, 1),
        (0, 0),
    ]
    input_df = make_payload_df(spark, extended_rows).selectExpr(
        "*", "'r2' AS run_id", "1 AS rows_seen"
    )
    (totals,) = load.reconcile_row_counts(input_df, store.tables("r2")).collect()
    assert totals == ("r2", "va", 9, 3, 1, 5, 11, 13)


def test_incremental_run_skips_submissions_processed_by_full_load(spark, tmp_path):
    store = FolderStore(spark, tmp_path)
    payloads_df = make_payload_df(spark, ROWS)
    load.load(store, payloads_df)
    assert load_new_submissions(store, payloads_df, Run("r2")) == load.LoadReport(
        "r2", 0, 0
    )


@pytest.mark.parametrize("table", [RECORDS, SUBMISSIONS])
def test_next_incremental_run_resumes_interrupted_run(spark, tmp_path, table):
    store = FolderStore(spark, tmp_path)
    payloads_df = make_payload_df(spark, ROWS)
    with stopping_at(store, table):
        load_new_submissions(store, payloads_df, Run("r1"))
    assert load_new_submissions(store, payloads_df, Run("r2")).run_id == "r1"
    assert count_store_rows(store) == (10, 13, 2)


@pytest.mark.parametrize("table", [RECORDS, SUBMISSIONS])
def test_incremental_run_after_interrupted_full_load_has_no_duplicates(
    spark, store, table
):
    payloads_df = make_payload_df(spark, [("k1", TWO_PEOPLE_XML), ("bad", "<")])
    with stopping_at(store, table):
        load.load(store, payloads_df, Run("whole"))
    load_new_submissions(store, payloads_df)
    assert sorted(row.node_seq for row in store.read(RECORDS).collect()) == list(
        range(1, 10)
    )
    assert count_store_rows(store) == (9, 13, 1)


@pytest.mark.parametrize("store", ["plain files", "folder"], indirect=True)
def test_unresumable_or_withdrawn_run_does_not_block_next_run(spark, store):
    with stopping_at(store, RECORDS):
        load_new_submissions(
            store, make_payload_df(spark, [("gone", TWO_PEOPLE_XML)]), Run("r1")
        )
    if store.keeps_runs_apart(RECORDS):
        runs.withdraw_runs(store, ["r1"])
    report = load_new_submissions(
        store, make_payload_df(spark, [("k", "<r/>")]), Run("r2")
    )
    assert (report, count_store_rows(store)) == (load.LoadReport("r2", 1, 0), (1, 0, 0))


def test_processed_payloads_are_not_shuffled(spark):
    payloads_df = make_payload_df(
        spark, [(str(key), TWO_PEOPLE_XML) for key in range(50)]
    )
    processed_df = payloads_df.withColumn("content_hash", F.sha2("payload", 256))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_df = incremental.find_new_submissions(
            payloads_df, processed_df.where("source_record_key != '7'")
        )
        assert [row.source_record_key for row in new_df.collect()] == ["7"]
        assert count_shuffled_rows(new_df, "submission") == 1


def write_source_file(path, *keys):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table("va_forms", [(key, "<r/>", None) for key in keys]), path
    )
    return path


def loaded_keys(store):
    return sorted(row.source_record_key for row in store.read(RECORDS).collect())


def test_reads_only_new_and_modified_files(spark, store, tmp_path):
    input_dir = tmp_path / "in box%20+"
    sources = {"va": str(input_dir)}
    unchanged_file = write_source_file(input_dir / "day=[1]" / "a b.parquet", "a")
    modified_file = input_dir / "day=2" / "b.parquet"
    write_source_file(modified_file, "b")
    load_new_files(store, sources)
    with unreadable([unchanged_file]):
        write_source_file(modified_file, "b", "c")
        os.utime(
            write_source_file(input_dir / "day=[1]" / "late.parquet", "a", "d"), (0, 0)
        )
        assert load_new_files(store, sources).loaded == 2
    # Spark infers the schema of a path-based source from the footer of its first file.
    with unreadable(unchanged_file.parent.iterdir()):
        assert load_new_files(store, sources, run=Run("idle")) == load.LoadReport(
            "idle", 0, 0
        )
    assert loaded_keys(store) == ["a", "b", "c", "d"]
    assert sorted(row.source_rows for row in store.read(SOURCE_FILES).collect()) == [
        1,
        1,
        2,
        2,
    ]


def test_reads_catalog_table_by_file_and_view_in_full(spark, tmp_path):
    store = FolderStore(spark, tmp_path)
    table = f"forms_{uuid.uuid4().hex}"
    columns = "record_key string, payload string, submitted_at timestamp"
    spark.sql(f"CREATE TABLE {table} ({columns}) USING orc PARTITIONED BY (record_key)")
    spark.sql(f"INSERT INTO {table} VALUES ('<r/>', NULL, 'a'), ('<r/>', NULL, 'b:1')")
    for max_key in ("a", "z"):
        view_query = f"SELECT * FROM {table} WHERE record_key <= '{max_key}'"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW so_far AS {view_query}")
        load_new_files(store, {"files": table, "view": "so_far"})
    with unreadable(list_input_files(spark.table(table))):
        spark.sql(
            f"INSERT INTO {table} VALUES ('<s/>', NULL, 'b:1'), ('<r/>', NULL, 'c')"
        )
        load_new_files(store, {"files": table})
    assert loaded_keys(store) == ["a", "a", "b:1", "b:1", "b:1", "c"]


def test_rereads_files_after_interruption_withdrawal_or_layout_change(spark, tmp_path):
    store = FolderStore(spark, tmp_path / "core")
    sources = {"va": f"{tmp_path}/inbox"}
    write_source_file(tmp_path / "inbox" / "1.parquet", "a")
    load.load_tables(store, sources, run=Run("whole"))
    write_source_file(tmp_path / "inbox" / "2.parquet", "b")
    assert load_new_files(store, sources, run=Run("whole")).run_id == "whole"
    with stopping_at(store, RECORDS):
        load_new_files(store, sources)
    load_new_files(store, sources)
    assert loaded_keys(store) == ["a", "b"]

    runs.withdraw_runs(store, ["whole"])
    assert (load_new_files(store, sources).loaded, loaded_keys(store)) == (
        1,
        ["a", "b"],
    )
    load_new_files(store, sources, PayloadLayout(key_column="payload"))
    assert loaded_keys(store) == ["<r/>", "a", "b"]


def test_falls_back_to_full_scan_when_new_files_exceed_limit(spark, tmp_path):
    for key in "abc":
        write_source_file(tmp_path / f"{key}.parquet", key)
    source_df = spark.read.parquet(str(tmp_path))
    processed_files_df = filter_unread_files(source_df, source_df.limit(0)).where(
        "record_key = 'a'"
    )
    for limit, keys in ((2, "bc"), (1, "abc")):
        assert {
            row.record_key
            for row in filter_unread_files(
                source_df, processed_files_df, limit
            ).collect()
        } == set(keys)
