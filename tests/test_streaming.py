"""Test that streaming results do not depend on batch boundaries, arrival order or restarts."""

import os
import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formleaf.operators.audit import submission_outcomes
from formleaf.schemas import ERRORS, LEAVES, RECORDS, SUBMISSIONS
from formleaf.sources.stores import FolderStore
from formleaf.sources.xml_files import open_xml_files
from formleaf.streaming import base, incidents, ingest, monitors
from tests.support import by_hand
from tests.support.compare import assert_matches_sql, assert_rows, read_table_rows
from tests.support.faults import unreadable
from tests.support.samples import JULY_TIMESTAMP, make_arrow_table, report


@pytest.fixture(params=["given_dir", "messy_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def write_incremental_files(data_dir, tmp_path, *tables):
    """Write each table's shuffled rows as two files, then a third, yielding after each step."""
    shuffled = {table: read_table_rows(data_dir, table) for table in tables}
    for rows in shuffled.values():
        random.Random(3).shuffle(rows)
    for parts in ([0, 1], [2]):
        for table, rows in shuffled.items():
            (tmp_path / table).mkdir(exist_ok=True)
            for part in parts:
                file = tmp_path / table / f"{part}.parquet"
                pq.write_table(make_arrow_table(table, rows[part::3]), file)
        yield


def form_streams(spark, data_dir, tmp_path):
    sources = {source: f"{tmp_path}/{source}_forms" for source in ("va", "vc")}
    for _ in write_incremental_files(data_dir, tmp_path, "va_forms", "vc_forms"):
        yield base.stream_forms(spark, sources, files_per_batch=1)


@pytest.fixture
def crash_once(monkeypatch):
    """Fail a stream between writing a batch and committing its checkpoint, then restart it."""

    def run(module, start_stream):
        def start_failing_stream(stream, write_batch, *args):
            def write_and_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise ConnectionError

            return base.start(stream, write_and_fail, *args)

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(module, "start", start_failing_stream)
            start_stream().awaitTermination()
        start_stream().awaitTermination()

    return run


def read_load_results(store):
    outcomes_df = submission_outcomes(*map(store.read, (SUBMISSIONS, RECORDS, LEAVES)))
    return outcomes_df.drop("doc_key", "run_id", "ingest_ts")


def test_each_submission_is_loaded_once(spark, filled_dir, tmp_path, crash_once):
    store = FolderStore(spark, tmp_path / "core")
    for forms in form_streams(spark, filled_dir, tmp_path):
        crash_once(
            ingest, partial(ingest.ingest_forms, forms, store, f"{tmp_path}/progress")
        )
    expected = by_hand.deduplicate_forms(by_hand.forms_in(filled_dir))
    assert_rows(read_load_results(store), [form.facts for form in expected])
    assert store.read(ERRORS).count() == sum(not form.parsed for form in expected)


def test_each_file_is_loaded_once(spark, filled_dir, tmp_path, crash_once):
    store = FolderStore(spark, tmp_path / "core")
    input_dir = tmp_path / "drop"
    files = read_table_rows(filled_dir, "upload_files")
    input_dir.mkdir()
    for file_batch in (files[0::2], files[1::2]):
        for file in file_batch:
            (input_dir / file["file_name"]).write_bytes(file["content"])
            os.utime(
                input_dir / file["file_name"], (file["modified_at"].timestamp(),) * 2
            )
        crash_once(
            ingest,
            lambda: ingest.ingest_folder(str(input_dir), store, f"{tmp_path}/progress"),
        )
    expected = by_hand.read_xml_file_forms(filled_dir)
    assert_rows(read_load_results(store), [form.facts for form in expected])
    assert store.read(ERRORS).count() == sum(not form.parsed for form in expected)


def test_running_stream_ingests_files_arriving_one_at_a_time(spark, tmp_path):
    store = FolderStore(spark, tmp_path / "core")
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    query = ingest.ingest_folder(
        str(input_dir), store, f"{tmp_path}/progress", "100 milliseconds"
    )
    try:
        for name, content in {"empty.xml": "", "_c.xml": "<r/>"}.items():
            (input_dir / ".arriving").write_text(content)
            (input_dir / ".arriving").rename(input_dir / name)
            # The first call may return after a directory listing that predates the file.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row.source_record_key for row in store.read(ERRORS).collect()] == [
        "empty.xml"
    ]
    assert [row.source_record_key for row in store.read(RECORDS).collect()] == [
        "_c.xml"
    ]


def test_overwritten_file_is_not_reopened(spark, tmp_path, monkeypatch):
    store = FolderStore(spark, tmp_path / "core")
    input_dir = tmp_path / "drop"
    opened = []
    input_dir.mkdir()

    def spy_open_xml_files(files_df, *args):
        opened.extend(row.name for row in files_df.collect())
        return open_xml_files(files_df, *args)

    monkeypatch.setattr(ingest, "open_xml_files", spy_open_xml_files)
    for version, names in enumerate(
        [["_a.xml", "b.xml"], ["_a.xml", "b.xml", "[c].xml"]]
    ):
        for name in names:
            (input_dir / name).write_text(f'<r ID="v{version}"/>')
        ingest.ingest_folder(
            str(input_dir), store, f"{tmp_path}/progress"
        ).awaitTermination()
    loaded = sorted(store.read(RECORDS).select("source_record_key", "doc_id").collect())
    assert loaded == [("[c].xml", "v1"), ("_a.xml", "v0"), ("b.xml", "v0")]
    assert sorted(opened) == [name for name, _ in loaded]


def test_restart_without_new_files_opens_no_files_and_starts_no_run(
    spark, tmp_path, monkeypatch
):
    store = FolderStore(spark, tmp_path / "core")
    input_dir = tmp_path / "drop"
    (input_dir / "monday").mkdir(parents=True)
    (input_dir / "monday" / "a.xml").write_text("<r/>")
    start_stream = partial(
        ingest.ingest_folder, str(input_dir), store, prefixes=["monday/", "tuesday/"]
    )
    start_stream(f"{tmp_path}/progress").awaitTermination()
    monkeypatch.delattr(ingest, "open_xml_files")
    for checkpoint in ("progress", "a new one"):
        start_stream(f"{tmp_path}/{checkpoint}").awaitTermination()
    assert [row.source_record_key for row in store.read(RECORDS).collect()] == [
        "monday/a.xml"
    ]
    assert store.ledger.runs().count() == 1
    offsets = [
        file.read_text() for file in (tmp_path / "progress" / "offsets").glob("[0-9]*")
    ]
    assert len(offsets) == 2 and all(
        '"tick"' in offset and "a.xml" not in offset for offset in offsets
    )


def test_deleted_file_is_quarantined_and_loaded_once_restored(
    spark, tmp_path, monkeypatch
):
    store = FolderStore(spark, tmp_path / "core")
    input_dir = tmp_path / "drop"
    input_dir.mkdir()

    def delete_then_open(*args):
        (input_dir / "shy.xml").unlink()
        return open_xml_files(*args)

    for opener in (delete_then_open, open_xml_files):
        (input_dir / "shy.xml").write_text("<r/>")
        monkeypatch.setattr(ingest, "open_xml_files", opener)
        ingest.ingest_folder(
            str(input_dir), store, f"{tmp_path}/progress"
        ).awaitTermination()
    assert sorted(row.parsed for row in read_load_results(store).collect()) == [
        False,
        True,
    ]


def test_incident_table_reflects_latest_versions(
    spark, filled_dir, tmp_path, crash_once
):
    table = incidents.open_incident_table(spark, f"{tmp_path}/incidents")
    for forms in form_streams(spark, filled_dir, tmp_path):
        crash_once(
            incidents, partial(incidents.track_incidents, forms, table, f"{tmp_path}/p")
        )
    assert_rows(table.read(), by_hand.expected_incidents(filled_dir))


def test_late_arriving_older_version_does_not_restore_deleted_incident(spark, tmp_path):
    table = incidents.open_incident_table(spark, f"{tmp_path}/incidents")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    dated = {"IncidentDate": "a"}
    undated = {"StormURN": "1"}
    versions = [(1, dated, 1), (3, undated, 0), (2, dated, 0)]
    for day, fields, expected_count in versions:
        row = ("k", report("R", **fields), JULY_TIMESTAMP.replace(day=day))
        pq.write_table(
            make_arrow_table("va_forms", [row]), input_dir / f"{day}.parquet"
        )
        forms = base.stream_forms(spark, {"va": str(input_dir)})
        incidents.track_incidents(
            forms, table, f"{tmp_path}/progress"
        ).awaitTermination()
        assert table.read().count() == expected_count


def test_daily_metrics(spark, filled_dir, tmp_path, crash_once):
    output_dir = f"{tmp_path}/daily"
    for forms in form_streams(spark, filled_dir, tmp_path):
        crash_once(
            monitors,
            partial(monitors.reconcile_daily, forms, output_dir, f"{tmp_path}/p"),
        )
    assert_rows(
        monitors.read_daily_metrics(spark, output_dir),
        by_hand.expected_daily_metrics(filled_dir),
    )


def test_field_coverage_and_notifications(spark, filled_dir, tmp_path, crash_once):
    output_dir = f"{tmp_path}/fields"

    def start_stream():
        leaves = base.stream_leaves(spark, f"{tmp_path}/{LEAVES}", files_per_batch=1)
        return monitors.track_field_coverage(leaves, output_dir, f"{tmp_path}/progress")

    for _ in write_incremental_files(filled_dir, tmp_path, LEAVES):
        crash_once(monitors, start_stream)
    coverage_sql = """
        SELECT source_table, field, count(*) AS field_count,
               count(DISTINCT doc_id) AS document_count,
               min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
        FROM xml_attribute GROUP BY ALL"""
    assert_matches_sql(
        monitors.read_field_coverage(spark, output_dir), coverage_sql, filled_dir
    )
    notifications_df = monitors.read_field_notifications(spark, output_dir).select(
        "source_table", "field"
    )
    assert_matches_sql(
        notifications_df,
        f"SELECT source_table, field FROM ({coverage_sql})",
        filled_dir,
    )


def test_coverage_batch_reads_and_updates_only_its_own_state_keys(spark, tmp_path):
    input_dir = tmp_path / "leaves"
    output_dir = f"{tmp_path}/fields"
    input_dir.mkdir()

    def process_batch(name, doc_ids):
        rows = [
            {"source_table": "va", "field": "Town", "doc_id": str(doc_id)}
            for doc_id in doc_ids
        ]
        pq.write_table(make_arrow_table(LEAVES, rows), input_dir / f"{name}.parquet")
        leaves = base.stream_leaves(spark, str(input_dir))
        query = monitors.track_field_coverage(
            leaves, output_dir, f"{tmp_path}/progress"
        )
        query.awaitTermination()
        return {op.operatorName: op for op in query.lastProgress.stateOperators}[
            "dedupe"
        ]

    process_batch("history", range(5000))
    with unreadable([input_dir / "history.parquet"]):
        state = process_batch("news", [7, 5000, 5000])
    assert (state.numRowsTotal, state.numRowsUpdated) == (5001, 1)
    assert state.customMetrics["rocksdbGetCount"] < 10
    assert monitors.read_field_coverage(spark, output_dir).first()[:4] == (
        "va",
        "Town",
        5003,
        5001,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplicates_without_copying_entire_batch():
    keys = [None, *range(299)] * 2
    batch = pa.record_batch(
        {"key": keys, "place": range(600), "payload": [b"x" * 50_000] * 600}
    )
    chunks = list(base._deduplicate_batches([batch], ["key"]))
    assert sorted(pa.Table.from_batches(chunks)["place"].to_pylist()) == list(
        range(300)
    )
    assert max(chunk.nbytes for chunk in chunks) <= 1 << 20
