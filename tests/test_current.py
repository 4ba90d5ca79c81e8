"""Tests for current-version tables and recovery from failed runs."""

from collections import Counter
from contextlib import nullcontext
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from formleaf.operators.shred import Run
from formleaf.plans import current, load, recovery, runs
from formleaf.queries import loading, render_reference_sql
from formleaf.schemas import ERRORS, LEAVES, RECORDS, TABLE_SCHEMAS
from formleaf.sources import tables
from formleaf.sources.dataset import Dataset
from formleaf.sources.stores import FolderStore
from formleaf.sources.tables import KeyedTable
from tests.support import by_hand
from tests.support.compare import (
    assert_rows,
    with_read_counter,
    run_sql,
    read_table_rows,
)
from tests.support.faults import list_input_files, stopping_at, unreadable
from tests.support.samples import JULY_TIMESTAMP, make_payload_df, report, section_xml


def document(row):
    return row["source_table"], row["doc_id"]


def report_with_locations(root_id, *towns):
    return report(root_id, *[section_xml("Location", Town=town) for town in towns])


def test_upsert_current_documents(spark, data_dir):
    leaf_counts = Counter(
        map(
            document,
            run_sql(render_reference_sql("current_leaves"), data_dir).to_pylist(),
        )
    )
    existing_docs = run_sql(
        f"""SELECT source_table, doc_id, 'kept' AS action, count(*) AS record_count,
                   arg_min(content_hash, node_seq) AS content_hash
            FROM ({render_reference_sql("current_records")}) GROUP BY ALL""",
        data_dir,
    )
    expected = {
        document(row): row | {"leaf_count": leaf_counts[document(row)]}
        for row in existing_docs.to_pylist()
    }
    for form in by_hand.get_latest_versions(by_hand.forms_in(data_dir)):
        action = "replaced" if document(form.facts) in expected else "inserted"
        expected[document(form.facts)] = form.facts | {"action": action}
    assert_rows(loading.upsert_current_documents(spark, data_dir), expected.values())


def test_bootstrap_scans_history_leaves_once(spark, messy_dir, tmp_path):
    dataset = Dataset(spark, messy_dir)
    leaves_df, rows_read = with_read_counter(dataset.leaves)
    current.CurrentDocuments(spark, str(tmp_path)).start_from(
        dataset.records, leaves_df
    )
    assert rows_read.value == dataset.leaves.count()


@pytest.fixture
def odd_history(spark):
    """Return synthetic edge-case records and leaves, with every row duplicated."""

    def make_df(table_name, columns, rows):
        rows = [dict(zip(columns, row), source_table="va", run_id="r") for row in rows]
        return spark.createDataFrame(rows * 2, TABLE_SCHEMAS[table_name])

    records = [
        ("A", "old", 1, None),
        ("A", "new", 1, JULY_TIMESTAMP),
        (None, "nobody's", 1, JULY_TIMESTAMP),
    ]
    leaves = [
        ("A", "old", 1, 1, "superseded"),
        ("A", "new", 1, 1, None),
        ("A", "new", 1, 2, "twin"),
        ("A", "new", 1, 3, "twin"),
        ("A", "new", 1, 3, "same key"),
        (None, "new", 1, None, "unnumbered"),
        ("A", "new", 2, 4, "no owner"),
        ("A", "new", None, 5, "no owner"),
        ("A", None, 1, 6, "no load"),
        (None, "nobody's", 1, 1, "no document"),
    ]
    return (
        make_df(RECORDS, ["doc_id", "doc_key", "node_seq", "ingest_ts"], records),
        make_df(LEAVES, ["doc_id", "doc_key", "node_seq", "leaf_seq", "value"], leaves),
    )


def assert_edge_case_leaves(target):
    expected_values = [None, "twin", "twin", "same key", "unnumbered"]
    actual_df = target.tables[LEAVES].read().select("doc_id", "value")
    assert_rows(
        actual_df, [{"doc_id": "A", "value": value} for value in expected_values]
    )


@pytest.mark.parametrize("resends", [1, 6000])
def test_bootstrap_deduplicates_leaves_and_drops_orphans(
    spark, odd_history, tmp_path, resends
):
    target = current.CurrentDocuments(spark, str(tmp_path))
    target.start_from(
        *(df.crossJoin(spark.range(resends).drop("id")) for df in odd_history)
    )
    assert target.tables[RECORDS].read().select("doc_key").collect() == [("new",)]
    assert_edge_case_leaves(target)


def test_bootstrap_builds_missing_leaf_table_from_history_only(
    spark, odd_history, tmp_path
):
    target = current.CurrentDocuments(spark, str(tmp_path))
    target.tables[RECORDS].create(odd_history[0].limit(0))
    target.start_from(*odd_history)
    assert target.tables[RECORDS].read().isEmpty()
    assert_edge_case_leaves(target)


def test_merge_replaces_whole_documents_and_is_idempotent(spark, tmp_path):
    target = current.CurrentDocuments(spark, str(tmp_path))
    first_batch = [
        ("a", report_with_locations("A", "x", "y")),
        ("b", report_with_locations("B", "kept")),
    ]
    target.merge(make_payload_df(spark, first_batch), Run("r1", JULY_TIMESTAMP))
    second_batch = [
        ("a", report_with_locations("A", "new"), 2),
        ("a", report_with_locations("A", "old"), 1),
        ("b", "<StoredReport"),
    ]
    for _ in range(2):
        actions_df = target.merge(
            make_payload_df(spark, second_batch),
            Run("r2", JULY_TIMESTAMP + timedelta(days=40)),
        )
        assert actions_df.collect() == [("va", "A", "replaced")]
        towns = target.tables[LEAVES].read().select("doc_id", "value").collect()
        assert sorted(towns) == [("A", "new"), ("B", "kept")]
        assert target.tables[RECORDS].read().count() == 6
        assert target.quarantine.read(ERRORS).count() == 1


def get_data_file_mtimes(folder):
    return {
        file: file.stat().st_mtime_ns for file in folder.glob("base-*/**/*.parquet")
    }


@pytest.fixture
def keyed(spark, tmp_path):
    """Return a table of 1,000 keys with value 0, and a function to update or delete its rows."""
    df = spark.range(0, 1000, 1, 2).withColumn("value", F.lit(0))
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"], "keyed_view")
    table.create(df)

    def update_rows(key_filter, value, keep_filter="true"):
        changed_df = df.where(key_filter).withColumn("value", F.lit(value))
        table.replace(changed_df, changed_df.where(keep_filter))

    return table, update_rows


def get_checked_totals(table):
    """Return the table's row count and value sum, checking that its view gives the same totals."""
    dfs = table.read(), table.spark.table(table.view)
    (totals,) = {tuple(df.select(F.count("*"), F.sum("value")).first()) for df in dfs}
    return totals


def test_merge_writes_only_changed_rows(spark, keyed, tmp_path):
    table, update_rows = keyed
    mtimes_before = get_data_file_mtimes(tmp_path)
    update_rows("id < 2", 5, keep_filter="id = 0")
    update_rows("id = 0", 7)
    assert get_checked_totals(table) == (999, 7)
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        spark.read.parquet(*map(str, mtimes_after.keys() - mtimes_before)).count() == 5
    )


@pytest.mark.parametrize("doomed", ["/keys/", "/base-1"])
def test_interrupted_merge_or_compaction_loses_no_data(keyed, monkeypatch, doomed):
    table, update_rows = keyed
    original_write = tables.replace_table

    def fail_after_partial_write(df, folder):
        if doomed not in folder:
            return original_write(df, folder)
        original_write(df.limit(1), folder)
        raise ConnectionError

    monkeypatch.setattr(tables, "MIN_COMPACTION_BYTES", 0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "replace_table", fail_after_partial_write)
        update_rows("id < 3", 1)
    assert get_checked_totals(table) == (1000, 0 if doomed == "/keys/" else 3)
    for value in (1, 2):
        update_rows("id < 3", value)
        assert get_checked_totals(table) == (1000, 3 * value)
        assert not any("_changes" in file for file in table.read().inputFiles())


def read_incident_towns(store, folder):
    locations_df = current.refresh_locations(store, str(folder))
    return sorted(locations_df.select("incident_id", "town").collect())


def test_refresh_locations_rewrites_only_changed_rows(spark, tmp_path):
    store = FolderStore(spark, tmp_path / "core")
    folder = tmp_path / "locations"

    def load_and_refresh(day_offset, *reports):
        run = Run(loaded_at=JULY_TIMESTAMP + timedelta(days=day_offset))
        load.load(store, make_payload_df(spark, [("k", xml) for xml in reports]), run)
        return read_incident_towns(store, folder)

    assert load_and_refresh(0, report_with_locations("A", "a")) == [("A", "a")]
    load_and_refresh(
        31, report_with_locations("B", "b1", "b2"), report_with_locations("C", "c")
    )
    mtimes_before = get_data_file_mtimes(folder)
    assert load_and_refresh(
        62, report_with_locations("B", "b3"), report_with_locations("C")
    ) == [("A", "a"), ("B", "b3")]
    assert load_and_refresh(
        2, report_with_locations("B", "older"), report_with_locations("D", "late")
    ) == [
        ("A", "a"),
        ("B", "b3"),
        ("D", "late"),
    ]
    assert mtimes_before.items() <= get_data_file_mtimes(folder).items()


def test_refresh_includes_run_completed_days_late(spark, tmp_path):
    store = FolderStore(spark, tmp_path / "core")
    folder = tmp_path / "locations"
    first_df, second_df = (
        make_payload_df(spark, [("k", report_with_locations(doc_id, doc_id.lower()))])
        for doc_id in "AB"
    )
    with stopping_at(store, RECORDS):
        load.load(store, first_df, Run("r1", JULY_TIMESTAMP))
    load.load(store, second_df, Run("r2", JULY_TIMESTAMP + timedelta(days=9)))
    assert read_incident_towns(store, folder) == [("B", "b")]
    load.load(store, first_df, Run("r1"))
    assert (
        read_incident_towns(store, folder)
        == read_incident_towns(store, tmp_path / "rebuilt")
        == [("A", "a"), ("B", "b")]
    )


def test_refresh_reads_no_files_when_idle_and_skips_processed_leaves(
    spark, store, tmp_path
):
    folder = tmp_path / "locations"
    load.load(
        store,
        make_payload_df(
            spark,
            [
                ("k", report_with_locations("A", "a")),
                ("k", report_with_locations("B", "old")),
            ],
        ),
    )
    assert read_incident_towns(store, folder) == [("A", "a"), ("B", "old")]
    with unreadable(
        [
            *list_input_files(*vars(store.tables()).values()),
            *get_data_file_mtimes(folder),
        ]
    ):
        current.refresh_locations(store, str(folder))
    # Without partition pruning, Spark must read the footers of older files to skip their rows.
    old_leaf_files = list_input_files(store.read(LEAVES))
    with (
        unreadable(old_leaf_files) if store.keeps_runs_apart(LEAVES) else nullcontext()
    ):
        load.load(
            store, make_payload_df(spark, [("k", report_with_locations("B", "new"))])
        )
        assert read_incident_towns(store, folder) == [("A", "a"), ("B", "new")]


@pytest.mark.parametrize("store", ["folder", "catalog"], indirect=True)
def test_refresh_skips_runs_with_timestamps_before_new_runs(spark, store, tmp_path):
    folder = tmp_path / "locations"

    def load_and_refresh(day_offset, *reports):
        run = Run(loaded_at=JULY_TIMESTAMP + timedelta(days=day_offset))
        load.load(store, make_payload_df(spark, [("k", xml) for xml in reports]), run)
        return read_incident_towns(store, folder)

    load_and_refresh(
        1, report_with_locations("A", "first"), report_with_locations("B", "first")
    )
    with unreadable(list_input_files(*vars(store.tables()).values())):
        assert load_and_refresh(5, report_with_locations("A", "newest")) == [
            ("A", "newest"),
            ("B", "first"),
        ]
        towns = load_and_refresh(
            3, report_with_locations("A", "late"), report_with_locations("B", "late")
        )
        assert (
            towns
            == load_and_refresh(0, "<unparsed")
            == [("A", "newest"), ("B", "late")]
        )


def test_refresh_breaks_timestamp_ties_like_full_rebuild(spark, tmp_path):
    store = FolderStore(spark, tmp_path / "core")
    folder = tmp_path / "locations"
    for run_id in ("one", "other"):
        forms = [("k", report_with_locations(doc_id, run_id)) for doc_id in "ABCDEFGH"]
        load.load(store, make_payload_df(spark, forms), Run(run_id, JULY_TIMESTAMP))
        towns = read_incident_towns(store, folder)
    assert towns == read_incident_towns(store, tmp_path / "rebuilt")
    assert {town for _, town in towns} == {"one", "other"}


def test_refresh_reflects_withdrawn_and_reinstated_runs(spark, tmp_path):
    store = FolderStore(spark, tmp_path / "core")
    folder = tmp_path / "locations"
    for run_id in ("first", "second"):
        load.load(
            store,
            make_payload_df(spark, [("k", report_with_locations("A", run_id))]),
            Run(run_id),
        )
    assert read_incident_towns(store, folder) == [("A", "second")]
    for update_run_status, town in (
        (runs.withdraw_runs, "first"),
        (runs.reinstate_runs, "second"),
    ):
        update_run_status(store, ["second"])
        assert read_incident_towns(store, folder) == [("A", town)]


def test_refresh_detects_run_overwritten_with_same_size_or_emptied(spark, tmp_path):
    store = FolderStore(spark, tmp_path / "core")
    folder = tmp_path / "locations"

    def overwrite_run(doc_id, row_count=1):
        payloads_df = make_payload_df(
            spark, [("k", report_with_locations(doc_id, doc_id.lower()))]
        )
        load.export_parquet(payloads_df.limit(row_count), store.folder, Run("r1"))

    overwrite_run("A")
    assert read_incident_towns(store, folder) == [("A", "a")]
    for row_count in (1, 0):
        overwrite_run("B", row_count)
        runs.refresh_run_manifests(store)
        assert read_incident_towns(store, folder) == [("B", "b")] * row_count


def test_refresh_includes_leaves_loaded_in_later_run_than_their_records(
    spark, tmp_path
):
    store = FolderStore(spark, tmp_path / "core")
    folder = tmp_path / "locations"
    payloads_df = make_payload_df(
        spark,
        [
            ("a", report_with_locations("A", "late")),
            ("b", report_with_locations("B", "b")),
        ],
    )
    core_tables = load.export_parquet(
        payloads_df, f"{tmp_path}/export", Run("r1", JULY_TIMESTAMP)
    )
    core_tables.records.write.parquet(store.place(RECORDS))
    for doc_id, run_id in (("B", "r1"), ("A", "r2")):
        leaves_df = core_tables.leaves.where(F.col("doc_id") == doc_id).withColumn(
            "run_id", F.lit(run_id)
        )
        leaves_df.write.parquet(store.place(LEAVES), "append")
        runs.refresh_run_manifests(store, [run_id])
        mtimes_before = get_data_file_mtimes(folder)
        towns = read_incident_towns(store, folder)
    assert towns == [("A", "late"), ("B", "b")]
    assert mtimes_before.items() <= get_data_file_mtimes(folder).items()


def test_replay_quarantine(spark, data_dir, tmp_path):
    expected = run_sql(
        """SELECT *, last_load > last_error AS done
           FROM (SELECT source_table, source_record_key, count(*) AS error_rows,
                        max(processed_utc) AS last_error
                 FROM xml_parse_error WHERE source_record_key IS NOT NULL GROUP BY ALL)
           LEFT JOIN (SELECT source_table, source_record_key, max(ingest_ts) AS last_load
                      FROM xml_record GROUP BY ALL) USING (source_table, source_record_key)""",
        data_dir,
    ).to_pylist()
    for row in expected:
        key = (row["source_table"], row["source_record_key"])
        resent_forms = [
            form
            for form in by_hand.forms_in(data_dir)
            if (form.source, form.key) == key
        ]
        latest_valid = max(
            (form for form in resent_forms if form.parsed),
            key=lambda form: form.version,
            default=None,
        )
        row.update(doc_id=None, record_count=None, leaf_count=None)
        if row["done"]:
            row["status"] = "already_loaded"
        elif latest_valid:
            row.update(latest_valid.facts, status="recovered")
        else:
            row["status"] = "still_failing" if resent_forms else "not_resent"
    assert_rows(loading.replay_quarantine(spark, data_dir, str(tmp_path)), expected)
    output_store = FolderStore(spark, tmp_path)
    assert output_store.read(LEAVES).count() == sum(
        row["leaf_count"] or 0 for row in expected
    )
    assert output_store.read(ERRORS).isEmpty()


def test_repair_preserves_distinct_rows_and_never_overwrites(
    spark, messy_dir, tmp_path
):
    dataset = Dataset(spark, messy_dir)
    recovery.repair_tables(dataset.records, dataset.leaves, str(tmp_path))
    for table in (RECORDS, LEAVES):
        output_df = spark.read.parquet(
            f"{tmp_path}/clean/{table}", f"{tmp_path}/quarantine/{table}"
        )
        assert output_df.schema == dataset.table(table).schema
        assert_rows(
            output_df,
            {str(row): row for row in read_table_rows(messy_dir, table)}.values(),
        )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        recovery.repair_tables(dataset.records, dataset.leaves, str(tmp_path))
