"""Tests for reporting views in both join modes: published, materialized and built from raw forms."""

import base64
import uuid
from xml.sax.saxutils import escape

import pytest

from formleaf.operators import reports, validation
from formleaf.operators.shred import Run
from formleaf.plans import dashboards, load, publish, reporting
from formleaf.queries import render_reference_sql, views
from formleaf.schemas import ERRORS, FIELD_MAP_SCHEMA, LEAVES, RECORDS
from formleaf.sources.stores import FolderStore, open_store
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.samples import TWO_PEOPLE_XML, make_arrow_table, make_payload_df


@pytest.fixture(scope="module")
def reloaded(spark, tmp_path_factory):
    """Return the tables after loading a report, reloading it with a new town, and a fully failed run."""
    store = FolderStore(spark, tmp_path_factory.mktemp("core"))
    for run_id, xml in (
        ("r1", TWO_PEOPLE_XML),
        ("r2", TWO_PEOPLE_XML.replace("Exampleton", "Aville")),
    ):
        load.load(store, make_payload_df(spark, [("k1", xml)]), Run(run_id))
    load.load(store, make_payload_df(spark, [("k1", "<")]), Run("r3"))
    return store.tables()


@pytest.mark.parametrize(
    ("evaluate", "names", "town"),
    [
        (
            reports.linked_by_id,
            {("P1", "Zed", "Young"), ("P2", "Zed", "Young")},
            "Exampleton",
        ),
        (
            reports.current_report,
            {("P1", "Ann", "Young"), ("P2", "Zed", "Abel")},
            "Aville",
        ),
    ],
)
def test_only_record_id_join_mixes_people_and_versions(reloaded, evaluate, names, town):
    people = evaluate(reports.VA_PERSON, reloaded.records, reloaded.leaves)
    assert (
        set(people.select("person_record_id", "forename", "surname").collect()) == names
    )
    locations = evaluate(reports.INCIDENT_LOCATION, reloaded.records, reloaded.leaves)
    assert locations.collect() == [("L1", "R1", None, None, None, town, None, "va")]


@pytest.mark.parametrize("evaluate", [reports.linked_by_id, reports.current_report])
def test_custom_report_definition(reloaded, evaluate):
    fields = {"badge": "Badge", "x": "it's {odd}"}
    report = reports.Report("officer", {"tag": "StoredReport"}, fields)
    rows = evaluate(report, reloaded.records, reloaded.leaves).collect()
    assert rows == [("R1", "B7", None, "va")]


def test_reconciliation_optionally_includes_fully_failed_runs(reloaded):
    default_rows = {("r1", "va", 1, 0), ("r2", "va", 1, 0)}
    assert (
        set(validation.run_reconciliation(reloaded.records, reloaded.errors).collect())
        == default_rows
    )
    all_runs_df = validation.run_reconciliation(
        reloaded.records, reloaded.errors, include_failed_runs=True
    )
    assert set(all_runs_df.collect()) == default_rows | {("r3", "va", 0, 1)}


@pytest.mark.parametrize("in_catalog", [False, True])
def test_published_views_reflect_later_loads_and_withdrawn_runs(
    spark, tmp_path, in_catalog
):
    name = f"s_{uuid.uuid4().hex}"
    store = open_store(spark, name if in_catalog else str(tmp_path))
    schemas = publish.ViewSchemas(f"{name}_validation", f"{name}_reports")
    load.load(store, make_payload_df(spark, [("k1", TWO_PEOPLE_XML)]), Run("007"))
    for _ in range(2):
        publish.publish_views(
            spark, *map(store.place, (RECORDS, LEAVES, ERRORS)), schemas
        )
    load.load(
        store,
        make_payload_df(spark, [("k2", TWO_PEOPLE_XML.replace('"R1"', '"R2"'))]),
        Run("8"),
    )

    incidents = spark.sql(
        f"SELECT incident_id, storm_urn FROM {name}_reports.vw_va_incident"
    )
    assert set(incidents.collect()) == {("R1", "007"), ("R2", "007")}
    runs = spark.sql(f"SELECT run_id FROM {name}_validation.vw_xml_run_reconciliation")
    assert set(runs.collect()) == {("007",), ("8",)}
    store.ledger.withdraw(["007"])
    assert spark.table(f"{name}_reports.vw_va_incident").count() == 1


def test_onboard_feed_prefixes_source_names(spark, tmp_path, caplog):
    store = FolderStore(spark, tmp_path)
    name = f"s_{uuid.uuid4().hex}"
    load.load(
        store, make_payload_df(spark, [("k0", TWO_PEOPLE_XML.replace("North", "West"))])
    )
    payloads_by_encoding = {
        "plain": TWO_PEOPLE_XML,
        "escaped": escape(TWO_PEOPLE_XML),
        "base64": base64.b64encode(TWO_PEOPLE_XML.encode()).decode(),
        "unheard of": TWO_PEOPLE_XML,
    }
    rows = [("k1", "va", *item) for item in payloads_by_encoding.items()] + [
        (None, "vc", "plain", "<")
    ]
    feed = spark.createDataFrame(make_arrow_table("encoded_forms", rows))
    schemas = publish.ViewSchemas(f"{name}_validation", name)
    lines = reporting.onboard_feed(
        feed, "partner.", store, schemas, Run("r2")
    ).collect()

    assert {row.source_table for row in lines} == {"partner.va"}
    text_by_report = {row.report: row.row_text for row in lines}
    assert text_by_report["xml_run_reconciliation"] == "r2|partner.va|1|1"
    # The join on record ID spans sources, so the force value comes from the earlier form.
    assert text_by_report["va_incident"] == "R1|2024-01-05|007|West|<null>|"
    assert spark.table(f"{name}.vw_va_person").count() == 2
    assert (
        store.read(LEAVES).groupBy("doc_key").count().agg({"count": "max"}).first()[0]
        == 3 * 13
    )
    assert store.read(ERRORS).count() == 2
    assert "'partner.vc'" in caplog.text and "'partner.va'" not in caplog.text


def test_materialize_va_person(spark, data_dir, tmp_path):
    for _ in range(2):
        views.materialize_va_person(spark, data_dir, str(tmp_path))
    assert spark.catalog.getTable("gold_va_person").tableType == "EXTERNAL"
    for stored_df in (
        spark.table("gold_va_person"),
        spark.read.parquet(f"{tmp_path}/gold/va_person"),
    ):
        assert_matches_sql(stored_df, render_reference_sql("va_person"), data_dir)


def test_materialize_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        dashboards.materialize(spark.range(1), "precious", str(tmp_path))
    assert spark.table("precious").count() == 3


def test_writes_one_wide_table_per_entity(spark, reloaded, tmp_path):
    rows = [
        ("name", "Person", 1, "Forename", "text", True),
        ("town", "Location", 0, "Town", "text", True),
    ]
    field_map = spark.createDataFrame(rows, FIELD_MAP_SCHEMA)
    reporting.write_entity_tables(
        reloaded.records, reloaded.leaves, field_map, str(tmp_path)
    )
    people = spark.read.parquet(f"{tmp_path}/entity_Person")
    assert people.columns == ["source_table", "doc_id", "node_seq", "name"]
    assert set(people.collect()) == {("va", "R1", 3, "Ann"), ("va", "R1", 6, "Zed")}
    assert spark.read.parquet(f"{tmp_path}/entity_Location").first().town == "Aville"


def expected_lines(forms, by_position):
    """Yield report lines from the reference SQL; ``by_position`` first makes every record ID unique."""

    def qualify_ids(row, form_index):
        seq_columns = (
            {"record_id": "node_seq", "parent_record_id": "parent_node_seq"}
            if by_position
            else {}
        )
        unique_ids = {
            col: f"{form_index}.{row[seq]} {row[col]}"
            for col, seq in seq_columns.items()
            if row.get(seq)
        }
        return row | unique_ids

    tables = {
        name: make_arrow_table(
            name,
            [
                qualify_ids(row, n)
                for n, form in enumerate(forms)
                for row in get_rows(form)
            ],
        )
        for name, get_rows in (
            (RECORDS, lambda form: form.records),
            (LEAVES, lambda form: form.leaves),
        )
    }
    for report in reports.REPORTS:
        for row in run_sql(render_reference_sql(report.name), **tables).to_pylist():
            row.pop("ingest_ts", None)
            if by_position and report.id_column:
                row[report.id_column] = row[report.id_column].partition(" ")[2]
            text = "|".join("<null>" if cell is None else cell for cell in row.values())
            yield {
                "report": report.name,
                "incident_id": row["incident_id"],
                "row_text": text,
            }
