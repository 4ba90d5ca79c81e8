"""End-to-end CLI tests, from source tables to a materialized report."""

import pyarrow.parquet as pq
import pytest

from formleaf.cli import main
from formleaf.schemas import RECORDS, SUBMISSIONS
from formleaf.sources.stores import FolderStore
from tests.support import by_hand
from tests.support.samples import TWO_PEOPLE_XML, make_arrow_table


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return capsys.readouterr().out

    return run_command


def test_load_publish_materialize_and_refresh(spark, given_dir, tmp_path, run):
    forms = [form for form in by_hand.forms_in(given_dir) if form.source == "va"]
    loaded_count = sum(form.parsed for form in forms)
    output = run(
        f"load {tmp_path}/core --source own={given_dir}/va_forms.parquet --run-id day-1"
    )
    assert (
        f"Run day-1: {loaded_count} loaded, {len(forms) - loaded_count} quarantined"
        in output
    )

    schema_args = "--validation-schema cli_v --reporting-schema cli_r"
    output = run(f"publish {tmp_path}/core {schema_args} --va-source own")
    assert len(output.splitlines()) == 15
    run(f"materialize cli_r.vw_va_person cli_r.people {tmp_path}/people")
    assert (
        spark.table("cli_r.people").count()
        == spark.table("cli_r.vw_va_person").count()
        > 0
    )
    output = run(
        f"refresh-locations {tmp_path}/core {tmp_path}/places --view cli_r.places"
    )
    assert int(output.split()[0]) == spark.table("cli_r.places").count() > 0


def test_export_and_stream_from_folder(spark, tmp_path, run):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.xml").write_text(TWO_PEOPLE_XML)
    (tmp_path / "drop" / "empty.xml").touch()
    assert (
        run(f"export {tmp_path}/drop {tmp_path}/out")
        == "9 records, 13 leaves, 1 errors\n"
    )
    for _ in range(2):
        run(f"stream {tmp_path}/core {tmp_path}/progress --folder {tmp_path}/drop")
    store = FolderStore(spark, tmp_path / "core")
    assert (store.read(RECORDS).count(), store.read(SUBMISSIONS).count()) == (9, 2)

    (tmp_path / "drop" / "july").mkdir()
    (tmp_path / "drop" / "july" / "a.xml").write_text("<r/>")
    assert run(f"export {tmp_path}/drop {tmp_path}/out --recursive").startswith(
        "10 records"
    )
    run(
        f"stream {tmp_path}/core {tmp_path}/progress --folder {tmp_path}/drop --recursive"
    )
    assert store.read(RECORDS).count() == 10


def test_list_and_run_builtin_jobs(spark, given_dir, tmp_path, run):
    assert "run_health" in run("list").split()
    assert "documents_parsed" in run(f"run xml_run_reconciliation {given_dir}")
    run(
        f"run entity_pivot {given_dir} --output {tmp_path}/wide --save {tmp_path}/cells"
    )
    assert spark.read.parquet(f"{tmp_path}/cells").count() > 0
    assert (tmp_path / "wide" / "entity_Person").is_dir()
    with pytest.raises(SystemExit, match="writes no tables"):
        run(f"run run_health {given_dir} --output {tmp_path}/unused")
    with pytest.raises(SystemExit, match="needs a --cutoff"):
        run(f"run erase_expired_persons {given_dir}")
    assert "|archive|" not in run(
        f"run archive_superseded_loads {given_dir} --cutoff 2000-01-01"
    )


def test_nightly_job_and_run_maintenance_commands(spark, tmp_path, run):
    core_dir = tmp_path / "core"
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    nightly_command = f"dashboards {core_dir} {tmp_path}/gold --source va={inbox_dir} --table-prefix cli_"
    for night in (1, 2):
        form = f"k{night}", TWO_PEOPLE_XML.replace('"R1"', f'"R{night}"'), None
        pq.write_table(
            make_arrow_table("va_forms", [form]), inbox_dir / f"{night}.parquet"
        )
        output = run(f"{nightly_command} --incremental --run-id night-{night}")
        assert "1 loaded" in output and f"{night} rows in cli_va_incident" in output

    assert "gone" in run(f"withdraw {core_dir} night-1 --preview")
    assert "withdrawn" not in run(f"runs {core_dir}")
    run(f"withdraw {core_dir} night-1 --reason mistaken")
    assert "mistaken" in run(f"runs {core_dir}")
    assert run(f"snapshot {core_dir} {tmp_path}/copy").startswith("9 records")
    assert run(f"compact {core_dir} {tmp_path}/compacted").startswith(
        "1 runs with 9 records"
    )
    assert run(f"reinstate {core_dir} night-1 night-2") == "1 runs reinstated\n"

    assert "intact" in run(f"verify {core_dir}")
    unexpected_records = make_arrow_table(
        RECORDS, [{"source_table": "va", "doc_key": "stray"}]
    )
    pq.write_table(
        unexpected_records, core_dir / RECORDS / "run=night-2" / "stray.parquet"
    )
    with pytest.raises(SystemExit, match="differ"):
        run(f"verify {core_dir} night-2")
    assert run(f"adopt {core_dir}").endswith("1 runs adopted\n")
