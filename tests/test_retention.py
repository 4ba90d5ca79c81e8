"""Tests for archiving superseded loads and erasing people whose retention period has expired."""

from collections import Counter

import pytest

from formleaf.plans import retention
from formleaf.queries import loading
from formleaf.schemas import LEAVES, RECORDS
from formleaf.sources.dataset import Dataset
from tests.support.compare import assert_rows, read_table_rows
from tests.support.stored import utc_datetime, load, person, make_record, write_loads


def test_archiving_superseded_loads_is_idempotent(spark, tmp_path):
    old_load = load("old", "d", at=utc_datetime(1), Town="😀é")
    folder = write_loads(
        tmp_path,
        old_load,
        old_load,
        load("last before", "d", at=utc_datetime(5), Town="a"),
        load("at the cutoff", "d", at=utc_datetime(6)),
        load("other key", "d", at=utc_datetime(1), key=None),
        ([], load("no records", "d", Town="")[1]),
    )
    for _ in range(2):
        assert sorted(
            loading.archive_superseded_loads(spark, folder, folder).collect()
        ) == [
            ("at the cutoff", "live", 1, 0, 0),
            ("last before", "live", 1, 1, 1),
            ("no records", "live", 0, 1, 0),
            ("old", "archive", 2, 2, 4),
            ("other key", "live", 1, 0, 0),
        ]

    live_dfs = [
        spark.read.parquet(f"{folder}/live/{table}") for table in (RECORDS, LEAVES)
    ]
    rerun_df = retention.archive_loads(
        *live_dfs, utc_datetime(6), f"{folder}/next", f"{folder}/archive"
    )
    assert Counter(row.place for row in rerun_df.collect()) == {"live": 4}
    for table in (RECORDS, LEAVES):
        combined_df = spark.read.parquet(
            f"{folder}/next/{table}", f"{folder}/archive/{table}"
        )
        assert combined_df.schema == Dataset(spark, folder).table(table).schema
        assert_rows(combined_df, read_table_rows(folder, table))
    with pytest.raises(ValueError, match="holds the input"):
        retention.archive_loads(
            *live_dfs, utc_datetime(6), f"{folder}/live", f"{folder}/archive"
        )


def test_erasure_removes_whole_sections_of_expired_people_only(spark, tmp_path):
    details = make_record(
        "Details", make_record("Note", Text="gone"), ConnectPersonGroupRef=" gone "
    )
    expired = make_record(
        "Person", details, make_record("Alias", Surname="gone"), Involvement="gone"
    )
    folder = write_loads(
        tmp_path,
        load(
            "a", "d1", expired, person("named again"), person(" ", Forename="Nameless")
        ),
        load(
            "b",
            "d2",
            make_record("Witness", ConnectPersonGroupRef="gone", Forename="gone"),
            Town="x",
        ),
        load("c", "d3", person("named again "), at=utc_datetime(4)),
        ([], load("d", "d4", person("gone", Forename="gone"))[1]),
    )
    assert sorted(
        loading.erase_expired_persons(spark, folder, f"{folder}/out").collect()
    ) == [
        ("a", 4, 4, 5, 3),
        ("b", 0, 2, 2, 1),
        ("c", 0, 0, 3, 1),
        ("d", 0, 2, 0, 0),
    ]
    output_df = spark.read.parquet(f"{folder}/out/{LEAVES}")
    assert output_df.schema == Dataset(spark, folder).leaves.schema
    assert_rows(
        output_df,
        [row for row in read_table_rows(folder, LEAVES) if "gone" not in row["value"]],
    )
