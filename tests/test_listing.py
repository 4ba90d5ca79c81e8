"""Tests for listing and reading XML files in a drop folder."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from formleaf.plans import load
from formleaf.schemas import RECORDS
from formleaf.sources import listing
from formleaf.sources.listing import FolderWatcher, list_xml_files, plan_slices
from formleaf.sources.stores import FolderStore
from formleaf.sources.xml_files import open_xml_files, read_xml_files
from formleaf.streaming.ingest import ingest_folder
from formleaf.workspace import pin

SPECIAL_CHAR_NAMES = ["_a.xml", "[b]{1}*.xml", "c:d.xml", "é %20+.xml"]
IGNORED_NAMES = [".hidden.xml", "loud.XML", "notes.txt", "inner.xml/deep.xml"]


def fill(folder, names, content=""):
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    return str(folder)


def list_slice_names(slices):
    return sorted(
        name
        for folder_slice in slices
        for batch in folder_slice.batches()
        for name in batch[0].to_pylist()
    )


def test_parallel_listing_returns_each_file_once(spark, tmp_path):
    names = [*SPECIAL_CHAR_NAMES, *(f"form_{i}.xml" for i in range(60))]
    listing_df = list_xml_files(spark, fill(tmp_path, names + IGNORED_NAMES, "<r/>"))
    rows = listing_df.select("*", F.spark_partition_id().alias("task")).collect()
    assert sorted(row[:2] for row in rows) == [(name, 4) for name in sorted(names)]
    assert len({row.task for row in rows}) == spark.sparkContext.defaultParallelism > 1


@pytest.mark.parametrize("is_mounted", [True, False])
def test_prefixes_filter_files_and_subfolders_and_may_overlap(
    spark, tmp_path, is_mounted
):
    expected = ["07/01/va_3.xml", "07/a.xml", "07/va_2.xml", "va_1.xml", "va_12.xml"]
    folder = fill(
        tmp_path, [*expected, "vc_1.xml", "07/01/b.xml", "08/va_4.xml", "va_5/a.xml"]
    )
    prefixes = ["va_1", "va_", "va_", "07/va", "07/", "07/01/va", "not yet/"]
    slices = plan_slices(spark, folder, prefixes)
    assert (
        list_slice_names(
            replace(folder_slice, is_mounted=is_mounted) for folder_slice in slices
        )
        == expected
    )
    rows = read_xml_files(spark, folder, prefixes=prefixes).collect()
    assert sorted(row.source_record_key for row in rows) == expected


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_slice_names(plan_slices(spark, f"{tmp_path}/mistyped", [""]))


def test_partition_count_scales_with_folder_size(spark, tmp_path):
    folder = fill(tmp_path, [f"{i}.xml" for i in range(40)], " " * (16 << 10))
    files_df = open_xml_files(list_xml_files(spark, folder), folder, "va", 64 << 10)
    assert (files_df.rdd.getNumPartitions(), files_df.count()) == (20, 40)


def test_file_deleted_after_listing_produces_error_row(spark, tmp_path):
    folder = fill(tmp_path / "drop", ["stays.xml", "goes.xml"], "<r/>")
    listing_df = pin(list_xml_files(spark, folder))
    (tmp_path / "drop" / "goes.xml").unlink()
    core_tables = load.export_parquet(
        open_xml_files(listing_df, folder), f"{tmp_path}/out"
    )
    assert [row.source_record_key for row in core_tables.records.collect()] == [
        "stays.xml"
    ]
    (error,) = core_tables.errors.collect()
    assert error.source_record_key == "goes.xml" and "vanished" in error.error_message


def test_watcher_advances_offset_on_change_once_afterwards_and_periodically(
    spark, tmp_path, monkeypatch
):
    slices = plan_slices(spark, str(tmp_path), ["", "tomorrow/"])
    watcher = FolderWatcher(slices)
    offsets = [watcher.initialOffset()]

    def offset_advances_at(second):
        with monkeypatch.context() as patch:
            patch.setattr(listing.time, "monotonic", lambda: second)
            patch.delattr(listing.os, "scandir")
            offsets.append(watcher.latestOffset())
        return offsets[-1] != offsets[-2]

    assert [offset_advances_at(second) for second in (0, 1, 3, 10)] == [
        True,
        False,
        True,
        False,
    ]
    fill(tmp_path, ["tomorrow/new.xml"])
    assert [offset_advances_at(second) for second in (11, 12, 14, 300, 315)] == [
        True,
        False,
    ] * 2 + [True]
    assert [
        partition.value for partition in watcher.partitions(*offsets[-2:])
    ] == slices


def test_object_store_watcher_advances_offset_on_every_poll(spark, tmp_path):
    slices = [
        replace(folder_slice, is_mounted=False)
        for folder_slice in plan_slices(spark, str(tmp_path), [""])
    ]
    watcher = FolderWatcher(slices)
    assert watcher.latestOffset() != watcher.latestOffset()


NESTED_PATHS = [
    "top.xml",
    "2024/07/01/a.xml",
    "2024/07/02/a.xml",
    "2024/b.xml",
    "[x]* é.xml/c:d.xml",
]


@pytest.mark.parametrize(
    "prefixes, wanted",
    [
        ([""], NESTED_PATHS),
        (["20"], NESTED_PATHS[1:4]),
        (["", "2024/07/", "2024/07/01/a"], NESTED_PATHS),
    ],
)
def test_recursive_listing_returns_each_nested_file_once(
    spark, tmp_path, prefixes, wanted
):
    folder = fill(
        tmp_path,
        [*NESTED_PATHS, ".partial/a.xml", "2024/.a.xml", "2024/08/notes.txt"],
        "<r/>",
    )
    (tmp_path / "2024" / "loop").symlink_to(tmp_path)
    listing_df = list_xml_files(spark, folder, prefixes, recursive=True)
    assert sorted(listing_df.collect()) == [(name, 4) for name in sorted(wanted)]


def test_object_store_listing_includes_subfolders(spark, tmp_path):
    slices = plan_slices(
        spark, fill(tmp_path, NESTED_PATHS + IGNORED_NAMES[:3]), [""], recursive=True
    )
    names = list_slice_names(
        replace(folder_slice, is_mounted=False) for folder_slice in slices
    )
    assert names == list_slice_names(slices) == ["2024/", "[x]* é.xml/", "top.xml"]


def test_shards_large_subfolder_and_treats_deleted_subfolder_as_empty(spark, tmp_path):
    names = sorted(f"large/{i}/a.xml" for i in range(40))
    size = 5 * listing.FOLDER_BYTES_PER_SHARD
    subfolders_df = spark.createDataFrame(
        [("large/", size), ("gone/", 0)], ["name", "size"]
    )
    assert listing._shard_subfolders(subfolders_df).count() == 6 + 1
    rows = listing.descend(subfolders_df, fill(tmp_path, names)).collect()
    assert sorted(row.name for row in rows) == names


def test_reads_and_escapes_non_utf8_file_names(spark, tmp_path):
    # Synthetic Latin-1 names, plus one with a literal backslash that only looks escaped.
    names = [
        os.fsdecode(raw_name)
        for raw_name in (b"caf\xe9.xml", b"m\xe4rz/\xff.xml", rb"as\xe9is.xml")
    ]
    rows = read_xml_files(
        spark, fill(tmp_path, names, "<r/>"), recursive=True
    ).collect()
    escaped_names = [r"as\xe9is.xml", r"caf\xe9.xml", r"m\xe4rz/\xff.xml"]
    assert sorted(row[1:] for row in rows) == [
        (name, b"<r/>") for name in escaped_names
    ]


def test_recursive_stream_discovers_new_subfolders_without_rereading_files(
    spark, tmp_path
):
    store = FolderStore(spark, tmp_path / "core")
    drop_dir = tmp_path / "drop"
    for names, content in ((NESTED_PATHS[:2], "<first/>"), (NESTED_PATHS, "<second/>")):
        folder = fill(drop_dir, names, content)
        ingest_folder(
            folder, store, f"{tmp_path}/progress", recursive=True
        ).awaitTermination()
    loaded_rows = store.read(RECORDS).select("source_record_key", "tag").collect()
    assert sorted(loaded_rows) == sorted(
        zip(NESTED_PATHS, ["first"] * 2 + ["second"] * 3)
    )
