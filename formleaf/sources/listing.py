"""List the XML files in a drop folder on the executors, in batch or streaming mode.

A file is included if its name ends in lower-case ``.xml`` and does not start with a dot. The work
is split into *slices*. The driver only handles slices and never collects file names:

- Each *prefix* gets its own slice. A prefix ending in a slash, such as ``2024-07-01/``, lists only
  that subfolder; this is the only way to parallelize an object store listing.
- On a mounted file system, reading names is cheap and the per-file ``stat`` call dominates, so each
  prefix is also sharded across tasks by a hash of the file name.
- A *recursive* listing discovers subfolders automatically. They are returned as rows alongside the
  files, and each level is repartitioned across tasks.
"""

import json
import os
import re
import time
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from formleaf.sources import filesystem
from formleaf.workspace import pin

MATCH_ALL_PREFIXES = ("",)
# Every shard reads all names in the folder, so more shards than this are not worth the overhead.
MAX_SHARDS = 16
# A mounted folder's own size grows with its entry count, so it sets a subfolder's shard count.
FOLDER_BYTES_PER_SHARD = 256 << 10
SLICES_PER_TASK = 64
# Folder ctime resolution can be this coarse, so list again this long after a change.
SETTLE_SECONDS = 2
# Some mounts never update ctime, so list at this interval even if the folder appears unchanged.
IDLE_SECONDS = 300

_LISTING_SCHEMA = "name string, size long"
_ARROW_LISTING_SCHEMA = pa.schema({"name": pa.string(), "size": pa.int64()})
_NAMES_PER_BATCH = 10_000


def get_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop folder URI."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(path, '/:@')}"
    )


def _escape_non_utf8(name: bytes) -> str:
    """Decode a name, escaping invalid UTF-8 bytes as ``\\xNN`` so it fits a string column."""
    return name.decode(errors="backslashreplace")


def resolve_mounted_path(root: str, name: str) -> bytes:
    """Return the mounted path of a listed name, unescaping it unless the literal path exists."""
    folder = f"{root}/".encode()
    literal_name = name.encode()
    raw_name = re.sub(
        rb"\\x([89a-f][0-9a-f])", lambda match: bytes([int(match[1], 16)]), literal_name
    )
    return folder + (
        literal_name
        if raw_name == literal_name or os.path.lexists(folder + literal_name)
        else raw_name
    )


@dataclass(frozen=True)
class ListingSlice:
    """One task's part of a listing: shard ``share`` of ``shares`` of the files matching ``prefix``.

    A ``recursive`` slice also lists matching subfolders, each with a trailing slash.
    """

    uri: str
    is_mounted: bool
    prefix: str
    share: int = 0
    shares: int = 1
    recursive: bool = False

    @property
    def subfolder(self) -> str:
        return self.prefix[: self.prefix.rfind("/") + 1]

    def _takes(self, name: str) -> bool:
        return (
            (self.recursive or name.endswith(".xml"))
            and zlib.crc32(name.encode()) % self.shares == self.share
            and not name.startswith(".")
            and (self.subfolder + name).startswith(self.prefix)
        )

    def _files(self) -> Iterator[tuple[str, int]]:
        file_system, root = get_arrow_filesystem(self.uri)
        if not self.is_mounted:
            folder = f"{root}/{self.subfolder}".rstrip("/")
            for entry in file_system.get_file_info(arrow_fs.FileSelector(folder)):
                if not self._takes(entry.base_name):
                    continue
                if entry.is_file and entry.base_name.endswith(".xml"):
                    yield self.subfolder + entry.base_name, entry.size
                elif self.recursive and entry.type == arrow_fs.FileType.Directory:
                    yield f"{self.subfolder}{entry.base_name}/", 0
            return
        with os.scandir(resolve_mounted_path(root, self.subfolder)) as entries:
            for entry in entries:
                if not self._takes(name := _escape_non_utf8(entry.name)):
                    continue
                with suppress(FileNotFoundError):
                    if name.endswith(".xml") and entry.is_file():
                        yield self.subfolder + name, entry.stat().st_size
                    elif self.recursive and entry.is_dir(follow_symlinks=False):
                        yield f"{self.subfolder}{name}/", entry.stat().st_size

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of names and sizes. A subfolder may be missing, but the root must exist."""
        files = self._files()
        try:
            while chunk := list(islice(files, _NAMES_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=_ARROW_LISTING_SCHEMA)
        except FileNotFoundError:
            if not self.subfolder:
                raise

    def changed_at(self) -> int:
        """Return a timestamp that changes when a file is added or removed.

        Object stores have no folder ctime, and a folder's ctime ignores changes in its subfolders,
        so object store and recursive slices always return the current time.
        """
        if self.recursive or not self.is_mounted:
            return time.time_ns()
        with suppress(FileNotFoundError):
            return os.stat(
                f"{get_arrow_filesystem(self.uri)[1]}/{self.subfolder}"
            ).st_ctime_ns
        return 0


def plan_slices(
    spark: SparkSession, folder: str, prefixes: Sequence[str], recursive: bool = False
) -> list[ListingSlice]:
    """Split a listing into disjoint slices, even if ``prefixes`` overlap."""
    if not prefixes:
        raise ValueError(
            "Give at least one prefix; the empty one stands for the whole folder."
        )
    uri = filesystem.qualify_path(spark, folder)
    is_mounted = uri.startswith("file:")
    disjoint_prefixes = []
    for subfolder, slash, name_prefix in sorted(
        prefix.rpartition("/") for prefix in prefixes
    ):
        if not (
            disjoint_prefixes
            and disjoint_prefixes[-1][0] == subfolder
            and name_prefix.startswith(disjoint_prefixes[-1][2])
        ):
            disjoint_prefixes.append((subfolder, slash, name_prefix))
    cores_per_prefix = spark.sparkContext.defaultParallelism // len(disjoint_prefixes)
    num_shards = min(MAX_SHARDS, max(1, cores_per_prefix)) if is_mounted else 1
    return [
        ListingSlice(uri, is_mounted, prefix, shard, num_shards, recursive)
        for prefix in map("".join, disjoint_prefixes)
        for shard in range(num_shards)
    ]


def _shard_subfolders(subfolders_df: DataFrame) -> DataFrame:
    num_shards = F.least(
        F.floor(F.col("size") / FOLDER_BYTES_PER_SHARD) + 1, F.lit(MAX_SHARDS)
    )
    shard = F.explode(F.sequence(F.lit(0), num_shards - 1))
    return subfolders_df.select(
        "name", shard.alias("share"), num_shards.alias("shares")
    )


def descend(listing_df: DataFrame, folder: str) -> DataFrame:
    """Recursively replace the subfolder rows in ``listing_df`` with all XML files under them.

    Runs one job per directory level, regardless of the number of subfolders.
    """
    spark = listing_df.sparkSession
    is_subfolder = F.col("name").endswith("/")
    uri = filesystem.qualify_path(spark, folder)

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_args in zip(*batch.to_pydict().values()):
                yield from ListingSlice(
                    uri, uri.startswith("file:"), *slice_args, recursive=True
                ).batches()

    levels = [pin(listing_df)]
    while num_slices := (
        slices_df := _shard_subfolders(levels[-1].where(is_subfolder))
    ).count():
        num_tasks = max(
            min(num_slices, spark.sparkContext.defaultParallelism),
            num_slices // SLICES_PER_TASK,
        )
        levels.append(
            pin(
                slices_df.repartition(num_tasks).mapInArrow(
                    list_subfolders, _LISTING_SCHEMA
                )
            )
        )
    # Deduplicate, since a subfolder can be reached from more than one prefix.
    return reduce(DataFrame.union, levels).where(~is_subfolder).dropDuplicates(["name"])


def list_xml_files(
    spark: SparkSession,
    folder: str,
    prefixes: Sequence[str] = MATCH_ALL_PREFIXES,
    recursive: bool = False,
) -> DataFrame:
    """Return the ``name`` and ``size`` of every XML file in ``folder`` that matches a prefix.

    A subfolder is listed if a prefix names it, and file names are relative to ``folder``. A
    ``recursive`` listing also traverses all other subfolders, except symlinks and dot folders.
    """
    slices = plan_slices(spark, folder, prefixes, recursive)

    def list_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_index in batch["id"].to_pylist():
                yield from slices[slice_index].batches()

    listing_df = spark.range(len(slices), numPartitions=len(slices)).mapInArrow(
        list_slices, _LISTING_SCHEMA
    )
    return descend(listing_df, folder) if recursive else listing_df


class FolderWatcher(DataSourceStreamReader):
    """A stream reader whose ``tick`` offset advances whenever the folder should be listed again."""

    def __init__(self, slices: Sequence[ListingSlice]):
        self._slices = slices
        self._tick = 0
        self._changed_at = None
        self._look_again_at = 0.0

    def initialOffset(self) -> dict:
        return {"tick": 0}

    def latestOffset(self) -> dict:
        changed_at = [
            listing_slice.changed_at()
            for listing_slice in self._slices
            if not listing_slice.share
        ]
        has_changed = changed_at != self._changed_at
        if has_changed or time.monotonic() >= self._look_again_at:
            self._tick, self._changed_at = (
                max(time.time_ns(), self._tick + 1),
                changed_at,
            )
            delay_seconds = SETTLE_SECONDS if has_changed else IDLE_SECONDS
            self._look_again_at = time.monotonic() + delay_seconds
        return {"tick": self._tick}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(listing_slice) for listing_slice in self._slices]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return partition.value.batches()


class _DropFolder(DataSource):
    @classmethod
    def name(cls) -> str:
        return "formleaf_drop_folder"

    def schema(self) -> str:
        return _LISTING_SCHEMA

    def streamReader(self, schema) -> FolderWatcher:
        return FolderWatcher(
            [
                ListingSlice(*slice_args)
                for slice_args in json.loads(self.options["slices"])
            ]
        )


def watch_xml_files(
    spark: SparkSession,
    folder: str,
    prefixes: Sequence[str] = MATCH_ALL_PREFIXES,
    recursive: bool = False,
) -> DataFrame:
    """Stream the full :func:`list_xml_files` result at startup and whenever files may have arrived.

    Every micro-batch contains all file names, so callers must filter out those already processed.
    A ``recursive`` stream emits a batch on every trigger, which must be expanded by :func:`descend`.
    """
    spark.dataSource.register(_DropFolder)
    slices_json = json.dumps(
        [
            astuple(listing_slice)
            for listing_slice in plan_slices(spark, folder, prefixes, recursive)
        ]
    )
    return (
        spark.readStream.format(_DropFolder.name()).option("slices", slices_json).load()
    )
