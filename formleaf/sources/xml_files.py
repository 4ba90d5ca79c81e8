"""Read a folder of XML files as payloads: one document per file, keyed by its exact name.

Spark's built-in file source is unsuitable: it skips empty files and names that start with an
underscore, fails on colons, and reprocesses files with brackets in their names when streaming.
Instead, the folder is listed into a filterable DataFrame and executors read the remaining files.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formleaf.sources import filesystem
from formleaf.sources.listing import (
    MATCH_ALL_PREFIXES,
    get_arrow_filesystem,
    list_xml_files,
    resolve_mounted_path,
)
from formleaf.workspace import pin

DEFAULT_SOURCE = "va"
BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, expressed as the number of bytes parsed in the same time.
OPEN_COST_BYTES = 16 << 10

_BYTES_PER_BATCH = 8 << 20
_PAYLOAD_SCHEMA = pa.schema({"source_record_key": pa.string(), "payload": pa.binary()})


def _read_file_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = get_arrow_filesystem(uri)

    def open_file(name: str):
        if uri.startswith("file:"):
            return open(resolve_mounted_path(folder, name), "rb")
        return file_system.open_input_file(f"{folder}/{name}")

    records, batch_bytes = [], 0
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        try:
            with open_file(name) as file:
                payload = file.read()
        except FileNotFoundError:
            payload = None
        records.append({"source_record_key": name, "payload": payload})
        batch_bytes += len(payload or b"") + OPEN_COST_BYTES
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records, _PAYLOAD_SCHEMA)
            records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _PAYLOAD_SCHEMA)


def open_xml_files(
    listed: DataFrame,
    folder: str,
    source: str = DEFAULT_SOURCE,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read the ``listed`` files in ``folder``, choosing the partition count by file count and size.

    ``listed`` is evaluated twice, so materialize a live listing with :func:`pin` first. A file
    deleted after listing yields a null payload, which is quarantined on load.
    """
    spark = listed.sparkSession
    num_files, total_bytes = listed.select(
        F.count("*"), F.sum(F.col("size") + OPEN_COST_BYTES)
    ).first()
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_files, parallelism), math.ceil((total_bytes or 0) / bytes_per_task)
    )
    read_files = partial(_read_file_batches, uri=filesystem.qualify_path(spark, folder))
    payloads = listed.repartition(num_partitions).mapInArrow(
        read_files, "source_record_key string, payload binary"
    )
    return payloads.select(F.lit(source).alias("source_table"), "*")


def read_xml_files(
    spark: SparkSession,
    folder: str,
    source: str = DEFAULT_SOURCE,
    prefixes: Sequence[str] = MATCH_ALL_PREFIXES,
    recursive: bool = False,
) -> DataFrame:
    """Read every file that :func:`list_xml_files` finds, keyed by its path within ``folder``."""
    return open_xml_files(
        pin(list_xml_files(spark, folder, prefixes, recursive)), folder, source
    )
