"""Streaming sources and utilities shared by all streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from formleaf.schemas import FORM_SCHEMA, LEAVES, TABLE_SCHEMAS
from formleaf.sources.filesystem import UNLIMITED_FILE_AGE
from formleaf.sources.payloads import DEFAULT_LAYOUT, PayloadLayout, union_forms
from formleaf.workspace import pin_scope

FILES_PER_BATCH = 10_000

# Return rows to Spark in chunks of about this size to avoid holding two copies of a batch.
_BYTES_PER_COPY = 1 << 20


def _stream_table(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
        recursiveFileLookup=True,
    )
    return reader.parquet(folder)


def stream_forms(
    spark: SparkSession,
    sources: Mapping[str, str],
    files_per_batch: int = FILES_PER_BATCH,
    schema: StructType = FORM_SCHEMA,
    layout: PayloadLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Stream payloads from ``sources``, which maps source names to append-only Parquet folders."""
    streams = {
        source: _stream_table(spark, folder, schema, files_per_batch)
        for source, folder in sources.items()
    }
    return union_forms(streams, layout)


def stream_leaves(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the rows that are appended to a leaf table."""
    return _stream_table(spark, folder, TABLE_SCHEMAS[LEAVES], files_per_batch)


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", [np.arange(len(batch))]
        )
        first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )
        chunks = np.array_split(
            first_rows["row_min"].to_numpy(), batch.nbytes // _BYTES_PER_COPY + 1
        )
        yield from map(batch.take, filter(len, chunks))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, with no watermark. Only the keys are stored in state.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated key would overload
    one task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """
    locally_deduped = stream.mapInArrow(
        partial(_deduplicate_batches, keys=list(keys)), stream.schema
    )
    return locally_deduped.dropDuplicates(list(keys))


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, such as ``"1 minute"``.

    Without an interval, the query processes all available data and stops.
    """

    def write_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with pin_scope():
            write_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_with_cleanup)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
