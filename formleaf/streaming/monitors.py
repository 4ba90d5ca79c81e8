"""Streaming metrics for incoming forms and leaves. Late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from formleaf.functions.times import utc_date
from formleaf.operators.shred import measure
from formleaf.operators.skew import skew_safe_join
from formleaf.schemas import FIELD_KEY
from formleaf.session import LARGE_STATE_SETTINGS, filled_in
from formleaf.sources.filesystem import read_parquet_or_empty
from formleaf.sources.tables import replace_table
from formleaf.streaming.base import deduplicate_stream, start

_DAILY_SCHEMA = """source_table string, day date, source_rows bigint, parsed_rows bigint,
    errored_rows bigint, leaf_rows bigint, error_rate double"""
_COVERAGE_SCHEMA = """source_table string, field string, field_count bigint,
    document_count bigint, first_seen timestamp, last_seen timestamp"""
_NOTIFICATION_SCHEMA = (
    "source_table string, field string, first_seen timestamp, batch bigint"
)
_FIELD_DOC_KEY = [*FIELD_KEY, "doc_id"]


def read_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics table maintained by :func:`reconcile_daily`."""
    return read_parquet_or_empty(spark, folder, StructType.fromDDL(_DAILY_SCHEMA))


def reconcile_daily(
    payloads: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of received, parsed and failed rows per source and UTC submission date."""
    daily_metrics = (
        measure(payloads)
        .groupBy("source_table", utc_date(F.col("submitted_at")).alias("day"))
        .agg(
            F.count("*").alias("source_rows"),
            F.count("doc_id").alias("parsed_rows"),
            F.count("error_message").alias("errored_rows"),
            F.sum("leaf_count").alias("leaf_rows"),
        )
        .withColumn("error_rate", F.col("errored_rows") / F.col("source_rows"))
    )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        replace_table(batch, folder)

    return start(daily_metrics, write_batch, checkpoint, interval, "complete")


def read_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Read the coverage table maintained by :func:`track_field_coverage`."""
    return read_parquet_or_empty(
        spark, f"{folder}/coverage", StructType.fromDDL(_COVERAGE_SCHEMA)
    )


def read_field_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Read new-field notifications: one per source and field, with the first batch that had it."""
    return read_parquet_or_empty(
        spark, f"{folder}/notices", StructType.fromDDL(_NOTIFICATION_SCHEMA)
    )


def track_field_coverage(
    leaves: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact row and document counts per source and field, and report each new field once.

    Seen (field, document) pairs are kept in keyed state, backed by RocksDB unless the session
    configures another state store. Each batch looks up only its own keys and never rereads earlier
    leaves, so its cost does not grow with the history.
    """
    first_occurrences = deduplicate_stream(
        leaves.select(_FIELD_DOC_KEY), _FIELD_DOC_KEY
    ).select(FIELD_KEY)
    coverage = (
        leaves.select(*FIELD_KEY, "ingest_ts", F.lit(True).alias("is_leaf"))
        .unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy(FIELD_KEY)
        .agg(
            F.count("is_leaf").alias("field_count"),
            F.count_if(F.isnull("is_leaf")).alias("document_count"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen_fields = replace_table(batch, f"{folder}/coverage").select(
            *FIELD_KEY, "first_seen"
        )
        # Exclude fields already reported so that a replayed batch adds no duplicate notifications.
        notified_fields = read_field_notifications(batch.sparkSession, folder).select(
            FIELD_KEY
        )
        new_fields = skew_safe_join(
            seen_fields, notified_fields, FIELD_KEY, "left_anti"
        )
        notifications = new_fields.withColumn("batch", F.lit(batch_id).cast("long"))
        if not notifications.isEmpty():
            notifications.write.mode("append").parquet(f"{folder}/notices")

    with filled_in(leaves.sparkSession, LARGE_STATE_SETTINGS):
        return start(coverage, write_batch, checkpoint, interval, "complete")
