"""Maintain an incident table directly from the form stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from formleaf.operators.parse import filter_parseable
from formleaf.operators.reports import INCIDENT_FIELDS, SECTION_TAG
from formleaf.operators.shred import shred
from formleaf.sources.tables import KeyedTable
from formleaf.streaming.base import start
from formleaf.workspace import staged

_INCIDENT_KEY = ["source_table", "incident_id"]


def open_incident_table(
    spark: SparkSession, folder: str, view: str | None = None
) -> KeyedTable:
    """Open the table maintained by :func:`track_incidents`, with an optional catalog ``view``."""
    string_columns = ", ".join(
        f"{name} string" for name in ["content_hash", *INCIDENT_FIELDS]
    )
    schema_ddl = f"source_table string, incident_id string, submitted_at timestamp, {string_columns}"
    return KeyedTable(
        spark, folder, StructType.fromDDL(schema_ddl), _INCIDENT_KEY, view
    )


def _max_field_value(field: str) -> Column:
    def is_matching_leaf(leaf: Column) -> Column:
        parent_record = F.element_at("records", leaf["node_seq"].cast("int"))
        return (leaf["field"] == field) & (parent_record["tag"] == SECTION_TAG)

    return F.array_max(F.filter("leaves", is_matching_leaf)["value"])


def track_incidents(
    payloads: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each incident's latest version, or delete it if that version has no date field.

    The streaming state retains the latest version of every document, including deleted ones, so a
    late-arriving older payload can neither overwrite a row nor restore a deleted one.
    """
    field_columns = [
        _max_field_value(field).alias(name) for name, field in INCIDENT_FIELDS.items()
    ]
    versions = filter_parseable(shred(payloads)).select(
        "source_table",
        F.col("doc_id").alias("incident_id"),
        F.struct("submitted_at", "content_hash", *field_columns).alias("version"),
    )
    latest = versions.groupBy(_INCIDENT_KEY).agg(F.max("version").alias("version"))

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        with staged(batch) as changes_df:
            table.replace(changes_df, changes_df.where(F.isnotnull("incident_date")))

    return start(
        latest.select(*_INCIDENT_KEY, "version.*"),
        upsert,
        checkpoint,
        interval,
        "update",
    )
