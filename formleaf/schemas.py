"""Table schemas and join keys.

A *document* is a report, identified by its source and root id. A *load* is one payload under one
key in one run, identified by ``doc_key``. A document may have any number of loads, but the
distinct rows of one load come from a single payload, which bounds their size.

``record_id`` is not unique. Records are keyed by ``(doc_key, node_seq)`` and leaves by
``(doc_key, leaf_seq)``; rows with the same key are duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORDS = "xml_record"
LEAVES = "xml_attribute"
ERRORS = "xml_parse_error"
SUBMISSIONS = "xml_submission"
SOURCE_FILES = "xml_source_file"
RUN_EVENTS = "xml_run_event"

# Ids of runs loaded by this package are also used as directory names, so they must be path-safe.
RUN_ID_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]*"

DOCUMENT_KEY = ["source_table", "doc_id"]
NODE_KEY = ["doc_key", "node_seq"]
FIELD_KEY = ["source_table", "field"]
RUN_KEY = ["run_id", "source_table"]
SOURCE_ROW_KEY = ["source_table", "source_record_key"]
SUBMISSION_KEY = ["source_table", "source_record_key", "content_hash"]
MANIFEST_COUNTS = ["parsed_rows", "errored_rows", "record_rows", "attribute_rows"]


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    RECORDS: _schema(
        record_id=StringType(),
        parent_record_id=StringType(),
        doc_id=StringType(),
        source_table=StringType(),
        source_record_key=StringType(),
        run_id=StringType(),
        content_hash=StringType(),
        tag=StringType(),
        field=StringType(),
        record_type=StringType(),
        path=StringType(),
        sibling_index=LongType(),
        ingest_ts=TimestampType(),
        doc_key=StringType(),
        node_seq=LongType(),
        parent_node_seq=LongType(),
    ),
    LEAVES: _schema(
        record_id=StringType(),
        doc_id=StringType(),
        source_table=StringType(),
        field=StringType(),
        value=StringType(),
        kind=StringType(),
        path=StringType(),
        ingest_ts=TimestampType(),
        doc_key=StringType(),
        node_seq=LongType(),
        leaf_seq=LongType(),
        run_id=StringType(),
    ),
    ERRORS: _schema(
        run_id=StringType(),
        source_table=StringType(),
        source_record_key=StringType(),
        error_message=StringType(),
        processed_utc=TimestampType(),
    ),
    SUBMISSIONS: _schema(
        run_id=StringType(),
        source_table=StringType(),
        source_record_key=StringType(),
        content_hash=StringType(),
        doc_key=StringType(),
        ingest_ts=TimestampType(),
    ),
}

FILE_METADATA_SCHEMA = _schema(
    file_path=StringType(), file_size=LongType(), file_modification_time=TimestampType()
)

# Ledger tables, which track a store's runs and the source files each run read.
LEDGER_SCHEMAS = {
    RUN_EVENTS: _schema(
        run_id=StringType(),
        event=StringType(),
        turn=LongType(),
        noted_at=TimestampType(),
        reason=StringType(),
        sources_read=ArrayType(
            _schema(source_table=StringType(), source_rows=LongType())
        ),
        manifest=ArrayType(
            _schema(
                source_table=StringType(),
                **dict.fromkeys(MANIFEST_COUNTS, LongType()),
                digest=LongType(),
            )
        ),
    ),
    SOURCE_FILES: _schema(
        run_id=StringType(),
        source_table=StringType(),
        source_file=FILE_METADATA_SCHEMA,
        source_rows=LongType(),
        basis=StringType(),
    ),
}

# Parquet string columns can be read as UTF-8 bytes, so this handles text and binary payloads.
FORM_SCHEMA = _schema(
    record_key=StringType(), payload=BinaryType(), submitted_at=TimestampType()
)

BASELINE_SCHEMA = _schema(
    parent_tag=StringType(),
    child_tag=StringType(),
    child_order=IntegerType(),
    min_occurs=IntegerType(),
    max_occurs=IntegerType(),
    child_open=BooleanType(),
)

FIELD_MAP_SCHEMA = _schema(
    column_name=StringType(),
    anchor_field=StringType(),
    leaf_depth=IntegerType(),
    field=StringType(),
    value_type=StringType(),
    is_required=BooleanType(),
)

PICK_LIST_SCHEMA = _schema(field=StringType(), code=StringType(), label=StringType())


@dataclass(frozen=True)
class CoreTables:
    """The three tables that every load writes."""

    records: DataFrame
    leaves: DataFrame
    errors: DataFrame

    def where(self, condition: Column) -> "CoreTables":
        """Filter all three tables by ``condition``."""
        return CoreTables(
            *(df.where(condition) for df in (self.records, self.leaves, self.errors))
        )
