"""Identifiers and fingerprints of payloads, documents, records and loads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of generated ids, which must match the ids already stored: the parts are joined by the
# separator, nulls become a placeholder string, and the MD5 is truncated to this many hex digits.
ID_SEPARATOR = "|"
ID_NULL_TEXT = "None"
ID_HEX_DIGITS = 16


def short_hash(*parts: Column) -> Column:
    """Return a truncated MD5 of the given parts, for use as a generated id."""
    string_parts = [
        F.coalesce(part.cast("string"), F.lit(ID_NULL_TEXT)) for part in parts
    ]
    return F.substring(
        F.md5(F.concat_ws(ID_SEPARATOR, *string_parts)), 1, ID_HEX_DIGITS
    )


def document_id(root_id: Column, source_key: Column) -> Column:
    """Return the root element's id, falling back to a hash of the source key."""
    return F.when(root_id != "", root_id).otherwise(short_hash(source_key))


def record_id(
    element_id: Column, source_key: Column, path: Column, sibling_index: Column
) -> Column:
    """Return the element's id, or a hash of its key and position. Neither is guaranteed unique."""
    return F.when(element_id != "", element_id).otherwise(
        short_hash(source_key, path, sibling_index)
    )


def content_hash(payload: Column) -> Column:
    """Return the hex SHA-256 of a payload's raw bytes."""
    return F.sha2(payload, 256)


def load_key() -> Column:
    """Return ``doc_key``: a hash of the run id, source table, source key and content hash."""
    return F.md5(
        F.to_json(
            F.array("run_id", "source_table", "source_record_key", "content_hash")
        )
    )


def submission_key() -> Column:
    """Return a non-null composite key of source, key and payload. Null and empty are distinct."""
    return F.to_json(F.array("content_hash", "source_table", "source_record_key"))
