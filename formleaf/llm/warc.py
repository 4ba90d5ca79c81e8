"""Read WARC archives (ISO 28500) into a table of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formleaf.llm.batches import BATCH_BYTES

WARC_RECORD_SCHEMA = """
    record_id string, warc_type string, target_uri string, warc_date timestamp, profile string,
    payload_digest string, truncated boolean, status int,
    headers array<struct<name: string, value: string>>, payload binary, error string
"""

# Some crawlers omit the HTTP response of a revisit and store its validators as "WARC-" fields.
_CACHE_VALIDATOR_HEADERS = ("ETag", "Last-Modified")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_ROW_OVERHEAD_BYTES = 1024


def _read_headers(stream: BinaryIO, encoding: str) -> list[tuple[str, str]]:
    """Read ``name: value`` headers up to a blank line, unfolding indented continuation lines."""
    headers = []
    while line := stream.readline().rstrip(b"\r\n").decode(encoding, "replace"):
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip(" \t")))
    return headers


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read in chunks, so a corrupt length cannot allocate more memory than the archive contains."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _add_cache_validators(
    headers: list[tuple[str, str]], warc_fields: dict
) -> list[tuple[str, str]]:
    """Fill in cache validators missing from the HTTP headers using the record's WARC fields."""
    present = {name.lower() for name, _ in headers}
    missing = (name for name in _CACHE_VALIDATOR_HEADERS if name.lower() not in present)
    return headers + [
        (name, value)
        for name in missing
        if (value := warc_fields.get(f"warc-{name.lower()}"))
    ]


def _read_record(stream: BinaryIO) -> dict:
    warc_fields = {
        name.lower(): value for name, value in _read_headers(stream, "utf-8")
    }
    record = {
        "record_id": warc_fields.get("warc-record-id"),
        "warc_type": warc_fields.get("warc-type"),
        "target_uri": warc_fields.get("warc-target-uri"),
        "warc_date": _parse_timestamp(warc_fields.get("warc-date", "")),
        "profile": warc_fields.get("warc-profile"),
        "payload_digest": warc_fields.get("warc-payload-digest"),
        "truncated": "warc-truncated" in warc_fields,
    }
    length = warc_fields.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        return record | {"truncated": True, "error": "no valid Content-Length"}
    block = _read_block(stream, int(length))
    if len(block) < int(length):
        record |= {"truncated": True, "error": "the archive ends within the record"}
    message = io.BytesIO(block)
    if record["warc_type"] in ("response", "revisit") and (
        status := _STATUS_LINE.match(block)
    ):
        message.readline()
        record |= {
            "status": int(status[1]),
            "headers": _read_headers(message, "latin-1"),
        }
    if record["warc_type"] == "revisit":
        record["headers"] = _add_cache_validators(
            record.get("headers", []), warc_fields
        )
    return record | {"payload": message.read()}


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    resyncing = False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                record = _read_record(stream)
                resyncing = "error" in record
                yield record
            elif line.strip() and not resyncing:
                resyncing = True
                yield {"error": "bytes that belong to no record"}
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": f"damaged compression: {exc}"}


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the binary ``content`` of plain or gzipped archives into one row per record.

    The payload is the raw HTTP body. Corrupt data produces a row with an ``error``, and parsing
    resumes at the next record, if any. Null or empty archives produce no rows, and unparseable
    dates become null. Each archive, at its stored size, must fit in a worker's memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(WARC_RECORD_SCHEMA))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _iter_records(content.as_py() or b""):
                rows.append(record)
                buffered_bytes += len(record.get("payload", b"")) + _ROW_OVERHEAD_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select(archives["content"].cast("binary")).mapInArrow(
        parse, WARC_RECORD_SCHEMA
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the records of all ``*.warc`` and ``*.warc.gz`` files under ``path``."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return parse_archives(spark.read.format("binaryFile").options(**options).load(path))
