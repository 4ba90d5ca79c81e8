"""Parse XML payloads on the executors and return the extracted data as DataFrame columns.

Spark's XML functions are unsuitable here: they need a fixed depth, lose the order of children with
different tags and coerce values such as ``007``. All downstream steps use column expressions.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from formleaf.functions import ids
from formleaf.functions.pulling import pulled_root

Reader = Callable[[ElementTree.Element], dict]
# Visits each element once, in document order, and yields the output columns in chunks.
Walker = Callable[[ElementTree.Element], Iterator[dict]]

ROOT_COLUMNS = "root_attributes map<string, string>"

# Maximum payload bytes parsed per batch, which bounds the number of Python objects in memory.
# A payload over this limit gets its own batch.
BYTES_PER_BATCH = 1 << 20

# The parser raises LookupError or ValueError for an unknown or unsupported encoding.
_XML_PARSE_ERRORS = (ElementTree.ParseError, expat.ExpatError, LookupError, ValueError)


def _parse_root_only(payload: bytes) -> ElementTree.Element:
    """Check well-formedness but build only the root element, about 3x faster than a full tree."""
    parser = expat.ParserCreate(namespace_separator="}")
    roots = []

    def capture_root(tag: str, attributes: dict) -> None:
        roots.append(ElementTree.Element(tag, attributes))
        parser.StartElementHandler = None

    parser.StartElementHandler = capture_root
    # Plain expat is lenient about entities, which only a DOCTYPE can declare, so parse those fully.
    parser.StartDoctypeDeclHandler = lambda *_: roots.append(
        ElementTree.fromstring(payload)
    )
    parser.Parse(payload, True)
    return roots[0]


def _error_result(error: Exception) -> dict:
    return {"error_message": str(error) or type(error).__name__}


def _read_payload(payload: bytes | None, reader: Reader | None) -> dict:
    if payload is None:
        return {
            "error_message": "no payload: it is null, has vanished or could not be unwrapped"
        }
    try:
        root = ElementTree.fromstring(payload) if reader else _parse_root_only(payload)
    except _XML_PARSE_ERRORS as error:
        return _error_result(error)
    extracted = reader(root) if reader else {"root_attributes": root.items()}
    return {"root_id": root.get("ID"), **extracted}


def _parse_payload_batch(
    payloads: pa.Array, found: pa.StructType, reader: Reader | None
) -> list[pa.Array]:
    return pa.array(
        [_read_payload(payload, reader) for payload in payloads.to_pylist()], found
    ).flatten()


def _walk_tree(root: ElementTree.Element, walker: Walker) -> dict:
    columns, *remaining_chunks = walker(root)
    for name, entries in (item for chunk in remaining_chunks for item in chunk.items()):
        columns.setdefault(name, []).extend(entries)
    return columns


def _walk_streaming(
    payload: memoryview, found: pa.StructType, walker: Walker
) -> list[pa.Array]:
    """Stream a payload into one row, converting each chunk to Arrow before reading the next."""
    scalars, list_chunks = {}, defaultdict(list)
    try:
        with pulled_root(payload) as root:
            scalars["root_id"] = root.get("ID")
            for name, value in (
                item for chunk in walker(root) for item in chunk.items()
            ):
                if isinstance(value, list):
                    list_chunks[name].append(
                        pa.array(value, found[name].type.value_type)
                    )
                else:
                    scalars[name] = value
    except _XML_PARSE_ERRORS as error:
        scalars, list_chunks = _error_result(error), {}
    row = dict(zip(found.names, pa.array([scalars], found).flatten()))
    for name in list(list_chunks):
        entries = pa.concat_arrays(list_chunks.pop(name))
        row[name] = pa.ListArray.from_arrays(
            [0, len(entries)], entries, found[name].type
        )
    return list(row.values())


def _split_batch_by_bytes(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``max_bytes`` of payload, or one oversized payload."""
    start = slice_bytes = 0
    for i, size in enumerate(
        pc.binary_length(batch["payload"]).fill_null(0).to_pylist()
    ):
        if i > start and slice_bytes + size > max_bytes:
            yield batch[start:i]
            start, slice_bytes = i, 0
        slice_bytes += size
    yield batch[start:]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are too few splits. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > num_cores:
        return df
    return df.repartition(num_cores)


def _map_payloads(
    payloads: DataFrame,
    parse_fn: Callable[..., list[pa.Array]],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    payload = F.col("payload").cast("binary")
    with_metadata = payloads.withColumns(
        {
            "payload": payload,
            "content_hash": ids.content_hash(payload),
            "byte_count": F.octet_length(payload).cast("long"),
        }
    )
    passthrough_schema = StructType(
        [field for field in with_metadata.schema if field.name != "payload"]
    )
    parsed_schema = StructType.fromDDL(
        f"root_id string, error_message string, {schema}"
    )
    passthrough_cols = passthrough_schema.names
    parsed_type = to_arrow_type(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            part
            for batch in batches
            for part in _split_batch_by_bytes(batch, batch_bytes)
        ):
            yield pa.record_batch(
                part.select(passthrough_cols).columns
                + parse_fn(part["payload"], parsed_type),
                names=passthrough_cols + parsed_type.names,
            )

    documents = with_metadata.mapInArrow(
        parse_batches, StructType(passthrough_schema.fields + parsed_schema.fields)
    )
    doc_id = ids.document_id(F.col("root_id"), F.col("source_record_key"))
    return documents.withColumn(
        "doc_id", F.when(F.isnull("error_message"), doc_id)
    ).drop("root_id")


def parse_payloads(
    payloads: DataFrame, reader: Reader | None = None, schema: str = ROOT_COLUMNS
) -> DataFrame:
    """Replace each row's ``payload`` with the columns that ``reader`` extracts, without a shuffle.

    ``reader`` takes the root element and returns a dict matching the DDL string ``schema``. If it
    is omitted, only the root's attributes are read. Every row also gets ``content_hash`` and
    ``byte_count``, and either a ``doc_id`` or, if it cannot be parsed, an ``error_message``. Other
    input columns pass through. String payloads are treated as UTF-8 bytes. External entities are
    never fetched. Streaming DataFrames are supported.
    """
    parse_fn = partial(_parse_payload_batch, reader=reader)
    return _map_payloads(payloads, parse_fn, schema, BYTES_PER_BATCH)


def walk_payloads(
    payloads: DataFrame, walker: Walker, schema: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Like :func:`parse_payloads`, but use a ``walker`` and concatenate each list column's chunks.

    Payloads larger than ``batch_bytes`` are streamed without building a tree, which is slower but
    produces the same row.
    """

    def parse_batch(batch: pa.Array, found: pa.StructType) -> list[pa.Array]:
        if (
            len(batch) == 1
            and batch[0].is_valid
            and batch[0].as_buffer().size > batch_bytes
        ):
            return _walk_streaming(memoryview(batch[0].as_buffer()), found, walker)
        return _parse_payload_batch(batch, found, partial(_walk_tree, walker=walker))

    return _map_payloads(payloads, parse_batch, schema, batch_bytes)


def filter_parseable(documents: DataFrame) -> DataFrame:
    """Keep the rows whose payload was well-formed."""
    return documents.where(F.isnull("error_message"))
