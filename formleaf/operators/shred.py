"""Shred XML forms into generic rows, so that new form fields never require a schema change."""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.functions import ids
from formleaf.functions.outline import (
    DEFAULT_RULES,
    LEAF,
    RECORD,
    WRAPPER,
    TagRules,
    get_display_value,
    walk_elements,
)
from formleaf.functions.transport import decode_payload
from formleaf.operators.parse import BYTES_PER_BATCH, parse_payloads, walk_payloads
from formleaf.schemas import ERRORS, LEAVES, RECORDS, RUN_ID_PATTERN, TABLE_SCHEMAS

# Maximum number of rows per chunk when shredding a large form.
ROWS_AT_ONCE = 8192

_TREE_COLUMNS = """
    records array<struct<node_seq: bigint, parent_node_seq: bigint, own_id: string, tag: string,
                         field: string, record_type: string, path: string, sibling_index: bigint>>,
    leaves array<struct<leaf_seq: bigint, node_seq: bigint, field: string, value: string,
                        kind: string, path: string>>,
    leaf_counts array<bigint>"""
_NESTED_COLUMNS = ("records", "leaves", "leaf_counts", "record_ids")


@dataclass(frozen=True)
class Run:
    """A run's id and load time, fixed up front so that task retries are deterministic."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    loaded_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self):
        if not re.fullmatch(RUN_ID_PATTERN, self.run_id):
            raise ValueError(
                "A run id names folders, so use only letters, digits and . _ -"
            )
        if self.loaded_at.tzinfo is None:
            raise ValueError("The load time needs a time zone.")


def _rows(root: Element, rules: TagRules, rows_at_once: int) -> Iterator[dict]:
    records = []
    leaves = []
    leaf_counts = []
    leaf_seq = 0
    # Maps each depth to the latest record at that depth and its child counts by (tag, field).
    last_record_by_depth = {}
    for role, element, owner_seq, ancestor_tags in walk_elements(root, rules):
        if role == WRAPPER:
            continue
        if len(records) + len(leaves) >= rows_at_once:
            yield {"records": records, "leaves": leaves}
            records, leaves = [], []
        tag = element.tag
        field_name = element.get("field")
        path = f"{'/'.join(ancestor_tags)}/{tag}" if ancestor_tags else tag
        if role == LEAF:
            leaf_seq += 1
            value = get_display_value(element)
            kind = element.get("kind")
            leaves.append((leaf_seq, owner_seq, field_name, value, kind, path))
            leaf_counts[owner_seq - 1] += 1
            continue
        # Only a record's direct children are numbered; records under a wrapper all get index 1.
        sibling_index, (parent_seq, sibling_counts) = 1, last_record_by_depth.get(
            len(ancestor_tags) - 1, (0, None)
        )
        if parent_seq == owner_seq:
            sibling_index = sibling_counts[tag, field_name] = (
                sibling_counts.get((tag, field_name), 0) + 1
            )
        leaf_counts.append(0)
        node_seq = len(leaf_counts)
        own_id = element.get("ID")
        record_type = element.get("type")
        records.append(
            (
                node_seq,
                owner_seq,
                own_id,
                tag,
                field_name,
                record_type,
                path,
                sibling_index,
            )
        )
        last_record_by_depth[len(ancestor_tags)] = node_seq, {}
    yield {"records": records, "leaves": leaves, "leaf_counts": leaf_counts}


def _count_rows(root: Element, rules: TagRules) -> Iterator[dict]:
    role_counts = Counter(node[0] for node in walk_elements(root, rules))
    yield {"record_count": role_counts[RECORD], "leaf_count": role_counts[LEAF]}


def shred(
    payloads: DataFrame,
    rules: TagRules = DEFAULT_RULES,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Return one *document* row per payload, holding its records and leaves or its parse error.

    ``payloads`` has ``source_table``, ``source_record_key`` and ``payload``. Unnest the result
    with :func:`record_rows`, :func:`leaf_rows` and :func:`error_rows`; none of them shuffles.

    In addition to Spark's input batch, a worker holds up to four Arrow copies of the rows from
    ``batch_bytes`` of payloads, or from one larger payload. The setting does not affect the result.
    """
    source_key = F.col("source_record_key")
    record_ids = F.transform(
        "records",
        lambda record: ids.record_id(
            record["own_id"], source_key, record["path"], record["sibling_index"]
        ),
    )
    generate_rows = partial(_rows, rules=rules, rows_at_once=ROWS_AT_ONCE)
    documents = walk_payloads(payloads, generate_rows, _TREE_COLUMNS, batch_bytes)
    return documents.withColumn("record_ids", record_ids)


def measure(payloads: DataFrame, rules: TagRules = DEFAULT_RULES) -> DataFrame:
    """Return each payload's ``record_count`` and ``leaf_count`` without building its rows."""
    schema = "record_count bigint, leaf_count bigint"
    documents = walk_payloads(payloads, partial(_count_rows, rules=rules), schema)
    return documents.fillna(0, ["record_count", "leaf_count"])


def _lookup_by_node_seq(array_column: str, node_seq: str) -> Column:
    return F.element_at(F.col(array_column), F.col(node_seq).cast("int"))


def record_rows(documents: DataFrame) -> DataFrame:
    """Return one row per record, with its id, its parent's id and the count of its own leaves."""
    derived_columns = {
        "record_id": _lookup_by_node_seq("record_ids", "node_seq"),
        "parent_record_id": _lookup_by_node_seq("record_ids", "parent_node_seq"),
        "leaf_count": _lookup_by_node_seq("leaf_counts", "node_seq"),
    }
    return (
        documents.select("*", F.inline("records"))
        .withColumns(derived_columns)
        .drop(*_NESTED_COLUMNS, "own_id")
    )


def leaf_rows(documents: DataFrame) -> DataFrame:
    """Return one row per leaf, with the id and ``node_seq`` of its nearest ancestor record."""
    leaves = documents.select("*", F.inline("leaves"))
    return leaves.withColumn(
        "record_id", _lookup_by_node_seq("record_ids", "node_seq")
    ).drop(*_NESTED_COLUMNS)


def error_rows(documents: DataFrame) -> DataFrame:
    """Return one row per payload that could not be parsed."""
    return documents.where(F.isnotnull("error_message")).drop(*_NESTED_COLUMNS)


def build_table_rows(documents: DataFrame, table: str, run: Run) -> DataFrame:
    """Return the rows that ``run`` appends to ``table``, projected to that table's schema."""
    loaded_at = F.lit(run.loaded_at)
    with_metadata = documents.withColumns(
        {
            "run_id": F.lit(run.run_id),
            "ingest_ts": loaded_at,
            "processed_utc": loaded_at,
        }
    ).withColumn("doc_key", ids.load_key())
    unnest = {RECORDS: record_rows, LEAVES: leaf_rows, ERRORS: error_rows}.get(table)
    return (unnest(with_metadata) if unnest else with_metadata).select(
        TABLE_SCHEMAS[table].names
    )


def count_wrapped_leaves(documents: DataFrame) -> DataFrame:
    """Count the leaves nested in wrapper elements within their record, by outermost wrapper.

    Every report aggregates these leaves together with the record's own, so their wrapper tags are
    candidates for ``record_tags`` or ``skipped_tags``.
    """
    owner = _lookup_by_node_seq("records", "node_seq")
    relative_path = F.substr("path", F.length(owner["path"]) + 2)
    return (
        documents.select("source_table", "records", F.inline("leaves"))
        .where(relative_path.contains("/"))
        .groupBy(
            "source_table",
            owner["tag"].alias("owner_tag"),
            owner["field"].alias("owner_field"),
            F.regexp_extract(relative_path, r"\A(\{[^}]*\})?[^/]*", 0).alias("wrapper"),
            "field",
        )
        .agg(F.count("*").alias("leaf_count"))
    )


def check_transport(encoded_payloads: DataFrame) -> DataFrame:
    """Decode each payload according to its ``transport`` column and report its status.

    ``status`` is ``undecodable`` if decoding yields null, ``malformed`` if the bytes are not XML,
    and otherwise ``ok``. Size and hash describe the decoded bytes, so they match across transports.
    """
    decoded = encoded_payloads.withColumn(
        "payload", decode_payload(F.col("payload"), F.col("transport"))
    )
    status = (
        F.when(F.isnull("content_hash"), "undecodable")
        .when(F.isnotnull("error_message"), "malformed")
        .otherwise("ok")
    )
    return parse_payloads(decoded).withColumn("status", status)
