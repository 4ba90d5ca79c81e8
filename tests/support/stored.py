"""Build small core tables from nested record specs. All people and places are fictional."""

from datetime import UTC, datetime
from itertools import count

from formleaf.schemas import LEAVES, RECORDS
from tests.support.samples import write_data_folder


def utc_datetime(month, day=1):
    return datetime(2024, month, day, tzinfo=UTC)


def make_record(field, *children, id=None, tag="CompoundRecord", **answers):
    """Build a record spec. An answer may be a list of values; the key ``_`` means a null field."""
    return {
        "field": field,
        "children": children,
        "id": id,
        "tag": tag,
        "answers": answers,
    }


def person(ref=None, id=None, details_id=None, **details):
    answers = details if ref is None else {"ConnectPersonGroupRef": ref, **details}
    return make_record(
        "Person",
        make_record("Details", id=details_id, tag="SimpleRecord", **answers),
        id=id,
    )


def load(
    doc_key,
    doc_id,
    *sections,
    at=utc_datetime(1),
    source="va",
    run="r1",
    key="k",
    hash="h",
    **answers,
):
    """Return the record and leaf rows of one load, with ``answers`` on the root record."""
    lineage = {
        "doc_key": doc_key,
        "doc_id": doc_id,
        "source_table": source,
        "ingest_ts": at,
    }
    lineage |= {"run_id": run, "source_record_key": key, "content_hash": hash}
    records, leaves, seq_counter = [], [], count(1)

    def flatten(node, parent):
        node_seq = next(seq_counter)
        row = lineage | {
            "node_seq": node_seq,
            "record_id": node["id"] or f"{doc_key}.{node_seq}",
        }
        row["path"] = f"{parent['path']}/{node['tag']}" if parent else node["tag"]
        for name, values in node["answers"].items():
            for value in [values] if isinstance(values, str) else values:
                answer = {"field": None if name == "_" else name, "value": value}
                position = {
                    "leaf_seq": len(leaves) + 1,
                    "path": row["path"] + "/Primitive",
                }
                leaves.append(row | answer | position)
        parent_keys = {
            f"parent_{name}": parent.get(name) for name in ("node_seq", "record_id")
        }
        records.append(row | parent_keys | {"field": node["field"], "tag": node["tag"]})
        for child in node["children"]:
            flatten(child, row)

    flatten(make_record(None, *sections, **answers), {})
    return records, leaves


def write_loads(folder, *loads, **other_tables):
    """Write the given loads to a data folder and return its path."""
    core_tables = {
        RECORDS: [row for records, _ in loads for row in records],
        LEAVES: [row for _, leaves in loads for row in leaves],
    }
    return write_data_folder(folder, core_tables | other_tables)
