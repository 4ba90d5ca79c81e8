"""Tests for deep or cyclic record hierarchies and for rebuilding XML from rows."""

import re
from collections import defaultdict

import pytest

from formleaf.operators import hierarchy
from formleaf.plans import load
from formleaf.queries import render_reference_sql, quality
from formleaf.sources.dataset import Dataset
from tests.support import samples
from tests.support.by_hand import Form
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    read_table_rows,
)

ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write a deep chain, a long cycle with branches, a missing parent and a self-reference."""
    edges = [("chain", n, n - 1 or None) for n in range(1, 150)]
    edges += [("loop", n, (n + 7) % 40) for n in range(60)] + [
        ("own", 1, 1),
        ("own", 9, 1),
    ]
    edges += [("loop", n, n - 1) for n in range(60, 75)] + [
        ("cut", 3, 2),
        ("cut", 4, 3),
    ]
    records = [
        {"doc_key": k, "node_seq": n, "parent_node_seq": p, "tag": "t"}
        for k, n, p in edges
    ]
    leaves = [
        {**record, "leaf_seq": n, "value": "x" * (n % 2)}
        for n, record in enumerate(records)
    ]
    tables = {"xml_record": records, "xml_attribute": leaves}
    return samples.write_data_folder(tmp_path_factory.mktemp("tangled"), tables)


def test_handles_cycles_and_deep_chains(spark, tangled_dir):
    dataset = Dataset(spark, tangled_dir)
    ancestry_df = hierarchy.record_ancestry(dataset.records)
    assert_matches_sql(
        ancestry_df, render_reference_sql("record_ancestry"), tangled_dir
    )
    totals_df = hierarchy.subtree_totals(dataset.records, dataset.leaves)
    assert_matches_sql(totals_df, render_reference_sql("subtree_totals"), tangled_dir)


def test_handles_hierarchy_ten_thousand_levels_deep(spark, tmp_path):
    depth = 10_000
    metadata = {
        "doc_key": "k",
        "source_table": "va",
        "doc_id": "d",
        "ingest_ts": samples.JULY_TIMESTAMP,
    }
    edges = [
        {"node_seq": n + 1, "parent_node_seq": n or None, "tag": "t"}
        for n in range(depth)
    ]
    leaves = [metadata | {"node_seq": depth, "leaf_seq": 1, "value": "x"}]
    tables = {
        "xml_record": [metadata | edge for edge in edges],
        "xml_attribute": leaves,
    }
    folder = samples.write_data_folder(tmp_path, tables)

    deepest = (
        quality.record_ancestry(spark, folder).where(f"node_seq = {depth}").first()
    )
    assert (deepest.depth, deepest.field_path) == (depth - 1, "/".join("t" * depth))
    root = quality.subtree_totals(spark, folder).where("node_seq = 1").first()
    assert root == ("k", 1, depth - 1, depth - 1, 0, 1, 1)
    rebuilt_xml = quality.rebuild_documents(spark, folder).first().xml
    assert rebuilt_xml == "<t>" * depth + '<Primitive text="x"/>' + "</t>" * depth


def test_rebuild_documents(spark, data_dir):
    children = defaultdict(dict)
    leaves = defaultdict(dict)
    for row in read_table_rows(data_dir, "xml_record"):
        children[row["doc_key"], row["parent_node_seq"]][row["node_seq"]] = row
    for row in read_table_rows(data_dir, "xml_attribute"):
        leaves[row["doc_key"], row["node_seq"]][row["leaf_seq"]] = row

    def format_attributes(**values):
        escape_table = str.maketrans(ESCAPES)
        return "".join(
            f' {k}="{v.translate(escape_table)}"'
            for k, v in values.items()
            if v is not None
        )

    def serialize_record(record):
        node_key = (record["doc_key"], record["node_seq"])
        tag = re.sub(r"^\{.*?\}", "", record["tag"])
        child_elements = [
            f"<Primitive{format_attributes(field=leaf['field'], kind=leaf['kind'], text=leaf['value'])}/>"
            for _, leaf in sorted(leaves[node_key].items())
        ] + [serialize_record(child) for _, child in sorted(children[node_key].items())]
        attributes = format_attributes(
            ID=record["record_id"], field=record["field"], type=record["record_type"]
        )
        return f"<{tag}{attributes}>{''.join(child_elements)}</{tag}>"

    current_records = run_sql(
        render_reference_sql("current_records"), data_dir
    ).to_pylist()
    expected = [
        row | {"xml": serialize_record(row)}
        for row in current_records
        if row["parent_node_seq"] is None
    ]
    assert_rows(quality.rebuild_documents(spark, data_dir), expected)


def test_rebuilt_document_round_trips_leaf_values(spark, tmp_path):
    xml = samples.TWO_PEOPLE_XML.replace(">Ann<", '>A&amp;"&#13;&#10;&lt;nn<')
    tables = load.export_parquet(
        samples.make_payload_df(spark, [("k1", xml)]), str(tmp_path)
    )
    (rebuilt,) = hierarchy.rebuild_documents(tables.records, tables.leaves).collect()

    def extract_leaf_values(xml_text):
        return [
            (leaf["record_id"], leaf["field"], leaf["value"])
            for leaf in Form("va", "k1", xml_text).leaves
        ]

    assert extract_leaf_values(rebuilt.xml) == extract_leaf_values(xml)


def test_traversal_batches_whole_loads_up_to_about_one_megabyte(spark):
    nodes_df = spark.range(3000).selectExpr(
        "string(id DIV 3) AS doc_key",
        "id % 3 AS node_seq",
        "nullif(id % 3 - 1, -1) AS parent_node_seq",
        "repeat('x', if(id = 0, 3000000, 4000)) AS text",
    )

    def measure_batch_size(graph):
        visited = [row for row, _ in graph.descend(graph.roots)]
        yield graph.results(
            visited, [sum(map(len, graph.column("text")))] * len(visited)
        )

    rows = hierarchy._traverse_loads(
        nodes_df, measure_batch_size, "held long"
    ).collect()
    assert len(rows) == len(set(rows)) == 3000
    assert max(row.held for row in rows if row.doc_key != "0") <= 1 << 20
