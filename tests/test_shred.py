"""Tests for XML shredding on hand-verified documents, random trees and full tables."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formleaf.functions.outline import TagRules
from formleaf.operators.shred import (
    Run,
    error_rows,
    leaf_rows,
    record_rows,
    shred,
    build_table_rows,
)
from formleaf.queries import views
from formleaf.schemas import RECORDS, TABLE_SCHEMAS
from tests.support import by_hand, samples
from tests.support.compare import (
    assert_rows,
    get_final_plan,
    collect_rows,
    read_table_rows,
)
from tests.support.samples import JULY_TIMESTAMP, make_payload_df


def collect_tuples(df, *columns):
    return [tuple(row[name] for name in columns) for row in collect_rows(df)]


def test_shreds_sample_report_into_records_and_leaves(spark):
    documents = shred(make_payload_df(spark, [("k1", samples.TWO_PEOPLE_XML)]))
    columns = [
        "node_seq",
        "record_id",
        "parent_record_id",
        "field",
        "sibling_index",
        "leaf_count",
    ]
    assert collect_tuples(record_rows(documents), *columns) == [
        (1, "R1", None, None, 1, 1),
        (2, "C1", "R1", None, 1, 4),
        (3, "P1", "C1", "Person", 1, 0),
        (4, "27d6c7944ecd6231", "P1", "Details", 1, 3),
        (5, "L1", "C1", "Location", 1, 1),
        (6, "P2", "C1", "Person", 2, 0),
        (7, "27d6c7944ecd6231", "P2", "Details", 1, 3),
        (8, "3a0cfdf469960c8b", "C1", "VAQuestions", 1, 1),
        (9, "0e3209827d715bfd", "R1", "trees", 1, 0),
    ]
    leaves = collect_tuples(leaf_rows(documents), "record_id", "value", "path")
    assert leaves[0] == ("R1", "B7", "StoredReport/UserDetails/Primitive")
    assert [value for _, value, _ in leaves[1:5]] == ["2024-01-05", "007", "North", ""]


@pytest.mark.parametrize(
    ("key", "xml", "doc_id", "record_ids"),
    [
        ("k1", "<r/>", "b637b17af08aced8", ["ea576f240f788c12"]),
        ("k1", '<r ID=""/>', "b637b17af08aced8", ["ea576f240f788c12"]),
        (None, '<r ID=""/>', "6adf97f83acf6453", None),
        (
            "k1",
            f'<r ID="x"><w>{"<SimpleRecord/>" * 2}</w></r>',
            "x",
            ["8bcf2812feb36aeb"] * 2,
        ),
    ],
)
def test_generated_ids(spark, key, xml, doc_id, record_ids):
    rows = collect_tuples(
        record_rows(shred(make_payload_df(spark, [(key, xml)]))), "doc_id", "record_id"
    )
    assert {row[0] for row in rows} == {doc_id}
    if record_ids:
        assert [row[1] for row in rows[-len(record_ids) :]] == record_ids


def test_leaf_value_extraction(spark):
    expected = {
        '<Primitive text="">x</Primitive>': "",
        '<Primitive text=" a ">x</Primitive>': " a ",
        "<Primitive>&#10;&#9;a&#160;</Primitive>": "a",
        "<Primitive>a<KCXML/>b</Primitive>": "a",
        "<Primitive><Primitive>x</Primitive></Primitive>": "",
        "<Primitive><![CDATA[<x>]]></Primitive>": "<x>",
        f"<Primitive>{'long ' * 100_000}end</Primitive>": "long " * 100_000 + "end",
    }
    documents = shred(make_payload_df(spark, [("k", f"<r>{''.join(expected)}</r>")]))
    assert [
        value for (value,) in collect_tuples(leaf_rows(documents), "value")
    ] == list(expected.values())


def test_each_malformed_payload_produces_only_one_error_row(spark):
    documents = shred(make_payload_df(spark, [("k", xml) for xml in samples.MALFORMED]))
    messages = [
        message for (message,) in collect_tuples(error_rows(documents), "error_message")
    ]
    assert len(messages) == len(samples.MALFORMED) and all(messages)
    assert {"mismatched tag", "unknown encoding"} <= {
        text.split(":")[0] for text in messages
    }
    assert record_rows(documents).isEmpty() and leaf_rows(documents).isEmpty()


def test_external_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "local.txt").write_text("not for export")
    xml = f'<!DOCTYPE r [<!ENTITY e SYSTEM "file://{tmp_path}/local.txt">]><r>&e;</r>'
    assert error_rows(shred(make_payload_df(spark, [("k", xml)]))).count() == 1


def test_very_deep_nesting(spark):
    xml = "<r>" + "<w>" * 50_000 + "<Primitive>x</Primitive>" + "</w>" * 50_000 + "</r>"
    ((path, value),) = collect_tuples(
        leaf_rows(shred(make_payload_df(spark, [("k", xml)]))), "path", "value"
    )
    assert (path.count("/"), value) == (50_001, "x")


def test_rows_match_table_schemas_and_include_lineage(spark):
    documents = shred(make_payload_df(spark, [("k", "<r/>"), (None, "<r/>")]))
    run = Run("r7", JULY_TIMESTAMP)
    for table, schema in TABLE_SCHEMAS.items():
        assert (
            build_table_rows(documents, table, run).schema.simpleString()
            == schema.simpleString()
        )
    rows = collect_rows(build_table_rows(documents, RECORDS, run))
    lineage = {(row["run_id"], row["ingest_ts"], row["content_hash"]) for row in rows}
    assert lineage == {("r7", JULY_TIMESTAMP, sha256(b"<r/>").hexdigest())}
    assert len({row["doc_key"] for row in rows}) == 2


def test_custom_leaf_tag(spark):
    rules = TagRules(record_tags=frozenset({"Group"}), leaf_tag="Item")
    xml = "<r><Group><Item>a</Item><Primitive>b</Primitive></Group></r>"
    leaves = leaf_rows(shred(make_payload_df(spark, [("k", xml)]), rules))
    assert collect_tuples(leaves, "node_seq", "value") == [(2, "a")]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="both a record and a leaf"):
        TagRules(leaf_tag="List")
    with pytest.raises(ValueError, match="run id"):
        Run("../elsewhere")
    with pytest.raises(ValueError, match="time zone"):
        Run("r1", JULY_TIMESTAMP.replace(tzinfo=None))


def test_unnesting_parses_once_and_does_not_shuffle(spark):
    plan = get_final_plan(
        leaf_rows(shred(make_payload_df(spark, [("k", samples.TWO_PEOPLE_XML)])))
    )
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def _element_strategy(children):
    return st.builds(
        lambda tag, attributes, text, inner: f"<{tag} {attributes}>{text}{''.join(inner)}</{tag}>",
        st.sampled_from(
            "CompoundRecord SimpleList List Primitive Primitive Other".split()
        ),
        st.sampled_from(
            ["", "ID='a'", "ID=''", "field='f'", "field='g' text=' t'", "xmlns='u'"]
        ),
        st.sampled_from(["", " x ", "&amp;"]),
        children,
    )


XML_TREES = st.recursive(
    _element_strategy(st.just([])),
    lambda child: _element_strategy(st.lists(child)),
    max_leaves=15,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(XML_TREES, min_size=12, max_size=12))
def test_random_trees_match_reference_implementation(spark, trees):
    rows = [(str(number), xml) for number, xml in enumerate(trees)]
    documents = shred(make_payload_df(spark, rows))
    expected = [by_hand.Form("va", *row) for row in rows]
    records = [row for form in expected for row in form.records]
    assert_rows(record_rows(documents).drop("error_message"), records)
    assert_rows(
        leaf_rows(documents).drop("error_message"),
        [r for f in expected for r in f.leaves],
    )


def test_error_log_contains_stored_and_new_errors(spark, data_dir):
    errors_df = views.xml_parse_errors(spark, data_dir, Run("next", JULY_TIMESTAMP))
    assert_rows(
        errors_df.where("run_id != 'next'"),
        read_table_rows(data_dir, "xml_parse_error"),
    )
    run_metadata = {"run_id": "next", "processed_utc": JULY_TIMESTAMP}
    expected = [
        form.facts | run_metadata
        for form in by_hand.forms_in(data_dir)
        if not form.parsed
    ]
    assert_rows(errors_df.where("run_id = 'next'").drop("error_message"), expected)
