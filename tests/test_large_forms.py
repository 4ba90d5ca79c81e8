"""Tests that shredding with the pull parser matches tree parsing and uses bounded memory."""

import sys
import tracemalloc
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formleaf.functions.outline import LEAF, TagRules, get_display_value, walk_elements
from formleaf.functions.pulling import pulled_root
from formleaf.operators import parse, shred
from formleaf.sources.dataset import Dataset
from tests.support import samples
from tests.support.compare import collect_rows
from tests.support.samples import make_payload_df
from tests.test_shred import XML_TREES

EDGE_CASE_XML = [
    "<r><Primitive> a<!-- note -->b<?skip?>c <x>d</x>e</Primitive><Primitive>f</Primitive></r>",
    '<!DOCTYPE r [<!ENTITY e "<Primitive>é</Primitive>">]><r>&e;<List>&e;</List></r>',
    "<r>" + "<w>" * 3000 + "<Primitive>deep</Primitive>" + "</w>" * 3000 + "</r>",
    "<r><Primitive>sound so far</Primitive></r> but not here",
    "<r><Primitive><unread></Primitive></r>",
]


def iter_outline_steps(root, rules):
    for role, element, owner, path in walk_elements(root, rules):
        value = get_display_value(element) if role == LEAF else element.get("ID")
        yield role, element.tag, value, owner, tuple(path)


@settings(max_examples=200, deadline=None)
@given(
    XML_TREES,
    st.sampled_from([1, 7, 10**6]),
    st.frozensets(st.sampled_from(["Other", "List"])),
)
def test_pull_parser_traversal_matches_element_tree(xml, feed_bytes, skipped_tags):
    rules = TagRules(skipped_tags=skipped_tags)
    with pulled_root(xml.encode(), feed_bytes) as root:
        assert list(iter_outline_steps(root, rules)) == list(
            iter_outline_steps(ElementTree.fromstring(xml), rules)
        )


def test_rows_and_errors_are_independent_of_batch_size(
    spark, given_dir, messy_dir, monkeypatch
):
    form_dfs = [Dataset(spark, folder).forms for folder in (given_dir, messy_dir)]
    payloads_df = make_payload_df(
        spark, [("k", xml) for xml in (*EDGE_CASE_XML, *samples.MALFORMED)]
    )
    payloads_df = payloads_df.withColumn("payload", F.col("payload").cast("binary"))
    payloads_df = payloads_df.union(form_dfs[0]).union(form_dfs[1])
    expected = collect_rows(shred.shred(payloads_df, batch_bytes=sys.maxsize))
    monkeypatch.setattr(shred, "ROWS_AT_ONCE", 5)
    for batch_bytes in (0, 8000):
        assert (
            collect_rows(shred.shred(payloads_df, batch_bytes=batch_bytes)) == expected
        )


def make_large_form(entry_count):
    entry = samples.section_xml("Entry", Note="made up", Officer="nobody")
    return samples.report(
        "R", samples.section_xml("Log", entry * entry_count, tag="CompoundList")
    )


@pytest.fixture
def worker_step(spark, monkeypatch):
    """Capture the function that `shred` passes to `mapInArrow` so tests can call it in-process."""
    df_class = type(spark.range(0))
    captured_funcs = []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    shred.shred(
        make_payload_df(spark, [("k", "")]).select("source_record_key", "payload")
    )
    return captured_funcs[0]


@pytest.mark.parametrize(("entries", "forms"), [(2_000, 40), (40_000, 2)])
def test_batch_of_large_forms_has_bounded_memory_overhead(worker_step, entries, forms):
    columns = dict.fromkeys(
        ["source_record_key", "content_hash", "byte_count"], [None] * forms
    )
    batch = pa.record_batch(
        columns | {"payload": [make_large_form(entries).encode()] * forms}
    )
    assert batch.nbytes > 10 * parse.BYTES_PER_BATCH
    arrow_baseline = pa.total_allocated_bytes()
    arrow_peak = 0
    leaf_count = 0
    tracemalloc.start()
    try:
        for output_batch in worker_step([batch]):
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
            leaf_count += len(output_batch["leaves"].flatten())
            del output_batch
        python_peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert leaf_count == 2 * entries * forms
    assert python_peak < 16 << 20
    assert arrow_peak < 8 * max(parse.BYTES_PER_BATCH, batch.nbytes / forms)


def test_shreds_very_large_form_end_to_end(spark):
    payloads_df = make_payload_df(
        spark, [("small", "<r/>"), ("large", make_large_form(50_000))]
    )
    records_df = shred.record_rows(shred.shred(payloads_df))
    assert records_df.select(F.count("*"), F.max("sibling_index")).first() == (
        50_004,
        50_000,
    )
    assert [row.leaf_count for row in shred.measure(payloads_df).collect()] == [
        0,
        100_000,
    ]
