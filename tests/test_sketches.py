"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from formleaf.operators import sketches
from formleaf.plans.summaries import update_run_summaries
from formleaf.queries import quality
from formleaf.sources.dataset import Dataset
from tests.support.by_hand import forms_in
from tests.support.compare import read_table_rows


def group_leaves_by_field(data_dir):
    groups = defaultdict(list)
    for leaf in read_table_rows(data_dir, "xml_attribute"):
        groups[leaf["source_table"], leaf["field"]].append(leaf)
    return groups


def assert_coverage(estimates, data_dir):
    groups = group_leaves_by_field(data_dir)
    rows = estimates.collect()
    assert len(rows) == len(groups)
    for row in rows:
        leaves = groups[row.source_table, row.field]
        assert row.field_count == len(leaves)
        for estimate, column in (
            (row.approx_documents, "doc_id"),
            (row.approx_values, "value"),
        ):
            assert estimate >= 1
            assert estimate == pytest.approx(
                len({leaf[column] for leaf in leaves}), rel=0.05, abs=2
            )


def test_approx_field_coverage(spark, data_dir):
    assert_coverage(quality.approx_field_coverage(spark, data_dir), data_dir)


def test_summaries_update_for_new_runs_and_appended_rows(spark, larger_dir, tmp_path):
    leaves = Dataset(spark, larger_dir).leaves
    for predicate in (
        "run_id < '8' AND (run_id < '4' OR leaf_seq < 9)",
        "true",
        "run_id < '2'",
    ):
        summaries = update_run_summaries(leaves.where(predicate), str(tmp_path))
    assert_coverage(sketches.estimate_field_coverage(summaries), larger_dir)


def test_approx_frequent_values(spark, data_dir):
    rows_by_key = {
        row[:3]: row
        for row in quality.approx_frequent_values(spark, data_dir).collect()
    }
    for (source, field), leaves in group_leaves_by_field(data_dir).items():
        counts = Counter(
            leaf["value"] for leaf in leaves if leaf["value"] and field is not None
        )
        total = counts.total()
        for value, count in counts.items():
            if row := rows_by_key.pop((source, field, value), None):
                assert count >= 0.04 * total and row.field_rows == total
                assert abs(row.approx_count - count) <= 0.01 * total
            else:
                assert count < 0.05 * total
    assert not rows_by_key


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 1000 < 50 THEN 'in' WHEN id % 1000 < 89 THEN 'out' ELSE string(id) END"
    leaves = spark.range(0, 400_000, 1, 16).selectExpr(
        "'va' AS source_table", "'F' AS field", f"{value_expr} AS value"
    )
    (row,) = sketches.find_frequent_values(leaves).collect()
    assert (row.value, row.field_rows) == ("in", 400_000)
    assert row.approx_count == pytest.approx(20_000, abs=4_000)
