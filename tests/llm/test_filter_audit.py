"""Tests of the filter audit against a simulation of every filter order. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from formleaf.llm import filter_audit, queries
from tests.llm.corpora import EDGE_CASE_ROWS, add_conflicting_columns, make_corpus
from tests.support.compare import assert_matches_sql, get_final_plan, settings

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("size", [1, 3, 5])
def test_lehmer_rank_follows_lexicographic_order(size):
    ranks = [
        filter_audit.lehmer_rank(order, size) for order in permutations(range(size))
    ]
    assert ranks == list(range(math.factorial(size)))


def test_removal_intervals_cover_each_order_once_at_first_failure():
    assert not list(filter_audit.removal_intervals(0, 5))
    for mask in range(1, 32):
        intervals = filter_audit.removal_intervals(mask, 5)
        covered = [
            (rank, step) for step, start, end in intervals for rank in range(start, end)
        ]
        failures = (
            [mask >> bit & 1 for bit in order] for order in permutations(range(5))
        )
        assert sorted(covered) == [
            (rank, flags.index(1) + 1) for rank, flags in enumerate(failures)
        ]


def simulate_filter_orders(rows, filter_names):
    """Return the expected audit by applying every filter order to (group, failed filters, label) rows."""
    audit_rows, shapley = [], Counter()
    for group in {row[0] for row in rows}:
        group_rows = [row[1:] for row in rows if row[0] == group]
        for order in permutations(filter_names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [label for failed, label in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[0]]
                redundant = sum(
                    name in failed and bool(failed & {*order[: step - 1]})
                    for failed, _ in group_rows
                )
                unique = sum(failed == {name} for failed, _ in group_rows)
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    removed.count(True),
                )
                audit_rows.append((name, (group, ">".join(order), step, *counts)))
                shapley[group, name] += len(removed)
    return sorted(
        (*audit_row, shapley[audit_row[0], name]) for name, audit_row in audit_rows
    )


@pytest.mark.parametrize("size", [1, 2, 4, 6])
def test_audit_matches_simulation_with_null_flags_and_conflicting_columns(spark, size):
    choices = random.Random(size).choices
    names = ["mask", "step", "a.b", "rank", "part", "kept"][:size]
    groups = choices(["x", "x", "", None], k=80)
    flag_values = [True, False, False, None]
    rows = [(group, *choices(flag_values, k=size + 1)) for group in groups]
    rows += [*rows[:9], ("clean", *[False] * size, True)]
    flags_df = add_conflicting_columns(
        spark.createDataFrame(rows, ["total", *names, "good"]), "documents"
    )
    result = filter_audit.audit_filter_orders(
        flags_df, dict(zip(names, names)), "total", ["good"], ">"
    )
    failures = [
        (
            row[0] or "",
            {name for name, failed in zip(names, row[1:]) if failed},
            row[-1],
        )
        for row in rows
    ]
    assert sorted(result.collect()) == simulate_filter_orders(failures, names)


def test_audit_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7 filters"):
        filter_audit.audit_filter_orders(
            spark.range(1), dict.fromkeys("ABCDEFGH", "id")
        )


def test_quality_filters_at_boundary_values(spark):
    def make_text(distinct_words, total_words):
        return "\n".join(f"w{i % distinct_words}" for i in range(total_words))

    failures_by_text = {
        make_text(49, 49): "A",
        make_text(50, 50): "",
        make_text(64, 100): "B",
        make_text(65, 100): "",
        "A" + "😀" * 19: "A",
        "A" + "😀" * 18: "AC",
        "É" * 5: "A",
        make_text(50, 50) + "|": "D",
    }
    rows = [
        *enumerate(failures_by_text),
        (20, make_text(50, 50)),
        (21, make_text(50, 50) + " "),
        (22, None),
        (23, ""),
    ]
    docs = add_conflicting_columns(
        make_corpus(spark, rows), "source", "digest", "good", "words"
    )
    labels = spark.createDataFrame(
        [(0, 1, None), (0, 1, 0), (0, 0, 1), (1, None, 2)], LABEL_SCHEMA
    )
    result = sorted(filter_audit.evaluate_quality_filters(docs, labels).collect())
    filters = queries.AUDITED_FILTERS
    failures = [
        "".join(letter for letter in filters if row[filters[letter]]) for row in result
    ]
    assert failures == [*failures_by_text.values(), "E", "", "A", "AE"]
    assert [(row.good, row.toxic) for row in result[:3]] == [
        (True, True),
        *[(False, False)] * 2,
    ]


def test_job_matches_reference_sql(spark, given_dir):
    result = queries.filter_interactions(spark, given_dir)
    assert_matches_sql(result, queries.FILTER_ORDERS_SQL, given_dir)


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (8, "long " * 300_000), (9, "x" * 10**6)]]
)
def test_job_matches_reference_sql_on_empty_and_edge_case_input(spark, tmp_path, rows):
    source_expr = "CASE pmod(doc_id, 3) WHEN 0 THEN '' WHEN 1 THEN 'web' END AS source"
    docs = make_corpus(spark, rows).selectExpr(
        "*", source_expr, "1 AS part", "2 AS quality"
    )
    labels = spark.createDataFrame(
        [(7, 1, 1), (7, 1, 0), (None, 1, 1), (99, 1, 1)], LABEL_SCHEMA
    )
    for name, df in {"documents": docs, "labels": labels}.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    result = queries.filter_interactions(spark, str(tmp_path))
    assert_matches_sql(result, queries.FILTER_ORDERS_SQL, tmp_path)
    assert result.count() == 1200 * bool(rows)


def test_heavily_duplicated_text_uses_skew_join_and_stays_in_jvm(spark):
    docs = spark.range(0, 30_000, 1, 6).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'the same', string(id)) AS text",
        "'web' AS source",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings(spark, skew_join_conf):
        flags_df = filter_audit.evaluate_quality_filters(
            docs, spark.createDataFrame([(3, 1, 0)], LABEL_SCHEMA)
        )
        plan = get_final_plan(flags_df)
    assert "skew=true" in plan and "text#" not in plan and "Arrow" not in plan
    assert flags_df.where("is_copy").count() == 9_999


@pytest.mark.parametrize("costs", [{"x": 1, "y": 20, "z": 3}, {"z": 0, "y": 0, "x": 0}])
def test_cheapest_order_matches_row_by_row_cost_simulation(spark, costs):
    rng = random.Random(1)
    failure_rates = {"web": (0.1, 0.9, 0.5), "books": (0.6, 0.1, 0.1)}
    rows = [
        (source, *(rng.random() < rate for rate in failure_rates[source]))
        for source in [*failure_rates] * 50
    ]

    def compute_expected_row(source):
        cost_by_order = Counter()
        for order in permutations("xyz"):
            for row in (row for row in rows if row[0] == source):
                failure_flags = [row["xyz".index(name) + 1] for name in order]
                evaluated = order[: [*failure_flags, True].index(True) + 1]
                cost_by_order[">".join(order)] += sum(map(costs.get, evaluated))
        cheapest = min(sorted(cost_by_order), key=cost_by_order.get)
        return source, cheapest, cost_by_order[cheapest], max(cost_by_order.values())

    flags_df = spark.createDataFrame(rows, ["source", *"xyz"])
    audit_df = filter_audit.audit_filter_orders(
        flags_df, {name: name for name in "xyz"}, separator=">"
    )
    result = filter_audit.find_cheapest_orders(audit_df, costs, ">").collect()
    assert sorted(result) == [
        compute_expected_row("books"),
        compute_expected_row("web"),
    ]
    assert (
        filter_audit.find_cheapest_orders(audit_df.limit(0), costs, ">").collect() == []
    )
    with pytest.raises(Exception, match="do not name the filters"):
        filter_audit.find_cheapest_orders(audit_df, {"x": 1}, ">").collect()
