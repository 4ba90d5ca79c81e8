"""Tests for code paths specific to large or skewed data, triggered with low thresholds."""

import random
from collections import defaultdict
from itertools import groupby, pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from formleaf import workspace
from formleaf.operators import reports, skew
from formleaf.operators.components import connected_components
from formleaf.operators.contacts import direct_contacts
from formleaf.operators.copies import union_distinct_by_load, without_copies
from formleaf.operators.pivot import PivotColumn, pivot_current
from formleaf.plans import load
from formleaf.queries import cases, views
from formleaf.schemas import NODE_KEY
from formleaf.sources.stores import CatalogStore
from tests.support.compare import get_final_plan, settings, count_shuffled_rows
from tests.support.samples import TWO_PEOPLE_XML, make_payload_df

# Spark's name for the aggregation buffer column that carries partial collect_set results through a shuffle.
AGG_BUFFER_COLUMN = "buf"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = NO_BROADCAST | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}


def make_skewed_ids(spark):
    """Return a DataFrame in which a third of the rows share one record ID."""
    return spark.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS record_id", "md5(string(id)) AS doc_id"
    )


def test_skew_safe_join_splits_hot_key(spark):
    df = make_skewed_ids(spark)
    with settings(spark, TINY_PARTITIONS):
        joined = skew.skew_safe_join(
            df, df.groupBy("record_id").count(), ["record_id"], "left"
        )
        assert "skew=true" in get_final_plan(joined)
    assert joined.where("count = 10000").count() == 10_000


def test_skew_safe_join_preserves_column_colliding_with_temp_name(spark):
    df = spark.range(2).withColumn("_LOOKUP_id", F.lit("mine"))
    assert skew.skew_safe_join(df, spark.range(1), ["id"]).collect() == [(0, "mine")]


def test_hot_record_id_uses_skew_join_without_fan_out(spark):
    constants = ["'Location' AS field", "'va' AS source_table", "now() AS ingest_ts"]
    records = make_skewed_ids(spark).selectExpr("*", *constants)
    leaves = make_skewed_ids(spark).selectExpr(
        "record_id", "'Town' AS field", "doc_id AS value"
    )
    with settings(spark, TINY_PARTITIONS):
        locations = reports.linked_by_id(reports.INCIDENT_LOCATION, records, leaves)
        assert "skew=true" in get_final_plan(locations)
    assert (
        locations.where("location_record_id = 'hot'").groupBy("town").count().first()[1]
        == 10_000
    )


def test_row_numbering_splits_hot_group_into_range_slices(spark):
    choice = random.Random(5).choice
    rows = sorted(
        (choice(["hot"] * 4 + list("abxyz")), number) for number in range(900)
    )
    sliced = skew.assign_range_slices(
        spark.createDataFrame(rows, "k string, n int"), ["k"], ["n"], 20
    )
    assert (
        max(row["count"] for row in sliced.groupBy(skew.SLICE_COLUMN).count().collect())
        < 100
    )

    expected = []
    for key, group in groupby(
        (row for row in rows if row[1] % 300 < 100), lambda row: row[0]
    ):
        padded = [None, *[number for _, number in group], None]
        for position in range(1, len(padded) - 1):
            expected.append(
                (key, position, len(padded) - 2, *padded[position - 1 : position + 2])
            )
    numbered = skew.add_row_numbers(
        sliced.where("n % 300 < 100"), ["k"], ["n"], peek=["n"]
    )
    actual_df = numbered.select(
        "k", "position", "group_size", "previous.n", "n", "next.n"
    )
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10**6, True), (100, False)])
def test_broadcasts_only_below_size_threshold(spark, max_bytes, broadcast):
    with settings(spark, NO_BROADCAST):
        joined = spark.range(1000).join(
            skew.materialize_for_join(spark.range(500), max_bytes), "id"
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined)) == broadcast


@pytest.mark.parametrize("max_listed_runs", [0, 10])
def test_removes_duplicates_for_few_or_many_retried_runs(spark, max_listed_runs):
    rows = [
        (f"r{load_id % 4}", f"k{load_id}", seq)
        for load_id in range(12)
        for seq in (-1, 0, 63, 64, 127)
    ]
    df = spark.createDataFrame(rows + rows[3:8], ["run_id", "doc_key", "leaf_seq"])
    assert sorted(without_copies(df, max_listed_runs).collect()) == sorted(rows)


def test_rejects_oversized_config_table(spark):
    assert len(skew.collect_config_rows(spark.range(5), limit=5)) == 5
    with pytest.raises(ValueError, match="at most 5"):
        skew.collect_config_rows(spark.range(6), limit=5)


@pytest.mark.parametrize("links_per_task", [40, 10**6])
def test_connected_components_of_chains_cycles_and_stars(spark, links_per_task):
    nodes = [f"n{number}" for number in range(420)] + ["ｚ", "😀"]
    random.Random(2).shuffle(nodes)
    chain = nodes[:200]
    cycle = nodes[200:260]
    star = nodes[260:380]
    paired_nodes = nodes[380:]
    groups = [("a", chain), ("a", cycle), ("a", star), ("b", chain[:3])]
    groups += [("a", pair) for pair in zip(paired_nodes[::2], paired_nodes[1::2])]
    edges = [
        (scope, *pair)
        for scope, group in groups
        if group is not star
        for pair in pairwise(group)
    ]
    edges += [("a", max(star), node) for node in star] + [
        ("a", cycle[0], cycle[-1])
    ] * 2
    edges_df = spark.createDataFrame(
        [*edges, ("a", "alone", "alone")], ["s", "one", "other"]
    )
    expected = [(scope, node, min(group)) for scope, group in groups for node in group]
    assert sorted(
        connected_components(edges_df, ["s"], links_per_task).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("largest_ordinary", [0, 5, 100])
def test_direct_contact_counts_are_exact(spark, largest_ordinary):
    randrange = random.Random(4).randrange
    mentions = {(f"p{randrange(60)}", f"i{randrange(25)}") for _ in range(130)}
    members = defaultdict(set)
    contacts = defaultdict(set)
    for person, incident in mentions:
        members[incident].add(person)
    for person, incident in mentions:
        contacts[person] |= members[incident]
    mentions_df = spark.createDataFrame(
        sorted(mentions), "person_id string, incident string"
    )
    counts = dict(direct_contacts(mentions_df, largest_ordinary).collect())
    assert counts == {
        person: len(contact_ids) - 1 for person, contact_ids in contacts.items()
    }


def test_counts_contacts_in_large_incidents_without_pairwise_join(spark):
    # A self-join on incident would produce twenty billion rows.
    mentions = spark.range(100_000).selectExpr(
        "string(id) AS person_id",
        "explode(array('crowd', 'same crowd', string(id DIV 2))) AS incident",
    )
    counts = direct_contacts(mentions).groupBy("direct_contacts").count()
    assert counts.collect() == [(99_999, 100_000)]


@pytest.mark.parametrize(
    "job", [views.va_person, cases.incident_fact, cases.risk_by_age]
)
def test_pivots_scan_leaves_once_without_python_udfs(spark, given_dir, job):
    with settings(spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(job(spark, given_dir))
    (scan,) = [line for line in plan.splitlines() if "xml_attribute.parquet" in line]
    assert "path:" not in scan.partition("ReadSchema")[2]
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    # Only the Bloom filter may be broadcast, because its size is bounded.
    assert all(
        "_bloom_word" in line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_superseded_loads_are_dropped_before_the_pivot(spark):
    loads = spark.range(500).selectExpr(
        "'va' AS source_table",
        "string(id % 10) AS doc_id",
        "string(id) AS doc_key",
        "1L AS node_seq",
        "bigint(null) AS parent_node_seq",
        "timestamp_seconds(id) AS ingest_ts",
    )
    records = loads.selectExpr(
        "*", "'i' AS record_id", "'t' AS tag", "'Location' AS field"
    )
    leaves = loads.selectExpr(*NODE_KEY, "'Town' AS field", "doc_key AS value")
    with settings(spark, NO_BROADCAST):
        towns = pivot_current(
            records, leaves, F.lit(True), [PivotColumn("town", "Town")]
        )
        assert sorted(int(row.town) for row in towns.collect()) == list(range(490, 500))
        # Each of the ten current loads shuffles three rows: one each for records, leaves and its document.
        assert (
            count_shuffled_rows(towns, AGG_BUFFER_COLUMN),
            count_shuffled_rows(towns, "node_seq"),
        ) == (30, 0)


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_semi_join_is_exact_and_shuffles_few_extra_rows(spark, max_bytes):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id AS payload")
    with settings(spark, NO_BROADCAST):
        matched_df = skew.semi_join(
            df, df.where("payload % 100 = 0"), ["key"], max_bytes
        )
        assert sorted(row.payload for row in matched_df.collect()) == list(
            range(0, 20_000, 100)
        )
        assert count_shuffled_rows(matched_df, "payload") <= 210


@pytest.mark.parametrize(("max_bytes", "word_bits"), [(0, 21), (0, 4), (10**6, 21)])
def test_anti_join_is_exact_and_shuffles_few_extra_rows(
    spark, monkeypatch, max_bytes, word_bits
):
    monkeypatch.setattr(skew, "BLOOM_WORD_BITS", word_bits)
    df = spark.range(20_000).selectExpr("nullif(id DIV 2, 0) AS key", "id AS payload")
    with settings(spark, NO_BROADCAST):
        unmatched_df = skew.anti_join(
            df, df.where("payload % 100 = 0"), ["key"], max_bytes
        )
        expected = [number for number in range(20_000) if number % 100 > 1]
        assert sorted(row.payload for row in unmatched_df.collect()) == expected
        assert count_shuffled_rows(unmatched_df, "payload") <= (
            4000 if word_bits == 4 else 10
        )


def test_bucketed_tables_are_pivoted_without_shuffling_the_leaves(spark):
    store = CatalogStore(spark, "bucketed_core", buckets=4)
    load.load(store, make_payload_df(spark, [("k", TWO_PEOPLE_XML)]))
    tables = store.tables()
    with settings(spark, NO_BROADCAST):
        people = reports.current_report(
            reports.VA_PERSON, tables.records, tables.leaves
        )
        union_df = union_distinct_by_load(
            tables.records.select(NODE_KEY), tables.leaves.select(*NODE_KEY, "value")
        )
        assert "Exchange" not in get_final_plan(
            union_df.groupBy(NODE_KEY).agg(F.max("value"))
        )
        # Only the load's document identifier is shuffled.
        assert (
            count_shuffled_rows(people, AGG_BUFFER_COLUMN),
            count_shuffled_rows(people, "node_seq"),
        ) == (1, 0)
    assert sorted(row.forename for row in people.collect()) == ["Ann", "Zed"]


def test_staging_writes_to_shared_directory_and_cleans_up(spark):
    root = Path(urlparse(workspace.shared_root(spark)).path)
    with workspace.staged(spark.range(3).withColumn("r", F.rand())) as staged_df:
        assert staged_df.collect() == staged_df.collect()
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(root)
    assert root.exists() and not file.parent.exists()


def test_checkpoints_are_cleaned_up_between_iterations_and_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    with workspace.pin_scope():
        with workspace.relay() as run_iteration:
            df = spark.range(1)
            for _ in range(3):
                df = run_iteration(
                    lambda prev_df: workspace.pin(prev_df).selectExpr("id + 1 AS id"),
                    df,
                )
                assert len(list(tmp_path.iterdir())) == 1
            (result,) = workspace.run_concurrently(spark, workspace.pin, [df])
        assert result.collect() == [(3,)]
    assert not list(tmp_path.iterdir())


def test_rejects_cluster_without_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
