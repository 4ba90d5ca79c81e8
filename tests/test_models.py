"""Tests for model quality on held-out documents and for train/test leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from formleaf.models import (
    holdout,
    matching,
    outliers,
    sections,
    variants,
    vulnerability,
)
from formleaf.plans import load
from formleaf.queries import learning, render_reference_sql
from formleaf.schemas import SUBMISSION_KEY
from formleaf.sources.dataset import Dataset
from tests.support import by_hand
from tests.support.compare import assert_rows, get_final_plan, collect_rows, run_sql
from tests.support.samples import make_payload_df, person_xml, report, section_xml

NODE_KEY = ("source_table", "doc_id", "node_seq")


@pytest.fixture(params=["given_dir", "larger_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(name, data_dir):
    return run_sql(render_reference_sql(name), data_dir).to_pylist()


def expected_split(doc_id):
    return "test" if md5(doc_id.encode()).hexdigest()[0] in "0123" else "train"


def node_of(row):
    return tuple(row[name] for name in NODE_KEY)


def roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def test_predicts_probability_for_every_questionnaire(spark, data_dir):
    flags = defaultdict(list)
    for leaf in run_reference_sql("current_leaves", data_dir):
        if leaf["field"] == "MoreVulnerable":
            flags[node_of(leaf)].append(leaf["value"])
    expected = [
        row
        | {
            "label": {"Yes": 1, "No": 0}.get(flag),
            "split": expected_split(row["doc_id"]),
        }
        for row in run_reference_sql("current_records", data_dir)
        if row["field"] == "VAQuestions"
        for flag in [max(flags[node_of(row)], default=None)]
    ]
    result = learning.predict_vulnerability_flag(spark, data_dir)
    assert_rows(
        result.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )


def test_prediction_works_after_session_uses_observation(spark, messy_dir):
    spark.range(3).observe(Observation(), F.count("*")).collect()
    rows = learning.predict_vulnerability_flag(spark, messy_dir).collect()
    probabilities = {row.probability for row in rows}
    assert len(probabilities) > 1 and all(0 < p < 1 for p in probabilities)


def test_vulnerability_auc_is_comparable_to_yes_count_baseline(spark, realistic_dir):
    leaves = run_reference_sql("current_leaves", realistic_dir)
    feature_leaves = [leaf for leaf in leaves if leaf["field"] != "MoreVulnerable"]
    yes_counts = Counter(
        node_of(leaf) for leaf in feature_leaves if leaf["value"] == "Yes"
    )
    result = learning.predict_vulnerability_flag(spark, realistic_dir)
    rows = result.where("split = 'test' AND label IS NOT NULL").collect()
    labels = [row.label for row in rows]
    model_auc = roc_auc(labels, [row.probability for row in rows])
    assert (
        model_auc >= roc_auc(labels, [yes_counts[node_of(row)] for row in rows]) - 0.02
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, given_dir):
    data = Dataset(spark, given_dir)
    is_held_out = holdout.is_held_out(F.col("doc_id"))
    flag = F.when(is_held_out & (F.col("field") == "MoreVulnerable"), "No").otherwise(
        F.col("value")
    )
    baseline_df = vulnerability.predict_vulnerability(data.records, data.leaves)
    relabeled_leaves = data.leaves.withColumn("value", flag)
    actual_df = vulnerability.predict_vulnerability(data.records, relabeled_leaves)
    assert_rows(actual_df.drop("label"), collect_rows(baseline_df))

    relabeled_records = data.records.withColumn(
        "field", F.when(is_held_out, "Wrong").otherwise(F.col("field"))
    )
    baseline_df = sections.predict_section_fields(data.records, data.leaves)
    actual_df = sections.predict_section_fields(relabeled_records, data.leaves)
    assert_rows(actual_df.drop("field"), collect_rows(baseline_df))


def test_predicts_known_field_for_every_untyped_section(spark, data_dir):
    nodes_with_leaves = set(map(node_of, run_reference_sql("current_leaves", data_dir)))
    expected = [
        row | {"split": expected_split(row["doc_id"])}
        for row in run_reference_sql("current_records", data_dir)
        if (row["tag"], row["record_type"]) == ("CompoundRecord", None)
        and node_of(row) in nodes_with_leaves
    ]
    train_labels = list(
        {row["field"] for row in expected if row["split"] == "train"} - {None}
    )
    result = learning.predict_section_field(spark, data_dir)
    valid_df = result.where(F.col("predicted_field").isin(train_labels))
    assert_rows(valid_df.drop("predicted_field"), expected)


def test_section_classifier_accuracy(spark, realistic_dir):
    result = learning.predict_section_field(spark, realistic_dir)
    rows = result.where("split = 'test' AND field IS NOT NULL").collect()
    assert np.mean([row.field == row.predicted_field for row in rows]) >= 0.95


def test_matching_returns_every_unreferenced_or_held_out_person(spark, data_dir):
    people = run_reference_sql("current_person", data_dir)
    expected = [
        row
        for row in people
        if not row["person_id"] or expected_split(row["incident_id"]) == "test"
    ]
    result = learning.match_unreferenced_persons(spark, data_dir)
    has_valid_score = (
        "if(matched_person_id IS NULL, score IS NULL, score BETWEEN 0 AND 1)"
    )
    assert_rows(
        result.where(has_valid_score).drop("matched_person_id", "score"), expected
    )


def test_matching_precision_and_recall(spark, realistic_dir):
    people = run_reference_sql("current_person", realistic_dir)
    known_ids = {
        row["person_id"]
        for row in people
        if expected_split(row["incident_id"]) == "train"
    }
    result = learning.match_unreferenced_persons(spark, realistic_dir)
    rows = result.where("person_id != ''").collect()
    true_positives = sum(row.person_id == row.matched_person_id for row in rows)
    assert true_positives >= 0.95 * sum(
        row.matched_person_id is not None for row in rows
    )
    assert true_positives >= 0.85 * sum(row.person_id in known_ids for row in rows)


def matched_ids(spark, known, unknown, **match_options):
    """Return the matched ID for each unknown person, adding 99 unrelated people to the known set."""
    unrelated = [
        (f"x{n}", f"Fore{n}name", f"Sur{n}name", f"{1800 + n}-01-02", "Male")
        for n in range(99)
    ]
    entries = [*((None, *attributes) for attributes in unknown), *known, *unrelated]
    person_schema = "person_id string, forename string, surname string, date_of_birth string, sex string"
    schema = f"source_table string, incident_id string, node_seq int, {person_schema}"
    people = spark.createDataFrame(
        [("va", "i", n, *entry) for n, entry in enumerate(entries)], schema
    )
    matched = matching.match_people(people, F.lit(True), **match_options).orderBy(
        "node_seq"
    )
    return [row.matched_person_id for row in matched.collect()]


def test_matching_tolerates_typos_and_rejects_uncertain_matches(spark):
    known = [
        ("1", "Wilma", "Stone", "1980-03-04", "Female"),
        ("2", "Fred", "Stone", None, "Male"),
    ]
    known += [
        (str(day), "Sam", "Common", f"1990-01-0{day}", "Male") for day in (3, 4, 5)
    ]
    expected = {
        (" WILMA ", "stone", "04/03/1980", "FEMALE"): "1",
        ("Wlima", "Stone", "1900-01-01", None): "1",
        ("Wilma", "Married", "1980-3-4", "Female"): "1",
        ("Fred", "Stne", "1975-05-05", "Male"): "2",
        ("Sam", "Common", "1990-01-04T00:00:00", "Male"): "4",
        ("Sam", "Common", "unknown", "Male"): None,
        ("Wilma", "Stone", "2015-11-22", "Female"): None,
        (None, "", None, None): None,
    }
    assert matched_ids(spark, known, expected) == list(expected.values())


def test_matches_long_mistyped_name_and_infrequent_person_with_shared_name(spark):
    long_name = "Abcdefghij" * 9
    known = [("long", "Ida", long_name, None, None)]
    known += [("rare", "Joanna", "Brown", "1971-02-03", None)]
    known += [("busy", "Joanna", "Brown", "1955-11-30", None)] * 9
    unknown = [
        ("Ida", long_name.replace("cd", "dc", 1), None, None),
        ("Joanna", "Brown", "1971-02-08", None),
        ("Jonna", "Brown", "1971-02-03", None),
        ("Joanna", "Brown", None, None),
    ]
    assert matched_ids(spark, known, unknown) == ["long", "rare", "rare", "busy"]


def test_large_name_blocks_do_not_drop_candidates(spark):
    block_sizes = {"Abbot": 31, "Brown": 32, "Clark": 100}
    known = [(name, "Sam", name, None, "Female") for name in block_sizes] * 2
    known += [
        (f"{name}{n}", "Sam", name, None, "Male")
        for name in block_sizes
        for n in range(block_sizes[name])
    ]
    unknown = [("Sam", name, None, "Female") for name in block_sizes]
    assert matched_ids(spark, known, unknown, min_score=0.01) == list(block_sizes)


def test_birth_date_disambiguates_thousands_of_identical_names(spark):
    birth_dates = [str(date(1930, 1, 1) + timedelta(7 * n)) for n in range(3000)]
    known = [(dob, "Jo", "Smith", dob, None) for dob in birth_dates] * 2
    unknown = [("Jo", "Smith", dob, None) for dob in (None, *birth_dates)]
    assert matched_ids(spark, known, unknown) == [None, *birth_dates]


def test_candidate_pairs_are_unique_without_broadcast_or_post_join_aggregation(spark):
    # Synthetic people with the same name, so they share every blocking key.
    attribute_exprs = [
        "'JO' AS forename",
        "'LEE' AS surname",
        "string(id) AS date_of_birth",
        "'F' AS sex",
    ]
    known_df = spark.range(20).selectExpr(
        "string(id) AS known_id", "1L AS mentions", *attribute_exprs
    )
    unknown_df = known_df.select(F.struct(*matching.PERSON_ATTRIBUTES).alias("profile"))
    pairs = matching._generate_candidate_pairs(
        unknown_df, known_df, matching._name_blocking_keys
    )
    plan = get_final_plan(pairs)
    assert "Broadcast" not in plan and "Aggregate" not in plan.partition("Join")[0]
    assert pairs.count() == pairs.distinct().count() == 400


def test_matching_learns_attribute_reliability(spark):
    def make_duplicate_entries(second_date):
        dates = ["1950-06-15", second_date]
        return [
            (str(n), f"A{n}a", f"B{n}b", dob, None)
            for n in range(100, 160)
            for dob in dates
        ]

    same_name_pairs = [
        (f"t{n}", f"C{n // 2}c", f"D{n // 2}d", None, None) for n in range(200, 400)
    ]
    unknown = [("A100a", "B100b", "2001-01-01", None)]
    assert matched_ids(
        spark, same_name_pairs + make_duplicate_entries("1950-06-15"), unknown
    ) == [None]
    assert matched_ids(
        spark, same_name_pairs + make_duplicate_entries("1984-12-31"), unknown
    ) == ["100"]


def get_field_sets(data_dir):
    field_sets = defaultdict(set)
    for leaf in run_reference_sql("current_leaves", data_dir):
        if leaf["field"] is not None:
            field_sets[leaf["source_table"], leaf["doc_id"]].add(leaf["field"])
    return field_sets


def test_equal_field_sets_share_a_cluster(spark, data_dir):
    field_sets = get_field_sets(data_dir)
    rows = learning.cluster_form_variants(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(fields)) for key, fields in field_sets.items()
    )
    distinct_sets = {frozenset(fields) for fields in field_sets.values()}
    assert len({(frozenset(field_sets[row[:2]]), row.cluster) for row in rows}) == len(
        distinct_sets
    )


def test_clusters_have_low_within_cluster_variance(spark, realistic_dir):
    field_sets = get_field_sets(realistic_dir)
    rows = learning.cluster_form_variants(spark, realistic_dir).collect()
    field_names = sorted(set().union(*field_sets.values()))
    vectors = np.array(
        [[name in field_sets[row[:2]] for name in field_names] for row in rows], float
    )
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(8))
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        assigned_distances.sum() <= 0.7 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_large_vocabulary_has_one_dimension_per_field(spark):
    field_sets_df = spark.range(7).selectExpr(
        "array_append(transform(sequence(1, 10000), n -> concat(id, ' ', n)), 'all') AS fields"
    )
    vectors = [
        row.features for row in variants.vectorize_fields(field_sets_df).collect()
    ]
    assert {(vec.size, vec.numNonzeros(), vec.values.max()) for vec in vectors} == {
        (70_001, 10_001, 1)
    }
    assert len({index for vec in vectors for index in vec.indices}) == 70_001


def test_every_parseable_submission_is_ranked(spark, data_dir):
    result = learning.unusual_documents(spark, data_dir)
    expected = [
        form.facts
        for form in by_hand.deduplicate_forms(by_hand.forms_in(data_dir))
        if form.parsed
    ]
    assert_rows(result.select(*SUBMISSION_KEY, "doc_id"), expected)
    rows = result.orderBy("rank").collect()
    assert [row["rank"] for row in rows] == list(range(1, len(expected) + 1))
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )


def test_corrupted_exports_rank_above_normal_forms(spark, tmp_path):
    def make_normal_xml(number):
        people = [person_xml(Forename="Zoé", DateOfBirth="1990-01-02")] * (
            1 + number % 3
        )
        locations = [section_xml("Location", Town="Aville")] * (number % 2)
        answers = {"IncidentDate": "2024-05-06", "StormURN": str(number)}
        return report(f"R{number}", *people, *locations, **answers)

    history = make_payload_df(
        spark, [(str(number), make_normal_xml(number)) for number in range(60)]
    )
    stored = load.export_parquet(history, str(tmp_path))
    # Each of these payloads is intentionally corrupted.
    corrupted = {
        "renamed": make_normal_xml(1).replace("Forename", "FirstName"),
        "other dates": make_normal_xml(1).replace("2024-05-06", "06/05/2024"),
        "garbled": make_normal_xml(1).replace("é", "Ã©"),
        "blanked": make_normal_xml(1)
        .replace(">Zoé<", "><")
        .replace(">1990-01-02<", "><"),
        "namespaced": make_normal_xml(1).replace(" ID=", ' xmlns="urn:x" ID='),
        "rewrapped": make_normal_xml(1).replace("DocumentBody", "Body"),
    }
    incoming = [
        *corrupted.items(),
        *[(str(number), make_normal_xml(number)) for number in range(100, 130)],
    ]
    payloads = make_payload_df(spark, incoming * 2)
    ranked = outliers.rank_unusual_documents(payloads, stored.records, stored.leaves)
    top_outliers = {
        row.source_record_key: row
        for row in ranked.where(f"rank <= {len(corrupted)}").collect()
    }
    assert set(top_outliers) == set(corrupted)
    assert top_outliers["garbled"].rarest_trait == "field Forename is garbled text"
    renamed = top_outliers["renamed"]
    assert (renamed.copies, renamed.unseen_traits, renamed.missing_traits) == (2, 2, 2)


def test_detects_mojibake_at_end_of_long_value(spark, tmp_path):
    def make_long_payload(number, suffix):
        return str(number), report(
            f"R{number}", Summary="All is well. " * 16_000 + suffix
        )

    history = make_payload_df(
        spark, [make_long_payload(number, "Zoé") for number in range(4)]
    )
    stored = load.export_parquet(history, str(tmp_path))
    # The second payload intentionally contains mojibake.
    incoming = make_payload_df(
        spark, [make_long_payload(8, "Zoé"), make_long_payload(9, "ZoÃ©")]
    )
    ranked = outliers.rank_unusual_documents(incoming, stored.records, stored.leaves)
    outlier, normal = ranked.orderBy("rank").collect()
    assert (outlier.doc_id, outlier.rarest_trait) == (
        "R9",
        "field Summary is garbled text",
    )
    assert normal.unseen_traits == 0
