"""Test each job over the stored tables using small inputs and hand-computed expected rows."""

from collections import Counter
from datetime import date
from hashlib import md5

import pytest

from formleaf.queries import cases, loading, quality, views
from tests.support.compare import collect_rows
from tests.support.stored import utc_datetime, load, person, make_record, write_loads

FIELD_MAP = [
    ("born", "Person", 1, "DateOfBirth", "date", True),
    ("sex", "Person", 1, "Sex", "pick", False),
    ("number", "Location", 0, "PremisesNumber", "integer", False),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given loads and return its rows as a Counter, ignoring order."""

    def run_job(job, *loads, **other_tables):
        result_df = job(spark, write_loads(tmp_path, *loads, **other_tables))
        return Counter(tuple(row.values()) for row in collect_rows(result_df))

    return run_job


def rows(*expected):
    return Counter(expected)


def error(run_id, source="va", key="k", message="bad", at=utc_datetime(1)):
    return run_id, source, key, message, at


def test_field_coverage_counts_reloads_as_rows_but_not_as_documents(run):
    loads = (
        load("a", "d1", F=["", "x"], _="n"),
        load("b", "d1", F="x"),
        load("c", "d2", f="x"),
    )
    assert run(views.xml_field_coverage, *loads) == rows(
        ("va", "F", 3, 1), ("va", "f", 1, 1), ("va", None, 1, 1)
    )


def test_sample_breaks_tie_at_row_1000_with_nulls_first(run):
    latest = load("new", "z", at=utc_datetime(3), F=["same"] * 998)
    tied = load("tied", "b", at=utc_datetime(2), F=["9", "10"], _="z")
    actual = run(views.xml_sample_primitives, latest, tied, load("old", "a", F="0"))
    assert {row[4:6]: n for row, n in actual.items()} == {
        ("F", "same"): 998,
        (None, "z"): 1,
        ("F", "10"): 1,
    }


def test_reconciliation_omits_runs_without_records(run):
    loads = load("a", "d1"), load("b", "d1"), load("c", "d2", source="vc")
    errors = [error("r1", key=None), error("r1", key=None), error("r2")]
    assert run(views.xml_run_reconciliation, *loads, xml_parse_error=errors) == rows(
        ("r1", "va", 1, 2), ("r1", "vc", 1, 0)
    )


def test_structure_drift_reports_new_tags_outside_open_elements(run):
    baseline = [
        ("CompoundRecord", "Primitive", 1, 0, None, False),
        ("CompoundRecord", "List", 2, 0, None, True),
    ]
    unknown = make_record("x", tag="Odd")
    ignored = make_record("y", make_record("z", tag="Inner"), tag="List")
    loads = (
        load("a", "d1", unknown, ignored, NewField="x"),
        load("b", "d1", unknown),
        load("c", "d2", unknown),
    )
    assert run(
        quality.xml_structure_drift, *loads, structure_baseline=baseline
    ) == rows(("va", "CompoundRecord", "Odd", 2))


def test_va_incident_aggregates_sections_and_requires_date_field(run):
    dated = load(
        "a",
        "d1",
        make_record("Deep", EnteredBy="E"),
        IncidentDate="",
        PrimaryOfficer="true",
    )
    assert run(views.va_incident, dated, load("b", "d2", StormURN="1")) == rows(
        ("d1", "", None, None, "true", "E", utc_datetime(1))
    )


def test_vc_incident_takes_lexicographic_max_across_loads(run):
    first = load("a", "d", source="vc", IncidentDate="x", StormURN="9")
    second = load(
        "b", "d", source="vc", at=utc_datetime(2), StormURN="10", IncidentForce=""
    )
    without_leaves = load("c", "d", source="vc", at=utc_datetime(3))
    other_source = load("e", "e", IncidentDate="y")
    assert run(views.vc_incident, first, second, without_leaves, other_source) == rows(
        ("d", "x", "9", "", utc_datetime(2))
    )


def test_va_person_mixes_values_when_details_ids_collide(run):
    ann = person(
        id="P1", details_id="D", Forename="Ann", Surname="Young", Occupation=""
    )
    zed = person(id="P2", details_id="D", Forename="Zed", Surname="Abel")
    assert run(views.va_person, load("a", "d", ann, zed)) == rows(
        *(
            (person_id, "d", None, "Zed", "Young", None, None, None, "", None)
            for person_id in ("P1", "P2")
        )
    )


def test_vc_person_requires_leaf_in_direct_child(run):
    unmapped = person(id="P1", Other="x")
    blank = person("", id="P2", Sex="F")
    too_deep = make_record(
        "Person",
        make_record("Details", make_record("Deeper", Forename="A")),
        Forename="B",
    )
    assert run(
        views.vc_person, load("a", "d", unmapped, blank, too_deep, source="vc")
    ) == rows(
        ("P1", "d", None, None, None, None, None),
        ("P2", "d", "", None, None, None, "F"),
    )


def test_person_role_keeps_duplicate_roles(run):
    doc_load = load("a", "d", *[person("p", Involvement=["Reporter", "Subject"])] * 2)
    assert run(views.person_role, doc_load, doc_load) == rows(
        *[("d", "p", "Subject", "va")] * 2
    )


def test_incident_location_joins_on_record_id_across_documents(run):
    va_load = load(
        "a",
        "d1",
        make_record("Location", id="L", Town="Aville"),
        make_record("Location"),
    )
    vc_load = load(
        "b",
        "d2",
        make_record("Other", id="L", Town="Bton", PremisesNumber="7"),
        source="vc",
    )
    assert run(views.incident_location, va_load, vc_load) == rows(
        ("L", "d1", None, "7", None, "Bton", None, "va")
    )


def test_risk_assessment_keeps_duplicate_questionnaires(run):
    answered = make_record("VAQuestions", SelfHarm=["No", "Yes"], TypeOfHarm="")
    sections = (
        answered,
        answered,
        make_record("VAQuestions", Other="x"),
        make_record("VAQuestions"),
    )
    assert run(views.risk_assessment, load("a", "d", *sections)) == rows(
        *[("d", "Yes", None, "", None, "va")] * 2, ("d", None, None, None, None, "va")
    )


def test_latest_load_breaks_ties_by_doc_key(run):
    latest = load(
        "c", "d", at=utc_datetime(2), run="r2", key=None, hash="h2", F=["x", "y"]
    )
    loads = load("z", "d", F="x"), load("b", "d", at=utc_datetime(2)), latest, latest
    assert run(quality.latest_document_loads, *loads) == rows(
        ("va", "d", "c", "r2", None, "h2", utc_datetime(2), 3, 2, utc_datetime(1), 2)
    )


def test_reverted_content_starts_new_version(run):
    loads = [
        load(f"k{n}", "d", at=utc_datetime(n), hash=digest)
        for n, digest in enumerate("AABA", 1)
    ]
    assert run(quality.document_version_history, *loads) == rows(
        ("va", "d", 1, "A", utc_datetime(1), utc_datetime(3), 2, False),
        ("va", "d", 2, "B", utc_datetime(3), utc_datetime(4), 1, False),
        ("va", "d", 3, "A", utc_datetime(4), None, 1, True),
    )


def test_field_changes_compare_multisets_and_skip_loads_without_leaves(run):
    first = load("a", "d", Same=["x", "y"], Gone="", Changed=["1", "1", "2"])
    last = load(
        "c", "d", at=utc_datetime(3), Same=["y", "x"], New="n", Changed=["1", "9", "10"]
    )
    assert run(
        quality.field_changes, first, load("b", "d", at=utc_datetime(2)), last
    ) == rows(
        ("va", "d", "c", "Changed", "a", "changed", 2, 2, "9", "2"),
        ("va", "d", "c", "Gone", "a", "removed", 0, 1, None, ""),
        ("va", "d", "c", "New", "a", "added", 1, 0, "n", None),
    )


def test_duplicates_are_classified_as_reloaded_or_copied(run):
    reloaded = load("b", "d", hash="A", F="x"), load(
        "a", "d", hash="A", at=utc_datetime(2), run="r2", F="x"
    )
    copied = load("c", "e", hash="B"), load("d", "e", hash="B", key=None)
    assert run(
        quality.duplicate_submissions, *reloaded, *copied, load("e", "f")
    ) == rows(
        ("A", 2, 2, 1, "reloaded", "b", utc_datetime(1), 1),
        ("B", 2, 1, 2, "copied", "c", utc_datetime(1), 0),
    )


def test_shared_document_ids_report_only_loads_with_different_content(run):
    latest = load("c", "T", at=utc_datetime(2), key="k3", hash="B")
    loads = (
        load("a", "T", key="k1", hash="A"),
        load("b", "T", key="k2", hash="B"),
        latest,
    )
    assert run(quality.shared_document_ids, *loads) == rows(
        ("va", "T", "k1", "a", utc_datetime(1), "k3", 3)
    )


def test_run_health_reports_each_status(run):
    duplicated = load("b", "d", run="twice", F="x")
    orphaned = load("d", "d", run="orphans", F="x")
    loads = (
        load("a", "d", run="fine", F="x"),
        duplicated,
        duplicated,
        load("c", "d", run="bare"),
    )
    other_tables = {
        "xml_parse_error": [error("failed")],
        "load_runs": [("fine", utc_datetime(1))],
    }
    assert run(quality.run_health, *loads, ([], orphaned[1]), **other_tables) == rows(
        ("fine", "va", utc_datetime(1), 1, 1, 1, 1, 0, 0, 0, "ok"),
        ("fine", "vc", utc_datetime(1), 0, 0, 0, 0, 0, 0, 0, "idle"),
        ("twice", "va", None, 1, 1, 2, 2, 0, 2, 0, "doubled"),
        ("bare", "va", None, 1, 1, 1, 0, 0, 0, 0, "incomplete"),
        ("orphans", "va", None, 0, 0, 0, 1, 0, 0, 1, "incomplete"),
        ("failed", "va", None, 0, 0, 0, 0, 1, 0, 0, "all_failed"),
    )


def test_parse_errors_are_grouped_by_week_starting_monday(run):
    sunday = utc_datetime(1, 7).replace(hour=23)
    monday = utc_datetime(1, 8)
    errors = [
        error("r1", message="cut: 1: 2", at=sunday),
        error("r2", message="tag", at=monday),
    ]
    errors += [error("r3", key=key, message="tag:", at=monday) for key in (None, "new")]
    assert run(quality.parse_error_summary, xml_parse_error=errors) == rows(
        ("va", date(2024, 1, 1), "cut", 1, 1, 1, 0),
        ("va", date(2024, 1, 8), "tag", 3, 2, 2, 1),
    )


def test_field_lifecycle_tracks_missing_and_reappearing_field(run):
    loads = load("a", "d1", F=""), load("b", "d2", at=utc_datetime(2), _="x")
    april_loads = load("c", "d3", at=utc_datetime(4), F="x"), load(
        "d", "d4", at=utc_datetime(4), _="x"
    )
    assert run(
        quality.field_lifecycle,
        *loads,
        *april_loads,
        load("e", "d5", at=utc_datetime(5), F="x"),
    ) == rows(
        ("va", "F", date(2024, 1, 1), 1, 1.0, "new"),
        ("va", "F", date(2024, 2, 1), 0, 0.0, "missing"),
        ("va", "F", date(2024, 4, 1), 1, 0.5, "back"),
        ("va", "F", date(2024, 5, 1), 1, 1.0, "present"),
    )


def test_rename_candidates_exclude_co_occurring_fields(run):
    first = load("a", "d1", Phone=["1", "2", ""], Fax="1")
    second = load("b", "d2", at=utc_datetime(2), Mobile=["1", "3", "4", ""], Fax="1")
    last = load("c", "d3", at=utc_datetime(3), Mobile="")
    assert run(quality.field_rename_candidates, first, second, last) == rows(
        ("va", "Phone", "Mobile", 1, 0.25, utc_datetime(1), utc_datetime(2))
    )


def test_field_profile_infers_types_strictly(run):
    values = [
        "",
        "-3",
        "2.50",
        " 1",
        "2024-02-29",
        "2023-02-29",
        "true",
        "True",
        *["9", "10"] * 2,
    ]
    duplicated = load("a", "d", F=values)
    assert run(quality.field_profile, duplicated, duplicated) == rows(
        ("va", "F", 12, 1, 10, 10, 5, 1, 1, 1, "10", 2)
    )


def test_review_sample_takes_twenty_lowest_hashes_per_field(run):
    actual = run(quality.review_sample, load("a", "d", F=["x"] * 30, Rare="y"))
    hash_order = sorted(
        range(1, 31), key=lambda number: md5(f"a|{number}".encode()).hexdigest()
    )
    expected = [("F", rank, number) for rank, number in enumerate(hash_order[:20], 1)]
    assert sorted((row[1], row[2], row[4]) for row in actual) == [
        *expected,
        ("Rare", 1, 31),
    ]


def test_field_is_mapped_only_at_configured_depth(run):
    sections = make_record(
        "Person", make_record("Details", Sex="F", Age=["", "3"]), Sex="M"
    )
    loads = load("b", "d", sections, at=utc_datetime(2)), load("a", "d", Outdated="x")
    assert run(quality.unmapped_fields, *loads, field_map=FIELD_MAP) == rows(
        ("va", "Person", "Sex", 1, 1, 1), ("va", "Details", "Age", 2, 1, 1)
    )


def test_reports_violations_of_each_field_map_rule(run):
    people = person(DateOfBirth="2023-02-29", Sex="female"), person(
        DateOfBirth="", Sex="Female"
    )
    doc_load = load("a", "d", *people, make_record("Location", PremisesNumber="1a"))
    lookup_tables = {"field_map": FIELD_MAP, "pick_lists": [("Sex", "F", "Female")]}
    assert run(quality.field_rule_violations, doc_load, **lookup_tables) == rows(
        ("Person", "va", "d", 2, "born", "2023-02-29", "bad_date"),
        ("Person", "va", "d", 2, "sex", "female", "not_in_list"),
        ("Person", "va", "d", 4, "born", "", "missing"),
        ("Location", "va", "d", 6, "number", "1a", "bad_integer"),
    )


def test_pivot_conflict_requires_distinct_values(run):
    location = make_record("Location", PremisesNumber=["10", "9", "9"])
    doc_load = load("a", "d", location, person(Sex=["F", "F"]))
    assert run(quality.pivot_conflicts, doc_load, field_map=FIELD_MAP) == rows(
        ("va", "d", 2, "number", 3, 2, "9", "10")
    )


def test_entity_pivot_includes_every_mapped_column(run):
    sections = (
        person(Sex=""),
        make_record("Person", Sex="own"),
        make_record("Location", Other="x"),
    )
    assert run(
        cases.entity_pivot, load("a", "d", *sections), field_map=FIELD_MAP
    ) == rows(
        ("Person", "va", "d", 2, "born", None),
        ("Person", "va", "d", 2, "sex", ""),
        ("Location", "va", "d", 5, "number", None),
    )


def test_record_id_collisions_are_classified_by_widest_scope(run):
    same_doc, cross_doc, cross_source, reloaded = (
        make_record("F", id=record_id) for record_id in "wxyz"
    )
    first = load(
        "b",
        "d1",
        same_doc,
        make_record(None, id="w"),
        cross_doc,
        cross_source,
        reloaded,
        at=utc_datetime(2),
    )
    loads = (
        load("a", "d1", reloaded),
        load("c", "d2", cross_doc),
        load("d", "d1", cross_source, source="vc"),
    )
    assert run(quality.record_id_collisions, first, *loads) == rows(
        ("w", 2, 1, 1, 2, "within_document"),
        ("x", 2, 2, 1, 1, "across_documents"),
        ("y", 2, 2, 2, 1, "across_sources"),
    )


def test_current_person_uses_only_latest_load(run):
    old = load("a", "d", person("p", id="P", details_id="D", Forename="Zed"))
    children = make_record(
        "Details", id="D", Forename="Ann", Surname="Abel"
    ), make_record("Alias", Surname="Bo")
    new = load(
        "b",
        "d",
        make_record("Person", *children, id="P", Sex="own"),
        at=utc_datetime(2),
    )
    assert run(cases.current_person, old, new) == rows(
        ("va", "d", 2, "P", None, "Ann", "Bo", None, None, None, utc_datetime(2))
    )
    assert run(cases.person_value_leaks, old, new) == rows(
        ("va", "d", 2, "ConnectPersonGroupRef", "P", None, "p"),
        ("va", "d", 2, "Forename", "P", "Ann", "Zed"),
    )
    assert run(cases.current_reports, old, new) == rows(
        ("va_person", "d", "P|d|<null>|Ann|Bo" + "|<null>" * 5),
        ("person_role", "d", "d|<null>|<null>|va"),
    )


def test_incident_fact_casts_types_and_uses_first_location(run):
    locations = (
        make_record("Location"),
        make_record("Location", Town="A"),
        make_record("Location", Postcode="Z9"),
    )
    people = person(Involvement="Subject"), person(Involvement="subject"), person()
    risks = [
        make_record("VAQuestions", MoreVulnerable=answer)
        for answer in ("No", "Not known")
    ]
    complete = load(
        "a",
        "d1",
        *locations,
        *people,
        *risks,
        IncidentDate="2024-02-29",
        IncidentForce="N",
    )
    loads = (
        complete,
        load("b", "d2", IncidentDate="2024-02-30"),
        load("c", "d3", *people),
    )
    assert run(cases.incident_fact, *loads) == rows(
        ("va", "d1", date(2024, 2, 29), "N", None, "A", 2, 1, False),
        ("va", "d2", None, None, None, None, 0, 0, None),
    )


def test_rollup_distinguishes_null_keys_from_subtotals(run):
    yes, no = (
        make_record("VAQuestions", MoreVulnerable=answer) for answer in ("Yes", "No")
    )
    dated = load("a", "d1", yes, person("p"), IncidentDate="2024-03-31")
    assert run(
        cases.incident_monthly_rollup, dated, load("b", "d2", no, IncidentDate="")
    ) == rows(
        (3, "va", None, date(2024, 3, 1), 1, 1, 1, 1.0),
        (3, "va", None, None, 1, 0, 0, 0.0),
        (2, "va", None, None, 2, 1, 1, 0.5),
        (1, "va", None, None, 2, 1, 1, 0.5),
        (0, None, None, None, 2, 1, 1, 0.5),
    )


def test_leap_day_birthday_falls_on_1_march_in_non_leap_years(run):
    born_on_leap_day, born_after_incident = (
        person(Involvement="Subject", DateOfBirth=dob)
        for dob in ("2012-02-29", "2022-03-02")
    )
    risk = make_record("VAQuestions", SelfHarm="Yes", MoreVulnerable="yes")
    before_birthday = load(
        "a", "d1", born_on_leap_day, risk, risk, IncidentDate="2022-02-28"
    )
    on_birthday = load(
        "b", "d2", born_on_leap_day, born_after_incident, IncidentDate="2022-03-01"
    )
    assert run(cases.risk_by_age, before_birthday, on_birthday) == rows(
        ("va", 0, 1, 1, 0, 0), ("va", 10, 1, 0, 0, 0), ("va", None, 1, 0, 0, 0)
    )


def test_person_register_takes_latest_non_empty_value_per_field(run):
    old = load(
        "a", "d1", person("p", Forename="Zoe", Surname="Young"), person("p"), person("")
    )
    new = load(
        "b",
        "d2",
        person("p", Forename="Ann", Surname=""),
        at=utc_datetime(2),
        source="vc",
    )
    assert run(cases.person_register, old, new) == rows(
        ("p", "Ann", "Young", None, None, 3, 1, 1, 1, utc_datetime(1), utc_datetime(2))
    )


def test_repeat_window_includes_day_90_and_excludes_day_91(run):
    dates = {"a": date(2024, 1, 1), "b": date(2024, 3, 31), "c": date(2024, 6, 30)}
    dates["d"] = dates["c"]
    loads = [
        load(doc_id, doc_id, person("p"), IncidentDate=str(day))
        for doc_id, day in dates.items()
    ]
    assert run(cases.repeat_involvements, *loads) == rows(
        ("p", "va", "a", dates["a"], False, 1, None, 0),
        ("p", "va", "b", dates["b"], False, 2, 90, 1),
        ("p", "va", "c", dates["c"], False, 3, 91, 0),
        ("p", "va", "d", dates["d"], False, 4, 0, 1),
    )


def test_repeat_locations_ignore_postcode_spaces_and_case(run):
    raw, normalised, unrelated = (
        make_record("Location", Postcode=code) for code in ("ab1 2cd", "AB12CD", "Z")
    )
    first = load(
        "a",
        "d",
        raw,
        unrelated,
        unrelated,
        person("p"),
        person(""),
        IncidentDate="2024-01-05",
    )
    second = load("b", "d", normalised, person("p"), person("q"), source="vc")
    assert run(cases.repeat_locations, first, second) == rows(
        ("AB12CD", "", 2, 2, 2, date(2024, 1, 5), date(2024, 1, 5))
    )


def test_merged_reports_are_grouped_transitively_within_source(run):
    def make_merged_load(doc_id, *merged_ids, **lineage):
        return load(
            doc_id + merged_ids[0],
            doc_id,
            make_record("mergedReportIDs", _=merged_ids),
            **lineage,
        )

    loads = (
        make_merged_load("c", "b", "", "c"),
        make_merged_load("b", "a"),
        make_merged_load("c", "x", source="vc"),
    )
    assert run(
        cases.merged_report_groups, *loads, make_merged_load("alone", "alone")
    ) == rows(
        ("va", "a", "a", 3, False),
        ("va", "b", "a", 3, True),
        ("va", "c", "a", 3, True),
        ("vc", "c", "c", 2, True),
        ("vc", "x", "c", 2, False),
    )


def test_person_networks_connect_people_through_shared_reports(run):
    loads = [
        load(person_refs, person_refs, *map(person, person_refs))
        for person_refs in ("qpp", "qr", "z")
    ]
    assert run(cases.person_networks, *loads) == rows(
        ("p", "p", 3, 2, 1),
        ("q", "p", 3, 2, 2),
        ("r", "p", 3, 2, 1),
        ("z", "z", 1, 1, 0),
    )


def test_missing_parent_record_orphans_descendants(run):
    records, leaves = load(
        "a", "d", person(F=["x", ""]), make_record("Lost", make_record("Below", F="x"))
    )
    incomplete = [row for row in records if row["field"] != "Lost"], leaves
    assert run(quality.record_ancestry, incomplete, incomplete) == rows(
        ("a", 1, True, 0, "CompoundRecord", None),
        ("a", 2, True, 1, "CompoundRecord/Person", 2),
        ("a", 3, True, 2, "CompoundRecord/Person/Details", 2),
        ("a", 5, False, None, None, None),
    )
    assert run(quality.subtree_totals, incomplete, incomplete) == rows(
        ("a", 1, 2, 2, 0, 2, 1),
        ("a", 2, 1, 1, 0, 2, 1),
        ("a", 3, 0, 0, 2, 2, 1),
        ("a", 5, 0, 0, 1, 1, 1),
    )


def test_repair_deduplicates_rows_and_quarantines_incomplete_loads(run):
    complete, (records, leaves) = load("a", "d1", F="x"), load(
        "b", "d2", make_record("Child", F="x")
    )
    loads = (
        complete,
        complete,
        (records[1:], leaves),
        load("c", "d3"),
        load("e", "d4", run="stopped"),
    )
    assert run(loading.repair_core_tables, *loads) == rows(
        ("xml_record", "r1", "va", 4, 1, 1, 2),
        ("xml_attribute", "r1", "va", 3, 1, 1, 1),
        ("xml_record", "stopped", "va", 1, 0, 1, 0),
    )
