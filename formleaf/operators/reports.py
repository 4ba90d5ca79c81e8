"""Declarative definitions of the reporting views, and two modes of evaluating them.

*Linked by id* is the established semantics of the views: all loads are included and rows join on
``record_id`` alone, so id collisions mix values. It is written as SQL so that the same query can
be published to a catalog. *Current* returns the same columns for each document's latest load,
joined by position in the document. To expose another field, add one line to a definition.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.functions.quoting import identifier, literal
from formleaf.operators.pivot import DEPTHS, PivotColumn, pivot_current
from formleaf.operators.skew import skew_safe_join, bloom_prefilter
from formleaf.schemas import DOCUMENT_KEY
from formleaf.workspace import pin


@dataclass(frozen=True)
class Report:
    """Definition of a view that pivots the leaves of one kind of record, the *anchor*.

    Attributes:
        name: The view name.
        anchor: Equality filters that select the anchor records, as column name to value.
        fields: Mapping of output column to leaf field. Values are aggregated with ``max``.
        depth: 0 to read the anchor's own leaves, 1 to read those of its direct child records.
        id_column: Output column for the anchor's record id, or None to omit it.
        pooled_on: If set, aggregate to one row per document and drop rows where this column is null.
    """

    name: str
    anchor: Mapping[str, str]
    fields: Mapping[str, str]
    depth: int = 0
    id_column: str | None = None
    pooled_on: str | None = None

    def __post_init__(self):
        if self.depth not in DEPTHS:
            raise ValueError(f"The depth of a report must be one of {DEPTHS}.")

    @property
    def columns(self) -> list[str]:
        """The output columns in order. Views that span all sources include ``source_table``."""
        return [
            *([self.id_column] if self.id_column else []),
            "incident_id",
            *self.fields,
            *([] if "source_table" in self.anchor else ["source_table"]),
            *(["ingest_ts"] if self.pooled_on else []),
        ]

    @property
    def anchor_sql(self) -> str:
        """The SQL predicate that selects the anchor records."""
        return " AND ".join(
            f"{identifier(c)} = {literal(v)}" for c, v in self.anchor.items()
        )


# Mappings of report column to form field.
INCIDENT_FIELDS = {
    "incident_date": "IncidentDate",
    "storm_urn": "StormURN",
    "force": "IncidentForce",
}
VA_INCIDENT_FIELDS = {
    **INCIDENT_FIELDS,
    "primary_officer_flag": "PrimaryOfficer",
    "entered_by": "EnteredBy",
}
PERSON_FIELDS = {
    "person_id": "ConnectPersonGroupRef",
    "forename": "Forename",
    "surname": "Surname",
    "date_of_birth": "DateOfBirth",
    "sex": "Sex",
}
VA_PERSON_FIELDS = {
    **PERSON_FIELDS,
    "ethnicity": "SelfDefinedEthnicity",
    "occupation": "Occupation",
    "nationality": "Nationality",
}
ROLE_FIELDS = {"person_id": "ConnectPersonGroupRef", "role": "Involvement"}
LOCATION_FIELDS = {
    "postcode": "Postcode",
    "premises_no": "PremisesNumber",
    "address_line1": "AddressLine1",
    "town": "Town",
    "dwelling_type": "DwellingType",
}
RISK_FIELDS = {
    "self_harm": "SelfHarm",
    "socially_isolated": "SociallyIsolated",
    "harm_type": "TypeOfHarm",
    "vulnerability_flag": "MoreVulnerable",
}

# The XML tag of a form section, and the field names of the sections used as report anchors.
SECTION_TAG = "CompoundRecord"
PERSON = "Person"
LOCATION = "Location"
QUESTIONNAIRE = "VAQuestions"


def _build_incident_report(source: str, fields: Mapping[str, str]) -> Report:
    anchor = {"tag": SECTION_TAG, "source_table": source}
    return Report(f"{source}_incident", anchor, fields, pooled_on="incident_date")


def _build_person_report(source: str, fields: Mapping[str, str]) -> Report:
    anchor = {"field": PERSON, "source_table": source}
    return Report(
        f"{source}_person", anchor, fields, depth=1, id_column="person_record_id"
    )


VA_INCIDENT = _build_incident_report("va", VA_INCIDENT_FIELDS)
VC_INCIDENT = _build_incident_report("vc", INCIDENT_FIELDS)
VA_PERSON = _build_person_report("va", VA_PERSON_FIELDS)
VC_PERSON = _build_person_report("vc", PERSON_FIELDS)
PERSON_ROLE = Report("person_role", {"field": PERSON}, ROLE_FIELDS, depth=1)
INCIDENT_LOCATION = Report(
    "incident_location",
    {"field": LOCATION},
    LOCATION_FIELDS,
    id_column="location_record_id",
)
RISK_ASSESSMENT = Report("risk_assessment", {"field": QUESTIONNAIRE}, RISK_FIELDS)

REPORTS = (
    VA_INCIDENT,
    VC_INCIDENT,
    VA_PERSON,
    VC_PERSON,
    PERSON_ROLE,
    INCIDENT_LOCATION,
    RISK_ASSESSMENT,
)


def remap_report_sources(
    source_mapping: Mapping[str, str], reports: Sequence[Report] = REPORTS
) -> list[Report]:
    """Return the reports with source names such as ``va`` replaced using ``source_mapping``."""

    def remap_source(report: Report) -> Report:
        if (source := report.anchor.get("source_table")) not in source_mapping:
            return report
        return replace(
            report, anchor={**report.anchor, "source_table": source_mapping[source]}
        )

    return list(map(remap_source, reports))


# Joining on the hash as well lets AQE split the partition of a hot id; see ``skew.skew_safe_join``.
_ID_JOIN_CONDITION = (
    "xxhash64(record_id) = xxhash64(linked_id) AND record_id = linked_id"
)


def _max_columns_sql(columns: Sequence[str]) -> str:
    return ", ".join(
        f"max({identifier(name)}) AS {identifier(name)}" for name in columns
    )


def answers_by_id_sql(report: Report, records: str, leaves: str) -> str:
    """Return SQL that pivots the report's field values to one row per anchor id (``linked_id``).

    Leaves are aggregated to one row per id before any join. Joining first would multiply all
    records with a duplicate id by all of that id's leaves. At depth 1, records are filtered to the
    children of anchors before they are joined to their values.
    """
    fields = report.fields
    pivot_exprs = ", ".join(
        f"max(value) FILTER (WHERE field = {literal(field)}) AS {identifier(name)}"
        for name, field in fields.items()
    )
    is_report_field = f"field IN ({', '.join(map(literal, fields.values()))})"
    projection_sql = f"SELECT record_id, field, if({is_report_field}, value, NULL) AS value FROM {leaves}"
    answers_sql = f"SELECT record_id AS linked_id, {pivot_exprs} FROM ({projection_sql}) GROUP BY record_id"
    if not report.depth:
        return answers_sql
    children_sql = f"""
        SELECT record_id, parent_record_id FROM {records}
        SEMI JOIN (SELECT DISTINCT record_id AS anchor_id FROM {records} WHERE {report.anchor_sql})
        ON xxhash64(parent_record_id) = xxhash64(anchor_id) AND parent_record_id = anchor_id"""
    return f"""
        SELECT parent_record_id AS linked_id, {_max_columns_sql(fields)}
        FROM ({children_sql}) JOIN ({answers_sql}) ON {_ID_JOIN_CONDITION}
        GROUP BY parent_record_id"""


def linked_by_id_sql(report: Report, records: str, leaves: str) -> str:
    """Return the SQL for a report over the two named relations, joining on ``record_id``."""
    source_columns = {"incident_id": "doc_id", report.id_column: "record_id"}
    select_list = ", ".join(
        f"{identifier(source_columns.get(name, name))} AS {identifier(name)}"
        for name in report.columns
    )
    if report.pooled_on:
        keys = "doc_id, source_table"
        predicate = f"{identifier(report.pooled_on)} IS NOT NULL"
    else:
        keys = "record_id, doc_id, source_table"
        predicate = "true"
    anchors_sql = f"""
        SELECT record_id, doc_id, source_table, ingest_ts FROM {records}
        WHERE {report.anchor_sql}"""
    answers_sql = answers_by_id_sql(report, records, leaves)
    return f"""
        SELECT {select_list} FROM (
            SELECT {keys}, {_max_columns_sql([*report.fields, "ingest_ts"])}
            FROM ({anchors_sql}) JOIN ({answers_sql}) ON {_ID_JOIN_CONDITION}
            GROUP BY {keys})
        WHERE {predicate}"""


def run_sql_on_dataframes(
    build_sql: Callable[[str, str], str], records: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Run the query from ``build_sql``, binding its two relation names to the given DataFrames."""
    # Escape braces in field names so that they are not parsed as placeholders.
    escaped_sql = (
        build_sql("\0records\0", "\0leaves\0").replace("{", "{{").replace("}", "}}")
    )
    template = re.sub("\0(records|leaves)\0", r"{\1}", escaped_sql)
    return records.sparkSession.sql(template, records=records, leaves=leaves)


def linked_by_id(report: Report, records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Evaluate a report over all loads, joining on ``record_id``."""
    return run_sql_on_dataframes(partial(linked_by_id_sql, report), records, leaves)


def _matches_any_anchor(reports: Sequence[Report]) -> Column:
    return F.expr(
        " OR ".join(f"({report.anchor_sql})" for report in reports) or "false"
    )


def _max_per_key(keys: Sequence[str], df: DataFrame) -> DataFrame:
    """Return one row per key, with the maximum of each non-key column, if there are any."""
    max_exprs = [
        F.expr(_max_columns_sql([name])) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*max_exprs) if max_exprs else df.distinct()


def build_id_linked_reports(
    reports: Sequence[Report], records: DataFrame, leaves: DataFrame
) -> dict[str, DataFrame]:
    """Return the result of :func:`linked_by_id` for several reports, keyed by report name.

    Leaves are scanned, pivoted and joined once for all reports, and the result is materialized.
    Records are scanned twice: for the depth-1 anchors, and for all records that need field values.
    Anchors are deduplicated before the joins, so individual reports do not have to do it.
    """
    fields = dict.fromkeys(
        field for report in reports for field in report.fields.values()
    )
    answer_columns = {field: f"answer_{index}" for index, field in enumerate(fields)}
    flat_reports, nested_reports = (
        [r for r in reports if r.depth == depth] for depth in DEPTHS
    )
    records = records.where(F.isnotnull("record_id"))
    keys = ["record_id", *DOCUMENT_KEY]

    def build_anchor_columns(depth: int) -> dict[str, Column]:
        """Return the document key, per-report anchor flags and, for pooled reports, load times."""
        columns = {name: F.col(name) for name in DOCUMENT_KEY}
        for index, report in enumerate(reports):
            if report.depth == depth:
                columns[f"anchor_{index}"] = is_anchor = F.expr(report.anchor_sql)
                if report.pooled_on:
                    columns[f"loaded_{index}"] = F.when(is_anchor, F.col("ingest_ts"))
        return columns

    field_position = F.array_position(
        F.lit(list(fields)).cast("array<string>"), F.col("field")
    )
    leaf_values = leaves.where(F.isnotnull("record_id")).withColumn(
        "place", field_position
    )
    leaf_values = leaf_values.selectExpr(
        "record_id", "place", "if(place > 0, value, NULL) AS value"
    )
    pivot_exprs = [
        F.expr(f"max(value) FILTER (WHERE place = {position}) AS {answer_column}")
        for position, answer_column in enumerate(answer_columns.values(), 1)
    ]
    answers = (
        leaf_values.groupBy("record_id")
        .agg(F.count("*").alias("leaves"), *pivot_exprs)
        .drop("leaves")
    )

    parent_columns = [
        column.alias(name) for name, column in build_anchor_columns(1).items()
    ]
    parents = records.where(_matches_any_anchor(nested_reports)).select(
        "record_id", *parent_columns
    )
    if nested_reports:
        parents = pin(_max_per_key(keys, parents))

    # A record may need its field values as an anchor, as the child of an anchor, or both.
    for_parent = F.col("for_parent")
    parent_id = F.col("parent_record_id")
    roles = records.withColumn("for_parent", F.explode(F.lit([False, True])))
    roles = roles.where(
        F.when(for_parent, F.isnotnull(parent_id)).otherwise(
            _matches_any_anchor(flat_reports)
        )
    )
    flat_columns = [
        F.when(~for_parent, column).alias(name)
        for name, column in build_anchor_columns(0).items()
    ]
    candidates = roles.select(
        "record_id", F.when(for_parent, parent_id).alias("parent_id"), *flat_columns
    )
    # Depth-0 anchor rows have a null parent_id, so the Bloom filter must also match null.
    null_parent = records.sparkSession.sql("SELECT string(NULL) AS parent_id")
    candidates = bloom_prefilter(
        candidates, null_parent.union(parents.select("record_id")), ["parent_id"]
    )
    candidates = _max_per_key([*keys, "parent_id"], candidates)
    joined_by_depth = {
        0: pin(skew_safe_join(candidates, answers.hint("merge"), ["record_id"]))
    }
    if nested_reports:
        child_columns = sorted(
            {
                answer_columns[field]
                for report in nested_reports
                for field in report.fields.values()
            }
        )
        by_parent = (
            joined_by_depth[0]
            .dropna(subset="parent_id")
            .groupBy(F.expr("parent_id AS record_id"))
        )
        child_answers = by_parent.agg(
            F.count("*").alias("children"), *(F.max(c).alias(c) for c in child_columns)
        )
        child_answers = child_answers.drop("children").hint("merge")
        joined_by_depth[1] = pin(skew_safe_join(parents, child_answers, ["record_id"]))

    def select_report(index: int, report: Report) -> DataFrame:
        df = joined_by_depth[report.depth].where(f"anchor_{index}")
        source_columns = {
            column: answer_columns[field] for column, field in report.fields.items()
        }
        if report.pooled_on:
            max_exprs = [
                F.max(c).alias(c)
                for c in sorted({*source_columns.values(), "ingest_ts"})
            ]
            df = df.withColumnRenamed(f"loaded_{index}", "ingest_ts")
            df = df.groupBy("doc_id", "source_table").agg(*max_exprs)
            df = df.where(
                F.isnotnull(source_columns.get(report.pooled_on, report.pooled_on))
            )
        source_columns |= {"incident_id": "doc_id", report.id_column: "record_id"}
        return df.select(
            [
                F.col(source_columns.get(name, name)).alias(name)
                for name in report.columns
            ]
        )

    return {
        report.name: select_report(index, report)
        for index, report in enumerate(reports)
    }


def _pivot_column_name(report: Report, column: str) -> str:
    return f"{column}_at_{report.depth}_of_{report.name}"


def pivot_for_reports(
    reports: Sequence[Report], records: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Pivot the current anchors of several reports in one pass; see :func:`extract_current_report`."""
    pivot_columns = [
        PivotColumn(_pivot_column_name(report, column), field, report.depth)
        for report in reports
        for column, field in report.fields.items()
    ]
    return pivot_current(records, leaves, _matches_any_anchor(reports), pivot_columns)


def extract_current_report(report: Report, pivoted: DataFrame) -> DataFrame:
    """Select one report's rows and columns from the result of :func:`pivot_for_reports`."""
    renames = {_pivot_column_name(report, column): column for column in report.fields}
    renames["doc_id"] = "incident_id"
    if report.id_column:
        renames["record_id"] = report.id_column
    anchors = pivoted.where(report.anchor_sql).where(f"leaves_at_{report.depth}")
    df = anchors.withColumnsRenamed(renames)
    if report.pooled_on:
        max_exprs = [F.max(name).alias(name) for name in [*report.fields, "ingest_ts"]]
        df = df.groupBy("source_table", "incident_id").agg(*max_exprs)
        df = df.where(F.isnotnull(report.pooled_on))
    return df.select(report.columns)


def current_report(report: Report, records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Evaluate a report over each document's latest load, joining by position in the document."""
    return extract_current_report(report, pivot_for_reports([report], records, leaves))
