"""Extract the people named in current reports and build their register and contact networks."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.functions.values import null_if_empty
from formleaf.operators import reports
from formleaf.operators.components import connected_components
from formleaf.operators.contacts import direct_contacts
from formleaf.operators.pivot import PivotColumn, filter_to_pivot_fields, pivot_current
from formleaf.operators.reports import PERSON, PERSON_FIELDS, ROLE_FIELDS
from formleaf.operators.skew import skew_safe_join
from formleaf.workspace import pin

INCIDENT_KEY = ["source_table", "incident_id"]
MENTION_KEY = [*INCIDENT_KEY, "node_seq"]
PERSON_ATTRIBUTES = ["forename", "surname", "date_of_birth", "sex"]


def _build_pivot_columns(fields: Mapping[str, str]) -> list[PivotColumn]:
    return [PivotColumn(name, field, depth=1) for name, field in fields.items()]


def current_people(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return one row per person in each report's latest load, with their attributes and role."""
    fields = {**PERSON_FIELDS, **ROLE_FIELDS}
    people = pivot_current(
        records, leaves, F.col("field") == PERSON, _build_pivot_columns(fields)
    )
    renamed = people.withColumnsRenamed(
        {"doc_id": "incident_id", "record_id": "person_record_id"}
    )
    return renamed.select(*MENTION_KEY, "person_record_id", *fields, "ingest_ts")


def identified_people(
    records: DataFrame, leaves: DataFrame, fields: Mapping[str, str] = PERSON_FIELDS
) -> DataFrame:
    """Return the current people who have an id, reading only the leaves needed for ``fields``."""
    people = current_people(
        records, filter_to_pivot_fields(leaves, _build_pivot_columns(fields))
    )
    return people.where(F.col("person_id") != "").select(
        *MENTION_KEY, *fields, "ingest_ts"
    )


def find_value_leaks(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the fields where the id-linked person views differ from the person's own values."""
    person_report = reports.Report("person", {"field": PERSON}, PERSON_FIELDS, depth=1)
    build_sql = partial(reports.answers_by_id_sql, person_report)
    view_values = reports.run_sql_on_dataframes(build_sql, records, leaves).select(
        F.col("linked_id").alias("person_record_id"),
        F.struct(*PERSON_FIELDS).alias("shown"),
    )
    stack_args = [
        arg
        for name, field in PERSON_FIELDS.items()
        for arg in (F.lit(field), F.col(name), F.col("shown")[name])
    ]
    compared = skew_safe_join(
        current_people(records, leaves), view_values, ["person_record_id"], "left"
    ).select(
        *MENTION_KEY,
        "person_record_id",
        F.stack(F.lit(len(PERSON_FIELDS)), *stack_args).alias(
            "field", "own_value", "view_value"
        ),
    )
    mismatches = compared.where("own_value IS DISTINCT FROM view_value")
    return mismatches.select(
        *MENTION_KEY, "field", "person_record_id", "own_value", "view_value"
    )


def build_person_register(
    records: DataFrame, leaves: DataFrame, sources: tuple[str, ...] = ("va", "vc")
) -> DataFrame:
    """Return one row per person id, with the latest non-empty attributes and report counts."""

    def get_latest_non_empty(name: str) -> Column:
        return F.max(F.when(F.col(name) != "", F.struct("ingest_ts", name)))[
            name
        ].alias(name)

    def count_incidents(source: str) -> Column:
        source_incident_id = F.when(
            F.col("source_table") == source, F.col("incident_id")
        )
        return F.count_distinct(source_incident_id).alias(f"{source}_incidents")

    return (
        identified_people(records, leaves)
        .groupBy("person_id")
        .agg(
            *map(get_latest_non_empty, PERSON_ATTRIBUTES),
            F.count("*").alias("mention_count"),
            *map(count_incidents, sources),
            F.count_distinct(null_if_empty(F.col("surname"))).alias("surname_variants"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )


def find_person_networks(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Group people into connected components, where sharing a report links two people."""
    people = identified_people(
        records, leaves, {"person_id": PERSON_FIELDS["person_id"]}
    )
    incident = F.to_json(F.array(*INCIDENT_KEY)).alias("incident")
    mentions = pin(people.select("person_id", incident).distinct())
    # Link each person to the incident's minimum person id, which needs only one edge per person.
    hubs = mentions.groupBy("incident").agg(F.min("person_id").alias("other"))
    edges = skew_safe_join(mentions, hubs, ["incident"]).withColumnRenamed(
        "person_id", "one"
    )
    components = connected_components(edges).withColumnRenamed("node", "person_id")
    incidents_per_hub = hubs.groupBy(F.col("other").alias("person_id")).count()
    members = pin(
        direct_contacts(mentions)
        .join(components, "person_id", "left")
        .join(incidents_per_hub, "person_id", "left")
        .withColumn("network_id", F.coalesce("component", "person_id"))
    )
    networks = members.groupBy("network_id").agg(
        F.count("*").alias("network_size"), F.sum("count").alias("network_incidents")
    )
    return skew_safe_join(members, networks, ["network_id"]).select(
        "person_id", *networks.columns, "direct_contacts"
    )
