"""Dashboard metrics that combine a report's incident, locations, people and risk answers.

Each job pivots all the sections it needs in one pass, then aggregates within documents. Only
current loads are included, so the rows per document are bounded by the size of one form.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formleaf.functions.times import age_in_years
from formleaf.functions.values import remove_spaces_and_upper, parse_iso_date
from formleaf.operators import reports
from formleaf.operators.components import connected_components
from formleaf.operators.pivot import (
    PivotColumn,
    current_records,
    filter_to_pivot_fields,
    pivot_current,
)
from formleaf.operators.reports import LOCATION, PERSON, QUESTIONNAIRE, SECTION_TAG
from formleaf.operators.skew import (
    skew_safe_join,
    add_row_numbers,
    bloom_prefilter,
    assign_range_slices,
)
from formleaf.schemas import DOCUMENT_KEY, NODE_KEY
from formleaf.workspace import pin

SUBJECT_ROLE = "Subject"
MERGED_IDS_FIELD = "mergedReportIDs"
REPEAT_WINDOW_DAYS = 90

_INCIDENT_DATE = PivotColumn("date_text", reports.INCIDENT_FIELDS["incident_date"])
_FORCE = PivotColumn("force", reports.INCIDENT_FIELDS["force"])
_POSTCODE, _PREMISES, _TOWN = (
    PivotColumn(name, reports.LOCATION_FIELDS[name])
    for name in ("postcode", "premises_no", "town")
)
_PERSON_ID, _ROLE = (
    PivotColumn(name, field, depth=1) for name, field in reports.ROLE_FIELDS.items()
)
_DATE_OF_BIRTH = PivotColumn(
    "date_of_birth", reports.PERSON_FIELDS["date_of_birth"], depth=1
)

# "Yes" sorts after "No", so the maximum indicates whether any answer was "Yes".
_SELF_HARM, _ISOLATED, _VULNERABLE = (
    PivotColumn(name, reports.RISK_FIELDS[name], among=("No", "Yes"))
    for name in ("self_harm", "socially_isolated", "vulnerability_flag")
)


def _pivot_sections(
    records: DataFrame, leaves: DataFrame, pivot_cols: list[PivotColumn]
) -> DataFrame:
    is_anchor = (F.col("tag") == SECTION_TAG) | F.col("field").isin(
        PERSON, LOCATION, QUESTIONNAIRE
    )
    return pivot_current(records, leaves, is_anchor, pivot_cols)


def _is_section(section: str) -> Column:
    return F.col("field") == section


def _incident_value(pivot_col: PivotColumn) -> Column:
    return F.max(F.when(F.col("tag") == SECTION_TAG, F.col(pivot_col.name)))


def _any_yes_answer(pivot_col: PivotColumn) -> Column:
    return F.bool_or(F.when(_is_section(QUESTIONNAIRE), F.col(pivot_col.name) == "Yes"))


def build_incident_facts(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return one typed row per current report that has an incident date field."""
    sections = _pivot_sections(
        records, leaves, [_INCIDENT_DATE, _FORCE, _POSTCODE, _TOWN, _ROLE, _VULNERABLE]
    )
    is_person = _is_section(PERSON) & F.col("leaves_at_1")
    is_location = _is_section(LOCATION) & F.col("leaves_at_0")
    first_location = F.min(
        F.when(is_location, F.struct("node_seq", "postcode", "town"))
    )
    facts = sections.groupBy("source_table", F.col("doc_id").alias("incident_id")).agg(
        _incident_value(_INCIDENT_DATE).alias("incident_date"),
        _incident_value(_FORCE).alias("force"),
        first_location["postcode"].alias("postcode"),
        first_location["town"].alias("town"),
        F.count_if(is_person).alias("person_count"),
        F.count_if(is_person & (F.col("role") == SUBJECT_ROLE)).alias("subject_count"),
        _any_yes_answer(_VULNERABLE).alias("vulnerable"),
    )
    dated_facts = facts.where(F.isnotnull("incident_date"))
    return dated_facts.withColumn(
        "incident_date", parse_iso_date(F.col("incident_date"))
    )


def monthly_rollup(facts: DataFrame) -> DataFrame:
    """Roll up :func:`build_incident_facts` by source, force and month, with subtotals per level."""
    keys = ["source_table", "force", "month"]
    level = len(keys) - F.bit_count(F.grouping_id())
    totals = (
        facts.withColumn("month", F.trunc("incident_date", "month"))
        .rollup(keys)
        .agg(
            level.alias("level"),
            F.count("*").alias("incident_count"),
            F.sum("person_count").alias("person_count"),
            F.count_if("vulnerable").alias("vulnerable_count"),
            F.try_divide(F.count_if("vulnerable"), F.count("vulnerable")).alias(
                "vulnerable_share"
            ),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def risk_by_age(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Count subjects and their reports' risk answers by ten-year age band at the incident date."""
    risk_cols = {
        "self_harm_count": _SELF_HARM,
        "isolated_count": _ISOLATED,
        "vulnerable_count": _VULNERABLE,
    }
    pivot_cols = [_INCIDENT_DATE, _ROLE, _DATE_OF_BIRTH, *risk_cols.values()]
    report_window = Window.partitionBy(DOCUMENT_KEY)
    risk_flags = {
        name: _any_yes_answer(pivot_col).over(report_window)
        for name, pivot_col in risk_cols.items()
    }
    subjects = (
        _pivot_sections(records, filter_to_pivot_fields(leaves, pivot_cols), pivot_cols)
        .withColumns(
            {
                "date_text": _incident_value(_INCIDENT_DATE).over(report_window),
                **risk_flags,
            }
        )
        .where(
            _is_section(PERSON)
            & (F.col("role") == SUBJECT_ROLE)
            & F.isnotnull("date_text")
        )
    )
    parsed_dates = {
        "born": parse_iso_date(F.col("date_of_birth")),
        "day": parse_iso_date(F.col("date_text")),
    }
    age_band = (F.floor(age_in_years(F.col("born"), F.col("day")) / 10) * 10).cast(
        "int"
    )
    return (
        subjects.withColumns(parsed_dates)
        .groupBy("source_table", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("subject_count"),
            *[F.count_if(name).alias(name) for name in risk_cols],
        )
    )


def repeat_involvements(
    records: DataFrame, leaves: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Number each person's dated incidents, with days since the last and the prior 90-day count."""
    pivot_cols = [_INCIDENT_DATE, _PERSON_ID, _ROLE]
    date_text = _incident_value(_INCIDENT_DATE).over(Window.partitionBy(DOCUMENT_KEY))
    involvements = (
        _pivot_sections(records, filter_to_pivot_fields(leaves, pivot_cols), pivot_cols)
        .withColumn("incident_date", parse_iso_date(date_text))
        .where(
            _is_section(PERSON)
            & (F.col("person_id") != "")
            & F.isnotnull("incident_date")
        )
        .groupBy(
            "person_id",
            "source_table",
            F.col("doc_id").alias("incident_id"),
            "incident_date",
        )
        .agg(F.bool_or(F.col("role").eqNullSafe(SUBJECT_ROLE)).alias("as_subject"))
    )
    order_cols = ["incident_date", "source_table", "incident_id"]
    sliced = assign_range_slices(involvements, ["person_id"], order_cols, num_slices)

    # Pre-aggregate to one row per person and day so the lookback window stays small for hot keys.
    person_day_key = ["person_id", "incident_date"]
    day_window = Window.partitionBy("person_id").orderBy(F.unix_date("incident_date"))

    def count_prior_incidents(start_offset: int) -> Column:
        return F.sum("count").over(day_window.rangeBetween(start_offset, 0)) - F.col(
            "count"
        )

    daily_counts = sliced.groupBy(person_day_key).count()
    daily_counts = daily_counts.select(
        *person_day_key,
        count_prior_incidents(Window.unboundedPreceding).alias("earlier"),
        count_prior_incidents(-REPEAT_WINDOW_DAYS).alias("recent"),
        F.date_diff("incident_date", F.lag("incident_date").over(day_window)).alias(
            "gap"
        ),
    )
    position_in_day = F.col("position")
    return skew_safe_join(
        add_row_numbers(sliced, person_day_key, order_cols[1:]),
        daily_counts,
        person_day_key,
    ).select(
        *involvements.columns,
        (F.col("earlier") + position_in_day).alias("incident_no"),
        F.when(position_in_day == 1, F.col("gap"))
        .otherwise(0)
        .alias("days_since_previous"),
        (F.col("recent") + position_in_day - 1).alias(
            f"prior_{REPEAT_WINDOW_DAYS}_days"
        ),
    )


def find_repeat_locations(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Find addresses that appear on two or more reports, ignoring spaces and ASCII letter case."""
    pivot_cols = [_INCIDENT_DATE, _POSTCODE, _PREMISES, _PERSON_ID]
    address_key = ["postcode", "premises_no"]
    sections = pin(
        _pivot_sections(
            records, filter_to_pivot_fields(leaves, pivot_cols), pivot_cols
        ).select(
            *DOCUMENT_KEY, "tag", "field", *[pivot_col.name for pivot_col in pivot_cols]
        )
    )
    normalized_cols = [
        remove_spaces_and_upper(F.coalesce(name, F.lit(""))).alias(name)
        for name in address_key
    ]
    locations = sections.where(_is_section(LOCATION)).select(
        *DOCUMENT_KEY, *normalized_cols
    )
    report_addresses = locations.where("postcode != ''").distinct()
    incident_dates = (
        sections.where(F.isnotnull("date_text"))
        .groupBy(DOCUMENT_KEY)
        .agg(parse_iso_date(_incident_value(_INCIDENT_DATE)).alias("day"))
    )
    repeat_addresses = pin(
        report_addresses.join(incident_dates, DOCUMENT_KEY, "left")
        .groupBy(address_key)
        .agg(
            F.count("*").alias("incident_count"),
            F.count_distinct("source_table").alias("source_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .where("incident_count > 1")
    )
    people = sections.where(_is_section(PERSON) & (F.col("person_id") != "")).select(
        *DOCUMENT_KEY, "person_id"
    )
    person_counts = (
        skew_safe_join(report_addresses, repeat_addresses, address_key, "left_semi")
        .join(people, DOCUMENT_KEY)
        .groupBy(address_key)
        .agg(F.count_distinct("person_id").alias("person_count"))
    )
    with_person_counts = repeat_addresses.join(
        person_counts, address_key, "left"
    ).fillna(0, ["person_count"])
    return with_person_counts.select(
        *address_key,
        "incident_count",
        "source_count",
        "person_count",
        "first_date",
        "last_date",
    )


def group_merged_reports(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Group each source's directly or transitively merged reports into connected components."""
    merge_lists = current_records(records, _is_section(MERGED_IDS_FIELD))
    merge_lists = pin(
        merge_lists.select(*NODE_KEY, "source_table", F.col("doc_id").alias("one"))
    )
    candidate_leaves = bloom_prefilter(
        leaves.where(F.col("value") != ""), merge_lists, NODE_KEY
    )
    merged_ids = candidate_leaves.select(*NODE_KEY, F.col("value").alias("other"))
    members = connected_components(
        skew_safe_join(merged_ids, merge_lists, NODE_KEY), scope=["source_table"]
    )
    group_key = ["source_table", "component"]
    group_sizes = members.groupBy(group_key).agg(F.count("*").alias("group_size"))
    loaded_reports = records.select(
        "source_table", F.col("doc_id").alias("node"), F.lit(1).alias("found")
    )
    return (
        skew_safe_join(members, group_sizes, group_key)
        .join(loaded_reports.distinct(), ["source_table", "node"], "left")
        .select(
            "source_table",
            F.col("node").alias("report_id"),
            F.col("component").alias("group_id"),
            "group_size",
            F.isnotnull("found").alias("is_loaded"),
        )
    )
