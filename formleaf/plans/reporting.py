"""End-to-end pipelines that build reports from raw forms or the core tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formleaf.operators import mapping
from formleaf.operators.parse import ensure_parallelism
from formleaf.operators.reports import (
    REPORTS,
    Report,
    extract_current_report,
    remap_report_sources,
    pivot_for_reports,
)
from formleaf.operators.shred import Run
from formleaf.operators.skew import sum_by_key
from formleaf.plans.load import load, write_run
from formleaf.plans.publish import (
    DEFAULT_SCHEMAS,
    ViewSchemas,
    publish_store,
    read_views,
)
from formleaf.plans.runs import check_run_complete
from formleaf.plans.versions import newest_versions
from formleaf.schemas import LEAVES, RECORDS
from formleaf.sources.filesystem import create_empty_df
from formleaf.sources.payloads import decode_feed
from formleaf.sources.stores import CoreStore
from formleaf.sources.tables import replace_table
from formleaf.workspace import run_concurrently, staged


def load_and_publish_views(
    payloads: DataFrame,
    store: CoreStore,
    schemas: ViewSchemas = DEFAULT_SCHEMAS,
    run: Run | None = None,
    sources: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Load all payloads, reconcile row counts, publish the views and return the reports."""
    check_run_complete(store, load(store, payloads, run, sources=sources).run_id)
    views = publish_store(store, schemas)
    return read_views(
        store.spark, [view for view in views if view.layer == "reporting"]
    )


def _serialize_row(df: DataFrame) -> Column:
    """Serialize each row as a pipe-delimited string, excluding ``ingest_ts``."""
    values = [F.col(column).cast("string") for column in df.drop("ingest_ts").columns]
    return F.concat_ws("|", *(F.coalesce(v, F.lit("<null>")) for v in values)).alias(
        "row_text"
    )


def onboard_feed(
    feed: DataFrame,
    prefix: str,
    store: CoreStore,
    schemas: ViewSchemas = DEFAULT_SCHEMAS,
    run: Run | None = None,
) -> DataFrame:
    """Load an encoded feed under prefixed source names, and publish the views for those names.

    Returns the serialized report and run reconciliation rows for the new sources.
    """
    default_sources = {report.anchor.get("source_table") for report in REPORTS} - {None}
    source_map = {source: prefix + source for source in default_sources}
    reports = remap_report_sources(source_map)
    load(
        store,
        decode_feed(ensure_parallelism(feed), prefix),
        run,
        sources=sorted(source_map.values()),
    )
    views = publish_store(store, schemas, reports)
    report_sources = {
        report.name: report.anchor.get("source_table") for report in reports
    }
    output_views = [
        v
        for v in views
        if v.name in report_sources or v.name == "xml_run_reconciliation"
    ]

    def serialize_view(name: str, df: DataFrame) -> DataFrame:
        source = (
            F.lit(report_sources[name])
            if report_sources.get(name)
            else F.col("source_table")
        )
        label_cols = F.lit(name).alias("report"), source.alias("source_table")
        return df.where(source.isin(*source_map.values())).select(
            *label_cols, _serialize_row(df)
        )

    return reduce(
        DataFrame.union,
        starmap(serialize_view, read_views(store.spark, output_views).items()),
    )


def write_current_reports(
    records: DataFrame,
    leaves: DataFrame,
    output_dir: str,
    reports: Sequence[Report] = REPORTS,
) -> dict[str, DataFrame]:
    """Write each report for the current documents to ``<output_dir>/<name>``, reusing one pivot."""
    with staged(pivot_for_reports(reports, records, leaves)) as pivoted_df:

        def write_report(report: Report) -> tuple[str, DataFrame]:
            report_df = extract_current_report(report, pivoted_df)
            return report.name, replace_table(report_df, f"{output_dir}/{report.name}")

        return dict(run_concurrently(records.sparkSession, write_report, reports))


def load_and_write_current_reports(
    payloads: DataFrame, store: CoreStore, output_dir: str, run: Run | None = None
) -> dict[str, DataFrame]:
    """Load each document's latest version, quarantine all failures, and write the reports."""
    with newest_versions(payloads) as documents:
        write_run(store, documents, run or Run())
    return write_current_reports(store.read(RECORDS), store.read(LEAVES), output_dir)


def serialize_report_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports with different schemas as text rows, excluding ``ingest_ts``, to compare runs."""

    def serialize_report(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("report"), "incident_id", _serialize_row(df))

    return reduce(
        DataFrame.unionByName,
        [serialize_report(name, df) for name, df in reports.items()],
    )


def compare_report_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in two :func:`serialize_report_rows` results."""
    count_dfs = before.selectExpr("*", "1 AS rows_before"), after.selectExpr(
        "*", "1 AS rows_after"
    )
    return sum_by_key(before.columns, *count_dfs)


def _escape_folder_name(anchor_field: str) -> str:
    """Hex-escape everything except ASCII letters and digits to prevent path traversal."""
    escaped = [
        c if c.isascii() and c.isalnum() else f"-{ord(c):x}-" for c in anchor_field
    ]
    return "entity_" + "".join(escaped)


def write_entity_tables(
    records: DataFrame, leaves: DataFrame, field_map: DataFrame, output_dir: str
) -> DataFrame:
    """Write one wide table per entity in the field map, and return the written values unpivoted."""
    spark = records.sparkSession
    entities = mapping.read_entities(field_map)
    with staged(mapping.pivot_entities(entities, records, leaves)) as pivoted_df:

        def write_entity(entity: mapping.Entity) -> DataFrame:
            path = f"{output_dir}/{_escape_folder_name(entity.anchor_field)}"
            written_df = replace_table(
                mapping.build_wide_table(entity, pivoted_df), path
            )
            return mapping.unpivot_table(entity, written_df)

        unpivoted_dfs = run_concurrently(spark, write_entity, entities)
    return reduce(
        DataFrame.union,
        unpivoted_dfs,
        create_empty_df(spark, StructType.fromDDL(mapping.VALUE_SCHEMA)),
    )
