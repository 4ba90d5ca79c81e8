"""Publish the validation and reporting views to the catalog."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formleaf.functions.quoting import quote_qualified_name, identifier
from formleaf.operators.reports import REPORTS, Report, linked_by_id_sql
from formleaf.operators.validation import LEDGER_VIEWS, VALIDATION_VIEWS
from formleaf.schemas import ERRORS, LEAVES, RECORDS, RUN_EVENTS
from formleaf.sources import filesystem
from formleaf.sources.ledger import FINISHED, RUNS_SQL
from formleaf.sources.stores import CoreStore, create_schema, open_store
from formleaf.workspace import run_concurrently

_log = logging.getLogger(__name__)

VIEW_PREFIX = "vw_"

# The ledger bounds the number of hidden runs, so they can always be broadcast.
_VISIBLE_ROWS_SQL = f"""
    SELECT /*+ BROADCAST(hidden) */ * FROM {{table}}
    ANTI JOIN (SELECT run_id FROM runs WHERE state != '{FINISHED}') AS hidden USING (run_id)"""


@dataclass(frozen=True)
class ViewSchemas:
    """The validation and reporting schema names, and the base location used to create them."""

    validation: str = "validation"
    reporting: str = "reporting"
    location: str | None = None


DEFAULT_SCHEMAS = ViewSchemas()


@dataclass(frozen=True)
class View:
    """A published view."""

    layer: str
    schema: str
    name: str
    text: str

    @property
    def sql_name(self) -> str:
        """The quoted, schema-qualified name of the view."""
        return (
            f"{quote_qualified_name(self.schema)}.{identifier(VIEW_PREFIX + self.name)}"
        )


def _resolve_relation(spark: SparkSession, location: str) -> str:
    return (
        filesystem.sql_relation(spark, location)
        if "/" in location
        else quote_qualified_name(location)
    )


def _warn_on_missing_sources(records: DataFrame, reports: Sequence[Report]) -> None:
    def check_source(source: str) -> None:
        if records.where(F.col("source_table") == source).isEmpty():
            empty_reports = [
                report.name
                for report in reports
                if report.anchor.get("source_table") == source
            ]
            _log.warning(
                "No record has the source %r, so these are empty: %s",
                source,
                empty_reports,
            )

    sources = {report.anchor.get("source_table") for report in reports} - {None}
    run_concurrently(records.sparkSession, check_source, sources)


def _build_views(
    schemas: ViewSchemas,
    validation_views: Mapping[str, str],
    reports: Sequence[Report],
    **relations: str,
) -> list[View]:
    records = relations["records"]
    leaves = relations["leaves"]
    return [
        View("validation", schemas.validation, name, template.format(**relations))
        for name, template in validation_views.items()
    ] + [
        View(
            "reporting",
            schemas.reporting,
            report.name,
            linked_by_id_sql(report, records, leaves),
        )
        for report in reports
    ]


def _create(spark: SparkSession, schemas: ViewSchemas, views: Sequence[View]) -> None:
    for schema in (schemas.validation, schemas.reporting):
        create_schema(
            spark, schema, schemas.location and f"{schemas.location}/{schema}"
        )
    statements = [
        f"CREATE OR REPLACE VIEW {view.sql_name} AS {view.text}" for view in views
    ]
    run_concurrently(spark, spark.sql, statements)


def publish_views(
    spark: SparkSession,
    records: str,
    leaves: str,
    errors: str,
    schemas: ViewSchemas = DEFAULT_SCHEMAS,
    reports: Sequence[Report] = REPORTS,
) -> list[View]:
    """Create or replace the eleven views over three tables, each a catalog name or a Parquet path.

    Tables with the standard names in the same folder or schema are published as a store. A warning
    is logged for each source that a report references but that has no stored records.
    """
    prefix = records.removesuffix(RECORDS)
    if prefix.endswith(("/", ".")) and (leaves, errors) == (
        prefix + LEAVES,
        prefix + ERRORS,
    ):
        store = open_store(spark, prefix.removesuffix("."))
        return publish_store(store, schemas, reports, VALIDATION_VIEWS)
    locations = {"records": records, "leaves": leaves, "errors": errors}
    relations = {
        name: _resolve_relation(spark, location) for name, location in locations.items()
    }
    views = _build_views(schemas, VALIDATION_VIEWS, reports, **relations)
    _create(spark, schemas, views)
    _warn_on_missing_sources(
        spark.sql(f"SELECT source_table FROM {relations['records']}"), reports
    )
    return views


def publish_store(
    store: CoreStore,
    schemas: ViewSchemas = DEFAULT_SCHEMAS,
    reports: Sequence[Report] = REPORTS,
    validation_views: Mapping[str, str] = VALIDATION_VIEWS | LEDGER_VIEWS,
) -> list[View]:
    """Create or replace the views of :func:`publish_views`, plus the run ledger views.

    The views filter out hidden runs at query time, so they reflect later loads and withdrawals
    without being republished. An empty ledger is created if the store does not have one yet.
    """
    spark = store.spark
    if not (events := store.ledger.events()).inputFiles():
        store.append(RUN_EVENTS, events.limit(0))
    runs_sql = RUNS_SQL.format(events=_resolve_relation(spark, store.place(RUN_EVENTS)))
    visible_ctes = {
        f"visible_{table}": _VISIBLE_ROWS_SQL.format(
            table=_resolve_relation(spark, store.place(table))
        )
        for table in (RECORDS, LEAVES, ERRORS)
    }

    def add_ctes(view: View) -> View:
        cte_sql = "".join(
            f", {name} AS ({visible_ctes[name]})"
            for name in visible_ctes
            if name in view.text
        )
        return replace(
            view, text=f"WITH runs AS ({runs_sql}){cte_sql} SELECT * FROM ({view.text})"
        )

    relations = dict(zip(("records", "leaves", "errors"), visible_ctes), runs="runs")
    views = _build_views(schemas, validation_views, reports, **relations)
    views = list(map(add_ctes, views))
    _create(spark, schemas, views)
    _warn_on_missing_sources(store.read(RECORDS), reports)
    return views


def read_views(spark: SparkSession, views: Sequence[View]) -> dict[str, DataFrame]:
    """Read published views from the catalog and return them keyed by view name."""
    dfs = run_concurrently(spark, spark.table, [view.sql_name for view in views])
    return {view.name: df for view, df in zip(views, dfs)}


def describe_views(spark: SparkSession, views: Sequence[View]) -> DataFrame:
    """Return the column names and row count of each published view."""
    view_dfs = read_views(spark, views)
    summaries = [
        view_dfs[view.name].select(
            F.lit(VIEW_PREFIX + view.name).alias("view_name"),
            F.lit(view.layer).alias("layer"),
            F.lit(",".join(view_dfs[view.name].columns)).alias("column_names"),
            F.count("*").alias("row_count"),
        )
        for view in views
    ]
    return reduce(DataFrame.unionByName, summaries)
