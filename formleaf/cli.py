"""Load XML forms into tables, publish views over them, and run the ready-made jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from formleaf.functions.transport import TRANSPORTS
from formleaf.operators.reports import remap_report_sources
from formleaf.operators.shred import Run
from formleaf.plans import (
    current,
    dashboards,
    incremental,
    load,
    publish,
    reporting,
    runs,
)
from formleaf.plans.compaction import compact_store
from formleaf.queries import cases, forms, learning, loading, quality, views
from formleaf.schemas import ERRORS, LEAVES, RECORDS, RUN_KEY
from formleaf.session import LARGE_STATE_SETTINGS, build_session
from formleaf.sources.listing import MATCH_ALL_PREFIXES
from formleaf.sources.payloads import DEFAULT_LAYOUT, PayloadLayout, read_table
from formleaf.sources.stores import open_store
from formleaf.sources.xml_files import DEFAULT_SOURCE
from formleaf.streaming import base, ingest
from formleaf.workspace import pin_scope, staged


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`formleaf.queries` by name."""
    return {
        name: job
        for module in (forms, loading, views, quality, cases, learning)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_builtin_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    if args.output and "output" not in job_params:
        raise SystemExit(f"{args.job} writes no tables; use --save to keep its result.")
    if bool(args.cutoff) != ("cutoff" in job_params):
        raise SystemExit(
            f"{args.job} {'takes no' if args.cutoff else 'needs a'} --cutoff."
        )
    kwargs = {
        name: getattr(args, name)
        for name in ("output", "cutoff")
        if getattr(args, name)
    }
    with pin_scope():
        result_df = job(spark, args.data_dir, **kwargs)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(truncate=40)


def _init_run(args: argparse.Namespace) -> tuple[PayloadLayout, Run]:
    run = Run(args.run_id) if args.run_id else Run()
    print(f"Starting run {run.run_id}")
    return (
        PayloadLayout(args.key_column, args.payload_column, None, args.transport),
        run,
    )


def _print_report(report: load.LoadReport) -> None:
    print(
        f"Run {report.run_id}: {report.loaded} loaded, {report.quarantined} quarantined"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    job = incremental.load_new_files if args.incremental else load.load_tables
    store = open_store(spark, args.store, args.format)
    _print_report(job(store, dict(args.source), *_init_run(args)))


def _dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    store, (layout, run) = open_store(spark, args.store, args.format), _init_run(args)
    reports = remap_report_sources({"va": args.va_source, "vc": args.vc_source})
    tables = dashboards.dashboard_tables(spark, args.folder, args.table_prefix)
    settings = run, layout, reports, args.incremental
    _print_report(
        dashboards.refresh_dashboards(store, dict(args.source), tables, *settings)
    )
    for table in tables.values():
        print(f"{table.read().count()} rows in {table.name}")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    file_options = args.source_name, args.prefix or MATCH_ALL_PREFIXES, args.recursive
    _, counts = load.export_folder(spark, args.folder, args.output, *file_options)
    print(
        f"{counts[RECORDS]} records, {counts[LEAVES]} leaves, {counts[ERRORS]} errors"
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    schemas = publish.ViewSchemas(args.validation_schema, args.reporting_schema)
    reports = remap_report_sources({"va": args.va_source, "vc": args.vc_source})
    for view in publish.publish_store(open_store(spark, args.store), schemas, reports):
        print(view.sql_name)


def _onboard(spark: SparkSession, args: argparse.Namespace) -> None:
    feed_df = read_table(spark, args.feed)
    store = open_store(spark, args.store)
    schemas = publish.ViewSchemas(args.validation_schema, args.reporting_schema)
    report_df = reporting.onboard_feed(feed_df, args.prefix, store, schemas)
    report_df.groupBy("report", "source_table").count().show(truncate=False)


def _materialize(spark: SparkSession, args: argparse.Namespace) -> None:
    materialized_df = dashboards.materialize(
        spark.table(args.view), args.table, args.location
    )
    print(f"{materialized_df.count()} rows in {args.table}")


def _refresh_locations(spark: SparkSession, args: argparse.Namespace) -> None:
    locations_df = current.refresh_locations(
        open_store(spark, args.store), args.output, args.view
    )
    print(f"{locations_df.count()} rows")


def _runs(spark: SparkSession, args: argparse.Namespace) -> None:
    runs_df = open_store(spark, args.store).ledger.runs()
    columns = (
        "run_id",
        "state",
        "opened_at",
        "finished_at",
        "reason",
        "inline_outer(manifest)",
    )
    summary_df = runs_df.selectExpr(*columns).drop("digest")
    summary_df.orderBy(summary_df["opened_at"].desc(), *RUN_KEY).show(
        args.lines, truncate=False
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    with staged(
        runs.verify_runs(open_store(spark, args.store), args.run_id or None)
    ) as status_df:
        status_df.groupBy("status").count().show()
        if not (changed_df := status_df.where("status = 'changed'")).isEmpty():
            changed_df.show(truncate=False)
            raise SystemExit("Some stored rows differ from their run's manifest.")


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"{runs.refresh_run_manifests(open_store(spark, args.store), args.run_id or None)} runs adopted"
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    store = open_store(spark, args.store)
    if args.preview:
        effects_df = runs.preview_withdrawal(store, args.run_id)
    else:
        effects_df = runs.withdraw_runs(store, args.run_id, args.reason)
    effects_df.groupBy("source_table", "effect").count().show()


def _reinstate(spark: SparkSession, args: argparse.Namespace) -> None:
    reinstated = runs.reinstate_runs(
        open_store(spark, args.store), args.run_id, args.reason
    )
    print(f"{len(reinstated)} runs reinstated")


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = runs.export_visible_rows(open_store(spark, args.store), args.output)
    print(f"{snapshot.records.count()} records in {args.output}")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    target = open_store(spark, args.target, args.format)
    copied_df = compact_store(open_store(spark, args.store), target)
    run_count, record_count = copied_df.selectExpr(
        "count(DISTINCT run_id)", "sum(record_rows)"
    ).first()
    print(f"{run_count} runs with {record_count or 0} records in {args.target}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    sink_args = (open_store(spark, args.store), args.checkpoint, args.interval)
    if args.folder:
        file_options = {
            "prefixes": args.prefix or MATCH_ALL_PREFIXES,
            "recursive": args.recursive,
        }
        query = ingest.ingest_folder(
            args.folder, *sink_args, args.source_name, **file_options
        )
    else:
        query = ingest.ingest_forms(
            base.stream_forms(spark, dict(args.source)), *sink_args
        )
    query.awaitTermination()


def _named_source(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not name or not location:
        raise argparse.ArgumentTypeError("write a source as NAME=TABLE or NAME=PATH")
    return name, location


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_SOURCE_ARG_OPTIONS = {
    "type": _named_source,
    "action": "append",
    "metavar": "NAME=PLACE",
}


def _add_load_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--source",
        required=True,
        help="a catalog table or Parquet path",
        **_SOURCE_ARG_OPTIONS,
    )
    sub.add_argument("--key-column", default=DEFAULT_LAYOUT.key_column)
    sub.add_argument("--payload-column", default=DEFAULT_LAYOUT.payload_column)
    sub.add_argument(
        "--transport", choices=TRANSPORTS, default=DEFAULT_LAYOUT.transport
    )
    sub.add_argument(
        "--format", default="parquet", help="the format of new catalog tables"
    )
    sub.add_argument("--run-id", help="give the id of a stopped run to finish it")
    sub.add_argument(
        "--incremental", action="store_true", help="skip handled files and forms"
    )


def _add_source_name_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--va-source", default="va", help="the name that va forms were loaded under"
    )
    sub.add_argument(
        "--vc-source", default="vc", help="the name that vc forms were loaded under"
    )


def _add_file_options(sub: argparse.ArgumentParser) -> None:
    prefix_help = "read only files that start so, as '2024-07/' or 'va_'"
    sub.add_argument("--prefix", action="append", help=prefix_help)
    sub.add_argument(
        "--recursive", action="store_true", help="read all subfolders as well"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formleaf", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable | None, summary: str, **positionals: str
    ):
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        for arg_name, help_text in positionals.items():
            sub.add_argument(arg_name, help=help_text)
        return sub

    store_help = "the core tables: a folder (anything with a slash) or a catalog schema"
    add_command("list", None, "List the ready-made jobs.")

    sub = add_command(
        "run", _run_job, "Run a ready-made job and show or save its result."
    )
    sub.add_argument(
        "job", choices=get_builtin_jobs(), metavar="job", help="a name from 'list'"
    )
    sub.add_argument(
        "data_dir", help="a folder that holds each table as <name>.parquet"
    )
    sub.add_argument("--output", help="where a job that writes tables keeps them")
    sub.add_argument(
        "--cutoff", type=_moment, help="archive or erase up to this day or time (UTC)"
    )
    sub.add_argument("--save", help="write the result to this new Parquet folder")

    _add_load_options(
        add_command(
            "load", _load, "Shred form tables into the store.", store=store_help
        )
    )

    summary = "Load form tables, then replace the seven dashboard tables."
    sub = add_command(
        "dashboards",
        _dashboards,
        summary,
        store=store_help,
        folder="where those tables lie",
    )
    _add_load_options(sub)
    _add_source_name_options(sub)
    sub.add_argument(
        "--table-prefix", default=dashboards.TABLE_PREFIX, help="may name a schema"
    )

    summary = "Shred a folder of XML files into Parquet, replacing earlier output."
    sub = add_command(
        "export", _export, summary, folder="the XML files", output="the target folder"
    )
    sub.add_argument("--source-name", default=DEFAULT_SOURCE)
    _add_file_options(sub)

    sub = add_command(
        "publish", _publish, "Create or replace the views.", store=store_help
    )
    sub.add_argument("--validation-schema", default=publish.DEFAULT_SCHEMAS.validation)
    sub.add_argument("--reporting-schema", default=publish.DEFAULT_SCHEMAS.reporting)
    _add_source_name_options(sub)

    summary = "Load an encoded feed under new source names and publish views for them."
    feed_help = (
        "a catalog table or Parquet path whose rows name their source and transport"
    )
    sub = add_command(
        "onboard",
        _onboard,
        summary,
        store=store_help,
        feed=feed_help,
        prefix="such as 'partner.'",
    )
    sub.add_argument("--validation-schema", required=True)
    sub.add_argument("--reporting-schema", required=True)

    arg_help = {
        "view": "a published view",
        "table": "the table's name",
        "location": "its folder",
    }
    add_command(
        "materialize",
        _materialize,
        "Store a view as an external Parquet table.",
        **arg_help,
    )

    summary = "Bring the stored table of current locations up to date."
    sub = add_command(
        "refresh-locations",
        _refresh_locations,
        summary,
        store=store_help,
        output="a folder",
    )
    sub.add_argument("--view", help="a catalog view to keep over the table")

    sub = add_command(
        "runs", _runs, "List the runs in the ledger, newest first.", store=store_help
    )
    sub.add_argument("--lines", type=int, default=50, help="how many to show")

    sub = add_command(
        "verify", _verify, "Check stored rows against the manifests.", store=store_help
    )
    sub.add_argument("run_id", nargs="*", help="by default, all runs")

    sub = add_command(
        "adopt",
        _adopt,
        "Enter what other writers have stored or changed.",
        store=store_help,
    )
    sub.add_argument("run_id", nargs="*", help="by default, all runs")

    sub = add_command(
        "withdraw",
        _withdraw,
        "Hide faulty or abandoned runs from readers.",
        store=store_help,
    )
    sub.add_argument("run_id", nargs="+")
    sub.add_argument("--reason", help="kept in the ledger")
    sub.add_argument(
        "--preview", action="store_true", help="only show what it would do"
    )

    sub = add_command(
        "reinstate", _reinstate, "Undo the withdrawal of runs.", store=store_help
    )
    sub.add_argument("run_id", nargs="+")
    sub.add_argument("--reason", help="kept in the ledger")

    summary = "Copy the visible rows to a data folder, as the ready-made jobs read it."
    add_command(
        "snapshot",
        _snapshot,
        summary,
        store=store_help,
        output="a folder without those tables",
    )

    summary = "Copy the visible rows and the ledger to a new store with a partition for each run."
    sub = add_command(
        "compact",
        _compact,
        summary,
        store=store_help,
        target="an unused folder or schema",
    )
    sub.add_argument(
        "--format", default="parquet", help="the format of new catalog tables"
    )

    summary = "Shred forms or files as they arrive."
    sub = add_command(
        "stream",
        _stream,
        summary,
        store=store_help,
        checkpoint="where progress is kept",
    )
    source_group = sub.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="a growing Parquet folder of forms", **_SOURCE_ARG_OPTIONS
    )
    source_group.add_argument("--folder", help="a drop folder of XML files")
    sub.add_argument(
        "--source-name", default=DEFAULT_SOURCE, help="the source of dropped files"
    )
    _add_file_options(sub)
    sub.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session or a new one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_builtin_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    else:
        settings = LARGE_STATE_SETTINGS if args.command == "stream" else None
        args.action(
            SparkSession.getActiveSession() or build_session(settings=settings), args
        )
