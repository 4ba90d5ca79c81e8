"""Recover from failed runs: replay quarantined forms and repair corrupted tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators.audit import find_incomplete_loads, summarize_loads
from formleaf.operators.copies import without_copies
from formleaf.operators.parse import filter_parseable
from formleaf.operators.shred import Run, shred
from formleaf.operators.skew import sum_by_key, top_row_per_key, materialize_for_join
from formleaf.plans.load import load_documents
from formleaf.schemas import LEAVES, RECORDS, RUN_KEY, SOURCE_ROW_KEY
from formleaf.sources.stores import CoreStore
from formleaf.workspace import run_concurrently, pin


def replay_quarantine(
    errors: DataFrame,
    records: DataFrame,
    payloads: DataFrame,
    store: CoreStore,
    run: Run | None = None,
) -> DataFrame:
    """Load the quarantined keys whose source row now parses into ``store`` as a new run.

    Only payloads for unresolved keys are parsed, and the error rows are left unchanged. Returns
    each quarantined key with its ``status``: ``already_loaded`` by a later run, ``not_resent``,
    ``recovered`` or ``still_failing``. Errors with a null key cannot be traced and are excluded.
    """
    run = run or Run()
    failures = (
        errors.where(F.isnotnull("source_record_key"))
        .groupBy(SOURCE_ROW_KEY)
        .agg(
            F.count("*").alias("error_rows"), F.max("processed_utc").alias("last_error")
        )
    )
    last_loads = records.groupBy(SOURCE_ROW_KEY).agg(
        F.max("ingest_ts").alias("last_load")
    )
    resent_keys = payloads.select(
        *SOURCE_ROW_KEY, F.lit(True).alias("resent")
    ).distinct()
    initial_status = F.when(
        F.col("last_load") > F.col("last_error"), "already_loaded"
    ).when(F.isnull("resent"), "not_resent")
    statuses = pin(
        failures.join(last_loads, SOURCE_ROW_KEY, "left")
        .join(resent_keys, SOURCE_ROW_KEY, "left")
        .select(*failures.columns, initial_status.alias("status"))
    )
    retry_keys = materialize_for_join(
        statuses.where(F.isnull("status")).select(SOURCE_ROW_KEY)
    )
    retried = shred(payloads.join(retry_keys, SOURCE_ROW_KEY, "left_semi"))
    latest_documents = top_row_per_key(
        filter_parseable(retried), SOURCE_ROW_KEY, ["submitted_at", "content_hash"]
    )
    load_documents(store, latest_documents, run)

    run_tables = store.tables(run.run_id)
    recovered = summarize_loads(run_tables.records, run_tables.leaves).select(
        *SOURCE_ROW_KEY, "doc_id", "record_count", "leaf_count"
    )
    retry_status = F.when(F.isnull("doc_id"), "still_failing").otherwise("recovered")
    results = statuses.join(recovered, SOURCE_ROW_KEY, "left")
    return results.withColumn("status", F.coalesce("status", retry_status))


def repair_tables(records: DataFrame, leaves: DataFrame, folder: str) -> DataFrame:
    """Deduplicate both tables and write them to ``<folder>/clean`` and ``<folder>/quarantine``.

    All rows of an incomplete load are quarantined. The output must not exist yet, so the input
    cannot be overwritten. Returns the input, duplicate, quarantined and retained row counts per
    table, run and source.
    """
    spark = records.sparkSession
    inputs = {RECORDS: records, LEAVES: leaves}
    incomplete_loads = materialize_for_join(find_incomplete_loads(records, leaves))
    deduplicated = dict(
        zip(inputs, run_concurrently(spark, without_copies, inputs.values()))
    )
    outputs = {
        "clean": ("left_anti", "rows_kept"),
        "quarantine": ("left_semi", "rows_set_aside"),
    }

    def to_count_rows(df: DataFrame, table: str, metric: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"), *RUN_KEY, F.lit(1).alias(metric)
        )

    def write_output(target: tuple[str, str]) -> DataFrame:
        subdir, table = target
        (join_type, metric), df, path = (
            outputs[subdir],
            deduplicated[table],
            f"{folder}/{subdir}/{table}",
        )
        df.join(incomplete_loads, "doc_key", join_type).select(
            df.columns
        ).write.parquet(path)
        return to_count_rows(spark.read.schema(df.schema).parquet(path), table, metric)

    output_counts = run_concurrently(
        spark, write_output, [(subdir, table) for subdir in outputs for table in inputs]
    )
    keys = ["table_name", *RUN_KEY]
    input_counts = [to_count_rows(df, table, "rows_in") for table, df in inputs.items()]
    totals = sum_by_key(keys, *input_counts, *output_counts)
    duplicates_dropped = F.expr("rows_in - rows_set_aside - rows_kept").alias(
        "repeats_dropped"
    )
    return totals.select(
        *keys, "rows_in", duplicates_dropped, "rows_set_aside", "rows_kept"
    )
