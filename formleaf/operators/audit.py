"""Load audits: row counts, run health, parse failures and incomplete loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.functions.times import utc_period
from formleaf.operators.copies import partial_leaf_counts, partial_record_counts
from formleaf.operators.pivot import current_records
from formleaf.operators.skew import sum_by_key, skew_safe_join
from formleaf.schemas import DOCUMENT_KEY, NODE_KEY, RUN_KEY, SOURCE_ROW_KEY, CoreTables


def _indicator(condition: Column | bool, name: str) -> Column:
    return F.lit(condition).cast("long").alias(name)


def count_table_rows(
    tables: CoreTables, keys: Sequence[str] = tuple(RUN_KEY)
) -> DataFrame:
    """Count each table's rows, plus roots, documents and value characters, grouped by ``keys``."""
    is_root = F.isnull("parent_record_id")
    per_document = tables.records.groupBy(*keys, "doc_id").agg(
        F.count("*").alias("record_rows"),
        F.count_if(is_root).alias("root_rows"),
        _indicator(True, "document_count"),
    )
    value_chars = F.char_length("value").alias("value_chars")
    return sum_by_key(
        keys,
        per_document.drop("doc_id"),
        tables.leaves.select(*keys, _indicator(True, "attribute_rows"), value_chars),
        tables.errors.select(*keys, _indicator(True, "error_rows")),
    )


def summarize_loads(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return one row per load with its lineage and row counts, including duplicates."""
    loads = records.groupBy(
        "doc_key", "run_id", *SOURCE_ROW_KEY, "doc_id", "content_hash"
    ).agg(
        F.count_if(F.isnull("parent_record_id")).alias("root_count"),
        F.count("*").alias("record_count"),
    )
    leaf_counts = leaves.groupBy("doc_key").agg(F.count("*").alias("leaf_count"))
    return loads.join(leaf_counts, "doc_key", "left").fillna(0, ["leaf_count"])


def count_rows_per_source_key(tables: CoreTables) -> DataFrame:
    """Count the roots, records, leaves and errors stored for each source key."""
    loads = summarize_loads(tables.records, tables.leaves).select(
        *SOURCE_ROW_KEY,
        F.col("root_count").alias("root_rows"),
        F.col("record_count").alias("record_rows"),
        F.col("leaf_count").alias("attribute_rows"),
    )
    return sum_by_key(
        SOURCE_ROW_KEY,
        loads,
        tables.errors.select(*SOURCE_ROW_KEY, _indicator(True, "error_rows")),
    )


def load_outcomes(tables: CoreTables) -> DataFrame:
    """Return one row per stored load and one per error row, distinguished by ``parsed``."""
    loaded = summarize_loads(tables.records, tables.leaves).withColumn(
        "parsed", F.lit(True)
    )
    failed = tables.errors.select(
        "run_id", *SOURCE_ROW_KEY, F.lit(False).alias("parsed")
    )
    return loaded.unionByName(failed, allowMissingColumns=True).fillna(0)


def submission_outcomes(
    submissions: DataFrame, records: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Return each processed submission with its row counts and whether it was loaded."""
    count_cols = ["record_count", "leaf_count"]
    loads = summarize_loads(records, leaves).select("doc_key", "doc_id", *count_cols)
    outcomes = submissions.join(loads, "doc_key", "left").fillna(0, count_cols)
    return outcomes.withColumn("parsed", F.isnotnull("doc_id"))


def run_health(
    tables: CoreTables, runs: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Reconcile every run and source, including failed, incomplete, duplicated and idle runs."""
    loads = partial_record_counts(tables.records, ["doc_key", *RUN_KEY, "doc_id"])
    record_stats = loads.groupBy(RUN_KEY).agg(
        F.count_distinct("doc_key").alias("load_count"),
        F.count_distinct("doc_id").alias("documents_parsed"),
        F.sum("stored_rows").alias("record_rows"),
        F.sum(F.col("stored_rows") - F.col("record_count")).alias("repeated_rows"),
    )
    record_keys = (
        tables.records.select(NODE_KEY).distinct().withColumn("owned", F.lit(True))
    )
    leaf_counts = partial_leaf_counts(tables.leaves, [*NODE_KEY, *RUN_KEY]).join(
        record_keys, NODE_KEY, "left"
    )
    leaf_stats = leaf_counts.select(
        *RUN_KEY,
        F.col("stored_rows").alias("attribute_rows"),
        (F.col("stored_rows") - F.col("leaf_count")).alias("repeated_rows"),
        F.when(F.isnull("owned"), F.col("leaf_count")).alias("orphan_leaves"),
    )
    error_stats = tables.errors.select(*RUN_KEY, _indicator(True, "documents_errored"))
    expected_keys = runs.select(
        "run_id", F.explode(F.lit(list(sources))).alias("source_table")
    )
    totals = sum_by_key(RUN_KEY, record_stats, leaf_stats, error_stats, expected_keys)

    nothing_loaded = F.col("record_rows") + F.col("attribute_rows") == 0
    status = (
        F.when(nothing_loaded & (F.col("documents_errored") == 0), "idle")
        .when(nothing_loaded, "all_failed")
        .when(
            (F.col("orphan_leaves") > 0) | (F.col("attribute_rows") == 0), "incomplete"
        )
        .when(F.col("repeated_rows") > 0, "doubled")
        .otherwise("ok")
    )
    return totals.join(runs, "run_id", "left").select(
        *RUN_KEY,
        "started_at",
        "load_count",
        "documents_parsed",
        "record_rows",
        "attribute_rows",
        "documents_errored",
        "repeated_rows",
        "orphan_leaves",
        status.alias("status"),
    )


def parse_error_summary(errors: DataFrame) -> DataFrame:
    """Summarize failures by source, UTC week and reason, counting keys that failed in prior weeks."""
    group_cols = ["source_table", "week_start", "reason"]
    failures = errors.withColumns(
        {
            "week_start": utc_period(F.col("processed_utc"), "week"),
            "reason": F.substring_index("error_message", ":", 1),
        }
    )
    first_weeks = failures.groupBy(SOURCE_ROW_KEY).agg(
        F.min("week_start").alias("first_week")
    )
    attempts = failures.groupBy(*group_cols, "run_id", "source_record_key").count()
    recurring_key = F.when(
        F.col("first_week") < F.col("week_start"), F.col("source_record_key")
    )
    return (
        skew_safe_join(attempts, first_weeks, SOURCE_ROW_KEY)
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("error_rows"),
            F.count_distinct("run_id").alias("run_count"),
            F.count_distinct("source_record_key").alias("key_count"),
            F.count_distinct(recurring_key).alias("returning_keys"),
        )
    )


def find_record_id_collisions(records: DataFrame) -> DataFrame:
    """Find ids shared by multiple current records, which mix up values in views joined on id."""
    id_counts = (
        current_records(records).groupBy("record_id", *DOCUMENT_KEY, "field").count()
    )
    # Most ids are unique. Filtering them out first keeps the three distinct counts cheap.
    duplicate_ids = (
        id_counts.groupBy("record_id")
        .agg(F.sum("count").alias("record_count"))
        .where("record_count > 1")
    )
    collisions = (
        skew_safe_join(id_counts, duplicate_ids, ["record_id"])
        .groupBy("record_id")
        .agg(
            F.sum("count").alias("record_count"),
            F.count_distinct(*DOCUMENT_KEY).alias("document_count"),
            F.count_distinct("source_table").alias("source_count"),
            F.count_distinct(F.struct("field")).alias("field_count"),
        )
    )
    scope = (
        F.when(F.col("source_count") > 1, "across_sources")
        .when(F.col("document_count") > 1, "across_documents")
        .otherwise("within_document")
    )
    return collisions.withColumn("scope", scope)


def find_incomplete_loads(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the ``doc_key`` of every partially written load.

    A load is incomplete if a leaf or record references a missing record, or if its run wrote
    records but no leaves at all.
    """
    parent_refs = records.where(F.isnotnull("parent_node_seq")).select(
        "doc_key", F.col("parent_node_seq").alias("node_seq")
    )
    node_counts = sum_by_key(
        NODE_KEY,
        records.select(*NODE_KEY, _indicator(True, "rows")),
        parent_refs,
        leaves.select(NODE_KEY),
    )
    runs_with_leaves = leaves.select("run_id").distinct()
    load_runs = records.select("doc_key", "run_id").distinct()
    interrupted_loads = skew_safe_join(
        load_runs, runs_with_leaves, ["run_id"], "left_anti"
    )
    return (
        node_counts.where("rows = 0")
        .select("doc_key")
        .union(interrupted_loads.select("doc_key"))
        .distinct()
    )
