"""Derive each document's load, version and change history from the append-only tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators.copies import partial_leaf_counts, without_copies
from formleaf.operators.skew import skew_safe_join, add_row_numbers, assign_range_slices
from formleaf.schemas import DOCUMENT_KEY, SOURCE_ROW_KEY


def count_leaves_per_load(leaves: DataFrame) -> DataFrame:
    """Return the deduplicated ``leaf_count`` of each ``doc_key``."""
    partial_counts = partial_leaf_counts(leaves, ["doc_key"])
    return partial_counts.groupBy("doc_key").agg(
        F.sum("leaf_count").alias("leaf_count")
    )


def summarize_latest_loads(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return each document's latest load, with its counts of distinct loads and content hashes."""
    # Bitwise NOT reverses the order of node_seq, so the first record wins a tie.
    load_metadata = records.groupBy(
        *DOCUMENT_KEY,
        "ingest_ts",
        "doc_key",
        "run_id",
        "source_record_key",
        "content_hash",
    ).agg(F.bitwise_not(F.min("node_seq")).alias("precedence"))
    load_cols = ["doc_key", "run_id", "source_record_key", "content_hash", "ingest_ts"]
    latest_load = F.max_by(
        F.struct(*load_cols), F.struct("ingest_ts", "doc_key", "precedence")
    )
    documents = load_metadata.groupBy(DOCUMENT_KEY).agg(
        *[latest_load[name].alias(name) for name in load_cols],
        F.count_distinct("doc_key").alias("load_count"),
        F.count_distinct("content_hash").alias("content_count"),
        F.min("ingest_ts").alias("first_ingest_ts"),
    )
    with_leaf_counts = documents.join(
        count_leaves_per_load(leaves), "doc_key", "left"
    ).fillna(0, ["leaf_count"])
    return with_leaf_counts.select(*documents.columns, "leaf_count")


def build_version_history(
    records: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Merge consecutive loads with identical content into SCD Type 2 versions."""
    order_cols = ["ingest_ts", "doc_key", "content_hash"]
    loads = assign_range_slices(
        records.select(*DOCUMENT_KEY, *order_cols).distinct(),
        DOCUMENT_KEY,
        order_cols,
        num_slices,
    )
    version_starts = (
        add_row_numbers(loads, DOCUMENT_KEY, order_cols, peek=["content_hash"])
        .where(~F.col("previous.content_hash").eqNullSafe(F.col("content_hash")))
        .withColumnsRenamed({"position": "load_no", "group_size": "last_load_no"})
    )
    versions = add_row_numbers(
        version_starts, DOCUMENT_KEY, ["load_no"], peek=["ingest_ts", "load_no"]
    )
    next_load_no = F.coalesce("next.load_no", F.col("last_load_no") + 1)
    return versions.select(
        *DOCUMENT_KEY,
        F.col("position").alias("version_no"),
        "content_hash",
        F.col("ingest_ts").alias("valid_from"),
        F.col("next.ingest_ts").alias("valid_to"),
        (next_load_no - F.col("load_no")).alias("load_count"),
        F.isnull("next").alias("is_current"),
    )


def _pair_consecutive_loads(
    records: DataFrame, leaves: DataFrame, num_slices: int | None
) -> DataFrame:
    """Pair each load with the same document's previous load, skipping loads without leaves."""
    order_cols = ["ingest_ts", "doc_key"]
    loads = (
        records.groupBy(*DOCUMENT_KEY, "doc_key")
        .agg(F.max("ingest_ts").alias("ingest_ts"))
        .join(leaves.select("doc_key").distinct(), "doc_key")
    )
    sliced = assign_range_slices(loads, DOCUMENT_KEY, order_cols, num_slices)
    numbered = add_row_numbers(
        sliced, DOCUMENT_KEY, order_cols, peek=["doc_key"]
    ).where("position > 1")
    return numbered.selectExpr(
        *DOCUMENT_KEY, "doc_key", "previous.doc_key AS previous_doc_key"
    )


def detect_field_changes(
    records: DataFrame, leaves: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Diff each load against the previous one, comparing each field's values as a multiset."""
    load_pairs = _pair_consecutive_loads(records, leaves, num_slices)
    exploded_pairs = load_pairs.select(
        "*",
        F.posexplode(F.array("previous_doc_key", "doc_key")).alias("is_later", "load"),
    )
    named_leaves = leaves.where(F.isnotnull("field"))
    field_values = without_copies(
        named_leaves.select("run_id", "doc_key", "leaf_seq", "field", "value")
    )
    # Each (load pair, field) group is small, so one repartition serves both aggregations.
    paired_values = field_values.withColumnRenamed("doc_key", "load").join(
        exploded_pairs, "load"
    )
    paired_values = paired_values.repartition("doc_key", "field")
    per_value = paired_values.groupBy(*load_pairs.columns, "field", "value").agg(
        F.count_if(F.col("is_later") == 0).alias("before"),
        F.count_if(F.col("is_later") == 1).alias("after"),
    )
    count_delta = F.col("after") - F.col("before")
    change_type = (
        F.when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .otherwise("changed")
    )
    per_field = per_value.groupBy(
        "doc_key", "field", "previous_doc_key", *DOCUMENT_KEY
    ).agg(
        change_type.alias("change"),
        F.sum(F.greatest(count_delta, F.lit(0))).alias("values_added"),
        F.sum(F.greatest(-count_delta, F.lit(0))).alias("values_removed"),
        F.max(F.when(count_delta > 0, F.col("value"))).alias("new_value"),
        F.max(F.when(count_delta < 0, F.col("value"))).alias("old_value"),
    )
    detail_cols = [name for name in per_field.columns if name not in DOCUMENT_KEY]
    return per_field.where("values_added + values_removed > 0").select(
        *DOCUMENT_KEY, *detail_cols
    )


def find_shadowed_source_rows(records: DataFrame) -> DataFrame:
    """Find source keys whose document is superseded by different content from another key.

    Forms that reuse a template's root ID are treated as versions of one document, so all but the
    latest are silently omitted from every current report. Exact duplicates under a new key hide
    no data and are excluded.
    """
    load_struct = F.struct("ingest_ts", "doc_key", "content_hash", "source_record_key")
    latest_per_key = records.groupBy(*DOCUMENT_KEY, "source_record_key").agg(
        F.max(load_struct).alias("own")
    )
    latest_per_document = latest_per_key.groupBy(DOCUMENT_KEY).agg(
        F.max("own").alias("shown"), F.count("*").alias("key_count")
    )
    return (
        skew_safe_join(latest_per_key, latest_per_document, DOCUMENT_KEY)
        .where("own.content_hash != shown.content_hash")
        .select(
            *DOCUMENT_KEY,
            "source_record_key",
            "own.doc_key",
            "own.ingest_ts",
            F.col("shown.source_record_key").alias("shown_key"),
            "key_count",
        )
    )


def find_duplicate_submissions(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Find payloads that were loaded more than once, and count their redundant leaf rows."""
    leaf_counts = count_leaves_per_load(leaves)
    load_metadata = records.select(
        "content_hash", "doc_key", "run_id", *SOURCE_ROW_KEY
    ).distinct()
    duplicates = (
        load_metadata.groupBy("content_hash")
        .agg(
            F.count_distinct("doc_key").alias("load_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.count_distinct(F.struct(*SOURCE_ROW_KEY)).alias("key_count"),
        )
        .where("load_count > 1")
    )
    loads = (
        records.groupBy("content_hash", "doc_key")
        .agg(F.min("ingest_ts").alias("ingest_ts"))
        .join(leaf_counts, "doc_key", "left")
        .fillna(0, ["leaf_count"])
    )
    first_load = F.min(F.struct("ingest_ts", "doc_key", "leaf_count"))
    surplus_counts = loads.groupBy("content_hash").agg(
        first_load["doc_key"].alias("first_doc_key"),
        first_load["ingest_ts"].alias("first_ingest_ts"),
        (F.sum("leaf_count") - first_load["leaf_count"]).alias("surplus_leaves"),
    )
    cause = F.when(F.col("key_count") > 1, "copied").otherwise("reloaded")
    return duplicates.withColumn("cause", cause).join(surplus_counts, "content_hash")
