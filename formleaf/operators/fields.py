"""Profile form fields and detect schema drift: added, removed and renamed fields."""

from collections.abc import Sequence
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formleaf.functions import values
from formleaf.functions.outline import LEAF, walk_elements
from formleaf.functions.times import utc_period
from formleaf.operators.copies import without_copies
from formleaf.operators.parse import parse_payloads
from formleaf.operators.skew import skew_safe_join, materialize_for_join
from formleaf.schemas import DOCUMENT_KEY, FIELD_KEY
from formleaf.workspace import pin

SAMPLE_SIZE = 20


def _count_documents(
    leaves: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Count distinct documents per ``keys`` and non-null field, and per ``keys``, in one scan."""
    counts = pin(
        leaves.groupingSets([[*keys, "field"], keys], *keys, "field").agg(
            F.count_distinct("doc_id").alias("documents"),
            F.grouping("field").alias("is_total"),
        )
    )
    per_field = counts.where(F.isnotnull("field")).drop("is_total")
    return per_field, counts.where("is_total = 1").select(
        *keys, F.col("documents").alias("total")
    )


def _read_field_names(root: Element) -> dict:
    return {
        "fields": list(
            {
                element.get("field")
                for role, element, _, _ in walk_elements(root)
                if role == LEAF
            }
        )
    }


def detect_field_drift(payloads: DataFrame, leaves: DataFrame) -> DataFrame:
    """Compare the fields of incoming, not yet loaded forms with the stored fields."""
    incoming = parse_payloads(
        payloads, _read_field_names, "fields array<string>"
    ).select(
        *DOCUMENT_KEY,
        F.explode("fields").alias("field"),
        F.lit("incoming").alias("side"),
    )
    stored = leaves.select(*DOCUMENT_KEY, "field", F.lit("stored").alias("side"))
    keys = ["source_table", "side"]
    per_field, totals = _count_documents(stored.unionByName(incoming), keys)
    measures = {
        "documents": F.col("documents"),
        "share": F.col("documents") / F.col("total"),
    }
    side_aggs = [
        F.max(F.when(F.col("side") == side, measure).otherwise(0)).alias(
            f"{side}_{name}"
        )
        for name, measure in measures.items()
        for side in ("stored", "incoming")
    ]
    status = (
        F.when(F.col("stored_documents") == 0, "new")
        .when(F.col("incoming_documents") == 0, "vanished")
        .otherwise("known")
    )
    return (
        skew_safe_join(per_field, totals, keys)
        .groupBy(FIELD_KEY)
        .agg(*side_aggs)
        .withColumn("status", status)
    )


def field_lifecycle(leaves: DataFrame) -> DataFrame:
    """Return each field's monthly state since it first appeared: new, present, missing or back."""
    with_month = leaves.withColumn("month", utc_period(F.col("ingest_ts"), "month"))
    per_field, totals = _count_documents(with_month, ["source_table", "month"])
    # Both collected lists are bounded: at most one entry per calendar month.
    calendars = totals.groupBy("source_table").agg(
        F.collect_list(F.struct("month", "total")).alias("calendar")
    )
    fields = per_field.groupBy(FIELD_KEY).agg(
        F.min("month").alias("first_month"),
        F.map_from_entries(F.collect_list(F.struct("month", "documents"))).alias(
            "by_month"
        ),
    )
    document_count = F.col("document_count")
    field_months = (
        skew_safe_join(fields, calendars, ["source_table"])
        .select("*", F.inline("calendar"))
        .where("month >= first_month")
        .withColumn(
            "document_count",
            F.coalesce(F.try_element_at("by_month", "month"), F.lit(0)),
        )
    )
    previous_count = F.lag(document_count).over(
        Window.partitionBy(FIELD_KEY).orderBy("month")
    )
    state = (
        F.when(previous_count.isNull(), "new")
        .when(document_count == 0, "missing")
        .when(previous_count == 0, "back")
        .otherwise("present")
    )
    share = document_count / F.col("total")
    return field_months.select(
        *FIELD_KEY, "month", document_count, share.alias("share"), state.alias("state")
    )


def _group_field_sets(leaves: DataFrame, group_col: str) -> DataFrame:
    """Return one row per member of each distinct set of fields that share a ``group_col`` value.

    Sets hold field names rather than rows, so millions of values or loads reduce to a few sets.
    Each row includes its ``set_id`` and the set's occurrence ``count``.
    """
    field_sets = leaves.groupBy(group_col, "source_table").agg(
        F.sort_array(F.collect_set("field")).alias("fields")
    )
    set_counts = (
        field_sets.where(F.size("fields") > 1).groupBy("source_table", "fields").count()
    )
    set_id = F.md5(F.to_json("fields")).alias("set_id")
    return set_counts.select(
        "source_table", set_id, "count", F.explode("fields").alias("field")
    )


def find_rename_candidates(leaves: DataFrame) -> DataFrame:
    """Pair old fields with later ones that share their values but never occur in the same load."""
    named_leaves = leaves.where(F.isnotnull("field"))
    field_stats = pin(
        named_leaves.groupBy(FIELD_KEY).agg(
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
            F.count_distinct(values.null_if_empty(F.col("value"))).alias("values"),
        )
    )

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in field_stats.columns[1:]}
        )

    pair_key = ["source_table", "old_field", "new_field"]
    set_key = ["source_table", "set_id"]
    by_value = _group_field_sets(
        named_leaves.where(F.col("value") != ""), "value"
    ).join(field_stats, FIELD_KEY)
    candidates = pin(
        prefix_columns(by_value, "old")
        .join(prefix_columns(by_value, "new"), [*set_key, "count"])
        .where("new_first_seen > old_first_seen AND new_last_seen > old_last_seen")
        .groupBy(
            *pair_key, "old_last_seen", "new_first_seen", "old_values", "new_values"
        )
        .agg(F.sum("count").alias("shared_values"))
    )
    by_load = _group_field_sets(named_leaves, "doc_key")
    cooccurring = skew_safe_join(
        prefix_columns(by_load, "old"), candidates, pair_key[:2]
    ).join(prefix_columns(by_load, "new"), [*set_key, "new_field"], "left_semi")
    jaccard = F.expr("shared_values / (old_values + new_values - shared_values)")
    return candidates.join(
        cooccurring.select(pair_key).distinct(), pair_key, "left_anti"
    ).select(
        *pair_key,
        "shared_values",
        jaccard.alias("overlap"),
        "old_last_seen",
        "new_first_seen",
    )


def profile_fields(leaves: DataFrame) -> DataFrame:
    """Profile each field's completeness, cardinality, maximum length, value types and top value."""
    value = F.col("value")
    # Aggregate by value first so that type checks run once per distinct value.
    deduplicated = without_copies(
        leaves.select("run_id", "doc_key", "leaf_seq", *FIELD_KEY, "value")
    )
    per_value = deduplicated.groupBy(*FIELD_KEY, "value").agg(
        F.count("*").alias("uses")
    )

    def count_leaves_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("uses")).otherwise(0))

    most_frequent = F.min(
        F.when(value != "", F.struct((-F.col("uses")).alias("rarity"), value))
    )
    return per_value.groupBy(FIELD_KEY).agg(
        F.sum("uses").alias("leaf_count"),
        count_leaves_if(value == "").alias("empty_count"),
        F.count("*").alias("distinct_values"),
        F.max(F.char_length(value)).cast("long").alias("max_length"),
        count_leaves_if(values.is_integer(value)).alias("integer_count"),
        count_leaves_if(values.is_decimal(value)).alias("decimal_count"),
        count_leaves_if(values.parse_iso_date(value).isNotNull()).alias("date_count"),
        count_leaves_if(value.isin("true", "false")).alias("boolean_count"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
    )


def sample_leaves_per_field(leaves: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample up to ``size`` leaves per field, choosing those with the smallest MD5 of their key.

    Ranking a common field would sort a large share of the table. Instead, a column-pruned scan
    buckets each field's hashes and keeps the minimum per bucket. The ``size``-th smallest minimum
    is an upper bound that at least ``size`` hashes meet, and few more, so only those are ranked.
    """
    if size < 1:
        raise ValueError("The sample size must be at least 1.")
    hashed = leaves.withColumn(
        "draw", F.md5(F.concat_ws("|", "doc_key", "leaf_seq"))
    ).withColumn("ticket", F.conv(F.substring("draw", 1, 15), 16, 10).cast("long"))
    bucket_minimums = hashed.groupBy(*FIELD_KEY, F.col("ticket") % (8 * size)).agg(
        F.min("ticket").alias("least")
    )
    bounds = bucket_minimums.groupBy(FIELD_KEY).agg(
        F.get(F.sort_array(F.collect_list("least")), size - 1).alias("bound")
    )
    output_cols = ["doc_key", "leaf_seq", "doc_id", "path", "value", "kind"]
    candidates = (
        skew_safe_join(hashed, materialize_for_join(bounds), FIELD_KEY)
        .where("bound IS NULL OR ticket <= bound")
        .select(*FIELD_KEY, "draw", *output_cols)
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy(FIELD_KEY).orderBy("draw", "doc_key", "leaf_seq")
    )
    ranked = candidates.select(*FIELD_KEY, rank.alias("sample_no"), *output_cols)
    return ranked.where(F.col("sample_no") <= size)
