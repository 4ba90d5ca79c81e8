"""Approximate distinct counts, percentiles and frequent values using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators.parse import filter_parseable
from formleaf.operators.shred import measure
from formleaf.operators.skew import skew_safe_join, materialize_for_join
from formleaf.schemas import FIELD_KEY

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# With this many counters, the error in a value's count is at most 0.35% of its field's rows.
MAX_TRACKED_VALUES = 768
MERGE_GROUPS = 64


def summarise_runs(leaves: DataFrame) -> DataFrame:
    """Return a row count and HyperLogLog sketches for each run, source and field."""
    # HLL sketches ignore empty strings, so hash the values first.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(column), HLL_REGISTER_BITS).alias(name)
        for name, column in {
            "document_sketch": "doc_id",
            "value_sketch": "value",
        }.items()
    ]
    return leaves.groupBy("run_id", *FIELD_KEY).agg(
        F.max("ingest_ts").alias("ingest_ts"),
        F.count("*").alias("field_count"),
        *sketches,
    )


def estimate_field_coverage(summaries: DataFrame) -> DataFrame:
    """Merge any subset of run summaries into approximate distinct document and value counts."""
    return summaries.groupBy(FIELD_KEY).agg(
        F.sum("field_count").alias("field_count"),
        F.hll_sketch_estimate(F.hll_union_agg("document_sketch")).alias(
            "approx_documents"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("value_sketch")).alias("approx_values"),
    )


def estimate_document_sizes(
    payloads: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the byte, record and leaf counts of each source's parseable forms."""
    measures = {
        "bytes": "byte_count",
        "records": "record_count",
        "leaves": "leaf_count",
    }
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = [
        F.percentile_approx(column, quantiles, PERCENTILE_ACCURACY).alias(name)
        for name, column in measures.items()
    ]
    per_source = (
        filter_parseable(measure(payloads))
        .groupBy("source_table")
        .agg(F.count("*").alias("document_count"), *estimates)
        .unpivot(
            ["source_table", "document_count"], list(measures), "measure", "values"
        )
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    exploded = per_source.select("*", by_percentile.alias("percentile", "value"))
    return exploded.select(
        "source_table", "measure", "percentile", "document_count", "value"
    )


def find_frequent_values(leaves: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Find values that make up approximately ``min_share`` or more of a field's non-empty rows.

    Each task shuffles one frequent-items sketch per field instead of every distinct value. Sketches
    are merged in two stages, so no single task receives every sketch for a common field. They store
    hashes, so their size is independent of value length; the frequent values are joined back after.
    """
    if not 0.01 <= min_share <= 1:
        raise ValueError("min_share must be between 0.01 and 1.")
    non_empty = leaves.where(F.isnotnull("field") & (F.col("value") != ""))
    non_empty = non_empty.select(
        *FIELD_KEY, "value", F.xxhash64("value").alias("value_hash")
    )
    salted = non_empty.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
    partial_sketches = salted.groupBy(*FIELD_KEY, "merge_group").agg(
        F.count("*").alias("field_rows"),
        F.expr(f"approx_top_k_accumulate(value_hash, {MAX_TRACKED_VALUES})").alias(
            "sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy(FIELD_KEY).agg(
        F.sum("field_rows").alias("field_rows"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})").alias("sketch"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {2 * int(1 / min_share)})")
    top_k_columns = F.inline(top_k).alias("value_hash", "approx_count")
    estimates = merged_sketches.select(*FIELD_KEY, "field_rows", top_k_columns)
    frequent_hashes = estimates.where(
        F.col("approx_count") >= F.col("field_rows") * min_share
    )
    frequent_values = skew_safe_join(
        non_empty, materialize_for_join(frequent_hashes), [*FIELD_KEY, "value_hash"]
    )
    return frequent_values.select(
        *FIELD_KEY, "value", "field_rows", "approx_count"
    ).distinct()
