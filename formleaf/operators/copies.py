"""Count and remove duplicate rows written by retried runs, without a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LISTED_RUNS = 1000


def _build_row_bitmasks(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Count total and distinct rows with one bitmask per 64 sequence numbers, to shuffle less."""
    block = F.shiftright(seq_col, 6).alias("block")
    distinct_count = F.bit_count(
        F.bit_or(F.expr(f"shiftleft(1L, int({seq_col} & 63))"))
    ).cast("long")
    counts = [F.count("*").alias("stored_rows"), distinct_count.alias("distinct_rows")]
    return df.groupBy(*keys, block).agg(*counts).drop("block")


def partial_leaf_counts(leaves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return partial counts per ``keys``: ``stored_rows`` and the deduplicated ``leaf_count``.

    ``keys`` must include ``doc_key``. Sum the result for totals.
    """
    return _build_row_bitmasks(leaves, keys, "leaf_seq").withColumnRenamed(
        "distinct_rows", "leaf_count"
    )


def partial_record_counts(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`partial_leaf_counts`, but return a ``record_count``."""
    return _build_row_bitmasks(records, keys, "node_seq").withColumnRenamed(
        "distinct_rows", "record_count"
    )


def union_distinct_by_load(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Union the distinct rows of record and leaf projections, for loads that have a record.

    Rows are deduplicated map-side, so the shuffle carries one row per load, and later aggregations
    within a load need no further shuffle. A load's distinct rows are bounded by its single payload.
    """
    union_schema = (
        records.unionByName(leaves, allowMissingColumns=True).drop("doc_key").schema
    )

    def collect_by_load(df: DataFrame, output_col: str) -> DataFrame:
        missing_fields = [
            field for field in union_schema if field.name not in df.columns
        ]
        aligned = df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
        )
        return aligned.groupBy("doc_key").agg(
            F.collect_set(F.struct(*union_schema.names)).alias(output_col)
        )

    loads = collect_by_load(records, "records").join(
        collect_by_load(leaves, "leaves"), "doc_key", "left"
    )
    return loads.select(
        "doc_key", F.inline(F.coalesce(F.concat("records", "leaves"), "records"))
    )


def without_copies(
    table: DataFrame,
    max_listed_runs: int = MAX_LISTED_RUNS,
    joined_on: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate a record or leaf table, or a projection of one that includes its key.

    Duplicates come from the few runs that were retried. A column-pruned scan finds them by
    ``run_id``, and rows from all other runs pass through without a shuffle. If more than
    ``max_listed_runs`` runs have duplicates, the whole table is deduplicated.

    If the result will be joined on keys that are not skewed, pass them as ``joined_on``. The table
    is then read only once and deduplicated in the shuffle and sort that the join already requires.
    """
    seq_col = "leaf_seq" if "leaf_seq" in table.columns else "node_seq"
    if joined_on:
        window = Window.partitionBy(*joined_on).orderBy(
            seq_col, *table.drop(seq_col).columns
        )
        # Duplicate rows share a rank, which equals the row number of the first occurrence.
        is_first = F.rank().over(window) == F.row_number().over(window)
        return (
            table.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")
        )
    duplicate_blocks = _build_row_bitmasks(table, ["doc_key", "run_id"], seq_col).where(
        "stored_rows > distinct_rows"
    )
    retried_runs = (
        duplicate_blocks.select("run_id")
        .distinct()
        .limit(max_listed_runs + 1)
        .collect()
    )
    if len(retried_runs) > max_listed_runs:
        return table.distinct()
    was_retried = F.col("run_id").isin([row.run_id for row in retried_runs])
    return table.where(~was_retried).unionByName(table.where(was_retried).distinct())
