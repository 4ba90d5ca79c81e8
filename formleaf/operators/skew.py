"""Joins, window functions and aggregations that tolerate data skew.

Hot keys are common in form data: a template id that was never replaced, a care home's address, a
person named on every tenth report. Skew is handled without dropping, capping or sampling rows.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from formleaf.functions.quoting import identifier
from formleaf.workspace import pin

MAX_CONFIG_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# A Bloom filter has at most 2**21 64-bit words and stays selective up to about 30 million keys.
BLOOM_WORD_BITS = 21

SLICE_COLUMN = "_slice"


def collect_config_rows(table: DataFrame, limit: int = MAX_CONFIG_ROWS) -> list[Row]:
    """Collect a small configuration table to the driver, raising if it exceeds ``limit`` rows."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"A configuration table may have at most {limit} rows.")
    return rows


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def materialize_for_join(
    rows: DataFrame,
    max_bytes: int = MAX_BROADCAST_BYTES,
    scope: ExitStack | None = None,
) -> DataFrame:
    """Materialize the smaller side of a join, with a broadcast hint if it fits in ``max_bytes``.

    Adaptive query execution (AQE) only switches to a broadcast join after shuffling the large side.
    """
    materialized = pin(rows, scope)
    return (
        F.broadcast(materialized)
        if _estimate_size_bytes(materialized) <= max_bytes
        else materialized
    )


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which is not the
    case for a table just aggregated by ``keys``. Adding the hash of the keys to the join condition
    forces that shuffle. The join is null-safe: null keys match each other.
    """
    existing_names, prefix = {
        name.lower() for name in (*rows.columns, *table.columns)
    }, "_lookup_"
    while any(name.startswith(prefix) for name in existing_names):
        prefix += "_"
    right_keys = [prefix + key for key in keys]
    key_conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in zip(keys, right_keys)
    ]
    renamed = table.withColumnsRenamed(dict(zip(keys, right_keys)))
    joined = rows.join(
        renamed, [F.xxhash64(*keys) == F.xxhash64(*right_keys), *key_conditions], how
    )
    return joined.drop(*right_keys)


def _join_bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    hash_sql = f"xxhash64({', '.join(map(identifier, keys))})"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, {64 - BLOOM_WORD_BITS})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom = filter_keys.groupBy(word_index.alias("_bloom_word")).agg(
        F.bit_or(bitmask).alias("_bloom_bits")
    )
    all_bits_set = bitmask.bitwiseAND(F.bitwise_not("_bloom_bits")) == 0
    return rows.join(
        F.broadcast(bloom), (word_index == F.col("_bloom_word")) & all_bits_set, how
    )


def bloom_prefilter(
    rows: DataFrame, filter_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most ``rows`` whose ``keys`` are not in ``filter_keys`` at scan time, keeping all matches.

    Broadcasts a Bloom filter, whose size is bounded regardless of the number of keys. The false
    positive rate grows as the filter fills, so an exact join must follow.
    """
    return _join_bloom_filter(rows, filter_keys, keys, "left_semi")


def semi_join(
    rows: DataFrame,
    included: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Keep exactly the ``rows`` whose ``keys`` are in ``included``, filtering before any shuffle."""
    included = pin(included.select(*keys).distinct())
    if _estimate_size_bytes(included) <= max_bytes:
        return skew_safe_join(rows, F.broadcast(included), keys, "left_semi")
    return skew_safe_join(
        bloom_prefilter(rows, included, keys), included, keys, "left_semi"
    )


def anti_join(
    rows: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop exactly the ``rows`` whose ``keys`` are in ``excluded``, shuffling few of the others.

    If the keys are too large to broadcast, rows that miss a Bloom filter are kept at scan time. For
    the rest only the keys are joined, and a second scan recovers the false positives.
    """
    excluded = pin(excluded.select(*keys).distinct())
    if _estimate_size_bytes(excluded) <= max_bytes:
        return skew_safe_join(rows, F.broadcast(excluded), keys, "left_anti")
    candidate_keys = bloom_prefilter(rows.select(*keys), excluded, keys)
    false_positives = skew_safe_join(
        candidate_keys, excluded.hint("merge"), keys, "left_anti"
    )
    true_negatives = _join_bloom_filter(rows, excluded, keys, "left_anti")
    return true_negatives.union(semi_join(rows, false_positives, keys, max_bytes))


def sum_by_key(keys: Sequence[str], *parts: DataFrame) -> DataFrame:
    """Union ``parts`` and sum each non-key column per key, treating missing columns as 0.

    This replaces a chain of outer joins with a single shuffle. Null keys form their own group.
    """
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    measures = [name for name in unioned.columns if name not in keys]
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    return unioned.groupBy(*keys).agg(*totals)


def top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the greatest row per key by ``order``, nulls lowest. Pre-aggregates before the shuffle."""
    value_struct = F.struct(*[name for name in rows.columns if name not in keys])
    top_rows = rows.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order)).alias("row")
    )
    return top_rows.select(*keys, "row.*")


def assign_range_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Range-partition rows into slices of roughly equal size, for :func:`add_row_numbers`.

    Range boundaries are sampled, so the result is materialized to give all readers the same slices.
    """
    partitioned = rows.repartitionByRange(
        *([num_slices] if num_slices else []), *keys, *order
    )
    return pin(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def add_row_numbers(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    peek: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_number``, ``lag`` and ``lead`` without sorting a whole group in one task.

    ``sliced`` holds some or all rows from :func:`assign_range_slices`, and ``order`` must be unique
    within a group. Adds ``position`` (1-based), ``group_size``, and the structs ``previous`` and
    ``next``, which hold the ``peek`` columns of the adjacent rows.
    """
    peek_struct = F.struct(*(peek or order[:1]))
    sort_key = F.struct(*order)
    slice_stats = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        F.count("*").alias("size"),
        F.min_by(peek_struct, sort_key).alias("first"),
        F.max_by(peek_struct, sort_key).alias("last"),
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover = F.struct(
        (F.sum("size").over(group_window) - F.col("size")).alias("offset"),
        F.sum("size").over(full_group_window).alias("group_size"),
        F.lag("last").over(group_window).alias("previous"),
        F.lead("first").over(group_window).alias("next"),
    )
    # Only groups that span a slice boundary need carry-over values: at most two per slice.
    spanning_groups = (
        slice_stats.withColumn("_carried", carryover)
        .where(F.col("_carried.group_size") > F.col("size"))
        .select(*keys, SLICE_COLUMN, "_carried")
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "position": F.row_number().over(slice_window)
        + F.coalesce("_carried.offset", F.lit(0)),
        "group_size": F.coalesce(
            "_carried.group_size", F.count("*").over(full_slice_window)
        ),
        "previous": F.coalesce(
            F.lag(peek_struct).over(slice_window), "_carried.previous"
        ),
        "next": F.coalesce(F.lead(peek_struct).over(slice_window), "_carried.next"),
    }
    joined = skew_safe_join(
        sliced, F.broadcast(spanning_groups), [*keys, SLICE_COLUMN], "left"
    )
    return joined.withColumns(window_columns).drop("_carried")
