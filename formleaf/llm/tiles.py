"""Distribute the pairwise comparisons in skewed buckets across tasks without dropping any pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.operators.skew import skew_safe_join, materialize_for_join
from formleaf.workspace import pin


def split_buckets_into_tiles(df: DataFrame, item_col: str, tile_size: int) -> DataFrame:
    """Split each ``bucket`` into a grid of tiles, so each probe-member pair occurs in one tile.

    ``df`` must have a ``bucket`` column, the column named by ``item_col``, and ``probe``, which is
    false for members. A ``tile`` holds at most roughly ``tile_size`` probes and as many members, so
    a bucket that is not skewed becomes a single tile.
    """
    grid_dims = df.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("probe")) / tile_size).alias("across"),
        F.ceil(F.count_if("probe") / tile_size).alias("down"),
    )
    skewed_buckets = materialize_for_join(grid_dims.where("across > 1 OR down > 1"))
    with_dims = skew_safe_join(df, skewed_buckets, ["bucket"], "left").fillna(
        1, ["across", "down"]
    )
    num_splits = F.when(F.col("probe"), F.col("down")).otherwise(F.col("across"))
    num_replicas = F.col("across") + F.col("down") - num_splits
    replicated = with_dims.where(num_replicas > 0).withColumns(
        {"own": F.pmod(F.xxhash64(item_col), num_splits), "last": num_replicas - 1}
    )
    replicated = replicated.withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    probe_tile = F.xxhash64("bucket", "other", "own")
    member_tile = F.xxhash64("bucket", "own", "other")
    tile_id = F.when(F.col("probe"), probe_tile).otherwise(member_tile)
    return replicated.select(tile_id.alias("tile"), "probe", item_col)


def plan_cross_bucket_tiles(df: DataFrame, item_col: str, tile_size: int) -> DataFrame:
    """Plan tiles so that a probe-member pair occurs only once, even if it shares several buckets.

    ``df`` has the columns required by :func:`split_buckets_into_tiles`, plus one ``home`` key per
    item. The probes and the members of each home are split into blocks of about ``tile_size``, and
    a probe block and a member block that share a bucket form a tile. Any choice of ``home`` is
    correct, but co-locating neighbouring items reduces the number of tiles per item.

    Returns one row per item and side (probe or member), with its ``buckets`` and ``tiles`` arrays.
    """
    group_keys = ["home", "probe"]
    item_columns = df.drop("bucket").columns
    items = pin(df.groupBy(item_columns).agg(F.collect_set("bucket").alias("buckets")))
    block_counts = items.groupBy(group_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("blocks")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64(item_col), "blocks"))
    with_blocks = skew_safe_join(items, block_counts, group_keys).select(
        *item_columns, block_id.alias("block"), "buckets"
    )
    exploded = pin(
        with_blocks.select(*item_columns, "block", F.explode("buckets").alias("bucket"))
    )
    by_opposite_side = exploded.groupBy("bucket", (~F.col("probe")).alias("probe"))
    opposite_blocks = by_opposite_side.agg(
        F.sort_array(F.collect_set("block")).alias("others")
    )

    def compute_tile_id(other_block: Column) -> Column:
        probe_tile = F.xxhash64("block", other_block)
        member_tile = F.xxhash64(other_block, "block")
        return F.when(F.col("probe"), probe_tile).otherwise(member_tile)

    tile_ids = F.transform(
        F.array_distinct(F.flatten(F.collect_set("others"))), compute_tile_id
    )
    by_item = skew_safe_join(exploded, opposite_blocks, ["bucket", "probe"]).groupBy(
        *item_columns, "block"
    )
    return by_item.agg(
        F.array_agg("bucket").alias("buckets"), tile_ids.alias("tiles")
    ).drop("block")
