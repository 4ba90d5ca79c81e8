"""Assign documents to shards of near-equal size using a fixed set of virtual slots.

Each record's text hashes to one of a few thousand slots, and a small persisted map assigns each
slot to a shard. Rebalancing writes an updated map as a new version, so only records in reassigned
slots change shard, and readers of older versions are unaffected.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formleaf.llm.batches import alias_passthrough_columns
from formleaf.operators.skew import add_row_numbers, assign_range_slices
from formleaf.sources import filesystem
from formleaf.workspace import staged

SLOTS = 4096
TOLERANCE = 0.01
UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping (``shard_of``), plus the hashes of salted texts (``split_texts``)."""

    version: int
    shards: int
    shard_of: list[int]
    slot_bytes: list[int]
    split_texts: list[int]


def _record_size() -> Column:
    """Return the UTF-8 byte length of the text, plus one byte for the record terminator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _compute_slot(slots: int, salted_hashes: Sequence[int]) -> Column:
    key = _text_hash()
    if salted_hashes:
        key = F.when(key.isin(*salted_hashes), F.xxhash64(key, "doc_id")).otherwise(key)
    return F.pmod(key, F.lit(slots)).cast("int")


def _compute_slot_sizes(
    docs: DataFrame, slots: int, salted_hashes: Sequence[int]
) -> np.ndarray:
    totals = (
        docs.groupBy(_compute_slot(slots, salted_hashes))
        .agg(F.sum(_record_size()))
        .toArrow()
    )
    sizes = np.zeros(slots, np.int64)
    sizes[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return sizes


def _max_shard_size(sizes: np.ndarray, assignment: np.ndarray) -> float:
    return np.bincount(assignment, sizes).max()


def _build_initial_assignment(
    sizes: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    return balance_slots(sizes, np.full(len(sizes), UNASSIGNED), num_shards, tolerance)


def _select_texts_to_salt(
    docs: DataFrame,
    sizes: np.ndarray,
    num_shards: int,
    tolerance: float,
    salted_hashes: list[int],
) -> list[int]:
    """Select the fewest duplicate groups, largest first, that must be salted to balance the shards.

    A group that fits within one shard's tolerance never prevents balancing, so candidates are few.
    """
    target_size = float(sizes.sum() / num_shards)
    if (
        _max_shard_size(sizes, _build_initial_assignment(sizes, num_shards, tolerance))
        <= (1 + tolerance) * target_size
    ):
        return []
    threshold = max(tolerance * target_size, float(sizes.mean()))
    slot = _compute_slot(len(sizes), salted_hashes)
    hot_slots = np.flatnonzero(sizes > threshold).tolist()
    candidates = docs.where(slot.isin(hot_slots) & ~_text_hash().isin(salted_hashes))
    text_sizes = candidates.groupBy(_text_hash().alias("text")).agg(
        F.sum(_record_size()), F.max(_record_size())
    )
    duplicates = text_sizes.toDF("text", "bytes", "one").where(
        f"bytes > one AND bytes > {threshold}"
    )
    groups = sorted(duplicates.select("bytes", "text").collect(), reverse=True)

    def estimate_max_shard_size(num_salted: int) -> float:
        remaining = sizes.copy()
        for size, text_hash in groups[:num_salted]:
            remaining[text_hash % len(sizes)] -= size
        return max(
            target_size,
            _max_shard_size(
                remaining, _build_initial_assignment(remaining, num_shards, tolerance)
            ),
        )

    size_limit = (1 + tolerance) * estimate_max_shard_size(len(groups))
    num_to_salt = bisect_left(
        range(len(groups)), True, key=lambda n: estimate_max_shard_size(n) <= size_limit
    )
    return [text_hash for _, text_hash in groups[:num_to_salt]]


def balance_slots(
    sizes: np.ndarray, assignment: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    """Reassign slots until shard sizes differ by at most ``tolerance`` times their mean.

    Unassigned slots go to the smallest shard, largest slot first. Slots then move from the largest
    shard to the smallest until the tolerance is met or no move narrows the gap.
    """
    assignment = np.where(assignment < num_shards, assignment, UNASSIGNED)
    # Assign empty slots round-robin so that future records are distributed evenly.
    empty_slots = np.flatnonzero((assignment == UNASSIGNED) & (sizes == 0))
    assignment[empty_slots] = np.arange(len(empty_slots)) % num_shards
    loads = np.bincount(assignment + 1, sizes, num_shards + 1)[1:]
    unassigned = np.flatnonzero(assignment == UNASSIGNED)
    for slot in unassigned[np.argsort(-sizes[unassigned], kind="stable")]:
        assignment[slot] = loads.argmin()
        loads[assignment[slot]] += sizes[slot]

    while (gap := np.ptp(loads)) > tolerance * loads.mean():
        largest, smallest = loads.argmax(), loads.argmin()
        candidates = np.flatnonzero(
            (assignment == largest) & (sizes > 0) & (sizes < gap)
        )
        if not len(candidates):
            break
        ideal_size = min(loads[largest] - loads.mean(), loads.mean() - loads[smallest])
        slot = candidates[np.abs(sizes[candidates] - ideal_size).argmin()]
        assignment[slot] = smallest
        loads[[largest, smallest]] += -sizes[slot], sizes[slot]
    return assignment


def _slot_map_path(directory: str, version: int) -> str:
    return f"{directory.rstrip('/')}/slot-map-{version:06d}.json"


def _list_versions(spark: SparkSession, directory: str) -> list[int]:
    """List all slot map versions in the directory, newest first, including incomplete ones."""
    names = filesystem.list_entry_names(spark, directory, "slot-map-*.json")
    versions = (name.removeprefix("slot-map-").removesuffix(".json") for name in names)
    return sorted(
        (int(version) for version in versions if version.isdecimal()), reverse=True
    )


def read_slot_map(
    spark: SparkSession, directory: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version (by default the latest complete one), or return None if not found."""
    for candidate in _list_versions(spark, directory) if version is None else [version]:
        if payload := filesystem.read_progress(
            spark, _slot_map_path(directory, candidate)
        ):
            return SlotMap(**payload)
    return None


def rebalance(
    docs: DataFrame,
    directory: str,
    num_shards: int,
    slots: int = SLOTS,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Compute slot sizes over all ``docs`` and write the next slot map version to ``directory``.

    The first version fixes the number of slots, and versions are never overwritten. Identical texts
    share a slot unless that prevents balancing. In that case the largest duplicate groups, as few
    as possible, are salted with ``doc_id`` and stay salted in later versions. Empty input produces
    an evenly distributed map.
    """
    spark = docs.sparkSession
    previous = read_slot_map(spark, directory) or SlotMap(
        0, 0, [UNASSIGNED] * slots, [], []
    )
    slots = len(previous.shard_of)
    if not 1 <= num_shards <= slots:
        raise ValueError(f"There must be 1 to {slots} shards.")
    salted_hashes = previous.split_texts
    sizes = _compute_slot_sizes(docs, slots, salted_hashes)
    if hashes_to_salt := _select_texts_to_salt(
        docs, sizes, num_shards, tolerance, salted_hashes
    ):
        salted_hashes = sorted(salted_hashes + hashes_to_salt)
        sizes = _compute_slot_sizes(docs, slots, salted_hashes)
    assignment = balance_slots(
        sizes, np.array(previous.shard_of), num_shards, tolerance
    )
    # Single-slot moves cannot separate two large slots, so rebuild the map if that is clearly better.
    rebuilt_assignment = _build_initial_assignment(sizes, num_shards, tolerance)
    if _max_shard_size(sizes, assignment) > (1 + tolerance) * _max_shard_size(
        sizes, rebuilt_assignment
    ):
        assignment = rebuilt_assignment
    version = max(_list_versions(spark, directory), default=0) + 1
    slot_map = SlotMap(
        version, num_shards, assignment.tolist(), sizes.tolist(), salted_hashes
    )
    filesystem.write_progress(
        spark, _slot_map_path(directory, slot_map.version), asdict(slot_map)
    )
    return slot_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``split_group`` and ``shard`` columns without a shuffle.

    ``split_group`` is true for salted texts, whose duplicates may span several shards. A null text
    is treated as empty and a null id like any other id. Duplicate rows go to the same shard.
    """
    shard_lookup = F.split(F.lit(",".join(map(str, slot_map.shard_of))), ",").cast(
        "array<int>"
    )
    slot = _compute_slot(len(slot_map.shard_of), slot_map.split_texts)
    is_salted = _text_hash().isin(slot_map.split_texts)
    with_slots = docs.withColumns(
        {"size": _record_size(), "virtual_slot": slot, "split_group": is_salted}
    )
    return with_slots.withColumn("shard", shard_lookup[F.col("virtual_slot")])


def add_shard_positions(sharded_docs: DataFrame) -> DataFrame:
    """Add ``position``, a contiguous zero-based row number per shard, ordered by slot and then id.

    No single task has to hold an entire shard. Tied rows get consecutive positions.
    """
    sharded_docs = sharded_docs.drop("position")
    order_cols = ["virtual_slot", "doc_id"]
    with staged(
        alias_passthrough_columns(sharded_docs, "shard", *order_cols)
    ) as staged_df:
        numbered = add_row_numbers(
            assign_range_slices(staged_df, ["shard"], order_cols), ["shard"], order_cols
        )
    return numbered.select(*staged_df.columns, F.col("position") - 1).toDF(
        *sharded_docs.columns, "position"
    )


def write_shards(sharded_docs: DataFrame, directory: str) -> None:
    """Write well-sized Parquet files to a new directory, with one ``shard=N`` partition per shard."""
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        directory
    )
