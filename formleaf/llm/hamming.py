"""Hamming-distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into ``m`` parts and give part ``i`` a threshold ``t[i]`` of -1 or more. If the
thresholds add up to ``distance - m + 1``, then two fingerprints within ``distance`` bits are within
``t[i]`` bits on some part (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such
allocation finds every neighbour, so each fingerprint uses the one with the lowest estimated cost.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from formleaf.llm.batches import sum_batch_counts
from formleaf.llm.tiles import split_buckets_into_tiles

BITS = 64
# Each part's histogram covers this many of its bits; the remaining bits are assumed uniform.
COUNTED_BITS = 12
# Shuffling one probe costs about as much as comparing this many candidates.
PROBE_COST = 100
TILE = 2048
FINGERPRINTS_PER_GROUP = 8192
ROWS_AT_ONCE = 1 << 20


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _choose_num_parts(num_fingerprints: int, distance: int) -> int:
    """Choose the cheapest part count. Larger corpora get wider parts to keep buckets small."""

    def estimate_cost(parts: int) -> float:
        width = BITS // parts
        num_probes = sum(
            _hamming_ball_size(width, (distance - part) // parts)
            for part in range(parts)
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(2, max(2, distance) + 1), key=estimate_cost)


def _count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
    """For each pair of bit positions, count the fingerprints that have both bits set."""
    bits = np.unpackbits(
        _to_uint64(batch["fingerprint"]).view(np.uint8), bitorder="little"
    )
    columns = np.packbits(bits.reshape(-1, BITS).T, axis=1)
    return (
        np.bitwise_count(columns[:, None] & columns).sum(axis=2, dtype=np.int64).ravel()
    )


def group_bits(
    pair_counts: np.ndarray, num_fingerprints: int, parts: int
) -> list[list[int]]:
    """Split the bits into parts of near-equal width, keeping correlated bits together."""
    joint_probs = pair_counts / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)

    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(parts, 0, -1):
        width = math.ceil(len(unassigned) / remaining_parts)
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def _compute_cell_ids(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    signed = fingerprints.view(np.int64)
    return sum(
        (signed >> bit & 1) << position
        for position, bit in enumerate(bits[:COUNTED_BITS])
    )


def _count_cells(batch: pa.RecordBatch, parts: list[list[int]]) -> np.ndarray:
    cell_ids = (
        _compute_cell_ids(_to_uint64(batch["fingerprint"]), bits) for bits in parts
    )
    return np.concatenate(
        [np.bincount(ids, minlength=1 << COUNTED_BITS) for ids in cell_ids]
    )


def _build_cost_table(counts: np.ndarray, width: int, distance: int) -> np.ndarray:
    """Estimate the cost of probing one part, per threshold (from -1) and histogram cell."""
    cells = np.arange(len(counts))
    counts_by_radius = np.zeros((distance + 1, len(counts)))
    counts_by_radius[0] = counts
    for bit in range(width):
        if bit < COUNTED_BITS:
            counts_by_radius[1:] += counts_by_radius[:-1, cells ^ 1 << bit]
        else:
            counts_by_radius[1:] += counts_by_radius[:-1].copy()
            counts_by_radius /= 2
    num_probes = np.array(
        [float(_hamming_ball_size(width, radius)) for radius in range(distance + 1)]
    )
    costs = counts_by_radius.cumsum(axis=0) + PROBE_COST * num_probes[:, None]
    return np.vstack([np.zeros(len(counts)), costs])


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Use dynamic programming to find the cheapest thresholds that guarantee full recall.

    ``costs[part, threshold + 1, fingerprint]`` covers the thresholds from -1 to the distance.
    Returns ``thresholds[part, fingerprint]``.
    """
    _, num_thresholds, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1]
            for budget in range(num_thresholds)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_fingerprints, num_thresholds - 1)
    allocated = []
    for backpointer in reversed(backpointers):
        allocated.append(backpointer[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


def _build_bucket_rows(fingerprints, bits: list[int], radius: int, is_probe: bool):
    """Yield batches with a row per fingerprint and bucket within ``radius`` on the given part."""
    masks = [1 << bit for bit in bits]
    flip_masks = [
        sum(subset)
        for size in range(radius + 1)
        for subset in combinations(masks, size)
    ]
    chunk_size = max(1, ROWS_AT_ONCE // len(flip_masks))
    for start in range(0, len(fingerprints), chunk_size):
        chunk = fingerprints[start : start + chunk_size]
        # Set all bits outside the part to separate the bucket keys of different parts.
        buckets = (
            (chunk | ~np.uint64(sum(masks)))[:, None] ^ np.array(flip_masks, np.uint64)
        ).ravel()
        yield pa.record_batch(
            {
                "bucket": buckets.view(np.int64),
                "probe": np.full(len(buckets), is_probe),
                "fingerprint": chunk.repeat(len(flip_masks)).view(np.int64),
            }
        )


def _emit_index_and_probe_rows(
    batches: Iterable[pa.RecordBatch], parts: list[list[int]], tables: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = _to_uint64(batch["fingerprint"])
        costs = [
            table[:, _compute_cell_ids(fingerprints, bits)]
            for bits, table in zip(parts, tables)
        ]
        for bits, thresholds in zip(parts, allocate_thresholds(np.array(costs))):
            yield from _build_bucket_rows(fingerprints, bits, 0, False)
            for radius in np.unique(thresholds[thresholds >= 0]):
                yield from _build_bucket_rows(
                    fingerprints[thresholds == radius], bits, radius, True
                )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, pointing every element at the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _verify(rows: pa.Table, distance: int) -> pa.Table:
    """Compare each tile's probe and index rows, and return a spanning forest of the matches."""
    tiles = rows["tile"].to_numpy()
    is_probe = rows["probe"].to_numpy()
    values, value_ids = np.unique(_to_uint64(rows["fingerprint"]), return_inverse=True)
    index_rows = np.flatnonzero(~is_probe)
    index_rows = index_rows[np.argsort(tiles[index_rows])]
    lower, upper = (
        np.searchsorted(tiles[index_rows], tiles[is_probe], side)
        for side in ("left", "right")
    )
    probe_ids = value_ids[is_probe]
    index_ids = value_ids[index_rows]
    candidate_counts = upper - lower

    roots = np.arange(len(values))
    for start, end in pairwise(
        run_offsets(sizes_to_offsets(candidate_counts)[:-1] // ROWS_AT_ONCE)
    ):
        left = probe_ids[start:end].repeat(candidate_counts[start:end])
        right = index_ids[concat_ranges(lower[start:end], candidate_counts[start:end])]
        is_match = np.bitwise_count(values[left] ^ values[right]) <= distance
        _union_pairs(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    signed = values.view(np.int64)
    return pa.table({"one": signed[non_roots], "other": signed[roots[non_roots]]})


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, tile_size: int = TILE
) -> DataFrame:
    """Return edges ``(one, other)`` with the same components as all pairs within ``distance``.

    ``fingerprints`` must hold distinct values of ``fingerprint`` and is scanned several times. The
    edge count scales with the number of fingerprints, not the number of matching pairs. A bucket
    with more than ``tile_size`` index or probe rows is split across tasks, which does not affect
    the result.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must be 0 to {BITS - 1}.")
    num_fingerprints = fingerprints.count()
    pair_counts = sum_batch_counts(fingerprints, _count_bit_pairs, BITS * BITS).reshape(
        BITS, BITS
    )
    parts = group_bits(
        pair_counts, num_fingerprints, _choose_num_parts(num_fingerprints, distance)
    )
    num_cells = len(parts) << COUNTED_BITS
    counts = sum_batch_counts(
        fingerprints, partial(_count_cells, parts=parts), num_cells
    )
    part_histograms = zip(counts.reshape(len(parts), -1), parts)
    tables = [
        _build_cost_table(histogram, len(bits), distance)
        for histogram, bits in part_histograms
    ]

    emit_rows = partial(_emit_index_and_probe_rows, parts=parts, tables=tables)
    bucket_df = fingerprints.mapInArrow(
        emit_rows, "bucket long, probe boolean, fingerprint long"
    )
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        4 * parallelism, math.ceil(num_fingerprints / FINGERPRINTS_PER_GROUP)
    )
    tiled_df = split_buckets_into_tiles(bucket_df, "fingerprint", tile_size)
    grouped = tiled_df.withColumn("group", F.pmod("tile", F.lit(num_groups))).groupBy(
        "group"
    )
    return grouped.applyInArrow(
        lambda group: _verify(group, distance), "one long, other long"
    )
