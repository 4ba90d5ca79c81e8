"""Edit-distance fingerprints and near-duplicate detection based on the CGK embedding.

A random *walk* scans a text from left to right. At each step it emits the current character and
advances if a random bit (a coin flip), determined only by the step and that character, is set. All
texts share the same bits. After an insertion or deletion, two walks drift randomly until they
realign on the same character and then stay in sync, which maps edit distance to Hamming distance
(Chakraborty, Goldenberg and Koucký, 2016).

A fingerprint samples the steps of several walks, one byte per sample. Samples are uniform over the
whole walk, yet walks of similar length are sampled at mostly the same steps. Eight samples form an
LSH *band*, and texts that share a band are verified by exact edit distance.

Walks spend less time in sync as the number of edits grows, even if the edits are a small fraction
of a long text. Near-duplicate search therefore adds :class:`NgramLSH` bands, tuned to that ratio.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formleaf.llm.arrays import binary_array, byte_view, splitmix64
from formleaf.llm.batches import BATCH_BYTES, add_batch_columns
from formleaf.llm.gram_bands import NgramLSH
from formleaf.llm.tiles import plan_cross_bucket_tiles
from formleaf.operators.components import connected_components
from formleaf.operators.skew import semi_join, skew_safe_join, materialize_for_join
from formleaf.workspace import pin, pin_result

SAMPLES_PER_BAND = 8
MAX_EDIT_RATIO = 0.1
TILE = 128
# With at most this many active texts, plain loops are faster than vectorized NumPy calls.
FEW_TEXTS = 4

# Characters map to 255 classes, each with one random bit per step. Class 0 is the end-of-text
# sentinel and never advances.
_NUM_CHAR_CLASSES = 256
_STEPS_PER_BATCH = 256
_MAX_WALK_STEPS = 1 << 34
_BIGRAM_BITS = 10
_NUM_LETTER_CLASSES = 32
_COLUMNS_AT_ONCE = 192
_MIN_VECTORIZED_WALKERS = 12
_TILE_ASSIGNMENT_SCHEMA = (
    "node long, own long, probe boolean, tile long, buckets array<long>"
)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        (x.as_py() or b"").decode(errors="replace")
        for x in texts.cast(pa.large_binary())
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _classify_chars(columns: tuple[pa.Array, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character classes of all texts, concatenated by column, and the text offsets."""
    classes, offsets = bytearray(), [0]
    for column in columns:
        for code_points in map(_to_code_points, _decode_texts(column)):
            classes += (code_points % (_NUM_CHAR_CLASSES - 1) + 1).astype(
                np.uint8
            ).tobytes() + b"\0"
            offsets.append(len(classes))
    return np.frombuffer(classes, np.uint8), np.array(offsets)


def _walk_vectorized(
    classes: np.ndarray, places: np.ndarray, coin_rows: np.ndarray, coins: np.ndarray
):
    """Update all walker positions (``places``) in place, running one step per row of ``coins``."""
    for step_bits in coins:
        places += step_bits.take(coin_rows + classes.take(places))


def _walk_sequential(
    classes: np.ndarray, places: np.ndarray, coin_rows: np.ndarray, coins: np.ndarray
):
    """Apply the same update as :func:`_walk_vectorized`, one walker at a time."""
    steps = coins.view(f"V{coins.shape[1]}").ravel().tolist()
    for walker, position in enumerate(places.tolist()):
        lookahead = (
            classes[position : position + len(steps)] + coin_rows[walker]
        ).tolist()
        offset = 0
        for step_bits in steps:
            offset += step_bits[lookahead[offset]]
        places[walker] += offset


@dataclass(frozen=True)
class EditEmbedding:
    """A seeded CGK embedding. Only fingerprints from the same embedding are comparable."""

    walks: int = 6
    bands_per_walk: int = 4
    seed: int = 0

    def _random(self, stream_id: int, numbers: np.ndarray) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([3 * self.seed + stream_id]))
            + numbers.astype(np.uint64)
        )

    def _coins(self, first_step: int) -> np.ndarray:
        """Return a batch of random bits, indexed by ``[step, walk * _NUM_CHAR_CLASSES + class]``."""
        words_per_step = self.walks * _NUM_CHAR_CLASSES // 64
        random_words = self._random(
            0,
            first_step * words_per_step + np.arange(_STEPS_PER_BATCH * words_per_step),
        )
        coins = np.unpackbits(random_words.view(np.uint8)).reshape(_STEPS_PER_BATCH, -1)
        coins[:, ::_NUM_CHAR_CLASSES] = 0
        return coins

    def _schedule(self) -> dict[int, np.ndarray]:
        """Map each step to the indices of the samples replaced at that step, and their salts.

        Each sample is a reservoir of size one: step ``n`` replaces it with probability
        ``1 / (n + 1)``.
        """
        samples = np.arange(self.walks * self.bands_per_walk * SAMPLES_PER_BAND)
        steps = np.zeros(len(samples))
        updates_by_step = defaultdict(list)
        for iteration in count():
            salts = self._random(1, samples + (iteration << 32)).astype(np.uint8)
            for step, *update in zip(steps.tolist(), samples.tolist(), salts.tolist()):
                updates_by_step[int(step)].append(update)
            uniform = (self._random(2, samples + (iteration << 32)) + 1.0) / 2.0**64
            steps = np.floor((steps + 1) / uniform)
            samples = samples[steps < _MAX_WALK_STEPS]
            steps = steps[steps < _MAX_WALK_STEPS]
            if not len(samples):
                return {
                    step: np.array(updates).T
                    for step, updates in updates_by_step.items()
                }

    def fingerprints(self, *columns: pa.Array) -> list[pa.Array]:
        """Fingerprint equal-length ``columns``, walking all texts together until the longest ends."""
        classes, offsets = _classify_chars(columns)
        longest_first = np.argsort(-np.diff(offsets))
        positions = offsets[longest_first].repeat(self.walks)
        coin_rows = np.tile(
            np.arange(self.walks) * _NUM_CHAR_CLASSES, len(longest_first)
        )
        samples_per_walk = self.bands_per_walk * SAMPLES_PER_BAND
        schedule = self._schedule()
        reservoirs = np.zeros(
            (self.walks * samples_per_walk, len(longest_first)), np.uint8
        )

        for first_step in count(0, _STEPS_PER_BATCH):
            unfinished = np.flatnonzero(classes[positions])
            if not len(unfinished):
                break
            num_active = unfinished[-1] // self.walks + 1
            positions = positions[: num_active * self.walks]
            coin_rows = coin_rows[: num_active * self.walks]
            coins = self._coins(first_step)
            advance = _walk_vectorized if num_active > FEW_TEXTS else _walk_sequential
            sample_steps = sorted(
                schedule.keys() & range(first_step, first_step + _STEPS_PER_BATCH)
            )
            for start, step in pairwise([first_step, *sample_steps]):
                advance(
                    classes,
                    positions,
                    coin_rows,
                    coins[start - first_step : step - first_step],
                )
                samples, salts = schedule[step]
                emitted = (
                    classes.take(positions)
                    .reshape(-1, self.walks)
                    .T[samples // samples_per_walk]
                )
                salted = emitted + salts.astype(np.uint8)[:, None]
                reservoirs[samples, :num_active] = np.where(
                    emitted, salted, reservoirs[samples, :num_active]
                )
            advance(
                classes,
                positions,
                coin_rows,
                coins[max([first_step, *sample_steps]) - first_step :],
            )

        ordered = reservoirs.T[np.argsort(longest_first)].reshape(len(columns), -1)
        output_offsets = np.arange(len(columns[0]) + 1) * len(reservoirs)
        return [
            binary_array(np.ascontiguousarray(data), output_offsets) for data in ordered
        ]


def fingerprint(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Add a binary ``fingerprint`` column computed from the full ``text``.

    ``columns`` overrides this default by mapping output columns to text columns. A fingerprint
    depends only on the text and has a fixed size. Null or empty text produces all zeros. IDs and
    duplicate rows do not affect the result, and empty input produces empty output.
    """
    columns = columns or {"fingerprint": "text"}
    added_schema = ", ".join(f"`{name}` binary" for name in columns)
    input_cols = list(columns.values())
    return add_batch_columns(
        docs,
        added_schema,
        embedding.fingerprints,
        input_cols,
        batch_bytes=6 * BATCH_BYTES,
    )


def _slices(fingerprint_col: Column | str, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.length(fingerprint_col), F.lit(size))
    return F.transform(starts, lambda start: F.substring(fingerprint_col, start, size))


def _count_equal_slices(one: Column | str, other: Column | str, size: int) -> Column:
    matches = F.zip_with(_slices(one, size), _slices(other, size), lambda a, b: a == b)
    return F.size(F.array_remove(matches, False))


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1."""
    return _count_equal_slices(one, other, 1) / F.length(one)


def count_shared_bands(one: Column | str, other: Column | str) -> Column:
    """Count the matching bands of two fingerprints. Any match makes the texts a candidate pair."""
    return _count_equal_slices(one, other, SAMPLES_PER_BAND)


def _compute_band_hashes(
    texts: pa.Array, embedding: EditEmbedding, ngram_lsh: NgramLSH
) -> np.ndarray:
    """Return one row per text with the hashes of its random-walk bands and n-gram bands."""
    walk_bands = np.array(
        [np.frombuffer(fp.as_py(), "<u8") for fp in embedding.fingerprints(texts)[0]]
    )
    bands = np.hstack(
        [
            walk_bands,
            [ngram_lsh.of(_to_code_points(text)) for text in _decode_texts(texts)],
        ]
    )
    return (splitmix64(bands) + np.arange(bands.shape[1], dtype=np.uint64)).view(
        np.int64
    )


def _build_lsh_buckets(
    texts: DataFrame, embedding: EditEmbedding, ngram_lsh: NgramLSH
) -> DataFrame:
    """List the members of each shared band, with its ``size`` and smallest node as ``leader``.

    Near duplicates share most of their bands, so bands with identical members are merged into one
    bucket. Each text explodes into many rows, at most one per band, so even the largest band holds
    only a small fraction of the rows, which limits skew.
    """

    def hash_bands(batch: pa.Array) -> list:
        return [list(_compute_band_hashes(batch, embedding, ngram_lsh))]

    added_schema = "bands array<long>"
    batch_bytes = 6 * BATCH_BYTES
    bands_df = add_batch_columns(
        texts, added_schema, hash_bands, dropped=["text"], batch_bytes=batch_bytes
    )
    band_window = Window.partitionBy("band")
    band_stats = bands_df.select("node", F.explode("bands").alias("band")).select(
        "node",
        F.min("node").over(band_window).alias("leader"),
        F.count("*").over(band_window).alias("size"),
        F.bit_xor(F.xxhash64("node")).over(band_window).alias("company"),
    )
    bucket = F.xxhash64("leader", "company").alias("bucket")
    return (
        band_stats.where("size > 1").select(bucket, "node", "leader", "size").distinct()
    )


def _iter_match_masks(columns: np.ndarray, rows: np.ndarray) -> Iterator[int]:
    """Yield, for each character in ``columns``, a bitmask of the matching positions in ``rows``."""
    alphabet = list(set(code_points := columns.tolist()))
    packed = np.packbits(
        np.array(alphabet, rows.dtype)[:, None] == rows, axis=1, bitorder="little"
    )
    masks = zip(alphabet, packed.view(f"V{packed.shape[1]}").ravel().tolist())
    return map(
        {char: int.from_bytes(mask, "little") for char, mask in masks}.get, code_points
    )


def is_within_edit_distance(one: str, other: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``max_distance``.

    Uses a banded version of the bit-parallel algorithm of Myers (1999). Each column of the distance
    matrix is stored as bit vectors of positive and negative vertical deltas (``vp`` and ``vn``),
    restricted to the rows reachable within ``max_distance``. Distances never decrease along a
    diagonal, so the band narrows as the edit budget is spent, and dissimilar texts exit early.
    """
    columns, rows = sorted(map(_to_code_points, (one, other)), key=len)
    length_diff = len(rows) - len(columns)
    if length_diff > max_distance:
        return False
    width_above = (max_distance + length_diff) // 2
    width_below = (max_distance - length_diff) // 2
    top = bottom = top_distance = vp = vn = 0

    def distance_at(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    def narrow_band(width: int, outward_rows: range) -> int:
        """Return how many rows beside the target diagonal can still reach it within the budget."""
        num_viable = bisect(
            outward_rows,
            max_distance,
            key=lambda row: distance_at(row) + abs(row - outward_rows[0]),
        )
        return min(width, num_viable - 1) if num_viable < len(outward_rows) else width

    for start in range(0, len(columns), _COLUMNS_AT_ONCE):
        end = min(start + _COLUMNS_AT_ONCE, len(columns))
        if width_above + width_below > _COLUMNS_AT_ONCE and start:
            width_above = narrow_band(
                width_above, range(start + length_diff, top - 1, -1)
            )
            width_below = narrow_band(
                width_below, range(start + length_diff, bottom + 1)
            )
        first = max(0, start + length_diff - width_above)
        last = max(bottom, min(len(rows), end + length_diff + width_below))
        vp |= (1 << last - top) - (1 << bottom - top)
        top_distance, vp, vn = distance_at(first), vp >> first - top, vn >> first - top
        top, bottom, band_mask = first, last, (1 << last - first) - 1
        masks = _iter_match_masks(columns[start:end], rows[top:bottom])
        col = start
        while (
            remaining := max_distance - distance_at(col + length_diff)
        ) >= 0 and col < end:
            # Each column adds at most one edit, so there is no need to recheck the budget sooner.
            steps = min(end - col, max(remaining + 1, _MIN_VECTORIZED_WALKERS))
            for eq in islice(masks, steps):
                d0 = ((eq & vp) + vp ^ vp) | eq | vn
                hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
                vp = ((vp & d0) << 1 | (d0 | hp) ^ band_mask) & band_mask
                vn = hp & d0 & band_mask
            top_distance, col = top_distance + steps, col + steps
        if remaining < 0:
            return False
    return True


def bigram_counts(text: str) -> np.ndarray:
    """Count a text's character bigrams in a fixed number of hash buckets."""
    code_points = _to_code_points(text)
    hashes = (code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:]) * np.uint32(
        0x85EBCA6B
    )
    return np.bincount(hashes >> 32 - _BIGRAM_BITS, minlength=1 << _BIGRAM_BITS).astype(
        np.int32
    )


def edit_distance_lower_bound(
    counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return a lower bound on edit distance: an edit removes and adds at most two bigrams each."""
    diff = other_counts - counts
    return (np.abs(diff).sum(axis=-1) + np.abs(diff.sum(axis=-1))) / 4


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """Strip the common prefix and suffix of two texts, which preserves their edit distance."""
    code_points = [*map(_to_code_points, (one, other))]
    min_length = min(len(one), len(other))
    prefix_len = np.append(
        code_points[0][:min_length] != code_points[1][:min_length], True
    ).argmax()
    reversed_points = [
        points[::-1][: min_length - prefix_len] for points in code_points
    ]
    suffix_len = np.append(reversed_points[0] != reversed_points[1], True).argmax()
    return (
        one[prefix_len : len(one) - suffix_len],
        other[prefix_len : len(other) - suffix_len],
    )


def _is_near_duplicate(one: str, other: str, max_share: float) -> bool:
    max_distance = int(max_share * max(len(one), len(other)))
    if abs(len(one) - len(other)) > max_distance:
        return False
    return is_within_edit_distance(*_strip_common_affixes(one, other), max_distance)


def compare_text_pairs(
    pairs: DataFrame,
    one: str,
    other: str,
    max_share: float = MAX_EDIT_RATIO,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Fingerprint the text columns ``one`` and ``other``, and verify the pairs that share a band.

    Adds ``<column>_fingerprint`` for both columns, and ``verified``: whether the exact edit distance
    is at most ``max_share`` times the length of the longer text. Pairs with no shared band are not
    checked, so their ``verified`` is null.

    Null text is treated as empty, and long texts are not truncated. Rows are processed independently,
    so IDs and duplicate rows do not affect the result. Empty input produces empty output.
    """

    def compare_batch(*texts: pa.Array) -> list:
        fingerprints = embedding.fingerprints(*texts)
        bands = [
            byte_view(array)[0].view("<u8").reshape(len(array), -1)
            for array in fingerprints
        ]
        rows = zip((bands[0] == bands[1]).any(axis=1), *map(_decode_texts, texts))
        verified = [
            _is_near_duplicate(*pair, max_share) if shares_band else None
            for shares_band, *pair in rows
        ]
        return [*fingerprints, pa.array(verified, pa.bool_())]

    added_schema = (
        f"`{one}_fingerprint` binary, `{other}_fingerprint` binary, verified boolean"
    )
    return add_batch_columns(
        pairs, added_schema, compare_batch, [one, other], batch_bytes=6 * BATCH_BYTES
    )


def _count_letters(texts: pa.Array) -> list:
    """Return a histogram of character classes for each text. The counts sum to the text length."""
    classes = (
        _to_code_points(text) % _NUM_LETTER_CLASSES for text in _decode_texts(texts)
    )
    return [
        [
            np.bincount(text_classes, minlength=_NUM_LETTER_CLASSES)
            for text_classes in classes
        ]
    ]


def _prefilter_tile(tile: pa.Table, max_edits: float, max_share: float) -> pa.Table:
    """Keep the rows that may have a near duplicate in the tile, based on character histograms.

    An edit removes at most one character and adds at most one, so there are no false negatives.
    """
    is_probe = tile["probe"].to_numpy()
    cluster_ids = tile["own"].to_numpy()
    histograms = (
        tile["letters"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    buckets = [
        set(bucket_ids.values.to_numpy().tolist()) for bucket_ids in tile["buckets"]
    ]
    lengths = histograms.sum(axis=1)
    members = np.flatnonzero(~is_probe)
    candidate_rows = set()
    for probe in np.flatnonzero(is_probe).tolist():
        diff = histograms[members] - histograms[probe]
        lower_bounds = (np.abs(diff).sum(axis=1) + np.abs(diff.sum(axis=1))) // 2
        thresholds = np.minimum(
            max_edits, max_share * np.maximum(lengths[members], lengths[probe])
        )
        candidates = members[
            (lower_bounds <= thresholds) & (cluster_ids[members] != cluster_ids[probe])
        ].tolist()
        if matches := [
            i for i in candidates if not buckets[probe].isdisjoint(buckets[i])
        ]:
            candidate_rows.update(matches, [probe])
    bucket_lists = tile["buckets"].cast(pa.list_(pa.int64()))
    assignments = tile.drop_columns(["letters", "buckets"]).append_column(
        "buckets", bucket_lists
    )
    return assignments.take(pa.array(sorted(candidate_rows), pa.int64()))


def _verify(tile: pa.Table, max_edits: float, max_share: float) -> pa.Table:
    """Return verified edges between a tile's probe and member clusters, trying likely pairs first.

    A pair is skipped if it shares no bucket, is already connected, or has a bigram lower bound
    above the threshold. None of these checks changes the resulting clusters.
    """
    texts = list(_decode_texts(tile["text"]))
    is_probe = tile["probe"].to_numpy()
    encoded = tile["own"].combine_chunks().dictionary_encode()
    cluster_ids = encoded.indices.to_numpy().copy()
    members = np.flatnonzero(~is_probe)
    edges = []
    buckets = [
        set(bucket_ids.values.to_numpy().tolist()) for bucket_ids in tile["buckets"]
    ]
    lengths = np.array([*map(len, texts)])
    get_bigram_counts = cache(lambda i: bigram_counts(texts[i]))
    for probe in np.flatnonzero(is_probe):
        unconnected = members[cluster_ids[members] != cluster_ids[probe]].tolist()
        candidates = np.array(
            [i for i in unconnected if not buckets[probe].isdisjoint(buckets[i])]
        )
        if not len(candidates):
            continue
        max_lengths = np.maximum(lengths[candidates], lengths[probe])
        thresholds = np.minimum(max_edits, max_share * max_lengths).astype(int)
        lower_bounds = edit_distance_lower_bound(
            get_bigram_counts(probe), np.array([*map(get_bigram_counts, candidates)])
        )
        viable = np.flatnonzero(lower_bounds <= thresholds)
        viable = viable[np.argsort(lower_bounds[viable])]
        for member, threshold in zip(candidates[viable], thresholds[viable].tolist()):
            src, dst = cluster_ids[probe], cluster_ids[member]
            if src != dst and is_within_edit_distance(
                texts[probe], texts[member], threshold
            ):
                edges.append((src, dst))
                cluster_ids[cluster_ids == src] = dst
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        [encoded.dictionary.take(indices) for indices in endpoints],
        names=["one", "other"],
    )


def _join_cluster_ids(
    rows: DataFrame, classes: DataFrame, node_col: str, name: str
) -> DataFrame:
    joined = skew_safe_join(rows, classes.toDF(node_col, name), [node_col], "left")
    return joined.withColumn(name, F.coalesce(name, node_col))


def _cluster_candidates(
    buckets: DataFrame, texts: DataFrame, max_edits: float, max_share: float
) -> DataFrame:
    """Return the cluster ID of each text that has a near duplicate.

    Each text is first verified against its bucket's leader, which resolves a large group of near
    duplicates in linear time. Only texts left outside the leader's cluster are compared with the
    rest of the bucket. Candidates are selected using IDs and character histograms before any text
    is shuffled.
    """
    largest_bucket_leader = F.min(F.struct(-F.col("size"), "leader"))["leader"].alias(
        "near"
    )
    node_leaders = pin(buckets.groupBy("node").agg(largest_bucket_leader))
    # A large cluster has several leaders, but most of them point to the same parent leader.
    parent_leaders = skew_safe_join(
        node_leaders, node_leaders.toDF("near", "home"), ["near"]
    ).drop("near")
    bucketed_texts = semi_join(texts, node_leaders, ["node"])
    histograms = pin(
        add_batch_columns(
            bucketed_texts, "letters array<int>", _count_letters, dropped=["text"]
        )
    )

    def apply_per_tile(
        rows: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        tiles = rows.groupBy("tile")
        return pin(
            tiles.applyInArrow(lambda tile: func(tile, max_edits, max_share), schema)
        )

    def find_verified_edges(probes: DataFrame, members: DataFrame) -> DataFrame:
        combined = probes.select("bucket", "node", "own", F.lit(True).alias("probe"))
        combined = combined.union(members.select("bucket", "node", "own", F.lit(False)))
        tile_plan = plan_cross_bucket_tiles(
            combined.join(parent_leaders, "node"), "node", TILE
        )
        assignments = tile_plan.join(histograms.hint("merge"), "node").withColumn(
            "tile", F.explode("tiles")
        )
        assignments = assignments.drop("home", "tiles")
        candidates = apply_per_tile(
            assignments, _prefilter_tile, _TILE_ASSIGNMENT_SCHEMA
        )
        candidate_texts = semi_join(texts, candidates, ["node"]).join(
            candidates.hint("merge"), "node"
        )
        return apply_per_tile(candidate_texts, _verify, "one long, other long")

    # Merge buckets that share a leader, so each text is compared with that leader only once.
    leader_buckets = buckets.withColumns(
        {"bucket": F.col("leader"), "own": F.col("node")}
    )
    edges = find_verified_edges(
        leader_buckets.where("node != leader"), leader_buckets.where("node = leader")
    )
    clusters = pin(connected_components(edges))
    non_leaders = _join_cluster_ids(
        buckets.where("node != leader"), clusters, "node", "own"
    )
    unmatched = pin(
        _join_cluster_ids(non_leaders, clusters, "leader", "led").where("own != led")
    )
    if unmatched.isEmpty():
        return clusters
    bucket_flags = non_leaders.groupBy("bucket").agg(
        (F.min("own") != F.max("own")).alias("mixed")
    )
    mixed_buckets = pin(bucket_flags.where("mixed"))
    extra_edges = find_verified_edges(
        *(semi_join(df, mixed_buckets, ["bucket"]) for df in (unmatched, non_leaders))
    )
    return connected_components(edges.union(extra_edges))


def _deduplicate_texts(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Deduplicate ``texts``, shuffling only those that appear more than once in ``digests``."""
    duplicate_digests = materialize_for_join(
        digests.groupBy("digest").count().where("count > 1").select("digest")
    )
    unique_df, duplicate_df = (
        texts.join(duplicate_digests, "digest", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicate_df.distinct())


def cluster_near_duplicates(
    docs: DataFrame,
    max_edits: float = math.inf,
    max_share: float = MAX_EDIT_RATIO,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Return only each row's ``doc_id`` and ``class_id``, the smallest ID in its cluster.

    Two texts of any length are linked if they share a band and their edit distance is at most
    ``max_share`` times the length of the longer one, and at most ``max_edits`` if given. Identical
    texts, including null and empty ones, are always linked. Duplicate rows are preserved, and a
    cluster that contains only null IDs has a null ``class_id``.

    There are no false positives, but banding is probabilistic: see :class:`NgramLSH` for the false
    negative rate.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    hashed_docs = docs.select("doc_id", digest, text.alias("text"))
    ngram_lsh = NgramLSH(max_share)
    digests = pin(hashed_docs.drop("text"))

    def compute_clusters() -> DataFrame:
        distinct_texts = _deduplicate_texts(hashed_docs.drop("doc_id"), digests)
        nodes = pin(
            distinct_texts.withColumn("node", F.monotonically_increasing_id()),
            codec="zstd",
        )
        texts = nodes.select("node", "text")
        buckets = pin(_build_lsh_buckets(texts, embedding, ngram_lsh))
        clusters = _cluster_candidates(buckets, texts, max_edits, max_share)
        return _join_cluster_ids(nodes.drop("text"), clusters, "node", "own").drop(
            "node"
        )

    members = skew_safe_join(digests, pin_result(compute_clusters), ["digest"])
    min_ids = members.groupBy("own").agg(F.min("doc_id").alias("class_id"))
    return skew_safe_join(members, min_ids, ["own"]).select("doc_id", "class_id")
