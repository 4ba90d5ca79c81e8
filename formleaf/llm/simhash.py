"""Cluster near-duplicate documents by SimHash fingerprint (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from formleaf.llm.arrays import WordBatch, lower_ascii, concat_ranges, join_with_spaces
from formleaf.llm.batches import add_batch_columns, alias_passthrough_columns
from formleaf.llm.hamming import find_spanning_edges
from formleaf.operators.components import connected_components
from formleaf.operators.skew import skew_safe_join, materialize_for_join
from formleaf.workspace import pin

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SHINGLES_PER_BATCH = 1 << 16

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float32)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = WordBatch(lower_ascii(texts))
    data, word_offsets = join_with_spaces(words.array())
    data, word_counts = data.tobytes(), np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ids = np.arange(len(word_counts)).repeat(shingle_counts)

    bit_counts = np.zeros((len(word_counts), 8, 8))
    for i in range(0, len(starts), SHINGLES_PER_BATCH):
        batch_starts = starts[i : i + SHINGLES_PER_BATCH]
        batch_ids = text_ids[i : i + SHINGLES_PER_BATCH]
        byte_ends = (
            word_offsets[
                np.minimum(batch_starts + shingle_words, words.offsets[batch_ids + 1])
            ]
            - 1
        )
        bounds = zip(word_offsets[batch_starts].tolist(), byte_ends.tolist())
        hashes = np.array(
            [xxh64_intdigest(data[start:end], SEED) for start, end in bounds], "<u8"
        )
        # A per-text histogram of byte values is much cheaper than counting each bit separately.
        batch_counts = bit_counts[batch_ids[0] : batch_ids[-1] + 1]
        bin_offsets = (batch_ids - batch_ids[0]) * 256
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=256 * len(batch_counts)
            )
            batch_counts[:, byte_index] += (
                histogram.reshape(-1, 256).astype(np.float32) @ _BYTE_TO_BITS
            )
    majority_bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return [np.packbits(majority_bits, bitorder="little").view("<i8")]


def fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` with ``fingerprint``, its 64-bit SimHash stored as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined with spaces
    and hashed with XXH64. A bit is set if it is set in more than half of the hashes, so ties give 0.
    A shorter text forms a single shingle. A null text or one with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return add_batch_columns(docs, "fingerprint long", compute, dropped=["text"])


def _compute_component_labels(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its ``component`` and ``component_id`` (minimum doc id)."""
    distinct = pin(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = pin(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_safe_join(members, component_ids, ["component"]).drop("first_id")


def label_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id``, the smallest doc id in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are
    deduplicated first, so exact duplicates add no search cost.
    """
    fingerprints = pin(fingerprints.drop("component_id"))
    return skew_safe_join(
        fingerprints,
        _compute_component_labels(fingerprints, max_distance).drop("component"),
        ["fingerprint"],
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only the ``doc_id``, ``fingerprint`` and ``component_id`` of every input row.

    Texts are never truncated, and those with no words are clustered like any other. Duplicate rows
    are preserved. Rows with null ids are clustered too; a component containing only null ids has a
    null ``component_id``. Empty input produces empty output.
    """
    return label_components(
        fingerprint(docs.select("doc_id", "text"), shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the row with the smallest id unchanged.

    A row with a null id is kept only if its component has no non-null id. If several rows in a
    component share the smallest id, the tie is broken by a hash of their columns.
    """
    aliased = alias_passthrough_columns(docs, "doc_id", "text")
    join_keys = ["doc_id", "text_hash"]
    hashed = aliased.withColumn("text_hash", F.xxhash64("text"))
    fingerprints = pin(fingerprint(hashed.select(*join_keys, "text"), shingle_words))
    labelled = pin(
        skew_safe_join(
            fingerprints,
            _compute_component_labels(fingerprints, max_distance),
            ["fingerprint"],
        )
    )
    min_id_rows = labelled.where("doc_id <=> component_id")
    tied_components = min_id_rows.groupBy("component").count().where("count > 1")
    tied_keys = skew_safe_join(
        min_id_rows, tied_components, ["component"], "left_semi"
    ).select(*join_keys, "component")
    tied_keys = materialize_for_join(tied_keys.distinct())

    duplicate_keys = labelled.where("NOT doc_id <=> component_id").select(join_keys)
    deduplicated = skew_safe_join(
        hashed, materialize_for_join(duplicate_keys.distinct()), join_keys, "left_anti"
    )
    if not tied_keys.isEmpty():
        row = F.struct(*hashed.columns)
        tied_groups = skew_safe_join(hashed, tied_keys, join_keys).groupBy("component")
        representatives = tied_groups.agg(
            F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
        ).select("row.*")
        deduplicated = skew_safe_join(
            deduplicated, tied_keys, join_keys, "left_anti"
        ).union(representatives)
    return deduplicated.select(aliased.columns).toDF(*docs.columns)
