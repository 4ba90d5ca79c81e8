"""Exact text deduplication by full byte comparison in Patricia tries.

Duplicates are pre-aggregated within each batch, so even a text that makes up a third of the corpus
is shuffled only once per batch. Texts are then partitioned by length and hash, and each task inserts
its partition into a compressed radix trie. The partition count scales with the corpus size in
bytes. When a trie exceeds its memory budget, it spills whole subtrees to shared storage, and the
next pass repartitions them.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.llm.arrays import binary_array, byte_view, lower_ascii
from formleaf.llm.batches import (
    BATCH_BYTES,
    add_batch_columns,
    split_batches_by_bytes,
    alias_passthrough_columns,
)
from formleaf.operators.skew import skew_safe_join, materialize_for_join
from formleaf.workspace import pin, relay

TRIE_BYTES = 128 << 20
NODE_BYTES = 400

# (text bytes, smallest ID among its occurrences, occurrence count)
Entry = tuple[bytes, int | None, int]

_RESULT_SCHEMA = "key binary, least long, copies long, text_sha256 string"
_RESULT_ARROW_TYPES = (pa.binary(), pa.int64(), pa.int64(), pa.string())


class _TrieNode:
    """A trie node. ``weight`` is the byte size of its subtree's texts; zero marks a spilled one."""

    __slots__ = ("label", "children", "weight", "least", "copies")

    def __init__(self, label: bytes, weight: int = 0):
        self.label, self.weight = label, weight
        self.children: dict[int, _TrieNode] = {}
        self.least, self.copies = None, 0


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    size = min(len(label), len(key) - depth)
    mismatches = np.frombuffer(label, np.uint8, size) != np.frombuffer(
        key, np.uint8, size, depth
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else size


def _iter_entries(node: _TrieNode, prefix: bytes) -> Iterator[Entry]:
    stack = [(node, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.copies:
            yield key, node.least, node.copies
        stack += [(child, key) for child in node.children.values()]


class PatriciaTrie:
    """A radix trie over byte strings, limited to ``budget`` bytes unless it holds a single key."""

    def __init__(self, budget: int):
        self.budget = budget
        self._root = _TrieNode(b"")

    def entries(self) -> Iterator[Entry]:
        """Yield the entries of all terminal nodes. No occurrence of these keys has been spilled."""
        return _iter_entries(self._root, b"")

    def insert(self, key: bytes, least: int | None, copies: int) -> list[Entry]:
        """Insert ``copies`` occurrences of ``key`` and return any entries that must be spilled."""
        node, depth, path = self._root, 0, [self._root]
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _TrieNode(key[depth:])
            elif not child.weight:
                return [(key, least, copies)]
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(child.label, key, depth)
                suffix_node = child
                child = _TrieNode(suffix_node.label[:prefix_len], suffix_node.weight)
                suffix_node.label = suffix_node.label[prefix_len:]
                child.children[suffix_node.label[0]] = suffix_node
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
            path.append(node)
        if not node.copies:
            for path_node in path:
                path_node.weight += len(key) + NODE_BYTES
        node.copies += copies
        if node.least is None or (least is not None and least < node.least):
            node.least = least

        spilled = []
        while self._root.weight > self.budget and (subtree := self._spill_subtree()):
            spilled += subtree
        return spilled

    def _spill_subtree(self) -> list[Entry]:
        """Evict the largest subtree of the topmost branching node and return its entries.

        A tombstone replaces the subtree, so later keys on that branch are spilled as well.
        """
        path = [self._root]
        while path[-1].weight == self._root.weight:
            branches = [child for child in path[-1].children.values() if child.weight]
            if not branches:
                return []
            path.append(max(branches, key=lambda child: child.weight))
        *ancestors, subtree = path
        ancestors[-1].children[subtree.label[0]] = _TrieNode(subtree.label[:1])
        for node in ancestors:
            node.weight -= subtree.weight
        return list(_iter_entries(subtree, b"".join(node.label for node in ancestors)))


def _keys(texts: pa.Array, fold_case: bool) -> pa.Array:
    return lower_ascii(texts) if fold_case else binary_array(*byte_view(texts))


def _preaggregate_duplicates(
    batches: Iterable[pa.RecordBatch], fold_case: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", 2 * BATCH_BYTES):
        # Arrow's group_by never releases its memory, so group by dictionary codes instead of texts.
        keys = _keys(batch["text"], fold_case).cast(pa.binary()).dictionary_encode()
        grouped = pa.table({"code": keys.indices, "id": batch["id"]}).group_by(
            "code", False
        )
        codes, min_ids, counts = grouped.aggregate(
            [("id", "min"), ([], "count_all")]
        ).columns
        aggregated = {
            "key": keys.dictionary.take(codes),
            "least": min_ids,
            "copies": counts,
        }
        yield from pa.table(aggregated).to_batches()


def _build_result_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(_RESULT_ARROW_TYPES)
    ]
    return pa.record_batch(columns, names=["key", "least", "copies", "text_sha256"])


def _deduplicate_partition(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield spilled entries with their keys, then completed duplicate groups with their digests."""
    trie = PatriciaTrie(budget)
    for batch in split_batches_by_bytes(batches, "key"):
        entries = zip(*(column.to_pylist() for column in batch.columns))
        yield _build_result_batch(
            [(*spilled, None) for entry in entries for spilled in trie.insert(*entry)]
        )
    groups = (entry for entry in trie.entries() if entry[2] > 1)
    yield _build_result_batch(
        [(None, *group, hashlib.sha256(key).hexdigest()) for key, *group in groups]
    )


def _weigh(rows: DataFrame, column: str) -> int:
    """Return an upper bound on the trie memory, in bytes, needed for the values of ``column``."""
    size = F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
    return rows.select(F.sum(size + NODE_BYTES)).first()[0] or 0


def _find_duplicate_groups(
    entries: DataFrame, total_bytes: int, budget: int
) -> DataFrame:
    """Return the digest, smallest ID and size of each group of two or more identical texts.

    Each pass uses enough partitions for its ``total_bytes`` to fill half of each trie's budget.
    """
    all_groups = None
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    with relay() as advance:
        for salt in count():
            num_partitions = max(parallelism, math.ceil(2 * total_bytes / budget))
            partitioned = entries.repartition(
                num_partitions, F.length("key"), F.xxhash64(F.lit(salt), "key")
            )
            results = advance(
                partitioned.mapInArrow,
                partial(_deduplicate_partition, budget=budget),
                _RESULT_SCHEMA,
            )
            groups = pin(results.where(F.isnull("key")).drop("key"))
            all_groups = (
                groups if all_groups is None else all_groups.unionByName(groups)
            )
            entries = results.where(F.isnotnull("key")).drop("text_sha256")
            if not (total_bytes := _weigh(entries, "key")):
                return all_groups


def mark_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fold_case: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Annotate each row with its exact-duplicate group and the ID to keep from that group.

    Adds ``text_sha256``, ``keep_id`` (the group's ``"smallest"`` or ``"largest"`` ID),
    ``group_size`` and ``kept``. With ``fold_case``, ASCII letters are lowercased before comparison
    and hashing.

    Null text is treated as empty, and long texts are not truncated. A null ID is kept only if its
    group has no non-null ID. Duplicate rows all count toward ``group_size``, and every row with the
    group's ``keep_id`` is marked ``kept``. Empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'.")
    # The tries track the smallest ID. Bitwise NOT reverses the sort order and is its own inverse.
    sort_key = F.bitwise_not if keep == "largest" else F.positive
    texts = docs.select(sort_key(F.col("doc_id").cast("long")).alias("id"), "text")
    entries = texts.mapInArrow(
        partial(_preaggregate_duplicates, fold_case=fold_case),
        "key binary, least long, copies long",
    )
    groups = _find_duplicate_groups(entries, _weigh(texts, "text"), trie_bytes).select(
        "text_sha256",
        sort_key("least").alias("keep_id"),
        F.col("copies").alias("group_size"),
    )

    def compute_digests(batch: pa.Array) -> list[list[str]]:
        return [
            [
                hashlib.sha256(key.as_buffer()).hexdigest()
                for key in _keys(batch, fold_case)
            ]
        ]

    hashed_docs = add_batch_columns(
        docs, "text_sha256 string", compute_digests, dropped=["keep_id", "group_size"]
    )
    joined = skew_safe_join(
        hashed_docs, materialize_for_join(groups), ["text_sha256"], "left"
    )
    singleton_defaults = {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    filled = joined.withColumns(
        {
            name: F.coalesce(name, default)
            for name, default in singleton_defaults.items()
        }
    )
    return filled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_duplicates(
    docs: DataFrame, keep: str = "smallest", fold_case: bool = False
) -> DataFrame:
    """Keep exactly one row per :func:`mark_duplicates` group, with its columns unchanged.

    If several rows have the group's ``keep_id``, the tie is broken by a hash of their columns.
    """
    aliased_df = alias_passthrough_columns(docs, "doc_id", "text")
    retained_df = mark_duplicates(aliased_df, keep, fold_case).where("kept")
    row_struct = F.struct(*aliased_df.columns)
    duplicate_groups = retained_df.where("group_size > 1").groupBy("text_sha256")
    deduped_df = duplicate_groups.agg(
        F.min_by(row_struct, F.xxhash64(F.to_json(row_struct))).alias("row")
    ).select("row.*")
    return (
        retained_df.where("group_size = 1")
        .select(aliased_df.columns)
        .union(deduped_df)
        .toDF(*docs.columns)
    )
