"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Pieces are sorted by length and assigned round-robin to *pools* of bounded size, so each pool is a
stratified sample of the corpus and packs about as efficiently as the full dataset. Each pool is
optimized by an island-model genetic algorithm, with one Spark group per *island*. After each epoch,
a shuffle migrates each island's best packing to the next island in a ring topology.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from formleaf.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    build_struct_list_array,
)
from formleaf.llm.batches import (
    BATCH_BYTES,
    add_batch_columns,
    cache_per_worker,
    alias_passthrough_columns,
)
from formleaf.llm.chunks import ID_TYPE, CachedChunkEncoder
from formleaf.llm.genetic import Island
from formleaf.operators.skew import add_row_numbers, assign_range_slices
from formleaf.workspace import pin, pin_result

CAPACITY = 1024

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)
_PACKINGS_SCHEMA = (
    "pool long, island long, lengths array<int>, bins array<int>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``children`` is the offspring count per island and epoch."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children: int = 40
    seed: int = 0


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    added_tokens = [
        token
        for token in tokenizer.get_added_tokens_decoder().values()
        if not token.special
    ]
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
        or added_tokens
    ):
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE that leaves text as it is."
        )
    return tokenizer


def _build_chunk_encoder(tokenizer_json: str) -> CachedChunkEncoder:
    tokenizer = _load_tokenizer(tokenizer_json)
    vocabulary = tokenizer.get_vocab()
    # Byte-level tokens use one character per byte, so string length equals byte length.
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(chunks: list[str]) -> list[bytes]:
        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        chunk_offsets = sizes_to_offsets([len(chunk.encode()) for chunk in chunks])
        id_offsets = (
            np.searchsorted(sizes_to_offsets(token_byte_lengths[ids]), chunk_offsets)
            * ID_TYPE.itemsize
        )
        packed_ids = ids.tobytes()
        return [packed_ids[start:end] for start, end in pairwise(id_offsets.tolist())]

    return CachedChunkEncoder(encode)


def _split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, capacity: int
) -> pa.Array:
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (doc_lengths - (piece_counts - 1) * capacity).repeat(
        piece_counts
    ) + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    terminated_ids = np.insert(ids, offsets[1:], end_id)
    packed_ids = binary_array(
        terminated_ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize
    )
    fields = {
        "piece": piece_indices,
        "start": ends - lengths,
        "length": lengths,
        "ids": packed_ids,
    }
    return build_struct_list_array(sizes_to_offsets(piece_counts), **fields)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, which are
    packed as little-endian 32-bit integers. Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields just ``end_id``, and special token strings are encoded
    as ordinary text. Rows with null or duplicate IDs are processed normally, and empty input
    returns no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    _load_tokenizer(tokenizer_json)
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_chunk_encoder(tokenizer_json)
    )

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        return [_split_token_ids(*get_encoder().ids(texts), end_id, capacity)]

    # Use smaller batches because the tokenizer and its word cache take up much of a worker's memory.
    texts_df = docs.select("doc_id", "text")
    tokenized_df = add_batch_columns(
        texts_df,
        _PIECES_SCHEMA,
        tokenize_batch,
        dropped=["text"],
        batch_bytes=BATCH_BYTES // 2,
    )
    return tokenized_df.select("doc_id", F.inline("pieces"))


def _run_epoch(
    packings: DataFrame,
    epoch: int,
    capacity: int,
    config: EvolutionConfig,
    num_partitions: int,
):
    def evolve_island(rows: pa.Table) -> pa.Table:
        pool_id = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch:
            # Row order is not guaranteed, so sort to keep task retries deterministic.
            population = sorted(
                (packing.values.to_numpy() for packing in rows["bins"]),
                key=np.ndarray.tobytes,
            )
        else:
            population = island.found(config.population)
        survivors = island.evolve(population, config.population, config.children)
        costs, bins = zip(*survivors, survivors[0])
        int_list_type = pa.list_(pa.int32())
        return pa.table(
            {
                "pool": [pool_id] * len(costs),
                "island": [island_id] * len(survivors)
                + [(island_id + 1) % config.islands],
                "lengths": pa.array([lengths] + [None] * len(survivors), int_list_type),
                "bins": pa.array(
                    [packing.astype(np.int32) for packing in bins], int_list_type
                ),
                "cost": costs,
            }
        )

    island_groups = packings.repartition(num_partitions, "pool", "island").groupBy(
        "pool", "island"
    )
    return island_groups.applyInArrow(evolve_island, _PACKINGS_SCHEMA)


def _plan_packing(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each ``item``."""
    length = F.col("length")
    is_invalid = ~length.between(1, capacity) | F.isnull(length)
    invalid_count, short_count = items.select(
        F.count_if(is_invalid), F.count_if(length < capacity)
    ).first()
    if invalid_count:
        raise ValueError(f"Every piece must have a length of 1 to {capacity}.")
    pool_count = max(1, math.ceil(short_count / config.pool_size))

    order_cols = ["length", "doc_id", "piece", "item"]
    sliced_df = assign_range_slices(
        items.withColumn("all", F.lit(0)), ["all"], order_cols
    )
    ranked_df = pin(
        add_row_numbers(sliced_df, ["all"], order_cols).select(
            "position", "length", "item"
        )
    )
    members = F.sort_array(
        F.collect_list(F.struct("position", "length", "item"))
    ).alias("members")
    pooled_df = ranked_df.where(length < capacity).withColumn(
        "pool", F.col("position") % pool_count
    )
    pools = pooled_df.groupBy("pool").agg(members)

    packings = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(config.islands - 1))).alias(
            "island"
        ),
        F.col("members.length").cast("array<int>").alias("lengths"),
    )
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        pool_count * config.islands, max(2 * parallelism, pool_count // 16)
    )
    for epoch in range(config.epochs):
        packings = _run_epoch(packings, epoch, capacity, config, num_partitions)
    best_packings = packings.groupBy("pool").agg(
        F.min(F.struct("cost", "bins")).bins.alias("bin")
    )

    binned_df = pools.join(best_packings, "pool").select(
        "pool", F.inline(F.arrays_zip("members", "bin"))
    )
    bin_window = Window.partitionBy("pool", "bin").orderBy(F.desc("position"))
    short_piece_plan = binned_df.select("pool", "bin", "members.*").select(
        "item",
        F.first("position").over(bin_window).alias("sequence_id"),
        (F.sum(length).over(bin_window) - length).alias("offset"),
    )
    return short_piece_plan.union(
        ranked_df.where(length == capacity).select("item", "position", F.lit(0))
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    Each sequence holds at most ``capacity`` tokens, with its pieces contiguous from offset 0. No
    pool uses more sequences than best-fit decreasing would. Duplicate rows are packed separately.
    Ties in length are broken by ID, so the result does not depend on partitioning. The search uses
    only lengths; other columns are materialized once and joined back to the result. Empty input
    returns no rows.
    """
    if min(config.pool_size, config.islands, config.population, config.epochs) < 1:
        raise ValueError(
            "pool_size, islands, population and epochs must be at least 1."
        )
    pieces = pieces.drop("sequence_id", "offset")
    required_cols = ("doc_id", "piece", "length")
    aliased_df = alias_passthrough_columns(pieces, *required_cols)
    items_df = pin(aliased_df.withColumn("item", F.monotonically_increasing_id()))
    plan = pin_result(
        lambda: _plan_packing(items_df.select("item", *required_cols), capacity, config)
    )
    packed_df = items_df.join(plan, "item").select(
        *aliased_df.columns, "sequence_id", "offset"
    )
    return packed_df.toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's ``ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
