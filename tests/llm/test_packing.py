"""Tests that packing keeps each token exactly once and the genetic algorithm beats best-fit decreasing."""

from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from formleaf.llm import genetic, packing, queries
from formleaf.llm.chunks import resolve_tokenizer_path
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    read_document_texts,
    generate_text,
)

TOKENIZER = resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_lengths(num_bins):
    """Generate triplets of lengths that exactly fill bins of 100, an optimum greedy packing misses."""
    pairs = np.random.default_rng(0).integers((36, 25), (48, 30), (num_bins, 2))
    return np.append(pairs, 100 - pairs.sum(axis=1))


def test_crossover_injects_well_filled_bins_and_unassigns_displaced_items():
    island = genetic.Island(make_triplet_lengths(50), 100, np.random.default_rng(1))
    receiver, donor = island.found(2)
    child = island.crossover(receiver, donor)

    def group_by_bin(assignments):
        return {
            bin_id: frozenset(np.flatnonzero(assignments == bin_id))
            for bin_id in set(assignments.tolist())
        }

    injected_bins = [
        items
        for bin_id, items in group_by_bin(child).items()
        if bin_id > receiver.max()
    ]
    assert injected_bins and set(injected_bins) <= set(group_by_bin(donor).values())
    assert min(
        island.lengths[list(items)].sum() for items in injected_bins
    ) >= np.median(island.loads(donor))
    injected_items = frozenset().union(*injected_bins)
    evicted_items = frozenset().union(
        *(items for items in group_by_bin(receiver).values() if items & injected_items)
    )
    assert group_by_bin(child)[genetic.UNPLACED] == evicted_items - injected_items
    assert (
        island.best_fit(child).min() == 0
        and island.loads(island.best_fit(child)).max() <= 100
    )


def test_evolution_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = make_triplet_lengths(120).tolist()
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = spark.createDataFrame(rows, ["doc_id", "piece", "length"])
    config = packing.EvolutionConfig(pool_size=180, epochs=2, children=300)
    packed, repartitioned = (
        packing.pack_sequences(pieces_df.repartition(n), 100, config).collect()
        for n in (1, 3)
    )
    assert sorted(packed) == sorted(repartitioned)
    assert (
        count_sequences(packed, 100) <= 126 < by_hand.best_fit_decreasing(lengths, 100)
    )


def test_island_reaches_brute_force_optimum_where_greedy_does_not():
    def next_fit(order):
        num_bins, remaining = 0, 0
        for length in order:
            num_bins, remaining = (
                (num_bins, remaining - length)
                if length <= remaining
                else (num_bins + 1, 100 - length)
            )
        return num_bins

    rng = np.random.default_rng(3)
    instances = [[44, 44, 32, 32, 24, 24], *rng.integers(20, 55, (40, 7)).tolist()]
    optima = [min(map(next_fit, permutations(lengths))) for lengths in instances]
    assert any(
        by_hand.best_fit_decreasing(lengths, 100) > optimum
        for lengths, optimum in zip(instances, optima)
    )
    for lengths, optimum in zip(instances, optima):
        island = genetic.Island(np.array(lengths), 100, rng)
        assert (
            len(island.loads(island.evolve(island.found(6), 6, 100)[0][1])) == optimum
        )


def test_best_packing_migrates_to_next_island(spark):
    rows = [(0, island_id, make_triplet_lengths(30).tolist()) for island_id in range(3)]
    islands_df = spark.createDataFrame(
        rows, "pool long, island long, lengths array<int>"
    )
    config = packing.EvolutionConfig(islands=3, children=20)
    result = packing._run_epoch(islands_df, 0, 100, config, 2).collect()
    for island_id in range(3):
        rng = np.random.default_rng([config.seed, 0, island_id, 0])
        island = genetic.Island(make_triplet_lengths(30), 100, rng)
        initial_population = island.found(config.population)
        elite = island.evolve(initial_population, config.population, 20)[0][1].tolist()
        assert {row.island for row in result if row.bins == elite} == {
            island_id,
            (island_id + 1) % 3,
        }


def test_assembly_is_lossless_for_edge_case_rows_and_long_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [generate_text(1, 20_000), " a" * 31, " a" * 32, "<|endoftext|>"], 20
        ),
    ]
    pieces_df = packing.tokenize_and_split(
        add_conflicting_columns(make_corpus(spark, rows), "pieces"), TOKENIZER, 2, 32
    )
    packed_df = packing.pack_sequences(
        add_conflicting_columns(pieces_df, "offset", "item", "position"), 32
    )
    result = packed_df.collect()

    expected = Counter()
    for (doc_id, _), token_ids in zip(rows, encode_texts(text for _, text in rows)):
        for piece, end in enumerate(
            range((len(token_ids) - 1) % 32 + 1, len(token_ids) + 1, 32)
        ):
            piece_tokens = np.array(token_ids[max(0, end - 32) : end], "<u4")
            expected[
                doc_id,
                piece,
                end - len(piece_tokens),
                len(piece_tokens),
                piece_tokens.tobytes(),
            ] += 1
    assert Counter((*row[:4], bytes(row.ids)) for row in result) == expected
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(result, 32)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in result
    )


def test_handles_empty_input_and_rejects_oversized_piece_and_unsupported_tokenizer(
    spark,
):
    assert queries.build_packing_report(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 to 4"):
        packing.pack_sequences(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 5 AS length"), 4
        )
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_and_split(
            make_corpus(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 2
        )


def test_job_packs_at_least_as_tightly_as_best_fit_decreasing(spark, given_dir):
    texts = read_document_texts(given_dir)
    token_ids = dict(zip(texts, encode_texts(texts.values())))
    result = queries.packed_sequences(spark, given_dir).collect()
    assert sum(row.length for row in result) == sum(map(len, token_ids.values()))
    for row in result:
        assert row.ids_crc32 == crc32(
            np.array(token_ids[row.doc_id][row.start :][: row.length], "<u4")
        )
    greedy_count = by_hand.best_fit_decreasing([row.length for row in result], 1024)
    assert count_sequences(result, 1024) <= greedy_count
