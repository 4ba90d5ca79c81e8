"""Test that the pigeonhole search finds the same connected components as all-pairs fingerprint comparison."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from formleaf.llm import hamming, queries, simhash
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    read_document_texts,
    generate_text,
)


def within_hamming_distance(distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    actual = hamming.allocate_thresholds(costs).T.tolist()
    for query_costs, thresholds in zip(costs.transpose(2, 0, 1), actual):
        totals = {
            allocation: query_costs[range(3), np.add(allocation, 1)].sum()
            for allocation in valid_allocations
        }
        assert tuple(thresholds) == min(totals, key=totals.get)


def test_correlated_bits_are_grouped_together():
    rng = np.random.default_rng(1)
    group_by_bit = rng.permutation(64) % 4
    bits = rng.integers(2, size=(2000, 4))[:, group_by_bit] ^ (
        rng.random((2000, 64)) < 0.2
    )
    bit_groups = hamming.group_bits(bits.T @ bits, len(bits), 4)
    assert sorted(tuple(set(group_by_bit[group])) for group in bit_groups) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("distance", "tile"), [(4, hamming.TILE), (4, 16), (1, 16), (7, 64)]
)
def test_spanning_edges_preserve_components_for_chains_and_dense_cluster(
    spark, distance, tile
):
    rng, values = random.Random(distance), set()

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for value in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))):
        values.update(
            value := flip_bits(value, distance + rng.randrange(4) // 3)
            for _ in range(8)
        )
    values.update(flip_bits(0, rng.randrange(5)) for _ in range(300))
    signed_values = [value - (value >> 63 << 64) for value in values]
    fingerprints_df = spark.createDataFrame(
        [(x,) for x in signed_values], "fingerprint long"
    ).coalesce(2)

    edges = {
        frozenset(edge)
        for edge in hamming.find_spanning_edges(
            fingerprints_df, distance, tile
        ).collect()
    }
    actual = by_hand.connected_components(
        signed_values, lambda *pair: frozenset(pair) in edges
    )
    assert actual == by_hand.connected_components(
        signed_values, within_hamming_distance(distance)
    )


def test_handles_edge_case_rows_and_long_text(spark):
    rows = [*EDGE_CASE_ROWS, (30, generate_text(1, 70_000)), (31, "a b c d e")]
    result = simhash.find_near_duplicates(
        add_conflicting_columns(make_corpus(spark, rows), "fingerprint")
    ).collect()
    fingerprints = [(doc_id, by_hand.simhash(text)) for doc_id, text in rows]
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_fingerprint = {
        fingerprint: doc_id for doc_id, fingerprint in rows_with_id
    }
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == Counter(
        (*row, min_id_by_fingerprint.get(row[1])) for row in fingerprints
    )


def test_keeps_one_document_per_component(spark):
    text = generate_text(1, 3000)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (None, text.upper()),
        (None, "other"),
        (3, "its own"),
    ]
    docs = add_conflicting_columns(
        make_corpus(spark, rows), "component_id", "text_hash"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert {row[:2] for row in deduplicated_df.collect()} == {rows[1], *rows[3:]}


def test_keeps_one_row_deterministically_when_minimum_id_is_tied(spark):
    first, second, third = (generate_text(seed, 3000) for seed in (1, 2, 3))
    groups = [
        [(1, first), (1, first), (1, f"{first} more"), (2, first)],
        [(1, second), (1, second.upper())],
        [(None, third), (None, third)],
        [(4, None), (4, ""), (5, " ")],
        [(1, "alone under a repeated id")],
    ]
    rows = [row for group in groups for row in group]
    result, reversed_result = (
        simhash.drop_near_duplicates(make_corpus(spark, ordering))
        for ordering in (rows, rows[::-1])
    )
    result = result.collect()
    retained_ids = [[row.doc_id for row in result if row in group] for group in groups]
    assert retained_ids == [[1], [1], [None], [4], [1]]
    assert set(result) == set(reversed_result.collect())


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_all_pairs_comparison(spark, given_dir):
    actual = {
        row.doc_id: row
        for row in queries.simhash_components(spark, given_dir).collect()
    }
    fingerprints = {
        doc_id: by_hand.simhash(text)
        for doc_id, text in read_document_texts(given_dir).items()
    }
    component_ids = by_hand.connected_components(
        fingerprints,
        lambda a, b: within_hamming_distance(4)(fingerprints[a], fingerprints[b]),
    )
    assert actual == {
        doc_id: (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
