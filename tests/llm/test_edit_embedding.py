"""Tests for edit-distance embeddings and near-duplicate detection by LSH banding and verification."""

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formleaf.llm import edit_embedding, queries
from formleaf.llm.edit_embedding import EditEmbedding
from formleaf.llm.gram_bands import NgramLSH
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    read_document_texts,
    generate_text,
)

LETTERS = string.ascii_lowercase + " é中"


def random_text(rng, length):
    return "".join(rng.choices(LETTERS, k=length))


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = text[:pos] + random_text(rng, added) + text[pos + removed :]
    return text


def to_sample_arrays(*columns):
    fingerprints = EditEmbedding().fingerprints(*map(pa.array, columns))
    return [
        np.array([list(fp) for fp in column.to_pylist()]) for column in fingerprints
    ]


def test_similarity_decreases_with_edits_and_is_robust_to_shift():
    rng = random.Random(0)
    texts = [random_text(rng, 2000) for _ in range(30)]
    variants = [
        [apply_random_edits(rng, text, num_edits) for text in texts]
        for num_edits in (0, 1, 5, 25, 2000)
    ]
    original, shifted, *edited = to_sample_arrays(
        texts, ["x" + text for text in texts], *variants
    )
    similarities = [(original == samples).mean() for samples in edited]
    assert similarities == sorted(similarities, reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.9 and similarities[-1] < 0.1
    assert (original == shifted).mean() > 0.9


@pytest.mark.parametrize("length", [200, 60_000])
def test_samples_cover_entire_text_uniformly(length):
    rng = random.Random(length)
    text = random_text(rng, length)
    original, edited = to_sample_arrays(
        [text], [text[: length * 3 // 4] + random_text(rng, length // 4)]
    )
    assert (original == edited).mean() == pytest.approx(0.75, abs=0.1)


def test_fingerprint_depends_only_on_text(spark):
    docs = add_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS), "fingerprint")
    result = edit_embedding.fingerprint(docs).collect()
    assert Counter(row[:2] for row in result) == Counter(EDGE_CASE_ROWS)
    for row in result:
        assert (
            list(row.fingerprint) == to_sample_arrays([row.text or ""])[0][0].tolist()
        )
        assert any(row.fingerprint) == bool(row.text)


def reference_embedding_walk(embedding, text):
    """Fingerprint one text step by step, using the embedding's random bits and sampling schedule."""
    char_classes = [ord(char) % 255 + 1 for char in text]
    schedule = embedding._schedule()
    random_bits = np.vstack(
        [embedding._coins(step) for step in range(0, 3 * len(text) + 256, 256)]
    )
    samples_per_walk = embedding.bands_per_walk * edit_embedding.SAMPLES_PER_BAND
    samples = [0] * embedding.walks * samples_per_walk
    for walk in range(embedding.walks):
        pos = step = 0
        while pos < len(text):
            for sample_idx, salt in zip(*schedule.get(step, ())):
                if sample_idx // samples_per_walk == walk:
                    samples[sample_idx] = (char_classes[pos] + salt) % 256
            pos += int(random_bits[step, 256 * walk + char_classes[pos]])
            step += 1
    return samples


@pytest.mark.parametrize("few_texts", [0, 2, 100])
def test_fingerprints_match_reference_walk(monkeypatch, few_texts):
    monkeypatch.setattr(edit_embedding, "FEW_TEXTS", few_texts)
    texts = [
        random_text(random.Random(length), length)
        for length in (0, 1, 128, 5000, 40, 700)
    ]
    assert to_sample_arrays(texts)[0].tolist() == [
        reference_embedding_walk(EditEmbedding(), text) for text in texts
    ]


def test_similarity_and_shared_bands_count_matching_samples(spark):
    pair_df = spark.createDataFrame(
        [(bytes(24), bytes(7) + b"\xff\xff" + bytes(15))], ["a", "b"]
    )
    metrics = edit_embedding.fingerprint_similarity(
        "a", "b"
    ), edit_embedding.count_shared_bands("a", "b")
    assert pair_df.select(*metrics).first() == (22 / 24, 1)


@settings(deadline=None, max_examples=1000)
@given(st.text("aé", max_size=14), st.text("aé", max_size=14), st.integers(0, 8))
def test_verification_matches_full_edit_distance(left, right, max_edits):
    expected = by_hand.edit_distance(left, right) <= max_edits
    assert edit_embedding.is_within_edit_distance(left, right, max_edits) == expected


@pytest.mark.parametrize("columns", [1, 7, 192])
def test_verification_is_exact_as_row_window_slides(monkeypatch, columns):
    monkeypatch.setattr(edit_embedding, "_COLUMNS_AT_ONCE", columns)
    rng = random.Random(columns)
    for _ in range(25):
        left = random_text(rng, rng.randrange(150, 300))
        right = apply_random_edits(rng, left, rng.randrange(90))[rng.randrange(20) :]
        right += random_text(rng, rng.randrange(20))
        distance = by_hand.edit_distance(left, right)
        assert edit_embedding.is_within_edit_distance(left, right, distance)
        assert not edit_embedding.is_within_edit_distance(left, right, distance - 1)


def test_edit_threshold_scales_with_text_length(spark):
    rng, texts = random.Random(4), []
    for seed in range(3):
        words = generate_text(seed, 2000).split()
        edited_words = [
            random_text(rng, 4) if i % 50 == 49 else word
            for i, word in enumerate(words)
        ]
        texts += [" ".join(words), " ".join(edited_words)]
        assert not edit_embedding.is_within_edit_distance(*texts[-2:], 100)
    for num_edits in (1000, 1001):
        text = random_text(rng, 10_000)
        texts += [text, text[:-num_edits] + "#" * num_edits]
    result = edit_embedding.cluster_near_duplicates(
        make_corpus(spark, enumerate(texts))
    )
    assert [row.class_id for row in sorted(result.collect())] == [
        0,
        0,
        2,
        2,
        4,
        4,
        6,
        6,
        8,
        9,
    ]


@settings(deadline=None, max_examples=500)
@given(st.text("abé中", max_size=14), st.text("abé中", max_size=14))
def test_bigram_lower_bound_never_exceeds_edit_distance(left, right):
    counts = map(edit_embedding.bigram_counts, (left, right))
    assert edit_embedding.edit_distance_lower_bound(*counts) <= by_hand.edit_distance(
        left, right
    )


def test_clustering_matches_brute_force_for_many_texts_near_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(edit_embedding, "TILE", 8)
    rng = random.Random(3)
    original = random_text(rng, 600)
    texts = [apply_random_edits(rng, original, rng.randrange(1, 8)) for _ in range(60)]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:20]]
    texts += [original + random_text(rng, 40) for _ in range(20)]

    def is_match(i, j):
        return edit_embedding.is_within_edit_distance(texts[i], texts[j], 5)

    result = dict(
        edit_embedding.cluster_near_duplicates(
            make_corpus(spark, enumerate(texts)), 5
        ).collect()
    )
    assert result == by_hand.connected_components(range(len(texts)), is_match)
    assert 20 < len(set(result.values())) < 80


def test_clustering_matches_brute_force_near_max_edit_ratio(spark):
    rng, texts = random.Random(5), []
    for length in (20, 100, 600, 4000) * 8:
        text = random_text(rng, length)
        texts += [
            text,
            apply_random_edits(rng, text, length * 9 // 100),
            apply_random_edits(rng, text, length // 7),
        ]

    def is_match(i, j):
        max_edits = max(len(texts[i]), len(texts[j])) // 10
        return edit_embedding.is_within_edit_distance(texts[i], texts[j], max_edits)

    result = dict(
        edit_embedding.cluster_near_duplicates(
            make_corpus(spark, enumerate(texts))
        ).collect()
    )
    assert result == by_hand.connected_components(range(len(texts)), is_match)
    assert 32 < len(set(result.values())) <= 64


@pytest.mark.parametrize("share", [0.02, 0.1, 0.2])
@pytest.mark.parametrize("length", [100, 3000])
def test_ngram_lsh_has_high_recall_at_max_edit_ratio(share, length):
    rng = random.Random(6)
    lsh = NgramLSH(share)
    hits = 0
    for _ in range(200):
        text = random_text(rng, length)
        pair = text, apply_random_edits(rng, text, int(share * length))
        left_bands, right_bands = (lsh.of(np.array([*map(ord, doc)])) for doc in pair)
        hits += (left_bands == right_bands).any()
    assert hits >= 194


def test_transitive_matches_are_preserved_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(edit_embedding, "TILE", 5)
    prefix = random_text(random.Random(2), 5000)
    texts = [prefix + "x" * length for length in (*range(0, 14, 2), *range(20, 30, 2))]
    single_band = EditEmbedding(walks=1, bands_per_walk=1)
    result = edit_embedding.cluster_near_duplicates(
        make_corpus(spark, enumerate(texts)), 2, embedding=single_band
    )
    assert [row.class_id for row in sorted(result.collect())] == [0] * 7 + [7] * 5


def test_text_replication_is_bounded_regardless_of_shared_bands(spark, monkeypatch):
    rows_verified = spark.sparkContext.accumulator(0)
    original_verify = edit_embedding._verify
    rng = random.Random(8)
    prefix = random_text(rng, 800)
    texts = [prefix + random_text(rng, 200) for _ in range(30)]
    texts.append(apply_random_edits(rng, texts[-1], 20))

    def verify_spy(tile, *limits):
        rows_verified.add(len(tile))
        return original_verify(tile, *limits)

    monkeypatch.setattr(edit_embedding, "_verify", verify_spy)
    result = edit_embedding.cluster_near_duplicates(
        make_corpus(spark, enumerate(texts))
    )
    assert [row.class_id for row in sorted(result.collect())] == [*range(30), 29]
    assert len(texts) <= rows_verified.value <= 8 * len(texts)


def test_clusters_near_duplicates_but_not_texts_sharing_only_a_prefix(spark):
    rng = random.Random(1)
    prefix = random_text(rng, 70)
    originals = [
        prefix * (n < 5) + random_text(rng, 30 if n < 5 else 100) for n in range(10)
    ]
    texts = [
        apply_random_edits(rng, text, num_edits)
        for text in originals
        for num_edits in (0, 0, 1, 1)
    ]
    rng.shuffle(texts)
    result = dict(
        edit_embedding.cluster_near_duplicates(
            make_corpus(spark, enumerate(texts)), max_edits=3
        ).collect()
    )
    expected = by_hand.connected_components(
        range(40), lambda i, j: by_hand.edit_distance(texts[i], texts[j]) <= 3
    )
    assert result == expected and len(set(expected.values())) == 10


def test_clustering_handles_edge_case_rows_and_empty_input(spark):
    docs = add_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS), "node", "class_id"
    )
    singletons = [(doc_id, doc_id) for doc_id, text in EDGE_CASE_ROWS if text]
    result = edit_embedding.cluster_near_duplicates(docs).collect()
    assert Counter(result) == Counter([*singletons, (1, 1), (2, 1), (None, 1)])
    assert (
        edit_embedding.cluster_near_duplicates(make_corpus(spark, [])).collect() == []
    )


def test_job_clusters_exact_and_near_duplicates(spark, given_dir):
    texts = read_document_texts(given_dir)
    result = queries.near_copies_by_edits(spark, given_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assignments = {(texts[row.doc_id], row.class_id) for row in result}
    assert (
        len({row.class_id for row in result})
        < len(set(texts.values()))
        == len(assignments)
    )


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left):
        prev_row, row = row, [i + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab中", max_size=12),
    st.text("ab中", max_size=12),
    st.sampled_from([0, 0.2, 0.5]),
)
def test_stripping_common_prefix_and_suffix_preserves_result(left, right, edit_ratio):
    max_edits = int(edit_ratio * max(len(left), len(right)))
    assert edit_embedding._is_near_duplicate(left, right, edit_ratio) == (
        reference_edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("columns_at_once", [1, 5, 16])
def test_band_narrowing_preserves_optimal_alignment(monkeypatch, columns_at_once):
    monkeypatch.setattr(edit_embedding, "_COLUMNS_AT_ONCE", columns_at_once)
    rng = random.Random(columns_at_once)
    for _ in range(200):
        left = "".join(rng.choices("abc", k=50))
        right = apply_random_edits(rng, left, rng.randrange(30))[rng.randrange(9) :]
        distance = reference_edit_distance(left, right)
        assert edit_embedding.is_within_edit_distance(left, right, distance)
        assert not edit_embedding.is_within_edit_distance(left, right, distance - 1)


def test_only_pairs_sharing_a_band_are_verified(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 120) for _ in range(40)]
    pairs = [
        (text, text[: 120 - i] + random_text(rng, i)) for i, text in enumerate(texts)
    ]
    pairs += [
        (None, ""),
        ("a", "a"),
        ("a", "a"),
        (texts[0], texts[1]),
        (texts[0], None),
    ]
    pairs_df = add_conflicting_columns(
        spark.createDataFrame(pairs, "old string, new string"), "verified"
    )
    compared_df = edit_embedding.compare_text_pairs(pairs_df, "old", "new")
    shared_bands_col = edit_embedding.count_shared_bands(
        "old_fingerprint", "new_fingerprint"
    )
    result = compared_df.select("old", "new", "verified", shared_bands_col).collect()
    for old, new, verified, shared_bands in result:
        old, new = old or "", new or ""
        is_near_duplicate = (
            reference_edit_distance(old, new) <= max(len(old), len(new)) // 10
        )
        assert verified == (is_near_duplicate if shared_bands else None)
    assert len(result) == len(pairs) and {row.verified for row in result} == {
        True,
        False,
        None,
    }
    assert (
        edit_embedding.compare_text_pairs(pairs_df.limit(0), "old", "new").collect()
        == []
    )
