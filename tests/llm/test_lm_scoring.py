"""Tests of the distributed n-gram models against an in-memory reference and held-out labels."""

import numpy as np
import pytest

from formleaf.llm import lm_scoring, queries
from formleaf.llm.batches import read_documents
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    generate_text,
)
from tests.support.compare import read_table_rows


def ids(spark, doc_ids):
    return spark.createDataFrame(
        [(doc_id,) for doc_id in doc_ids], "doc_id long"
    ).coalesce(1)


def infer_vocabulary_size(spark, rows):
    """Infer the vocabulary size from the loss of an empty target model, which is uniform over
    the known words, the unknown token and the end token."""
    scored_df = lm_scoring.cross_entropy_difference(
        make_corpus(spark, rows), ids(spark, [])
    )
    return round(2 ** scored_df.first().target_loss) - 2


@pytest.mark.parametrize(
    ("order", "share", "block", "fan_in"),
    [
        (1, 0.033, 200, 4096),
        (2, 1e-6, 1 << 20, 4096),
        (4, 0.033, 200, 4096),
        (2, 1e-6, 50, 3),
    ],
)
def test_losses_match_leave_one_out_reference(spark, order, share, block, fan_in):
    rows = [(100 + n, generate_text(n, n, 14)) for n in range(40)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, generate_text(1, 20_000, 30)),
        (201, f"{'x' * 65} " * 9),
    ]
    target_ids = [7, 7, 2, None, 999, *range(100, 140, 3)]
    docs = add_conflicting_columns(
        make_corpus(spark, rows), "score", "tokens", "in_target"
    )
    params = order, share, 3.0, block, fan_in
    scored_df = lm_scoring.cross_entropy_difference(
        docs, ids(spark, target_ids), *params
    )

    def to_sorted_array(losses):
        return np.array(
            sorted((doc_id or 0, *values) for doc_id, *values in losses), float
        )

    reference_losses = by_hand.leave_one_out_losses(
        rows, set(target_ids) - {None}, order, share, 3.0
    )
    result = scored_df.select(
        "doc_id", "target_loss", "background_loss", "score"
    ).collect()
    expected = [
        (doc_id, *pair, pair[0] - pair[1])
        for (doc_id, _), pair in zip(rows, reference_losses)
    ]
    assert to_sorted_array(result) == pytest.approx(to_sorted_array(expected))


def test_vocabulary_includes_all_words_meeting_min_frequency(spark):
    rows = [(doc_id, " ".join(map(str, range(doc_id, 70_000)))) for doc_id in range(3)]
    assert infer_vocabulary_size(spark, rows) == 69_999
    scored_df = lm_scoring.cross_entropy_difference(
        make_corpus(spark, rows), ids(spark, [0, 1])
    )
    result = [
        (row.target_loss, row.background_loss) for row in sorted(scored_df.collect())
    ]
    assert np.array(result) == pytest.approx(
        np.array(by_hand.leave_one_out_losses(rows, {0, 1}, 2, 1e-6, 200))
    )


def test_vocabulary_includes_repeated_word_regardless_of_corpus_size(spark):
    rows = [(doc_id, "a " * (300_000 + doc_id)) for doc_id in range(8)]
    assert infer_vocabulary_size(spark, [(8, "twice once"), *rows, (9, "twice")]) == 2


def test_duplicates_score_identically_and_do_not_affect_other_scores(spark):
    rows = [(n, generate_text(n, 200, 60)) for n in range(12)]
    target_df = ids(spark, range(4))
    duplicates = [(100 + n, rows[n % 2 * 8][1]) for n in range(50)]
    baseline, with_duplicates = (
        sorted(
            lm_scoring.cross_entropy_difference(
                make_corpus(spark, corpus_rows), target_df
            ).collect()
        )
        for corpus_rows in (rows, rows + duplicates)
    )
    assert [row[:6] for row in with_duplicates[:12]] == [row[:6] for row in baseline]
    assert {row[1:] for row in with_duplicates[12:]} == {
        (False, *baseline[n][2:6], 26) for n in (0, 8)
    }


def test_handles_empty_target_and_empty_corpus(spark):
    docs = make_corpus(spark, [(1, "a b a"), (2, "b")])
    scored_df = lm_scoring.cross_entropy_difference(docs, ids(spark, []))
    assert [row.target_loss for row in scored_df.collect()] == [2, 2]
    assert lm_scoring.cross_entropy_difference(docs.limit(0), docs).collect() == []


def test_held_out_high_quality_documents_score_better_than_low_quality(
    spark, larger_dir
):
    quality = {
        row["doc_id"]: row["quality"] for row in read_table_rows(larger_dir, "labels")
    }
    target_df = ids(
        spark, [doc_id for doc_id, is_good in quality.items() if is_good and doc_id % 4]
    )
    scored_df = lm_scoring.cross_entropy_difference(
        read_documents(spark, larger_dir), target_df
    )
    held_out = scored_df.where("NOT in_target").collect()
    good_scores, poor_scores = (
        [row.score for row in held_out if quality.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.less.outer(good_scores, poor_scores).mean() >= 0.8


def test_job_scores_every_document(spark, given_dir):
    target_ids = {
        row["doc_id"]
        for row in read_table_rows(given_dir, "labels")
        if row["quality"] == 1
    }
    result = queries.quality_scores(spark, given_dir).collect()
    assert sorted(row[:3] for row in result) == [
        (
            row["doc_id"],
            row["doc_id"] in target_ids,
            len(by_hand.split_words(row["text"])) + 1,
        )
        for row in read_table_rows(given_dir, "documents")
    ]
