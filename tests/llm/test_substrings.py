"""Test that seed-and-extend deduplication removes the same words as brute-force window comparison."""

import random
from collections import Counter

import pytest

from formleaf.llm import queries, substrings
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    generate_text,
)
from tests.support.compare import assert_matches_sql


def assert_matches_reference(spark, rows, min_words, **settings):
    annotated_rows = substrings.annotate_repeated_substrings(
        make_corpus(spark, rows), min_words, **settings
    ).collect()
    expected = by_hand.deduplicate_words([row[:2] for row in annotated_rows], min_words)
    assert Counter(row[:2] for row in annotated_rows) == Counter(rows)
    for row, expected_words in zip(annotated_rows, expected):
        assert by_hand.split_words(row.kept_text) == expected_words
        assert row.n_words == len(by_hand.split_words(row.text))
        assert (
            row.n_removed
            == row.n_words - len(expected_words)
            == sum(repeat.length for repeat in row.repeats)
        )
    return annotated_rows


@pytest.mark.parametrize(
    ("min_words", "crowd", "block_bytes", "fan_in"),
    [
        (13, 2000, 1 << 20, 4096),
        (13, 3, 900, 4096),
        (4, 9, 2000, 4096),
        (1, 1, 5000, 4096),
        (13, 3, 900, 8),
        (6, 2000, 900, 4),
    ],
)
def test_small_vocabulary_texts_match_reference(
    spark, min_words, crowd, block_bytes, fan_in
):
    rng = random.Random(min_words)

    def make_random_text():
        vocabulary = ["a", "b", "long-word-1-in-the-middle"]
        words = rng.choices(vocabulary, [9, 9, 1], k=rng.randrange(90))
        return "".join(word + rng.choice(["  ", "\n", " ", " "]) for word in words)

    rows = [
        (rng.randrange(200), make_random_text().replace("1", str(n % 2)))
        for n in range(120)
    ]
    settings = {"crowd": crowd, "block_bytes": block_bytes, "fan_in": fan_in}
    annotated_rows = assert_matches_reference(
        spark, rows + EDGE_CASE_ROWS, min_words, **settings
    )
    assert (
        0
        < sum(row.n_removed for row in annotated_rows)
        < sum(row.n_words for row in annotated_rows)
    )


def test_reports_maximal_repeat_with_source_and_preserves_whitespace(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 12)
    rows = [
        (9, f"Before\n\n{passage.replace(' ', '\t')}  after,\n{short_passage} "),
        (4, f"{short_passage} x {passage} y {passage}"),
        (6, passage),
    ]
    rows_by_id = {row.doc_id: row for row in assert_matches_reference(spark, rows, 13)}
    assert (rows_by_id[9].kept_text, rows_by_id[9].repeats) == (
        f"Before\n\nafter,\n{short_passage} ",
        [(1, 60, 4)],
    )
    assert (rows_by_id[4].kept_text, rows_by_id[6].kept_text) == (rows[1][1], "")


@pytest.mark.parametrize(("block_bytes", "fan_in"), [(200_000, 4096), (20_000, 6)])
def test_handles_passage_shared_by_all_documents_and_long_text(
    spark, block_bytes, fan_in
):
    passage = generate_text(0, 20)
    rows = [
        (n, f"{generate_text(n, 9)} {passage} {generate_text(-n, 9)}")
        for n in range(1, 3000)
    ]
    rows.append((5000, f"{generate_text(1, 300_000)} {passage}"))
    assert_matches_reference(spark, rows, 13, block_bytes=block_bytes, fan_in=fan_in)


def test_preserves_extra_columns_and_replaces_conflicting_columns(spark):
    docs = add_conflicting_columns(
        make_corpus(
            spark, [(1, generate_text(1, 20)), (2, generate_text(1, 20)), (3, None)]
        ),
        "N_WORDS",
    )
    assert substrings.annotate_repeated_substrings(docs).columns[2:5] == [
        "odd.`name`",
        "c0",
        "n_words",
    ]
    assert (
        sorted(substrings.drop_repeated_substrings(docs).collect())
        == docs.where("doc_id != 2").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.annotate_repeated_substrings(make_corpus(spark, [])).collect() == []
    )


def test_query_matches_reference_sql(spark, given_dir):
    result = queries.substring_dedup(spark, given_dir)
    assert_matches_sql(result, queries.REPEATED_WORDS_SQL, given_dir)
