"""Test longest common extension (LCE) queries and run detection against brute force, using synthetic texts."""

import random
from itertools import permutations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formleaf.llm import queries
from formleaf.llm.common_extension import (
    DIFFERENCE_COVER,
    MODULUS,
    LCEIndex,
    RangeMinSparseTable,
)
from formleaf.llm.periodic_runs import RunFinder, collapse_periodic_runs, find_runs
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    read_document_texts,
    generate_text,
)
from tests.support.compare import get_final_plan

# Sequences over a small alphabet, built from nested repeats.
PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.builds(
        lambda unit, times, suffix: unit * times + suffix,
        inner,
        st.integers(1, 7),
        inner,
    ),
    max_leaves=6,
).map(lambda symbols: symbols[:160])


def test_difference_cover_contains_every_difference():
    assert sorted(
        (a - b) % MODULUS for a, b in permutations(DIFFERENCE_COVER, 2)
    ) == list(range(1, MODULUS))


@given(st.lists(st.integers(0, 99), min_size=1, max_size=40))
def test_range_minimum_queries(values):
    starts, ends = np.triu_indices(len(values) + 1, 1)
    actual = RangeMinSparseTable(np.array(values)).between(starts, ends)
    assert actual.tolist() == [
        min(values[start:end]) for start, end in zip(starts, ends)
    ]


@settings(max_examples=60, deadline=None)
@given(PERIODIC_SEQUENCES, st.sampled_from([1, 256, 2**30 - 1]))
def test_lce_index_matches_common_prefix_length_for_all_suffix_pairs(symbols, scale):
    left, right = np.nonzero(~np.eye(len(symbols), dtype=bool))
    actual = LCEIndex(np.array(symbols, np.int32) * scale).lengths(left, right)
    expected = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(left, right)
    ]
    assert actual.tolist() == expected


def assert_matches_brute_force(finder, texts):
    *_, collapsed, runs = finder.describe(pa.array(texts, pa.string()))
    for text, actual_runs, collapsed_text in zip(
        texts, runs.to_pylist(), collapsed.to_pylist(), strict=True
    ):
        words = by_hand.split_words(text)
        expected = by_hand.find_periodic_runs(words, finder.min_words, finder.min_turns)
        assert [tuple(run.values()) for run in actual_runs] == expected
        assert collapsed_text == by_hand.collapse_runs(words, expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(PERIODIC_SEQUENCES, min_size=1, max_size=4),
    st.sampled_from([(6, 4), (1, 2), (9, 2), (2, 3)]),
    st.sampled_from([7, 10**6]),
)
def test_nested_and_overlapping_runs(sequences, thresholds, batch_size):
    texts = [" ".join(map(str, symbols)) for symbols in sequences]
    assert_matches_brute_force(RunFinder(*thresholds, batch_size), texts + texts[:1])


def test_fibonacci_word_has_runs_but_none_with_four_repetitions():
    previous, text = "a", "ab"
    while len(text) < 600:
        previous, text = text, text + previous
    assert_matches_brute_force(RunFinder(2, 2), [" ".join(text)])
    assert RunFinder().describe(pa.array([" ".join(text)]))[-1].to_pylist() == [[]]


def test_finds_minimum_length_runs_at_every_offset():
    texts = []
    for period in (1, 2, 3, 11):
        for offset in range(3 * period + 3):
            for length in (max(6, 4 * period) - 1, max(6, 4 * period)):
                run_text = " ".join(f"x{i % period}" for i in range(length))
                texts += [
                    f"{generate_text(offset, offset)} {run_text}",
                    f"{generate_text(offset, offset)} {run_text} end",
                ]
    assert_matches_brute_force(RunFinder(), texts)


def test_runs_do_not_cross_document_boundaries():
    assert_matches_brute_force(
        RunFinder(), ["a a a a", "a a a a", "", "a a a a a a", "a"]
    )


def test_rejects_minimum_repetitions_below_two():
    with pytest.raises(ValueError, match="two turns"):
        RunFinder(min_turns=1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, (9, "Go\tgo go\n go  go go go stop")]
    runs_df = find_runs(
        add_conflicting_columns(make_corpus(spark, rows), "RUNS", "n_words", "start"),
        batch_bytes=30,
    )
    assert runs_df.columns[2:5] == ["start", "odd.`name`", "c0"]
    *rows_without_runs, row_with_run = runs_df.collect()
    for row, (doc_id, text) in zip(rows_without_runs, EDGE_CASE_ROWS, strict=True):
        words = by_hand.split_words(text)
        assert row == (doc_id, text, *["extra"] * 3, len(words), 0, " ".join(words), [])
    assert row_with_run[5:] == (8, 5, "Go go stop", [(1, 6, 1)])
    assert "Exchange" not in get_final_plan(runs_df)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_periodic_run_report(make_corpus(spark, [])).collect() == []


def test_searches_long_texts_and_periods_without_truncation(spark):
    unit = " ".join(map(str, range(50_000)))
    texts = [f"first {' '.join([unit] * 4)} 0 1 last", "no " * 100_000]
    actual = (
        find_runs(make_corpus(spark, enumerate(texts)))
        .select("runs", "collapsed_text")
        .collect()
    )
    assert actual == [
        ([(1, 200_002, 50_000)], f"first {unit} last"),
        ([(0, 100_000, 1)], "no"),
    ]


def test_report_ranks_runs_by_exact_repetitions_and_breaks_ties_by_position(spark):
    def make_run(prefix, length, period):
        return " ".join(f"{prefix}{i % period}" for i in range(length))

    # Both runs in the first text have 4.000 repetitions when rounded down.
    texts = [
        f"{make_run('a', 4009, 1002)} {make_run('b', 4005, 1001)}",
        "a b " * 6 + "c " * 6,
    ]
    docs = add_conflicting_columns(make_corpus(spark, enumerate(texts)), "strongest")
    actual = [row[1:6] for row in queries.build_periodic_run_report(docs).collect()]
    assert actual == [(2, 4009, 4005, 1001, 4000), (2, 0, 12, 2, 6000)]


def test_report_matches_reference_with_and_without_injected_runs(spark, given_dir):
    randrange = random.Random(6).randrange
    words_by_doc = {}
    for doc_id, text in read_document_texts(given_dir).items():
        if len(words := by_hand.split_words(text)) < 400:
            start = randrange(len(words) + 1)
            words_by_doc[doc_id] = (
                words[:start]
                + words[start : start + randrange(30)] * randrange(6)
                + words[start:]
            )
    docs = make_corpus(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    )
    actual = [row[:8] for row in queries.build_periodic_run_report(docs).collect()]
    assert actual == [by_hand.summarize_runs(*item) for item in words_by_doc.items()]


@settings(max_examples=80, deadline=None)
@given(st.lists(PERIODIC_SEQUENCES, min_size=1, max_size=4), st.randoms())
def test_collapse_removes_each_dropped_word_with_its_leading_whitespace(sequences, rng):
    finder = RunFinder()
    separators = [" ", "\n", "  ", "\r\n\t"]
    word_lists = [
        [rng.choice(separators) + "éb" * (symbol + 1) for symbol in symbols]
        for symbols in sequences
    ]
    texts = pa.array(["".join(words) + "\n" for words in word_lists])
    runs = finder.describe(texts)[-1].to_pylist()
    collapsed = finder.cut(texts)[0].to_pylist()
    for words, text_runs, collapsed_text in zip(
        word_lists, runs, collapsed, strict=True
    ):
        repeat_ranges = (
            range(run["start"] + run["period"], run["start"] + run["length"])
            for run in text_runs
        )
        dropped = set().union(*repeat_ranges)
        assert (
            collapsed_text
            == "".join(word for i, word in enumerate(words) if i not in dropped) + "\n"
        )


def test_collapse_preserves_other_text_and_columns(spark):
    repetitive_rows = [(8, "Title\n\n" + "buy now\n" * 100_000 + "\nThe end.")]
    docs = add_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS + repetitive_rows), "runs", "c1"
    )
    collapsed_df = collapse_periodic_runs(docs, batch_bytes=30)
    assert collapsed_df.columns == docs.columns
    assert [row[:2] for row in collapsed_df.collect()] == [
        *EDGE_CASE_ROWS,
        (8, "Title\n\nbuy now\n\nThe end."),
    ]
    assert collapse_periodic_runs(make_corpus(spark, [])).collect() == []
