"""Tests that trie-based deduplication matches dict-based grouping under any memory budget."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formleaf.llm import exact_dedup, queries
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    generate_text,
)
from tests.support.compare import assert_matches_sql


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=6), max_size=60), st.integers(0, 5000))
def test_each_key_is_retained_or_spilled_with_all_duplicates(texts, memory_budget):
    trie = exact_dedup.PatriciaTrie(memory_budget)
    keys = [text.encode() for text in texts]
    spilled = [
        entry
        for doc_id, key in enumerate(keys)
        for entry in trie.insert(key, doc_id, 1)
    ]
    retained = list(trie.entries())
    assert retained == [
        (key, keys.index(key), keys.count(key)) for key, _, _ in retained
    ]
    assert Counter(
        key for key, _, count in retained + spilled for _ in range(count)
    ) == Counter(keys)
    assert bool(retained) == bool(keys)
    assert (
        len(retained) <= 1
        or sum(len(key) + exact_dedup.NODE_BYTES for key, _, _ in retained)
        <= memory_budget
    )


@pytest.mark.parametrize(
    ("keep", "fold_case", "trie_bytes"),
    [("largest", True, 1 << 30), ("smallest", False, 9000)],
)
def test_mark_duplicates_handles_edge_cases_hot_keys_and_long_texts(
    spark, keep, fold_case, trie_bytes
):
    long_text = generate_text(0, 2_000_000 // 6 if fold_case else 3000)
    rows = [
        (100 + n, "hot" if n % 3 else generate_text(n % 150, 3)) for n in range(900)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (20, long_text + "a"),
        (21, long_text + "b"),
        (22, long_text + "a"),
    ]
    dedup_key = by_hand.lower_ascii if fold_case else lambda text: text or ""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[dedup_key(text)].append(doc_id)

    marked = exact_dedup.mark_duplicates(
        make_corpus(spark, rows), keep, fold_case, trie_bytes
    ).collect()
    assert Counter(row[:2] for row in marked) == Counter(rows)
    for row in marked:
        ids = groups[dedup_key(row.text)]
        keep_id = (max if keep == "largest" else min)(set(ids) - {None}, default=None)
        assert (row.keep_id, row.group_size, row.kept) == (
            keep_id,
            len(ids),
            row.doc_id == keep_id,
        )


@pytest.mark.parametrize("underrated", [False, True])
def test_partitions_scale_with_size_and_underestimate_only_adds_a_pass(
    spark, monkeypatch, underrated
):
    estimate_size = exact_dedup._weigh
    spill_sizes = []

    def estimate_size_spy(df, column):
        if column == "text":
            return 0 if underrated else estimate_size(df, column)
        spill_sizes.append(estimate_size(df, column))
        return spill_sizes[-1]

    monkeypatch.setattr(exact_dedup, "_weigh", estimate_size_spy)
    docs = spark.range(0, 3000, 1, 2).selectExpr(
        "id AS doc_id", "string(id % 2000) AS text"
    )
    marked = exact_dedup.mark_duplicates(docs, trie_bytes=200_000).select(
        "doc_id", "keep_id"
    )
    assert dict(marked.collect()) == {doc_id: doc_id % 2000 for doc_id in range(3000)}
    assert any(spill_sizes) == underrated


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS), "kept", "group_size", "text_sha256"
    )
    deduped_df = exact_dedup.drop_duplicates(docs)
    assert deduped_df.columns == docs.columns
    distinct_texts = {text or "" for _, text in EDGE_CASE_ROWS}
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        distinct_texts
    )
    assert (
        exact_dedup.mark_duplicates(docs).where("kept AND group_size = 2").count() == 2
    )


def test_mark_duplicates_handles_empty_input(spark):
    assert exact_dedup.mark_duplicates(make_corpus(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, given_dir):
    result = queries.exact_duplicates(spark, given_dir)
    assert_matches_sql(result, queries.EQUAL_TEXTS_SQL, given_dir)
