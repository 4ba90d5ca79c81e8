"""Test prefix token counts against encoding each prefix from scratch. Texts defined here are synthetic."""

import sys
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from formleaf.llm import queries, token_counts
from formleaf.llm.chunks import resolve_tokenizer_path
from formleaf.llm.pieces import Vocabulary
from formleaf.llm.token_counts import PrefixCounter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    read_document_texts,
    generate_text,
)
from tests.support.compare import get_final_plan

EDGE_CASE_TEXTS = [
    "Internationalization is unbelievably straightforward.",
    " " * 50 + "indented" + " " * 17,
    "a▁b ▁▁ c▁",
    "<s> is not special, nor are </s>, <unk> and <0x41>",
    "if (x) {\r\n\treturn f();\r\n}\r\n",
    "=" * 70 + "-" * 33 + "ha" * 40,
    "日本語のテキスト, русский текст, ꙮ𐍈 and 👩‍👩‍👧",
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.COUNTING_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.read_vocabulary(resolve_tokenizer_path(queries.COUNTING_MODEL))


def counted(counter, texts):
    counts, offsets = counter.counts(texts)
    return [counts[start:end].tolist() for start, end in pairwise(offsets)]


def reference_prefix_counts(encode, text):
    return [len(encode((text or "")[:end])) for end in range(len(text or "") + 1)]


def apply_bpe_merges(text, scores):
    tokens = list(text and " " + text)
    while True:
        pairs = [left + right for left, right in pairwise(tokens)]
        if not (candidates := [pair for pair in pairs if pair in scores]):
            return tokens
        merge_index = pairs.index(max(candidates, key=scores.get))
        tokens[merge_index : merge_index + 2] = [pairs[merge_index]]


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.text("ab ", min_size=2, max_size=4), st.integers(0, 6), max_size=40
    ),
    st.lists(st.text("ab c", max_size=25), min_size=1, max_size=6),
    st.sampled_from([0, 3, 1000]),
)
def test_counts_match_reference_bpe_for_arbitrary_scores_with_ties(
    merge_scores, texts, few_words
):
    scores = dict.fromkeys("ab ", -1) | merge_scores
    expected = [
        reference_prefix_counts(lambda prefix: apply_bpe_merges(prefix, scores), text)
        for text in texts
    ]
    assert counted(PrefixCounter(Vocabulary(scores), few_words), texts) == expected


@pytest.mark.parametrize("few_words", [0, 10**6])
def test_prefix_counts_match_sentencepiece(model, vocabulary, given_dir, few_words):
    texts = EDGE_CASE_TEXTS + [
        text for text in read_document_texts(given_dir).values() if len(text) < 300
    ]
    expected = [reference_prefix_counts(model.encode, text) for text in texts]
    assert counted(PrefixCounter(vocabulary, few_words), texts) == expected
    assert any(later < earlier for earlier, later in pairwise(expected[0]))


def test_counts_match_sentencepiece_for_all_code_points_and_pieces(model, vocabulary):
    code_points = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    full_text = (
        code_points + "".join(vocabulary.pieces) + "".join(sorted(vocabulary.pieces))
    )
    texts = [full_text[start : start + 500] for start in range(0, len(full_text), 500)]
    totals = [counts[-1] for counts in counted(PrefixCounter(vocabulary), texts)]
    assert totals == [len(ids) for ids in model.encode(texts)]


def test_undersized_cache_does_not_change_counts(model, vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "_MEMO_BITS", 3)
    expected = [reference_prefix_counts(model.encode, text) for text in EDGE_CASE_TEXTS]
    assert counted(PrefixCounter(vocabulary, 0), EDGE_CASE_TEXTS * 3) == expected * 3


def test_rejects_model_that_normalizes_text(model, tmp_path):
    # Field 4 of the model's normalizer spec controls whether consecutive spaces are collapsed.
    normalizing_proto = model.serialized_model_proto() + b"\x1a\x02\x20\x01"
    (tmp_path / "other.model").write_bytes(normalizing_proto)
    with pytest.raises(ValueError, match="leaves text as it is"):
        token_counts.read_vocabulary(str(tmp_path / "other.model"))


def test_handles_edge_case_rows_and_conflicting_columns(spark, model, vocabulary):
    docs = add_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS), "n_tokens", "PREFIX_TOKENS", "budget"
    )
    counts_df = token_counts.count_prefix_tokens(docs, vocabulary, batch_bytes=30)
    assert counts_df.columns[2:] == [
        "budget",
        "odd.`name`",
        "c0",
        "n_tokens",
        "prefix_tokens",
    ]
    for row, (doc_id, text) in zip(counts_df.collect(), EDGE_CASE_ROWS, strict=True):
        counts = reference_prefix_counts(model.encode, text)
        assert row == (doc_id, text, "extra", "extra", "extra", counts[-1], counts)
    truncated_df = token_counts.truncate_to_budget(counts_df, 1)
    assert truncated_df.columns == counts_df.columns
    assert [row.text for row in truncated_df.collect()[:4]] == [None, "", " ", "one"]
    assert token_counts.compare_budgets(counts_df, [0]).first()[:4] == (
        0,
        len(EDGE_CASE_ROWS),
        9,
        0,
    )


def test_invalid_utf8_counts_as_replacement_character(spark, model, vocabulary):
    docs = spark.sql("SELECT string(unhex('61FF62')) AS text")
    counts_df = token_counts.count_prefix_tokens(docs, vocabulary, keep_text=False)
    assert counts_df.first().prefix_tokens == reference_prefix_counts(
        model.encode, "a�b"
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    counts_df = token_counts.count_prefix_tokens(make_corpus(spark, []), vocabulary)
    assert token_counts.truncate_to_budget(counts_df, 5).collect() == []
    assert token_counts.compare_budgets(counts_df, [5]).collect() == []


def test_counts_long_texts_and_words_without_truncation(spark, model, vocabulary):
    texts = [generate_text(1, 300_000), "ha" * 100_000, " " * 100_001]
    counts_df = token_counts.count_prefix_tokens(
        make_corpus(spark, enumerate(texts)), vocabulary
    )
    actual = counts_df.select(
        "n_tokens", token_counts.tokens_in_prefix(77_777)
    ).collect()
    assert actual == [
        (len(model.encode(text)), len(model.encode(text[:77_777]))) for text in texts
    ]


@pytest.fixture(scope="module")
def stored(spark, vocabulary, tmp_path_factory):
    table_path = str(tmp_path_factory.mktemp("counts") / "table")
    docs = make_corpus(spark, enumerate(EDGE_CASE_TEXTS))
    token_counts.count_prefix_tokens(docs, vocabulary).write.parquet(table_path)
    return spark.read.parquet(table_path)


def longest_prefix_within_budget(model, text, budget):
    counts = reference_prefix_counts(model.encode, text)
    return text[: max(end for end, count in enumerate(counts) if count <= budget)]


@pytest.mark.parametrize("budget", [0, 1, 2, 7, 1000])
def test_truncation_keeps_longest_prefix_within_budget(stored, model, budget):
    truncated_df = token_counts.truncate_to_budget(stored, budget)
    prefixes = [
        longest_prefix_within_budget(model, text, budget) for text in EDGE_CASE_TEXTS
    ]
    expected_counts = [reference_prefix_counts(model.encode, text) for text in prefixes]
    assert sorted(truncated_df.collect()) == [
        (n, prefixes[n], counts[-1], counts) for n, counts in enumerate(expected_counts)
    ]
    assert "Arrow" not in get_final_plan(truncated_df)


def test_supports_per_row_and_null_budgets_and_lengths(stored, model):
    limits_df = stored.where("doc_id = 0").select(
        "*", F.explode(F.lit([None, -1, 2, 2**40]))
    )
    result_columns = token_counts.longest_prefix_length(
        F.col("col")
    ), token_counts.tokens_in_prefix(F.col("col"))
    text = EDGE_CASE_TEXTS[0]
    assert limits_df.select(*result_columns).collect() == [
        (None, None),
        (None, None),
        (
            len(longest_prefix_within_budget(model, text, 2)),
            len(model.encode(text[:2])),
        ),
        (len(text), len(model.encode(text))),
    ]
    assert token_counts.truncate_to_budget(limits_df, F.col("col")).first().text == ""


def test_compare_budgets_aggregates_over_corpus(stored, model):
    def compute_expected_row(budget):
        prefixes = [
            longest_prefix_within_budget(model, text, budget)
            for text in EDGE_CASE_TEXTS
        ]
        tokens_after, tokens_before = (
            sum(map(len, model.encode(texts))) for texts in (prefixes, EDGE_CASE_TEXTS)
        )
        chars_removed = [
            len(text) - len(prefix) for text, prefix in zip(EDGE_CASE_TEXTS, prefixes)
        ]
        return (
            budget,
            len(prefixes),
            sum(map(bool, chars_removed)),
            tokens_after,
            tokens_before - tokens_after,
            sum(chars_removed),
        )

    comparison_df = token_counts.compare_budgets(stored, [3, 12, 3, 500])
    assert sorted(comparison_df.collect()) == [
        compute_expected_row(3),
        compute_expected_row(12),
        compute_expected_row(500),
    ]
    with pytest.raises(ValueError, match="negative"):
        token_counts.compare_budgets(stored, [3, -1])


def test_report_matches_sentencepiece_on_sample_documents(spark, model, given_dir):
    texts = read_document_texts(given_dir)
    rows = queries.document_token_counts(spark, given_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert any(row.over_limit for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        n_tokens = len(model.encode(text))
        assert row[1:4] == (len(text.encode()), n_tokens, n_tokens > 4096)
        assert (
            row.fitting_tokens == len(model.encode(text[: row.fitting_chars])) <= 4096
        )
        assert (
            len(model.encode(text[: row.fitting_chars + 1])) > 4096
        ) == row.over_limit
