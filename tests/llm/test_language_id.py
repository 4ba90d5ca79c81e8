"""Tests for language identification: Viterbi decoding, mixed-language spans and held-out accuracy."""

from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formleaf.llm import language_id, queries
from tests.llm.corpora import (
    FOREIGN_TEXTS,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
)
from tests.support.compare import read_table_rows

SENTENCES = {
    "en": "the weather this week will stay warm with showers through the night",
    "de": "über die brücke führt ein schmaler pfad zum nächsten dorf hinunter",
    "ru": "сегодня вечером мы пойдём гулять по набережной",
    "zh": "今天晚上我们去河边散步",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *SENTENCES.items(),
        ("en", None),
        (None, "unlabelled"),
        ("digits", "1 2"),
        ("und", "x"),
    ]
    return language_id.train(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    )


def identified(spark, model, *texts):
    return sorted(
        language_id.identify_languages(
            make_corpus(spark, enumerate(texts)), model
        ).collect()
    )


@pytest.mark.parametrize("penalty", [0, 2, 50])
def test_viterbi_finds_optimal_path_for_each_text(penalty):
    offsets = np.cumsum([0, 3, 0, 6, 1, 6, 5, 0])
    scores = (
        np.random.default_rng(penalty)
        .integers(-5, 1, (offsets[-1], 3))
        .astype(np.float32)
    )
    initial_scores = np.array([0, -1, -2], np.float32)

    def score_path(start, labels):
        switches = sum(prev != curr for prev, curr in pairwise(labels))
        emission_score = scores[start:][range(len(labels)), labels].sum()
        return initial_scores[labels[0]] + emission_score - penalty * switches

    decoded = language_id.viterbi(scores, offsets, initial_scores, penalty)
    for start, end in pairwise(np.unique(offsets)):
        best_score = max(
            score_path(start, labels)
            for labels in product(range(3), repeat=end - start)
        )
        assert score_path(start, decoded[start:end]) == best_score


def test_mixed_language_text_is_segmented_into_spans(spark, model):
    langs = ["de", "en", "ru", "en", "zh"]
    (row,) = identified(spark, model, "\n ".join(SENTENCES[lang] for lang in langs))
    assert [(span.lang, row.text[span.start : span.end]) for span in row.spans] == [
        (lang, SENTENCES[lang]) for lang in langs
    ]
    assert row.lang_pred == "en"
    english_fraction = (
        2 * sum(map(str.isalpha, SENTENCES["en"])) / sum(map(str.isalpha, row.text))
    )
    assert row.score == pytest.approx(english_fraction)


def test_single_foreign_word_gets_own_span_only_if_script_differs(spark, model):
    texts = (
        f"{SENTENCES['en']} {word} {SENTENCES['en']}" for word in ("brücke", "жук")
    )
    span_langs = [
        [span.lang for span in row.spans] for row in identified(spark, model, *texts)
    ]
    assert span_langs == [["en"], ["en", "ru", "en"]]


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    assert model.languages == ("de", "en", "ru", "zh")
    result = identified(spark, model, None, "", " 12 ?! ́ 😀", "γειά σου")
    assert [(row.lang_pred, row.score) for row in result] == [("und", 0)] * 3 + [
        ("en", 0)
    ]


def test_word_scores_and_predictions_match_reference_model(spark):
    def extract_ngrams(text):
        padded_words = [f" {word} " for word in text.split()]
        trigrams = [
            word[i - 1 : i + 2]
            for word in padded_words
            for i in range(1, len(word) - 1)
        ]
        return [
            ngram
            for trigram in trigrams
            for ngram in (trigram[1], trigram[:2], trigram)
        ]

    def compute_reference_scores(word):
        probs = (
            [counts[n] / counts.total() + 0.1 / 2**16 for n in extract_ngrams(word)]
            for counts in ngram_counts
        )
        scores = [np.log(lang_probs).sum() / 3 for lang_probs in probs]
        return np.maximum(scores - max(scores), -language_id.MAX_WORD_EVIDENCE)

    training_texts = {"x": "abc abd cab", "y": "dcb bad dad"}
    ngram_counts = [Counter(extract_ngrams(text)) for text in training_texts.values()]
    small_model = language_id.train(
        spark.createDataFrame(training_texts.items(), "lang string, text string")
    )
    words = ["".join(chars) for chars in product("abcd", repeat=3)]
    expected = np.array([compute_reference_scores(word) for word in words])
    scores = small_model.score_words(pa.array(words, pa.large_binary()))[0]
    assert scores[:, :-1] == pytest.approx(expected, abs=1e-3)
    for row, (x, y) in zip(identified(spark, small_model, *words), expected):
        assert abs(x - y) < 1e-3 or row.lang_pred == "xy"[int(y > x)]


def test_gibberish_and_unseen_languages_score_zero(spark, given_dir):
    trained_model = language_id.train(
        spark.read.parquet(f"{given_dir}/documents.parquet")
    )
    known_text = next(
        doc["text"]
        for doc in read_table_rows(given_dir, "documents")
        if doc["n_chars"] > 2000
    )
    *foreign_rows, mixed_row = identified(
        spark, trained_model, *FOREIGN_TEXTS, f"{known_text} {FOREIGN_TEXTS[0]}"
    )
    assert all(
        row.lang_pred in trained_model.languages and row.score == 0
        for row in foreign_rows
    )
    assert mixed_row.spans[-1].lang == "und" and 0.8 < mixed_row.score < 1


def test_train_enforces_configurable_max_languages(spark):
    labelled_df = spark.createDataFrame(SENTENCES.items(), "lang string, text string")
    assert len(language_id.train(labelled_df, max_languages=4).languages) == 4
    with pytest.raises(ValueError, match="at most 3"):
        language_id.train(labelled_df, max_languages=3)


def test_long_text_is_not_truncated(spark, model):
    (row,) = identified(
        spark, model, f"{SENTENCES['en']} " * 3000 + f"{SENTENCES['de']} " * 4000
    )
    assert (row.lang_pred, len(row.spans)) == ("de", 2)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [*EDGE_CASE_ROWS, (50, SENTENCES["de"]), (51, " ".join(SENTENCES.values()))]
    docs = add_conflicting_columns(make_corpus(spark, rows), "score", "lang_pred")
    result = language_id.identify_languages(docs, model).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert all(0 <= row.score <= 1 for row in result)
    filtered_df = language_id.filter_by_language_score(docs, model).where(
        "doc_id IN (1, 2, 3, 50, 51)"
    )
    assert filtered_df.collect() == docs.where("doc_id = 50").collect()


def test_handles_empty_training_set(spark):
    empty_df = spark.createDataFrame([], "doc_id long, text string, lang string")
    empty_model = language_id.train(empty_df)
    assert language_id.identify_languages(empty_df, empty_model).collect() == []
    assert identified(spark, empty_model, "words")[0][2:4] == ("und", 0)
    docs = make_corpus(spark, [(1, "words"), (2, "12")])
    assert language_id.filter_by_language_score(docs, empty_model).collect() == [
        (1, "words")
    ]


def test_held_out_documents_are_identified_without_label_leakage(
    spark, given_dir, tmp_path
):
    docs = read_table_rows(given_dir, "documents")
    held_out_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    mislabelled = [
        doc | {"lang": "wrong"} if doc["doc_id"] in held_out_labels else doc
        for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(mislabelled), tmp_path / "documents.parquet")

    result = queries.document_languages(spark, str(tmp_path)).collect()
    assert len(result) == len(docs) and {
        row.doc_id for row in result if row.held_out
    } == set(held_out_labels)
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in result
                if row.held_out
            ]
        )
        >= 0.99
    )
