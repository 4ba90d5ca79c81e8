"""Identify the language of a text, and of each span of a mixed-language text.

A word's script excludes the languages that do not use it. The remaining languages are scored on
the word's character n-grams, and Viterbi decoding finds the best label sequence given a penalty for
each language switch. An extra "unknown" label covers all languages not seen in training: it scores
highly on words with many n-grams that are rare even in the best-matching language.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.llm.arrays import (
    WordBatch,
    run_offsets,
    offsets_to_segment_ids,
    join_with_spaces,
    build_struct_list_array,
    segment_sums,
)
from formleaf.llm.batches import (
    BATCH_BYTES,
    sum_batch_counts,
    add_batch_columns,
    split_batches_by_bytes,
    alias_passthrough_columns,
)
from formleaf.operators.skew import collect_config_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 16
# A language uses a script if that script accounts for more than this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02
# A language's rare n-grams are the least frequent ones that together make up RARE_SHARE of its
# text. In other languages, they are expected to cover a further FOREIGN_RARE_SHARE of the text.
RARE_SHARE = 0.01
FOREIGN_RARE_SHARE = 0.25
# In nats. Per-word evidence is capped so that a language switch requires several words.
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.5

# Code point ranges of the main scripts, from the Unicode block list. All other letters are grouped
# into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER, _MARK, _OTHER_SCRIPT = 0, 1, 2
_NUM_SCRIPTS = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)
_NUM_FEATURES = 1 << FEATURE_BITS
_NUM_NGRAM_ORDERS = 3
_EXCLUDED_LOG_PROB = -1e4
_UNKNOWN_LOG_PRIOR = np.float32(-5)
_OUTPUT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID, with special IDs for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    categories = np.frombuffer(
        bytes(ord(unicodedata.category(char)[0]) for char in characters), np.uint8
    )
    scripts = np.full(len(categories), _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    scripts[categories != ord("L")] = _NO_LETTER
    scripts[categories == ord("M")] = _MARK
    return scripts


class _CharFeatures:
    """Script IDs and hashed n-gram features for each letter and mark in an array of words."""

    def __init__(self, words: pa.Array, script_table: np.ndarray):
        text = (
            " " + join_with_spaces(words)[0].tobytes().decode(errors="replace").lower()
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        scripts = script_table.take(code_points)
        positions = np.flatnonzero(scripts != _NO_LETTER)
        self.scripts = scripts[positions]
        self.offsets = np.searchsorted(
            positions, np.flatnonzero(code_points == ord(" "))
        )
        # Zero out non-letters so that they all hash as word boundaries.
        code_points = code_points * (scripts != _NO_LETTER)
        hashes = np.zeros(len(positions), np.uint32)
        self.features = []
        for shift in (0, -1, 1):
            hashes = (
                (hashes ^ hashes >> 15) + code_points[positions + shift]
            ) * np.uint32(0x9E3779B1)
            self.features.append(hashes >> 32 - FEATURE_BITS)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Model fitted by :func:`train`. Its size depends only on the number of languages."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    feature_scores: np.ndarray
    strangeness: np.ndarray
    written_in: np.ndarray
    script_table: np.ndarray

    def score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's scores and its letter counts (total, and in known scripts).

        Scores have one column per language, plus a final column for the unknown label.
        """
        chars = _CharFeatures(words, self.script_table)
        scores_by_order = (
            self.feature_scores.take(ids, axis=0) for ids in chars.features
        )
        scores = segment_sums(sum(scores_by_order), chars.offsets) / _NUM_NGRAM_ORDERS

        is_letter = np.arange(_NUM_SCRIPTS) >= _OTHER_SCRIPT
        script_flags = np.column_stack(
            [is_letter, self.written_in.any(axis=1), self.written_in]
        )
        runs = run_offsets(chars.scripts, offsets_to_segment_ids(chars.offsets))
        run_counts = script_flags[chars.scripts[runs[:-1]]] * np.diff(runs)[:, None]
        counts = segment_sums(run_counts, np.searchsorted(runs, chars.offsets)).astype(
            np.int32
        )
        # A word's candidates are the languages whose scripts cover the most of its letters.
        coverage = counts[:, 2:]
        is_candidate = coverage == coverage.max(axis=1, keepdims=True)
        best_lang = np.where(is_candidate, scores, -np.inf).argmax(axis=1)
        scores -= np.take_along_axis(scores, best_lang[:, None], axis=1)
        scores = np.where(
            is_candidate, scores.clip(-MAX_WORD_EVIDENCE), _EXCLUDED_LOG_PROB
        )

        char_langs = best_lang.repeat(np.diff(chars.offsets))
        foreign_log_odds = segment_sums(
            sum(self.strangeness[ids, char_langs] for ids in chars.features),
            chars.offsets,
        )
        unknown_scores = (foreign_log_odds / _NUM_NGRAM_ORDERS).clip(
            -MAX_WORD_EVIDENCE, MAX_WORD_EVIDENCE
        )
        return np.column_stack([scores, unknown_scores]), counts[:, :2]


def _count_features(
    batch: pa.RecordBatch, languages: list[str], script_table: np.ndarray
):
    """Return flattened per-language counts of n-grams, letters by script, and documents."""
    counts = np.zeros((len(languages), _NUM_FEATURES + _NUM_SCRIPTS + 1), np.int64)
    for language in pc.unique(batch["lang"]):
        lang_counts = counts[languages.index(language.as_py())]
        lang_batch = batch.filter(pc.equal(batch["lang"], language))
        for chunk in split_batches_by_bytes([lang_batch], "text"):
            words, word_counts = pc.value_counts(
                WordBatch(chunk["text"]).array()
            ).flatten()
            chars = _CharFeatures(words, script_table)
            weights = (
                word_counts.to_numpy().repeat(np.diff(chars.offsets)).astype(np.float64)
            )
            for indices in (
                *chars.features,
                chars.scripts.astype(np.int64) + _NUM_FEATURES,
            ):
                lang_counts += np.bincount(indices, weights, len(lang_counts)).astype(
                    np.int64
                )
        lang_counts[-1] += lang_batch.num_rows
    return counts.ravel()


def _compute_foreign_log_odds(counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's log odds of coming from a language other than the one counted.

    A Good-Turing estimate allows for more unseen n-grams in languages with less training text.
    """
    sorted_counts = np.sort(counts)
    total = max(1, counts.sum())
    common_counts = sorted_counts[np.cumsum(sorted_counts) > RARE_SHARE * total]
    p_rare_native = min(0.99, RARE_SHARE + np.count_nonzero(counts == 1) / total)
    p_rare_foreign = p_rare_native + (1 - p_rare_native) * FOREIGN_RARE_SHARE
    is_rare = counts < common_counts.min(initial=total)
    return np.log(
        np.where(
            is_rare,
            p_rare_foreign / p_rare_native,
            (1 - p_rare_foreign) / (1 - p_rare_native),
        )
    )


def train(labelled_df: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Train a model on the full ``text`` and the ``lang`` of every row, including duplicates.

    Rows whose ``lang`` is null or ``und`` are skipped, as are languages whose text has no letters.
    Each label uses half a megabyte in every task, so having more than ``max_languages`` is treated
    as an error. An empty DataFrame produces a model with no languages.
    """
    train_df = labelled_df.select("text", F.col("lang").cast("string"))
    train_df = train_df.where(F.col("lang") != UNDETERMINED)
    label_rows = collect_config_rows(train_df.select("lang").distinct(), max_languages)
    labels = sorted(row.lang for row in label_rows)
    script_table = _build_script_table()
    width = _NUM_FEATURES + _NUM_SCRIPTS + 1
    count_fn = partial(_count_features, languages=labels, script_table=script_table)
    counts = sum_batch_counts(train_df, count_fn, len(labels) * width).reshape(
        -1, width
    )

    counts[:, _NUM_FEATURES + _MARK] = 0
    is_trainable = counts[:, _NUM_FEATURES:-1].any(axis=1)
    languages = tuple(
        label for label, has_letters in zip(labels, is_trainable) if has_letters
    )
    counts = counts[is_trainable] if languages else np.zeros((1, width))
    feature_counts, script_counts, doc_counts = np.split(
        counts.T, [_NUM_FEATURES, _NUM_FEATURES + _NUM_SCRIPTS]
    )
    # Smooth frequencies, not counts, so low-resource languages get no advantage on rare n-grams.
    feature_probs = (
        feature_counts / np.maximum(feature_counts.sum(axis=0), 1) + 0.1 / _NUM_FEATURES
    )
    return LanguageModel(
        languages=languages,
        log_priors=np.log((doc_counts[0] + 1) / (doc_counts + 1).sum()).astype(
            np.float32
        ),
        feature_scores=np.log(feature_probs).astype(np.float32, order="C"),
        strangeness=np.apply_along_axis(
            _compute_foreign_log_odds, 0, feature_counts
        ).astype(np.float32, order="C"),
        written_in=script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
        script_table=script_table,
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, log_priors: np.ndarray, penalty: float
):
    """Return the word labels that maximize each text's total score minus ``penalty`` per switch.

    ``offsets`` splits ``scores[word, language]`` into texts. All texts are decoded together, one
    word per step, ordered longest first. Ties prefer not switching, then the first language.
    """
    lengths = np.diff(offsets)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = np.append(0, np.cumsum(active_counts))
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = np.arange(len(scores)) - offsets[:-1].repeat(lengths)
    positions = step_offsets[steps] + rank.repeat(lengths)
    # Use a time-major layout so that the words read in each step are contiguous.
    trellis = np.empty(scores.shape[::-1], np.float32)
    for language, row in enumerate(trellis):
        row[positions] = scores[:, language]
    step_ranges = list(zip(step_offsets.tolist(), active_counts.tolist()))

    prev_scores = np.tile(log_priors[:, None], len(lengths))
    for start, count in step_ranges:
        current = trellis[:, start : start + count]
        current += prev_scores[:, :count]
        current -= np.maximum.reduce(current)
        prev_scores = np.maximum(current, -penalty)

    labels = trellis.argmax(axis=0)
    keep_label = (trellis >= -penalty).T.ravel()
    row_offsets = np.arange(len(labels)) * len(trellis)
    for (start, _), (next_start, count) in zip(step_ranges[-2::-1], step_ranges[:0:-1]):
        next_labels = labels[next_start : next_start + count]
        current = slice(start, start + count)
        np.copyto(
            labels[current],
            next_labels,
            where=keep_label[row_offsets[current] + next_labels],
        )
    return labels[positions]


def _byte_to_char_offsets(
    words: WordBatch, texts: np.ndarray, *byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within a batch to character offsets within each text."""
    continuation_positions = np.flatnonzero(words.data & 0xC0 == 0x80)
    offsets = np.array([words.text_offsets[texts], *byte_offsets])
    offsets -= np.searchsorted(continuation_positions, offsets)
    return offsets[1:] - offsets[0]


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> list:
    words = WordBatch(texts)
    encoded = words.array().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    scores, letter_counts = (
        arr.take(word_ids, axis=0) for arr in model.score_words(encoded.dictionary)
    )
    unknown_id = len(model.log_priors)
    log_priors = np.append(model.log_priors, _UNKNOWN_LOG_PRIOR)
    word_labels = viterbi(scores, words.offsets, log_priors, penalty)

    spans = run_offsets(word_labels, offsets_to_segment_ids(words.offsets))
    first_word, last_word = spans[:-1], spans[1:] - 1
    text_ids = words.text_of(first_word)
    span_labels = word_labels[first_word]
    span_letters = segment_sums(letter_counts, spans)
    span_offsets = np.searchsorted(first_word, words.offsets)
    total_letters = segment_sums(span_letters[:, 0], span_offsets)
    # A span stays unknown only if its evidence outweighs the low unknown prior, regardless of its
    # position. It then votes for the closest language but does not contribute to its score.
    span_scores = segment_sums(scores, spans)
    span_labels = np.where(
        span_labels == unknown_id,
        (span_scores + log_priors).argmax(axis=1),
        span_labels,
    )
    votes = np.where(
        span_labels == unknown_id,
        (span_scores + log_priors)[:, :-1].argmax(axis=1),
        span_labels,
    )
    known_letters = span_letters[:, 1] * (span_labels != unknown_id)
    vote_counts = np.zeros((len(texts), unknown_id))
    np.add.at(vote_counts, (text_ids, votes), span_letters[:, 1])
    # The prior is below 1, so it only breaks ties between languages with equal letter counts.
    predicted = (vote_counts + np.exp(model.log_priors) / 2).argmax(axis=1)

    is_predicted = span_labels == predicted[text_ids]
    logits = (
        segment_sums(span_scores * is_predicted[:, None], span_offsets).astype(
            np.float64
        )
        + log_priors
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    letter_fraction = segment_sums(
        known_letters * is_predicted, span_offsets
    ) / np.maximum(total_letters, 1)
    score = odds[np.arange(len(texts)), predicted] / odds.sum(axis=1) * letter_fraction

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    undetermined_id = len(model.languages)
    start, end = _byte_to_char_offsets(
        words, text_ids, words.starts[first_word], words.ends[last_word]
    )
    span_langs = lang_codes.take(
        np.where(known_letters > 0, span_labels, undetermined_id)
    )
    spans_array = build_struct_list_array(
        span_offsets, start=start, end=end, lang=span_langs
    )
    return [
        lang_codes.take(np.where(total_letters > 0, predicted, undetermined_id)),
        score,
        spans_array,
    ]


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every row, based only on its full ``text``.

    ``spans`` lists the single-language spans as zero-based, end-exclusive character ranges.
    ``lang_pred`` is the language with the most letters in them; ties go to the more common
    language. ``score``, from 0 to 1, is that language's fraction of all letters multiplied by its
    probability over its spans.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    has no languages. Spans of gibberish, or in a language or script not seen in training, are
    labelled ``und``; a text with only such spans gets the closest language, or the most common one,
    with score 0. Rows are scored independently, so duplicates have no effect, and empty input
    produces empty output.
    """
    identify_fn = partial(_identify_batch, model=model, penalty=switch_penalty)
    batch_bytes = 4 * BATCH_BYTES // max(4, len(model.languages) + 1)
    return add_batch_columns(docs, _OUTPUT_SCHEMA, identify_fn, batch_bytes=batch_bytes)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows with a detected language that scores at least ``min_score``.

    A model with no languages cannot score texts, so it only drops those without any letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    aliased_df = alias_passthrough_columns(docs, "text")
    scored_df = identify_languages(aliased_df, model)
    filtered_df = scored_df.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return filtered_df.select(aliased_df.columns).toDF(*docs.columns)
