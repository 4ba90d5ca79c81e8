"""Compute exact token counts for every prefix of every text in a single pass.

Truncating a text changes how its last word is encoded, so prefix counts cannot be derived from the
tokens of the full text. However, removing the last piece of an encoding gives the encoding of the
shorter text. So, of the pieces that are suffixes of a prefix, exactly one can follow the last piece
of the preceding text, which gives the recurrence

    count[end] = count[end - length of that piece] + 1.

:func:`count_prefix_tokens` stores these counts in a column. Truncation and token budget queries are
then native column expressions that need neither Python UDFs nor the vocabulary.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from formleaf.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from formleaf.llm.batches import add_batch_columns, cache_per_worker
from formleaf.llm.bpe import build_pretokenizer
from formleaf.llm.byte_pieces import ByteVocabulary, read_merge_file, read_rank_file
from formleaf.llm.pieces import NO_PIECE, Vocabulary

BATCH_BYTES = 1 << 20
# With fewer words remaining than this, a scalar loop is faster than vectorised calls.
MIN_VECTORIZED_WORDS = 48

# SentencePiece's space symbol, and the first code points that need two, three and four UTF-8 bytes.
_SPACE_MARK = "▁"
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)

# Pre-tokenizer matches that split into two one-byte tokens when their last character is removed.
_LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}

_MEMO_BITS = 20
_PROBE_TEXT = "  Two  spaces,\ta tab, ﬁ Ａ ͸ <s> 2024\n"


class _FixedSizeCache:
    """Direct-mapped cache for a vectorised function of two small integers. Evicts on collision."""

    def __init__(
        self, compute: Callable[[np.ndarray, np.ndarray], np.ndarray], dtype: type
    ):
        self._compute = compute
        self._keys = np.full(1 << _MEMO_BITS, -1)
        self._values = np.zeros(1 << _MEMO_BITS, dtype)
        self.one = lru_cache(1 << 16)(
            lambda a, b: compute(np.array([a]), np.array([b])).item()
        )

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = (keys * 0x2545F4914F6CDD1D >> 64 - _MEMO_BITS) + (1 << _MEMO_BITS - 1)
        values = self._values.take(slots)
        if len(misses := np.flatnonzero(self._keys.take(slots) != keys)):
            _, unique_index, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[unique_index]
            values[misses] = self._compute(first[unique_misses], second[unique_misses])[
                inverse
            ]
            self._keys[slots[unique_misses]] = keys[unique_misses]
            inserted = unique_misses[
                self._keys[slots[unique_misses]] == keys[unique_misses]
            ]
            self._values[slots[inserted]] = values[inserted]
        return values


class PrefixCounter:
    """Computes prefix token counts for a batch of texts using the recurrence.

    Here a *word* ends between any two characters that are never adjacent in a vocabulary piece.
    Words are encoded independently, so they are processed in lockstep, one character per step.
    """

    def __init__(self, vocabulary: Vocabulary, few_words: int = MIN_VECTORIZED_WORDS):
        self._vocabulary = vocabulary
        self._few_words = few_words
        self._next_stem = _FixedSizeCache(vocabulary.next_stems, np.int32)
        self._may_follow = _FixedSizeCache(vocabulary.stay_apart, np.bool_)
        bigrams = {
            pair for piece in vocabulary.pieces for pair in pairwise(map(ord, piece))
        }
        alphabet, char_ids = np.unique(
            np.array(list(bigrams), int), return_inverse=True
        )
        self._letters = np.zeros(sys.maxunicode + 1, np.int32)
        self._letters[alphabet] = np.arange(len(alphabet)) + 1
        self._ends_word = np.ones((len(alphabet) + 1,) * 2, bool)
        self._ends_word[tuple(char_ids.reshape(-1, 2).T + 1)] = False

    def _step(
        self,
        positions: np.ndarray,
        stems: np.ndarray,
        last: np.ndarray,
        counts: np.ndarray,
    ):
        """Update ``last`` (the last piece) and ``counts`` in place at one position per word."""
        lengths = self._vocabulary.lengths
        shorter = self._vocabulary.shorter
        pieces = self._vocabulary.longest.take(stems)
        unresolved = np.flatnonzero(shorter.take(pieces))
        while len(unresolved):
            candidates = pieces.take(unresolved)
            previous_pieces = last.take(
                positions.take(unresolved) - lengths.take(candidates)
            )
            unresolved = unresolved[~self._may_follow.many(previous_pieces, candidates)]
            pieces[unresolved] = candidates = shorter.take(pieces.take(unresolved))
            unresolved = unresolved[shorter.take(candidates) != NO_PIECE]
        last[positions] = pieces
        counts[positions] = counts.take(positions - lengths.take(pieces)) + 1

    def _count_alone(self, code_points: np.ndarray) -> list[int]:
        """Return the token count at every position of one long word, using a scalar loop."""
        vocab = self._vocabulary
        longest, shorter, lengths = map(
            memoryview, (vocab.longest, vocab.shorter, vocab.lengths)
        )
        stem, last, counts = 0, [NO_PIECE], [0]
        for code_point in code_points.tolist():
            stem = self._next_stem.one(stem, code_point)
            piece = longest[stem]
            while shorter[piece] and not self._may_follow.one(
                last[-lengths[piece]], piece
            ):
                piece = shorter[piece]
            counts.append(counts[-lengths[piece]] + 1)
            last.append(piece)
        return counts[1:]

    def _growth(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the change in token count caused by appending each character."""
        char_ids = self._letters.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._ends_word.take(
            char_ids[:-1] * len(self._ends_word) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        # The tables reserve an extra position before each word for its empty prefix.
        empty_positions = offsets[:-1] + np.arange(len(offsets) - 1)
        last, counts = np.zeros((2, len(code_points) + len(empty_positions)), np.int32)

        size_order = np.argsort(np.diff(offsets), kind="stable")
        sizes, starts, bases = (
            np.diff(offsets)[size_order],
            offsets[size_order],
            empty_positions[size_order],
        )
        stems, step = np.zeros(len(sizes), np.int32), 0
        while len(sizes) > self._few_words:
            stems = self._next_stem.many(stems, code_points.take(starts + step))
            step += 1
            self._step(bases + step, stems, last, counts)
            num_finished = np.searchsorted(sizes, step, "right")
            sizes, starts, bases, stems = (
                arr[num_finished:] for arr in (sizes, starts, bases, stems)
            )
        for size, start, base in zip(sizes, starts, bases + 1):
            counts[base : base + size] = self._count_alone(
                code_points[start : start + size]
            )
        return np.delete(np.diff(counts, prepend=np.int32(0)), empty_positions)

    def counts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts for the first 0, 1, 2, ... characters of each text, and text offsets."""
        # The model prepends a space to each text. That position is reused for the empty prefix.
        joined = " ".join(["", *texts]).replace(_SPACE_MARK, " ")
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        deltas = self._growth(code_points, offsets)

        multibyte = np.flatnonzero(code_points >= _UTF8_LENGTH_THRESHOLDS[0])
        unknown = multibyte[
            self._next_stem.many(np.zeros_like(multibyte), code_points[multibyte]) == 0
        ]
        deltas[unknown] = (
            np.searchsorted(_UTF8_LENGTH_THRESHOLDS, code_points[unknown], "right") + 1
        )
        deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1])[:-1]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts[offsets[:-1]] = 0
        return counts, offsets


class BytePrefixCounter(PrefixCounter):
    """Applies the recurrence to bytes, restarting at each pre-tokenizer match.

    A prefix is pre-tokenized like the full text unless it ends inside a contraction or special
    token, or at the end of a whitespace run. Counts at those positions are corrected afterwards.
    """

    def __init__(
        self, vocabulary: ByteVocabulary, few_words: int = MIN_VECTORIZED_WORDS
    ):
        super().__init__(vocabulary, few_words)
        self._split = build_pretokenizer()
        self._gaps = regex.compile(r"\s{2,}").finditer
        self._specials = regex.compile("|".join(map(regex.escape, vocabulary.special)))

    def _growth_by_character(
        self, matches: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer("".join(matches).encode(), np.uint8).astype(np.int32)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        offsets = sizes_to_offsets(np.fromiter(map(len, matches), np.int64))
        return (
            segment_sums(self._growth(data, char_offsets[offsets]), char_offsets),
            offsets,
        )

    def _running_counts(self, texts: Sequence[str], offsets: np.ndarray) -> np.ndarray:
        """Return one running token count across all texts, without special token handling."""
        matches = [match for text in texts for match in self._split(text)]
        deltas, boundaries = self._growth_by_character(matches)
        counts = sizes_to_offsets(deltas)
        contraction_starts = boundaries[
            [i for i, match in enumerate(matches) if match in _LONG_CONTRACTIONS]
        ]
        counts[contraction_starts + 2] = counts[contraction_starts] + 2

        runs_by_text = zip(offsets, map(self._gaps, texts))
        if whitespace_runs := [
            (offset + run.start(), run[0])
            for offset, runs in runs_by_text
            for run in runs
        ]:
            starts, spaces = zip(*whitespace_runs)
            deltas, boundaries = self._growth_by_character(spaces)
            counts[starts + np.diff(boundaries)] = counts.take(starts) + segment_sums(
                deltas, boundaries
            )
        return counts

    def _parts(self, text: str) -> Iterator[tuple[str, int]]:
        """Split a text after each special token, yielding each part and that token's length."""
        start = 0
        is_plain = not any(token in text for token in self._vocabulary.special)
        for match in () if is_plain else self._specials.finditer(text):
            yield text[start : match.end()], len(match[0])
            start = match.end()
        yield text[start:], 0

    def counts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, special_lengths = zip(
            ("", 0), *(part for text in texts for part in self._parts(text))
        )
        boundaries = sizes_to_offsets([*map(len, parts)])
        special_lengths = np.array(special_lengths)
        totals = self._running_counts(parts, boundaries)
        deltas = np.diff(totals)
        ends = boundaries[1:][special_lengths > 0]
        deltas[ends - 1] = (
            totals[ends - special_lengths[special_lengths > 0]] + 1 - totals[ends - 1]
        )

        sizes = np.fromiter(map(len, texts), np.int64)
        totals = sizes_to_offsets(deltas)
        starts = sizes_to_offsets(sizes)[:-1]
        counts = totals[concat_ranges(starts, sizes + 1)] - totals[starts].repeat(
            sizes + 1
        )
        return counts.astype(np.int32), sizes_to_offsets(sizes + 1)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file. The path only needs to be accessible from the driver.

    ``.json`` and ``.tiktoken`` files contain byte-level BPE trained with ``chunks.SPLIT_PATTERN``.
    Any other file is loaded as a SentencePiece model, which must use BPE with byte fallback, prepend
    a space to the text and apply no normalisation. The model is rejected if its token count for a
    sample text differs from the count computed here.
    """
    if path.endswith(".json"):
        return read_merge_file(path)
    if path.endswith(".tiktoken"):
        return read_rank_file(path)
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    pieces = [piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(ids)]
    vocabulary = Vocabulary(dict(zip(pieces, model.get_score(ids))))
    sample_text = _PROBE_TEXT + "".join(pieces[::16])
    if PrefixCounter(vocabulary).counts([sample_text])[0][-1] != len(
        model.encode(sample_text)
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback that leaves text as it is."
        )
    return vocabulary


def count_prefix_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_text: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, the token counts of the first 0, 1, 2, ... characters.

    Each count matches encoding that prefix on its own, without BOS or EOS tokens. Special token
    strings are treated as ordinary text, except that a ``.json`` vocabulary counts each as one
    token, matching its library. Counts are not monotonic: adding a character can lower the count.

    Rows are processed independently without a shuffle, so ids, duplicates and other columns have no
    effect, and empty input produces empty output. A null text is treated as empty and has no tokens,
    long texts are never truncated, and invalid UTF-8 bytes count as U+FFFD.
    """
    counter_cls = (
        BytePrefixCounter if isinstance(vocabulary, ByteVocabulary) else PrefixCounter
    )
    get_counter = cache_per_worker(docs.sparkSession, partial(counter_cls, vocabulary))

    def count_batch(texts: pa.Array) -> list:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        counts, offsets = get_counter().counts(
            [raw.decode(errors="replace") for raw in raw_texts]
        )
        return [counts[offsets[1:] - 1], pa.ListArray.from_arrays(offsets, counts)]

    added_schema = "n_tokens long, prefix_tokens array<int>"
    dropped_cols = () if keep_text else ("text",)
    return add_batch_columns(
        docs, added_schema, count_batch, dropped=dropped_cols, batch_bytes=batch_bytes
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text if shorter.

    Returns null if ``n_chars`` is null or negative.
    """
    index = F.lit(n_chars)
    length = F.size("prefix_tokens") - 1
    return F.get(
        "prefix_tokens", F.when(index > length, length).otherwise(index).cast("int")
    )


def longest_prefix_length(budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens.

    Returns null if ``budget`` is null or negative.
    """
    budget, num_prefixes = F.lit(budget), F.size("prefix_tokens")
    within_budget = F.transform("prefix_tokens", lambda count: count <= budget)
    prefix_length = num_prefixes - F.array_position(F.reverse(within_budget), True)
    return (
        F.when(F.col("n_tokens") <= budget, num_prefixes - 1)
        .when(budget >= 0, prefix_length)
        .cast("int")
    )


def truncate_to_budget(counted: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each ``text`` to its longest prefix within ``budget`` and update its token counts.

    The budget may vary by row; a null or negative budget produces an empty text. A null text stays
    null.
    """
    n_chars = F.coalesce(longest_prefix_length(budget), F.lit(0))
    truncated = counted.withColumn(
        "prefix_tokens", F.slice("prefix_tokens", 1, n_chars + 1)
    )
    return truncated.withColumns(
        {
            "text": F.left("text", F.size("prefix_tokens") - 1),
            "n_tokens": F.element_at("prefix_tokens", -1).cast("long"),
        }
    )


def compare_budgets(counted: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Summarise how much of the corpus truncation would keep and drop for each distinct ``budget``.

    Empty input produces no rows.
    """
    if min(budgets, default=-1) < 0:
        raise ValueError("Give at least one budget, and no negative one.")

    def build_cutoff(budget: int) -> Column:
        return F.struct(
            F.lit(budget).alias("budget"), longest_prefix_length(budget).alias("at")
        )

    cutoffs = F.array(*map(build_cutoff, set(budgets)))
    cutoff_stats = F.transform(
        cutoffs, lambda cutoff: cutoff.withField("kept", tokens_in_prefix(cutoff["at"]))
    )
    n_chars = (F.size("prefix_tokens") - 1).alias("n_chars")
    doc_stats = counted.select("n_tokens", n_chars, F.inline(cutoff_stats))
    return doc_stats.groupBy("budget").agg(
        F.count("*").alias("documents"),
        F.count_if(F.col("at") < F.col("n_chars")).alias("documents_cut"),
        F.sum("kept").alias("tokens_kept"),
        F.sum(F.col("n_tokens") - F.col("kept")).alias("tokens_lost"),
        F.sum(F.col("n_chars") - F.col("at")).alias("chars_lost"),
    )
