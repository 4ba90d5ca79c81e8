"""Remove substrings that already occur in an earlier document, using seed-and-extend matching.

1. *Winnow.* Each window of ``min_words`` words selects its minimum-hash word n-gram as its anchor
   (Schleimer et al., 2003). Identical windows select the same anchor, so no repeat is missed. A
   *seed* is an anchor together with the adjacent windows that selected it.
2. *Join.* Anchors are counted across the corpus. Only seeds whose anchor occurs more than once are
   kept, and these are shuffled by anchor along with their surrounding words.
3. *Extend.* All seeds of an anchor are extended left and right together, one word at a time, and
   split into groups where they differ. No pairs are generated, and words are compared directly
   rather than by hash.
4. *Merge.* Matches of at least ``min_words`` words with an earlier document are merged into maximal
   repeats, which are removed from the text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.llm.arrays import (
    WordBatch,
    binary_array,
    splitmix64,
    concat_ranges,
    run_offsets,
    build_struct_list_array,
    segment_sums,
)
from formleaf.llm.batches import BATCH_BYTES, ColumnAppender, alias_passthrough_columns
from formleaf.llm.blocks import (
    FAN_IN,
    SUM_BY_KEY_HANDLER,
    Block,
    BlockTable,
    RequestHandler,
    RequestBatch,
)
from formleaf.workspace import pin

MIN_WORDS = 13
HOT_ANCHOR_THRESHOLD = 2000

_MAX_ID = np.iinfo(np.int64).max
_OUTPUT_SCHEMA = """
    n_words long, n_removed long, kept_text string,
    repeats array<struct<start: long, length: long, first_doc_id: long>>
"""


class _Seeds(NamedTuple):
    """Anchors, each with the word range ``[start, end)`` of the windows that selected it."""

    key: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _hash_words(words: WordBatch) -> np.ndarray:
    """Hash each word's length and first and last eight bytes. Collisions only add extra seeds."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=1)
    lengths = words.ends - words.starts
    packed = uint64_view[words.starts] << (64 - 8 * np.minimum(lengths, 8)).view(
        np.uint64
    )
    long_words = np.flatnonzero(lengths > 8)
    packed[long_words] = (
        splitmix64(packed[long_words]) + uint64_view[words.ends[long_words] - 8]
    )
    return splitmix64(packed + lengths.view(np.uint64))


def _hash_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` words."""
    window_hashes = np.zeros(max(0, len(word_hashes) - length + 1), np.uint64)
    for offset in range(length):
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
    return window_hashes


def _refine_groups(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Subdivide each group by ``keys`` and return the new group ids."""
    return (
        pa.array(group_ids.astype(np.int64) << 32 | keys)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(group_ids.max(initial=-1) + 1, _MAX_ID)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _merge_excerpts(questions: RequestBatch) -> tuple[RequestBatch, np.ndarray]:
    """Deduplicate requests by excerpt, keeping the smallest doc id for each."""
    encoded = questions.texts.dictionary_encode()
    request_index = encoded.indices.to_numpy()
    unique_index = np.unique(request_index, return_index=True)[1]
    anchor_offsets, doc_ids = questions.numbers.T
    payload = np.column_stack(
        [anchor_offsets[unique_index], _min_per_group(request_index, doc_ids)]
    )
    return (
        RequestBatch(questions.keys[unique_index], payload, encoded.dictionary),
        request_index,
    )


def _remove_word_ranges(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the texts with the given word ranges and their trailing whitespace removed."""
    byte_starts = words.starts[starts]
    text_ends = words.text_offsets[words.text_of(starts) + 1]
    byte_ends = np.minimum(np.append(words.starts, len(words.data))[ends], text_ends)
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cumulative_removed = np.append(0, np.cumsum(byte_ends - byte_starts))[offsets]
    return binary_array(
        words.data[keep_mask], words.text_offsets - cumulative_removed
    ).view(pa.large_string())


@dataclass(frozen=True)
class _RepeatFinder:
    """The per-block and per-anchor stages of the repeated substring search."""

    extension: ColumnAppender
    min_words: int
    crowd: int

    @property
    def anchor_words(self) -> int:
        return max(1, self.min_words // 2)

    def _winnow(self, block: Block) -> tuple[WordBatch, np.ndarray, _Seeds]:
        words = WordBatch(block.rows.column(self.extension.place("text")))
        word_hashes = _hash_words(words)
        keys = _hash_windows(word_hashes, self.anchor_words)
        num_candidates = self.min_words - self.anchor_words + 1
        # Store the offset within the window in the low bits, so ties resolve to the leftmost anchor.
        offset_mask = np.uint64((1 << num_candidates.bit_length()) - 1)
        ranks = keys & ~offset_mask
        min_ranks = ranks[: max(0, len(words) - self.min_words + 1)].copy()
        for offset in range(1, num_candidates):
            np.minimum(
                min_ranks,
                ranks[offset : offset + len(min_ranks)] | np.uint64(offset),
                out=min_ranks,
            )

        window_counts = np.maximum(0, np.diff(words.offsets) - self.min_words + 1)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        window_anchors = window_starts + (min_ranks[window_starts] & offset_mask).view(
            np.int64
        )
        runs = run_offsets(window_anchors)
        anchors = window_anchors[runs[:-1]]
        ends = window_starts[runs[1:] - 1] + self.min_words
        return (
            words,
            word_hashes,
            _Seeds(keys[anchors], anchors, window_starts[runs[:-1]], ends),
        )

    def _count(self, seeds: _Seeds) -> tuple[RequestBatch, np.ndarray]:
        keys, request_index, counts = np.unique(
            seeds.key, return_inverse=True, return_counts=True
        )
        return (
            RequestBatch(keys, np.column_stack([keys.view(np.int64), counts])),
            request_index,
        )

    def anchors(self, block: Block) -> RequestBatch:
        """Build requests for the corpus-wide count of each anchor in the block."""
        return self._count(self._winnow(block)[2])[0]

    def _shared_seeds(
        self, block: Block, anchor_counts: pa.Table
    ) -> tuple[WordBatch, _Seeds]:
        """Keep seeds with a repeated anchor, splitting and rekeying those of hot anchors by window."""
        words, word_hashes, seeds = self._winnow(block)
        requests, request_index = self._count(seeds)
        totals = block.answers(requests, anchor_counts, 1)[request_index, 0]
        shared_seeds = _Seeds(
            *(field[(totals > 1) & (totals <= self.crowd)] for field in seeds)
        )
        hot_seeds = _Seeds(*(field[totals > self.crowd] for field in seeds))
        window_counts = hot_seeds.end - hot_seeds.start - self.min_words + 1
        starts = concat_ranges(hot_seeds.start, window_counts)
        keys = _hash_windows(word_hashes, self.min_words)[starts]
        window_seeds = _Seeds(
            keys,
            np.repeat(hot_seeds.anchor, window_counts),
            starts,
            starts + self.min_words,
        )
        return words, _Seeds(*map(np.concatenate, zip(shared_seeds, window_seeds)))

    def _doc_ids(self, block: Block, words: WordBatch, seeds: _Seeds) -> np.ndarray:
        doc_ids = block.rows.column(self.extension.place("doc_id")).cast(pa.int64())
        return doc_ids.fill_null(_MAX_ID).to_numpy()[words.text_of(seeds.start)]

    def _quote(
        self, words: WordBatch, seeds: _Seeds, doc_ids
    ) -> tuple[RequestBatch, np.ndarray]:
        """Build one request per distinct seed excerpt, with its smallest doc id in the block."""
        data, excerpt_to_id = words.data.tobytes(), {}
        bounds = zip(
            words.starts[seeds.start].tolist(), words.ends[seeds.end - 1].tolist()
        )
        excerpt_ids = (
            excerpt_to_id.setdefault(data[start:end], len(excerpt_to_id))
            for start, end in bounds
        )
        request_index = np.fromiter(excerpt_ids, np.int64)
        unique_index = np.zeros(len(excerpt_to_id), np.int64)
        unique_index[request_index] = np.arange(len(request_index))
        anchor_offsets = (seeds.anchor - seeds.start)[unique_index]
        payload = np.column_stack(
            [anchor_offsets, _min_per_group(request_index, doc_ids)]
        )
        texts = pa.array(list(excerpt_to_id), pa.binary())
        return RequestBatch(seeds.key[unique_index], payload, texts), request_index

    def excerpts(self, block: Block, anchor_counts: pa.Table) -> RequestBatch:
        """Build requests for how far each shared seed in the block matches an earlier document."""
        words, seeds = self._shared_seeds(block, anchor_counts)
        return self._quote(words, seeds, self._doc_ids(block, words, seeds))[0]

    def extend(self, payload: np.ndarray, excerpts: pa.Array) -> np.ndarray:
        """Return each seed's left and right match lengths and its earliest matching doc id.

        The fourth column is the doc id that was sent with the seed's request.
        """
        anchor_offsets, doc_ids = payload.T
        words = WordBatch(excerpts)
        word_ids = words.array().dictionary_encode().indices.to_numpy()
        anchors = words.offsets[:-1] + anchor_offsets
        suffix_lengths = words.offsets[1:] - anchors - self.anchor_words
        context_words = self.min_words - self.anchor_words

        group_ids = np.zeros(len(anchors), np.int64)
        for step in range(self.anchor_words):
            group_ids = _refine_groups(group_ids, word_ids[anchors + step])
        # Seeds in the same group of left_groups[n] share the anchor and the n words before it.
        left_groups = [group_ids]
        right_groups = [group_ids]
        for step in range(context_words):
            left_pos = anchors - step - 1
            right_pos = anchors + self.anchor_words + step
            left_groups.append(
                _refine_groups(left_groups[-1], word_ids.take(left_pos, mode="clip"))
            )
            right_groups.append(
                _refine_groups(right_groups[-1], word_ids.take(right_pos, mode="clip"))
            )

        match_lengths = np.zeros((len(anchors), 2), np.int64)
        first_ids = doc_ids.copy()
        for left in range(context_words + 1):
            right = context_words - left
            eligible = np.flatnonzero(
                (anchor_offsets >= left) & (suffix_lengths >= right)
            )
            match_groups = _refine_groups(
                left_groups[left][eligible], right_groups[right][eligible]
            )
            min_ids = _min_per_group(match_groups, doc_ids[eligible])[match_groups]
            first_ids[eligible] = np.minimum(first_ids[eligible], min_ids)
            duplicates = eligible[min_ids < doc_ids[eligible]]
            match_lengths[duplicates] = np.maximum(
                match_lengths[duplicates], (left, right)
            )
        return np.column_stack([match_lengths, first_ids, doc_ids])

    def _matches(self, block: Block, anchor_counts: pa.Table, extended_seeds: pa.Table):
        """Return the words and each match's start, end and earliest doc id, in text order."""
        words, seeds = self._shared_seeds(block, anchor_counts)
        doc_ids = self._doc_ids(block, words, seeds)
        requests, request_index = self._quote(words, seeds, doc_ids)
        left, right, first_ids, request_doc_ids = block.answers(
            requests, extended_seeds, 4
        )[request_index].T
        # A seed that was deduplicated against an earlier document matches that document in full.
        is_full_match = request_doc_ids < doc_ids
        starts = np.where(is_full_match, seeds.start, seeds.anchor - left)
        ends = np.where(
            is_full_match, seeds.end, seeds.anchor + self.anchor_words + right
        )
        matched = np.flatnonzero(first_ids < doc_ids)
        matched = matched[np.argsort(starts[matched])]
        return words, starts[matched], ends[matched], first_ids[matched]

    def cut(
        self, block: Block, anchor_counts: pa.Table, extended_seeds: pa.Table
    ) -> pa.Table:
        """Merge the block's matches into maximal repeats and remove them from the texts."""
        words, starts, ends, first_ids = self._matches(
            block, anchor_counts, extended_seeds
        )
        runs = run_offsets(np.cumsum(starts > np.roll(ends, 1)), words.text_of(starts))
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1]
        offsets = np.searchsorted(starts, words.offsets)
        repeats = build_struct_list_array(
            offsets,
            start=starts - words.offsets[words.text_of(starts)],
            length=ends - starts,
            first_doc_id=np.minimum.reduceat(first_ids, runs[:-1]),
        )
        counts = np.diff(words.offsets), segment_sums(ends - starts, offsets)
        kept_texts = _remove_word_ranges(words, starts, ends, offsets)
        return pa.table(
            self.extension.extend(block.rows, [*counts, kept_texts, repeats])
        )


def annotate_repeated_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BATCH_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Annotate each sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Adds ``n_words``,
    ``n_removed``, ``kept_text`` and ``repeats``. ``kept_text`` is the text with repeats removed and
    its remaining formatting preserved. ``repeats`` lists the removed spans by word index, each with
    the smallest doc id that contains one of its windows.

    A null text is treated as empty, and texts are never truncated. Null ids sort last. Rows with the
    same id are not deduplicated against each other, nor is a text against itself. A hot anchor, one
    with more than ``crowd`` seeds, is distributed across tasks. ``crowd``, ``block_bytes`` and
    ``fan_in`` do not affect the result. Empty input produces empty output.
    """
    if min_words < 1 or crowd < 1:
        raise ValueError("min_words and crowd must be at least 1.")
    appender = ColumnAppender(docs, _OUTPUT_SCHEMA)
    finder = _RepeatFinder(appender, min_words, crowd)
    blocks = BlockTable(
        appender.numbered(docs), appender.place("text"), block_bytes, fan_in
    )
    anchor_counts = pin(blocks.inquire(finder.anchors, SUM_BY_KEY_HANDLER))
    extended_seeds = blocks.inquire(
        finder.excerpts, RequestHandler(_merge_excerpts, finder.extend), anchor_counts
    )
    return appender.named(
        blocks.visit(finder.cut, appender.schema, anchor_counts, extended_seeds)
    )


def drop_repeated_substrings(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove repeated substrings from each text, and drop rows whose words are all removed.

    See :func:`annotate_repeated_substrings` for the matching rules. Other columns are unchanged, as
    are texts with no repeats, including null texts.
    """
    aliased = alias_passthrough_columns(docs, "doc_id", "text")
    remaining = annotate_repeated_substrings(aliased, min_words).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    deduplicated = remaining.withColumn(
        "text", F.when(F.isnotnull("text"), F.col("kept_text"))
    )
    return deduplicated.select(aliased.columns).toDF(*docs.columns)
