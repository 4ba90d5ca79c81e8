"""Find periodic runs (tandem repeats) in text and collapse each to a single repetition.

A *run* is a maximal span of words that repeats with some smallest *period*. Within a run, every
word before the last repetition equals the word one period later. For each period, it is therefore
enough to sample a grid of positions dense enough to hit every qualifying run, and to extend the
matches in both directions. The grid gets sparser as the period grows: for ``n`` words there are
``O(n log n)`` positions in total, each checked in constant time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.llm.arrays import (
    WordBatch,
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    build_struct_list_array,
)
from formleaf.llm.batches import add_batch_columns, alias_passthrough_columns
from formleaf.llm.common_extension import LCEIndex

MIN_WORDS = 6
MIN_REPETITIONS = 4
BATCH_BYTES = 1 << 20
POSITIONS_PER_BATCH = 1 << 18

_OUTPUT_SCHEMA = """
    n_words long, n_dropped long, collapsed_text string,
    runs array<struct<start: long, length: long, period: long>>
"""


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate (start, end, period) rows by span, as runs also match at period multiples."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[run_offsets(runs[:, 0], runs[:, 1])[:-1]]


def _mask_outside_intervals(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside all intervals, which may overlap."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] == 0


@dataclass(frozen=True)
class RunFinder:
    """Finds runs of at least ``min_words`` words and ``min_turns`` repetitions in a text batch."""

    min_words: int = MIN_WORDS
    min_turns: int = MIN_REPETITIONS
    places_at_once: int = POSITIONS_PER_BATCH

    def __post_init__(self):
        if self.min_turns < 2:
            raise ValueError("A run has at least two turns.")

    def _shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_turns * periods)

    def _grid(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate positions and their periods in batches, never splitting a grid."""
        max_periods = sizes // self.min_turns
        periods = concat_ranges(np.ones_like(max_periods), max_periods)
        strides = self._shortest(periods) - periods
        origins = starts.repeat(max_periods) - 1
        counts = (sizes.repeat(max_periods) - periods) // strides
        for begin, end in pairwise(
            run_offsets(np.cumsum(counts) // self.places_at_once)
        ):
            batch_counts = counts[begin:end]
            origin, stride, period = (
                arr[begin:end].repeat(batch_counts)
                for arr in (origins, strides, periods)
            )
            yield origin + stride * concat_ranges(
                np.ones_like(batch_counts), batch_counts
            ), period

    def find(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return (start, end, period) for every run in the sequences, sorted by start and period."""
        text_indices = np.arange(len(offsets) - 1)
        # Prefix each text with a unique sentinel so that matches cannot cross text boundaries.
        symbols = np.insert(codes + len(text_indices), offsets[:-1], text_indices)
        text_starts = offsets[:-1] + text_indices + 1
        forward_lce = LCEIndex(symbols)
        backward_lce = LCEIndex(symbols[::-1])
        run_batches = [np.zeros((0, 3), np.int64)]
        for positions, periods in self._grid(text_starts, np.diff(offsets)):
            matched = np.flatnonzero(
                symbols.take(positions) == symbols.take(positions + periods)
            )
            positions = positions[matched]
            periods = periods[matched]
            reversed_positions = len(symbols) - positions
            starts = positions - backward_lce.lengths(
                reversed_positions, reversed_positions - periods
            )
            ends = (
                positions
                + periods
                + forward_lce.lengths(positions, positions + periods)
            )
            candidates = np.column_stack([starts, ends, periods])
            run_batches.append(
                _keep_smallest_periods(
                    candidates[ends - starts >= self._shortest(periods)]
                )
            )
        runs = _keep_smallest_periods(np.concatenate(run_batches))
        runs[:, :2] -= np.searchsorted(text_starts, runs[:, :1], "right")
        return runs[np.lexsort([runs[:, 2], runs[:, 0]])]

    def describe(self, texts: pa.Array) -> list:
        """Return the columns that :func:`find_runs` adds."""
        words = WordBatch(texts)
        word_array = words.array()
        codes = word_array.dictionary_encode().indices.to_numpy()
        starts, ends, periods = self.find(codes, words.offsets).T
        runs = build_struct_list_array(
            np.searchsorted(starts, words.offsets),
            start=starts - words.offsets[words.text_of(starts)],
            length=ends - starts,
            period=periods,
        )
        keep_mask = _mask_outside_intervals(starts + periods, ends, len(words))
        kept_offsets = sizes_to_offsets(keep_mask)[words.offsets]
        kept_words = pa.LargeListArray.from_arrays(
            kept_offsets, word_array.filter(keep_mask)
        )
        collapsed = pc.binary_join(kept_words, pa.scalar(b" ", word_array.type)).view(
            pa.large_string()
        )
        return [
            np.diff(words.offsets),
            np.diff(words.offsets - kept_offsets),
            collapsed,
            runs,
        ]

    def cut(self, texts: pa.Array) -> list:
        """Return the texts with each dropped word and its preceding whitespace removed."""
        words = WordBatch(texts)
        codes = words.array().dictionary_encode().indices.to_numpy()
        starts, ends, periods = self.find(codes, words.offsets).T
        keep_mask = _mask_outside_intervals(
            words.ends[starts + periods - 1], words.ends[ends - 1], len(words.data)
        )
        collapsed = binary_array(
            words.data[keep_mask], sizes_to_offsets(keep_mask)[words.text_offsets]
        )
        return [pc.if_else(texts.is_valid(), collapsed.view(pa.large_string()), None)]


def find_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_repetitions: int = MIN_REPETITIONS,
    keep_text: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Find all runs, of any period, with at least ``min_words`` words and ``min_repetitions`` repeats.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Adds ``runs``, sorted
    by start and then period, and ``collapsed_text``: the words joined by single spaces, omitting
    any word that falls after the first repetition of a run. ``n_words`` is the total word count and
    ``n_dropped`` the number omitted. Runs may overlap or be nested.

    Rows are processed independently without a shuffle, so IDs, duplicates and other columns have no
    effect, and empty input returns no rows. Null text is treated as empty, and long texts are
    searched in full.
    """
    batch_fn = RunFinder(min_words, min_repetitions).describe
    dropped_cols = () if keep_text else ("text",)
    return add_batch_columns(
        docs, _OUTPUT_SCHEMA, batch_fn, dropped=dropped_cols, batch_bytes=batch_bytes
    )


def collapse_periodic_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_repetitions: int = MIN_REPETITIONS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove the words that :func:`find_runs` drops from ``text``, preserving its formatting.

    Each dropped word is removed with its preceding whitespace, so text after a run stays on its
    line. Texts without runs, including null and empty ones, are unchanged, and long texts are
    searched in full. All rows and other columns are preserved, and empty input returns no rows.
    """
    aliased_df = alias_passthrough_columns(docs, "text")
    finder = RunFinder(min_words, min_repetitions)
    collapsed_df = add_batch_columns(
        aliased_df, "text string", finder.cut, batch_bytes=batch_bytes
    )
    return collapsed_df.select(aliased_df.columns).toDF(*docs.columns)


def get_most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions, or null if there are no runs.

    Length-to-period ratios are compared exactly, and ties go to the first run.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repetitions = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repetitions, run).otherwise(best)

    return F.reduce(runs, F.get(runs, 0), pick_more_repeated)
