"""Longest common extension (LCE) queries over a sampled suffix index.

Suffixes are sampled with a difference cover (Burkhardt and Karkkainen, 2003): any two positions
reach a pair of sampled positions in fewer than ``MODULUS`` steps. Symbols are compared directly up
to that point. The remaining length is the minimum longest common prefix (LCP) over a range of
sorted samples, which a sparse table returns in constant time.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: each nonzero residue is the difference of exactly one pair of elements.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(MODULUS))
# For each gap, a residue r such that both r and (r + gap) % MODULUS are in the cover.
_COVER_RESIDUE_BY_GAP = np.array(
    [
        next(r for r in DIFFERENCE_COVER if (r + gap) % MODULUS in DIFFERENCE_COVER)
        for gap in range(MODULUS)
    ]
)


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


class RangeMinSparseTable:
    """A sparse table for range minimum queries, storing the minimum of each power-of-two range."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (max(1, len(values).bit_length()), 1))
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            prev_level = self._table[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self._table[level, :-half]
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``values[start:end]``. All ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )


class LCEIndex:
    """Answers longest-common-extension queries over a sequence of non-negative 32-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        num_periods = len(symbols) // MODULUS + 2
        # Pad with distinct negative sentinels so that no match extends past the end of the input.
        padding = -1 - np.arange((num_periods + 1) * MODULUS - len(symbols))
        self._symbols = np.concatenate([symbols, padding], dtype=np.int32)
        samples = (np.arange(num_periods)[:, None] * MODULUS + DIFFERENCE_COVER).ravel()
        prefixes = sliding_window_view(self._symbols, MODULUS)[samples]

        # Sampled positions repeat every period, so prefix doubling only needs the samples' ranks.
        levels = [_ranks(prefixes.view(f"S{prefixes.strides[0]}").ravel())]
        while (ranks := levels[-1]).max() + 1 < len(samples):
            shifted_ranks = np.roll(ranks, -(len(DIFFERENCE_COVER) << len(levels) - 1))
            levels.append(_ranks(ranks.astype(np.int64) << 32 | shifted_ranks))
        self._rank = levels.pop()
        self._agreements = RangeMinSparseTable(self._neighbours_agree(prefixes, levels))

    def _neighbours_agree(
        self, prefixes: np.ndarray, levels: list[np.ndarray]
    ) -> np.ndarray:
        """Compute the LCP array of the sorted samples, matching whole periods and then symbols."""
        order = np.argsort(self._rank)
        left = order[:-1]
        right = order[1:]
        offsets = np.zeros(len(order) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(levels))):
            offsets += (ranks[left + offsets] == ranks[right + offsets]) * (
                len(DIFFERENCE_COVER) << level
            )
        first_mismatch = (prefixes[left + offsets] == prefixes[right + offsets]).argmin(
            axis=1
        )
        return (offsets // len(DIFFERENCE_COVER) * MODULUS + first_mismatch).astype(
            np.int32
        )

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, MODULUS)
        return self._rank[periods * len(DIFFERENCE_COVER) + _COVER_INDEX[residues]]

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of the suffixes at each pair of distinct positions."""
        steps = (_COVER_RESIDUE_BY_GAP[(right - left) % MODULUS] - left) % MODULUS
        lcp = np.zeros(len(left), np.int64)
        active = np.flatnonzero(steps)
        for step in range(MODULUS - 1):
            active = active[
                self._symbols[left[active] + step]
                == self._symbols[right[active] + step]
            ]
            lcp[active] = step + 1
            active = active[steps[active] > step + 1]
        at_sample = np.flatnonzero(lcp == steps)
        ranks = [
            self._rank_at(positions[at_sample] + steps[at_sample])
            for positions in (left, right)
        ]
        lcp[at_sample] += self._agreements.between(
            np.minimum(*ranks), np.maximum(*ranks)
        )
        return lcp
