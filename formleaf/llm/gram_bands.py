"""MinHash LSH bands for finding texts of any length within a given normalized edit distance.

Texts are shingled into character n-grams. An edit changes only the n-grams that overlap it, so the
Jaccard similarity of two texts depends on the edit rate rather than the number of edits. Each
MinHash sample is the n-gram with the smallest hash, and two texts agree on a sample with
probability equal to their Jaccard similarity. All samples are computed together using fast
similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).
"""

import math
from dataclasses import dataclass

import numpy as np

from formleaf.llm.arrays import splitmix64, run_offsets

FALSE_NEGATIVE_RATE = 0.01

_SAMPLES_PER_BAND = 3
_MAX_NGRAM_SIZE = 32
# Width of a length bucket, as a multiple of the maximum length difference between near-duplicates.
_CLASS_WIDTH = 5
_EMPTY = np.iinfo(np.uint64).max


def _hash_ngrams(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash all n-grams, including padded ones at either end. Repeats get distinct hashes."""
    padded = np.zeros(len(code_points) + 2 * ngram_size, np.uint64)
    padded[ngram_size:-ngram_size] = code_points + 1
    hashes = np.zeros(len(code_points) + ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes.sort()
    runs = run_offsets(hashes)
    occurrence_idx = np.arange(len(hashes)) - runs[:-1].repeat(np.diff(runs))
    return splitmix64(hashes + occurrence_idx.astype(np.uint64))


def _compute_minhash(ngram_hashes: np.ndarray, num_samples: int) -> np.ndarray:
    """Compute a MinHash signature by hashing n-grams into slots, in rounds, until all are filled.

    Each slot keeps the smallest hash from the earliest round that reached it.
    """
    signature = np.full(num_samples, _EMPTY, np.uint64)
    rounds = np.arange(math.ceil(4 * num_samples / len(ngram_hashes)), dtype=np.uint64)[
        :, None
    ]
    while signature.max() == _EMPTY:
        hashes = splitmix64(ngram_hashes + rounds)
        slots = (hashes & 0xFFFFFF) * num_samples >> 24
        np.minimum.at(
            signature,
            slots.view(np.int64).ravel(),
            (rounds << 40 | hashes >> 24).ravel(),
        )
        rounds += len(rounds)
    return signature


@dataclass(frozen=True)
class NgramLSH:
    """LSH scheme with enough bands to match texts at an edit rate of ``share``.

    Two texts of similar length with randomly placed edits at that rate have no band in common with
    a probability of about ``FALSE_NEGATIVE_RATE``. The probability is much lower for fewer or
    clustered edits, and higher for evenly spaced ones.
    """

    share: float

    def __post_init__(self):
        if not 0 <= self.share < 1:
            raise ValueError("The share of edits must be at least 0 and less than 1.")

    @property
    def gram_size(self) -> int:
        """The largest n-gram size that fits between evenly spaced edits."""
        return max(1, int(1 / max(self.share, 1 / (_MAX_NGRAM_SIZE + 1))) - 1)

    @property
    def count(self) -> int:
        """The number of bands."""
        p_intact = (1 - self.share) ** self.gram_size
        return math.ceil(
            -math.log(FALSE_NEGATIVE_RATE)
            / (p_intact / (2 - p_intact)) ** _SAMPLES_PER_BAND
        )

    def of(self, code_points: np.ndarray) -> np.ndarray:
        """Return one hash per band for a text's code points.

        Each hash also includes a length bucket, with bucket boundaries staggered across bands.
        """
        bucket_width = _CLASS_WIDTH * -math.log1p(-self.share) or 1
        bands = np.floor(
            math.log1p(len(code_points)) / bucket_width
            + np.arange(self.count) / self.count
        )
        signature = _compute_minhash(
            _hash_ngrams(code_points, self.gram_size), _SAMPLES_PER_BAND * self.count
        )
        for samples in signature.reshape(_SAMPLES_PER_BAND, -1):
            bands = splitmix64(bands) + samples
        return bands
