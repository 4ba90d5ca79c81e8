"""A SentencePiece BPE vocabulary, indexed to check which pieces can be adjacent in an encoding.

BPE starts from single characters and repeatedly merges the adjacent pair that forms the
highest-scoring piece, taking the leftmost on ties. A sequence of pieces is the encoding of its text
if and only if every adjacent pair is the encoding of its own text (Berglund and van der Merwe,
2023). Merges therefore never need to run on the input: each piece's merge history is enough.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

# Sentinel piece ID for the start of a text and for out-of-vocabulary characters.
NO_PIECE = 0

_MAX_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """A model's pieces, built from a piece-to-score mapping, with IDs starting at 1.

    A *stem* is a prefix of a piece. When scanning a text, the longest stem that is a suffix of the
    text determines all pieces that end there: start at ``longest[stem]`` and follow the suffix
    links in ``shorter[piece]``.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.pieces = ["", *scores]
        self._numbers = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        dense_ranks = np.unique(-np.array(list(scores.values())), return_inverse=True)[
            1
        ]
        self._ranks = dict(zip(scores, dense_ranks.tolist()))
        self.lengths = np.array([len(piece) for piece in self.pieces], np.int32)

        histories = [list(self._history(piece)) for piece in self.pieces]
        self._first_stage = np.cumsum([0, *map(len, histories)])
        stages = np.array(
            [stage for history in histories for stage in history], np.int32
        )
        self._first_part, self._last_part, self._next_rank = stages.T.copy()
        self._joins, self._join_ranks = np.array(sorted(self._all_joins())).T.copy()

        # A piece can only appear in an encoding if its own characters merge into it.
        reachable = {
            piece: i for i, piece in enumerate(self.pieces) if histories[i][-1][0] == i
        }
        self._stems = sorted(
            {piece[:end] for piece in reachable for end in range(len(piece) + 1)}
        )
        self._stem_numbers = {stem: stem_id for stem_id, stem in enumerate(self._stems)}
        self.longest = np.array(
            [_longest_suffix_id(stem, reachable) for stem in self._stems], np.int32
        )
        self.shorter = np.array(
            [_longest_suffix_id(piece[1:], reachable) for piece in self.pieces],
            np.int32,
        )

    def _history(self, piece: str) -> Iterator[tuple[int, int, int]]:
        """Run BPE on a piece, yielding (first part ID, last part ID, next merge rank) per stage."""
        parts = list(piece) or [""]
        get_id = self._numbers.get
        get_rank = self._ranks.get
        while True:
            ranks = [
                get_rank(left + right, _MAX_RANK) for left, right in pairwise(parts)
            ]
            best_rank = min(ranks, default=_MAX_RANK)
            yield get_id(parts[0], NO_PIECE), get_id(parts[-1], NO_PIECE), best_rank
            if best_rank == _MAX_RANK:
                return
            idx = ranks.index(best_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _all_joins(self) -> Iterator[tuple[int, int]]:
        piece_ids = self._numbers
        vocab_size = len(self.pieces)
        yield vocab_size * vocab_size, _MAX_RANK
        for piece, rank in self._ranks.items():
            for split in range(1, len(piece)):
                if piece[:split] in piece_ids and piece[split:] in piece_ids:
                    yield piece_ids[piece[:split]] * vocab_size + piece_ids[
                        piece[split:]
                    ], rank

    def next_stems(self, stems: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Append a code point to each stem and return the ID of the longest stem it then ends in."""
        extended = (
            self._stems[stem] + chr(cp)
            for stem, cp in zip(stems.tolist(), code_points.tolist())
        )
        return np.array(
            [_longest_suffix_id(text, self._stem_numbers) for text in extended],
            np.int64,
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of pieces, when concatenated, encodes to the same two pieces.

        Replays both merge histories in rank order until they finish or a merge across the boundary
        would take priority.
        """
        is_compatible, active = np.zeros(len(left), bool), np.arange(len(left))
        left, right = self._first_stage[left], self._first_stage[right]
        while len(active):
            boundary_key = (
                self._last_part[left] * np.int64(len(self.pieces))
                + self._first_part[right]
            )
            idx = np.searchsorted(self._joins, boundary_key)
            boundary_rank = np.where(
                self._joins[idx] == boundary_key, self._join_ranks[idx], _MAX_RANK
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            is_separate = (boundary_rank >= left_rank) | (boundary_rank > right_rank)
            is_done = np.minimum(left_rank, right_rank) == _MAX_RANK
            is_compatible[active[is_separate & is_done]] = True
            left, right = left + (left_rank <= right_rank), right + (
                left_rank > right_rank
            )
            active, left, right = (
                arr[is_separate & ~is_done] for arr in (active, left, right)
            )
        return is_compatible


def _longest_suffix_id(text: str, ids: Mapping[str, int]) -> int:
    """Return the ID of the longest suffix of ``text`` in ``ids``, which must contain ``""``."""
    while text not in ids:
        text = text[1:]
    return ids[text]
