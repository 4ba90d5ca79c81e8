"""Vectorized operations on a batch's texts and words, stored as flat arrays.

Variable-length segments are concatenated into one array. ``offsets`` has one more entry than there
are segments, so that segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    totals = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_list_array(offsets: np.ndarray, **fields) -> pa.Array:
    """Build an Arrow array with one list of structs per segment."""
    structs = pa.StructArray.from_arrays(
        [pa.array(col) for col in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets, structs)


def join_with_spaces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of ``words`` with a space appended to each."""
    empty, space = (pa.scalar(value, words.type) for value in (b"", b" "))
    return byte_view(pc.binary_join_element_wise(words, empty, space))


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Return ``texts`` as binary with ASCII letters lowercased. Nulls are treated as empty."""
    data, offsets = byte_view(texts)
    is_upper = data - np.uint8(ord("A")) < 26
    return binary_array(data + is_upper.view(np.uint8) * np.uint8(32), offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


class WordBatch:
    """A batch of texts split into words on ASCII whitespace.

    ``starts`` and ``ends`` are byte positions in ``data``; ``offsets`` groups the words by text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = byte_view(texts)
        self._solid = is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[self._solid], sizes_to_offsets(self.ends - self.starts)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1
