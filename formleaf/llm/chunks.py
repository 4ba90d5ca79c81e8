"""Deduplicate words and cache their token ids to avoid re-encoding repeated text.

Byte-level BPE splits text with a regex and encodes each match independently. This module chunks
text only where that regex is guaranteed to split, so concatenating the ids of the chunks gives the
ids of the full text.
"""

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formleaf.llm.arrays import binary_array, byte_view, is_space

# The pre-tokenization pattern that the byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_BYTES = 32 << 20
# Compaction copies the whole cache, so defer it until the Arrow chunk count exceeds this.
CACHE_PARTITIONS = 256
CHUNKS_PER_BATCH = 256
ID_TYPE = np.dtype("<i4")

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, whitespace starts and ASCII letter-to-non-letter changes."""
    space_mask = is_space(data)
    letter_mask = (data | 32) - np.uint8(ord("a")) < 26
    maybe_space = space_mask.copy()
    non_ascii = np.flatnonzero(data >= 0x80)
    maybe_space[non_ascii] = np.isin(data[non_ascii - 1], _UNICODE_SPACE_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (space_mask[1:] > maybe_space[:-1]) | (
        (letter_mask[:-1] > letter_mask[1:]) & (data[1:] < 0x80)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachedChunkEncoder:
    """Caches the token ids that ``encode`` returns for each chunk, packed as ``ID_TYPE``."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def _encode_all(self, chunks: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            batch = chunks[start : start + CHUNKS_PER_BATCH].to_numpy(
                zero_copy_only=False
            )
            yield from self._encode([chunk.decode(errors="replace") for chunk in batch])

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the ids of distinct chunks, evicting all other entries if the cache is full."""
        indices = pc.index_in(self._known["chunk"], chunks)
        cache_hits = self._known.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_entries = pa.table(
            {
                "chunk": new_chunks,
                "ids": pa.array(self._encode_all(new_chunks), pa.binary()),
            }
        )
        retained = cache_hits if self._known.nbytes > CACHE_BYTES else self._known
        self._known = pa.concat_tables([retained, new_entries])
        if self._known["chunk"].num_chunks > CACHE_PARTITIONS:
            self._known = self._known.combine_chunks()
        packed_ids = pa.concat_tables([cache_hits, new_entries])["ids"].combine_chunks()
        return packed_ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Invalid UTF-8 becomes U+FFFD."""
        data, text_offsets = byte_view(texts)
        boundaries = _find_chunk_boundaries(data, text_offsets)
        dict_array = binary_array(data, boundaries).dictionary_encode()
        packed_ids = self._look_up(dict_array.dictionary.cast(pa.binary())).cast(
            pa.large_binary()
        )
        ids, offsets = byte_view(packed_ids.take(dict_array.indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )
