"""Byte-level BPE with a finite-state transducer encoder and a streaming decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of its own bytes (Berglund and van der Merwe, 2023). A nondeterministic transducer can
therefore read bytes, guess token boundaries and validate each token against the previous one. The
determinized transducer tracks all candidates at once and emits a token as soon as they agree on
it, with lookahead bounded by the vocabulary. It is too large to precompute, so its states are
built lazily.
"""

import base64
import math
from array import array
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from formleaf.llm.arrays import byte_view
from formleaf.llm.batches import add_batch_columns, cache_per_worker
from formleaf.llm.chunks import SPLIT_PATTERN, CachedChunkEncoder

MAX_TRANSITIONS = 500_000
IDS_PER_BATCH = 1 << 16

# Code points of letters and digits added after Unicode 16.0. tiktoken, which defines the ids for a
# rank file, considers them unassigned, so the split pattern must treat them as punctuation.
POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# The ids of completed tokens not yet emitted, and the bytes of the current partial token.
TokenizationCandidate = tuple[tuple[int, ...], bytes]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        entries = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a regex pre-tokenizer that uses Unicode 16.0 letters and digits to match tiktoken."""
    excluded = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), POST_UNICODE_16_RANGES
    )
    pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{excluded}]]", SPLIT_PATTERN
    )
    return regex.compile(pattern, regex.VERSION1).findall


class Transducer:
    """Encodes bytes as token ids with one transition table lookup per byte.

    To bound memory, the table is cleared and rebuilt once it reaches ``max_transitions`` entries.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._tokens = {rank: token for token, rank in ranks.items()}
        prefixes = (token[:size] for token in ranks for size in range(1, len(token)))
        self._prefixes = {prefix: prefix for prefix in prefixes}
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._forget()

    def _forget(self) -> None:
        self._transitions.clear()
        self._states: list[tuple[TokenizationCandidate, ...]] = []
        self._numbers: dict[tuple[TokenizationCandidate, ...], int] = {}
        self._stable: dict[tuple[int, ...], bool] = {}
        self._number((((), b""),))

    def _number(self, candidates: tuple[TokenizationCandidate, ...]) -> int:
        """Get or assign a state id. Ids are multiples of 256, so ``state + byte`` keys a transition."""
        state_id = self._numbers.setdefault(candidates, len(self._states) << 8)
        if state_id >> 8 == len(self._states):
            self._states.append(candidates)
        return state_id

    def _survive_merging(self, ids: tuple[int, ...]) -> bool:
        """Return whether applying BPE to the bytes of one or two tokens reproduces those tokens."""
        tokens = [self._tokens[token_id] for token_id in ids]
        parts = [byte.to_bytes() for token in tokens for byte in token]
        get_rank = self._ranks.get
        merge_ranks = [
            get_rank(left + right, math.inf) for left, right in pairwise(parts)
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) < math.inf:
            i = merge_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del merge_ranks[i]
            if i:
                merge_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(merge_ranks):
                merge_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == tokens

    def _determinise(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Compute the next state and emitted ids. The last candidate assumes a token ends here."""
        candidates, next_byte, completed_ids = [], byte.to_bytes(), None
        for pending_ids, partial_token in self._states[state >> 8]:
            partial_token += next_byte
            if prefix := self._prefixes.get(partial_token):
                candidates.append((pending_ids, prefix))
            if completed_ids is None and partial_token in self._ranks:
                extended_ids = (*pending_ids, self._ranks[partial_token])
                is_stable = self._stable.get(pair := extended_ids[-2:])
                if is_stable is None:
                    is_stable = self._stable[pair] = self._survive_merging(pair)
                completed_ids = extended_ids if is_stable else None
        candidates.append((completed_ids, b""))

        common_prefix = candidates[0][0]
        for pending_ids, _ in candidates:
            while common_prefix and pending_ids[: len(common_prefix)] != common_prefix:
                common_prefix = common_prefix[:-1]
        if common_prefix:
            candidates = [
                (pending_ids[len(common_prefix) :], partial_token)
                for pending_ids, partial_token in candidates
            ]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            return self._number(tuple(candidates)), common_prefix
        transition = self._transitions[state + byte] = (
            self._number(tuple(candidates)),
            common_prefix,
        )
        return transition

    def encode(self, piece: bytes) -> list[int]:
        """Return the ids of one pre-tokenized piece. A piece in the vocabulary maps to a single id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids = []
        state = 0
        get_transition = self._transitions.get
        for byte in piece:
            state, emitted = get_transition(state + byte) or self._determinise(
                state, byte
            )
            ids += emitted
        ids += self._states[state >> 8][-1][0]
        return ids


class StreamDecoder:
    """Decodes token ids incrementally, buffering characters that span multiple tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        token_table = [
            tokens.get(rank, replacement) for rank in range(-1, max(tokens) + 2)
        ]
        self._tokens = pa.array(token_table, pa.large_binary())
        self._held = b""

    def feed(self, ids: Sequence[int] | pa.Array) -> str:
        """Return the characters completed by these ids. Unknown or null ids decode to U+FFFD."""
        token_ids = pa.array(ids).cast(pa.int64()).fill_null(-1).to_numpy()
        tokens = self._tokens.take(token_ids.clip(-1, len(self._tokens) - 2) + 1)
        data = self._held + byte_view(tokens)[0].tobytes()
        # UTF-8 is self-synchronizing, so the last three bytes suffice to detect a partial character.
        bytes_seen = bytes_needed = 0
        for byte in data[-3:]:
            if bytes_needed and byte & 0xC0 == 0x80:
                bytes_seen = bytes_seen + 1
                bytes_needed = bytes_needed - 1
            else:
                bytes_seen = 1
                bytes_needed = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
        complete_length = len(data) - (bytes_seen if bytes_needed else 0)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of a text. An incomplete character decodes to U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


class _BatchCodec:
    """Encodes and decodes whole batches within one worker."""

    def __init__(self, ranks: Mapping[bytes, int]):
        transducer = Transducer(ranks)
        pretokenize = build_pretokenizer()

        def encode_chunk(chunk: str) -> bytes:
            ids = array("i")
            for piece in pretokenize(chunk):
                ids.fromlist(transducer.encode(piece.encode()))
            return ids.tobytes()

        self._chunks = CachedChunkEncoder(lambda chunks: map(encode_chunk, chunks))
        self._decoder = StreamDecoder(ranks)

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        ids, offsets = self._chunks.ids(texts)
        return [pa.ListArray.from_arrays(offsets, ids)]

    def _decode_row(self, ids: pa.Array) -> str:
        batches = (
            ids[start : start + IDS_PER_BATCH]
            for start in range(0, len(ids), IDS_PER_BATCH)
        )
        return "".join(map(self._decoder.feed, batches)) + self._decoder.finish()

    def decode(self, rows: pa.Array) -> list[list[str]]:
        return [[self._decode_row(row.values) if row.is_valid else "" for row in rows]]

    def round_trip(self, texts: pa.Array) -> list:
        encoded = self.encode(texts)
        return encoded + self.decode(*encoded)


def _apply_codec(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    method,
    input_col: str,
    output_schema: str,
) -> DataFrame:
    if any(byte.to_bytes() not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary must have a token for each of the 256 bytes."
        )
    get_codec = cache_per_worker(df.sparkSession, lambda: _BatchCodec(ranks))
    return add_batch_columns(
        df, output_schema, lambda column: method(get_codec(), column), [input_col]
    )


def encode(docs_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without special tokens.

    Null or empty text produces no ids. Merges of equal rank are applied left to right.
    Rows are encoded independently, so row ids and duplicate rows do not affect the result.
    An empty DataFrame stays empty.
    """
    return _apply_codec(docs_df, ranks, _BatchCodec.encode, "text", "ids array<int>")


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's ``ids``.

    Null or empty ``ids`` decode to an empty string. Unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    return _apply_codec(encoded_df, ranks, _BatchCodec.decode, "ids", "decoded string")


def round_trip(docs_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, for verifying that encoding is lossless."""
    return _apply_codec(
        docs_df, ranks, _BatchCodec.round_trip, "text", "ids array<int>, decoded string"
    )
