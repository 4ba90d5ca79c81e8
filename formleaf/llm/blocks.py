"""Join every word in a corpus with corpus-wide aggregates, shuffling only a few bytes per word.

Documents are packed into compressed *blocks* in shared storage. Each block sends one request per
distinct key. Requests are hash-partitioned by key to an *owner*, which receives all requests for
that key and resolves them. The responses are then shuffled back by block. As a result:

- a hot key costs one request per block, not one per occurrence;
- responses can omit their keys, because they are returned in request order;
- there are as many owners as blocks, so an owner receives about as much data as one block sends;
- a retried task reads the same stored block and produces the same requests.

With more than ``fan_in`` blocks, requests reach their owners through tiers of *combiners*, as in a
butterfly network. A combiner merges duplicate requests from its senders, forwards them and routes
the responses back. This limits each task to roughly ``fan_in`` senders, regardless of corpus size
or key skew, and does not change the results.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formleaf.llm.arrays import (
    binary_array,
    byte_view,
    splitmix64,
    sizes_to_offsets,
    run_offsets,
    segment_sums,
)
from formleaf.llm.batches import split_batches_by_bytes, release_memory
from formleaf.workspace import pin

# Up to this many blocks, a key present in every block costs its owner less data than one block
# sends, so combiners would only add shuffles.
FAN_IN = 1 << 16

# One row holds all requests from one block or combiner to one combiner or owner, or their responses.
MESSAGE_SCHEMA = (
    "block long, owner long, size long, numbers binary, texts array<binary>"
)


class RequestBatch(NamedTuple):
    """One row of int64 ``numbers`` and an optional text per request, partitioned by ``keys``."""

    keys: np.ndarray
    numbers: np.ndarray
    texts: pa.Array | None = None


class RequestHandler(NamedTuple):
    """Callbacks that combiners and owners use to process one type of request.

    ``merge`` combines duplicate requests and also returns each input's index in the merged batch.
    ``answer`` takes the numbers and texts of all requests to an owner and returns a row for each.
    """

    merge: Callable[[RequestBatch], tuple[RequestBatch, np.ndarray]]
    answer: Callable[[np.ndarray, pa.Array], np.ndarray]


def _transpose_strips(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Reorder byte segments from row-major to column-major order of the ``sizes`` matrix."""
    column_order = np.arange(sizes.size).reshape(sizes.shape).T.ravel()
    return byte_view(
        binary_array(data, sizes_to_offsets(sizes.ravel())).take(column_order)
    )[0]


def _parcels(
    blocks, owners, sizes, numbers: np.ndarray, texts: pa.Array | None
) -> pa.Table:
    """Serialize consecutive rows into messages, byte-shuffling ``numbers`` for better compression."""
    byte_planes = np.ascontiguousarray(numbers, np.int64).view(np.uint8).T
    offsets = sizes_to_offsets(sizes)
    data = _transpose_strips(byte_planes.ravel(), np.tile(sizes, (len(byte_planes), 1)))
    text_lists = (
        pa.nulls(len(sizes))
        if texts is None
        else pa.ListArray.from_arrays(offsets, texts)
    )
    return pa.table(
        {
            "block": blocks,
            "owner": owners,
            "size": sizes,
            "numbers": binary_array(data, offsets * len(byte_planes)).cast(pa.binary()),
            "texts": text_lists.cast(pa.list_(pa.binary())),
        }
    )


def _numbers(messages: pa.Table) -> np.ndarray:
    """Deserialize the ``numbers`` column of one or more messages into int64 rows."""
    sizes = messages["size"].to_numpy()
    data, _ = byte_view(messages["numbers"].combine_chunks())
    row_bytes = len(data) // sizes.sum()
    byte_planes = _transpose_strips(data, np.tile(sizes[:, None], row_bytes)).reshape(
        row_bytes, -1
    )
    return byte_planes.T.copy().view(np.int64)


def _flatten_texts(messages: pa.Table) -> pa.Array:
    return messages["texts"].combine_chunks().flatten()


def _build_responses(messages: pa.Table, results: np.ndarray) -> pa.Table:
    return _parcels(
        messages["block"], messages["owner"], messages["size"].to_numpy(), results, None
    )


def compute_tier_spans(num_blocks: int, fan_in: int) -> list[int]:
    """Return, for each tier, the number of adjacent receivers that keys are partitioned across.

    The last tier holds the owners and spans all of them.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    num_tiers = next(n for n in count(1) if fan_in**n >= num_blocks)
    radix = min(fan_in, math.ceil(max(1, num_blocks) ** (1 / num_tiers)))
    return [radix**tier for tier in range(1, num_tiers + 1)]


class _RequestSender:
    """A block or combiner that sends requests to the next-tier span containing its address."""

    def __init__(self, sender_id: int, address: int, spans: list[int]):
        release_memory()
        self._number = sender_id
        self._span = spans[0]
        self._relayed = len(spans) > 1
        self._first_receiver = address - address % self._span

    def _route(self, questions: RequestBatch) -> tuple[np.ndarray, np.ndarray]:
        partitions = splitmix64(questions.keys) % np.uint64(self._span)
        order = np.argsort(
            partitions.astype(np.min_scalar_type(self._span)), kind="stable"
        )
        return order, partitions[order].astype(np.int64) + self._first_receiver

    def ask(self, questions: RequestBatch) -> pa.Table:
        """Build one message per receiver. Keys are sent only to combiners, which route by them."""
        order, receivers = self._route(questions)
        offsets = run_offsets(receivers)
        texts = None if questions.texts is None else questions.texts.take(order)
        senders = np.full(len(offsets) - 1, self._number)
        numbers = questions.numbers.take(order, axis=0)
        if self._relayed:
            numbers = np.column_stack([questions.keys[order].view(np.int64), numbers])
        return _parcels(
            senders, receivers[offsets[:-1]], np.diff(offsets), numbers, texts
        )

    def answers(
        self, questions: RequestBatch, responses: pa.Table, width: int = 0
    ) -> np.ndarray:
        """Return one response row per request, or a ``(0, width)`` array if there are none."""
        if not len(questions.keys):
            return np.zeros((0, width), np.int64)
        response_rows = _numbers(responses.sort_by("owner"))
        results = np.empty_like(response_rows)
        results[self._route(questions)[0]] = response_rows
        return results


class Block(_RequestSender):
    """The deserialized rows of one block within a task."""

    def __init__(self, block_id: int, stored: pa.Scalar, spans: list[int]):
        super().__init__(
            block_id, int(splitmix64(np.array([block_id]))[0]) % spans[-1], spans
        )
        self.rows = pa.ipc.open_stream(stored.as_buffer()).read_next_batch()


class _RequestCombiner(_RequestSender):
    """Merges requests from multiple senders. The result does not depend on arrival order."""

    def __init__(self, messages: pa.Table, handler: RequestHandler, spans: list[int]):
        address = messages["owner"][0].as_py()
        super().__init__(address, address, spans)
        self._parcels = messages.sort_by("block")
        numbers = _numbers(self._parcels)
        requests = RequestBatch(
            numbers[:, 0], numbers[:, 1:], _flatten_texts(self._parcels)
        )
        self._merged, self._stand_ins = handler.merge(requests)

    def pass_on(self) -> pa.Table:
        return self.ask(self._merged)

    def pass_back(self, responses: pa.Table) -> pa.Table:
        return _build_responses(
            self._parcels, self.answers(self._merged, responses)[self._stand_ins]
        )


def _resolve_requests(
    requests_df: DataFrame, handler: RequestHandler, remaining_spans: list[int]
) -> DataFrame:
    """Return the responses to one tier's requests, forwarding them through any remaining tiers."""

    def handle_requests(messages: pa.Table) -> pa.Table:
        release_memory()
        return _build_responses(
            messages, handler.answer(_numbers(messages), _flatten_texts(messages))
        )

    def forward_requests(messages: pa.Table) -> pa.Table:
        return _RequestCombiner(messages, handler, remaining_spans).pass_on()

    def route_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        return _RequestCombiner(messages, handler, remaining_spans).pass_back(responses)

    if not remaining_spans:
        return requests_df.groupBy("owner").applyInArrow(
            handle_requests, MESSAGE_SCHEMA
        )
    by_combiner = pin(requests_df).groupBy("owner")
    responses_df = _resolve_requests(
        by_combiner.applyInArrow(forward_requests, MESSAGE_SCHEMA),
        handler,
        remaining_spans[1:],
    )
    return by_combiner.cogroup(responses_df.groupBy("block")).applyInArrow(
        route_responses, MESSAGE_SCHEMA
    )


class BlockTable:
    """A table stored as blocks that each hold about ``block_bytes`` of its ``column``."""

    def __init__(
        self, rows: DataFrame, column: int | str, block_bytes: int, fan_in: int = FAN_IN
    ):
        def serialize_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for batch in split_batches_by_bytes(batches, column, block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                yield pa.record_batch({"stored": [sink.getvalue().to_pybytes()]})

        serialized_df = rows.mapInArrow(serialize_blocks, "stored binary")
        blocks_df = serialized_df.select(
            F.monotonically_increasing_id().alias("block"), "stored"
        )
        # The blocks are already compressed. Recompressing would only allocate large heap buffers.
        self._table = pin(blocks_df, codec="uncompressed")
        self._spans = compute_tier_spans(self._table.count(), fan_in)

    def visit(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *response_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each :class:`Block` and its rows from each of ``response_dfs``."""
        spans, num_rounds = self._spans, len(response_dfs)

        def process_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, stored in zip(*batch.columns):
                    yield from func(Block(block_id.as_py(), stored, spans)).to_batches()

        def process_with_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            by_round = [
                responses.filter(responses["round"].to_numpy() == n)
                for n in range(num_rounds)
            ]
            return func(
                Block(block["block"][0].as_py(), block["stored"][0], spans), *by_round
            )

        if not response_dfs:
            return self._table.mapInArrow(process_blocks, schema)
        union_df = response_dfs[0].withColumn("round", F.lit(0))
        for round_id, round_df in enumerate(response_dfs[1:], 1):
            union_df = union_df.unionByName(
                round_df.withColumn("round", F.lit(round_id))
            )
        cogrouped = self._table.groupBy("block").cogroup(union_df.groupBy("block"))
        return cogrouped.applyInArrow(process_with_responses, schema)

    def inquire(
        self,
        questions: Callable[..., RequestBatch],
        handler: RequestHandler,
        *response_dfs: DataFrame
    ) -> DataFrame:
        """Resolve the requests that ``questions`` builds from each block and any earlier responses."""
        requests_df = self.visit(
            lambda block, *responses: block.ask(questions(block, *responses)),
            MESSAGE_SCHEMA,
            *response_dfs
        )
        return _resolve_requests(requests_df, handler, self._spans[1:])


def _sum_by_key(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each row's index into those keys."""
    order = np.argsort(numbers[:, 0])
    sorted_rows = numbers.take(order, axis=0)
    offsets = run_offsets(sorted_rows[:, 0])
    key_indices = np.empty_like(order)
    key_indices[order] = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    return (
        sorted_rows[offsets[:-1], 0],
        segment_sums(sorted_rows[:, 1:], offsets),
        key_indices,
    )


def _merge_count_requests(questions: RequestBatch) -> tuple[RequestBatch, np.ndarray]:
    keys, totals, key_indices = _sum_by_key(questions.numbers)
    return RequestBatch(keys, np.column_stack([keys, totals])), key_indices


def _answer_count_requests(numbers: np.ndarray, _: pa.Array) -> np.ndarray:
    _, totals, key_indices = _sum_by_key(numbers)
    return totals.take(key_indices, axis=0)


# Resolves each (key, counts...) row to the corpus-wide totals for that key.
SUM_BY_KEY_HANDLER = RequestHandler(_merge_count_requests, _answer_count_requests)
