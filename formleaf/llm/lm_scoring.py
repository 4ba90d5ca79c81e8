"""Rank documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on the target documents and a background model on the whole corpus.
To keep them comparable, they share the same vocabulary, order and smoothing, and the background
counts are scaled to the target's size. Every word that occurs more than once is in the vocabulary
and no n-grams are pruned. The vocabulary and models stay distributed: each block of documents looks
up only the token IDs and n-gram counts it needs.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.llm.arrays import (
    WordBatch,
    binary_array,
    byte_view,
    splitmix64,
    run_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from formleaf.llm.blocks import (
    FAN_IN,
    SUM_BY_KEY_HANDLER,
    Block,
    BlockTable,
    RequestHandler,
    RequestBatch,
)
from formleaf.operators.skew import skew_safe_join, materialize_for_join
from formleaf.workspace import pin, pin_result

# Token IDs are nonzero so that n-grams of different orders don't collide when packed as integers.
UNKNOWN, EDGE, FIRST_WORD = 1, 2, 3
TOKEN_TYPE = np.dtype("<u4")
BLOCK_TOKENS = 1 << 19

_BYTES_PER_WORD = 8
_PARTITION_BYTES = 16 << 20
_WORDS_PER_SHARD = 1 << 14
_ENCODED_SCHEMA = "digest binary, in_target boolean, tokens binary, new_words long"
_SCORES_SCHEMA = (
    "digest binary, n_tokens long, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class _Vocabulary:
    """Assigns a token ID below ``limit`` to each word that occurs at least ``least`` times.

    Words are hash-partitioned into ``shelves`` shards, and IDs are assigned within each shard.
    """

    least: float
    limit: int

    @property
    def shelves(self) -> int:
        return max(1, self.limit // _WORDS_PER_SHARD)

    def _distinct(
        self, words: pa.Array, counts: np.ndarray | None
    ) -> tuple[RequestBatch, np.ndarray]:
        encoded = words.dictionary_encode()
        inverse, (data, offsets) = encoded.indices.to_numpy(), byte_view(
            encoded.dictionary
        )
        positions = np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
        hashes = segment_sums(
            splitmix64(np.arange(256)).take(positions & 255) * data, offsets
        )
        shard_ids = (splitmix64(hashes) % np.uint64(self.shelves)).view(np.int64)
        totals = np.bincount(inverse, counts).astype(np.int64)
        return RequestBatch(shard_ids, totals[:, None], encoded.dictionary), inverse

    def questions(self, block: Block) -> RequestBatch:
        return self._distinct(WordBatch(block.rows["text"]).array(), None)[0]

    def merge(self, requests: RequestBatch) -> tuple[RequestBatch, np.ndarray]:
        return self._distinct(requests.texts, requests.numbers[:, 0])

    def answer(self, counts: np.ndarray, words: pa.Array) -> np.ndarray:
        """Return each word's token ID, and a flag set on exactly one request per in-vocab word."""
        (shard_ids, totals, unique_words), inverse = self._distinct(words, counts[:, 0])
        vocab_idx = np.flatnonzero(totals[:, 0] >= self.least)
        vocab_idx = vocab_idx[
            np.lexsort(
                [pc.rank(unique_words.take(vocab_idx)).to_numpy(), shard_ids[vocab_idx]]
            )
        ]
        ranks = np.arange(len(vocab_idx)) - np.searchsorted(
            shard_ids[vocab_idx], shard_ids[vocab_idx]
        )
        tokens = np.full(len(unique_words), UNKNOWN)
        representatives = np.zeros(len(unique_words), np.int64)
        tokens[vocab_idx] = FIRST_WORD + ranks * self.shelves + shard_ids[vocab_idx]
        if tokens.max() >= self.limit:
            raise ValueError(
                "N-grams do not fit into 64 bits. Lower order or set min_word_share."
            )
        representatives[inverse] = np.arange(len(inverse))
        is_new = np.bincount(representatives[vocab_idx], minlength=len(inverse))
        return np.column_stack([tokens[inverse], is_new])

    def encode(self, block: Block, responses: pa.Table) -> pa.Table:
        """Encode each text as the token IDs of its words, followed by an end-of-text token."""
        words = WordBatch(block.rows["text"])
        requests, inverse = self._distinct(words.array(), None)
        token_ids, is_new = block.answers(requests, responses, 2).T
        tokens = np.insert(
            token_ids.astype(TOKEN_TYPE)[inverse], words.offsets[1:], EDGE
        )
        offsets = words.offsets + np.arange(len(words.offsets))
        return pa.table(
            {
                "digest": block.rows["digest"],
                "in_target": block.rows["in_target"],
                "tokens": binary_array(tokens, offsets * TOKEN_TYPE.itemsize).cast(
                    pa.binary()
                ),
                "new_words": is_new.sum() * (np.arange(len(block.rows)) == 0),
            }
        )


def _encode(
    docs: DataFrame, vocabulary: _Vocabulary, block_tokens: int, fan_in: int
) -> DataFrame:
    """Replace ``text`` with ``tokens``. The ``new_words`` column sums to the vocabulary size."""
    blocks = BlockTable(docs, "text", block_tokens * _BYTES_PER_WORD, fan_in)
    responses = blocks.inquire(
        vocabulary.questions, RequestHandler(vocabulary.merge, vocabulary.answer)
    )
    return blocks.visit(vocabulary.encode, _ENCODED_SCHEMA, pin(responses))


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(block.rows["tokens"])
    return data.view(TOKEN_TYPE), offsets // TOKEN_TYPE.itemsize


def _iter_sorted_ngrams(block: Block, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each order, yield token positions sorted by n-gram, run offsets, and n-gram counts.

    An n-gram is indexed by the position of its last token. Each row of counts holds the packed
    n-gram, its count in the block's target documents, and its count in all the block's documents.
    """
    lagged_tokens, offsets = _tokens(block)
    in_target = (
        block.rows["in_target"].to_numpy(zero_copy_only=False).repeat(np.diff(offsets))
    )
    positions = np.arange(len(lagged_tokens), dtype=np.int32)
    keys = np.zeros(len(lagged_tokens), np.int64)
    for lag in range(order):
        keys |= lagged_tokens.astype(np.int64) << lag * (64 // order)
        # Each order refines the previous one by radix sorting on one more token's 16-bit halves.
        positions = positions[
            np.lexsort(lagged_tokens[positions].view("<u2").reshape(-1, 2).T)
        ]
        runs = run_offsets(keys[positions])
        ngrams = keys[positions[runs[:-1]]]
        yield positions, runs, np.column_stack(
            [ngrams, segment_sums(in_target[positions], runs), np.diff(runs)]
        )
        lagged_tokens = np.roll(lagged_tokens, 1)
        lagged_tokens[offsets[:-1]] = EDGE


def _build_count_requests(counts: list[np.ndarray]) -> RequestBatch:
    """Build count requests for the empty n-gram (the total token count), then for each order."""
    payload = np.concatenate([[[0, *counts[0][:, 1:].sum(axis=0)]], *counts])
    return RequestBatch(payload[:, 0], payload)


@dataclass(frozen=True)
class _NgramScorer:
    order: int
    smoothing: float
    symbols: int

    def questions(self, block: Block) -> RequestBatch:
        return _build_count_requests(
            [counts for *_, counts in _iter_sorted_ngrams(block, self.order)]
        )

    def _look_up(self, block: Block, responses: pa.Table, offsets: np.ndarray):
        """Return corpus counts and, per order, each n-gram's row index and in-document count."""
        doc_indices = offsets_to_segment_ids(offsets).astype(np.int32)
        lookups = np.empty((self.order, 2, len(doc_indices)), np.int32)
        counts_by_order = []
        for (rows, in_doc_counts), (positions, runs, counts) in zip(
            lookups, _iter_sorted_ngrams(block, self.order)
        ):
            rows[positions] = (
                offsets_to_segment_ids(runs) + 1 + sum(map(len, counts_by_order))
            )
            run_lengths = np.diff(run_offsets(rows[positions], doc_indices[positions]))
            in_doc_counts[positions] = run_lengths.repeat(run_lengths)
            counts_by_order.append(counts)
        return (
            block.answers(_build_count_requests(counts_by_order), responses, 2),
            lookups,
        )

    def _losses(
        self, totals, lookups, offsets, in_model, train_sizes, priors
    ) -> np.ndarray:
        """Return each document's leave-one-out cross-entropy under one model, in bits per token."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        in_model, context_counts, priors = (
            arr.repeat(lengths) for arr in (in_model, train_sizes, priors)
        )
        probs = np.full(len(priors), 1 / self.symbols)
        num_docs = None
        for rows, in_doc_counts in lookups:
            counts = totals[rows] - in_doc_counts * in_model
            probs = (probs * priors + counts) / (context_counts + priors)
            # The context of a first word is the boundary token, which occurs once per document.
            num_docs = counts[offsets[1:] - 1] if num_docs is None else num_docs
            context_counts[1:] = counts[:-1]
            context_counts[starts] = num_docs
        return -np.add.reduceat(np.log2(probs), starts) / lengths

    def score(self, block: Block, responses: pa.Table) -> pa.Table:
        offsets = _tokens(block)[1]
        totals, lookups = self._look_up(block, responses, offsets)
        in_target = block.rows["in_target"].to_numpy(zero_copy_only=False)
        in_model = np.array([in_target, np.ones_like(in_target)])
        train_sizes = totals[0][:, None] - in_model * np.diff(offsets)
        # Scaling the background counts down is equivalent to scaling its smoothing up.
        priors = self.smoothing * (train_sizes + 1) / (train_sizes[0] + 1)
        target_loss, background_loss = (
            self._losses(counts, lookups, offsets, *model_args)
            for counts, *model_args in zip(totals.T, in_model, train_sizes, priors)
        )
        return pa.table(
            [block.rows["digest"], np.diff(offsets), target_loss, background_loss],
            names=["digest", "n_tokens", "target_loss", "background_loss"],
        )


def _deduplicate_texts(flagged_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Keep one row per distinct text, shuffling only the texts listed in ``duplicates_df``."""
    texts_df = flagged_df.drop("doc_id")
    copies_df = skew_safe_join(
        texts_df.drop("in_target"),
        duplicates_df.select("digest", "in_target"),
        ["digest"],
    )
    # Coalesce so that a few texts spread over all shuffle partitions don't create many tiny blocks.
    total_bytes = duplicates_df.select(F.sum("size")).first()[0] or 0
    deduped_df = copies_df.distinct().coalesce(total_bytes // _PARTITION_BYTES + 1)
    return skew_safe_join(texts_df, duplicates_df, ["digest"], "left_anti").unionByName(
        deduped_df
    )


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_word_share: float = 0.0,
    smoothing: float = 200.0,
    block_tokens: int = BLOCK_TOKENS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Score each document's similarity to the documents whose ``doc_id`` is in ``target_ids``.

    Returns one row per input row with ``doc_id``, ``in_target``, ``n_tokens`` (words plus the
    end-of-text token), ``target_loss`` and ``background_loss`` in bits per token, ``score`` (target
    loss minus background loss) and ``copies`` (the number of rows with the same text). A lower
    score means more similar to the target. Other columns are dropped.

    Texts are deduplicated before counting, and a text is in the target if any of its rows is.
    Identical texts therefore get the same score, and adding a duplicate outside the target does not
    change any score.

    Words that occur only once, or whose relative frequency is below ``min_word_share`` if set, map
    to a single unknown token. If ``order`` tokens do not fit into 64 bits, the job fails rather
    than dropping words. Each order is interpolated with the next lower one, using ``smoothing`` as
    the pseudo-count. Scoring is leave-one-out: a text's own n-grams are subtracted from both
    models, so being in the target gives it no advantage.

    A null text is treated as empty and scored on its end-of-text token alone. Long texts are not
    truncated. Duplicate rows are all returned, and a null ID is never in the target. With no target
    documents, the target model is uniform. Empty input produces empty output. ``block_tokens`` and
    ``fan_in`` do not affect the result.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive.")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts_df = docs.select(doc_id, "text")
    n_words = F.regexp_count("text", F.lit(r"\S+"))
    min_count = min_word_share and min_word_share * (
        texts_df.select(F.sum(n_words)).first()[0] or 0
    )
    vocabulary = _Vocabulary(max(2, min_count), 2 ** min(31, 64 // order))
    target_df = (
        target_ids.select(doc_id, F.lit(True).alias("in_target")).dropna().distinct()
    )
    flagged_df = skew_safe_join(
        texts_df, materialize_for_join(target_df), ["doc_id"], "left"
    ).fillna({"in_target": False})
    flagged_df = flagged_df.fillna({"text": ""}).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    metadata_df = pin(
        flagged_df.withColumn("size", F.octet_length("text")).drop("text")
    )
    agg_exprs = F.bool_or("in_target").alias("in_target"), F.count("*").alias("copies")
    duplicates_df = materialize_for_join(
        metadata_df.groupBy("digest", "size").agg(*agg_exprs).where("copies > 1")
    )
    deduped_df = _deduplicate_texts(flagged_df, duplicates_df)

    with ExitStack() as stack:
        encoded_df = pin_result(
            lambda: _encode(deduped_df, vocabulary, block_tokens, fan_in), stack
        )
        vocab_size = encoded_df.select(F.sum("new_words")).first()[0] or 0
        blocks = BlockTable(
            encoded_df, "tokens", block_tokens * TOKEN_TYPE.itemsize, fan_in
        )
    scorer = _NgramScorer(order, smoothing, vocab_size + FIRST_WORD - 1)
    scores_df = blocks.visit(
        scorer.score,
        _SCORES_SCHEMA,
        blocks.inquire(scorer.questions, SUM_BY_KEY_HANDLER),
    )
    scores_df = scores_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )
    with_copies_df = skew_safe_join(
        scores_df, duplicates_df.select("digest", "copies"), ["digest"], "left"
    )
    return (
        skew_safe_join(metadata_df, with_copies_df, ["digest"])
        .drop("digest", "size")
        .fillna({"copies": 1})
    )
