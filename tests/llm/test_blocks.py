"""Test that every block receives corpus-wide totals and that fan-in per task is bounded."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formleaf.llm.blocks import (
    SUM_BY_KEY_HANDLER,
    BlockTable,
    RequestHandler,
    RequestBatch,
    compute_tier_spans,
)
from tests.llm.corpora import make_corpus


@given(st.integers(0, 10**9), st.integers(2, 5000))
def test_tier_spans_cover_all_blocks_with_bounded_fan_in(num_blocks, fan_in):
    spans = compute_tier_spans(num_blocks, fan_in)
    assert spans[-1] >= num_blocks
    assert (len(spans) == 1) == (num_blocks <= fan_in)
    for prev_span, span in pairwise([1, *spans]):
        assert span % prev_span == 0 and span // prev_span <= fan_in


def test_rejects_fan_in_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        compute_tier_spans(10, 1)


@pytest.mark.parametrize("fan_in", [4, 8, 64])
def test_hot_key_is_aggregated_with_bounded_fan_in(spark, fan_in):
    keys_by_doc = {doc_id: [-1, doc_id % 7, 100 + doc_id] for doc_id in range(64)}

    def build_requests(block):
        block_keys = np.concatenate(
            [keys_by_doc[doc_id] for doc_id in block.rows["doc_id"].to_pylist()]
        )
        return RequestBatch(
            block_keys, np.column_stack([block_keys, np.ones_like(block_keys)])
        )

    def sum_and_count_requests(numbers, texts):
        return SUM_BY_KEY_HANDLER.answer(
            np.column_stack([numbers, np.ones(len(numbers), int)]), texts
        )

    def build_result_table(block, responses):
        requests = build_requests(block)
        totals, request_counts = block.answers(requests, responses).T
        return pa.table(
            {"key": requests.keys, "total": totals, "arrivals": request_counts}
        )

    blocks = BlockTable(
        make_corpus(spark, ((doc_id, "one block") for doc_id in keys_by_doc)),
        "text",
        1,
        fan_in,
    )
    responses = blocks.inquire(
        build_requests, RequestHandler(SUM_BY_KEY_HANDLER.merge, sum_and_count_requests)
    )
    actual = blocks.visit(
        build_result_table, "key long, total long, arrivals long", responses
    ).collect()
    expected = Counter(key for doc_keys in keys_by_doc.values() for key in doc_keys)
    assert Counter(row.key for row in actual) == expected
    assert all(row.total == expected[row.key] for row in actual)
    assert max(row.arrivals for row in actual) <= fan_in
