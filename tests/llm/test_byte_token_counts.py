"""Test byte-level prefix token counts against reference tokenizers. Edge cases are synthetic."""

import json
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formleaf.llm import queries, token_counts
from formleaf.llm.bpe import read_ranks
from formleaf.llm.byte_pieces import ByteVocabulary
from formleaf.llm.chunks import SPLIT_PATTERN, resolve_tokenizer_path
from formleaf.llm.token_counts import BytePrefixCounter, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_document_texts,
    generate_text,
)
from tests.llm.test_token_counts import (
    EDGE_CASE_TEXTS,
    counted,
    reference_prefix_counts,
)

# Truncation can change how these split: contractions, whitespace, special tokens, multibyte text.
FRAGMENTS = [
    *"'rvels1.é日👩 \n\t\xa0\x1c　",
    "'re",
    "'ll",
    "\n\n",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER, queries.MULTILINGUAL_RANKS]
)
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encode(path):
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": read_ranks(path),
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(path):
    return read_vocabulary(path)


@pytest.fixture(scope="module", params=[0, 10**6])
def counter(request, vocabulary):
    return BytePrefixCounter(vocabulary, few_words=request.param)


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_prefix_counts_when_truncation_changes_pretokenization(counter, encode, texts):
    assert counted(counter, texts) == [
        reference_prefix_counts(encode, text) for text in texts
    ]


def test_prefix_counts_match_reference_tokenizer(counter, encode, given_dir):
    texts = EDGE_CASE_TEXTS + [
        text for text in read_document_texts(given_dir).values() if len(text) < 200
    ]
    assert counted(counter, texts) == [
        reference_prefix_counts(encode, text) for text in texts
    ]


def test_counts_and_truncates_edge_cases_and_long_texts(
    spark, vocabulary, encode, given_dir
):
    texts = [
        generate_text(1, 100_000),
        "ha" * 20_000,
        *read_document_texts(given_dir).values(),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    counts_df = token_counts.count_prefix_tokens(make_corpus(spark, rows), vocabulary)
    truncated = token_counts.truncate_to_budget(
        counts_df.withColumn("before", counts_df.n_tokens), 40
    ).collect()
    assert [row.before for row in truncated] == [
        len(encode(text or "")) for _, text in rows
    ]
    assert all(row.n_tokens == len(encode(row.text or "")) <= 40 for row in truncated)


def test_supports_merges_in_string_format(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.PACKING_TOKENIZER)).read_text("utf-8")
    )
    config["model"]["merges"] = ["Ġ t", "h e", "Ġt he"]
    (tmp_path / "older.json").write_text(json.dumps(config))
    counter = BytePrefixCounter(read_vocabulary(str(tmp_path / "older.json")))
    assert counted(counter, [" then"]) == [[0, 1, 1, 2, 1, 2]]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="leaves text as it is"):
        read_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="every byte"):
        ByteVocabulary({b"a": 0})
    with pytest.raises(ValueError, match="part of another"):
        ByteVocabulary({bytes([byte]): byte for byte in range(256)}, ["<a>", "<a><b>"])
