"""Load byte-level BPE vocabularies for prefix counting from rank files and ``tokenizers`` files."""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations

from formleaf.llm.bpe import read_ranks
from formleaf.llm.pieces import Vocabulary

# In a ``tokenizers`` file these bytes map to their own code points. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The supported pre-tokenizer config, and the model and special token options that must be disabled.
_PRETOKENIZER_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class ByteVocabulary(Vocabulary):
    """A vocabulary with one character per byte. Each of ``special_tokens`` is a single token."""

    def __init__(self, ranks: Mapping[bytes, int], special_tokens: Sequence[str] = ()):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        if any(token in other for token, other in permutations(special_tokens, 2)):
            raise ValueError("No special token may be part of another.")
        super().__init__(
            {token.decode("latin-1"): -rank for token, rank in ranks.items()}
        )
        self.special = tuple(special_tokens)


def read_rank_file(path: str) -> ByteVocabulary:
    """Read a ``.tiktoken`` file, assuming no special tokens and the default split pattern."""
    return ByteVocabulary(read_ranks(path))


def _is_supported(config: dict) -> bool:
    model = config["model"]
    pretokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    return (
        "merges" in model
        and not config["normalizer"]
        and _PRETOKENIZER_CONFIG.items() <= pretokenizer.items()
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    )


def read_merge_file(path: str) -> ByteVocabulary:
    """Read a ``tokenizers`` JSON file, ranking each piece by the first merge that produces it."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if not _is_supported(config):
        raise ValueError(
            f"{path} is not a byte-level BPE model that leaves text as it is."
        )
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    unicode_to_byte = dict(enumerate(non_printable_bytes, 0x100))
    model, ranks = config["model"], {}
    # Older files store a merge as a space-separated string, and newer ones as a pair.
    merged_pieces = ("".join(merge).replace(" ", "") for merge in model["merges"])
    for piece in (
        *(token for token in model["vocab"] if len(token) == 1),
        *merged_pieces,
    ):
        ranks.setdefault(piece.translate(unicode_to_byte).encode("latin-1"), len(ranks))
    return ByteVocabulary(ranks, [token["content"] for token in config["added_tokens"]])
