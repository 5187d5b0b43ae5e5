"""Encode text to token ids using a Hugging Face ``tokenizers`` JSON file."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _build_char_to_byte_map() -> dict[int, int]:
    """Map each code point of the byte-level alphabet to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _is_ranked_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with ids assigned in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in definition["added_tokens"]
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


class TextEncoder:
    """Encodes text like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    The tokenizer file is read on the driver and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. Plain byte-level vocabularies use tiktoken, which produces the same ids
    about eight times as fast. If ``special_tokens`` is false, special token strings are encoded as
    ordinary text.
    """

    def __init__(self, path: str | None = None, special_tokens: bool = True):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._definition = Path(path).read_text(encoding="utf-8")
        if not special_tokens:
            definition = json.loads(self._definition)
            non_special_tokens = [
                token for token in definition["added_tokens"] if not token["special"]
            ]
            self._definition = json.dumps(
                definition | {"added_tokens": non_special_tokens}
            )

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token in a byte-level vocabulary, indexed by id."""
        definition = json.loads(self._definition)
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in definition["model"]["vocab"].items()
        } | {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding | None:
        definition = json.loads(self._definition)
        if not _is_ranked_byte_level(definition):
            return None
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        char_to_byte = _build_char_to_byte_map()
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in added_tokens
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

    def __call__(self, text: str) -> np.ndarray:
        if self._ranked is None:
            return self._encode_generally(text)
        try:
            return self._ranked.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            return self._encode_generally(text)

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )
