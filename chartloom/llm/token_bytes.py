"""A common interface to byte-level BPE and SentencePiece, for aligning tokens by byte offset.

Both tokenizers prepend a space to the text and treat special token strings as plain text. Their
files are read on the driver, from ``$TOKENIZER_DIR`` by default.

Encoding is far more expensive than any downstream step. Tokens in common vocabularies never cross
word boundaries, so each distinct word in a batch of texts is encoded only once.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from chartloom.llm.tasks import to_utf8_bytes
from chartloom.llm.tokens import TextEncoder

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Words are encoded in runs of about this size, since encoding temporarily needs a few hundred
# bytes of memory per input byte.
_RUN_BYTES = 1 << 12
_SPACE_BYTE = ord(" ")
# Leading bytes of UTF-8 whitespace characters, plus the remaining control characters.
_MAY_BE_WHITESPACE = np.isin(
    np.arange(256), [*range(_SPACE_BYTE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


def _find_separator_spaces(text: bytes) -> np.ndarray:
    """Return a mask of the spaces that unambiguously separate two independently tokenized words."""
    data = np.frombuffer(text, np.uint8)
    is_separator = np.zeros(len(text) + 1, bool)
    is_separator[1:-2] = (
        (data[1:-1] == _SPACE_BYTE)
        & (data[:-2] > _SPACE_BYTE)
        & ~_MAY_BE_WHITESPACE[data[2:]]
    )
    return is_separator


class SplitTexts(NamedTuple):
    """Space-prefixed texts, split into dictionary-encoded words that keep their leading space.

    ``words`` holds indices into ``distinct``. ``firsts`` holds the offset of each text's first
    word, followed by the total word count.
    """

    distinct: pa.Array
    words: pa.Array
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_on_spaces: bool = True) -> "SplitTexts":
        """Split on single spaces, or treat each text as one word if ``split_on_spaces`` is false."""
        joined = b" ".join([b"", *to_utf8_bytes(texts)])
        text_lengths = pc.binary_length(texts).to_numpy() + 1
        text_starts = np.cumulative_sum(
            text_lengths, dtype=np.int32, include_initial=True
        )
        is_word_start = _find_separator_spaces(joined) & split_on_spaces
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start).astype(np.int32)
        buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_starts) - 1, buffers
        ).dictionary_encode()
        return cls(
            words.dictionary, words.indices, np.searchsorted(word_starts, text_starts)
        )


class ByteAwareTokenizer(ABC):
    """Base class for tokenizers that can map each token id to its bytes."""

    @abstractmethod
    def _spell(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id."""

    @abstractmethod
    def _encode(self, text: str) -> np.ndarray:
        """Return the token ids of the text with a space prepended."""

    @cached_property
    def _spellings(self) -> np.ndarray:
        return np.array(self._spell(), object)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return np.array(list(map(len, self._spellings)), np.int16)

    @cached_property
    def stays_within_words(self) -> bool:
        """Whether no token can span a word and the single space that follows it."""
        return not _find_separator_spaces(b"x\n".join([*self._spellings, b""])).any()

    def _encode_run(
        self, run: bytes, word_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and per-word token counts for consecutive words ending at ``word_ends``."""
        ids = self._encode(run[1:].decode(errors="replace"))
        if b"".join(self._spellings[ids].tolist()) == run:
            cumulative_counts = np.searchsorted(
                self.sizes[ids].cumsum(), word_ends, "right"
            )
            yield ids, cumulative_counts - np.append(0, cumulative_counts[:-1])
        elif len(word_ends) == 1:
            yield ids[:0], np.zeros(1, np.int64)
        else:
            for start, end in pairwise([0, *word_ends]):
                yield from self._encode_run(run[start:end], np.array([end - start]))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each distinct word of a ``SplitTexts``; words that do not round-trip get no ids.

        Ids are 16-bit if the whole vocabulary fits, and 32-bit otherwise.
        """
        offsets = np.cumulative_sum(
            pc.binary_length(words).to_numpy(), include_initial=True
        )
        joined = words.buffers()[2][: offsets[-1]].to_pybytes()
        continues_run = _find_separator_spaces(joined)[offsets] & (
            np.diff(offsets // _RUN_BYTES, prepend=0) == 0
        )
        run_bounds = np.flatnonzero(~(continues_run & self.stays_within_words))
        encoded = []
        for first, last in pairwise(run_bounds):
            start = offsets[first]
            word_ends = offsets[first + 1 : last + 1]
            encoded += self._encode_run(
                joined[start : word_ends[-1]], word_ends - start
            )
        ids, token_counts = map(np.concatenate, zip(*encoded))
        id_dtype = "<u2" if len(self.sizes) <= 1 << 16 else "<u4"
        token_offsets = np.cumulative_sum(token_counts, include_initial=True)
        return pa.ListArray.from_arrays(token_offsets, ids.astype(id_dtype))


class ByteLevelTokenizer(ByteAwareTokenizer):
    """Byte-level BPE tokenizer loaded from a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, path: str | None = None):
        self._encoder = TextEncoder(path, special_tokens=False)

    def _spell(self) -> list[bytes]:
        return self._encoder.token_bytes()

    def _encode(self, text: str) -> np.ndarray:
        return self._encoder(" " + text)


class SentencePieceTokenizer(ByteAwareTokenizer):
    """SentencePiece tokenizer whose model adds the leading space itself."""

    def __init__(self, path: str | None = None):
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL
        )
        self._model = Path(path).read_bytes()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _spell(self) -> list[bytes]:
        processor = self._processor
        return [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                map(processor.id_to_piece, range(processor.get_piece_size()))
            )
        ]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._processor.encode(text), np.uint32)
