"""Vectorized tokenization of text batches, avoiding a Spark string or row per word.

Spark decides which non-ASCII code points are word characters, so the tokens match ``words``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.text import or_empty, phrase

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])


def spelled(text: Column | str) -> Column:
    """Prepare text for ``split_words``: remove non-ASCII separators and append a space."""
    text = or_empty(text)
    is_ascii = (F.octet_length(text) == F.length(text)) & F.is_valid_utf8(text)
    return F.concat(F.when(is_ascii, text).otherwise(phrase(text)), F.lit(" "))


def word_bounds(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes of prepared texts, word starts and ends, and each text's first word index.

    The last array has one extra entry: the total word count.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return data, starts, ends, np.searchsorted(starts, offsets - offsets[0])


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text prepared by ``spelled`` into lowercased words."""
    data, starts, ends, word_offsets = word_bounds(texts)
    byte_offsets = np.append(0, np.cumsum(ends - starts))
    buffers = map(
        pa.py_buffer,
        (byte_offsets, _LOWERCASE_TABLE.take(data[_IS_WORD_BYTE.take(data)])),
    )
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, *buffers])
    return pa.LargeListArray.from_arrays(word_offsets, words)


def listed(values: pa.Array, row_indexes: np.ndarray, count: int) -> pa.ListArray:
    """Group values into ``count`` lists by ``row_indexes``, which must be sorted ascending."""
    offsets = np.searchsorted(row_indexes, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class PhraseTrie:
    """A word-level trie of distinct phrases, with traversal vectorized over a batch of texts."""

    def __init__(self, phrases: pa.Array):
        phrase_words = pc.split_pattern(phrases.cast(pa.large_string()), " ")
        self.words = phrase_words.flatten().unique()
        word_ids = self._numbers(phrase_words.flatten())
        offsets = phrase_words.offsets.to_numpy()
        lengths = np.diff(offsets)
        active_ids = np.arange(len(phrases))
        nodes = np.zeros(len(phrases), np.int64)
        # Per depth: the sorted edge keys and the ID of the phrase that each edge completes, or -1.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        for depth in range(lengths.max(initial=0)):
            edge_keys = self._steps(nodes, word_ids[offsets[active_ids] + depth])
            edges, nodes = np.unique(edge_keys, return_inverse=True)
            is_terminal = lengths[active_ids] == depth + 1
            terminal_ids = np.full(len(edges), -1)
            terminal_ids[nodes[is_terminal]] = active_ids[is_terminal]
            self.levels.append((edges, terminal_ids))
            active_ids = active_ids[~is_terminal]
            nodes = nodes[~is_terminal]

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def _steps(self, nodes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return nodes * (len(self.words) + 1) + word_ids

    def find(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, 1-based word position, length and phrase ID of every match.

        Matches are sorted by text and position, then longest first.
        """
        text_words = split_words(texts)
        word_ids = self._numbers(text_words.flatten())
        word_offsets = text_words.offsets.to_numpy()
        row_indexes = text_words.value_parent_indices().to_numpy()
        starts = np.flatnonzero(word_ids < len(self.words))
        nodes = np.zeros(len(starts), np.int64)
        level_matches = [np.empty((3, 0), np.int64)]
        for depth, (edges, terminal_ids) in enumerate(self.levels):
            in_bounds = starts + depth < word_offsets[row_indexes[starts] + 1]
            starts = starts[in_bounds]
            edge_keys = self._steps(nodes[in_bounds], word_ids[starts + depth])
            nodes = np.searchsorted(edges, edge_keys).clip(max=len(edges) - 1)
            has_edge = edges[nodes] == edge_keys
            starts, nodes = starts[has_edge], nodes[has_edge]
            matches = np.stack(
                [starts, np.full(len(starts), depth + 1), terminal_ids[nodes]]
            )
            level_matches.append(matches[:, matches[2] >= 0])
        matches = np.hstack(level_matches)
        starts, lengths, phrases = matches[:, np.lexsort((-matches[1], matches[0]))]
        word_nos = starts - word_offsets[row_indexes[starts]] + 1
        return (
            row_indexes[starts],
            word_nos.astype(np.int32),
            lengths.astype(np.int32),
            phrases,
        )
