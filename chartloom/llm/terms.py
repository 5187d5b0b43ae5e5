"""Feature hashing of text terms and corpus-level IDF weights."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.tasks import with_text_annotations, to_utf8_bytes, iter_text_slices

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that any subset of their bits can be used as a hash."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> 32)


def normalize_lowercase(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII, non-word characters with spaces."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


class WordSpans:
    """Byte spans of the words in an array of texts, hashed without allocating per-word strings.

    Word ``i`` is ``data[start[i]:end[i]]`` and belongs to text ``row[i]``.
    """

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray):
        encoded = to_utf8_bytes(texts)
        self.data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        boundaries = np.flatnonzero(
            np.diff(is_word_byte.take(self.data), prepend=False)
        )
        self.start = boundaries[::2]
        self.end = boundaries[1::2]
        self.row = np.searchsorted(
            np.cumsum([len(text) + 1 for text in encoded]), self.start, "right"
        )
        powers = np.full(len(self.data), _HASH_MULTIPLIER, np.uint64).cumprod()
        self._sums = np.cumulative_sum(self.data * powers, include_initial=True)
        self._unshift = np.full(
            len(self.data), _HASH_MULTIPLIER_INVERSE, np.uint64
        ).cumprod()[self.start]

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        end = (
            self.end
            if max_bytes is None
            else np.minimum(self.end, self.start + max_bytes)
        )
        return mix_hash((self._sums[end] - self._sums[self.start]) * self._unshift)


class TermCounts(NamedTuple):
    """Sparse COO matrix of term ``count`` per text ``row`` and hash ``slot``, sorted by (row, slot)."""

    row: np.ndarray
    slot: np.ndarray
    count: np.ndarray


def split_by_row(
    values: np.ndarray, rows: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Split ``values`` into one array per text, given their row indices in ascending order."""
    return np.split(values, np.searchsorted(rows, np.arange(1, num_texts + 1)))[
        :num_texts
    ]


TermCounter = Callable[[pa.Array], TermCounts]


def compute_idf(
    docs_df: DataFrame, term_counter: TermCounter, num_slots: int
) -> np.ndarray:
    """Compute the smoothed IDF of each hash slot over all documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_slots + 1, np.int64)
        for batch in batches:
            totals[num_slots] += batch.num_rows
            for texts in iter_text_slices(batch["text"]):
                totals[:num_slots] += np.bincount(
                    term_counter(texts).slot, minlength=num_slots
                )
        nonzero_slots = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_slots, "documents": totals[nonzero_slots]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_doc_frequencies, "slot long, documents long"
    )
    totals = np.zeros(num_slots + 1)
    slots, doc_counts = (
        partial_counts_df.groupBy("slot").agg(F.sum("documents")).toArrow().columns
    )
    totals[slots.to_numpy()] = doc_counts.to_numpy()
    return 1 + np.log((1 + totals[num_slots]) / (1 + totals[:num_slots]))


class LabelledExamples(NamedTuple):
    """Labelled documents, sorted by id."""

    doc_ids: np.ndarray
    labels: np.ndarray
    terms: TermCounts


def collect_examples(
    sample_df: DataFrame, term_counter: TermCounter
) -> LabelledExamples:
    """Count the terms of a bounded ``labelled_sample`` on executors and collect only the counts."""

    def to_sparse_rows(texts: pa.Array) -> list[tuple]:
        rows, slots, counts = term_counter(texts)
        return list(
            zip(
                *(
                    split_by_row(v.astype(np.int32), rows, len(texts))
                    for v in (slots, counts)
                )
            )
        )

    counts_df = with_text_annotations(
        sample_df, to_sparse_rows, "slots array<int>, counts array<int>"
    )
    table = counts_df.drop("text").toArrow().sort_by("doc_id")
    slots = table["slots"].combine_chunks()
    counts = table["counts"].combine_chunks()
    coo_arrays = slots.value_parent_indices(), slots.flatten(), counts.flatten()
    terms = TermCounts(*(array.to_numpy() for array in coo_arrays))
    return LabelledExamples(
        table["doc_id"].to_numpy(), table["label"].to_numpy(), terms
    )
