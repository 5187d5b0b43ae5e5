"""Toxicity scoring with k-nearest neighbours over TF-IDF cosine similarity.

Each text is vectorized over all of its words and their stems. A few words can make a long text
toxic, so with uniform weights its nearest neighbours would only match on topic. Terms associated
with toxic labels are therefore boosted. The search is exact and returns the neighbours as evidence.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.llm.block_max import BlockMaxIndex, SparseVectors
from chartloom.llm.calibration import Calibration, fit_calibration
from chartloom.llm.examples import labelled_sample
from chartloom.llm.tasks import with_text_annotations, share, iter_word_slices
from chartloom.llm.terms import (
    TermCounts,
    WordSpans,
    split_by_row,
    compute_idf,
    normalize_lowercase,
)

MAX_EXAMPLES = 4096
NEIGHBOURS = 15
# Weight multiplier for terms associated with toxic labels.
EMPHASIS = 30.0
TOXIC_SCORE = 0.3
STEM_BYTES = (4, 6, 8)

_MIN_ODDS_RATIO = 8
# G-statistic thresholds for borderline and significant terms, as multiples of log(example count).
_DOUBTFUL_GAIN, _SURE_GAIN = 1, 3
# Smoothing: the weight of a non-toxic pseudo-neighbour, which outweighs a few distant neighbours.
_DOUBT = 0.5
# The row index within a slice is packed into the low bits of the term hash, so a single sort
# counts (term, row) pairs.
_ROW_MASK = (1 << 10) - 1
_QUERY_BATCH_SIZE = 256
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, label: int, cosine: double>>"
)


class _HashedTermCounts(NamedTuple):
    """Sparse term frequencies: the hashed ``term`` occurs ``count`` times in text ``row``."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _count_hashed_terms(texts: pa.Array) -> _HashedTermCounts:
    """Count the words in a slice of texts and their strictly shorter stems, sorted by term hash."""
    partial_counts = []
    for text_rows, chunks in iter_word_slices(texts):
        words = WordSpans(normalize_lowercase(chunks), _IS_WORD_BYTE)
        length_mask = np.greater.outer(words.end - words.start, (0, *STEM_BYTES))
        hashes = np.column_stack([words.hashes(), *map(words.hashes, STEM_BYTES)])
        keys = hashes.view(np.int64) & ~_ROW_MASK | text_rows[words.row, None]
        partial_counts.append(np.unique_counts(keys[length_mask]))
    keys, counts = map(np.concatenate, zip(*partial_counts))
    if len(partial_counts) > 1:
        keys, inverse_indices = np.unique_inverse(keys)
        counts = np.bincount(inverse_indices, counts).astype(int)
    return _HashedTermCounts(keys & _ROW_MASK, keys & ~_ROW_MASK, counts)


def _assign_term_slots(vocabulary: np.ndarray, terms: _HashedTermCounts) -> TermCounts:
    """Map each term to two vector slots: one for its first occurrence in a text, one for repeats.

    Cosine similarity ignores magnitude, so it could not otherwise distinguish a single mention from
    repeated use. Out-of-vocabulary terms share the last two slots but keep separate entries.
    """
    indices = np.searchsorted(vocabulary, terms.term)
    in_bounds = np.flatnonzero(indices < len(vocabulary))
    indices[in_bounds[vocabulary[indices[in_bounds]] != terms.term[in_bounds]]] = len(
        vocabulary
    )
    is_repeated = terms.count > 1
    return TermCounts(
        np.concatenate([terms.row, terms.row[is_repeated]]),
        np.concatenate([2 * indices, 2 * indices[is_repeated] + 1], dtype=np.int32),
        np.concatenate([np.ones_like(terms.count), terms.count[is_repeated] - 1]),
    )


def _count_known_terms(vocabulary: np.ndarray, texts: pa.Array) -> TermCounts:
    terms = _assign_term_slots(vocabulary, _count_hashed_terms(texts))
    return TermCounts(*(field[terms.slot < 2 * len(vocabulary)] for field in terms))


def _build_unit_vectors(
    terms: TermCounts, weights: np.ndarray, count: int
) -> SparseVectors:
    values = (1 + np.log(terms.count)) * weights[terms.slot]
    values /= np.sqrt(np.bincount(terms.row, values**2))[terms.row]
    return SparseVectors(count, terms.row, terms.slot, values)


def _find_discriminative_slots(
    terms: TermCounts, labels: np.ndarray, num_slots: int
) -> np.ndarray:
    """Flag both slots of terms that occur or repeat far more in toxic examples, using a G-test.

    An insult in a language with few labels is no more significant than words that occur in toxic
    examples by chance. Chance words co-occur with a stronger term, however, so a borderline term is
    selected only if it scores highest in most of the toxic examples that contain it.
    """

    def log_likelihood(*counts: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(sum(counts), 1)) for n in counts
        )

    rows, slots = (field[labels[terms.row] == 1] for field in terms[:2])
    toxic = np.bincount(slots, minlength=num_slots)
    clean = np.bincount(terms.slot, minlength=num_slots) - toxic
    total_toxic = labels.sum()
    total_clean = len(labels) - labels.sum()
    absent = total_toxic - toxic, total_clean - clean
    g_stat = 2 * (
        log_likelihood(toxic, clean)
        + log_likelihood(*absent)
        - log_likelihood(total_toxic, total_clean)
    )
    # Correct for multiple testing: more examples mean more terms pass a fixed threshold by chance.
    threshold = np.log(len(labels) + 1)
    has_high_odds = toxic * absent[1] > _MIN_ODDS_RATIO * clean * absent[0]
    g_stat *= has_high_odds & (g_stat > _DOUBTFUL_GAIN * threshold)
    max_g_stat = np.zeros(len(labels))
    np.maximum.at(max_g_stat, rows, g_stat[slots])
    top_counts = np.bincount(
        slots[g_stat[slots] == max_g_stat[rows]], minlength=num_slots
    )
    is_selected = (g_stat > _SURE_GAIN * threshold) | (
        (g_stat > 0) & (2 * top_counts > toxic)
    )
    return is_selected.reshape(-1, 2).any(axis=1).repeat(2)


def _compute_weighted_votes(
    num_queries: int, rows: np.ndarray, labels: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return each query's smoothed fraction of toxic neighbours, weighted by squared cosine."""
    toxic, total = (
        np.bincount(rows, cosines**2 * mask, num_queries) for mask in (labels, 1)
    )
    return toxic / (total + _DOUBT)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: vocabulary, term weights, example index and score calibration."""

    vocabulary: np.ndarray
    weights: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: Calibration

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's score with the id, label and cosine similarity of its neighbours."""
        terms = _assign_term_slots(self.vocabulary, _count_hashed_terms(texts))
        vectors = _build_unit_vectors(terms, self.weights, len(texts))
        rows, indices, cosines = self.index.nearest(vectors, self.neighbours)
        scores = self.calibration(
            _compute_weighted_votes(len(texts), rows, self.labels[indices], cosines)
        )
        fields = self.doc_ids[indices], self.labels[indices], np.minimum(cosines, 1)
        neighbours = pa.StructArray.from_arrays(fields, ["doc_id", "label", "cosine"])
        evidence = pa.ListArray.from_arrays(
            rows.searchsorted(range(len(texts) + 1)), neighbours
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _collect_examples(
    sample: DataFrame,
) -> tuple[np.ndarray, np.ndarray, _HashedTermCounts]:
    """Collect a bounded sample's ids, labels and term counts to the driver, sorted by id."""

    def count_terms_per_text(texts: pa.Array) -> list[tuple]:
        terms = _count_hashed_terms(texts)
        rows, *fields = (field[np.argsort(terms.row, kind="stable")] for field in terms)
        return list(zip(*(split_by_row(field, rows, len(texts)) for field in fields)))

    annotated = with_text_annotations(
        sample, count_terms_per_text, "terms array<long>, counts array<int>"
    )
    table = annotated.drop("text").toArrow().sort_by("doc_id")
    terms = table["terms"].combine_chunks()
    counts = table["counts"].combine_chunks()
    fields = (
        terms.value_parent_indices().cast("int32"),
        terms.flatten(),
        counts.flatten(),
    )
    term_counts = _HashedTermCounts(*(field.to_numpy() for field in fields))
    return table["doc_id"].to_numpy(), table["label"].to_numpy(), term_counts


def _leave_one_out_votes(
    index: BlockMaxIndex, examples: SparseVectors, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    votes = np.zeros(len(labels))
    for start in range(0, len(labels), _QUERY_BATCH_SIZE):
        batch_rows = np.arange(len(labels))[start : start + _QUERY_BATCH_SIZE]
        in_batch = (examples.row >= start) & (examples.row <= batch_rows[-1])
        rows, slots, weights = (field[in_batch] for field in examples[1:])
        queries = SparseVectors(len(batch_rows), rows - start, slots, weights)
        rows, indices, cosines = index.nearest(queries, neighbours, without=batch_rows)
        votes[batch_rows] = _compute_weighted_votes(
            len(batch_rows), rows, labels[indices], cosines
        )
    return votes


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    neighbours: int = NEIGHBOURS,
    emphasis: float = EMPHASIS,
) -> ToxicityModel:
    """Fit a model on all terms of up to ``max_examples`` documents with a ``label`` (1 = toxic).

    Document frequencies are computed over all documents. Out-of-vocabulary terms match no example
    and only add to the vector norm, with the maximum IDF. Scores are calibrated on leave-one-out
    votes. See ``labelled_sample`` for how irregular labels are handled.
    """
    doc_ids, example_labels, terms = _collect_examples(
        labelled_sample(docs, labels, max_examples)
    )
    vocabulary = np.unique(terms.term)
    terms = _assign_term_slots(vocabulary, terms)
    num_slots = 2 * (len(vocabulary) + 1)
    weights = compute_idf(docs, partial(_count_known_terms, vocabulary), num_slots)
    weights[_find_discriminative_slots(terms, example_labels, num_slots)] *= emphasis
    examples = _build_unit_vectors(terms, weights, len(example_labels))
    index = BlockMaxIndex(examples, num_slots)
    votes = _leave_one_out_votes(index, examples, example_labels, neighbours)
    calibration = (
        fit_calibration(votes, example_labels)
        if example_labels.any()
        else Calibration(0.0, -np.inf)
    )
    return ToxicityModel(
        vocabulary, weights, index, doc_ids, example_labels, neighbours, calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``evidence``, the nearest labelled examples.

    Both depend only on the text, so no shuffle is needed. Similarity ties are broken by id. A text
    that shares no term with any example, such as an empty one, gets no evidence and the score for a
    zero vote. Null is treated as empty. If no example was toxic, every score is 0.

    Long texts, duplicates and rows without an id are scored like any other, and empty input gives
    empty output. Existing ``score`` and ``evidence`` columns are overwritten.
    """
    shared_model = share(docs.sparkSession, model)
    return with_text_annotations(
        docs, lambda texts: shared_model.value.judge(texts), _SCORE_SCHEMA
    )
