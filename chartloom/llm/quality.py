"""Document quality scoring with k-nearest neighbours in a latent semantic (LSA) space.

A text's terms are its words, its word shapes (case, digits, punctuation, repetition) and a
log-scale length bucket. Their TF-IDF vector is projected onto the top singular vectors of the
training examples. The example embeddings are broadcast, and each document is compared with all of
them by exact matrix multiplication, one block of documents at a time.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.llm.examples import labelled_sample
from chartloom.llm.tasks import to_utf8_bytes, map_texts, share, iter_word_slices
from chartloom.llm.terms import (
    TermCounts,
    WordSpans,
    collect_examples,
    compute_idf,
    mix_hash,
)

MAX_EXAMPLES = 8192
DIMENSIONS = 48
NEIGHBOURS = 15
MIN_SCORE = 0.7

# Slot count and weight of each feature family: words, shapes and lengths. Each family is
# normalised separately so that the thousands of word features do not dominate the few shapes.
_FAMILY_SLOT_COUNTS = (1504, 512, 32)
_FAMILY_WEIGHTS = np.array([0.5, 1.0, 0.2])
_SLOT_FAMILY = np.repeat(np.arange(len(_FAMILY_SLOT_COUNTS)), _FAMILY_SLOT_COUNTS)
_NUM_FEATURES = sum(_FAMILY_SLOT_COUNTS)

_SIMILARITY_EXPONENT = 8
_PRIOR_WEIGHT = 1e-6
_EPSILON = 1e-9
_BLOCK_PRODUCTS = 1 << 20

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(string.whitespace.encode()))
_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_BYTE_CLASS = np.full(256, _MARK, np.uint8)
_BYTE_CLASS[[*string.ascii_lowercase.encode(), *range(128, 256)]] = _LOWER
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = _UPPER
_BYTE_CLASS[list(string.digits.encode())] = _DIGIT
_BYTE_CLASS[~_IS_WORD_BYTE] = 0


class _RepeatDetector:
    """Detects repeated words and trigrams, keeping state across consecutive slices of a text."""

    def __init__(self):
        self._rows = np.full(2, -1)
        self._words = np.zeros(2, np.uint64)
        self._triples = np.zeros(0, np.uint64)

    def read(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of words that repeat the previous word and words that end a seen trigram."""
        words = np.append(self._words, mix_hash(hashes + rows.astype(np.uint64)))
        rows = np.append(self._rows, rows)
        self._rows, self._words = rows[-2:], words[-2:]
        lag2, lag1 = (words[n : n - 2] * (rows[n : n - 2] == rows[2:]) for n in (0, 1))
        trigrams, first_indices = np.unique(
            mix_hash(mix_hash(lag2) + lag1) + words[2:], return_index=True
        )
        insert_positions = np.searchsorted(self._triples, trigrams)
        is_new = insert_positions == np.searchsorted(self._triples, trigrams, "right")
        self._triples = np.insert(
            self._triples, insert_positions[is_new], trigrams[is_new]
        )
        seen_before = np.ones(len(hashes), bool)
        seen_before[first_indices[is_new]] = False
        return lag1 == words[2:], seen_before


def _hash_word_shapes(words: WordSpans, *repeat_flags: np.ndarray) -> np.ndarray:
    """Hash each word's character classes, trailing punctuation and repetition flags."""
    byte_classes = _BYTE_CLASS.take(words.data)
    last_indices = words.end - 1
    shape = np.zeros(len(last_indices), np.uint64)
    for feature in (
        np.bitwise_or.reduceat(byte_classes, words.start),
        byte_classes[words.start],
        words.data[last_indices] * (byte_classes[last_indices] == _MARK),
        *repeat_flags,
    ):
        shape = (shape << 8) | feature
    return mix_hash(shape)


def quality_terms(texts: pa.Array) -> TermCounts:
    """Count each text's hashed words and word shapes, plus one term for its length bucket."""
    word_slots, shape_slots, _ = _FAMILY_SLOT_COUNTS
    counts = np.zeros((len(texts), _NUM_FEATURES), np.int64)
    repeat_detector = _RepeatDetector()
    for slice_rows, text_slice in iter_word_slices(texts):
        words = WordSpans(text_slice, _IS_WORD_BYTE)
        rows = slice_rows[words.row]
        hashes = words.hashes()
        shapes = _hash_word_shapes(words, *repeat_detector.read(rows, hashes))
        for slots in (hashes % word_slots, word_slots + shapes % shape_slots):
            np.add.at(counts.ravel(), rows * _NUM_FEATURES + slots.astype(np.int64), 1)
    length_buckets = np.log2(1 + counts[:, :word_slots].sum(axis=1)).astype(np.int64)
    counts[np.arange(len(texts)), word_slots + shape_slots + length_buckets] = 1
    nonzero_indices = np.flatnonzero(counts > 0)
    return TermCounts(
        *np.divmod(nonzero_indices, _NUM_FEATURES), counts.ravel()[nonzero_indices]
    )


def _build_tf_idf_matrix(terms: TermCounts, idf: np.ndarray, texts: int) -> np.ndarray:
    weights = np.sqrt(terms.count) * idf[terms.slot]
    family = _SLOT_FAMILY[terms.slot]
    group_ids = terms.row * len(_FAMILY_SLOT_COUNTS) + family
    weights *= (
        _FAMILY_WEIGHTS[family] / np.sqrt(np.bincount(group_ids, weights**2))[group_ids]
    )
    matrix = np.zeros((texts, _NUM_FEATURES), np.float32)
    matrix[terms.row, terms.slot] = weights
    return matrix


def _top_singular_vectors(matrix: np.ndarray, count: int) -> np.ndarray:
    """Compute the top ``count`` right singular vectors, as columns, by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * count), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    rotation = np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:count]
    return (basis @ rotation.T).astype(np.float64)


def _project(matrix: np.ndarray, components: np.ndarray) -> np.ndarray:
    blocks = np.array_split(matrix, 1 + matrix.size // _BLOCK_PRODUCTS)
    embeddings = np.concatenate([block @ components for block in blocks])
    return embeddings / np.maximum(
        np.linalg.norm(embeddings, axis=1, keepdims=True), _EPSILON
    )


@dataclass(frozen=True)
class QualityModel:
    """IDF weights, SVD components, and the training examples' unit embeddings and labels."""

    idf: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the texts' L2-normalised embeddings in the latent space."""
        return _project(
            _build_tf_idf_matrix(quality_terms(texts), self.idf, len(texts)),
            self.directions,
        )

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted positive rate among each vector's nearest neighbours."""
        if not len(self.labels):
            return np.ones(len(vectors))
        kth = -min(neighbours, len(self.labels))
        prior = _PRIOR_WEIGHT * self.labels.mean()
        num_blocks = 1 + len(vectors) * len(self.labels) // _BLOCK_PRODUCTS
        scores = []
        for block in np.array_split(vectors, num_blocks):
            similarities = block @ self.examples.T
            kth_similarity = np.partition(similarities, kth, axis=1)[:, [kth]]
            row, example = np.divmod(
                np.flatnonzero(similarities >= kth_similarity - _EPSILON),
                len(self.labels),
            )
            weights = np.maximum(similarities[row, example], 0) ** _SIMILARITY_EXPONENT
            positive_weight = np.bincount(
                row, weights * self.labels[example], len(block)
            )
            scores.append(
                (positive_weight + prior)
                / (np.bincount(row, weights, len(block)) + _PRIOR_WEIGHT)
            )
        return np.concatenate(scores).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit on at most ``max_examples`` documents with a ``label``, where 1 means high quality.

    IDF weights are computed over all documents. The model stores ``dimensions`` values per example
    and per slot, regardless of corpus size. See ``labelled_sample`` for label edge cases.
    """
    idf = compute_idf(docs, quality_terms, _NUM_FEATURES)
    examples = collect_examples(
        labelled_sample(docs, labels, max_examples), quality_terms
    )
    matrix = _build_tf_idf_matrix(examples.terms, idf, len(examples.labels))
    components = _top_singular_vectors(matrix, dimensions)
    return QualityModel(idf, components, _project(matrix, components), examples.labels)


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add a quality ``score`` from 0 (low) to 1 (high) that depends only on the text. No shuffle.

    The nearest ``neighbours`` examples, including ties, are weighted by their cosine similarity to
    the eighth power. Texts with no words, including nulls, contribute nothing to training and
    score 0. Any other text with no similar example gets the examples' positive rate, or 1 if the
    model has no examples.

    Long texts, duplicate rows and null ids get no special handling, and empty input gives empty
    output. An existing ``score`` column is overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> np.ndarray:
        has_words = [bool(text.strip()) for text in to_utf8_bytes(texts)]
        return (
            broadcast_model.value.vote(broadcast_model.value.embed(texts), neighbours)
            * has_words
        )

    return docs.withColumn("score", map_texts(score_batch, "double"))
