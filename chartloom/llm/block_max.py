"""Exact nearest neighbor search over sparse vectors, using a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from functools import cached_property
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 256
# Posting lists with at least this many entries are treated as long.
LONG_POSTINGS_THRESHOLD = 256

# Weights are quantized to multiples of this, so dot products are exact in any summation order.
_QUANTIZATION_STEP = 2.0**-24


class SparseVectors(NamedTuple):
    """``count`` sparse vectors with norm at most 1, in COO format (``slot`` is the column)."""

    count: int
    row: np.ndarray
    slot: np.ndarray
    weight: np.ndarray


def _quantize(weights: np.ndarray) -> np.ndarray:
    return np.maximum(np.rint(weights / _QUANTIZATION_STEP), 1) * _QUANTIZATION_STEP


class BlockMaxIndex:
    """An inverted index over vectors with positive weights, partitioned into blocks.

    Short posting lists are scanned in full. Long lists account for nearly all the work, so they are
    stored by block along with their maximum weight in each. This gives an upper bound on a query's
    score per block: a search scores the block with the highest bound first, then skips blocks that
    cannot reach the top k.
    """

    def __init__(
        self,
        vectors: SparseVectors,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
        long_threshold: int = LONG_POSTINGS_THRESHOLD,
    ):
        count, rows, terms, _ = vectors
        weights = _quantize(vectors.weight).astype(np.float32)
        doc_freqs = np.bincount(terms, minlength=n_terms)
        # Grouping similar vectors tightens the bounds, so sort by max term frequency and weight.
        sort_keys = np.zeros((2, count), np.float32)
        for sort_key, values in zip(
            sort_keys, (weights, doc_freqs[terms].astype(np.float32))
        ):
            np.maximum.at(sort_key, rows, values)
        self._vectors = np.lexsort(sort_keys)
        self._places = np.argsort(self._vectors).astype(np.int32)

        is_long = doc_freqs >= long_threshold
        self._columns = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)
        self._starts = np.cumulative_sum(
            doc_freqs * ~is_long, dtype=np.int32, include_initial=True
        )
        positions = self._places[rows]
        columns = self._columns[terms]
        short_idx = np.flatnonzero(columns < 0)
        short_idx = short_idx[np.argsort(terms[short_idx])]
        self._postings = positions[short_idx], weights[short_idx]

        self._spans = [
            slice(start, start + block_size) for start in range(0, count, block_size)
        ]
        self._maxima = np.zeros((is_long.sum(), len(self._spans)))
        self._runs = []
        for block_no, span in enumerate(self._spans):
            mask = (columns >= 0) & (positions >= span.start) & (positions < span.stop)
            block_terms, term_idx = np.unique(columns[mask], return_inverse=True)
            flat_idx = (
                term_idx * len(self._vectors[span]) + positions[mask] - span.start
            )
            self._runs.append((block_terms, flat_idx.astype(np.int32), weights[mask]))
            np.maximum.at(
                self._maxima[:, block_no], columns[mask], weights[mask].astype(float)
            )

    @cached_property
    def _blocks(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each block, its long-list terms and their dense term-by-vector weight matrix."""
        blocks = []
        for span, (block_terms, flat_idx, weights) in zip(self._spans, self._runs):
            blocks.append(
                (block_terms, np.zeros((len(block_terms), len(self._vectors[span]))))
            )
            blocks[-1][1].flat[flat_idx] = weights
        return blocks

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_blocks"}

    def _short_products(self, queries: SparseVectors) -> np.ndarray:
        """Compute dot products over the short lists, one query at a time for cache locality."""
        scores = np.zeros((queries.count, len(self._vectors)))
        order = np.argsort(queries.row, kind="stable")
        terms = queries.slot[order]
        weights = queries.weight[order]
        ends = self._starts[terms + 1].astype(np.intp)
        sizes, (positions, values) = ends - self._starts[terms], self._postings
        offsets = np.searchsorted(queries.row[order], range(queries.count + 1))
        for row, span in zip(scores, starmap(slice, pairwise(offsets))):
            idx = (ends[span] - sizes[span].cumsum()).repeat(sizes[span])
            idx += np.arange(len(idx))
            np.add.at(
                row,
                positions.take(idx),
                weights[span].repeat(sizes[span]) * values[idx],
            )
        return scores

    def nearest(
        self, queries: SparseVectors, count: int, without: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, vector, dot product) arrays of each query's top ``count`` matches.

        Only positive products match. Results are ordered by query, then descending product, with
        ties broken by the lower vector index. Query ``k`` excludes vector ``without[k]``.
        """
        queries = queries._replace(weight=_quantize(queries.weight))
        n_queries, rows, terms, weights = queries
        scores = self._short_products(queries)
        if without is not None:
            scores[np.arange(n_queries), self._places[without]] = -np.inf

        long_idx = np.flatnonzero(self._columns[terms] >= 0)
        dense_queries = np.zeros((n_queries, len(self._maxima)))
        dense_queries[rows[long_idx], self._columns[terms[long_idx]]] = weights[
            long_idx
        ]
        bounds = dense_queries @ self._maxima
        for block_no, span in enumerate(self._spans):
            bounds[:, block_no] += scores[:, span].max(axis=1)
        is_top_block = bounds == bounds.max(axis=1, initial=0, keepdims=True)
        top_k = np.full((n_queries, count), _QUANTIZATION_STEP**2)
        for in_pass in (is_top_block, ~is_top_block):
            for block_no, (span, (block_terms, matrix)) in enumerate(
                zip(self._spans, self._blocks)
            ):
                active = np.flatnonzero(
                    in_pass[:, block_no] & (bounds[:, block_no] >= top_k[:, 0])
                )
                scores[active, span] += (
                    dense_queries[active].take(block_terms, axis=1) @ matrix
                )
                candidates = np.hstack([top_k[active], scores[active, span]])
                top_k[active] = np.partition(candidates, -count)[:, -count:]

        query, position = np.nonzero(scores >= top_k[:, :1])
        matches = query, self._vectors[position], scores[query, position]
        order = np.lexsort((matches[1], -matches[2], query))
        top_idx = order[np.arange(len(query)) - np.searchsorted(query, query) < count]
        return tuple(array[top_idx] for array in matches)
