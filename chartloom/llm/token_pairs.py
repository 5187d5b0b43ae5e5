"""Corpus-wide counts of aligned token pairs between tokenizers A and B."""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.alignment import Alignments, listed, map_alignments
from chartloom.llm.tasks import share
from chartloom.operators.skew import lookup

# Maximum number of pair counts to broadcast, at 17 bytes each.
MAX_BROADCAST_PAIRS = 2_000_000

_ID_BITS = 23
_ROW_BITS = 16


class _DocumentPairCounts(NamedTuple):
    """The number of ``links`` per token id ``pair`` and document ``row``, sorted by pair."""

    pair: np.ndarray
    row: np.ndarray
    links: np.ndarray


def _count_packed_pairs(part: Alignments) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, bit-packed (token pair, document) keys and the link count of each."""
    a_indices, b_indices = part.pointers()
    pairs = part.a_ids[a_indices].astype(np.int64) << _ID_BITS | part.b_ids[b_indices]
    rows = np.repeat(np.arange(len(part.links), dtype=np.uint16), part.links)
    return np.unique(pairs << _ROW_BITS | rows, return_counts=True)


def _count_document_pairs(part: Alignments) -> _DocumentPairCounts:
    partial_counts = map(_count_packed_pairs, part.stretches())
    keys, link_counts = next(partial_counts)
    for chunk_keys, chunk_counts in partial_counts:
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        link_counts = np.bincount(inverse, np.append(link_counts, chunk_counts)).astype(
            np.int64
        )
    return _DocumentPairCounts(keys >> _ROW_BITS, keys % (1 << _ROW_BITS), link_counts)


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` in which each (``a_id``, ``b_id``) pair is linked.

    ``best`` flags the pairs with the highest count for their ``a_id``, including ties. Duplicate
    rows count as separate documents. Counts are pre-aggregated map-side, and no text is shuffled.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in Alignments.read(*batch.columns):
                pairs, doc_counts = np.unique(
                    _count_document_pairs(part).pair, return_counts=True
                )
                a_ids, b_ids = (
                    ids.astype(np.int32) for ids in np.divmod(pairs, 1 << _ID_BITS)
                )
                yield pa.record_batch(
                    {"a_id": a_ids, "b_id": b_ids, "documents": doc_counts}
                )

    packed_df = aligned_df.select("a_ids", "b_ids", "moves")
    partial_counts_df = packed_df.mapInArrow(
        count_doc_frequencies, "a_id int, b_id int, documents long"
    )
    counts_df = partial_counts_df.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("best", F.col("documents") == max_count)


def _broadcast_count_threshold(counts_df: DataFrame, max_broadcast_pairs: int) -> int:
    """Return the smallest power of two that at most ``max_broadcast_pairs`` pair counts reach."""
    bit_length = F.length(F.bin("documents"))
    histogram = sorted(counts_df.groupBy(bit_length).count().collect(), reverse=True)
    running_totals = accumulate(num_pairs for _, num_pairs in histogram)
    return next(
        (
            1 << n
            for (n, _), total in zip(histogram, running_totals)
            if total > max_broadcast_pairs
        ),
        1,
    )


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add each document's ``n_best`` (links that are best pairs) and ``count_sum`` (of pair counts).

    Both inputs should be materialized. The most frequent pairs would skew a join, so they are
    broadcast. If there are more than ``max_broadcast_pairs`` pairs, the rarer ones are joined to
    their counts, so the result never depends on that limit. Pairs without a count contribute zero.
    """
    pair_key = F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")
    counts_df = counts_df.select(pair_key.alias("pair"), "best", "documents")
    min_count = _broadcast_count_threshold(counts_df, max_broadcast_pairs)
    frequent_pairs = (
        counts_df.filter(F.col("documents") >= min_count).toArrow().sort_by("pair")
    )
    # Append a sentinel that matches no pair so that searchsorted always returns a valid index.
    sentinel = np.int64(1 << 2 * _ID_BITS), False, 0
    broadcast_counts = share(
        aligned_df.sparkSession, list(map(np.append, frequent_pairs.columns, sentinel))
    )

    def score_documents(part: Alignments) -> pa.Array:
        pairs, is_best, doc_counts = broadcast_counts.value
        doc_pairs = _count_document_pairs(part)
        totals = np.zeros((2, len(part.links)), np.int64)
        indices = np.searchsorted(pairs, doc_pairs.pair)
        is_matched = pairs[indices] == doc_pairs.pair
        for total, values in zip(totals, (is_best, doc_counts)):
            np.add.at(
                total, doc_pairs.row, doc_pairs.links * values[indices] * is_matched
            )
        rare_indices = np.flatnonzero(~is_matched)[
            np.argsort(doc_pairs.row[~is_matched], kind="stable")
        ]
        entries = pa.StructArray.from_arrays(
            [doc_pairs.pair[rare_indices], doc_pairs.links[rare_indices]],
            ["pair", "links"],
        )
        rare_pairs = listed(
            entries, np.bincount(doc_pairs.row[rare_indices], minlength=len(part.links))
        )
        return pa.StructArray.from_arrays(
            [*totals, rare_pairs], ["n_best", "count_sum", "rare"]
        )

    scores = map_alignments(
        score_documents,
        "n_best long, count_sum long, rare array<struct<pair long, links long>>",
    )
    score_names = ("n_best", "count_sum")
    scored_df = aligned_df.withColumns({name: scores[name] for name in score_names})
    if min_count == 1:
        return scored_df

    join_key = F.concat_ws(":", F.sha2("a_ids", 256), F.col("doc_id").cast("string"))
    rare_pairs_df = aligned_df.select(
        join_key.alias("_key"), scores["rare"].alias("rare")
    ).dropDuplicates(["_key"])
    rare_scores_df = (
        lookup(
            rare_pairs_df.select("_key", F.inline("rare")), counts_df, ["pair"], "inner"
        )
        .groupBy("_key")
        .agg(
            F.sum(F.col("links") * F.col("best").cast("long")).alias("_n_best"),
            F.sum(F.col("links") * F.col("documents")).alias("_count_sum"),
        )
    )
    total_scores = {
        name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in score_names
    }
    joined_df = lookup(scored_df.withColumn("_key", join_key), rare_scores_df, ["_key"])
    return joined_df.withColumns(total_scores).drop(*rare_scores_df.columns)
