"""Packing documents into training sequences using Karmarkar-Karp multiway differencing.

Each task tokenizes its documents and packs them one pool at a time. This avoids shuffling text or
tokens, bounds memory by the pool size, and keeps documents close to their input neighbours.
"""

import heapq
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from chartloom.functions.text import or_empty
from chartloom.llm.tasks import share
from chartloom.llm.tokens import TextEncoder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
MAX_PADDING = 0.005
POOL_SEQUENCES = 1024

# Minimum token count charged per document, which caps the number of very short documents in a pool.
_DOCUMENT_WEIGHT = 16
_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCE_SCHEMA = """
    shard string, tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


class _Document(NamedTuple):
    shard: str
    doc_id: int | None
    ids: np.ndarray


class _Piece(NamedTuple):
    document: int
    start: int
    length: int


def difference(lengths: Sequence[int], count: int) -> list[tuple[int, tuple[int, ...]]]:
    """Partition items into ``count`` balanced windows, returned as (load, items) by ascending load.

    Each item starts as its own partial partition. The two partitions with the largest spread in
    load are merged, pairing the heaviest windows with the lightest, until one remains. Empty
    windows are not stored, so most merges are a single insertion.
    """
    heap = [(-length, item, [(length, (item,))]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, partition = heapq.heappop(heap)
        smaller, larger = sorted((partition, heap[0][2]), key=len)
        n_overlapping = max(0, len(smaller) + len(larger) - count)
        pairs = zip(larger[:n_overlapping], reversed(smaller[:n_overlapping]))
        merged = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in pairs
        ]
        del larger[:n_overlapping]
        for window in merged + smaller[n_overlapping:]:
            insort(larger, window)
        min_load = larger[0][0] if len(larger) == count else 0
        heapq.heapreplace(heap, (min_load - larger[-1][0], tiebreaker, larger))
    return heap[0][2] if heap else []


def partition_into_windows(
    lengths: Sequence[int], capacity: int, most: int
) -> list[tuple[int, ...]] | None:
    """Partition items into windows, raising the count from its lower bound until none overflows.

    The count grows in increasing steps. Returns ``None`` if ``most`` windows are not enough.
    """
    count = min_windows = -(-sum(lengths) // capacity)
    while (windows := difference(lengths, count)) and windows[-1][0] > capacity:
        if count >= most:
            return None
        count = min(most, count + 1 + (count - min_windows) // 4)
    return [items for _, items in windows]


def _plan_windows(
    doc_lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[_Piece]]:
    """Assign document pieces to windows, halving the chunk size until padding is within budget."""
    full_windows = [
        [_Piece(doc_index, start, capacity)]
        for doc_index, doc_length in enumerate(doc_lengths)
        for start in range(0, doc_length - capacity + 1, capacity)
    ]
    min_windows = -(-sum(doc_lengths) // capacity)
    most = max(min_windows + 1, int(min_windows * (1 + max_padding))) - len(
        full_windows
    )
    chunk_size = capacity
    while True:
        remainders = [
            _Piece(doc_index, start, min(chunk_size, doc_length - start))
            for doc_index, doc_length in enumerate(doc_lengths)
            for start in range(
                doc_length - doc_length % capacity, doc_length, chunk_size
            )
        ]
        windows = partition_into_windows(
            [piece.length for piece in remainders], capacity, most
        )
        if windows is not None:
            return sorted(
                full_windows
                + [sorted(remainders[item] for item in items) for items in windows]
            )
        chunk_size = -(-chunk_size // 2)


def _iter_document_pools(
    documents: Iterable[_Document], target_tokens: int
) -> Iterator[list[_Document]]:
    """Yield pools of consecutive documents, flushing at ``target_tokens`` or a shard boundary."""
    pool, pool_tokens = [], 0
    for document in documents:
        if pool and (pool_tokens >= target_tokens or document.shard != pool[0].shard):
            yield pool
            pool, pool_tokens = [], 0
        pool.append(document)
        pool_tokens += max(len(document.ids), _DOCUMENT_WEIGHT)
    if pool:
        yield pool


def _build_sequence_row(pool: Sequence[_Document], window: Sequence[_Piece]) -> dict:
    id_chunks, pieces, offset = [], [], 0
    for doc_index, start, length in window:
        _, doc_id, ids = pool[doc_index]
        id_chunks.append(ids[start : start + length])
        pieces.append((doc_id, start, length, len(ids), offset))
        offset += length
    return {
        "shard": pool[0].shard,
        "tokens": offset,
        "ids": b"".join(id_chunks),
        "pieces": pieces,
    }


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    max_padding: float = MAX_PADDING,
    pool_sequences: int = POOL_SEQUENCES,
    shard: Column | None = None,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``shard``, ``tokens``, ``ids`` and ``pieces``.

    ``ids`` holds at most ``capacity`` little-endian 32-bit token ids, without padding. Each entry
    in ``pieces`` maps a span of a document to its ``offset`` in the sequence. A document is encoded
    as its tokens followed by ``end_id``, so an empty or null text is just ``end_id``. Duplicate
    rows are each packed. Long documents fill whole sequences first. The remainders are split
    further only if a pool of about ``pool_sequences`` sequences would otherwise exceed its minimum
    sequence count by more than the fraction ``max_padding``. Ties are broken by input order. Null
    document ids are preserved, other columns are ignored, and empty input returns no rows.

    Sequences never mix ``shard`` values, and within a task ``sequence_id`` follows input order.
    The result is deterministic as long as the input's partitioning and order are, as with a
    stored table; materialize any other input first.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    shared_encoder = share(docs.sparkSession, encoder)
    schema = to_arrow_schema(DataType.fromDDL(_SEQUENCE_SCHEMA))
    end_token = np.array([end_id], _TOKEN_ID_DTYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder.value
        documents = (
            _Document(
                shard_name,
                doc_id,
                np.concatenate(
                    [encode(text.as_py()), end_token], dtype=_TOKEN_ID_DTYPE
                ),
            )
            for batch in batches
            for shard_name, doc_id, text in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
            )
        )
        for pool in _iter_document_pools(documents, pool_sequences * capacity):
            windows = _plan_windows(
                [len(document.ids) for document in pool], capacity, max_padding
            )
            yield pa.RecordBatch.from_pylist(
                [_build_sequence_row(pool, window) for window in windows], schema
            )

    shard = F.lit("") if shard is None else shard
    input_df = docs.select(
        shard.cast("string"), F.col("doc_id").cast("long"), or_empty("text")
    )
    sequences_df = input_df.toDF("shard", "doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences_df.select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def file_shard(docs: DataFrame) -> Column | None:
    """Return a ``shard`` column that sorts in part-file order, or ``None`` for non-file input.

    Spark assigns files to tasks by size, so the order of a sorted table would otherwise be lost.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return None
    part_number = F.lpad(
        F.regexp_extract(file_metadata["file_name"], r"part-(\d+)", 1), 9, "0"
    )
    return F.format_string("%s-%015d", part_number, file_metadata["file_block_start"])


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its token ``ids`` and their checksum."""
    pieces_df = sequences.select("sequence_id", "shard", "ids", F.inline("pieces"))
    piece_ids = F.substring(
        "ids",
        F.col("offset") * _TOKEN_ID_DTYPE.itemsize + 1,
        F.col("length") * _TOKEN_ID_DTYPE.itemsize,
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "shard",
        piece_ids.alias("ids"),
    )
