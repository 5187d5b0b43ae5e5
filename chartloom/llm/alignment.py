"""Token alignment between two tokenizers, A and B, for cross-tokenizer distillation.

Two tokens are *linked* if their byte ranges overlap. A *cut* is an offset where an A token and a B
token both end, and the tokens between two cuts form a *group*. A document's links form a single
path, so each is stored as one byte: a *move* that encodes which of its two tokens end there.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from chartloom.llm.tasks import share, iter_text_slices
from chartloom.llm.token_bytes import ByteAwareTokenizer, SplitTexts

A_ENDS, B_ENDS, CUT = 1, 2, 3
# Longer documents are split across vectorized lanes so that they do not stall the whole batch.
LANE_BYTES = 4096
# Intermediate arrays need up to 100 bytes per link, so links are processed in chunks of this size.
LINKS_PER_CHUNK = 1 << 19

# Larger batches deduplicate more words, but need about 15 times their size in memory.
_BATCH_BYTES = 6 << 20
_OUTPUT_SCHEMA = "a_ids binary, b_ids binary, moves binary, n_a long, n_b long, n_groups long, n_links long"


def merge_in_lockstep(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    text_ends: np.ndarray,
    lane_bytes: int = LANE_BYTES,
) -> np.ndarray:
    """Compute the moves for a batch of documents from the end offsets of their tokens and texts.

    This is a vectorized two-pointer merge. The state holds the A pointer, B pointer and stop offset
    of every active lane. Each iteration emits one link per lane, advances the pointer whose token
    ends first (both at a cut), and drops finished lanes. The sum of a link's pointers is strictly
    increasing across the batch, so using it as the output index keeps the moves in order.
    """
    text_starts = np.append(0, text_ends)[:-1]
    n_lanes = -((text_starts - text_ends) // lane_bytes)
    lane_idx = np.arange(n_lanes.sum()) - np.repeat(
        np.cumsum(n_lanes) - n_lanes, n_lanes
    )
    starts = (np.repeat(text_starts, n_lanes) + lane_idx * lane_bytes).astype(
        a_ends.dtype
    )
    stops = np.minimum(starts + lane_bytes, np.repeat(text_ends, n_lanes))
    state = np.stack(
        [*(np.searchsorted(e, starts, "right") for e in (a_ends, b_ends)), stops]
    )

    moves = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    while state.size:
        a, b, stop = state
        a_end, b_end = a_ends[a], b_ends[b]
        advance_a = a_end <= b_end
        advance_b = b_end <= a_end
        moves[a + b] = advance_a * np.uint8(A_ENDS) + advance_b * np.uint8(B_ENDS)
        a += advance_a
        b += advance_b
        is_active = np.minimum(a_end, b_end) < stop
        if not is_active.all():
            state = state.compress(is_active, axis=1)
    return moves[moves > 0]


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def pack_runs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive runs of lengths ``counts`` and pack each as binary."""
    buffers = [
        None,
        pa.py_buffer(_offsets(counts) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)


def _unpack_runs(runs: pa.Array, n_values: int) -> np.ndarray:
    data = b"".join(runs.to_pylist())
    return np.frombuffer(data, f"<u{len(data) // n_values if n_values else 1}")


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Split ``values`` into consecutive runs of lengths ``counts`` and sum each run."""
    return np.diff(_offsets(values)[_offsets(counts)])


class _Tokens(NamedTuple):
    """A batch's concatenated token ``ids``, with each text's token count and round-trip flag."""

    ids: np.ndarray
    counts: np.ndarray
    faithful: np.ndarray

    def only(self, mask: np.ndarray) -> "_Tokens":
        """Keep only the tokens of the texts selected by ``mask``."""
        return _Tokens(self.ids[np.repeat(mask, self.counts)], self.counts * mask, mask)


def _tokenize(tokenizer: ByteAwareTokenizer, split: SplitTexts) -> _Tokens:
    # Arrow's pool would otherwise retain memory from hash tables and copies that NumPy cannot use.
    pa.default_memory_pool().release_unused()
    word_tokens = tokenizer.encode(split.distinct).take(split.words)
    pa.default_memory_pool().release_unused()
    offsets = word_tokens.offsets.to_numpy()
    is_lossless = np.logical_and.reduceat(offsets[1:] > offsets[:-1], split.firsts[:-1])
    counts = np.diff(offsets[split.firsts]).astype(np.int64)
    return _Tokens(word_tokens.values.to_numpy(), counts, is_lossless)


def _align(texts: pa.Array, tokenizers: Sequence[ByteAwareTokenizer]) -> list[Sequence]:
    split = SplitTexts.of(texts, all(tok.stays_within_words for tok in tokenizers))
    a, b = (_tokenize(tok, split) for tok in tokenizers)
    valid = a.faithful & b.faithful & (pc.binary_length(texts).to_numpy() > 0)
    a, b = a.only(valid), b.only(valid)
    ends = (
        tok.sizes[side.ids].cumsum(dtype=np.int32)
        for tok, side in zip(tokenizers, (a, b))
    )
    moves = merge_in_lockstep(
        *ends, np.cumsum((pc.binary_length(texts).to_numpy() + 1) * valid)
    )
    n_links = np.diff(
        np.flatnonzero(np.append(True, moves != B_ENDS))[_offsets(a.counts)]
    )
    packed = (
        pack_runs(a.ids, a.counts),
        pack_runs(b.ids, b.counts),
        pack_runs(moves, n_links),
    )
    # Each link ends one token and a group's last link ends two, so n_groups = n_a + n_b - n_links.
    counts = a.counts, b.counts, a.counts + b.counts - n_links, n_links
    return [*(column.cast(pa.binary()) for column in packed), *counts]


def align_tokens(
    docs: DataFrame, a: ByteAwareTokenizer, b: ByteAwareTokenizer
) -> DataFrame:
    """Return each document's ``a_ids``, ``b_ids`` and ``moves``, with token, group and link counts.

    Ids are packed as 16-bit little-endian integers, or 32-bit for larger vocabularies; use
    ``token_groups`` and ``token_links`` to decode them. A text that is null, empty or does not
    round-trip through both tokenizers has no tokens. Does not shuffle.
    """
    tokenizers = share(docs.sparkSession, (a, b))
    schema = StructType(
        [docs.schema["doc_id"], *DataType.fromDDL(_OUTPUT_SCHEMA)]
    ).toNullable()

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], _BATCH_BYTES):
                aligned = _align(texts, tokenizers.value)
                yield pa.record_batch([doc_ids[: len(texts)], *aligned], schema.names)
                doc_ids = doc_ids[len(texts) :]

    return docs.select("doc_id", "text").mapInArrow(align_batches, schema)


class Alignments(NamedTuple):
    """Unpacked ``align_tokens`` rows: concatenated ids and moves, and per-document link counts."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    moves: np.ndarray
    links: np.ndarray

    @classmethod
    def read(
        cls, a_ids: pa.Array, b_ids: pa.Array, moves: pa.Array
    ) -> Iterator["Alignments"]:
        """Unpack the three binary columns of a batch, yielding slices of bounded size."""
        start = 0
        for part in iter_text_slices(moves):
            n_links = pc.binary_length(part).to_numpy()
            part_moves = _unpack_runs(part, n_links.sum())
            ids = (
                _unpack_runs(
                    side[start : start + len(part)], np.count_nonzero(part_moves & flag)
                )
                for side, flag in ((a_ids, A_ENDS), (b_ids, B_ENDS))
            )
            yield cls(*ids, part_moves, n_links)
            start += len(part)

    def stretches(self, size: int = LINKS_PER_CHUNK) -> Iterator["Alignments"]:
        """Yield chunks of about ``size`` links, split at cuts; each chunk lists every document."""
        offsets = _offsets(self.links)
        move_bytes = self.moves.tobytes()
        a_ids, b_ids, start = self.a_ids, self.b_ids, 0
        while True:
            end = move_bytes.find(CUT, start + size) + 1 or len(move_bytes)
            moves = self.moves[start:end]
            n_a, n_b = (np.count_nonzero(moves & flag) for flag in (A_ENDS, B_ENDS))
            yield Alignments(
                a_ids[:n_a], b_ids[:n_b], moves, np.diff(offsets.clip(start, end))
            )
            if end == len(move_bytes):
                return
            a_ids = a_ids[n_a:]
            b_ids = b_ids[n_b:]
            start = end

    def pointers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of each link's tokens in ``a_ids`` and ``b_ids``."""
        return _offsets(self.moves != B_ENDS)[:-1], _offsets(self.moves != A_ENDS)[:-1]

    def group_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of A tokens and B tokens in each group."""
        return tuple(
            np.diff(
                np.flatnonzero(self.moves.compress(self.moves != other) == CUT),
                prepend=-1,
            )
            for other in (B_ENDS, A_ENDS)
        )

    def groups(self) -> np.ndarray:
        """Return the number of groups in each document."""
        return sums(self.moves == CUT, self.links)


def map_alignments(func: Callable[[Alignments], Sequence], result_type: str) -> Column:
    """Apply ``func`` as an Arrow UDF; it must return one value per aligned document."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(a_ids: pa.Array, b_ids: pa.Array, moves: pa.Array) -> pa.Array:
        parts = [
            pa.array(func(p), arrow_type) for p in Alignments.read(a_ids, b_ids, moves)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)("a_ids", "b_ids", "moves")


def listed(values: Sequence, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array whose list lengths are ``counts``."""
    return pa.ListArray.from_arrays(_offsets(counts), values)


def token_groups() -> Column:
    """Decode an aligned row's groups, in order, as structs of token id arrays ``a`` and ``b``."""

    def decode_groups(part: Alignments) -> pa.Array:
        ids = part.a_ids.astype(np.int32), part.b_ids.astype(np.int32)
        id_lists = list(map(listed, ids, part.group_sizes()))
        return listed(pa.StructArray.from_arrays(id_lists, ["a", "b"]), part.groups())

    return map_alignments(decode_groups, "array<struct<a array<int>, b array<int>>>")


def token_links() -> Column:
    """Decode an aligned row's links, in order, as zero-based token positions ``a`` and ``b``."""

    def decode_links(part: Alignments) -> pa.Array:
        first_links = np.repeat(_offsets(part.links)[:-1], part.links)
        positions = [
            (side - side[first_links]).astype(np.int32) for side in part.pointers()
        ]
        return listed(pa.StructArray.from_arrays(positions, ["a", "b"]), part.links)

    return map_alignments(decode_links, "array<struct<a int, b int>>")


def _serialize_chunk(part: Alignments) -> list[bytes]:
    run_lengths = np.stack(part.group_sizes(), axis=1).ravel()
    is_a = np.repeat(np.tile([True, False], len(run_lengths) // 2), run_lengths)
    ids = np.empty(len(is_a), np.int32)
    ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = part.a_ids, part.b_ids

    # Format each id as an 8-byte field: digits, NUL padding (stripped later) and a separator.
    unique_ids = np.flatnonzero(np.bincount(ids))
    digits = np.zeros(ids.max(initial=0) + 1, "S8")
    digits[unique_ids] = unique_ids
    fields = digits.take(ids).view(np.uint8).reshape(-1, 8)
    fields[:, -1] = ord(",")
    fields[np.cumsum(run_lengths) - 1, -1] = np.frombuffer(
        b"|;" * (len(run_lengths) // 2), np.uint8
    )
    documents = pack_runs(fields.ravel(), 8 * sums(run_lengths, 2 * part.groups()))
    return [text.as_py().translate(None, b"\0")[:-1] for text in documents]


def serialize_groups(
    part: Alignments, links_per_chunk: int = LINKS_PER_CHUNK
) -> list[bytes]:
    """Serialize each document's groups, e.g. ``11,12|21;13|22,23``; empty if it has no tokens."""
    chunks = map(_serialize_chunk, part.stretches(links_per_chunk))
    return [b";".join(filter(None, texts)) for texts in zip(*chunks)]
