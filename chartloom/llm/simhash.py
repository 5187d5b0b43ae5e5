"""SimHash near-duplicate detection using a grid join on per-segment bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments'
popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints.

Points within distance r differ on at most r axes. The axes are partitioned into groups, with one
grid per combination of r excluded groups, so nearby points share a cell in at least one grid.
Within a cell, points are range-joined on their coordinate sum, filtered by Manhattan distance and
then verified by Hamming distance. The join has no false negatives.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartloom.llm.rows import row_key
from chartloom.llm.tasks import to_utf8_bytes, map_texts, pieces
from chartloom.operators.graphs import connected_components
from chartloom.operators.skew import get_full_parallelism, salted_join, salts, with_salt
from chartloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Popcounts of 2-, 4- and 8-bit segments retain about 45, 30 and 19 of a fingerprint's 64 bits.
SEGMENT_BITS = 2
MAX_CELL_POINTS = 1024

_FINGERPRINT_BITS = 64
_POINTS_PER_CALL = 20_000


def _iter_shingles(
    text: bytes, shingle_size: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the word shingles of each text chunk, including those that span chunk boundaries."""
    words, word_count = [], 0
    for chunk in pieces(text):
        new_words = chunk.lower().split()
        words, word_count = words[
            max(0, len(words) - shingle_size + 1) :
        ] + new_words, word_count + len(new_words)
        yield zip(*(words[offset:] for offset in range(shingle_size)))
    if 0 < word_count < shingle_size:
        yield [words]


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    bit_counts, shingle_count = 0, 0
    for shingles in _iter_shingles(text, shingle_size):
        hashes = np.array(
            [xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, shingles)], "u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0)
        )
        shingle_count += len(hashes)
    return np.packbits(2 * bit_counts > shingle_count).view(np.int64).item()


def fingerprint(text_col: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words forms a single
    shingle, and a text with no words hashes to zero.
    """
    return map_texts(
        lambda texts: [
            _compute_simhash(text, shingle_size) for text in to_utf8_bytes(texts)
        ],
        "long",
        text_col,
    )


def encode_segment_counts(fingerprint_col: Column | str, segment_bits: int) -> Column:
    """Replace each segment of a fingerprint with the unary encoding of its popcount.

    With this encoding, a bitmask selects axes and Manhattan distance is the popcount of an XOR.
    """
    point = F.lit(0).cast("long")
    for offset in range(0, _FINGERPRINT_BITS, segment_bits):
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint_col, offset).bitwiseAND(
                2**segment_bits - 1
            )
        )
        unary = F.call_function("shiftleft", F.lit(1).cast("long"), popcount) - 1
        point = point.bitwiseOR(F.shiftleft(unary, offset))
    return point


def choose_grid_masks(
    num_points: int, max_distance: int, segment_bits: int, target_occupancy: float
) -> list[int]:
    """Return axis masks for the fewest grids whose expected cell size meets ``target_occupancy``."""
    num_axes = _FINGERPRINT_BITS // segment_bits
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits
    num_groups = max_distance + 1
    while (
        num_groups < num_axes
        and num_points * collision_prob ** (num_axes * (1 - max_distance / num_groups))
        > target_occupancy
    ):
        num_groups += 1
    masks = (
        sum(
            1 << bit
            for bit in range(_FINGERPRINT_BITS)
            if bit // segment_bits % num_groups not in excluded
        )
        for excluded in combinations(range(num_groups), max_distance)
    )
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def _split_skewed_cells(
    cells_df: DataFrame, max_cell_points: int
) -> tuple[DataFrame, int]:
    """Split skewed cells into one ``cell`` per pair of buckets; also return the added row count."""
    cells_df = with_salt(cells_df, "fingerprint")
    num_buckets = F.ceil(F.count("*") / max_cell_points).alias("parts")
    cell_sizes_df = cells_df.groupBy("cell").agg(
        F.count("*").alias("points"), num_buckets, salts()
    )
    skewed_df = materialize(cell_sizes_df.filter(F.col("parts") > 2))
    (added_rows,) = skewed_df.agg(F.sum(F.col("points") * (F.col("parts") - 2))).first()
    if not added_rows:
        return cells_df, 0
    bucket = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other_buckets = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), bucket)
    replicated_df = salted_join(cells_df, skewed_df, ["cell"], "left").withColumn(
        "other", F.explode_outer(other_buckets)
    )
    subcell_id = F.xxhash64(
        "cell", F.least(bucket, "other"), F.greatest(bucket, "other")
    )
    return replicated_df.withColumn("cell", subcell_id), added_rows


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each edge's endpoints in place, mapping every point to its set's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(cells: pa.Table, max_distance: int) -> pa.Table:
    """Self-join the points within each cell and return a spanning forest of the matches."""
    cell_ids, points, fingerprints = (
        cells[name].to_numpy() for name in ("cell", "point", "fingerprint")
    )
    coord_sums = np.bitwise_count(points.view(np.uint64))
    order = np.lexsort((fingerprints, coord_sums, cell_ids))
    cell_ids = cell_ids[order]
    points = points[order]
    fingerprints = fingerprints[order]
    coord_sums = coord_sums[order]

    def filter_by_distance(
        values: np.ndarray, left: np.ndarray, offset: int
    ) -> np.ndarray:
        diff_bits = (values[left] ^ values[left + offset]).view(np.uint64)
        return left[np.bitwise_count(diff_bits) <= max_distance]

    range_keys = (
        np.unique(cell_ids, return_inverse=True)[1]
        * (_FINGERPRINT_BITS + max_distance + 1)
        + coord_sums
    )
    window_sizes = np.searchsorted(
        range_keys, range_keys + max_distance, "right"
    ) - np.arange(len(range_keys))
    roots = np.arange(len(range_keys))
    active = np.arange(len(range_keys))
    for offset in range(1, window_sizes.max()):
        active = active[window_sizes[active] > offset]
        matched = filter_by_distance(
            fingerprints, filter_by_distance(points, active, offset), offset
        )
        _union_sets(roots, matched, matched + offset)

    min_fingerprints = fingerprints.copy()
    np.minimum.at(min_fingerprints, roots, fingerprints)
    has_edge = min_fingerprints[roots] != fingerprints
    return pa.table(
        {"source": fingerprints[has_edge], "target": min_fingerprints[roots][has_edge]}
    )


def find_similarity_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return ``source``-``target`` edges that span each connected component of similar fingerprints.

    ``fingerprints_df`` must be materialized and have distinct ``fingerprint`` values.
    ``segment_bits`` and ``max_cell_points`` affect only the execution plan: no task compares more
    than about twice ``max_cell_points`` points pairwise, and each emits fewer edges than it has
    input points.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("segments must have 2, 4, 8 or 16 bits")
    num_points = fingerprints_df.count()
    masks = choose_grid_masks(
        num_points, max_distance, segment_bits, max_cell_points / 4
    )
    points_df = fingerprints_df.select(
        "fingerprint", encode_segment_counts("fingerprint", segment_bits).alias("point")
    )
    cell_ids = [
        F.xxhash64(F.lit(mask), F.col("point").bitwiseAND(mask)) for mask in masks
    ]
    cells_df, added_rows = _split_skewed_cells(
        points_df.withColumn("cell", F.explode(F.array(*cell_ids))), max_cell_points
    )

    def find_batch_edges(table: pa.Table) -> pa.Table:
        return _find_spanning_edges(table, max_distance)

    num_batches = max(
        (num_points * len(masks) + added_rows) // _POINTS_PER_CALL,
        4 * get_full_parallelism(cells_df),
    )
    batch_id = F.pmod("cell", F.lit(num_batches)).alias("call")
    batches = cells_df.select(batch_id, "cell", "point", "fingerprint").groupBy("call")
    return batches.applyInArrow(find_batch_edges, "source long, target long")


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Cluster documents by transitively matching fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the component's minimum id, or null if
    all its ids are null), ``component_size``, ``kept`` and ``row_key``. Exactly one row per
    component, one with the minimum id, is marked ``kept``. Texts with no words, including nulls,
    have fingerprint zero and are matched like any other. Long texts are not truncated, duplicate
    rows each get a result, other columns are ignored, and empty input yields no rows.
    """
    fingerprinted_df = docs_df.select(
        "doc_id",
        row_key(),
        fingerprint("text", shingle_size).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row"),
    )
    salted_df = with_salt(materialize(fingerprinted_df), "row")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "row")
    distinct_df = materialize(
        salted_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows"), salts()
        )
    )
    roots_df = connected_components(
        find_similarity_edges(distinct_df, max_distance, segment_bits, max_cell_points)
    )
    members_df = with_salt(
        distinct_df.join(
            roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .withColumnRenamed("salts", "row_salts"),
        "fingerprint",
    )
    components_df = members_df.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("rows").alias("component_size"), salts()
    )
    labelled_df = salted_join(members_df, components_df, ["root"]).select(
        "fingerprint", "keeper", "component_size", F.col("row_salts").alias("salts")
    )
    return salted_join(salted_df, labelled_df, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "row_key",
    )
