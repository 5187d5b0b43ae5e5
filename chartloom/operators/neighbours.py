"""Approximate nearest neighbour search over a whole collection using two-level k-means.

Records are clustered into regions, and each region's records into cells. A query is compared with
the cell centroids of its nearest regions, and then with the records of its nearest cells. The region
count grows with the fourth root of the collection size (a megabyte of centroids for a trillion
vectors), so regions are sent to every task. Cells are kept in a table, so their number is unlimited.

For the search, regions that are probed together are packed into zones, about one per core unless
memory limits require more. A task buffers a zone's records and streams its queries. A query is
shuffled only once per zone, however many cells it probes, and selects cells by a distance threshold.

The number of regions and cells to probe depends on the data, so it is estimated from a sample of
queries whose exact neighbours are found in a single scan.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from chartloom.functions.vectors import PASSAGE_DIMENSION, unit, vector_validation_error
from chartloom.operators.clusters import compute_mean_embeddings
from chartloom.operators.skew import first_per_group, lookup, top_n_per_group
from chartloom.operators.vector_search import (
    nearest_rows,
    shortlists,
    unit_rows,
    without_surplus_copies,
)
from chartloom.sources.scratch import materialize, materialize_all

TARGET_RECALL = 0.97
SAMPLE_QUERIES = 400
PASSES = 2

_REGION_PASSES = 8
_STRIP_ROWS = 1024
# Maximum number of cell centroids sent to every task; enough for 47 million records.
_LISTED_CELLS = 32_768
# Approximate maximum number of records a task holds in memory.
_TILE_RECORDS = 524_288
# Queries sampled to estimate which regions are probed together. Does not affect the results.
_ZONING_QUERIES = 4096
# Query-to-centroid distances are computed twice and may differ by floating-point rounding.
_ROUNDING_TOLERANCE = 1e-12


class SearchConfig(NamedTuple):
    """Target recall, number of queries sampled to measure it, and number of k-means iterations."""

    recall: float = TARGET_RECALL
    sample_queries: int = SAMPLE_QUERIES
    passes: int = PASSES


def _fit_region_centroids(records: DataFrame, count: int) -> np.ndarray:
    points = records.select(array_to_vector(unit(F.col("embedding"))).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=count, initMode="random", maxIter=_REGION_PASSES, seed=0, solver="row"
    )
    return unit_rows(pa.array(kmeans.fit(points).clusterCenters()))


def _with_regions(
    df: DataFrame, regions: np.ndarray, region_ids: np.ndarray, count: int
) -> DataFrame:
    """Explode each row into its ``count`` nearest regions, chosen from ``region_ids``."""
    count, regions = min(count, len(region_ids)), regions[region_ids]

    @F.arrow_udf("array<long>")
    def find_nearest_regions(vectors: pa.Array) -> pa.Array:
        _, indices, _ = nearest_rows(unit_rows(vectors), regions, count)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * count
        return pa.ListArray.from_arrays(offsets, region_ids[indices])

    assigned = materialize(df.withColumn("regions", find_nearest_regions("embedding")))
    return assigned.select(F.explode("regions").alias("region"), *df.columns)


def _find_nearest_cells(df: DataFrame, centroids: DataFrame, count: int) -> DataFrame:
    """Return each id's ``count`` nearest cells and distances from (region, id, embedding) rows."""
    nearest = _ranked(shortlists(df, centroids, count), count)
    return nearest.select(
        F.col("query_id").alias(df.columns[1]),
        F.col("record_id").alias("cell"),
        "distance",
    )


def _collect_centroids(
    centroids: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Collect sorted cell ids, regions and unit centroids; ``None`` if too many to broadcast."""
    collected = centroids.limit(_LISTED_CELLS + 1).toArrow().sort_by("cell")
    if collected.num_rows > _LISTED_CELLS:
        return None
    cell_vectors = unit_rows(collected["embedding"].combine_chunks())
    return collected["cell"].to_numpy(), collected["region"].to_numpy(), cell_vectors


def _assign_cells(region_records: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each record to the ``cell`` with the nearest centroid in its region."""
    collected = _collect_centroids(centroids)
    if collected is None:
        return region_records.join(
            _find_nearest_cells(region_records, centroids, 1).drop("distance"),
            "record_id",
        )
    cells, cell_regions, cell_vectors = collected

    @F.arrow_udf("long")
    def find_nearest_cell(regions: pa.Array, vectors: pa.Array) -> pa.Array:
        regions = regions.to_numpy()
        points = unit_rows(vectors)
        nearest = np.empty(len(points), np.int64)
        for region in np.unique(regions):
            row_mask = regions == region
            cell_mask = cell_regions == region
            nearest[row_mask] = cells[cell_mask][
                nearest_rows(points[row_mask], cell_vectors[cell_mask], 1)[1]
            ]
        return pa.array(nearest)

    records_with_id = region_records.dropna(subset="record_id")
    return records_with_id.withColumn("cell", find_nearest_cell("region", "embedding"))


def _train_cells(
    region_records: DataFrame, rows_per_cell: int, dimension: int, passes: int
) -> tuple[DataFrame, DataFrame]:
    """Run k-means within each region.

    Returns the records with their ``cell``, and each cell's ``region``, centroid and ``members``.
    """
    id_hash = F.xxhash64("record_id")
    seeds = region_records.filter(F.pmod(id_hash, F.lit(rows_per_cell)) == 0)
    seeds = seeds.union(first_per_group(region_records, ["region"], [id_hash]))
    centroids = materialize(
        seeds.select("region", id_hash.alias("cell"), "embedding").distinct()
    )
    for remaining in reversed(range(max(1, passes))):
        cell_records = _assign_cells(region_records, centroids)
        cell_records = cell_records if remaining else materialize(cell_records)
        keyed = cell_records.withColumn("key", F.struct("region", "cell"))
        means = compute_mean_embeddings(keyed, "key", dimension)
        cell_stats = materialize(means.select("key.*", "embedding", "members"))
        centroids = cell_stats.drop("members")
    return cell_records, cell_stats


def _estimate_probe_widths(
    sample: np.ndarray,
    cell_records: DataFrame,
    centroids: DataFrame,
    regions: np.ndarray,
    count: int,
    recall: float,
) -> list[int]:
    """Estimate how many regions and cells to probe to reach an overall ``recall`` on the sample."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, distances = nearest_rows(
                sample, unit_rows(batch["embedding"]), count
            )
            arrays = [rows, batch["cell"].take(columns), distances]
            yield pa.record_batch(arrays, ["query", "cell", "distance"])

    candidates = cell_records.select("cell", "embedding").mapInArrow(
        scan, "query long, cell long, distance double"
    )
    nearest = top_n_per_group(candidates, ["query"], ["distance", "cell"], count)
    ground_truth = nearest.join(centroids, "cell").toArrow()
    query_vectors = sample[ground_truth["query"]]
    region_threshold = (
        np.vecdot(query_vectors, regions[ground_truth["region"]])[:, None] - 1e-9
    )
    cell_threshold = (
        np.vecdot(query_vectors, unit_rows(ground_truth["embedding"].combine_chunks()))[
            :, None
        ]
        - 1e-9
    )

    def count_closer_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(len(query_vectors), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _STRIP_ROWS):
                chunk = unit_rows(batch["embedding"][start : start + _STRIP_ROWS])
                cell_counts += (query_vectors @ chunk.T >= cell_threshold).sum(axis=1)
        yield pa.record_batch(
            {"hit": np.arange(len(query_vectors)), "cells": cell_counts}
        )

    partial_counts = centroids.select("embedding").mapInArrow(
        count_closer_cells, "hit long, cells long"
    )
    cell_ranks = (
        partial_counts.groupBy("hit")
        .agg(F.sum("cells").alias("rank"))
        .toArrow()["rank"]
    )
    ranks = (query_vectors @ regions.T >= region_threshold).sum(axis=1), cell_ranks
    return [
        int(np.quantile(level_ranks, (1 + recall) / 2, method="higher"))
        for level_ranks in ranks
    ]


def _with_probes(
    queries: DataFrame,
    centroids: DataFrame,
    regions: np.ndarray,
    region_width: int,
    cell_width: int,
) -> DataFrame:
    """Add the ``regions`` and radius (``reach``) of a query's nearest cells in its nearest regions.

    The query probes every cell in ``regions`` whose centroid lies within that radius.
    """
    collected = _collect_centroids(centroids)
    if collected is None:
        region_ids = np.sort(
            centroids.select("region").distinct().toArrow()["region"].to_numpy()
        )
        region_queries = _with_regions(queries, regions, region_ids, region_width)
        nearest = lookup(
            _find_nearest_cells(region_queries, centroids, cell_width),
            centroids,
            ["cell"],
            "inner",
        )
        probes = F.collect_set("region").alias("regions"), F.max("distance").alias(
            "reach"
        )
        return queries.join(nearest.groupBy("query_id").agg(*probes), "query_id")

    _, cell_regions, cell_vectors = collected
    region_ids, cell_regions = np.unique(cell_regions, return_inverse=True)
    cell_width = min(cell_width, len(cell_vectors))

    def probe_chunk(chunk: np.ndarray) -> pa.Array:
        region_mask = np.zeros((len(chunk), len(region_ids)), bool)
        region_mask[nearest_rows(chunk, regions[region_ids], region_width)[:2]] = True
        distances = np.where(
            region_mask[:, cell_regions], 1 - chunk @ cell_vectors.T, np.inf
        )
        nearest = np.argpartition(distances, cell_width - 1)[:, :cell_width]
        distances = np.take_along_axis(distances, nearest, axis=1)
        valid = np.isfinite(distances)
        probed = np.zeros_like(region_mask)
        probed[valid.nonzero()[0], cell_regions[nearest[valid]]] = True
        offsets = np.cumsum([0, *probed.sum(axis=1)], dtype=np.int32)
        probed_regions = pa.ListArray.from_arrays(
            offsets, region_ids[probed.nonzero()[1]]
        )
        radii = distances.max(axis=1, where=valid, initial=0)
        return pa.record_batch(
            {"regions": probed_regions, "reach": radii}
        ).to_struct_array()

    @F.arrow_udf("struct<regions: array<long>, reach: double>")
    def probe(vectors: pa.Array) -> pa.Array:
        num_chunks = math.ceil(len(vectors) * len(cell_vectors) / _STRIP_ROWS**2)
        return pa.concat_arrays(
            map(probe_chunk, np.array_split(unit_rows(vectors), num_chunks))
        )

    query_probes = queries.dropna(subset="query_id").withColumn(
        "probes", probe("embedding")
    )
    return query_probes.select(*queries.columns, "probes.*")


def _plan_zones(
    query_probes: DataFrame, centroids: DataFrame
) -> tuple[np.ndarray, pa.Table]:
    """Return each region's zone, and the query and record block counts and first tile per ``zone``.

    A zone greedily adds the regions that share the most queries with it, up to one core's share of
    the load. Only a region that is too large or too heavily queried on its own is split into blocks.
    """
    cores = query_probes.sparkSession.sparkContext.defaultParallelism
    region_counts = (
        centroids.groupBy("region").agg(F.sum("members").alias("records")).toArrow()
    )
    sizes = np.bincount(region_counts["region"], region_counts["records"])
    hash_ordered = query_probes.select("query_id", "regions").orderBy(
        F.xxhash64("query_id")
    )
    sampled = hash_ordered.limit(_ZONING_QUERIES).toArrow()["regions"].combine_chunks()
    probe_matrix = np.zeros((len(sampled), len(sizes)))
    probe_matrix[sampled.value_parent_indices(), sampled.flatten()] = 1
    query_shares = (probe_matrix / probe_matrix.sum(axis=1, keepdims=True)).sum(
        axis=0
    ) / max(1, len(probe_matrix))
    loads = cores * (query_shares + sizes / sizes.sum()) / 2
    cooccurrence = probe_matrix.T @ probe_matrix

    zones = np.full(len(sizes), -1)
    while (zones < 0).any():
        zone = zones.max() + 1
        eligible = zones < 0
        priority = loads
        while eligible.any():
            zones[np.where(eligible, priority, -1).argmax()] = zone
            in_zone = zones == zone
            eligible = (zones < 0) & (loads[in_zone].sum() + loads <= 1)
            eligible &= sizes[in_zone].sum() + sizes <= _TILE_RECORDS
            priority = cooccurrence[in_zone].sum(axis=0) / np.maximum(
                1, cooccurrence.diagonal()
            )

    record_blocks = (
        np.ceil(np.bincount(zones, sizes) / _TILE_RECORDS).clip(1).astype(int)
    )
    query_blocks = (
        np.rint(cores * np.bincount(zones, query_shares) / record_blocks)
        .clip(1)
        .astype(int)
    )
    tiles = query_blocks * record_blocks
    grid = [np.arange(len(tiles)), query_blocks, record_blocks, tiles.cumsum() - tiles]
    return zones, pa.table(
        grid, ["zone", "query_blocks", "record_blocks", "first_tile"]
    )


def _search_cells(
    queries: pa.RecordBatch, centroids: pa.Table, records: pa.Table, count: int
) -> pa.RecordBatch:
    """Find each query's nearest records in the cells selected by its ``regions`` and ``reach``.

    The records must be sorted by ``cell`` and id, with their rank by id in ``place``.
    """
    query_vectors = unit_rows(queries["embedding"])
    radii = queries["reach"].to_numpy() + _ROUNDING_TOLERANCE
    probed_regions = queries["regions"].flatten().to_numpy()
    query_indices = queries["regions"].value_parent_indices().to_numpy()
    cell_vectors = unit_rows(centroids["centroid"].combine_chunks())
    cell_regions = centroids["region"].to_numpy()
    cell_ids = records["cell"].to_numpy()
    id_ranks = records["place"].to_numpy()
    starts, ends = (
        cell_ids.searchsorted(centroids["cell"], side) for side in ("left", "right")
    )
    hit_distances = np.full((len(query_vectors), count), np.inf)
    hits = np.zeros((len(query_vectors), count), np.int64)
    for region in np.unique(probed_regions):
        region_queries = query_indices[probed_regions == region]
        region_cells = np.flatnonzero((cell_regions == region) & (starts < ends))
        probed = (
            1 - cell_vectors[region_cells] @ query_vectors[region_queries].T
            <= radii[region_queries]
        )
        for start, end, query_mask in zip(
            starts[region_cells], ends[region_cells], probed
        ):
            query_rows = region_queries[query_mask]
            if not len(query_rows):
                continue
            record_vectors = unit_rows(records["embedding"][start:end].combine_chunks())
            _, columns, distances = nearest_rows(
                query_vectors[query_rows], record_vectors, count
            )
            distances = np.hstack(
                [hit_distances[query_rows], distances.reshape(len(query_rows), -1)]
            )
            candidates = np.hstack(
                [hits[query_rows], start + columns.reshape(len(query_rows), -1)]
            )
            top_k = np.lexsort((id_ranks[candidates], distances))[:, :count]
            hit_distances[query_rows], hits[query_rows] = (
                np.take_along_axis(x, top_k, 1) for x in (distances, candidates)
            )
    valid = np.isfinite(hit_distances)
    record_ids = records["record_id"].take(hits[valid]).combine_chunks()
    pairs = [
        queries["query_id"].take(valid.nonzero()[0]),
        record_ids,
        hit_distances[valid],
    ]
    return pa.record_batch(pairs, ["query_id", "record_id", "distance"])


def _search_tile(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Buffer the centroids and records, which arrive first, then search each batch of queries."""
    centroid_batches = []
    record_batches = []
    records = None
    for batch in batches:
        queries = batch.filter(batch["query_id"].is_valid())
        if records is None:
            centroid_batches.append(batch.filter(batch["centroid"].is_valid()))
            projected = batch.select(["cell", "record_id", "embedding"])
            record_batches.append(projected.filter(batch["record_id"].is_valid()))
        if not queries.num_rows:
            continue
        if records is None:
            centroids, records = map(
                pa.Table.from_batches, (centroid_batches, record_batches)
            )
            records = records.append_column("place", pc.rank(records["record_id"]))
        if records.num_rows:
            yield _search_cells(queries, centroids, records, count)


def _search_zones(
    query_probes: DataFrame, cell_records: DataFrame, centroids: DataFrame, count: int
) -> DataFrame:
    """Find the nearest records in the probed cells with a single shuffle of queries and records.

    ``query_probes`` should be materialized.
    """
    zones, grid = _plan_zones(query_probes, centroids)
    zone_by_region = F.lit(zones)
    blocks = F.broadcast(query_probes.sparkSession.createDataFrame(grid))

    def assign_tiles(df: DataFrame, *columns: str) -> DataFrame:
        """Hash rows to a block by id, replicating them to all blocks of any side without an id."""
        df = df.join(blocks, "zone")
        for side in ("query", "record"):
            if f"{side}_id" in columns:
                block = F.pmod(F.xxhash64(f"{side}_id"), f"{side}_blocks")
            else:
                block = F.explode(F.expr(f"sequence(0, {side}_blocks - 1)"))
            df = df.withColumn(f"{side}_block", block)
        tile = F.expr("int(first_tile + query_block * record_blocks + record_block)")
        return df.select(tile.alias("tile"), *columns)

    probed_zones = F.array_distinct(
        F.transform("regions", lambda region: zone_by_region[region])
    )
    zone_queries = query_probes.withColumn("zone", F.explode(probed_zones)).withColumn(
        "regions",
        F.filter("regions", lambda region: zone_by_region[region] == F.col("zone")),
    )
    records, cells = (
        df.withColumn("zone", zone_by_region[F.col("region")])
        for df in (cell_records, centroids.withColumnRenamed("embedding", "centroid"))
    )
    num_tiles = np.dot(grid["query_blocks"], grid["record_blocks"])
    id_fields = [query_probes.schema["query_id"], cell_records.schema["record_id"]]
    return (
        assign_tiles(zone_queries, "query_id", "embedding", "regions", "reach")
        .unionByName(
            assign_tiles(records, "record_id", "embedding", "cell"),
            allowMissingColumns=True,
        )
        .unionByName(
            assign_tiles(cells, "region", "cell", "centroid"), allowMissingColumns=True
        )
        .repartitionById(int(num_tiles), "tile")
        .sortWithinPartitions(F.asc_nulls_first("query_id"), "cell", "record_id")
        .mapInArrow(
            partial(_search_tile, count=count),
            StructType(id_fields).add("distance", DoubleType()),
        )
    )


def _find_candidates(
    queries: DataFrame, records: DataFrame, count: int, config: SearchConfig
) -> DataFrame:
    # Cap duplicate vectors, since clustering cannot split them across cells.
    capped_records = without_surplus_copies(records, count)
    queries, records = materialize_all(
        queries.select("query_id", "embedding"),
        capped_records.select("record_id", "embedding"),
    )
    total = records.count()
    sampled = (
        queries.orderBy(F.xxhash64("query_id")).limit(config.sample_queries).toArrow()
    )
    if not total or not sampled.num_rows:
        return shortlists(
            *(df.select(F.lit(0), "*") for df in (queries, records)), count
        )

    regions = _fit_region_centroids(records, math.ceil(2 * total ** (1 / 4)))
    region_records = _with_regions(records, regions, np.arange(len(regions)), 1)
    rows_per_cell = math.ceil(4 * total ** (1 / 3))
    cell_records, cells = _train_cells(
        region_records, rows_per_cell, regions.shape[1], config.passes
    )
    centroids = cells.drop("members")
    sample = unit_rows(sampled["embedding"].combine_chunks())
    widths = _estimate_probe_widths(
        sample, cell_records, centroids, regions, count, config.recall
    )
    # Probe at least ``count`` non-empty regions and cells so every query gets a full set of results.
    region_width, cell_width = (max(count, width) for width in widths)
    query_probes = materialize(
        _with_probes(queries, centroids, regions, region_width, cell_width)
    )
    return _search_zones(query_probes, cell_records, cells, count)


def _ranked(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(pairs, ["query_id"], ["distance", "record_id"], count)


def find_nearest_neighbours(
    queries: DataFrame,
    records: DataFrame,
    count: int = 3,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the neighbours of each ``query_id``: ``record_id``, exact ``distance`` and ``rank``.

    About ``config.recall`` of the neighbours returned are among the true nearest.
    """
    return _ranked(_find_candidates(queries, records, count, config), count)


def find_similar_encounters(
    passages: DataFrame,
    count: int = 5,
    config: SearchConfig = SearchConfig(),
    dimension: int = PASSAGE_DIMENSION,
) -> DataFrame:
    """Find each encounter's nearest other encounters by cosine distance of mean passage embeddings."""
    means = materialize(compute_mean_embeddings(passages, "encounter_id", dimension))
    means = means.filter(
        vector_validation_error(F.col("embedding"), dimension).isNull()
    )
    queries, records = (
        means.withColumnRenamed("encounter_id", name)
        for name in ("query_id", "record_id")
    )
    pairs = _find_candidates(queries, records, count + 1, config)
    return _ranked(pairs.filter(F.col("query_id") != F.col("record_id")), count).select(
        F.col("query_id").alias("encounter_id"),
        "rank",
        F.col("record_id").alias("other_encounter_id"),
        "distance",
    )
