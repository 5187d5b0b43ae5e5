"""Tests comparing approximate search, clustering and sketches with exact results."""

import numpy as np
import pytest

from chartloom.operators import clusters, neighbours, prevalence
from chartloom.queries import cases, indexing
from chartloom.sources.store import Store
from tests.brute_force import ExpectedResults
from tests.brute_force.documents import group_rows
from tests.compare import collect_rows


@pytest.fixture(scope="module", params=["awkward", "sample"])
def truth(request, expected, sample):
    return expected if request.param == "awkward" else ExpectedResults(sample("sf0.01"))


def unit(vector):
    return np.divide(vector, np.linalg.norm(vector))


def directions(rows, key):
    return {row[key]: unit(row["embedding"]) for row in rows}


def assert_valid_neighbours(hits, queries, records, count, exclude_self=False):
    """Check (query, rank, record, distance) hits for completeness, scoring and recall >= 90%."""
    record_ids = list(records)
    matrix = np.array(list(records.values()))
    true_positives = 0
    hits_by_query = group_rows(hits, 0)
    assert hits_by_query.keys() == queries.keys()
    for query_id, query_hits in hits_by_query.items():
        exact_distances = dict(zip(record_ids, 1 - matrix @ queries[query_id]))
        if exclude_self:
            del exact_distances[query_id]
        assert [hit[1] for hit in sorted(query_hits, key=lambda h: (h[3], h[2]))] == [
            *range(1, count + 1)
        ]
        assert len({hit[2] for hit in query_hits}) == count
        assert all(
            hit[3] == pytest.approx(exact_distances[hit[2]], abs=1e-6)
            for hit in query_hits
        )
        true_positives += sum(
            hit[3] <= sorted(exact_distances.values())[count - 1] + 1e-5
            for hit in query_hits
        )
    assert true_positives >= 0.9 * len(hits)


def test_similar_encounter_search_meets_recall_target(spark, truth):
    centroids = {
        encounter_id: unit(sum(directions(passages, "record_id").values()))
        for encounter_id, passages in group_rows(
            truth.load_vector_collection, "encounter_id"
        ).items()
    }
    hits = indexing.approx_similar_encounters(spark, truth.folder).collect()
    assert_valid_neighbours(hits, centroids, centroids, 5, exclude_self=True)


def create_embeddings_df(spark, matrix, id_column):
    rows = [(f"{n:04}", list(map(float, vector))) for n, vector in enumerate(matrix)]
    return spark.createDataFrame(rows, f"{id_column} string, embedding array<float>")


@pytest.mark.parametrize("size", [1, 2000])
def test_recall_holds_for_unclustered_and_small_datasets(spark, size):
    sample_normal = np.random.default_rng(0).normal
    queries = create_embeddings_df(spark, sample_normal(size=(1500, 64)), "query_id")
    records = create_embeddings_df(spark, sample_normal(size=(size, 64)), "record_id")
    hits = neighbours.find_nearest_neighbours(queries, records)
    assert_valid_neighbours(
        hits.select("query_id", "rank", "record_id", "distance").collect(),
        directions(collect_rows(queries), "query_id"),
        directions(collect_rows(records), "record_id"),
        min(size, 3),
    )


def test_clusters_converge_and_are_numbered_and_stored(spark, truth, output):
    rows = collect_rows(
        indexing.cluster_passages(spark, truth.folder, output).orderBy("record_id")
    )
    points = directions(truth.load_vector_collection, "record_id")
    members = group_rows(rows, "cluster_no")
    assert list(members) == [*range(1, 17)] and len(rows) == len(points)

    centroids = [
        np.mean([points[r["record_id"]] for r in cluster], axis=0)
        for cluster in members.values()
    ]
    stored_centroids = (
        Store(spark, output).read("centres").orderBy("cluster_no").collect()
    )
    assert np.allclose([row.centre for row in stored_centroids], centroids, atol=1e-6)
    converged_count = 0
    for row in rows:
        distances = [
            1 - unit(centroid) @ points[row["record_id"]] for centroid in centroids
        ]
        assert row["distance"] == pytest.approx(
            distances[row["cluster_no"] - 1], abs=1e-6
        )
        converged_count += row["distance"] <= min(distances) + 0.001
    assert converged_count >= 0.98 * len(rows)


def test_clusters_do_not_depend_on_partitioning(spark):
    records = create_embeddings_df(
        spark, np.random.default_rng(1).normal(size=(200, 64)), "record_id"
    )
    first, second = (
        sorted(
            clusters.cluster_records(records.repartition(num_partitions), 4)[
                0
            ].collect()
        )
        for num_partitions in (1, 5)
    )
    assert first == second


def test_cluster_count_is_capped_by_distinct_unit_vectors(spark):
    basis = np.eye(64)
    records = create_embeddings_df(
        spark, [basis[1], -basis[1], 3 * basis[1], basis[2]], "record_id"
    )
    members, _ = clusters.cluster_records(records)
    assert [row.cluster_no for row in members.orderBy("record_id").collect()] == [
        1,
        2,
        1,
        3,
    ]
    antipodal_members, _ = clusters.cluster_records(
        records.filter("record_id < '0002'"), 1
    )
    assert [row.distance for row in antipodal_members.collect()] == [1, 1]


def test_clusters_left_empty_by_kmeans_are_filled(spark, monkeypatch):
    original_kmeans = clusters.KMeans
    monkeypatch.setattr(
        clusters, "KMeans", lambda k, **kwargs: original_kmeans(k=k - 2, **kwargs)
    )
    records = create_embeddings_df(
        spark, np.random.default_rng(2).normal(size=(12, 64)), "record_id"
    )
    members, _ = clusters.cluster_records(records, 5)
    assert {row.cluster_no for row in members.collect()} == {1, 2, 3, 4, 5}


def test_prevalence_is_within_tolerance_and_reproducible_from_sketches(
    spark, truth, output
):
    rows = cases.approx_term_prevalence(spark, truth.folder, output).collect()
    assert sorted(row[:3] for row in rows) == sorted(truth.term_prevalence)
    for row in rows:
        mentions, encounters = truth.term_prevalence[row[:3]]
        assert row.mentions == mentions
        assert row.encounters == pytest.approx(encounters, rel=0.05, abs=1)
    sketches = Store(spark, output).read("sketches")
    march_df = prevalence.estimate_period_prevalence(
        sketches, "2024-03", first="2024-03", last="2024-03"
    )
    assert sorted(march_df.collect()) == sorted(
        row for row in rows if row.period == "2024-03"
    )
