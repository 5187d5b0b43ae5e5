"""Cluster passage embeddings into topics with spherical k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_ordered
from chartloom.functions.vectors import PASSAGE_DIMENSION, dot, unit, vector_sum
from chartloom.sources.scratch import materialize

DEFAULT_CLUSTER_COUNT = 16

# K-means has converged once no centroid moves by more than this cosine distance.
_CONVERGENCE_TOLERANCE = 2e-6
_FIXED_POINT_SCALE = 2**24
_MIN_PARTITIONS = 8
_POINTS_PER_PARTITION = 250_000
_INIT_MODES = ("k-means||", "k-means||", "random", "random", "random")


def compute_mean_embeddings(
    df: DataFrame, key: str, dimension: int = PASSAGE_DIMENSION
) -> DataFrame:
    """Return the mean of the normalized ``embedding`` vectors and the ``members`` count per key.

    Sums use fixed-point arithmetic, so the result does not depend on row order.
    """
    quantized = F.transform(
        unit(F.col("embedding")), lambda x: F.rint(x * _FIXED_POINT_SCALE).cast("long")
    )
    totals = (
        df.select(key, quantized.alias("steps"))
        .groupBy(key)
        .agg(
            vector_sum("steps", dimension).alias("sums"), F.count("*").alias("members")
        )
    )
    mean = F.transform(
        "sums", lambda total: total / F.col("members") / _FIXED_POINT_SCALE
    )
    return totals.select(key, mean.alias("embedding"), "members")


def _with_cluster_labels(df: DataFrame, count: int) -> DataFrame:
    """Add a cluster ``label`` that depends only on the row's ``direction``."""
    key = F.xxhash64("direction")
    directions = materialize(
        df.groupBy(key.alias("key")).agg(
            F.count("*").alias("copies"), F.first("direction").alias("direction")
        )
    )
    if count == 1:
        return df.withColumn("label", F.lit(0))
    num_points = directions.count()
    if num_points <= count:
        return df.withColumn("label", key)

    # Initialization samples each partition in order, so fix the partitioning and row order to make
    # runs reproducible.
    num_partitions = max(_MIN_PARTITIONS, num_points // _POINTS_PER_PARTITION)
    features = array_to_vector("direction").alias("features")
    points = directions.repartition(num_partitions, "key").sortWithinPartitions("key")
    for seed, init_mode in enumerate(_INIT_MODES):
        model = KMeans(
            k=count,
            distanceMeasure="cosine",
            initMode=init_mode,
            seed=seed,
            solver="row",
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=200,
            weightCol="copies",
            predictionCol="label",
        ).fit(points.select(features, "copies"))
        num_empty = count - sum(map(bool, model.summary.clusterSizes))
        if not num_empty:
            break
    labelled = model.transform(df.select("*", features)).drop("features")
    if not num_empty:
        return labelled

    # Reassign one point to each remaining empty cluster, without emptying any other cluster.
    clustered = model.transform(directions.select("key", features))
    min_keys = clustered.groupBy("label").agg(F.min("key").alias("key"))
    reassigned_keys = (
        clustered.join(min_keys, "key", "left_anti")
        .select("key")
        .orderBy("key")
        .limit(num_empty)
    )
    is_reassigned = key.isin([row.key for row in reassigned_keys.collect()])
    return labelled.withColumn(
        "label", F.when(is_reassigned, key).otherwise(F.col("label"))
    )


def cluster_records(
    records: DataFrame,
    count: int = DEFAULT_CLUSTER_COUNT,
    dimension: int = PASSAGE_DIMENSION,
) -> tuple[DataFrame, DataFrame]:
    """Return the records with ``cluster_no`` and ``distance`` to their centroid, and the centroids.

    Duplicate directions are clustered as one weighted point, and k-means is restarted if a cluster
    ends up empty. Clusters are numbered in order of their minimum ``record_id``.
    """
    direction = F.transform(
        unit(F.col("embedding")), lambda x: F.rint(x * 1e6).cast("int")
    )
    quantized = materialize(records.withColumn("direction", direction))
    labelled = materialize(_with_cluster_labels(quantized, count).drop("direction"))
    ordered_labels = (
        labelled.groupBy("label")
        .agg(F.min("record_id").alias("first_id"))
        .agg(collect_ordered("label", "first_id").alias("labels"))
        .select(F.posexplode("labels").alias("index", "label"))
    )
    centroids = materialize(
        compute_mean_embeddings(labelled, "label", dimension)
        .join(ordered_labels, "label")
        .select(
            "label",
            (F.col("index") + 1).alias("cluster_no"),
            "members",
            F.col("embedding").alias("centre"),
        )
    )
    distance = 1 - dot(unit(F.col("embedding")), F.col("axis"))
    unit_centroids = centroids.withColumn("axis", unit(F.col("centre")))
    # Safe to broadcast: there are at most ``count`` centroids.
    assignments = labelled.join(F.broadcast(unit_centroids), "label").select(
        *records.columns, "cluster_no", distance.alias("distance")
    )
    return assignments, centroids.drop("label")
