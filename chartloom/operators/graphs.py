"""Reachability and connected components using a logarithmic number of join iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.skew import salted_join, salts, with_salt
from chartloom.sources.scratch import materialize


def compute_transitive_closure(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every reachable ``source``-``target`` pair with its minimum ``depth``.

    ``nodes`` has the column ``node``; ``edges`` whose target is not in it are ignored. Every node
    reaches itself at depth 0. Each iteration extends the longest paths so far by all known paths,
    doubling the depth covered. Cycles terminate because only shortest paths are kept.
    """

    def keep_shortest(paths: DataFrame) -> DataFrame:
        return materialize(
            paths.groupBy("source", "target").agg(F.min("depth").alias("depth"))
        )

    self_paths = nodes.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0).alias("depth"),
    )
    direct_paths = edges.join(self_paths, "target", "left_semi").withColumn(
        "depth", F.lit(1)
    )
    closure = keep_shortest(self_paths.unionByName(direct_paths))
    max_depth = 1
    while not (frontier := closure.filter(F.col("depth") == max_depth)).isEmpty():
        suffixes = closure.withColumnRenamed("source", "via")
        extended = frontier.select("source", F.col("target").alias("via")).join(
            suffixes, "via"
        )
        closure = keep_shortest(
            closure.union(
                extended.select("source", "target", F.col("depth") + max_depth)
            )
        )
        max_depth *= 2
    return closure


def _canonicalize_edges(first: str, second: str, edges: DataFrame) -> DataFrame:
    """Return distinct edges from the larger ``node`` to the smaller ``root``, without self-loops."""
    endpoints = F.greatest(first, second).alias("node"), F.least(first, second).alias(
        "root"
    )
    return edges.filter(F.col(first) != F.col(second)).select(*endpoints).distinct()


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum root, root count and incoming-edge salts of each ``node`` with a root."""
    outgoing = edges.select("node", "root")
    incoming = edges.select(F.col("root").alias("node"), "salt")
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("root").alias("least"), F.count("root").alias("roots"), salts())
        .filter(F.col("roots") > 0)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``source``-``target`` edges to its component's minimum (``root``).

    Roots have no row. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Neighbourhoods are only ever reduced
    to their minimum and the joins are salted, so high-degree nodes do not cause task skew.
    """
    current_edges = materialize(_canonicalize_edges("source", "target", edges))
    while True:
        salted = with_salt(current_edges, "node")
        # Converged to stars once no node has multiple roots, or both a root and an incoming edge.
        is_unconverged = (F.col("roots") > 1) | (F.size("salts") > 0)
        active_nodes = _aggregate_neighbourhoods(salted).filter(is_unconverged)
        if active_nodes.isEmpty():
            return current_edges
        large_star = salted_join(
            salted, active_nodes.withColumnRenamed("node", "root"), ["root"], "left"
        )
        large_star = with_salt(large_star, "root").select(
            "node", "salt", F.coalesce("least", "root").alias("root")
        )
        min_roots = large_star.groupBy("node").agg(
            F.min("root").alias("least"), salts()
        )
        member = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        small_star = salted_join(large_star, min_roots, ["node"]).withColumn(
            "member", member
        )
        current_edges = materialize(_canonicalize_edges("member", "least", small_star))
