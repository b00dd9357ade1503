"""Cluster trees by file type distribution, so that similar trees can share scan and storage policies."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    sqrt,
    transform,
    zip_with,
)

from treeledger.functions.entries import is_file
from treeledger.sources.scratch import materialize


@dataclass(frozen=True)
class ClusteringResult:
    """Each tree's `file_count`, `cluster` and `distance` to its centroid, plus the centroids and their extensions.

    Each centroid in `means` holds one proportion per extension, followed by one for all other files.
    """

    trees: DataFrame
    extensions: list[str]
    means: list[list[float]]

    def means_table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as `(cluster, extension, share)`, where a null extension represents all other files."""
        centroids = spark.range(0, 1, 1, 1).select(
            posexplode(_centroids_literal(self.means)).alias("cluster", "mean")
        )
        shares = centroids.select("cluster", posexplode("mean").alias("slot", "share"))
        extension = get(lit(self.extensions).cast("array<string>"), "slot")
        return shares.select("cluster", extension.alias("extension"), "share")


def cluster_trees(
    entries: DataFrame,
    num_clusters: int = 5,
    top_extensions: int = 20,
    tolerance: float = 0.01,
) -> ClusteringResult:
    """Run k-means on each tree's proportions of the most frequent extensions.

    Stops when the fraction of trees that would be reassigned is at most `tolerance`. Each tree is initially assigned
    by its most common top-ranked extension, so the result is deterministic and never worse than that assignment.
    MLlib's KMeans does not support custom initialization from Python.
    """
    counts = materialize(entries.filter(is_file()).groupBy("tree_id", "ext1").count())
    extension_totals = (
        counts.filter("ext1 IS NOT NULL")
        .groupBy("ext1")
        .agg(F.sum("count").alias("files"))
    )
    extensions = [
        row.ext1
        for row in extension_totals.orderBy(desc("files"), "ext1").take(top_extensions)
    ]
    profiles = materialize(_build_profiles(counts, extensions))

    top_shares = F.slice("profile", 1, max(1, min(num_clusters, len(extensions))))
    assignment = (array_position(top_shares, array_max(top_shares)) - 1).cast("int")
    labels, centroids, _ = _compute_centroids(
        profiles, assignment, assignment, len(extensions) + 1
    )
    while True:
        # Renumber the clusters to skip any that are empty.
        assignment = (
            array_position(lit(labels).cast("array<int>"), assignment) - 1
        ).cast("int")
        distances = _centroid_distances(centroids)
        nearest_cluster = (array_position(distances, array_min(distances)) - 1).cast(
            "int"
        )
        labels, next_centroids, reassigned_fraction = _compute_centroids(
            profiles, nearest_cluster, assignment, len(extensions) + 1
        )
        if reassigned_fraction <= tolerance:
            break
        assignment = nearest_cluster
        centroids = next_centroids
    trees = profiles.withColumns(
        {"cluster": assignment, "distance": distances[assignment]}
    ).drop("profile")
    return ClusteringResult(trees, extensions, centroids)


def _build_profiles(counts: DataFrame, extensions: list[str]) -> DataFrame:
    extension_index = coalesce(
        array_position(lit(extensions).cast("array<string>"), col("ext1")), lit(0)
    )
    share_exprs = ", ".join(
        f"sum(if(place = {i}, count, 0)) / sum(count)"
        for i in [*range(1, len(extensions) + 1), 0]
    )
    indexed_counts = counts.withColumn("place", extension_index)
    return indexed_counts.groupBy("tree_id").agg(
        F.sum("count").alias("file_count"), expr(f"array({share_exprs}) AS profile")
    )


def _centroids_literal(centroids: list[list[float]]) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")


def _centroid_distances(centroids: list[list[float]]) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(_centroids_literal(centroids), euclidean_distance)


def _compute_centroids(
    profiles: DataFrame,
    assignment: Column,
    previous_assignment: Column,
    num_features: int,
) -> tuple[list, list, float]:
    """Return non-empty cluster labels, centroids and the fraction of trees reassigned. Collects one row per cluster."""
    centroid = expr(
        f"array({', '.join(f'avg(profile[{i}])' for i in range(num_features))}) AS mean"
    )
    assigned = profiles.select(
        "profile", assignment.alias("label"), previous_assignment.alias("before")
    )
    cluster_stats = assigned.groupBy("label").agg(
        centroid, expr("count(*) AS trees"), expr("count_if(label != before) AS moved")
    )
    rows = sorted(cluster_stats.collect())
    reassigned_fraction = sum(row.moved for row in rows) / max(
        1, sum(row.trees for row in rows)
    )
    return [row.label for row in rows], [row.mean for row in rows], reassigned_fraction
