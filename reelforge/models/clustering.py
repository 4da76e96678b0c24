"""k-means over a vector column."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.operators.lineage import checkpoint


def fit_clusters(
    df: DataFrame, key: str, features: Column, k: int, iterations: int
) -> tuple[DataFrame, list[list[float]]]:
    """Return ``df`` with ``cluster_no`` added, and up to ``k`` centroids. ``key`` must be unique."""
    # Initial centroids are sampled by row position, so fix the partitioning and sort order to make
    # the result reproducible.
    ordered = checkpoint(df.repartition(key).sortWithinPartitions(key))
    if not ordered.count:
        return ordered.rows.withColumn("cluster_no", F.lit(0)), []
    points = ordered.rows.withColumn("features", features)
    # The default solver fails when there are fewer than k distinct points.
    k_means = KMeans(
        k=k, maxIter=iterations, predictionCol="cluster_no", solver="row", seed=0
    )
    model = k_means.fit(points)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return model.transform(points).drop("features"), centroids
