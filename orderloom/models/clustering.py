"""Reproducible k-means helpers for the customer clustering models."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

_ROWS_PER_TASK = 200_000
_MIN_TASKS = 8


def build_kmeans(num_clusters: int, seed: int) -> KMeans:
    """Build a k-means estimator that handles inputs with fewer distinct points than clusters.

    Forces the row solver because the block solver, which Spark may otherwise pick, fails on them.
    """
    return KMeans(k=num_clusters, seed=seed, solver="row")


def repartition_deterministically(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition and sort by a unique key so that seeded sampling depends only on the data."""
    num_partitions = max(df.count() // _ROWS_PER_TASK, _MIN_TASKS)
    return df.repartition(num_partitions, unique_key).sortWithinPartitions(unique_key)
