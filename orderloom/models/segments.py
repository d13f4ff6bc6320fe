"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from orderloom.functions.dates import Day, logical_date
from orderloom.functions.money import from_cents
from orderloom.models.clustering import repartition_deterministically, build_kmeans
from orderloom.models.store import ModelStore
from orderloom.operators.sales import revenue_cents

_RFM_COLUMNS = ("recency_days", "orders", "revenue")


def compute_customer_rfm(silver: DataFrame, as_of: Day) -> DataFrame:
    """Compute each customer's days since last order, order count and revenue, floored at 0."""
    recency = datediff(lit(logical_date(as_of)), F.max("order_date"))
    return (
        silver.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            greatest(recency, lit(0)).alias("recency_days"),
            count("*").alias("orders"),
            greatest(from_cents(revenue_cents()), lit(0.0)).alias("revenue"),
        )
    )


def train(
    customer_rfm: DataFrame, path: str, num_segments: int = 5, seed: int = 0
) -> None:
    """Fit k-means and save the centroids and scaling parameters to a new directory.

    Features are log-transformed and standardised so that an outlier, such as a marketplace
    account, does not get its own segment. Segments are numbered in ascending order of revenue.
    """
    feature_stats = customer_rfm.agg(
        *(struct(avg(log1p(name)), stddev_pop(log1p(name))) for name in _RFM_COLUMNS)
    ).first()
    scaling = {
        name: {"mean": mean or 0.0, "spread": stddev or 1.0}
        for name, (mean, stddev) in zip(_RFM_COLUMNS, feature_stats, strict=True)
    }
    centroids = [[0.0] * len(_RFM_COLUMNS)]
    if any(stddev for _, stddev in feature_stats):
        features = array_to_vector(array(*_standardise_features(scaling))).alias(
            "features"
        )
        training_data = repartition_deterministically(
            customer_rfm, "customer_id"
        ).select(features)
        model = build_kmeans(num_segments, seed).setTol(1e-2).fit(training_data)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroids.sort(key=lambda centroid: centroid[_RFM_COLUMNS.index("revenue")])
    ModelStore(customer_rfm.sparkSession, path).write_parameters(
        scaling=scaling, centres=centroids
    )


def assign_segments(customer_rfm: DataFrame, path: str) -> DataFrame:
    """Add ``segment`` from the nearest saved centroid, even for customers unseen in training."""
    model_params = ModelStore(customer_rfm.sparkSession, path).read_parameters()
    features = _standardise_features(model_params["scaling"])
    squared_distances = array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features, centroid, strict=True)
            )
            for centroid in model_params["centres"]
        )
    )
    nearest_index = array_position(squared_distances, array_min(squared_distances)) - 1
    return customer_rfm.withColumn("segment", nearest_index.cast("int"))


def _standardise_features(scaling: dict[str, dict[str, float]]) -> list[Column]:
    return [
        (log1p(name) - scaling[name]["mean"]) / scaling[name]["spread"]
        for name in _RFM_COLUMNS
    ]
