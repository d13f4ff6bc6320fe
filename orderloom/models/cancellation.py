"""Predict the probability that an order is cancelled.

A logistic regression combines order size and time of day with the historical cancellation rates of
the customer and product. The rates come from lookup tables, so the model itself has only a few
parameters regardless of the number of customers.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    log,
    log1p,
    rint,
    when,
    zeroifnull,
)

from orderloom.functions.dates import hour_of_day
from orderloom.functions.money import is_finite
from orderloom.models.store import ModelStore
from orderloom.operators.sales import is_cancelled
from orderloom.operators.skew import detect_hot_keys, lookup
from orderloom.scratch import cut_lineage

# Pseudo-counts for smoothing each key's cancellation rate towards the overall rate.
_PRIOR_ORDERS = {"customer_id": 10, "product_id": 30}
_NIGHT_END_HOUR = 6
_GRID_STEP = 0.1


def train(orders: DataFrame, path: str) -> None:
    """Train on orders with a non-null status, and save the model to a new folder."""
    store = ModelStore(orders.sparkSession, path)
    labelled = orders.filter(isnotnull("status")).withColumn(
        "label", is_cancelled().cast("int")
    )
    num_orders, num_cancelled = labelled.agg(
        count("*"), count_if(is_cancelled())
    ).first()
    overall_rate = (num_cancelled + 0.5) / (num_orders + 1)

    for key in _PRIOR_ORDERS:
        counts = labelled.groupBy(key).agg(
            count("*").alias(f"{key}_orders"), F.sum("label").alias(f"{key}_cancelled")
        )
        store.write_table(key, counts)

    # Exclude each order from its own rates (leave-one-out) to prevent target leakage.
    features = _build_features(overall_rate, own_orders=1, own_cancelled=col("label"))
    weights = [0.0] * len(features)
    intercept = math.log(overall_rate / (1 - overall_rate))
    if 0 < num_cancelled < num_orders:
        examples = _count_by_feature_bins(
            _with_historical_counts(labelled, store), features
        )
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            examples
        )
        weights = model.coefficients.toArray().tolist()
        intercept = model.intercept
    store.write_parameters(
        overall_rate=overall_rate,
        intercept=intercept,
        weights=dict(zip(features, weights, strict=True)),
    )


def score(orders: DataFrame, path: str) -> DataFrame:
    """Add a non-null ``risk`` column using the saved model. Order status is ignored."""
    store = ModelStore(orders.sparkSession, path)
    model = store.read_parameters()
    features = _build_features(model["overall_rate"])
    log_odds = sum(features[name] * weight for name, weight in model["weights"].items())
    risk = 1 / (1 + exp(-log_odds - model["intercept"]))
    return _with_historical_counts(orders, store).select(
        *orders.columns, risk.alias("risk")
    )


def _count_by_feature_bins(orders: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Discretize the features into narrow bins and count orders per label and bin combination.

    Training then iterates over a bounded number of weighted rows and scans the orders only once.
    """
    bins = [
        (rint(x / _GRID_STEP) * _GRID_STEP).alias(name) for name, x in features.items()
    ]
    counts = cut_lineage(orders.groupBy("label", *bins).count())
    return counts.select(
        "label", "count", array_to_vector(array(*features)).alias("features")
    )


def _with_historical_counts(orders: DataFrame, store: ModelStore) -> DataFrame:
    """Join the saved counts. The customer join avoids shuffling hot keys (marketplace accounts)."""
    join_keys = ["customer_id"]
    hot_keys = detect_hot_keys(orders, join_keys)
    orders = lookup(
        orders, store.read_table("customer_id"), join_keys, "left", hot=hot_keys
    )
    return lookup(orders, store.read_table("product_id"), ["product_id"], "left")


def _build_features(
    overall_rate: float, own_orders: int = 0, own_cancelled: Column | int = 0
) -> dict[str, Column]:
    def smoothed_log_odds(key: str) -> Column:
        prior = _PRIOR_ORDERS[key]
        cancelled = (
            zeroifnull(col(f"{key}_cancelled") - own_cancelled) + prior * overall_rate
        )
        total = zeroifnull(col(f"{key}_orders") - own_orders) + prior
        return log(cancelled / (total - cancelled))

    def safe_log1p(name: str) -> Column:
        return when(is_finite(name) & (col(name) > 0), log1p(name)).otherwise(0.0)

    return {
        "customer_odds": smoothed_log_odds("customer_id"),
        "product_odds": smoothed_log_odds("product_id"),
        "amount": safe_log1p("amount"),
        "quantity": safe_log1p("quantity"),
        "at_night": when(hour_of_day("order_ts") < _NIGHT_END_HOUR, 1.0).otherwise(0.0),
    }
