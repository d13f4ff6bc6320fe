"""Queries that train models on exported order history. Predictive models hold out the last week."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from orderloom.models import anomalies, baskets, cancellation, demand, segments
from orderloom.models.price_bands import price_bands
from orderloom.models.recommendations import recommend_products
from orderloom.operators.sales import is_cancelled
from orderloom.queries.workspace import LAST_MERGED_DS
from orderloom.scratch import cut_lineage, scratch_path
from orderloom.sources.datasets import read_dataset

HOLDOUT_START_DS = LAST_MERGED_DS - timedelta(days=6)


def product_price_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute expected price ranges per product to detect mis-scaled prices that pass validation."""
    return price_bands(read_dataset(spark, sf_dir, "silver_orders"))


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products ordered by a customer on the same day."""
    return baskets.find_frequent_itemsets(read_dataset(spark, sf_dir, "silver_orders"))


def cancellation_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score cancellation risk for the holdout week using a model trained on earlier orders."""
    orders = read_dataset(spark, sf_dir, "silver_orders").filter(isnotnull("status"))
    model_path = scratch_path(spark, "cancellation-model")
    cancellation.train(orders.filter(col("order_date") < HOLDOUT_START_DS), model_path)
    scored = cancellation.score(
        orders.filter(col("order_date") >= HOLDOUT_START_DS), model_path
    )
    return scored.select(
        "order_id", "order_date", is_cancelled().alias("cancelled"), "risk"
    )


def product_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the holdout week's daily units per product from earlier weeks and add actuals."""
    silver = read_dataset(spark, sf_dir, "silver_orders")
    holdout = silver.filter(col("order_date") >= HOLDOUT_START_DS)
    return demand.with_actuals(demand.forecast_units(silver, HOLDOUT_START_DS), holdout)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer to one of five recency, frequency and monetary value (RFM) segments."""
    silver = read_dataset(spark, sf_dir, "silver_orders")
    rfm_features = cut_lineage(segments.compute_customer_rfm(silver, LAST_MERGED_DS))
    model_path = scratch_path(spark, "segment-model")
    segments.train(rfm_features, model_path)
    return segments.assign_segments(rfm_features, model_path)


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top five products for each customer to try next, using pre-holdout orders."""
    silver = read_dataset(spark, sf_dir, "silver_orders")
    return recommend_products(silver.filter(col("order_date") < HOLDOUT_START_DS))


def order_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each ingest date's valid orders by anomaly score, using a model trained on silver."""
    model_path = scratch_path(spark, "anomaly-model")
    anomalies.train(read_dataset(spark, sf_dir, "silver_orders"), model_path)
    return anomalies.score(read_dataset(spark, sf_dir, "bronze_orders"), model_path)
