"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import sampling, sketches
from orderloom.scratch import scratch_path
from orderloom.sources.datasets import read_dataset


def approx_distinct_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customers per day, week and overall; daily mart counts are non-additive."""
    return sketches.estimate_distinct_customers(
        read_dataset(spark, sf_dir, "silver_orders")
    )


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of order value per product; the mart only gives a mean."""
    return sketches.order_value_quantiles(read_dataset(spark, sf_dir, "silver_orders"))


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters among the feed's order, customer and product IDs, e.g. from retry loops."""
    return sketches.find_heavy_hitters(read_dataset(spark, sf_dir, "bronze_orders"))


HEAVY_KEYS_SQL = """
WITH cells AS (
    SELECT unnest(['order_id', 'customer_id', 'product_id']) AS column_name,
        unnest([order_id, customer_id::VARCHAR, product_id::VARCHAR]) AS key_value
    FROM bronze_orders)
SELECT column_name, key_value, count(*) AS estimated_rows
FROM cells WHERE key_value IS NOT NULL
GROUP BY 1, 2 HAVING count(*) * 500 >= (SELECT count(*) FROM bronze_orders)
"""


def approx_known_order_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check which bronze order IDs may exist in silver, using only a persisted Bloom filter."""
    path = scratch_path(spark, "known-orders")
    silver = read_dataset(spark, sf_dir, "silver_orders")
    sketches.build_bloom_filter(silver, "order_id").write.parquet(path)
    bronze = read_dataset(spark, sf_dir, "bronze_orders")
    return sketches.probe_bloom_filter(bronze, "order_id", spark.read.parquet(path))


def audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 valid and 100 invalid rows per day for manual review."""
    return sampling.audit_sample(read_dataset(spark, sf_dir, "bronze_orders"))
