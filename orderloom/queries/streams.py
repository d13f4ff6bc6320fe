"""Queries that run the streaming jobs until all exported data has been processed."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries.sql_parts import (
    CURRENT_ORDERS,
    IS_VALID,
    ITEMISED_BATCHES,
    LANDED_ORDERS,
    ORDER_COLUMNS,
    PRICED_COLUMNS,
)
from orderloom.queries.workspace import open_landing_zone
from orderloom.scratch import scratch_path
from orderloom.sources.datasets import stream_dataset
from orderloom.sources.landing import stream_lines
from orderloom.streaming.job import StreamJob
from orderloom.streaming.landing import BronzeIngestStream, ResendFilter
from orderloom.streaming.monitors import HourlyOrders, QualityMonitor
from orderloom.streaming.orders import SilverUpsertStream, LiveSales
from orderloom.streaming.routing import BatchRouter
from orderloom.streaming.unpaid import UnpaidOrders

Job = TypeVar("Job", bound=StreamJob)


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream each line of the landing files into bronze exactly once and return the table."""
    landing_root, _ = open_landing_zone(spark, sf_dir, keep_paths=True)
    ingest_job = BronzeIngestStream(spark, scratch_path(spark, "stream"))
    ingest_job.start(stream_lines(spark, landing_root)).awaitTermination()
    return ingest_job.read().drop("_ingested_at")


STREAM_BRONZE_INGEST_SQL = f"""
SELECT {ORDER_COLUMNS}, ingest_ds, file_path AS _source FROM ({LANDED_ORDERS})
"""


def stream_silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest version of each order into silver, handling out-of-order arrivals."""
    return (
        _run_available_now(SilverUpsertStream, spark, sf_dir)
        .silver.read()
        .drop("_ingested_at")
    )


STREAM_SILVER_UPSERT_SQL = f"SELECT {PRICED_COLUMNS}, ingest_ds FROM ({CURRENT_ORDERS})"


def stream_daily_product_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the product sales mart, retracting the earlier contribution of corrected orders."""
    return _run_available_now(LiveSales, spark, sf_dir).sales.read().drop("computed_at")


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the invalid row ratio per ingestion hour, alerting at the 5% quality threshold."""
    return _run_available_now(QualityMonitor, spark, sf_dir).hours.read()


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', _ingested_at))) AS window_start,
    count(*) AS landed_rows, count(*) FILTER (NOT {IS_VALID}) AS invalid_rows,
    invalid_rows / landed_rows AS invalid_ratio, invalid_rows * 20 >= landed_rows AS alert
FROM bronze_orders GROUP BY 1
"""


def stream_drop_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate identical order records within each ingestion date, keeping corrections."""
    return (
        _run_available_now(ResendFilter, spark, sf_dir).deliveries.read().drop("_batch")
    )


STREAM_DROP_RESENDS_SQL = (
    f"SELECT DISTINCT {ORDER_COLUMNS}, ingest_ds FROM bronze_orders"
)


def stream_hourly_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records, distinct orders and records over 24 hours late per event-time hour."""
    return (
        _run_available_now(HourlyOrders, spark, sf_dir).hours.read().drop("order_date")
    )


STREAM_HOURLY_ORDERS_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', order_ts))) AS window_start,
    count(*) AS deliveries, count(DISTINCT order_id) AS orders,
    count(*) FILTER (_ingested_at > order_ts + INTERVAL 24 HOURS) AS late_deliveries
FROM bronze_orders WHERE {IS_VALID} GROUP BY 1
"""


def stream_batch_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the itemised batches that remain loaded after all their records are processed."""
    router = _run_available_now(BatchRouter, spark, sf_dir, "itemised_transactions")
    return router.loaded.read().drop("needs_review", "ds", "id_range")


STREAM_BATCH_ROUTING_SQL = f"""
SELECT batch_id, record_count, total_amount, total_tax, total_with_tax, high_value_count, route
FROM ({ITEMISED_BATCHES}) WHERE NOT failed
"""


def stream_unpaid_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return new orders with no payment, shipment or cancellation ingested within three days."""
    return (
        _run_available_now(UnpaidOrders, spark, sf_dir).alerts.read().drop("filed_on")
    )


STREAM_UNPAID_ORDERS_SQL = f"""
SELECT order_id, min(_ingested_at) FILTER (status = 'NEW') AS opened_at,
    opened_at + INTERVAL 72 HOURS AS deadline,
    min(_ingested_at) FILTER (status IN ('PAID', 'SHIPPED', 'CANCELLED')) AS settled_at
FROM bronze_orders WHERE {IS_VALID} GROUP BY order_id
HAVING deadline < (SELECT max(_ingested_at) FROM bronze_orders)
    AND (settled_at IS NULL OR settled_at > deadline)
"""


def _run_available_now(
    job_type: type[Job],
    spark: SparkSession,
    sf_dir: str,
    dataset: str = "bronze_orders",
) -> Job:
    job = job_type(spark, scratch_path(spark, "stream"))
    job.start(stream_dataset(spark, sf_dir, dataset)).awaitTermination()
    return job
