"""Queries on order change history across daily merges."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import history
from orderloom.operators.orders import get_daily_versions
from orderloom.plans.history import extend_history, publish_changes
from orderloom.queries.sql_parts import (
    DAY_VERSIONS,
    EXACT_REVENUE,
    IS_VALID,
    ORDER_COLUMNS,
)
from orderloom.queries.workspace import open_warehouse
from orderloom.schemas import ORDER_CONTENT
from orderloom.sources.datasets import read_dataset

_VERSIONS = f"""
    SELECT *, lag(version) OVER (PARTITION BY order_id ORDER BY ingest_ds) AS previous
    FROM ({DAY_VERSIONS}) AS version"""

_CHANGED_FIELDS = "concat_ws(',', {})".format(
    ", ".join(
        f"if({name} IS DISTINCT FROM previous.{name}, '{name}', NULL)"
        for name in ORDER_CONTENT
    )
)

_ORDER_SNAPSHOTS = f"""
    SELECT as_of_ds, version.*
    FROM (SELECT DISTINCT ingest_ds AS as_of_ds FROM bronze_orders)
    JOIN ({DAY_VERSIONS}) AS version ON ingest_ds <= as_of_ds
    QUALIFY ingest_ds = max(ingest_ds) OVER (PARTITION BY as_of_ds, order_id)"""


def merge_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the change data feed, with one row per order in each daily merge."""
    warehouse = open_warehouse(spark, sf_dir, attach=["bronze"])
    publish_changes(warehouse, *warehouse.landed_dates())
    return warehouse.changes.read()


MERGE_CHANGE_FEED_SQL = f"""
SELECT order_id, ingest_ds,
    CASE WHEN previous IS NULL THEN 'insert' WHEN {_CHANGED_FIELDS} = '' THEN 'unchanged'
        ELSE 'update' END AS change_kind,
    if(previous IS NULL, '', {_CHANGED_FIELDS}) AS changed_fields,
    previous.order_date AS previous_order_date, order_date,
    coalesce(previous.order_date <> order_date, false) AS moved
FROM ({_VERSIONS})
"""


def order_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 order history: load the backlog in one batch, then the latest date."""
    warehouse = open_warehouse(spark, sf_dir, attach=["bronze"])
    days = warehouse.landed_dates()
    extend_history(warehouse, *days[:-1])
    extend_history(warehouse, *days[-1:])
    return warehouse.history.read()


ORDER_VERSION_HISTORY_SQL = f"""
SELECT {ORDER_COLUMNS}, row_number() OVER in_time::INT AS version_no, ingest_ds AS valid_from,
    lead(ingest_ds) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM ({_VERSIONS})
WHERE previous IS NULL OR {_CHANGED_FIELDS} <> ''
WINDOW in_time AS (PARTITION BY order_id ORDER BY ingest_ds)
"""


def order_book_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order counts, units and value by status as of each daily run."""
    return history.order_book_by_day(read_dataset(spark, sf_dir, "bronze_orders"))


ORDER_BOOK_BY_DAY_SQL = f"""
SELECT as_of_ds, status, count(*) AS orders, sum(quantity)::BIGINT AS units,
    sum(amount::DECIMAL(28, 2))::DOUBLE AS order_value
FROM ({_ORDER_SNAPSHOTS}) GROUP BY 1, 2
"""


def revenue_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how late orders and corrections in each daily run restated earlier dates' revenue."""
    return history.revenue_restatements(
        get_daily_versions(read_dataset(spark, sf_dir, "bronze_orders"))
    )


REVENUE_RESTATEMENTS_SQL = f"""
WITH revenues AS (
    SELECT as_of_ds, order_date, {EXACT_REVENUE} AS exact FROM ({_ORDER_SNAPSHOTS}) GROUP BY 1, 2),
runs AS (
    SELECT ingest_ds, lag(ingest_ds) OVER (ORDER BY ingest_ds) AS previous_ds
    FROM bronze_orders GROUP BY ingest_ds)
SELECT ingest_ds, order_date,
    sum(if(as_of_ds = ingest_ds, 0, exact))::DOUBLE AS revenue_before,
    sum(if(as_of_ds = ingest_ds, exact, 0))::DOUBLE AS revenue_after,
    sum(if(as_of_ds = ingest_ds, exact, -exact))::DOUBLE AS revenue_change
FROM runs JOIN revenues ON as_of_ds IN (ingest_ds, previous_ds) AND order_date < ingest_ds
GROUP BY 1, 2 HAVING revenue_change <> 0
"""


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize order status transitions between merges to help detect stale redeliveries."""
    return history.status_transitions(
        get_daily_versions(read_dataset(spark, sf_dir, "bronze_orders"))
    )


STATUS_TRANSITIONS_SQL = f"""
SELECT previous.status AS from_status, status AS to_status, count(*) AS transitions,
    count(DISTINCT order_id) AS orders, avg(ingest_ds - previous.ingest_ds) AS mean_days
FROM ({_VERSIONS}) WHERE previous IS NOT NULL GROUP BY 1, 2
"""


def replay_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the corrections and revenue that replaying each ingest date alone would revert."""
    return history.replay_impact(
        get_daily_versions(read_dataset(spark, sf_dir, "bronze_orders"))
    )


REPLAY_IMPACT_SQL = f"""
WITH versions AS (
    SELECT ingest_ds, order_id, order_date, ({ORDER_COLUMNS}) AS fields,
        if(status <> 'CANCELLED', amount::DECIMAL(28, 2), 0) AS earned
    FROM ({DAY_VERSIONS})),
latest AS (FROM versions QUALIFY ingest_ds = max(ingest_ds) OVER (PARTITION BY order_id))
SELECT versions.ingest_ds, count(*) AS orders,
    count(*) FILTER (versions.fields IS DISTINCT FROM latest.fields) AS reverted_orders,
    count(*) FILTER (versions.order_date <> latest.order_date) AS moved_orders,
    sum(versions.earned - latest.earned)::DOUBLE AS revenue_change
FROM versions JOIN latest USING (order_id) GROUP BY 1
"""


def order_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order's first-seen, paid, shipped and cancelled timestamps and hours to ship."""
    return history.order_milestones(read_dataset(spark, sf_dir, "bronze_orders"))


ORDER_MILESTONES_SQL = f"""
SELECT order_id, min(_ingested_at) AS first_seen_at,
    min(_ingested_at) FILTER (status = 'PAID') AS paid_at,
    min(_ingested_at) FILTER (status = 'SHIPPED') AS shipped_at,
    min(_ingested_at) FILTER (status = 'CANCELLED') AS cancelled_at,
    CASE WHEN shipped_at >= paid_at THEN (epoch_us(shipped_at) - epoch_us(paid_at)) / 3.6e9 END
        AS hours_to_ship
FROM bronze_orders WHERE {IS_VALID} GROUP BY order_id
"""
