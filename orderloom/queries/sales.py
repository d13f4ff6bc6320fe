"""Sales metrics and reports."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import Day
from orderloom.operators import sales, sales_reports
from orderloom.operators.orders import current_orders
from orderloom.queries.sql_parts import (
    CURRENT_ORDERS,
    EXACT_REVENUE,
    SALES_MEASURES,
    product_sales_sql,
)
from orderloom.queries.workspace import LAST_MERGED_DS
from orderloom.sources.datasets import read_dataset

_IS_CHANGED = f"updated_at >= TIMESTAMPTZ '{LAST_MERGED_DS} 00:00:00+00'"


def daily_product_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily sales per product from the latest valid version of each bronze order."""
    return sales.daily_product_sales(
        current_orders(read_dataset(spark, sf_dir, "bronze_orders"))
    )


DAILY_PRODUCT_SALES_SQL = product_sales_sql(f"({CURRENT_ORDERS})")


def changed_since(
    spark: SparkSession, sf_dir: str, ds: Day = LAST_MERGED_DS
) -> DataFrame:
    """Incrementally extract the silver rows updated since the start of logical date ``ds``."""
    return sales.changed_since(read_dataset(spark, sf_dir, "silver_orders"), ds)


CHANGED_SINCE_SQL = f"SELECT * FROM silver_orders WHERE {_IS_CHANGED}"


def rows_in_partitions(
    spark: SparkSession, sf_dir: str, ds: Day = LAST_MERGED_DS
) -> DataFrame:
    """Return the input of a refresh: all silver rows for order dates changed since ``ds``."""
    silver_df = read_dataset(spark, sf_dir, "silver_orders")
    return sales.filter_by_order_dates(
        silver_df, sales.get_changed_dates(silver_df, ds)
    )


ROWS_IN_PARTITIONS_SQL = f"""
SELECT * FROM silver_orders WHERE order_date IN (SELECT order_date FROM ({CHANGED_SINCE_SQL}))
"""


def touched_partitions(
    spark: SparkSession, sf_dir: str, ds: Day = LAST_MERGED_DS
) -> DataFrame:
    """Return the order dates changed since ``ds`` and the number of rows a refresh must read."""
    return sales.touched_partitions(read_dataset(spark, sf_dir, "silver_orders"), ds)


TOUCHED_PARTITIONS_SQL = f"""
SELECT order_date, count(*) FILTER ({_IS_CHANGED}) AS changed_rows, count(*) AS rows_to_read,
    max(updated_at) AS last_updated_at
FROM silver_orders GROUP BY order_date HAVING changed_rows > 0
"""


def sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the five sales measures by week, month and all time, per product and in total."""
    return sales_reports.sales_rollup(read_dataset(spark, sf_dir, "silver_orders"))


SALES_ROLLUP_SQL = f"""
WITH periods AS (
    SELECT 'week' AS grain, date_trunc('week', order_date)::DATE AS period_start, *
    FROM silver_orders
    UNION ALL SELECT 'month', date_trunc('month', order_date)::DATE, * FROM silver_orders
    UNION ALL SELECT 'all', NULL, * FROM silver_orders)
SELECT grain, period_start, false AS all_products, product_id, {SALES_MEASURES}
FROM periods GROUP BY grain, period_start, product_id
UNION ALL
SELECT grain, period_start, true, NULL, {SALES_MEASURES} FROM periods GROUP BY grain, period_start
"""


def top_products_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten products by revenue, with their share of the daily total."""
    return sales_reports.top_products_by_day(
        read_dataset(spark, sf_dir, "silver_orders")
    )


_DAILY_REVENUE = f"""
    SELECT order_date, product_id, count(*) AS orders, {EXACT_REVENUE} AS exact
    FROM silver_orders GROUP BY order_date, product_id"""

TOP_PRODUCTS_BY_DAY_SQL = f"""
SELECT order_date,
    row_number() OVER (PARTITION BY order_date ORDER BY exact DESC, product_id)::INT AS sales_rank,
    product_id, orders, exact::DOUBLE AS revenue, exact / nullif(day_total, 0) AS revenue_share
FROM (SELECT *, sum(exact) OVER (PARTITION BY order_date) AS day_total FROM ({_DAILY_REVENUE}))
WHERE product_id IS NOT NULL
QUALIFY sales_rank <= 10
"""


def product_rolling_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's rolling seven-day revenue and growth over the previous seven days."""
    return sales_reports.product_rolling_revenue(
        read_dataset(spark, sf_dir, "silver_orders")
    )


PRODUCT_ROLLING_REVENUE_SQL = f"""
WITH daily AS ({_DAILY_REVENUE})
SELECT today.order_date, today.product_id, today.exact::DOUBLE AS revenue,
    sum(if(today.order_date - past.order_date < 7, past.exact, 0))::DOUBLE AS revenue_7d,
    sum(if(today.order_date - past.order_date < 7, 0, past.exact))::DOUBLE AS previous_7d,
    CASE WHEN previous_7d > 0 THEN (revenue_7d - previous_7d) / previous_7d END AS growth
FROM daily AS today JOIN daily AS past
    ON today.product_id IS NOT DISTINCT FROM past.product_id
    AND today.order_date - past.order_date BETWEEN 0 AND 13
GROUP BY today.order_date, today.product_id, today.exact
"""


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by the week of the first order."""
    return sales_reports.customer_cohort_retention(
        read_dataset(spark, sf_dir, "silver_orders")
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH weeks AS (
    SELECT customer_id, date_trunc('week', order_date)::DATE AS week
    FROM silver_orders WHERE customer_id IS NOT NULL AND status <> 'CANCELLED'),
cohorts AS (
    SELECT customer_id, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY customer_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM weeks JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 3
"""
