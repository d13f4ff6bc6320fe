"""Data quality reports for the order feed and the current-state silver table."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import diagnostics, duplicates, profiling
from orderloom.queries.sql_parts import (
    DAY_VERSIONS,
    EXACT_REVENUE,
    IS_VALID,
    ORDER_DATE,
    latest_valid_sql,
)
from orderloom.schemas import ORDER_FIELDS
from orderloom.sources.datasets import read_dataset

_IS_KNOWN = f"""(
    EXISTS (SELECT 1 FROM silver_orders WHERE order_id = this.order_id)
    OR EXISTS (SELECT 1 FROM bronze_orders
               WHERE order_id = this.order_id AND ingest_ds < this.ingest_ds AND {IS_VALID}))"""


def run_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows quarantined, superseded, inserted and updated by each daily run."""
    return diagnostics.run_counts(*_read_bronze_and_silver(spark, sf_dir))


RUN_COUNTS_SQL = f"""
WITH landed AS (
    SELECT ingest_ds, count(*) AS landed_rows, count(*) FILTER (NOT {IS_VALID}) AS quarantined_rows
    FROM bronze_orders GROUP BY ingest_ds),
versions AS (SELECT *, {_IS_KNOWN} AS known FROM ({DAY_VERSIONS}) AS this)
SELECT ingest_ds, landed_rows, quarantined_rows,
    landed_rows - quarantined_rows - count(order_id) AS superseded_rows,
    count(*) FILTER (NOT known) AS inserted_orders,
    count(*) FILTER (known) AS updated_orders,
    count(DISTINCT order_date) AS dates_touched
FROM landed LEFT JOIN versions USING (ingest_ds)
GROUP BY 1, 2, 3
"""


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile arrival lag per ingest date, separating late-arriving new orders from corrections."""
    return diagnostics.late_arrival_profile(*_read_bronze_and_silver(spark, sf_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH lags AS (
    SELECT ingest_ds, (ingest_ds - {ORDER_DATE})::INT AS lag_days, {_IS_KNOWN} AS known,
        cume_dist() OVER (PARTITION BY ingest_ds ORDER BY lag_days) AS share
    FROM bronze_orders AS this WHERE {IS_VALID})
SELECT ingest_ds, lag_days, count(*) AS row_count,
    count(*) FILTER (NOT known) AS new_order_rows,
    count(*) FILTER (known) AS correction_rows,
    max(share) AS cumulative_share
FROM lags GROUP BY 1, 2
"""


def validation_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report validation failure rates by ingest date, load and rule."""
    return diagnostics.validation_rule_report(
        read_dataset(spark, sf_dir, "bronze_orders")
    )


VALIDATION_RULE_REPORT_SQL = """
WITH judged AS (
    SELECT ingest_ds, _source, list_distinct([
        if(order_id IS NOT NULL, NULL, 'order_id'),
        if(customer_id IS NOT NULL, NULL, 'customer_id'),
        if(order_ts IS NOT NULL, NULL, 'order_ts'),
        if(quantity > 0, NULL, 'quantity'),
        if(isfinite(unit_price) AND unit_price >= 0, NULL, 'unit_price')]) AS broken,
        unnest(['order_id', 'customer_id', 'order_ts', 'quantity', 'unit_price']) AS rule_name
    FROM bronze_orders)
SELECT ingest_ds, _source, rule_name, count(*) AS checked_rows,
    count(*) FILTER (list_contains(broken, rule_name)) AS failed_rows,
    count(*) FILTER (broken = [rule_name]) AS sole_failures,
    failed_rows / checked_rows AS failure_rate
FROM judged GROUP BY 1, 2, 3
"""


def load_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute current orders and revenue to each load, to assess the impact of a bad load."""
    return diagnostics.load_contributions(read_dataset(spark, sf_dir, "bronze_orders"))


LOAD_CONTRIBUTIONS_SQL = f"""
WITH deliveries AS (
    SELECT * EXCLUDE (_source), max(_source) AS _source FROM bronze_orders GROUP BY ALL),
spread AS (
    SELECT order_id, count(DISTINCT (ingest_ds, _source)) AS loads
    FROM bronze_orders WHERE {IS_VALID} GROUP BY 1),
loads AS (SELECT ingest_ds, _source, count(*) AS landed_rows FROM bronze_orders GROUP BY ALL)
SELECT ingest_ds, _source, landed_rows, count(order_id) AS current_orders,
    count(*) FILTER (spread.loads = 1) AS sole_orders, {EXACT_REVENUE}::DOUBLE AS revenue
FROM loads
LEFT JOIN ({latest_valid_sql("deliveries", "order_id")}) USING (ingest_ds, _source)
LEFT JOIN spread USING (order_id)
GROUP BY 1, 2, 3
"""


def quarantine_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify quarantined orders as recovered, stale (older version) or lost (never accepted)."""
    return diagnostics.quarantine_recovery(*_read_bronze_and_silver(spark, sf_dir))


QUARANTINE_RECOVERY_SQL = f"""
WITH accepted AS (SELECT order_id, ingest_ds FROM bronze_orders WHERE {IS_VALID}),
rejected AS (
    SELECT order_id, count(*) AS rejected_rows, max(ingest_ds) AS last_rejected_ds
    FROM bronze_orders WHERE order_id IS NOT NULL AND NOT {IS_VALID} GROUP BY order_id),
followed AS (
    SELECT *, (SELECT min(ingest_ds) FROM accepted
               WHERE order_id = rejected.order_id AND ingest_ds >= last_rejected_ds) AS recovered_ds
    FROM rejected)
SELECT *, CASE
    WHEN recovered_ds IS NOT NULL THEN 'recovered'
    WHEN order_id IN (SELECT order_id FROM accepted UNION SELECT order_id FROM silver_orders)
        THEN 'stale'
    ELSE 'lost' END AS outcome
FROM followed
"""


def silver_failing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silver rows that fail quality checks or have incorrect derived columns."""
    return diagnostics.silver_failing_rows(read_dataset(spark, sf_dir, "silver_orders"))


SILVER_FAILING_ROWS_SQL = f"""
SELECT unnest(list_distinct([
    if(order_id IS NOT NULL AND copies > 1, 'repeated_id', NULL),
    if(order_id IS NULL OR customer_id IS NULL, 'null_key', NULL),
    if(amount < 0, 'negative_amount', NULL),
    if(isfinite(amount) AND isfinite(unit_price) AND abs(amount - quantity * unit_price) > 0.006,
       'wrong_amount', NULL),
    if({ORDER_DATE} <> order_date, 'wrong_date', NULL)])) AS problem,
    order_id, customer_id, quantity, unit_price, amount, order_ts, order_date
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM silver_orders)
"""


def duplicate_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report same-day duplicate orders and whether ingest time identifies the latest version."""
    return duplicates.duplicate_deliveries(read_dataset(spark, sf_dir, "bronze_orders"))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH deliveries AS (
    SELECT *, (customer_id, product_id, quantity, unit_price, status, order_ts) AS content,
        max(_ingested_at) OVER (PARTITION BY ingest_ds, order_id) AS last_load
    FROM bronze_orders WHERE order_id IS NOT NULL)
SELECT ingest_ds, order_id, count(*) AS deliveries,
    count(DISTINCT content) AS distinct_contents,
    count(DISTINCT _ingested_at) AS loads,
    count(DISTINCT content) FILTER (_ingested_at = last_load) > 1 AS ambiguous
FROM deliveries GROUP BY 1, 2 HAVING count(*) > 1
"""


def double_submitted_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find purchases submitted under multiple order IDs, which key-based deduplication misses."""
    return duplicates.double_submitted_orders(
        read_dataset(spark, sf_dir, "silver_orders")
    )


DOUBLE_SUBMITTED_ORDERS_SQL = """
WITH paused AS (
    SELECT *, epoch_us(order_ts) - lag(epoch_us(order_ts)) OVER (
        PARTITION BY customer_id, product_id, quantity, unit_price ORDER BY order_ts) AS pause
    FROM silver_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
        AND quantity IS NOT NULL AND order_ts IS NOT NULL AND isfinite(unit_price)),
bursts AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (
        PARTITION BY customer_id, product_id, quantity, unit_price ORDER BY order_ts) AS burst
    FROM paused)
SELECT customer_id, product_id, quantity, unit_price,
    min(order_ts) AS first_ts, max(order_ts) AS last_ts, count(DISTINCT order_id) AS order_count,
    first(order_id ORDER BY order_ts, order_id) AS first_order_id
FROM bursts GROUP BY 1, 2, 3, 4, burst HAVING order_count > 1
"""


def order_id_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in each day's order ID sequence to detect rows lost before ingestion."""
    return duplicates.order_id_gaps(*_read_bronze_and_silver(spark, sf_dir))


ORDER_ID_GAPS_SQL = """
WITH numbers AS (
    SELECT DISTINCT order_id[:8] AS id_day, TRY_CAST(order_id[10:] AS BIGINT) AS number
    FROM (SELECT order_id FROM bronze_orders UNION SELECT order_id FROM silver_orders)
    WHERE regexp_full_match(order_id, '[0-9]{8}-[0-9]{1,18}'))
SELECT id_day, lag(number, 1, -1) OVER (PARTITION BY id_day ORDER BY number) + 1 AS gap_start,
    number - 1 AS gap_end, number - gap_start AS missing_count
FROM numbers QUALIFY missing_count > 0
"""


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile null count, cardinality and top-value frequency per order column and ingest date."""
    return profiling.column_profile(read_dataset(spark, sf_dir, "bronze_orders"))


BRONZE_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT ingest_ds, '{name}' AS column_name, sum(n)::BIGINT AS row_count,
        sum(if({name} IS NULL, n, 0))::BIGINT AS null_count, count({name}) AS distinct_count,
        max(if({name} IS NULL, 0, n)) AS top_count
    FROM (SELECT ingest_ds, {name}, count(*) AS n FROM bronze_orders GROUP BY 1, 2)
    GROUP BY ingest_ds
    """ for name in ORDER_FIELDS)


def feed_mix_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure daily distribution drift in product, status and quantity, which validation misses."""
    return profiling.distribution_drift(read_dataset(spark, sf_dir, "bronze_orders"))


FEED_MIX_DRIFT_SQL = """
WITH days AS (
    SELECT ingest_ds AS ds, count(*) AS n,
        lag(ingest_ds) OVER (ORDER BY ingest_ds) AS previous_ds,
        lag(count(*)) OVER (ORDER BY ingest_ds) AS previous_n
    FROM bronze_orders GROUP BY ingest_ds),
cells AS (
    SELECT ingest_ds, unnest(['product_id', 'status', 'quantity']) AS column_name,
        unnest([product_id::VARCHAR, status, quantity::VARCHAR]) AS cell
    FROM bronze_orders),
shares AS (
    SELECT ds, column_name, previous_ds,
        count(*) FILTER (ingest_ds = ds) / n AS share,
        count(*) FILTER (ingest_ds = previous_ds) / previous_n AS previous_share
    FROM days JOIN cells ON ingest_ds IN (ds, previous_ds)
    WHERE previous_ds IS NOT NULL
    GROUP BY ds, column_name, previous_ds, n, previous_n, cell)
SELECT ds AS ingest_ds, column_name, previous_ds, sum(abs(share - previous_share)) / 2 AS distance,
    count(*) FILTER (previous_share = 0) AS new_values,
    count(*) FILTER (share = 0) AS vanished_values
FROM shares GROUP BY 1, 2, 3
"""


def _read_bronze_and_silver(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    bronze = read_dataset(spark, sf_dir, "bronze_orders")
    return bronze, read_dataset(spark, sf_dir, "silver_orders")
