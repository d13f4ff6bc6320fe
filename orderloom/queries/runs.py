"""End-to-end daily pipeline runs, standalone or on catalog tables, and recovery workflows."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnull, struct, when, zeroifnull

from orderloom.functions.dates import nightly_clock
from orderloom.functions.validation import is_valid
from orderloom.plans.clean import clean_orders
from orderloom.plans.daily import backfill, run_day
from orderloom.plans.gate import QualityGateError, enforce_quality
from orderloom.plans.marts import refresh_sales
from orderloom.plans.withdrawal import withdraw
from orderloom.queries.sql_parts import (
    CURRENT_ORDERS,
    IS_VALID,
    LANDED_ORDERS,
    MERGED_SILVER,
    ORDER_COLUMNS,
    latest_valid_sql,
    product_sales_sql,
)
from orderloom.queries.workspace import (
    LAST_MERGED_DS,
    open_landing_zone,
    open_warehouse,
)
from orderloom.schemas import BOOLEAN, DATE, LONG, ORDER_CONTENT, build_schema
from orderloom.scratch import cut_lineage
from orderloom.session import create_small_df
from orderloom.sources.landing import day_folder
from orderloom.sources.warehouse import Warehouse


def daily_order_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily pipeline for each landed date on an empty warehouse and return the sales mart.

    A quality gate failure fails only that date's run; later dates still run.
    """
    warehouse = open_warehouse(spark, sf_dir)
    root, days = open_landing_zone(spark, sf_dir)
    for day in days:
        with suppress(QualityGateError):
            run_day(
                warehouse, day, day_folder(day), landing_root=root, clock=nightly_clock
            )
    return warehouse.sales.read().drop("computed_at")


DAILY_ORDER_RUN_SQL = product_sales_sql(
    f"({latest_valid_sql(f'({LANDED_ORDERS})', 'order_id')})"
)

_RUN_OUTCOME = build_schema(
    ds=DATE,
    bronze_rows=LONG,
    quarantined_rows=LONG,
    silver_rows=LONG,
    mart_orders=LONG,
    gate_passed=BOOLEAN,
    upkeep_ran=BOOLEAN,
)


def daily_run_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a pipeline restart and return table counts and step outcomes after each daily run.

    The last date's run is interrupted between the quarantine write and the merge, then restarted
    using only the persisted tables. The result must match that of an uninterrupted run.
    """
    warehouse_root = open_warehouse(spark, sf_dir).root
    root, days = open_landing_zone(spark, sf_dir)
    outcomes = []
    for day in days:
        completed_steps: list[str] = []
        callbacks = (
            [_stop_before_merge, completed_steps.append]
            if day == days[-1]
            else [completed_steps.append]
        )
        for after_step in callbacks:
            warehouse = Warehouse(spark, warehouse_root, catalog=False)
            with suppress(InterruptedError, QualityGateError):
                run_day(
                    warehouse,
                    day,
                    day_folder(day),
                    landing_root=root,
                    clock=nightly_clock,
                    after_step=after_step,
                )
        counts = _stored_counts(warehouse, day).first()
        outcomes.append(
            (day, *counts, "gate" in completed_steps, "upkeep" in completed_steps)
        )
    return create_small_df(spark, outcomes, _RUN_OUTCOME)


def _stop_before_merge(step: str) -> None:
    if step == "quarantine":
        raise InterruptedError("Stopped between the quarantine write and the merge")


def _stored_counts(warehouse: Warehouse, day: date) -> DataFrame:
    indicator_dfs = {
        "bronze_rows": warehouse.bronze.read([day]).selectExpr("1 AS bronze_rows"),
        "quarantined_rows": warehouse.quarantine.read([day]).selectExpr(
            "1 AS quarantined_rows"
        ),
        "silver_rows": warehouse.silver.read().selectExpr("1 AS silver_rows"),
    }
    combined = warehouse.sales.read().selectExpr("orders AS mart_orders")
    for indicator_df in indicator_dfs.values():
        combined = combined.unionByName(indicator_df, allowMissingColumns=True)
    return combined.agg(
        *(zeroifnull(F.sum(name)) for name in [*indicator_dfs, "mart_orders"])
    )


DAILY_RUN_RESTART_SQL = f"""
WITH landed AS (SELECT ingest_ds, order_id, {IS_VALID} AS valid FROM ({LANDED_ORDERS})),
counts AS (
    SELECT ds,
        (SELECT count(*) FROM landed WHERE ingest_ds = ds) AS bronze_rows,
        (SELECT count(*) FROM landed WHERE ingest_ds = ds AND NOT valid) AS quarantined_rows,
        (SELECT count(DISTINCT order_id) FROM landed WHERE ingest_ds <= ds AND valid) AS silver_rows
    FROM (SELECT DISTINCT ds FROM landing_lines))
SELECT *, silver_rows AS mart_orders,
    quarantined_rows * 20 < bronze_rows AS gate_passed, gate_passed AS upkeep_ran
FROM counts
"""


def backfill_sales_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sales mart from silver, backfill all ingest dates and return the updated mart."""
    warehouse = open_warehouse(spark, sf_dir, attach=["bronze"], copy=["silver"])
    refresh_sales(warehouse, LAST_MERGED_DS, clock=nightly_clock)
    if days := warehouse.landed_dates():
        backfill(warehouse, days[0], days[-1], landed=days, clock=nightly_clock)
    return warehouse.sales.read().drop("computed_at")


BACKFILL_SALES_MART_SQL = product_sales_sql(f"({MERGED_SILVER})")

_SHOP_TABLES = {
    "bronze": "shop.raw_orders",
    "silver": "shop.orders",
    "quarantine": "shop.rejects",
    "sales": "shop.sales",
}
_SHOP_TABLE_STATS = """
SELECT table_name, partition_date, count(*) AS row_count, ifnull(sum(units), 0) AS units
FROM (
    SELECT 'shop.raw_orders', ingest_ds, quantity FROM shop.raw_orders
    UNION ALL SELECT 'shop.orders', order_date, quantity FROM shop.orders
    UNION ALL SELECT 'shop.rejects', ingest_ds, quantity FROM shop.rejects
    UNION ALL SELECT 'shop.sales', order_date, units FROM shop.sales
) AS stored(table_name, partition_date, units)
GROUP BY table_name, partition_date
"""


def run_on_catalog_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the jobs on four custom-named catalog tables and query their partition stats with SQL.

    The backlog is cleaned and aggregated in place, and the quality gate runs on its last date.
    Check results are logged; a gate failure does not roll back any writes.
    """
    warehouse = open_warehouse(
        spark, sf_dir, copy=["bronze", "silver"], names=_SHOP_TABLES
    )
    days = warehouse.landed_dates() or [LAST_MERGED_DS]
    clean_orders(warehouse, *days, clock=nightly_clock)
    refresh_sales(warehouse, days[-1], since=days[0], clock=nightly_clock)
    with suppress(QualityGateError):
        enforce_quality(warehouse, days[-1])
    return spark.sql(_SHOP_TABLE_STATS)


SHOP_CENSUS_SQL = f"""
WITH merged AS ({MERGED_SILVER})
SELECT table_name, partition_date, count(*) AS row_count, coalesce(sum(units), 0)::BIGINT AS units
FROM (
    SELECT 'shop.raw_orders', ingest_ds, quantity FROM bronze_orders
    UNION ALL SELECT 'shop.orders', order_date, quantity FROM merged
    UNION ALL SELECT 'shop.rejects', ingest_ds, quantity FROM bronze_orders WHERE NOT {IS_VALID}
    UNION ALL
    SELECT 'shop.sales', order_date, sum(quantity) FROM merged GROUP BY order_date, product_id
) AS stored(table_name, partition_date, units)
GROUP BY ALL
"""


def withdraw_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the load with the most invalid rows and report the outcome for each silver order."""
    warehouse = open_warehouse(spark, sf_dir, copy=["bronze"])
    backfill(warehouse, date.min, clock=nightly_clock)
    content = struct(*ORDER_CONTENT)
    before = cut_lineage(
        warehouse.silver.read().select("order_id", content.alias("before"))
    )

    load_keys = ["ingest_ds", "_source"]
    loads = (
        warehouse.bronze.read()
        .groupBy(load_keys)
        .agg(count_if(~is_valid()).alias("invalid"))
    )
    if (
        worst_load := loads.orderBy(desc("invalid"), *load_keys)
        .select(load_keys)
        .first()
    ):
        withdraw(warehouse, *worst_load, clock=nightly_clock)

    outcome = when(isnull("order_date"), "removed").when(
        content != col("before"), "reverted"
    )
    return before.join(warehouse.silver.read(), "order_id", "left").select(
        "order_id",
        outcome.otherwise("unchanged").alias("outcome"),
        *ORDER_CONTENT,
        "order_date",
    )


WITHDRAW_LOAD_SQL = f"""
WITH worst AS (
    SELECT ingest_ds, _source FROM bronze_orders GROUP BY ALL
    ORDER BY count(*) FILTER (NOT {IS_VALID}) DESC, ingest_ds, _source LIMIT 1),
remaining AS (FROM bronze_orders ANTI JOIN worst USING (ingest_ds, _source)),
earlier AS (SELECT order_id, ({ORDER_COLUMNS}) AS fields FROM ({CURRENT_ORDERS}))
SELECT order_id,
    CASE WHEN order_date IS NULL THEN 'removed'
        WHEN ({ORDER_COLUMNS}) IS DISTINCT FROM fields THEN 'reverted'
        ELSE 'unchanged' END AS outcome,
    {", ".join(ORDER_CONTENT)}, order_date
FROM earlier LEFT JOIN ({latest_valid_sql("remaining", "order_id")}) USING (order_id)
"""
