"""Measures, change detection and reconciliation for the sales marts.

Status is matched exactly. Only revenue excludes orders that are cancelled or have a null
status. Sums and averages ignore null and non-finite amounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from orderloom.functions.dates import Day, utc_midnight
from orderloom.functions.money import from_cents, is_finite, sum_cents
from orderloom.schemas import CANCELLED

# Additive aggregates from which every measure is derived.
TOTALS = (
    "orders",
    "units",
    "revenue_cents",
    "amount_cents",
    "amounts",
    "cancelled_orders",
)


def earns_revenue() -> Column:
    """Return whether an order has a status other than cancelled."""
    return col("status") != CANCELLED


def is_cancelled() -> Column:
    """Return whether an order's status is cancelled."""
    return col("status") == CANCELLED


def revenue_cents() -> Column:
    """Sum the amounts of revenue-earning orders, in cents."""
    return sum_cents(when(earns_revenue(), col("amount")))


def sales_totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate priced orders into :data:`TOTALS`, grouped by ``keys``."""
    return orders.groupBy(*keys).agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        revenue_cents().alias("revenue_cents"),
        sum_cents(col("amount")).alias("amount_cents"),
        count_if(is_finite("amount")).alias("amounts"),
        count_if(is_cancelled()).alias("cancelled_orders"),
    )


def rollup_totals() -> list[Column]:
    """Return aggregate expressions that roll :data:`TOTALS` up to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTALS]


def sales_measures() -> list[Column | str]:
    """Return the five published measures, derived from the :data:`TOTALS` columns."""
    return [
        "orders",
        "units",
        from_cents("revenue_cents").alias("revenue"),
        from_cents(try_divide("amount_cents", "amounts")).alias("avg_order_value"),
        "cancelled_orders",
    ]


def daily_product_sales(orders: DataFrame) -> DataFrame:
    """Compute the sales measures per order date and product. Null products form their own group."""
    grain = ("order_date", "product_id")
    return sales_totals(orders, *grain).select(*grain, *sales_measures())


def customer_sales(orders: DataFrame) -> DataFrame:
    """Compute each customer's totals, distinct product count and first and last order dates."""
    by_product = orders.groupBy("customer_id", "product_id").agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        revenue_cents().alias("revenue_cents"),
        count_if(is_cancelled()).alias("cancelled_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return by_product.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        from_cents(F.round(F.sum("revenue_cents"), 6)).alias("revenue"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
        count("product_id").alias("products"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def changed_since(silver: DataFrame, ds: Day) -> DataFrame:
    """Return the rows updated at or after UTC midnight at the start of ``ds``."""
    return silver.filter(_is_changed_since(ds))


def get_changed_dates(silver: DataFrame, ds: Day) -> DataFrame:
    """Return the distinct order dates with rows changed since ``ds``."""
    return changed_since(silver, ds).select("order_date").distinct()


def filter_by_order_dates(silver: DataFrame, dates: DataFrame) -> DataFrame:
    """Return all rows, changed or not, whose ``order_date`` is in ``dates``."""
    # Safe to broadcast: there is at most one row per calendar day.
    distinct_dates = broadcast(dates.select("order_date").distinct())
    return silver.join(distinct_dates, "order_date", "semi").select(silver.columns)


def touched_partitions(silver: DataFrame, ds: Day) -> DataFrame:
    """Count the changed rows and the rows a refresh must read for each changed order date."""
    partition_stats = silver.groupBy("order_date").agg(
        count_if(_is_changed_since(ds)).alias("changed_rows"),
        count("*").alias("rows_to_read"),
        F.max("updated_at").alias("last_updated_at"),
    )
    return partition_stats.filter("changed_rows > 0")


def miscounted(silver: DataFrame, mart: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` whose order counts differ between the mart and silver."""
    deltas = silver.select(key, lit(1).alias("orders")).union(
        mart.selectExpr(key, "-orders")
    )
    return (
        deltas.groupBy(key)
        .agg(F.sum("orders").alias("gap"))
        .filter("gap != 0")
        .select(key)
    )


def reconcile_mart(mart: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the discrepancies between the mart and silver by order date and product.

    Gap columns are the silver value minus the mart value. ``problem`` is ``missing`` if the mart
    lacks the row, ``extra`` if silver has no matching orders, and ``different`` otherwise.
    """
    expected = daily_product_sales(silver).withColumn("sign", lit(1))
    actual = mart.withColumn("sign", lit(-1)).select(expected.columns)
    sign = col("sign")
    mismatch_type = when(F.min(sign) > 0, "missing").when(F.max(sign) < 0, "extra")
    diffs = (
        expected.unionByName(actual)
        .groupBy("order_date", "product_id")
        .agg(
            mismatch_type.otherwise("different").alias("problem"),
            F.sum(sign * col("orders")).alias("orders_gap"),
            F.sum(sign * zeroifnull("units")).alias("units_gap"),
            from_cents(sum_cents(sign * col("revenue"))).alias("revenue_gap"),
            F.sum(sign * col("cancelled_orders")).alias("cancelled_gap"),
        )
    )
    return diffs.filter(
        "orders_gap != 0 OR units_gap != 0 OR revenue_gap != 0 OR cancelled_gap != 0"
    )


def _is_changed_since(ds: Day) -> Column:
    return col("updated_at") >= utc_midnight(ds)
