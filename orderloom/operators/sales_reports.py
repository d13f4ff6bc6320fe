"""Sales reports over the current-state order table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    first,
    grouping,
    isnotnull,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from orderloom.functions.dates import explode_periods, week_start
from orderloom.functions.money import from_cents
from orderloom.operators.sales import (
    rollup_totals,
    earns_revenue,
    sales_measures,
    sales_totals,
)
from orderloom.operators.skew import top_n_per_group


def sales_rollup(silver: DataFrame) -> DataFrame:
    """Compute the sales measures by week, month and all time, per product and for all products.

    Rolling up additive daily totals avoids averaging averages and scans silver only once.
    """
    daily = sales_totals(silver, "order_date", "product_id")
    by_period = daily.select("*", explode_periods("order_date", "week", "month", "all"))
    return _rollup_products(by_period, "grain", "period_start").select(
        "grain", "period_start", "all_products", "product_id", *sales_measures()
    )


def top_products_by_day(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` products by revenue, with their share of the daily total.

    The daily total row is ranked ahead of the product rows, which avoids a second scan and a join.
    """
    totals = _rollup_products(_rounded_daily_totals(silver), "order_date")
    candidates = totals.filter("all_products OR product_id IS NOT NULL").withColumn(
        "revenue", from_cents("revenue_cents")
    )
    order_by = [desc("all_products"), desc("revenue"), "product_id"]
    daily_revenue = first("revenue").over(
        Window.partitionBy("order_date").orderBy("place")
    )
    return (
        top_n_per_group(candidates, ["order_date"], order_by, n + 1, "place")
        .select(
            "order_date",
            (col("place") - 1).alias("sales_rank"),
            "product_id",
            "orders",
            "revenue",
            try_divide("revenue", daily_revenue).alias("revenue_share"),
        )
        .filter("sales_rank > 0")
    )


def product_rolling_revenue(silver: DataFrame) -> DataFrame:
    """Compute each product's trailing seven-day revenue and its week-over-week growth."""
    product_window = Window.partitionBy("product_id").orderBy(unix_date("order_date"))

    def sum_revenue_between(start: int, end: int) -> Column:
        cents = F.sum("revenue_cents").over(product_window.rangeBetween(start, end))
        return from_cents(zeroifnull(cents))

    rolling = _rounded_daily_totals(silver).select(
        "order_date",
        "product_id",
        from_cents("revenue_cents").alias("revenue"),
        sum_revenue_between(-6, 0).alias("revenue_7d"),
        sum_revenue_between(-13, -7).alias("previous_7d"),
    )
    previous = col("previous_7d")
    return rolling.withColumn(
        "growth", when(previous > 0, (col("revenue_7d") - previous) / previous)
    )


def customer_cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of new customers, based on revenue-earning orders."""
    active_weeks = (
        silver.filter(isnotnull("customer_id") & earns_revenue())
        .select("customer_id", week_start("order_date").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every customer is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def _rounded_daily_totals(silver: DataFrame) -> DataFrame:
    """Compute daily totals with revenue rounded to whole cents, so sums reconcile with the mart."""
    totals = sales_totals(silver, "order_date", "product_id")
    return totals.withColumn("revenue_cents", F.round("revenue_cents"))


def _rollup_products(totals: DataFrame, *period: str) -> DataFrame:
    """Aggregate by period and product, adding a subtotal per period flagged ``all_products``."""
    return totals.groupingSets(
        [[*period, "product_id"], [*period]], *period, "product_id"
    ).agg((grouping("product_id") == 1).alias("all_products"), *rollup_totals())
