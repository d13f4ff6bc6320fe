"""Forecast each product's daily units for the coming week.

Most products sell too little to show a trend, so the trend is fitted on total sales and next week's
total is allocated by each product's recent share. Day-of-week seasonality starts from the global
profile and shifts towards the product's own as its sales volume grows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    zeroifnull,
)

from orderloom.functions.dates import Day, logical_date

_DAYS_PER_WEEK = 7

# Units per weekday at which a product's own seasonality and the global one are weighted equally.
_SEASONALITY_PRIOR_UNITS = 100


def forecast_units(
    silver: DataFrame,
    start_date: Day,
    trend_weeks: int = 4,
    half_life_weeks: float = 4.0,
) -> DataFrame:
    """Return daily ``forecast_units`` per known product for the week beginning on ``start_date``.

    Only earlier rows are used. The trend is a linear fit to the last ``trend_weeks`` weekly totals.
    Product shares and seasonality use exponential decay with a half-life of ``half_life_weeks``.
    """
    start = lit(logical_date(start_date))
    age_days = datediff(start, "order_date")
    units = greatest("quantity", lit(0))
    # Decay by whole weeks to avoid a bias towards the weekdays closest to the start date.
    weeks_back = floor((age_days - 1) / _DAYS_PER_WEEK)
    history = silver.filter(
        (col("order_date") < start) & isnotnull("product_id")
    ).select(
        "product_id",
        least(weeks_back, lit(trend_weeks)).alias("weeks_back"),
        pmod(-age_days, _DAYS_PER_WEEK).alias("day"),
        units.alias("units"),
        (units * F.pow(0.5, weeks_back / half_life_weeks)).alias("weight"),
    )
    seasonality, units_per_weight = _estimate_seasonality_and_trend(
        history, trend_weeks
    )

    daily_weights = [
        expr(f"sum(if(day = {day}, weight, 0))") for day in range(_DAYS_PER_WEEK)
    ]
    products = history.groupBy("product_id").agg(
        F.sum("weight").alias("weight"), array(*daily_weights).alias("by_day")
    )
    baseline = col("weight") * get(lit(seasonality), "day")
    product_adjustment = (col("observed") + _SEASONALITY_PRIOR_UNITS) / (
        baseline + _SEASONALITY_PRIOR_UNITS
    )
    return products.select("*", posexplode("by_day").alias("day", "observed")).select(
        "product_id",
        date_add(start, "day").alias("order_date"),
        (baseline * product_adjustment * units_per_weight).alias("forecast_units"),
    )


def with_actuals(forecast: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``actual_units`` to each forecast row, defaulting to 0 when there were no sales."""
    join_keys = ["product_id", "order_date"]
    actuals = silver.groupBy(*join_keys).agg(F.sum("quantity").alias("units"))
    return forecast.join(actuals, join_keys, "left").select(
        *join_keys, zeroifnull("units").alias("actual_units"), "forecast_units"
    )


def _estimate_seasonality_and_trend(
    history: DataFrame, trend_weeks: int
) -> tuple[list[float], float]:
    """Return each weekday's share of the total weight, and next week's units per unit of weight."""
    weekly_units = np.zeros(trend_weeks + 1)
    weights = np.zeros(_DAYS_PER_WEEK)
    totals = history.groupBy("weeks_back", "day").agg(F.sum("units"), F.sum("weight"))
    for weeks_back, day, units, weight in sorted(totals.collect()):
        weekly_units[weeks_back] += units
        weights[day] += weight

    active_weeks = np.flatnonzero(weekly_units[:trend_weeks])
    if not active_weeks.size:
        return weights.tolist(), 0.0
    trend = np.polyfit(
        active_weeks, weekly_units[active_weeks], deg=1 if active_weeks.size > 2 else 0
    )
    next_week_units = max(np.polyval(trend, -1), 0.0)
    return (weights / weights.sum()).tolist(), float(next_week_units / weights.sum())
