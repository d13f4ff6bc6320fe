"""The data-quality checks that a daily run must pass."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, negative, when

from orderloom.functions.dates import Day, date_array
from orderloom.functions.money import sum_cents
from orderloom.functions.sql import sql_text
from orderloom.operators.frames import union_by_name
from orderloom.operators.sales import earns_revenue

QUARANTINE_RATIO_THRESHOLD = 0.05


class Check(NamedTuple):
    """A named SQL ``condition`` on one column of :func:`quality_metrics`."""

    name: str
    metric: str
    condition: str


# Quality gate checks and thresholds, in reporting order.
CHECKS = (
    Check("bronze has rows for ds", "bronze_rows", "> 0"),
    Check("silver order_id unique", "surplus_ids", "= 0"),
    Check("silver no null keys", "null_keys", "= 0"),
    Check("silver amount >= 0", "negative_amounts", "= 0"),
    Check(
        "quarantine < 5% of bronze",
        "quarantine_ratio",
        f"< {QUARANTINE_RATIO_THRESHOLD}",
    ),
    Check("gold not empty", "gold_rows", "> 0"),
    Check("gold revenue reconciles with silver", "revenue_gap", "< 1"),
)


def quality_metrics(
    bronze: DataFrame,
    quarantine: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    days: Iterable[Day],
) -> DataFrame:
    """Compute one row of metrics per logical date ``ds``, including dates with no ingested data.

    ``bronze_rows`` and ``quarantine_ratio`` are per date; the other metrics cover entire tables.
    """
    totals = _totals_per_date(bronze, quarantine, silver, gold).selectExpr(
        "ifnull(sum(surplus_ids), 0) AS surplus_ids",
        "ifnull(sum(null_keys), 0) AS null_keys",
        "ifnull(sum(negative_amounts), 0) AS negative_amounts",
        "ifnull(sum(gold_rows), 0) AS gold_rows",
        "ifnull(abs(sum(gap_cents)) / 100, 0) AS revenue_gap",
        "map_from_entries(collect_list((day, load)) FILTER (WHERE load.landed > 0)) AS loads",
    )
    return totals.withColumn("ds", explode(date_array(days))).selectExpr(
        "* EXCEPT (loads)",
        "ifnull(loads[ds].landed, 0) AS bronze_rows",
        "loads[ds].rejected / loads[ds].landed AS quarantine_ratio",
    )


def evaluate_checks(metrics: DataFrame, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return the result and observed value per date and check. A null metric fails its check."""
    results_sql = ", ".join(
        f"({check_no} AS check_no, {sql_text(name)} AS check_name, double({metric}) AS observed, "
        f"({metric} {condition}) IS TRUE AS passed)"
        for check_no, (name, metric, condition) in enumerate(checks, start=1)
    )
    return metrics.selectExpr("ds", f"inline(array({results_sql}))")


def _totals_per_date(
    bronze: DataFrame, quarantine: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compute per-date totals for all tables in a single aggregation.

    Gold and silver revenue are netted per date because grand totals can lose cent precision.
    """
    orders = silver.select(
        col("order_date").alias("day"),
        expr("order_id IS NULL OR customer_id IS NULL AS null_key"),
        expr("amount < 0 AS negative"),
        when(earns_revenue(), negative("amount")).alias("revenue"),
    )
    combined = union_by_name(
        orders,
        silver.select("order_id").dropna().distinct().selectExpr("true AS distinct_id"),
        gold.selectExpr("order_date AS day", "revenue", "true AS in_gold"),
        bronze.selectExpr("ingest_ds AS day", "true AS landed"),
        quarantine.selectExpr("ingest_ds AS day", "true AS rejected"),
    )
    return combined.groupBy("day").agg(
        expr("count(null_key) - count(distinct_id) AS surplus_ids"),
        expr("count_if(null_key) AS null_keys"),
        expr("count_if(negative) AS negative_amounts"),
        expr("count(in_gold) AS gold_rows"),
        expr("(count(landed) AS landed, count(rejected) AS rejected) AS load"),
        sum_cents(col("revenue")).alias("gap_cents"),
    )
