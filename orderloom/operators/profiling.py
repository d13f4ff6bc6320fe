"""Column profiling and day-over-day distribution drift for bronze data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_if,
    expr,
    greatest,
    grouping,
    isnotnull,
    lag,
    lead,
    lit,
    when,
)

from orderloom.schemas import ORDER_FIELDS

DRIFT_COLUMNS = ("product_id", "status", "quantity")


def column_profile(
    bronze: DataFrame, columns: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Compute row, null, distinct and most-frequent-value counts per ingest date and column."""
    has_value = greatest(lit(False), *map(isnotnull, columns))
    return (
        _value_counts(bronze, columns)
        .withColumn("has_value", has_value)
        .groupBy("ingest_ds", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(if(has_value, 0, rows))").alias("null_count"),
            count_if("has_value").alias("distinct_count"),
            expr("max(if(has_value, rows, 0))").alias("top_count"),
        )
    )


def distribution_drift(
    bronze: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure the drift in each column's distribution between consecutive ingest dates.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint.
    """
    counts = _value_counts(bronze, columns)
    column_window = Window.partitionBy("column_name").orderBy("ingest_ds")
    # Only one row per date and column, so this is small enough to broadcast.
    daily_totals = (
        counts.groupBy("ingest_ds", "column_name")
        .agg(F.sum("rows").alias("day_rows"))
        .withColumn("day_before", lag("ingest_ds").over(column_window))
        .withColumn("day_after", lead("ingest_ds").over(column_window))
    )
    # Emit each share twice: positive against the previous date, negative against the next.
    signed_shares = expr(
        "stack(2, day_before, ingest_ds, rows / day_rows, ingest_ds, day_after, -rows / day_rows)"
    )
    share_deltas = (
        counts.join(broadcast(daily_totals), ["ingest_ds", "column_name"], "left")
        .select(
            "column_name",
            *columns,
            signed_shares.alias("previous_ds", "ingest_ds", "share")
        )
        .dropna(subset=["previous_ds", "ingest_ds"])
        .groupBy("ingest_ds", "column_name", "previous_ds", *columns)
        .agg(F.sum("share").alias("shift"), count("*").alias("days"))
    )
    return share_deltas.groupBy("ingest_ds", "column_name", "previous_ds").agg(
        expr("least(sum(abs(shift)) / 2, 1)").alias("distance"),
        expr("count_if(days = 1 AND shift > 0)").alias("new_values"),
        expr("count_if(days = 1 AND shift < 0)").alias("vanished_values"),
    )


def _value_counts(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per date, column and value in one pass. Values keep their own column and type."""
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    grouping_sets = [["ingest_ds", name] for name in columns]
    return bronze.groupingSets(grouping_sets, "ingest_ds", *columns).agg(
        column_name.alias("column_name"), count("*").alias("rows")
    )
