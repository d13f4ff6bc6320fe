"""Reconstruct the order change history that daily upserts overwrite.

An order has at most one version per ingest date, so window partitions by order stay small however
often the order was resent.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from orderloom.functions.dates import SECONDS_PER_HOUR, time_between, utc_date
from orderloom.functions.money import from_cents, sum_cents, sum_exact_cents
from orderloom.operators.orders import get_daily_versions, valid_orders
from orderloom.operators.sales import earns_revenue
from orderloom.schemas import CANCELLED, ORDER_CONTENT, ORDER_FIELDS, PAID, SHIPPED


def change_feed(versions: DataFrame) -> DataFrame:
    """Return each daily version's change type, changed fields and any change of order date."""
    previous = col("previous")
    diffs = [
        when(~previous[name].eqNullSafe(col(name)), name) for name in ORDER_CONTENT
    ]
    changes = _with_previous_version(versions, *ORDER_CONTENT).withColumn(
        "changed_fields", when(previous.isNull(), "").otherwise(concat_ws(",", *diffs))
    )
    change_kind = when(previous.isNull(), "insert").when(
        col("changed_fields") != "", "update"
    )
    return changes.select(
        "order_id",
        "ingest_ds",
        change_kind.otherwise("unchanged").alias("change_kind"),
        "changed_fields",
        utc_date(previous["order_ts"]).alias("previous_order_date"),
        utc_date("order_ts").alias("order_date"),
    ).withColumn("moved", expr("(previous_order_date != order_date) IS TRUE"))


def version_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order, with an exclusive ``valid_to``.

    A version identical to the previous one does not start a new validity period.
    """
    changed_versions = _with_previous_version(versions, *ORDER_CONTENT).filter(
        ~col("previous").eqNullSafe(struct(*ORDER_CONTENT))
    )
    return changed_versions.select(
        *ORDER_FIELDS,
        row_number().over(_order_history_window()).alias("version_no"),
        col("ingest_ds").alias("valid_from"),
        lead("ingest_ds").over(_order_history_window()).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def status_transitions(versions: DataFrame) -> DataFrame:
    """Return the count, distinct orders and mean duration in days of each status transition."""
    return (
        _with_previous_version(versions, "status", "ingest_ds")
        .filter(isnotnull("previous"))
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("orders"),
            avg(datediff("ingest_ds", "previous.ingest_ds")).alias("mean_days"),
        )
    )


def order_book_by_day(bronze: DataFrame) -> DataFrame:
    """Return the order count, units and value per status as of each daily run.

    Uses running sums of signed deltas to avoid exploding each order into one row per day.
    """
    status_window = Window.partitionBy("status").orderBy("ingest_ds")
    status_totals = (
        _to_signed_deltas(get_daily_versions(bronze))
        .groupBy("status", "ingest_ds")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum("quantity").alias("units"),
            sum_exact_cents(col("amount")).alias("cents"),
        )
        .select(
            "status",
            "ingest_ds",
            lead("ingest_ds").over(status_window).alias("next_change"),
            F.sum("orders").over(status_window).alias("orders"),
            F.sum("units").over(status_window).alias("units"),
            from_cents(F.sum("cents").over(status_window)).alias("order_value"),
        )
        .filter("orders > 0")
    )
    run_dates = (
        bronze.select("ingest_ds").distinct().agg(collect_list("ingest_ds")).scalar()
    )
    as_of_dates = expr(
        "filter(run_dates, ds -> ds >= ingest_ds AND ifnull(ds < next_change, true))"
    )
    return status_totals.withColumn("run_dates", run_dates).select(
        explode(as_of_dates).alias("as_of_ds"),
        "status",
        "orders",
        "units",
        "order_value",
    )


def revenue_restatements(versions: DataFrame) -> DataFrame:
    """Report how each daily run restated the revenue of earlier order dates."""
    cumulative_window = Window.partitionBy("order_date").orderBy("ingest_ds")
    return (
        _to_signed_deltas(versions)
        .groupBy("ingest_ds", "order_date")
        .agg(sum_exact_cents(when(earns_revenue(), col("amount"))).alias("change"))
        .withColumn("after", F.sum("change").over(cumulative_window))
        .filter("order_date < ingest_ds AND change != 0")
        .select(
            "ingest_ds",
            "order_date",
            from_cents(col("after") - col("change")).alias("revenue_before"),
            from_cents("after").alias("revenue_after"),
            from_cents("change").alias("revenue_change"),
        )
    )


def replay_impact(versions: DataFrame) -> DataFrame:
    """Report what replaying each ingest date alone would revert, as merges are last-write-wins."""
    latest_first = Window.partitionBy("order_id").orderBy(desc("ingest_ds"))
    content = struct(*ORDER_CONTENT)
    revenue = when(earns_revenue(), col("amount"))
    diffs = versions.select(
        "ingest_ds",
        (content != first(content).over(latest_first)).alias("reverted"),
        (col("order_date") != first("order_date").over(latest_first)).alias("moved"),
        revenue.alias("earned_then"),
        first(revenue).over(latest_first).alias("earned_now"),
    )
    revenue_change = sum_cents(col("earned_then")) - sum_cents(col("earned_now"))
    return diffs.groupBy("ingest_ds").agg(
        count("*").alias("orders"),
        count_if("reverted").alias("reverted_orders"),
        count_if("moved").alias("moved_orders"),
        from_cents(revenue_change).alias("revenue_change"),
    )


def order_milestones(bronze: DataFrame) -> DataFrame:
    """Return when each order was first seen, paid, shipped and cancelled, and its hours to ship."""
    milestones = {"paid_at": PAID, "shipped_at": SHIPPED, "cancelled_at": CANCELLED}
    ingested_at = col("_ingested_at")
    milestone_aggs = [
        F.min(when(col("status") == status, ingested_at)).alias(name)
        for name, status in milestones.items()
    ]
    hours = time_between("paid_at", "shipped_at", SECONDS_PER_HOUR)
    return (
        valid_orders(bronze)
        .groupBy("order_id")
        .agg(F.min(ingested_at).alias("first_seen_at"), *milestone_aggs)
        .withColumn("hours_to_ship", when(hours >= 0, hours))
    )


def _order_history_window() -> WindowSpec:
    return Window.partitionBy("order_id").orderBy("ingest_ds")


def _with_previous_version(versions: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct of the prior version's ``columns``, null for the first version."""
    return versions.withColumn(
        "previous", lag(struct(*columns)).over(_order_history_window())
    )


def _to_signed_deltas(versions: DataFrame) -> DataFrame:
    """Emit a positive delta when a version takes effect and a negative one when it is replaced."""
    deltas = expr("stack(2, ingest_ds, 1, replaced_on, -1)").alias("ingest_ds", "sign")
    return (
        versions.withColumn(
            "replaced_on", lead("ingest_ds").over(_order_history_window())
        )
        .select("order_date", "status", "quantity", "amount", deltas)
        .filter(isnotnull("ingest_ds"))
        .withColumns({name: col("sign") * col(name) for name in ("quantity", "amount")})
    )
