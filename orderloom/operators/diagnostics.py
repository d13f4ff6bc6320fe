"""Diagnostic reports for reconciling a run's row counts and investigating failed checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderloom.functions.dates import utc_date
from orderloom.functions.money import from_cents, is_finite
from orderloom.functions.validation import ORDER_RULES, Rules, violates_rule, is_valid
from orderloom.operators.frames import union_by_name
from orderloom.operators.orders import (
    DEDUP_ORDER_COLUMNS,
    valid_orders,
    with_derived_columns,
)
from orderloom.operators.sales import revenue_cents
from orderloom.operators.skew import detect_hot_keys, lookup

# Half a cent for rounding, plus a margin for floating-point error.
_AMOUNT_TOLERANCE = 0.006


def run_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count rows per ingest date by the outcome of merging them into ``silver`` in date order.

    Each bronze row is quarantined, superseded by a newer row that day, inserted or applied as an
    update.
    """
    latest_valid = F.max(when(is_valid(), struct("_ingested_at", "order_ts")))
    order_counts = bronze.groupBy("ingest_ds", "order_id").agg(
        count("*").alias("landed"),
        count_if(is_valid()).alias("valid"),
        utc_date(latest_valid["order_ts"]).alias("order_date"),
    )
    return (
        _with_known_order_flag(order_counts, silver)
        .groupBy("ingest_ds")
        .agg(
            F.sum("landed").alias("landed_rows"),
            expr("sum(landed - valid)").alias("quarantined_rows"),
            expr("sum(greatest(valid - 1, 0))").alias("superseded_rows"),
            expr("count_if(valid > 0 AND NOT known)").alias("inserted_orders"),
            expr("count_if(valid > 0 AND known)").alias("updated_orders"),
            count_distinct("order_date").alias("dates_touched"),
        )
    )


def late_arrival_profile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count valid rows by ingest date and lag in days, split into new orders and corrections."""
    lag_days = datediff("ingest_ds", utc_date("order_ts")).alias("lag_days")
    order_counts = (
        valid_orders(bronze)
        .groupBy("ingest_ds", "order_id", lag_days)
        .agg(count("*").alias("valid"))
    )
    window = Window.partitionBy("ingest_ds")
    share = F.sum("row_count").over(window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(window)
    return (
        _with_known_order_flag(order_counts, silver)
        .groupBy("ingest_ds", "lag_days")
        .agg(
            F.sum("valid").alias("row_count"),
            expr("sum(if(known, 0, valid))").alias("new_order_rows"),
            expr("sum(if(known, valid, 0))").alias("correction_rows"),
        )
        .withColumn("cumulative_share", share)
    )


def validation_rule_report(bronze: DataFrame, rules: Rules = ORDER_RULES) -> DataFrame:
    """Count, per load and rule, the rows that fail the rule and those that fail only that rule."""
    flags = {name: f"_breaks_{index}" for index, name in enumerate(rules)}
    flag_counts = bronze.groupBy(
        "ingest_ds",
        "_source",
        *(violates_rule(rules[name]).alias(flag) for name, flag in flags.items()),
    ).count()
    num_violations = sum(col(flag).cast("int") for flag in flags.values())
    results = [
        struct(lit(name).alias("rule_name"), col(flag).alias("broken"))
        for name, flag in flags.items()
    ]
    return (
        flag_counts.select(
            "*", num_violations.alias("broken_rules"), inline(array(*results))
        )
        .groupBy("ingest_ds", "_source", "rule_name")
        .agg(
            F.sum("count").alias("checked_rows"),
            expr("sum(if(broken, count, 0))").alias("failed_rows"),
            expr("sum(if(broken AND broken_rules = 1, count, 0))").alias(
                "sole_failures"
            ),
        )
        .withColumn("failure_rate", col("failed_rows") / col("checked_rows"))
    )


def load_contributions(bronze: DataFrame) -> DataFrame:
    """Attribute current order versions and their revenue to the loads that delivered them.

    Rolling back a load would remove its ``sole_orders`` and revert its other orders to a version
    from another load. Ties between identical versions go to the source name that sorts last.
    """
    load_key = struct("ingest_ds", "_source")
    latest_orders = with_derived_columns(
        valid_orders(bronze)
        .groupBy("order_id")
        .agg(
            F.max(struct(*DEDUP_ORDER_COLUMNS, "_source")).alias("newest"),
            (F.min(load_key) == F.max(load_key)).alias("sole"),
        )
        .select("newest.*", "sole")
    )
    return (
        union_by_name(
            latest_orders, bronze.selectExpr("ingest_ds", "_source", "true AS landed")
        )
        .groupBy("ingest_ds", "_source")
        .agg(
            count("landed").alias("landed_rows"),
            count("sole").alias("current_orders"),
            count_if("sole").alias("sole_orders"),
            from_cents(revenue_cents()).alias("revenue"),
        )
    )


def quarantine_recovery(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Report the recovery outcome of each order with a rejected row.

    The outcome is ``recovered`` if a valid row arrived on or after the last rejection date,
    ``stale`` if only an older version exists, and ``lost`` if no version was ever accepted.
    """
    rejected = (
        bronze.filter(isnotnull("order_id") & ~is_valid())
        .groupBy("order_id")
        .agg(
            count("*").alias("rejected_rows"),
            F.max("ingest_ds").alias("last_rejected_ds"),
        )
    )
    # Silver rows have no ingest date and are treated as older than any bronze row.
    valid_bronze = valid_orders(bronze).select("order_id", "ingest_ds")
    version_keys = union_by_name(valid_bronze, silver.select("order_id")).distinct()
    versions = version_keys.withColumn("has_version", lit(True))
    recovered_ds = expr("min(ingest_ds) FILTER (WHERE ingest_ds >= last_rejected_ds)")
    outcome = when(recovered_ds.isNotNull(), "recovered").when(
        bool_or("has_version"), "stale"
    )
    return (
        union_by_name(lookup(versions, rejected, ["order_id"]), rejected)
        .groupBy(*rejected.columns)
        .agg(
            recovered_ds.alias("recovered_ds"),
            outcome.otherwise("lost").alias("outcome"),
        )
    )


def silver_failing_rows(silver: DataFrame) -> DataFrame:
    """Return one row per silver record and failed check, for manual repair."""
    duplicate_ids = (
        silver.groupBy("order_id")
        .agg((count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    amount_error = expr("abs(amount - quantity * unit_price)")
    conditions = {
        "repeated_id": col("repeated"),
        "null_key": isnull("order_id") | isnull("customer_id"),
        "negative_amount": col("amount") < 0,
        "wrong_amount": (
            is_finite("amount")
            & is_finite("unit_price")
            & (amount_error > _AMOUNT_TOLERANCE)
        ),
        "wrong_date": utc_date("order_ts") != col("order_date"),
    }
    failures = array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
    hot_keys = detect_hot_keys(silver, ["order_id"])
    return lookup(silver, duplicate_ids, ["order_id"], "left", hot=hot_keys).select(
        explode(failures).alias("problem"),
        *(
            "order_id",
            "customer_id",
            "quantity",
            "unit_price",
            "amount",
            "order_ts",
            "order_date",
        ),
    )


def _with_known_order_flag(order_counts: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``known``, true if the order is in silver or had valid rows on an earlier ``ingest_ds``.

    The input is pre-aggregated to a few rows per order and day, so ``order_id`` has no hot keys.
    """
    silver_ids = silver.select("order_id").distinct().withColumn("stored", lit(True))
    first_valid_ds = F.min(when(col("valid") > 0, col("ingest_ds")))
    seen_before = first_valid_ds.over(Window.partitionBy("order_id")) < col("ingest_ds")
    return order_counts.join(silver_ids, "order_id", "left").withColumn(
        "known", isnotnull("stored") | seen_before
    )
