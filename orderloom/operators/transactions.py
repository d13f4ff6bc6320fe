"""Tax, summarise and route batches of transactions. Amounts are whole currency units."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    isnull,
    lit,
    when,
    zeroifnull,
)

from orderloom.operators.skew import (
    detect_hot_keys,
    lookup,
    add_row_numbers,
    running_total,
)

# Route and value tier labels.
HIGH_VALUE_ROUTE = "load_high_value"
NORMAL_ROUTE = "load_normal"
HIGH_VALUE_TIER = "HIGH_VALUE"
NORMAL_TIER = "NORMAL"

_AMOUNT_DECIMAL_TYPE = "decimal(32,0)"


@dataclass(frozen=True)
class Flow:
    """Business rules for a transaction flow. A single invalid record fails its whole batch."""

    name: str
    positive_only: bool
    review_threshold: int
    threshold_inclusive: bool
    tax_percent: int = 10
    high_value_from: int = 500

    def accepts(self, amount: Column) -> Column:
        """Return whether a record's amount is valid for loading. The result is never null."""
        return (
            amount.isNotNull() & (amount > 0)
            if self.positive_only
            else amount.isNotNull()
        )

    def tax(self, amount: Column) -> Column:
        """Return the exact tax on an amount, as a decimal."""
        return _percent_of(amount, self.tax_percent)

    def with_tax(self, amount: Column) -> Column:
        """Return the exact amount including tax, as a decimal."""
        return _percent_of(amount, 100 + self.tax_percent)

    def is_high_value(self, amount: Column) -> Column:
        """Return whether a record's amount including tax reaches the high-value threshold."""
        min_amount = -(-100 * self.high_value_from // (100 + self.tax_percent))
        return amount >= min_amount

    def needs_review(self, total_with_tax: Column) -> Column:
        """Return whether a batch total is large enough to be flagged for review."""
        if self.threshold_inclusive:
            return total_with_tax >= self.review_threshold
        return total_with_tax > self.review_threshold

    def route(self, total_with_tax: Column) -> Column:
        """Return the route for a batch, or null if its total is null."""
        is_flagged = self.needs_review(total_with_tax)
        return when(is_flagged, HIGH_VALUE_ROUTE).when(~is_flagged, NORMAL_ROUTE)


SIMPLE = Flow(
    "simple", positive_only=False, review_threshold=1000, threshold_inclusive=False
)
ITEMISED = Flow(
    "itemised", positive_only=True, review_threshold=5000, threshold_inclusive=True
)


def invalid_records(records: DataFrame, flow: Flow = ITEMISED) -> DataFrame:
    """Return the records that fail validation, each with an error ``message`` containing its id."""
    return records.filter(~flow.accepts(col("amount"))).withColumn(
        "message", _invalid_amount_message()
    )


def require_valid_amounts(records: DataFrame, flow: Flow = ITEMISED) -> DataFrame:
    """Return the records with a lazy assertion that raises on the first invalid amount.

    The assertion is a filter because the optimizer would prune an unused column.
    """
    return records.filter(
        assert_true(flow.accepts(col("amount")), _invalid_amount_message()).isNull()
    )


def accepted_records(records: DataFrame, flow: Flow = ITEMISED) -> DataFrame:
    """Return the records from batches that pass validation, flagged as ``valid``."""
    valid_records = _join_failed_batches(records, flow, "anti")
    return valid_records.withColumn("valid", lit(True))


def with_flat_tax(records: DataFrame, flow: Flow = SIMPLE) -> DataFrame:
    """Add ``amount_with_tax``."""
    return records.withColumn(
        "amount_with_tax", flow.with_tax(col("amount")).cast("double")
    )


def with_itemised_tax(records: DataFrame, flow: Flow = ITEMISED) -> DataFrame:
    """Add ``tax`` and ``amount_with_tax``."""
    return with_flat_tax(
        records.withColumn("tax", flow.tax(col("amount")).cast("double")), flow
    )


def with_value_tier(records: DataFrame, flow: Flow = ITEMISED) -> DataFrame:
    """Add the record's value tier as ``status``."""
    is_high = flow.is_high_value(col("amount"))
    return records.withColumn(
        "status", when(is_high, HIGH_VALUE_TIER).otherwise(NORMAL_TIER)
    )


def batch_summaries(
    records: DataFrame, flow: Flow, batch_keys: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Return one row per batch with its earliest date, totals and route.

    A failed batch has only its date and record count. With no keys, the whole input is one batch.
    This is a single aggregation, so ``records`` may also be a streaming DataFrame.
    """
    amount = col("amount")
    total = col("total")
    failed = col("failed")
    batch_totals = records.groupBy(*batch_keys).agg(
        F.min("ds").alias("ds"),
        count("*").alias("record_count"),
        F.sum(amount.cast(_AMOUNT_DECIMAL_TYPE)).alias("total"),
        count_if(flow.is_high_value(amount)).alias("high_value_count"),
        (count_if(~flow.accepts(amount)) > 0).alias("failed"),
    )
    null_if_failed = {
        name: when(~failed, col(name)) for name in ("total", "high_value_count")
    }
    total_with_tax = flow.with_tax(total)
    return batch_totals.withColumns(null_if_failed).select(
        *batch_keys,
        "ds",
        "record_count",
        *_money_totals(total, flow),
        "high_value_count",
        flow.route(total_with_tax).alias("route"),
        flow.needs_review(total_with_tax).alias("needs_review"),
        failed,
    )


def daily_route_totals(records: DataFrame, flow: Flow) -> DataFrame:
    """Compute daily batch counts, record counts and totals by outcome: a route or ``failed``."""
    outcome = coalesce("route", lit("failed")).alias("outcome")
    exact_total = F.sum(col("total_with_tax").cast("decimal(36,2)"))
    return (
        batch_summaries(records, flow)
        .groupBy(lit(flow.name).alias("flow"), "ds", outcome)
        .agg(
            count("*").alias("batches"),
            F.sum("record_count").alias("records"),
            exact_total.cast("double").alias("total_with_tax"),
        )
    )


def customer_tax_totals(records: DataFrame, flow: Flow = ITEMISED) -> DataFrame:
    """Sum each customer's loaded amounts and tax, and count their records in failed batches."""
    loaded_amount = when(isnull("held"), col("amount"))
    return (
        _join_failed_batches(records, flow, "left")
        .groupBy("customer")
        .agg(
            count(loaded_amount).alias("record_count"),
            *_money_totals(
                zeroifnull(F.sum(loaded_amount.cast(_AMOUNT_DECIMAL_TYPE))), flow
            ),
            count_if(flow.is_high_value(loaded_amount)).alias("high_value_count"),
            count("held").alias("held_records"),
        )
    )


def review_queue(records: DataFrame, flow: Flow = ITEMISED) -> DataFrame:
    """Return the records of flagged batches, ranked by descending batch total and record amount."""
    flagged_batches = (
        batch_summaries(records, flow)
        .filter("needs_review")
        .select("batch_id", "total_amount", col("total_with_tax").alias("batch_total"))
    )
    batch_order = [desc("batch_total"), desc("total_amount"), "batch_id"]
    queue = running_total(flagged_batches, [], batch_order, lit(1), "queue_position")

    record_order = [desc("amount"), asc_nulls_last("id"), asc_nulls_last("customer")]
    ranked_records = add_row_numbers(
        records.select("batch_id", "id", "customer", "amount"),
        ["batch_id"],
        record_order,
        "record_no",
    )
    return with_flat_tax(lookup(ranked_records, queue, ["batch_id"]), flow).select(
        *("queue_position", "batch_id", "batch_total", "record_no", "id", "customer"),
        "amount_with_tax",
        flow.is_high_value(col("amount")).alias("high_value"),
    )


def _percent_of(amount: Column, percent: int) -> Column:
    return amount.cast(_AMOUNT_DECIMAL_TYPE) * lit(Decimal(percent).scaleb(-2))


def _money_totals(total: Column, flow: Flow) -> list[Column]:
    """Return the total amount, total tax and tax-inclusive total columns.

    Integer percentages of integer amounts need no rounding, so the tax on a total equals the sum
    of the per-record taxes.
    """
    return [
        total.try_cast("long").alias("total_amount"),
        flow.tax(total).cast("double").alias("total_tax"),
        flow.with_tax(total).cast("double").alias("total_with_tax"),
    ]


def _join_failed_batches(records: DataFrame, flow: Flow, how: str) -> DataFrame:
    """Join the records to the failed batch ids, which are flagged as ``held``."""
    failed = (
        invalid_records(records, flow).selectExpr("batch_id", "true AS held").distinct()
    )
    return lookup(
        records, failed, ["batch_id"], how, hot=detect_hot_keys(records, ["batch_id"])
    )


def _invalid_amount_message() -> Column:
    record_id = coalesce(col("id").cast("string"), lit("None"))
    return concat(lit("Invalid amount for record "), record_id)
