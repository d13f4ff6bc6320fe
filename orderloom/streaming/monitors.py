"""Hourly metrics for the bronze stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from orderloom.functions.dates import add_hours, utc_date, utc_hour
from orderloom.functions.validation import is_valid
from orderloom.operators.orders import valid_orders
from orderloom.operators.quality import QUARANTINE_RATIO_THRESHOLD
from orderloom.plans.merging import replace_keys
from orderloom.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from orderloom.streaming.job import StreamJob, marking_new

LATE_AFTER_HOURS = 24

_HOURLY_QUALITY = build_schema(
    window_start=TIMESTAMP,
    landed_rows=LONG,
    invalid_rows=LONG,
    invalid_ratio=DOUBLE,
    alert=BOOLEAN,
)
_ORDER_ARRIVALS = build_schema(
    window_start=TIMESTAMP,
    order_id=STRING,
    deliveries=LONG,
    late_deliveries=LONG,
    is_new=BOOLEAN,
    order_date=DATE,
)
_HOURLY_ORDERS = build_schema(
    window_start=TIMESTAMP,
    deliveries=LONG,
    orders=LONG,
    late_deliveries=LONG,
    order_date=DATE,
)


class QualityMonitor(StreamJob):
    """Writes the ratio of invalid rows per ingestion hour to ``hours``.

    ``alert`` is set when the ratio reaches the failure threshold of the daily quality check. The
    state store holds one row per hour.
    """

    stateful = True

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.hours = self._table("load_hours", _HOURLY_QUALITY, [])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy(utc_hour("_ingested_at").alias("window_start"))
            .agg(
                count("*").alias("landed_rows"),
                count_if(~is_valid()).alias("invalid_rows"),
            )
            .withColumn("invalid_ratio", col("invalid_rows") / col("landed_rows"))
            .withColumn("alert", col("invalid_ratio") >= QUARANTINE_RATIO_THRESHOLD)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        replace_keys(self.hours, batch, "window_start")


class HourlyOrders(StreamJob):
    """Writes delivery, distinct order and late delivery counts per event-time hour to ``hours``.

    An exact distinct count needs state for every order in every hour, which is kept in the
    ``arrivals`` table. It flags each order's first arrival in an hour, so the metrics are additive.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.arrivals = self._appended_table(
            "order_arrivals", _ORDER_ARRIVALS, ["order_date"]
        )
        self.hours = self._table("order_hours", _HOURLY_ORDERS, ["order_date"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_orders(stream).select(
            "order_id",
            utc_date("order_ts").alias("order_date"),
            utc_hour("order_ts").alias("window_start"),
            (col("_ingested_at") > add_hours("order_ts", LATE_AFTER_HOURS)).alias(
                "late"
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = ["order_date", "window_start", "order_id"]
        arrivals = batch.groupBy(*key_cols).agg(
            count("*").alias("deliveries"), count_if("late").alias("late_deliveries")
        )
        with marking_new(arrivals, self.arrivals, key_cols) as flagged:
            self._append_once(self.arrivals, flagged, batch_id)
        if dates := self.hours.partitions_of(batch):
            arrivals_by_hour = self.arrivals.read(dates).groupBy(
                "order_date", "window_start"
            )
            self.hours.replace_partitions(
                arrivals_by_hour.agg(
                    F.sum("deliveries").alias("deliveries"),
                    count_if("is_new").alias("orders"),
                    F.sum("late_deliveries").alias("late_deliveries"),
                )
            )
