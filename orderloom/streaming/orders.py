"""Incrementally update silver orders and the product sales mart from the bronze stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from orderloom.functions.dates import utc_date
from orderloom.operators.orders import (
    DEDUP_ORDER_COLUMNS,
    current_orders,
    rejected_orders,
    valid_orders,
)
from orderloom.plans.marts import refresh_dates
from orderloom.plans.merging import merge_into
from orderloom.schemas import (
    DATE,
    PRICED_ORDER,
    PRODUCT_SALES,
    QUARANTINE,
    TIMESTAMP,
    build_schema,
)
from orderloom.streaming.job import StreamJob

# Store ingestion metadata with each order to determine whether an incoming row is newer.
STREAMING_SILVER = build_schema(PRICED_ORDER, ingest_ds=DATE, _ingested_at=TIMESTAMP)


class SilverUpsertStream(StreamJob):
    """Upserts each order's latest valid version into ``silver`` and quarantines invalid rows.

    Unlike the last-write-wins daily merge, this job never overwrites a newer row with an older one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.silver = self._table(
            "orders", STREAMING_SILVER, ["order_date"], ["order_id"]
        )
        self.quarantine = self._appended_table(
            "orders_quarantine", QUARANTINE, ["ingest_ds"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._append_once(self.quarantine, rejected_orders(batch), batch_id)
        merge_into(
            self.silver,
            current_orders(batch),
            "order_id",
            newer_by=DEDUP_ORDER_COLUMNS,
            check_keys=False,
            before_replacing=self._before_replacing,
        )

    def _before_replacing(self, existing_rows: DataFrame) -> None:
        """Hook called with the existing silver rows that a micro-batch may replace."""


class LiveSales(SilverUpsertStream):
    """Extends the silver upsert to refresh the daily product mart, ``sales``.

    Only the current and previous dates of a micro-batch's orders are read and recomputed, which
    retracts a corrected order's earlier contribution. Previous dates are persisted in ``stale``
    until the refresh completes, because a replay would no longer find the orders on those dates.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.sales = self._table("daily_product_sales", PRODUCT_SALES, ["order_date"])
        self.stale = self._table("stale_dates", build_schema(order_date=DATE), [])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        batch_dates = valid_orders(batch).select(
            utc_date("order_ts").alias("order_date")
        )
        affected_dates = self.sales.partitions_of(batch_dates.union(self.stale.read()))
        refresh_dates(self.sales, self.silver, affected_dates, current_timestamp())
        self.stale.replace_partitions(self.stale.read([]))

    def _before_replacing(self, existing_rows: DataFrame) -> None:
        self.stale.append(existing_rows.select("order_date").distinct())
