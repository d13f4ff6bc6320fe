"""Alert on new orders with no payment, shipment or cancellation ingested by the deadline."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_micros, when

from orderloom.functions.dates import add_hours, utc_date
from orderloom.operators.orders import valid_orders
from orderloom.plans.merging import Matches, replace_keys, rewrite_keys
from orderloom.schemas import DATE, NEW, STATUSES, STRING, TIMESTAMP, build_schema
from orderloom.session import create_small_df
from orderloom.streaming.job import StreamJob

_ORDER_STATE = build_schema(
    order_id=STRING, opened_at=TIMESTAMP, settled_at=TIMESTAMP, filed_on=DATE
)
_ALERTS = build_schema(
    order_id=STRING,
    opened_at=TIMESTAMP,
    deadline=TIMESTAMP,
    settled_at=TIMESTAMP,
    filed_on=DATE,
)
_STREAM_TIME = build_schema(_ingested_at=TIMESTAMP)


class UnpaidOrders(StreamJob):
    """Maintain ``alerts`` for orders not settled within ``hours`` of their first NEW row.

    Stream time is the maximum ingestion time seen. ``watched`` is partitioned by order open date,
    so advancing stream time reads only the partitions with newly expired deadlines, and an order
    can trigger an alert without receiving another row. Late rows update or retract alerts.
    """

    def __init__(self, spark: SparkSession, root: str, hours: int = 72) -> None:
        super().__init__(spark, root)
        self.hours = hours
        self.watched = self._table("watched", _ORDER_STATE, ["filed_on"], ["order_id"])
        self.alerts = self._table("alerts", _ALERTS, ["filed_on"])
        self.clock = self._table("clock", _STREAM_TIME, [])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_time = _max_ingested_at(batch_df)
        if batch_time is None:
            return
        previous_time = _max_ingested_at(self.clock.read())
        stream_time = max(batch_time, previous_time or batch_time)

        changed_partitions = self._watch(batch_df)
        due_partitions = [
            day
            for day in self.watched.partitions()
            if self._falls_due(day, previous_time, stream_time)
        ]
        orders_df = self.watched.read(changed_partitions + due_partitions)
        deadline = col("deadline")
        overdue_df = orders_df.withColumn(
            "deadline", add_hours("opened_at", self.hours)
        ).filter(
            (deadline < lit(stream_time))
            & (isnull("settled_at") | (col("settled_at") > deadline))
        )
        replace_keys(self.alerts, orders_df, "order_id", overdue_df)
        # Commit stream time last so that a replayed batch re-evaluates the same deadlines.
        self.clock.overwrite(
            create_small_df(self.spark, [(stream_time,)], _STREAM_TIME)
        )

    def _watch(self, batch_df: DataFrame) -> list[str]:
        """Upsert each order's earliest open and settlement times; return the changed partitions."""
        is_new = col("status") == NEW
        ingested_at = col("_ingested_at")
        updates_df = _earliest_event_times(
            valid_orders(batch_df)
            .filter(col("status").isin(*STATUSES))
            .select(
                "order_id",
                when(is_new, ingested_at).alias("opened_at"),
                when(~is_new, ingested_at).alias("settled_at"),
            )
        )

        def merge_updates(matches: Matches | None) -> DataFrame:
            return (
                _earliest_event_times(matches.rows.unionByName(updates_df))
                if matches
                else updates_df
            )

        return rewrite_keys(self.watched, updates_df, "order_id", merge_updates)

    def _falls_due(
        self, opened_on: str, previous_time: datetime | None, stream_time: datetime
    ) -> bool:
        """Return whether an order opened on ``opened_on`` could be due between the two times."""
        grace_period = timedelta(hours=self.hours)
        was_pending = (
            previous_time is None
            or str((previous_time - grace_period).date()) <= opened_on
        )
        return was_pending and opened_on <= str((stream_time - grace_period).date())


def _earliest_event_times(events_df: DataFrame) -> DataFrame:
    return (
        events_df.groupBy("order_id")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.min("settled_at").alias("settled_at"),
        )
        .withColumn("filed_on", utc_date(coalesce("opened_at", "settled_at")))
    )


def _max_ingested_at(df: DataFrame) -> datetime | None:
    micros = df.agg(unix_micros(F.max("_ingested_at"))).first()[0]
    if micros is None:
        return None
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
