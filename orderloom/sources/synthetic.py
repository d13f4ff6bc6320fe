"""Synthetic orders for smoke testing and load testing a deployment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
)

from orderloom.functions.dates import SECONDS_PER_DAY, Day, logical_date, utc_midnight
from orderloom.schemas import STATUSES

SAMPLE_ROWS = 10_000

# Inclusive (min, max) bounds for each generated field.
_RANGES = {
    "customer_id": (0, 499),
    "product_id": (0, 49),
    "quantity": (1, 5),
    "price_cents": (100, 10_100),
    "status": (0, len(STATUSES) - 1),
    "second": (0, SECONDS_PER_DAY - 1),
}


def synthetic_orders(
    spark: SparkSession, ds: Day, num_rows: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Generate a day of valid orders with uniformly distributed values and IDs from ``yyyyMMdd-0``.

    Values are hashes of the row number, so they are deterministic regardless of partitioning.
    """
    if num_rows < 0:
        raise ValueError(f"Can't generate {num_rows} orders")
    day = logical_date(ds)

    def sample(name: str) -> Column:
        min_value, max_value = _RANGES[name]
        row_hash = xxhash64(lit(f"{seed}/{day}/{name}"), "id")
        return (pmod(row_hash, max_value - min_value + 1) + min_value).cast("int")

    return spark.range(num_rows).select(
        concat_ws("-", lit(f"{day:%Y%m%d}"), "id").alias("order_id"),
        *(
            sample(name).alias(name)
            for name in ("customer_id", "product_id", "quantity")
        ),
        (sample("price_cents") / 100).alias("unit_price"),
        get(lit(list(STATUSES)), sample("status")).alias("status"),
        timestamp_seconds(unix_seconds(utc_midnight(day)) + sample("second")).alias(
            "order_ts"
        ),
    )
