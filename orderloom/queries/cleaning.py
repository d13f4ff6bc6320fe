"""Queries that validate, deduplicate and merge bronze orders."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64, zeroifnull

from orderloom.functions.dates import nightly_clock
from orderloom.functions.money import from_cents
from orderloom.operators import orders
from orderloom.operators.sales import revenue_cents
from orderloom.operators.skew import detect_hot_keys
from orderloom.operators.upsert import upsert
from orderloom.plans.clean import clean_orders, merge_days, quarantine_days
from orderloom.queries.sql_parts import (
    CURRENT_ORDERS,
    DAY_VERSIONS,
    IS_VALID,
    MERGED_SILVER,
    NIGHTLY_CLOCK,
    ORDER_COLUMNS,
    PRICED_COLUMNS,
)
from orderloom.queries.workspace import LAST_MERGED_DS, open_warehouse
from orderloom.schemas import (
    DOUBLE,
    LONG,
    ORDER_CONTENT,
    PRICED_ORDER,
    STRING,
    build_schema,
)
from orderloom.scratch import cut_lineage
from orderloom.session import create_small_df
from orderloom.sources.datasets import read_dataset


def valid_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bronze rows that pass validation, before deduplication."""
    return orders.valid_orders(read_dataset(spark, sf_dir, "bronze_orders"))


VALID_ORDERS_SQL = f"SELECT * FROM bronze_orders WHERE {IS_VALID}"


def quarantine_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid rows for all ingest dates and return them with a rejection reason."""
    warehouse = open_warehouse(spark, sf_dir, attach=["bronze"])
    quarantine_days(warehouse, *warehouse.landed_dates(), clock=nightly_clock)
    return warehouse.quarantine.read()


QUARANTINE_ORDERS_SQL = f"""
SELECT {ORDER_COLUMNS}, ingest_ds, 'failed validation' AS reason, {NIGHTLY_CLOCK} AS _quarantined_at
FROM bronze_orders WHERE NOT {IS_VALID}
"""


def daily_order_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily merge input: one valid, priced row per order and ingest date."""
    return orders.get_daily_versions(read_dataset(spark, sf_dir, "bronze_orders"))


DAILY_ORDER_UPDATES_SQL = f"SELECT ingest_ds, {PRICED_COLUMNS} FROM ({DAY_VERSIONS})"


def upsert_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the result of upserting the backlog into silver, without writing it (dry run)."""
    updates = orders.build_silver_updates(
        read_dataset(spark, sf_dir, "bronze_orders"), nightly_clock
    )
    silver = read_dataset(spark, sf_dir, "silver_orders")
    return upsert(
        silver,
        updates,
        "order_id",
        check_keys=False,
        hot=detect_hot_keys(silver, ["order_id"]),
    )


def silver_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run quarantine and merge for all ingest dates, oldest first, and return the silver table."""
    warehouse = open_warehouse(spark, sf_dir, attach=["bronze"], copy=["silver"])
    clean_orders(warehouse, *warehouse.landed_dates(), clock=nightly_clock)
    return warehouse.silver.read()


MERGED_SILVER_SQL = MERGED_SILVER


def replay_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all dates, replay the latest and then the earliest, and return the silver orders.

    Replays create no duplicates, but the merge is last-write-wins: ``reverted`` flags orders
    whose latest version was overwritten by replaying the earliest date.
    """
    warehouse = open_warehouse(spark, sf_dir, attach=["bronze"])
    days = warehouse.landed_dates()
    clean_orders(warehouse, *days, clock=nightly_clock)
    content = struct(*ORDER_CONTENT)
    latest = cut_lineage(
        warehouse.silver.read().select("order_id", content.alias("latest"))
    )
    for day in days[-1:] + days[:1]:
        clean_orders(warehouse, day, clock=nightly_clock)
    is_reverted = content != col("latest")
    replayed = warehouse.silver.read().join(latest, "order_id")
    return replayed.select(*PRICED_ORDER.names, is_reverted.alias("reverted"))


REPLAY_DAY_SQL = f"""
WITH final AS (
    SELECT * FROM ({DAY_VERSIONS})
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingest_ds = (SELECT min(ingest_ds) FROM bronze_orders) DESC, ingest_ds DESC) = 1),
latest AS (SELECT order_id, ({ORDER_COLUMNS}) AS fields FROM ({CURRENT_ORDERS}))
SELECT {PRICED_COLUMNS}, ({ORDER_COLUMNS}) IS DISTINCT FROM fields AS reverted
FROM final JOIN latest USING (order_id)
"""

_OBSERVED_STATES = build_schema(
    state=STRING, row_count=LONG, revenue=DOUBLE, checksum=LONG
)


def publish_under_concurrent_reads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct state of silver that a reader observes during the backlog merge.

    The reader queries the ``silver.orders_published`` view by name before the merge, each time
    the merge swaps the view and waits for readers to drain, and after the merge. ``state`` is
    ``old`` or ``new``; an inconsistent read that mixed the two would be reported as ``torn``.
    """
    fingerprints: list[Row] = []

    def record_fingerprint() -> None:
        fingerprints.append(_fingerprint(spark.table("silver.orders_published")))

    warehouse = open_warehouse(
        spark,
        sf_dir,
        attach=["bronze"],
        copy=["silver"],
        catalog=True,
        drain_readers=record_fingerprint,
    )
    record_fingerprint()
    merge_days(warehouse, *warehouse.landed_dates(), clock=nightly_clock)
    record_fingerprint()

    labels = {fingerprints[0]: "old", fingerprints[-1]: "new"}
    states = [(labels.get(row, "torn"), *row) for row in dict.fromkeys(fingerprints)]
    return create_small_df(spark, states, _OBSERVED_STATES)


def _fingerprint(silver: DataFrame) -> Row:
    checksum = zeroifnull(xxhash64(F.sum(F.hash("*").cast("decimal(28,0)"))))
    return silver.agg(count("*"), from_cents(revenue_cents()), checksum).first()


_TABLE_STATS = """
SELECT 'bronze.orders' AS table_name, ingest_ds AS partition_date, status,
    count(*) AS row_count, sum(quantity) AS units
FROM bronze.orders WHERE ingest_ds BETWEEN :first_day AND :last_day GROUP BY ingest_ds, status
UNION ALL
SELECT 'silver.orders', order_date, status, count(*), sum(quantity)
FROM silver.orders WHERE order_date BETWEEN :first_day AND :last_day GROUP BY order_date, status
"""


def sql_over_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the catalog tables with SQL for row and unit counts by table, partition and status."""
    warehouse = open_warehouse(spark, sf_dir, copy=["bronze", "silver"], catalog=True)
    dates = warehouse.bronze.partitions() + warehouse.silver.partitions() or [
        LAST_MERGED_DS
    ]
    return warehouse.sql(_TABLE_STATS, first_day=min(dates), last_day=max(dates))


TABLE_CENSUS_SQL = """
SELECT 'bronze.orders' AS table_name, ingest_ds AS partition_date, status,
    count(*) AS row_count, sum(quantity)::BIGINT AS units
FROM bronze_orders GROUP BY ALL
UNION ALL
SELECT 'silver.orders', order_date, status, count(*), sum(quantity)::BIGINT
FROM silver_orders GROUP BY ALL
"""
