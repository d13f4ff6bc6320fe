"""Roll back a bad load across all warehouse layers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderloom.functions.dates import Clock, Day, logical_date, wall_clock
from orderloom.operators.orders import rejected_orders, build_silver_updates
from orderloom.operators.skew import detect_hot_keys, lookup
from orderloom.plans.marts import refresh_dates
from orderloom.plans.merging import replace_keys
from orderloom.schemas import ORDER_FIELDS
from orderloom.scratch import temporary_tables
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def withdraw(
    warehouse: Warehouse, ds: Day, source: str, *, clock: Clock = wall_clock
) -> list[str]:
    """Roll back the load from ``source`` on a merged date, and return the affected order dates.

    Each order whose current state came from the load reverts to its latest remaining version in
    bronze, or is deleted from silver if there is none. Later corrections are preserved. Bronze is
    updated last because everything else derives from it, so an interrupted rollback is safe to
    rerun.
    """
    day, bronze = logical_date(ds), warehouse.bronze
    warehouse.create(bronze, warehouse.quarantine, warehouse.silver, warehouse.sales)
    last_merged = max([day, *warehouse.merge_log.merged_dates()])
    in_load = (col("ingest_ds") == day) & col("_source").eqNullSafe(source)

    with temporary_tables(warehouse.spark) as materialize:
        bronze_df = bronze.read(d for d in warehouse.landed_dates() if d <= last_merged)
        versions = materialize(
            _get_order_deliveries(bronze.read([day]).filter(in_load), bronze_df)
        )
        with_load = build_silver_updates(versions, clock)
        without_load = build_silver_updates(versions.filter(~in_load), clock)
        reverted = materialize(
            lookup(with_load, without_load, ORDER_FIELDS, "anti", match_nulls=True)
        )
        restored = materialize(without_load.join(reverted, "order_id", "semi"))

        changed = reverted.unionByName(restored)
        warehouse.merge_log.record(last_merged, changed)
        affected_dates = replace_keys(warehouse.silver, changed, "order_id", restored)
    refresh_dates(
        warehouse.sales, warehouse.silver, affected_dates, clock(lit(last_merged))
    )

    remaining = bronze.read([day]).filter(~in_load)
    warehouse.quarantine.replace_partitions(
        rejected_orders(remaining, clock), clear=[day]
    )
    bronze.rewrite(remaining, [day])
    log.info(
        "Withdrew %s of %s from %d order date(s)", source, day, len(affected_dates)
    )
    return affected_dates


def _get_order_deliveries(orders: DataFrame, bronze_df: DataFrame) -> DataFrame:
    join_keys = ["order_id"]
    return lookup(
        bronze_df,
        orders.select(join_keys).distinct(),
        join_keys,
        "semi",
        hot=detect_hot_keys(bronze_df, join_keys),
    )
