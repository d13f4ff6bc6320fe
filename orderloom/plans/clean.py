"""Clean bronze orders and merge them into silver, which holds each order's current state."""

import logging
from functools import partial

from pyspark.sql import Observation
from pyspark.sql.functions import count

from orderloom.functions.dates import Clock, Day, logical_date, wall_clock
from orderloom.operators.orders import rejected_orders, build_silver_updates
from orderloom.plans.merging import merge_into
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def clean_orders(warehouse: Warehouse, *days: Day, clock: Clock = wall_clock) -> int:
    """Quarantine and merge the given ingest dates, and return the quarantined row count.

    Only those dates are read from bronze. Passing several dates gives the same result as running
    them individually in ascending order, but needs only one merge.
    """
    quarantined_count = quarantine_days(warehouse, *days, clock=clock)
    merge_days(warehouse, *days, clock=clock)
    return quarantined_count


def quarantine_days(warehouse: Warehouse, *days: Day, clock: Clock = wall_clock) -> int:
    """Overwrite the dates' quarantine partitions with their invalid rows; return the row count.

    A date with no invalid rows has its partition cleared.
    """
    dates = [logical_date(ds) for ds in days]
    quarantine = warehouse.quarantine
    observation = Observation()
    warehouse.create(quarantine)
    rejected = rejected_orders(warehouse.bronze.read(dates), clock)
    # Observe after the shuffle; upstream of it, a retried task would double-count its rows.
    rebalanced = rejected.hint("rebalance", *quarantine.partition_by)
    observed = rebalanced.observe(observation, count("*").alias("rows"))
    quarantine.replace_partitions(observed, clear=dates, rebalance=False)
    quarantined_count = observation.get["rows"]
    log.info("Quarantined %d rows of %d landed date(s)", quarantined_count, len(dates))
    return quarantined_count


def merge_days(
    warehouse: Warehouse, *days: Day, clock: Clock = wall_clock
) -> list[str]:
    """Upsert the dates' latest valid orders into silver, and return the rewritten order dates.

    Merges are last-write-wins: rerunning an old date overwrites newer corrections to its orders.
    """
    dates = [logical_date(ds) for ds in days]
    warehouse.create(warehouse.silver)
    if not dates:
        return []
    warehouse.merge_log.begin(max(dates))
    rewritten_dates = merge_into(
        warehouse.silver,
        build_silver_updates(warehouse.bronze.read(dates), clock),
        "order_id",
        check_keys=False,
        before_replacing=partial(warehouse.merge_log.record, max(dates)),
        noting=warehouse.merge_log.logged_columns,
    )
    log.info(
        "Merged %d landed date(s) into %d order date(s)",
        len(dates),
        len(rewritten_dates),
    )
    return rewritten_dates
