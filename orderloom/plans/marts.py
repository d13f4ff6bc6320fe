"""Incrementally refresh the gold marts from silver.

Changes are detected from the rows written since a given date and from the merge log, which records
where the replaced rows were. External writes are not tracked this way; ``recount`` detects them by
counting all of silver, and is always enabled for a user-specified silver table.
"""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from orderloom.functions.dates import Clock, Day, logical_date, wall_clock
from orderloom.operators import sales
from orderloom.operators.skew import lookup
from orderloom.scratch import cached
from orderloom.sources.table import Table
from orderloom.sources.warehouse import AttachedLayer, Warehouse

log = logging.getLogger(__name__)


def refresh_sales(
    warehouse: Warehouse,
    ds: Day,
    *,
    since: Day | None = None,
    clock: Clock = wall_clock,
    recount: bool = False,
) -> int:
    """Refresh the daily product mart, and return the number of order dates refreshed.

    A date is recomputed if it is missing from the mart, or if any of its orders were written or
    removed since the start of ``since``, which defaults to ``ds``.
    """
    day = logical_date(ds)
    mart = warehouse.sales
    silver = warehouse.silver
    warehouse.create(mart)
    mart_dates = set(mart.partitions())
    # A stored table's dates come from its partition directories; an attached table needs a scan.
    compare_partitions = isinstance(silver, Table) or not mart_dates
    stale_dates = mart_dates ^ set(silver.partitions()) if compare_partitions else set()
    if mart_dates:
        start = logical_date(since or day)
        stale_dates.update(mart.partitions_of(warehouse.merge_log.since(start)))
        # Most changed rows are in partitions already marked stale, which need not be scanned.
        dates_to_scan = mart_dates - stale_dates if isinstance(silver, Table) else None
        changed_dates = _find_stale_keys(
            warehouse, mart, "order_date", start, recount, dates_to_scan
        )
        stale_dates.update(mart.partitions_of(changed_dates))
    refresh_dates(mart, silver, stale_dates, clock(lit(day)))
    log.info("Refreshed the sales of %d order date(s) for %s", len(stale_dates), day)
    return len(stale_dates)


def refresh_dates(
    mart: Table,
    silver: Table | AttachedLayer,
    dates: Collection[str],
    computed_at: Column,
) -> None:
    """Read and recompute only the given order dates, dropping empty dates from the mart."""
    if dates:
        daily_sales = sales.daily_product_sales(silver.read(dates))
        mart.replace_partitions(
            daily_sales.withColumn("computed_at", computed_at), clear=dates
        )


def refresh_customers(warehouse: Warehouse, ds: Day, *, recount: bool = False) -> int:
    """Refresh the customer mart, or build it if empty; return the number of customers refreshed.

    A customer is recomputed if any of their orders were written or reassigned since the start of
    ``ds``. If no customer changed, nothing is written. Active customers span the whole ID range, so
    the mart is unpartitioned and unchanged rows are copied during the rewrite.
    """
    day = logical_date(ds)
    mart = warehouse.customers
    key = "customer_id"
    warehouse.create(mart)
    orders = warehouse.silver.read()
    if not mart.partitions():
        mart.rewrite(build_customer_mart_rows(orders, day))
        refreshed_count = mart.read().count()
    else:
        previous_keys = warehouse.merge_log.since(day).select(key)
        with cached(
            _find_stale_keys(warehouse, mart, key, day, recount)
            .union(previous_keys)
            .distinct()
        ) as stale_keys:
            if refreshed_count := stale_keys.count():
                affected_orders = lookup(
                    orders, stale_keys, [key], "semi", match_nulls=True
                )
                unchanged = lookup(
                    mart.read(), stale_keys, [key], "anti", match_nulls=True
                )
                mart.rewrite(
                    unchanged.unionByName(
                        build_customer_mart_rows(affected_orders, day)
                    )
                )
    log.info("Refreshed %d customer(s) for %s", refreshed_count, day)
    return refreshed_count


def build_customer_mart_rows(orders: DataFrame, ds: Day) -> DataFrame:
    """Aggregate orders into customer mart rows, with ``refreshed_ds`` set to ``ds``."""
    return sales.customer_sales(orders).withColumn(
        "refreshed_ds", lit(logical_date(ds))
    )


def reconcile_sales(warehouse: Warehouse) -> DataFrame:
    """Return discrepancies between the product mart and silver, without modifying either."""
    return sales.reconcile_mart(warehouse.sales.read(), warehouse.silver.read())


def _find_stale_keys(
    warehouse: Warehouse,
    mart: Table,
    key: str,
    since: Day,
    recount: bool,
    dates: Collection[str] | None = None,
) -> DataFrame:
    """Return the ``key`` values whose mart rows are stale relative to silver, not deduplicated.

    For a mart partitioned by order date, ``dates`` optionally limits the partitions scanned.
    """
    orders = warehouse.silver.read(dates)
    stale_keys = sales.changed_since(orders, since).select(key)
    if recount or warehouse.shares_silver:
        return stale_keys.union(sales.miscounted(orders, mart.read(dates), key))
    return stale_keys
