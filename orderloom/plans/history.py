"""Persist order changes from the daily merges as a change feed and an SCD Type 2 history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.functions.dates import Day, is_in_dates, logical_date
from orderloom.operators.history import change_feed, version_history
from orderloom.operators.orders import get_daily_versions
from orderloom.operators.skew import lookup
from orderloom.plans.merging import Matches, rewrite_keys
from orderloom.schemas import ORDER_FIELDS
from orderloom.sources.table import Table
from orderloom.sources.warehouse import Warehouse


def publish_changes(warehouse: Warehouse, *days: Day) -> None:
    """Overwrite the change feed for the given ingest dates.

    Earlier bronze partitions are not read. Each order's previous state comes from the history
    table, so :func:`extend_history` must already have processed the earlier dates.
    """
    dates = [logical_date(ds) for ds in days]
    warehouse.create(warehouse.changes)
    if not dates:
        return
    start = min(dates)
    ingest_dates = warehouse.landed_dates()
    versions = get_daily_versions(
        warehouse.bronze.read(d for d in ingest_dates if start <= d <= max(dates))
    )
    versions = versions.select(*ORDER_FIELDS, "ingest_ds")
    if any(day < start for day in ingest_dates):
        prior_dates = [
            day
            for day in _other_partition_dates(warehouse.history, dates)
            if day < start
        ]
        still_valid = col("is_current") | (col("valid_to") >= start)
        prior_versions = _history_to_versions(
            warehouse.history.read(prior_dates).filter(still_valid)
        )
        versions = versions.union(
            lookup(prior_versions, versions.select("order_id"), ["order_id"], "semi")
        )
    feed = change_feed(versions).filter(is_in_dates("ingest_ds", dates))
    warehouse.changes.replace_partitions(feed, clear=dates)


def extend_history(warehouse: Warehouse, *days: Day) -> None:
    """Close superseded versions and insert new ones for the given ingest dates.

    A date can be reprocessed, even with different data, as long as all later dates in the history
    are included. The history omits unchanged redeliveries, so those must be reread from bronze.
    """
    dates = [logical_date(ds) for ds in days]
    history = warehouse.history
    if later_dates := [
        day for day in _other_partition_dates(history, dates) if day > min(dates)
    ]:
        raise ValueError(
            f"The history reaches {max(later_dates)}; run the dates up to it together"
        )
    warehouse.create(history)

    new_versions = get_daily_versions(warehouse.bronze.read(dates)).selectExpr(
        *ORDER_FIELDS, "ingest_ds AS valid_from", "true AS landed"
    )
    old_versions = history.read(dates).selectExpr(
        *ORDER_FIELDS, "valid_from", "false AS landed"
    )
    incoming = new_versions.union(old_versions)

    def build_replacements(matches: Matches | None) -> DataFrame:
        versions = _history_to_versions(incoming.filter("landed"))
        if matches:
            versions = versions.union(
                _history_to_versions(
                    matches.rows.filter(~is_in_dates("valid_from", dates))
                )
            )
        return version_history(versions)

    rewrite_keys(history, incoming, "order_id", build_replacements)


def _history_to_versions(history: DataFrame) -> DataFrame:
    return history.selectExpr(*ORDER_FIELDS, "valid_from AS ingest_ds")


def _other_partition_dates(table: Table, dates: list[date]) -> set[date]:
    return set(map(logical_date, table.partitions())) - set(dates) if dates else set()
