"""Ingest daily orders into the bronze table."""

import logging
import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame

from orderloom.functions.dates import Clock, Day, logical_date, wall_clock
from orderloom.operators.frames import union_by_name
from orderloom.operators.landing_reports import (
    file_report,
    line_shapes,
    malformed_lines,
)
from orderloom.operators.orders import conform_to_schema, with_lineage_columns
from orderloom.schemas import ORDER
from orderloom.scratch import cut_lineage
from orderloom.sources.landing import parse_lines, read_lines
from orderloom.sources.synthetic import SAMPLE_ROWS, synthetic_orders
from orderloom.sources.table import Table
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SYNTHETIC_SOURCE = "synthetic"


def ingest_orders(
    warehouse: Warehouse,
    ds: Day,
    source_path: str | None = None,
    *,
    landing_root: str = "",
    sample_rows: int = SAMPLE_ROWS,
    clock: Clock = wall_clock,
) -> int:
    """Overwrite a date's bronze partition from JSON Lines files, and return its row count.

    ``source_path`` may be relative to ``landing_root`` and is recorded as given. If it is ``None``
    or an empty string, ``sample_rows`` synthetic orders are ingested instead.
    """
    day = logical_date(ds)
    if source_path:
        return ingest_files(
            warehouse, {day: source_path}, landing_root=landing_root, clock=clock
        )
    sample = synthetic_orders(warehouse.spark, day, sample_rows)
    return land_orders(warehouse, sample, day, SYNTHETIC_SOURCE, clock)


def ingest_files(
    warehouse: Warehouse,
    source_paths: Mapping[Day, str],
    *,
    landing_root: str = "",
    clock: Clock = wall_clock,
) -> int:
    """Overwrite each date's bronze partition from its path in one write; return the row count."""
    if not source_paths:
        return 0
    daily_dfs = []
    for ds, path in source_paths.items():
        lines = read_lines(warehouse.spark, posixpath.join(landing_root, path))
        daily_dfs.append(with_lineage_columns(lines, ds, path, clock))
    return _overwrite_bronze_partitions(
        warehouse, parse_lines(union_by_name(*daily_dfs)), *source_paths
    )


def land_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    ds: Day,
    source: str,
    clock: Clock = wall_clock,
) -> int:
    """Overwrite a date's bronze partition with orders from any source, and return its row count.

    An empty DataFrame clears the partition.
    """
    return _overwrite_bronze_partitions(
        warehouse,
        with_lineage_columns(conform_to_schema(orders, ORDER), ds, source, clock),
        ds,
    )


def inspect_landing(lines: DataFrame, repair_table: Table) -> DataFrame:
    """Overwrite the input dates in ``repair_table`` with malformed lines; return a file report."""
    classified_lines = cut_lineage(line_shapes(lines))
    repair_table.replace_partitions(
        malformed_lines(classified_lines),
        clear=repair_table.partitions_of(classified_lines),
    )
    return file_report(classified_lines)


def _overwrite_bronze_partitions(
    warehouse: Warehouse, orders: DataFrame, *days: Day
) -> int:
    warehouse.create(warehouse.bronze)
    warehouse.bronze.replace_partitions(orders, clear=days)
    row_count = warehouse.bronze.read(days).count()
    log.info("Landed %d rows for %s", row_count, ", ".join(map(str, days)))
    return row_count
