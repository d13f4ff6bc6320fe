"""Scratch warehouses and landing zones populated from the exported datasets."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from typing import Literal

from pyspark.sql import SparkSession

from orderloom.scratch import scratch_path
from orderloom.sources.catalog import create_namespace, unregister_scratch_table
from orderloom.sources.datasets import read_dataset
from orderloom.sources.landing import restore_files
from orderloom.sources.warehouse import Warehouse

# The last date merged into the exported silver table, and the date of the storage listing.
LAST_MERGED_DS = date(2025, 3, 9)
LISTING_DS = date(2025, 3, 26)

Layer = Literal["bronze", "silver"]


def open_warehouse(
    spark: SparkSession,
    sf_dir: str,
    *,
    attach: Collection[Layer] = (),
    copy: Collection[Layer] = (),
    catalog: bool = False,
    names: Mapping[str, str] | None = None,
    drain_readers: Callable[[], object] | None = None,
) -> Warehouse:
    """Create a scratch warehouse, reading ``attach`` layers in place and copying ``copy`` layers.

    Only layers that a job modifies need to be copied. With ``catalog`` or per-layer ``names``,
    catalog entries left by an earlier scratch warehouse are replaced. Entries for non-scratch
    tables are never replaced.
    """
    root = scratch_path(spark, "warehouse")
    exported_dfs = {
        layer: read_dataset(spark, sf_dir, f"{layer}_orders")
        for layer in (*attach, *copy)
    }
    layer_sources = {layer: exported_dfs[layer] for layer in attach}
    for layer, name in (names or {}).items():
        create_namespace(spark, name.partition(".")[0], root)
        unregister_scratch_table(spark, name)
        layer_sources[layer] = name
    warehouse = Warehouse(
        spark, root, catalog=catalog, drain_readers=drain_readers, **layer_sources
    )
    if catalog:
        for name in warehouse.tables:
            unregister_scratch_table(spark, name)
    for layer in copy:
        table = warehouse.tables[f"{layer}.orders"]
        warehouse.create(table)
        table.overwrite(exported_dfs[layer])
    return warehouse


def open_landing_zone(
    spark: SparkSession, sf_dir: str, keep_paths: bool = False
) -> tuple[str, list[date]]:
    """Write the exported lines to files in a new landing zone and return its root and dates."""
    root = scratch_path(spark, "landing")
    return root, restore_files(
        read_dataset(spark, sf_dir, "landing_lines"), root, keep_paths
    )
