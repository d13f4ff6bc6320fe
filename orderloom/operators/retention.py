"""Snapshot expiration and cleanup of unreferenced data files.

A table's snapshots are ordered by commit time and then by id. Ages are measured from UTC
midnight at the start of the logical date.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderloom.functions.dates import Day, logical_date, utc_midnight
from orderloom.operators.frames import union_by_name
from orderloom.operators.skew import lookup, add_row_numbers, top_n_per_group
from orderloom.operators.storage import files_to_compact, is_marker_file
from orderloom.scratch import cut_lineage

# Maintenance actions: compact a small file, expire a snapshot, delete a file referenced only by
# expired snapshots, or delete an orphan file that no snapshot ever referenced.
COMPACT = "compact"
EXPIRE = "expire"
FREE = "free"
ORPHAN = "orphan"


class Inventory(NamedTuple):
    """Snapshots, data file metadata and the storage listing for a set of tables."""

    snapshots: DataFrame
    data_files: DataFrame
    objects: DataFrame


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention settings. ``orphan_days`` must exceed the duration of the longest write."""

    retain_days: int = 7
    retain_last: int = 5
    orphan_days: int = 3

    def __post_init__(self) -> None:
        if self.retain_days < 0 or self.retain_last < 1 or self.orphan_days < 1:
            raise ValueError(f"{self} could give up current or half-written files")

    def expired(self, versions: Iterable[Day], ds: Day) -> list[date]:
        """Return the daily versions of a single table that have expired as of ``ds``."""
        cutoff = logical_date(ds) - timedelta(days=self.retain_days)
        candidates = sorted(map(logical_date, versions))[: -self.retain_last]
        return [version for version in candidates if version < cutoff]


DEFAULT_RETENTION = RetentionPolicy()


def rank_versions(
    snapshots: DataFrame, ds: Day, policy: RetentionPolicy = DEFAULT_RETENTION
) -> DataFrame:
    """Rank each table's snapshots from newest to oldest and flag the expired ones."""
    versions = snapshots.select("snapshot_id", "table_name", "committed_at")
    ranked = add_row_numbers(versions, ["table_name"], _recency_order(), "recency_rank")
    return ranked.withColumn("expired", _has_expired(ds, policy))


def versions_up_to_oldest_retained(
    snapshots: DataFrame,
    ds: Day,
    policy: RetentionPolicy = DEFAULT_RETENTION,
    committing: DataFrame | None = None,
) -> DataFrame:
    """Return each table's expired snapshots and its oldest retained one, with an ``expired`` flag.

    Tables listed in ``committing`` have a pending commit, whose snapshot counts towards
    ``retain_last``.
    """
    versions = snapshots.select("table_name", "committed_at", "snapshot_id")
    latest = top_n_per_group(
        versions, ["table_name"], _recency_order(), policy.retain_last, "place"
    )
    if committing is not None:
        evicted = committing.select(
            "table_name", lit(policy.retain_last).alias("place")
        )
        latest = latest.join(evicted.distinct(), ["table_name", "place"], "anti")

    sort_key = struct("committed_at", "snapshot_id")
    retained = versions.filter(~_is_past_retention(ds, policy)).unionByName(
        latest.drop("place")
    )
    oldest_retained = retained.groupBy("table_name").agg(
        F.min(sort_key).alias("oldest")
    )
    return (
        lookup(versions, oldest_retained, ["table_name"], "left")
        .filter(isnull("oldest") | (sort_key <= col("oldest")))
        .select(
            *versions.columns, (~sort_key.eqNullSafe(col("oldest"))).alias("expired")
        )
    )


def find_reclaimable_files(data_files: DataFrame, old_versions: DataFrame) -> DataFrame:
    """Return the files that no retained snapshot references.

    ``old_versions`` is the output of :func:`versions_up_to_oldest_retained`. A file is referenced
    only by snapshots before the one that removed it. Current files and files removed by an
    unknown snapshot are never reclaimed.
    """
    removals = old_versions.select(
        "table_name",
        col("snapshot_id").alias("removed_snapshot_id"),
        col("committed_at").alias("removed_at"),
    )
    reclaimable = lookup(
        _removed_files(data_files), removals, ["table_name", "removed_snapshot_id"]
    )
    return reclaimable.select("file_path", "table_name", "size_bytes", "removed_at")


def retention_savings(
    snapshots: DataFrame,
    data_files: DataFrame,
    ds: Day,
    periods: Sequence[int] = (1, 3, 7, 14, 30),
    policy: RetentionPolicy = DEFAULT_RETENTION,
) -> DataFrame:
    """Compute the savings across all tables for each ``retain_days`` value in ``periods``.

    A file is reclaimable once the snapshot preceding its removal expires, or immediately if there
    is none. Files are pre-aggregated by that snapshot to avoid processing each file once per
    period. The result is empty if there are no snapshots.
    """
    ranked = cut_lineage(rank_versions(snapshots, ds, policy))
    removed_totals = (
        _removed_files(data_files)
        .groupBy("table_name", col("removed_snapshot_id").alias("snapshot_id"))
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
        .join(ranked, ["table_name", "snapshot_id"])
        .selectExpr("table_name", "recency_rank + 1 AS recency_rank", "files", "bytes")
    )
    expiry_by_period = [
        struct(
            lit(days).alias("retain_days"),
            _has_expired(ds, replace(policy, retain_days=days)).alias("expired"),
        )
        for days in sorted(set(periods))
    ]
    is_reclaimable = "committed_at IS NULL OR expired"
    return (
        ranked.join(removed_totals, ["table_name", "recency_rank"], "full")
        .select("committed_at", "files", "bytes", inline(array(*expiry_by_period)))
        .groupBy("retain_days")
        .agg(
            count_if("expired").alias("snapshots_expired"),
            expr(
                f"ifnull(sum(files) FILTER (WHERE {is_reclaimable}), 0) AS files_freed"
            ),
            expr(
                f"ifnull(sum(bytes) FILTER (WHERE {is_reclaimable}), 0) AS bytes_freed"
            ),
        )
    )


def filter_files_past_grace_period(
    objects: DataFrame, ds: Day, policy: RetentionPolicy = DEFAULT_RETENTION
) -> DataFrame:
    """Return the non-marker files that are too old to belong to an in-progress write."""
    return objects.filter(
        (col("modified_at") < utc_midnight(ds, policy.orphan_days)) & ~is_marker_file()
    )


def orphan_files(
    objects: DataFrame,
    data_files: DataFrame,
    ds: Day,
    policy: RetentionPolicy = DEFAULT_RETENTION,
) -> DataFrame:
    """Return the files from :func:`filter_files_past_grace_period` that no snapshot references."""
    referenced = data_files.select("file_path").distinct()
    return filter_files_past_grace_period(objects, ds, policy).join(
        referenced, "file_path", "anti"
    )


def plan_maintenance_actions(
    inventory: Inventory,
    ds: Day,
    policy: RetentionPolicy = DEFAULT_RETENTION,
    keep: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """Plan compaction and the snapshot expirations and file deletions after it, one row per action.

    ``keep`` materializes the two DataFrames that are used twice, so each is computed only once.
    """
    compactions = keep(
        build_file_actions(files_to_compact(inventory.data_files), COMPACT)
    )
    old_versions = keep(
        versions_up_to_oldest_retained(
            inventory.snapshots, ds, policy, committing=compactions
        )
    )
    expirations = old_versions.filter("expired").select(
        "table_name", lit(EXPIRE).alias("action"), "snapshot_id"
    )
    deletions = build_file_actions(
        find_reclaimable_files(inventory.data_files, old_versions), FREE
    )
    orphans = orphan_files(inventory.objects, inventory.data_files, ds, policy)
    return union_by_name(
        compactions, expirations, deletions, build_file_actions(orphans, ORPHAN)
    )


def build_file_actions(files: DataFrame, action: str) -> DataFrame:
    """Build one row per file with the given ``action``."""
    return files.select(
        "table_name", lit(action).alias("action"), "file_path", "size_bytes"
    )


def build_maintenance_report(
    inventory: Iterable[DataFrame], actions: DataFrame
) -> DataFrame:
    """Report action counts by type and bytes reclaimed for each table in the inventory."""
    table_names = (df.select("table_name") for df in inventory)
    action = col("action")
    reclaimed_bytes = when(action.isin(FREE, ORPHAN), col("size_bytes")).otherwise(0)
    return (
        union_by_name(actions, *table_names)
        .groupBy("table_name")
        .agg(
            count_if(action == COMPACT).alias("files_compacted"),
            count_if(action == EXPIRE).alias("snapshots_expired"),
            count_if(action == FREE).alias("files_freed"),
            count_if(action == ORPHAN).alias("orphan_files"),
            F.sum(reclaimed_bytes).alias("bytes_reclaimed"),
        )
    )


def _recency_order() -> list[Column]:
    return [desc("committed_at"), desc("snapshot_id")]


def _is_past_retention(ds: Day, policy: RetentionPolicy) -> Column:
    return col("committed_at") < utc_midnight(ds, policy.retain_days)


def _has_expired(ds: Day, policy: RetentionPolicy) -> Column:
    return _is_past_retention(ds, policy) & (col("recency_rank") > policy.retain_last)


def _removed_files(data_files: DataFrame) -> DataFrame:
    removed = data_files.filter(isnotnull("removed_snapshot_id"))
    return removed.select(
        "file_path", "table_name", "removed_snapshot_id", "size_bytes"
    ).distinct()
