"""Daily table maintenance: compact files, expire old versions, then find orphan files.

Expiration and orphan cleanup are dry runs unless ``delete`` is set. Even then, the jobs do not
delete those files directly. They add the paths to a deletion queue for the storage system's own
tooling to process, so an incorrect listing or root path cannot cause a job to destroy data.
"""

import re
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, regexp_replace, struct

from orderloom.functions.dates import Day, logical_date
from orderloom.operators import retention
from orderloom.operators.frames import union_by_name
from orderloom.operators.retention import (
    DEFAULT_RETENTION,
    EXPIRE,
    FREE,
    ORPHAN,
    RetentionPolicy,
)
from orderloom.operators.skew import lookup
from orderloom.plans.compaction import compact_tables
from orderloom.plans.merging import replace_keys
from orderloom.schemas import DATE, LONG, STRING, build_schema
from orderloom.scratch import cached, cut_lineage
from orderloom.session import create_small_df
from orderloom.sources.files import list_files, qualify_path
from orderloom.sources.inventory import leftover_files, table_files
from orderloom.sources.table import Table
from orderloom.sources.warehouse import Warehouse

_ACTIONS = build_schema(
    table_name=STRING,
    action=STRING,
    file_path=STRING,
    size_bytes=LONG,
    snapshot_id=LONG,
    ds=DATE,
)
_DELETIONS = build_schema(file_path=STRING, size_bytes=LONG, ds=DATE)
_EXPIRIES = build_schema(table_name=STRING, action=STRING, snapshot_id=LONG)
_URI_PREFIX_PATTERN = r"^[\w+.-]+:(?://[^/]*)?"
_VERSION_KEYS = ["table_name", "snapshot_id"]


class MaintenanceLog:
    """Maintenance output tables: planned ``actions`` and approved ``deletions``, by date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.actions = Table(
            spark, f"{root}/upkeep/actions", _ACTIONS, ["ds"], ["action"]
        )
        self.deletions = Table(spark, f"{root}/upkeep/deletions", _DELETIONS, ["ds"])

    def record(self, actions: DataFrame, day: date) -> DataFrame:
        """Overwrite a date's planned actions, and return the stored rows."""
        self.actions.replace_partitions(actions.withColumn("ds", lit(day)), clear=[day])
        return self.actions.read([day])

    def queue_deletions(self, files: DataFrame, day: date) -> None:
        """Upsert files into the deletion queue, keyed by path."""
        queued = files.select("file_path", "size_bytes", lit(day).alias("ds"))
        replace_keys(self.deletions, queued, "file_path")


def maintain_warehouse(
    warehouse: Warehouse,
    ds: Day,
    policy: RetentionPolicy = DEFAULT_RETENTION,
    *,
    delete: bool = False,
) -> DataFrame:
    """Compact all warehouse tables, then run :func:`vacuum_tables`, logging under the root path."""
    day = _validate_maintenance_date(ds, delete)
    tables = [*warehouse.tables.values(), warehouse.merge_log]
    compact_tables(*tables)
    maintenance_log = MaintenanceLog(warehouse.spark, warehouse.root)
    return vacuum_tables(tables, maintenance_log, day, policy, delete=delete)


def vacuum_tables(
    tables: Sequence[Table],
    maintenance_log: MaintenanceLog,
    ds: Day,
    policy: RetentionPolicy = DEFAULT_RETENTION,
    *,
    delete: bool = False,
) -> DataFrame:
    """Find expired versions and orphan files from failed writes, and return a per-table report.

    Expiration applies only to versioned tables, where each date partition is a version with a
    ``yyyyMMdd`` ID. The tables are not modified, so this can run concurrently with other jobs.
    """
    day = _validate_maintenance_date(ds, delete)
    spark = maintenance_log.actions.spark
    expire_actions, file_actions = [], []
    for table in tables:
        if table.versioned and (expired := policy.expired(table.partitions(), day)):
            expire_actions += [
                (table.path, EXPIRE, int(f"{version:%Y%m%d}")) for version in expired
            ]
            file_actions.append(
                retention.build_file_actions(table_files(table, expired), FREE)
            )
    orphans = retention.filter_files_past_grace_period(
        union_by_name(*map(leftover_files, tables)), day, policy
    )
    file_actions.append(retention.build_file_actions(orphans, ORPHAN))

    actions = maintenance_log.record(
        union_by_name(create_small_df(spark, expire_actions, _EXPIRIES), *file_actions),
        day,
    )
    if delete:
        maintenance_log.queue_deletions(_filter_actions(actions, FREE, ORPHAN), day)
    table_names = create_small_df(
        spark, [(table.path,) for table in tables], build_schema(table_name=STRING)
    )
    return retention.build_maintenance_report([table_names], actions)


def maintain_table(
    table: Table,
    maintenance_log: MaintenanceLog,
    ds: Day,
    policy: RetentionPolicy = DEFAULT_RETENTION,
    *,
    delete: bool = False,
) -> DataFrame:
    """Compact and then vacuum a single table, such as an externally written directory."""
    day = _validate_maintenance_date(ds, delete)
    compact_tables(table)
    return vacuum_tables([table], maintenance_log, day, policy, delete=delete)


def maintain_inventory(
    history: Table | DataFrame,
    data_files: DataFrame,
    objects: DataFrame,
    maintenance_log: MaintenanceLog,
    ds: Day,
    policy: RetentionPolicy = DEFAULT_RETENTION,
    *,
    delete: bool = False,
) -> DataFrame:
    """Plan maintenance from version history and file listings, and return a per-table report.

    The files to rewrite, versions to expire and files to delete are written to the log. With
    ``delete``, the deletions are queued and the expired versions are dropped from ``history``.
    """
    day = _validate_maintenance_date(ds, delete)
    inventory = retention.Inventory(
        _read_versions(history, delete), data_files, objects
    )
    with ExitStack() as stack:
        planned_actions = retention.plan_maintenance_actions(
            inventory, day, policy, keep=lambda df: stack.enter_context(cached(df))
        )
        actions = maintenance_log.record(planned_actions, day)
    if delete:
        # Queue files first: dropping a version loses track of which files it removed.
        maintenance_log.queue_deletions(_filter_actions(actions, FREE, ORPHAN), day)
        _drop_versions(history, _filter_actions(actions, EXPIRE))
    return retention.build_maintenance_report(inventory, actions)


def add_new_versions(history: Table, exported: DataFrame) -> None:
    """Add exported versions that are missing from the history, without restoring expired ones.

    Versions expire oldest first, so any that precede a table's oldest stored version are skipped.
    """
    history.recover()
    existing = history.read()
    sort_key = struct("committed_at", "snapshot_id")
    oldest = existing.groupBy("table_name").agg(F.min(sort_key).alias("oldest"))
    missing = lookup(
        exported.join(existing, _VERSION_KEYS, "anti"), oldest, ["table_name"], "left"
    )
    new_versions = missing.filter(isnull("oldest") | (sort_key > col("oldest"))).drop(
        "oldest"
    )
    history.rewrite(existing.unionByName(new_versions))


def expire_history(
    history: Table | DataFrame,
    ds: Day,
    policy: RetentionPolicy = DEFAULT_RETENTION,
    *,
    delete: bool = False,
) -> DataFrame:
    """Rank the versions and flag the expired ones. With ``delete``, also drop them from history."""
    ranked = retention.rank_versions(
        _read_versions(history, delete), _validate_maintenance_date(ds, delete), policy
    )
    if delete:
        _drop_versions(history, ranked.filter("expired"))
    return ranked


def vacuum_orphans(
    objects: DataFrame | str,
    data_files: DataFrame,
    ds: Day,
    policy: RetentionPolicy = DEFAULT_RETENTION,
    *,
    delete_through: MaintenanceLog | None = None,
) -> DataFrame:
    """Return the orphan files in an object listing or under a root directory.

    If ``delete_through`` is set, the orphans are also added to that log's deletion queue.

    For a directory, ``data_files`` must contain absolute paths. The URI scheme and host are ignored
    when comparing, so a different prefix for the same storage cannot mark every file as an orphan.
    """
    day = _validate_maintenance_date(ds, delete=delete_through is not None)
    if isinstance(objects, str):
        root = qualify_path(data_files.sparkSession, objects)
        uri_prefix = re.match(_URI_PREFIX_PATTERN, root)[0]
        path = regexp_replace("file_path", _URI_PREFIX_PATTERN, "")
        data_files = data_files.select(concat(lit(uri_prefix), path).alias("file_path"))
        objects = list_files(data_files.sparkSession, root)
    orphans = retention.orphan_files(objects, data_files, day, policy)
    if delete_through:
        delete_through.queue_deletions(orphans, day)
    return orphans


def _validate_maintenance_date(ds: Day, delete: bool) -> date:
    """Return the logical date, rejecting future dates when ``delete`` is set.

    Ages are measured from this date, so a future date would shorten the grace period that protects
    in-progress writes.
    """
    day = logical_date(ds)
    if delete and day > datetime.now(UTC).date():
        raise ValueError(f"Refusing to delete for the future date {day}")
    return day


def _read_versions(history: Table | DataFrame, delete: bool) -> DataFrame:
    """Read the versions, materializing them if ``delete`` is set so they survive the rewrite."""
    if not delete:
        return history.read() if isinstance(history, Table) else history
    if not isinstance(history, Table):
        raise TypeError(
            "Versions can be dropped only from a history that is a stored table"
        )
    history.recover()
    return cut_lineage(history.read())


def _filter_actions(actions: DataFrame, *action_types: str) -> DataFrame:
    return actions.filter(col("action").isin(*action_types))


def _drop_versions(history: Table, expired: DataFrame) -> None:
    history.overwrite(
        history.read().join(expired.select(_VERSION_KEYS), _VERSION_KEYS, "anti")
    )
