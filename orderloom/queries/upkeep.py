"""Compaction, retention and storage reports. None of these queries deletes anything."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import Day
from orderloom.operators import ancestry, restore, retention, storage
from orderloom.plans.upkeep import (
    MaintenanceLog,
    expire_history,
    maintain_inventory,
    vacuum_orphans,
)
from orderloom.queries.workspace import LISTING_DS
from orderloom.scratch import scratch_path
from orderloom.sources.datasets import read_dataset

_MIDNIGHT = f"TIMESTAMPTZ '{LISTING_DS} 00:00:00+00'"
_IS_OLD = f"committed_at < {_MIDNIGHT} - INTERVAL 168 HOURS"
_IS_MARKER = "regexp_matches(file_path, '(^|/)[_.][^/]*$')"
_IS_SMALL = "size_bytes < 96 * 1024 * 1024"

_RANKED_VERSIONS = """
    SELECT snapshot_id, table_name, committed_at, row_number() OVER (
        PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS recency_rank
    FROM table_snapshots"""

_FREED_FILES = """
    SELECT DISTINCT file_path, file.table_name, size_bytes, remover.committed_at AS removed_at
    FROM data_files AS file
    JOIN versions AS remover
        ON remover.table_name = file.table_name AND remover.snapshot_id = removed_snapshot_id
    WHERE NOT EXISTS (
        SELECT 1 FROM versions
        WHERE table_name = file.table_name AND NOT expired
            AND recency_rank > remover.recency_rank)"""


def compaction_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the partitions that need compaction across all tables, with the size of each rewrite."""
    return storage.compaction_plan(read_dataset(spark, sf_dir, "data_files"))


COMPACTION_PLAN_SQL = f"""
SELECT table_name, partition_date, count(*) AS current_files,
    count(*) FILTER ({_IS_SMALL}) AS small_files,
    sum(size_bytes) FILTER ({_IS_SMALL})::BIGINT AS small_bytes,
    sum(record_count) FILTER ({_IS_SMALL})::BIGINT AS small_records,
    greatest(ceil(small_bytes / (128 * 1024 * 1024)), 1)::BIGINT AS output_files
FROM (SELECT DISTINCT * FROM data_files WHERE removed_snapshot_id IS NULL)
GROUP BY 1, 2 HAVING small_files >= 5
"""


def expire_versions(
    spark: SparkSession, sf_dir: str, ds: Day = LISTING_DS
) -> DataFrame:
    """Flag snapshots older than seven days as expired, retaining the latest five per table."""
    return expire_history(read_dataset(spark, sf_dir, "table_snapshots"), ds)


EXPIRE_VERSIONS_SQL = f"""
SELECT *, {_IS_OLD} AND recency_rank > 5 AS expired FROM ({_RANKED_VERSIONS})
"""


def expired_data_files(
    spark: SparkSession, sf_dir: str, ds: Day = LISTING_DS
) -> DataFrame:
    """Return the data files that no retained snapshot references once old snapshots expire."""
    snapshots_df = read_dataset(spark, sf_dir, "table_snapshots")
    old_snapshots_df = retention.versions_up_to_oldest_retained(snapshots_df, ds)
    return retention.find_reclaimable_files(
        read_dataset(spark, sf_dir, "data_files"), old_snapshots_df
    )


EXPIRED_DATA_FILES_SQL = f"WITH versions AS ({EXPIRE_VERSIONS_SQL}) {_FREED_FILES}"


def retention_savings(
    spark: SparkSession, sf_dir: str, ds: Day = LISTING_DS
) -> DataFrame:
    """Compare five retention periods by the snapshots, files and bytes each would remove."""
    snapshots_df = read_dataset(spark, sf_dir, "table_snapshots")
    return retention.retention_savings(
        snapshots_df, read_dataset(spark, sf_dir, "data_files"), ds
    )


RETENTION_SAVINGS_SQL = "UNION ALL".join(f"""(
    WITH versions AS (
        SELECT *, committed_at < {_MIDNIGHT} - to_hours(24 * {days}) AND recency_rank > 5 AS expired
        FROM ({_RANKED_VERSIONS}))
    SELECT {days} AS retain_days,
        (SELECT count(*) FROM versions WHERE expired) AS snapshots_expired,
        count(*) AS files_freed, coalesce(sum(size_bytes), 0)::BIGINT AS bytes_freed
    FROM ({_FREED_FILES}) HAVING EXISTS (FROM versions))
    """ for days in (1, 3, 7, 14, 30))


def orphan_files(spark: SparkSession, sf_dir: str, ds: Day = LISTING_DS) -> DataFrame:
    """Find files that no snapshot references and that are too old to belong to an active write."""
    objects_df = read_dataset(spark, sf_dir, "stored_objects")
    return vacuum_orphans(objects_df, read_dataset(spark, sf_dir, "data_files"), ds)


ORPHAN_FILES_SQL = f"""
SELECT * FROM stored_objects
WHERE modified_at < {_MIDNIGHT} - INTERVAL 72 HOURS AND NOT {_IS_MARKER}
    AND file_path NOT IN (SELECT file_path FROM data_files)
"""


def maintain_tables(
    spark: SparkSession, sf_dir: str, ds: Day = LISTING_DS
) -> DataFrame:
    """Report compaction, expiry and reclaimed storage per table from the day's maintenance log."""
    return maintain_inventory(
        read_dataset(spark, sf_dir, "table_snapshots"),
        read_dataset(spark, sf_dir, "data_files"),
        read_dataset(spark, sf_dir, "stored_objects"),
        MaintenanceLog(spark, scratch_path(spark, "upkeep")),
        ds,
    )


MAINTAIN_TABLES_SQL = f"""
WITH compacted AS ({COMPACTION_PLAN_SQL}),
versions AS (
    SELECT *, {_IS_OLD}
        AND recency_rank > if(table_name IN (SELECT table_name FROM compacted), 4, 5) AS expired
    FROM ({_RANKED_VERSIONS})),
freed AS ({_FREED_FILES}),
orphans AS ({ORPHAN_FILES_SQL}),
names(name) AS (
    SELECT table_name FROM table_snapshots
    UNION SELECT table_name FROM data_files UNION SELECT table_name FROM stored_objects)
SELECT name AS table_name,
    (SELECT coalesce(sum(small_files), 0) FROM compacted WHERE table_name = name)::BIGINT
        AS files_compacted,
    (SELECT count(*) FROM versions WHERE table_name = name AND expired) AS snapshots_expired,
    (SELECT count(*) FROM freed WHERE table_name = name) AS files_freed,
    (SELECT count(*) FROM orphans WHERE table_name = name) AS orphan_files,
    (SELECT coalesce(sum(size_bytes), 0) FROM (FROM freed UNION ALL BY NAME FROM orphans)
     WHERE table_name = name)::BIGINT AS bytes_reclaimed
FROM names
"""


def missing_data_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find referenced data files that are missing from storage or have a size mismatch."""
    objects_df = read_dataset(spark, sf_dir, "stored_objects")
    return storage.missing_files(read_dataset(spark, sf_dir, "data_files"), objects_df)


MISSING_DATA_FILES_SQL = """
SELECT DISTINCT file_path, listed.table_name, partition_date,
    if(stored.size_bytes IS NULL, 'missing', 'size_mismatch') AS problem,
    listed.size_bytes AS recorded_bytes, stored.size_bytes AS stored_bytes, record_count,
    removed_snapshot_id IS NULL AS is_current
FROM data_files AS listed LEFT JOIN stored_objects AS stored USING (file_path)
WHERE stored.size_bytes IS DISTINCT FROM listed.size_bytes
"""


def storage_footprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each table's live, historical and unreferenced bytes to help target maintenance."""
    objects_df = read_dataset(spark, sf_dir, "stored_objects")
    return storage.storage_footprint(
        objects_df, read_dataset(spark, sf_dir, "data_files")
    )


STORAGE_FOOTPRINT_SQL = f"""
WITH classified AS (
    SELECT *, sum(size_bytes) OVER (PARTITION BY table_name) AS table_bytes, CASE
        WHEN file_path IN (SELECT file_path FROM data_files WHERE removed_snapshot_id IS NULL)
            THEN 'live'
        WHEN file_path IN (SELECT file_path FROM data_files) THEN 'history'
        WHEN {_IS_MARKER} THEN 'marker'
        ELSE 'unreferenced' END AS category
    FROM stored_objects)
SELECT table_name, category, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
    total_bytes / nullif(table_bytes, 0) AS byte_share, min(modified_at) AS oldest_modified_at
FROM classified GROUP BY table_name, category, table_bytes
"""


def snapshot_ancestry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each snapshot to its root ancestor and identify those abandoned by rollbacks."""
    return ancestry.snapshot_ancestry(read_dataset(spark, sf_dir, "table_snapshots"))


SNAPSHOT_ANCESTRY_SQL = f"""
WITH RECURSIVE links AS (
    SELECT child.snapshot_id AS child_id, parent.snapshot_id AS parent_id
    FROM table_snapshots AS child JOIN table_snapshots AS parent
        ON parent.snapshot_id = child.parent_id AND parent.table_name = child.table_name
    WHERE (parent.committed_at, parent.snapshot_id) < (child.committed_at, child.snapshot_id)),
paths AS (
    SELECT snapshot_id, table_name, snapshot_id AS ancestor_id, 0::BIGINT AS steps
    FROM table_snapshots
    UNION ALL
    SELECT snapshot_id, table_name, parent_id, steps + 1
    FROM paths JOIN links ON child_id = ancestor_id),
lineage AS (
    SELECT ancestor_id FROM paths JOIN ({_RANKED_VERSIONS}) USING (snapshot_id)
    WHERE recency_rank = 1)
SELECT snapshot_id, table_name, arg_max(ancestor_id, steps) AS root_id, max(steps) AS depth,
    snapshot_id IN (FROM lineage) AS in_current_lineage
FROM paths GROUP BY snapshot_id, table_name
"""


def restore_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each snapshot's file, record and byte counts, and whether it can be restored."""
    dataset_names = ("table_snapshots", "data_files", "stored_objects")
    inventory = retention.Inventory(
        *(read_dataset(spark, sf_dir, name) for name in dataset_names)
    )
    return restore.restore_points(inventory)


RESTORE_POINTS_SQL = f"""
WITH versions AS ({_RANKED_VERSIONS}),
files AS (
    SELECT file.*, adder.recency_rank AS added, remover.recency_rank AS removed,
        stored.file_path IS NULL AS damaged
    FROM (SELECT DISTINCT * FROM data_files) AS file
    LEFT JOIN versions AS adder
        ON adder.table_name = file.table_name AND adder.snapshot_id = added_snapshot_id
    LEFT JOIN versions AS remover
        ON remover.table_name = file.table_name AND remover.snapshot_id = removed_snapshot_id
    LEFT JOIN stored_objects AS stored
        ON stored.file_path = file.file_path AND stored.size_bytes = file.size_bytes)
SELECT snapshot_id, versions.table_name, committed_at, count(file_path) AS file_count,
    coalesce(sum(record_count), 0)::BIGINT AS total_records,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (damaged) AS damaged_files, damaged_files = 0 AS restorable
FROM versions LEFT JOIN files
    ON files.table_name = versions.table_name
    AND recency_rank <= coalesce(added, recency_rank) AND recency_rank > coalesce(removed, 0)
GROUP BY 1, 2, 3
"""
