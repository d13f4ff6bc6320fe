import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from orderloom.operators.ancestry import snapshot_ancestry
from orderloom.operators.orders import with_lineage_columns
from orderloom.operators.retention import RetentionPolicy
from orderloom.plans import upkeep
from orderloom.plans.compaction import compact_tables
from orderloom.schemas import (
    BRONZE,
    DATA_FILES,
    INT,
    LONG,
    SNAPSHOTS,
    STORED_OBJECTS,
    build_schema,
)
from orderloom.sources.inventory import table_files
from orderloom.sources.synthetic import synthetic_orders
from orderloom.sources.table import Table, open_external_table
from tests.builders import at, day, files_under, create_df, landed
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.task_metrics import collect_write_task_metrics

FUTURE = date(2999, 1, 1)


def versions(table_name, days, first_id=0):
    return [
        {"snapshot_id": first_id + n, "table_name": table_name, "committed_at": at(n)}
        for n in days
    ]


def set_modification_times(paths, modified_at):
    for path in paths:
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))


@pytest.fixture
def history(spark, tmp_path):
    table = Table(spark, tmp_path / "history", SNAPSHOTS)
    rows = versions("daily", range(10, 20)) + versions(
        "idle", range(1, 7), first_id=100
    )
    table.overwrite(create_df(spark, rows, SNAPSHOTS))
    return table


@pytest.fixture
def upkeep_log(spark, tmp_path):
    return upkeep.MaintenanceLog(spark, tmp_path / "log")


def test_only_partitions_with_five_small_files_are_compacted(spark, warehouse):
    bronze = warehouse.bronze
    for batch_id in range(5):
        rows = [landed("a", on=2), landed(None, on=2)] + [landed("b", on=1)] * (
            batch_id < 4
        )
        bronze.append(create_df(spark, rows, BRONZE))
    rows_before = bronze.read().toArrow()
    untouched_files = bronze.read([day(1)]).inputFiles()

    assert compact_tables(bronze) == {bronze: ["2025-03-02"]}
    assert_same_rows(bronze.read(), rows_before)
    assert len(bronze.read([day(2)]).inputFiles()) == 1
    assert bronze.read([day(1)]).inputFiles() == untouched_files
    assert compact_tables(bronze) == {bronze: []}


def test_compaction_streams_one_file_per_task_without_buffering_rows(spark, tmp_path):
    df = spark.range(200, numPartitions=5).selectExpr("id", "int(id % 20) AS part")
    table = Table(spark, tmp_path / "table", build_schema(id=LONG, part=INT), ["part"])
    table.replace_partitions(df, rebalance=False)
    assert len(table.read().inputFiles()) == 5 * 20

    staging_and_publish_metrics = collect_write_task_metrics(
        spark, tmp_path, lambda: compact_tables(table)
    )
    assert staging_and_publish_metrics == [(10, 0)] * 2 * 20
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_large_partition_is_compacted_into_even_files_near_target_size(
    spark, warehouse
):
    bronze = warehouse.bronze
    orders_df = with_lineage_columns(
        synthetic_orders(spark, day(1), 60_000), day(1), "test"
    )
    bronze.replace_partitions(orders_df.repartition(24), rebalance=False)
    target_bytes = (
        sum(size for (size,) in collect_sorted_rows(table_files(bronze), "size_bytes"))
        // 4
        + 1
    )

    compact_tables(bronze, target_bytes=target_bytes)
    sizes = [size for (size,) in collect_sorted_rows(table_files(bronze), "size_bytes")]
    assert len(sizes) == 4
    assert target_bytes / 2 < sizes[0] and sizes[-1] < min(target_bytes, sizes[0] * 1.1)


@pytest.mark.parametrize("crash", [False, True])
def test_external_table_compaction_preserves_large_file_paths(
    spark, tmp_path, monkeypatch, crash
):
    table_path = str(tmp_path / "theirs")

    def append_files(num_rows, num_files):
        ids_df = spark.range(num_rows, numPartitions=num_files)
        df = ids_df.selectExpr("xxhash64(id) AS `a.b`", "'01' AS month")
        df.write.parquet(table_path, "append", "month")
        return set(spark.read.parquet(table_path).inputFiles())

    def simulate_crash(*_):
        raise OSError("crash made up for the test")

    large_files = append_files(30_000, 3)
    append_files(10, 5)
    table = open_external_table(spark, table_path)
    rows_before = spark.read.parquet(table_path).toArrow()
    if crash:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
            patch.setattr(Table, "_replace", simulate_crash)
            compact_tables(table, target_bytes=80_000)

    compact_tables(table, target_bytes=80_000)
    files_after = set(spark.read.parquet(table_path).inputFiles())
    assert large_files < files_after and len(files_after) == 4
    assert_same_rows(spark.read.parquet(table_path), rows_before)
    assert compact_tables(table, target_bytes=80_000) == {table: []}
    assert set(spark.read.parquet(table_path).inputFiles()) == files_after


def test_expired_snapshots_are_dropped_only_when_delete_is_enabled(history):
    ranked_df = upkeep.expire_history(history, day(20))
    assert collect_sorted_rows(ranked_df.filter("expired"), "snapshot_id") == [
        (10,),
        (11,),
        (12,),
        (101,),
    ]
    assert history.read().count() == 16

    retained_ids = collect_sorted_rows(ranked_df.filter("NOT expired"), "snapshot_id")
    upkeep.expire_history(history, day(20), delete=True)
    assert collect_sorted_rows(history.read(), "snapshot_id") == retained_ids
    assert upkeep.expire_history(history, day(20)).filter("expired").isEmpty()


def test_exported_snapshots_support_dry_run_but_not_deletion(history):
    assert upkeep.expire_history(history.read(), day(20)).filter("expired").count() == 4
    with pytest.raises(TypeError, match="stored table"):
        upkeep.expire_history(history.read(), day(20), delete=True)


def test_adds_new_snapshots_from_export_without_restoring_expired_ones(spark, history):
    exported_df = create_df(spark, versions("daily", range(10, 21)), SNAPSHOTS)
    upkeep.expire_history(history, day(20), delete=True)
    upkeep.add_new_versions(history, exported_df)
    daily_df = history.read().filter("table_name = 'daily'")
    assert collect_sorted_rows(daily_df, "snapshot_id") == [(n,) for n in range(13, 21)]


def test_external_table_snapshot_expiry_requires_version_column(
    spark, tmp_path, upkeep_log
):
    table_path = str(tmp_path / "archive")
    df = create_df(
        spark, [landed("a", ingest_day) for ingest_day in range(1, 8)], BRONZE
    )
    df.coalesce(1).write.partitionBy("ingest_ds").parquet(table_path)
    for version_column, num_expired in ((None, 0), ("ingest_ds", 2)):
        table = open_external_table(spark, table_path, version_column)
        report_df = upkeep.maintain_table(table, upkeep_log, day(20), delete=True)
        assert collect_sorted_rows(report_df, "snapshots_expired", "files_freed") == [
            (num_expired, num_expired)
        ]
    queued_files = collect_sorted_rows(upkeep_log.deletions.read(), "file_path")
    assert [Path(path).parent.name[-10:] for (path,) in queued_files] == [
        "2025-03-01",
        "2025-03-02",
    ]


def test_vacuum_queues_orphan_files_on_request_without_deleting_them(
    spark, tmp_path, upkeep_log
):
    root = tmp_path / "table"
    root.mkdir()
    modified_day_by_file = {
        "old": 16,
        "young": 18,
        "listed": 1,
        "_SUCCESS": 1,
        ".old.crc": 1,
    }
    for name, modified_day in modified_day_by_file.items():
        (root / name).write_text("x")
        set_modification_times([root / name], at(modified_day))
    referenced_df = create_df(spark, [{"file_path": f"file:{root}/listed"}], DATA_FILES)

    orphans_df = upkeep.vacuum_orphans(str(root), referenced_df, day(20))
    assert collect_sorted_rows(orphans_df, "file_path") == [(f"file:{root}/old",)]
    for _ in range(2):
        upkeep.vacuum_orphans(
            str(root), referenced_df, day(20), delete_through=upkeep_log
        )
    assert collect_sorted_rows(
        upkeep_log.deletions.read(), "file_path"
    ) == collect_sorted_rows(orphans_df, "file_path")
    assert len(files_under(root)) == 5


def test_inventory_maintenance_rerun_preserves_queued_deletions(
    spark, history, upkeep_log
):
    removed_snapshot_ids = {
        "freed early": 10,
        "freed last": 13,
        "needed": 14,
        "unknown": 99,
        "current": None,
    }
    files = [
        {
            "file_path": path,
            "table_name": "daily",
            "size_bytes": 1,
            "removed_snapshot_id": snapshot_id,
        }
        for path, snapshot_id in removed_snapshot_ids.items()
    ]
    inputs = (
        history,
        create_df(spark, files, DATA_FILES),
        create_df(spark, [], STORED_OBJECTS),
        upkeep_log,
    )

    upkeep.maintain_inventory(*inputs, day(20))
    assert upkeep_log.deletions.partitions() == []
    for _ in range(2):
        upkeep.maintain_inventory(*inputs, day(20), delete=True)
        queued_files = collect_sorted_rows(upkeep_log.deletions.read(), "file_path")
        assert queued_files == [("freed early",), ("freed last",)]
        assert history.read().count() == 12


def test_detects_stale_temp_files_in_new_and_unwritten_tables(
    spark, warehouse, tmp_path
):
    warehouse.bronze.overwrite(create_df(spark, [landed("a")], BRONZE))
    # Simulate temporary files left behind by crashed writes.
    modified_day_by_file = {
        "bronze/orders/.spark-staging-1/ingest_ds=2025-03-02/old-1": 2,
        "bronze/orders/.spark-staging-1/ingest_ds=2025-03-02/young": 18,
        "silver/orders/_temporary/0/_temporary/attempt_1/old-2": 2,
        "gold/_staging/customer_sales/abandoned/rows/old-3": 2,
    }
    for relative_path, modified_day in modified_day_by_file.items():
        path = tmp_path / "warehouse" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("half a file")
        set_modification_times([path], at(modified_day))
    files_before = files_under(tmp_path)

    report_df = upkeep.maintain_warehouse(warehouse, day(20), delete=True)

    assert collect_sorted_rows(
        report_df.groupBy().sum("orphan_files", "bytes_reclaimed")
    ) == [(3, 33)]
    assert report_df.count() == len(warehouse.tables) + 1
    queued_files = collect_sorted_rows(
        upkeep.MaintenanceLog(spark, warehouse.root).deletions.read(), "file_path"
    )
    assert {Path(path).name for (path,) in queued_files} == {"old-1", "old-2", "old-3"}
    assert files_under(tmp_path) >= files_before


def test_rejects_deletion_for_future_date(spark, warehouse, history, upkeep_log):
    files_df = create_df(spark, [], DATA_FILES)
    objects_df = create_df(spark, [], STORED_OBJECTS)
    for job in (
        lambda: upkeep.expire_history(history, FUTURE, delete=True),
        lambda: upkeep.vacuum_orphans(
            objects_df, files_df, FUTURE, delete_through=upkeep_log
        ),
        lambda: upkeep.maintain_inventory(
            history, files_df, objects_df, upkeep_log, FUTURE, delete=True
        ),
        lambda: upkeep.maintain_warehouse(warehouse, FUTURE, delete=True),
    ):
        with pytest.raises(ValueError, match="future"):
            job()


@pytest.mark.parametrize(
    "unsafe", [{"retain_last": 0}, {"retain_days": -1}, {"orphan_days": 0}]
)
def test_retention_policy_must_protect_current_and_in_progress_files(unsafe):
    with pytest.raises(ValueError):
        RetentionPolicy(**unsafe)


@pytest.mark.parametrize("length", [1, 2, 16, 17])
def test_ancestry_resolves_root_for_any_chain_length(spark, length):
    snapshots_df = spark.range(length).select(
        col("id").alias("snapshot_id"),
        lit("t").alias("table_name"),
        (col("id") - 1).alias("parent_id"),
        lit(at(1)).alias("committed_at"),
    )
    assert collect_sorted_rows(snapshot_ancestry(snapshots_df)) == [
        (n, "t", 0, n, True) for n in range(length)
    ]
