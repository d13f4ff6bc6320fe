import os

import pytest

from orderloom.cli import main
from orderloom.schemas import BRONZE, DATA_FILES, SILVER
from orderloom.sources.landing import day_folder
from orderloom.streaming.monitors import QualityMonitor
from tests.builders import (
    create_df,
    landed,
    order,
    stored,
    write_json_lines,
    write_parquet,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def shop(spark, tmp_path, prefix):
    return ["--root", str(tmp_path / "shop"), "--prefix", prefix]


def test_jobs_share_data_through_persisted_tables(spark, tmp_path, shop, capsys):
    options = [*shop, "--ds", "2025-03-01"]
    assert main(["ingest", *options, "--source-path", "", "--sample-rows", "300"]) == 0
    assert main(["gate", *options]) == 1
    assert "gold not empty" in capsys.readouterr().err
    for command in ("clean", "aggregate", "gate", "customers", "history", "maintain"):
        assert main([command, *options]) == 0
    assert main(["reconcile", *shop]) == 0
    customers_df = spark.table(f"{shop[-1]}gold.customer_sales")
    assert collect_sorted_rows(customers_df.groupBy().sum("orders")) == [(300,)]

    statement = f"SELECT sum(orders) FROM {shop[-1]}gold.daily_product_sales WHERE order_date = :ds"
    output = str(tmp_path / "answer")
    assert (
        main(
            ["sql", statement, *shop, "--date", "ds", "2025-03-01", "--output", output]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [(300,)]


def test_jobs_run_in_place_on_user_specified_tables(spark, tmp_path, shop, prefix):
    tables = {
        layer: f"{prefix}my_{layer}"
        for layer in ("bronze", "silver", "quarantine", "sales")
    }
    bronze_df = create_df(spark, [landed("a", on=2, quantity=3)], BRONZE)
    bronze_df.write.partitionBy("ingest_ds").saveAsTable(tables["bronze"])
    silver_df = create_df(spark, [stored("a", 5), stored("b", 1)], SILVER)
    silver_df.write.partitionBy("order_date").saveAsTable(
        tables["silver"], path=f"{tmp_path}/mine"
    )

    options = [
        *shop,
        "--ds",
        "2025-03-02",
        *(f"--{layer}={name}" for layer, name in tables.items()),
    ]
    for command in ("clean", "aggregate", "gate"):
        assert main([command, *options]) == 0
    assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {tables['silver']}")) == [
        ("order_date=2025-03-01",)
    ]
    assert collect_sorted_rows(spark.table(tables["sales"]), "orders", "units") == [
        (2, 4)
    ]

    manual_df = create_df(spark, [stored("c", 1)], SILVER)
    spark.sql(
        f"INSERT INTO {tables['silver']} BY NAME SELECT * FROM {{rows}}", rows=manual_df
    )
    assert main(["aggregate", *options, "--ds", "2999-01-01"]) == 0
    assert collect_sorted_rows(spark.table(tables["sales"]), "orders", "units") == [
        (3, 5)
    ]


def test_batch_jobs_read_bronze_written_by_stream(tmp_path, shop):
    write_json_lines(tmp_path / day_folder("2025-03-01") / "a.json", [order("a")])
    assert (
        main(
            [
                "stream",
                "landing",
                "--source",
                str(tmp_path),
                "--root",
                f"{tmp_path}/live",
            ]
        )
        == 0
    )
    options = [*shop, "--ds", "2025-03-01", "--bronze", f"{tmp_path}/live/orders"]
    assert [
        main([command, *options]) for command in ("clean", "aggregate", "gate")
    ] == [0, 0, 0]


def test_external_directory_is_compacted_and_scanned_for_orphan_files(spark, tmp_path):
    external_dir = tmp_path / "theirs"
    spark.range(10, numPartitions=5).write.parquet(str(external_dir))
    options = [
        "--source",
        str(external_dir),
        "--root",
        str(tmp_path),
        "--ds",
        "2025-03-20",
        "--delete",
    ]
    assert main(["maintain-folder", *options]) == 0
    (compacted_file,) = spark.read.parquet(str(external_dir)).inputFiles()

    write_parquet(
        tmp_path / "list.parquet", [{"file_path": compacted_file}], DATA_FILES
    )
    write_parquet(external_dir / "stray.parquet", [], BRONZE)
    for path in external_dir.iterdir():
        os.utime(path, (0, 0))
    assert main(["orphans", *options, "--listed", f"{tmp_path}/list.parquet"]) == 0
    deletions_df = spark.read.parquet(f"{tmp_path}/upkeep/deletions")
    assert collect_sorted_rows(deletions_df, "file_path") == [
        (f"file:{external_dir}/stray.parquet",)
    ]


def test_snapshot_expiration_is_idempotent(spark, tmp_path, small_data):
    options = [
        "--data",
        small_data,
        "--root",
        str(tmp_path),
        "--ds",
        "2025-03-26",
        "--delete",
    ]
    expired_counts = []
    for output in (f"{tmp_path}/first", f"{tmp_path}/second"):
        assert main(["maintain-inventory", *options, "--output", output]) == 0
        expired_counts += (
            spark.read.parquet(output).groupBy().sum("snapshots_expired").first()
        )
    assert expired_counts[0] > 0 == expired_counts[1]


def test_quality_gate_failure_exits_nonzero_and_lists_failed_checks(
    tmp_path, shop, capsys
):
    write_json_lines(
        tmp_path / "in" / "orders.json", [order("a"), order("b", quantity=0)]
    )
    assert (
        main(
            ["run", *shop, "--ds", "2025-03-01", "--source-path", str(tmp_path / "in")]
        )
        == 1
    )
    assert "failed for 2025-03-01: quarantine < 5% of bronze" in capsys.readouterr().err


def test_invalid_date_is_rejected_before_job_starts(tmp_path, shop):
    with pytest.raises(SystemExit):
        main(["ingest", *shop, "--ds", "yesterday"])
    assert not (tmp_path / "shop").exists()


def test_load_batches_reports_invalid_records(spark, tmp_path, odd_data, capsys):
    source = f"{odd_data}/itemised_transactions.parquet"
    options = ["--flow", "itemised", "--source", source, "--root", str(tmp_path)]
    assert main(["load-batches", *options]) == 0
    assert "Invalid amount for record" in capsys.readouterr().out


def test_stream_processes_available_source_files(spark, tmp_path):
    write_parquet(
        tmp_path / "in" / "rows.parquet", [landed("a")] * 19 + [landed(None)], BRONZE
    )
    root = str(tmp_path / "monitor")
    assert (
        main(["stream", "quality", "--source", str(tmp_path / "in"), "--root", root])
        == 0
    )
    hourly_df = QualityMonitor(spark, root).hours.read()
    assert collect_sorted_rows(hourly_df, "invalid_ratio", "alert") == [(0.05, True)]
    assert main(["sweep-stream", "quality", "--root", root, "--ds", "2025-03-01"]) == 0


def test_inspect_reports_first_malformed_line(spark, tmp_path):
    lines = [order("a"), "", "{cut off for the test", order("b")]
    write_json_lines(tmp_path / day_folder("2025-03-01") / "a.json", lines)
    output = str(tmp_path / "report")
    options = [
        "--source",
        str(tmp_path),
        "--root",
        str(tmp_path / "shop"),
        "--output",
        output,
    ]
    assert main(["inspect", *options, "--ds", "2025-03-01"]) == 0
    report = collect_sorted_rows(spark.read.parquet(output))
    assert report == [("landing/orders/dt=2025-03-01/a.json", 4, 1, 1, 3, 0, 0)]


def test_query_is_resolved_by_name(spark, small_data, capsys):
    assert main(["query", "touched_partitions", "--data", small_data]) == 0
    assert "rows_to_read" in capsys.readouterr().out
