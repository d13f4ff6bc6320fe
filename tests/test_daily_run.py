"""End-to-end tests of the daily pipeline on three days of synthetic orders."""

import os

import pytest
from pyspark.errors import AnalysisException

from orderloom.functions.dates import nightly_clock
from orderloom.operators import sales
from orderloom.operators.retention import RetentionPolicy
from orderloom.operators.sales import customer_sales
from orderloom.plans.clean import clean_orders
from orderloom.plans.daily import backfill, run_day
from orderloom.plans.gate import QualityGateError
from orderloom.plans.ingest import ingest_orders, land_orders
from orderloom.plans.marts import reconcile_sales, refresh_customers, refresh_sales
from orderloom.plans.upkeep import MaintenanceLog
from orderloom.plans.withdrawal import withdraw
from orderloom.queries.cleaning import MERGED_SILVER_SQL, QUARANTINE_ORDERS_SQL
from orderloom.queries.runs import BACKFILL_SALES_MART_SQL, backfill_sales_mart
from orderloom.queries.workspace import open_warehouse
from orderloom.schemas import BRONZE, ORDER, SILVER
from orderloom.sources.warehouse import AttachedLayer
from tests.builders import (
    at,
    day,
    files_under,
    create_df,
    landed,
    order,
    stored,
    write_json_lines,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows

DAY_ONE_VALID_ORDERS = [
    order("A", quantity=2, unit_price=10.0, status="PAID"),
    order("B", customer_id=2, unit_price=5.01, status="CANCELLED"),
    order("C", product_id=20, unit_price=4.0),
    order(
        "C",
        product_id=20,
        quantity=3,
        unit_price=4.0,
        status="PAID",
        order_ts=at(1, 11),
    ),
    order("D", product_id=20, unit_price=7.0, status=None),
    order("E", product_id=None, unit_price=0.0),
]
ORDERS_BY_DAY = {
    1: [
        *DAY_ONE_VALID_ORDERS,
        order(None),
        order("G", quantity=0),
        order("J", quantity=None),
    ],
    2: [
        order("A", quantity=2, unit_price=10.0, status="CANCELLED"),
        order("L", customer_id=7, unit_price=8.0, status="PAID", order_ts=at(2, 9)),
    ],
    3: [
        order("L", customer_id=8, unit_price=8.0, status="PAID", order_ts=at(3, 9)),
        order("C", product_id=20, quantity=0),
    ],
}
EXPECTED_SALES_MART = [
    (day(1), None, 1, 1, 0.0, 0.0, 0),
    (day(1), 10, 2, 3, 0.0, 12.51, 2),
    (day(1), 20, 2, 4, 12.0, 9.5, 0),
    (day(3), 10, 1, 1, 8.0, 8.0, 0),
]


@pytest.fixture
def run(warehouse, tmp_path):
    def run_pipeline(ingest_day, after_step=None):
        source = tmp_path / "landing" / str(ingest_day)
        write_json_lines(source / "orders.json", ORDERS_BY_DAY[ingest_day])
        run_day(
            warehouse,
            day(ingest_day),
            str(source),
            clock=nightly_clock,
            after_step=after_step,
        )

    return run_pipeline


@pytest.fixture
def backlog(spark, warehouse):
    """Return a warehouse with all three days loaded into bronze but not merged into silver."""
    rows = [
        landed(on=ingest_day, **row)
        for ingest_day, orders in ORDERS_BY_DAY.items()
        for row in orders
    ]
    warehouse.bronze.overwrite(create_df(spark, rows, BRONZE))
    return warehouse


def read_sales_mart(warehouse):
    return collect_sorted_rows(warehouse.sales.read().drop("computed_at"))


def test_corrections_update_mart_and_gate_failure_blocks_only_maintenance(
    warehouse, run
):
    steps = []
    with pytest.raises(QualityGateError) as exc_info:
        run(1, steps.append)
    assert exc_info.value.failed_checks == ["quarantine < 5% of bronze"]
    assert steps == ["ingest", "quarantine", "merge", "aggregate"]
    assert (day(1), 10, 2, 3, 20.0, 12.51, 1) in read_sales_mart(warehouse)

    run(2, steps.append)
    assert steps[-2:] == ["gate", "upkeep"]
    first_date_files = warehouse.sales.read([day(1)]).inputFiles()

    with pytest.raises(QualityGateError) as exc_info:
        run(3)
    assert exc_info.value.failed_checks == ["quarantine < 5% of bronze"]
    assert read_sales_mart(warehouse) == EXPECTED_SALES_MART
    assert warehouse.sales.read([day(1)]).inputFiles() == first_date_files


def test_retry_after_post_merge_failure_drops_emptied_partition(warehouse, run):
    def fail_after_merge(step):
        if step == "merge":
            raise InterruptedError

    run(2)
    with pytest.raises(InterruptedError):
        run(3, fail_after_merge)
    assert collect_sorted_rows(
        reconcile_sales(warehouse), "order_date", "problem", "revenue_gap"
    ) == [
        (day(2), "extra", -8.0),
        (day(3), "missing", 8.0),
    ]

    with pytest.raises(QualityGateError):
        run(3)
    assert reconcile_sales(warehouse).isEmpty()
    assert warehouse.sales.partitions() == ["2025-03-01", "2025-03-03"]
    assert (warehouse.bronze.read().count(), warehouse.quarantine.read().count()) == (
        4,
        1,
    )


def test_backfill_matches_daily_merges_and_is_idempotent(backlog):
    for ingest_day in ORDERS_BY_DAY:
        clean_orders(backlog, day(ingest_day), clock=nightly_clock)
    incremental_results = [
        backlog.silver.read().toArrow(),
        backlog.quarantine.read().toArrow(),
    ]
    for table in (backlog.silver, backlog.quarantine):
        table.overwrite(table.read([]))

    for _ in range(2):
        backfill(backlog, day(1), clock=nightly_clock)
        assert_same_rows(backlog.silver.read(), incremental_results[0])
        assert_same_rows(backlog.quarantine.read(), incremental_results[1])
        assert read_sales_mart(backlog) == EXPECTED_SALES_MART


def test_incremental_runs_match_full_rebuild_on_edge_case_data(spark, odd_data):
    warehouse = open_warehouse(spark, odd_data, attach=["bronze"], copy=["silver"])
    for ds in warehouse.landed_dates():
        clean_orders(warehouse, ds, clock=nightly_clock)
        refresh_sales(warehouse, ds, clock=nightly_clock)
        refresh_customers(warehouse, ds)

    assert_matches_sql(warehouse.silver.read(), MERGED_SILVER_SQL, odd_data)
    assert_matches_sql(warehouse.quarantine.read(), QUARANTINE_ORDERS_SQL, odd_data)
    mart_df = warehouse.sales.read().drop("computed_at")
    assert_matches_sql(mart_df, BACKFILL_SALES_MART_SQL, odd_data)
    customers_df = warehouse.customers.read().drop("refreshed_ds")
    assert_same_rows(customers_df, customer_sales(warehouse.silver.read()))


def test_backfill_rejects_reversed_date_range(warehouse):
    with pytest.raises(ValueError, match="forward"):
        backfill(warehouse, day(2), day(1))


def test_partial_backfill_preserves_later_merges(backlog):
    backfill(backlog, day(1), day(2), clock=nightly_clock)
    backfill(backlog, day(1), day(1), clock=nightly_clock)
    orders_df = backlog.silver.read().filter("order_id IN ('A', 'L')")
    assert collect_sorted_rows(orders_df, "status", "order_date") == [
        ("CANCELLED", day(1)),
        ("PAID", day(2)),
    ]


def test_backfill_lists_bronze_partitions_once(spark, odd_data, monkeypatch):
    scans = []
    original_partitions = AttachedLayer.partitions

    def partitions_spy(layer):
        scans.append(layer)
        return original_partitions(layer)

    monkeypatch.setattr(AttachedLayer, "partitions", partitions_spy)
    assert_matches_sql(
        backfill_sales_mart(spark, odd_data), BACKFILL_SALES_MART_SQL, odd_data
    )
    assert len(scans) == 1


def test_backfill_with_explicit_ingest_dates_respects_range_and_later_corrections(
    backlog,
):
    assert backfill(backlog, day(1), landed=[]) == 0
    dates = [day(3), "2025-03-01", day(2)]
    backfill(backlog, day(1), day(2), landed=dates, clock=nightly_clock)
    backfill(backlog, day(1), day(1), landed=dates, clock=nightly_clock)
    orders_df = backlog.silver.read().filter("order_id IN ('A', 'L')")
    assert collect_sorted_rows(orders_df, "status", "order_date") == [
        ("CANCELLED", day(1)),
        ("PAID", day(2)),
    ]
    assert reconcile_sales(backlog).isEmpty()


def test_refresh_aggregates_only_changed_partitions(backlog, monkeypatch):
    backfill(backlog, day(1), day(2), clock=nightly_clock)
    clean_orders(backlog, day(3), clock=nightly_clock)
    aggregated_ids = []
    original_aggregate = sales.daily_product_sales

    def aggregate_spy(orders_df):
        aggregated_ids.extend(collect_sorted_rows(orders_df, "order_id"))
        return original_aggregate(orders_df)

    monkeypatch.setattr(sales, "daily_product_sales", aggregate_spy)
    monkeypatch.delattr(sales, "miscounted")
    assert refresh_sales(backlog, day(3)) == 2
    assert (
        aggregated_ids == [("L",)] and read_sales_mart(backlog) == EXPECTED_SALES_MART
    )


@pytest.mark.parametrize("recount", [False, True])
def test_refresh_change_detection_skips_known_stale_partitions(
    spark, warehouse, reads, recount
):
    silver = warehouse.silver
    rows = [*[stored("moved", 1)] * 2, stored(None, 1), stored("b", 2), stored(None, 3)]
    silver.overwrite(create_df(spark, rows, SILVER))
    refresh_sales(warehouse, day(3))
    updates = [landed("moved", 5, order_ts=at(5)), landed("late", 5, order_ts=at(2))]
    warehouse.bronze.overwrite(create_df(spark, updates, BRONZE))
    clean_orders(warehouse, day(5), clock=nightly_clock)
    if recount:
        silver.append(create_df(spark, [stored("by hand", 3)], SILVER))
    reads.clear()

    assert refresh_sales(warehouse, day(5), recount=recount) == (4 if recount else 3)
    assert reconcile_sales(warehouse).isEmpty()
    assert reads[silver.path][0] == ["2025-03-02", "2025-03-03"]


def test_refresh_includes_previous_partition_of_moved_order(spark, backlog):
    backfill(backlog, day(1), clock=nightly_clock)
    land_orders(
        backlog, create_df(spark, [order("D", order_ts=at(4))], ORDER), day(4), "moved"
    )
    for _ in range(2):
        clean_orders(backlog, day(4), clock=nightly_clock)
    assert refresh_sales(backlog, day(4)) == 2
    assert reconcile_sales(backlog).isEmpty()


def test_daily_run_performs_compaction_expiration_and_orphan_detection(
    spark, warehouse, tmp_path
):
    for merge_day in range(1, 6):
        warehouse.bronze.append(create_df(spark, [landed("early")], BRONZE))
        warehouse.merge_log.begin(day(merge_day))
    orphan_file = tmp_path / "warehouse/silver/orders/.spark-staging-1/part"
    write_json_lines(orphan_file, ["the leftover of a crash, made up for the test"])
    os.utime(orphan_file, (0, 0))
    write_json_lines(tmp_path / "in" / "orders.json", ORDERS_BY_DAY[2])

    run_day(
        warehouse,
        day(20),
        str(tmp_path / "in"),
        policy=RetentionPolicy(retain_last=4),
        delete=True,
    )
    log = MaintenanceLog(spark, warehouse.root)
    assert len(warehouse.bronze.read([day(1)]).inputFiles()) == 1
    assert collect_sorted_rows(log.actions.read(), "action") == [
        ("expire",),
        ("expire",),
        ("orphan",),
    ]
    assert collect_sorted_rows(log.deletions.read(), "file_path") == [
        (f"file:{orphan_file}",)
    ]


def test_remerging_old_date_overwrites_newer_corrections(backlog):
    clean_orders(backlog, day(1), day(2))
    assert clean_orders(backlog, day(1)) == 3
    assert collect_sorted_rows(
        backlog.silver.read().filter("order_id = 'A'"), "status"
    ) == [("PAID",)]
    assert backlog.quarantine.read().count() == 3


def test_reingesting_valid_orders_clears_quarantine_partition(spark, backlog):
    clean_orders(backlog, day(1), day(3))
    assert (
        land_orders(
            backlog, create_df(spark, DAY_ONE_VALID_ORDERS, ORDER), day(1), "again"
        )
        == 6
    )
    assert clean_orders(backlog, day(1)) == 0
    assert backlog.quarantine.partitions() == ["2025-03-03"]


def test_blank_input_clears_partition_but_missing_path_does_not(backlog, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_orders(backlog, day(1), str(tmp_path / "mistyped"))
    write_json_lines(tmp_path / "blank" / "orders.json", ["", " "])
    assert ingest_orders(backlog, day(2), str(tmp_path / "blank")) == 0
    assert backlog.landed_dates() == [day(1), day(3)]


def test_mart_refresh_skips_writes_when_source_is_unchanged(backlog, tmp_path):
    backfill(backlog, day(1), clock=nightly_clock)
    refresh_customers(backlog, day(3))
    files_before = files_under(tmp_path)

    assert refresh_sales(backlog, day(4)) == 0
    refresh_customers(backlog, day(4))
    assert files_under(tmp_path) == files_before


def test_customer_with_no_remaining_orders_is_deleted_from_mart(backlog):
    clean_orders(backlog, day(1), day(2), clock=nightly_clock)
    refresh_customers(backlog, day(2))
    clean_orders(backlog, day(3), clock=nightly_clock)
    refresh_customers(backlog, day(3))

    mart_df = backlog.customers.read()
    rebuilt_df = customer_sales(backlog.silver.read())
    assert collect_sorted_rows(mart_df, "customer_id", "refreshed_ds") == [
        (1, day(2)),
        (2, day(2)),
        (8, day(3)),
    ]
    assert_same_rows(mart_df.select(rebuilt_df.columns), rebuilt_df)


def test_retrying_interrupted_withdrawal_fully_rolls_back_load(
    spark, backlog, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    bad_rows = [
        landed("C", 2, 13, order_ts=at(5)),
        landed("L", 2, 13),
        landed("X", 2, 13),
    ]
    backlog.bronze.append(create_df(spark, [*bad_rows, landed(None, 2, 13)], BRONZE))
    backfill(backlog, day(1), clock=nightly_clock)
    later_correction_files = backlog.sales.read([day(3)]).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("orderloom.plans.withdrawal.refresh_dates", raise_interrupted)
        withdraw(backlog, day(2), "load-13")

    assert withdraw(backlog, day(2), "load-13") == ["2025-03-01", "2025-03-05"]
    assert (
        read_sales_mart(backlog) == EXPECTED_SALES_MART
        and reconcile_sales(backlog).isEmpty()
    )
    assert backlog.sales.read([day(3)]).inputFiles() == later_correction_files
    assert backlog.bronze.read([day(2)]).count() == 2
    assert backlog.quarantine.partitions() == ["2025-03-01", "2025-03-03"]
