"""Check physical plans for scalability problems that small inputs would not reveal."""

import re

import pytest

from orderloom.operators import orders, retention, sales
from orderloom.operators.history import change_feed, version_history
from orderloom.queries import named_queries
from orderloom.schemas import BRONZE, SILVER
from orderloom.session import session_settings
from orderloom.sources.datasets import read_dataset
from orderloom.sources.warehouse import Warehouse
from tests.builders import day, create_df, landed, stored

# Queries that compile to a single end-to-end plan.
REPORTS = """
    valid_orders daily_order_updates upsert_orders daily_product_sales touched_partitions
    sales_rollup top_products_by_day product_rolling_revenue customer_cohort_retention run_counts
    late_arrival_profile validation_rule_report load_contributions quarantine_recovery
    silver_failing_rows duplicate_delivery_report double_submitted_orders order_id_gaps
    bronze_column_profile landing_schema_drift revenue_restatements status_transitions replay_impact
    order_milestones flat_tax_records itemised_tax_tiers daily_route_totals customer_tax_totals
    compaction_plan expired_data_files orphan_files missing_data_files storage_footprint
    approx_distinct_customers approx_order_value_quantiles audit_sample
""".split()


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_udf_single_partition_cross_join_or_broadcast(
    spark, small_data, plan_of, name
):
    plan = plan_of(named_queries()[name](spark, small_data))
    assert not re.search(
        "Python|InPandas|InArrow|SinglePartition|Cartesian|Broadcast", plan
    )


@pytest.mark.parametrize(
    "report", [change_feed, version_history, sales.daily_product_sales]
)
def test_duplicates_are_partially_aggregated_before_first_shuffle(
    spark, small_data, plan_of, report
):
    plan = plan_of(
        report(
            orders.get_daily_versions(read_dataset(spark, small_data, "bronze_orders"))
        )
    )
    before_shuffle = plan.rpartition("Exchange")[2]
    assert "partial_max" in before_shuffle
    assert "GreaterThan(quantity,0)" in before_shuffle
    assert "_source" not in before_shuffle


def test_get_changed_dates_prunes_columns_and_pushes_down_timestamp_filter(
    spark, warehouse, plan_of
):
    warehouse.silver.overwrite(create_df(spark, [stored("a")], SILVER))
    plan = plan_of(sales.get_changed_dates(warehouse.silver.read(), day(1)))
    assert "GreaterThanOrEqual(updated_at" in plan
    assert "ReadSchema: struct<updated_at:timestamp>" in plan


def test_stored_and_attached_layers_use_partition_pruning(
    spark, warehouse, plan_of, tmp_path
):
    bronze = warehouse.bronze
    bronze.overwrite(
        create_df(spark, [landed("a", day_number) for day_number in (1, 2, 3)], BRONZE)
    )
    attached = Warehouse(
        spark, tmp_path / "other", catalog=False, bronze=bronze.read()
    ).bronze

    assert len(bronze.read([day(2)]).inputFiles()) == 1
    assert re.search(
        r"PartitionFilters: \[[^\]]*2025-03-02", plan_of(attached.read([day(2)]))
    )


def test_approx_heavy_keys_scans_input_twice(spark, small_data, plan_of):
    assert (
        plan_of(named_queries()["approx_heavy_keys"](spark, small_data)).count(
            "FileScan"
        )
        == 2
    )


def test_customer_sales_scans_input_once(spark, small_data, plan_of):
    customer_sales = sales.customer_sales(
        read_dataset(spark, small_data, "silver_orders")
    )
    assert plan_of(customer_sales).count("FileScan") == 1


def test_maintenance_plan_computes_shared_results_once(spark, small_data, plan_of):
    names = ("table_snapshots", "data_files", "stored_objects")
    inventory = retention.Inventory(
        *(read_dataset(spark, small_data, name) for name in names)
    )
    plan = plan_of(retention.plan_maintenance_actions(inventory, day(26)))
    assert [plan.count(f"{name}.parquet") for name in names] == [0, 2, 1]
