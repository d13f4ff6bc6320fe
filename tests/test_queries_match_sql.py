"""Check each query against its DuckDB reference SQL on typical and edge-case data."""

import pytest

from orderloom.queries import (
    cleaning,
    diagnostics,
    estimates,
    history,
    landing,
    runs,
    sales,
    streams,
    transactions,
    upkeep,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    landing.json_source: landing.JSON_SOURCE_SQL,
    landing.bronze_ingest: landing.BRONZE_INGEST_SQL,
    landing.reload_redelivered_day: landing.RELOAD_REDELIVERED_DAY_SQL,
    landing.landing_schema_drift: landing.LANDING_SCHEMA_DRIFT_SQL,
    landing.landing_file_report: landing.LANDING_FILE_REPORT_SQL,
    cleaning.valid_orders: cleaning.VALID_ORDERS_SQL,
    cleaning.quarantine_orders: cleaning.QUARANTINE_ORDERS_SQL,
    cleaning.daily_order_updates: cleaning.DAILY_ORDER_UPDATES_SQL,
    cleaning.upsert_orders: cleaning.MERGED_SILVER_SQL,
    cleaning.silver_transform: cleaning.MERGED_SILVER_SQL,
    cleaning.replay_day: cleaning.REPLAY_DAY_SQL,
    cleaning.sql_over_tables: cleaning.TABLE_CENSUS_SQL,
    runs.daily_order_run: runs.DAILY_ORDER_RUN_SQL,
    runs.daily_run_restart: runs.DAILY_RUN_RESTART_SQL,
    runs.backfill_sales_mart: runs.BACKFILL_SALES_MART_SQL,
    runs.run_on_catalog_tables: runs.SHOP_CENSUS_SQL,
    runs.withdraw_load: runs.WITHDRAW_LOAD_SQL,
    sales.daily_product_sales: sales.DAILY_PRODUCT_SALES_SQL,
    sales.changed_since: sales.CHANGED_SINCE_SQL,
    sales.rows_in_partitions: sales.ROWS_IN_PARTITIONS_SQL,
    sales.touched_partitions: sales.TOUCHED_PARTITIONS_SQL,
    sales.sales_rollup: sales.SALES_ROLLUP_SQL,
    sales.top_products_by_day: sales.TOP_PRODUCTS_BY_DAY_SQL,
    sales.product_rolling_revenue: sales.PRODUCT_ROLLING_REVENUE_SQL,
    sales.customer_cohort_retention: sales.CUSTOMER_COHORT_RETENTION_SQL,
    diagnostics.run_counts: diagnostics.RUN_COUNTS_SQL,
    diagnostics.late_arrival_profile: diagnostics.LATE_ARRIVAL_PROFILE_SQL,
    diagnostics.validation_rule_report: diagnostics.VALIDATION_RULE_REPORT_SQL,
    diagnostics.load_contributions: diagnostics.LOAD_CONTRIBUTIONS_SQL,
    diagnostics.quarantine_recovery: diagnostics.QUARANTINE_RECOVERY_SQL,
    diagnostics.silver_failing_rows: diagnostics.SILVER_FAILING_ROWS_SQL,
    diagnostics.duplicate_delivery_report: diagnostics.DUPLICATE_DELIVERY_REPORT_SQL,
    diagnostics.double_submitted_orders: diagnostics.DOUBLE_SUBMITTED_ORDERS_SQL,
    diagnostics.order_id_gaps: diagnostics.ORDER_ID_GAPS_SQL,
    diagnostics.bronze_column_profile: diagnostics.BRONZE_COLUMN_PROFILE_SQL,
    diagnostics.feed_mix_drift: diagnostics.FEED_MIX_DRIFT_SQL,
    history.merge_change_feed: history.MERGE_CHANGE_FEED_SQL,
    history.order_version_history: history.ORDER_VERSION_HISTORY_SQL,
    history.order_book_by_day: history.ORDER_BOOK_BY_DAY_SQL,
    history.revenue_restatements: history.REVENUE_RESTATEMENTS_SQL,
    history.status_transitions: history.STATUS_TRANSITIONS_SQL,
    history.replay_impact: history.REPLAY_IMPACT_SQL,
    history.order_milestones: history.ORDER_MILESTONES_SQL,
    transactions.flat_tax_records: transactions.FLAT_TAX_RECORDS_SQL,
    transactions.itemised_tax_tiers: transactions.ITEMISED_TAX_TIERS_SQL,
    transactions.require_positive_amount: transactions.INVALID_AMOUNTS_SQL,
    transactions.simple_batch_load: transactions.SIMPLE_BATCH_LOAD_SQL,
    transactions.itemised_batch_load: transactions.ITEMISED_BATCH_LOAD_SQL,
    transactions.review_queue: transactions.REVIEW_QUEUE_SQL,
    transactions.daily_route_totals: transactions.DAILY_ROUTE_TOTALS_SQL,
    transactions.customer_tax_totals: transactions.CUSTOMER_TAX_TOTALS_SQL,
    upkeep.compaction_plan: upkeep.COMPACTION_PLAN_SQL,
    upkeep.expire_versions: upkeep.EXPIRE_VERSIONS_SQL,
    upkeep.expired_data_files: upkeep.EXPIRED_DATA_FILES_SQL,
    upkeep.retention_savings: upkeep.RETENTION_SAVINGS_SQL,
    upkeep.orphan_files: upkeep.ORPHAN_FILES_SQL,
    upkeep.maintain_tables: upkeep.MAINTAIN_TABLES_SQL,
    upkeep.missing_data_files: upkeep.MISSING_DATA_FILES_SQL,
    upkeep.storage_footprint: upkeep.STORAGE_FOOTPRINT_SQL,
    upkeep.snapshot_ancestry: upkeep.SNAPSHOT_ANCESTRY_SQL,
    upkeep.restore_points: upkeep.RESTORE_POINTS_SQL,
    streams.stream_bronze_ingest: streams.STREAM_BRONZE_INGEST_SQL,
    streams.stream_silver_upsert: streams.STREAM_SILVER_UPSERT_SQL,
    streams.stream_daily_product_sales: sales.DAILY_PRODUCT_SALES_SQL,
    streams.stream_quality_monitor: streams.STREAM_QUALITY_MONITOR_SQL,
    streams.stream_drop_resends: streams.STREAM_DROP_RESENDS_SQL,
    streams.stream_hourly_orders: streams.STREAM_HOURLY_ORDERS_SQL,
    streams.stream_batch_routing: streams.STREAM_BATCH_ROUTING_SQL,
    streams.stream_unpaid_orders: streams.STREAM_UNPAID_ORDERS_SQL,
    estimates.approx_heavy_keys: estimates.HEAVY_KEYS_SQL,
}


@pytest.mark.parametrize("dataset", ["small_data", "odd_data"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
