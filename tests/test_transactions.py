from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from orderloom.operators import transactions
from orderloom.operators.transactions import ITEMISED, SIMPLE
from orderloom.plans.batches import BatchStore, load_batches
from orderloom.schemas import ITEMISED_TRANSACTIONS
from tests.builders import day, files_under, create_df
from tests.comparison import collect_sorted_rows


def records(spark, amounts_by_batch):
    rows = [
        {"batch_id": batch_id, "id": record_id, "amount": amount, "ds": day(1)}
        for batch_id, amounts in amounts_by_batch.items()
        for record_id, amount in enumerate(amounts, start=1)
    ]
    return create_df(spark, rows, ITEMISED_TRANSACTIONS)


def test_tax_is_exact_and_high_value_tier_starts_at_500(spark):
    taxed_df = transactions.with_itemised_tax(records(spark, {1: [3, 454, 455]}))
    assert collect_sorted_rows(
        transactions.with_value_tier(taxed_df), "tax", "amount_with_tax", "status"
    ) == [
        (0.3, 3.3, "NORMAL"),
        (45.4, 499.4, "NORMAL"),
        (45.5, 500.5, "HIGH_VALUE"),
    ]


def test_flow_supports_custom_tax_rate(spark):
    flow = replace(ITEMISED, tax_percent=25)
    summary_df = transactions.batch_summaries(
        records(spark, {1: [399, 400, 3201]}), flow
    )
    metrics = collect_sorted_rows(
        summary_df, "total_with_tax", "high_value_count", "needs_review"
    )
    assert metrics == [(5000.0, 2, True)]


@pytest.mark.parametrize(
    ("flow", "highest_normal"),
    [(SIMPLE, Decimal("1000.00")), (ITEMISED, Decimal("4999.99"))],
)
def test_routing_threshold_is_exclusive_for_simple_and_inclusive_for_itemised(
    spark, flow, highest_normal
):
    totals = [highest_normal, highest_normal + Decimal("0.01")]
    routes = (
        spark.range(1).select(*(flow.route(lit(total)) for total in totals)).first()
    )
    assert tuple(routes) == ("load_normal", "load_high_value")


def test_empty_batch_keys_aggregate_input_as_one_batch(spark):
    batches_df = records(spark, {1: [50, 454], 2: [455, 1000]})
    summary_df = transactions.batch_summaries(batches_df, ITEMISED, [])
    assert collect_sorted_rows(summary_df) == [
        (day(1), 4, 1959, 195.9, 2154.9, 2, "load_normal", False, False)
    ]


def test_total_exceeding_long_range_is_flagged_for_review(spark):
    summary_df = transactions.batch_summaries(
        records(spark, {1: [2**63 - 1] * 2}), SIMPLE
    )
    metrics = collect_sorted_rows(summary_df, "total_with_tax", "needs_review")
    assert metrics == [(pytest.approx(1.1 * 2**64), True)]


def test_retry_replaces_batch_outcomes_without_duplicate_loads(spark, tmp_path):
    store = BatchStore(spark, tmp_path)
    initial_df = records(spark, {1: [10], 2: [5, 0], 3: [10], 4: [10]})
    retry_df = records(spark, {1: [9000], 2: [5, 5], 3: [10, None]})
    assert load_batches(initial_df, ITEMISED, store) == 1
    assert load_batches(retry_df, ITEMISED, store) == 1

    assert collect_sorted_rows(store.outcomes(), "batch_id", "route", "failed") == [
        (1, "load_high_value", False),
        (2, "load_normal", False),
        (3, None, True),
        (4, "load_normal", False),
    ]
    assert store.loaded.partitions() == [
        "load_high_value/2025-03-01",
        "load_normal/2025-03-01",
    ]
    rejected_rows = collect_sorted_rows(store.rejected.read(), "batch_id", "message")
    assert rejected_rows == [(3, "Invalid amount for record 2")]


@pytest.mark.parametrize("amount", [0, -1, None])
def test_strict_load_reports_invalid_record_and_writes_nothing(spark, tmp_path, amount):
    batches_df = records(spark, {1: [10], 2: [10, amount]})
    with pytest.raises(PySparkException, match="Invalid amount for record 2"):
        load_batches(batches_df, ITEMISED, BatchStore(spark, tmp_path), strict=True)
    assert not files_under(tmp_path)
    with pytest.raises(PySparkException, match="Invalid amount for record 2"):
        transactions.require_valid_amounts(batches_df).count()
