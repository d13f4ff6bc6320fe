import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderloom.functions import dates
from orderloom.functions.money import line_amount
from orderloom.operators.sales import daily_product_sales
from orderloom.schemas import SILVER
from tests.builders import at, day, create_df, stored
from tests.comparison import collect_sorted_rows


def evaluate_columns(spark, *columns):
    aliased_columns = [
        column.alias(f"value_{index}") for index, column in enumerate(columns)
    ]
    (row,) = collect_sorted_rows(spark.range(1).select(aliased_columns))
    return row


def round_to_cents(amount: Decimal) -> float:
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    "text",
    ["", "20250301", "2025-3-1", "2025-02-30", "2025-03-01' OR true --", at(1), None],
)
def test_logical_date_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        dates.logical_date(text)


def test_date_arithmetic_uses_utc_including_before_epoch(spark):
    before_epoch = lit(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC))
    assert evaluate_columns(
        spark,
        dates.utc_date(lit(at(2))),
        dates.utc_date(before_epoch),
        dates.hour_of_day(before_epoch),
        dates.utc_hour(lit(at(2, 5, 15))),
        dates.add_hours(lit(at(8)), 72),
        dates.utc_midnight("2025-03-12", days_back=7),
        dates.nightly_clock(lit(day(9))),
    ) == (day(2), date(1969, 12, 31), 23, at(2, 5), at(11), at(5), at(9, 23, 30))


def test_line_amount_rounds_exact_product_half_up(spark):
    cases = {(3, 1.005): 3.02, (1, 2.675): 2.68, (1, 0.004999): 0.0, (2, 1e300): 2e300}
    amounts = [line_amount(lit(quantity), lit(price)) for quantity, price in cases]
    assert evaluate_columns(spark, *amounts) == tuple(cases.values())


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.decimals(-5, 5, places=3) | st.decimals(0, 10**9, places=2), min_size=1)
)
def test_revenue_and_mean_match_decimal_arithmetic(spark, amounts):
    rows = [stored("a", amount=float(amount)) for amount in amounts]
    rows += [
        stored("b", amount=invalid_amount)
        for invalid_amount in (None, math.nan, math.inf)
    ]
    mart_df = daily_product_sales(create_df(spark, rows, SILVER))
    assert collect_sorted_rows(mart_df, "revenue", "avg_order_value") == [
        (round_to_cents(sum(amounts)), round_to_cents(sum(amounts) / len(amounts)))
    ]


def test_revenue_includes_extreme_amount_without_overflow(spark):
    mart_df = daily_product_sales(
        create_df(spark, [stored("a", amount=1e200), stored("b")], SILVER)
    )
    assert collect_sorted_rows(mart_df, "revenue") == [(pytest.approx(1e200),)]
