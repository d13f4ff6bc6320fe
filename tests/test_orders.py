import math
from collections import Counter
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from orderloom.operators import orders
from orderloom.queries.landing import bronze_ingest_synthetic
from orderloom.schemas import BRONZE, INT, STATUSES, STRING, build_schema
from orderloom.session import session_settings
from orderloom.sources.datasets import read_dataset
from orderloom.sources.synthetic import synthetic_orders
from tests.builders import at, day, create_df, landed
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_every_row_is_either_valid_or_quarantined(spark):
    valid_rows = [
        landed(""),
        landed("free", unit_price=0.0),
        landed("v", product_id=None, status=None),
    ]
    invalid_rows = [
        landed("zero", quantity=0),
        landed("who", customer_id=None),
        landed(None),
    ]
    invalid_rows += [
        landed("price", unit_price=price) for price in (-0.01, math.nan, math.inf)
    ]
    null_measure_rows = [landed("null", quantity=None), landed("null", unit_price=None)]
    bronze = create_df(spark, valid_rows + invalid_rows + null_measure_rows, BRONZE)

    assert collect_sorted_rows(orders.valid_orders(bronze), "order_id") == [
        ("",),
        ("free",),
        ("v",),
    ]
    assert orders.rejected_orders(bronze).count() == len(
        invalid_rows + null_measure_rows
    )
    assert orders.rejected_orders(bronze, on_null="drop").count() == len(invalid_rows)


def test_current_orders_keeps_latest_valid_record_regardless_of_input_order(spark):
    ascending_versions = [
        landed("a", on=1, hour=23, quantity=9),
        landed("a", on=2, hour=1, order_ts=at(9)),
        landed("a", on=2, hour=2, quantity=9),
        landed("a", on=2, hour=2, order_ts=at(2), product_id=None),
        landed("a", on=2, hour=2, order_ts=at(2), status=None),
        landed("a", on=2, hour=2, order_ts=at(2), status="PAID"),
    ]
    rows = ascending_versions + [landed("a", on=3, quantity=0)]
    for input_rows in (rows, rows[::-1]):
        current = orders.current_orders(create_df(spark, input_rows, BRONZE))
        assert collect_sorted_rows(current, "status", "order_date", "amount") == [
            ("PAID", day(2), 1.0)
        ]


def test_conform_to_schema_casts_types_drops_extra_columns_and_fails_on_missing(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('7', 1, 'x'), ('seven', 2, 'y') AS t(n, id, extra)"
    )
    conformed = orders.conform_to_schema(df, build_schema(id=STRING, n=INT))
    assert collect_sorted_rows(conformed) == [("1", 7), ("2", None)]
    with pytest.raises(AnalysisException):
        orders.conform_to_schema(df, build_schema(absent=INT))


def test_synthetic_orders_do_not_depend_on_partitioning(spark):
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "1"}):
        single_partition_result = synthetic_orders(spark, day(1), 500).toArrow()
    assert_same_rows(synthetic_orders(spark, day(1), 500), single_partition_result)


def test_synthetic_ingest_overwrites_one_partition_with_uniformly_distributed_orders(
    spark, small_data
):
    bronze = bronze_ingest_synthetic(spark, small_data)
    other_dates = "ingest_ds != '2025-03-23'"
    original_bronze = read_dataset(spark, small_data, "bronze_orders")
    assert_same_rows(bronze.filter(other_dates), original_bronze.filter(other_dates))

    sample = bronze.filter(f"NOT {other_dates}").toArrow().to_pydict()
    assert sorted(sample["order_id"]) == sorted(f"20250323-{n}" for n in range(10_000))
    assert set(sample["customer_id"]) == set(range(500))
    assert set(sample["product_id"]) == set(range(50))
    assert all(
        1 <= price <= 101 and price == round(price, 2) for price in sample["unit_price"]
    )
    assert all(at(23) <= order_ts < at(24) for order_ts in sample["order_ts"])
    assert set(sample["_source"]) == {"synthetic"}
    assert set(sample["_ingested_at"]) == {at(23, 23, 30)}
    pair_counts = Counter(zip(sample["quantity"], sample["status"], strict=True))
    assert all(400 < pair_counts[pair] < 600 for pair in product(range(1, 6), STATUSES))
