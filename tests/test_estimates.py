from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from orderloom.operators import sketches
from orderloom.operators.sampling import stratified_sample
from orderloom.queries import estimates
from orderloom.queries.sql_parts import IS_VALID, ORDER_COLUMNS
from tests.comparison import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return collect_sorted_rows(connection.sql(sql).to_arrow_table())


def test_approx_distinct_customers_is_within_five_percent(spark, folder):
    expected = run_duckdb_query(
        folder,
        """SELECT grain, period, count(*) AS orders, count(DISTINCT customer_id) AS customers
        FROM (SELECT customer_id, unnest(['day', 'week', 'all']) AS grain,
                unnest([order_date, date_trunc('week', order_date)::DATE, NULL]) AS period
              FROM silver_orders WHERE customer_id IS NOT NULL)
        GROUP BY 1, 2""",
    )
    estimated = collect_sorted_rows(estimates.approx_distinct_customers(spark, folder))
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.05)) for row in expected
    ]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    amounts_by_product = dict(
        run_duckdb_query(
            folder,
            "SELECT product_id, list_sort(list(amount)) AS amounts FROM silver_orders "
            "WHERE isfinite(amount) GROUP BY 1",
        )
    )
    estimated = collect_sorted_rows(
        estimates.approx_order_value_quantiles(spark, folder)
    )
    assert [row[:2] for row in estimated] == [
        (key, len(amounts)) for key, amounts in amounts_by_product.items()
    ]
    for product_id, count, *values in estimated:
        for quantile, value in zip([0.5, 0.9, 0.99], values, strict=True):
            ranks = (
                np.flatnonzero(np.array(amounts_by_product[product_id]) == value) + 1
            )
            assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    expected = run_duckdb_query(
        folder,
        """SELECT DISTINCT order_id, (order_id IN (SELECT order_id FROM silver_orders)) IS TRUE AS k
        FROM bronze_orders WHERE order_id IS NOT NULL""",
    )
    estimated = collect_sorted_rows(estimates.approx_known_order_filter(spark, folder))
    assert [key for key, _ in estimated] == [key for key, _ in expected]
    in_silver = dict(expected)
    confusion_matrix = Counter(
        (in_silver[key], might_contain) for key, might_contain in estimated
    )
    assert confusion_matrix[True, True] > 0 == confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 1


def test_persisted_bloom_filter_uses_under_two_bytes_per_id(spark, tmp_path):
    ids_df = spark.range(200_000).selectExpr("concat('20250301-', id) AS order_id")
    sketches.build_bloom_filter(ids_df, "order_id").write.parquet(
        str(tmp_path / "filter")
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("filter/*.parquet")) < 400_000
    )


def test_finds_heavy_hitters_at_threshold_among_rare_keys(spark):
    df = spark.range(0, 100_000, 1, 7).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 500 = 1 AND id > 1 THEN -2 ELSE id END AS key"
    )
    assert collect_sorted_rows(sketches.find_heavy_hitters(df, ["key"])) == [
        ("key", "-1", 200)
    ]


def test_audit_sample_draws_source_rows_without_replacement(spark, folder):
    population = run_duckdb_query(
        folder,
        f"""SELECT ingest_ds, {IS_VALID} AS ok, count(*) OVER (PARTITION BY ingest_ds, ok) AS n,
        {ORDER_COLUMNS} FROM bronze_orders""",
    )
    sample = collect_sorted_rows(estimates.audit_sample(spark, folder))

    def count_stringified_rows(rows):
        return Counter(tuple(map(str, row)) for row in rows)

    assert count_stringified_rows(sample) <= count_stringified_rows(population)
    assert Counter(row[:3] for row in sample) == {
        row[:3]: min(row[2], 100) for row in population
    }


def test_stratified_sample_is_unbiased_for_duplicates_and_independent_of_row_order(
    spark,
):
    df = spark.range(60_000).selectExpr(
        "id % 20 AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )
    sample = stratified_sample(df, ["stratum"], 100).toArrow()
    values = np.array(sample["value"])
    assert (values == -1).mean() == pytest.approx(1 / 3, abs=0.04)
    assert values[values >= 0].mean() == pytest.approx(30_000, rel=0.06)
    assert_same_rows(
        stratified_sample(df.orderBy(desc("value")), ["stratum"], 100), sample
    )


def test_stratified_sample_is_uniform_within_stratum(spark):
    df = spark.range(20_000).selectExpr(
        "id DIV 10 AS stratum", "least(id % 10, 6) AS value"
    )
    value_counts = Counter(
        value
        for (value,) in collect_sorted_rows(
            stratified_sample(df, ["stratum"], 3), "value"
        )
    )
    assert value_counts == pytest.approx(
        dict.fromkeys(range(6), 600) | {6: 2400}, rel=0.12
    )
