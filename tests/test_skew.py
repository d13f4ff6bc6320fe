import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    explode,
    lit,
    row_number,
    spark_partition_id,
)

from orderloom.operators.duplicates import double_submitted_orders, duplicate_deliveries
from orderloom.operators.skew import (
    detect_hot_keys,
    lookup,
    add_row_numbers,
    repeat_rows,
    running_total,
)
from orderloom.queries import diagnostics
from orderloom.session import session_settings
from orderloom.sources.datasets import read_dataset
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows are identical and another third have null keys."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(3000).selectExpr(
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 400 END AS key",
            "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 11 > 0 THEN id * 7 % 1000 END AS value",
        )


@pytest.mark.parametrize("hot_rows", [50, 10_000])
def test_add_row_numbers_matches_window_function(skewed, hot_rows):
    order_by = [desc_nulls_first("value")]
    window_expr = row_number().over(Window.partitionBy("key").orderBy(*order_by))
    numbered = add_row_numbers(skewed, ["key"], order_by, "place", hot_rows)
    assert_same_rows(numbered, skewed.withColumn("place", window_expr))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_total_matches_window_function(skewed, keys):
    df = skewed.groupBy("key", "value").count()
    order_by = ["value", "key"]
    window_expr = F.sum("count").over(Window.partitionBy(*keys).orderBy(*order_by))
    totals = running_total(df, keys, order_by, col("count"), "total")
    assert_same_rows(totals, df.withColumn("total", window_expr))


def test_repeat_rows_numbers_copies_consecutively_across_chunks(spark):
    repeat_counts = [0, 1, 10, 11, 35]
    df = spark.range(1).select(explode(lit(repeat_counts)).alias("times"))
    assert collect_sorted_rows(repeat_rows(df, "times", "repeat", chunk=10)) == [
        (n, repeat) for n in repeat_counts for repeat in range(1, n + 1)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_splits_hot_key_across_tasks_when_joining_to_aggregate(spark, how):
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id)"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        joined = lookup(df, df.groupBy("key").count(), ["key"], how)
        partition_stats = joined.groupBy(spark_partition_id()).agg(
            count("*"), F.max("`hash(id)`")
        )
        partition_sizes = [row[1] for row in partition_stats.collect()]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 30_000


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_key_isolation_does_not_change_lookup_results(skewed, how, match_nulls):
    df = skewed.withColumn("key", col("key").cast("int"))
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key % 2 = 0")
    is_hot_key = detect_hot_keys(df, ["key"], hot_rows=500)
    assert set(collect_sorted_rows(df.filter(is_hot_key), "key")) == {(None,), (0,)}
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how, match_nulls=match_nulls, hot=is_hot_key),
        lookup(df, lookup_df, ["key"], how, match_nulls=match_nulls),
    )


def test_lookup_avoids_skew_from_duplicate_rows_without_aqe(spark):
    df = spark.range(0, 600_000, 1, 16).selectExpr("if(id % 3 = 0, 0, id) AS key")
    assert detect_hot_keys(df.filter("key > 0"), ["key"]) is None
    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, no_aqe_conf):
        joined = lookup(df, df.distinct(), ["key"], hot=detect_hot_keys(df, ["key"]))
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 60_000


@pytest.mark.parametrize("hot_rows", [1, 3])
def test_duplicate_reports_match_reference_sql_for_hot_keys(spark, odd_data, hot_rows):
    bronze, silver = (
        read_dataset(spark, odd_data, f"{layer}_orders")
        for layer in ("bronze", "silver")
    )
    deliveries = duplicate_deliveries(bronze, hot_rows)
    assert_matches_sql(deliveries, diagnostics.DUPLICATE_DELIVERY_REPORT_SQL, odd_data)
    double_submissions = double_submitted_orders(silver, hot_rows=hot_rows)
    assert_matches_sql(
        double_submissions, diagnostics.DOUBLE_SUBMITTED_ORDERS_SQL, odd_data
    )
