import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, unhex

from orderloom.operators.upsert import upsert
from orderloom.plans.clean import merge_days
from orderloom.plans.merging import merge_into, replace_keys
from orderloom.schemas import BRONZE, SILVER
from orderloom.session import session_settings
from tests.builders import (
    at,
    day,
    files_under,
    create_df,
    landed,
    create_numbered_orders,
    stored,
)
from tests.comparison import collect_sorted_rows
from tests.task_metrics import collect_task_metrics

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_upsert_keeps_duplicates_and_never_matches_null_keys(spark):
    target = create_df(
        spark, [stored("a"), stored("a"), stored("b"), stored(None)], SILVER
    )
    updates = [stored(key, quantity=2, status=None) for key in ("a", "c", None, None)]
    merged = upsert(target, create_df(spark, updates, SILVER), "order_id")
    assert collect_sorted_rows(merged, "order_id", "quantity", "status") == [
        (None, 1, "NEW"),
        (None, 2, None),
        (None, 2, None),
        ("a", 2, None),
        ("a", 2, None),
        ("b", 1, "NEW"),
        ("c", 2, None),
    ]


def test_upsert_with_newer_by_ignores_stale_updates(spark):
    target = create_df(spark, [stored("a", 2), stored("b", 2)], SILVER)
    updates = create_df(spark, [stored("a", 1), stored("b", 3)], SILVER)
    merged = upsert(target, updates, "order_id", newer_by=["updated_at"])
    assert collect_sorted_rows(merged, "order_id", "order_date") == [
        ("a", day(2)),
        ("b", day(3)),
    ]


def test_merge_fails_on_duplicate_update_keys(spark, warehouse):
    updates = create_df(spark, [stored("a", 1), stored("a", 2)], SILVER)
    with pytest.raises(PySparkException, match="More than one update for order_id a"):
        merge_into(warehouse.silver, updates, "order_id")
    assert warehouse.silver.partitions() == []


def test_merge_rewrites_only_affected_partitions_and_drops_empty_ones(spark, warehouse):
    silver = warehouse.silver
    silver.overwrite(create_df(spark, [stored("x-1", 1), stored("x-2", 2)], SILVER))
    unaffected_files = silver.read([day(2)]).inputFiles()

    updates = create_df(spark, [stored("x-1", 3), stored("x-3", 3)], SILVER)
    rewritten_partitions = merge_into(silver, updates, "order_id")

    assert rewritten_partitions == ["2025-03-01", "2025-03-03"]
    assert silver.partitions() == ["2025-03-02", "2025-03-03"]
    assert silver.read([day(2)]).inputFiles() == unaffected_files


def test_merge_matches_keys_by_exact_bytes_in_one_lookup(spark, warehouse, reads):
    def create_orders(keys, day_number):
        df = create_df(spark, [stored(key.hex(), day_number) for key in keys], SILVER)
        return df.withColumn("order_id", unhex("order_id").cast("string"))

    # The non-UTF-8 IDs are synthetic test data.
    keys = [b"20\xff501-1", b"", b" 1-1", "\U0001f4e6".encode()]
    silver = warehouse.silver
    silver.overwrite(create_orders(keys, 1).union(create_orders([b"20\xfe501-1"], 2)))

    merge_into(silver, create_orders(keys, 3), "order_id")
    assert reads[silver.path] == [["2025-03-01", "2025-03-02"], ["2025-03-01"]]
    assert (
        collect_sorted_rows(silver.read(), "order_date")
        == [(day(2),)] + [(day(3),)] * 4
    )


def test_merge_with_no_updates_writes_nothing(spark, warehouse, tmp_path):
    warehouse.silver.overwrite(create_df(spark, [stored("a")], SILVER))
    files_before = files_under(tmp_path)
    assert merge_into(warehouse.silver, create_df(spark, [], SILVER), "order_id") == []
    assert files_under(tmp_path) == files_before


def test_replace_keys_deletes_keys_without_replacement_rows(spark, warehouse):
    warehouse.silver.overwrite(
        create_df(spark, [stored("a"), stored("b"), stored(None)], SILVER)
    )
    incoming = create_df(spark, [stored("a", 2), stored(None, 2)], SILVER)
    replace_keys(
        warehouse.silver, incoming, "order_id", incoming.filter("order_id IS NULL")
    )
    remaining_rows = collect_sorted_rows(
        warehouse.silver.read(), "order_id", "order_date"
    )
    assert remaining_rows == [(None, day(2)), ("b", day(1))]


@pytest.mark.parametrize("hot_id", ["20250301-0", None])
def test_merge_preserves_all_duplicates_of_hot_key(spark, warehouse, hot_id):
    rows = [
        stored(hot_id, 1),
        stored(hot_id, 2),
        stored("twice", 1),
        stored("twice", 3),
    ]
    copies = create_df(spark, rows[:1], SILVER).withColumn(
        "n", expr("explode(sequence(1, 450000))")
    )
    order_id = expr("if(n % 3 = 0, order_id, concat('20250301-', n))")
    target = (
        copies.withColumn("order_id", order_id)
        .drop("n")
        .union(create_df(spark, rows, SILVER))
    )
    warehouse.silver.overwrite(target)
    updates = create_df(
        spark, [stored(key, 4) for key in (hot_id, "twice", "20250301-1")], SILVER
    )

    merge_into(warehouse.silver, updates, "order_id")
    counts_by_date = dict(
        collect_sorted_rows(warehouse.silver.read().groupBy("order_date").count())
    )
    if hot_id:
        assert counts_by_date == {day(1): 299_999, day(4): 150_005}
    else:
        assert counts_by_date == {day(1): 450_000, day(2): 1, day(4): 4}


def test_logged_merge_reads_silver_only_for_key_lookup_and_rewrite(
    spark, warehouse, tmp_path
):
    num_orders = 10_000
    warehouse.silver.overwrite(
        create_numbered_orders(spark, stored("1"), SILVER, num_orders)
    )
    warehouse.bronze.overwrite(
        create_df(spark, [landed("1", 2, customer_id=2)], BRONZE)
    )

    with session_settings(spark, NO_BROADCAST_CONF):
        tasks = collect_task_metrics(
            spark, tmp_path, lambda: merge_days(warehouse, day(2))
        )

    records_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    records_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    # Three reads (key lookup, rewrite, staged output) and three shuffles (two by ID, one by date).
    assert (round(records_read / num_orders), round(records_shuffled / num_orders)) == (
        3,
        3,
    )
    assert collect_sorted_rows(warehouse.merge_log.read()) == [(day(1), 1, day(2))]


def test_merge_log_records_dates_and_customers_for_edge_case_and_duplicate_ids(
    spark, warehouse
):
    rows = [
        *[stored("same", 1)] * 2,
        stored("apart", 2, customer_id=2),
        stored("apart", 2, customer_id=None),
        stored("apart", 3, customer_id=3),
        stored("", 4, customer_id=4, status=None),
        stored(None, 5, customer_id=5),
        stored("kept", 1, customer_id=6),
    ]
    warehouse.silver.overwrite(create_df(spark, rows, SILVER))
    updates = [
        landed(key, 9, order_ts=at(9)) for key in ("same", "apart", "", None, "new")
    ]
    warehouse.bronze.overwrite(create_df(spark, updates * 2, BRONZE))

    assert merge_days(warehouse, day(8)) == []
    assert merge_days(warehouse, day(9)) == [
        str(day(day_number)) for day_number in (1, 2, 3, 4, 9)
    ]
    log_rows = collect_sorted_rows(
        warehouse.merge_log.read(), "order_date", "customer_id"
    )
    assert log_rows == [
        (day(1), 1),
        (day(2), None),
        (day(2), 2),
        (day(3), 3),
        (day(4), 4),
    ]
    counts_by_date = dict(
        collect_sorted_rows(warehouse.silver.read().groupBy("order_date").count())
    )
    assert counts_by_date == {day(1): 1, day(5): 1, day(9): 7}


@pytest.mark.parametrize("copies", [999, 1_000, 1_001, 3_000])
def test_merge_updates_and_logs_all_duplicates_of_hot_key(spark, warehouse, copies):
    day_customer_pairs = sorted(
        (1 + customer % 3, customer) for customer in range(copies)
    )
    rows = [
        stored("many", day_number, customer_id=customer)
        for day_number, customer in day_customer_pairs
    ]
    rows += [stored("twice", 4), stored("twice", 4), stored("kept", 5)]
    warehouse.silver.overwrite(create_df(spark, rows, SILVER))
    updates = [landed(key, 9, order_ts=at(9)) for key in ("many", "twice")]
    warehouse.bronze.overwrite(create_df(spark, updates, BRONZE))

    merge_days(warehouse, day(9))
    log_rows = collect_sorted_rows(
        warehouse.merge_log.read(), "order_date", "customer_id"
    )
    assert log_rows == [
        (day(day_number), customer)
        for day_number, customer in [*day_customer_pairs, (4, 1)]
    ]
    silver_counts = collect_sorted_rows(
        warehouse.silver.read().groupBy("order_id", "order_date").count()
    )
    assert silver_counts == [
        ("kept", day(5), 1),
        ("many", day(9), copies),
        ("twice", day(9), 2),
    ]


def test_replace_keys_finds_all_partitions_of_hot_null_key(spark, warehouse):
    rows = [stored(None, day_number) for day_number in (1, 2, 3)] * 1_000 + [
        stored("a", 4)
    ]
    warehouse.silver.overwrite(create_df(spark, rows, SILVER))
    replace_keys(
        warehouse.silver, create_df(spark, [stored(None, 5)], SILVER), "order_id"
    )
    remaining_rows = collect_sorted_rows(
        warehouse.silver.read(), "order_id", "order_date"
    )
    assert remaining_rows == [(None, day(5)), ("a", day(4))]


def test_key_lookup_does_not_shuffle_hot_key_to_one_task(spark, warehouse, tmp_path):
    orders = create_numbered_orders(spark, stored("1"), SILVER, 50_000)
    hot_key_columns = {
        "order_id": lit("hot"),
        "customer_id": col("order_id").cast("int"),
    }
    warehouse.silver.overwrite(orders.withColumns(hot_key_columns))
    warehouse.bronze.overwrite(
        create_df(spark, [landed("a", 2, order_ts=at(2))], BRONZE)
    )

    with session_settings(spark, NO_BROADCAST_CONF):
        tasks = collect_task_metrics(
            spark, tmp_path, lambda: merge_days(warehouse, day(2))
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 5_000
    )
