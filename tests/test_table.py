from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, upper

from orderloom.operators.sales import revenue_cents
from orderloom.plans.merging import merge_into
from orderloom.queries.cleaning import publish_under_concurrent_reads, upsert_orders
from orderloom.schemas import INT, SILVER, STRING, build_schema
from orderloom.scratch import get_checkpoint_dir
from orderloom.sources.catalog import unregister_scratch_table
from orderloom.sources.datasets import read_dataset
from orderloom.sources.inventory import table_files
from orderloom.sources.table import Table
from orderloom.sources.warehouse import Warehouse
from tests.builders import day, create_df, stored
from tests.comparison import collect_sorted_rows


@pytest.fixture
def silver(spark, warehouse):
    rows = [stored("a", 1), stored("b", 2), stored("c", 3)]
    warehouse.silver.overwrite(create_df(spark, rows, SILVER))
    return warehouse.silver


def ids(df):
    return "".join(order_id for (order_id,) in collect_sorted_rows(df, "order_id"))


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.silver.read().schema == SILVER
    assert warehouse.silver.read([day(1)]).count() == 0


def test_only_written_and_cleared_partitions_change(spark, silver):
    untouched_files = silver.read([day(3)]).inputFiles()

    silver.replace_partitions(
        create_df(spark, [stored("x", 1)], SILVER), clear=[day(1), day(2)]
    )

    assert ids(silver.read()) == ids(spark.read.parquet(silver.path)) == "cx"
    assert silver.partitions() == ["2025-03-01", "2025-03-03"]
    assert silver.read([day(3)]).inputFiles() == untouched_files


def test_failed_write_leaves_table_unchanged(silver):
    failing_df = silver.read().filter(assert_true(col("order_id") != "c").isNull())
    with pytest.raises(PySparkException):
        silver.overwrite(failing_df)
    assert ids(silver.read()) == "abc"


def test_recover_completes_interrupted_rewrite_exactly_once(
    silver, tmp_path, monkeypatch
):
    def delete_partition_and_crash(*_):
        for path in tmp_path.glob(
            "warehouse/silver/orders/order_date=2025-03-01/*.parquet"
        ):
            path.unlink()
        raise OSError("crash made up for the test")

    uppercased_df = silver.read([day(1)]).withColumn("order_id", upper("order_id"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Table, "_replace", delete_partition_and_crash)
        silver.rewrite(uppercased_df, [day(1), day(2)])

    silver.recover()
    assert ids(silver.read()) == "Ac"
    silver.overwrite(silver.read([day(3)]))
    silver.recover()
    assert ids(silver.read()) == "c"


def test_rewrite_cleans_up_staging_files(silver, tmp_path):
    silver.overwrite(silver.read([day(1), day(2)]))
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_supports_null_and_escaped_partition_values(spark, tmp_path):
    schema = build_schema(label=STRING, level=INT, value=INT)
    df = create_df(
        spark, [{"label": "a=b: 5%+é", "level": -1, "value": 1}, {"value": 2}], schema
    )
    table = Table(spark, tmp_path / "with space", schema, ["label", "level"])
    table.overwrite(df)
    assert table.partitions() == table.partitions_of(df)
    assert [
        name for (name,) in collect_sorted_rows(table_files(table), "partition")
    ] == table.partitions()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_merge_is_atomic_for_concurrent_readers(spark, small_data):
    def get_count_and_revenue(df):
        count, cents = df.agg(F.count("*"), revenue_cents()).first()
        return count, cents / 100

    observed_df = publish_under_concurrent_reads(spark, small_data)
    assert collect_sorted_rows(observed_df, "state", "row_count", "revenue") == [
        ("new", *get_count_and_revenue(upsert_orders(spark, small_data))),
        (
            "old",
            *get_count_and_revenue(read_dataset(spark, small_data, "silver_orders")),
        ),
    ]


def test_sql_immediately_reflects_added_replaced_and_dropped_partitions(
    spark, tmp_path, prefix
):
    warehouse = Warehouse(spark, tmp_path / "it's here", prefix=prefix)
    warehouse.create()
    table_name = f"{prefix}silver.orders"
    assert [c.name for c in spark.catalog.listColumns(table_name) if c.isPartition] == [
        "order_date"
    ]
    assert ids(spark.table(table_name)) == ""

    warehouse.silver.overwrite(
        create_df(spark, [stored("a", 1), stored("b", 2)], SILVER)
    )
    assert ids(spark.table(table_name)) == "ab"
    warehouse.silver.overwrite(
        create_df(spark, [stored("x", 2), stored("y", 3)], SILVER)
    )
    warehouse.create()
    assert ids(spark.table(table_name)) == "xy"

    date_query = f"SELECT * FROM {table_name} WHERE order_date = :ds"
    assert ids(warehouse.sql(date_query, ds="2025-03-03")) == "y"
    with pytest.raises(ValueError):
        warehouse.sql(date_query, ds="2025-03-03' OR true")


def test_merge_preserves_rows_inserted_by_sql(spark, warehouse, silver, prefix):
    catalog_warehouse = Warehouse(spark, warehouse.root, prefix=prefix)
    table_name = f"{prefix}silver.orders"
    catalog_warehouse.create()
    inserted_df = create_df(spark, [stored("i", 1), stored("j", 9)], SILVER)
    spark.sql(
        f"INSERT INTO {table_name} BY NAME SELECT * FROM {{rows}}", rows=inserted_df
    )

    merge_into(
        catalog_warehouse.silver, create_df(spark, [stored("a", 2)], SILVER), "order_id"
    )
    assert (
        ids(catalog_warehouse.silver.read()) == ids(spark.table(table_name)) == "abcij"
    )


def test_view_updates_atomically_when_orders_swap_partitions(
    spark, tmp_path, prefix, monkeypatch
):
    observed_states, original_empty = [], Table._empty

    def record_view_state():
        observed_states.append(
            collect_sorted_rows(spark.table(silver.view), "order_id", "order_date")
        )

    def read_during_overwrite(table, directory):
        assert ids(table.read()) == "abccd"
        record_view_state()
        original_empty(table, directory)

    warehouse = Warehouse(
        spark, tmp_path, prefix=prefix, drain_readers=record_view_state
    )
    silver = warehouse.silver
    warehouse.create(silver)
    silver.overwrite(create_df(spark, map(stored, "abcd", (1, 2, 3, 4)), SILVER))
    monkeypatch.setattr(Table, "_empty", read_during_overwrite)

    merge_into(
        silver, create_df(spark, map(stored, "abc", (2, 1, 1)), SILVER), "order_id"
    )
    assert (
        observed_states
        == [[("a", day(2)), ("b", day(1)), ("c", day(1)), ("d", day(4))]] * 3
    )


def test_rejects_catalog_table_with_incompatible_layout(spark, tmp_path, prefix):
    table_name = f"{prefix}orders"
    extra_column_df = create_df(spark, [stored("a")], SILVER).withColumn(
        "note", lit("would be lost")
    )
    extra_column_df.write.partitionBy("order_date").saveAsTable(table_name)
    with pytest.raises(ValueError, match="must be an unbucketed Parquet table"):
        Warehouse(spark, tmp_path, catalog=False, silver=table_name).create()


def test_rejects_name_registered_to_another_table(spark, tmp_path, prefix):
    Warehouse(spark, tmp_path / "first", prefix=prefix).create()
    unregister_scratch_table(spark, f"{prefix}bronze.orders")
    second_warehouse = Warehouse(spark, tmp_path / "second", prefix=prefix)
    with pytest.raises(ValueError, match="already names"):
        second_warehouse.create(second_warehouse.bronze)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
