import pytest

from orderloom.plans.clean import quarantine_days
from orderloom.schemas import BRONZE
from orderloom.sources.warehouse import Warehouse
from tests.builders import day, create_df, landed

BRONZE_ROWS = [
    *[landed(None)] * 2,
    landed("a", quantity=None),
    landed("a", 2, unit_price=float("nan"), status=None),
    landed("a", 3),
]


@pytest.mark.parametrize("drain_readers", [None, lambda: None], ids=["table", "view"])
def test_rejected_rows_are_counted_without_reading_quarantine_table(
    spark, tmp_path, prefix, reads, drain_readers
):
    table_name = f"{prefix}rejects"
    warehouse = Warehouse(
        spark,
        tmp_path,
        catalog=False,
        quarantine=table_name,
        drain_readers=drain_readers,
    )
    warehouse.bronze.overwrite(create_df(spark, BRONZE_ROWS, BRONZE))

    assert quarantine_days(warehouse, day(1), day(2), day(3)) == 4
    assert quarantine_days(warehouse, day(1), day(1)) == 3
    assert spark.table(table_name).count() == 4
    assert warehouse.quarantine.path not in reads


@pytest.mark.parametrize(
    "days", [[day(3)], [day(4)], []], ids=["clean", "not landed", "none"]
)
def test_quarantine_count_is_zero_for_dates_without_rejected_rows(
    spark, warehouse, days
):
    warehouse.bronze.overwrite(create_df(spark, BRONZE_ROWS, BRONZE))
    attached = Warehouse(
        spark, warehouse.root, catalog=False, bronze=warehouse.bronze.read()
    )
    assert quarantine_days(warehouse, *days) == quarantine_days(attached, *days) == 0
    assert warehouse.quarantine.partitions() == []
