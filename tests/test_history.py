import pytest

from orderloom.operators.history import (
    change_feed,
    order_book_by_day,
    revenue_restatements,
    version_history,
)
from orderloom.operators.orders import get_daily_versions
from orderloom.plans.history import extend_history, publish_changes
from orderloom.schemas import BRONZE
from tests.builders import at, day, create_df, landed
from tests.comparison import assert_same_rows, collect_sorted_rows

DAYS = [day(1), day(2), day(4)]
BRONZE_ROWS = [
    landed("back", on=1),
    landed("back", on=2, status="PAID"),
    landed("back", on=4),
    landed("same", on=1, product_id=None),
    landed("same", on=2, product_id=None),
    landed("moved", on=1),
    landed("moved", on=4, quantity=2, order_ts=at(3)),
]


@pytest.fixture
def versions(spark, warehouse):
    warehouse.bronze.overwrite(create_df(spark, BRONZE_ROWS, BRONZE))
    return get_daily_versions(warehouse.bronze.read())


def test_incremental_change_feed_matches_full_rebuild(warehouse, versions, reads):
    for ds in DAYS:
        publish_changes(warehouse, ds)
        extend_history(warehouse, ds)
    reads.clear()
    publish_changes(warehouse, day(2))
    assert reads[warehouse.bronze.path] == [["2025-03-02"]]
    changes_df = warehouse.changes.read()
    assert_same_rows(changes_df, change_feed(versions))
    later_changes_df = changes_df.filter("ingest_ds > '2025-03-01'")
    assert collect_sorted_rows(
        later_changes_df, "change_kind", "changed_fields", "moved"
    ) == [
        ("unchanged", "", False),
        ("update", "quantity,order_ts", True),
        ("update", "status", False),
        ("update", "status", False),
    ]


def test_incremental_history_matches_full_rebuild(warehouse, versions):
    for ds in [*DAYS, DAYS[-1]]:
        extend_history(warehouse, ds)
    history_df = warehouse.history.read()
    assert_same_rows(history_df, version_history(versions))
    assert collect_sorted_rows(
        history_df.filter("order_id != 'moved'"), "order_id", "valid_from", "valid_to"
    ) == [
        ("back", day(1), day(2)),
        ("back", day(2), day(4)),
        ("back", day(4), None),
        ("same", day(1), None),
    ]


def test_reingesting_latest_date_reopens_versions_it_closed(spark, warehouse, versions):
    extend_history(warehouse, *DAYS)
    warehouse.bronze.replace_partitions(create_df(spark, [landed("new", on=4)], BRONZE))
    extend_history(warehouse, day(4))
    rebuilt_df = version_history(get_daily_versions(warehouse.bronze.read()))
    assert_same_rows(warehouse.history.read(), rebuilt_df)

    with pytest.raises(ValueError, match="2025-03-04"):
        extend_history(warehouse, day(2))


@pytest.mark.parametrize("huge", [1e15, 1e18, 1e300])
def test_corrected_extreme_price_causes_no_precision_loss_on_later_days(spark, huge):
    rows = [
        landed("a", unit_price=12.34),
        landed("b", unit_price=huge),
        landed("b", on=2, unit_price=5.0),
    ]
    bronze_df = create_df(spark, rows, BRONZE)
    assert collect_sorted_rows(order_book_by_day(bronze_df))[-1] == (
        day(2),
        "NEW",
        2,
        2,
        17.34,
    )
    assert collect_sorted_rows(
        revenue_restatements(get_daily_versions(bronze_df)), "revenue_after"
    ) == [(17.34,)]
