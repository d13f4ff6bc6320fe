import logging

import pytest

from orderloom.operators.quality import CHECKS, evaluate_checks, quality_metrics
from orderloom.plans.gate import QualityGateError, enforce_quality
from orderloom.schemas import BRONZE, PRODUCT_SALES, QUARANTINE, SILVER
from tests.builders import day, files_under, create_df, landed, stored
from tests.comparison import collect_sorted_rows


def mart(revenue):
    return [{"order_date": day(1), "revenue": revenue}]


VALID_TABLES = {
    "bronze": [landed("a")] * 21,
    "quarantine": [landed("x"), landed("x", on=2)],
    "silver": [
        stored("a", amount=5.0),
        stored("b", status="CANCELLED"),
        stored("c", status=None),
    ],
    "gold": mart(5.0),
}
SCHEMAS = {
    "bronze": BRONZE,
    "quarantine": QUARANTINE,
    "silver": SILVER,
    "gold": PRODUCT_SALES,
}


def with_silver_order(order_id, **overrides):
    return {
        "silver": [
            *VALID_TABLES["silver"],
            stored(order_id, **{"amount": 0.0} | overrides),
        ]
    }


CASES = {
    "1 of 21 rejected": ({}, []),
    "1 of 20 rejected": ({"bronze": [landed("a")] * 20}, [5]),
    "nothing landed that day": ({"bronze": [landed("a", on=2)]}, [1, 5]),
    "repeated id": (with_silver_order("a"), [2]),
    "null id": (with_silver_order(None), [2, 3]),
    "null customer": (with_silver_order("d", customer_id=None), [3]),
    "negative amount": (with_silver_order("d", amount=-0.01), [4]),
    "null amount": (with_silver_order("d", amount=None), []),
    "mart off by 0.99": ({"gold": mart(4.01)}, []),
    "mart off by 1.00": ({"gold": mart(6.0)}, [7]),
    "empty tables": (dict.fromkeys(VALID_TABLES, []), [1, 5, 6]),
}


@pytest.mark.parametrize(("changes", "failing"), CASES.values(), ids=CASES)
def test_each_check_fails_exactly_at_its_threshold(spark, changes, failing):
    tables = {
        name: create_df(spark, rows, SCHEMAS[name])
        for name, rows in (VALID_TABLES | changes).items()
    }
    report = evaluate_checks(quality_metrics(**tables, days=[day(1)]))
    assert collect_sorted_rows(report, "check_no", "passed") == [
        (n, n not in failing) for n in range(1, 8)
    ]


def test_quality_gate_logs_all_checks_in_order_and_writes_nothing(
    warehouse, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "orderloom"), pytest.raises(
        QualityGateError
    ) as exc_info:
        enforce_quality(warehouse, day(1))

    expected_statuses = ["FAIL", "PASS", "PASS", "PASS", "FAIL", "FAIL", "PASS"]
    assert [message.partition(" (observed")[0] for message in caplog.messages] == [
        f"{status} {check.name}"
        for status, check in zip(expected_statuses, CHECKS, strict=True)
    ]
    assert exc_info.value.failed_checks == [
        CHECKS[0].name,
        CHECKS[4].name,
        CHECKS[5].name,
    ]
    assert not files_under(tmp_path)
