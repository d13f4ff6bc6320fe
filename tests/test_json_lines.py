"""Test line parsing against Python's JSON parser using synthetic, deliberately corrupted lines."""

import json
import random
from collections import Counter

from pyspark.sql.functions import col

from orderloom.functions.json_lines import parse_iso_timestamp
from orderloom.operators.landing_reports import schema_drift
from orderloom.plans.ingest import inspect_landing
from orderloom.schemas import LANDING_LINES, STRING, build_schema
from orderloom.session import session_settings
from orderloom.sources.landing import (
    day_folder,
    parse_lines,
    read_json_lines,
    read_numbered_lines,
)
from orderloom.sources.table import Table
from tests.builders import at, day, create_df, order, write_json_lines
from tests.comparison import collect_sorted_rows

WELL_FORMED_LINES = [
    '{"order_id":"a\\u00e9\\"\\\\","quantity":2,"unit_price":1.5e1,"tags":[1,{"quantity":9}]}',
    '{"unit_price":{"v":[1,null]},"quantity":[2],"order_id":" b\\t","gift":false}',
    '{"quantity":2147483648,"unit_price":"1.5","Order_Id":"c","order_id":null,"":-0}',
    '{"quantity":2.0,"unit_price":7,"n":' + "9" * 60 + ',"e":1E2,"_seal":"1"}',
]
EDGE_CASE_LINES = [
    '{"note":"' + 'x\\"' * 20_000 + '","quantity":1}',
    '{"note":1,"note":"last"}',
    '{"huge":1e999,"tiny":-1E-999,"\\u0022 ":" 1"," ":"true"}',
    '{"quantity":1},{"_seal":"1"}] trailing',
    '{"quantity":1,}',
    '{"order_id":"a\\q,"order_id":"b"}',
    '{"unit_price":NaN}',
    '{"quantity":1}\r',
    " ",
    "\x0b\x0c",
    "null",
]
JSON_TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "fraction",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def generate_corrupted_lines() -> list[str]:
    rng = random.Random(5)
    lines = WELL_FORMED_LINES + EDGE_CASE_LINES
    for _ in range(3000):
        line = rng.choice(WELL_FORMED_LINES)
        offset = rng.randrange(len(line) + 1)
        inserted = rng.choice(
            ['"', "\\", "{", "}", "[", "]", ",", ":", " ", "0", "'", "\t", ""]
        )
        lines.append(
            line[:offset] + inserted + line[offset + rng.choice([0, 1, 1, 3, 999]) :]
        )
    return lines


def parse_json_object(line: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_blank(line: str) -> bool:
    return not line.strip(" \t\n\r\x0b\x0c")


def landing_lines(spark, lines):
    rows = [
        {"file_path": "f.json", "line_no": line_no, "ds": day(1), "raw_line": line}
        for line_no, line in enumerate(lines)
    ]
    return create_df(spark, rows, LANDING_LINES)


def test_parses_only_correctly_typed_values_from_well_formed_objects(spark):
    lines = generate_corrupted_lines()
    expected = []
    for line_no, line in enumerate(lines):
        fields = parse_json_object(line) or {}
        quantity = fields.get("quantity")
        price = fields.get("unit_price")
        if not is_blank(line):
            expected.append(
                (
                    line_no,
                    fields.get("order_id"),
                    quantity if type(quantity) is int and quantity < 2**31 else None,
                    float(price) if type(price) in (int, float) else None,
                )
            )
    parsed_df = parse_lines(landing_lines(spark, lines))
    assert (
        collect_sorted_rows(parsed_df, "line_no", "order_id", "quantity", "unit_price")
        == expected
    )


def test_schema_drift_counts_each_field_by_type_of_its_last_value(spark):
    lines = generate_corrupted_lines()
    expected = Counter(
        (name, JSON_TYPE_NAMES[type(value)])
        for line in lines
        for name, value in (parse_json_object(line) or {}).items()
    )
    drift_df = schema_drift(landing_lines(spark, lines))
    assert collect_sorted_rows(
        drift_df, "field_name", "json_kind", "line_count"
    ) == sorted((*field, count) for field, count in expected.items())


def test_malformed_lines_are_stored_verbatim_until_partition_is_corrected(
    spark, tmp_path
):
    lines = generate_corrupted_lines()
    malformed_table = Table(spark, tmp_path, LANDING_LINES, ["ds"])
    inspect_landing(landing_lines(spark, lines), malformed_table)
    assert collect_sorted_rows(malformed_table.read(), "line_no", "raw_line") == [
        (line_no, line)
        for line_no, line in enumerate(lines)
        if parse_json_object(line) is None and not is_blank(line)
    ]
    inspect_landing(landing_lines(spark, WELL_FORMED_LINES), malformed_table)
    assert malformed_table.partitions() == []


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    cases = {
        "2025-03-02T10:15:30.25Z": at(2, 10, 15, 30, 250_000),
        "2025-03-02T10:15:30": at(2, 10, 15, 30),
        "2025-03-02 10:15:30": at(2, 10, 15, 30),
        "2025-03-02T00:15:00+05:30": at(1, 18, 45),
        "2025-03-02T10:15-0100": at(2, 11, 15),
        "2025-03-02T10:15:00+02": at(2, 8, 15),
        "2025-03-02": at(2),
        "20250323T101500Z": at(23, 10, 15),
        "20250323T1015-01": at(23, 11, 15),
        "2025-03-23T10:15:00,5Z": at(23, 10, 15, 0, 500_000),
        "2025-03-23T10Z": at(23, 10),
        "20250323": None,
    } | dict.fromkeys(
        ["2025-13-40T10:00:00Z", "02/03/2025 10:15", "2025", "10:15", "now", ""]
    )
    input_df = create_df(
        spark, [{"text": text} for text in cases], build_schema(text=STRING)
    )
    assert (
        dict(
            collect_sorted_rows(
                input_df.select("text", parse_iso_timestamp(col("text")).alias("at"))
            )
        )
        == cases
    )


def test_read_json_lines_supports_schema_inference(spark, tmp_path):
    write_json_lines(tmp_path / "orders.json", [order("a", channel="web"), "", "cut {"])
    inferred_df = read_json_lines(spark, str(tmp_path), schema=None)
    assert collect_sorted_rows(inferred_df, "order_id", "channel") == [
        (None, None),
        ("a", "web"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    paths = {
        ingest_day: f"{day_folder(day(ingest_day))}part {ingest_day}.json"
        for ingest_day in (1, 2, 3)
    }
    for path in paths.values():
        write_json_lines(
            tmp_path / path, [f"line {n}" * (n % 7) for n in range(1, 2001)]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines_df = read_numbered_lines(spark, tmp_path, day(1), day(3))
    assert collect_sorted_rows(lines_df) == [
        (paths[ingest_day], n, day(ingest_day), f"line {n}" * (n % 7))
        for ingest_day in (1, 3)
        for n in range(1, 2001)
    ]
