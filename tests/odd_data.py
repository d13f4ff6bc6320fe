"""Generate small, seeded versions of all datasets with far dirtier data than real feeds.

All data is synthetic, including the malformed lines. Values are drawn from small pools so that
ties, duplicates and boundary values are common and one skewed key holds a third of the rows.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from orderloom import schemas
from tests.builders import at, day, json_line, write_parquet

_IDS = [
    f"202503{d:02d}-{n}"
    for d in (8, 10)
    for n in (1, 2, 3, 5, 8, 9, 12, 65535, 65536, 70000)
]
_EDGE_CASE_IDS = [
    None,
    "",
    " 20250310-1",
    "20250310-7\n",
    "№1",
    "20250310-005",
    "20250311-" + "9" * 18,
]
_PRICES = [1.005, 2.675, 10.0, 0.0, 19.9999, 9999.99]
_BAD_PRICES = [None, -0.01, math.nan, math.inf, -math.inf]
_STATUSES = [
    *schemas.STATUSES * 3,
    None,
    "",
    "cancelled",
    "CANCELLED ",
    "取消",
    "\U0001f4e6",
    "￮",
]
_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    at(2, 23, 59, 30),
    at(3, 0, 0, 30),
    at(3, 0, 1, 30, 1),
    at(9, 5, 45),
    at(10, 12),
    datetime(2035, 1, 1, tzinfo=UTC),
]
_MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[1, 2]",
    "{}",
    '{"order_id": "cut", "quantity": ',
    '{"order_id": "a"} trailing',
    '{"order_id": "a"}{"order_id": "b"}',
    '[{"order_id": "in a list"}]',
    "{'order_id': 'single quotes'}",
    '{"order_id": 17, "status": true, "quantity": 2.0, "customer_id": 2147483648, "Status": 1}',
    '{"order_id": "x", "quantity": "2", "unit_price": "NaN", "order_ts": 1741600000}',
    '  {"order_id": "y", "order_ts": "2025-03-23T23:30:00-05:00", "more": {"status": "N"}} ',
]
_MIB = 1024 * 1024


def write_edge_case_datasets(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    data_files = _generate_data_files(rng, snapshots)
    datasets = {
        "bronze_orders": (_generate_bronze_rows(rng), schemas.BRONZE),
        "silver_orders": (_generate_silver_rows(rng), schemas.SILVER),
        "landing_lines": (_generate_landing_lines(rng), schemas.LANDING_LINES),
        "simple_transactions": (_transactions(rng), schemas.SIMPLE_TRANSACTIONS),
        "itemised_transactions": (_transactions(rng), schemas.ITEMISED_TRANSACTIONS),
        "table_snapshots": (snapshots, schemas.SNAPSHOTS),
        "data_files": (data_files + data_files[:1] * 40, schemas.DATA_FILES),
        "stored_objects": (
            _generate_stored_objects(rng, data_files),
            schemas.STORED_OBJECTS,
        ),
    }
    for name, (rows, schema) in datasets.items():
        write_parquet(
            output_dir / f"{name}.parquet", rng.sample(rows, len(rows)), schema
        )


def _generate_order(rng: random.Random, dirt: float = 0.06) -> dict:
    def sample_value(base_values: list, edge_cases: list) -> object:
        return rng.choice(edge_cases if rng.random() < dirt else base_values)

    return {
        "order_id": sample_value(
            _IDS + _EDGE_CASE_IDS[1:] + _IDS[:1] * 13, _EDGE_CASE_IDS
        ),
        "customer_id": sample_value([7, 7, 1, 2, -3, 2**31 - 1], [None]),
        "product_id": rng.choice([1, 1, 2, 10, -4, None]),
        "quantity": sample_value([1, 1, 3, 100_000], [None, 0, -2]),
        "unit_price": sample_value(_PRICES, _BAD_PRICES),
        "status": rng.choice(_STATUSES),
        "order_ts": sample_value(_TIMES, [None]),
    }


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    def add_metadata(row: dict, ingest_day: int) -> dict:
        hour = rng.choice([0, 12, 12, 23])
        return row | {
            "ingest_ds": day(ingest_day),
            "_ingested_at": at(ingest_day, hour),
            "_source": f"load{hour}",
        }

    rows = [
        add_metadata(_generate_order(rng), rng.choice([10, 11, 13, 14, 20]))
        for _ in range(220)
    ]
    invalid_rows = [
        add_metadata(
            _generate_order(rng) | {"order_id": "lost", "quantity": 0}, ingest_day
        )
        for ingest_day in (12, 21)
    ]
    return rows + rows[:30] + invalid_rows


def _generate_silver_rows(rng: random.Random) -> list[dict]:
    amounts = [
        0.01,
        0.02,
        12.5,
        1.005,
        0.004,
        -0.03,
        -7.0,
        3e9,
        None,
        math.nan,
        math.inf,
    ]
    rows = [
        _generate_order(rng)
        | {
            "order_id": rng.choice([*_IDS[:8], *_EDGE_CASE_IDS[:3], f"old-{index}"]),
            "amount": rng.choice(amounts),
            "order_date": day(9)
            - timedelta(days=rng.choice([0, 1, 6, 7, 9, 13, 14, 365])),
            "updated_at": rng.choice(
                [at(8, 23, 59, 59, 999_999)] * 60 + [at(9), at(12)]
            ),
        }
        for index in range(260)
    ]
    null_measures = {
        "product_id": 99,
        "customer_id": 99,
        "quantity": None,
        "amount": None,
    }
    return rows + rows[:20] + [rows[0] | null_measures]


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    def generate_order_lines(count: int) -> list[str]:
        return [json_line(_generate_order(rng, dirt=0)) for _ in range(count)]

    files = {
        (21, "a.json"): generate_order_lines(30),
        (21, "b c+%20é.json"): generate_order_lines(5),
        (22, "a.json"): ["", "  "],
        (23, "a.json"): generate_order_lines(30) + _MALFORMED_LINES,
    }
    return [
        {
            "file_path": f"landing/orders/dt={day(ingest_day)}/{file_name}",
            "line_no": line_no,
            "ds": day(ingest_day),
            "raw_line": line,
        }
        for (ingest_day, file_name), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _transactions(rng: random.Random) -> list[dict]:
    batches = [
        [909],
        [910],
        [4545],
        [4546],
        [4546],
        [454, 455],
        [None, 5000],
        [0, 5000],
        [-9, 3],
    ]
    batches += [[3_000_000_001, 1], [rng.choice([50, 455, 1000]) for _ in range(60)]]
    return [
        {
            "batch_id": batch_id,
            "id": rng.choice([None, 1, 2, -5]),
            "customer": rng.choice([None, "", "CUST-1", "cust-1", "CUST-1 ", "Ж"]),
            "amount": amount,
            "ds": day(rng.choice([10, 11])),
        }
        for batch_id, amounts in enumerate(batches, start=-1)
        for amount in amounts
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    ids = rng.sample(range(1000), 200)
    rows = []
    for table, num_snapshots, last_day in (
        ("busy", 70, 25),
        ("idle", 9, 12),
        ("new", 2, 25),
    ):
        commit_times = sorted(
            at(rng.randint(10, last_day)) for _ in range(num_snapshots)
        )
        commits = sorted((committed_at, ids.pop()) for committed_at in commit_times)
        for index, (committed_at, snapshot_id) in enumerate(commits):
            edge_case_parents = [
                None,
                -1,
                snapshot_id,
                commits[-1][1],
                commits[index // 2][1],
            ]
            edge_case_parents += [row["snapshot_id"] for row in rows[:1]]
            use_previous = index > 30 or rng.random() < 0.7
            rows.append(
                {
                    "snapshot_id": snapshot_id,
                    "table_name": table,
                    "parent_id": (
                        commits[index - 1][1]
                        if use_previous
                        else rng.choice(edge_case_parents)
                    ),
                    "committed_at": committed_at,
                    "commit_kind": "append",
                }
            )
    return rows


def _generate_data_files(rng: random.Random, snapshots: list[dict]) -> list[dict]:
    removal_snapshot_ids = [
        row["snapshot_id"] for row in snapshots + snapshots[-11:] * 5
    ] + [-1]
    return [
        {
            "file_path": f"_root/data/{index}.parquet",
            "table_name": rng.choice(
                ["busy", "busy", "idle", "idle", "new", "no versions"]
            ),
            "partition_date": rng.choice([None, day(1), day(2)]),
            "size_bytes": rng.choice([0, 1000, 96 * _MIB - 1, 96 * _MIB]),
            "record_count": rng.randint(0, 9),
            "added_snapshot_id": 0,
            "removed_snapshot_id": rng.choice([None, rng.choice(removal_snapshot_ids)]),
        }
        for index in range(150)
    ]


def _generate_stored_objects(rng: random.Random, data_files: list[dict]) -> list[dict]:
    untracked_paths = [
        "_root/data/1.PARQUET",
        "_root/data/é 1",
        "a/_SUCCESS",
        "a/.1.crc",
        "_top",
        "a/",
    ]
    objects = [
        file | {"size_bytes": rng.choice([file["size_bytes"]] * 9 + [5])}
        for file in data_files
    ]
    objects = objects[10:] + [
        {"file_path": f"{path}{index or ''}", "table_name": table, "size_bytes": size}
        for index, (table, size) in enumerate(
            [("busy", 7), ("idle", 9), ("only stored", 0)]
        )
        for path in untracked_paths
    ]
    modification_times = [at(1), at(22, 23, 59, 59, 999_999), at(23)]
    return [row | {"modified_at": rng.choice(modification_times)} for row in objects]
