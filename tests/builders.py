"""Builders for small synthetic test rows and files."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def day(day_of_month: int) -> date:
    """Return a date in March 2025."""
    return date(2025, 3, day_of_month)


def at(
    day_of_month: int,
    hour: int = 0,
    minute: int = 0,
    second: int = 0,
    microsecond: int = 0,
) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day_of_month, hour, minute, second, microsecond, UTC)


def order(order_id: str | None, **changes: object) -> dict:
    """Build a valid order placed on March 1, with field overrides from ``changes``."""
    return {
        "order_id": order_id,
        "customer_id": 1,
        "product_id": 10,
        "quantity": 1,
        "unit_price": 1.0,
        "status": "NEW",
        "order_ts": at(1, 10),
    } | changes


def landed(
    order_id: str | None, on: int = 1, hour: int = 12, **changes: object
) -> dict:
    """Build a bronze row ingested at the given day and hour."""
    lineage = {
        "ingest_ds": day(on),
        "_ingested_at": at(on, hour),
        "_source": f"load-{hour}",
    }
    return order(order_id) | lineage | changes


def stored(order_id: str | None, on: int = 1, **changes: object) -> dict:
    """Build a silver row for an order placed and last updated on the given day."""
    derived = {"amount": 1.0, "order_date": day(on), "updated_at": at(on, 23)}
    return order(order_id, order_ts=at(on, 10)) | derived | changes


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_numbered_orders(
    spark: SparkSession, row: dict, schema: StructType, num_orders: int
) -> DataFrame:
    """Create ``num_orders`` copies of ``row`` with sequential order IDs starting at 1."""
    df = create_df(spark, [row], schema).selectExpr(
        "*", f"explode(sequence(1, {num_orders})) AS n"
    )
    return df.withColumn("order_id", df.n.cast("string")).drop("n")


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def json_line(row: dict) -> str:
    return json.dumps(row, default=datetime.isoformat)


def write_json_lines(path: Path, lines: Iterable[dict | str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{x if isinstance(x, str) else json_line(x)}\n" for x in lines)
    )


def files_under(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}
