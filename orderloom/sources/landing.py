"""The landing zone: JSON-lines order files in ``landing/orders/dt=<ds>/`` under a root folder."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from orderloom.functions.dates import Day, logical_date
from orderloom.functions.json_lines import (
    is_blank,
    parse_iso_timestamp,
    with_json_record,
)
from orderloom.operators.skew import running_total
from orderloom.schemas import LANDING_LINES, ORDER, STRING, TIMESTAMP, build_schema
from orderloom.sources import files
from orderloom.sources.datasets import MICRO_BATCH_BYTES

ORDERS_FOLDER = "landing/orders"

_ALL_DAYS = f"{ORDERS_FOLDER}/dt=*"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def day_folder(ds: Day) -> str:
    """Return the directory for a logical date, relative to the landing root."""
    return f"{ORDERS_FOLDER}/dt={logical_date(ds)}/"


def parse_lines(lines: DataFrame, schema: StructType = ORDER) -> DataFrame:
    """Parse each non-blank ``raw_line`` into the columns of ``schema``, keeping other columns.

    Parsing is permissive. Missing, mistyped or malformed values become null, and a line that is
    not a JSON object becomes a row of nulls, so downstream validation can account for it.
    """
    ts_cols = {field.name for field in schema if field.dataType == TIMESTAMP}
    raw_schema = build_schema(
        **{f.name: STRING if f.name in ts_cols else f.dataType for f in schema}
    )
    line, record = col("raw_line"), col("_record")
    columns = [
        (parse_iso_timestamp(record[name]) if name in ts_cols else record[name]).alias(
            name
        )
        for name in schema.names
    ]
    records = with_json_record(
        lines.filter(~is_blank(line)), line, raw_schema, "_record"
    )
    return records.select(
        *columns, *(name for name in lines.columns if name != "raw_line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under ``path`` into a ``raw_line`` column."""
    return spark.read.options(**_TEXT_OPTIONS).text(path).toDF("raw_line")


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = ORDER
) -> DataFrame:
    """Read JSON Lines files under ``path``. ``schema=None`` infers the schema in an extra pass."""
    if schema is None:
        schema = (
            spark.read.options(**_TEXT_OPTIONS, mode="DROPMALFORMED").json(path).schema
        )
    return parse_lines(read_lines(spark, path), schema)


def read_numbered_lines(
    spark: SparkSession, landing_root: str, *days: Day
) -> DataFrame:
    """Read numbered lines for the given dates (default: all) with the ``LANDING_LINES`` columns.

    Large files are read and numbered in parallel across tasks.
    """
    folders = [day_folder(ds) for ds in days] or [_ALL_DAYS]
    text = spark.read.options(**_TEXT_OPTIONS).text(
        [f"{landing_root}/{name}" for name in folders]
    )
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    lines = _with_source_metadata(text, sort_key)
    numbered = running_total(lines, ["file_path"], ["place"], lit(1), "line_no")
    return numbered.select(LANDING_LINES.names)


def stream_lines(
    spark: SparkSession, landing_root: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream lines from incoming order files as ``raw_line``, ``ds`` and ``file_path``."""
    reader = spark.readStream.options(**_TEXT_OPTIONS, maxBytesPerTrigger=batch_bytes)
    return _with_source_metadata(reader.text(f"{landing_root}/{_ALL_DAYS}"))


def restore_files(
    lines: DataFrame, landing_root: str, keep_paths: bool = False
) -> list[date]:
    """Restore archived lines to files in a new landing zone and return the restored dates.

    With ``keep_paths``, the output is also partitioned by original file path. This preserves
    lineage while still allowing large files to be written in parallel.
    """
    target = f"{landing_root}/{ORDERS_FOLDER}"
    output = lines.selectExpr("raw_line", "ds AS dt", "file_path AS origin")
    partition_cols = ["dt", "origin"] if keep_paths else ["dt"]
    output.select("raw_line", *partition_cols).write.partitionBy(partition_cols).text(
        target
    )
    folders = files.matches(lines.sparkSession, f"{target}/dt=*")
    return [logical_date(folder.rpartition("=")[2]) for folder in folders]


def _with_source_metadata(text: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add ``ds`` and the root-relative ``file_path``. Restored files keep their original path."""
    path = files.percent_decode(col("_metadata.file_path"))
    relative_path = regexp_extract(path, f"/({ORDERS_FOLDER}/dt=.*)", 1).alias(
        "file_path"
    )
    original_path = files.percent_decode(
        regexp_extract("file_path", "/origin=([^/]+)/", 1)
    )
    return text.select(
        col("value").alias("raw_line"), relative_path, *extra_cols
    ).withColumns(
        {
            "ds": regexp_extract("file_path", "/dt=([^/]+)/", 1).cast("date"),
            "file_path": coalesce(nullif(original_path, lit("")), "file_path"),
        }
    )
