"""Queries that ingest and report on order files in the landing zone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, zeroifnull

from orderloom.functions.dates import Day, date_array, nightly_clock
from orderloom.operators.frames import union_by_name
from orderloom.operators.landing_reports import schema_drift
from orderloom.plans.clean import quarantine_days
from orderloom.plans.ingest import ingest_files, ingest_orders, inspect_landing
from orderloom.queries.sql_parts import (
    IS_VALID,
    JSON_LINES,
    LANDED_ORDERS,
    ORDER_COLUMNS,
)
from orderloom.queries.workspace import open_landing_zone, open_warehouse
from orderloom.schemas import LANDING_LINES, ORDER_FIELDS
from orderloom.scratch import cut_lineage, scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.landing import day_folder, read_json_lines
from orderloom.sources.table import Table
from orderloom.sources.warehouse import Warehouse


def json_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read orders from all landing zone JSON files with the declared schema, without validation."""
    root, _ = open_landing_zone(spark, sf_dir)
    return read_json_lines(spark, root)


JSON_SOURCE_SQL = f"SELECT {ORDER_COLUMNS} FROM ({LANDED_ORDERS})"


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite each landed date's partition from its files and return the bronze table."""
    warehouse = open_warehouse(spark, sf_dir, copy=["bronze"], catalog=True)
    _ingest_landing_zone(warehouse, sf_dir)
    return warehouse.bronze.read()


BRONZE_INGEST_SQL = f"""
SELECT * FROM bronze_orders WHERE ingest_ds NOT IN (SELECT ds FROM landing_lines)
UNION ALL
SELECT {ORDER_COLUMNS}, ingest_ds, _ingested_at, 'landing/orders/dt=' || ingest_ds || '/'
FROM ({LANDED_ORDERS})
"""


def bronze_ingest_synthetic(
    spark: SparkSession, sf_dir: str, ds: Day = "2025-03-23"
) -> DataFrame:
    """Overwrite one date partition with synthetic orders (no source path) and return bronze."""
    warehouse = open_warehouse(spark, sf_dir, copy=["bronze"])
    ingest_orders(warehouse, ds, source_path="", clock=nightly_clock)
    return warehouse.bronze.read()


def reload_redelivered_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bronze and quarantine rows per date, before and after ingesting the landing zone.

    Reloading a redelivered date removes its obsolete quarantine rows.
    """
    warehouse = open_warehouse(spark, sf_dir, copy=["bronze"])
    quarantine_days(warehouse, *warehouse.landed_dates(), clock=nightly_clock)
    before = cut_lineage(_count_rows_by_date(warehouse, "before"))

    days = _ingest_landing_zone(warehouse, sf_dir)
    quarantine_days(warehouse, *days, clock=nightly_clock)
    after = _count_rows_by_date(warehouse, "after")

    delivered_dates = spark.range(1).select(
        explode(date_array(days)).alias("ingest_ds")
    )
    combined = union_by_name(
        delivered_dates.withColumn("delivered", lit(True)), before, after
    )
    count_columns = [*before.columns[1:], *after.columns[1:]]
    return combined.groupBy("ingest_ds").agg(
        (count("delivered") > 0).alias("reloaded"),
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
    )


def _count_rows_by_date(warehouse: Warehouse, suffix: str) -> DataFrame:
    tables = {
        f"bronze_{suffix}": warehouse.bronze,
        f"quarantined_{suffix}": warehouse.quarantine,
    }
    indicator_dfs = (
        table.read().selectExpr("ingest_ds", f"1 AS {name}")
        for name, table in tables.items()
    )
    return (
        union_by_name(*indicator_dfs)
        .groupBy("ingest_ds")
        .agg(*(count(n).alias(n) for n in tables))
    )


RELOAD_REDELIVERED_DAY_SQL = f"""
WITH stored AS (
    SELECT ingest_ds, count(*) AS n, count(*) FILTER (NOT {IS_VALID}) AS bad
    FROM bronze_orders GROUP BY 1),
landed AS (
    SELECT ingest_ds, count(*) AS n, count(*) FILTER (NOT {IS_VALID}) AS bad
    FROM ({LANDED_ORDERS}) GROUP BY 1),
dates AS (SELECT ingest_ds FROM bronze_orders UNION SELECT ds FROM landing_lines)
SELECT ingest_ds,
    ingest_ds IN (SELECT ds FROM landing_lines) AS reloaded,
    coalesce(stored.n, 0) AS bronze_before,
    coalesce(stored.bad, 0) AS quarantined_before,
    coalesce(if(ingest_ds IN (SELECT ds FROM landing_lines), landed.n, stored.n), 0)
        AS bronze_after,
    coalesce(if(ingest_ds IN (SELECT ds FROM landing_lines), landed.bad, stored.bad), 0)
        AS quarantined_after
FROM dates LEFT JOIN stored USING (ingest_ds) LEFT JOIN landed USING (ingest_ds)
"""


def landing_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report JSON fields and types per day to detect new fields or type changes upstream."""
    return schema_drift(read_dataset(spark, sf_dir, "landing_lines"))


_JSON_FIELDS = f"""
    SELECT ds, file_path, line_no, field.key AS field_name,
        CASE field.type
            WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fraction'
            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE lower(field.type)
        END AS json_kind
    FROM ({JSON_LINES}) AS line, json_each(line.doc) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY file_path, line_no, field.key)
"""

LANDING_SCHEMA_DRIFT_SQL = f"""
SELECT ds, field_name, json_kind, count(*) AS line_count,
    field_name IN {ORDER_FIELDS} AS declared,
    ds = min(ds) OVER (PARTITION BY field_name, json_kind) AS is_new
FROM ({_JSON_FIELDS})
GROUP BY ds, field_name, json_kind
"""


def landing_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count malformed and incomplete lines per landing file and save malformed lines for repair."""
    malformed_table = Table(
        spark, scratch_path(spark, "malformed-lines"), LANDING_LINES, ["ds"]
    )
    return inspect_landing(
        read_dataset(spark, sf_dir, "landing_lines"), malformed_table
    )


LANDING_FILE_REPORT_SQL = f"""
WITH objects AS (
    SELECT file_path, line_no,
        count(*) FILTER (field_name IN {ORDER_FIELDS} AND json_kind <> 'null') AS filled,
        count(*) FILTER (field_name NOT IN {ORDER_FIELDS}) AS extra
    FROM ({_JSON_FIELDS}) GROUP BY 1, 2)
SELECT file_path,
    count(*) AS line_count,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (doc IS NULL AND NOT blank) AS malformed_lines,
    min(line_no) FILTER (doc IS NULL AND NOT blank) AS first_malformed_line,
    count(doc) FILTER (coalesce(filled, 0) < 7) AS incomplete_lines,
    count(*) FILTER (extra > 0) AS extra_field_lines
FROM ({JSON_LINES}) LEFT JOIN objects USING (file_path, line_no)
GROUP BY file_path
"""


def _ingest_landing_zone(warehouse: Warehouse, sf_dir: str) -> list[date]:
    root, days = open_landing_zone(warehouse.spark, sf_dir)
    folders = {day: day_folder(day) for day in days}
    ingest_files(warehouse, folders, landing_root=root, clock=nightly_clock)
    return days
