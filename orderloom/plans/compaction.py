"""Compact the small files of stored tables into fewer, larger files."""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64, zeroifnull

from orderloom.operators.frames import union_by_name
from orderloom.operators.storage import (
    MIN_SMALL_FILES,
    TARGET_FILE_BYTES,
    is_small_file,
)
from orderloom.schemas import INT, STRING, build_schema
from orderloom.scratch import cut_lineage
from orderloom.session import create_small_df
from orderloom.sources.inventory import table_files
from orderloom.sources.table import Table

log = logging.getLogger(__name__)

_TASK_RANGES = build_schema(_partition=STRING, _first_task=INT, _tasks=INT)


def compact_tables(
    *tables: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    min_small_files: int = MIN_SMALL_FILES,
) -> dict[Table, list[str]]:
    """Compact partitions with enough small files, and return their names by table.

    The data is unchanged. Only small files are read and rewritten; large files keep their paths
    unless the table is published through a view. Each partition gets one task per planned output
    file, so a single large partition is also compacted in parallel.
    """
    for table in tables:
        table.recover()
    file_counts = _plan_output_file_counts(tables, target_bytes, min_small_files)
    for table in tables:
        if task_counts := file_counts[table.path]:
            _compact(table, task_counts, target_bytes)
            log.info("Compacted %d partition(s) of %s", len(task_counts), table.path)
    return {table: sorted(file_counts[table.path]) for table in tables}


def compact_and_audit(table: Table, **sum_columns: str) -> DataFrame:
    """Compact a table, and report each partition's row count and before/after file counts.

    Each keyword argument maps a report column name to the table column to sum.
    """
    files_before = cut_lineage(
        table_files(table).selectExpr("partition", "true AS before")
    )
    rewritten_partitions = compact_tables(table)[table]
    files_after = table_files(table).selectExpr("partition", "true AS after")
    partition = table.partition_name().alias("partition")
    rows = table.read().select(partition, lit(True).alias("row"), *sum_columns.values())
    return (
        union_by_name(rows, files_before, files_after)
        .groupBy("partition")
        .agg(
            F.count("before").alias("files_before"),
            col("partition").isin(rewritten_partitions).alias("rewritten"),
            F.count("after").alias("files_after"),
            F.count("row").alias("row_count"),
            *(
                zeroifnull(F.sum(column)).alias(name)
                for name, column in sum_columns.items()
            ),
        )
    )


def _plan_output_file_counts(
    tables: tuple[Table, ...], target_bytes: int, min_small_files: int
) -> dict[str, dict[str, int]]:
    """Return the number of output files by table path and partition.

    Each count is derived from the total size of the small files and capped below the input file
    count, with a minimum of one.
    """
    output_counts = defaultdict(dict)
    if listings := [table_files(table) for table in tables if table.partitions()]:
        small_files = union_by_name(*listings).filter(is_small_file(target_bytes))
        totals = small_files.groupBy("table_name", "partition").agg(
            F.count("*").alias("files"), F.sum("size_bytes")
        )
        for path, partition, count, size in totals.filter(
            f"files >= {min_small_files}"
        ).collect():
            output_counts[path][partition] = max(
                1, min(math.ceil(size / target_bytes), count - 1)
            )
    return output_counts


def _compact(table: Table, task_counts: Mapping[str, int], target_bytes: int) -> None:
    if not table.can_spare_files:
        table.rewrite(table.read(task_counts), task_counts)
        return
    large_files = (
        table_files(table, task_counts)
        .filter(~is_small_file(target_bytes))
        .select("file_path")
    )
    df = table.read(task_counts).filter(
        is_small_file(target_bytes, "_metadata.file_size")
    )
    retained_paths = [path for (path,) in large_files.collect()]
    table.rewrite(
        _repartition_evenly(table, df, task_counts),
        task_counts,
        rebalance=False,
        spare=retained_paths,
    )


def _repartition_evenly(
    table: Table, df: DataFrame, task_counts: Mapping[str, int]
) -> DataFrame:
    """Distribute each table partition's rows evenly across its assigned number of tasks.

    Rows are assigned by a hash of their source file path and row index, so task retries are
    deterministic.
    """
    task_offsets = accumulate(task_counts.values(), initial=0)
    ranges = [
        (partition, next(task_offsets), count)
        for partition, count in task_counts.items()
    ]
    return (
        df.withColumn("_place", xxhash64("_metadata.file_path", "_metadata.row_index"))
        .withColumn("_partition", table.partition_name())
        .join(create_small_df(table.spark, ranges, _TASK_RANGES), "_partition")
        .repartitionById(
            sum(task_counts.values()), expr("int(_first_task + pmod(_place, _tasks))")
        )
    )
