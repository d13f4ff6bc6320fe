"""Reports that reconcile table file metadata with the objects in storage.

``data_files`` lists every file of every snapshot and may contain duplicates. ``objects`` is a
storage listing with one row per path. Paths are compared exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    substring,
    substring_index,
    try_divide,
    when,
)

from orderloom.operators.skew import lookup

TARGET_FILE_BYTES = 128 * 1024 * 1024
MIN_SMALL_FILES = 5

_PARTITION_KEYS = ("table_name", "partition_date")


def is_marker_file(path_col: str = "file_path") -> Column:
    """Return whether a file is a non-data marker, such as ``_SUCCESS`` or a checksum."""
    return substring(substring_index(path_col, "/", -1), 1, 1).isin("_", ".")


def is_small_file(
    target_bytes: int = TARGET_FILE_BYTES, size_col: str = "size_bytes"
) -> Column:
    """Return whether a file is under three quarters of the target size."""
    return col(size_col) < target_bytes * 3 // 4


def compaction_plan(data_files: DataFrame) -> DataFrame:
    """Return the partitions with enough small files to compact, and their output file counts."""

    def sum_for_small_files(column: str) -> Column:
        return F.sum(when(is_small_file(), col(column)))

    return (
        _current_files(data_files)
        .groupBy(*_PARTITION_KEYS)
        .agg(
            count("*").alias("current_files"),
            count_if(is_small_file()).alias("small_files"),
            sum_for_small_files("size_bytes").alias("small_bytes"),
            sum_for_small_files("record_count").alias("small_records"),
        )
        .filter(col("small_files") >= MIN_SMALL_FILES)
        .withColumn(
            "output_files",
            expr(f"greatest(ceil(small_bytes / {TARGET_FILE_BYTES}), 1)"),
        )
    )


def files_to_compact(data_files: DataFrame) -> DataFrame:
    """Return the current small files in the partitions selected by :func:`compaction_plan`."""
    small_files = data_files.filter(is_small_file())
    plan = compaction_plan(small_files)
    return lookup(
        _current_files(small_files), plan, _PARTITION_KEYS, "semi", match_nulls=True
    )


def missing_files(data_files: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the referenced files that are missing from storage or have a size mismatch."""
    stored = objects.select("file_path", col("size_bytes").alias("stored_bytes"))
    return (
        data_files.dropDuplicates(["file_path"])
        .join(stored, "file_path", "left")
        .filter("stored_bytes IS DISTINCT FROM size_bytes")
        .select(
            "file_path",
            *_PARTITION_KEYS,
            when(isnull("stored_bytes"), "missing")
            .otherwise("size_mismatch")
            .alias("problem"),
            col("size_bytes").alias("recorded_bytes"),
            "stored_bytes",
            "record_count",
            isnull("removed_snapshot_id").alias("is_current"),
        )
    )


def storage_footprint(objects: DataFrame, data_files: DataFrame) -> DataFrame:
    """Break down each table's storage into live data, history, markers and unreferenced files."""
    referenced = data_files.groupBy("file_path").agg(
        bool_or(isnull("removed_snapshot_id")).alias("is_current")
    )
    category = (
        when(col("is_current"), "live")
        .when(isnotnull("is_current"), "history")
        .when(is_marker_file(), "marker")
        .otherwise("unreferenced")
    )
    table_bytes = F.sum("total_bytes").over(Window.partitionBy("table_name"))
    return (
        objects.join(referenced, "file_path", "left")
        .groupBy("table_name", category.alias("category"))
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("modified_at").alias("oldest_modified_at"),
        )
        .select(
            *("table_name", "category", "file_count", "total_bytes"),
            try_divide("total_bytes", table_bytes).alias("byte_share"),
            "oldest_modified_at",
        )
    )


def _current_files(data_files: DataFrame) -> DataFrame:
    current = data_files.filter(isnull("removed_snapshot_id"))
    return current.select(
        "file_path", *_PARTITION_KEYS, "size_bytes", "record_count"
    ).distinct()
