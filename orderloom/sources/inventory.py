"""File inventories of stored tables, as DataFrames for table maintenance.

``table_name`` holds the table's path here, so it identifies the table uniquely.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_replace, substr

from orderloom.sources.files import list_files, matches, percent_decode
from orderloom.sources.table import Table

# Spark's temporary directories for uncommitted output. File listings skip these names by default.
_UNCOMMITTED = ("_temporary/*/task_*", "_temporary/*/_temporary/*")


def table_files(table: Table, partitions: Iterable[object] | None = None) -> DataFrame:
    """List data files in ``partitions`` (default: all), with ``table_name`` and ``partition``."""
    relative_path = substr("file_path", lit(len(table.path) + 2))
    partition_values = regexp_replace(relative_path, "/?[^/]*$|[^/=]+=", "")
    return list_files(table.spark, *table.folders(partitions).values()).withColumns(
        {"table_name": lit(table.path), "partition": percent_decode(partition_values)}
    )


def leftover_files(table: Table) -> DataFrame:
    """List temporary files from past or in-progress writes, excluding those needed for recovery."""
    roots = (
        table.path,
        f"{table.path}/.spark-staging-*",
        f"{table.staging_path}/*/rows",
    )
    patterns = [
        *roots[1:],
        *(f"{root}/{suffix}" for root in roots for suffix in _UNCOMMITTED),
    ]
    pending_stages = tuple(table.pending_stages())
    folders = [
        folder
        for pattern in patterns
        for folder in matches(table.spark, pattern)
        if not folder.startswith(pending_stages)
    ]
    return list_files(table.spark, *folders).withColumn("table_name", lit(table.path))
