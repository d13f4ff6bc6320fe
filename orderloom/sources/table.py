"""Plain partitioned Parquet tables with a declared schema, updated with native Spark writes.

Any Parquet reader sees a table's current rows. A partition's name is its values as strings,
joined with slashes: ``"2025-03-01"`` or ``"load_normal/2025-03-01"``. Concurrent writers to the
same table are not supported.
"""

import json
import posixpath
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from orderloom.operators.storage import TARGET_FILE_BYTES
from orderloom.session import PARQUET_SETTINGS, session_settings, create_small_df
from orderloom.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATA_FILE_GLOB = "[!_.]*"

# Spark sizes write tasks by shuffle bytes, which are about three times the Parquet output size.
_WRITE_SETTINGS = PARQUET_SETTINGS | {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(3 * TARGET_FILE_BYTES),
}
# Each table partition gets its own file anyway, so coalescing small ones only slows the write.
_PARTITIONED_WRITE_SETTINGS = _WRITE_SETTINGS | {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# By default, Spark buffers a task's rows to sort them by partition. Concurrent writers stream rows
# to the file and only sort the rest once the task reaches a second partition. Planned writes are
# disabled because they read the writer limit twice, and another thread may reset it in between.
_STREAMED_WRITE_SETTINGS = {
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}
# Staged files are already sized correctly, so each task reads one file and hence one partition.
_WHOLE_FILE_READ_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4g",
    "spark.sql.files.openCostInBytes": "4g",
}


class Table:
    """A Parquet table with a declared schema. It reads as empty until first written.

    In a ``versioned`` table, each partition is a dated version that maintenance may expire.
    """

    can_spare_files = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        versioned: bool = False,
    ) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, str(path))
        self.staging_path = "/_staging/".join(posixpath.split(self.path))
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.versioned = versioned

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing data."""
        files.make_folder(self.spark, self.path)

    def folders(self, partitions: Iterable[object] | None = None) -> dict[str, str]:
        """Map each non-empty partition in ``partitions`` (default: all) to its directory."""
        pattern = self.path + "/*=*" * len(self.partition_by)
        # A truncated partition keeps its directory and the _SUCCESS marker from that write.
        marked_dirs = set(
            map(posixpath.dirname, files.matches(self.spark, f"{pattern}/_SUCCESS"))
        )
        dirs = {
            self._partition_in(path): path
            for path in files.matches(self.spark, pattern)
        }
        selected = (
            dirs.keys() if partitions is None else dirs.keys() & map(str, partitions)
        )
        return {
            name: dirs[name]
            for name in sorted(selected)
            if dirs[name] not in marked_dirs | {self.path}
            or self._a_file_in(dirs[name])
        }

    def partitions(self) -> list[str]:
        """Return the sorted names of non-empty partitions. An unpartitioned table uses ``""``."""
        return list(self.folders())

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        return expr(self._partition_name_sql())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions present in ``df``, collecting only their distinct names."""
        names = df.select(*self.partition_by).distinct().select(self.partition_name())
        return sorted(name for (name,) in names.collect())

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read ``partitions`` (default: all) without listing files in other partitions."""
        folders = self.folders(partitions).values()
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self.recover()
        self._write(self._rebalanced(df), "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from this table."""
        self.recover()
        if existing_partitions := self.partitions():
            self.rewrite(df, existing_partitions)
        else:
            self._replace(self._rebalanced(df), {})

    def replace_partitions(
        self, df: DataFrame, clear: Iterable[object] = (), *, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched.

        Partitions listed in ``clear`` are truncated if ``df`` has no rows for them. With
        ``rebalance=False``, each task of ``df`` writes its own files. If the write is interrupted,
        retry with the same data. Use :meth:`rewrite` if ``df`` is derived from this table.
        """
        self.recover()
        self._replace(self._rebalanced(df) if rebalance else df, self.folders(clear))

    def rewrite(
        self,
        df: DataFrame,
        clear: Iterable[object] = (),
        *,
        rebalance: bool = True,
        spare: Collection[str] = (),
    ) -> None:
        """Overwrite partitions like :meth:`replace_partitions`, without data loss if interrupted.

        The data is first staged next to the table, so :meth:`recover` can complete an interrupted
        overwrite. Files listed in ``spare`` are preserved when their partition is overwritten.
        """
        staging_dir = f"{self.staging_path}/{uuid.uuid4().hex}"
        self._staged(staging_dir)._write(
            self._rebalanced(df) if rebalance else df, "append"
        )
        manifest = {"clear": list(map(str, clear)), "spare": list(spare)}
        files.create_text_file(
            self.spark, f"{staging_dir}/pending.json", json.dumps(manifest)
        )
        self._finish(staging_dir)
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
        fs.delete(hadoop_path, True)

    def pending_stages(self) -> list[str]:
        """Return the directories of rewrites that are fully staged but not yet marked finished."""
        manifest_paths = files.matches(
            self.spark, f"{self.staging_path}/*/pending.json"
        )
        return list(map(posixpath.dirname, manifest_paths))

    def recover(self) -> None:
        """Complete any interrupted rewrites. Call this before reading data to rewrite it."""
        for staging_dir in self.pending_stages():
            self._finish(staging_dir)

    def _finish(self, staging_dir: str) -> None:
        """Commit a staged rewrite to the table. Every step is idempotent."""
        manifest = json.loads(
            files.read_text(self.spark, f"{staging_dir}/pending.json")
        )
        # Keep preserved files outside the staging directory so its cleanup cannot delete them.
        backups = {
            path: f"{staging_dir}.spared-{i}"
            for i, path in enumerate(manifest["spare"])
        }
        for path, backup_path in backups.items():
            files.move_if_present(self.spark, path, backup_path)
        self._publish(self._staged(staging_dir), manifest["clear"])
        for path, backup_path in backups.items():
            files.move_if_present(self.spark, backup_path, path)
        files.move_if_present(
            self.spark, f"{staging_dir}/pending.json", f"{staging_dir}/finished.json"
        )
        self._published()

    def _publish(self, staged: "Table", clear: Sequence[str]) -> None:
        with session_settings(self.spark, _WHOLE_FILE_READ_SETTINGS):
            self._replace(
                staged.read(), self.folders(set(clear) - set(staged.partitions()))
            )

    def _published(self) -> None:
        """Hook called after a rewrite is fully committed."""

    def _replace(self, df: DataFrame, clear: Mapping[str, str]) -> None:
        """Overwrite partitions dynamically, then truncate those in ``clear`` with no new rows."""
        old_files = {name: self._a_file_in(folder) for name, folder in clear.items()}
        self._write(df, "overwrite")
        for name, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self._empty(clear[name])

    def _write(self, df: DataFrame, mode: str) -> None:
        df = df.select(*(col(f"`{name}`") for name in self.schema.names)).to(
            self.schema
        )
        settings = _PARTITIONED_WRITE_SETTINGS if self.partition_by else _WRITE_SETTINGS
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        elif self.partition_by:
            settings = settings | _STREAMED_WRITE_SETTINGS
        with session_settings(df.sparkSession, settings):
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, mode, list(self.partition_by))

    def _empty(self, folder: str) -> None:
        """Truncate one partition. Using a partitioned write avoids creating an empty data file."""
        writer = self.read([]).write.option("partitionOverwriteMode", "static")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, "overwrite", list(self.partition_by))

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by)

    def _staged(self, staging_dir: str) -> "Table":
        return Table(
            self.spark,
            f"{staging_dir}/rows",
            self.schema,
            self.partition_by,
            self.sort_by,
        )

    def _a_file_in(self, folder: str) -> str | None:
        return files.last_glob_match(self.spark, f"{folder}/{_DATA_FILE_GLOB}")

    def _partition_values(self, folder: str) -> list[str]:
        segments = folder.removeprefix(self.path).split("/")[1:]
        return [unquote(segment.partition("=")[2]) for segment in segments]

    def _partition_in(self, folder: str) -> str:
        return "/".join(self._partition_values(folder))

    def _partition_name_sql(self) -> str:
        values = [
            f"ifnull(string(`{name}`), '{NULL_PARTITION}')"
            for name in self.partition_by
        ]
        return f"concat_ws({', '.join([repr('/'), *values])})"


def open_external_table(
    spark: SparkSession, path: str, version_column: str | None = None
) -> Table:
    """Open an externally written Parquet table, merging the schemas of all its files.

    Partition values are read as strings so that rewrites preserve directory names exactly. If
    given, ``version_column`` must be the only partition column and contain dates.
    """
    if files.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} belongs to a stream, whose log would not know rewritten files"
        )
    partition_by: list[str] = []
    while folder := files.last_glob_match(
        spark, f"{path}{'/*=*' * (len(partition_by) + 1)}"
    ):
        partition_by.append(unquote(posixpath.basename(folder).partition("=")[0]))
    if version_column and partition_by != [version_column]:
        raise ValueError(
            f"{path} is partitioned by {partition_by}, not by {version_column} alone"
        )
    read_settings = {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    with session_settings(spark, read_settings):
        schema = spark.read.parquet(str(path), mergeSchema=True).schema
    return Table(spark, path, schema, partition_by, versioned=bool(version_column))
