"""File utilities for any Hadoop-compatible file system. None of them delete files."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """List files under ``folders`` with their ``file_path``, ``size_bytes`` and ``modified_at``.

    Only metadata is read. Auxiliary files such as ``_SUCCESS`` and ``.crc`` files are excluded.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(list(folders)).select(
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def percent_decode(path: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs that ``url_decode`` would turn into spaces."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path by name that matches a glob pattern, or ``None`` if none match."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def move_if_present(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file if it exists. Raise ``OSError`` rather than overwrite the destination."""
    fs, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, destination)
    if fs.exists(source):
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"Could not move {path} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
