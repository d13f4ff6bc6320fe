"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import session_settings
from orderloom.sources.files import resolve_hadoop_path

_SCRATCH_FOLDER = "orderloom-scratch"
_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
# Once a step is materialized, its shuffle files are never read again, even after executor loss.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder. A cluster must name one, because
    its machines do not share their temporary folders.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{_SCRATCH_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def is_scratch(path: str) -> bool:
    """Return whether ``path`` is under the scratch directory used by :func:`scratch_path`."""
    return f"/{_SCRATCH_FOLDER}/" in path


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet in scratch storage and reading it back.

    Unlike a checkpoint, this gives the optimizer an accurate size and supports column pruning.
    """
    return _materialize(rows, scratch_path(rows.sparkSession, "step"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`cut_lineage` whose output directory is deleted on exit."""
    temp_dir = scratch_path(spark, "steps")
    try:
        yield lambda rows: _materialize(rows, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    # The cache is read only a few times, so compression is not worth the overhead.
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with session_settings(spark, _STEP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
