"""Readers for exported datasets, each a ``<name>.parquet`` file or directory under one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import schemas

_SCHEMAS = {
    "bronze_orders": schemas.BRONZE,
    "silver_orders": schemas.SILVER,
    "landing_lines": schemas.LANDING_LINES,
    "simple_transactions": schemas.SIMPLE_TRANSACTIONS,
    "itemised_transactions": schemas.ITEMISED_TRANSACTIONS,
    "table_snapshots": schemas.SNAPSHOTS,
    "data_files": schemas.DATA_FILES,
    "stored_objects": schemas.STORED_OBJECTS,
}

# Cap the micro-batch size so a backlog is not processed as a single all-or-nothing batch.
MICRO_BATCH_BYTES = 512 * 1024**3


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset's files as a stream with its declared schema."""
    # The file stream source needs a directory or glob; the braces turn a file path into a glob.
    return stream_parquet(spark, f"{folder}/{{{name}}}.parquet", _SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files, limiting each micro-batch to ``batch_bytes`` or one larger file."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path).select(schema.names)
