"""Helpers for adding result columns to a DataFrame without column name collisions."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def project(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Select the given expressions, aliased to their keyword names."""
    return rows.select(*(expr.alias(name) for name, expr in columns.items()))


def pack_rows(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``packed`` struct and add the given expressions."""
    return project(rows, packed=struct("*"), **columns)


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows` and append ``result_cols``.

    A result column replaces any original column with the same name.
    """
    original_cols = [
        name
        for name in rows.schema["packed"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("packed")[name].alias(name) for name in original_cols), *result_cols
    )


def to_utf8_bytes(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text), lit("")).cast("binary")


def map_texts(
    texts: Column, return_type: str, batch_fn: Callable[[list[bytes]], list]
) -> Column:
    """Apply ``batch_fn`` to batches of binary texts using an Arrow UDF.

    ``batch_fn`` must return one value per text, matching the DDL type ``return_type``.
    """
    use_small_batches(SparkSession.active())
    data_type = DataType.fromDDL(return_type)

    @arrow_udf(data_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(batch_fn(batch.to_pylist()), to_arrow_type(data_type))

    return map_batches(texts)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MiB, unless the session already configures a limit.

    Words held as Python objects use many times the memory of the raw text. Evaluation is lazy, so
    the setting must remain on the session; it does not affect query results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "1m")
