"""Reports on raw JSON lines before they are parsed into orders.

A line's shape is its list of field names and JSON types. Shapes have low cardinality, so lines are
parsed once and counted per shape, and downstream steps process only those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    when,
)

from orderloom.functions.json_lines import parse_shape_fields, is_blank, with_json_shape
from orderloom.schemas import LANDING_LINES, ORDER_FIELDS


def schema_drift(
    lines: DataFrame, declared_fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Report each day's top-level fields and JSON types, flagging new and undeclared ones."""
    fields = inline_outer(parse_shape_fields("shape")).alias("field_name", "json_kind")
    first_seen_ds = F.min("ds").over(Window.partitionBy("field_name", "json_kind"))
    return (
        with_json_shape(lines, col("raw_line"), "shape")
        .groupBy("ds", "shape")
        .count()
        .select("ds", "count", fields)
        .filter(isnotnull("json_kind"))
        .groupBy("ds", "field_name", "json_kind")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("declared", col("field_name").isin(*declared_fields))
        .withColumn("is_new", col("ds") == first_seen_ds)
    )


def line_shapes(lines: DataFrame) -> DataFrame:
    """Count ``lines`` per file and shape. ``fields`` is null for blank lines.

    Each malformed line (neither blank nor exactly one JSON object) gets its own row. Only those
    rows retain ``line_no`` and ``raw_line``.
    """
    line = col("raw_line")
    is_malformed = isnull("shape") & ~is_blank(line)
    error_cols = [
        when(is_malformed, col(name)).alias(name) for name in ("line_no", "raw_line")
    ]
    return (
        with_json_shape(lines, line, "shape")
        .groupBy("file_path", "ds", "shape", *error_cols)
        .agg(count("*").alias("lines"))
        .withColumn("fields", parse_shape_fields("shape"))
        .drop("shape")
    )


def malformed_lines(shapes: DataFrame) -> DataFrame:
    """Return the raw malformed lines from the output of :func:`line_shapes`."""
    return shapes.filter(isnotnull("raw_line")).select(LANDING_LINES.names)


def file_report(
    shapes: DataFrame, declared_fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Count each file's blank lines, malformed lines and objects with missing or extra fields."""
    expected_fields = lit(list(declared_fields))
    non_null_fields = F.filter("fields", lambda field: field["kind"] != "null")["name"]
    is_malformed = isnotnull("raw_line")
    has_missing_fields = array_size(array_except(expected_fields, non_null_fields)) > 0
    has_extra_fields = array_size(array_except("fields.name", expected_fields)) > 0

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    return shapes.groupBy("file_path").agg(
        F.sum("lines").alias("line_count"),
        count_lines_where(isnull("fields") & ~is_malformed).alias("blank_lines"),
        count_lines_where(is_malformed).alias("malformed_lines"),
        F.min("line_no").alias("first_malformed_line"),
        count_lines_where(has_missing_fields).alias("incomplete_lines"),
        count_lines_where(has_extra_fields).alias("extra_field_lines"),
    )
