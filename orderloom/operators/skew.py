"""Joins and window operations that stay parallel on heavily skewed keys."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    equal_null,
    expr,
    spark_partition_id,
    zeroifnull,
)

from orderloom.scratch import cut_lineage

HOT_GROUP_ROWS = 100_000
_MAX_HOT_GROUPS = 10_000
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 100

SortOrder = Sequence[Column | str]


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_rows: int = HOT_GROUP_ROWS
) -> Column | None:
    """Return a predicate for keys with about ``hot_rows`` rows or more, or None if there are none.

    The predicate only chooses between two exact, equivalent strategies, so a small sample of the
    keys is enough. It matches at most 10,000 keys; any key beyond that cap has under 1/10,000 of
    the rows.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    fraction = min(_SAMPLES_PER_HOT_KEY / hot_rows, 1.0)
    sample_counts = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(expr(key_hash)).count()
    )
    hot_counts = sample_counts.filter(f"count > {fraction * hot_rows}").orderBy(
        desc("count")
    )
    hot_hashes = ", ".join(f"{value}L" for value, _ in hot_counts.take(_MAX_HOT_GROUPS))
    return expr(f"{key_hash} IN ({hot_hashes})") if hot_hashes else None


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], hot_rows: int = HOT_GROUP_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into groups small enough for a window and those found by :func:`detect_hot_keys`.

    Without hot keys, the second DataFrame is empty and the optimizer prunes any plan built on it.
    """
    is_hot = detect_hot_keys(rows, keys, hot_rows)
    return (
        (rows, rows.limit(0))
        if is_hot is None
        else (rows.filter(~is_hot), rows.filter(is_hot))
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    hot: Column | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup_df``, which has one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from
    the join's own shuffles, which is not the case after an aggregate on the same key. A null-safe
    comparison partitions differently from any such aggregate, so AQE can always apply the split.

    AQE measures skew in compressed bytes, so it can miss heavily duplicated rows. If those may
    occur, pass the predicate from :func:`detect_hot_keys` as ``hot``: the few lookup rows for hot
    keys are then broadcast, so the hot rows are not shuffled.

    Set ``skewed=False`` if no key can have many rows. Unless ``match_nulls`` is set, this avoids
    reshuffling a side that is already partitioned by the join keys.
    """
    if hot is not None:
        cast_df = lookup_df.withColumns(
            {k: col(k).cast(rows.schema[k].dataType) for k in keys}
        )
        join = partial(lookup, keys=keys, how=how, match_nulls=match_nulls)
        hot_joined = join(rows.filter(hot), broadcast(cast_df.filter(hot)))
        return join(rows.filter(~hot), lookup_df).union(hot_joined)

    aliases = {key: f"_entry_{key}" for key in keys}
    if not match_nulls:
        lookup_df = lookup_df.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    if skewed or match_nulls:
        conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    else:
        conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``output_col``.

    For ``n`` up to 1,000, Spark limits each group to ``n`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_col, row_number).filter(col(output_col) <= n)


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add 1-based row numbers per group without sorting a large group in a single task.

    Regular groups use a plain window. For keys found by :func:`detect_hot_keys`, duplicate rows
    are collapsed into counts, numbered by :func:`running_total` and expanded again.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    is_hot = detect_hot_keys(rows, keys, hot_rows)
    if is_hot is None:
        return rows.withColumn(output_col, row_number)

    regular_df = rows.filter(~is_hot)
    hot_df = rows.filter(is_hot)
    row_counts = hot_df.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    cumulative = running_total(
        row_counts, keys, [*order, *rows.columns], col("_copies"), "_end"
    )
    expanded = repeat_rows(cumulative, "_copies", "_copy", hot_rows).select(
        *rows.columns, expr("_end - _copies + _copy").alias(output_col)
    )
    return regular_df.withColumn(output_col, row_number).unionByName(expanded)


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` as ``output_col``. See :func:`running_totals`."""
    return running_totals(rows, keys, order, {output_col: value})


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add cumulative sums of non-null ``values`` within each group, including the current row.

    With no keys the whole input is one group. The rows are range-partitioned evenly, and each
    partition is summed independently, then offset by the group's total from preceding partitions.
    """
    # Range boundaries are sampled, so materialize the result for both passes to see the same ones.
    partitioned = cut_lineage(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    totals = {f"_carried_{name}": F.sum(value) for name, value in values.items()}
    offsets = (
        partitioned.groupBy("_slice", *keys)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumns({name: F.sum(name).over(preceding) for name in totals})
        .dropna(subset=list(totals))
    )
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = {
        name: zeroifnull(f"_carried_{name}") + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    joined = lookup(
        partitioned, broadcast(offsets), ["_slice", *keys], "left", match_nulls=True
    )
    return joined.withColumns(cumulative_sums).drop("_slice", *totals)


def repeat_rows(
    rows: DataFrame, count_col: str, output_col: str, chunk: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Repeat each row ``count_col`` times, with a 1-based copy number in ``output_col``.

    The rows are first distributed across tasks in chunks of at most ``chunk`` copies.
    """
    # Chunks are tiny until exploded, so set the partition count to stop AQE from coalescing them.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_starts = expr(f"explode(sequence(1L, {count_col}, {chunk})) AS _first")
    copy_numbers = expr(
        f"explode(sequence(_first, least(_first + {chunk} - 1, {count_col})))"
    )
    return (
        rows.filter(f"{count_col} > 0")
        .select("*", chunk_starts)
        .repartition(num_partitions, "_first", *rows.columns)
        .withColumn(output_col, copy_numbers)
        .drop("_first")
    )
