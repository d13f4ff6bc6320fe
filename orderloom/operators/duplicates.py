"""Detect duplicate orders and gaps in order ID sequences."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    shiftright,
    struct,
    unix_micros,
)

from orderloom.functions.dates import periods_since_epoch, time_between
from orderloom.functions.money import is_finite
from orderloom.operators.frames import union_by_name
from orderloom.operators.skew import HOT_GROUP_ROWS, lookup, split_hot_groups
from orderloom.schemas import ORDER_CONTENT

_PURCHASE_KEYS = ("customer_id", "product_id", "quantity", "unit_price")

# Standard order ID format: an eight-digit date followed by a per-day sequence number.
_ORDER_ID_PATTERN = r"\A[0-9]{8}-[0-9]{1,18}\z"

# Sequence numbers are packed into 32-bit bitmap words, then compared hierarchically in blocks of
# 2**21, 2**40 and 2**60 numbers (enough for any 18-digit value). This caps each window partition
# at 2**20 rows regardless of how the numbers are distributed.
_WORD_BITS = 32
_BLOCK_BITS = (21, 40, 60)


def duplicate_deliveries(
    bronze: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Report orders received more than once on the same ingest date.

    ``ambiguous`` means the day's latest load has conflicting records for the order, so the
    ingestion timestamp alone can't identify the latest one.
    """
    keys = ["ingest_ds", "order_id"]
    records = bronze.filter(isnotnull("order_id")).select(
        *keys, *ORDER_CONTENT, "_ingested_at"
    )
    non_skewed, skewed = split_hot_groups(records, keys, hot_rows)
    row_count = count("*").over(Window.partitionBy(keys))
    duplicates = (
        non_skewed.withColumn("copies", row_count).filter("copies > 1").drop("copies")
    )

    content_keys = [*keys, *ORDER_CONTENT]
    load_keys = [*keys, "load"]
    # Attribute each distinct payload to its latest load so that per-load counts are additive.
    load_counts = (
        duplicates.union(skewed)
        .withColumn("load", unix_micros("_ingested_at"))
        .groupingSets([content_keys, load_keys], *content_keys, "load")
        .agg(
            expr("grouping(load) AS contents"),
            expr("if(grouping(load) = 0, count(*), 0) AS deliveries"),
            expr("max(_ingested_at) AS loaded_at"),
        )
        .groupBy(*keys, "loaded_at")
        .agg(
            F.sum("contents").alias("contents"), F.sum("deliveries").alias("deliveries")
        )
    )
    report = load_counts.groupBy(*keys).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("contents").alias("distinct_contents"),
        count("*").alias("loads"),
        (max_by("contents", "loaded_at") > 1).alias("ambiguous"),
    )
    return report.filter("deliveries > 1")


def double_submitted_orders(
    silver: DataFrame, gap_seconds: int = 60, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Find bursts of identical purchases submitted under different order IDs.

    Consecutive orders in a burst are at most ``gap_seconds`` apart, so orders in the same time
    bucket of that width always share a burst. Hot keys are therefore sessionised by bucket rather
    than by order, which bounds the window size by the time range.
    """
    orders = (
        silver.dropna(subset=["order_id", "order_ts", *_PURCHASE_KEYS])
        .filter(is_finite("unit_price"))
        .select("order_id", "order_ts", *_PURCHASE_KEYS)
    )
    non_skewed, skewed = split_hot_groups(orders, _PURCHASE_KEYS, hot_rows)
    events = non_skewed.selectExpr(
        "*", "order_ts AS first_ts", "order_ts AS last_ts", "1 AS rows"
    )

    bucket_keys = [*_PURCHASE_KEYS, "slot"]
    bucketed = skewed.withColumn(
        "slot", periods_since_epoch("order_ts", gap_seconds)
    ).distinct()
    buckets = bucketed.groupBy(bucket_keys).agg(
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
        count("*").alias("rows"),
    )
    sessionised_skewed = lookup(
        bucketed, _sessionise_bursts(buckets, gap_seconds), bucket_keys
    )
    return (
        union_by_name(_sessionise_bursts(events, gap_seconds), sessionised_skewed)
        .groupBy(*_PURCHASE_KEYS, "burst")
        .agg(
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
            count_distinct("order_id").alias("order_count"),
            F.min(struct("order_ts", "order_id"))["order_id"].alias("first_order_id"),
        )
        .filter("order_count > 1")
        .drop("burst")
    )


def order_id_gaps(*tables: DataFrame) -> DataFrame:
    """Return ranges of sequence numbers missing from all tables, from 0 to each day's maximum."""
    ids = union_by_name(*(table.select("order_id") for table in tables))
    sequence_sql = "bigint(substring_index(order_id, '-', -1))"
    bitmaps = (
        ids.filter(col("order_id").rlike(_ORDER_ID_PATTERN))
        .selectExpr(
            "substring_index(order_id, '-', 1) AS id_day", f"{sequence_sql} AS number"
        )
        .groupBy("id_day", expr(f"number - number % {_WORD_BITS} AS base"))
        .agg(expr(f"bit_or(1L << int(number % {_WORD_BITS})) AS seen"))
    )
    return (
        union_by_name(
            _adjacent_ids_within_words(bitmaps), *_adjacent_ids_across_words(bitmaps)
        )
        .selectExpr(
            "id_day",
            "before + 1 AS gap_start",
            "after - 1 AS gap_end",
            "after - before - 1 AS missing_count",
        )
        .filter("missing_count > 0")
    )


def _sessionise_bursts(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign each interval a ``burst`` number per purchase key, dropping isolated single orders."""
    window = Window.partitionBy(*_PURCHASE_KEYS).orderBy("first_ts")
    prev_in_burst = time_between(lag("last_ts").over(window), "first_ts") <= gap_seconds
    next_in_burst = (
        time_between("last_ts", lead("first_ts").over(window)) <= gap_seconds
    )
    return (
        intervals.withColumns(
            {"opens": ~prev_in_burst.eqNullSafe(True), "followed": next_in_burst}
        )
        .filter("rows > 1 OR followed OR NOT opens")
        .withColumn("burst", count_if("opens").over(window))
    )


def _adjacent_ids_within_words(bitmaps: DataFrame) -> DataFrame:
    """Pair each sequence number (``before``) with the next (``after``) in a non-full word."""
    higher_bits = "(seen >> (place + 1))"
    return (
        bitmaps.filter(f"bit_count(seen) < {_WORD_BITS}")
        .withColumn("place", expr(f"explode(sequence(0, {_WORD_BITS - 1}))"))
        .filter(f"getbit(seen, place) = 1 AND {higher_bits} > 0")
        .selectExpr(
            "id_day",
            "base + place AS before",
            f"{_lowest_set_bit_sql(higher_bits)} AS skipped",
        )
        .selectExpr("id_day", "before", "before + skipped + 1 AS after")
    )


def _adjacent_ids_across_words(bitmaps: DataFrame) -> Iterator[DataFrame]:
    """Yield adjacent sequence numbers across word boundaries, with a -1 sentinel before each day."""
    ranges = bitmaps.selectExpr(
        "id_day",
        f"base + {_lowest_set_bit_sql('seen')} AS first",
        "base + length(bin(seen)) - 1 AS last",
    )
    for bits in _BLOCK_BITS:
        with_block = ranges.withColumn("block", shiftright("first", bits))
        prev_end = lag("last").over(
            Window.partitionBy("id_day", "block").orderBy("first")
        )
        yield with_block.select(
            "id_day", prev_end.alias("before"), col("first").alias("after")
        )
        ranges = with_block.groupBy("id_day", "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    yield ranges.selectExpr("id_day", "-1L AS before", "first AS after")


def _lowest_set_bit_sql(bitmap_sql: str) -> str:
    return f"bit_count(({bitmap_sql} & -{bitmap_sql}) - 1)"
