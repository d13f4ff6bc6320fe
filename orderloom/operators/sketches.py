"""Mergeable sketches for queries that would otherwise shuffle every row."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from orderloom.functions.dates import explode_periods
from orderloom.functions.money import is_finite

KEY_COLUMNS = ("order_id", "customer_id", "product_id")
_SKETCH_BRANCHES = 512

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_BLOCK_WORDS = ("word_0", "word_1", "word_2", "word_3")
_WORD_BITS = 64


def estimate_distinct_customers(silver: DataFrame, log2_buckets: int = 15) -> DataFrame:
    """Count orders and estimate distinct customers per day, per week and overall.

    Daily HyperLogLog sketches are merged into the longer periods. The standard error is
    ``1.04 / sqrt(2 ** log2_buckets)``, 0.6% by default.
    """
    return (
        silver.filter(isnotnull("customer_id"))
        .groupBy("order_date")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", log2_buckets).alias("sketch"),
        )
        .select("orders", "sketch", explode_periods("order_date", "day", "week", "all"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def order_value_quantiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per product. Each estimate is an observed value."""
    estimates = percentile_approx(
        "amount", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        silver.filter(is_finite("amount"))
        .groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_support: float = 0.002
) -> DataFrame:
    """Return the non-null values with a row share of at least ``min_support``, and their counts.

    Frequent-items sketches select ``2 / min_support`` candidates per column with no false
    negatives. A second pass counts the candidates and puts all other values in a single group,
    so the long tail is never shuffled.
    """
    as_strings = df.select(*(col(name).cast("string") for name in columns))
    unpivoted = as_strings.unpivot([], list(columns), "column_name", "key_value")
    k = math.ceil(2 / min_support)
    capacity = 8 * k
    # Merge sketches in two stages so that no single task receives a sketch from every other task.
    sketch = expr(f"approx_top_k_accumulate(key_value, {capacity}) AS sketch")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {k}) AS top"
    )
    candidates = (
        unpivoted.dropna()
        .withColumn("branch", spark_partition_id() % _SKETCH_BRANCHES)
        .groupBy("column_name", "branch")
        .agg(sketch)
        .groupBy("column_name")
        .agg(top_k)
        .select(
            "column_name",
            explode("top.item").alias("key_value"),
            lit(True).alias("named"),
        )
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        unpivoted.join(broadcast(candidates), ["column_name", "key_value"], "left")
        .groupBy("column_name", when(col("named"), col("key_value")).alias("key_value"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn("heavy", col("estimated_rows") / total_rows >= min_support)
        .filter("heavy AND key_value IS NOT NULL")
        .drop("heavy")
    )


def build_bloom_filter(df: DataFrame, key: str, bits_per_key: int = 12) -> DataFrame:
    """Build a blocked Bloom filter of the non-null keys, with one row per 256-bit block.

    Each key sets eight bits of one block. The filter is a table that is built by an aggregate and
    probed by a join, so it never has to fit on one machine. At 12 bits per key, the false
    positive rate is about 0.5%.
    """
    (num_keys,) = df.agg(approx_count_distinct(key)).first()
    num_blocks = max(
        1, math.ceil(num_keys * bits_per_key / (_WORD_BITS * len(_BLOCK_WORDS)))
    )
    return (
        df.filter(isnotnull(key))
        .groupBy(_block_index(key, num_blocks))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()))
        .withColumn("blocks", lit(num_blocks).cast("long"))
    )


def probe_bloom_filter(df: DataFrame, key: str, bloom: DataFrame) -> DataFrame:
    """Return each distinct non-null key with ``maybe_known``; false means definitely absent."""
    first_block = bloom.select("blocks").first()
    keys = df.filter(isnotnull(key)).select(key).distinct()
    mask_matches = [
        col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks(key).items()
    ]
    return (
        keys.select(key, _block_index(key, first_block["blocks"] if first_block else 1))
        .join(bloom, "block", "left")
        .select(key, reduce(and_, mask_matches).eqNullSafe(True).alias("maybe_known"))
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), num_blocks).alias("block")


def _bit_masks(key: str) -> dict[str, Column]:
    """Build a mask that sets two bits in each word.

    Each bit position comes from six bits of a hash that is independent of the block hash.
    """

    def build_bit_expr(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64('bits', `{key}`), {6 * index}) & 63))"

    return {
        word: expr(f"{build_bit_expr(2 * index)} | {build_bit_expr(2 * index + 1)}")
        for index, word in enumerate(_BLOCK_WORDS)
    }
