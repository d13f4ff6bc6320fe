"""Deterministic sampling for manual audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    isnull,
    least,
    lit,
    pmod,
    xxhash64,
)

from orderloom.functions.validation import is_valid
from orderloom.operators.skew import lookup
from orderloom.schemas import ORDER_FIELDS
from orderloom.scratch import cut_lineage

_HASH_BUCKETS = 2**14


def audit_sample(bronze: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Sample ``n`` valid and ``n`` invalid rows per ingest date, or all if there are fewer."""
    validated = bronze.select("ingest_ds", is_valid().alias("is_valid"), *ORDER_FIELDS)
    return stratified_sample(validated, ["ingest_ds", "is_valid"], n, seed)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], n: int, seed: int = 0
) -> DataFrame:
    """Sample ``n`` rows per stratum without replacement, adding its size as ``stratum_rows``.

    Uses systematic sampling: each stratum is ordered by a content hash and sampled at regular
    intervals from a random offset. Every row, including duplicates, has the same selection
    probability, regardless of row order and partitioning. To avoid a full sort, row counts per
    hash bucket identify the buckets that contain sampled rows, and only those are shuffled.
    """
    # xxhash64 ignores nulls, so null flags are needed to distinguish (null, 1) from (1, null).
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    hashed = df.withColumn("_hash", row_hash).withColumn(
        "_stretch", pmod("_hash", _HASH_BUCKETS)
    )
    bucket_keys = [*strata, "_stretch"]
    stratum_size = col("stratum_rows")
    count = col("_count")

    def count_samples(end: Column) -> Column:
        """Count the sampled rows among the ``_count`` rows that precede position ``end``."""
        offset = pmod(xxhash64(lit(seed), *strata), stratum_size)
        sample_size = least(stratum_size, lit(n))
        prior_samples = call_function(
            "div", (end - count) * sample_size + offset, stratum_size
        )
        return (
            call_function("div", end * sample_size + offset, stratum_size)
            - prior_samples
        )

    stratum_window = Window.partitionBy(*strata)
    sampled_buckets = cut_lineage(
        hashed.groupBy(bucket_keys)
        .agg(F.count("*").alias("_count"))
        .withColumn("stratum_rows", F.sum(count).over(stratum_window))
        .withColumn("_end", F.sum(count).over(stratum_window.orderBy("_stretch")))
        .filter(count_samples(col("_end")) > 0)
        .select(*bucket_keys, stratum_size, expr("_end - _count AS _before"))
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy("_hash", *df.columns)
    return (
        lookup(hashed, sampled_buckets, bucket_keys, match_nulls=True)
        .groupBy(*hashed.columns, stratum_size, "_before")
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_draws", count_samples(col("_before") + F.sum(count).over(bucket_window))
        )
        .withColumn("_draw", expr("explode(array_repeat(0, int(_draws)))"))
        .select(
            *strata, stratum_size, *(name for name in df.columns if name not in strata)
        )
    )
