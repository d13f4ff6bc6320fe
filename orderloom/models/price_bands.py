"""Estimate each product's plausible price range by iterative outlier removal (sigma clipping)."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from orderloom.functions.validation import ORDER_RULES
from orderloom.operators.skew import lookup
from orderloom.scratch import cut_lineage

_ITERATION_STATE_COLUMNS = ["product_id", "all_rows", "keep_from", "keep_to"]


def price_bands(silver: DataFrame, num_stddevs: float = 4.0) -> DataFrame:
    """Compute each product's price band by sigma clipping at ``num_stddevs`` standard deviations.

    Clipping is repeated because an extreme price inflates the standard deviation and masks smaller
    outliers. Silver is scanned once and aggregated to counts per price. A product is excluded from
    later iterations once it converges, that is, once an iteration finds no outliers.
    """
    prices = cut_lineage(
        silver.filter(isnotnull("product_id"))
        .filter(ORDER_RULES["unit_price"])
        .groupBy("product_id", col("unit_price").alias("price"))
        .agg(F.count("*").alias("rows"))
    )
    remaining = prices.withColumn("all_rows", lit(None).cast("long"))
    has_outliers = expr("low_price < keep_from OR high_price > keep_to")

    converged = []
    for iteration in count():
        bands = cut_lineage(_compute_clipping_bounds(remaining, num_stddevs))
        converged.append(
            bands.filter(~has_outliers).withColumn("rounds", lit(iteration))
        )
        unconverged = bands.filter(has_outliers).select(_ITERATION_STATE_COLUMNS)
        if unconverged.isEmpty():
            break
        remaining = lookup(prices, unconverged, ["product_id"]).filter(
            "price BETWEEN keep_from AND keep_to"
        )

    return reduce(DataFrame.unionByName, converged).selectExpr(
        "product_id",
        "kept_rows",
        "all_rows - kept_rows AS outlier_rows",
        "low_price",
        "high_price",
        "mean_price",
        "rounds",
    )


def _compute_clipping_bounds(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute per-product price statistics and the clipping bounds for the next iteration."""
    # Clamp to [min, max]: floating-point error could push the mean of equal prices out of range.
    mean = expr(
        "least(greatest(sum(rows * price) / sum(rows), min(price)), max(price))"
    )
    price_stats = prices.groupBy("product_id").agg(
        mean.alias("mean_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
    # Scale deviations by the price range before squaring to avoid overflow.
    price_range = col("high_price") - col("low_price")
    deviation = try_divide(col("price") - col("mean_price"), price_range)
    variance = try_divide(F.sum(col("rows") * deviation * deviation), F.sum("rows") - 1)
    max_deviation = num_stddevs * sqrt(zeroifnull(variance)) * price_range
    return (
        lookup(prices, price_stats, ["product_id"])
        .groupBy(*price_stats.columns)
        .agg(
            F.sum("rows").alias("kept_rows"),
            coalesce(F.max("all_rows"), F.sum("rows")).alias("all_rows"),
            greatest("low_price", col("mean_price") - max_deviation).alias("keep_from"),
            least("high_price", col("mean_price") + max_deviation).alias("keep_to"),
        )
    )
