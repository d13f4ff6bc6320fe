"""Market basket analysis. A basket is the set of products one customer orders on one date."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_list,
    flatten,
    size,
)

from orderloom.operators.sales import earns_revenue
from orderloom.operators.skew import lookup
from orderloom.scratch import cut_lineage

_BASKET_KEYS = ("customer_id", "order_date")


def find_frequent_itemsets(
    silver: DataFrame,
    min_support: float = 0.002,
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products with a support of at least ``min_support``.

    A frequent itemset can only contain frequent products, of which there are at most the mean
    basket size divided by ``min_support``, so other products are pruned before baskets are built.
    PrefixSpan mines the baskets as single-itemset sequences. Unlike FP-growth it can cap pattern
    length, which avoids enumerating every subset of a marketplace account's very large baskets.
    """
    items = cut_lineage(
        silver.filter(earns_revenue())
        .select(*_BASKET_KEYS, "product_id")
        .dropna()
        .distinct()
    )
    total_baskets = items.select(*_BASKET_KEYS).distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))

    frequent_products = (
        items.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    sequences = cut_lineage(
        lookup(items, frequent_products, ["product_id"], "semi")
        .groupBy(*_BASKET_KEYS)
        .agg(collect_list("product_id").alias("products"))
        .filter("size(products) > 1")
        .select(array("products").alias("sequence"))
    )
    # PrefixSpan applies minSupport to the pruned input and rounds the resulting count up.
    adjusted_support = min((min_count - 0.5) / max(sequences.count(), 1), 1.0)
    prefix_span = PrefixSpan(minSupport=adjusted_support, maxPatternLength=max_size)
    products = array_sort(flatten("sequence"))
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .select(
            array_join(products.cast("array<string>"), ",").alias("product_ids"),
            size(products).alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / total_baskets).alias("support"),
        )
        .filter((col("set_size") > 1) & (col("baskets") >= min_count))
    )
