"""Detect and rank anomalies among orders that pass validation.

Price, quantity, status and arrival delay are bucketed into categories whose frequencies are learned
from history. An order's score is the total surprisal, in bits, of its four categories: a category
seen once in a thousand orders adds ten bits. Categories are log-scale buckets and known statuses,
so their cardinality stays low regardless of the size of the history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    lit,
    log2,
    map_from_arrays,
    percentile_approx,
    rint,
    struct,
    when,
    zeroifnull,
)

from orderloom.functions.dates import utc_date
from orderloom.models.store import ModelStore
from orderloom.operators.orders import get_daily_versions, valid_orders
from orderloom.operators.skew import lookup
from orderloom.schemas import ORDER_FIELDS, STATUSES
from orderloom.scratch import cut_lineage

FEATURE_COLUMNS = ("unit_price", "quantity", "status", "order_ts")

_CATEGORY_COLUMNS = [f"{feature}_kind" for feature in FEATURE_COLUMNS]
# Sentinel categories outside the range of any log2 bucket.
_FREE = -10_001
_UNKNOWN_PRODUCT = -10_002
_FUTURE = -10_003


def train(silver: DataFrame, path: str) -> None:
    """Compute median product prices and category frequencies, and save both to a new folder."""
    store = ModelStore(silver.sparkSession, path)
    orders = valid_orders(silver)
    median_price = percentile_approx("unit_price", 0.5, 200).alias("usual_price")
    prices = orders.filter("unit_price > 0").groupBy("product_id").agg(median_price)
    store.write_table("prices", prices)

    counts = (
        _with_categories(orders, utc_date("updated_at"), store)
        .groupBy(_CATEGORY_COLUMNS)
        .count()
        .toDF(*FEATURE_COLUMNS, "orders")
        .unpivot("orders", FEATURE_COLUMNS, "trait", "kind")
        .groupBy("trait", "kind")
        .sum("orders")
    )
    frequencies: dict[str, dict[int, int]] = {
        feature: {} for feature in FEATURE_COLUMNS
    }
    for feature, category, order_count in counts.collect():
        frequencies[feature][category] = order_count
    store.write_parameters(**frequencies)


def score(bronze: DataFrame, path: str) -> DataFrame:
    """Rank accepted orders by anomaly score per ingest date, and add the most anomalous field.

    Orders with the same categories share a score and a rank, so only each day's few category
    combinations are scored and ranked. This avoids sorting the orders themselves.
    """
    store = ModelStore(bronze.sparkSession, path)
    group_keys = ["ingest_ds", *_CATEGORY_COLUMNS]
    accepted = _with_categories(get_daily_versions(bronze), col("ingest_ds"), store)
    orders = cut_lineage(accepted.select(*group_keys, *ORDER_FIELDS))

    surprisals = {
        feature: _surprisal(feature, counts)
        for feature, counts in store.read_parameters().items()
    }
    top_feature = greatest(
        *(
            struct(surprisals[name], lit(name).alias("trait"))
            for name in FEATURE_COLUMNS
        )
    )
    by_score = Window.partitionBy("ingest_ds").orderBy(desc("anomaly_score"))
    higher_score_count = F.sum("count").over(by_score) - F.sum("count").over(
        by_score.rangeBetween(0, 0)
    )
    ranked_groups = (
        orders.groupBy(group_keys)
        .count()
        .withColumns(
            {
                "anomaly_score": sum(surprisals.values()),
                "strangest_field": top_feature["trait"],
            }
        )
        .withColumn("anomaly_rank", higher_score_count + 1)
    )
    return lookup(orders, cut_lineage(ranked_groups), group_keys).drop(
        *_CATEGORY_COLUMNS, "count"
    )


def _with_categories(
    orders: DataFrame, arrival_date: Column, store: ModelStore
) -> DataFrame:
    """Add a ``<feature>_kind`` column per feature. Prices are relative to the product's median."""
    price = col("unit_price")
    delay = datediff(arrival_date, utc_date("order_ts"))

    def to_log2_bucket(value: Column) -> Column:
        return rint(log2(value)).try_cast("int")

    categories = {
        "unit_price_kind": when(price == 0, _FREE).otherwise(
            coalesce(to_log2_bucket(price / col("usual_price")), lit(_UNKNOWN_PRODUCT))
        ),
        "quantity_kind": to_log2_bucket(col("quantity")),
        "status_kind": zeroifnull(array_position(lit(list(STATUSES)), col("status"))),
        "order_ts_kind": when(delay < 0, _FUTURE).otherwise(to_log2_bucket(delay + 1)),
    }
    return lookup(
        orders, store.read_table("prices"), ["product_id"], "left"
    ).withColumns(categories)


def _surprisal(feature: str, frequencies: dict[str, int]) -> Column:
    """Return the surprisal of an order's category in bits. Unseen categories get a count of 0.5."""
    categories = lit(list(frequencies)).cast("array<long>")
    counts = lit(list(frequencies.values())).cast("array<double>")
    order_count = coalesce(
        map_from_arrays(categories, counts)[col(f"{feature}_kind")], lit(0.5)
    )
    return log2((sum(frequencies.values()) + 1) / order_count)
