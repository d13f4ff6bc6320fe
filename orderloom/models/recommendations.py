"""Recommend products a customer has not ordered, ranked by popularity among similar customers.

Customers are clustered by purchase history, and the catalogue is ranked once per cluster. This
avoids pairwise product comparisons and scoring every customer against the whole catalogue.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    floor,
    lit,
    log1p,
    log2,
    pmod,
    posexplode,
    xxhash64,
)

from orderloom.models.clustering import repartition_deterministically, build_kmeans
from orderloom.operators.skew import (
    lookup,
    add_row_numbers,
    repeat_rows,
    top_n_per_group,
)
from orderloom.scratch import cached, cut_lineage

# Products are hashed into this many features, which bounds the size of each customer's vector.
_NUM_FEATURES = 4096

# In-cluster orders dominate the score; other orders mainly rank products the cluster never bought.
_CLUSTER_PREFERENCE_WEIGHT = 100


def recommend_products(
    history: DataFrame, top_k: int = 5, num_clusters: int = 16, seed: int = 0
) -> DataFrame:
    """Return up to ``top_k`` products that each customer has not ordered, ranked best first."""
    purchases = cut_lineage(
        history.dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(count("*").alias("orders"))
    )
    customers = _cluster_customers(purchases, num_clusters, seed)
    rankings = _rank_products_by_cluster(purchases, customers, num_clusters)

    # For a customer who has ordered n products, only the first n + top_k ranks are needed.
    ranks = repeat_rows(
        customers.withColumn("depth", col("tried") + top_k), "depth", "place"
    )
    candidates = lookup(ranks, _force_shuffle_join(rankings), ["taste", "place"]).join(
        _force_shuffle_join(purchases), ["customer_id", "product_id"], "anti"
    )
    return top_n_per_group(
        candidates, ["customer_id"], ["place"], top_k, "pick_rank"
    ).select("customer_id", "pick_rank", "product_id")


def _cluster_customers(purchases: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Return each customer's TF-IDF k-means cluster (``taste``) and product count (``tried``)."""
    feature_index = pmod(xxhash64("product_id"), _NUM_FEATURES).alias("dimension")
    term_frequency = ceil(log2(F.sum("orders") + 1)).cast("int")
    profiles = (
        purchases.groupBy("customer_id", feature_index)
        .agg(count("*").alias("tried"), term_frequency.alias("emphasis"))
        .groupBy("customer_id")
        .agg(
            F.sum("tried").alias("tried"),
            flatten(collect_list(array_repeat("dimension", "emphasis"))).alias("terms"),
        )
    )
    if purchases.isEmpty():
        return profiles.select("customer_id", "tried", lit(0).alias("taste"))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="counts", numFeatures=_NUM_FEATURES),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            build_kmeans(num_clusters, seed).setMaxIter(10).setPredictionCol("taste"),
        ]
    )
    with cached(repartition_deterministically(profiles, "customer_id")) as examples:
        clustered = pipeline.fit(examples).transform(examples)
        return cut_lineage(clustered.select("customer_id", "tried", "taste"))


def _rank_products_by_cluster(
    purchases: DataFrame, customers: DataFrame, num_clusters: int
) -> DataFrame:
    """Return every product's rank (``place``) by preference score within each cluster."""
    # Integer sums do not depend on summation order, so tied products stay tied.
    preference = floor(1000 * log1p("orders"))
    cluster_scores = [
        F.sum(
            preference
            * expr(f"if(taste = {cluster_id}, {_CLUSTER_PREFERENCE_WEIGHT}, 1)")
        )
        for cluster_id in range(num_clusters)
    ]
    scores = cut_lineage(
        lookup(purchases, _force_shuffle_join(customers), ["customer_id"])
        .groupBy("product_id")
        .agg(array(*cluster_scores).alias("scores"))
        .select("product_id", posexplode("scores").alias("taste", "score"))
    )
    return add_row_numbers(scores, ["taste"], [desc("score"), "product_id"], "place")


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df``, which can spill to disk and broadcasts neither side.

    Spark estimates materialized data by its compressed size and ignores the fan-out of repeated
    rows, so it would otherwise broadcast tables that grow with the customer base or the catalogue.
    """
    return df.hint("merge")
