"""Test exact models against brute-force results and trained models against holdout data."""

import math
import statistics
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from orderloom.models import anomalies, cancellation, demand, segments
from orderloom.models.baskets import find_frequent_itemsets
from orderloom.models.price_bands import price_bands
from orderloom.models.recommendations import recommend_products
from orderloom.queries import models
from orderloom.queries.models import HOLDOUT_START_DS
from orderloom.schemas import BRONZE, SILVER
from orderloom.session import session_settings
from orderloom.sources.datasets import read_dataset
from tests.builders import at, day, create_df, landed, stored
from tests.comparison import assert_same_rows, collect_sorted_rows


def read_silver_orders(data_dir):
    return pd.read_parquet(f"{data_dir}/silver_orders.parquet")


def compute_clipped_stats(prices):
    remaining, iterations = list(prices), 0
    while len(remaining) > 1:
        mean, max_deviation = statistics.mean(remaining), 4 * statistics.stdev(
            remaining
        )
        inliers = [price for price in remaining if abs(price - mean) <= max_deviation]
        if len(inliers) == len(remaining):
            break
        remaining, iterations = inliers, iterations + 1
    mean = pytest.approx(statistics.mean(remaining))
    return (
        len(remaining),
        len(prices) - len(remaining),
        min(remaining),
        max(remaining),
        mean,
        iterations,
    )


@pytest.mark.parametrize("dataset", ["data", "odd_data"])
def test_price_bands_match_brute_force(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    valid_orders = read_silver_orders(data_dir).query("0 <= unit_price < inf")
    assert collect_sorted_rows(models.product_price_bands(spark, data_dir)) == [
        (product, *compute_clipped_stats(prices.tolist()))
        for product, prices in valid_orders.groupby("product_id").unit_price
    ]


def test_price_bands_iteratively_remove_masked_outliers(spark):
    prices = {1: [9.0, 11.0] * 20 + [100.0, 1e4, 1e300], 2: [0.1] * 30, 3: [5.0]}
    rows = [
        stored("a", product_id=product, unit_price=p)
        for product, values in prices.items()
        for p in values
    ]
    assert collect_sorted_rows(price_bands(create_df(spark, rows, SILVER))) == [
        (1, 40, 3, 9.0, 11.0, 10.0, 3),
        (2, 30, 0, 0.1, 0.1, 0.1, 0),
        (3, 1, 0, 5.0, 5.0, 5.0, 0),
    ]


@pytest.mark.parametrize("dataset", ["small_data", "odd_data"])
def test_frequent_itemsets_match_brute_force(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    non_null_orders = read_silver_orders(data_dir).dropna(
        subset=["product_id", "status"]
    )
    eligible_orders = non_null_orders.query("status != 'CANCELLED'")
    baskets = eligible_orders.groupby(["customer_id", "order_date"]).product_id.agg(set)
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(map(int, basket)), size)
    )
    expected = sorted(
        (",".join(map(str, itemset)), len(itemset), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= 5 and count * 500 >= len(baskets)
    )
    assert expected
    assert (
        collect_sorted_rows(models.frequent_product_sets(spark, data_dir)) == expected
    )


def test_itemset_size_is_capped_for_large_baskets(spark):
    rows = [
        stored("a", day_number, product_id=product)
        for day_number in range(1, 6)
        for product in range(26)
    ]
    itemsets = find_frequent_itemsets(create_df(spark, rows, SILVER))
    assert itemsets.count() == sum(math.comb(26, size) for size in (2, 3, 4))


def test_cancellation_risk_meets_auc_and_calibration_targets_on_holdout(spark, data):
    scored = models.cancellation_risk(spark, data).toArrow().to_pandas()
    num_positive = scored.cancelled.sum()
    num_negative = (~scored.cancelled).sum()
    rank_sum = scored.risk.rank()[scored.cancelled].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc >= 0.64
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.05)


@pytest.mark.parametrize("learned_from", ["true", "status = 'NEW'", "false"])
def test_edge_case_orders_get_valid_risk_independent_of_status(
    spark, odd_data, tmp_path, learned_from
):
    orders = read_dataset(spark, odd_data, "silver_orders")
    cancellation.train(orders.where(learned_from), tmp_path)
    risks = cancellation.score(orders, tmp_path).select("risk").toArrow()
    assert len(risks) == orders.count()
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(risks))
    assert_same_rows(
        cancellation.score(orders.drop("status"), tmp_path).select("risk"), risks
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data):
    forecast = models.product_demand_forecast(spark, data).toArrow().to_pandas()
    units = (
        read_silver_orders(data)
        .groupby(["product_id", "order_date"])
        .quantity.sum()
        .to_dict()
    )
    keys = list(zip(forecast.product_id, forecast.order_date, strict=True))
    prior_week_units = [
        units.get((product, ds - timedelta(days=7)), 0) for product, ds in keys
    ]

    assert forecast.actual_units.tolist() == [units.get(key, 0) for key in keys]
    error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert error <= 0.9 * (forecast.actual_units - prior_week_units).abs().sum()


def test_forecast_handles_edge_cases_without_future_data_leakage(spark, odd_data):
    silver = read_dataset(spark, odd_data, "silver_orders")
    training_orders = silver.where(col("order_date") < HOLDOUT_START_DS)
    forecast = demand.forecast_units(silver, HOLDOUT_START_DS).toArrow()
    assert (
        len(forecast)
        == 7 * training_orders.select("product_id").dropna().distinct().count()
    )
    assert all(
        0 <= units < math.inf
        for (units,) in collect_sorted_rows(forecast, "forecast_units")
    )
    assert_same_rows(demand.forecast_units(training_orders, HOLDOUT_START_DS), forecast)


def test_forecast_preserves_weekly_seasonality_of_high_volume_products(spark):
    weekend_dates = [day(1), day(2), day(8), day(9), day(15), day(16), day(22), day(23)]
    rows = [
        stored("a", day_number, product_id=1, quantity=9000)
        for day_number in range(1, 22)
    ]
    rows += [stored("b", ds.day, product_id=2, quantity=9000) for ds in weekend_dates]
    forecast = demand.forecast_units(create_df(spark, rows, SILVER), day(22))
    assert collect_sorted_rows(forecast) == [
        (
            product,
            day(day_number),
            pytest.approx(
                9000 * (product == 1 or day(day_number) in weekend_dates), abs=90
            ),
        )
        for product in (1, 2)
        for day_number in range(22, 29)
    ]


def test_five_segments_explain_most_of_the_variance(spark, data):
    customers = models.customer_segments(spark, data).toArrow().to_pandas()
    features = np.log1p(customers[["recency_days", "orders", "revenue"]])
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers.segment).transform("mean")

    order_counts = dict(read_silver_orders(data).customer_id.value_counts())
    assert dict(customers[["customer_id", "orders"]].values) == order_counts
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).values.sum() <= 0.3 * (features**2).values.sum()


def test_saved_model_assigns_same_segment_to_new_customer_with_same_rfm(
    spark, odd_data, tmp_path
):
    rfm = segments.compute_customer_rfm(
        read_dataset(spark, odd_data, "silver_orders"), day(5)
    )
    segments.train(rfm, tmp_path)
    assignments = segments.assign_segments(rfm, tmp_path)
    new_customer = rfm.where("customer_id = 7").withColumn("customer_id", lit(1234))
    assert all(min(row[1:]) >= 0 for row in collect_sorted_rows(assignments))
    assert collect_sorted_rows(
        segments.assign_segments(new_customer, tmp_path), "segment"
    ) == collect_sorted_rows(assignments.where("customer_id = 7"), "segment")


def get_recommendations_and_purchases(spark, data_dir):
    orders = read_silver_orders(data_dir).dropna(subset=["customer_id", "product_id"])
    is_holdout = orders.order_date >= HOLDOUT_START_DS
    train_purchases, holdout_purchases = (
        orders[mask].groupby("customer_id").product_id.agg(set)
        for mask in (~is_holdout, is_holdout)
    )
    recommendations = {customer: [] for customer in train_purchases.index}
    for customer, rank, product in collect_sorted_rows(
        models.product_recommendations(spark, data_dir)
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])

    catalogue = set().union(*train_purchases)
    for customer, products in recommendations.items():
        candidates = catalogue - train_purchases[customer]
        assert (
            len(candidates & set(products)) == len(products) == min(5, len(candidates))
        )
    return recommendations, train_purchases, holdout_purchases


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data):
    recommendations, train_purchases, holdout_purchases = (
        get_recommendations_and_purchases(spark, data)
    )
    buyer_counts = Counter(
        product for products in train_purchases for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        key: [p for p in popular if p not in purchased][:5]
        for key, purchased in train_purchases.items()
    }

    def count_hits(predictions):
        return sum(
            bool(holdout_purchases.get(key, set()) & set(products))
            for key, products in predictions.items()
        )

    assert count_hits(recommendations) > 1.2 * count_hits(baseline)


def test_recommendations_are_limited_by_catalogue_size(spark, odd_data):
    recommendations, _, _ = get_recommendations_and_purchases(spark, odd_data)
    assert max(map(len, recommendations.values())) < 5


def test_recommendations_do_not_require_broadcast_join(spark):
    purchases = {1: [1], 2: [1, 2], 3: [1, 2, 3]}
    rows = [
        stored("a", customer_id=key, product_id=p)
        for key, products in purchases.items()
        for p in products
    ]
    with session_settings(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        recommendations = collect_sorted_rows(
            recommend_products(create_df(spark, rows, SILVER))
        )
    assert recommendations == [(1, 1, 2), (1, 2, 3), (2, 1, 3)]


def test_injected_anomalies_rank_highest_and_report_anomalous_field(spark, tmp_path):
    training_rows = [
        stored(f"s{n}", unit_price=10 + n % 3 / 2, quantity=1 + n % 3)
        for n in range(600)
    ]
    anomalies.train(
        create_df(spark, training_rows + [stored(None, unit_price=math.nan)], SILVER),
        tmp_path,
    )
    anomalous_values = {
        "unit_price": 1000.0,
        "quantity": 500,
        "status": "new ",
        "order_ts": at(28),
    }
    bronze_rows = [
        landed(f"fine{n}", unit_price=10.0, quantity=1 + n % 3) for n in range(50)
    ]
    bronze_rows += [
        landed(name, unit_price=10.0) | {name: value}
        for name, value in anomalous_values.items()
    ]

    ranked = anomalies.score(
        create_df(spark, bronze_rows + [landed("bad", quantity=0)], BRONZE), tmp_path
    )
    scores = [score for (score,) in collect_sorted_rows(ranked, "anomaly_score")]
    assert len(scores) == len(bronze_rows)
    assert collect_sorted_rows(ranked, "anomaly_score", "anomaly_rank") == [
        (score, 1 + sum(other > score for other in scores)) for score in scores
    ]
    assert collect_sorted_rows(
        ranked.where("anomaly_rank <= 4"), "order_id", "strangest_field"
    ) == [(name, name) for name in sorted(anomalous_values)]


def test_prices_inflated_100x_rank_among_top_anomalies(spark, data):
    scored = models.order_anomaly_scores(spark, data).toArrow().to_pandas()
    relative_rank = scored.anomaly_rank / scored.groupby(
        "ingest_ds"
    ).anomaly_rank.transform("size")
    mis_scaled = scored.unit_price > 500
    assert mis_scaled.any()
    assert relative_rank[mis_scaled].median() < 0.03
