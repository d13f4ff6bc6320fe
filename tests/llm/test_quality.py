import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.quality_classifier import FourierFeatures, fit_quality_model
from orderloom.llm.quality_rules import (
    RULES,
    apply_quality_rules,
    fit_thresholds,
    sketch_ratios,
)
from orderloom.llm.queries import quality_scores, quality_filter_results
from orderloom.llm.statements import BASE_COUNTS_SQL
from orderloom.llm.text_statistics import with_text_statistics
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    create_df,
    generate_text,
    stored_rows,
    with_clashing_columns,
)

DOCS = "doc_id long, text string, lang string, source string"


def words_of_length(word_length: int) -> str:
    return " ".join(f"{n:0{word_length}d}" for n in range(60))


def test_base_counts_match_reference_sql(spark, corpus):
    results = quality_filter_results(spark, corpus).toArrow()
    assert_matches_sql(
        results.drop_columns(["kept", "broken_rules"]), BASE_COUNTS_SQL, corpus
    )
    for base_failed, violations, is_kept in collect_sorted_rows(
        results, "base_failed", "broken_rules", "kept"
    ):
        assert is_kept == (not base_failed and not violations)


def test_quality_rules_agree_with_labels(spark, data):
    is_kept_by_id = dict(
        collect_sorted_rows(
            quality_filter_results(spark, data).filter("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    labels = stored_rows(data, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                is_kept_by_id[doc_id] == label
                for doc_id, label in labels
                if doc_id in is_kept_by_id
            ]
        )
        > 0.98
    )


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    baseline_rows = [(0, words_of_length(4), "en", "a")] * 60 + [
        (0, words_of_length(9), "de", "a")
    ] * 60
    test_rows = [
        (1, words_of_length(9), "en", "a"),
        (2, words_of_length(9), "de", "a"),
        (3, words_of_length(9), "en", "tiny"),
        (4, words_of_length(9), "de", None),
    ]
    docs_df = with_clashing_columns(create_df(spark, DOCS, baseline_rows + test_rows))
    result_df = apply_quality_rules(with_text_statistics(docs_df)).filter("doc_id > 0")
    assert collect_sorted_rows(
        result_df, "doc_id", "kept", "broken_rules", "group"
    ) == [
        (1, False, ["word_length"], "theirs"),
        (2, True, [], "theirs"),
        (3, False, ["word_length"], "theirs"),
        (4, True, [], "theirs"),
    ]


def test_merged_sketches_match_full_dataset_quartiles(spark):
    stats_df = spark.range(1, 2001).selectExpr("id AS word_chars", "100 AS n_words")
    rules = RULES[:1]

    def compute_quartiles(*predicates):
        first_df, second_df = (
            sketch_ratios(stats_df.filter(predicate), [], rules)
            for predicate in predicates
        )
        return fit_thresholds(
            first_df.union(second_df), rules, reach=0, min_docs=1
        ).select("low", "high")

    merged = compute_quartiles("word_chars < 700", "word_chars >= 700").toArrow()
    assert_same_rows(merged, compute_quartiles("true", "false"))
    assert collect_sorted_rows(merged) == [pytest.approx((5, 15), rel=0.01)]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0)(
        pa.array(points.tolist())
    )
    kernel = np.exp(-(((points[:, None] - points) / 2) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - 1 - kernel).max() < 0.03


def test_every_document_gets_a_quality_score(spark, corpus):
    scored_rows = collect_sorted_rows(quality_scores(spark, corpus))
    assert len(scored_rows) == len(stored_rows(corpus, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        assert doc_id is None or held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)


def test_classifier_has_high_per_class_recall_on_held_out_documents(spark, data):
    predictions = dict(
        collect_sorted_rows(
            quality_scores(spark, data).filter("held_out"), "doc_id", "predicted"
        )
    )
    labels = [
        (doc_id, label)
        for doc_id, label in stored_rows(data, "labels", "doc_id", "quality")
        if doc_id in predictions
    ]
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id] == target_class
                    for doc_id, label in labels
                    if label == target_class
                ]
            )
            >= 0.9
        )


def test_averages_conflicting_labels_and_defaults_to_half_without_labels(spark):
    docs_df = create_df(
        spark, "doc_id long, text string", [(n, generate_text(0, 60)) for n in range(8)]
    )
    stats_df = with_text_statistics(with_clashing_columns(docs_df))
    label_rows = [(n, label) for n in range(8) for label in (0, 1, 1, 1, None)]
    labels_df = create_df(spark, "doc_id long, quality int", label_rows)
    for train_labels_df, expected in ((labels_df, 0.75), (labels_df.limit(0), 0.5)):
        scored_df = fit_quality_model(stats_df, train_labels_df).score(stats_df)
        assert collect_sorted_rows(scored_df, "score") == [(expected,)] * 8
