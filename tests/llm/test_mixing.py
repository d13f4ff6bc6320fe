import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, length

from orderloom.llm.mixing import mix_documents, plan_mix
from orderloom.llm.queries import source_mix
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.builders import create_df, stored_rows, with_clashing_columns

WEIGHTS = "source string, weight double"


def expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = sizes.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark, corpus):
    input_rows = stored_rows(corpus, "documents", "doc_id", "source", "text")
    docs = [
        (n, source, len((text or "").encode().split()))
        for n, source, text in input_rows
    ]
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, size in docs:
        sizes[source] += size
    targets = expected_targets(sizes)

    plan = collect_sorted_rows(source_mix(spark, corpus))
    assert Counter((row[0], row[5], row[1]) for row in plan) == Counter(docs)
    for _, size, source_size, target, sampled_words, source, copies in plan:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_words == size * copies and copies <= 3
        assert not size or abs(copies - target / source_size) < 1
        sampled_sizes[source] += sampled_words
    for source, target in targets.items():
        max_doc_size = max(size for _, doc_source, size in docs if doc_source == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1e-6


def test_deep_tree_preserves_sampling_probabilities_and_is_partition_independent(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 + id % 2 * 29 AS n"
    )
    weights_df = create_df(spark, WEIGHTS, [("a", 1.0)])
    plans = [
        plan_mix(df, weights_df, col("n"), share=1.3, fan_in=10).toArrow()
        for df in map(with_clashing_columns, (docs_df, docs_df.repartition(5)))
    ]
    assert_same_rows(*plans)
    outcomes = Counter(collect_sorted_rows(plans[0], "n", "copies"))
    assert set(outcomes) == {(1, 1), (1, 2), (30, 1), (30, 2)}
    for size in (1, 30):
        assert abs(outcomes[size, 2] - 900) < 4 * math.sqrt(3000 * 0.3 * 0.7)
    assert abs(outcomes[1, 2] + 30 * outcomes[30, 2] - 0.3 * 93_000) <= 15


def test_samples_duplicate_rows_individually_and_drops_unweighted_sources(spark):
    rows = [(None, "a", "x")] * 100 + [(1, "unweighted", "x" * 50), (2, "a", None)]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id long, source string, text string", rows)
    )
    mixed_df = mix_documents(
        docs_df, create_df(spark, WEIGHTS, [("a", 1.0), ("gone", 9.0)]), length("text")
    )
    assert mixed_df.columns == docs_df.columns
    assert (
        collect_sorted_rows(mixed_df, "source", "text", "size")
        == [("a", "x", "theirs")] * 150
    )
