import random

from orderloom.llm.queries import nearest_vectors
from orderloom.llm.search import quantise_embedding, top_k_search
from orderloom.llm.statements import NEAREST_VECTORS_SQL
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.builders import create_df, with_clashing_columns

VECTORS = "vec_id long, vector map<long, long>"


def test_nearest_vectors_match_reference_sql(spark, corpus):
    assert_matches_sql(nearest_vectors(spark, corpus), NEAREST_VECTORS_SQL, corpus)


def test_sparse_search_across_multiple_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, {0: 1} | {rng.randrange(300): rng.randint(-900, 900) for _ in range(4)})
        for n in range(400)
    ]
    expected = []
    for query_id, query in rows[::2]:
        scores = [(-sum(w * v.get(t, 0) for t, w in query.items()), n) for n, v in rows]
        top_hits = sorted(hit for hit in scores if hit[1] != query_id)[:5]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_hits, 1)
        ]

    queries_df = create_df(spark, VECTORS, rows[::2])
    corpus_df = create_df(spark, VECTORS, rows)
    assert (
        collect_sorted_rows(top_k_search(queries_df, corpus_df, 5, block_postings=700))
        == expected
    )


def test_search_handles_duplicates_nulls_empty_vectors_and_overflow(spark):
    queries_df = create_df(
        spark, VECTORS, [(1, {0: 1}), (1, {0: 2**40}), (None, {0: 1}), (9, None)]
    )
    rows = [
        (1, {0: 9}),
        (2, {0: 2**40}),
        (3, {0: 1}),
        (3, {0: 1}),
        (4, {}),
        (5, {0: None}),
    ]
    corpus_df = with_clashing_columns(
        create_df(spark, VECTORS, [*rows, (None, {0: 5}), (6, None)])
    )
    assert collect_sorted_rows(
        top_k_search(queries_df, corpus_df), "rank", "vec_id", "score"
    ) == [
        (1, 2, 2**63 - 1),
        (2, 3, 2**40),
        (3, 3, 2**40),
        (4, 4, 0),
        (5, 5, 0),
    ]


def test_quantisation_floors_components_and_returns_null_for_non_finite_vectors(spark):
    cases = [
        ([0.01, -0.001, 0.5], [(1, -1), (2, 32)]),
        ([], []),
        ([3e38], [(0, 2**63 - 1)]),
        ([1.0, float("-inf")], None),
        ([1.0, None], None),
    ]
    df = create_df(
        spark, "n int, embedding array<float>", [(n, c[0]) for n, c in enumerate(cases)]
    )
    vectors = collect_sorted_rows(
        df.select("n", quantise_embedding(df["embedding"], 64).alias("vector"))
    )
    assert [vector for _, vector in vectors] == [expected for _, expected in cases]
