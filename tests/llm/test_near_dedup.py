import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from orderloom.llm.components import connected_components
from orderloom.llm.near_dedup import drop_near_duplicates, near_duplicate_components
from orderloom.llm.queries import near_duplicate_groups
from orderloom.llm.signatures import SimilarityConfig
from tests.comparison import collect_sorted_rows
from tests.llm.builders import (
    create_df,
    generate_text,
    stored_rows,
    with_clashing_columns,
)

DOCS = "doc_id long, text string"


def brute_force(docs: list[tuple], shingle_size: int) -> Counter:
    shingle_sets = []
    for _, text in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    groups = [{row} for row in range(len(docs))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap):
            merged = groups[i] | groups[j]
            for row in merged:
                groups[row] = merged
    ids = [{docs[row][0] for row in group} - {None} for group in groups]
    return Counter(
        (docs[i][0], len(shingle_sets[i]), min(ids[i], default=None))
        for i in range(len(docs))
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    actual = collect_sorted_rows(near_duplicate_groups(spark, corpus))
    expected = brute_force(stored_rows(corpus, "documents", "doc_id", "text"), 4)
    assert Counter(row[:3] for row in actual) == expected
    assert all(
        is_kept == (doc_id == component) for doc_id, _, component, is_kept in actual
    )


def test_groups_spanning_multiple_blocks_match_brute_force(spark):
    base_text = generate_text(0, 200)
    chain_words = generate_text(1, 700).split()
    unique_words = [f"w{n}" for n in range(300)]
    texts = [
        *(mutate_text(base_text, seed, 1 + seed % 6) for seed in range(150)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 500, 20)),
        *(
            generate_text(2, 150) + " " + generate_text(100 + seed, 25)
            for seed in range(40)
        ),
        # The first pair has a Jaccard similarity of exactly 0.8; the second is just below that.
        *(
            " ".join(unique_words[a:b])
            for a, b in [(0, 104), (0, 84), (150, 255), (150, 234)]
        ),
    ]
    docs = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    components_df = near_duplicate_components(
        create_df(spark, DOCS, docs), block_shingles=6000
    )
    assert Counter(collect_sorted_rows(components_df)) == brute_force(docs, 5)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (2, text + " more"),
        (3, text),
        (None, text),
        (2, other_text),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCS, [*rows, (5, None), (6, ""), (None, "a b")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (2,),
        (5,),
        (6,),
    ]


def test_signature_collision_distribution_supports_match_threshold():
    config = SimilarityConfig(shingle_words=1)
    collisions = []
    for pair in range(1500):
        words = [f"{pair}-{n}".encode() for n in range(50)]
        signature_a, signature_b = (
            config.sketch(b" ".join(part))[2] for part in (words[:45], words[5:])
        )
        collisions.append(np.sum(signature_a == signature_b))
    assert abs(np.mean(collisions) - 64 * 0.8) < 0.3
    assert np.std(collisions) < 1.1 * (64 * 0.8 * 0.2) ** 0.5
    assert min(collisions) >= config.matches


def test_connected_components_resolves_long_path_to_single_root(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges_df = create_df(
        spark, "node long, root long", [*pairwise(nodes), (200, 200), (300, 301)]
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        *((n, 0) for n in range(1, 100)),
        (301, 300),
    ]
