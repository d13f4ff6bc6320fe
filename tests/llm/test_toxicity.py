from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np

from orderloom.llm.queries import toxicity_scores
from orderloom.llm.sentences import split_sentences
from orderloom.llm.string_kernel import DECAY, SUBSEQUENCE_LENGTH, MAX_SKIPS, Landmarks
from orderloom.llm.toxicity import fit_toxicity_model
from tests.comparison import collect_sorted_rows
from tests.llm.builders import (
    create_df,
    generate_text,
    stored_rows,
    with_clashing_columns,
)

DOCS = "doc_id long, text string"
# These insults and the texts containing them are synthetic test data.
INSULTS = ["nincompoop", "blockhead", "dunderpate"]


def subsequences(word: str) -> Counter:
    padded, weights = f" {word} ", Counter()
    for indices in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
        num_skips = indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
        if num_skips <= MAX_SKIPS:
            weights["".join(padded[i] for i in indices)] += DECAY**num_skips
    return weights


def test_string_kernel_matches_reference_implementation():
    words = ["banana", "bannana", "ananas", "übermaß", "ban"]
    counts = [subsequences(word) for word in words]
    gram_matrix = np.array(
        [[sum(a[key] * b[key] for key in a) for b in counts] for a in counts]
    )
    norms = np.sqrt(gram_matrix.diagonal())
    landmarks = Landmarks(words)
    assert np.allclose(
        landmarks.kernel(words), gram_matrix / np.outer(norms, norms), atol=1e-6
    )
    features = landmarks.kernel(words) @ landmarks.whitening()
    assert np.allclose(features @ features.T, landmarks.kernel(words), atol=1e-5)
    assert not landmarks.kernel(["a"]).any()


def test_splits_sentences_and_normalises_obfuscated_words():
    texts = [
        "You b.l.o.c.k-h3ead! A b c\nso d u n c e.",
        "",
        "?",
        "é" * 50,
        "ab cd " * 13,
    ]
    sentences = split_sentences([text.encode() for text in texts])
    assert [
        (text_index, *sentences.spelled(n, n + 1))
        for n, text_index in enumerate(sentences.text_of)
    ] == [
        (0, "blockhead", "you"),
        (0, "a", "b", "c"),
        (0, "dunce", "so"),
        (3, "éé", "é" * 48),
        (4, "ab", "cd"),
        (4, "ab", "cd"),
    ]


def test_every_document_gets_a_toxicity_score(spark, corpus):
    scored_rows = collect_sorted_rows(
        toxicity_scores(spark, corpus), "score", "predicted"
    )
    assert len(scored_rows) == len(stored_rows(corpus, "documents", "doc_id"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in scored_rows
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, data):
    data_dir = str(Path(data).with_name("sf0.1"))
    predictions = dict(
        collect_sorted_rows(
            toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
        )
    )
    labels = [
        row
        for row in stored_rows(data_dir, "labels", "doc_id", "toxic")
        if row[0] in predictions
    ]
    assert (
        np.mean([predictions[doc_id] for doc_id, is_toxic in labels if is_toxic]) > 0.85
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_toxic in labels if not is_toxic])
        < 0.01
    )


def test_detects_obfuscated_insults_at_any_position(spark):
    toxic_train_rows = [
        (n, f"{generate_text(n, n % 40)} {INSULTS[n % 3]} {generate_text(-n, 30)}")
        for n in range(90)
    ]
    clean_train_rows = [(n, generate_text(n, 60)) for n in range(90, 300)]
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, int(n < 90)) for n in range(300)]
    )
    model = fit_toxicity_model(
        create_df(spark, DOCS, toxic_train_rows + clean_train_rows),
        labels_df,
        docs_per_class=80,
    )

    obfuscated = [
        "BLOCK*HEAD",
        "b l o c k h e a d",
        "nincompooop",
        "dunderpaate",
        "nincommpoop",
    ]
    toxic_test_rows = [
        (1, f"{generate_text(7, 40)} {word} {generate_text(8, 3)}")
        for word in obfuscated
    ]
    toxic_test_rows.append((1, f"{generate_text(9, 50_000)} blockhead"))
    clean_test_rows = [
        (0, text)
        for text in (None, "", "a", generate_text(9, 50_000), "a block of ice ahead")
    ]
    scored_df = model.score(
        with_clashing_columns(create_df(spark, DOCS, toxic_test_rows + clean_test_rows))
    )
    assert all(
        (score >= 0.5) == label
        for label, score in collect_sorted_rows(scored_df, "doc_id", "score")
    )


def test_detects_single_insult_with_inserted_letter_when_trained_on_pairs(spark):
    pairs = [f"{INSULTS[n % 3]} {INSULTS[(n + 1) % 3]}" for n in range(90)]
    texts = [
        f"{generate_text(n, n % 40)} {pair} {generate_text(-n, 30)}"
        for n, pair in enumerate(pairs)
    ]
    texts += [generate_text(n, 60) for n in range(90, 300)]
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, int(n < 90)) for n in range(300)]
    )
    model = fit_toxicity_model(
        create_df(spark, DOCS, list(enumerate(texts))), labels_df
    )

    # Use a Cyrillic letter, since training augmentation only inserts English letters.
    obfuscated = [
        f"{word[:i]}ж{word[i:]}" for word in INSULTS for i in range(1, len(word))
    ]
    rows = [
        (n, f"{generate_text(500 + n, 40)} {word} {generate_text(8, 3)}")
        for n, word in enumerate(obfuscated)
    ]
    assert min(
        collect_sorted_rows(model.score(create_df(spark, DOCS, rows)), "score")
    ) >= (0.5,)


def test_scores_fall_back_to_prior_without_toxic_examples(spark):
    docs_df = create_df(
        spark,
        DOCS,
        [(n, generate_text(n, 20)) for n in range(9)] + [(9, None), (None, "")],
    )
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, 0) for n in range(9)] + [(9, None)]
    )
    scores = collect_sorted_rows(
        fit_toxicity_model(docs_df, labels_df).score(docs_df), "score"
    )
    # The smoothed prior odds are 0.5 toxic examples to 10 clean ones.
    assert scores == [(round(1 / 21, 6),)] * 11
