"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

Labels are per document, but only a sentence or two of a toxic document is toxic. Training therefore
uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2003): the top-scoring
sentence of a toxic document is a positive, that of a clean document is a hard negative, and both
are reselected in each round. A document's score comes from its two top-scoring sentences.
"""

import random
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, explode, xxhash64

from orderloom.llm.frames import map_texts, project, to_utf8_bytes
from orderloom.llm.sentences import MAX_WORD_LETTERS, Sentences, split_sentences
from orderloom.llm.string_kernel import SentenceSVM, fit_sentence_svm
from orderloom.operators.frames import union_by_name
from orderloom.scratch import temporary_tables

# Stem by prefix so that inflected forms of a toxic word are counted together.
_STEM_LENGTHS = (5, 7, MAX_WORD_LETTERS)
_MAX_SEED_STEMS = 2_000
_MAX_CACHED_WORDS = 300_000
# Minimum ratio of toxic to clean occurrences for a word to count as toxic.
_TOXIC_WORD_ODDS = 3
_OBFUSCATIONS_PER_SENTENCE = 2
# Use every Nth obfuscated sentence for calibration; using more would increase false positives.
_INJECTION_INTERVAL = 20

Sentence = tuple[str, ...]
ScoredSentence = tuple[float, Sentence]


class _SentenceScorer:
    """Finds each text's top two sentences, scored by the summed margins of their distinct words."""

    def __init__(self, word_margins: Callable[[Sequence[str]], np.ndarray]) -> None:
        self._word_margins = word_margins
        self._known: dict[str, float] = {}

    def __call__(self, texts: list[bytes]) -> list[list[ScoredSentence]]:
        split = split_sentences(texts)
        margins = np.bincount(
            split.sentence, self._margins_of(split.vocabulary)[split.words]
        )
        # Summation order depends on the batch, so round to keep float error from breaking ties.
        margins = margins.round(9)
        sort_order = np.lexsort((-margins, split.text_of))
        scored_texts = []
        for start, end in _sentence_ranges(split, len(texts)):
            top_two = [
                (margins[i], split.spelled(i, i + 1)) for i in sort_order[start:end][:2]
            ]
            scored_texts.append(top_two + [(0.0, ())] * (2 - len(top_two)))
        return scored_texts

    def _margins_of(self, words: list[str]) -> np.ndarray:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        margins = np.fromiter(
            map(self._known.get, words, repeat(np.nan)), float, len(words)
        )
        miss_indices = np.flatnonzero(np.isnan(margins))
        uncached_words = [words[i] for i in miss_indices.tolist()]
        margins[miss_indices] = self._word_margins(uncached_words)
        self._known.update(
            zip(uncached_words, margins[miss_indices].tolist(), strict=True)
        )
        return margins


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM with logistic calibration weights for the intercept and top two margins."""

    machine: SentenceSVM
    calibration: tuple[float, float, float] = (0.0, 4.0, 0.0)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``score``, a value from 0 to 1 that depends only on the row's full text.

        Null and empty texts are scored as empty sentences. Identical texts get identical scores,
        all rows are preserved, and no shuffle is needed.
        """
        scorer = _SentenceScorer(self.machine.word_margins)

        def predict_proba(texts: list[bytes]) -> np.ndarray:
            return _sigmoid(
                _build_calibration_features(scorer(texts), self.machine.bias)
                @ self.calibration
            ).round(6)

        return docs.withColumn(
            "score", map_texts(to_utf8_bytes(text), "double", predict_proba)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    docs_per_class: int = 3_000,
    landmarks: int = 768,
    cost: float = 4.0,
    rounds: int = 3,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``docs_per_class`` labelled documents per class.

    Documents are sampled by id hash. Spark reads the texts, and only two sentences per document
    reach the solver in each round. Labels with a null id or value are ignored, and an id with any
    toxic label is toxic. Duplicate ids are resolved by keeping the maximum text. If either class
    has no words, the model predicts a constant score close to the fraction of toxic examples.
    """
    with temporary_tables(docs.sparkSession) as materialize:
        texts = project(docs, id=col(id_column), text=to_utf8_bytes(text))
        doc_labels = project(
            labels, id=col(id_column), toxic=col(label).cast("boolean")
        )
        examples = materialize(_sample_per_class(texts, doc_labels, docs_per_class))

        seed_stems = _find_seed_stems(examples)
        top_sentences, is_toxic = _score_examples(
            examples, lambda words: _compute_seed_margins(words, seed_stems)
        )
        if (
            len(
                {
                    y
                    for y, (first, _) in zip(is_toxic, top_sentences, strict=True)
                    if first[1]
                }
            )
            < 2
        ):
            odds = (is_toxic.sum() + 0.5) / (len(is_toxic) - is_toxic.sum() + 1)
            empty_svm = SentenceSVM(np.zeros(0, np.int64), np.zeros(0), 0.0)
            return ToxicityModel(empty_svm, (np.log(odds), 0.0, 0.0))

        negatives: set[Sentence] = {()}
        positives = sorted(
            {first for (_, first), _ in compress(top_sentences, is_toxic)} - {()}
        )
        obfuscated: list[Sentence] = []
        for _ in range(rounds):
            negatives |= {
                words
                for pair in compress(top_sentences, ~is_toxic)
                for _, words in pair
            }
            svm = fit_sentence_svm(
                positives, sorted(negatives), obfuscated, landmarks=landmarks, cost=cost
            )
            top_sentences, is_toxic = _score_examples(examples, svm.word_margins)
            positives = _select_toxic_sentences(
                compress(top_sentences, is_toxic), svm.bias
            )
            obfuscated = list(
                _generate_obfuscated_sentences(positives, sorted(negatives), seed_stems)
            )

    injected = _score_injected_texts(
        obfuscated[::_INJECTION_INTERVAL], compress(top_sentences, ~is_toxic), svm
    )
    features = _build_calibration_features(top_sentences + injected, svm.bias)
    return ToxicityModel(
        svm, _calibrate(features, np.append(is_toxic, [True] * len(injected)))
    )


def _select_toxic_sentences(
    top_sentences: Iterable[list[ScoredSentence]], bias: float
) -> list[Sentence]:
    """Select each toxic text's top sentence, plus the second if it is classified as toxic."""
    selected = set()
    for (_, first), (margin, second) in top_sentences:
        selected |= {first, second} if margin + bias > 0 else {first}
    return sorted(selected - {()})


def _find_toxic_words(
    toxic: Iterable[Sentence],
    clean: Iterable[Sentence],
    seed_stems: Mapping[str, float],
) -> set[str]:
    """Return words with high toxic-to-clean odds at both the sentence and document level."""
    clean_counts = Counter(chain(*clean))
    return {
        word
        for word, count in Counter(chain(*toxic)).items()
        if min(count / (clean_counts[word] + 1), seed_stems.get(word, 0))
        >= _TOXIC_WORD_ODDS
    }


def _generate_obfuscated_sentences(
    toxic: Sequence[Sentence],
    clean: Sequence[Sentence],
    seed_stems: Mapping[str, float],
) -> Iterator[Sentence]:
    """Obfuscate toxic words by inserting a random letter, and append each to a clean sentence.

    Keeping the original sentence would add little training signal, because its other words already
    predict the label.
    """
    toxic_words = _find_toxic_words(toxic, clean, seed_stems)
    rng = random.Random(0)
    for sentence in toxic:
        for word in sorted(toxic_words.intersection(sentence))[
            :_OBFUSCATIONS_PER_SENTENCE
        ]:
            position = rng.randrange(len(word))
            letter = rng.choice(string.ascii_lowercase)
            yield (*rng.choice(clean), word[:position] + letter + word[position:])


def _score_injected_texts(
    sentences: Iterable[Sentence],
    clean_texts: Iterable[list[ScoredSentence]],
    svm: SentenceSVM,
) -> list[list[ScoredSentence]]:
    """Score clean texts as if one toxic sentence had been injected into each.

    Labelled toxic texts tend to contain several unobfuscated insults, so a model calibrated on them
    alone would miss texts with just one.
    """
    return [
        sorted(
            [(svm.word_margins(sentence).sum(), sentence), top_sentence], reverse=True
        )
        for sentence, (top_sentence, _) in zip(sentences, clean_texts, strict=False)
    ]


def _sample_per_class(
    texts: DataFrame, labels: DataFrame, docs_per_class: int
) -> DataFrame:
    deduped_labels = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    matched_labels = deduped_labels.join(texts.select("id").distinct(), "id")
    sampled_labels = union_by_name(
        *(
            matched_labels.filter(class_filter)
            .orderBy(xxhash64("id"), "id")
            .limit(docs_per_class)
            for class_filter in ("toxic", "NOT toxic")
        )
    )
    examples = texts.join(broadcast(sampled_labels), "id")
    return examples.groupBy("id", "toxic").agg(F.max("text").alias("text"))


def _find_seed_stems(examples: DataFrame) -> dict[str, float]:
    """Return the stems with the highest toxic-to-clean document odds, to initialize training."""

    def extract_stems(texts: list[bytes]) -> list[set[str]]:
        split = split_sentences(texts)
        return [
            {
                word[:length]
                for word in split.spelled(start, end)
                for length in _STEM_LENGTHS
            }
            for start, end in _sentence_ranges(split, len(texts))
        ]

    stems = map_texts(col("text"), "array<string>", extract_stems)
    toxic_odds = count_if("toxic") / (count_if(~col("toxic")) + 1)
    ranked_stems = (
        examples.select("toxic", explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(toxic_odds.alias("strength"))
        .orderBy(desc("strength"), "stem")
    )
    return dict(ranked_stems.take(_MAX_SEED_STEMS))


def _sentence_ranges(split: Sentences, num_texts: int) -> Iterator[tuple[int, int]]:
    return pairwise(np.searchsorted(split.text_of, np.arange(num_texts + 1)).tolist())


def _compute_seed_margins(
    words: Sequence[str], seed_stems: Mapping[str, float]
) -> np.ndarray:
    """Return each word's highest stem odds, cubed so one strong stem outweighs many weak ones."""
    odds = [
        max(seed_stems.get(word[:length], 0) for length in _STEM_LENGTHS)
        for word in words
    ]
    return np.array(odds, float) ** 3


def _score_examples(
    examples: DataFrame, word_margins: Callable[[Sequence[str]], np.ndarray]
) -> tuple[list[list[ScoredSentence]], np.ndarray]:
    """Return the two top-scoring sentences and the label of each example, ordered by id."""
    return_type = "array<struct<margin: double, words: array<string>>>"
    top_two = map_texts(col("text"), return_type, _SentenceScorer(word_margins))
    table = (
        examples.select("id", "toxic", top_two.alias("worst")).toArrow().sort_by("id")
    )
    pairs = [
        [(s["margin"], tuple(s["words"])) for s in row]
        for row in table["worst"].to_pylist()
    ]
    return pairs, table["toxic"].to_numpy()


def _build_calibration_features(
    top_sentences: Sequence[Sequence[ScoredSentence]], bias: float
) -> np.ndarray:
    return np.array(
        [(1, first[0] + bias, second[0] + bias) for first, second in top_sentences]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Fit a logistic regression by Newton's method, with an L2 penalty to keep weights finite."""
    weights = np.zeros(3)
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(3)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + weights
        )
    return tuple(weights.tolist())
