"""A gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM classifier built on it.

Two words are similar if they share short subsequences, each down-weighted by its gap length, so an
inserted letter weakens a match without breaking it. The kernel of two sentences is the sum over
their word pairs. A sentence's margin is therefore a sum over its words, and each task scores a
distinct word only once.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUBSEQUENCE_LENGTH = 5
MAX_SKIPS = 2
DECAY = 0.7
# Offsets of a subsequence's remaining letters, relative to its first letter.
_SUBSEQUENCE_OFFSETS = tuple(
    combinations(range(1, SUBSEQUENCE_LENGTH + MAX_SKIPS), SUBSEQUENCE_LENGTH - 1)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each occurrence packs into a sort key: 12-bit word index, 50-bit subsequence hash, 2-bit skip count.
_WORD_BATCH_SIZE = 2**12
_SENTENCE_BATCH_SIZE = 512

Sentence = Sequence[str]


class Profile(NamedTuple):
    """L2-normalised sparse feature vectors in COO format: (word, subsequence, value)."""

    words: np.ndarray
    subsequences: np.ndarray
    values: np.ndarray

    def among(self, subsequences: np.ndarray) -> "Profile":
        """Filter to ``subsequences``, replacing each hash with its index in that array."""
        indices = (
            pc.index_in(self.subsequences, pa.array(subsequences))
            .fill_null(-1)
            .to_numpy()
        )
        found = indices >= 0
        return Profile(self.words[found], indices[found], self.values[found])


def compute_kernel_profile(words: Sequence[str]) -> Profile:
    """Compute kernel features for up to 4,096 words, treating word boundaries as letters."""
    padded = "".join(f" {word} " for word in words) + " " * (
        SUBSEQUENCE_LENGTH + MAX_SKIPS
    )
    letters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word_bits = np.repeat(np.arange(len(words), dtype=np.uint64) << 52, lengths)
    n_remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(word_bits))

    occurrences = []
    for offsets in _SUBSEQUENCE_OFFSETS:
        hashes = letters[: len(word_bits)] * _HASH_MULTIPLIER
        for offset in offsets:
            hashes = (
                hashes ^ letters[offset : offset + len(word_bits)]
            ) * _HASH_MULTIPLIER
        occurrences.append(
            (word_bits | hashes >> 14 << 2 | offsets[-1] - SUBSEQUENCE_LENGTH + 1)[
                n_remaining > offsets[-1]
            ]
        )
    sorted_occurrences = np.sort(np.concatenate(occurrences))

    features = sorted_occurrences >> 2
    starts = np.flatnonzero(np.diff(features, prepend=~np.uint64(0)))
    gap_weights = (DECAY ** np.arange(4)).take((sorted_occurrences & 3).view(np.int64))
    values = np.add.reduceat(gap_weights, starts)
    features = features[starts].view(np.int64)
    rows = features >> 50
    return Profile(
        rows, features & 2**50 - 1, values / np.sqrt(np.bincount(rows, values**2))[rows]
    )


@dataclass(frozen=True)
class SentenceSVM:
    """A fitted SVM, with landmark coefficients expanded to one weight per subsequence."""

    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    def word_margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's contribution to the margin of a sentence that contains it."""
        margins = [np.zeros(0)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            rows, feature_ids, values = compute_kernel_profile(batch).among(
                self.subsequences
            )
            margins.append(
                np.bincount(rows, values * self.weights[feature_ids], len(batch))
            )
        return np.concatenate(margins)


class Landmarks:
    """Landmark words for a Nystroem approximation of the kernel (Williams and Seeger, 2001)."""

    def __init__(self, words: Sequence[str]) -> None:
        profile = compute_kernel_profile(words)
        self.words = words
        self._subsequences, feature_ids = np.unique(
            profile.subsequences, return_inverse=True
        )
        order = np.argsort(feature_ids)
        self._entries = Profile(
            profile.words[order], feature_ids[order], profile.values[order]
        )
        self._counts = np.bincount(feature_ids, minlength=len(self._subsequences))

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        n_landmarks = len(self.words)
        matrix = np.zeros((len(words), n_landmarks), np.float32)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            rows, feature_ids, values = compute_kernel_profile(batch).among(
                self._subsequences
            )
            counts = self._counts[feature_ids]
            offsets = np.cumsum(self._counts)[feature_ids] - np.cumsum(counts)
            entry_indices = np.repeat(offsets, counts) + np.arange(counts.sum())
            flat_indices = (
                np.repeat(rows, counts) * n_landmarks
                + self._entries.words[entry_indices]
            )
            products = np.repeat(values, counts) * self._entries.values[entry_indices]
            sums = np.bincount(flat_indices, products, len(batch) * n_landmarks)
            matrix[start : start + len(batch)] = sums.reshape(len(batch), n_landmarks)
        return matrix

    def whitening(self) -> np.ndarray:
        """Return the map from kernel values to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        is_significant = eigenvalues > 1e-4
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)

    def machine(self, coefficients: np.ndarray, bias: float = 0.0) -> SentenceSVM:
        """Build an SVM that weights each landmark's kernel value by its coefficient."""
        landmark_ids, feature_ids, values = self._entries
        weights = np.bincount(
            feature_ids, values * coefficients[landmark_ids], len(self._subsequences)
        )
        return SentenceSVM(self._subsequences, weights, float(bias))


def fit_sentence_svm(
    toxic: Sequence[Sentence],
    clean: Sequence[Sentence],
    obfuscated: Sequence[Sentence] = (),
    *,
    landmarks: int = 768,
    cost: float = 4.0,
) -> SentenceSVM:
    """Fit an SVM on labelled sentences of distinct words. Both classes must be present.

    ``obfuscated`` sentences are labelled toxic but excluded from landmark selection. This forces
    the model to detect them by similarity to the plain spellings, which generalises to unseen
    obfuscations. ``cost`` trades off the squared hinge loss against L2 regularisation.
    """
    basis = Landmarks(_select_landmark_words(toxic, clean, landmarks))
    whitening = basis.whitening()
    sentences = [*toxic, *obfuscated, *clean]
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), _SENTENCE_BATCH_SIZE):
        batch = sentences[start : start + _SENTENCE_BATCH_SIZE]
        word_ids = {word: i for i, word in enumerate(dict.fromkeys(chain(*batch)))}
        word_kernels = basis.kernel(list(word_ids))
        sentence_kernels = [
            word_kernels[[word_ids[word] for word in sentence]].sum(axis=0)
            for sentence in batch
        ]
        features[start : start + len(batch), :-1] = (
            np.array(sentence_kernels) @ whitening
        )

    labels = np.repeat(np.float32([1, -1]), [len(toxic) + len(obfuscated), len(clean)])
    solution = _minimise_squared_hinge(features, labels, cost)
    return basis.machine(whitening @ solution[:-1], solution[-1])


def _select_landmark_words(
    toxic: Sequence[Sentence], clean: Sequence[Sentence], n_landmarks: int
) -> list[str]:
    """Select words typical of toxic sentences, then similar clean words as hard negatives."""
    toxic_counts = Counter(chain(*toxic))
    clean_counts = Counter(chain(*clean))
    toxic_ratios = {
        word: count / (clean_counts[word] + 1) for word, count in toxic_counts.items()
    }
    toxic_words = sorted(toxic_ratios, key=lambda word: (-toxic_ratios[word], word))[
        : n_landmarks // 3
    ]

    clean_words = sorted(clean_counts.keys() - set(toxic_words))
    similarity_model = Landmarks(toxic_words).machine(
        np.log1p([toxic_ratios[word] for word in toxic_words])
    )
    scores = similarity_model.word_margins(clean_words) * np.log1p(
        [clean_counts[word] for word in clean_words]
    )
    hard_negative_indices = np.argsort(-scores, kind="stable")[
        : n_landmarks - len(toxic_words)
    ]
    return toxic_words + [clean_words[i] for i in hard_negative_indices]


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Solve the primal SVM problem with Newton's method (Keerthi and DeCoste, 2005)."""

    def objective(weights: np.ndarray) -> float:
        violations = np.maximum(1 - labels * (features @ weights), 0)
        return weights @ weights / cost + violations @ violations

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(30):
        is_support = labels * (features @ weights) < 1
        hessian = np.eye(len(weights)) / cost
        for start in range(0, len(features), _SENTENCE_BATCH_SIZE):
            batch = slice(start, start + _SENTENCE_BATCH_SIZE)
            support_vectors = features[batch][is_support[batch]]
            hessian += support_vectors.T @ support_vectors
        step = (
            _conjugate_gradient(hessian, labels * is_support @ features).astype(
                np.float32
            )
            - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(4)), key=objective
        )
        if objective(best_weights) > 0.999 * objective(weights):
            break
        weights = best_weights
    return weights


def _conjugate_gradient(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite linear system to the tolerance needed for a Newton step."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(len(rhs)):
        squared_error = residual @ residual
        if squared_error < 1e-6:
            break
        matvec = matrix @ direction
        step_size = squared_error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + residual @ residual / squared_error * direction
    return solution
