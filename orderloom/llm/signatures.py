"""Shingle sets, MinHash signatures and a per-task similarity join using an inverted index."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Any odd number with well-mixed bits works; this one is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum hash values compared per batch, to bound memory use on very long texts.
_MAX_HASHES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at
    least ``percent`` percent. The false negative rate is below ``miss_rate`` for pairs exactly at
    the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-5
    seed: int = 0

    @cached_property
    def matches(self) -> int:
        """The minimum number of signature collisions for a pair to be compared exactly."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(sum(probability < self.miss_rate for probability in cdf), 1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's sorted, distinct 64-bit shingle hashes; a short text is one shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes.sort()
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the size, digest and MinHash signature of a text's shingle set.

        Each coordinate stores the full hash of the minimum shingle under its permutation, so values
        don't collide by chance even across billions of texts.
        """
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None
        keys = (shingles >> 32).astype(np.uint32)
        batch_size = max(_MAX_HASHES // len(keys), 1)
        multipliers, offsets = self._orders
        min_indices = [
            (
                multipliers[i : i + batch_size] * keys + offsets[i : i + batch_size]
            ).argmin(axis=1)
            for i in range(0, self.coordinates, batch_size)
        ]
        signature = shingles[np.concatenate(min_indices)].view(np.int64)
        return len(shingles), xxh3_128_digest(shingles), signature

    def linked(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the candidate sets that match ``shingles``. No set may be empty."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * n_shared >= self.percent * (len(shingles) + sizes - n_shared)

    @cached_property
    def _orders(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(2**32, size=(2, self.coordinates, 1), dtype=np.uint32) | 1


def join_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Merge the components of matching rows, and return a ``node`` to ``root`` edge per merge.

    Each row has a component ``label``, a ``signature``, its ``prefix`` coordinates, and flags for
    whether it is indexed (``posted``) and whether it queries the index (``probe``). A probe row
    merges only the posting lists of its prefix; looking up each candidate's signature avoids
    scanning the longer lists. Candidates already in the row's component are skipped. If the tile
    has a ``text`` column, pairs with enough collisions are also verified on their full shingle sets.
    """
    tile = tile.sort_by([("posted", "descending")])
    labels = tile["label"].to_numpy()
    components = labels.copy()
    index = _InvertedIndex(tile)
    verify_matches = _build_match_verifier(tile, config)

    for row in np.flatnonzero(tile["probe"]).tolist():
        candidates = index.candidates(row)
        candidates = candidates[components[candidates] != components[row]]
        collisions = index.collisions(row, candidates)
        candidates = candidates[np.argsort(-collisions)][
            : np.sum(collisions >= config.matches)
        ]
        # Verify the likeliest candidates first: one match prunes all others in the same component.
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            for matched_row in verify_matches(row, batch).tolist():
                low, high = sorted((components[row], components[matched_row]))
                components[components == high] = low
            candidates = candidates[components[candidates] != components[row]]

    is_merged = components != labels
    return pa.table({"node": labels[is_merged], "root": components[is_merged]})


class _InvertedIndex:
    """An index of a tile's rows, keyed by the (coordinate, value) pairs in their prefixes."""

    def __init__(self, tile: pa.Table) -> None:
        signatures, prefixes = (
            tile[name].combine_chunks() for name in ("signature", "prefix")
        )
        self._signatures = signatures.flatten().to_numpy().reshape(len(tile), -1)
        self._n_posted = np.count_nonzero(tile["posted"])
        self._offsets = prefixes.offsets.to_numpy()

        rows = np.repeat(np.arange(len(tile)), np.diff(self._offsets))
        coordinates = prefixes.flatten().to_numpy()
        keys = self._signatures[rows, coordinates] ^ coordinates
        order = np.argsort(keys, kind="stable")
        self._postings = rows[order]
        # For each prefix entry, the [start, end) range of its posting list that holds earlier rows.
        self._stretches = np.column_stack(
            [np.searchsorted(keys[order], keys), np.argsort(order)]
        )

    def candidates(self, row: int) -> np.ndarray:
        ranges = self._stretches[self._offsets[row] : self._offsets[row + 1]].tolist()
        candidate_rows = np.concatenate(
            [self._postings[start:end] for start, end in ranges]
        )
        return np.flatnonzero(np.bincount(candidate_rows)[: self._n_posted])

    def collisions(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return np.count_nonzero(
            self._signatures[candidates] == self._signatures[row], axis=1
        )


def _build_match_verifier(tile: pa.Table, config: SimilarityConfig) -> Callable:
    """Return a function that filters a row's candidates down to its matches."""
    if "text" not in tile.column_names:
        return lambda row, candidates: candidates
    get_shingles = cache(lambda row: config.shingles(tile["text"][row].as_py()))

    def verify_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            config.linked(
                get_shingles(row), list(map(get_shingles, candidates.tolist()))
            )
        ]

    return verify_matches
