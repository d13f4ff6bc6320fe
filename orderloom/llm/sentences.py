"""Tokenise batches of text into sentences and words, removing common obfuscation."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Longer sentences and words are chunked, so the product of these limits bounds an example's size.
MAX_SENTENCE_WORDS = 24
MAX_WORD_LETTERS = 48
_MIN_SPACED_LETTERS = 4

_OTHER, _STOP, _LETTER, _SPACE, _BREAK = range(5)


def _kind(character: str) -> int:
    if character.isspace():
        return _BREAK if character == "\n" else _SPACE
    return _LETTER if character.isalpha() else _STOP if character in ".!?" else _OTHER


# Indexed by code point. Higher code points, such as emoji, clip to the last entry, a noncharacter.
_CHAR_CLASSES = np.array(
    [_kind(chr(code_point)) for code_point in range(2**16)], np.uint8
)


class Sentences(NamedTuple):
    """Distinct (sentence, word) pairs as parallel arrays; ``words`` indexes into ``vocabulary``."""

    vocabulary: list[str]
    words: np.ndarray
    sentence: np.ndarray
    text_of: np.ndarray

    def spelled(self, start: int, end: int) -> tuple[str, ...]:
        """Return the sorted distinct words of the sentences in the range ``[start, end)``."""
        word_ids = self.words[slice(*np.searchsorted(self.sentence, [start, end]))]
        return tuple(
            sorted({self.vocabulary[word_id] for word_id in word_ids.tolist()})
        )


def split_sentences(texts: Sequence[bytes]) -> Sentences:
    """Split texts into non-empty sentences at newlines and at ``.!?`` followed by whitespace.

    Words are case-folded and stripped of non-letter characters. Runs of four or more single letters
    are merged into one word.
    """
    casefolded = [text.decode(errors="replace").casefold() + "\n" for text in texts]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), np.uint32)
    classes = _CHAR_CLASSES.take(code_points, mode="clip")
    classes[1:][(classes[1:] == _SPACE) & (classes[:-1] == _STOP)] = _BREAK

    # From here on, character offsets count letters only.
    is_letter = classes == _LETTER
    letters = code_points[is_letter]
    offsets = np.cumsum(is_letter, dtype=np.int32)
    text_ends = offsets[np.cumsum(list(map(len, casefolded)), dtype=np.int64) - 1]
    breaks = _to_boundaries(offsets[classes == _BREAK])
    word_bounds = _split_long_spans(
        _merge_spaced_letters(_to_boundaries(offsets[classes >= _SPACE]), breaks),
        MAX_WORD_LETTERS,
    )
    sentence_bounds = _split_long_spans(
        np.searchsorted(word_bounds, breaks), MAX_SENTENCE_WORDS
    )

    buffers = [None, pa.py_buffer(4 * word_bounds), pa.py_buffer(letters)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(word_bounds) - 1, buffers
    ).dictionary_encode()
    sentence_ids = np.repeat(
        np.arange(len(sentence_bounds) - 1), np.diff(sentence_bounds)
    )
    pairs = np.sort(sentence_ids << 32 | encoded.indices.to_numpy())
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    vocabulary = " ".encode("utf-32-le").join(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return Sentences(
        vocabulary=vocabulary.decode("utf-32-le").split(),
        words=pairs & 2**32 - 1,
        sentence=pairs >> 32,
        text_of=np.searchsorted(
            text_ends, word_bounds[sentence_bounds[:-1]], side="right"
        ),
    )


def _to_boundaries(offsets: np.ndarray) -> np.ndarray:
    """Deduplicate sorted offsets and ensure that they start with zero."""
    return np.append(np.int64(0), offsets[np.diff(offsets, prepend=0) > 0])


def _merge_spaced_letters(word_bounds: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Drop the word boundaries inside long runs of single letters, preserving sentence breaks."""
    is_single_letter = np.diff(word_bounds) == 1
    in_run = np.zeros(len(word_bounds), bool)
    in_run[1:-1] = is_single_letter[:-1] & is_single_letter[1:]
    in_run[np.searchsorted(word_bounds, breaks)] = False
    run_ids = np.cumsum(~in_run)
    return word_bounds[
        ~(in_run & (np.bincount(run_ids)[run_ids] >= _MIN_SPACED_LETTERS))
    ]


def _split_long_spans(bounds: np.ndarray, max_length: int) -> np.ndarray:
    """Insert boundaries so that no span is longer than ``max_length``."""
    long_spans = np.flatnonzero(np.diff(bounds) > max_length)
    new_bounds = (
        np.arange(bounds[i] + max_length, bounds[i + 1], max_length) for i in long_spans
    )
    return np.sort(np.concatenate([bounds, *new_bounds]), kind="stable")
