"""Document-level text statistics for the quality rules and the quality classifier."""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_count, zeroifnull

from orderloom.llm.frames import map_texts, pack_rows, unpack_rows, to_utf8_bytes

# A word is a run of any characters except ASCII whitespace, consistent with ``bytes.split``.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = b"#*$%&|<>"


class TextStatistics(NamedTuple):
    """The columns that :func:`with_text_statistics` adds."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a repeated trigram
    n_lines: int  # non-blank lines
    n_distinct_words: int
    n_capitals: int
    n_digits: int
    n_stops: int  # sentence-ending punctuation marks


def word_count(text_column: str) -> Column:
    """Count the words in a text column without leaving the JVM. Returns 0 for null text."""
    return zeroifnull(regexp_count(text_column, lit(_WORD_PATTERN))).cast("long")


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add :class:`TextStatistics` columns for each row's text, replacing any of the same name.

    Null text is treated as empty, so all its statistics are zero.
    """
    names = TextStatistics._fields
    schema = ", ".join(f"{name} long" for name in names)
    counts = map_texts(
        to_utf8_bytes(text_column),
        schema,
        lambda texts: [_count(text) for text in texts],
    )
    return unpack_rows(
        pack_rows(docs, counts=counts).select("packed", col("counts.*")), *names
    )


def _count(text: bytes) -> TextStatistics:
    def count_chars(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text.decode(errors="replace"))
        - count_chars(string.whitespace.encode()),
        n_symbols=count_chars(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_distinct_words=len(set(words)),
        n_capitals=count_chars(string.ascii_uppercase.encode()),
        n_digits=count_chars(string.digits.encode()),
        n_stops=count_chars(b".!?"),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
