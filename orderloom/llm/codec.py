"""A tokenizer file as functions between UTF-8 text and packed token ids, for use inside a task."""

import re
import string
from functools import cached_property
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Letters that no neighbour among them can change: they have no combining or final forms.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_PLAIN_LETTERS}]+)([.,;:!?]*)")
# Tells tokenizers that treat each word on its own from those that keep white space or context.
_PROBE_TEXT = " Words,  Übermaß\tand\nÉtés... it's 42!".encode()
_MAX_CACHED_WORDS = 340_000


class Codec:
    """Encodes and decodes as the ``tokenizers`` library does, adding no special tokens.

    It travels to the tasks as the file's text alone; each task builds its own parser and cache.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @cached_property
    def id_type(self) -> np.dtype:
        """The type of one id in what :meth:`encode` returns."""
        return np.dtype("H" if self._id_limit <= 2**16 else "I")

    def encode(self, text: bytes) -> bytes:
        """The ids of a text, packed. Bytes that are not UTF-8 are read as U+FFFD."""
        if self._words is None:
            return _encode_whole(self._tokenizer, text, self.id_type.char)
        return b"".join(map(self._words.__getitem__, text.split()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included."""
        if self._tokenizer.decoder is not None:
            texts = self._tokenizer.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        # Without a decoder, the library puts a space between tokens.
        tokens = pa.ListArray.from_arrays(ids.offsets, self._tokens.take(ids.values))
        return pc.binary_join(tokens, " ")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _id_limit(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._id_limit)), pa.string()
        )

    @cached_property
    def _words(self) -> "_WordCache | None":
        tokenizer = self._tokenizer
        id_format = self.id_type.char
        marks_word_ends = getattr(tokenizer.model, "end_of_word_suffix", None)
        if (
            not marks_word_ends
            or tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
        ):
            return None
        words = _WordCache(tokenizer, id_format)
        by_words = b"".join(words[word] for word in _PROBE_TEXT.split())
        return (
            words
            if by_words == _encode_whole(tokenizer, _PROBE_TEXT, id_format)
            else None
        )


class _WordCache(dict):
    """Packed ids by word. A new word of plain letters goes straight to the merge rules."""

    def __init__(self, tokenizer: Tokenizer, id_format: str) -> None:
        self._tokenizer = tokenizer
        self._id_format = id_format
        self._merge = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normal)[0][0]
            for letter in _PLAIN_LETTERS
            if (normal := tokenizer.normalizer.normalize_str(letter))
        }

    def __missing__(self, word: bytes) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not plain:
            ids = _encode_whole(self._tokenizer, word, self._id_format)
        elif plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        else:
            tokens = self._merge(plain[1].translate(self._spelling))
            ids = pack(
                f"{len(tokens)}{self._id_format}", *[token.id for token in tokens]
            )
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _encode_whole(tokenizer: Tokenizer, text: bytes, id_format: str) -> bytes:
    ids = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    return pack(f"{len(ids)}{id_format}", *ids)
