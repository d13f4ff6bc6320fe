"""Content-defined chunking of text, and reassembly of the chunks' token ids."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orderloom.llm.codec import Codec

# One random number per byte value, for a gear hash of the last 32 bytes (Xia et al., 2016).
_GEAR_TABLE = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)
# Number of bytes to re-encode on each side of a chunk boundary on the first attempt.
_INITIAL_WINDOW_RADIUS = 12


class EncodedChunk(NamedTuple):
    """Packed token ids for the bytes from ``start`` to ``end``, encoded in isolation."""

    start: int
    end: int
    ids: bytes


def find_chunk_spans(text: bytes, chunk_bytes: int) -> list[tuple[int, int]]:
    """Return spans of about ``chunk_bytes``, split at character boundaries by a rolling hash.

    A boundary depends only on the bytes just before it, so a passage is split the same way in every
    text that contains it. Chunks are at least a quarter of ``chunk_bytes``, unless the whole text
    is shorter.
    """
    byte_values = np.frombuffer(text, np.uint8)
    rolling_hash = _GEAR_TABLE.take(byte_values)
    for shift in (1, 2, 4, 8, 16):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    candidates = np.flatnonzero(rolling_hash < 2**32 // chunk_bytes)

    min_chunk_bytes = max(chunk_bytes // 4, 1)
    boundaries = [0]
    for offset in candidates[byte_values[candidates] & 0xC0 != 0x80].tolist():
        if boundaries[-1] + min_chunk_bytes <= offset <= len(text) - min_chunk_bytes:
            boundaries.append(offset)
    return list(pairwise([*boundaries, len(text)])) if text else []


def stitch_chunks(
    text: bytes, encoded_chunks: Sequence[EncodedChunk], codec: Codec
) -> bytes:
    """Return the packed token ids of a whole text, reusing pre-encoded chunks given in order.

    A boundary may split a word, so the adjacent tokens can be wrong. A window from a space before
    the boundary to one after it is re-encoded, and doubled until both ends match the existing ids.
    """
    chunks = _encode_gaps(text, encoded_chunks, codec)
    id_size = codec.id_type.itemsize
    ids, chunk_index = bytearray(chunks[0].ids), 0
    while (boundary := chunks[chunk_index].end) < len(text):
        radius = _INITIAL_WINDOW_RADIUS
        while True:
            start = max(text.rfind(b" ", 0, max(boundary - radius, 0)), 0)
            end = (
                next_space
                if (next_space := text.find(b" ", boundary + radius)) >= 0
                else len(text)
            )
            while chunks[chunk_index].end < end:
                chunk_index += 1
            chunk = chunks[chunk_index]
            window_ids = codec.encode(text[start:end])
            left_ids = codec.encode(text[start:boundary])
            right_ids = codec.encode(text[chunk.start : end])
            left_matches = (
                ids.endswith(left_ids) and window_ids[:id_size] == left_ids[:id_size]
            )
            right_matches = (
                chunk.ids.startswith(right_ids)
                and window_ids[-id_size:] == right_ids[-id_size:]
            )
            if (left_matches or start == 0) and (right_matches or end == len(text)):
                break
            radius *= 2
        ids[len(ids) - len(left_ids) :] = window_ids + chunk.ids[len(right_ids) :]
    return bytes(ids)


def _encode_gaps(
    text: bytes, encoded_chunks: Sequence[EncodedChunk], codec: Codec
) -> list[EncodedChunk]:
    chunks, offset = [], 0
    for chunk in encoded_chunks:
        if offset < chunk.start:
            chunks.append(
                EncodedChunk(
                    offset, chunk.start, codec.encode(text[offset : chunk.start])
                )
            )
        if offset <= chunk.start:
            chunks.append(chunk)
            offset = chunk.end
    if offset < len(text) or not chunks:
        chunks.append(EncodedChunk(offset, len(text), codec.encode(text[offset:])))
    return chunks
