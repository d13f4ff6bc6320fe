import os
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.bpe import decode_ids, encode_shared_chunks, encode_texts
from orderloom.llm.chunks import EncodedChunk, find_chunk_spans, stitch_chunks
from orderloom.llm.codec import Codec
from orderloom.llm.corpus import word_tokenizer
from orderloom.llm.queries import token_digests
from tests.comparison import collect_sorted_rows
from tests.llm.builders import (
    create_df,
    generate_text,
    stored_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *"  \n\t\x0b\x1c\x85 '.,!éΣİßÉ7😀",
    "the",
    "'ll",
    "<|endof",
    "text|>",
    "word ",
]
PARTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), min_size=1).map(
    "".join
)


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def load(path: str) -> tuple[Tokenizer, Codec]:
    return Tokenizer.from_file(path), Codec(Path(path).read_text(encoding="utf-8"))


def test_token_digests_match_reference_tokenizer(spark, corpus):
    tokenizer, _ = load(word_tokenizer())
    expected = Counter()
    for doc_id, text in stored_rows(corpus, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = sha256(np.array(ids, "<u4")).hexdigest(), sha256(decoded).hexdigest()
        expected[doc_id, len(ids), *digests] += 1
    assert Counter(collect_sorted_rows(token_digests(spark, corpus))) == expected


@pytest.mark.parametrize("path", [word_tokenizer, byte_tokenizer])
@settings(max_examples=400, deadline=None)
@given(parts=st.lists(PARTS.filter(len), max_size=12), step=st.integers(1, 2))
def test_stitched_chunks_match_full_encoding_for_any_boundaries(path, parts, step):
    tokenizer, codec = load(path())
    text = "".join(parts).encode()
    spans = pairwise(accumulate((len(part.encode()) for part in parts), initial=0))
    encoded_chunks = [
        EncodedChunk(start, end, codec.encode(text[start:end])) for start, end in spans
    ][::step]
    ids = np.frombuffer(
        stitch_chunks(text, encoded_chunks, codec), codec.id_type
    ).tolist()
    assert ids == tokenizer.encode(text.decode(), add_special_tokens=False).ids


def test_shared_passage_is_encoded_once_regardless_of_offset(spark):
    passage = generate_text(0, 2000)
    texts = [
        (generate_text(n, 10 * n) + " " + passage + " " + generate_text(-n, 5),)
        for n in range(1, 9)
    ]
    num_shared_chunks = encode_shared_chunks(
        create_df(spark, "text string", texts), word_tokenizer()
    ).count()
    assert abs(num_shared_chunks - len(find_chunk_spans(passage.encode(), 512))) <= 3


def test_byte_level_tokenizer_round_trips_text(spark):
    texts = [
        (n, f"{'é' * n}  {generate_text(0, 200)}\n\n 😀{generate_text(n, 9)} ")
        for n in range(6)
    ]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id long, text string", [*texts, (9, None)])
    )
    encoded_df = encode_texts(docs_df, byte_tokenizer(), chunk_bytes=32)
    decoded = collect_sorted_rows(
        decode_ids(encoded_df, byte_tokenizer()), "doc_id", "decoded", "doc"
    )
    assert decoded == [(*row, "theirs") for row in [*texts, (9, "")]]
