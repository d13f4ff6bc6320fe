"""Byte-pair encoding that encodes each chunk shared between documents only once."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from orderloom.llm.chunks import EncodedChunk, find_chunk_spans, stitch_chunks
from orderloom.llm.codec import Codec
from orderloom.llm.frames import (
    map_texts,
    pack_rows,
    unpack_rows,
    use_small_batches,
    to_utf8_bytes,
)
from orderloom.operators.skew import lookup
from orderloom.scratch import cut_lineage, temporary_tables


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 512,
) -> DataFrame:
    """Replace ``text_column`` with ``token_ids``, exactly matching the ``tokenizers`` library.

    A rolling hash splits texts into chunks of about ``chunk_bytes``. Chunks that occur more than
    once in the corpus are encoded once and joined back to their documents. The remaining text and
    the chunk boundaries are encoded per document. No special tokens or truncation are applied.

    Null and empty texts produce no tokens. All rows are returned, including duplicates; the id only
    distributes copies across tasks and may be null. An existing ``token_ids`` column is
    overwritten, and empty input gives empty output.
    """
    doc_key = xxhash64(id_column, text_column)
    with temporary_tables(docs.sparkSession) as materialise:
        shared_chunks = materialise(
            encode_shared_chunks(docs, tokenizer_file, text_column, chunk_bytes)
        )
        chunk_spans = docs.select(
            doc_key.alias("doc"),
            inline(_locate_chunks(to_utf8_bytes(text_column), chunk_bytes)),
        )
        chunks_by_doc = cut_lineage(
            lookup(chunk_spans, shared_chunks, ["digest"])
            .groupBy("doc")
            .agg(collect_set(struct("start", "end", "digest", "ids")).alias("chunks"))
        )

    # This join shuffles the whole corpus; zstd makes it a third smaller than Spark's codec does.
    packed_docs = pack_rows(
        docs,
        doc=doc_key,
        body=map_texts(to_utf8_bytes(text_column), "binary", _compress),
    )
    packed_docs = packed_docs.withColumn(
        "packed", col("packed").dropFields(text_column)
    ).join(chunks_by_doc, "doc", "left")
    token_ids = _stitch_token_ids(
        col("body"), sort_array("chunks"), _load_codec(tokenizer_file)
    )
    return unpack_rows(packed_docs.withColumn("token_ids", token_ids), "token_ids")


def decode_ids(
    df: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the text for the token ids, including special tokens.

    The ids must be in the tokenizer's vocabulary. A null or empty list decodes to an empty string.
    """
    use_small_batches(df.sparkSession)
    codec = _load_codec(tokenizer_file)

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn(
        "decoded", decode_batch(coalesce(ids_column, array().cast("array<int>")))
    )


def encode_shared_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    chunk_bytes: int = 512,
) -> DataFrame:
    """Return the 128-bit ``digest`` and packed ``ids`` of each chunk that occurs more than once."""
    codec = _load_codec(tokenizer_file)

    def split_texts(texts: list[bytes]) -> list:
        return [
            [text[start:end] for start, end in find_chunk_spans(text, chunk_bytes)]
            for text in texts
        ]

    def encode_chunks(chunks: list[bytes]) -> list:
        return [(xxh3_128_digest(chunk), codec.encode(chunk)) for chunk in chunks]

    chunks = docs.select(
        explode(
            map_texts(to_utf8_bytes(text_column), "array<binary>", split_texts)
        ).alias("chunk")
    )
    shared_chunks = chunks.groupBy("chunk").count().filter("count > 1")
    encoded = map_texts(col("chunk"), "digest binary, ids binary", encode_chunks)
    return shared_chunks.select(encoded.alias("encoded")).select("encoded.*")


def _load_codec(tokenizer_file: str) -> Codec:
    return Codec(Path(tokenizer_file).read_text(encoding="utf-8"))


def _locate_chunks(texts: Column, chunk_bytes: int) -> Column:
    def hash_chunks(text: bytes) -> list:
        spans = find_chunk_spans(text, chunk_bytes)
        return [(start, end, xxh3_128_digest(text[start:end])) for start, end in spans]

    return_type = "array<struct<start: int, end: int, digest: binary>>"
    return map_texts(
        texts, return_type, lambda batch: [hash_chunks(text) for text in batch]
    )


def _compress(texts: list[bytes]) -> list[bytes]:
    return list(map(zstandard.ZstdCompressor(level=1).compress, texts))


def _stitch_token_ids(compressed_texts: Column, chunks: Column, codec: Codec) -> Column:
    def encode_document(text: bytes, candidate_chunks: list[dict] | None) -> bytes:
        # The 64-bit document key can collide, so verify each chunk against its digest.
        verified_chunks = [
            EncodedChunk(chunk["start"], chunk["end"], chunk["ids"])
            for chunk in candidate_chunks or ()
            if xxh3_128_digest(text[chunk["start"] : chunk["end"]]) == chunk["digest"]
        ]
        return stitch_chunks(text, verified_chunks, codec)

    @arrow_udf("array<int>")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        decompress = zstandard.ZstdDecompressor().decompress
        for compressed, candidates in batches:
            texts = map(decompress, compressed.to_pylist())
            packed_ids = list(map(encode_document, texts, candidates.to_pylist()))
            offsets = np.cumsum([0, *map(len, packed_ids)]) // codec.id_type.itemsize
            ids = np.frombuffer(b"".join(packed_ids), codec.id_type)
            yield pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.astype(np.int32)
            )

    return encode_batches(compressed_texts, chunks)
