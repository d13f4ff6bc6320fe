"""Queries that run each corpus operator with production settings on a directory's full tables."""

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    equal_null,
    length,
    lit,
    md5,
    sha2,
    size,
    substring_index,
    unhex,
    when,
)

from orderloom.llm.bpe import decode_ids, encode_texts
from orderloom.llm.corpus import (
    held_out,
    read_table,
    load_training_labels,
    word_tokenizer,
)
from orderloom.llm.frames import project, to_utf8_bytes
from orderloom.llm.line_dedup import drop_boilerplate_lines
from orderloom.llm.mixing import cyclic_weights, plan_mix
from orderloom.llm.near_dedup import near_duplicate_components
from orderloom.llm.quality_classifier import fit_quality_model
from orderloom.llm.quality_rules import apply_quality_rules
from orderloom.llm.search import quantise_embedding, top_k_search
from orderloom.llm.sharding import assign_shards
from orderloom.llm.signatures import SimilarityConfig
from orderloom.llm.text_statistics import with_text_statistics, word_count
from orderloom.llm.toxicity import fit_toxicity_model
from orderloom.llm.warc import read_warc, write_warc
from orderloom.scratch import cut_lineage, scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 40
# Per-document storage overhead in a shard: an id and a length.
ROW_OVERHEAD_BYTES = 16


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_embedding(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and rule results for its language and source."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang", "source")
    results = apply_quality_rules(with_text_statistics(docs).drop("text"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    violations = array_join("broken_rules", ",").alias("broken_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", violations)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenise_documents(
        read_table(spark, sf_dir, "documents", "doc_id", "text")
    ).drop("token_ids")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's record metadata."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), warc_dir)

    fields = col("warc_fields")
    is_response = col("record_type") == "response"
    # Revisit records have no payload; their headers carry the original's length and digest.
    header_length = col("http_fields")["content-length"].cast("long")
    header_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return project(
        read_warc(spark, warc_dir),
        page_id=fields["page-id"].cast("long"),
        payload_bytes=when(is_response, length("payload")).otherwise(header_length),
        payload_digest=when(is_response, sha2("payload", 256)).otherwise(header_digest),
        record_type=col("record_type"),
        refers_to=fields["refers-to-page-id"].cast("long"),
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are repeated across many documents from the same source."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "source", "text")
    return drop_boilerplate_lines(docs)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, fitting on the training split."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    text_stats = cut_lineage(with_text_statistics(docs).drop("text"))
    model = fit_quality_model(
        text_stats, load_training_labels(spark, sf_dir, "quality")
    )
    return _select_predictions(model.score(text_stats), QUALITY_THRESHOLD)


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    docs = project(
        read_table(spark, sf_dir, "documents", "doc_id", "text"),
        doc_id=col("doc_id"),
        size=length(to_utf8_bytes("text")).cast("long") + ROW_OVERHEAD_BYTES,
        text_crc32=crc32(to_utf8_bytes("text")),
        digest=unhex(md5(to_utf8_bytes("text"))),
    )
    assignments = assign_shards(
        docs, SHARDS, size="size", group="digest", order="doc_id"
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles and flag the ones to keep."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    components = near_duplicate_components(
        docs, SimilarityConfig(shingle_words=4, percent=80)
    )
    return components.withColumn("kept", equal_null("doc_id", "component_id"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count when sources are mixed to their target weights."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "source", "text")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(doc_sizes, cyclic_weights(docs, SOURCE_WEIGHTS), col("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, fitting on the training split."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    model = fit_toxicity_model(docs, load_training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(model.score(docs), TOXICITY_THRESHOLD)


def tokenise_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode texts as ``token_ids`` and add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        spans = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [sha256(ids[start:end]).hexdigest() for start, end in spans], pa.string()
        )

    tokenizer = word_tokenizer(tokenizer_dir)
    summary_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": hash_token_ids("token_ids"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        decode_ids(encode_texts(docs, tokenizer), tokenizer)
        .withColumns(summary_cols)
        .drop("decoded")
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
