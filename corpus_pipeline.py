"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet in the shared
folder and read back as the next stage's ``docs``, so losing an executor recomputes at most part of
one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from orderloom.llm.corpus import COLUMNS, read_table, load_training_labels
from orderloom.llm.line_dedup import drop_boilerplate_lines
from orderloom.llm.mixing import cyclic_weights, mix_documents
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, tokenise_documents
from orderloom.llm.signatures import SimilarityConfig
from orderloom.llm.text_statistics import word_count
from orderloom.llm.toxicity import fit_toxicity_model
from orderloom.scratch import cut_lineage

# Every stage drops any other input column, and returns empty output for empty input.
DOCUMENT_COLUMNS = list(COLUMNS["documents"])


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Rows are scored on their text only. If none of the documents are labelled, all are kept.
    """
    model = fit_toxicity_model(docs, load_training_labels(spark, sf_dir, "toxic"))
    return (
        model.score(docs)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select(DOCUMENT_COLUMNS)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, and recompute ``n_chars`` for modified documents.

    Every row is kept, even if its text is null or all of its lines are removed.
    """
    n_chars = when(col("n_dropped_lines") > 0, length("text")).otherwise(col("n_chars"))
    return (
        drop_boilerplate_lines(docs)
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of five-word shingles, keeping each cluster's lowest id.

    Texts with no words never match other documents. Exact duplicate rows are reduced to one.
    """
    similarity = SimilarityConfig(shingle_words=5, percent=80)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), similarity)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to three times) each source to its target share of words.

    Copies keep their id. A null source forms its own group, and texts with no words are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS), word_count("text"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of their decoded text.

    A null text produces no tokens.
    """
    return tokenise_documents(docs.select("doc_id", "text", "lang", "source"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, returning one tokenised row per mixed document."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
