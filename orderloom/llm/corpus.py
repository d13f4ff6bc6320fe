"""Table schemas and readers for an exported corpus, and the train/holdout split of its labels."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

COLUMNS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
    "labels": {"doc_id": "long", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` (all by default) from ``<name>.parquet``, cast to their declared types."""
    column_types = COLUMNS[name]
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.select(
        *(col(column).cast(column_types[column]) for column in columns or column_types)
    )


def held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout set used to evaluate the classifiers."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Load ``doc_id`` and one label column, excluding the holdout set."""
    return read_table(spark, data_dir, "labels", "doc_id", label).filter(~held_out())


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Return the end-of-word BPE tokenizer's path in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
