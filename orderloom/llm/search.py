"""Exact top-k search by integer inner product, using term-at-a-time scoring."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from orderloom.llm.frames import project
from orderloom.operators.skew import top_n_per_group
from orderloom.scratch import cut_lineage

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
# Maximum scores accumulated per batch, sized to fit in the CPU cache.
_MAX_ACCUMULATORS = 2**18
_LONG_RANGE = (-(2**63), 2**63 - 1)

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Quantise a dense vector to a sparse map of index to ``floor(scale * x)``, omitting zeros.

    Returns null if the vector is null or has a null or non-finite component.
    """
    values = embedding.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    entries = transform(values, lambda x, i: struct(i.cast("long"), floor(x * scale)))
    return when(
        all_finite, map_filter(map_from_entries(entries), lambda _, weight: weight != 0)
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_postings: int = 2**19,
) -> DataFrame:
    """Return the top ``k`` rows of ``corpus`` per query as ``query_id, rank, vec_id, score``.

    A vector is a map from integer term to integer weight. Both inputs are hash-partitioned into
    blocks of about ``block_postings`` entries. Each task scores one query block against one corpus
    block and keeps ``k`` hits per query; these are then merged. Ties go to the smaller id.

    A query never matches rows with its own id. Rows with a null id or vector are dropped, a null
    weight counts as zero, and an empty vector scores zero. Duplicate corpus rows are separate hits;
    queries are deduplicated by id, keeping the greatest vector. Scores are clamped to the range of
    a long. Other columns are ignored, and the result is empty if either input is empty.
    """
    query_df = (
        _select_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.max("terms").alias("terms"))
    )
    # Cap duplicates at k copies: no query can return more, and they all hash to the same block.
    corpus_df = (
        _select_vectors(corpus, id_column, vector_column)
        .groupBy("id", "terms")
        .count()
        .select(
            "terms", expr(f"explode(array_repeat(id, int(least(count, {k})))) AS id")
        )
    )
    query_df, query_blocks = _assign_blocks(query_df, "query_block", block_postings)
    corpus_df, corpus_blocks = _assign_blocks(corpus_df, "corpus_block", block_postings)

    block_keys = ("query_block", "corpus_block")
    hits_df = (
        query_df.withColumn("corpus_block", explode(corpus_blocks))
        .groupBy(*block_keys)
        .cogroup(
            corpus_df.withColumn("query_block", explode(query_blocks)).groupBy(
                *block_keys
            )
        )
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    ranked_df = top_n_per_group(
        hits_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _select_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    entries = map_entries(vector_column).cast("array<struct<term: long, weight: long>>")
    terms = F.filter(entries, lambda entry: entry["weight"] != 0)
    return project(df, id=col(id_column).cast("long"), terms=terms).dropna()


def _assign_blocks(
    vectors_df: DataFrame, block_column: str, block_postings: int
) -> tuple[DataFrame, Column]:
    """Return the vectors with a block id in ``block_column``, and an array of all block ids."""
    materialised_df = cut_lineage(vectors_df)
    n_postings = materialised_df.agg(F.sum(size("terms") + 1)).first()[0] or 1
    n_blocks = math.ceil(n_postings / block_postings)
    block_id = pmod(F.hash("id", "terms"), lit(n_blocks))
    return materialised_df.withColumn(block_column, block_id), sequence(
        lit(0), lit(n_blocks - 1)
    )


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(corpus):
        return _HITS_SCHEMA.empty_table()
    corpus = corpus.sort_by("id")
    ids = corpus["id"].to_numpy()
    dtype = _choose_score_dtype(queries, corpus)
    postings = {
        term: _densify_if_long(rows, weights, len(ids))
        for term, (rows, weights) in _build_inverted_index(corpus, dtype).items()
    }

    hits = []
    batch_size = max(1, _MAX_ACCUMULATORS // len(ids))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        scores = _accumulate_scores(
            _build_inverted_index(batch, dtype),
            postings,
            np.zeros((len(batch), len(ids)), dtype),
        )
        for query_id, query_scores in zip(batch["id"].to_pylist(), scores, strict=True):
            top_k = _select(query_scores, ids != query_id, k)
            hits.append(
                (
                    np.full(len(top_k), query_id),
                    ids[top_k],
                    query_scores[top_k].astype(np.int64),
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits, strict=True)],
        schema=_HITS_SCHEMA,
    )


def _choose_score_dtype(*tables: pa.Table) -> type:
    """Return the narrowest safe dtype; partial sums are bounded by the product of the norms."""
    bound = 2.0
    for table in tables:
        rows, _, weights = _entries(table)
        bound *= math.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=1))
    safe_dtypes = (
        dtype for dtype in (np.int16, np.int32, np.int64) if bound < np.iinfo(dtype).max
    )
    return next(safe_dtypes, object)


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    term_lists = vectors["terms"].combine_chunks()
    rows = np.repeat(
        np.arange(len(term_lists)), pc.list_value_length(term_lists).to_numpy()
    )
    terms, weights = term_lists.flatten().flatten()
    return rows, terms.to_numpy(), weights.to_numpy()


def _build_inverted_index(vectors: pa.Table, dtype: type) -> Postings:
    """Map each term to its posting list of row indices and weights."""
    rows, terms, weights = _entries(vectors)
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    term_groups = zip(unique_terms.tolist(), np.split(order, starts)[1:], strict=True)
    return {
        term: (rows[indices], weights[indices].astype(dtype))
        for term, indices in term_groups
    }


def _densify_if_long(rows: np.ndarray, weights: np.ndarray, n_rows: int) -> tuple:
    """Convert a long posting list to a dense array, since dense addition is much faster."""
    if 16 * len(rows) < n_rows:
        return rows, weights
    dense_weights = np.zeros(n_rows, weights.dtype)
    dense_weights[rows] = weights
    return None, dense_weights


def _accumulate_scores(
    query_postings: Postings, corpus_postings: Postings, scores: np.ndarray
) -> np.ndarray:
    for term in query_postings.keys() & corpus_postings.keys():
        (query_rows, query_weights), (rows, weights) = (
            query_postings[term],
            corpus_postings[term],
        )
        scores[query_rows if rows is None else np.ix_(query_rows, rows)] += (
            query_weights[:, None] * weights
        )
    return scores.clip(*_LONG_RANGE) if scores.dtype == object else scores


def _select(scores: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores where ``mask`` is true; the lower index wins ties."""
    indices = np.flatnonzero(mask)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
