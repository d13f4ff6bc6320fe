"""Keyed update-or-insert of one DataFrame into another."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    first,
    format_string,
    isnotnull,
    isnull,
    struct,
    when,
)

from orderloom.operators.skew import lookup


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    *,
    newer_by: Sequence[str] = (),
    check_keys: bool = True,
    hot: Column | None = None,
) -> DataFrame:
    """Update the target rows that match on ``key``, and insert the unmatched updates.

    No rows are deleted: duplicates in the target are preserved, and null keys never match. With
    ``newer_by``, an update applies only if it compares greater than the target row on those
    columns. Duplicate update keys fail the job; disable ``check_keys`` to avoid a shuffle when they
    are known to be unique. ``hot`` optionally identifies the target's hot keys; see
    :func:`orderloom.operators.skew.lookup`.
    """
    columns = target.columns
    updates = updates.select(*columns)
    if check_keys:
        updates = require_unique(updates, key)

    update = col("_update")
    should_update = update.isNotNull()
    if newer_by:
        should_update &= struct(
            *(update[name].alias(name) for name in newer_by)
        ) > struct(*newer_by)
    updates_by_key = updates.select(key, struct("*").alias("_update"))
    joined = lookup(target, updates_by_key, [key], "left", hot=hot)
    merged = joined.select(
        when(should_update, update).otherwise(struct(*columns)).alias("_row")
    )
    inserts = updates.join(target.select(key).distinct(), key, "anti")
    return merged.select("_row.*").unionByName(inserts)


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with a lazy assertion that fails on duplicate non-null keys."""
    error_message = format_string(
        f"More than one update for {key} %s", col(key).cast("string")
    )
    validated = (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(first(struct("*")).alias("_row"), count("*").alias("_copies"))
        .filter(assert_true(col("_copies") == 1, error_message).isNull())
    )
    return validated.select("_row.*").unionByName(df.filter(isnull(key)))
