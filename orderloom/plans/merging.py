"""Key-based merges into stored tables that rewrite only the affected partitions.

A merge runs in two passes. The first scans the key and a few other columns to find which incoming
keys exist and in which partitions. The second rewrites those partitions, joining them to the
matched keys only. These are far fewer than the incoming keys, so Spark can usually avoid shuffling
the target rows by key. Each public function returns the names of the rewritten partitions.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit

from orderloom.operators.skew import (
    HOT_GROUP_ROWS,
    detect_hot_keys,
    lookup,
    repeat_rows,
    top_n_per_group,
)
from orderloom.operators.upsert import require_unique, upsert
from orderloom.scratch import cached
from orderloom.sources.table import Table

# The largest per-key row limit that Spark applies before the shuffle; see ``top_n_per_group``.
_MAX_ROWS_PER_KEY = 1_000


class Matches(NamedTuple):
    """The target ``rows`` matching a set of keys, with per-key row ``counts`` (column ``copies``).

    ``places`` holds the columns scanned in the first pass, with each combination of values present
    at least once. Unlike ``rows``, it needs no additional table scan.
    """

    rows: DataFrame
    places: DataFrame
    counts: DataFrame
    most_copies: int


class _SearchResult(NamedTuple):
    """Result of the key scan. ``affected`` maps each partition to its largest per-key row count."""

    places: DataFrame
    counts: DataFrame
    affected: dict[str, int]


def merge_into(
    table: Table,
    updates: DataFrame,
    key: str,
    *,
    newer_by: Sequence[str] = (),
    check_keys: bool = True,
    before_replacing: Callable[[DataFrame], None] | None = None,
    noting: Sequence[str] = (),
) -> list[str]:
    """Upsert ``updates`` into a table; see :func:`orderloom.operators.upsert.upsert`.

    ``before_replacing`` is called with the matched target rows before they are overwritten. If it
    only needs to know which values occur in a few small columns, list those in ``noting``. It then
    receives them from the key scan, which avoids reading the table again.
    """
    updates = updates.select(table.schema.names)
    if check_keys:
        updates = require_unique(updates, key)

    def build_replacements(matches: Matches | None) -> DataFrame:
        if matches is None:
            return updates
        if before_replacing:
            before_replacing(matches.places.select(*noting) if noting else matches.rows)
        if newer_by:
            return upsert(
                matches.rows, updates, key, newer_by=newer_by, check_keys=False
            )
        if matches.most_copies == 1:
            return updates
        duplicate_counts = matches.counts.filter("copies > 1").selectExpr(
            key, "copies - 1 AS _surplus"
        )
        duplicates = repeat_rows(
            lookup(updates, duplicate_counts, [key], skewed=False), "_surplus", "_copy"
        )
        return updates.union(duplicates.drop("_surplus", "_copy"))

    return rewrite_keys(table, updates, key, build_replacements, noting=noting)


def replace_keys(
    table: Table,
    incoming: DataFrame,
    key: str,
    replacements: DataFrame | None = None,
    *,
    within: Iterable[object] | None = None,
) -> list[str]:
    """Replace all target rows whose key appears in ``incoming`` with ``replacements``.

    ``replacements`` defaults to ``incoming``. Incoming keys with no replacement are deleted. Key
    matching is null-safe.
    """
    new_rows = incoming if replacements is None else replacements
    return rewrite_keys(
        table, incoming, key, lambda _: new_rows, match_nulls=True, within=within
    )


def rewrite_keys(
    table: Table,
    incoming: DataFrame,
    key: str,
    build_replacements: Callable[[Matches | None], DataFrame],
    *,
    match_nulls: bool = False,
    within: Iterable[object] | None = None,
    noting: Sequence[str] = (),
) -> list[str]:
    """Replace target rows whose key is in ``incoming`` with the output of ``build_replacements``.

    ``build_replacements`` receives ``None`` if no keys match. The rows it returns must belong to
    the partitions of ``incoming`` or of the matched rows. If ``incoming`` is empty, nothing is
    written. If the keys determine which partitions their old and new rows can be in, pass those as
    ``within`` to prune the scan. The key scan reads the key, partition and ``noting`` columns.
    """
    table.recover()
    if not table.partitions():
        table.replace_partitions(build_replacements(None))
        return table.partitions()

    partition = table.partition_name().alias("partition")
    target = table.read(within).select(
        *dict.fromkeys([key, *table.partition_by, *noting])
    )
    with (
        cached(incoming),
        _find_matches(target, incoming, key, partition, match_nulls) as result,
        _expand_hot_key_matches(result, target, key, partition) as (
            locations,
            counts,
            affected,
        ),
    ):
        if affected:
            rows, matches = table.read(affected), None
            if max_copies := max(affected.values()):
                rows, matched = _split_by_keys(
                    rows, counts, key, max_copies, match_nulls
                )
                matches = Matches(matched, locations, counts, max_copies)
            table.rewrite(
                rows.union(build_replacements(matches).select(rows.columns)), affected
            )
    return sorted(affected)


@contextmanager
def _find_matches(
    target: DataFrame,
    incoming: DataFrame,
    key: str,
    partition: Column,
    match_nulls: bool,
) -> Iterator[_SearchResult]:
    """Find the target rows that match the incoming keys.

    Each key is capped at ``_MAX_ROWS_PER_KEY`` rows to prevent skew in the shuffle.
    :func:`_expand_hot_key_matches` accounts for the remaining rows of keys that reach the cap.
    """
    capped = top_n_per_group(target, [key], [key], _MAX_ROWS_PER_KEY, "_copy")
    keys = incoming.select(key)
    matched = lookup(capped, keys, [key], "semi", match_nulls=match_nulls, skewed=False)
    rows_per_key = count("*").over(Window.partitionBy(key))
    with cached(matched.withColumn("copies", rows_per_key)) as locations:
        partition_counts = locations.select(partition, "copies").union(
            incoming.select(partition, lit(0))
        )
        counts = locations.filter("_copy = 1").select(key, "copies")
        yield _SearchResult(
            locations.select(target.columns),
            counts,
            _max_copies_by_partition(partition_counts),
        )


@contextmanager
def _expand_hot_key_matches(
    result: _SearchResult, target: DataFrame, key: str, partition: Column
) -> Iterator[_SearchResult]:
    """Extend a key scan with the full counts and locations of any keys that reached the row cap."""
    if _MAX_ROWS_PER_KEY not in result.affected.values():
        yield result
        return
    is_capped = col("copies") == _MAX_ROWS_PER_KEY
    with cached(result.counts.filter(is_capped).select(key)) as hot_keys:
        # Materialize the cache so Spark knows its size, can broadcast it and can filter the scan.
        hot_keys.count()
        grouped = target.groupBy(target.columns).count()
        locations = lookup(grouped, hot_keys, [key], "semi", match_nulls=True)
        counts = locations.groupBy(key).agg(
            F.sum("count").alias("copies"), collect_set(partition).alias("partitions")
        )
        with cached(locations), cached(counts):
            partition_counts = counts.select(
                explode("partitions").alias("partition"), "copies"
            )
            yield _SearchResult(
                result.places.union(locations.drop("count")),
                result.counts.filter(~is_capped).union(counts.drop("partitions")),
                result.affected | _max_copies_by_partition(partition_counts),
            )


def _max_copies_by_partition(partition_counts: DataFrame) -> dict[str, int]:
    return dict(partition_counts.groupBy("partition").max("copies").collect())


def _split_by_keys(
    target: DataFrame, counts: DataFrame, key: str, max_copies: int, match_nulls: bool
) -> tuple[DataFrame, DataFrame]:
    is_hot_key = (
        detect_hot_keys(target, [key]) if max_copies >= HOT_GROUP_ROWS else None
    )
    unmatched, matched = (
        lookup(
            target,
            counts.select(key),
            [key],
            how,
            match_nulls=match_nulls,
            hot=is_hot_key,
        )
        for how in ("anti", "semi")
    )
    return unmatched, matched
