"""Range-partition groups into shards, minimising the largest, using only DataFrame functions.

A distributed running total gives each group a start and end offset. A binary search then finds the
minimum shard capacity at which greedy packing fits all groups. The search needs only the group
boundaries near its split points, and loads those lazily in pages.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sort_array,
    when,
)

from orderloom.llm.frames import pack_rows, unpack_rows
from orderloom.operators.skew import running_total
from orderloom.scratch import cut_lineage, temporary_tables

T = TypeVar("T")


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    size: str,
    group: str,
    order: str,
    page_groups: int = 512,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the zero-based row number within that shard.

    Rows with equal ``group`` stay together, and shards follow the sort order of the groups; use a
    hash for a random order. The split minimises the largest per-shard sum of ``size``. Within that
    capacity, shards are balanced as evenly as their groups allow. Slots are ordered by ``group``,
    then ``order``. Entire rows are shuffled, so pass few columns and join wide ones back later.

    Null groups form one group that sorts first, and a null ``order`` also sorts first. A size that
    is null or below 1 counts as 1. Duplicate and tied rows get consecutive slots. Trailing shards
    stay empty if there are too few groups. Existing ``shard`` and ``slot`` columns are replaced,
    and an empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    # Materialised row ids break ties, so even identical rows can be split across slices.
    sized_df = cut_lineage(
        pack_rows(
            df,
            size=greatest(col(size).cast("long"), lit(1)),
            group=col(group),
            order=col(order),
            row=monotonically_increasing_id(),
        )
    )
    with temporary_tables(df.sparkSession) as materialise:
        groups_df = sized_df.groupBy("group").agg(F.sum("size").alias("size"))
        spans_df = running_total(groups_df, [], ["group"], col("size"), "end")
        spans_df = materialise(spans_df.withColumn("start", col("end") - col("size")))
        splits = _find_minimax_splits(spans_df, n_shards, page_groups)
        shard_starts = (
            spans_df.filter(col("start").isin(splits))
            .select("start", "group")
            .collect()
        )

    sharded_df = sized_df.withColumn(
        "shard",
        _build_shard_lookup([key for start, key in sorted(shard_starts) if start]),
    )
    numbered_df = running_total(
        sharded_df, ["shard"], ["group", "order", "row"], lit(1), "slot"
    )
    return unpack_rows(numbered_df.withColumn("slot", col("slot") - 1), "shard", "slot")


class _PagedBoundaries:
    """Group boundary offsets, loaded lazily in fixed-width pages.

    Every offset in an unloaded page is assumed to be a boundary. This is optimistic, so a capacity
    that is still infeasible can be ruled out without loading any pages.
    """

    def __init__(self, spans_df: DataFrame, page_groups: int) -> None:
        # Base the page width on the median group size, because one outlier can skew the mean.
        total, median_size = spans_df.agg(
            F.max("end"), percentile_approx("size", 0.5, 100)
        ).first()
        self.total = total or 0
        self._spans = spans_df
        self._width = page_groups * (median_size or 1)
        self._pages: dict[int, list[int]] = {}
        self._guessed: set[int] = set()

    def at_or_before(self, offset: int) -> int:
        boundaries = self._near(offset)
        return boundaries[max(bisect_right(boundaries, offset) - 1, 0)]

    def at_or_after(self, offset: int) -> int:
        boundaries = self._near(offset)
        return boundaries[min(bisect_left(boundaries, offset), len(boundaries) - 1)]

    def forget_guesses(self) -> None:
        self._guessed.clear()

    def settle(self, compute: Callable[[], T]) -> T:
        """Rerun ``compute`` until it has no page misses, loading each run's misses in one job."""
        while True:
            self.forget_guesses()
            result = compute()
            if not self._guessed:
                return result
            self._read(sorted(self._guessed))

    def _near(self, offset: int) -> list[int]:
        if not 0 < offset < self.total:
            return [0, self.total]
        page = offset // self._width
        if page not in self._pages:
            self._guessed.add(page)
        return self._pages.get(page, [offset])

    def _read(self, pages: list[int]) -> None:
        first_page, last_page = (
            expr(f"`{column}` div {self._width}") for column in ("start", "end")
        )
        overlapping_pages = F.filter(
            lit(pages), lambda page: page.between(first_page, last_page)
        )
        boundaries_df = (
            self._spans.filter(first_page.isin(pages) | (first_page < last_page))
            .select(explode(overlapping_pages).alias("page"), "start", "end")
            .groupBy("page")
            .agg(array_prepend(sort_array(collect_list("end")), F.min("start")))
        )
        self._pages.update(boundaries_df.collect())


def _find_minimax_splits(
    spans_df: DataFrame, n_shards: int, page_groups: int
) -> list[int]:
    """Return the start offset of each shard."""
    boundaries = _PagedBoundaries(spans_df, page_groups)
    # Safe to collect: fewer than ``n_shards`` groups can exceed the mean shard size.
    oversized_df = spans_df.filter(col("size") > boundaries.total / n_shards).select(
        "start", "size"
    )
    oversized_groups = dict(oversized_df.collect())
    lower_bound = max(oversized_groups.values(), default=0)
    capacity = boundaries.settle(
        lambda: _find_min_capacity(boundaries, n_shards, lower_bound)
    )
    return boundaries.settle(
        lambda: _find_balanced_splits(boundaries, n_shards, capacity, oversized_groups)
    )


def _find_min_capacity(
    boundaries: _PagedBoundaries, n_shards: int, lower_bound: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        boundaries.forget_guesses()
        offset = 0
        for _ in range(n_shards):
            offset = boundaries.at_or_before(offset + capacity)
        return offset == boundaries.total

    capacity = bisect_left(
        range(boundaries.total + 1), True, lo=lower_bound, key=is_feasible
    )
    # Rerun to record only the page misses needed to verify the final capacity.
    is_feasible(capacity)
    return capacity


def _find_balanced_splits(
    boundaries: _PagedBoundaries,
    n_shards: int,
    capacity: int,
    oversized_groups: dict[int, int],
) -> list[int]:
    """Split as evenly as ``capacity`` allows; greedy splits would underfill the last shards."""
    # min_starts[n] is the lowest offset from which the last n shards can hold all remaining groups.
    min_starts = [boundaries.total]
    for _ in range(n_shards - 1):
        min_starts.append(boundaries.at_or_after(min_starts[-1] - capacity))

    splits = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        start = splits[-1]
        target = start + _target_shard_size(
            start, boundaries.total, n_remaining + 1, oversized_groups
        )
        before = boundaries.at_or_before(target)
        after = boundaries.at_or_after(target)
        nearest = before if target - before <= after - target else after
        candidate = max(
            nearest, min_starts[n_remaining], boundaries.at_or_after(start + 1)
        )
        splits.append(min(candidate, boundaries.at_or_before(start + capacity)))
    return splits


def _target_shard_size(
    start: int, total: int, n_shards: int, oversized_groups: dict[int, int]
) -> int:
    """Return an even shard size up to the next oversized group, reserving a shard per such group."""
    upcoming = {
        offset: size for offset, size in oversized_groups.items() if offset >= start
    }
    segment_size = min(upcoming, default=total) - start
    regular_total = max(total - start - sum(upcoming.values()), 1)
    return segment_size // max(
        round((n_shards - len(upcoming)) * segment_size / regular_total), 1
    )


def _build_shard_lookup(split_keys: Sequence, first_shard: int = 0) -> Column:
    """Build a binary search expression over the start keys of the shards after ``first_shard``."""
    if not split_keys:
        return lit(first_shard)
    middle = len(split_keys) // 2
    right = _build_shard_lookup(split_keys[middle + 1 :], first_shard + middle + 1)
    left = _build_shard_lookup(split_keys[:middle], first_shard)
    return when(col("group") >= lit(split_keys[middle]), right).otherwise(left)
