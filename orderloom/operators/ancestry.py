"""Resolve the ancestry of table snapshots from their parent links."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from orderloom.operators.skew import lookup
from orderloom.scratch import cut_lineage


def snapshot_ancestry(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's root, depth and membership in its table's current lineage.

    The current lineage is the latest snapshot and its ancestors. A parent link is valid only if it
    points to an earlier snapshot of the same table. Pointer jumping doubles the distance covered
    per iteration, so a million snapshots take twenty iterations and no table's history is
    collected into one task. A table leaves the loop once that distance covers its history.
    """
    pending = cut_lineage(_build_parent_links(snapshots))
    max_versions = pending.agg(F.max("versions")).first()[0] or 0

    resolved, jump_distance = [], 1
    while jump_distance < max_versions:
        is_resolved = col("versions") <= jump_distance
        resolved.append(pending.filter(is_resolved))
        pending = cut_lineage(_jump_pointers(pending.filter(~is_resolved)))
        jump_distance *= 2

    return reduce(DataFrame.unionByName, resolved, pending).select(
        "snapshot_id",
        "table_name",
        col("ancestor_id").alias("root_id"),
        "depth",
        "in_current_lineage",
    )


def _build_parent_links(snapshots: DataFrame) -> DataFrame:
    """Link snapshots to their parents and roots to themselves, and flag each table's latest."""
    commit_order = struct("committed_at", "snapshot_id")
    parents = snapshots.select(
        "table_name",
        col("snapshot_id").alias("parent_id"),
        commit_order.alias("parent_position"),
    )
    table_stats = snapshots.groupBy("table_name").agg(
        F.max(commit_order).alias("newest"), count("*").alias("versions")
    )
    with_parents = lookup(snapshots, parents, ["table_name", "parent_id"], "left")
    has_parent = (col("parent_position") < commit_order).eqNullSafe(True)
    return lookup(with_parents, table_stats, ["table_name"]).select(
        "snapshot_id",
        "table_name",
        "versions",
        when(has_parent, col("parent_id"))
        .otherwise(col("snapshot_id"))
        .alias("ancestor_id"),
        has_parent.cast("long").alias("depth"),
        (commit_order == col("newest")).alias("in_current_lineage"),
    )


def _jump_pointers(links: DataFrame) -> DataFrame:
    """Propagate the lineage flag along each link, then advance it to the ancestor's ancestor."""
    next_links = links.selectExpr(
        "snapshot_id AS ancestor_id",
        "ancestor_id AS onward_id",
        "depth AS onward_depth",
    )
    lineage_ancestors = (
        links.filter("in_current_lineage")
        .selectExpr("ancestor_id AS snapshot_id", "true AS reached")
        .distinct()
    )
    return (
        lookup(links, next_links, ["ancestor_id"])
        .join(lineage_ancestors, "snapshot_id", "left")
        .selectExpr(
            "snapshot_id",
            "table_name",
            "versions",
            "onward_id AS ancestor_id",
            "depth + onward_depth AS depth",
            "in_current_lineage OR reached IS NOT NULL AS in_current_lineage",
        )
    )
