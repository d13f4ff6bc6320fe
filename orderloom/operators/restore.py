"""Summarise each table snapshot and check whether it can still be restored from storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from orderloom.operators.retention import Inventory
from orderloom.operators.skew import lookup, add_row_numbers, running_totals
from orderloom.scratch import cut_lineage

_METRIC_EXPRESSIONS = {
    "file_count": "1",
    "total_records": "record_count",
    "total_bytes": "size_bytes",
    "damaged_files": "if(intact, 0, 1)",
}


def restore_points(inventory: Inventory) -> DataFrame:
    """Count each snapshot's files, records and bytes, and its missing or size-mismatched files.

    Uses running totals of file additions and removals to avoid joining each file to every snapshot
    that contains it. A file counts from the first snapshot if the one that added it is not listed,
    and through the last snapshot if the one that removed it is not listed.
    """
    snapshots = inventory.snapshots.select("snapshot_id", "table_name", "committed_at")
    commit_order = ["committed_at", "snapshot_id"]
    snapshots = cut_lineage(
        add_row_numbers(snapshots, ["table_name"], commit_order, "place")
    )

    stored_files = inventory.objects.select(
        "file_path", "size_bytes", lit(True).alias("intact")
    )
    files = inventory.data_files.distinct().join(
        stored_files, ["file_path", "size_bytes"], "left"
    )
    for event in ("added", "removed"):
        ranks = snapshots.selectExpr(
            "table_name", f"snapshot_id AS {event}_snapshot_id", "place"
        )
        files = lookup(files, ranks, ["table_name", f"{event}_snapshot_id"], "left")
        files = files.withColumnRenamed("place", event)
    file_changes = (
        files.fillna({"added": 1})
        .filter("removed IS NULL OR removed > added")
        .selectExpr("*", "stack(2, added, 1L, removed, -1L) AS (place, sign)")
        .groupBy("table_name", "place")
        .agg(
            *(
                F.expr(f"sum(sign * {expr}) AS {name}")
                for name, expr in _METRIC_EXPRESSIONS.items()
            )
        )
    )

    deltas = snapshots.join(file_changes, ["table_name", "place"], "left")
    totals = running_totals(
        deltas,
        ["table_name"],
        ["place"],
        {n: zeroifnull(n) for n in _METRIC_EXPRESSIONS},
    )
    restorable = (col("damaged_files") == 0).alias("restorable")
    return totals.select(
        "snapshot_id", "table_name", "committed_at", *_METRIC_EXPRESSIONS, restorable
    )
