"""Run the daily pipeline, from ingestion through quality checks and maintenance, or backfill it."""

from collections.abc import Callable, Iterable
from functools import partial

from orderloom.functions.dates import Clock, Day, logical_date, wall_clock
from orderloom.operators.retention import DEFAULT_RETENTION, RetentionPolicy
from orderloom.plans.clean import clean_orders, merge_days, quarantine_days
from orderloom.plans.gate import enforce_quality
from orderloom.plans.ingest import ingest_orders
from orderloom.plans.marts import refresh_sales
from orderloom.plans.upkeep import maintain_warehouse
from orderloom.sources.warehouse import Warehouse


def run_day(
    warehouse: Warehouse,
    ds: Day,
    source_path: str | None = None,
    *,
    landing_root: str = "",
    clock: Clock = wall_clock,
    policy: RetentionPolicy = DEFAULT_RETENTION,
    delete: bool = False,
    after_step: Callable[[str], None] | None = None,
) -> None:
    """Run ingest, quarantine, merge, aggregation, quality gate and maintenance for a logical date.

    Steps share state only through stored tables, so an interrupted run is safe to rerun. A failed
    quality gate raises ``QualityGateError`` and blocks maintenance; nothing is rolled back.
    With ``delete``, maintenance queues obsolete files for deletion instead of only listing them.
    ``after_step`` is called with the name of each completed step, and may raise to abort the run.
    """
    day = logical_date(ds)
    steps = {
        "ingest": partial(
            ingest_orders,
            source_path=source_path,
            landing_root=landing_root,
            clock=clock,
        ),
        "quarantine": partial(quarantine_days, clock=clock),
        "merge": partial(merge_days, clock=clock),
        "aggregate": partial(refresh_sales, clock=clock),
        "gate": enforce_quality,
        "upkeep": partial(maintain_warehouse, policy=policy, delete=delete),
    }
    for name, step in steps.items():
        step(warehouse, day)
        if after_step:
            after_step(name)


def backfill(
    warehouse: Warehouse,
    start_ds: Day,
    end_ds: Day | None = None,
    *,
    landed: Iterable[Day] | None = None,
    clock: Clock = wall_clock,
) -> int:
    """Merge a range of ingest dates, refresh the mart, and return the number of dates refreshed.

    ``end_ds`` defaults to the latest ingest date. Merges are last-write-wins, so the range is
    extended through any later dates already merged, to avoid overwriting their corrections.
    Silver and the mart are each rewritten once regardless of the range, and an interrupted backfill
    is safe to rerun.

    Listing the dates of an attached bronze table requires a scan. Callers that have just listed
    them to choose the range can pass the full list as ``landed`` to avoid a second scan.
    """
    start, end = logical_date(start_ds), end_ds and logical_date(end_ds)
    if end and end < start:
        raise ValueError(f"A backfill runs forward, but {end} is before {start}")
    if end:
        end = max([end, *warehouse.merge_log.merged_dates()])
    ingest_dates = (
        warehouse.landed_dates()
        if landed is None
        else sorted(map(logical_date, landed))
    )
    backfill_dates = [day for day in ingest_dates if start <= day <= (end or day)]
    if not backfill_dates:
        return 0
    clean_orders(warehouse, *backfill_dates, clock=clock)
    return refresh_sales(
        warehouse, backfill_dates[-1], since=backfill_dates[0], clock=clock
    )
