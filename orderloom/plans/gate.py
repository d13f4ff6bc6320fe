"""Data quality gate that runs after a date is published and before table maintenance."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from orderloom.functions.dates import Day, logical_date
from orderloom.operators.quality import evaluate_checks, quality_metrics
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when any quality check fails. Published data is not rolled back."""

    def __init__(self, ds: date, failed_checks: list[str]) -> None:
        super().__init__(f"Quality gate failed for {ds}: {'; '.join(failed_checks)}")
        self.failed_checks = failed_checks


def quality_report(warehouse: Warehouse, *days: Day) -> DataFrame:
    """Return the results of all quality checks on the stored tables for the given logical dates."""
    dates = [logical_date(ds) for ds in days]
    metrics = quality_metrics(
        warehouse.bronze.read(dates),
        warehouse.quarantine.read(dates),
        warehouse.silver.read(),
        warehouse.sales.read(),
        dates,
    )
    return evaluate_checks(metrics)


def enforce_quality(warehouse: Warehouse, ds: Day) -> None:
    """Log PASS or FAIL for every check in order, then raise if any of them failed."""
    day = logical_date(ds)
    results = sorted(
        quality_report(warehouse, day).collect(), key=lambda row: row.check_no
    )
    for result in results:
        level, status = (
            (logging.INFO, "PASS") if result.passed else (logging.WARNING, "FAIL")
        )
        log.log(
            level, "%s %s (observed %s)", status, result.check_name, result.observed
        )
    if failed_checks := [result.check_name for result in results if not result.passed]:
        raise QualityGateError(day, failed_checks)
