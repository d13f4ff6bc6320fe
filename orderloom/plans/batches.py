"""Load transaction batches, flagging large ones for review and quarantining failed ones."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.operators import transactions
from orderloom.operators.skew import lookup
from orderloom.operators.transactions import Flow
from orderloom.plans.merging import replace_keys
from orderloom.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, build_schema
from orderloom.scratch import cached
from orderloom.sources.table import Table

log = logging.getLogger(__name__)

LOADED_BATCH = build_schema(
    batch_id=LONG,
    record_count=LONG,
    total_amount=LONG,
    total_tax=DOUBLE,
    total_with_tax=DOUBLE,
    high_value_count=LONG,
    route=STRING,
    needs_review=BOOLEAN,
    ds=DATE,
)
_REJECTED_RECORD = build_schema(
    batch_id=LONG, record_count=LONG, id=LONG, amount=LONG, message=STRING, ds=DATE
)


class BatchStore:
    """Output tables for one flow: ``loaded`` batch summaries and ``rejected`` records.

    Summaries are partitioned by route and then date, so a load rewrites only its own dates.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.loaded = Table(spark, f"{root}/loaded", LOADED_BATCH, ["route", "ds"])
        self.rejected = Table(spark, f"{root}/rejected", _REJECTED_RECORD, ["ds"])

    def failed_batches(self) -> DataFrame:
        """Return the ID and record count of each failed batch."""
        return self.rejected.read().select("batch_id", "record_count").distinct()

    def outcomes(self) -> DataFrame:
        """Return one row per batch. Failed batches have ``failed`` set and null totals."""
        loaded = self.loaded.read().drop("ds").withColumn("failed", lit(False))
        failed = self.failed_batches().withColumn("failed", lit(True))
        return loaded.unionByName(failed, allowMissingColumns=True)


def load_batches(
    records: DataFrame, flow: Flow, store: BatchStore, *, strict: bool = False
) -> int:
    """Load complete batches, and return the total number of failed batches in the store.

    Each batch replaces its previously stored rows, so retries are idempotent and reloading a fixed
    batch clears its rejected records. With ``strict``, any invalid record fails the load and
    nothing is written.
    """
    if strict:
        records = transactions.require_valid_amounts(records, flow)
    with cached(transactions.batch_summaries(records, flow)) as summaries:
        failed_batches = summaries.filter("failed").select(
            "batch_id", "record_count", "ds"
        )
        invalid_records = transactions.invalid_records(records, flow).drop("ds")
        rejected_records = lookup(invalid_records, failed_batches, ["batch_id"])
        replace_keys(
            store.loaded, summaries, "batch_id", summaries.filter("NOT failed")
        )
        replace_keys(store.rejected, summaries, "batch_id", rejected_records)
    failed_count = store.failed_batches().count()
    log.info(
        "%d %s batch(es) are held back; see %s",
        failed_count,
        flow.name,
        store.rejected.path,
    )
    return failed_count
