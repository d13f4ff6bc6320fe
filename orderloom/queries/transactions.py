"""Tax calculation, loading and routing for the simple and itemised transaction flows."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import transactions
from orderloom.operators.transactions import ITEMISED, SIMPLE, Flow
from orderloom.plans.batches import BatchStore, load_batches
from orderloom.queries.sql_parts import ITEMISED_BATCHES
from orderloom.scratch import scratch_path
from orderloom.sources.datasets import read_dataset

_WITH_TAX = "amount::HUGEINT * 11 / 10"

_SIMPLE_BATCHES = """
    SELECT batch_id, min(ds) AS ds, count(*) AS record_count, count(amount) < count(*) AS failed,
        if(failed, NULL, sum(amount) * 11 / 10) AS total, total > 1000 AS needs_review,
        CASE needs_review WHEN true THEN 'load_high_value' WHEN false THEN 'load_normal' END
            AS route
    FROM simple_transactions GROUP BY batch_id"""


def flat_tax_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the flat 10% tax to every simple transaction, without validation."""
    return transactions.with_flat_tax(
        _read_transactions(spark, sf_dir, SIMPLE).drop("ds")
    )


FLAT_TAX_RECORDS_SQL = f"""
SELECT batch_id, id, amount, {_WITH_TAX} AS amount_with_tax FROM simple_transactions
"""


def itemised_tax_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the itemised transactions in valid batches, with their tax and value tier."""
    accepted_df = transactions.accepted_records(
        _read_transactions(spark, sf_dir, ITEMISED).drop("ds")
    )
    return transactions.with_value_tier(transactions.with_itemised_tax(accepted_df))


ITEMISED_TAX_TIERS_SQL = f"""
SELECT batch_id, id, customer, amount, true AS valid, amount / 10 AS tax,
    {_WITH_TAX} AS amount_with_tax, if(amount_with_tax >= 500, 'HIGH_VALUE', 'NORMAL') AS status
FROM itemised_transactions JOIN ({ITEMISED_BATCHES}) USING (batch_id) WHERE NOT failed
"""


def require_positive_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the itemised records that would cause ``load_batches(..., strict=True)`` to fail.

    Each row includes the error message that the strict load raises for it.
    """
    invalid_df = transactions.invalid_records(
        _read_transactions(spark, sf_dir, ITEMISED)
    )
    return invalid_df.select("batch_id", "id", "amount", "message")


INVALID_AMOUNTS_SQL = """
SELECT batch_id, id, amount,
    'Invalid amount for record ' || coalesce(id::VARCHAR, 'None') AS message
FROM itemised_transactions WHERE amount IS NULL OR amount <= 0
"""


def simple_batch_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load simple batches and return taxed totals and routes. A null amount fails its batch."""
    return _load_batches(spark, sf_dir, SIMPLE).selectExpr(
        "batch_id",
        "record_count",
        "total_with_tax AS total",
        "route",
        "needs_review",
        "failed",
    )


SIMPLE_BATCH_LOAD_SQL = f"""
SELECT batch_id, record_count, total, route, needs_review, failed FROM ({_SIMPLE_BATCHES})
"""


def itemised_batch_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load itemised batches and return summaries and routes. An invalid amount fails its batch."""
    return _load_batches(spark, sf_dir, ITEMISED)


ITEMISED_BATCH_LOAD_SQL = f"""
SELECT batch_id, record_count, total_amount, total_tax, total_with_tax, high_value_count, route,
    needs_review, failed
FROM ({ITEMISED_BATCHES})
"""


def review_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank records in itemised batches needing review by batch total, then amount, descending."""
    return transactions.review_queue(_read_transactions(spark, sf_dir, ITEMISED))


REVIEW_QUEUE_SQL = f"""
SELECT dense_rank() OVER (ORDER BY total_amount DESC, batch_id) AS queue_position,
    batch_id, total_with_tax AS batch_total,
    row_number() OVER (
        PARTITION BY batch_id ORDER BY amount DESC, id NULLS LAST, customer NULLS LAST
    ) AS record_no,
    id, customer, {_WITH_TAX} AS amount_with_tax, amount_with_tax >= 500 AS high_value
FROM itemised_transactions JOIN ({ITEMISED_BATCHES}) USING (batch_id) WHERE needs_review
"""


def daily_route_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the count and value of loaded, flagged and failed batches per flow and day."""
    simple_df, itemised_df = (
        transactions.daily_route_totals(_read_transactions(spark, sf_dir, flow), flow)
        for flow in (SIMPLE, ITEMISED)
    )
    return simple_df.unionByName(itemised_df)


DAILY_ROUTE_TOTALS_SQL = f"""
WITH batches AS (
    SELECT 'simple' AS flow, ds, route, record_count, total FROM ({_SIMPLE_BATCHES})
    UNION ALL
    SELECT 'itemised', ds, route, record_count, total_with_tax FROM ({ITEMISED_BATCHES}))
SELECT flow, ds, coalesce(route, 'failed') AS outcome, count(*) AS batches,
    sum(record_count)::BIGINT AS records, fsum(total) AS total_with_tax
FROM batches GROUP BY 1, 2, 3
"""


def customer_tax_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each customer's loaded amounts and tax, and count their records in failed batches."""
    return transactions.customer_tax_totals(_read_transactions(spark, sf_dir, ITEMISED))


CUSTOMER_TAX_TOTALS_SQL = f"""
SELECT customer, count(*) FILTER (NOT failed) AS record_count,
    sum(if(failed, 0, amount))::BIGINT AS total_amount,
    sum(if(failed, 0, amount)) / 10 AS total_tax,
    sum(if(failed, 0, amount)) * 11 / 10 AS total_with_tax,
    count(*) FILTER (NOT failed AND {_WITH_TAX} >= 500) AS high_value_count,
    count(*) FILTER (failed) AS held_records
FROM itemised_transactions JOIN ({ITEMISED_BATCHES}) USING (batch_id) GROUP BY customer
"""


def _read_transactions(spark: SparkSession, sf_dir: str, flow: Flow) -> DataFrame:
    return read_dataset(spark, sf_dir, f"{flow.name}_transactions")


def _load_batches(spark: SparkSession, sf_dir: str, flow: Flow) -> DataFrame:
    store = BatchStore(spark, scratch_path(spark, f"{flow.name}-batches"))
    load_batches(_read_transactions(spark, sf_dir, flow), flow, store)
    return store.outcomes()
