"""Clean raw orders: add lineage columns, validate, deduplicate and compute amounts."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from orderloom.functions.dates import Clock, Day, logical_date, utc_date, wall_clock
from orderloom.functions.money import line_amount
from orderloom.functions.validation import ORDER_RULES, Rules, is_valid, passes_rules
from orderloom.schemas import ORDER_CONTENT, ORDER_FIELDS, PRICED_ORDER, SILVER

QUARANTINE_REASON = "failed validation"

# Sort order for deduplication: the record that sorts last is the latest. Rows in a load share an
# ingestion timestamp, so content columns break ties to keep the result independent of row order.
DEDUP_ORDER_COLUMNS = ("ingest_ds", "_ingested_at", "order_ts") + tuple(
    name for name in ORDER_CONTENT if name != "order_ts"
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name and cast them to match the order and types of ``schema``.

    Extra columns are dropped, missing columns raise an error, and failed casts produce nulls.
    """
    return df.select(*(col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))


def with_lineage_columns(
    orders: DataFrame, ds: Day, source: str, clock: Clock = wall_clock
) -> DataFrame:
    """Add the logical date, ingestion timestamp and source as lineage columns."""
    ingest_ds = lit(logical_date(ds))
    return orders.withColumns(
        {
            "ingest_ds": ingest_ds,
            "_ingested_at": clock(ingest_ds),
            "_source": lit(source),
        }
    )


def valid_orders(bronze: DataFrame, rules: Rules = ORDER_RULES) -> DataFrame:
    """Return the rows that pass all validation rules."""
    return bronze.filter(passes_rules(rules))


def rejected_orders(
    bronze: DataFrame,
    clock: Clock = wall_clock,
    rules: Rules = ORDER_RULES,
    on_null: Literal["quarantine", "drop"] = "quarantine",
) -> DataFrame:
    """Return the rows excluded by :func:`valid_orders`, in the quarantine schema.

    A null quantity or price makes the rules evaluate to null. By default such rows are quarantined
    to avoid silent data loss; ``on_null="drop"`` excludes them from both outputs instead.
    """
    is_rejected = {"quarantine": ~is_valid(rules), "drop": ~passes_rules(rules)}[
        on_null
    ]
    return bronze.filter(is_rejected).select(
        *ORDER_FIELDS,
        "ingest_ds",
        lit(QUARANTINE_REASON).alias("reason"),
        clock(col("ingest_ds")).alias("_quarantined_at"),
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Partial aggregation reduces a hot key, such as one caused by a retry loop,
    to a single row per task before the shuffle.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    latest = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def with_derived_columns(orders: DataFrame) -> DataFrame:
    """Add the order value as ``amount`` and the UTC date as ``order_date``."""
    amount = line_amount(col("quantity"), col("unit_price"))
    return orders.withColumns({"amount": amount, "order_date": utc_date("order_ts")})


def current_orders(bronze: DataFrame) -> DataFrame:
    """Return the latest valid record per order, with derived columns and ingest date and time.

    Validation runs before deduplication, so an invalid correction never replaces a valid version.
    """
    return _get_latest_valid_orders(bronze, ["order_id"])


def get_daily_versions(bronze: DataFrame) -> DataFrame:
    """Return the latest valid record per order and logical date, as applied by that day's merge."""
    return _get_latest_valid_orders(bronze, ["ingest_ds", "order_id"]).select(
        "ingest_ds", *PRICED_ORDER.names
    )


def build_silver_updates(bronze: DataFrame, clock: Clock = wall_clock) -> DataFrame:
    """Build the silver rows that result from merging the ingest dates in chronological order."""
    updates = current_orders(bronze).withColumn("updated_at", clock(col("ingest_ds")))
    return updates.select(SILVER.names)


def _get_latest_valid_orders(bronze: DataFrame, keys: Sequence[str]) -> DataFrame:
    candidates = valid_orders(bronze).select("order_id", *DEDUP_ORDER_COLUMNS)
    return with_derived_columns(latest_per_key(candidates, keys, DEDUP_ORDER_COLUMNS))
