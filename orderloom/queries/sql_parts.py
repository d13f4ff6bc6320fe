"""DuckDB SQL fragments shared by the ``*_SQL`` query constants."""

IS_VALID = """coalesce(
    order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL
    AND quantity > 0 AND isfinite(unit_price) AND unit_price >= 0, false)"""

ORDER_COLUMNS = (
    "order_id, customer_id, product_id, quantity, unit_price, status, order_ts"
)
PRICED_COLUMNS = "order_id, customer_id, product_id, quantity, unit_price, amount, status, order_ts, order_date"
ORDER_DATE = "timezone('UTC', order_ts)::DATE"
NIGHTLY_CLOCK = "timezone('UTC', ingest_ds + TIME '23:30:00')"

_EXACT_AMOUNT = "CASE WHEN isfinite(amount) THEN amount::VARCHAR::DECIMAL(28, 8) END"
UNROUNDED_REVENUE = f"coalesce(sum({_EXACT_AMOUNT}) FILTER (status <> 'CANCELLED'), 0)"
EXACT_REVENUE = f"round({UNROUNDED_REVENUE}, 2)"
CANCELLED_ORDERS = "count(*) FILTER (status = 'CANCELLED')"

SALES_MEASURES = f"""
    count(*) AS orders,
    sum(quantity)::BIGINT AS units,
    {EXACT_REVENUE}::DOUBLE AS revenue,
    sign(sum({_EXACT_AMOUNT}))
        * ((floor(abs(sum({_EXACT_AMOUNT})) * 200)::HUGEINT + count({_EXACT_AMOUNT}))
           // (2 * count({_EXACT_AMOUNT}))) / 100 AS avg_order_value,
    {CANCELLED_ORDERS} AS cancelled_orders"""


def latest_valid_sql(source: str, key: str) -> str:
    """Build SQL for the latest valid bronze row per ``key``, adding its amount and order date."""
    return f"""
    SELECT *,
        round(quantity * unit_price::VARCHAR::DECIMAL(26, 12), 2)::DOUBLE AS amount,
        {ORDER_DATE} AS order_date
    FROM {source}
    WHERE {IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY {key}
        ORDER BY ingest_ds DESC, _ingested_at DESC, order_ts DESC, customer_id DESC,
            product_id DESC NULLS LAST, quantity DESC, unit_price DESC, status DESC NULLS LAST
    ) = 1"""


def product_sales_sql(source: str) -> str:
    """Build SQL that aggregates priced orders into the daily product sales mart."""
    return (
        f"SELECT order_date, product_id, {SALES_MEASURES} FROM {source} GROUP BY 1, 2"
    )


CURRENT_ORDERS = latest_valid_sql("bronze_orders", "order_id")
DAY_VERSIONS = latest_valid_sql("bronze_orders", "ingest_ds, order_id")

MERGED_SILVER = f"""
    WITH winners AS (SELECT {PRICED_COLUMNS}, {NIGHTLY_CLOCK} AS updated_at FROM ({CURRENT_ORDERS}))
    SELECT winners.* FROM winners LEFT JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT * FROM silver_orders ANTI JOIN winners USING (order_id)"""

JSON_LINES = r"""
    SELECT *,
        regexp_full_match(raw_line, '[ \t\n\v\f\r]*') AS blank,
        CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END::JSON AS doc
    FROM landing_lines"""


def _json_number(field_name: str, sql_type: str, *json_types: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '{field_name}') IN {('BIGINT', 'UBIGINT', *json_types)} "
        f"THEN TRY_CAST(doc ->> '{field_name}' AS {sql_type}) END AS {field_name}"
    )


LANDED_ORDERS = rf"""
    SELECT *, {NIGHTLY_CLOCK} AS _ingested_at FROM (
        SELECT
            doc ->> 'order_id' AS order_id,
            {_json_number("customer_id", "INTEGER")},
            {_json_number("product_id", "INTEGER")},
            {_json_number("quantity", "INTEGER")},
            {_json_number("unit_price", "DOUBLE", "DOUBLE")},
            doc ->> 'status' AS status,
            CASE WHEN regexp_matches(doc ->> 'order_ts', ':.*(Z|[+-][\d:]+)$')
                THEN TRY_CAST(doc ->> 'order_ts' AS TIMESTAMPTZ)
                ELSE timezone('UTC', TRY_CAST(doc ->> 'order_ts' AS TIMESTAMP))
            END AS order_ts,
            ds AS ingest_ds,
            file_path
        FROM ({JSON_LINES})
        WHERE NOT blank)"""

ITEMISED_BATCHES = """
    SELECT batch_id, min(ds) AS ds, count(*) AS record_count,
        count(*) FILTER (amount > 0) < count(*) AS failed,
        if(failed, NULL, sum(amount))::BIGINT AS total_amount,
        total_amount / 10 AS total_tax,
        total_amount::HUGEINT * 11 / 10 AS total_with_tax,
        if(failed, NULL, count(*) FILTER (amount::HUGEINT * 11 >= 5000)) AS high_value_count,
        total_with_tax >= 5000 AS needs_review,
        CASE needs_review WHEN true THEN 'load_high_value' WHEN false THEN 'load_normal' END
            AS route
    FROM itemised_transactions
    GROUP BY batch_id"""
