"""Schema definitions for the order feed, warehouse layers and other inputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by nullable ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


ORDER = build_schema(
    order_id=STRING,
    customer_id=INT,
    product_id=INT,
    quantity=INT,
    unit_price=DOUBLE,
    status=STRING,
    order_ts=TIMESTAMP,
)
ORDER_FIELDS = tuple(ORDER.names)
ORDER_CONTENT = tuple(name for name in ORDER_FIELDS if name != "order_id")

# The statuses that the order system sends.
STATUSES = ("NEW", "PAID", "SHIPPED", "CANCELLED")
NEW, PAID, SHIPPED, CANCELLED = STATUSES

BRONZE = build_schema(ORDER, ingest_ds=DATE, _ingested_at=TIMESTAMP, _source=STRING)

QUARANTINE = build_schema(
    ORDER, ingest_ds=DATE, reason=STRING, _quarantined_at=TIMESTAMP
)

PRICED_ORDER = build_schema(
    order_id=STRING,
    customer_id=INT,
    product_id=INT,
    quantity=INT,
    unit_price=DOUBLE,
    amount=DOUBLE,
    status=STRING,
    order_ts=TIMESTAMP,
    order_date=DATE,
)

SILVER = build_schema(PRICED_ORDER, updated_at=TIMESTAMP)

PRODUCT_SALES = build_schema(
    order_date=DATE,
    product_id=INT,
    orders=LONG,
    units=LONG,
    revenue=DOUBLE,
    avg_order_value=DOUBLE,
    cancelled_orders=LONG,
    computed_at=TIMESTAMP,
)

CUSTOMER_SALES = build_schema(
    customer_id=INT,
    orders=LONG,
    units=LONG,
    revenue=DOUBLE,
    cancelled_orders=LONG,
    products=LONG,
    first_order_date=DATE,
    last_order_date=DATE,
    refreshed_ds=DATE,
)

ORDER_CHANGES = build_schema(
    order_id=STRING,
    ingest_ds=DATE,
    change_kind=STRING,
    changed_fields=STRING,
    previous_order_date=DATE,
    order_date=DATE,
    moved=BOOLEAN,
)

ORDER_HISTORY = build_schema(
    ORDER, version_no=INT, valid_from=DATE, valid_to=DATE, is_current=BOOLEAN
)

LANDING_LINES = build_schema(file_path=STRING, line_no=LONG, ds=DATE, raw_line=STRING)

SIMPLE_TRANSACTIONS = build_schema(batch_id=LONG, id=LONG, amount=LONG, ds=DATE)

ITEMISED_TRANSACTIONS = build_schema(
    batch_id=LONG, id=LONG, customer=STRING, amount=LONG, ds=DATE
)

SNAPSHOTS = build_schema(
    snapshot_id=LONG,
    table_name=STRING,
    parent_id=LONG,
    committed_at=TIMESTAMP,
    commit_kind=STRING,
)

DATA_FILES = build_schema(
    file_path=STRING,
    table_name=STRING,
    partition_date=DATE,
    size_bytes=LONG,
    record_count=LONG,
    added_snapshot_id=LONG,
    removed_snapshot_id=LONG,
)

STORED_OBJECTS = build_schema(
    file_path=STRING, table_name=STRING, size_bytes=LONG, modified_at=TIMESTAMP
)
