"""Check that streams match batch results regardless of batching, arrival order and crashes."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.queries import cleaning, sales, streams
from orderloom.schemas import BRONZE, ITEMISED_TRANSACTIONS
from orderloom.sources.datasets import stream_dataset, stream_parquet
from orderloom.sources.landing import day_folder, stream_lines
from orderloom.sources.table import Table
from orderloom.streaming.landing import BronzeIngestStream, ResendFilter
from orderloom.streaming.monitors import HourlyOrders, QualityMonitor
from orderloom.streaming.orders import LiveSales
from orderloom.streaming.routing import BatchRouter
from orderloom.streaming.unpaid import UnpaidOrders
from tests.builders import at, day, landed, order, write_json_lines, write_parquet
from tests.comparison import assert_matches_sql, connect_duckdb, collect_sorted_rows

EXPECTED_TABLES = {
    LiveSales: {
        "silver": streams.STREAM_SILVER_UPSERT_SQL,
        "quarantine": f"SELECT * EXCLUDE (_quarantined_at) FROM ({cleaning.QUARANTINE_ORDERS_SQL})",
        "sales": sales.DAILY_PRODUCT_SALES_SQL,
    },
    QualityMonitor: {"hours": streams.STREAM_QUALITY_MONITOR_SQL},
    ResendFilter: {"deliveries": streams.STREAM_DROP_RESENDS_SQL},
    HourlyOrders: {"hours": streams.STREAM_HOURLY_ORDERS_SQL},
    UnpaidOrders: {"alerts": streams.STREAM_UNPAID_ORDERS_SQL},
    BatchRouter: {"loaded": streams.STREAM_BATCH_ROUTING_SQL},
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes rows to a new input file and starts a new job to process it."""

    def write_and_process(job_type, rows, schema=BRONZE):
        input_dir = tmp_path / "inbox"
        write_parquet(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", rows, schema
        )
        job = job_type(spark, tmp_path / "job")
        job.start(stream_parquet(spark, str(input_dir), schema)).awaitTermination()
        return job

    return write_and_process


def crash_after_writing(patch, table):
    original_write = Table._write

    def write_then_crash(self, df, mode):
        original_write(self, df, mode)
        if self is table:
            raise OSError("crash made up for the test")

    patch.setattr(Table, "_write", write_then_crash)


@pytest.mark.parametrize(
    "job_type", EXPECTED_TABLES, ids=lambda job_type: job_type.__name__
)
def test_stream_recovers_from_crash_after_any_write(
    spark, odd_data, tmp_path, monkeypatch, job_type
):
    dataset = "itemised_transactions" if job_type is BatchRouter else "bronze_orders"
    source_rows = pq.read_table(f"{odd_data}/{dataset}.parquet")
    input_dir = tmp_path / f"{dataset}.parquet"
    input_dir.mkdir()
    job = job_type(spark, tmp_path / "job")
    crash_points = [None, *job.tables]

    for batch_index, table in enumerate(crash_points):
        row_indices = list(range(batch_index, len(source_rows), len(crash_points)))
        pq.write_table(
            source_rows.take(row_indices), input_dir / f"{batch_index}.parquet"
        )
        if table:
            with monkeypatch.context() as patch:
                crash_after_writing(patch, table)
                with pytest.raises(StreamingQueryException, match="crash"):
                    job.start(
                        stream_dataset(spark, tmp_path, dataset)
                    ).awaitTermination()
        job.start(stream_dataset(spark, tmp_path, dataset)).awaitTermination()

    for name, sql in EXPECTED_TABLES[job_type].items():
        with connect_duckdb(odd_data) as connection:
            columns = connection.sql(sql).columns
        assert_matches_sql(getattr(job, name).read().select(columns), sql, odd_data)


def test_correction_retracts_previous_version_and_late_stale_record_is_ignored(feed):
    feed(LiveSales, [landed("a", on=2)])
    feed(LiveSales, [landed("a", on=3, product_id=20, order_ts=at(2))])
    job = feed(LiveSales, [landed("a", on=1)])
    assert collect_sorted_rows(
        job.sales.read(), "order_date", "product_id", "orders"
    ) == [(day(2), 20, 1)]
    assert job.silver.partitions() == job.sales.partitions() == ["2025-03-02"]


def test_batch_is_rerouted_then_permanently_rejected_after_invalid_amount(feed):
    routes = [
        feed(
            BatchRouter,
            [{"batch_id": 1, "amount": amount, "ds": day(1)}],
            ITEMISED_TRANSACTIONS,
        ).loaded.partitions()
        for amount in (4545, 1, 0, 7)
    ]
    assert routes == [["load_normal/0"], ["load_high_value/0"], [], []]


def test_micro_batch_recomputes_only_affected_partitions(feed, reads):
    feed(LiveSales, [landed("a"), landed("b", order_ts=at(2))])
    reads.clear()
    job = feed(LiveSales, [landed("b", on=2, order_ts=at(3))])
    lookup_read, *later_reads = reads[job.silver.path]
    assert lookup_read == ["2025-03-01", "2025-03-02"] and later_reads == [
        ["2025-03-02"],
        ["2025-03-03"],
    ]


def test_routing_reads_only_affected_batch_id_ranges(feed, reads):
    for batch_ids in ([1, 5_000_000], [5_000_001]):
        records = [
            {"batch_id": batch_id, "amount": 1, "ds": day(1)} for batch_id in batch_ids
        ]
        job = feed(BatchRouter, records, ITEMISED_TRANSACTIONS)
    assert reads[job.loaded.path] == [["load_normal/5"]] * 2
    assert job.loaded.read().count() == 3


def test_unpaid_alerts_use_stream_time_and_handle_late_records(feed):
    def process_and_get_alerts(*rows):
        return collect_sorted_rows(
            feed(UnpaidOrders, rows).alerts.read(), "order_id", "settled_at"
        )

    assert (
        process_and_get_alerts(landed("a", on=1), landed("b", on=4, status="PAID"))
        == []
    )
    assert process_and_get_alerts(landed(None, on=4, hour=13)) == [("a", None)]
    assert process_and_get_alerts(landed("a", on=9, status="SHIPPED")) == [
        ("a", at(9, 12))
    ]
    assert process_and_get_alerts(landed("a", on=4, status="PAID")) == []


def test_stream_compacts_appended_files_and_still_deduplicates(feed, monkeypatch):
    monkeypatch.setattr(ResendFilter, "compact_every", 5)
    for order_id in "abcdea":
        job = feed(ResendFilter, [landed(order_id)])
    deliveries = job.deliveries.read()
    assert len(deliveries.inputFiles()) == 1
    assert collect_sorted_rows(deliveries, "order_id") == [
        (order_id,) for order_id in "abcde"
    ]


def test_bronze_ingest_reads_only_new_files_after_restart(spark, tmp_path):
    def ingest_file(day_number, filename, lines):
        write_json_lines(tmp_path / day_folder(day(day_number)) / filename, lines)
        bronze = BronzeIngestStream(spark, tmp_path / "bronze")
        bronze.start(stream_lines(spark, tmp_path)).awaitTermination()
        return bronze

    ingest_file(1, "a.json", [order("a"), order("a"), ""])
    bronze = ingest_file(2, "b +é.json", [order("b"), "{cut off for the test"])
    assert collect_sorted_rows(bronze.read(), "order_id", "ingest_ds", "_source") == [
        (None, day(2), "landing/orders/dt=2025-03-02/b +é.json"),
        ("a", day(1), "landing/orders/dt=2025-03-01/a.json"),
        ("a", day(1), "landing/orders/dt=2025-03-01/a.json"),
        ("b", day(2), "landing/orders/dt=2025-03-02/b +é.json"),
    ]

    downstream = ResendFilter(spark, tmp_path / "resends")
    downstream.start(bronze.stream()).awaitTermination()
    assert collect_sorted_rows(
        downstream.deliveries.read(), "order_id", "ingest_ds"
    ) == [
        (None, day(2)),
        ("a", day(1)),
        ("b", day(2)),
    ]
