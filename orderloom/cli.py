"""Run one job per call. The exit status is non-zero if the job or the quality gate fails."""

import logging
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.functions.dates import logical_date, nightly_clock, wall_clock
from orderloom.operators.retention import DEFAULT_RETENTION, RetentionPolicy
from orderloom.operators.transactions import ITEMISED, SIMPLE
from orderloom.plans import (
    clean,
    daily,
    gate,
    history,
    ingest,
    marts,
    upkeep,
    withdrawal,
)
from orderloom.plans.batches import BatchStore, load_batches
from orderloom.queries import named_queries
from orderloom.session import build_session
from orderloom.sources.datasets import read_dataset, stream_parquet
from orderloom.sources.landing import read_numbered_lines, stream_lines
from orderloom.sources.synthetic import SAMPLE_ROWS
from orderloom.sources.table import Table, open_external_table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.landing import BronzeIngestStream, ResendFilter
from orderloom.streaming.monitors import HourlyOrders, QualityMonitor
from orderloom.streaming.orders import SilverUpsertStream, LiveSales
from orderloom.streaming.routing import BatchRouter
from orderloom.streaming.unpaid import UnpaidOrders

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_PIPELINES = {pipeline.name: pipeline for pipeline in (SIMPLE, ITEMISED)}

_STREAMS = {
    "orders": (SilverUpsertStream, schemas.BRONZE),
    "sales": (LiveSales, schemas.BRONZE),
    "resends": (ResendFilter, schemas.BRONZE),
    "quality": (QualityMonitor, schemas.BRONZE),
    "hourly": (HourlyOrders, schemas.BRONZE),
    "unpaid": (UnpaidOrders, schemas.BRONZE),
    "batches": (BatchRouter, schemas.ITEMISED_TRANSACTIONS),
}

_OPTIONS = {
    "--root": {"required": True, "help": "folder that holds the tables"},
    "--prefix": {"default": "", "help": "text in front of the catalog namespaces"},
    "--bronze": {"help": "catalog name of your own table, or a Parquet folder to read"},
    "--silver": {"help": "catalog name of your own table"},
    "--quarantine": {"help": "catalog name of your own table; created if absent"},
    "--sales": {"help": "catalog name of your own table; created if absent"},
    "--reader-seconds": {
        "type": float,
        "help": "publish through views <table>_published, whose queries take at most this long",
    },
    "--recount": {
        "action": "store_true",
        "help": "also find changes that no merge has made",
    },
    "--version-column": {
        "help": "partition column whose dates are versions that may expire"
    },
    "--listed": {
        "required": True,
        "help": "Parquet table of the file_path of every file in use",
    },
    "--ds": {
        "required": True,
        "type": logical_date,
        "help": "the run's date, as YYYY-MM-DD",
    },
    "--load": {"required": True, "help": "the load's _source in bronze"},
    "--through": {
        "type": logical_date,
        "help": "last date; by default the latest landed",
    },
    "--source-path": {
        "help": "JSON-lines files; sample orders are landed if absent or empty"
    },
    "--sample-rows": {
        "type": int,
        "default": SAMPLE_ROWS,
        "help": "number of sample orders",
    },
    "--nightly-clock": {
        "dest": "clock",
        "action": "store_const",
        "const": nightly_clock,
        "default": wall_clock,
        "help": "stamp rows with 23:30 UTC on their date instead of the time of the run",
    },
    "--retain-days": {"type": int, "default": DEFAULT_RETENTION.retain_days},
    "--orphan-older-than-days": {"type": int, "default": DEFAULT_RETENTION.orphan_days},
    "--delete": {
        "action": "store_true",
        "help": "queue files for deletion; else only report",
    },
    "--data": {"required": True, "help": "folder of exported datasets"},
    "--source": {"required": True, "help": "folder to read from"},
    "--flow": {"required": True, "choices": _PIPELINES},
    "--strict": {
        "action": "store_true",
        "help": "fail at a bad record and store nothing",
    },
    "--interval": {
        "help": "such as '1 minute'; if absent, work off what has arrived and stop"
    },
    "--date": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "YYYY-MM-DD"),
    },
    "--output": {
        "help": "new Parquet folder for the result; if absent, its first rows are shown"
    },
    "statement": {"help": "SQL in which :NAME stands for a --date"},
    "job": {"choices": ["landing", *_STREAMS]},
    "stream": {"choices": list(_STREAMS)},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
}
_TABLE_OPTIONS = (
    "--root",
    "--prefix",
    "--bronze",
    "--silver",
    "--quarantine",
    "--sales",
)
_DAILY_OPTIONS = (*_TABLE_OPTIONS, "--reader-seconds", "--ds")
_RETENTION_OPTIONS = ("--retain-days", "--orphan-older-than-days")
_MAINTENANCE_OPTIONS = ("--root", "--ds", *_RETENTION_OPTIONS, "--delete", "--output")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command given in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        result = args.run(build_session(f"orderloom {args.command}"), args)
    except gate.QualityGateError as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=60)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = (handler, options)
        return handler

    return register


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    layers = {
        name: getattr(args, name)
        for name in ("bronze", "silver", "quarantine", "sales")
    }
    if "/" in (args.bronze or ""):
        layers["bronze"] = spark.read.schema(schemas.BRONZE).parquet(args.bronze)
    reader_seconds = getattr(args, "reader_seconds", None)
    drain_readers = (
        None if reader_seconds is None else partial(time.sleep, reader_seconds)
    )
    return Warehouse(
        spark, args.root, prefix=args.prefix, drain_readers=drain_readers, **layers
    )


def _build_retention_policy(args: Namespace) -> RetentionPolicy:
    return RetentionPolicy(
        retain_days=args.retain_days, orphan_days=args.orphan_older_than_days
    )


@_register_command(
    "run",
    *_DAILY_OPTIONS,
    "--source-path",
    "--nightly-clock",
    *_RETENTION_OPTIONS,
    "--delete",
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, cleaning, aggregation, quality checks and maintenance for one date."""
    options = {
        "clock": args.clock,
        "policy": _build_retention_policy(args),
        "delete": args.delete,
    }
    daily.run_day(_build_warehouse(spark, args), args.ds, args.source_path, **options)


@_register_command(
    "ingest", *_DAILY_OPTIONS, "--source-path", "--sample-rows", "--nightly-clock"
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a date's bronze partition from its JSON files or with sample orders."""
    warehouse = _build_warehouse(spark, args)
    ingest.ingest_orders(
        warehouse,
        args.ds,
        args.source_path,
        sample_rows=args.sample_rows,
        clock=args.clock,
    )


@_register_command("clean", *_DAILY_OPTIONS, "--nightly-clock")
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Quarantine a date's invalid rows and merge the rest into silver."""
    clean.clean_orders(_build_warehouse(spark, args), args.ds, clock=args.clock)


@_register_command("aggregate", *_DAILY_OPTIONS, "--nightly-clock", "--recount")
def _aggregate(spark: SparkSession, args: Namespace) -> None:
    """Refresh the product mart for the order dates that changed."""
    marts.refresh_sales(
        _build_warehouse(spark, args), args.ds, clock=args.clock, recount=args.recount
    )


@_register_command("gate", *_DAILY_OPTIONS)
def _run_quality_checks(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality checks, and exit with an error if any fail."""
    gate.enforce_quality(_build_warehouse(spark, args), args.ds)


@_register_command(
    "maintain", *_DAILY_OPTIONS, *_RETENTION_OPTIONS, "--delete", "--output"
)
def _maintain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the warehouse tables and list the files eligible for deletion."""
    warehouse = _build_warehouse(spark, args)
    return upkeep.maintain_warehouse(
        warehouse, args.ds, _build_retention_policy(args), delete=args.delete
    )


@_register_command("backfill", *_DAILY_OPTIONS, "--through", "--nightly-clock")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge all ingested dates from --ds onwards, and repair the product mart."""
    daily.backfill(
        _build_warehouse(spark, args), args.ds, args.through, clock=args.clock
    )


@_register_command("withdraw", *_DAILY_OPTIONS, "--load", "--nightly-clock")
def _roll_back_load(spark: SparkSession, args: Namespace) -> None:
    """Roll back one load for a date from bronze, quarantine, silver and the product mart."""
    withdrawal.withdraw(
        _build_warehouse(spark, args), args.ds, args.load, clock=args.clock
    )


@_register_command("customers", *_DAILY_OPTIONS, "--recount")
def _refresh_customers(spark: SparkSession, args: Namespace) -> None:
    """Refresh the customers whose orders changed."""
    marts.refresh_customers(
        _build_warehouse(spark, args), args.ds, recount=args.recount
    )


@_register_command("history", *_DAILY_OPTIONS)
def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Update the change feed and the version history for one date."""
    warehouse = _build_warehouse(spark, args)
    history.publish_changes(warehouse, args.ds)
    history.extend_history(warehouse, args.ds)


@_register_command("reconcile", *_TABLE_OPTIONS, "--output")
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report mismatches between the product mart and silver, by date and product."""
    return marts.reconcile_sales(_build_warehouse(spark, args))


@_register_command("inspect", "--source", "--root", "--ds", "--output")
def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a date's files under a landing root, and store their malformed lines for repair."""
    malformed_table = Table(
        spark, f"{args.root}/bronze/malformed_lines", schemas.LANDING_LINES, ["ds"]
    )
    return ingest.inspect_landing(
        read_numbered_lines(spark, args.source, args.ds), malformed_table
    )


@_register_command("sql", "statement", *_TABLE_OPTIONS, "--date", "--output")
def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the warehouse tables by name."""
    warehouse = _build_warehouse(spark, args)
    warehouse.create()
    return warehouse.sql(args.statement, **dict(args.date))


@_register_command(
    "load-batches", "--flow", "--source", "--root", "--strict", "--output"
)
def _load_batches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load Parquet transactions, and report the rejected records that block their batch."""
    store = BatchStore(spark, args.root)
    load_batches(
        spark.read.parquet(args.source),
        _PIPELINES[args.flow],
        store,
        strict=args.strict,
    )
    return store.rejected.read()


@_register_command("maintain-inventory", "--data", *_MAINTENANCE_OPTIONS)
def _maintain_inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Plan maintenance of external tables from exported snapshot, data file and storage listings."""
    snapshots = Table(spark, f"{args.root}/upkeep/table_snapshots", schemas.SNAPSHOTS)
    upkeep.add_new_versions(
        snapshots, read_dataset(spark, args.data, "table_snapshots")
    )
    return upkeep.maintain_inventory(
        snapshots,
        read_dataset(spark, args.data, "data_files"),
        read_dataset(spark, args.data, "stored_objects"),
        upkeep.MaintenanceLog(spark, args.root),
        args.ds,
        _build_retention_policy(args),
        delete=args.delete,
    )


@_register_command(
    "maintain-folder", "--source", "--version-column", *_MAINTENANCE_OPTIONS
)
def _maintain_folder(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact any partitioned Parquet folder and list the files eligible for deletion."""
    table = open_external_table(spark, args.source, args.version_column)
    maintenance_log = upkeep.MaintenanceLog(spark, args.root)
    return upkeep.maintain_table(
        table,
        maintenance_log,
        args.ds,
        _build_retention_policy(args),
        delete=args.delete,
    )


@_register_command("orphans", "--source", "--listed", *_MAINTENANCE_OPTIONS)
def _list_orphan_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List orphan files: old files under a folder that the --listed table does not reference."""
    maintenance_log = upkeep.MaintenanceLog(spark, args.root) if args.delete else None
    referenced_files = spark.read.parquet(args.listed)
    return upkeep.vacuum_orphans(
        args.source,
        referenced_files,
        args.ds,
        _build_retention_policy(args),
        delete_through=maintenance_log,
    )


@_register_command("stream", "job", "--source", "--root", "--interval")
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a stream. The landing job reads a landing root; the others read Parquet."""
    if args.job == "landing":
        job = BronzeIngestStream(spark, args.root)
        source = stream_lines(spark, args.source)
    else:
        job_class, schema = _STREAMS[args.job]
        job = job_class(spark, args.root)
        source = stream_parquet(spark, args.source, schema)
    job.start(source, args.interval).awaitTermination()


@_register_command("sweep-stream", "stream", *_MAINTENANCE_OPTIONS)
def _vacuum_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files eligible for deletion in a stream's tables; safe while the stream runs."""
    tables = _STREAMS[args.stream][0](spark, args.root).tables
    maintenance_log = upkeep.MaintenanceLog(spark, args.root)
    return upkeep.vacuum_tables(
        tables,
        maintenance_log,
        args.ds,
        _build_retention_policy(args),
        delete=args.delete,
    )


@_register_command("query", "name", "--data", "--output")
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on exported datasets."""
    return named_queries()[args.name](spark, args.data)
