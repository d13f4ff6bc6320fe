"""The bronze, silver and gold tables of one shop, stored under a single root directory."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.functions.dates import Day, is_in_dates, logical_date
from orderloom.sources import files
from orderloom.sources.catalog import (
    CatalogTable,
    AtomicViewTable,
    create_namespace,
    get_table_location,
)
from orderloom.sources.merge_log import MergeLog
from orderloom.sources.table import Table

NAMESPACES = ("bronze", "silver", "gold")


class _Layout(NamedTuple):
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()


_LAYOUTS = {
    "bronze.orders": _Layout(schemas.BRONZE, ["ingest_ds"]),
    "silver.orders": _Layout(schemas.SILVER, ["order_date"], ["order_id"]),
    "silver.orders_quarantine": _Layout(schemas.QUARANTINE, ["ingest_ds"]),
    "silver.order_changes": _Layout(schemas.ORDER_CHANGES, ["ingest_ds"]),
    "silver.order_history": _Layout(
        schemas.ORDER_HISTORY, ["valid_from"], ["order_id"]
    ),
    "gold.daily_product_sales": _Layout(schemas.PRODUCT_SALES, ["order_date"]),
    "gold.customer_sales": _Layout(schemas.CUSTOMER_SALES, []),
}


class AttachedLayer:
    """A read-only layer backed by externally managed data, which jobs read in place by date."""

    def __init__(self, rows: DataFrame, date_column: str) -> None:
        self._rows = rows
        self._date_column = date_column

    def create(self) -> None:
        """Raise ``TypeError`` so that any job about to write to this layer fails fast."""
        raise TypeError("An attached layer can only be read")

    def partitions(self) -> list[str]:
        """Return the distinct dates in the data, sorted."""
        dates = self._rows.select(self._date_column).distinct().collect()
        return sorted(str(day) for (day,) in dates)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the rows for the given dates (default: all)."""
        if partitions is None:
            return self._rows
        return self._rows.filter(is_in_dates(self._date_column, partitions))


class Warehouse:
    """The tables shared by the order pipeline's jobs.

    With ``catalog=True``, each table is also registered under a name such as ``silver.orders``.
    ``prefix`` is prepended to the namespaces so that several shops can share a catalog. All state
    is stored under the root directory, so a new session or catalog can resume from it.

    Each of the four main tables can be overridden with the catalog name of a user-managed table.
    Jobs use that table in place, or create it under the root if it does not exist. ``bronze`` and
    ``silver`` also accept DataFrames, which are read-only.

    If ``drain_readers`` is given, each catalog table gets a ``<name>_published`` view that exposes
    every change atomically; see :class:`orderloom.sources.catalog.AtomicViewTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        catalog: bool = True,
        prefix: str = "",
        bronze: DataFrame | str | None = None,
        silver: DataFrame | str | None = None,
        quarantine: str | None = None,
        sales: str | None = None,
        drain_readers: Callable[[], object] | None = None,
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.tables: dict[str, Table] = {}
        self._catalog = catalog
        self._prefix = prefix
        self._drain_readers = drain_readers

        self.bronze = self._layer("bronze.orders", bronze)
        self.silver = self._layer("silver.orders", silver)
        self.quarantine = self._layer("silver.orders_quarantine", quarantine)
        self.changes = self._layer("silver.order_changes")
        self.history = self._layer("silver.order_history")
        self.sales = self._layer("gold.daily_product_sales", sales)
        self.customers = self._layer("gold.customer_sales")
        self.merge_log = MergeLog(spark, f"{self.root}/silver/merge_log")
        self.shares_silver = isinstance(silver, str)

    def create(self, *tables: Table) -> None:
        """Create the namespaces and the given tables (default: all) if they do not exist.

        Tables passed explicitly are also recovered, since the caller is assumed to be their writer.
        """
        if self._catalog:
            for namespace in NAMESPACES:
                create_namespace(
                    self.spark, self._prefix + namespace, f"{self.root}/{namespace}"
                )
        for table in tables or self.tables.values():
            table.create()
        for table in tables:
            table.recover()

    def landed_dates(self) -> list[date]:
        """Return the logical dates that have data in bronze, oldest first."""
        return [logical_date(name) for name in self.bronze.partitions()]

    def sql(self, statement: str, **dates: Day) -> DataFrame:
        """Run SQL on the created tables, binding each ``:name`` parameter to a validated date."""
        return self.spark.sql(
            statement, {name: logical_date(ds) for name, ds in dates.items()}
        )

    def _layer(
        self, name: str, source: DataFrame | str | None = None
    ) -> Table | AttachedLayer:
        layout = _LAYOUTS[name]
        if isinstance(source, DataFrame):
            return AttachedLayer(source, *layout.partition_by)
        path = (
            source
            and get_table_location(self.spark, source)
            or f"{self.root}/{name.replace('.', '/')}"
        )
        table_args = (self.spark, path, *layout)
        table_name = source or self._prefix + name
        if not source and not self._catalog:
            table = Table(*table_args)
        elif self._drain_readers:
            table = AtomicViewTable(table_name, *table_args, drain=self._drain_readers)
        else:
            table = CatalogTable(table_name, *table_args)
        self.tables[name] = table
        return table
