"""Tables registered in the Spark SQL catalog."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.functions.sql import validate_identifier, sql_text
from orderloom.scratch import is_scratch
from orderloom.sources.files import qualify_path
from orderloom.sources.table import Table


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {validate_identifier(name)} LOCATION {sql_text(location)}"
    )


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return a catalog table's location, or ``None`` if it does not exist or has no location."""
    if not spark.catalog.tableExists(name):
        return None
    metadata_rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {validate_identifier(name)}"
    ).collect()
    locations = [row.data_type for row in metadata_rows if row.col_name == "Location"]
    return qualify_path(spark, locations[-1]) if locations else None


def unregister_scratch_table(spark: SparkSession, name: str) -> None:
    """Drop ``name`` from the catalog only if it is an external scratch table, keeping its files."""
    if is_scratch(get_table_location(spark, name) or "") and _is_external(spark, name):
        spark.sql(f"DROP TABLE {validate_identifier(name)}")


class CatalogTable(Table):
    """A table registered in the catalog to support SQL reads and inserts."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by, sort_by)
        self.name = validate_identifier(name)
        self._registered = False

    def create(self) -> None:
        """Create and register the table, or validate its layout if it already exists."""
        super().create()
        if self.spark.catalog.tableExists(self.name):
            self._check_layout()
        else:
            partition_cols = ", ".join(self.partition_by)
            partition_clause = (
                f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self.schema.toDDL()}) USING parquet "
                f"{partition_clause} LOCATION {sql_text(self.path)}"
            )
            self._register_partitions()
        self._registered = True

    def _check_layout(self) -> None:
        """Validate the table layout, since a mismatched rewrite would drop columns or hide rows."""
        if get_table_location(self.spark, self.name) != self.path:
            raise ValueError(
                f"{self.name} already names a table other than {self.path}"
            )
        metadata = _describe(self.spark, self.name)
        column_types = {
            field.name: field.dataType for field in self.spark.table(self.name).schema
        }
        if (
            metadata.get("provider", "").lower() != "parquet"
            or tuple(metadata.get("partition_columns", ())) != self.partition_by
            or "num_buckets" in metadata
            or column_types != {field.name: field.dataType for field in self.schema}
        ):
            raise ValueError(
                f"{self.name} must be an unbucketed Parquet table of ({self.schema.toDDL()}), "
                f"partitioned by {list(self.partition_by)}"
            )

    def _write(self, df: DataFrame, mode: str) -> None:
        if not self._registered:
            self.create()
        super()._write(df, mode)
        self._register_partitions()

    def _empty(self, partition_dir: str) -> None:
        super()._empty(partition_dir)
        # Keep empty partitions in managed tables, since dropping one would delete its directory.
        if _is_external(self.spark, self.name):
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {self._partition_spec(partition_dir)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _published(self) -> None:
        self.spark.catalog.refreshTable(self.name)

    def _register_partitions(self) -> None:
        if self.partition_by and (partition_dirs := self.folders().values()):
            specs = " ".join(map(self._partition_spec, partition_dirs))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self.name)

    def _partition_spec(self, partition_dir: str) -> str:
        pairs = zip(
            self.partition_by, self._partition_values(partition_dir), strict=True
        )
        return f"PARTITION ({', '.join(f'{name} = {sql_text(value)}' for name, value in pairs)})"


class AtomicViewTable(CatalogTable):
    """A catalog table with a ``view`` that exposes each change atomically.

    An overwrite replaces partitions one at a time. Before it starts, the view is atomically
    switched to the staged rows and unchanged partitions; afterwards it is switched back to the
    table. ``drain`` is called after each switch and must block until in-flight queries finish.
    """

    # Files excluded from a rewrite are moved aside temporarily, so the view would miss their rows.
    can_spare_files = False

    def __init__(
        self, name: str, *table_args: object, drain: Callable[[], object]
    ) -> None:
        super().__init__(name, *table_args)
        self.view = f"{self.name}_published"
        self._drain = drain

    def create(self) -> None:
        """Create the table and its view if they do not exist."""
        super().create()
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.view} AS {self._select(self.name)}"
        )

    def replace_partitions(
        self, df: DataFrame, clear: Iterable[object] = (), *, rebalance: bool = True
    ) -> None:
        self.recover()
        self.rewrite(df, clear, rebalance=rebalance)

    def _publish(self, staging_table: Table, clear: Sequence[str]) -> None:
        self.create()
        staged_partitions = staging_table.partitions()
        changed_sql = ", ".join(map(sql_text, {*clear, *staged_partitions}))
        unchanged_filter = (
            f"NOT array_contains(array({changed_sql}), {self._partition_name_sql()})"
        )
        queries = [f"{self._select(self.name)} WHERE {unchanged_filter}"]
        if staged_partitions:
            queries.append(
                self._select(f"parquet.`{staging_table.path.replace('`', '``')}`")
            )
        self._show(" UNION ALL ".join(queries))
        super()._publish(staging_table, clear)
        self._show(self._select(self.name))

    def _show(self, query: str) -> None:
        self.spark.sql(f"ALTER VIEW {self.view} AS {query}")
        self._drain()

    def _select(self, source: str) -> str:
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return f"SELECT {', '.join(casts)} FROM {source}"


def _is_external(spark: SparkSession, name: str) -> bool:
    return _describe(spark, name)["type"] == "EXTERNAL"


def _describe(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {validate_identifier(name)} AS JSON"
        ).first()[0]
    )
