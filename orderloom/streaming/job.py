"""Base class and helpers for streaming jobs: root directory, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderloom.operators.skew import lookup
from orderloom.plans.compaction import compact_tables
from orderloom.schemas import STRING, build_schema
from orderloom.scratch import cached
from orderloom.session import session_settings
from orderloom.sources.table import Table

# Identifies the micro-batch that appended each row.
_BATCH_COLUMN = "_batch"


def start_stream(
    writer: DataStreamWriter, root: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a stream from its checkpoint under ``root``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def marking_new(
    df: DataFrame, table: Table, key_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``df`` with an ``is_new`` flag for keys not yet in their partition of ``table``.

    ``df`` must be unique by ``key_cols``. Existing rows are first semi-joined to the batch's keys,
    so a small batch never shuffles them.
    """
    if not table.partitions():
        yield df.withColumn("is_new", lit(True))
        return
    with cached(df):
        existing_keys = table.read(table.partitions_of(df)).select(*key_cols)
        matched_keys = lookup(
            existing_keys, df.select(*key_cols), key_cols, "semi", match_nulls=True
        )
        seen_keys = matched_keys.distinct().withColumn("is_new", lit(False))
        yield lookup(df, seen_keys, key_cols, "left", match_nulls=True).fillna(
            {"is_new": True}
        )


class StreamJob(ABC):
    """Base class for streaming jobs that apply micro-batches to tables under a root directory.

    On restart, Spark replays the uncommitted micro-batch, so :meth:`apply` must be idempotent,
    even after a partial run.
    """

    settings: Mapping[str, str] = {}
    # Stateful micro-batches are cached to avoid reloading state on every evaluation.
    stateful = False
    # Appends create small files, so the job compacts them at this interval, in micro-batches.
    compact_every = 20

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self.tables: list[Table] = []
        self._may_replay = True

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on a streaming DataFrame; see :func:`start_stream`."""
        self._may_replay = True
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        with session_settings(stream.sparkSession, self.settings):
            return start_stream(writer, self.root, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations whose updated rows are passed to :meth:`apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def _table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> Table:
        table = Table(self.spark, f"{self.root}/{name}", schema, partition_by, sort_by)
        self.tables.append(table)
        return table

    def _appended_table(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> Table:
        """Register a table with the batch column required by :meth:`_append_once`."""
        return self._table(
            name, build_schema(schema, **{_BATCH_COLUMN: STRING}), partition_by
        )

    def _append_once(self, table: Table, df: DataFrame, batch_id: int) -> None:
        table.append(df.withColumn(_BATCH_COLUMN, lit(self._batch_name(batch_id))))
        if (batch_id + 1) % self.compact_every == 0:
            compact_tables(table)

    def _batch_name(self, batch_id: int) -> str:
        # A new checkpoint resets batch IDs but also gets a new query ID, so the pair is unique.
        return f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"

    def _prepare_replay(self, batch_id: int) -> None:
        """Complete interrupted rewrites and roll back this micro-batch's earlier appends."""
        is_same_batch = col(_BATCH_COLUMN) == self._batch_name(batch_id)
        for table in self.tables:
            table.recover()
            if _BATCH_COLUMN in table.schema.names and table.partitions():
                if partitions := table.partitions_of(
                    table.read().filter(is_same_batch)
                ):
                    table.rewrite(
                        table.read(partitions).filter(~is_same_batch), partitions
                    )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Streaming disables adaptive query execution, but the joins in apply need it to handle skew.
        aqe_settings = {"spark.sql.adaptive.enabled": "true"}
        cache_context = cached if self.stateful else nullcontext
        with session_settings(batch.sparkSession, aqe_settings), cache_context(batch):
            if self._may_replay:
                self._prepare_replay(batch_id)
                self._may_replay = False
            self.apply(batch, batch_id)
