"""Ingest order files into bronze as they arrive, and deduplicate the resulting stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import Clock, wall_clock
from orderloom.schemas import BRONZE, DATE, ORDER, build_schema
from orderloom.session import PARQUET_SETTINGS, session_settings
from orderloom.sources.datasets import stream_parquet
from orderloom.sources.landing import parse_lines
from orderloom.streaming.job import StreamJob, marking_new, start_stream

DELIVERY = build_schema(ORDER, ingest_ds=DATE)


class BronzeIngestStream:
    """Appends each input line to a bronze table exactly once, using Spark's file sink."""

    def __init__(
        self, spark: SparkSession, root: str, clock: Clock = wall_clock
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.path = f"{root}/orders"
        self._clock = clock

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting the output of ``sources.landing.stream_lines``."""
        ds = col("ds")
        lineage = {
            "ingest_ds": ds,
            "_ingested_at": self._clock(ds),
            "_source": col("file_path"),
        }
        bronze = parse_lines(lines).withColumns(lineage).select(BRONZE.names)
        writer = bronze.writeStream.format("parquet").partitionBy("ingest_ds")
        with session_settings(lines.sparkSession, PARQUET_SETTINGS):
            return start_stream(writer.option("path", self.path), self.root, interval)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self.spark.read.schema(BRONZE).parquet(self.path).select(BRONZE.names)

    def stream(self) -> DataFrame:
        """Read bronze as a stream for downstream jobs. Some rows must already be ingested."""
        return stream_parquet(self.spark, self.path, BRONZE)


class ResendFilter(StreamJob):
    """Appends records to ``deliveries``, dropping exact duplicates within each logical date.

    The output table serves as the deduplication state: each micro-batch is compared only with the
    partitions for its dates, whereas ``dropDuplicates`` would keep every row in the state store.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.deliveries = self._appended_table("deliveries", DELIVERY, ["ingest_ds"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(DELIVERY.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with marking_new(batch.distinct(), self.deliveries, batch.columns) as flagged:
            self._append_once(self.deliveries, flagged.filter("is_new"), batch_id)
