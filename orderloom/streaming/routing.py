"""Route transaction batches incrementally as their records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.operators.transactions import ITEMISED, Flow, batch_summaries
from orderloom.plans.batches import LOADED_BATCH
from orderloom.plans.merging import replace_keys
from orderloom.schemas import INT, build_schema
from orderloom.streaming.job import StreamJob

# Partition by ID range, since batches that arrive together have nearby IDs. The modulo caps
# the number of ranges at 256, even when IDs are scattered.
_ID_RANGE = "int(pmod(batch_id div 1000000, 256))"
_ROUTED_BATCH = build_schema(LOADED_BATCH, id_range=INT)


class BatchRouter(StreamJob):
    """Maintain a summary of each currently valid batch in ``loaded``, partitioned by route.

    A batch that exceeds the threshold moves to the other route. A single invalid record, however
    late, removes it permanently. Each micro-batch reads and rewrites only the affected ID ranges.
    """

    stateful = True
    # State grows by one row per batch, so store it in RocksDB rather than on the executor heap.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, root: str, flow: Flow = ITEMISED) -> None:
        super().__init__(spark, root)
        self.flow = flow
        self.loaded = self._table("loaded", _ROUTED_BATCH, ["route", "id_range"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return batch_summaries(stream_df, self.flow)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        summaries_df = batch_df.withColumn("id_range", expr(_ID_RANGE))
        id_ranges = {
            str(id_range)
            for (id_range,) in summaries_df.select("id_range").distinct().collect()
        }
        affected_partitions = [
            name
            for name in self.loaded.partitions()
            if name.rpartition("/")[2] in id_ranges
        ]
        replace_keys(
            self.loaded,
            summaries_df,
            "batch_id",
            summaries_df.filter("NOT failed"),
            within=affected_partitions,
        )
