"""Shared helpers for starting streaming queries and writing micro-batches."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.tables import Partitioning, Table, WriteMetrics

BY_BATCH = Partitioning("batch_id", regroup=False)
# Process a backlog in micro-batches of this size to limit the work lost on interruption.
BYTES_PER_BATCH = 256 * 2**30

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatchQuery:
    """A streaming DataFrame and its `foreachBatch` handler, checkpointed in the warehouse."""

    warehouse: Warehouse
    name: str
    rows: DataFrame
    write: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '5 minutes', or else `availableNow`."""
        spark = self.warehouse.spark
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.path("checkpoints", self.name))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self.write)
        )
        # Default to an on-disk state store with one partition per core, unless the session
        # overrides it. A query retains the configuration it was started with.
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
        with _QUERY_START_LOCK, _default_settings(spark, defaults):
            return writer.start()

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run."""
        self.start().awaitTermination()


def write_batch(table: Table, rows: DataFrame, batch_id: int | str) -> WriteMetrics:
    """Append unkeyed rows idempotently, in a per-batch partition that is overwritten on replay.

    A replayed batch contains the same rows, so no partition needs to be listed or cleared.
    """
    return table.overwrite_touched(
        rows.withColumn(BY_BATCH.column, F.lit(str(batch_id)))
    )


@contextmanager
def _default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
