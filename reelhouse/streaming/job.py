"""Shared streaming infrastructure: checkpointing and exactly-once upserts."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.operators.rows import lookup, newest
from reelhouse.sinks.table import Table

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and output under ``root``.

    Restarting with the same root resumes from the checkpoint. Spark replays the last unfinished
    micro-batch with the same ID, and each table skips batches it has already committed.
    """

    # The input tables that ``plan`` takes as streams, in order.
    inputs: tuple[str, ...]
    # Input columns that the job doesn't need.
    unused_columns: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, root: str):
        self.root = root

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to write."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output as of the last committed micro-batch."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        max_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job, using the RocksDB state store unless the session sets another.

        Args:
            every: A trigger interval such as ``"1 minute"``. If omitted, the job processes the
                available data and stops.
            max_partitions: Caps the session's shuffle partition count for this job. The number of
                state partitions is fixed at the first start, and each writes files in every batch.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.foreachBatch(self.write)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
        )
        conf = streams[0].sparkSession.conf
        # A query copies the session config on start, so the overrides are only needed until then.
        with _start_lock:
            n_partitions = int(conf.get(_SHUFFLE_PARTITIONS_CONF))
            original = {
                key: conf.get(key, None)
                for key in (_SHUFFLE_PARTITIONS_CONF, _STATE_STORE_PROVIDER_CONF)
            }
            overrides = {
                _SHUFFLE_PARTITIONS_CONF: min(
                    n_partitions, max_partitions or n_partitions
                ),
                _STATE_STORE_PROVIDER_CONF: original[_STATE_STORE_PROVIDER_CONF]
                or _ROCKSDB_PROVIDER,
            }
            for key, value in overrides.items():
                conf.set(key, value)
            try:
                return writer.start()
            finally:
                for key, value in original.items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)


def drain(batch: DataFrame) -> None:
    """Evaluate a batch and discard the output. Spark only updates state for evaluated batches."""
    batch.write.format("noop").mode("append").save()


class UpsertTable:
    """A merge-on-read table with one row per key, where write cost scales with the changed rows.

    Changes are appended as deltas, and reads keep the latest row per key. Once more than
    ``max_deltas`` batches have accumulated, the next upsert compacts them.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], max_deltas: int = 32
    ):
        self.table = Table(spark, root)
        self._keys = keys
        self._max_deltas = max_deltas

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace ``rows`` unless their batch is already committed."""
        changes = rows.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
        if self.table.has_batch(batch_id):
            drain(rows)
        elif self.table.n_appends() > self._max_deltas:
            merged = newest(
                self.table.read().unionByName(changes), self._keys, "_batch_id"
            )
            self.table.replace(merged, batch_id)
        else:
            self.table.append(changes, batch_id)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``among``."""
        df = self.table.read()
        if among is not None:
            df = lookup(df, among.select(*self._keys).distinct(), self._keys, "semi")
        return newest(df, self._keys, "_batch_id").drop("_batch_id")
