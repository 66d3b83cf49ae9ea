"""DataFrame helpers shared by several operators."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.file_tasks import FileSystemClient
from reelhouse.llm.arrays import limit_arrow_batch_size, rebatch_by_group
from reelhouse.sinks.scratch import save, new_scratch_dir
from reelhouse.sinks.storage import Storage
from reelhouse.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session with writes in progress: the number of writing threads and the original config value.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()

# Side inputs up to this size on disk are serialized into the task closure.
SHIPPED_BYTES = 1 << 22


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def text_key() -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id`` but have different text."""
    return F.xxhash64("text").alias("text_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``doc_id``, ``text`` and ``text_key``."""
    return docs.select(F.col("doc_id").cast("long"), "text", text_key())


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return save(rows)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the original setting when the last thread exits."""
    with _shuffle_cleanup_lock:
        n_threads, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _shuffle_cleanup_state[spark] = n_threads + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if n_threads := _shuffle_cleanup_state.pop(spark)[0] - 1:
                _shuffle_cleanup_state[spark] = n_threads, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def side_input(rows: DataFrame) -> Callable[[int], Iterator[pa.RecordBatch]]:
    """Materialize rows that every task needs and return a function that streams them in a task.

    The function takes the batch size in rows. Inputs up to ``SHIPPED_BYTES`` are serialized into
    the task closure. Tasks read larger ones from the shared scratch directory with PyArrow,
    bypassing the driver.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(rows.sparkSession, "side")
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(scratch_dir)
    storage = Storage(spark, scratch_dir)
    if storage.total_size(scratch_dir) <= SHIPPED_BYTES:
        table = (
            spark.read.schema(rows.schema)
            .parquet(scratch_dir)
            .toArrow()
            .combine_chunks()
        )
        return lambda batch_size: iter(table.to_batches(batch_size))
    absolute_dir = storage.absolute(scratch_dir)

    def read_batches(batch_size: int) -> Iterator[pa.RecordBatch]:
        fs = FileSystemClient()
        for path in sorted(
            e.path for e in fs.entries(absolute_dir) if e.path.endswith(".parquet")
        ):
            with fs.open(path) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    batch_size, use_threads=False
                )

    return read_batches


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to sorted batches of complete groups. The caller must bound the group size.

    Unlike ``applyInArrow``, this passes many groups per call to reduce overhead for small groups.
    """
    limit_arrow_batch_size(rows.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(work, rebatch_by_group(batches, keys))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )
