"""Replay stored tables through a streaming job to backfill or rebuild its output."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sinks.scratch import new_scratch_dir
from reelhouse.sources.tables import (
    FILES_PER_BATCH,
    ROW_INDEX_COLUMN,
    read_table,
    stream_table,
    table_path,
)
from reelhouse.streaming.job import StreamJob


def replay(
    spark: SparkSession, job: StreamJob, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Run a new ``job`` on all its input in at least ``n_batches`` batches; return its output."""
    streams, total_partitions = [], 0
    for name in job.inputs:
        df = read_table(spark, data_dir, name)
        source_dir = table_path(data_dir, name)
        n_files = len(df._jdf.inputFiles())
        n_partitions = max(df.rdd.getNumPartitions(), 1)
        if n_files < n_batches:
            # A micro-batch reads whole files, so repartition a table that has too few of them.
            n_files = n_batches * n_partitions
            source_dir = new_scratch_dir(spark, name)
            df.repartition(n_files, ROW_INDEX_COLUMN).drop(
                *job.unused_columns
            ).write.parquet(source_dir)
        files_per_batch = min(n_files // n_batches, FILES_PER_BATCH)
        streams.append(stream_table(spark, source_dir, name, files_per_batch))
        total_partitions += n_partitions
    max_partitions = max(total_partitions, spark.sparkContext.defaultParallelism)
    job.start(*streams, max_partitions=max_partitions).awaitTermination()
    return job.read()
