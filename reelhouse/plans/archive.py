"""Compact the raw call logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.endpoints import Endpoint
from reelhouse.functions.values import utc_date
from reelhouse.operators.replies import REQUEST_KEY, union_call_logs
from reelhouse.operators.rows import newest
from reelhouse.sinks.table import Table


def compact_archive(logs: Mapping[Endpoint, DataFrame], target_path: str) -> Table:
    """Rewrite the logs as one table partitioned by endpoint and fetch date.

    Only the latest call per request is kept, with its body unchanged. ``attempts`` counts the
    calls made for the request.
    """
    calls_df = union_call_logs(logs)
    retried_df = (
        calls_df.groupBy(*REQUEST_KEY)
        .agg(
            F.count_distinct("response_id").alias("attempts"),
            F.max("response_id").alias("response_id"),
        )
        .where(F.col("attempts") > 1)
        .select("endpoint", "response_id", "attempts")
    )
    compacted_df = (
        newest(calls_df, REQUEST_KEY, "response_id")
        .join(retried_df, ["endpoint", "response_id"], "left")
        .fillna(1, ["attempts"])
        .withColumn("fetch_date", utc_date(F.col("fetched_at")))
    )
    archive = Table(
        calls_df.sparkSession, target_path, partition_by=["endpoint", "fetch_date"]
    )
    archive.replace(compacted_df)
    return archive
