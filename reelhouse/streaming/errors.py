"""Monitor the API's failure rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.endpoints import ENDPOINTS
from reelhouse.operators.replies import union_call_logs, call_succeeded
from reelhouse.streaming.job import StreamJob, UpsertTable

# Quota exceeded and rate limited.
THROTTLE_STATUS_CODES = (403, 429)

# Alert when a window meets the minimum sample size and at least one in five calls failed.
ALERT_MIN_CALLS = 5
ALERT_RATE_DENOMINATOR = 5


class ErrorWindows(StreamJob):
    """Counts calls and failures per endpoint in one-hour windows that slide every 15 minutes.

    Args:
        max_lateness: Watermark delay, such as ``"48 hours"``, that bounds state by dropping calls
            arriving later than that. By default no late calls are dropped, and every call ID is
            kept in the deduplication state.
    """

    inputs = tuple(endpoint.table for endpoint in ENDPOINTS)
    unused_columns = ("body",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, max_lateness: str | None = None):
        super().__init__(root)
        self._max_lateness = max_lateness
        self.windows = UpsertTable(
            spark, f"{root}/windows", ["endpoint", "window_start"]
        )

    def plan(self, *logs: DataFrame) -> DataFrame:
        dedup_keys = ["endpoint", "response_id", "fetched_at"]
        calls = union_call_logs(dict(zip(ENDPOINTS, logs))).select(
            *dedup_keys, "status", "elapsed_ms"
        )
        if self._max_lateness:
            calls = calls.withWatermark("fetched_at", self._max_lateness)
        counts = (
            calls.dropDuplicates(dedup_keys)
            .groupBy("endpoint", F.window("fetched_at", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("n_calls"),
                F.count_if(~call_succeeded()).alias("n_failed"),
                F.count_if(F.col("status").isin(*THROTTLE_STATUS_CODES)).alias(
                    "n_throttled"
                ),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
        )
        n_calls = F.col("n_calls")
        n_failed = F.col("n_failed")
        return counts.select(
            "endpoint",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n_calls",
            "n_failed",
            "n_throttled",
            "max_elapsed_ms",
            (n_failed / n_calls).alias("failure_rate"),
            (
                (n_calls >= ALERT_MIN_CALLS)
                & (n_failed * ALERT_RATE_DENOMINATOR >= n_calls)
            ).alias("alert"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.windows.read()
