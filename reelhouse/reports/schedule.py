"""Scheduling of the next full extraction within a daily API call quota."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.endpoints import PAGE_SIZE
from reelhouse.functions.values import integer_divide
from reelhouse.operators.ordered import with_running_totals
from reelhouse.operators.rows import lookup
from reelhouse.schemas import SNAPSHOT_KEY
from reelhouse.sinks.scratch import save


def build_refresh_schedule(landing_df: DataFrame, daily_quota: int) -> DataFrame:
    """Queue all handles, stalest first, and assign their API calls to days.

    Each handle is estimated to cost one lookup, plus a page request and a details request per 50
    videos in its latest snapshot. Every day but the last uses the full quota, so a handle's calls
    may span from ``first_day`` to a later ``last_day``. Queue positions and days are 1-based.
    Running totals for a long queue are range-partitioned, so no single task holds all of it.
    """
    if daily_quota < 1:
        raise ValueError("daily_quota must be positive")
    latest_dates = landing_df.groupBy("handle").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    latest_rows = lookup(
        landing_df, latest_dates, SNAPSHOT_KEY, "semi"
    ).withColumnRenamed("snapshot_date", "last_date")
    video_counts = latest_rows.groupBy("handle", "last_date").agg(
        F.count_distinct("video_id").alias("n_videos")
    )
    n_calls = 1 + 2 * integer_divide(F.col("n_videos") + PAGE_SIZE - 1, PAGE_SIZE)
    queue = save(video_counts.withColumns({"calls": n_calls, "queue": F.lit(0)}))
    measures = {"calls": F.col("calls"), "handles": F.lit(1)}
    calls_before = F.col("calls_before")
    return with_running_totals(
        queue, ["queue"], ["last_date", "handle"], measures
    ).select(
        *video_counts.columns,
        "calls",
        (F.col("handles_before") + 1).alias("place"),
        (integer_divide(calls_before, daily_quota) + 1).alias("first_day"),
        (integer_divide(calls_before + F.col("calls") - 1, daily_quota) + 1).alias(
            "last_day"
        ),
    )
