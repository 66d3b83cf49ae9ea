"""Approximate aggregates from mergeable sketches, avoiding the shuffle cost of exact results."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.rows import collect_distinct_dates
from reelhouse.operators.snapshots import get_current_videos
from reelhouse.sinks.table import Table

# 2**15 HyperLogLog buckets: at most 16 KB a day, for a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Bounds the rank error of each percentile to 0.1% of the video count.
_QUANTILE_ACCURACY = 1000


class DailyVideoSketches:
    """Persisted daily HyperLogLog sketches for estimating distinct videos over any date range."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(spark, root)

    def update(self, landing_df: DataFrame) -> None:
        """Upsert sketches by date. ``landing_df`` must contain all rows for the dates it covers."""
        sketches = landing_df.groupBy("snapshot_date").agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("video_id"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
        if self.table.exists():
            is_unaffected_date = ~F.col("snapshot_date").isin(
                collect_distinct_dates(landing_df)
            )
            sketches = sketches.unionByName(self.table.read().where(is_unaffected_date))
        self.table.replace(sketches)

    def videos_between(self, start: dt.date, end: dt.date) -> int:
        """Estimate the number of distinct videos seen from ``start`` to ``end``, inclusive."""
        sketches = self.table.read().where(F.col("snapshot_date").between(start, end))
        return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]

    def daily_estimates(self) -> DataFrame:
        """Estimate daily, trailing seven-day and cumulative distinct video counts for each date."""
        # An unpartitioned window is safe here because there is only one row per date.
        window = Window.orderBy(F.unix_date("snapshot_date"))

        def estimate_distinct_since(start_offset: int) -> Column:
            merged = F.hll_union_agg("sketch").over(
                window.rangeBetween(start_offset, 0)
            )
            return F.hll_sketch_estimate(merged)

        return self.table.read().select(
            "snapshot_date",
            "n_rows",
            F.hll_sketch_estimate("sketch").alias("videos_day"),
            estimate_distinct_since(-6).alias("videos_7d"),
            estimate_distinct_since(Window.unboundedPreceding).alias("videos_to_date"),
        )


def estimate_duration_percentiles(landing_df: DataFrame) -> DataFrame:
    """Estimate duration percentiles per publication year, plus an overall row with a null year."""
    videos = (
        get_current_videos(landing_df)
        .select(F.year("published_on").alias("year"), "length")
        .dropna()
    )
    estimates = F.percentile_approx(
        "length", list(PERCENTILES.values()), _QUANTILE_ACCURACY
    )
    per_year = videos.rollup("year").agg(
        F.count("*").alias("n_videos"), estimates.alias("lengths")
    )
    percentiles = (
        F.get("lengths", i).alias(name) for i, name in enumerate(PERCENTILES)
    )
    return per_year.select("year", "n_videos", *percentiles)
