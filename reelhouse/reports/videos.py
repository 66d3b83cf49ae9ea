"""Reports comparing videos in the current catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import normalize_title
from reelhouse.functions.values import safe_divide, utc_hour, to_wide_decimal
from reelhouse.operators.ordered import (
    aggregate_with_median,
    array_median,
    with_preceding_values,
)
from reelhouse.operators.rows import evaluate_once, repartition_by_size, lookup
from reelhouse.operators.skew import transform_with_skew_split
from reelhouse.operators.snapshots import get_current_videos
from reelhouse.schemas import COUNTER_COLUMNS
from reelhouse.sinks.scratch import checkpoint

# Inclusive upper bound of each duration bucket, in seconds. Anything longer is "very_long".
DURATION_BUCKETS = {"clip": 60, "short": 240, "medium": 1200, "long": 3600}


def compute_engagement_by_duration(landing_df: DataFrame) -> DataFrame:
    """Compute median views, likes per view and comments per view for each duration bucket."""
    bucket = F.when(F.col("length").isNull(), "unknown")
    for name, max_seconds in DURATION_BUCKETS.items():
        bucket = bucket.when(F.col("length") <= max_seconds, name)
    videos = get_current_videos(landing_df).select(
        bucket.otherwise("very_long").alias("band"), *COUNTER_COLUMNS
    )

    def rate_per_view(name: str) -> Column:
        both_present = F.col(name).isNotNull() & F.col("views").isNotNull()
        return safe_divide(
            *(
                F.sum(F.when(both_present, to_wide_decimal(F.col(c))))
                for c in (name, "views")
            )
        )

    return aggregate_with_median(
        checkpoint(videos),
        ["band"],
        "views",
        "median_views",
        F.count("*").alias("n_videos"),
        rate_per_view("likes").alias("like_rate"),
        rate_per_view("comments").alias("comment_rate"),
    ).select("band", "n_videos", "median_views", "like_rate", "comment_rate")


def summarise_publishing_hours(landing_df: DataFrame) -> DataFrame:
    """Count videos by UTC weekday (1 is Monday) and hour, with views relative to channel mean."""
    slot_columns = {
        "weekday": F.weekday("published_on") + 1,
        "hour": utc_hour(F.col("published_at")),
    }
    slot_totals = (
        get_current_videos(landing_df)
        .dropna(subset=["views", "published_at"])
        .withColumns(slot_columns)
        .groupBy("handle", *slot_columns)
        .agg(
            F.count("*").alias("n"),
            F.sum(to_wide_decimal(F.col("views"))).alias("views"),
        )
    )
    # Window partitions are small: each channel now has at most one row per hour of the week.
    channel_window = Window.partitionBy("handle")
    mean_views = safe_divide(
        F.sum("views").over(channel_window), F.sum("n").over(channel_window)
    )
    n_compared = F.sum(F.when(F.col("relative").isNotNull(), F.col("n")))
    return (
        slot_totals.withColumn("relative", safe_divide(F.col("views"), mean_views))
        .groupBy(*slot_columns)
        .agg(
            F.sum("n").alias("n_videos"),
            F.count("*").alias("n_channels"),
            safe_divide(F.sum("relative"), n_compared).alias("mean_relative_views"),
        )
    )


def find_breakout_videos(
    landing_df: DataFrame,
    factor: int = 5,
    lookback: int = 10,
    min_prior_uploads: int = 5,
) -> DataFrame:
    """Find videos with at least ``factor`` times the median views of a channel's recent uploads."""
    videos = get_current_videos(landing_df).select(
        "video_id", "handle", "title", "views", "published_at"
    )
    valid_videos = checkpoint(videos.dropna(subset=["views", "published_at"]))
    views = F.col("views")
    baseline = F.col("baseline")
    return (
        with_preceding_values(
            valid_videos, ["handle"], ["published_at", "video_id"], "views", lookback
        )
        .where(F.size("preceding") >= min_prior_uploads)
        .withColumn("baseline", array_median(F.col("preceding")))
        .where((baseline > 0) & (views >= factor * baseline))
        .withColumn("ratio", safe_divide(views, baseline))
        .drop("published_at", "preceding")
    )


def find_reuploads(landing_df: DataFrame) -> DataFrame:
    """Find videos with the same normalised title and duration, and link each to the earliest one.

    Unskewed groups use window functions over size-bounded partitions. Groups too large for that
    are aggregated map-side, and the result is joined back to their videos.
    """
    duplicate_key = ["words", "length"]
    videos = checkpoint(
        evaluate_once(
            get_current_videos(landing_df), words=normalize_title(F.col("title"))
        )
        .where((F.col("words") != "") & (F.col("length") > 0))
        .select("video_id", "handle", "published_at", *duplicate_key)
    )
    is_undated = F.col("published_at").isNull().alias("undated")
    aggregations = {
        "original": F.min(F.struct(is_undated, "published_at", "video_id", "handle")),
        "group_size": F.count("*"),
    }

    def aggregate_over_window(unskewed_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*duplicate_key)
        repartitioned = repartition_by_size(unskewed_df, duplicate_key, videos.count())
        return repartitioned.withColumns(
            {name: expr.over(group_window) for name, expr in aggregations.items()}
        )

    def aggregate_and_join(skewed_df: DataFrame) -> DataFrame:
        agg_columns = (expr.alias(name) for name, expr in aggregations.items())
        return lookup(
            skewed_df,
            skewed_df.groupBy(*duplicate_key).agg(*agg_columns),
            duplicate_key,
        )

    grouped = transform_with_skew_split(
        videos, duplicate_key, aggregate_over_window, aggregate_and_join
    )
    return grouped.where(F.col("group_size") > 1).select(
        "video_id",
        "handle",
        F.col("original.video_id").alias("original_id"),
        "group_size",
        (F.col("handle") == F.col("original.handle")).alias("same_channel"),
    )
