"""Approximate aggregations and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.models import categories, forecast, likes, segments
from reelhouse.reports import sketches, tags
from reelhouse.sinks import console
from reelhouse.sinks.scratch import new_scratch_dir
from reelhouse.sources.tables import read_table


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct video counts."""
    daily_sketches = sketches.DailyVideoSketches(
        spark, new_scratch_dir(spark, "sketches")
    )
    daily_sketches.update(read_table(spark, data_dir, "landing_videos"))
    return daily_sketches.daily_estimates()


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate video duration percentiles by publication year."""
    return sketches.estimate_duration_percentiles(
        read_table(spark, data_dir, "landing_videos")
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tags using fixed memory."""
    return tags.estimate_frequent_tags(
        tags.extract_video_tags(read_table(spark, data_dir, "video_responses"))
    )


def view_gain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a week-ahead forecast of the latest day's views, and print its error metrics."""
    backtest = forecast.backtest_views(read_table(spark, data_dir, "landing_videos"))
    console.show(forecast.compute_forecast_errors(backtest))
    return backtest


def like_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute hidden like counts, and also estimate the visible ones for comparison."""
    return likes.impute_likes(read_table(spark, data_dir, "landing_videos"))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's category with a classifier trained on titles."""
    landing_df = read_table(spark, data_dir, "landing_videos")
    return categories.classify_videos(
        read_table(spark, data_dir, "video_responses"), landing_df
    )


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by catalog size, typical views and typical duration."""
    return segments.segment_channels(read_table(spark, data_dir, "landing_videos"))
