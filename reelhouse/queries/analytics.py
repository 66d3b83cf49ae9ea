"""Analytics queries for channels, videos and tags."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.reports import (
    changes,
    channels,
    growth,
    handles,
    payload,
    series,
    tags,
    videos,
)
from reelhouse.sources.tables import read_table


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos added, removed or changed since their channel's previous snapshot."""
    return changes.build_change_feed(read_table(spark, data_dir, "landing_videos"))


def video_absence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a video was missing from its channel, and whether it reappeared."""
    return changes.find_absence_spans(read_table(spark, data_dir, "landing_videos"))


def daily_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view, like and comment deltas between a video's observations."""
    return growth.compute_counter_deltas(read_table(spark, data_dir, "landing_videos"))


def daily_counter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's daily counter series, with gaps linearly interpolated and flagged."""
    return series.interpolate_daily_series(
        read_table(spark, data_dir, "landing_videos")
    )


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's 100 fastest-growing videos, including their previous day's rank."""
    return growth.rank_trending_videos(read_table(spark, data_dir, "landing_videos"))


def first_week_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each video's view count seven days after publication."""
    return growth.interpolate_first_week_views(
        read_table(spark, data_dir, "landing_videos")
    )


def retitle_view_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare view gains in the three days before and after each title change."""
    return growth.compute_title_change_effects(
        read_table(spark, data_dir, "landing_videos")
    )


def view_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth curve for each new video and project it to day 90."""
    return growth.fit_growth_curves(read_table(spark, data_dir, "landing_videos"))


def channel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each snapshot's video count, duration, counter totals and median views."""
    return channels.build_daily_summary(read_table(spark, data_dir, "landing_videos"))


def channel_rolling_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's rolling seven-day view gains with the previous seven days."""
    return channels.compute_rolling_growth(
        read_table(spark, data_dir, "landing_videos")
    )


def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed videos in each channel's latest snapshot."""
    return channels.get_top_videos(read_table(spark, data_dir, "landing_videos"))


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's upload intervals and longest weekly streak."""
    return channels.compute_upload_cadence(
        read_table(spark, data_dir, "landing_videos")
    )


def upload_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up uploads, duration and views by channel, year and month, with subtotals."""
    return channels.roll_up_uploads(read_table(spark, data_dir, "landing_videos"))


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each channel's views are in its top videos."""
    return channels.compute_view_concentration(
        read_table(spark, data_dir, "landing_videos")
    )


def engagement_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise views, likes and comments by video duration."""
    return videos.compute_engagement_by_duration(
        read_table(spark, data_dir, "landing_videos")
    )


def publish_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise videos by publish time, with performance relative to their channel's mean."""
    return videos.summarise_publishing_hours(
        read_table(spark, data_dir, "landing_videos")
    )


def breakout_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with five times the typical views of their channel's preceding uploads."""
    return videos.find_breakout_videos(read_table(spark, data_dir, "landing_videos"))


def reupload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match videos reuploaded under a new id to their originals."""
    return videos.find_reuploads(read_table(spark, data_dir, "landing_videos"))


def video_details_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response fields dropped during landing into one typed row per video."""
    return payload.extract_video_details(read_table(spark, data_dir, "video_responses"))


def category_language_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalog by category, audio language and definition, with all subtotals."""
    return payload.build_catalog_cube(read_table(spark, data_dir, "video_responses"))


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and view statistics for each tag."""
    return tags.compute_tag_statistics(
        tags.extract_video_tags(read_table(spark, data_dir, "video_responses"))
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring tags, as suggestions for tagging new videos."""
    video_tags = tags.extract_video_tags(read_table(spark, data_dir, "video_responses"))
    return tags.compute_tag_cooccurrence(video_tags)


def handle_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group handles linked by spelling variants, renames and ownership changes."""
    return handles.find_alias_groups(read_table(spark, data_dir, "channel_responses"))


def channel_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank handles by their mentions in descriptions, to help choose which to track next."""
    runs = read_table(spark, data_dir, "extract_runs")
    return handles.rank_handles_by_mentions(
        runs, read_table(spark, data_dir, "video_responses")
    )
