"""Base views of the landing history used by reports.

A video may appear twice in a snapshot, or under two handles on the same day. Deduplication keeps
the most recently loaded row, the one with the highest ``row_id``. A video then has at most one
row per day, so the size of a per-video window is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelhouse.functions.durations import length_seconds
from reelhouse.functions.values import counter, utc_date, parse_utc_timestamp
from reelhouse.operators.rows import fits_one_task, repartition_by_size, newest
from reelhouse.operators.skew import transform_with_skew_split
from reelhouse.schemas import COUNTER_COLUMNS, SNAPSHOT_KEY

VIDEO_KEY = ("video_id",)
# The id comes first because sorts are fastest when the leading key has high cardinality.
CHANNEL_VIDEO_KEY = ("video_id", "handle")


def with_typed_values(landing_df: DataFrame) -> DataFrame:
    """Add typed columns parsed from the landing strings. The optimizer prunes any unused ones."""
    published_at = parse_utc_timestamp(F.col("publishedAt"))
    return landing_df.withColumns(
        {
            **{
                name: counter(F.col(raw_col))
                for name, raw_col in COUNTER_COLUMNS.items()
            },
            "length": length_seconds(F.col("duration")),
            "published_at": published_at,
            "published_on": utc_date(published_at),
        }
    )


def get_current_videos(landing_df: DataFrame) -> DataFrame:
    """Return each video's row from the latest snapshot that contains it, with typed values.

    Inputs too large for one task are repartitioned first. Otherwise each task would sort all the
    rows it scans, however many its files decompress to.
    """
    if not fits_one_task(n_rows := landing_df.count()):
        landing_df = repartition_by_size(
            deduplicate_hot_videos(landing_df), VIDEO_KEY, n_rows
        )
    return with_typed_values(newest(landing_df, VIDEO_KEY, "snapshot_date", "row_id"))


def get_snapshot_videos(landing_df: DataFrame) -> DataFrame:
    """Return each snapshot's deduplicated videos, with typed values."""
    return with_typed_values(newest(landing_df, [*SNAPSHOT_KEY, "video_id"], "row_id"))


def get_daily_records(
    landing_df: DataFrame, keys: Sequence[str] = VIDEO_KEY
) -> DataFrame:
    """Return one row per date and key (video, or video and channel), with typed values.

    The result is partitioned and sorted for ``date_window(keys)``, so per-video windows and
    aggregates need no further shuffle.
    """
    return with_typed_values(deduplicate_daily(landing_df, keys))


def deduplicate_daily(
    landing_df: DataFrame, keys: Sequence[str] = VIDEO_KEY
) -> DataFrame:
    """Like ``get_daily_records`` without typed values, for inputs with only some landing columns."""
    partitioned_df = repartition_by_size(
        deduplicate_hot_videos(landing_df, keys), keys, landing_df.count()
    )
    return _deduplicate_snapshots(partitioned_df, keys)


def deduplicate_hot_videos(
    landing_df: DataFrame, keys: Sequence[str] = VIDEO_KEY
) -> DataFrame:
    """Deduplicate the videos that have too many rows to fit in one task."""
    return transform_with_skew_split(
        landing_df, keys, lambda df: df, lambda df: _deduplicate_snapshots(df, keys)
    )


def date_window(keys: Sequence[str] = VIDEO_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by snapshot date."""
    return Window.partitionBy(*keys).orderBy("snapshot_date")


def day_number_window(keys: Sequence[str] = VIDEO_KEY) -> WindowSpec:
    """Like ``date_window``, but ordered by epoch day for use alongside ``day_range_window``."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("snapshot_date"))


def day_range_window(
    start: int, end: int, keys: Sequence[str] = VIDEO_KEY
) -> WindowSpec:
    """Return a per-key window from ``start`` through ``end`` calendar days after the current row."""
    return day_number_window(keys).rangeBetween(start, end)


def latest_snapshot_date(df: DataFrame) -> Column:
    """Return the maximum ``snapshot_date`` of ``df`` as a scalar subquery."""
    return df.agg(F.max("snapshot_date")).scalar()


def get_snapshot_dates(landing_df: DataFrame) -> DataFrame:
    """Return each handle with its snapshot ``dates`` in ascending order."""
    dates_df = landing_df.select("handle", "snapshot_date").distinct()
    return dates_df.groupBy("handle").agg(
        F.sort_array(F.collect_list("snapshot_date")).alias("dates")
    )


def _deduplicate_snapshots(landing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return newest(landing_df, [*keys, "snapshot_date"], "row_id")
