"""Change detection between a channel's snapshots.

Nearly every row is unchanged on the next calendar day. These rows are filtered out before
joining to the channel's snapshot dates, which keeps the join input small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.rows import lookup
from reelhouse.operators.snapshots import (
    CHANNEL_VIDEO_KEY,
    date_window,
    get_daily_records,
    get_snapshot_dates,
)


def build_change_feed(landing_df: DataFrame) -> DataFrame:
    """Return videos ``added``, ``removed`` or ``changed`` since the channel's previous snapshot."""
    video_window = date_window(CHANNEL_VIDEO_KEY)
    snapshot_date = F.col("snapshot_date")
    daily_records = get_daily_records(landing_df, CHANNEL_VIDEO_KEY).select(
        *CHANNEL_VIDEO_KEY,
        snapshot_date,
        F.struct("title", "duration").alias("content"),
        F.lag(F.struct("title", "duration")).over(video_window).alias("old_content"),
        F.lag(snapshot_date).over(video_window).alias("seen_before"),
        F.lead(snapshot_date).over(video_window).alias("seen_next"),
    )
    content = F.col("content")
    old_content = F.col("old_content")
    previous_seen_date = F.col("seen_before")
    next_seen_date = F.col("seen_next")
    is_unchanged = (
        content.eqNullSafe(old_content)
        & previous_seen_date.eqNullSafe(F.date_sub(snapshot_date, 1))
        & next_seen_date.eqNullSafe(F.date_add(snapshot_date, 1))
    )

    date_index = F.array_position("dates", snapshot_date) - 1
    previous_date = F.get("dates", date_index - 1)
    next_date = F.get("dates", date_index + 1)
    null_content = F.lit(None).cast("struct<title: string, duration: string>")
    added = _change_struct("added", snapshot_date, previous_date, null_content, content)
    changed = _change_struct(
        "changed", snapshot_date, previous_date, old_content, content
    )
    removed = _change_struct("removed", next_date, snapshot_date, content, null_content)
    changes = F.array(
        F.when(~previous_date.eqNullSafe(previous_seen_date), added),
        F.when(
            (previous_date == previous_seen_date) & ~content.eqNullSafe(old_content),
            changed,
        ),
        F.when(~next_date.eqNullSafe(next_seen_date), removed),
    )
    return (
        lookup(
            daily_records.where(~is_unchanged),
            get_snapshot_dates(landing_df),
            ["handle"],
        )
        .select(*CHANNEL_VIDEO_KEY, F.inline(F.array_compact(changes)))
        .selectExpr(
            "handle",
            "noticed_on AS snapshot_date",
            "video_id",
            "previous_date",
            "change",
            "old.title AS old_title",
            "new.title AS new_title",
            "old.duration AS old_duration",
            "new.duration AS new_duration",
        )
    )


def find_absence_spans(landing_df: DataFrame) -> DataFrame:
    """Return each span of consecutive channel snapshots missing a previously seen video."""
    observations = get_daily_records(landing_df, CHANNEL_VIDEO_KEY).select(
        *CHANNEL_VIDEO_KEY,
        F.col("snapshot_date").alias("last_seen"),
        F.lead("snapshot_date")
        .over(date_window(CHANNEL_VIDEO_KEY))
        .alias("returned_on"),
    )
    gaps = observations.where(
        ~F.col("returned_on").eqNullSafe(F.date_add("last_seen", 1))
    )
    # Zero-based indexes into the channel's snapshot dates; the end is exclusive.
    start_index = F.array_position("dates", F.col("last_seen"))
    end_index = F.coalesce(
        F.array_position("dates", F.col("returned_on")) - 1, F.size("dates")
    )
    return (
        lookup(gaps, get_snapshot_dates(landing_df), ["handle"])
        .where(end_index > start_index)
        .select(
            "handle",
            "video_id",
            F.get("dates", start_index).alias("missing_from"),
            F.get("dates", end_index - 1).alias("missing_to"),
            (end_index - start_index).alias("n_snapshots"),
            "last_seen",
            "returned_on",
        )
    )


def _change_struct(
    change_type: str,
    detected_date: Column,
    previous_date: Column,
    old: Column,
    new: Column,
) -> Column:
    return F.struct(
        detected_date.alias("noticed_on"),
        previous_date.alias("previous_date"),
        F.lit(change_type).alias("change"),
        old.alias("old"),
        new.alias("new"),
    )
