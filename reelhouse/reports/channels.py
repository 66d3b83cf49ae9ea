"""Channel-level metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.values import safe_divide, integer_divide, to_wide_decimal
from reelhouse.operators.ordered import (
    aggregate_with_median,
    with_running_totals,
    with_preceding_values,
)
from reelhouse.operators.rows import lookup, top
from reelhouse.operators.skew import transform_with_skew_split
from reelhouse.operators.snapshots import (
    CHANNEL_VIDEO_KEY,
    date_window,
    get_current_videos,
    get_daily_records,
    day_range_window,
    get_snapshot_videos,
)
from reelhouse.schemas import COUNTER_COLUMNS, SNAPSHOT_KEY
from reelhouse.sinks.scratch import checkpoint, save


def build_daily_summary(landing_df: DataFrame) -> DataFrame:
    """Return the video count, total duration, counter totals and median views per snapshot."""
    aggregations = (
        F.count("*").alias("n_videos"),
        F.sum("length").alias("total_seconds"),
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS),
        (F.count("*") - F.count("likes")).alias("n_likes_hidden"),
    )

    def aggregate_unskewed(df: DataFrame) -> DataFrame:
        videos = get_snapshot_videos(df.repartition(*SNAPSHOT_KEY))
        return videos.groupBy(*SNAPSHOT_KEY).agg(
            *aggregations, F.median("views").alias("median_views")
        )

    def aggregate_skewed(df: DataFrame) -> DataFrame:
        videos = save(
            get_snapshot_videos(df).select(*SNAPSHOT_KEY, "length", *COUNTER_COLUMNS)
        )
        return aggregate_with_median(
            videos, SNAPSHOT_KEY, "views", "median_views", *aggregations
        )

    return transform_with_skew_split(
        landing_df, SNAPSHOT_KEY, aggregate_unskewed, aggregate_skewed
    )


def compute_rolling_growth(landing_df: DataFrame) -> DataFrame:
    """Compute each snapshot's view gain, with rolling sums for the last and prior seven days.

    Only videos present in both a snapshot and the previous one contribute to its gain.
    """
    video_window = date_window(CHANNEL_VIDEO_KEY)
    channel_key = ["handle"]
    deltas = get_daily_records(landing_df, CHANNEL_VIDEO_KEY).select(
        *SNAPSHOT_KEY,
        F.lag("snapshot_date").over(video_window).alias("since"),
        (F.col("views") - F.lag("views").over(video_window)).alias("gain"),
    )
    previous_date = F.max("snapshot_date").over(
        day_range_window(Window.unboundedPreceding, -1, channel_key)
    )
    gains = (
        deltas.groupBy(*SNAPSHOT_KEY, "since")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("consecutive", F.col("since") == previous_date)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            _coalesce_zero(F.sum(F.when(F.col("consecutive"), F.col("gain")))).alias(
                "gain"
            )
        )
    )
    rolling_sums = {
        "gain_7d": F.sum("gain").over(day_range_window(-6, 0, channel_key)),
        "gain_prior_7d": _coalesce_zero(
            F.sum("gain").over(day_range_window(-13, -7, channel_key))
        ),
    }
    return gains.withColumns(rolling_sums).withColumn(
        "growth", safe_divide(*map(F.col, rolling_sums))
    )


def get_top_videos(landing_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most viewed videos in each channel's latest snapshot, with view share."""
    # Materialise so the planner has size statistics before deciding to shuffle the full history.
    latest_dates = save(
        landing_df.groupBy("handle").agg(F.max("snapshot_date").alias("snapshot_date"))
    )
    latest_rows = get_snapshot_videos(
        lookup(landing_df, latest_dates, SNAPSHOT_KEY, "semi")
    )
    videos = checkpoint(
        latest_rows.select(*SNAPSHOT_KEY, "video_id", "title", "views").dropna(
            subset="views"
        )
    )
    totals = videos.groupBy("handle").agg(
        F.sum(to_wide_decimal(F.col("views"))).alias("total")
    )
    ranked = top(videos, ["handle"], [F.desc("views"), "video_id"], n, "place")
    view_share = safe_divide(F.col("views"), F.col("total")).alias("view_share")
    return ranked.join(totals, "handle").select(
        "handle", "place", "snapshot_date", "video_id", "title", "views", view_share
    )


def compute_upload_cadence(landing_df: DataFrame) -> DataFrame:
    """Compute the gaps between uploads and the longest weekly upload streak per channel."""
    uploads = checkpoint(
        get_current_videos(landing_df)
        .select(*CHANNEL_VIDEO_KEY, "published_at", "published_on")
        .dropna()
    )
    gap_seconds = F.unix_seconds("published_at") - F.unix_seconds(F.get("preceding", 0))
    with_previous = with_preceding_values(
        uploads, ["handle"], ["published_at", "video_id"], "published_at", 1
    )
    channel_stats = aggregate_with_median(
        with_previous.withColumn("gap", gap_seconds),
        ["handle"],
        "gap",
        "median_gap_seconds",
        F.count("*").alias("n_uploads"),
        F.min("published_at").alias("first_upload"),
        F.max("published_at").alias("last_upload"),
        F.max("gap").alias("max_gap_seconds"),
    )
    return channel_stats.join(_compute_longest_streaks(uploads), "handle").select(
        "handle",
        "n_uploads",
        "first_upload",
        "last_upload",
        "median_gap_seconds",
        "max_gap_seconds",
        "longest_week_streak",
    )


def _compute_longest_streaks(uploads: DataFrame) -> DataFrame:
    weeks = uploads.select(
        "handle", F.next_day("published_on", "Monday").alias("end")
    ).distinct()
    # Gaps and islands: subtracting the row number in weeks maps consecutive weeks to the same date.
    week_no = F.row_number().over(Window.partitionBy("handle").orderBy("end"))
    streaks = weeks.withColumn("streak", F.date_sub("end", 7 * week_no)).groupBy(
        "handle", "streak"
    )
    return (
        streaks.count()
        .groupBy("handle")
        .agg(F.max("count").alias("longest_week_streak"))
    )


def roll_up_uploads(landing_df: DataFrame) -> DataFrame:
    """Sum uploads, duration and views by channel, year and month, with subtotals per ``level``."""
    published_on = F.col("published_on")
    measures = {
        "n_videos": F.count("*"),
        "total_seconds": F.sum("length"),
        "views": F.sum("views"),
    }
    monthly_totals = (
        get_current_videos(landing_df)
        .where(published_on.isNotNull())
        .groupBy(
            "handle",
            F.year(published_on).alias("year"),
            F.month(published_on).alias("month"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    # A zero-count placeholder ensures the rollup emits a grand total even for empty input.
    placeholder_row = landing_df.sparkSession.range(1).select(
        F.lit(0).alias("n_videos")
    )
    level = (
        F.when(F.grouping("handle") == 1, "all")
        .when(F.grouping("year") == 1, "channel")
        .when(F.grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        monthly_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("handle", "year", "month")
        .agg(
            level.alias("level"),
            *(_coalesce_zero(F.sum(name)).alias(name) for name in measures),
        )
        .where((F.col("n_videos") > 0) | (F.col("level") == "all"))
        .select("level", "handle", "year", "month", *measures)
    )


def compute_view_concentration(landing_df: DataFrame) -> DataFrame:
    """Compute each channel's top-video share, video count for 80% of views and Gini coefficient."""
    videos = checkpoint(
        get_current_videos(landing_df).select(*CHANNEL_VIDEO_KEY, "views").dropna()
    )
    views = F.col("views")
    n_videos = F.col("n_videos")
    total_views = F.col("total_views")
    running_totals = with_running_totals(
        videos, ["handle"], ["views", "video_id"], {"n": F.lit(1), "sum": views}
    ).withColumnsRenamed({"n_total": "n_videos", "sum_total": "total_views"})
    # Exclude the least viewed videos while their cumulative views are at most 20% of the total.
    in_top_80_percent = F.col("sum_before") + views > integer_divide(total_views, 5)
    gini_term = to_wide_decimal(2 * F.col("n_before") + 1 - n_videos) * views
    return (
        running_totals.where(total_views > 0)
        .groupBy("handle", n_videos, total_views)
        .agg(
            (F.max(views) / total_views).alias("top_share"),
            F.count_if(in_top_80_percent).alias("n_for_80_percent"),
            (F.sum(gini_term).cast("double") / n_videos / total_views).alias("gini"),
        )
    )


def _coalesce_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))
