"""Day-over-day growth metrics for video counters."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelhouse.functions.values import safe_divide, utc_date, parse_utc_timestamp
from reelhouse.operators.rows import prefilter_top_n, top
from reelhouse.operators.snapshots import (
    date_window,
    get_daily_records,
    day_range_window,
)

_GAIN_COLUMNS = {"views": "view_gain", "likes": "like_gain", "comments": "comment_gain"}


def compute_counter_deltas(landing_df: DataFrame) -> DataFrame:
    """Compute counter deltas since each video's previous observation; ``fell`` flags a decrease."""
    deltas = get_daily_records(landing_df).withColumns(
        {
            "previous_date": _lag_by_date("snapshot_date"),
            **{
                gain_col: F.col(total_col) - _lag_by_date(total_col)
                for total_col, gain_col in _GAIN_COLUMNS.items()
            },
        }
    )
    days = F.datediff("snapshot_date", "previous_date").cast("bigint")
    return deltas.where(F.col("previous_date").isNotNull()).select(
        "video_id",
        "snapshot_date",
        "handle",
        "previous_date",
        days.alias("days"),
        *_GAIN_COLUMNS.values(),
        (F.col("view_gain") / days).alias("views_per_day"),
        (F.least(*_GAIN_COLUMNS.values(), F.lit(0)) < 0).alias("fell"),
    )


def rank_trending_videos(landing_df: DataFrame, n: int = 100) -> DataFrame:
    """Return each day's top ``n`` videos by view gain, with their rank on the previous day."""

    def previous_day_value(column: str) -> Column:
        is_consecutive = _lag_by_date("snapshot_date") == F.date_sub("snapshot_date", 1)
        return F.when(is_consecutive, _lag_by_date(column))

    gains = get_daily_records(landing_df).withColumn(
        "gain", F.col("views") - previous_day_value("views")
    )
    positive_gains = gains.where(F.col("gain") > 0)
    date_key = ["snapshot_date"]
    order_by = [F.desc("gain"), "video_id"]
    # Safe to collect: there is only one row per date.
    daily_counts = [
        row["count"] for row in landing_df.groupBy(*date_key).count().collect()
    ]
    candidates = prefilter_top_n(
        positive_gains, date_key, order_by, n, "video_id", daily_counts
    )
    return top(candidates, date_key, order_by, n, "place").select(
        "snapshot_date",
        "place",
        "video_id",
        "handle",
        "title",
        "gain",
        previous_day_value("place").alias("previous_place"),
    )


def interpolate_first_week_views(landing_df: DataFrame) -> DataFrame:
    """Interpolate each video's views seven days after publication from the nearest observations."""
    latest_values = {
        name: F.last(name).over(_unbounded_video_window())
        for name in ("handle", "publishedAt")
    }
    target_date = F.col("target_date")
    date = F.col("snapshot_date")
    observations = (
        get_daily_records(landing_df)
        .withColumns(
            {
                **latest_values,
                "first_date": F.first(date).over(_unbounded_video_window()),
            }
        )
        .withColumn(
            "target_date",
            F.date_add(utc_date(parse_utc_timestamp(F.col("publishedAt"))), 7),
        )
        # Most videos predate the snapshot history, so their target date precedes all observations.
        .where((target_date >= F.col("first_date")) & F.col("views").isNotNull())
    )
    before_date, after_date = (
        F.when(condition, date)
        for condition in (date <= target_date, date >= target_date)
    )
    nearest = observations.groupBy("video_id", "handle", "target_date").agg(
        F.max(before_date).alias("before_date"),
        F.min(after_date).alias("after_date"),
        F.max_by("views", before_date).alias("before"),
        F.min_by("views", after_date).alias("after"),
    )
    fraction = safe_divide(
        F.datediff(target_date, "before_date"), F.datediff("after_date", "before_date")
    )
    views = F.col("before") + (F.col("after") - F.col("before")) * F.coalesce(
        fraction, F.lit(0.0)
    )
    return nearest.dropna().withColumn("views_day7", views).drop("before", "after")


def compute_title_change_effects(landing_df: DataFrame) -> DataFrame:
    """Compare view gains over the three days before and after each title change."""

    def views_at_offset(offset_days: int) -> Column:
        return F.max("views").over(day_range_window(offset_days, offset_days))

    ever_retitled = F.min("title").over(_unbounded_video_window()) != F.max(
        "title"
    ).over(_unbounded_video_window())
    observations = get_daily_records(landing_df).withColumn(
        "ever_retitled", ever_retitled
    )
    gains = observations.where("ever_retitled").select(
        "video_id",
        F.col("snapshot_date").alias("changed_on"),
        _lag_by_date("title").alias("old_title"),
        F.col("title").alias("new_title"),
        (views_at_offset(-1) - views_at_offset(-4)).alias("gain_before"),
        (views_at_offset(3) - F.col("views")).alias("gain_after"),
    )
    title_changes = gains.where(F.col("old_title") != F.col("new_title"))
    return title_changes.withColumn(
        "lift", safe_divide(F.col("gain_after"), F.col("gain_before"))
    )


def fit_growth_curves(
    landing_df: DataFrame,
    max_age: int = 60,
    min_points: int = 5,
    projected_age: int = 90,
) -> DataFrame:
    """Fit a power law to each video's early views by age in days and project future views."""
    age, views = F.col("age"), F.col("views")
    observations = get_daily_records(landing_df).withColumn(
        "age", F.datediff("snapshot_date", "published_on")
    )
    points = observations.where(age.between(1, max_age) & (views > 0))
    log_age, log_views = F.ln(age), F.ln(views)
    fits = points.groupBy("video_id").agg(
        F.count("*").alias("n_points"),
        F.regr_slope(log_views, log_age).alias("slope"),
        F.regr_intercept(log_views, log_age).alias("intercept"),
        F.regr_r2(log_views, log_age).alias("r2"),
        ((F.min(age) < F.max(age)) & (F.min(views) < F.max(views))).alias("varies"),
    )
    projected_views = F.exp(
        F.col("intercept") + F.col("slope") * F.ln(F.lit(projected_age))
    )
    valid_fits = fits.where(F.col("varies") & (F.col("n_points") >= min_points)).drop(
        "varies"
    )
    return valid_fits.withColumn(f"views_day{projected_age}", projected_views)


def _lag_by_date(column: str) -> Column:
    return F.lag(column).over(date_window())


def _unbounded_video_window() -> WindowSpec:
    return date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
