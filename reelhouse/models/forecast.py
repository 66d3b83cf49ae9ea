"""Forecast each video's views one week ahead.

Weekly growth depends mostly on a video's age and recent growth rate. The model is a lookup table
of median historical growth, bucketed by those two features. The median minimizes absolute error
and is robust to outliers such as viral videos.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.models.holdout import mean_absolute_log_error
from reelhouse.operators.rows import lookup
from reelhouse.operators.snapshots import (
    get_daily_records,
    day_range_window,
    day_number_window,
)
from reelhouse.sinks.scratch import checkpoint, save

HORIZON_DAYS = 7

# Buckets with fewer examples fall back to the next coarser rollup level.
_MIN_TRAINING_EXAMPLES = 10

# Round growth to this many decimals to limit the distinct values held by the exact median.
_GROWTH_DECIMALS = 4

# Daily growth below this rate is considered negligible.
_MIN_GROWTH_RATE = 5e-5

_BUCKET_COLUMNS = ("age_band", "pace_band")


def forecast_views(landed: DataFrame, origin: dt.date) -> DataFrame:
    """Forecast views one week after ``origin`` for each video with a view count on that date.

    The forecast uses no data after ``origin``. If ``landed`` covers the target date, the observed
    count is returned as ``actual_views``.
    """
    day = F.col("snapshot_date")
    observed = _with_features(get_daily_records(landed).dropna(subset="views"))
    history = save(observed.where(day <= origin))
    model = _fit_median_growth(history.where(F.date_add(day, HORIZON_DAYS) <= origin))
    growth = F.coalesce("by_age_and_pace", "by_age", "overall", F.lit(0.0))
    return _join_median_growth(history.where(day == origin), model).select(
        "video_id",
        F.col("views").alias("base_views"),
        F.col("views_ahead").alias("actual_views"),
        F.greatest(F.expm1(F.log1p("views") + growth), F.lit(0.0)).alias(
            "predicted_views"
        ),
    )


def backtest_views(landed: DataFrame) -> DataFrame:
    """Forecast views for the latest snapshot date using the data available one week earlier."""
    origin = landed.agg(F.date_sub(F.max("snapshot_date"), HORIZON_DAYS)).first()[0]
    return forecast_views(landed, origin or dt.date.min)


def compute_forecast_errors(backtest: DataFrame) -> DataFrame:
    """Compute the errors of the forecast and a no-change baseline for videos with actual views."""
    actual = F.col("actual_views")
    return backtest.agg(
        F.count(actual).alias("n_tested"),
        mean_absolute_log_error(F.col("predicted_views"), actual).alias(
            "forecast_error"
        ),
        mean_absolute_log_error(F.col("base_views"), actual).alias("no_change_error"),
    )


def _with_features(observations: DataFrame) -> DataFrame:
    """Add age and growth rate buckets, without lookahead, and the views at the forecast horizon."""
    # All windows share the same ordering, so only one sort is needed.
    window = day_number_window()
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    age = F.datediff(
        "snapshot_date", F.last("published_on", ignorenulls=True).over(cumulative)
    )
    elapsed_days = F.datediff("snapshot_date", F.lag("snapshot_date").over(window))
    growth_rate = (
        F.log1p("views") - F.log1p(F.lag("views").over(window))
    ) / elapsed_days
    target = F.max("views").over(day_range_window(HORIZON_DAYS, HORIZON_DAYS))
    return observations.withColumns(
        {"age": age, "pace": growth_rate, "views_ahead": target}
    ).select(
        "video_id",
        "snapshot_date",
        "views",
        "views_ahead",
        _log_bucket(F.col("age"), per_doubling=3).alias("age_band"),
        _log_bucket(F.col("pace") / _MIN_GROWTH_RATE, per_doubling=2).alias(
            "pace_band"
        ),
    )


def _log_bucket(value: Column, per_doubling: int) -> Column:
    """Bucket values on a log scale. Negative values go in bucket 0, and nulls stay null."""
    return F.when(value < 0, 0).otherwise(F.floor(F.log2(1 + value) * per_doubling))


def _fit_median_growth(examples: DataFrame) -> DataFrame:
    """Compute median log growth by both buckets (``level`` 0), by age (1) and overall (3)."""
    quantized = F.floor(
        (F.log1p("views_ahead") - F.log1p("views")) * 10**_GROWTH_DECIMALS + 0.5
    )
    counts = (
        examples.groupBy(*_BUCKET_COLUMNS, quantized.alias("steps"))
        .count()
        .dropna(subset="steps")
    )
    medians = counts.rollup(*_BUCKET_COLUMNS).agg(
        F.grouping_id().alias("level"),
        (F.percentile("steps", 0.5, F.col("count")) / 10**_GROWTH_DECIMALS).alias(
            "median"
        ),
        F.sum("count").alias("n_examples"),
    )
    return checkpoint(medians.where(F.col("n_examples") >= _MIN_TRAINING_EXAMPLES))


def _join_median_growth(videos: DataFrame, model: DataFrame) -> DataFrame:
    def select_level(level: int, name: str, *keys: str) -> DataFrame:
        return model.where(F.col("level") == level).select(
            *keys, F.col("median").alias(name)
        )

    fine = lookup(
        videos,
        select_level(0, "by_age_and_pace", *_BUCKET_COLUMNS),
        _BUCKET_COLUMNS,
        "left",
    )
    coarse = lookup(fine, select_level(1, "by_age", "age_band"), ["age_band"], "left")
    return coarse.withColumn("overall", select_level(3, "overall").scalar())
