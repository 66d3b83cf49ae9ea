"""Resampling of irregular snapshots into a continuous daily time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.snapshots import date_window, get_daily_records
from reelhouse.schemas import COUNTER_COLUMNS


def interpolate_daily_series(landing_df: DataFrame) -> DataFrame:
    """Return each video's counters for every ``day`` from its first observation through its last.

    Missing days and invalid counters are linearly interpolated between the nearest valid values
    before and after, and counted in ``n_estimated``. Nothing is extrapolated. The ``handle`` is
    forward-filled from the latest observation on or before each day.

    Neighbouring values are computed on the observations in a single shuffle. Only then is each
    observation exploded into the days up to the next one, so the filled rows are never sorted.
    """
    snapshot_date = F.col("snapshot_date")
    day = F.col("day")
    running_window = date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbours = {
        "last_day": F.coalesce(
            F.date_sub(F.lead(snapshot_date).over(date_window()), 1), snapshot_date
        )
    }
    points = {}
    for name in COUNTER_COLUMNS:
        point = F.struct(snapshot_date.alias("on"), F.col(name).alias("n"))
        points[name] = F.when(F.col(name).isNotNull(), point)
        neighbours[f"{name}_before"] = F.last(name, ignorenulls=True).over(
            running_window
        )
        neighbours[f"{name}_after"] = F.expr(f"lead({name}) IGNORE NULLS").over(
            date_window()
        )
    daily_rows = (
        get_daily_records(landing_df).withColumns(points).withColumns(neighbours)
    )
    daily_rows = daily_rows.withColumn(
        "day", F.explode(F.sequence(snapshot_date, "last_day"))
    )

    def interpolate(name: str) -> Column:
        before = F.col(f"{name}_before")
        after = F.col(f"{name}_after")
        scaled_delta = (after["n"] - before["n"]) * F.datediff(day, before["on"])
        estimate = before["n"] + scaled_delta / F.datediff(after["on"], before["on"])
        return F.when(before["on"] == day, before["n"].cast("double")).otherwise(
            estimate
        )

    def is_estimated(name: str) -> Column:
        in_gap = (F.col(f"{name}_before.on") < day) & F.col(f"{name}_after").isNotNull()
        return F.when(in_gap, 1).otherwise(0)

    return daily_rows.select(
        "video_id",
        "day",
        "handle",
        (day == snapshot_date).alias("observed"),
        *(interpolate(name).alias(name) for name in COUNTER_COLUMNS),
        sum(map(is_estimated, COUNTER_COLUMNS)).alias("n_estimated"),
    )
