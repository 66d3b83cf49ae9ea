"""Data quality reports for the landing table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import durations
from reelhouse.functions.values import is_null_marker
from reelhouse.schemas import LANDING_COLUMNS, SNAPSHOT_KEY

# Flag a snapshot as suspicious if its video count is below this percentage of the previous one's.
SHRINK_THRESHOLD_PERCENT = 90


def build_snapshot_inventory(landing_df: DataFrame) -> DataFrame:
    """List each snapshot's size, days missed before it, and shrinkage and late-arrival flags."""
    snapshots = landing_df.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("video_id").alias("n_videos"),
        F.sum(F.when(durations.is_time_only(F.col("duration")), 1).otherwise(0)).alias(
            "n_staged"
        ),
        F.min("row_id").alias("first_row"),
    )
    asc_window = Window.partitionBy("handle").orderBy("snapshot_date")
    desc_window = Window.partitionBy("handle").orderBy(F.desc("snapshot_date"))
    later_dates_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_date = F.lag("snapshot_date").over(asc_window)
    has_shrunk = 100 * F.col("n_videos") < SHRINK_THRESHOLD_PERCENT * F.lag(
        "n_videos"
    ).over(asc_window)
    loaded_late = F.min("first_row").over(later_dates_window) < F.col("first_row")
    return snapshots.withColumns(
        {
            "previous_date": previous_date,
            "missed_days": (F.datediff("snapshot_date", previous_date) - 1).cast(
                "bigint"
            ),
            "shrunk": F.coalesce(has_shrunk, F.lit(False)),
            "loaded_late": F.coalesce(loaded_late, F.lit(False)),
        }
    ).drop("first_row")


def profile_columns(landing_df: DataFrame) -> DataFrame:
    """Compute null, empty, null-marker and distinct counts and max length per date and column."""
    unpivoted = landing_df.unpivot(
        ["snapshot_date"], list(LANDING_COLUMNS), "column_name", "value"
    )
    value = F.col("value")
    conditions = {
        "n_rows": F.lit(True),
        "n_null": value.isNull(),
        "n_empty": value == "",
        "n_na_word": is_null_marker(value),
    }
    counts = {
        name: F.when(condition, F.col("count")).otherwise(0)
        for name, condition in conditions.items()
    }
    value_counts = unpivoted.groupBy("snapshot_date", "column_name", "value").count()
    return value_counts.groupBy("snapshot_date", "column_name").agg(
        *(F.sum(count).alias(name) for name, count in counts.items()),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).cast("bigint").alias("max_chars"),
    )


def audit_durations(landing_df: DataFrame) -> DataFrame:
    """Compare staging and strict ISO 8601 parsing of each distinct duration, with a ``verdict``."""
    duration = F.col("duration")
    is_staged = durations.is_time_only(duration)
    is_valid = F.col("strict_seconds").isNotNull()
    verdict = (
        F.when(is_staged & is_valid, "ok")
        .when(is_staged, "kept_invalid")
        .when(is_valid, "dropped_valid")
        .otherwise("dropped_invalid")
    )
    return (
        landing_df.groupBy("duration")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("video_id").alias("n_videos")
        )
        .withColumn("staged_seconds", durations.length_seconds(duration))
        .withColumn("strict_seconds", durations.strict_seconds(duration))
        .withColumn("verdict", verdict)
    )
