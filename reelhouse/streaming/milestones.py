"""Streaming job that detects when a video's view count crosses a power of ten."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.values import MAX_DIGITS, counter, integer_divide
from reelhouse.streaming.job import StreamJob, UpsertTable

MILESTONES = tuple(10**power for power in range(3, 10))

# Multiplier for the date in the packed sort key. Must exceed any view count.
_DAY_WEIGHT = 10**MAX_DIGITS


class ViewMilestones(StreamJob):
    """Tracks the first date on which each video reached each view milestone.

    A milestone counts only if the video was seen below it on an earlier date. A late snapshot
    can change or invalidate one, so all of a video's milestones are upserted as a single row.
    """

    inputs = ("landing_videos",)
    unused_columns = (
        "handle",
        "title",
        "publishedAt",
        "duration",
        "likeCount",
        "commentCount",
    )
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.videos = UpsertTable(spark, f"{root}/videos", ["video_id"])

    def plan(self, landing_df: DataFrame) -> DataFrame:
        views = F.col("views")
        # Pack (date ascending, views descending) into one bigint to keep the state fixed-width.
        sort_key = F.unix_date("snapshot_date").cast("bigint") * _DAY_WEIGHT + (
            _DAY_WEIGHT - 1 - views
        )
        videos_df = (
            landing_df.withColumn("views", counter(F.col("viewCount")))
            .where(views.isNotNull())
            .groupBy("video_id")
            .agg(
                F.min("snapshot_date").alias("first_seen"),
                *(
                    F.min(F.when(views >= m, sort_key)).alias(f"rank_{m}")
                    for m in MILESTONES
                ),
            )
        )
        candidates = F.array(
            *(_milestone_struct(m, F.col(f"rank_{m}")) for m in MILESTONES)
        )
        crossed_milestones = F.filter(
            candidates, lambda m: m["reached_on"] > F.col("first_seen")
        )
        return videos_df.select("video_id", crossed_milestones.alias("milestones"))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.videos.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.videos.read().select("video_id", F.inline("milestones"))


def _milestone_struct(milestone: int, sort_key: Column) -> Column:
    remainder = F.pmod(sort_key, F.lit(_DAY_WEIGHT))
    epoch_day = integer_divide(sort_key - remainder, _DAY_WEIGHT).cast("int")
    return F.struct(
        F.lit(milestone).cast("bigint").alias("milestone"),
        F.date_from_unix_date(epoch_day).alias("reached_on"),
        (_DAY_WEIGHT - 1 - remainder).alias("views"),
    )
