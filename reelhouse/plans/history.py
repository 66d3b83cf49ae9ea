"""Slowly changing dimension (SCD Type 2) history of video titles and durations."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.rows import lookup, lookup_unsorted, newest
from reelhouse.operators.snapshots import date_window, deduplicate_daily
from reelhouse.sinks.scratch import save
from reelhouse.sinks.table import Table
from reelhouse.streaming.job import UpsertTable

_TRACKED_COLUMNS = ("title", "duration")
_OBSERVATION_COLUMNS = ("video_id", "snapshot_date", "row_id", *_TRACKED_COLUMNS)


class VideoHistory:
    """SCD Type 2 history with one row per video version, valid until the next version starts.

    A late-arriving snapshot can split an existing version or overwrite one of its days, so every
    batch's observations are appended to a table partitioned by date. A video is rebuilt only if
    the batch differs from its stored versions, and only from the earliest differing date onward.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.observations = Table(
            spark, f"{root}/observations", ["snapshot_date"], rebalance=False
        )
        self.videos = UpsertTable(spark, f"{root}/videos", ["video_id"])

    def last_batch(self) -> int | None:
        """Return the id of the last merged batch, if any."""
        return self.videos.table.last_batch()

    def merge(self, landing_df: DataFrame, batch_id: int) -> None:
        """Merge a batch by closing, opening and correcting versions. Skip it if already merged."""
        if self.videos.table.has_batch(batch_id):
            return
        observations = landing_df.select(*_OBSERVATION_COLUMNS)
        daily_records = deduplicate_daily(observations)
        self.observations.append(daily_records, batch_id)
        if self.videos.table.exists():
            daily_records = newest(
                self._to_rebuild(observations), ["video_id", "snapshot_date"], "row_id"
            )
        self.videos.upsert(_build_versions(daily_records), batch_id)

    def read(self) -> DataFrame:
        """Return the versions, numbered from 1. ``valid_to`` is exclusive, and null if current."""
        versions = self.videos.read().select("*", F.posexplode("versions"))
        valid_to = F.get("versions", F.col("pos") + 1)["snapshot_date"]
        return versions.select(
            "video_id",
            (F.col("pos") + 1).cast("bigint").alias("version"),
            *(f"col.{name}" for name in _TRACKED_COLUMNS),
            F.col("col.snapshot_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )

    def _to_rebuild(self, batch: DataFrame) -> DataFrame:
        """Return the rows needed to rebuild the videos that a batch changes.

        These are each video's stored versions before its first changed date, plus all of its
        observations from that date onward.
        """
        joined = lookup_unsorted(
            batch, self.videos.read(among=batch), ["video_id"], "left"
        )
        started_versions = F.filter(
            "versions", lambda v: v["snapshot_date"] <= F.col("snapshot_date")
        )
        as_of_version = F.try_element_at(started_versions, F.lit(-1))
        is_unchanged = as_of_version.isNotNull() & _tracked_struct(
            as_of_version
        ).eqNullSafe(F.struct(*_TRACKED_COLUMNS))
        changed = joined.where(~is_unchanged).groupBy("video_id")
        first_change_date = F.min("snapshot_date").alias("since")
        changed = save(
            changed.agg(first_change_date, F.first("versions").alias("versions"))
        )
        min_change_date = changed.agg(F.min("since")).first()[0] or dt.date.max

        needs_rebuild = F.col("snapshot_date") >= F.col("since")
        observations = self.observations.read().where(
            F.col("snapshot_date") >= min_change_date
        )
        observations = lookup(
            observations, changed.drop("versions"), ["video_id"]
        ).where(needs_rebuild)
        prior_versions = changed.select(
            "video_id", "since", F.inline("versions")
        ).where(~needs_rebuild)
        return observations.unionByName(prior_versions, allowMissingColumns=True).drop(
            "since"
        )


def _tracked_struct(version: Column) -> Column:
    return F.struct(*(version[name].alias(name) for name in _TRACKED_COLUMNS))


def _build_versions(daily_records: DataFrame) -> DataFrame:
    """Collect each video's changes into a sorted array, bounded at one version per day."""
    tracked = F.struct(*_TRACKED_COLUMNS)
    flagged = daily_records.withColumn(
        "same", F.lag(tracked).over(date_window()).eqNullSafe(tracked)
    )
    versions = F.sort_array(
        F.collect_list(F.struct("snapshot_date", *_TRACKED_COLUMNS))
    )
    return (
        flagged.where(~F.col("same"))
        .groupBy("video_id")
        .agg(versions.alias("versions"))
    )
