"""Match playlist entries to their video detail responses."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.values import utc_date
from reelhouse.operators.replies import explode_response_items, get_valid_responses
from reelhouse.operators.rows import collect_distinct_dates, lookup
from reelhouse.sinks.table import Table
from reelhouse.streaming.job import StreamJob, UpsertTable

MAX_WAIT = dt.timedelta(minutes=30)

_ONE_DAY = dt.timedelta(days=1)
_RUN_VIDEO_KEY = ("run_id", "video_id")


class ListingDetailMatch(StreamJob):
    """Matches each playlist entry to its video's first detail fetch in that run within 30 minutes.

    A stream-stream outer join requires a watermark, which would drop late rows and leave the
    last entries pending. Instead, both sides are stored as events in a date-partitioned table.
    Each micro-batch rematches only the videos it contains, reading only nearby date partitions.
    """

    inputs = ("playlist_responses", "video_responses")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.sightings = Table(spark, f"{root}/sightings", partition_by=["day"])
        self.entries = UpsertTable(
            spark, f"{root}/entries", ["page_response_id", "item_pos"]
        )

    def plan(self, playlist_calls: DataFrame, video_calls: DataFrame) -> DataFrame:
        pages = get_valid_responses(playlist_calls, schemas.PAGE_RESPONSE_SCHEMA)
        listing_events = explode_response_items(
            pages, "response_id", "run_id", "fetched_at"
        ).selectExpr(
            "run_id",
            "item.contentDetails.videoId AS video_id",
            "fetched_at",
            "response_id AS page_response_id",
            "item_pos",
        )
        details = get_valid_responses(video_calls, schemas.VIDEO_ID_RESPONSE_SCHEMA)
        detail_events = explode_response_items(
            details, "run_id", "fetched_at"
        ).selectExpr("run_id", "item.id AS video_id", "fetched_at")
        return (
            listing_events.unionByName(detail_events, allowMissingColumns=True)
            .where(F.col("video_id").isNotNull())
            .withColumn("day", utc_date(F.col("fetched_at")))
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if self.entries.table.has_batch(batch_id):
            return
        new_events = batch.distinct().persist()
        try:
            self.sightings.append(new_events, batch_id)
            # Matches can cross midnight: new details may match the previous day's entries, and
            # any entry may match the next day's details.
            new_days = set(collect_distinct_dates(new_events, "day"))
            entry_days = new_days | {day - _ONE_DAY for day in new_days}
            scan_days = entry_days | {day + _ONE_DAY for day in entry_days}
            candidates = self.sightings.read().where(
                F.col("day").isin(sorted(scan_days))
            )
            affected = lookup(
                candidates,
                new_events.select(*_RUN_VIDEO_KEY).distinct(),
                _RUN_VIDEO_KEY,
                "semi",
            )
            entries = _as_of_join(affected).where(
                utc_date(F.col("listed_at")).isin(sorted(entry_days))
            )
            self.entries.upsert(entries, batch_id)
        finally:
            new_events.unpersist()

    def read(self) -> DataFrame:
        return self.entries.read()


def _as_of_join(events: DataFrame) -> DataFrame:
    """Match each entry to the next detail event within ``MAX_WAIT`` using a forward as-of join.

    Events are assigned to ``MAX_WAIT``-sized time buckets, and detail events are replicated into
    the preceding bucket. Each entry's candidates are then in its own bucket, so a window in
    descending time order finds the match without a pairwise join.
    """
    is_entry = F.col("page_response_id").isNotNull()
    bucket = F.floor(F.unix_seconds("fetched_at") / MAX_WAIT.total_seconds())
    descending_window = (
        Window.partitionBy(*_RUN_VIDEO_KEY, "slot")
        .orderBy(F.desc("fetched_at"), is_entry)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    delay_micros = F.unix_micros("next_details") - F.unix_micros("fetched_at")
    within_tolerance = delay_micros <= MAX_WAIT // dt.timedelta(microseconds=1)
    return (
        events.withColumn(
            "slot", F.explode(F.sequence(bucket - (~is_entry).cast("int"), bucket))
        )
        .withColumn(
            "next_details",
            F.min(F.when(~is_entry, F.col("fetched_at"))).over(descending_window),
        )
        .where(is_entry)
        .select(
            "page_response_id",
            "item_pos",
            *_RUN_VIDEO_KEY,
            F.col("fetched_at").alias("listed_at"),
            F.when(within_tolerance, F.col("next_details")).alias("detailed_at"),
            F.coalesce(within_tolerance, F.lit(False)).alias("matched"),
        )
    )
