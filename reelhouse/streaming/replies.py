"""Streaming jobs over video API responses.

Responses may arrive arbitrarily late, so these jobs use no watermark and retain one small state
entry per response or video. The RocksDB state store keeps this state off the heap.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.values import counter, utc_date
from reelhouse.operators.details import landing_fields, video_response_failure_reason
from reelhouse.operators.replies import (
    decode,
    explode_response_items,
    get_valid_responses,
)
from reelhouse.operators.rows import evaluate_once
from reelhouse.sinks.table import Table
from reelhouse.streaming.job import StreamJob, UpsertTable, drain


class FlattenReplies(StreamJob):
    """Deduplicates responses, appends their landing records and quarantines invalid responses.

    Validation is all-or-nothing: one item missing a required field rejects the whole response.
    """

    inputs = ("video_responses",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.records = Table(spark, f"{root}/records", partition_by=["snapshot_date"])
        self.quarantine = Table(spark, f"{root}/quarantine")

    def plan(self, call_log_df: DataFrame) -> DataFrame:
        validated_df = evaluate_once(
            decode(call_log_df, schemas.VIDEO_RESPONSE_SCHEMA),
            cause=video_response_failure_reason(),
        )
        # Only rejected responses need their raw body downstream.
        pruned_df = validated_df.withColumn(
            "body", F.when(F.col("cause").isNotNull(), F.col("body"))
        )
        return pruned_df.dropDuplicates(["response_id"])

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.quarantine.has_batch(batch_id):
            drain(batch_df)
            return
        batch_df.persist()
        try:
            valid_df = batch_df.where(F.col("cause").isNull())
            records_df = explode_response_items(
                valid_df, "response_id", "run_id", "fetched_at"
            ).select(
                "response_id",
                "item_pos",
                "run_id",
                utc_date(F.col("fetched_at")).alias("snapshot_date"),
                *landing_fields(F.col("item")),
            )
            self.records.append(records_df, batch_id)
            self.quarantine.append(
                batch_df.where(F.col("cause").isNotNull()).drop("reply"), batch_id
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return self.records.read()


class LatestVideoStats(StreamJob):
    """Tracks each video's latest title and counters, and its view gain since it was first seen."""

    inputs = ("video_responses",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.videos = UpsertTable(spark, f"{root}/videos", ["video_id"])

    def plan(self, call_log_df: DataFrame) -> DataFrame:
        responses_df = get_valid_responses(
            call_log_df, schemas.VIDEO_RESPONSE_SCHEMA
        ).dropDuplicates(["response_id"])
        responses_df = responses_df.withColumn("given", F.col("reply.items.id"))
        items_df = explode_response_items(
            responses_df, "response_id", "fetched_at", "given"
        )
        is_first_occurrence = (
            F.array_position("given", F.col("item.id")) == F.col("item_pos") + 1
        )
        observations_df = (
            items_df.where(is_first_occurrence)
            .select("response_id", "fetched_at", *landing_fields(F.col("item")))
            .withColumns(
                {
                    name: counter(F.col(raw_name))
                    for name, raw_name in schemas.COUNTER_COLUMNS.items()
                }
            )
        )
        latest_columns = ("fetched_at", "title", *schemas.COUNTER_COLUMNS)
        videos_df = observations_df.groupBy("video_id").agg(
            F.max(F.struct("response_id", *latest_columns)).alias("newest"),
            F.min_by("views", "response_id").alias("first_views"),
            F.count("*").alias("n_observations"),
        )
        return videos_df.select(
            "video_id",
            *(f"newest.{name}" for name in latest_columns),
            "n_observations",
            (F.col("newest.views") - F.col("first_views")).alias("view_gain"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.videos.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.videos.read()
