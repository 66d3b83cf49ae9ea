"""Reporting star schema: channel and video dimensions with surrogate keys, and daily facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.text import normalize_handle
from reelhouse.operators.ordered import with_position
from reelhouse.operators.replies import get_latest_video_items
from reelhouse.operators.rows import (
    collect_distinct_dates,
    fits_one_task,
    repartition_by_size,
    lookup,
    lookup_unsorted,
)
from reelhouse.operators.snapshots import date_window, get_daily_records
from reelhouse.plans.batches import merge_backlog
from reelhouse.sinks.scratch import discard, save
from reelhouse.sinks.table import Table
from reelhouse.streaming.job import UpsertTable

_FACT_KEY = ["video_key", "snapshot_date"]
_NATURAL_KEYS = ["video_id", "channel"]

# Each video attribute is a struct with its ordering fields first, so structs compare by recency.
_VIDEO_STATE_SCHEMA = """
    video_id string,
    titled struct<snapshot_date: date, row_id: bigint, title: string>,
    categorised struct<response_id: bigint, category_id: string>"""


class Warehouse:
    """Manages the ``channels``, ``videos`` and ``facts`` tables under ``root``.

    A load writes only changed dimension rows and affected fact partitions, and keys stay stable
    across loads. Facts are committed last, together with the ``row_id`` high-water mark, so every
    stored fact has its dimension rows and an interrupted load resumes from the last fact commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.channels = Table(spark, f"{root}/channels")
        self.facts = Table(
            spark, f"{root}/facts", partition_by=["snapshot_date"], rebalance=False
        )
        self._videos = UpsertTable(spark, f"{root}/videos", ["video_id"])

    def load(
        self, landing_df: DataFrame, video_calls: DataFrame, n_batches: int = 1
    ) -> DataFrame:
        """Load rows above the ``row_id`` high-water mark, and update categories from API responses.

        Returns:
            The last batch of rows.
        """
        last_batch = merge_backlog(self, landing_df, n_batches)
        items = get_latest_video_items(
            video_calls, schemas.VIDEO_CATEGORY_RESPONSE_SCHEMA
        )
        category = F.struct(
            "response_id", F.col("item.snippet.categoryId").alias("category_id")
        )
        latest_categories = items.select("video_id", category.alias("new"))
        matched = self._videos.read().join(latest_categories, "video_id")
        updates = matched.where(
            F.col("categorised").isNull() | (F.col("new") > F.col("categorised"))
        )
        self._upsert_videos(updates.withColumn("categorised", F.col("new")).drop("new"))
        return last_batch

    def last_batch(self) -> int | None:
        """Return the highest ``row_id`` committed to the fact table."""
        return self.facts.last_batch()

    def merge(self, landing_df: DataFrame, batch_id: int) -> None:
        """Merge one batch unless already merged. Its rows must follow those of earlier batches."""
        if self.facts.has_batch(batch_id):
            return
        # Keep the title only on each video's latest daily record.
        is_latest = F.lead(F.lit(True)).over(date_window()).isNull()
        title_state = F.when(
            is_latest, F.struct("snapshot_date", "row_id", "title")
        ).alias("titled")
        channel = normalize_handle(F.col("handle")).alias("channel")
        columns = ["video_id", "snapshot_date", *schemas.COUNTER_COLUMNS]
        daily_records = save(
            get_daily_records(landing_df).select(*columns, channel, title_state)
        )
        self._add_channels(daily_records.select("channel").distinct())
        self._merge_titles(
            daily_records.select("video_id", "titled").where(
                F.col("titled").isNotNull()
            )
        )

        # Resolve surrogate keys per video and channel, so the daily records are joined only once.
        keys = lookup(
            daily_records.select(_NATURAL_KEYS).distinct(),
            self.channels.read(),
            ["channel"],
        )
        keys = lookup(
            keys, self._videos.read().select("video_id", "video_key"), ["video_id"]
        )
        keys = save(keys)
        facts = lookup_unsorted(daily_records, keys, _NATURAL_KEYS)
        facts = facts.select(
            "video_key", "channel_key", "snapshot_date", *schemas.COUNTER_COLUMNS
        )
        dates = collect_distinct_dates(daily_records)
        if overlapping_dates := sorted(self.facts.dates() & set(dates)):
            updates = facts.where(F.col("snapshot_date").isin(overlapping_dates))
            existing = self.facts.read_dates(overlapping_dates)
            facts = facts.unionByName(existing.join(updates, _FACT_KEY, "anti"))
        self.facts.replace_dates(facts, dates, batch_id)
        discard(daily_records)
        discard(keys)

    def videos(self) -> DataFrame:
        """Return the video dimension, one row per surrogate key."""
        videos = self._videos.read()
        return videos.select(
            "video_key", "video_id", "titled.title", "categorised.category_id"
        )

    def read(self) -> DataFrame:
        """Return the facts joined to both dimensions, adding titles after the fact shuffles."""
        stored_facts = self.facts.read()
        channels = self.channels.read()
        # A small channel dimension can be broadcast, which avoids a shuffle of the facts.
        join_func = lookup if fits_one_task(channels.count()) else lookup_unsorted
        facts = join_func(stored_facts, channels, ["channel_key"])
        # A video has at most one fact per day, so there are no hot keys.
        facts = repartition_by_size(facts, ["video_key"], stored_facts.count())
        return facts.join(self.videos(), "video_key").select(
            "video_id",
            "snapshot_date",
            "video_key",
            "channel_key",
            "channel",
            "title",
            "category_id",
            *schemas.COUNTER_COLUMNS,
        )

    def _add_channels(self, names: DataFrame) -> None:
        existing = self.channels.read() if self.channels.exists() else None
        self.channels.append(
            _build_new_dimension_rows(names, existing, "channel", "channel_key")
        )

    def _merge_titles(self, latest_titles: DataFrame) -> None:
        empty_state = self._spark.createDataFrame([], _VIDEO_STATE_SCHEMA)
        existing = self._videos.table.read() if self._videos.table.exists() else None
        changes = _build_new_dimension_rows(
            latest_titles, existing, "video_id", "video_key"
        )
        changes = changes.unionByName(empty_state, allowMissingColumns=True)
        if existing is not None:
            current = self._videos.read().withColumnRenamed("titled", "old")
            updates = current.join(latest_titles, "video_id").where(
                F.col("titled") > F.col("old")
            )
            changes = changes.unionByName(updates.drop("old"))
        self._upsert_videos(changes)

    def _upsert_videos(self, changes: DataFrame) -> None:
        self._videos.upsert(changes, (self._videos.table.last_batch() or 0) + 1)


def _build_new_dimension_rows(
    df: DataFrame, existing: DataFrame | None, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return the rows whose natural key is new to the dimension, with the next surrogate keys."""
    max_key = 0
    if existing is not None:
        df = df.join(existing, natural_key, "anti")
        max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
    numbered = with_position(
        save(df.withColumn("_all", F.lit(0))), ["_all"], [natural_key]
    )
    return numbered.withColumn(surrogate_key, F.col("pos") + max_key + 1).drop(
        "_all", "pos"
    )
