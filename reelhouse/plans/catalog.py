"""Maintain the current state of every video from landing batches that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.snapshots import with_typed_values
from reelhouse.schemas import COUNTER_COLUMNS
from reelhouse.sinks.table import Table

_METADATA_COLUMNS = ("handle", "title", "publishedAt", "duration")


class VideoCatalog:
    """One row per video, with its latest metadata and the latest valid value of each counter.

    Every value is versioned by its snapshot date and row id, and the highest version wins. Late
    snapshots therefore never overwrite newer data, and duplicate rows have no effect. A merge
    appends one row per video in the batch without reading existing data. Once ``max_deltas``
    batches have accumulated, the next merge compacts them.
    """

    def __init__(self, spark: SparkSession, root: str, max_deltas: int = 8):
        self.table = Table(spark, root)
        self._max_deltas = max_deltas

    def last_batch(self) -> int | None:
        """Return the id of the last merged batch, if any."""
        return self.table.last_batch()

    def merge(self, landing_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of videos, skipping the batch if it has already been merged."""
        if self.table.has_batch(batch_id):
            return
        updates_df = with_typed_values(landing_df).select(
            "video_id",
            F.col("snapshot_date").alias("first_seen"),
            _versioned_struct(*_METADATA_COLUMNS).alias("latest"),
            *(
                F.when(F.col(c).isNotNull(), _versioned_struct(c)).alias(c)
                for c in COUNTER_COLUMNS
            ),
        )
        if self.table.n_appends() < self._max_deltas:
            self.table.append(_aggregate_by_video(updates_df), batch_id)
        else:
            self.table.replace(
                _aggregate_by_video(updates_df.unionByName(self.table.read())), batch_id
            )

    def read(self) -> DataFrame:
        """Return the catalog, with the first and last date on which each video was seen."""
        return _aggregate_by_video(self.table.read()).select(
            "video_id",
            *(f"latest.{name}" for name in _METADATA_COLUMNS),
            *(f"{name}.{name}" for name in COUNTER_COLUMNS),
            "first_seen",
            F.col("latest.snapshot_date").alias("last_seen"),
        )


def _versioned_struct(*columns: str) -> Column:
    return F.struct("snapshot_date", "row_id", *columns)


def _aggregate_by_video(df: DataFrame) -> DataFrame:
    return df.groupBy("video_id").agg(
        F.min("first_seen").alias("first_seen"),
        *(F.max(name).alias(name) for name in ("latest", *COUNTER_COLUMNS)),
    )
