"""Retention policy that downsamples old daily snapshots to one per channel and week."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.rows import collect_distinct_dates, lookup_unsorted
from reelhouse.schemas import SNAPSHOT_KEY
from reelhouse.sinks.scratch import save
from reelhouse.sinks.table import Table


class SnapshotHistory:
    """Stores landing rows by date in ``snapshots`` and logs deleted snapshots in ``removed``."""

    def __init__(self, spark: SparkSession, root: str):
        self.snapshots = Table(
            spark, f"{root}/snapshots", ["snapshot_date"], rebalance=False
        )
        self.removed = Table(spark, f"{root}/removed")

    def store(self, landing_df: DataFrame) -> None:
        """Write the rows, overwriting their date partitions."""
        self.snapshots.replace_dates(landing_df, collect_distinct_dates(landing_df))

    def thin(self, keep_days: int) -> list[str]:
        """Retain the last ``keep_days`` days and, before that, each handle's latest per week.

        Weeks run from Monday to Sunday. Snapshots are logged before deletion, and all affected
        partitions are rewritten in one commit, so a rerun completes an interrupted run.

        Superseded files are then deleted from storage if the current run wrote them.

        Returns:
            The superseded directories written by earlier runs. The caller must expire them to
            reclaim their space; the library only deletes files it created in the same run.
        """
        if keep_days < 0:
            raise ValueError("keep_days must not be negative")
        rows = self.snapshots.read()
        row_counts = save(rows.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("n_rows")))
        latest_date = row_counts.agg(F.max("snapshot_date")).first()[0] or dt.date.min
        week_window = Window.partitionBy("handle", F.trunc("snapshot_date", "week"))
        is_past_retention = F.datediff(F.lit(latest_date), "snapshot_date") >= keep_days
        expired = row_counts.withColumn(
            "last", F.max("snapshot_date").over(week_window)
        )
        expired = expired.where(
            is_past_retention & (F.col("snapshot_date") < F.col("last"))
        ).drop("last")
        if affected_dates := collect_distinct_dates(expired):
            already_logged = (
                self.removed.read() if self.removed.exists() else expired.limit(0)
            )
            self.removed.append(
                expired.join(already_logged, list(SNAPSHOT_KEY), "anti")
            )
            retained = lookup_unsorted(
                rows, expired.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "anti"
            )
            self.snapshots.replace_dates(retained, affected_dates)
        return self.snapshots.free_unused()
