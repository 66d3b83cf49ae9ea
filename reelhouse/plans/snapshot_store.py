"""Snapshot history loaded from CSV files that may arrive out of order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.values import counter
from reelhouse.operators.files import (
    LARGE_FILE_BYTES,
    parse_file_records,
    is_valid_file,
    with_validation_status,
)
from reelhouse.operators.rows import lookup
from reelhouse.plans.batches import split_into_batches
from reelhouse.schemas import LANDING_COLUMNS, SNAPSHOT_KEY
from reelhouse.sinks.table import Table
from reelhouse.sources.landing import FILE_SET, with_content


class SnapshotStore:
    """Stores, for each handle and date, the records of the valid file with the highest id.

    A load first stages its validated files and is append-only after that: records go to one table,
    invalid files to quarantine, and finally the file names to a ledger. The ledger determines
    which file is active. As a result, a snapshot is replaced atomically without rewriting data, a
    late-arriving file can't override a newer one, and a partial load is invisible until resumed.

    Args:
        root: Root directory of the store's tables.
        transform: Transforms a file's records before they are stored; must preserve ``FILE_SET``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        transform: Callable[[DataFrame], DataFrame] = lambda records: records,
    ):
        self._incoming = Table(spark, f"{root}/incoming")
        self._records = Table(spark, f"{root}/records", partition_by=["snapshot_date"])
        self._prepare = transform
        self.quarantine = Table(spark, f"{root}/quarantine")
        self.ledger = Table(spark, f"{root}/ledger")

    def start_from(self, landing_df: DataFrame) -> None:
        """Seed a new store with historical rows, which have no file id and any file supersedes."""
        if self.ledger.exists():
            return
        null_id = F.lit(None).cast("bigint")
        rows = landing_df.withColumns({"file_id": null_id, "record_no": null_id})
        self._records.replace(
            self._prepare(rows.select(*FILE_SET, "record_no", *LANDING_COLUMNS))
        )
        self.ledger.replace(
            rows.select(*FILE_SET).distinct().withColumn("verdict", F.lit("ok"))
        )

    def load(self, files: DataFrame) -> None:
        """Load the files not yet in the ledger, so batches can safely be replayed or regrouped.

        Any interrupted load is completed first. Only the new files in a directory are opened.
        """
        self._apply_incoming()
        batch_id = (self._incoming.last_batch() or 0) + 1
        self._incoming.replace(
            with_validation_status(with_content(self._not_loaded(files))), batch_id
        )
        self._apply_incoming()

    def load_backlog(self, files: DataFrame, n_batches: int = 1) -> DataFrame:
        """Load files in batches by ``arrived_at``, and return the last batch."""
        with_arrival = files.withColumn("arrival", F.unix_micros("arrived_at"))
        batches = [
            df.drop("arrival")
            for df, _ in split_into_batches(with_arrival, "arrival", n_batches)
        ]
        for batch in batches:
            self.load(batch)
        return batches[-1] if batches else files

    def compact(self) -> None:
        """Compact the tables into fewer files and drop superseded records."""
        self._apply_incoming()
        self._records.replace(self.read())
        for table in (self.quarantine, self.ledger):
            table.compact()

    def snapshots(self) -> DataFrame:
        """Return each snapshot's active ``file_id``, which is null for seeded history."""
        file_sets = (
            self.ledger.read()
            .groupBy(*FILE_SET)
            .agg(F.bool_and(is_valid_file()).alias("sound"))
        )
        return (
            file_sets.where("sound")
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.max("file_id").alias("file_id"))
        )

    def read(self) -> DataFrame:
        """Return the rows of the active files."""
        return lookup(self._records.read(), self.snapshots(), FILE_SET, "semi")

    def summary(self) -> DataFrame:
        """Return each snapshot's row count, video count and maximum view count."""
        records = self._records.read()
        per_video = records.groupBy(*FILE_SET, "video_id").agg(
            F.count("*").alias("n_rows"),
            F.max(counter(F.col("viewCount"))).alias("max_views"),
        )
        file_stats = per_video.groupBy(*FILE_SET).agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if(F.col("video_id") != "").alias("n_videos"),
            F.max("max_views").alias("max_views"),
        )
        snapshot_stats = lookup(self.snapshots(), file_stats, FILE_SET, "left")
        return snapshot_stats.fillna(0, ["n_rows", "n_videos"])

    def _not_loaded(self, files: DataFrame) -> DataFrame:
        if not self.ledger.exists():
            return files
        # File ids increase over time, so this range filter skips nearly all of a large ledger.
        min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
        loaded_files = self.ledger.read().where(
            F.col("file_id").between(min_id, max_id)
        )
        return files.join(loaded_files, list(FILE_SET), "anti")

    def _apply_incoming(self) -> None:
        batch_id = self._incoming.last_batch()
        if batch_id is None or self.ledger.has_batch(batch_id):
            return
        staged = self._incoming.read()
        if self.quarantine.exists() and staged.isEmpty():
            return
        records = parse_file_records(
            staged.where(is_valid_file()), FILE_SET, LARGE_FILE_BYTES
        )
        self._records.append(self._prepare(records), batch_id)
        invalid_files = staged.where(~is_valid_file()).drop(
            "n_bytes", "crc32", "first_record"
        )
        self.quarantine.append(invalid_files, batch_id)
        self.ledger.append(staged.select(*FILE_SET, "verdict"), batch_id)
