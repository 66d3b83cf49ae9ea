"""Tables with atomic commits, stored as plain Parquet or CSV directories."""

import contextlib
import datetime as dt
import threading
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions import csv_text
from reelhouse.sinks.journal import Journal
from reelhouse.sinks.storage import Storage

_READ_OPTIONS = {"parquet": {}, "csv": csv_text.READ_OPTIONS}
_WRITE_OPTIONS = {"parquet": {}, "csv": {**csv_text.WRITE_OPTIONS, "header": "true"}}

# Tiered compaction fan-in: this many directories in one tier are merged into one in the next.
FOLD = 16

# Concurrent partition writers per task. At this limit, the task sorts its remaining rows.
MAX_OPEN_FILES = 32

_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_conf_lock = threading.Lock()


@dataclass(frozen=True)
class _Manifest:
    """Table metadata as of one commit."""

    number: int = 0
    batch_id: int | None = None
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    n_appends: int = 0


class Table:
    """A persisted table that supports one writer at a time.

    Each write creates a new ``commit=...`` directory, then adds a small versioned manifest that
    lists the active directories. An interrupted write leaves the table unchanged, and writes
    never delete data, so concurrent readers are unaffected.

    A write may include a ``batch_id``. The table tracks the highest one so that a restarted job
    can determine which batches it still has to apply.

    Args:
        partition_by: The columns to partition each commit by.
        rebalance: Whether to shuffle by the partition columns before writing. This produces few
            files per partition while still splitting large ones, and is unnecessary with only a
            few partitions. If false, rows are written without a shuffle unless at least
            ``MAX_OPEN_FILES`` dates are replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        rebalance: bool = True,
    ):
        self._spark = spark
        self._storage = Storage(spark, root)
        self._partition_by = tuple(partition_by)
        self._format = file_format
        self._rebalance = rebalance
        self.root = self._storage.absolute(root)
        self._manifests = Journal(self._storage, f"{self.root}/_manifests")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().number > 0

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, if any."""
        return self._manifest().batch_id

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def n_appends(self) -> int:
        """Return the number of appends since the last overwrite."""
        return self._manifest().n_appends

    def folders(self) -> list[str]:
        """Return the data directories referenced by the current manifest."""
        return [f"{self.root}/{folder}" for folder in self._manifest().folders]

    def unused_folders(self) -> list[str]:
        """List superseded or incomplete commits and partitions, safe to expire between writes."""
        active = set(self._manifest().folders)
        partitioned = {folder.split("/")[0] for folder in active if "/" in folder}
        commits = {
            name
            for name in self._storage.names(self.root)
            if name.startswith("commit=")
        }
        dates = {
            f"{commit}/{name}"
            for commit in partitioned
            for name in self._storage.names(f"{self.root}/{commit}")
            if "=" in name
        }
        return [
            f"{self.root}/{name}"
            for name in sorted((commits - partitioned | dates) - active)
        ]

    def free_unused(self) -> list[str]:
        """Delete the ``unused_folders`` written by this run and return those from other runs.

        This invalidates DataFrames that were read before the last write.
        """
        return [
            folder
            for folder in self.unused_folders()
            if not self._storage.remove_own(folder)
        ]

    def dates(self) -> set[dt.date]:
        """Return the dates committed by ``replace_dates``, including empty partitions."""
        return {_parse_partition_date(folder) for folder in self._manifest().folders}

    def read(self) -> DataFrame:
        """Read the current table version. Filters on partition columns prune partitions."""
        manifest = self._manifest()
        if manifest.number == 0:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        return self._read(manifest, manifest.folders)

    def read_dates(self, dates: Iterable[dt.date]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        manifest, dates = self._manifest(), set(dates)
        return self._read(
            manifest, [f for f in manifest.folders if _parse_partition_date(f) in dates]
        )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        before = self._manifest()
        self._commit(before, rows, [self._write(before, rows)], batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` unless their batch is already committed.

        The most recent directories are periodically compacted with the new rows. Both the
        directory count and write amplification grow logarithmically with the number of appends.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return
        before = self._manifest()
        n_retained = len(before.folders)
        count = before.n_appends + 1
        while count % FOLD == 0:
            n_retained = n_retained - (FOLD - 1)
            count = count // FOLD
        if to_compact := before.folders[n_retained:]:
            rows = self._read(before, to_compact).unionByName(rows)
        folders = [*before.folders[:n_retained], self._write(before, rows)]
        self._commit(before, rows, folders, batch_id, before.n_appends + 1)

    def replace_dates(
        self, rows: DataFrame, dates: Iterable[dt.date], batch_id: int | None = None
    ) -> None:
        """Overwrite the given date partitions. The first partition column must be a date.

        A given date with no rows is cleared. Other partitions are left untouched.
        """
        date_column, dates, before = self._partition_by[0], set(dates), self._manifest()
        filtered = rows.where(F.col(date_column).isin(sorted(dates)))
        commit = self._write(
            before, filtered, many_folders=len(dates) >= MAX_OPEN_FILES
        )
        written = [f"{commit}/{date_column}={date}" for date in sorted(dates)]
        for folder in written:
            self._storage.make_folder(f"{self.root}/{folder}")
        retained = [
            folder
            for folder in before.folders
            if _parse_partition_date(folder) not in dates
        ]
        self._commit(before, rows, retained + written, batch_id)

    def compact(self) -> None:
        """Compact the table into a single commit so that reads list fewer directories."""
        if len(self._manifest().folders) > 1:
            self.replace(self.read())

    def _read(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = self._spark.read.format(self._format).schema(schema)
        reader = reader.options(basePath=self.root, **_READ_OPTIONS[self._format])
        return reader.load([f"{self.root}/{folder}" for folder in folders]).select(
            schema.names
        )

    def _write(
        self, before: _Manifest, rows: DataFrame, many_folders: bool = False
    ) -> str:
        path = self._storage.new_path(self.root, f"commit={before.number + 1:08d}-")
        write_context = contextlib.nullcontext()
        if self._partition_by and (self._rebalance or many_folders):
            rows = rows.hint("rebalance", *self._partition_by)
        elif self._partition_by:
            write_context = _enable_concurrent_writers(self._spark)
        writer = rows.write.format(self._format).options(**_WRITE_OPTIONS[self._format])
        with write_context:
            writer.partitionBy(*self._partition_by).save(path)
        return path.rpartition("/")[2]

    def _commit(
        self,
        before: _Manifest,
        rows: DataFrame,
        folders: list[str],
        batch_id: int | None,
        n_appends: int = 0,
    ) -> None:
        batch_id = before.batch_id if batch_id is None else batch_id
        after = _Manifest(
            before.number + 1, batch_id, rows.schema.jsonValue(), folders, n_appends
        )
        self._manifests.add(asdict(after))

    def _manifest(self) -> _Manifest:
        return _Manifest(**self._manifests.last())


@contextlib.contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers to avoid the default sort by partition columns.

    This can only be configured at the session level. An existing setting is left unchanged.
    """
    with _conf_lock:
        was_unset = spark.conf.get(_MAX_OPEN_FILES_CONF, None) is None
        if was_unset:
            spark.conf.set(_MAX_OPEN_FILES_CONF, MAX_OPEN_FILES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_MAX_OPEN_FILES_CONF)


def _parse_partition_date(folder: str) -> dt.date:
    return dt.date.fromisoformat(folder.rpartition("=")[2])
