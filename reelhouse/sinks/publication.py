"""Publish and republish CSV files to a fixed directory that any CSV reader can consume."""

import functools
import posixpath
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reelhouse import file_tasks
from reelhouse.functions.csv_text import format_csv_line, format_header_line
from reelhouse.sinks.journal import Journal
from reelhouse.sinks.storage import Storage
from reelhouse.sources.files import (
    find_checksum_mismatches,
    describe_files,
    list_files,
    read_csv_files,
    repartition_files,
)

# Keeps each file small enough for readers that load it fully into memory.
ROWS_PER_FILE = 250_000

SWITCHING, PUBLISHED = "switching", "published"

_JOURNAL_DIR = "_publications"
_FILE_LIST_SCHEMA = (
    "file_name string, draft string, n_bytes bigint, n_rows bigint, crc32 bigint"
)
_PUBLISHED_FILE_PATTERN = r"/(staged-part-[0-9]+(?:-[0-9]+)?\.csv)\z"


class IncompletePublicationError(RuntimeError):
    """Raised when a publication was interrupted while replacing the previous files."""


@dataclass(frozen=True)
class Publication:
    """The journal entry for a publication.

    Attributes:
        number: Sequence number in the journal. A publication adds one entry per state.
        state: ``switching`` once all rows are written, ``published`` once all files are committed.
        file_list, drafts: Journal subdirectories that hold the manifest and the temp files.
        earlier_list: The ``file_list`` of the completed publication that this one replaces, if any.
    """

    number: int
    state: str
    n_files: int
    n_rows: int
    n_bytes: int
    schema: dict
    file_list: str
    drafts: str
    earlier_list: str | None


class PublishedFolder:
    """Publishes rows as ``staged-part-*.csv`` directly in a folder, for one writer at a time.

    Tasks write drafts aside, so a failure up to then leaves the last publication as it was. A
    record then lists the drafts that count, and tasks move these into place. Only during those
    moves can a plain reader see a mixture; if they stop, the record says so and ``finish`` needs
    nothing but the folder. ``sinks.releases`` serves readers who must never see a mixture.

    Earlier files that no new one replaces are removed if this run wrote them. The library deletes
    nothing else: those of other runs become a header alone, and ``leftovers`` lists them. Files of
    other names are not touched.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark, folder)
        self.folder = self._storage.absolute(folder)
        self._records = f"{self.folder}/{_JOURNAL_DIR}"
        self._journal = Journal(self._storage, self._records)

    def last(self) -> Publication | None:
        """Return the latest publication, committed or not, or None if there is none."""
        entry = self._journal.last()
        return Publication(**entry) if entry else None

    def is_unfinished(self) -> bool:
        """Return whether a commit is pending, so files from two publications may be mixed."""
        return self._journal.last().get("state") == SWITCHING

    def publish(self, rows: DataFrame) -> Publication:
        """Overwrite the published data with ``rows``. Empty input produces one header-only file."""
        is_new = not self._storage.exists(self.folder)
        self.prepare(rows)
        return self._switch(look_for_earlier=not is_new)

    def prepare(self, rows: DataFrame) -> None:
        """Write ``rows`` to temp files and journal them, superseding any pending publication."""
        previous = self.last()
        manifest_dir = self._storage.new_path(self._records, "files-")
        temp_dir = self._storage.new_path(self._records, "drafts-")
        try:
            totals = self._write_drafts(rows, manifest_dir, temp_dir)
        except BaseException:
            self._storage.remove_own(manifest_dir)
            self._storage.remove_own(temp_dir)
            raise
        entry = Publication(
            (previous.number if previous else 0) + 1,
            SWITCHING,
            *totals,
            rows.schema.jsonValue(),
            *map(posixpath.basename, (manifest_dir, temp_dir)),
            previous.file_list if previous and previous.state == PUBLISHED else None,
        )
        self._journal.add(asdict(entry))
        if previous and previous.state == SWITCHING:
            self._remove_own(previous.drafts, previous.file_list, previous.earlier_list)

    def finish(self) -> Publication:
        """Commit the latest publication if it is pending. Otherwise return it unchanged."""
        return (
            self._switch(look_for_earlier=True)
            if self.is_unfinished()
            else self._published()
        )

    def files(self) -> DataFrame:
        """Return the manifest's ``path``, ``n_bytes``, ``n_rows`` and ``crc32`` for each file."""
        path = F.concat(F.lit(f"{self.folder}/"), "file_name").alias("path")
        return self._list(self._published().file_list).select(
            path, "n_bytes", "n_rows", "crc32"
        )

    def read(self) -> DataFrame:
        """Read the published rows. Empty strings become null, and corrupt files raise an error."""
        schema = StructType.fromJson(self._published().schema)
        return (
            read_csv_files(self.files(), schema)
            .toDF("_place", *schema.names)
            .drop("_place")
        )

    def damaged_files(self, verify: bool = False) -> DataFrame:
        """Return the ``path`` of each published file that is missing or has an unexpected size.

        Args:
            verify: Also read every file to detect checksum mismatches.
        """
        manifest_df = self.files()
        actual_df = describe_files(
            repartition_files(manifest_df, self._published().n_files)
        )
        bad_df = manifest_df.join(actual_df, ["path", "n_bytes"], "anti").select("path")
        return (
            bad_df.union(find_checksum_mismatches(manifest_df)).distinct()
            if verify
            else bad_df
        )

    def leftovers(self) -> DataFrame:
        """Return the ``path`` and ``n_bytes`` of orphan files left by other runs."""
        subdir = F.regexp_extract(
            "path", f"/{_JOURNAL_DIR}/((?:files|drafts)-[0-9a-f]+)/", 1
        )
        internal_df = list_files(self._spark, self._records)
        internal_df = internal_df.where(~subdir.isin("", self._published().file_list))
        truncated_df = self._found().join(self.files(), "path", "anti")
        return truncated_df.select("path", "n_bytes").union(
            internal_df.select("path", "n_bytes")
        )

    def _published(self) -> Publication:
        if (entry := self.last()) is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        if entry.state != PUBLISHED:
            raise IncompletePublicationError(
                f"the publication in {self.folder} has to be finished"
            )
        return entry

    def _list(self, name: str) -> DataFrame:
        return self._spark.read.schema(_FILE_LIST_SCHEMA).parquet(
            f"{self._records}/{name}"
        )

    def _found(self) -> DataFrame:
        """List the files in the directory that match the published file name pattern."""
        files_df = list_files(self._spark, self.folder, skips=lambda subdir: True)
        df = files_df.withColumn(
            "file_name", F.regexp_extract("path", _PUBLISHED_FILE_PATTERN, 1)
        )
        return df.where(F.col("file_name") != "")

    def _write_drafts(
        self, rows: DataFrame, manifest_dir: str, drafts: str
    ) -> tuple[int, int, int]:
        """Write the temp files and their manifest, and return the file, row and byte counts.

        Each task attempt uses unique file names, and only one attempt's files enter the manifest.
        """
        options = {"drafts": drafts, "header": format_header_line(rows.columns)}
        task = functools.partial(
            file_tasks.write_drafts, rows_per_file=ROWS_PER_FILE, **options
        )
        suffix = F.when(
            F.col("sequence") > 0, F.format_string("-%d", "sequence")
        ).otherwise("")
        file_name = F.format_string("staged-part-%06d%s.csv", "task", suffix).alias(
            "file_name"
        )

        def write_lines(lines_df: DataFrame) -> tuple[int, int, int]:
            files_df = lines_df.mapInArrow(
                task, from_arrow_schema(file_tasks.TEMP_FILE_SCHEMA)
            )
            manifest_df = (
                files_df.repartition("task")
                .select(file_name, "*")
                .drop("task", "sequence")
            )
            manifest_df.write.mode("append").parquet(manifest_dir)
            saved_df = self._list(posixpath.basename(manifest_dir))
            return tuple(
                saved_df.agg(F.count("*"), F.sum("n_rows"), F.sum("n_bytes")).first()
            )

        totals = write_lines(rows.select(format_csv_line(rows.columns).alias("line")))
        return (
            totals
            if totals[0]
            else write_lines(self._spark.sql("SELECT string(NULL) AS line"))
        )

    def _switch(self, look_for_earlier: bool) -> Publication:
        entry = self.last()
        header = format_header_line(StructType.fromJson(entry.schema).names)
        file_ops_df = repartition_files(self._list(entry.file_list), entry.n_files)
        file_ops_df = file_ops_df.withColumn("is_own", F.lit(False))
        if look_for_earlier:
            file_ops_df = file_ops_df.unionByName(
                self._surplus(entry), allowMissingColumns=True
            )
        path_kwargs = {
            "folder": self.folder,
            "drafts": f"{self._records}/{entry.drafts}",
        }
        task = functools.partial(file_tasks.switch, header=header, **path_kwargs)
        file_ops_df.mapInArrow(task, file_ops_df.schema).write.format("noop").mode(
            "append"
        ).save()

        committed = replace(entry, number=entry.number + 1, state=PUBLISHED)
        self._journal.add(asdict(committed))
        self._remove_own(entry.drafts, entry.earlier_list)
        return committed

    def _surplus(self, entry: Publication) -> DataFrame:
        """Return stale files that aren't in the new manifest, flagging those this run wrote."""
        stale_df = self._found().join(self._list(entry.file_list), "file_name", "anti")
        owned_df = stale_df.limit(0)
        if entry.earlier_list and self._storage.is_own(
            f"{self._records}/{entry.earlier_list}"
        ):
            owned_df = self._list(entry.earlier_list)
        flags_df = owned_df.select("file_name", F.lit(True).alias("is_own"))
        return repartition_files(
            stale_df.select("file_name").join(flags_df, "file_name", "left"),
            stale_df.count(),
        )

    def _remove_own(self, *names: str | None) -> None:
        for name in filter(None, names):
            self._storage.remove_own(f"{self._records}/{name}")


def publish_csv_folder(rows: DataFrame, folder: str) -> DataFrame:
    """Publish ``rows`` to a ``PublishedFolder`` and read them back."""
    sink = PublishedFolder(rows.sparkSession, folder)
    sink.publish(rows)
    return sink.read()
