"""Incremental ingestion of CSV files from a drop folder, deduplicated by content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.files import (
    parse_file_records,
    is_valid_file,
    record_count,
    validation_status_rank,
    with_validation_status,
)
from reelhouse.operators.rows import lookup, create_empty_df
from reelhouse.sinks.scratch import discard, save
from reelhouse.sinks.storage import Storage
from reelhouse.sinks.table import Table
from reelhouse.sources.files import list_files, read_csv_chunks

LOADED = "loaded"
DUPLICATE = "duplicate"
REJECTED = "rejected"

_REGISTRY_SCHEMA = """
    path string, sweep int, n_bytes bigint, outcome string, duplicate_of string, n_records bigint,
    cause string, digest string"""


class FileIngestion:
    """Loads records from a drop folder and maintains a registry of every file found in it.

    Each sweep scans recursively for unregistered files of any name, and never modifies them. Files
    that aren't valid landing CSV are rejected. A file with the same bytes as an earlier one,
    ordered by sweep and then by path, is a duplicate. All others are loaded. Compressed files are
    validated and compared after decompression. A file that changes during a sweep is deferred to
    the next one; once a path is registered, it is never checked again.

    A sweep persists each file's outcome, then appends the records, then updates the registry.
    Appending the records is the commit point: a sweep interrupted before it is rerun, and one
    interrupted after it is completed from the persisted outcomes.

    Args:
        target: Root directory of the output tables. It serves a single drop folder, and may be
            nested inside it.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._target = Storage(spark, target).absolute(target)
        self._decided = Table(spark, f"{target}/decided")
        self._records = Table(spark, f"{target}/records")
        self._register = Table(spark, f"{target}/register")

    def register(self) -> DataFrame:
        """Return the file registry.

        Each row has the file's ``path`` relative to the drop folder, the ``sweep`` that found it,
        its ``outcome``, ``duplicate_of``, the ``n_records`` loaded from it, the ``cause`` if it
        was rejected and a content ``digest`` if it is valid.
        """
        return (
            self._register.read()
            if self._register.exists()
            else create_empty_df(self._spark, _REGISTRY_SCHEMA)
        )

    def records(self) -> DataFrame:
        """Return the loaded records: source ``path``, ``record_no`` and the landing columns."""
        return self._records.read()

    def sweep(self, drop_folder: str) -> DataFrame:
        """Ingest new files and return their registry entries."""
        storage = Storage(self._spark, drop_folder)
        if not storage.exists(drop_folder) or not storage.is_folder(drop_folder):
            raise FileNotFoundError(f"there is no folder at {drop_folder}")
        self._complete_register()
        sweep_id = (self._register.last_batch() or 0) + 1
        target = self._target
        all_files = list_files(
            self._spark, drop_folder, skips=lambda folder: folder == target
        )
        relative_path = F.substr(
            "path", F.lit(len(storage.absolute(drop_folder).rstrip("/")) + 2)
        )
        registered = self.register().select(F.col("path").alias("name"))
        new_files = all_files.select(
            "path", "n_bytes", relative_path.alias("name")
        ).join(registered, "name", "anti")
        if sweep_id > 1 and new_files.isEmpty():
            self._register.append(self.register().limit(0), sweep_id)
        else:
            self._take_in(new_files, sweep_id)
        return self.register().where(F.col("sweep") == sweep_id)

    def _take_in(self, files: DataFrame, number: int) -> None:
        validated = with_validation_status(read_csv_chunks(files)).withColumn(
            "path", F.col("name")
        )
        validated = validated.withColumn(
            "content", F.when(is_valid_file(), F.col("content"))
        )
        # Read the source files only once, so the loaded content is exactly what was validated.
        chunks = save(validated)
        self._decided.replace(self._decide(chunks, number), number)
        paths_to_load = (
            self._decided.read().where(F.col("outcome") == LOADED).select("path")
        )
        chunks_to_load = lookup(chunks, paths_to_load, ["path"], "semi")
        self._records.append(parse_file_records(chunks_to_load, ["path"]), number)
        self._complete_register()
        self._decided.free_unused()
        discard(chunks)

    def _decide(self, pieces: DataFrame, number: int) -> DataFrame:
        """Classify each file as loaded, duplicate or rejected.

        Digests are shuffled instead of content, and are reduced to one row each before the join.
        """
        digests = F.collect_list(
            F.struct("first_record", F.sha2("content", 256).alias("digest"))
        )
        files = pieces.groupBy("path", "n_bytes").agg(
            F.min_by("verdict", validation_status_rank()).alias("verdict"),
            F.sum(record_count()).alias("n_records"),
            F.sha2(F.array_join(F.sort_array(digests)["digest"], ""), 256).alias(
                "digest"
            ),
            F.bool_or("is_stale").alias("is_stale"),
        )
        files = files.where("NOT is_stale").withColumn("sweep", F.lit(number))
        files = save(
            files.withColumn("digest", F.when(is_valid_file(), F.col("digest")))
        )

        columns = ["digest", "sweep", "path"]
        already_loaded = (
            self.register().where(F.col("outcome") == LOADED).select(columns)
        )
        by_digest = (
            files.where(is_valid_file())
            .select(columns)
            .union(already_loaded)
            .groupBy("digest")
        )
        originals = by_digest.agg(
            F.min(F.struct("sweep", "path"))["path"].alias("original")
        )
        is_duplicate = F.col("original") != F.col("path")
        outcome = (
            F.when(~is_valid_file(), REJECTED)
            .when(is_duplicate, DUPLICATE)
            .otherwise(LOADED)
        )
        return lookup(files, originals, ["digest"], "left").select(
            "path",
            "sweep",
            "n_bytes",
            outcome.alias("outcome"),
            F.when(is_duplicate, F.col("original")).alias("duplicate_of"),
            F.when(outcome == LOADED, F.col("n_records"))
            .otherwise(0)
            .alias("n_records"),
            F.when(~is_valid_file(), F.col("verdict")).alias("cause"),
            "digest",
        )

    def _complete_register(self) -> None:
        sweep_id = self._records.last_batch()
        if sweep_id is not None and not self._register.has_batch(sweep_id):
            self._register.append(self._decided.read(), sweep_id)
