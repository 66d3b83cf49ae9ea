"""Distributed listing and reading of files as DataFrame rows, for any file name or size.

File listings are never collected to the driver, and large uncompressed files are read in parallel:
a CSV file is split at record boundaries, and each chunk is read as a small file with the same
header. Compressed files are not splittable, so one task streams each into the same chunks.
"""

import functools
import math
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reelhouse import file_tasks
from reelhouse.functions.csv_text import format_header_line
from reelhouse.operators.rows import union_all
from reelhouse.sinks.scratch import save
from reelhouse.sinks.storage import Storage

# Target chunk sizes. A chunk ends with the record that crosses a multiple of the size. Chunks
# that become a single JVM row are smaller than those parsed directly by the task that reads them.
PIECE_BYTES, OWN_PIECE_BYTES = 8 << 20, 32 << 20

# After listing this many entries, a task defers its remaining directories to the next round.
ENTRIES_PER_TASK = 20_000

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 256 << 10
_BYTES_PER_TASK = 256 << 20

_FILE_ENTRY_SCHEMA = from_arrow_schema(file_tasks.ENTRY_SCHEMA)


def create_paths_df(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Create a DataFrame with one ``path`` row per distinct path in a small list.

    Paths are made absolute so that executors resolve them the same way as the caller.
    """

    def to_absolute_path(path: str) -> Column:
        folder, name = posixpath.split(path)
        return F.lit(
            f"{Storage(spark, folder or '.').absolute(folder or '.').rstrip('/')}/{name}"
        )

    path_array = F.array(
        *map(to_absolute_path, [paths] if isinstance(paths, str) else paths)
    )
    distinct_paths = F.array_distinct(path_array.cast("array<string>"))
    return spark.range(0, 1, 1, 1).select(F.explode(distinct_paths).alias("path"))


def describe_files(paths: DataFrame) -> DataFrame:
    """Return each absolute ``path`` with ``n_bytes`` and ``arrived_at`` (null if not a file)."""
    return (
        paths.select("path")
        .mapInArrow(file_tasks.describe, _FILE_ENTRY_SCHEMA)
        .drop("is_folder")
    )


def describe_existing_files(paths: DataFrame) -> DataFrame:
    """Materialize ``describe_files`` for the distinct paths, raising if any is not a file."""
    files = save(describe_files(paths.select("path").distinct()))
    if missing := files.where(F.col("n_bytes").isNull()).first():
        raise FileNotFoundError(f"there is no file at {missing.path}")
    return files


def list_files(
    spark: SparkSession,
    folder: str,
    skips: Callable[[str], bool] = lambda subfolder: False,
) -> DataFrame:
    """Recursively list the ``path``, ``n_bytes`` and ``arrived_at`` of the files in ``folder``.

    The result is materialized. A small tree takes one task; a large one is distributed by
    directory over several rounds. A nonexistent directory yields no rows.

    Args:
        skips: Predicate that returns true for subdirectory paths to exclude. Runs on executors.
    """
    walk = functools.partial(file_tasks.walk, skips=skips, budget=ENTRIES_PER_TASK)
    folders = create_paths_df(spark, Storage(spark, folder).absolute(folder))
    listings = []
    while True:
        entries = save(folders.mapInArrow(walk, _FILE_ENTRY_SCHEMA))
        listings.append(entries.where("NOT is_folder").drop("is_folder"))
        folders = entries.where("is_folder").select("path")
        if not (n_pending := folders.count()):
            return union_all(listings)
        folders = folders.repartition(
            min(n_pending, 4 * spark.sparkContext.defaultParallelism)
        )


def repartition_files(files: DataFrame, n_files: int, n_bytes: int = 0) -> DataFrame:
    """Repartition file rows evenly, deriving the partition count from file count and total size."""
    min_partitions = math.ceil(
        (n_bytes + n_files * _FILE_OPEN_COST_BYTES) / _BYTES_PER_TASK
    )
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(min_partitions, min(n_files, n_cores), 1))


def with_crc32(files: DataFrame) -> DataFrame:
    """Add a null ``crc32`` column if the column is missing."""
    null_crc32 = F.lit(None).cast("bigint")
    return files if "crc32" in files.columns else files.withColumn("crc32", null_crc32)


def compute_checksums(files: DataFrame) -> DataFrame:
    """Compute the ``crc32`` of each ``path``; null if it can't be opened or isn't ``n_bytes`` long.

    Large files are split across tasks, and only one partial checksum per byte range is shuffled.
    ``files`` is evaluated twice, so it should be a plain scan or materialized.
    """
    _, n_ranges, n_bytes = _compute_file_totals(files, OWN_PIECE_BYTES)
    ranges = repartition_files(
        _split_into_byte_ranges(files.select("path", "n_bytes"), OWN_PIECE_BYTES),
        n_ranges,
        n_bytes,
    )
    partial_crcs = ranges.mapInArrow(
        file_tasks.checksum_ranges, _extend_schema(ranges, "crc32_share bigint")
    )
    return partial_crcs.groupBy("path").agg(F.bit_xor("crc32_share").alias("crc32"))


def find_checksum_mismatches(files: DataFrame) -> DataFrame:
    """Return the ``path`` of each file that has a recorded ``crc32`` and fails verification."""
    expected = files.dropna(subset="crc32")
    return expected.join(compute_checksums(expected), ["path", "crc32"], "anti").select(
        "path"
    )


def read_csv_chunks(files: DataFrame) -> DataFrame:
    """Read CSV files as text chunks: one row per small file and several per large file.

    Args:
        files: ``path``, ``n_bytes`` and any other columns. Evaluated more than once, so it should
            be a plain scan or materialized. Files with a ``crc32`` are verified against it. Files
            in gzip, bzip2, Zstandard or LZ4 are detected by their magic bytes and decompressed.

    Returns:
        The columns of ``files``; ``content``, the file's header followed by complete records;
        ``first_record``, the number of the chunk's first record in the file; and ``is_stale``.
        Content is null if it is invalid UTF-8, unreadable or stale (the file is missing or its size
        or checksum has changed). A file is valid if and only if all of its chunks are.
    """
    task = functools.partial(file_tasks.read_pieces, piece_bytes=PIECE_BYTES)
    schema = _extend_schema(
        files, "first_record bigint, content binary, is_stale boolean"
    )
    chunks = _split_into_chunks(files, PIECE_BYTES).mapInArrow(task, schema)
    return chunks.withColumn(
        "content", F.try_validate_utf8(F.col("content").cast("string"))
    )


def read_csv_files(files: DataFrame, schema: str | StructType, *keep: str) -> DataFrame:
    """Read CSV files written by this library, returning ``keep``, ``record_no`` and typed fields.

    These files need no separate validation, so the reading task parses them regardless of size.
    Empty fields become null. Missing or modified files and schema mismatches fail the read.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = {
        "header": format_header_line(struct.names).encode(),
        "piece_bytes": OWN_PIECE_BYTES,
    }
    task = functools.partial(
        file_tasks.read_records, names=struct.names, keep=keep, **options
    )
    raw_schema = _extend_schema(files.select(*keep), "record_no bigint")
    for index in range(len(struct)):
        raw_schema.add(f"_{index}", "string")
    typed_columns = (
        F.col(f"_{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(struct)
    )
    projected = with_crc32(files).select(
        *dict.fromkeys(["path", "n_bytes", "crc32", *keep])
    )
    chunks = _split_into_chunks(projected, OWN_PIECE_BYTES)
    return chunks.mapInArrow(task, raw_schema).select(
        *keep, "record_no", *typed_columns
    )


def read_single_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a single file with ``read_csv_files``."""
    size = F.lit(Storage(spark, path).size(path)).cast("bigint")
    return read_csv_files(
        create_paths_df(spark, path).withColumn("n_bytes", size), schema
    )


def _split_into_chunks(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Split files into chunks with ``file_tasks.SPLIT_COLUMNS``, distributed across tasks."""
    n_files, n_chunks, n_bytes = _compute_file_totals(files, piece_bytes)
    files = with_crc32(files).select(
        *files.columns, F.col("crc32").alias("expected_crc32")
    )
    size = F.col("n_bytes")
    full_range = {
        "start": F.lit(0).cast("bigint"),
        "end": size,
        "first_record": F.lit(1).cast("bigint"),
    }
    is_large = _n_ranges(piece_bytes) > 1
    chunks = files.where(~is_large).withColumns(
        {**full_range, "is_altered": F.lit(False)}
    )
    if n_chunks > n_files:
        ranges = repartition_files(
            _split_into_byte_ranges(files.where(is_large), piece_bytes),
            n_chunks,
            n_bytes,
        )
        chunks = chunks.unionByName(
            save(_align_to_record_boundaries(ranges)), allowMissingColumns=True
        )
    return repartition_files(chunks, n_chunks, n_bytes)


def _n_ranges(range_bytes: int) -> Column:
    return F.greatest(F.ceil(F.col("n_bytes") / range_bytes), F.lit(1))


def _compute_file_totals(files: DataFrame, range_bytes: int) -> list[int]:
    """Return the total number of files, byte ranges and bytes."""
    totals = files.agg(
        F.count("*"), F.sum(_n_ranges(range_bytes)), F.sum("n_bytes")
    ).first()
    return [total or 0 for total in totals]


def _split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Explode files into one row per byte range (``start``, ``end``). Empty files get one range."""
    starts = F.sequence(
        F.lit(0), (_n_ranges(range_bytes) - 1) * range_bytes, F.lit(range_bytes)
    )
    ranges = files.withColumn("start", F.explode(starts))
    return ranges.withColumn("end", F.least(F.col("start") + range_bytes, "n_bytes"))


def _align_to_record_boundaries(ranges: DataFrame) -> DataFrame:
    """Move each range's ``start`` to its first record boundary, dropping ranges without one.

    A newline ends a record only outside quotes, as determined by the parity of all preceding
    quotes. The window functions process just one small row per range.
    """
    stats_ddl = ", ".join(
        f"{name} bigint" for name in (*file_tasks.RANGE_COUNT_COLUMNS, "crc32_share")
    )
    range_stats = ranges.mapInArrow(
        file_tasks.count_ranges, _extend_schema(ranges, stats_ddl)
    )
    file_window = Window.partitionBy("path").orderBy("start")

    def sum_preceding(value: Column) -> Column:
        preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding), F.lit(0))

    def select_by_quote_state(prefix: str) -> Column:
        return F.when(F.col("is_inside"), F.col(f"{prefix}_if_inside")).otherwise(
            F.col(f"{prefix}_if_outside")
        )

    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_altered = F.bit_xor("crc32_share").over(full_window) != F.col("expected_crc32")
    starts_in_quotes = sum_preceding(F.col("n_quotes")) % 2 == 1
    annotated = range_stats.withColumns(
        {"is_inside": starts_in_quotes, "is_altered": is_altered}
    )
    annotated = annotated.withColumn(
        "n_before", sum_preceding(select_by_quote_state("n"))
    )
    # The header is record 0 and stays in the first chunk regardless of its offset.
    boundary = F.when(F.col("start") == 0, 0).when(
        F.col("n_before") > 0, select_by_quote_state("first")
    )
    boundaries = annotated.withColumn("cut", boundary).where(F.col("cut").isNotNull())
    return boundaries.select(
        *ranges.drop("start", "end", "expected_crc32").columns,
        "is_altered",
        F.coalesce(F.lead("cut").over(file_window), "n_bytes").alias("end"),
        F.greatest("n_before", F.lit(1)).alias("first_record"),
        "cut",
    ).withColumnRenamed("cut", "start")


def _extend_schema(rows: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*rows.schema.toNullable(), *StructType.fromDDL(fields_ddl)])
