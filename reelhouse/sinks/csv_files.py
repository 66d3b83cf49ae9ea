"""Write CSV files with caller-specified names, which Spark's built-in writer doesn't support."""

import functools
import itertools
import re
import shutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelhouse import file_tasks
from reelhouse.file_tasks import Batches
from reelhouse.functions import csv_text
from reelhouse.operators.rows import repartition_by_size
from reelhouse.sinks.scratch import save
from reelhouse.sinks.storage import Storage

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.txt")

# Keeps each part file small enough for one task to copy.
_RECORDS_PER_PART = 500_000

# Up to this size, copying on the driver is faster than launching tasks. The output is identical.
SMALL_FILE_BYTES = 64 << 20


def write_single_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    header: bool = True,
    drop: Sequence[str] = (),
) -> int:
    """Write ``rows`` to a single CSV file at ``path``, overwriting any existing file.

    Rows are sorted and encoded in parallel, then the part files are concatenated. Readers see
    either the old file or the new one, and a failure leaves no temporary files. Empty input
    produces a header-only file, or an empty file if ``header`` is false.

    Args:
        drop: Columns used only for sorting and excluded from the output.

    Returns:
        The number of part files concatenated.
    """
    storage = Storage(rows.sparkSession, path)
    sorted_df = (rows.orderBy(*order_by) if order_by else rows).drop(*drop)
    with storage.staging_folder(storage.parent(path)) as staging_dir:
        part_paths = _write_parts(sorted_df, storage, f"{staging_dir}/parts")
        header_line = csv_text.format_header_line(sorted_df.columns) if header else ""
        storage.write_text(f"{staging_dir}/parts/header", header_line)
        source_paths = [f"{staging_dir}/parts/header", *part_paths]
        bounds = list(itertools.accumulate(map(storage.size, source_paths), initial=0))
        storage.publish(
            _concatenate_files(rows.sparkSession, storage, source_paths, bounds), path
        )
    return len(part_paths)


def _write_parts(rows: DataFrame, storage: Storage, folder: str) -> list[str]:
    """Write part files with Spark's text writer and return their paths in row order."""
    records_df = rows.select(csv_text.format_csv_record(rows.columns).alias("record"))
    records_df.write.options(
        maxRecordsPerFile=_RECORDS_PER_PART, compression="none"
    ).text(folder)
    matches = filter(None, map(_PART_FILE_PATTERN.fullmatch, storage.names(folder)))
    return [
        f"{folder}/{m[0]}"
        for m in sorted(matches, key=lambda x: (int(x[1]), int(x[2])))
    ]


def _concatenate_files(
    spark: SparkSession, storage: Storage, paths: Sequence[str], bounds: Sequence[int]
) -> str:
    """Concatenate files and return the path. Large copies on a shared mount run in parallel."""
    *offsets, n_bytes = bounds
    if n_bytes <= SMALL_FILE_BYTES or not paths[0].startswith("file:"):
        return storage.concatenate(paths)
    output_path = f"{paths[0]}.joined"
    storage.write_text(output_path, "")

    def copy_parts(batches: Batches) -> Batches:
        for batch in batches:
            for path, offset in zip(*batch.to_pydict().values()):
                source, target = (
                    uri.removeprefix("file:") for uri in (path, output_path)
                )
                with open(source, "rb") as part_file, open(
                    target, "r+b"
                ) as output_file:
                    output_file.seek(offset)
                    shutil.copyfileobj(part_file, output_file)
            yield batch

    offsets_df = spark.createDataFrame(
        list(zip(paths, offsets)), "path string, offset bigint"
    )
    offsets_df.repartition(len(paths), "offset").mapInArrow(
        copy_parts, offsets_df.schema
    ).count()
    return output_path


def write_named_csv_files(
    files: DataFrame,
    records: DataFrame,
    columns: Sequence[str],
    folder: str,
    key: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Write one CSV file per file name under ``folder``, overwriting existing files.

    Args:
        files: The ``key`` and ``file_name`` of each file. Files with no records are header-only.
        records: Data rows with ``columns``, the file ``key`` and a ``position`` within the file.
        columns: Output columns, in header order.
        folder: Output directory, created if it doesn't exist.

    Returns:
        The rows of ``files`` with their ``n_bytes``, ``n_records`` and ``crc32``.
    """
    written_df = write_files(serialise_csv_files(files, records, columns, key), folder)
    return written_df.withColumnRenamed("n_appended", "n_records")


def serialise_csv_files(
    files: DataFrame,
    records: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    n_records: int = 0,
) -> DataFrame:
    """Serialise the inputs of ``write_named_csv_files`` into sorted CSV lines for ``write_files``.

    Args:
        n_records: Record count, if known. Used to size partitions so that tasks don't spill.
    """
    headers = files.withColumn("text", F.lit(csv_text.format_header_line(columns)))
    lines = records.select(
        *key, "position", csv_text.format_csv_line(columns).alias("text")
    )
    df = headers.withColumn("is_header", F.lit(True)).unionByName(
        lines, allowMissingColumns=True
    )
    sorted_df = repartition_by_size(df, key, n_records).sortWithinPartitions(
        F.xxhash64(*key), *key, F.asc_nulls_last("is_header"), "position"
    )
    metadata_cols = (
        F.when(F.col("is_header"), F.col(name)).alias(name) for name in files.columns
    )
    return sorted_df.select(*metadata_cols, "text")


def write_files(text_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``text`` to its ``file_name`` under ``folder``, on the executors.

    A row with no file name is appended to the previous row's file. Each file is written
    atomically, and task retries are idempotent.

    Returns:
        One row per file with the other columns of its first row, its ``n_bytes``, the number of
        appended rows in ``n_appended``, and its ``crc32``.
    """
    storage = Storage(text_df.sparkSession, folder)
    with storage.staging_folder(folder) as temp_dir:
        return save(
            write_temp_files(text_df, temp_dir, move_to=storage.absolute(folder)).drop(
                "draft"
            )
        )


def write_temp_files(
    text_df: DataFrame, drafts: str, move_to: str | None = None
) -> DataFrame:
    """Lazily write temp files, returning the ``write_files`` columns plus each file's ``draft``."""
    schema = text_df.drop("text").schema.toNullable().add("draft", "string")
    schema = (
        schema.add("n_bytes", "long").add("n_appended", "long").add("crc32", "long")
    )
    path_kwargs = {"folder": move_to, "drafts": drafts}
    task = functools.partial(
        file_tasks.write_named, written=to_arrow_schema(schema), **path_kwargs
    )
    return text_df.mapInArrow(task, schema)
