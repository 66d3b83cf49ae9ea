"""Validate landed CSV files and parse the valid ones into records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.csv_text import (
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    csv_value,
    validate_csv,
    validate_csv_by_name,
)
from reelhouse.operators.rows import (
    collect_distinct_dates,
    evaluate_once,
    first,
    lookup,
)
from reelhouse.schemas import LANDING_COLUMNS, SNAPSHOT_KEY
from reelhouse.sinks.scratch import save

# Larger than a full part file written by an extraction, so those files avoid a shuffle.
LARGE_FILE_BYTES = 32 << 20

# In order of precedence: a file takes the first status that any of its chunks has.
VALIDATION_STATUSES = (
    "unreadable",
    "empty",
    "bad_quoting",
    "bad_header",
    "bad_field_count",
    "ok",
)


def with_validation_status(files: DataFrame) -> DataFrame:
    """Add the validation status of ``content`` as ``verdict``. Only ``ok`` files can be parsed."""
    return evaluate_once(files, verdict=validate_csv(F.col("content"), LANDING_COLUMNS))


def is_valid_file() -> Column:
    """Return whether a file passed validation."""
    return F.col("verdict") == "ok"


def validation_status_rank() -> Column:
    """Return the 1-based position of a row's ``verdict`` in ``VALIDATION_STATUSES``."""
    return F.array_position(F.lit(list(VALIDATION_STATUSES)), F.col("verdict"))


def get_rejected_files(validated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per invalid file: the chunk with the highest-precedence validation status."""
    return first(validated.where(~is_valid_file()), keys, validation_status_rank())


def record_count() -> Column:
    """Count a file's records, excluding the header. The count is null for invalid files."""
    return F.when(
        is_valid_file(), F.size(split_csv_records(F.col("content"))) - 1
    ).cast("bigint")


def with_validation_status_by_name(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` and ``verdict``, allowing reordered and extra columns."""
    with_header = evaluate_once(files, header=parse_csv_header(F.col("content")))
    status = validate_csv_by_name(F.col("content"), F.col("header"), LANDING_COLUMNS)
    return evaluate_once(with_header, verdict=status)


def parse_file_records(
    valid_files: DataFrame, keep: Sequence[str], large_bytes: int | None = None
) -> DataFrame:
    """Parse valid files into records with the ``keep`` columns, ``record_no`` and all seven fields.

    Empty fields become null; all other text is unchanged. If there is a ``header`` column, fields
    are resolved by name. Records in file chunks are numbered from ``first_record``. By default,
    files are parsed in a single scan without a shuffle.

    Args:
        large_bytes: Files above this size are split into records, which are repartitioned across
            tasks before their fields are parsed. This requires a second scan.
    """
    field_indices = F.lit(list(range(len(LANDING_COLUMNS))))
    if "header" in valid_files.columns:
        field_indices = F.array(
            *(F.array_position("header", name) - 1 for name in LANDING_COLUMNS)
        )
    offset = (
        F.col("first_record") - 1 if "first_record" in valid_files.columns else F.lit(0)
    )

    def explode_records(files: DataFrame) -> DataFrame:
        exploded = F.posexplode(split_csv_records(F.col("content"))).alias(
            "record_no", "record"
        )
        with_indices = files.withColumn("places", field_indices.cast("array<int>"))
        records = with_indices.select(
            *keep, "places", offset.alias("skipped"), exploded
        )
        records = records.where(F.col("record_no") > 0)
        return records.withColumn("record_no", F.col("record_no") + F.col("skipped"))

    records = explode_records(valid_files)
    if large_bytes is not None:
        is_large = F.octet_length("content") > large_bytes
        repartitioned = explode_records(valid_files.where(is_large)).repartition(
            *keep, "record_no"
        )
        records = explode_records(valid_files.where(~is_large)).unionByName(
            repartitioned
        )
    fields = (F.get("cells", F.get("places", i)) for i in range(len(LANDING_COLUMNS)))
    return evaluate_once(records, cells=split_csv_fields(F.col("record"))).select(
        *keep,
        F.col("record_no").cast("bigint"),
        *(
            csv_value(field).alias(name)
            for field, name in zip(fields, LANDING_COLUMNS, strict=True)
        ),
    )


def get_latest_files(
    files: DataFrame, group_cols: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Return the most recently landed files per snapshot, or per handle, whether valid or not.

    Files are selected using only key columns, so content is read only for the matching dates.
    """
    latest = files.groupBy(*group_cols).agg(
        F.max(F.struct("snapshot_date", "file_id")).alias("latest")
    )
    latest_keys = save(latest.select("handle", "latest.*"))
    pruned_files = files.where(
        F.col("snapshot_date").isin(collect_distinct_dates(latest_keys))
    )
    return lookup(pruned_files, latest_keys, [*SNAPSHOT_KEY, "file_id"], "semi")


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``verdict``, ``n_records`` (null if invalid) and ``replaced`` flag.

    Only invalid files keep their ``content``, which avoids shuffling the text of valid files.
    """
    latest = files.groupBy(*SNAPSHOT_KEY).agg(F.max("file_id").alias("latest_id"))
    validated = (
        with_validation_status(files)
        .withColumn("n_records", record_count())
        .withColumn("content", F.when(~is_valid_file(), F.col("content")))
    )
    replaced = F.col("file_id") < F.col("latest_id")
    return (
        lookup(validated, latest, SNAPSHOT_KEY)
        .withColumn("replaced", replaced)
        .drop("latest_id")
    )
