"""Landing, staging and export queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.csv_text import format_header_line
from reelhouse.operators.files import (
    parse_file_records,
    is_valid_file,
    validate_files,
    with_validation_status,
)
from reelhouse.operators.rows import collect_distinct_dates, lookup, union_all
from reelhouse.operators.snapshots import latest_snapshot_date, get_snapshot_videos
from reelhouse.operators.staging import to_narrow_schema
from reelhouse.plans import exports, landing, staging
from reelhouse.plans.batches import split_into_batches
from reelhouse.sinks.ledger import LandingLedger
from reelhouse.sinks.releases import Releases
from reelhouse.sinks.scratch import checkpoint, save, new_scratch_dir
from reelhouse.sinks.storage import Storage
from reelhouse.sinks.table import Table
from reelhouse.sources.files import list_files, read_csv_files, read_single_csv
from reelhouse.sources.tables import read_table, read_table_in_parallel, table_path


def stage_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest date's files into a single CSV file with the eleven-column wide schema."""
    latest_date = (
        read_table(spark, data_dir, "landing_files")
        .agg(F.max("snapshot_date"))
        .first()[0]
    )
    output_path = f"{new_scratch_dir(spark, 'stage')}/staged.csv"
    return staging.stage_wide(
        spark, latest_date, table_path(data_dir, "landing_files"), output_path
    ).rows


def stage_narrow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each channel's latest file into eight columns, converting NA tokens to null."""
    landing_path = table_path(data_dir, "landing_files")
    return staging.stage_narrow(
        spark, landing_path, new_scratch_dir(spark, "stage")
    ).rows


def stage_named_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each landing file independently, resolving columns by header name."""
    files = read_table(spark, data_dir, "landing_files")
    return staging.stage_by_column_names(
        files, ["file_id"], new_scratch_dir(spark, "named")
    ).rows


def staged_republish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the earlier dates, then the latest, to one folder, reading its CSVs after each."""
    landing_df = read_table(spark, data_dir, "landing_videos")
    folder = new_scratch_dir(spark, "published")
    is_latest = F.col("snapshot_date") == latest_snapshot_date(landing_df)
    results = []
    for publication_no, batch in enumerate(
        [landing_df.where(~is_latest), landing_df.where(is_latest)], 1
    ):
        staging.publish_narrow(batch, folder)
        files = list_files(spark, folder).where(F.col("path").endswith(".csv"))
        published_df = read_csv_files(files, schemas.NARROW_SCHEMA).drop("record_no")
        results.append(
            save(published_df.select(F.lit(publication_no).alias("publication"), "*"))
        )
    return union_all(results)


def staged_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release lifecycle and summarise the active release after each step.

    Publishes the earlier dates, starts and finishes a release of the latest date, then rolls back.
    """
    landing_df = read_table(spark, data_dir, "landing_videos")
    target = new_scratch_dir(spark, "releases")
    is_latest = F.col("snapshot_date") == latest_snapshot_date(landing_df)
    results = []
    steps = [
        lambda releases: releases.publish(
            to_narrow_schema(landing_df.where(~is_latest))
        ),
        lambda releases: releases.start(to_narrow_schema(landing_df.where(is_latest))),
        Releases.finish,
        Releases.roll_back,
    ]
    for step_no, step in enumerate(steps, 1):
        # Use a new writer and reader to simulate separate runs that share only the target path.
        step(Releases(spark, target))
        reader = Releases(spark, target)
        video_summary = (
            reader.read()
            .groupBy("video_id")
            .agg(
                F.lit(reader.in_force().number).alias("release_no"),
                F.count("*").alias("n_rows"),
                F.sum("duration_total_seconds").alias("sum_seconds"),
                F.lit(reader.unfinished() is not None).alias("unfinished"),
            )
        )
        results.append(save(video_summary.select(F.lit(step_no).alias("act"), "*")))
    return union_all(results)


def stage_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first half of the snapshot dates, then resume and stage the rest."""
    landing_df = read_table(spark, data_dir, "landing_videos")
    target = new_scratch_dir(spark, "backfill")
    dates = collect_distinct_dates(landing_df)
    if first_half := dates[: len(dates) // 2]:
        staging.backfill(landing_df, target, end=first_half[-1])
    return staging.backfill(landing_df, target).read()


def staged_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten untruncated staged rows from the latest snapshot date."""
    return staging.preview(read_table(spark, data_dir, "landing_videos"))


def typed_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing rows into typed and quarantine tables and return their union."""
    landing_df = read_table_in_parallel(spark, data_dir, "landing_videos")
    load_result = staging.load_typed(landing_df, new_scratch_dir(spark, "typed"))
    valid_df = load_result.rows.drop("title").withColumn("problems", F.lit(""))
    combined_df = valid_df.unionByName(load_result.rejected.select(valid_df.columns))
    return combined_df.withColumn("quarantined", F.col("problems") != "")


def landing_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from valid landing files, with their source file IDs."""
    valid_files = with_validation_status(
        read_table(spark, data_dir, "landing_files")
    ).where(is_valid_file())
    records = parse_file_records(valid_files, ["file_id", *schemas.SNAPSHOT_KEY])
    return records.select(
        "file_id", "record_no", *schemas.SNAPSHOT_KEY, *schemas.LANDING_COLUMNS
    )


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's validation status and copy invalid files to a quarantine table."""
    validated_files = checkpoint(
        validate_files(read_table(spark, data_dir, "landing_files"))
    )
    Table(spark, new_scratch_dir(spark, "quarantine")).replace(
        validated_files.where(~is_valid_file())
    )
    return validated_files.select(
        "file_id", *schemas.SNAPSHOT_KEY, "verdict", "n_records", "replaced"
    )


def landing_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the history as CSV by date, rerun the latest date deduplicated, and read it all back."""
    landing_df = read_table(spark, data_dir, "landing_videos")
    folder = new_scratch_dir(spark, "landing")
    dates = collect_distinct_dates(landing_df)
    landing.land_days(landing_df, folder, dates)
    landing.land_days(get_snapshot_videos(landing_df), folder, dates[-1:])
    return landing.read_landed_days(spark, folder)


def landing_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files in arrival order, clear the latest date, stage, and return the ledger."""
    files = read_table(spark, data_dir, "landing_files")
    folder = new_scratch_dir(spark, "landing")
    Storage(spark, folder).make_folder(folder)
    files_with_arrival = files.withColumn("arrival", F.unix_micros("arrived_at"))
    for batch, _ in split_into_batches(files_with_arrival, "arrival", 3):
        landing.land_files(batch, folder)
    for date_to_clear in collect_distinct_dates(files)[-1:] * 2:
        landing.clear_date(spark, folder, date_to_clear)
    staged_df = staging.stage_current(
        spark, folder, new_scratch_dir(spark, "stage")
    ).rows
    counts = staged_df.groupBy(*schemas.SNAPSHOT_KEY).agg(
        F.count("*").alias("n_staged")
    )
    ledger = (
        LandingLedger(spark, folder)
        .snapshots()
        .join(counts, list(schemas.SNAPSHOT_KEY), "left")
    )
    return ledger.withColumn(
        "n_staged", F.when(F.col("is_current"), F.nvl("n_staged", F.lit(0)))
    )


def stage_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the history, rerun the latest date with no rows, and stage the current snapshots."""
    landing_df = read_table(spark, data_dir, "landing_videos")
    folder = new_scratch_dir(spark, "landing")
    dates = collect_distinct_dates(landing_df)
    landing.land_days(landing_df, folder, dates)
    landing.land_days(landing_df.limit(0), folder, dates[-1:])
    return staging.stage_current(spark, folder, new_scratch_dir(spark, "stage")).rows


def landing_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files, then scan those for the latest date using the paths in the ledger."""
    folder = new_scratch_dir(spark, "landing")
    landing.land_files(read_table(spark, data_dir, "landing_files"), folder)
    ledger = LandingLedger(spark, folder)
    files = ledger.files(sorted(ledger.dates())[-1:])
    records = lookup(staging.scan_files(spark, files).rows, files, ["path"])
    return records.select(
        "file_id", "record_no", *schemas.SNAPSHOT_KEY, *schemas.LANDING_COLUMNS
    )


def single_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an empty export with the current catalog as one sorted CSV and read it back."""
    path = f"{new_scratch_dir(spark, 'export')}/catalog.csv"
    Storage(spark, path).write_text(path, format_header_line(schemas.LANDING_COLUMNS))
    exports.export_catalog(read_table(spark, data_dir, "landing_videos"), path)
    return read_single_csv(spark, path, schemas.LANDING_SCHEMA)


def channel_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one staged file per channel for the latest date and summarise each file."""
    folder = new_scratch_dir(spark, "channels")
    files = exports.export_channels(
        read_table(spark, data_dir, "landing_videos"), folder
    )
    return exports.summarise_channel_exports(files, folder)
