"""Export the landing history as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.file_names import channel_file_name
from reelhouse.operators.snapshots import get_current_videos, latest_snapshot_date
from reelhouse.operators.staging import to_narrow_schema
from reelhouse.sinks.csv_files import write_named_csv_files, write_single_csv
from reelhouse.sinks.scratch import save
from reelhouse.sinks.storage import Storage
from reelhouse.sources.files import describe_existing_files, read_csv_files

# Channels with more records than this are exported by multiple tasks in parallel.
HOT_CHANNEL_RECORDS = 2_000_000


def export_catalog(landing_df: DataFrame, path: str, header: bool = True) -> None:
    """Export the latest record of every video to a single CSV file, ordered by video id."""
    catalog_df = get_current_videos(landing_df).select(*schemas.LANDING_COLUMNS)
    write_single_csv(catalog_df, path, order_by=["video_id"], header=header)


def export_channels(landing_df: DataFrame, folder: str) -> DataFrame:
    """Export one file per handle in the landing history, with its staged rows for the latest date.

    A handle with no staged rows gets a header-only file, so a stale export is never mistaken for
    a current one. Most files are written by one task each. Files for the few very large channels
    are written sequentially, each range-partitioned across all tasks.

    Returns:
        Each ``handle`` with its ``file_name`` and ``n_parts``, the number of parts written.
    """
    file_name = channel_file_name(F.col("handle"))
    files = save(
        landing_df.select("handle").distinct().withColumn("file_name", file_name)
    )
    latest_df = landing_df.where(
        F.col("snapshot_date") == latest_snapshot_date(landing_df)
    )
    hot_channels_df = (
        latest_df.groupBy("handle").count().where(F.col("count") > HOT_CHANNEL_RECORDS)
    )
    hot_channel_files = dict(hot_channels_df.select("handle", file_name).collect())

    is_small = ~F.col("handle").isin(list(hot_channel_files))
    records_df = latest_df.withColumns(
        {"file_name": file_name, "position": F.col("row_id")}
    )
    staged_df = to_narrow_schema(records_df.where(is_small), "file_name", "position")
    write_named_csv_files(
        files.where(is_small), staged_df, schemas.NARROW_COLUMNS, folder
    )
    part_counts = []
    for handle, name in hot_channel_files.items():
        channel_df = to_narrow_schema(
            latest_df.where(F.col("handle") == handle), "row_id"
        )
        path = f"{folder}/{name}"
        part_counts.append(
            (
                name,
                write_single_csv(
                    channel_df, path, order_by=["row_id"], drop=["row_id"]
                ),
            )
        )
    part_counts_df = landing_df.sparkSession.createDataFrame(
        part_counts, "file_name string, n_parts int"
    )
    return files.join(part_counts_df, "file_name", "left").fillna({"n_parts": 1})


def summarise_channel_exports(files: DataFrame, folder: str) -> DataFrame:
    """Read back the files written by ``export_channels`` and return summary statistics for each."""
    path_prefix = F.lit(f"{Storage(files.sparkSession, folder).absolute(folder)}/")
    files = files.withColumn("path", F.concat(path_prefix, "file_name"))
    stats_df = (
        read_csv_files(describe_existing_files(files), schemas.NARROW_SCHEMA, "path")
        .groupBy("path")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("duration_total_seconds").alias("sum_seconds"),
            F.min_by("video_id", "record_no").alias("first_video_id"),
            F.max_by("video_id", "record_no").alias("last_video_id"),
        )
    )
    return (
        files.join(stats_df, "path", "left")
        .fillna(0, ["n_records", "sum_seconds"])
        .withColumn("path", F.concat(F.lit(f"{folder}/"), "file_name"))
        .select(
            "handle",
            "path",
            "n_records",
            "sum_seconds",
            "first_video_id",
            "last_video_id",
        )
    )
