"""Individual extraction and staging steps, exposed as queries for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.endpoints import CHANNELS, PLAYLIST_ITEMS, VIDEOS, Endpoint
from reelhouse.functions import durations, file_names
from reelhouse.operators import details, paging, replies, staging
from reelhouse.operators.channels import join_channel_calls, get_uploads_playlist_id
from reelhouse.operators.rows import union_all
from reelhouse.operators.snapshots import latest_snapshot_date
from reelhouse.reports import calls
from reelhouse.sinks.csv_files import write_single_csv
from reelhouse.sinks.publication import publish_csv_folder
from reelhouse.sinks.scratch import save, new_scratch_dir
from reelhouse.sources.files import read_single_csv
from reelhouse.sources.tables import read_call_logs, read_table

_RESPONSE_SCHEMAS = {
    CHANNELS: schemas.CHANNEL_RESPONSE_SCHEMA,
    PLAYLIST_ITEMS: schemas.PAGE_RESPONSE_SCHEMA,
    VIDEOS: schemas.VIDEO_RESPONSE_SCHEMA,
}


def _read_landing_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_videos")


def _read_valid_responses(
    spark: SparkSession, data_dir: str, endpoint: Endpoint
) -> DataFrame:
    call_log = read_table(spark, data_dir, endpoint.table)
    return replies.deduplicate_calls(
        replies.get_valid_responses(call_log, _RESPONSE_SCHEMAS[endpoint])
    )


def _read_reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return paging.traverse_pages(
        paging.get_valid_pages(read_table(spark, data_dir, "playlist_responses"))
    )


def channel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run to the channel API call for its handle."""
    runs = read_table(spark, data_dir, "extract_runs")
    joined_df = join_channel_calls(
        runs, read_table(spark, data_dir, "channel_responses")
    )
    n_items = F.array_size("reply.items").cast("bigint").alias("n_items")
    return joined_df.select("run_id", "handle", "response_id", "status", n_items)


def uploads_playlist_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the uploads playlist ID from each valid channel response."""
    playlist_id = get_uploads_playlist_id().alias("playlist_id")
    return _read_valid_responses(spark, data_dir, CHANNELS).select(
        "response_id", "handle", playlist_id
    )


def playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages reachable through pagination, with their video IDs."""
    ids = F.array_join("video_ids", ",").alias("ids")
    return _read_reachable_pages(spark, data_dir).select(
        *paging.LISTING_KEY, "page_no", "page_token", ids
    )


def playlist_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video ID of every entry on every valid page, including unreachable pages."""
    pages = _read_valid_responses(spark, data_dir, PLAYLIST_ITEMS)
    entries = replies.explode_response_items(pages, "response_id", "playlist_id")
    video_id = F.col("item.contentDetails.videoId").alias("video_id")
    return entries.select("response_id", "item_pos", "playlist_id", video_id)


def playlist_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every entry in each complete listing."""
    return paging.explode_listing_entries(
        paging.filter_complete_listings(_read_reachable_pages(spark, data_dir))
    )


def page_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's running item count per page, with the total that page reported."""
    return _read_reachable_pages(spark, data_dir).select(
        *paging.LISTING_KEY, "page_no", "running_items", "announced"
    )


def _build_video_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.batch_video_ids(
        playlist_position(spark, data_dir), paging.LISTING_KEY
    )


def video_details_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ID batch of each complete listing to its video API call."""
    call_log = read_table(spark, data_dir, "video_responses")
    joined_df = details.join_video_calls(
        _build_video_batches(spark, data_dir), call_log
    )
    return joined_df.select(
        *paging.LISTING_KEY, "batch_no", "ids", "response_id", "status"
    )


def video_details_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist entries with their video details for every successful batch."""
    call_log = read_table(spark, data_dir, "video_responses")
    batches = details.get_batch_details(_build_video_batches(spark, data_dir), call_log)
    return batches.where(F.col("failure").isNull()).select(
        *paging.LISTING_KEY, F.inline("records")
    )


def optional_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video items with a missing counter, which lands as null rather than 0."""
    counter_columns = list(schemas.COUNTER_COLUMNS.values())
    items = details.flatten_responses(read_table(spark, data_dir, "video_responses"))
    has_null_counter = F.exists(
        F.array(*counter_columns), lambda counter: counter.isNull()
    )
    null_counter_items = items.where(F.col("complete") & has_null_counter)
    return null_counter_items.select(
        "response_id", "item_pos", "video_id", *counter_columns
    )


def response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response body and return its item count or failure reason."""
    logs = read_call_logs(spark, data_dir)
    return union_all(
        replies.decode(logs[endpoint], schema).select(
            F.lit(endpoint.name).alias("endpoint"),
            "response_id",
            replies.call_failure_reason().alias("failure"),
            F.array_size("reply.items").cast("bigint").alias("n_items"),
        )
        for endpoint, schema in _RESPONSE_SCHEMAS.items()
    ).distinct()


def request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's request URL, without the API key."""
    return calls.get_call_urls(read_call_logs(spark, data_dir)).distinct()


def http_status_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that abort their run because the last attempt had no success status."""
    return calls.find_failed_requests(read_call_logs(spark, data_dir))


def required_fields_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing required response fields by run, endpoint and field."""
    violations = calls.find_missing_required_fields(read_call_logs(spark, data_dir))
    return violations.groupBy("run_id", "endpoint", "field").agg(
        F.count("*").alias("n_missing")
    )


def snapshot_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing rows for the latest snapshot date."""
    landing_df = _read_landing_videos(spark, data_dir)
    return landing_df.where(F.col("snapshot_date") == latest_snapshot_date(landing_df))


def snapshot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing snapshot name and row count for each date."""
    daily_counts = (
        _read_landing_videos(spark, data_dir)
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("n_rows"))
    )
    return daily_counts.withColumn(
        "snapshot_name", file_names.snapshot_name(F.col("snapshot_date"))
    )


def time_only_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing rows that pass the staging filter for time-only durations."""
    return staging.filter_time_only_durations(
        _read_landing_videos(spark, data_dir)
    ).select("row_id", "video_id", "duration")


def duration_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the digits of each duration component, or an empty string if there are none."""
    digits = {
        name: durations.extract_part_digits(F.col("duration"), designator)
        for name, designator in durations.UNIT_DESIGNATORS.items()
    }
    return time_only_filter(spark, data_dir).withColumns(digits)


def duration_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each time-only duration into numeric components, defaulting missing ones to 0."""
    parts = durations.parse_duration_parts(F.col("duration"))
    return time_only_filter(spark, data_dir).withColumns(parts)


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each time-only duration to total seconds."""
    total_seconds = durations.total_seconds(F.col("duration"))
    return time_only_filter(spark, data_dir).withColumn("total_seconds", total_seconds)


def na_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing rows with missing-value tokens such as ``NA`` replaced by null."""
    cleaned_df = staging.replace_na_tokens_with_null(
        _read_landing_videos(spark, data_dir)
    )
    return cleaned_df.select("row_id", *schemas.LANDING_COLUMNS)


def wide_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the landing rows to the wide schema."""
    return staging.to_wide_schema(_read_landing_videos(spark, data_dir)).select(
        *schemas.WIDE_COLUMNS
    )


def narrow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the landing rows to the narrow schema."""
    return staging.to_narrow_schema(_read_landing_videos(spark, data_dir))


def staged_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the narrow projection as a folder of CSV files in parallel and read it back."""
    return publish_csv_folder(
        narrow_projection(spark, data_dir), new_scratch_dir(spark, "staged")
    )


def empty_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unreported staged rows with unparseable durations twice, reading back each export.

    The rerun finds no new rows, so it overwrites the export with a header-only file.
    """
    path = f"{new_scratch_dir(spark, 'export')}/unreadable.csv"
    unparseable_df = wide_projection(spark, data_dir).where(
        F.col("total_seconds").isNull()
    )
    # Empty strings are read back from CSV as null, so normalise them before comparing.
    unparseable_df = save(unparseable_df.replace("", None))
    reported_df = unparseable_df.limit(0)
    for _ in range(2):
        write_single_csv(unparseable_df.exceptAll(reported_df), path)
        exported_df = read_single_csv(spark, path, schemas.WIDE_SCHEMA).drop(
            "record_no"
        )
        reported_df = reported_df.union(save(exported_df))
    return reported_df
