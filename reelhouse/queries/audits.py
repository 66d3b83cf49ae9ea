"""Audits of API calls and data quality checks on landing data."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.reports import calls, coverage, quality
from reelhouse.sources.tables import read_call_logs, read_table, read_table_in_parallel


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived request URL, without the API key, and its call count."""
    return calls.summarise_url_usage(read_call_logs(spark, data_dir))


def http_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failed call with its cause and whether a retry succeeded."""
    return calls.find_failed_calls(read_call_logs(spark, data_dir))


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required fields that would fail an extraction."""
    return calls.find_missing_required_fields(read_call_logs(spark, data_dir))


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls per day and handle, breaking out failures and retries."""
    runs = read_table(spark, data_dir, "extract_runs")
    return calls.summarise_quota_usage(runs, read_call_logs(spark, data_dir))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields present in each day's video responses and flag new ones."""
    return calls.detect_schema_drift(
        read_table_in_parallel(spark, data_dir, "video_responses")
    )


def omitted_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested videos missing from API responses, with their last known state."""
    landing_df = read_table(spark, data_dir, "landing_videos")
    return coverage.find_omitted_videos(
        read_table(spark, data_dir, "video_responses"), landing_df
    )


def listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listing matches its reported size and has details for all its videos."""
    pages = read_table(spark, data_dir, "playlist_responses")
    return coverage.reconcile_listings(
        pages, read_table(spark, data_dir, "video_responses")
    )


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed snapshots with their sizes, missing days and suspicious drops in size."""
    return quality.build_snapshot_inventory(
        read_table(spark, data_dir, "landing_videos")
    )


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings and missing-value markers per landing column and day."""
    return quality.profile_columns(
        read_table_in_parallel(spark, data_dir, "landing_videos")
    )


def duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report durations that staging drops or misparses, compared with a strict parser."""
    return quality.audit_durations(read_table(spark, data_dir, "landing_videos"))
