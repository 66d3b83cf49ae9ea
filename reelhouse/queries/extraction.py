"""Extraction queries that replay archived API calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import paging
from reelhouse.operators.channels import resolve_handles
from reelhouse.operators.details import flatten_responses
from reelhouse.plans.archive import compact_archive
from reelhouse.plans.extraction import Extraction
from reelhouse.plans.staging import extract_and_stage
from reelhouse.reports import coverage, schedule
from reelhouse.sinks.scratch import new_scratch_dir
from reelhouse.sources.archive import ArchivedResponseSource
from reelhouse.sources.tables import read_call_logs, read_table


def _build_replay_extraction(
    spark: SparkSession, data_dir: str, folder: str
) -> Extraction:
    runs = read_table(spark, data_dir, "extract_runs")
    archive = ArchivedResponseSource(read_call_logs(spark, data_dir), runs)
    return Extraction(runs, archive, f"{folder}/tasks", f"{folder}/landing")


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every run, land the snapshots, and return their records with playlist positions."""
    return (
        _build_replay_extraction(spark, data_dir, new_scratch_dir(spark, "extract"))
        .run()
        .records()
    )


def extract_task_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an extraction after the list task, resume it, and return the state of every task."""
    folder = new_scratch_dir(spark, "extract")
    _build_replay_extraction(spark, data_dir, folder).run(through="list")
    return _build_replay_extraction(spark, data_dir, folder).run().task_states()


def extract_and_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each handle's videos to landing CSV files and load them into the staging table."""
    folder = new_scratch_dir(spark, "extract")
    return extract_and_stage(
        _build_replay_extraction(spark, data_dir, folder), f"{folder}/staged"
    ).rows


def extraction_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that land no data, with the failed task and failure reason."""
    extraction = _build_replay_extraction(
        spark, data_dir, new_scratch_dir(spark, "extract")
    )
    return extraction.run(through="details").failures()


def uploads_playlist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's handle to its channel and uploads playlist, or a failure reason."""
    runs = read_table(spark, data_dir, "extract_runs").select("run_id", "handle")
    return resolve_handles(runs, read_table(spark, data_dir, "channel_responses"))


def playlist_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's page sequence with a running item count, flagging breaks and cycles."""
    pages = paging.get_valid_pages(read_table(spark, data_dir, "playlist_responses"))
    return paging.traverse_pages(pages).select(
        *paging.LISTING_KEY,
        "page_no",
        "page_token",
        "n_items",
        "running_items",
        "next_state",
    )


def first_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten video IDs of every complete playlist listing."""
    return coverage.get_first_entries(read_table(spark, data_dir, "playlist_responses"))


def id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each landing snapshot's video IDs into request batches of 50."""
    return coverage.build_snapshot_batches(
        read_table(spark, data_dir, "landing_videos")
    )


def video_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every archived video item into the seven landing columns."""
    return flatten_responses(read_table(spark, data_dir, "video_responses"))


def incremental_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fetch batches for the listed videos that are new, were live or have stale data."""
    landing_df = read_table(spark, data_dir, "landing_videos")
    return coverage.plan_fetches(
        read_table(spark, data_dir, "playlist_responses"), landing_df
    )


def refresh_quota_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule channel refreshes, stalest first, under a quota of 200 calls per day."""
    return schedule.build_refresh_schedule(
        read_table(spark, data_dir, "landing_videos"), daily_quota=200
    )


def response_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the call logs to one call per request and list the resulting archive entries."""
    archive = compact_archive(
        read_call_logs(spark, data_dir), new_scratch_dir(spark, "archive")
    )
    return archive.read().select(
        "endpoint",
        "response_id",
        "run_id",
        "subject",
        "page_token",
        "fetched_at",
        "fetch_date",
        "status",
        "attempts",
        F.length("body").cast("bigint").alias("body_chars"),
    )
