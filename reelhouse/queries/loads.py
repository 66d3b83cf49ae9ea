"""Incremental table loads, run as batch backfills or streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.batches import IncrementalTable, merge_backlog
from reelhouse.plans.catalog import VideoCatalog
from reelhouse.plans.history import VideoHistory
from reelhouse.plans.retention import SnapshotHistory
from reelhouse.plans.snapshot_store import SnapshotStore
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sinks.scratch import new_scratch_dir
from reelhouse.sources.tables import read_table
from reelhouse.streaming.errors import ErrorWindows
from reelhouse.streaming.files import StageLandingFiles
from reelhouse.streaming.matching import ListingDetailMatch
from reelhouse.streaming.milestones import ViewMilestones
from reelhouse.streaming.replay import replay
from reelhouse.streaming.replies import FlattenReplies, LatestVideoStats

_N_BATCHES = 3


def _merge_with_retry(table: IncrementalTable, landing_df: DataFrame) -> None:
    """Merge the rows in batches, repeating the last batch to simulate a job retry."""
    last_batch = merge_backlog(table, landing_df, _N_BATCHES)
    table.merge(last_batch, table.last_batch())


def snapshot_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files over the existing history and summarise each stored snapshot."""
    store = SnapshotStore(spark, new_scratch_dir(spark, "snapshots"))
    store.start_from(read_table(spark, data_dir, "landing_videos"))
    last_batch = store.load_backlog(
        read_table(spark, data_dir, "landing_files"), _N_BATCHES
    )
    store.load(last_batch)
    return store.summary()


def catalog_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing rows into a catalog with one current row per video."""
    catalog = VideoCatalog(spark, new_scratch_dir(spark, "catalog"))
    _merge_with_retry(catalog, read_table(spark, data_dir, "landing_videos"))
    return catalog.read()


def video_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing rows into a versioned history of titles and durations."""
    history = VideoHistory(spark, new_scratch_dir(spark, "history"))
    _merge_with_retry(history, read_table(spark, data_dir, "landing_videos"))
    return history.read()


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return daily facts joined to the channel and video dimensions."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    landing_df, calls = (
        read_table(spark, data_dir, t) for t in ("landing_videos", "video_responses")
    )
    last_batch = warehouse.load(landing_df, calls, _N_BATCHES)
    warehouse.merge(last_batch, warehouse.last_batch())
    return warehouse.read()


def snapshot_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landing rows and apply retention twice, keeping weekly snapshots after ten days."""
    history = SnapshotHistory(spark, new_scratch_dir(spark, "retention"))
    history.store(read_table(spark, data_dir, "landing_videos"))
    for _ in range(2):
        history.thin(keep_days=10)
    return history.snapshots.read()


def stream_stage_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landing files as a stream, with each rerun overwriting its snapshot."""
    return replay(
        spark, StageLandingFiles(spark, new_scratch_dir(spark, "stream")), data_dir
    )


def stream_flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the video response stream, processing each response exactly once."""
    return replay(
        spark, FlattenReplies(spark, new_scratch_dir(spark, "stream")), data_dir
    )


def stream_latest_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest title and counters from the video response stream."""
    return replay(
        spark, LatestVideoStats(spark, new_scratch_dir(spark, "stream")), data_dir
    )


def stream_api_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates and alerts over one-hour sliding windows of all API call streams."""
    return replay(
        spark, ErrorWindows(spark, new_scratch_dir(spark, "stream")), data_dir
    )


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when video view counts cross each power of ten in the stream of landing rows."""
    return replay(
        spark, ViewMilestones(spark, new_scratch_dir(spark, "stream")), data_dir
    )


def stream_listing_detail_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the page and video streams to check whether each ID's details arrived in time."""
    return replay(
        spark, ListingDetailMatch(spark, new_scratch_dir(spark, "stream")), data_dir
    )
