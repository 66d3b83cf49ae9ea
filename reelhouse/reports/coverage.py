"""Fetch coverage checks and fetch planning for listed videos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.endpoints import PAGE_SIZE, VIDEOS
from reelhouse.functions.values import integer_divide
from reelhouse.operators import paging
from reelhouse.operators.details import batch_video_ids
from reelhouse.operators.ordered import with_position
from reelhouse.operators.replies import get_latest_responses, get_valid_responses
from reelhouse.operators.rows import lookup
from reelhouse.operators.snapshots import get_current_videos, latest_snapshot_date
from reelhouse.sinks.scratch import checkpoint

# The duration that the API reports while a video is being streamed.
LIVE_DURATION = "P0D"


def get_first_entries(playlist_calls: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` entries of every complete listing."""
    pages = paging.filter_complete_listings(
        paging.traverse_pages(paging.get_valid_pages(playlist_calls))
    )
    first_pages = pages.where(F.col("running_items") - F.col("n_items") < n)
    return paging.explode_listing_entries(first_pages).where(F.col("pos") < n)


def reconcile_listings(playlist_calls: DataFrame, video_calls: DataFrame) -> DataFrame:
    """Compare each complete listing with its API-reported size and the details its run fetched."""
    pages = paging.filter_complete_listings(
        paging.traverse_pages(paging.get_valid_pages(playlist_calls))
    )
    # Carry listing-level counts on each entry; explode_outer preserves them for empty pages.
    entries = pages.select(
        *paging.LISTING_KEY,
        "n_listed",
        F.when(F.col("page_no") == 0, F.col("announced")).alias("announced"),
        F.explode_outer("video_ids").alias("video_id"),
    )
    listing_aggs = [F.max(name).alias(name) for name in ("announced", "n_listed")]
    listed_videos = entries.groupBy(*paging.LISTING_KEY, "video_id").agg(*listing_aggs)
    fetched_videos = (
        get_valid_responses(video_calls, schemas.VIDEO_ID_RESPONSE_SCHEMA)
        .select("run_id", F.explode("reply.items.id").alias("video_id"))
        .distinct()
        .withColumn("detailed", F.lit(True))
    )
    counts = (
        listed_videos.join(fetched_videos, ["run_id", "video_id"], "left")
        .groupBy(*paging.LISTING_KEY)
        .agg(
            *listing_aggs,
            F.count("video_id").alias("n_distinct"),
            F.count("detailed").alias("n_detailed"),
        )
    )
    n_distinct = F.col("n_distinct")
    is_complete = n_distinct.eqNullSafe(F.col("announced")) & (
        n_distinct == F.col("n_detailed")
    )
    return counts.withColumn("complete", is_complete)


def find_omitted_videos(video_calls: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Return requested IDs missing from the latest responses, with their last landing record."""
    responses = get_latest_responses(
        video_calls, VIDEOS, schemas.VIDEO_ID_RESPONSE_SCHEMA
    )
    requested_ids = F.array_remove(F.split("ids", ","), "")
    returned_ids = F.coalesce("reply.items.id", F.array().cast("array<string>"))
    omitted = responses.where(F.col("reply").isNotNull()).select(
        "response_id",
        F.explode(F.array_except(requested_ids, returned_ids)).alias("video_id"),
        "run_id",
    )
    last_known = get_current_videos(landing_df).selectExpr(
        "video_id",
        "snapshot_date AS last_seen",
        "handle AS last_handle",
        "title AS last_title",
    )
    return lookup(omitted, last_known, ["video_id"], "left")


def plan_fetches(
    playlist_calls: DataFrame, landing_df: DataFrame, max_age_days: int = 2
) -> DataFrame:
    """Assign listed videos that are ``new``, ``live`` or ``stale`` to request batches."""
    listed_videos = (
        get_valid_responses(playlist_calls, schemas.PAGE_RESPONSE_SCHEMA)
        .select(
            "playlist_id",
            F.explode("reply.items.contentDetails.videoId").alias("video_id"),
        )
        .where(F.col("video_id").isNotNull())
        .distinct()
    )
    known_videos = get_current_videos(landing_df).selectExpr(
        "video_id", "snapshot_date AS last_seen", "duration"
    )
    reason = (
        F.when(F.col("last_seen").isNull(), "new")
        .when(F.col("duration") == LIVE_DURATION, "live")
        .when(
            F.datediff(latest_snapshot_date(landing_df), "last_seen") > max_age_days,
            "stale",
        )
    )
    videos_to_fetch = checkpoint(
        lookup(listed_videos, known_videos, ["video_id"], "left")
        .select("playlist_id", "video_id", reason.alias("reason"), "last_seen")
        .where(F.col("reason").isNotNull())
    )
    numbered = with_position(videos_to_fetch, ["playlist_id"], ["video_id"])
    return numbered.withColumn(
        "batch_no", integer_divide(F.col("pos"), PAGE_SIZE)
    ).drop("pos")


def build_snapshot_batches(landing_df: DataFrame) -> DataFrame:
    """Build the request batches needed to refetch each snapshot's videos, in load order."""
    rows = landing_df.select(*schemas.SNAPSHOT_KEY, "row_id", "video_id")
    batches = batch_video_ids(
        with_position(rows, schemas.SNAPSHOT_KEY, ["row_id"]), schemas.SNAPSHOT_KEY
    )
    n_ids = F.size("video_ids").cast("bigint").alias("n_ids")
    return batches.select(*schemas.SNAPSHOT_KEY, "batch_no", n_ids, "ids")
