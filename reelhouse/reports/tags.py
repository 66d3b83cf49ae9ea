"""Tag usage and co-occurrence statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.text import normalize_tags
from reelhouse.functions.values import counter
from reelhouse.operators.ordered import aggregate_with_median
from reelhouse.operators.replies import get_latest_video_items
from reelhouse.operators.rows import lookup
from reelhouse.sinks.scratch import checkpoint

# Longer tag lists are split into blocks so that no row explodes into more than 128 x 128 pairs.
TAGS_PER_BLOCK = 128

# The sketch tracks this many tags, which bounds its error at about 0.02% of all tag occurrences.
_MAX_TRACKED_TAGS = 10_000


def extract_video_tags(video_calls: DataFrame) -> DataFrame:
    """Return each video with its ``channel_id``, ``views`` and normalised ``tags``."""
    return get_latest_video_items(
        video_calls, schemas.VIDEO_TAGS_RESPONSE_SCHEMA
    ).select(
        "video_id",
        F.col("item.snippet.channelId").alias("channel_id"),
        counter(F.col("item.statistics.viewCount")).alias("views"),
        normalize_tags(F.col("item.snippet.tags")).alias("tags"),
    )


def compute_tag_statistics(videos: DataFrame) -> DataFrame:
    """Compute usage and view statistics per tag from the output of ``extract_video_tags``."""
    video_tags = checkpoint(videos).withColumn("tag", F.explode("tags"))
    views_desc_key = F.when(
        F.col("views").isNotNull(), F.struct(-F.col("views"), "video_id")
    )
    return aggregate_with_median(
        video_tags,
        ["tag"],
        "views",
        "median_views",
        F.count("*").alias("n_videos"),
        F.count_distinct("channel_id").alias("n_channels"),
        F.sum("views").alias("total_views"),
        F.min(views_desc_key)["video_id"].alias("top_video_id"),
    ).select(
        "tag", "n_videos", "n_channels", "total_views", "median_views", "top_video_id"
    )


def compute_tag_cooccurrence(
    videos: DataFrame, min_support: int = 2, tags_per_block: int = TAGS_PER_BLOCK
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_support`` videos, with their ``lift``.

    Pairs are generated only within each video's tag list, with three optimisations that do not
    affect the result. Tags below ``min_support`` are pruned first. Identical lists, common when a
    channel reuses its tags on every upload, are exploded once and weighted by count. Long lists
    are split into blocks, and the block pairs are distributed across tasks.
    """
    tagged_videos = checkpoint(videos.select("video_id", "tags")).where(
        F.size("tags") > 0
    )
    video_tags = tagged_videos.select("video_id", F.explode("tags").alias("tag"))
    frequent_tags = (
        video_tags.groupBy("tag")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_support)
    )
    tag_lists = lookup(video_tags, frequent_tags, ["tag"]).groupBy("video_id")
    tag_lists = tag_lists.agg(
        F.sort_array(F.collect_list(F.struct("tag", "n"))).alias("tags")
    )

    def slice_block(start: Column) -> Column:
        return F.slice("tags", start, tags_per_block)

    def explode_block_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("tags"), F.lit(tags_per_block)))

    block_pairs = (
        tag_lists.withColumn("left", explode_block_starts(F.lit(1)))
        .withColumn("right", explode_block_starts(F.col("left")))
        .groupBy(
            slice_block(F.col("left")).alias("left"),
            slice_block(F.col("right")).alias("right"),
        )
        .count()
    )
    # These rows are small but have a high fan-out, so the partition count must not depend on size.
    n_partitions = int(videos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        block_pairs.repartition(n_partitions)
        .select("count", "right", F.explode("left").alias("a"))
        .select("count", "a", F.explode("right").alias("b"))
        .where(F.col("a.tag") < F.col("b.tag"))
        .selectExpr(
            "a.tag AS tag_a", "b.tag AS tag_b", "a.n AS n_a", "b.n AS n_b", "count"
        )
        .groupBy("tag_a", "tag_b", "n_a", "n_b")
        .agg(F.sum("count").alias("n_both"))
        .where(F.col("n_both") >= min_support)
    )
    n_tagged = tagged_videos.agg(F.count("*")).scalar()
    lift = F.col("n_both") / F.col("n_a") * n_tagged / F.col("n_b")
    return pairs.select("tag_a", "tag_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def estimate_frequent_tags(videos: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate counts for tags that make up roughly ``min_share`` or more of all tag occurrences.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are shuffled.
    """
    top_k = int(1 / min_share) + 1
    sketch = videos.select(F.explode("tags").alias("tag")).agg(
        F.expr(f"approx_top_k(tag, {top_k}, {_MAX_TRACKED_TAGS})").alias("top"),
        F.count("*").alias("total_pairs"),
    )
    estimates = sketch.select(F.inline("top").alias("tag", "est_videos"), "total_pairs")
    return estimates.where(F.col("est_videos") >= min_share * F.col("total_pairs"))
