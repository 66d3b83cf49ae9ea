"""Relationships between handles, used to maintain the list of tracked channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.text import mentioned_handles, normalize_handle
from reelhouse.operators.channels import first_channel
from reelhouse.operators.graphs import find_connected_components, page_rank
from reelhouse.operators.replies import get_latest_video_items, get_valid_responses
from reelhouse.operators.rows import lookup
from reelhouse.sinks.scratch import checkpoint


def find_alias_groups(channel_calls: DataFrame) -> DataFrame:
    """Group handles into connected components linked by shared channel IDs.

    Multiple handles in a group mean that a channel is fetched more than once. Multiple channels
    mean that a handle was reassigned, so its history mixes data from those channels.
    """
    handle_channels = checkpoint(
        get_valid_responses(channel_calls, schemas.CHANNEL_RESPONSE_SCHEMA)
        .select(normalize_handle(F.col("handle")), first_channel()["id"])
        .toDF("handle", "channel_id")
        .dropna()
        .distinct()
    )
    # Link each handle to its channel's minimum handle to connect them without generating all pairs.
    min_handles = handle_channels.groupBy("channel_id").agg(
        F.min("handle").alias("least")
    )
    edges = checkpoint(lookup(handle_channels, min_handles, ["channel_id"]))
    components = find_connected_components(
        edges.selectExpr("handle AS a", "least AS b")
    )
    # Count each channel once, under its minimum handle.
    channel_count = F.count_if(F.col("handle") == F.col("least")).alias("n_led")
    per_handle = edges.groupBy("handle").agg(channel_count)
    members = per_handle.join(
        components.withColumnRenamed("node", "handle"), "handle", "left"
    ).select("handle", F.coalesce("root", "handle").alias("group_handle"), "n_led")
    groups = members.groupBy("group_handle").agg(
        F.count("*").alias("n_handles"), F.sum("n_led").alias("n_channels")
    )
    return lookup(members.drop("n_led"), groups, ["group_handle"])


def rank_handles_by_mentions(
    runs: DataFrame, video_calls: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on handle mentions in video descriptions and flag ``tracked`` handles."""
    run_handles = runs.select(
        "run_id", normalize_handle(F.col("handle")).alias("handle")
    )
    target_handles = mentioned_handles(F.col("item.snippet.description"))
    mentions = (
        get_latest_video_items(video_calls, schemas.VIDEO_DESCRIPTION_RESPONSE_SCHEMA)
        .select("run_id", F.explode(target_handles).alias("target"))
        .distinct()
    )
    edges = (
        lookup(mentions, run_handles, ["run_id"])
        .selectExpr("handle AS source", "target")
        .where(F.col("source") != F.col("target"))
        .distinct()
    )
    tracked_handles = run_handles.select(
        "handle", F.lit(True).alias("tracked")
    ).distinct()
    ranked = page_rank(edges, iterations, damping).withColumnRenamed("node", "handle")
    return ranked.join(tracked_handles, "handle", "left").fillna(False, ["tracked"])
