"""Resolve a handle to its channel and uploads playlist, the first step of an extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.endpoints import CHANNELS
from reelhouse.operators.replies import call_succeeded, get_latest_responses


def first_channel() -> Column:
    """Return the first channel in a parsed response, ignoring any other items."""
    return F.get("reply.items", 0)


def get_uploads_playlist_id() -> Column:
    """Return the uploads playlist id of the channel in a parsed response."""
    return first_channel()["contentDetails"]["relatedPlaylists"]["uploads"]


def join_channel_calls(runs: DataFrame, channel_calls: DataFrame) -> DataFrame:
    """Left join each run to the response ``get_latest_responses`` selects for its handle."""
    responses = get_latest_responses(
        channel_calls, CHANNELS, schemas.CHANNEL_RESPONSE_SCHEMA
    )
    return runs.join(responses, list(CHANNELS.request), "left")


def resolve_handles(runs: DataFrame, channel_calls: DataFrame) -> DataFrame:
    """Add each run's ``outcome``, plus ``channel_id`` and ``playlist_id`` when it is ``ok``."""
    outcome = (
        F.when(F.col("response_id").isNull(), "no_reply")
        .when(~call_succeeded(), "call_failed")
        .when(F.col("reply").isNull(), "malformed")
        .when(F.coalesce(F.array_size("reply.items"), F.lit(0)) == 0, "not_found")
        .when(get_uploads_playlist_id().isNull(), "no_uploads")
        .otherwise("ok")
    )
    return join_channel_calls(runs, channel_calls).select(
        *runs.columns,
        outcome.alias("outcome"),
        F.when(get_uploads_playlist_id().isNotNull(), first_channel()["id"]).alias(
            "channel_id"
        ),
        get_uploads_playlist_id().alias("playlist_id"),
    )
