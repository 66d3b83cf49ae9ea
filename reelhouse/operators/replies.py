"""Parse, filter and deduplicate archived API calls.

Response bodies make up most of the archive. They are parsed during the scan, so shuffles carry
only the few fields that a job needs.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.endpoints import Endpoint
from reelhouse.functions.json_text import parse_json_object
from reelhouse.operators.rows import evaluate_once, first, newest, union_all

# Identifies a request and its retries across all endpoints in ``union_call_logs``.
REQUEST_KEY = ("endpoint", "run_id", "subject", "page_token")


def call_succeeded() -> Column:
    """Return whether the call got a response with a status below 400. Never null."""
    return F.coalesce(F.col("status") < 400, F.lit(False))


def call_failure_reason() -> Column:
    """Classify a parsed call's failure as ``transport``, ``http`` or ``malformed``; null if valid."""
    return (
        F.when(F.col("status").isNull(), "transport")
        .when(F.col("status") >= 400, "http")
        .when(F.col("reply").isNull(), "malformed")
    )


def decode(calls_df: DataFrame, schema: str) -> DataFrame:
    """Add ``reply``, the body parsed with ``schema``; null for failed or malformed responses."""
    return evaluate_once(
        calls_df,
        reply=F.when(call_succeeded(), parse_json_object(F.col("body"), schema)),
    )


def get_valid_responses(calls_df: DataFrame, schema: str) -> DataFrame:
    """Return the parsed calls that succeeded with a JSON object, including duplicates and retries."""
    parsed_df = decode(calls_df.where(F.col("status") < 400), schema)
    return parsed_df.where(F.col("reply").isNotNull()).drop("body")


def get_latest_responses(
    calls_df: DataFrame, endpoint: Endpoint, schema: str
) -> DataFrame:
    """Return the latest parsed call per request, even if it failed and an earlier one succeeded."""
    return newest(
        decode(calls_df, schema).drop("body"), endpoint.request, "response_id"
    )


def deduplicate_calls(calls_df: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``, since a call may be delivered to the archive more than once."""
    return newest(calls_df, ["response_id"], "response_id")


def explode_response_items(responses_df: DataFrame, *columns: str) -> DataFrame:
    """Explode parsed responses into one row per ``item``, with ``item_pos`` and the given columns."""
    items_df = responses_df.select(
        *columns, F.posexplode("reply.items").alias("item_pos", "item")
    )
    return items_df.withColumn("item_pos", F.col("item_pos").cast("bigint"))


def get_latest_video_items(video_calls_df: DataFrame, schema: str) -> DataFrame:
    """Return the first ``item`` per ``video_id`` from the latest valid response that contains it."""
    items_df = explode_response_items(
        get_valid_responses(video_calls_df, schema), "response_id", "run_id"
    )
    videos_df = items_df.withColumn("video_id", F.col("item.id")).where(
        F.col("video_id").isNotNull()
    )
    return first(videos_df, ["video_id"], F.desc("response_id"), "item_pos").drop(
        "item_pos"
    )


def union_call_logs(logs: Mapping[Endpoint, DataFrame]) -> DataFrame:
    """Union the logs of all endpoints into a common schema with the ``REQUEST_KEY`` columns."""
    null_page_token = F.lit(None).cast("string").alias("page_token")
    return union_all(
        calls_df.select(
            F.lit(endpoint.name).alias("endpoint"),
            "response_id",
            "run_id",
            F.col(endpoint.subject).alias("subject"),
            "page_token" if endpoint.paged else null_page_token,
            "fetched_at",
            "logged_at",
            "status",
            "elapsed_ms",
            "body",
        )
        for endpoint, calls_df in logs.items()
    )
