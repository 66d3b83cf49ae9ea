"""Reports on API requests, quota usage and failures."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.endpoints import (
    CHANNELS,
    DEFAULT_BASE_URL,
    ENDPOINTS,
    PLAYLIST_ITEMS,
    VIDEOS,
    Endpoint,
    build_page_url,
)
from reelhouse.functions.json_text import parse_json_object
from reelhouse.functions.values import utc_date
from reelhouse.operators.channels import get_uploads_playlist_id
from reelhouse.operators.details import missing_fields
from reelhouse.operators.replies import (
    REQUEST_KEY,
    union_call_logs,
    call_failure_reason,
    call_succeeded,
    decode,
    explode_response_items,
    get_valid_responses,
    deduplicate_calls,
)
from reelhouse.operators.rows import lookup, newest, union_all
from reelhouse.sinks.scratch import checkpoint

CallLogs = Mapping[Endpoint, DataFrame]

_CALL_COUNT_COLUMNS = {
    CHANNELS: "channel_calls",
    PLAYLIST_ITEMS: "playlist_calls",
    VIDEOS: "video_calls",
}


def get_call_urls(logs: CallLogs, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Return every archived call with its request ``url``, without the API key."""
    return _with_url(union_call_logs(logs), base_url).select(
        "endpoint", "response_id", "run_id", "url"
    )


def summarise_url_usage(logs: CallLogs, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Count the runs and calls for each distinct request URL."""
    requests = (
        union_call_logs(logs)
        .groupBy(*REQUEST_KEY)
        .agg(F.count_distinct("response_id").alias("n"))
    )
    usage = requests.groupBy("endpoint", "subject", "page_token").agg(
        F.count("*").alias("n_runs"), F.sum("n").alias("n_calls")
    )
    return _with_url(usage, base_url).select("url", "endpoint", "n_runs", "n_calls")


def _with_url(requests: DataFrame, base_url: str) -> DataFrame:
    subject = F.col("subject")
    endpoint_name = F.col("endpoint")
    url = F.coalesce(
        *(F.when(endpoint_name == e.name, e.url(subject, base_url)) for e in ENDPOINTS)
    )
    return requests.withColumn("url", build_page_url(url, F.col("page_token")))


def find_failed_calls(logs: CallLogs) -> DataFrame:
    """Return each failed call with its cause and whether the request eventually ``recovered``."""
    error = parse_json_object(F.col("body"), schemas.ERROR_RESPONSE_SCHEMA)["error"]
    call_outcomes = checkpoint(
        decode(union_call_logs(logs), "kind: string").select(
            *REQUEST_KEY,
            "response_id",
            "fetched_at",
            "status",
            call_failure_reason().alias("failure"),
            F.when(F.col("status") >= 400, F.get(error["errors"], 0)["reason"]).alias(
                "reason"
            ),
        )
    )
    requests = call_outcomes.groupBy(*REQUEST_KEY).agg(
        F.max_by(F.col("failure").isNull(), "response_id").alias("recovered"),
        F.count("failure").alias("n_failures"),
    )
    failed_calls = call_outcomes.where(F.col("failure").isNotNull()).distinct()
    report_df = lookup(
        failed_calls, requests.where(F.col("n_failures") > 0), REQUEST_KEY
    )
    detail_columns = ("fetched_at", "status", "failure", "reason", "recovered")
    return report_df.select("endpoint", "response_id", "run_id", *detail_columns)


def find_failed_requests(logs: CallLogs) -> DataFrame:
    """Return requests whose last attempt got an error status or no response, aborting the run."""
    last_attempts = newest(
        union_call_logs(logs).drop("body"), REQUEST_KEY, "response_id"
    )
    return last_attempts.where(~call_succeeded()).select(
        *REQUEST_KEY, "response_id", "status"
    )


def find_missing_required_fields(logs: CallLogs) -> DataFrame:
    """Return each required ``field`` missing from an otherwise valid response, by item position."""

    def get_response_items(endpoint: Endpoint, schema: str) -> DataFrame:
        return explode_response_items(
            get_valid_responses(logs[endpoint], schema), "response_id", "run_id"
        )

    violations = {
        CHANNELS: get_valid_responses(logs[CHANNELS], schemas.CHANNEL_RESPONSE_SCHEMA)
        .where(get_uploads_playlist_id().isNull())
        .withColumns({"item_pos": F.lit(0), "field": F.lit("uploads")}),
        PLAYLIST_ITEMS: get_response_items(PLAYLIST_ITEMS, schemas.PAGE_RESPONSE_SCHEMA)
        .where(F.col("item.contentDetails.videoId").isNull())
        .withColumn("field", F.lit("videoId")),
        VIDEOS: get_response_items(VIDEOS, schemas.VIDEO_RESPONSE_SCHEMA).withColumn(
            "field", F.explode(missing_fields(F.col("item")))
        ),
    }
    return union_all(
        df.select(
            F.lit(e.name).alias("endpoint"),
            "response_id",
            "item_pos",
            "field",
            "run_id",
        )
        for e, df in violations.items()
    ).distinct()


def summarise_quota_usage(runs: DataFrame, logs: CallLogs) -> DataFrame:
    """Count API calls per UTC day and handle, including failure and retry counts."""
    calls = union_call_logs(logs).select(
        *REQUEST_KEY,
        "response_id",
        utc_date(F.col("fetched_at")).alias("day"),
        (~call_succeeded()).alias("failed"),
        "elapsed_ms",
    )
    # Pre-aggregate by request and day to bound the window partition size regardless of retries.
    by_request_and_day = calls.distinct().groupBy(*REQUEST_KEY, "day")
    daily_request_usage = by_request_and_day.agg(
        F.count("*").alias("n_calls"),
        F.count_if("failed").alias("failed_calls"),
        F.sum("elapsed_ms").alias("elapsed_ms"),
        F.min("response_id").alias("first_id"),
    )
    has_first_call = F.col("first_id") == F.min("first_id").over(
        Window.partitionBy(*REQUEST_KEY)
    )
    n_calls = F.col("n_calls")
    measures = {
        **{
            name: F.when(F.col("endpoint") == e.name, n_calls)
            for e, name in _CALL_COUNT_COLUMNS.items()
        },
        "failed_calls": F.col("failed_calls"),
        "retry_calls": n_calls - has_first_call.cast("int"),
        "elapsed_ms": F.col("elapsed_ms"),
        "n_calls": n_calls,
    }
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    daily_run_usage = (
        daily_request_usage.withColumns(measures)
        .groupBy("run_id", "day")
        .agg(*sum_exprs)
    )
    usage_with_handle = daily_run_usage.join(
        runs.select("run_id", "handle"), "run_id", "left"
    )
    usage = checkpoint(usage_with_handle.groupBy("day", "handle").agg(*sum_exprs))
    daily_totals = usage.groupBy("day").agg(F.sum("n_calls").alias("day_calls"))
    usage_with_share = lookup(usage, daily_totals, ["day"]).withColumn(
        "day_share", n_calls / F.col("day_calls")
    )
    return usage_with_share.drop("n_calls", "day_calls")


def detect_schema_drift(video_calls: DataFrame) -> DataFrame:
    """Count video items per day and field path, up to two levels deep, and flag new fields."""

    def get_entry_paths(entry: Column) -> Column:
        key = entry["key"]
        nested_keys = F.map_keys(
            F.try_variant_get(entry["value"], "$", "map<string, variant>")
        )
        nested_paths = F.transform(
            nested_keys, lambda subkey: F.concat(key, F.lit("."), subkey)
        )
        return F.array_append(
            F.coalesce(nested_paths, F.array().cast("array<string>")), key
        )

    def get_item_paths(item: Column) -> Column:
        entry_paths = F.transform(F.map_entries(item), get_entry_paths)
        return F.sort_array(F.array_distinct(F.flatten(entry_paths)))

    responses = get_valid_responses(
        video_calls, schemas.VARIANT_ITEMS_RESPONSE_SCHEMA
    ).select(
        "response_id",
        utc_date(F.col("fetched_at")).alias("day"),
        F.transform("reply.items", get_item_paths).alias("shapes"),
    )
    # Items have few distinct schemas, so count by schema before exploding into field paths.
    items = deduplicate_calls(responses).select(
        "day", F.explode("shapes").alias("paths")
    )
    schema_counts = checkpoint(items.groupBy("day", "paths").count())
    daily_totals = schema_counts.groupBy("day").agg(F.sum("count").alias("day_items"))
    by_day_and_path = schema_counts.withColumn("path", F.explode("paths")).groupBy(
        "day", "path"
    )
    first_day = F.min("day").over(Window.partitionBy("path"))
    day = F.col("day")
    baseline_day = schema_counts.agg(F.min("day")).scalar()
    is_new = (day == F.col("first_day")) & (day > baseline_day)
    return (
        lookup(
            by_day_and_path.agg(F.sum("count").alias("n_items")), daily_totals, ["day"]
        )
        .withColumns(
            {"share": F.col("n_items") / F.col("day_items"), "first_day": first_day}
        )
        .select("day", "path", "n_items", "share", "first_day", is_new.alias("is_new"))
    )
