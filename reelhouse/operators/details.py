"""Batch listed video ids, validate required fields and flatten responses into landing records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.endpoints import PAGE_SIZE, VIDEOS
from reelhouse.functions.values import integer_divide
from reelhouse.operators.replies import (
    call_failure_reason,
    get_latest_responses,
    explode_response_items,
    get_valid_responses,
    deduplicate_calls,
)


def batch_video_ids(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Split each group's ``video_id`` values into request-sized batches, ordered by ``pos``.

    Each batch has ``batch_no``, ``video_ids`` and ``ids``, the comma-separated request parameter.
    """
    batch_no = integer_divide(F.col("pos"), PAGE_SIZE).alias("batch_no")
    ordered_ids = F.sort_array(F.collect_list(F.struct("pos", "video_id")))["video_id"]
    batches = entries.groupBy(*group_cols, batch_no).agg(ordered_ids.alias("video_ids"))
    return batches.withColumn("ids", F.array_join("video_ids", ","))


def landing_fields(item: Column) -> list[Column]:
    """Return the seven landing columns of a video item. Hidden counters are null, never 0."""
    return [
        item["id"].alias("video_id"),
        item["snippet"]["title"].alias("title"),
        item["snippet"]["publishedAt"].alias("publishedAt"),
        item["contentDetails"]["duration"].alias("duration"),
        *(
            item["statistics"][name].alias(name)
            for name in schemas.COUNTER_COLUMNS.values()
        ),
    ]


def required_fields(item: Column) -> dict[str, Column]:
    """Return a video item's required fields by name. A run fails if any of them is missing."""
    return {
        "id": item["id"],
        "title": item["snippet"]["title"],
        "publishedAt": item["snippet"]["publishedAt"],
        "duration": item["contentDetails"]["duration"],
        "statistics": item["statistics"],
    }


def missing_fields(item: Column) -> Column:
    """Return the names of the required fields missing from a video item."""
    names = (
        F.when(value.isNull(), name) for name, value in required_fields(item).items()
    )
    return F.array_compact(F.array(*names))


def video_response_failure_reason() -> Column:
    """Return a parsed video call's error, if any: ``call_failure_reason`` or ``missing_<field>``."""
    first_missing = F.get(F.flatten(F.transform("reply.items", missing_fields)), 0)
    return F.coalesce(call_failure_reason(), F.concat(F.lit("missing_"), first_missing))


def flatten_responses(video_calls: DataFrame) -> DataFrame:
    """Flatten valid responses into one landing record per item, with a ``complete`` flag."""
    responses = deduplicate_calls(
        get_valid_responses(video_calls, schemas.VIDEO_RESPONSE_SCHEMA)
    )
    item = F.col("item")
    return explode_response_items(responses, "response_id", "run_id").select(
        "response_id",
        "item_pos",
        "run_id",
        *landing_fields(item),
        (F.size(missing_fields(item)) == 0).alias("complete"),
    )


def join_video_calls(batches: DataFrame, video_calls: DataFrame) -> DataFrame:
    """Left join each batch of a run to the response ``get_latest_responses`` selects for it."""
    responses = get_latest_responses(video_calls, VIDEOS, schemas.VIDEO_RESPONSE_SCHEMA)
    return batches.join(responses, list(VIDEOS.request), "left")


def get_batch_details(batches: DataFrame, video_calls: DataFrame) -> DataFrame:
    """Return the ``records`` and the ``failure`` reason, if any, for each batch of a run.

    Each listed id is matched to the first response item with that id and keeps its listing ``pos``.
    Ids omitted by the API, such as private videos, produce no record and don't fail the batch.
    """

    def find_item(video_id: Column) -> Column:
        return F.get("reply.items", F.array_position("answered", video_id) - 1)

    def build_record(item: Column, index: Column) -> Column:
        pos = (F.col("batch_no") * PAGE_SIZE + index).alias("pos")
        return F.when(item.isNotNull(), F.struct(pos, *landing_fields(item)))

    keys = batches.drop("video_ids", "ids").columns
    records = F.array_compact(
        F.transform(F.transform("video_ids", find_item), build_record)
    )
    failure = F.when(F.col("response_id").isNull(), "no_reply").otherwise(
        video_response_failure_reason()
    )
    return (
        join_video_calls(batches, video_calls)
        .withColumn("answered", F.col("reply.items.id"))
        .select(*keys, failure.alias("failure"), records.alias("records"))
    )
