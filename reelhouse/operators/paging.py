"""Order archived playlist pages by following their pagination tokens.

A listing is the set of pages fetched for one playlist in one run. Nearly all have only a few
pages, which are collected into an array and traversed within a single row. A listing with more
than ``MAX_PAGES_IN_ROW`` pages is never collected: it is traversed by pointer doubling, in a
logarithmic number of self-joins.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.endpoints import PLAYLIST_ITEMS
from reelhouse.operators.ordered import totals_in_ranges, totals_in_windows
from reelhouse.operators.replies import get_latest_responses
from reelhouse.operators.rows import evaluate_once, lookup
from reelhouse.sinks.scratch import checkpoint, save

LISTING_KEY = ("run_id", "playlist_id")

# At 50 ids per page, this many pages produce a row of about 5 MB.
MAX_PAGES_IN_ROW = 4096

_PAGE_COLUMNS = ("page_token", "next_token", "announced", "video_ids")


def get_valid_pages(playlist_calls_df: DataFrame) -> DataFrame:
    """Return the pages whose latest call succeeded, with their ``video_ids`` and ``next_token``."""
    responses_df = get_latest_responses(
        playlist_calls_df, PLAYLIST_ITEMS, schemas.PAGE_RESPONSE_SCHEMA
    )
    video_ids = F.col("reply.items.contentDetails.videoId")
    return responses_df.where(F.col("reply").isNotNull()).select(
        *LISTING_KEY,
        "response_id",
        "page_token",
        F.col("reply.nextPageToken").alias("next_token"),
        F.col("reply.pageInfo.totalResults").alias("announced"),
        F.coalesce(video_ids, F.array().cast("array<string>")).alias("video_ids"),
    )


def traverse_pages(
    pages_df: DataFrame, max_pages_in_row: int = MAX_PAGES_IN_ROW
) -> DataFrame:
    """Return the pages from ``get_valid_pages`` that are reachable from their listing's first page.

    Each page gets a ``page_no``, ``n_items``, the cumulative ``running_items`` and a
    ``next_state``: ``more``, ``end``, ``loop`` or ``broken``. It also gets two listing-level
    columns: ``n_listed`` and ``fault``, the reason the listing is incomplete, if any.
    """
    pages_df = checkpoint(pages_df)
    large_listings_df = (
        pages_df.groupBy(*LISTING_KEY).count().where(F.col("count") > max_pages_in_row)
    )
    max_page_count = large_listings_df.agg(F.max("count")).first()[0]
    if max_page_count is None:
        return _with_listing_stats(_traverse_in_arrays(pages_df), totals_in_windows)
    small_df, large_df = (
        lookup(pages_df, large_listings_df, LISTING_KEY, how)
        for how in ("anti", "semi")
    )
    return _with_listing_stats(
        _traverse_in_arrays(small_df), totals_in_windows
    ).unionByName(
        _with_listing_stats(
            _traverse_by_pointer_doubling(save(large_df), max_page_count),
            totals_in_ranges,
        )
    )


def filter_complete_listings(traversed_df: DataFrame) -> DataFrame:
    """Keep the pages of listings that reach their last page and have no missing video ids."""
    return traversed_df.where(F.col("fault").isNull())


def explode_listing_entries(traversed_df: DataFrame) -> DataFrame:
    """Explode traversed pages into one row per entry, with its ``video_id`` and listing ``pos``."""
    page_offset = (F.col("running_items") - F.col("n_items")).alias("start")
    entries_df = traversed_df.select(
        *LISTING_KEY, page_offset, F.posexplode("video_ids").alias("index", "video_id")
    )
    return entries_df.select(
        *LISTING_KEY, (F.col("start") + F.col("index")).alias("pos"), "video_id"
    )


def _traverse_in_arrays(pages_df: DataFrame) -> DataFrame:
    """Return the reachable pages with their ``page_no`` and ``next_page_no``."""

    # Pages are addressed by their one-based array index. Index 0 means the page is missing.
    def find_page_index(token: Column) -> Column:
        return F.array_position("tokens", token).cast("int")

    def extend_path(path: Column, _: Column) -> Column:
        successor = F.element_at("successors", F.element_at(path, -1))
        is_unvisited = (successor > 0) & ~F.array_contains(path, successor)
        return F.when(is_unvisited, F.array_append(path, successor)).otherwise(path)

    def get_page(index: Column) -> Column:
        next_page_no = F.array_position("path", F.element_at("successors", index)) - 1
        page = F.element_at("pages", index)
        return page.withField("next_page_no", F.when(next_page_no >= 0, next_page_no))

    # Sorting puts the first page, whose token is null, at index 1.
    sorted_pages = F.sort_array(F.collect_list(F.struct(*_PAGE_COLUMNS))).alias("pages")
    listings_df = (
        pages_df.groupBy(*LISTING_KEY)
        .agg(sorted_pages)
        .withColumn("tokens", F.col("pages.page_token"))
    )
    linked_df = evaluate_once(
        listings_df.where(F.element_at("tokens", 1).isNull()),
        successors=F.transform("pages.next_token", find_page_index),
    )
    paths_df = evaluate_once(
        linked_df, path=F.aggregate("successors", F.array(F.lit(1)), extend_path)
    )
    traversed_df = paths_df.select(
        *LISTING_KEY, F.posexplode(F.transform("path", get_page))
    )
    return traversed_df.select(
        *LISTING_KEY, F.col("pos").cast("bigint").alias("page_no"), "col.*"
    )


def _traverse_by_pointer_doubling(
    pages_df: DataFrame, max_page_count: int
) -> DataFrame:
    """Join-based equivalent of ``_traverse_in_arrays``. Pages are identified by ``response_id``."""
    join_keys = [*LISTING_KEY, "next_token"]
    targets_df = pages_df.dropna(subset="page_token").withColumn(
        "next_token", F.col("page_token")
    )
    linked_df = lookup(
        pages_df,
        targets_df.selectExpr(*join_keys, "response_id AS ahead"),
        join_keys,
        "left",
    )
    initial_page_no = F.when(F.col("page_token").isNull(), F.lit(0).cast("bigint"))
    state_df = save(
        linked_df.select("response_id", initial_page_no.alias("page_no"), "ahead")
    )
    for step in range((max_page_count - 1).bit_length()):
        state_df = save(_double_stride(state_df, 2**step))

    page_numbers_df = state_df.dropna(subset="page_no").select("response_id", "page_no")
    successors_df = targets_df.join(page_numbers_df, "response_id").selectExpr(
        *join_keys, "page_no AS next_page_no"
    )
    traversed_df = lookup(
        pages_df.join(page_numbers_df, "response_id"), successors_df, join_keys, "left"
    )
    return save(
        traversed_df.select(*LISTING_KEY, "page_no", *_PAGE_COLUMNS, "next_page_no")
    )


def _double_stride(state_df: DataFrame, stride: int) -> DataFrame:
    """Propagate page numbers ``stride`` pages forward and double the span of each ``ahead`` pointer.

    A page in a cycle may be reached more than once, so it keeps its lowest number.
    """
    active_df = state_df.dropna(subset="ahead")
    reached_df = active_df.select("ahead", F.col("page_no") + stride).toDF(
        "response_id", "page_no"
    )
    numbered_df = state_df.select("response_id", "page_no").union(reached_df).dropna()
    next_hop_df = active_df.selectExpr("response_id AS ahead", "ahead AS beyond")
    doubled_df = lookup(active_df, next_hop_df, ["ahead"]).selectExpr(
        "response_id", "beyond AS ahead"
    )
    return (
        numbered_df.unionByName(doubled_df, allowMissingColumns=True)
        .groupBy("response_id")
        .agg(F.min("page_no").alias("page_no"), F.max("ahead").alias("ahead"))
    )


def _with_listing_stats(
    traversed_df: DataFrame, running_totals_fn: Callable[..., DataFrame]
) -> DataFrame:
    next_state = (
        F.when(F.col("next_token").isNull(), "end")
        .when(F.col("next_page_no").isNull(), "broken")
        .when(F.col("next_page_no") <= F.col("page_no"), "loop")
        .otherwise("more")
    )
    pages_df = traversed_df.withColumns(
        {"n_items": F.size("video_ids").cast("bigint"), "next_state": next_state}
    )
    fault_conditions = {
        "missing_video_id": F.size(F.array_compact("video_ids")) < F.col("n_items"),
        "token_loop": F.col("next_state") == "loop",
        "page_unavailable": F.col("next_state") == "broken",
    }
    measures = {
        "items": F.col("n_items"),
        **{name: cond.cast("int") for name, cond in fault_conditions.items()},
    }
    return running_totals_fn(pages_df, LISTING_KEY, ["page_no"], measures).select(
        *LISTING_KEY,
        "page_no",
        "page_token",
        "announced",
        "video_ids",
        "n_items",
        (F.col("items_before") + F.col("n_items")).alias("running_items"),
        "next_state",
        F.col("items_total").alias("n_listed"),
        F.coalesce(
            *(F.when(F.col(f"{name}_total") > 0, name) for name in fault_conditions)
        ).alias("fault"),
    )
