"""Reports on video response fields that are not stored in the landing table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.values import counter
from reelhouse.operators.replies import get_latest_video_items


def extract_video_details(video_calls: DataFrame) -> DataFrame:
    """Return a typed row per video with channel, category, tags, captions and widest thumbnail."""
    snippet = F.col("item.snippet")
    content = F.col("item.contentDetails")
    caption = content["caption"]
    return get_latest_video_items(
        video_calls, schemas.VIDEO_DETAILS_RESPONSE_SCHEMA
    ).select(
        "video_id",
        "response_id",
        snippet["channelId"].alias("channel_id"),
        snippet["channelTitle"].alias("channel_title"),
        snippet["categoryId"].alias("category_id"),
        snippet["description"].alias("description"),
        snippet["tags"].alias("tags"),
        F.coalesce(snippet["defaultLanguage"], snippet["defaultAudioLanguage"]).alias(
            "language"
        ),
        content["definition"].alias("definition"),
        content["licensedContent"].alias("licensed"),
        F.when(caption.isin("true", "false"), caption == "true").alias("has_caption"),
        F.coalesce(F.size(content["contentRating"]) > 0, F.lit(False)).alias(
            "is_rated"
        ),
        _widest_thumbnail_url(snippet["thumbnails"]).alias("thumbnail_url"),
    )


def _widest_thumbnail_url(thumbnails: Column) -> Column:
    """Return the widest thumbnail's URL, ignoring null widths and breaking ties by smallest key."""

    def build_sort_key(entry: Column) -> Column:
        width = entry["value"]["width"]
        url = entry["value"]["url"]
        return F.when(
            width.isNotNull(), F.struct(-width, entry["key"], url.alias("url"))
        )

    return F.array_min(F.transform(F.map_entries(thumbnails), build_sort_key))["url"]


def build_catalog_cube(video_calls: DataFrame) -> DataFrame:
    """Aggregate the catalog into a cube over category, audio language and definition."""
    dimensions = {
        "category": "item.snippet.categoryId",
        "language": "item.snippet.defaultAudioLanguage",
        "definition": "item.contentDetails.definition",
    }
    # Pre-aggregate per channel, since the cube expands each input row into eight.
    per_channel = (
        get_latest_video_items(video_calls, schemas.VIDEO_FACETS_RESPONSE_SCHEMA)
        .withColumns(
            {
                name: F.coalesce(path, F.lit("unknown"))
                for name, path in dimensions.items()
            }
        )
        .groupBy(*dimensions, F.col("item.snippet.channelId").alias("channel_id"))
        .agg(
            F.count("*").alias("n"),
            F.sum(counter(F.col("item.statistics.viewCount"))).alias("views"),
            F.count_if(F.col("item.contentDetails.caption") == "true").alias(
                "captioned"
            ),
        )
    )
    return per_channel.cube(*dimensions).agg(
        F.sum("n").alias("n_videos"),
        F.count_distinct("channel_id").alias("n_channels"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        (F.sum("captioned") / F.sum("n")).alias("caption_share"),
    )
