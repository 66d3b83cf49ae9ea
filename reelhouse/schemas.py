"""Schemas for every table, file and API response that the library reads or publishes."""

from collections.abc import Iterable

# Columns of a landing CSV file, in file order. All are strings.
LANDING_COLUMNS = (
    "video_id",
    "title",
    "publishedAt",
    "duration",
    "viewCount",
    "likeCount",
    "commentCount",
)

# Columns of the two staging schemas, in file order.
WIDE_COLUMNS = (*LANDING_COLUMNS, "hours", "minutes", "seconds", "total_seconds")
NARROW_COLUMNS = (
    "video_id",
    "title",
    "publishedAt",
    "duration",
    "duration_total_seconds",
    "viewCount",
    "likeCount",
    "commentCount",
)

# Maps each typed counter column to its source string column in the landing data.
COUNTER_COLUMNS = {
    "views": "viewCount",
    "likes": "likeCount",
    "comments": "commentCount",
}

# A snapshot is the list of one handle's videos on one date.
SNAPSHOT_KEY = ("handle", "snapshot_date")


def _build_schema_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema with landing columns as string and derived staging columns as bigint."""
    return ", ".join(
        f"{c} {'string' if c in LANDING_COLUMNS else 'bigint'}" for c in columns
    )


LANDING_SCHEMA = _build_schema_ddl(LANDING_COLUMNS)
WIDE_SCHEMA = _build_schema_ddl(WIDE_COLUMNS)
NARROW_SCHEMA = _build_schema_ddl(NARROW_COLUMNS)

_CALL_SCHEMA = (
    "fetched_at timestamp, logged_at timestamp, status int, elapsed_ms int, body string"
)

# Input table schemas, keyed by table name.
TABLE_SCHEMAS = {
    "landing_videos": f"row_id bigint, handle string, snapshot_date date, {LANDING_SCHEMA}",
    "landing_files": (
        "file_id bigint, handle string, snapshot_date date, arrived_at timestamp, content string"
    ),
    "extract_runs": "run_id bigint, handle string, run_date date, started_at timestamp",
    "channel_responses": f"response_id bigint, run_id bigint, handle string, {_CALL_SCHEMA}",
    "playlist_responses": (
        f"response_id bigint, run_id bigint, playlist_id string, page_token string, {_CALL_SCHEMA}"
    ),
    "video_responses": f"response_id bigint, run_id bigint, ids string, {_CALL_SCHEMA}",
}

_REQUIRED_CALL_COLUMNS = ("response_id", "run_id", "fetched_at", "logged_at")

# Non-nullable columns of each input table.
REQUIRED_COLUMNS = {
    "landing_videos": ("row_id", "handle", "snapshot_date", "video_id"),
    "landing_files": ("file_id", "handle", "snapshot_date", "arrived_at"),
    "extract_runs": ("run_id", "handle", "run_date", "started_at"),
    "channel_responses": (*_REQUIRED_CALL_COLUMNS, "handle"),
    "playlist_responses": (*_REQUIRED_CALL_COLUMNS, "playlist_id"),
    "video_responses": (*_REQUIRED_CALL_COLUMNS, "ids"),
}

# Response body schemas. Each declares only the fields its consumers use; the parser skips the rest.
CHANNEL_RESPONSE_SCHEMA = """
    items: array<struct<
        id: string,
        contentDetails: struct<relatedPlaylists: struct<uploads: string>>>>"""

PAGE_RESPONSE_SCHEMA = """
    nextPageToken: string,
    pageInfo: struct<totalResults: bigint>,
    items: array<struct<contentDetails: struct<videoId: string>>>"""

VIDEO_ID_RESPONSE_SCHEMA = "items: array<struct<id: string>>"

VIDEO_RESPONSE_SCHEMA = """
    items: array<struct<
        id: string,
        snippet: struct<title: string, publishedAt: string>,
        contentDetails: struct<duration: string>,
        statistics: struct<viewCount: string, likeCount: string, commentCount: string>>>"""

VIDEO_DETAILS_RESPONSE_SCHEMA = """
    items: array<struct<
        id: string,
        snippet: struct<
            channelId: string, channelTitle: string, categoryId: string, description: string,
            tags: array<string>, defaultLanguage: string, defaultAudioLanguage: string,
            thumbnails: map<string, struct<url: string, width: bigint>>>,
        contentDetails: struct<
            definition: string, caption: string, licensedContent: boolean,
            contentRating: map<string, string>>>>"""

VIDEO_TAGS_RESPONSE_SCHEMA = """
    items: array<struct<
        id: string,
        snippet: struct<channelId: string, tags: array<string>>,
        statistics: struct<viewCount: string>>>"""

VIDEO_FACETS_RESPONSE_SCHEMA = """
    items: array<struct<
        id: string,
        snippet: struct<channelId: string, categoryId: string, defaultAudioLanguage: string>,
        contentDetails: struct<definition: string, caption: string>,
        statistics: struct<viewCount: string>>>"""

VIDEO_CATEGORY_RESPONSE_SCHEMA = """
    items: array<struct<id: string, snippet: struct<title: string, categoryId: string>>>"""

VIDEO_DESCRIPTION_RESPONSE_SCHEMA = (
    "items: array<struct<id: string, snippet: struct<description: string>>>"
)

# Items with arbitrary keys, for detecting fields that no schema declares yet (schema drift).
VARIANT_ITEMS_RESPONSE_SCHEMA = "items: array<map<string, variant>>"

ERROR_RESPONSE_SCHEMA = "error: struct<errors: array<struct<reason: string>>>"
