"""Definitions and URL builders for the three API endpoints used during extraction."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://api.example/v3/"

# API limit on both results per page and ids per request.
PAGE_SIZE = 50

# Query parameter for requesting playlist pages after the first.
PAGE_PARAMETER = "pageToken"


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint definition.

    Attributes:
        name: The endpoint path, relative to the base URL.
        table: The input table that archives calls to this endpoint.
        subject: The column in that table that identifies the requested resource.
        query: The query string prefix that precedes the ``subject`` value.
        paged: Whether the endpoint is paginated.
    """

    name: str
    table: str
    subject: str
    query: str
    paged: bool = False

    @property
    def request(self) -> tuple[str, ...]:
        """The key columns that identify a request across retries."""
        return ("run_id", self.subject, *(["page_token"] if self.paged else []))

    def url(self, subject: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
        """Build the request URL (first page if paginated). It never includes the API key."""
        return F.concat(
            F.lit(f"{base_url}{self.name}?{self.query}"), _encode_query_value(subject)
        )


CHANNELS = Endpoint(
    "channels", "channel_responses", "handle", "part=contentDetails&forHandle="
)
PLAYLIST_ITEMS = Endpoint(
    "playlistItems",
    "playlist_responses",
    "playlist_id",
    f"part=contentDetails&maxResults={PAGE_SIZE}&playlistId=",
    paged=True,
)
VIDEOS = Endpoint(
    "videos", "video_responses", "ids", "part=contentDetails%2Csnippet%2Cstatistics&id="
)
ENDPOINTS = (CHANNELS, PLAYLIST_ITEMS, VIDEOS)


def build_page_url(url: Column, page_token: Column) -> Column:
    """Append the page token to a URL. A null token leaves the URL unchanged."""
    return F.concat_ws(f"&{PAGE_PARAMETER}=", url, _encode_query_value(page_token))


def _encode_query_value(value: Column) -> Column:
    """URL-encode a query value. Spark follows Java, which differs from RFC 3986 on ``*`` and ``~``."""
    encoded = F.replace(F.url_encode(value), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
