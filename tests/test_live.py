"""Tests for live extraction against a mocked API. The API key and all responses are fake."""

import io
import json
import urllib.error
import urllib.parse
import urllib.request

import pytest
from pyspark import TaskContext

from reelhouse.endpoints import CHANNELS, ENDPOINTS, PLAYLIST_ITEMS, VIDEOS
from reelhouse.plans.extraction import Extraction
from reelhouse.sources.http_client import RetryingHttpClient, HttpTransport
from reelhouse.sources.live import LiveResponseSource
from tests.comparing import collect_sorted_rows
from tests.tables import BASE_DATE, make_channel_body, make_page_body, make_video_item

FAKE_API_KEY = "not/a real key"


class FakeResponse(io.BytesIO):
    status = 200


@pytest.fixture
def answer_with(monkeypatch):
    monkeypatch.setenv("REELHOUSE_API_KEY", FAKE_API_KEY)
    return lambda urlopen: monkeypatch.setattr(urllib.request, "urlopen", urlopen)


def test_transport_adds_api_key_and_timeout(answer_with):
    requests = []
    answer_with(
        lambda url, timeout: requests.append((url, timeout))
        or FakeResponse("é".encode())
    )
    assert HttpTransport()("https://api.example/v3/videos?id=a") == (200, "é")
    assert requests == [("https://api.example/v3/videos?id=a&key=not%2Fa+real+key", 30)]


def test_transport_redacts_api_key_in_error_bodies(answer_with):
    def raise_forbidden(url, timeout):
        raise urllib.error.HTTPError(
            url, 403, "no", {}, io.BytesIO(f"{url} {FAKE_API_KEY}".encode())
        )

    answer_with(raise_forbidden)
    assert HttpTransport()("https://x?a=1") == (
        403,
        "https://x?a=1&key=REDACTED REDACTED",
    )


def test_transport_returns_no_status_on_timeout(answer_with):
    def raise_timeout(url, timeout):
        raise TimeoutError(url)

    answer_with(raise_timeout)
    assert HttpTransport()("https://x?a=1") == (None, None)


def test_transport_requires_api_key(monkeypatch):
    monkeypatch.delenv("REELHOUSE_API_KEY", raising=False)
    with pytest.raises(RuntimeError, match="REELHOUSE_API_KEY"):
        HttpTransport()("https://x?a=1")


@pytest.mark.parametrize(
    "replies, n_attempts",
    [
        ([(200, "{}")], 1),
        ([(403, "{}")], 1),
        ([(None, None), (429, "{}"), (200, "{}")], 3),
        ([(200, '{"cut": '), (200, "{}")], 2),
        ([(500, None)] * 9, 3),
    ],
)
def test_only_transient_errors_are_retried(replies, n_attempts):
    responses = iter(replies)
    client = RetryingHttpClient(lambda url: next(responses), first_pause_seconds=0)
    assert [(c["status"], c["body"]) for c in client.attempts("u")] == replies[
        :n_attempts
    ]


def test_pagination_continues_past_empty_pages_and_stops_on_cycle():
    next_tokens = {"u": "a b", "u&page=a+b": "c", "u&page=c": "a b"}
    client = RetryingHttpClient(
        lambda url: (200, json.dumps({"nextPageToken": next_tokens[url]}))
    )
    assert [call["page_token"] for call in client.pages("u", "page")] == [
        None,
        "a b",
        "c",
    ]


def make_fake_transport(request_log_path: str):
    """Build a transport where channel ``@n`` has ``n`` videos and each first attempt fails."""
    channel_template = json.dumps(make_channel_body("<id>"))
    video_template = json.dumps(make_video_item("<id>"))
    entry_template = json.dumps(make_page_body(["<id>"])["items"][0])
    requested_urls = set()

    def transport(url):
        with open(request_log_path, "a") as file:
            file.write(url + "\n")
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        if url not in requested_urls:
            requested_urls.add(url)
            return 503, "busy"
        if "forHandle" in query:
            handle = query["forHandle"]
            return (
                (200, channel_template.replace("<id>", handle[1:]))
                if handle[0] == "@"
                else (404, "{}")
            )
        if "id" in query:
            return 200, json.dumps(
                {
                    "items": [
                        json.loads(video_template.replace("<id>", v))
                        for v in query["id"].split(",")
                    ]
                }
            )
        size = int(query["playlistId"])
        start = int(query.get("pageToken", 0))
        page_items = [
            json.loads(entry_template.replace("<id>", f"{size}-{n}"))
            for n in range(start, min(start + 50, size))
        ]
        return 200, json.dumps(
            {
                "items": page_items,
                "nextPageToken": str(start + 50) if start + 50 < size else None,
            }
        )

    return transport


def test_live_extraction_makes_and_archives_each_call_once(spark, tmp_path):
    request_log_path = tmp_path / "journal"
    client = RetryingHttpClient(
        make_fake_transport(str(request_log_path)), first_pause_seconds=0
    )
    source = LiveResponseSource(spark, f"{tmp_path}/archive", client, concurrency=2)
    runs_df = spark.createDataFrame(
        [
            (n, handle, BASE_DATE)
            for n, handle in enumerate(["@120", "@0", "@3", "unknown"])
        ],
        "run_id bigint, handle string, run_date date",
    )
    extraction = Extraction(
        runs_df, source, f"{tmp_path}/work", f"{tmp_path}/landing"
    ).run()

    expected = sorted(
        (f"@{size}", n, f"{size}-{n}") for size in (3, 120) for n in range(size)
    )
    assert (
        sorted(
            collect_sorted_rows(
                extraction.records().select("handle", "pos", "video_id")
            )
        )
        == expected
    )
    assert collect_sorted_rows(extraction.failures().select("handle", "cause")) == [
        ("unknown", "call_failed")
    ]
    assert len(list((tmp_path / "landing").rglob("*.csv"))) == 3

    source.calls(CHANNELS, runs_df)
    archives = {endpoint: source.archive(endpoint).read() for endpoint in ENDPOINTS}
    counts = {
        endpoint: calls_df.select("response_id").distinct().count()
        for endpoint, calls_df in archives.items()
    }
    assert counts == {CHANNELS: 2 * 4, PLAYLIST_ITEMS: 2 * 5, VIDEOS: 2 * 4}
    assert len(request_log_path.read_text().splitlines()) == sum(counts.values())


def test_task_retry_does_not_duplicate_archived_calls(spark, tmp_path):
    def transport(url):
        if TaskContext.get().attemptNumber() == 0 and url.endswith("=h150"):
            raise SystemError("task lost for this test")
        return 200, "{}"

    source = LiveResponseSource(
        spark, str(tmp_path), RetryingHttpClient(transport), concurrency=1
    )
    requests_df = spark.range(200).selectExpr(
        "id AS run_id", "concat('h', id) AS handle"
    )
    archived_df = source.calls(CHANNELS, requests_df)
    assert sorted(collect_sorted_rows(archived_df.select("run_id"))) == [
        (n,) for n in range(200)
    ]
    assert archived_df.select("response_id").distinct().count() == 200
