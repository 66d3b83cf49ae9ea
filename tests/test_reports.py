"""Test each exact report on small synthetic inputs against hand-computed results."""

import datetime as dt
import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from reelhouse.queries.directory import discover_queries
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.tables import (
    BASE_TIMESTAMP,
    make_call_log_row,
    make_channel_body,
    offset_date,
    make_landing_video_row,
    make_page_body,
    make_video_item,
    write_tables,
)


class ReportCase(NamedTuple):
    """A report test case: input tables, columns to check, expected rows, and an optional filter."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def history(*rows: tuple) -> dict[str, list[dict]]:
    """Build ``landing_videos`` from (video ID, day offset, overrides) tuples in load order."""
    return {
        "landing_videos": [
            make_landing_video_row(row_id, video_id, day, **overrides)
            for row_id, (video_id, day, overrides) in enumerate(rows)
        ]
    }


def views(count: object, **overrides: str | None) -> dict:
    return {"viewCount": str(count), **overrides}


def published_at(date: str, hour: int = 0, **overrides: str | None) -> dict:
    return {"publishedAt": f"{date}T{hour:02d}:00:00Z", **overrides}


def make_response_row(
    response_id: int, *items: dict, run_id: int = 1, ids: str = "v", **overrides: object
) -> dict:
    return make_call_log_row(
        response_id, run_id, {"items": list(items)}, ids=ids, **overrides
    )


def make_page_response_row(
    response_id: int,
    video_ids: list,
    page_token=None,
    next_token=None,
    playlist="P",
    **body_overrides,
):
    body = make_page_body(video_ids, next_token) | body_overrides
    return make_call_log_row(
        response_id, 1, body, playlist_id=playlist, page_token=page_token
    )


NEXT_DAY_TIMESTAMP = BASE_TIMESTAMP + dt.timedelta(days=1)

THUMBNAILS = {
    name: {"url": name, "width": width}
    for name, width in (("a", 9), ("B", 9), ("A", None))
}

RETRIED_CALLS = {
    "extract_runs": [
        {
            "run_id": 1,
            "handle": "a",
            "run_date": offset_date(0),
            "started_at": BASE_TIMESTAMP,
        }
    ],
    "channel_responses": [
        make_call_log_row(1, 1, None, None, handle="é b", elapsed_ms=5),
        *[make_call_log_row(2, 1, make_channel_body(None), handle="é b", elapsed_ms=7)]
        * 2,
        make_call_log_row(
            3, 9, {"error": {"errors": [{"reason": "quota"}]}}, 403, handle="é b"
        ),
    ],
    "video_responses": [make_call_log_row(4, 1, '{"items":[', ids="x,y")],
}

CASES = {
    "snapshot_diff": ReportCase(
        history(
            *[(v, 0, {"title": None}) for v in ("same", "named", "gone")],
            ("same", 3, {"title": "superseded"}),
            ("same", 3, views(9, title=None)),
            ("named", 3, {"title": ""}),
            ("new", 3, {}),
        ),
        "video_id previous_date change new_title",
        [
            ("gone", offset_date(0), "removed", None),
            ("named", offset_date(0), "changed", ""),
            ("new", offset_date(0), "added", "t"),
        ],
    ),
    "video_absence_spans": ReportCase(
        history(
            *[("always", day, {}) for day in (0, 1, 4, 5, 9)],
            ("v", 0, {}),
            ("v", 5, {}),
        ),
        "missing_from missing_to n_snapshots last_seen returned_on",
        [
            (offset_date(1), offset_date(4), 2, offset_date(0), offset_date(5)),
            (offset_date(9), offset_date(9), 1, offset_date(5), None),
        ],
    ),
    "daily_counter_deltas": ReportCase(
        history(
            ("v", 0, views(10)),
            ("v", 4, views(4, handle="b")),
            ("v", 5, views("1,200")),
        ),
        "snapshot_date handle days view_gain views_per_day fell",
        [
            (offset_date(4), "b", 4, -6, -1.5, True),
            (offset_date(5), "a", 1, None, None, False),
        ],
    ),
    "trending_videos": ReportCase(
        history(
            *[(v, day, views(n)) for v in ("a", "B") for day, n in ((0, 1), (1, 6))],
            *[("a", 2, views(7)), ("B", 2, views(6))],
            *[("skips", 0, views(0)), ("skips", 2, views(99))],
        ),
        "snapshot_date place video_id gain previous_place",
        [
            (offset_date(1), 1, "B", 5, None),
            (offset_date(1), 2, "a", 5, None),
            (offset_date(2), 1, "a", 1, 2),
        ],
    ),
    "first_week_views": ReportCase(
        history(
            *[
                ("v", day, views(n, **published_at("2024-03-01", 23)))
                for day, n in [(6, 10), (10, 20)]
            ],
            ("v", 7, views("", **published_at("2024-03-01", 23))),
            ("early", 6, views(1, **published_at("2024-03-01"))),
        ),
        "video_id target_date before_date after_date views_day7",
        [("v", offset_date(7), offset_date(6), offset_date(10), 12.5)],
    ),
    "retitle_view_effect": ReportCase(
        history(
            *[("v", day, views(n)) for day, n in ((0, 10), (3, 14))],
            *[("v", day, views(n, title="new")) for day, n in ((4, 20), (7, 30))],
            *[("v", 8, views(31, title=None)), ("v", 9, views(32))],
        ),
        "changed_on old_title new_title gain_before gain_after lift",
        [(offset_date(4), "t", "new", 4, 10, 2.5)],
    ),
    "view_growth_fit": ReportCase(
        history(
            *[
                ("v", day, views(3 * day**2, **published_at("2024-03-01")))
                for day in (0, 1, 2, 3, 5, 8)
            ],
            *[
                ("flat", day, views(4, **published_at("2024-03-01")))
                for day in range(1, 7)
            ],
        ),
        "video_id n_points slope intercept r2 views_day90",
        [("v", 5, 2.0, math.log(3), 1.0, 24_300.0)],
    ),
    "channel_daily_summary": ReportCase(
        history(
            ("x", 0, views(999)),
            ("x", 0, views(1, duration="PT1M", likeCount="2")),
            ("y", 0, views(4, duration="P0D")),
            ("z", 0, views("-1")),
        ),
        "n_videos total_seconds views likes comments n_likes_hidden median_views",
        [(3, 61, 5, 2, None, 2, 2.5)],
    ),
    "channel_rolling_growth": ReportCase(
        history(
            *[("v", day, views(n)) for day, n in ((0, 0), (1, 4), (8, 10))],
            ("w", 8, views(50)),
        ),
        "snapshot_date gain gain_7d gain_prior_7d growth",
        [
            (offset_date(0), 0, 0, 0, None),
            (offset_date(1), 4, 4, 0, None),
            (offset_date(8), 6, 6, 4, 1.5),
        ],
    ),
    "top_videos_per_channel": ReportCase(
        history(
            ("old", 0, views(99)),
            *[
                (v, 1, views(n))
                for v, n in (("a", 5), ("B", 5), ("c", 10), ("hidden", ""))
            ],
        ),
        "place video_id view_share",
        [(1, "c", 0.5), (2, "B", 0.25), (3, "a", 0.25)],
    ),
    "upload_cadence": ReportCase(
        history(
            *[(v, 0, published_at("2023-12-31")) for v in "ab"],
            *[
                ("c", 0, published_at("2024-01-01")),
                ("d", 0, published_at("2024-01-15")),
                ("e", 0, published_at("2024-02-30")),
            ],
        ),
        "n_uploads median_gap_seconds max_gap_seconds longest_week_streak",
        [(4, 86_400.0, 14 * 86_400, 2)],
    ),
    "upload_rollup": ReportCase(
        history(
            ("x", 0, published_at("2023-12-31", 23, duration="P0D")),
            ("y", 0, published_at("2024-01-01", viewCount=None)),
            ("z", 0, {"publishedAt": None}),
        ),
        "level handle year month n_videos total_seconds views",
        [
            *[("month", "a", 2023, 12, 1, 0, 1), ("month", "a", 2024, 1, 1, 1, 0)],
            *[("year", "a", 2023, None, 1, 0, 1), ("year", "a", 2024, None, 1, 1, 0)],
            *[
                ("channel", "a", None, None, 2, 1, 1),
                ("all", None, None, None, 2, 1, 1),
            ],
        ],
    ),
    "view_concentration": ReportCase(
        history(
            *[
                (v, 0, views(n))
                for v, n in (("w", 1), ("x", 1), ("y", 8), ("z", "N/A"))
            ],
            ("unseen", 0, views(0, handle="b")),
        ),
        "handle n_videos total_views top_share n_for_80_percent gini",
        [("a", 3, 10, 0.8, 1, 14 / 30)],
    ),
    "engagement_by_duration": ReportCase(
        history(
            ("w", 0, views(10, duration="PT1M", likeCount="5")),
            ("x", 0, views(30, duration="PT")),
            ("y", 0, views(0, duration="PT61S", likeCount="1")),
            ("z", 0, views("", duration="P1DT1S")),
        ),
        "band n_videos median_views like_rate comment_rate",
        [
            ("clip", 2, 20.0, 0.5, None),
            ("short", 1, 0.0, None, None),
            ("unknown", 1, None, None, None),
        ],
    ),
    "publish_time_profile": ReportCase(
        history(
            ("x", 0, views(1, **published_at("2024-01-07", 23))),
            ("y", 0, views(3, **published_at("2024-01-08"))),
            ("z", 0, views(0, **published_at("2024-01-08", handle="b"))),
        ),
        "weekday hour n_videos n_channels mean_relative_views",
        [(7, 23, 1, 1, 0.5), (1, 0, 2, 2, 1.5)],
    ),
    "breakout_videos": ReportCase(
        history(
            *[(v, 0, views(n)) for v, n in zip("abcdefg", (1, 1, 2, 3, 50, 10, 12))]
        ),
        "video_id baseline ratio",
        [("f", 2.0, 5.0)],
    ),
    "reupload_groups": ReportCase(
        history(
            ("a", 0, {"title": " É  x", "duration": "PT1M", "publishedAt": None}),
            ("b", 0, {"title": "é\tX", "duration": "PT60S", "handle": "other"}),
            ("longer", 0, {"title": "é x", "duration": "PT61S"}),
            *[(v, 0, {"title": " "}) for v in "cd"],
        ),
        "video_id original_id group_size same_channel",
        [("a", "b", 2, False), ("b", "b", 2, True)],
    ),
    "snapshot_inventory": ReportCase(
        history(
            ("x", 3, {}), ("x", 3, {"duration": "pt1S"}), ("x", 0, {}), ("y", 0, {})
        ),
        "snapshot_date n_rows n_videos n_staged missed_days shrunk loaded_late",
        [
            (offset_date(0), 2, 2, 2, None, False, True),
            (offset_date(3), 2, 1, 1, 2, True, False),
        ],
    ),
    "landing_column_profile": ReportCase(
        history(
            *[
                ("v", 0, {"title": title})
                for title in (None, "", "NA", "NA", "na", "😀😀😀")
            ]
        ),
        "column_name n_rows n_null n_empty n_na_word n_distinct max_chars",
        [("title", 6, 1, 1, 2, 4, 3), ("likeCount", 6, 6, 0, 0, 0, None)],
        "column_name IN ('title', 'likeCount')",
    ),
    "duration_audit": ReportCase(
        history(
            *[
                ("v", 0, {"duration": d})
                for d in ("PT1M", "PT1M", "PT2.75S", "P1DT1S", None)
            ]
        ),
        "duration n_rows n_videos staged_seconds strict_seconds verdict",
        [
            ("PT1M", 2, 1, 60, 60, "ok"),
            ("PT2.75S", 1, 1, 75, None, "kept_invalid"),
            ("P1DT1S", 1, 1, None, 86_401, "dropped_valid"),
            (None, 1, 1, None, None, "dropped_invalid"),
        ],
    ),
    "request_urls": ReportCase(
        RETRIED_CALLS,
        "url n_runs n_calls",
        [
            (
                "https://api.example/v3/channels?part=contentDetails&forHandle=%C3%A9+b",
                2,
                3,
            )
        ],
        "endpoint = 'channels'",
    ),
    "http_failure_report": ReportCase(
        RETRIED_CALLS,
        "response_id failure reason recovered",
        [
            (1, "transport", None, True),
            (3, "http", "quota", False),
            (4, "malformed", None, False),
        ],
    ),
    "api_quota_usage": ReportCase(
        RETRIED_CALLS,
        "handle channel_calls video_calls failed_calls retry_calls elapsed_ms day_share",
        [("a", 2, 1, 1, 1, 12, 0.75), (None, 1, 0, 1, 0, 0, 0.25)],
    ),
    "required_field_violations": ReportCase(
        {
            "channel_responses": [make_call_log_row(1, 1, {}, handle="a")],
            "playlist_responses": [make_page_response_row(2, ["", None])],
            "video_responses": [
                make_response_row(
                    3, make_video_item("v", ""), make_video_item(None, None)
                )
            ]
            * 2,
        },
        "response_id item_pos field",
        [(1, 0, "uploads"), (2, 1, "videoId"), (3, 1, "id"), (3, 1, "title")],
    ),
    "response_schema_drift": ReportCase(
        {
            "video_responses": [
                make_response_row(1, {"id": "v"}),
                make_response_row(
                    2,
                    {"id": "v"},
                    {"s": {"deep": {"er": 1}}, "id": None},
                    fetched_at=NEXT_DAY_TIMESTAMP,
                ),
            ]
        },
        "day path n_items share is_new",
        [
            *[
                (offset_date(0), "id", 1, 1.0, False),
                (offset_date(1), "id", 2, 1.0, False),
            ],
            *[
                (offset_date(1), "s", 1, 0.5, True),
                (offset_date(1), "s.deep", 1, 0.5, True),
            ],
        ],
    ),
    "omitted_videos": ReportCase(
        {
            **history(("y", 1, {"title": "last"}), ("y", 0, {})),
            "video_responses": [
                make_response_row(1, ids="x,y,,y,z"),
                make_response_row(2, {"id": "x"}, ids="x,y,,y,z"),
            ],
        },
        "response_id video_id last_seen last_title",
        [(2, "y", offset_date(1), "last"), (2, "z", None, None)],
    ),
    "listing_reconciliation": ReportCase(
        {
            "playlist_responses": [
                make_page_response_row(
                    1, ["x", "y"], next_token="2", pageInfo={"totalResults": 2}
                ),
                *[
                    make_page_response_row(2, ["y"], "2"),
                    make_page_response_row(3, [], playlist="empty"),
                ],
                make_page_response_row(4, ["x"], next_token="lost", playlist="broken"),
            ],
            "video_responses": [
                make_response_row(5, make_video_item("x")),
                make_response_row(6, make_video_item("y"), run_id=2),
            ],
        },
        "playlist_id announced n_listed n_distinct n_detailed complete",
        [("P", 2, 3, 2, 1, False), ("empty", None, 0, 0, 0, False)],
    ),
    "first_video_ids": ReportCase(
        {
            "playlist_responses": [
                make_page_response_row(2, list("abcdefgh"), None, "2"),
                make_page_response_row(1, list("aijk"), "2"),
            ]
        },
        "pos video_id",
        list(enumerate("abcdefghai")),
    ),
    "incremental_fetch_plan": ReportCase(
        {
            **history(
                ("stale", 0, {}), ("fresh", 1, {}), ("live", 3, {"duration": "P0D"})
            ),
            "playlist_responses": [
                make_page_response_row(
                    1, ["stale", "fresh", "live", "new", "new", None], "lost"
                )
            ],
        },
        "video_id reason last_seen batch_no",
        [
            ("live", "live", offset_date(3), 0),
            ("new", "new", None, 0),
            ("stale", "stale", offset_date(0), 0),
        ],
    ),
    "video_details_decode": ReportCase(
        {
            "video_responses": [
                make_response_row(1, make_video_item("v", categoryId="old")),
                make_response_row(
                    2,
                    make_video_item(
                        "v", defaultAudioLanguage="de", thumbnails=THUMBNAILS
                    ),
                    make_video_item("v", categoryId="second"),
                ),
            ]
        },
        "response_id category_id language has_caption is_rated thumbnail_url",
        [(2, None, "de", None, False, "B")],
    ),
    "category_language_cube": ReportCase(
        {
            "video_responses": [
                make_response_row(
                    1,
                    make_video_item("x", categoryId="1", channelId="c"),
                    make_video_item("y"),
                )
            ]
        },
        "category n_videos n_channels total_views caption_share",
        [("1", 1, 1, 7, 0.0), ("unknown", 1, 0, 7, 0.0), (None, 2, 1, 14, 0.0)],
        "language = 'unknown' AND definition IS NULL",
    ),
    "daily_counter_series": ReportCase(
        history(
            ("v", 0, views(10)),
            ("v", 1, views(999)),
            ("v", 1, views("N/A", likeCount="8", handle="b")),
            ("v", 3, views(4, likeCount="9")),
            ("v", 4, views("-1")),
        ),
        "day handle observed views likes n_estimated",
        [
            (offset_date(0), "a", True, 10.0, None, 0),
            (offset_date(1), "b", True, 8.0, 8.0, 1),
            (offset_date(2), "b", False, 6.0, 8.5, 2),
            (offset_date(3), "a", True, 4.0, 9.0, 0),
            (offset_date(4), "a", True, None, None, 0),
        ],
    ),
    "refresh_quota_schedule": ReportCase(
        history(
            *[(f"v{n}", 1, {"handle": "big"}) for n in range(4900)],
            *[(f"v{n % 50}", 2, {"handle": "B"}) for n in range(60)],
            *[(f"v{n}", 2, {}) for n in range(51)],
            *[(f"v{n}", 0, {}) for n in range(200)],
            *[(f"v{n}", 3, {"handle": "split"}) for n in range(4900)],
        ),
        "handle n_videos calls place first_day last_day",
        [
            ("big", 4900, 197, 1, 1, 1),
            ("B", 50, 3, 2, 1, 1),
            ("a", 51, 5, 3, 2, 2),
            ("split", 4900, 197, 4, 2, 3),
        ],
    ),
    "snapshot_retention_job": ReportCase(
        history(
            *[("v", day, {}) for day in (0, 1, 3, 4, 10, 11, 12, 20)],
            ("v", 0, {"handle": "b"}),
        ),
        "handle snapshot_date",
        [
            *[("a", offset_date(day)) for day in (1, 4, 11, 12, 20)],
            ("b", offset_date(0)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future per selected report. Small queries are latency-bound, so run concurrently."""
    selected = [item for item in request.session.items if item.function is test_report]
    data_dirs = {
        name: tmp_path_factory.mktemp(name)
        for name in (i.callspec.id for i in selected)
    }

    def run_report(name: str) -> list[tuple]:
        case = CASES[name]
        report_df = discover_queries()[name](
            spark, write_tables(data_dirs[name], **case.tables)
        )
        return collect_sorted_rows(
            report_df.where(case.where).select(case.columns.split())
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_report, name) for name in data_dirs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)
