"""Input tables dominated by edge cases. All data, including the corruption, is synthetic."""

import copy
import csv
import datetime as dt
import itertools
import json
import random

from tests.tables import (
    BASE_TIMESTAMP,
    make_call_log_row,
    build_csv_content,
    offset_date,
    make_landing_video_row,
    make_landing_file_row,
)

HANDLES = [
    "news",
    "News",
    "@news",
    "",
    "a b*~%41/..",
    "_hidden",
    "チャンネル" * 12,
    "x=1",
    "Ünï",
]
EDGE_CASE_IDS = [
    "-dash",
    "",
    "é",
    "\U0001f600",
    "\uffee",
    "#hash",
    "a,b",
    " pad ",
    "NA",
    'q"',
]
TITLES = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "Same  Title",
        " same title\t",
        "SAME\nTITLE",
        "Émile",
        "éMILE",
    ),
    *('say "hi", ok', "two\nlines", "cr\rlf\r\n", "back\\", '\\"', '"', "#1"),
    *("\uffff", "\ufeffmark", "😱"),
]
DURATIONS = [
    *(
        None,
        "",
        "PT",
        "P",
        "P0D",
        "P1DT2H",
        "P1DT",
        "pt5s",
        " PT5S",
        "PT5S ",
        "PT5S\n",
        "PT2.75S",
    ),
    *("PT-5S", "PT5S3M", "PT1M2M", "PT٣S"),
    *("PT0S", "PT60S", "PT61S", "PT4M", "PT20M", "PT1H", "PT1H1S"),
    *(
        "PT999999999999S",
        "PT0000000000001S",
        "PT1H9999999999999M",
        "P0000000000001D",
        "P1W",
        "P1M",
    ),
]
TIMESTAMPS = [
    *(None, "", "2023-02-30T00:00:00Z", "2023-01-01T24:00:00Z", "2023-01-01T23:59:60Z"),
    *("2023-01-01", "2023-01-01T00:00:00.5Z", "2023-01-01T00:00:00Z\n"),
    *("2023-01-01T00:00:00+00:00", "0000-01-01T00:00:00Z", "1969-12-31T23:59:59Z"),
    *("1500-01-01T00:00:00Z", "2023-12-31T23:59:59Z", "2024-01-01T00:00:00Z"),
]
COUNTS = [
    *(None, "", "0", "0", "007", "-1", "+1", "1.0", "1,200", " 5", "5\n", "٣", "N/A"),
    *("9" * 12, "1" * 13),
]
TAGS = [
    *(None, "", "  ", "Cat", " cat ", "CAT", "\tcat", "dog", "é", "É"),
    *("\U0001f600", "\uffee", "fish", "a b"),
]
DESCRIPTIONS = [
    *(None, "", "@news", "see @Other. and\n@ünï"),
    *("mail@news @... @a.b-c_d, @@x", "@NEWS\t@x=1 @x"),
]
MALFORMED_BODIES = [
    *(None, "", "null", "[]", "[{}]", '"text"', "<html>"),
    *("{} {}", "{},{}", '{"items":[]} x', "{'a':1}"),
]


class EdgeCaseDataset:
    """Generates the six input tables from a single random seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._response_ids = itertools.count(1)
        self._video_ids = [
            *EDGE_CASE_IDS,
            *(f"v{n:03d}{'AEIMQ'[n % 5]}" for n in range(150)),
        ]
        self._logs = {
            "channel_responses": [],
            "playlist_responses": [],
            "video_responses": [],
        }

    def tables(self) -> dict[str, list[dict]]:
        runs = [self._run(run_id) for run_id in range(1, 90)]
        tables = {
            "landing_videos": self._landed_rows(),
            "landing_files": self._files(),
            "extract_runs": [run for run in runs if not self._chance(0.1)],
            **self._logs,
        }
        for rows in tables.values():
            self._random.shuffle(rows)
        return tables

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _mostly(
        self, default: object, edge_cases: list, probability: float = 0.15
    ) -> object:
        return self._random.choice(edge_cases) if self._chance(probability) else default

    def _landed_rows(self) -> list[dict]:
        choice, rows = self._random.choice, []
        day_offsets = {
            handle: [d for d in range(-8, 12) if self._chance(0.8)]
            for handle in HANDLES
        }
        for video_id in self._video_ids:
            owner = self._mostly("news", HANDLES, 0.6)
            views = int(10 ** self._random.uniform(0, 6))
            published_at = BASE_TIMESTAMP + dt.timedelta(
                hours=choice([0, -1, -11, -12, -13, -100]) + 24 * choice(range(-40, 5))
            )
            metadata = {
                "title": self._mostly(video_id, TITLES, 0.5),
                "publishedAt": self._mostly(
                    published_at.strftime("%Y-%m-%dT%H:%M:%SZ"), TIMESTAMPS
                ),
                "duration": self._mostly("PT4M", DURATIONS, 0.5),
            }
            for day_offset in day_offsets[owner][
                choice([0, 0, 5]) : choice([None, None, -4])
            ]:
                views = int(views * choice([1, 1, 1.1, 1.5, 3, 0.8]))
                metadata["title"] = self._mostly(metadata["title"], TITLES, 0.08)
                metadata["duration"] = self._mostly(
                    metadata["duration"], DURATIONS, 0.05
                )
                for _ in range(choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                    counters = {
                        "viewCount": views,
                        "likeCount": views // 20,
                        "commentCount": views // 90,
                    }
                    row = {
                        **metadata,
                        **{
                            k: self._mostly(str(n), COUNTS) for k, n in counters.items()
                        },
                    }
                    row["title"] = self._mostly(row["title"], TITLES, 0.03)
                    row["publishedAt"] = self._mostly(
                        row["publishedAt"], TIMESTAMPS, 0.05
                    )
                    rows.append(
                        make_landing_video_row(
                            0,
                            video_id,
                            day_offset,
                            self._mostly(owner, HANDLES, 0.03),
                            **row,
                        )
                    )
        load_delay_days = {
            (handle, offset_date(d)): self._mostly(0, [2, 5])
            for handle in HANDLES
            for d in range(-8, 12)
        }

        def load_order_key(row: dict) -> float:
            date = row["snapshot_date"]
            return (
                date.toordinal()
                + load_delay_days[row["handle"], date]
                + self._random.random()
            )

        rows.sort(key=load_order_key)
        return [
            {**row, "row_id": 4001 * index - 9000} for index, row in enumerate(rows)
        ]

    def _files(self) -> list[dict]:
        choice, files = self._random.choice, []
        mutations = [
            lambda text: None,
            lambda text: "",
            lambda text: "\r\n\n",
            lambda text: "\n\n" + text + "\r\n",
            lambda text: text.rstrip("\r\n"),
            lambda text: text + " \n",
            lambda text: text + '""\n',
            lambda text: text + ",,,,,,",
            lambda text: text + "\r",
            lambda text: text + 'a"b,,,,,,\n',
            lambda text: text + '"a"b,,,,,,\n',
            lambda text: text + "1,2,3,4,5,6,7,8\n",
            lambda text: "\ufeff" + text,
            lambda text: text.replace("title", "Title", 1),
            lambda text: text.replace("commentCount", "commentCount,extra", 1),
            lambda text: text[: self._random.randrange(len(text))],
        ]
        for file_id in range(1, 120):
            records = [
                [
                    choice(self._video_ids),
                    choice(TITLES),
                    choice(TIMESTAMPS),
                    choice(DURATIONS),
                    *(choice(COUNTS) for _ in range(3)),
                ]
                for _ in range(choice([0, 1, 5, 12]))
            ]
            quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            text = build_csv_content(
                records, quoting=quoting, lineterminator=choice(["\n", "\r\n"])
            )
            file_row = make_landing_file_row(
                file_id,
                self._mostly(str, mutations, 0.4)(text),
                choice(HANDLES),
                choice(range(9, 15)),
            )
            files.append(
                {
                    **file_row,
                    "arrived_at": BASE_TIMESTAMP + dt.timedelta(hours=choice(range(9))),
                }
            )
        return files

    def _log(self, table: str, run: dict, body: dict, **request: object) -> None:
        """Log zero or more attempts for a request, including failures and duplicate rows."""
        choice = self._random.choice
        json_body = json.dumps(
            body, indent=choice([None, 1]), ensure_ascii=self._chance(0.5)
        )
        error_body = json.dumps(
            {
                "error": {
                    "errors": choice(
                        [[], [{"reason": "quotaExceeded"}, {"reason": "x"}]]
                    )
                }
            }
        )
        failures = [
            (None, None),
            (None, json_body),
            (403, error_body),
            (429, error_body),
            (400, "<html>"),
            (500, json_body),
        ]
        failures += [
            (200, json_body[:-1]),
            *((200, malformed) for malformed in MALFORMED_BODIES),
        ]
        success = (choice([200, 200, 304]), choice(["", " \n"]) + json_body)
        attempts = self._mostly(
            [success], [[], [choice(failures)], [success, choice(failures)]], 0.06
        )
        for status, response_body in [
            *self._mostly([], [[choice(failures)], [success]], 0.3),
            *attempts,
        ]:
            run["clock"] += dt.timedelta(minutes=choice([0, 0, 1, 15, 30, 31]))
            row = make_call_log_row(
                next(self._response_ids),
                run["run_id"],
                response_body,
                status,
                **request,
            )
            row.update(fetched_at=run["clock"], elapsed_ms=choice([None, 5, 30_000]))
            self._logs[table] += [row] * choice([1, 1, 1, 3])

    def _without_some(self, value: object, probability: float) -> object:
        """Return a deep copy with fields randomly dropped or set to null."""
        if isinstance(value, list):
            return [self._without_some(element, probability) for element in value]
        if not isinstance(value, dict):
            return copy.copy(value)
        retained_fields = {
            k: self._without_some(v, probability)
            for k, v in value.items()
            if not self._chance(probability)
        }
        return {
            key: None if self._chance(probability) else field
            for key, field in retained_fields.items()
        }

    def _run(self, run_id: int) -> dict:
        choice = self._random.choice
        started_at = BASE_TIMESTAMP + dt.timedelta(
            days=choice([0, 1, 3]), hours=choice([0, 11]), minutes=choice([0, 45])
        )
        run = {
            "run_id": run_id,
            "handle": choice(HANDLES),
            "run_date": started_at.date(),
            "started_at": started_at,
        }
        run["clock"], playlist_id = started_at, choice(
            ["UU1", "UU2", "uu1", "U U&=*~é"]
        )
        channel = {
            "id": f"UC{self._random.randrange(150)}",
            "contentDetails": {"relatedPlaylists": {"uploads": playlist_id}},
        }
        items = self._mostly(
            [channel], [[], [channel, {"id": "second"}], [{}, channel]]
        )
        self._log(
            "channel_responses",
            run,
            self._without_some({"items": items}, 0.01),
            handle=run["handle"],
        )
        for playlist in self._mostly([playlist_id], [[playlist_id, "other"]]):
            listed_ids = self._pages(run, playlist)
            for start in range(0, len(listed_ids), 50):
                self._details(run, listed_ids[start : start + 50])
        return run

    def _pages(self, run: dict, playlist_id: str) -> list[str]:
        choice, listed_ids = self._random.choice, []
        tokens = [
            None,
            *self._random.sample(
                ["", "t1", "T1", "t 2", "t+/=", "null"], choice([0, 0, 1, 2, 5])
            ),
        ]
        final_next_token = self._mostly(None, ["nowhere", *tokens[1:]])
        for token, next_token in zip(tokens, [*tokens[1:], final_next_token]):
            video_ids = self._random.choices(
                self._video_ids, k=choice([0, 3, 3, 20, 50])
            )
            listed_ids += video_ids
            body = {
                "items": [
                    {"id": "entry", "contentDetails": {"videoId": video_id}}
                    for video_id in video_ids
                ],
                "pageInfo": {"totalResults": choice([0, 3, len(set(listed_ids))])},
                "nextPageToken": next_token,
            }
            request = {"playlist_id": playlist_id, "page_token": token}
            self._log(
                "playlist_responses",
                run,
                self._without_some(body, self._mostly(0, [0.1], 0.1)),
                **request,
            )
        if self._chance(0.2):
            orphan_page = {
                "items": [{"contentDetails": {"videoId": "stray"}}],
                "nextPageToken": tokens[-1],
            }
            self._log(
                "playlist_responses",
                run,
                orphan_page,
                playlist_id=playlist_id,
                page_token="unreachable",
            )
        return listed_ids

    def _details(self, run: dict, video_ids: list[str]) -> None:
        returned_ids = [
            v for v in [*video_ids, *video_ids[:1], "unasked"] if not self._chance(0.1)
        ]
        self._random.shuffle(returned_ids)
        items = [self._item(video_id, run) for video_id in returned_ids]
        body = self._without_some({"items": items}, self._mostly(0, [0.05], 0.2))
        self._log("video_responses", run, body, ids=",".join(video_ids))

    def _item(self, video_id: str, run: dict) -> dict:
        choice = self._random.choice
        video_id = video_id if self._chance(0.97) else f"only{run['run_id']}"
        thumbnail_sizes = self._random.sample(
            ["default", "High", "high", "maxres"], choice([0, 2, 4])
        )
        snippet = {
            "title": choice(TITLES[1:]),
            "publishedAt": choice(TIMESTAMPS[1:]),
            "channelId": choice([None, "UC1", "uc1", "UC2"]),
            "categoryId": choice([None, "1", "22", "unknown", ""]),
            "description": choice(DESCRIPTIONS),
            "tags": choice(
                [None, [], self._random.choices(TAGS, k=4), [video_id, *TAGS]]
            ),
            "thumbnails": {
                s: {"url": choice([s, s, None]), "width": choice([None, 120, 480])}
                for s in thumbnail_sizes
            },
            "defaultLanguage": choice([None, "", "de"]),
            "defaultAudioLanguage": choice([None, "en", "EN"]),
        }
        content_details = {
            "duration": choice(DURATIONS[1:]),
            "definition": choice([None, "hd", "sd"]),
            "caption": choice([None, "true", "false", "True"]),
            "licensedContent": choice([None, True, False]),
            "contentRating": choice([None, {}, {"board": "r"}, {"board": None}]),
        }
        counters = {
            name: self._mostly(str(choice(range(99))), COUNTS)
            for name in ("viewCount", "likeCount")
        }
        extra_fields = [
            {"etag": '{"looks": "like an object"}'},
            {"Snippet": [{"a": 1}]},
            {"snippet.title": 1.5},
        ]
        return {
            "id": video_id,
            "snippet": snippet,
            "contentDetails": content_details,
            "statistics": self._mostly(counters, [{}]),
            **self._mostly({}, extra_fields),
            **(
                {"status": {"late": {"deep": 1}}}
                if run["run_date"] > offset_date(1)
                else {}
            ),
        }
