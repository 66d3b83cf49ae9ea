"""Tests for extracting archived API calls into the landing files used for staging."""

from pathlib import Path

import pytest

from reelhouse.endpoints import CHANNELS, PLAYLIST_ITEMS, VIDEOS
from reelhouse.plans.extraction import Extraction, ExtractionFailed
from reelhouse.schemas import LANDING_COLUMNS
from reelhouse.sources.archive import ArchivedResponseSource
from tests.comparing import collect_sorted_rows
from tests.tables import (
    BASE_TIMESTAMP,
    make_call_log_row,
    make_channel_body,
    offset_date,
    create_df,
    make_page_body,
    read_csv_file,
    make_video_item,
)


class ExtractRunBuilder:
    """Builder for synthetic extract runs and their API call logs."""

    def __init__(self, spark):
        self.spark, self.runs = spark, []
        self.logs = {CHANNELS: [], PLAYLIST_ITEMS: [], VIDEOS: []}

    def answer(self, endpoint, run_id, body, status=200, **request_params):
        call_log = self.logs[endpoint]
        call_log.append(
            make_call_log_row(len(call_log), run_id, body, status, **request_params)
        )

    def add_run(self, run_id, handle, video_ids, on=0, title="t"):
        self.runs.append(
            {
                "run_id": run_id,
                "handle": handle,
                "run_date": offset_date(on),
                "started_at": BASE_TIMESTAMP,
            }
        )
        self.answer(CHANNELS, run_id, make_channel_body("UU"), handle=handle)
        self.answer(PLAYLIST_ITEMS, run_id, make_page_body(video_ids), playlist_id="UU")
        for start in range(0, len(video_ids), 50):
            batch = video_ids[start : start + 50]
            items = [
                make_video_item(video_id, title)
                for video_id in batch
                if video_id != "private"
            ]
            self.answer(VIDEOS, run_id, {"items": items}, ids=",".join(batch))
        return self

    def extraction(self, base_dir: Path, work_subdir="work", **options):
        runs_df = create_df(self.spark, "extract_runs", self.runs)
        call_log_dfs = {
            endpoint: create_df(self.spark, endpoint.table, call_log)
            for endpoint, call_log in self.logs.items()
        }
        return Extraction(
            runs_df,
            ArchivedResponseSource(call_log_dfs, runs_df),
            f"{base_dir}/{work_subdir}",
            f"{base_dir}/landing",
            **options,
        )


def read_landing_files(base_dir: Path) -> dict[str, list[list[str]]]:
    paths = (path for path in (base_dir / "landing").rglob("*") if path.is_file())
    paths = (path for path in paths if "_ledger" not in path.parts)
    return {
        str(path.relative_to(base_dir / "landing")): read_csv_file(path)
        for path in paths
    }


def test_failed_runs_are_reported_and_write_no_landing_files(spark, tmp_path):
    builder = ExtractRunBuilder(spark).add_run(
        1, "@good", ["b", "private", "a", "b"], title='x, "y"\n'
    )
    for run_id in range(2, 9):
        builder.add_run(run_id, f"h{run_id}", ["a"])
    builder.answer(CHANNELS, 2, {"items": []}, handle="h2")
    builder.answer(PLAYLIST_ITEMS, 3, None, status=None, playlist_id="UU")
    builder.answer(PLAYLIST_ITEMS, 4, make_page_body(["a", None]), playlist_id="UU")
    for token in (None, "again"):
        builder.answer(
            PLAYLIST_ITEMS,
            5,
            make_page_body([], "again"),
            playlist_id="UU",
            page_token=token,
        )
    builder.answer(
        VIDEOS,
        6,
        {"items": [make_video_item("a"), make_video_item("unasked", title=None)]},
        ids="a",
    )
    builder.answer(VIDEOS, 7, "{}", status=403, ids="a")
    builder.answer(
        PLAYLIST_ITEMS, 8, make_page_body(["never asked for"]), playlist_id="UU"
    )

    with pytest.raises(ExtractionFailed):
        builder.extraction(tmp_path).run(all_or_nothing=True)
    assert read_landing_files(tmp_path) == {}

    extraction = builder.extraction(tmp_path).run()
    assert collect_sorted_rows(
        extraction.failures().select("run_id", "failed_task", "cause")
    ) == [
        (2, "resolve", "not_found"),
        (3, "list", "page_unavailable"),
        (4, "list", "missing_video_id"),
        (5, "list", "token_loop"),
        (6, "details", "missing_title"),
        (7, "details", "http"),
        (8, "details", "no_reply"),
    ]
    assert collect_sorted_rows(extraction.records().select("pos", "video_id")) == [
        (0, "b"),
        (2, "a"),
        (3, "b"),
    ]
    expected_records = [
        [video_id, 'x, "y"\n', "2024-01-01T00:00:00Z", "PT1M1S", "7", "", ""]
        for video_id in "bab"
    ]
    relative_path = "snapshot_date=2024-03-01/1.1-of-1.~40good.csv"
    assert read_landing_files(tmp_path) == {
        relative_path: [list(LANDING_COLUMNS), *expected_records]
    }
    assert b"\r" not in (tmp_path / "landing" / relative_path).read_bytes()


def test_rejects_work_directory_reuse_for_different_runs(spark, tmp_path):
    builder = ExtractRunBuilder(spark).add_run(1, "a", ["v"])
    builder.extraction(tmp_path).run(through="resolve")
    with pytest.raises(ValueError, match="other runs"):
        builder.add_run(2, "a", ["v"], on=1).extraction(tmp_path).run()
