"""Tests that incremental loads converge regardless of batching, batch order or interruptions."""

import datetime as dt
import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelhouse.plans.catalog import VideoCatalog
from reelhouse.plans.history import VideoHistory
from reelhouse.plans.snapshot_store import SnapshotStore
from reelhouse.queries import sql
from reelhouse.sinks.table import Table
from reelhouse.sources.tables import read_table, stream_table, table_path
from reelhouse.streaming.errors import ErrorWindows
from reelhouse.streaming.files import StageLandingFiles
from reelhouse.streaming.matching import ListingDetailMatch
from reelhouse.streaming.milestones import ViewMilestones
from reelhouse.streaming.replay import replay
from reelhouse.streaming.replies import FlattenReplies, LatestVideoStats
from tests.comparing import assert_matches_sql, collect_sorted_rows, query_duckdb_rows
from tests.tables import (
    HEADER,
    BASE_TIMESTAMP,
    create_arrow_table,
    make_call_log_row,
    build_csv_content,
    offset_date,
    create_df,
    make_landing_video_row,
    make_landing_file_row,
    make_csv_record,
)


def inject_failure_at_commit(
    patch, commit_number: int, after_commit: bool = False
) -> None:
    """Raise just before the given table commit (1-based), or just after it if ``after_commit``."""
    original_commit = Table._commit
    commit_counter = itertools.count(1)

    def commit_with_failure(table, *args):
        should_fail = next(commit_counter) == commit_number
        if after_commit or not should_fail:
            original_commit(table, *args)
        if should_fail:
            raise InterruptedError("stopped for this test")

    patch.setattr(Table, "_commit", commit_with_failure)


@pytest.mark.parametrize(
    "merged_table, name",
    [
        (VideoCatalog, "catalog_upsert_job"),
        (VideoHistory, "video_history_merge"),
    ],
)
def test_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path, monkeypatch, merged_table, name
):
    landing_df = read_table(spark, awkward_dir, "landing_videos")
    batches = [
        landing_df.where(F.pmod(F.hash("row_id"), F.lit(3)) == n) for n in (2, 0, 1, 2)
    ]
    merged_table(spark, str(tmp_path)).merge(batches[0], 0)
    rows_before = collect_sorted_rows(merged_table(spark, str(tmp_path)).read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at_commit(patch, 1)
        merged_table(spark, str(tmp_path)).merge(batches[1], 1)
    table = merged_table(spark, str(tmp_path))
    assert collect_sorted_rows(table.read()) == rows_before

    for batch_id, batch_df in enumerate(batches):
        table.merge(batch_df, batch_id)
    assert_matches_sql(table.read().toArrow(), awkward_dir, sql.get_query_sql(name))


def test_late_snapshot_splits_version_and_correction_restores_it(spark, tmp_path):
    history = VideoHistory(spark, str(tmp_path))

    def merge_and_collect(batch_id, *rows):
        history.merge(create_df(spark, "landing_videos", rows), batch_id)
        return collect_sorted_rows(
            history.read().select("version", "title", "valid_from", "valid_to")
        )

    single_version = [(1, "t", offset_date(0), None)]
    assert (
        merge_and_collect(
            0, make_landing_video_row(1, "v", 0), make_landing_video_row(2, "v", 4)
        )
        == single_version
    )
    split_versions = [
        (1, "t", offset_date(0), offset_date(2)),
        (2, None, offset_date(2), offset_date(4)),
        (3, "t", offset_date(4), None),
    ]
    assert (
        merge_and_collect(1, make_landing_video_row(3, "v", 2, title=None))
        == split_versions
    )
    assert merge_and_collect(2, make_landing_video_row(4, "v", 2)) == single_version


def test_snapshot_store_keeps_latest_valid_file(spark, tmp_path, monkeypatch):
    def load_files(*files):
        SnapshotStore(spark, str(tmp_path)).load(
            create_df(spark, "landing_files", files)
        )

    def collect_stored_rows():
        return collect_sorted_rows(store.read().select("handle", "file_id", "video_id"))

    store = SnapshotStore(spark, str(tmp_path))
    store.start_from(
        create_df(
            spark,
            "landing_videos",
            [make_landing_video_row(n, "seed", handle=h) for n, h in enumerate("abc")],
        )
    )
    rerun_file = make_landing_file_row(5, build_csv_content([make_csv_record("new")]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at_commit(patch, 3)
        load_files(rerun_file)
    assert collect_stored_rows() == [(handle, None, "seed") for handle in "abc"]

    malformed_file = make_landing_file_row(7, '"damaged for this test', "c")
    load_files(
        rerun_file,
        make_landing_file_row(4, build_csv_content([make_csv_record("late")])),
        make_landing_file_row(6, HEADER, "b"),
        malformed_file,
    )
    assert collect_stored_rows() == [("a", 5, "new"), ("c", None, "seed")]
    assert collect_sorted_rows(store.summary().select("handle", "n_rows")) == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
    ]
    store.compact()
    load_files(rerun_file)
    assert collect_stored_rows() == [("a", 5, "new"), ("c", None, "seed")]
    assert len(store.ledger.folders()) == 1
    quarantined_df = store.quarantine.read().select("content", "verdict")
    assert collect_sorted_rows(quarantined_df) == [
        (malformed_file["content"], "bad_quoting")
    ]


def write_inbox_batch(
    data_dir: str, inbox: Path, names: tuple[str, ...], batch_index: int
) -> None:
    """Write every third row of each table to the inbox, so duplicate calls span batches."""
    for name in names:
        table = pq.read_table(table_path(data_dir, name))
        (inbox / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(list(range(batch_index, len(table), 3))),
            inbox / name / f"{batch_index}.parquet",
        )


@pytest.mark.parametrize(
    "stream_job, name",
    [
        (StageLandingFiles, "stream_stage_landing_files"),
        (FlattenReplies, "stream_flatten_responses"),
        (LatestVideoStats, "stream_latest_video_stats"),
        (ErrorWindows, "stream_api_error_windows"),
        (ViewMilestones, "stream_view_milestones"),
        (ListingDetailMatch, "stream_listing_detail_match"),
    ],
)
def test_streams_recover_after_failures(
    spark, awkward_dir, tmp_path, monkeypatch, stream_job, name
):
    def run_job():
        job = stream_job(spark, f"{tmp_path}/job")
        job.start(
            *(stream_table(spark, f"{tmp_path}/{n}", n) for n in job.inputs)
        ).awaitTermination()
        return job

    # Fail the first batch before any commit, and the second just after its first table commit.
    for batch_index, after_commit in enumerate([False, True]):
        write_inbox_batch(awkward_dir, tmp_path, stream_job.inputs, batch_index)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="for this test"
        ):
            inject_failure_at_commit(patch, 1, after_commit)
            run_job()
        if not after_commit:
            run_job()
    write_inbox_batch(awkward_dir, tmp_path, stream_job.inputs, 2)
    job = run_job()
    assert_matches_sql(job.read().toArrow(), awkward_dir, sql.get_query_sql(name))

    if stream_job is FlattenReplies:
        rejected_sql = """
            SELECT response_id, body FROM calls WHERE endpoint = 'videos' AND (reply IS NULL
              OR response_id IN (SELECT response_id FROM video_items WHERE NOT complete))
        """
        quarantined_df = (
            job.quarantine.read().dropna(subset="cause").select("response_id", "body")
        )
        assert collect_sorted_rows(quarantined_df) == query_duckdb_rows(
            awkward_dir, sql.with_shared_ctes(rejected_sql)
        )


def test_small_replay_limits_state_partitions_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    replay(session, ViewMilestones(session, str(tmp_path)), awkward_dir)
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"
    assert len(list((tmp_path / "progress" / "commits").glob("[0-9]"))) == 3
    state_partitions = list((tmp_path / "progress" / "state" / "0").glob("[0-9]*"))
    assert len(state_partitions) == spark.sparkContext.defaultParallelism


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    staging_dir = tmp_path / "deliveries"
    for batch_index in range(3):
        write_inbox_batch(
            awkward_dir, staging_dir, LatestVideoStats.inputs, batch_index
        )
    (staging_dir / "video_responses").rename(
        table_path(str(tmp_path), "video_responses")
    )
    latest_df = replay(spark, LatestVideoStats(spark, f"{tmp_path}/job"), str(tmp_path))
    assert_matches_sql(
        latest_df.toArrow(), awkward_dir, sql.get_query_sql("stream_latest_video_stats")
    )


@pytest.mark.parametrize("max_lateness, n_counted", [(None, 3), ("2 hours", 2)])
def test_late_calls_are_counted_unless_max_lateness_is_set(
    spark, tmp_path, max_lateness, n_counted
):
    job = ErrorWindows(spark, f"{tmp_path}/job", max_lateness)
    for name in job.inputs:
        (tmp_path / name).mkdir()
    for response_id, hours in enumerate([48, 49, 0]):
        failed_call = make_call_log_row(
            response_id,
            1,
            None,
            500,
            ids="v",
            fetched_at=BASE_TIMESTAMP + dt.timedelta(hours=hours),
        )
        path = tmp_path / "video_responses" / f"{response_id}.parquet"
        pq.write_table(create_arrow_table("video_responses", [failed_call]), path)
        streams = (
            stream_table(spark, f"{tmp_path}/{name}", name) for name in job.inputs
        )
        job.start(*streams).awaitTermination()
    assert job.read().agg(F.sum("n_failed")).first()[0] == 4 * n_counted


def test_running_job_picks_up_new_files(spark, awkward_dir, tmp_path):
    job = ViewMilestones(spark, f"{tmp_path}/job")
    write_inbox_batch(awkward_dir, tmp_path / "inbox", job.inputs, 0)
    inbox = tmp_path / "inbox" / "landing_videos"
    query = job.start(
        stream_table(spark, str(inbox), "landing_videos"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        for batch_index in (1, 2):
            write_inbox_batch(awkward_dir, tmp_path, job.inputs, batch_index)
        # Files must appear in the inbox atomically, so stage them elsewhere and then rename.
        (tmp_path / "landing_videos").rename(inbox / "later")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.read().toArrow(), awkward_dir, sql.get_query_sql("stream_view_milestones")
    )
