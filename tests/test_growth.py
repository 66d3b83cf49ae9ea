"""Scalability tests: task count grows with the data, with no unnecessary shuffles or sorts."""

import re
import tracemalloc
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelhouse import file_tasks
from reelhouse.models import forecast
from reelhouse.operators import rows as row_operators
from reelhouse.operators.snapshots import get_current_videos
from reelhouse.plans.history import VideoHistory
from reelhouse.plans.retention import SnapshotHistory
from reelhouse.plans.warehouse import Warehouse
from reelhouse.reports import growth, videos
from tests.tables import offset_date, create_df, make_landing_video_row

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_explicit_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each hash repartition that specifies one explicitly."""
    return list(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan))
    )


@pytest.fixture
def history(spark, monkeypatch):
    """Return 10 daily snapshots of 60 videos across 3 channels, enough rows for 20 tasks."""
    monkeypatch.setattr(row_operators, "ROWS_PER_TASK", 30, raising=False)
    rows = [
        make_landing_video_row(
            n,
            f"v{n % 60}",
            n // 60,
            f"h{n % 3}",
            viewCount=str(n),
            title=f"t{n // 300}",
        )
        for n in range(600)
    ]
    return create_df(spark, "landing_videos", rows)


@pytest.fixture
def writes(spark, monkeypatch) -> list[tuple[str, str, bool]]:
    """Capture each Parquet write's path, plan, and whether it would sort by partition columns."""
    captured_writes = []

    def spy_on(write: Callable) -> Callable:
        def record_write(writer, path=None):
            captured_writes.append(
                (
                    path or "",
                    get_executed_plan(writer._df),
                    spark.conf.get(MAX_FILE_WRITERS_KEY) == "0",
                )
            )
            write(writer, path)

        return record_write

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return captured_writes


def test_facts_are_joined_once_and_never_shuffled_by_date(
    spark, history, writes, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.merge(history, 599)
    ((plan, sorts_on_write),) = [write[1:] for write in writes if "/facts/" in write[0]]
    assert (
        plan.count("Join") == 1
        and "Sort" not in plan
        and "REBALANCE" not in plan
        and not sorts_on_write
    )

    warehouse.merge(
        create_df(
            spark,
            "landing_videos",
            [make_landing_video_row(600, "v0", 9, "h1", title="new")],
        ),
        600,
    )
    assert (
        warehouse.read().count() == 600
        and max(
            get_explicit_shuffle_partition_counts(get_executed_plan(warehouse.read()))
        )
        >= 20
    )
    corrected_df = warehouse.read().where(
        (F.col("video_id") == "v0") & (F.col("views") == 1)
    )
    assert collect_sorted_rows(
        corrected_df.select("snapshot_date", "channel", "title")
    ) == [(offset_date(9), "h1", "new")]


def test_forecast_feature_partitions_scale_with_input(history, writes):
    backtest_df = forecast.backtest_views(history)
    ((_, plan, _),) = writes
    assert (
        min(get_explicit_shuffle_partition_counts(plan)) >= 20
        and plan.count("Sort [") == 2
    )
    assert collect_sorted_rows(backtest_df.select("base_views", "actual_views")) == [
        (n, n + 420) for n in range(120, 180)
    ]


def test_snapshots_are_stored_without_a_shuffle_and_downsampled_with_one(
    spark, history, writes, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    snapshot_history = SnapshotHistory(spark, str(tmp_path))
    snapshot_history.store(history)
    snapshot_history.thin(keep_days=2)
    store_plan, retention_plan = (
        plan for path, plan, _ in writes if "/snapshots/" in path
    )
    assert "Exchange" not in store_plan
    assert "SortMergeJoin" not in retention_plan and "REBALANCE" not in retention_plan
    daily_counts_df = snapshot_history.snapshots.read().groupBy("snapshot_date").count()
    assert collect_sorted_rows(daily_counts_df) == [
        (offset_date(n), 60) for n in (2, 8, 9)
    ]


@pytest.mark.parametrize("n_skipped", [0, 1000])
def test_large_file_split_is_parsed_with_bounded_memory(tmp_path, n_skipped):
    header, title = b"id,title\n", 'a "b",\n' * 100
    escaped_title = title.replace('"', '""')
    lines = [f'{n},"{escaped_title}"\n'.encode() for n in range(1, 50_001)]
    size = (tmp_path / "large.csv").write_bytes(b"".join([header, *lines]))
    start = n_skipped and len(b"".join([header, *lines[:n_skipped]]))
    split = dict(
        zip(
            file_tasks.SPLIT_COLUMNS,
            (start, size, n_skipped + 1, None, False),
            strict=True,
        )
    )
    split |= {"path": f"{tmp_path}/large.csv", "n_bytes": size}
    split_batches = [pa.RecordBatch.from_pylist([split])]
    n_read = n_skipped
    tracemalloc.start()
    try:
        for batch in file_tasks.read_records(
            split_batches, ["id", "title"], header, ["path"], size // 2
        ):
            record_numbers = list(range(n_read + 1, n_read + 1 + len(batch)))
            assert batch["record_no"].to_pylist() == record_numbers
            assert batch["id"].to_pylist() == list(map(str, record_numbers))
            assert batch["title"].unique().to_pylist() == [title]
            n_read += len(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_read == len(lines) and peak_bytes < 2 * size


def test_range_record_counts_are_independent_of_block_size(tmp_path, monkeypatch):
    size = (tmp_path / "a.csv").write_bytes(b'h\n"a\n""\nb"\n\nc\r\n"\n"\nd\n')
    base_range = {"path": f"{tmp_path}/a.csv", "n_bytes": size, "end": size}
    ranges = pa.RecordBatch.from_pylist(
        [base_range | {"start": start} for start in range(size)]
    )
    expected = list(file_tasks.count_ranges([ranges]))
    for block_bytes in (1, 2, 3, 7):
        monkeypatch.setattr(file_tasks, "_BLOCK_BYTES", block_bytes)
        assert list(file_tasks.count_ranges([ranges])) == expected


def test_observations_and_initial_versions_use_one_shuffle_each(
    spark, history, writes, tmp_path
):
    video_history = VideoHistory(spark, str(tmp_path))
    video_history.merge(history, 599)
    assert [plan.count("Exchange ") for _, plan, _ in writes] == [1, 1]
    assert all(
        min(get_explicit_shuffle_partition_counts(plan)) >= 20 for _, plan, _ in writes
    )
    counts_df = video_history.read().groupBy("title", "valid_from", "valid_to").count()
    assert collect_sorted_rows(counts_df) == [
        ("t0", offset_date(0), offset_date(5), 60),
        ("t1", offset_date(5), None, 60),
    ]


def test_current_video_partitions_scale_with_input(history):
    current_df = get_current_videos(history)
    plan = get_executed_plan(current_df)
    assert (
        min(get_explicit_shuffle_partition_counts(plan)) >= 20
        and "Sort [" not in plan.partition("Exchange ")[2]
    )
    assert collect_sorted_rows(current_df.select("row_id")) == [
        (n,) for n in range(540, 600)
    ]


def test_trending_rank_partitions_scale_with_input(history):
    ranked_df = growth.rank_trending_videos(history, n=2)
    assert (
        min(get_explicit_shuffle_partition_counts(get_executed_plan(ranked_df))) >= 20
    )
    assert collect_sorted_rows(
        ranked_df.select("snapshot_date", "place", "video_id", "gain")
    ) == [
        (offset_date(n), rank, f"v{rank - 1}", 60)
        for n in range(1, 10)
        for rank in (1, 2)
    ]


@pytest.mark.parametrize("n_videos, n_days", [(4, 150), (30, 20)])
def test_trending_rank_date_partitions_scale_with_long_history(
    spark, monkeypatch, n_videos, n_days
):
    def get_view_count(video: int, day: int) -> int:
        return day * day * (video + 1) % 7

    rows = [
        make_landing_video_row(
            day * n_videos + video,
            f"v{video}",
            day,
            viewCount=str(get_view_count(video, day)),
        )
        for day in range(n_days)
        for video in range(n_videos)
    ]
    expected, ranks = [], {}
    for day in range(1, n_days):
        gains = {
            f"v{video}": get_view_count(video, day) - get_view_count(video, day - 1)
            for video in range(n_videos)
        }
        top_videos = sorted(
            (-gain, video) for video, gain in gains.items() if gain > 0
        )[:2]
        previous_ranks, ranks = ranks, {
            video: rank for rank, (_, video) in enumerate(top_videos, 1)
        }
        expected += [
            (offset_date(day), rank, v, "a", "t", gains[v], previous_ranks.get(v))
            for v, rank in ranks.items()
        ]

    def get_date_shuffle_partition_counts(rows_per_task: int) -> list[int]:
        monkeypatch.setattr(row_operators, "ROWS_PER_TASK", rows_per_task)
        ranked_df = growth.rank_trending_videos(
            create_df(spark, "landing_videos", rows), n=2
        )
        date_shuffles = re.findall(
            r"hashpartitioning\(snapshot_date.*", get_executed_plan(ranked_df)
        )
        assert collect_sorted_rows(ranked_df) == expected
        return get_explicit_shuffle_partition_counts("\n".join(date_shuffles))

    assert min(get_date_shuffle_partition_counts(30), default=0) >= 20
    assert get_date_shuffle_partition_counts(300) == []


def test_reupload_candidate_partitions_scale_with_input(history, monkeypatch):
    plans, checkpoint = [], videos.checkpoint
    monkeypatch.setattr(
        videos,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    groups_df = (
        videos.find_reuploads(history).groupBy("original_id", "group_size").count()
    )
    assert min(get_explicit_shuffle_partition_counts(plans[0])) >= 20
    assert collect_sorted_rows(groups_df) == [("v0", 60, 60)]


def test_reupload_grouping_partitions_scale_with_input(spark, monkeypatch):
    monkeypatch.setattr(row_operators, "ROWS_PER_TASK", 30)
    rows = [
        make_landing_video_row(n, f"v{n:03}", 0, f"h{n % 3}", title=f"t{n % 400}")
        for n in range(600)
    ]
    reuploads_df = videos.find_reuploads(create_df(spark, "landing_videos", rows))
    plan = get_executed_plan(reuploads_df)
    assert (
        plan.count("Exchange ") == 1
        and min(get_explicit_shuffle_partition_counts(plan)) >= 20
    )
    assert collect_sorted_rows(reuploads_df) == [
        (f"v{n:03}", f"h{n % 3}", f"v{n % 400:03}", 2, n < 400)
        for n in range(600)
        if n % 400 < 200
    ]


def test_skewed_reupload_group_is_split_across_partitions(
    spark, monkeypatch, configure, hot_above
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    monkeypatch.setattr(row_operators, "ROWS_PER_TASK", 60)
    hot_above(50)
    rows = [make_landing_video_row(n, f"v{n:03}", publishedAt=None) for n in range(7)]
    rows += [make_landing_video_row(n, f"v{n:03}") for n in range(7, 900)]
    rows += [
        make_landing_video_row(900 + n, f"w{n}", title=title)
        for n, title in enumerate(["x", " X", "y"])
    ]
    reuploads_df = videos.find_reuploads(create_df(spark, "landing_videos", rows))
    rows_with_partition = collect_sorted_rows(
        reuploads_df.select(
            "video_id", "original_id", "group_size", F.spark_partition_id()
        )
    )
    assert [row[:3] for row in rows_with_partition] == [
        *((f"v{n:03}", "v007", 900) for n in range(900)),
        *((f"w{n}", "w0", 2) for n in range(2)),
    ]
    assert len({row[3] for row in rows_with_partition[:900]}) > 4
