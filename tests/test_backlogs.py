"""Test that backlog loads resume after a failure regardless of batching and write only changes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans.batches import merge_backlog
from reelhouse.plans.catalog import VideoCatalog
from reelhouse.plans.history import VideoHistory
from reelhouse.plans.retention import SnapshotHistory
from reelhouse.plans.snapshot_store import SnapshotStore
from reelhouse.plans.warehouse import Warehouse
from reelhouse.queries import sql
from reelhouse.queries.directory import discover_queries
from reelhouse.sinks import table as table_module
from reelhouse.sinks.table import Table
from reelhouse.sources.tables import read_table, stream_table, table_path
from reelhouse.streaming.milestones import ViewMilestones
from tests.comparing import assert_matches_sql, collect_sorted_rows, query_duckdb_rows
from tests.tables import offset_date, create_df, make_landing_video_row
from tests.test_incremental import inject_failure_at_commit


def filter_to_80th_percentile(df, column):
    return df.where(F.col(column) <= df.approxQuantile(column, [0.8], 0.0)[0])


@pytest.mark.parametrize(
    "merged_table, name, stop_at",
    [(VideoCatalog, "catalog_upsert_job", 2), (VideoHistory, "video_history_merge", 4)],
)
def test_merge_resumes_with_different_batches_and_new_rows(
    spark, awkward_dir, tmp_path, monkeypatch, merged_table, name, stop_at
):
    landing_df = read_table(spark, awkward_dir, "landing_videos")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at_commit(patch, stop_at)
        merge_backlog(
            merged_table(spark, str(tmp_path)),
            filter_to_80th_percentile(landing_df, "row_id"),
            3,
        )
    table = merged_table(spark, str(tmp_path))
    assert table.last_batch() is not None
    merge_backlog(table, landing_df.repartition(5), 4)
    assert merge_backlog(table, landing_df).isEmpty()
    assert_matches_sql(table.read().toArrow(), awkward_dir, sql.get_query_sql(name))


def test_file_load_resumes_with_different_batches_and_new_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files_df = read_table(spark, awkward_dir, "landing_files")
    store = SnapshotStore(spark, str(tmp_path))
    store.start_from(read_table(spark, awkward_dir, "landing_videos"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at_commit(patch, 7)
        store.load_backlog(filter_to_80th_percentile(files_df, "file_id"), 3)
    store = SnapshotStore(spark, str(tmp_path))
    store.load_backlog(files_df.repartition(5), 2)
    summary = store.summary().toArrow()
    assert_matches_sql(summary, awkward_dir, sql.get_query_sql("snapshot_replace_load"))


def test_merge_writes_only_changed_videos(spark, tmp_path):
    catalog = VideoCatalog(spark, f"{tmp_path}/c")
    history = VideoHistory(spark, f"{tmp_path}/h")
    rows = [make_landing_video_row(n, f"v{n}") for n in range(50)]
    rows += [
        make_landing_video_row(50, "v1", 1, title="new"),
        make_landing_video_row(51, "v2", 1),
    ]
    for table in (catalog, history):
        for n_rows in (50, 52):
            merge_backlog(table, create_df(spark, "landing_videos", rows[:n_rows]))
    read_last_written_ids = lambda table: collect_sorted_rows(
        spark.read.parquet(table.folders()[-1]).select("video_id")
    )
    assert (
        read_last_written_ids(catalog.table)
        == read_last_written_ids(history.observations)
        == [("v1",), ("v2",)]
    )
    assert read_last_written_ids(history.videos.table) == [("v1",)]


def test_catalog_compacts_deltas(spark, tmp_path):
    catalog = VideoCatalog(spark, str(tmp_path), max_deltas=2)
    for n in range(3):
        catalog.merge(
            create_df(
                spark,
                "landing_videos",
                [make_landing_video_row(n, "v", n, viewCount=str(n))],
            ),
            n,
        )
    assert len(catalog.table.folders()) == 1
    assert collect_sorted_rows(catalog.read().select("views", "first_seen")) == [
        (2, offset_date(0))
    ]


def test_appends_trigger_auto_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "FOLD", 3)
    table = Table(spark, str(tmp_path))
    folder_counts = []
    for n in range(10):
        table.append(spark.range(n, n + 1, 1, 1), n)
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(10)]


def test_surrogate_keys_are_stable_across_failures_and_later_loads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    landing_df, responses_df = (
        read_table(spark, awkward_dir, t) for t in ("landing_videos", "video_responses")
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at_commit(patch, 6)
        warehouse.load(filter_to_80th_percentile(landing_df, "row_id"), responses_df, 2)
    read_video_keys = lambda: {
        *collect_sorted_rows(warehouse.videos().select("video_key", "video_id"))
    }
    initial_keys = read_video_keys(), set(
        collect_sorted_rows(warehouse.channels.read())
    )
    assert warehouse.read().count() == warehouse.facts.read().count() > 0

    Warehouse(spark, str(tmp_path)).load(landing_df, responses_df, 2)
    for before, after in zip(
        initial_keys,
        (read_video_keys(), set(collect_sorted_rows(warehouse.channels.read()))),
        strict=True,
    ):
        assert before <= after
        assert [len(set(column)) for column in zip(*after, strict=True)] == [
            len(after)
        ] * 2
    facts_df = warehouse.read().drop("video_key", "channel_key")
    assert collect_sorted_rows(facts_df) == query_duckdb_rows(
        awkward_dir, sql.with_shared_ctes(sql.WAREHOUSE_FACTS_SQL)
    )
    folders_before = warehouse.facts.folders()
    warehouse.load(landing_df, responses_df)
    assert warehouse.facts.folders() == folders_before


def test_retention_resumes_and_records_each_removed_snapshot_once(
    spark, tmp_path, monkeypatch, restart
):
    history = SnapshotHistory(spark, str(tmp_path))
    rows = [
        make_landing_video_row(n, "v", day_offset)
        for n, day_offset in enumerate([0, 0, 1, 30])
    ]
    history.store(create_df(spark, "landing_videos", rows))
    folders_before = history.snapshots.folders()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at_commit(patch, 2)
        history.thin(keep_days=10)
    assert history.snapshots.read().count() == 4
    restart()
    expirable_folders = history.thin(keep_days=10)
    assert collect_sorted_rows(history.removed.read()) == [("a", offset_date(0), 2)]
    assert collect_sorted_rows(history.snapshots.read().select("row_id")) == [
        (2,),
        (3,),
    ]
    assert folders_before[0] in expirable_folders and set(folders_before[1:]) <= set(
        history.snapshots.folders()
    )
    assert history.thin(keep_days=10) == expirable_folders


def test_retention_deletes_expired_files_written_in_same_run(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path))
    rows = [
        make_landing_video_row(n, "v", day_offset)
        for n, day_offset in enumerate([0, 0, 1, 30])
    ] + [make_landing_video_row(9, "v", 0, "b")]
    history.store(create_df(spark, "landing_videos", rows))
    assert history.thin(keep_days=10) == []
    on_disk_df = spark.read.parquet(
        *map(str, (tmp_path / "snapshots").rglob("*.parquet"))
    )
    assert collect_sorted_rows(on_disk_df.select("row_id")) == [(2,), (3,), (9,)]
    assert collect_sorted_rows(history.snapshots.read().select("row_id")) == [
        (2,),
        (3,),
        (9,),
    ]


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Write the edge-case tables as Hive-style partitions, including escaped and null values."""
    output_dir = str(tmp_path_factory.mktemp("status=0 in the parent"))
    for name in schemas.TABLE_SCHEMAS:
        df = read_table(spark, awkward_dir, name)
        candidate_columns = [
            c for c in ("snapshot_date", "handle", "status") if c in df.columns
        ]
        # Spark writes empty and null handles to the same partition directory.
        partition_columns = [
            c
            for c in candidate_columns
            if df.where(F.col(c).cast("string") == "").isEmpty()
        ]
        df.write.partitionBy(partition_columns).parquet(table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name.startswith("stream_")]
)
def test_streams_read_partitioned_tables(spark, awkward_dir, partitioned_dir, name):
    result = discover_queries()[name](spark, partitioned_dir).toArrow()
    assert_matches_sql(result, awkward_dir, sql.get_query_sql(name))


def test_stream_fails_on_missing_required_column(spark, tmp_path):
    landing_df = create_df(spark, "landing_videos", [make_landing_video_row(1, "v")])
    landing_df.drop("snapshot_date").write.parquet(f"{tmp_path}/in")
    stream_df = stream_table(spark, f"{tmp_path}/in", "landing_videos")
    with pytest.raises(StreamingQueryException, match="has no snapshot_date"):
        ViewMilestones(spark, f"{tmp_path}/job").start(stream_df).awaitTermination()
