"""Tests for publications and releases: journal records, crash recovery, and file cleanup."""

import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from reelhouse.sinks import publication
from reelhouse.sinks.journal import Journal
from reelhouse.sinks.publication import PublishedFolder, IncompletePublicationError
from reelhouse.sinks.releases import Release, ReleaseError, Releases
from reelhouse.sinks.storage import Storage
from tests.test_publishing import read_raw_csv_records
from tests.test_sinks import with_task_failure, read_files_recursively


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def read_raw_csv_ids(folder: Path) -> list[int]:
    return sorted(int(fields[0]) for fields in read_raw_csv_records(folder))


def inject_failure_before_record(patch: pytest.MonkeyPatch, record_number: int) -> None:
    """Raise ``InterruptedError`` before adding journal record ``record_number`` (1-based)."""
    original_add, entries = Journal.add, []

    def add_or_fail(journal, entry):
        entries.append(entry)
        if len(entries) == record_number:
            raise InterruptedError
        original_add(journal, entry)

    patch.setattr(Journal, "add", add_or_fail)


def test_publish_records_all_files_and_driver_moves_only_metadata(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publication, "ROWS_PER_FILE", 4)
    publish, moved = Storage.publish, []
    monkeypatch.setattr(
        Storage, "publish", lambda *args: moved.append(args[2]) or publish(*args)
    )
    record = PublishedFolder(spark, str(tmp_path)).publish(spark.range(0, 30, 1, 3))
    file_sizes = {
        f"file:{path}": path.stat().st_size for path in tmp_path.glob("*.csv")
    }
    assert (record.n_files, record.n_rows, record.n_bytes) == (
        9,
        30,
        sum(file_sizes.values()),
    )
    reopened = PublishedFolder(spark, str(tmp_path))
    assert dict(reopened.files().select("path", "n_bytes").collect()) == file_sizes
    assert ids(reopened.read()) == read_raw_csv_ids(tmp_path) == list(range(30))
    assert all(path.endswith(".json") for path in moved)


def test_republish_deletes_stale_files_from_same_run(spark, tmp_path):
    PublishedFolder(spark, str(tmp_path)).publish(spark.range(0, 40, 1, 4))
    PublishedFolder(spark, str(tmp_path)).publish(spark.range(50, 52, 1, 1))
    assert sorted(os.listdir(tmp_path)) == ["_publications", "staged-part-000000.csv"]
    assert read_raw_csv_ids(tmp_path) == [50, 51]
    assert PublishedFolder(spark, str(tmp_path)).leftovers().isEmpty()


def test_stale_files_from_other_runs_are_truncated_not_deleted(
    spark, tmp_path, restart
):
    previous = PublishedFolder(spark, str(tmp_path)).publish(spark.range(0, 20, 1, 2))
    (tmp_path / "staged-part-1000000.csv").write_text("id\n7\n")
    (tmp_path / "staged-part-notes.txt").write_text("kept")
    restart()
    folder = PublishedFolder(spark, str(tmp_path))
    folder.publish(spark.range(50, 52, 1, 1))
    assert read_raw_csv_ids(tmp_path) == [50, 51]
    stale_sizes = {
        path.removeprefix(f"file:{tmp_path}/"): n
        for path, n in folder.leftovers().collect()
    }
    assert (
        stale_sizes.pop("staged-part-000001.csv")
        == stale_sizes.pop("staged-part-1000000.csv")
        == len("id\n")
    )
    assert {os.path.dirname(path) for path in stale_sizes} == {
        f"_publications/{previous.file_list}"
    }
    assert (tmp_path / "staged-part-notes.txt").read_text() == "kept"


def test_partial_commit_is_detected_and_resumed(spark, tmp_path, restart):
    PublishedFolder(spark, str(tmp_path)).publish(spark.range(0, 8, 1, 4))
    blocked_path = tmp_path / "staged-part-000005.csv"
    blocked_path.mkdir()
    with pytest.raises(Exception, match="staged-part-000005"):
        PublishedFolder(spark, str(tmp_path)).publish(spark.range(100, 106, 1, 6))
    blocked_path.rmdir()

    restart()
    folder = PublishedFolder(spark, str(tmp_path))
    assert folder.is_unfinished()
    with pytest.raises(IncompletePublicationError):
        folder.read()
    assert folder.finish() == folder.finish() and not folder.is_unfinished()
    assert ids(folder.read()) == read_raw_csv_ids(tmp_path) == list(range(100, 106))


def test_uncommitted_files_are_hidden_and_superseded_by_next_publish(spark, tmp_path):
    folder = PublishedFolder(spark, str(tmp_path))
    folder.publish(spark.range(0, 2, 1, 1))
    folder.prepare(spark.range(10, 14, 1, 2))
    assert read_raw_csv_ids(tmp_path) == [0, 1]
    folder.publish(spark.range(20, 21, 1, 1))
    assert read_raw_csv_ids(tmp_path) == [20] and folder.leftovers().isEmpty()


def test_retried_task_publishes_rows_exactly_once(
    spark, tmp_path, monkeypatch, configure
):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    monkeypatch.setattr(publication, "ROWS_PER_FILE", 9000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    df = spark.range(0, 60_000, 1, 2).mapInArrow(
        fail_at_end_of_first_attempt, "id long"
    )
    assert PublishedFolder(spark, str(tmp_path)).publish(df).n_rows == 60_000
    assert read_raw_csv_ids(tmp_path) == list(range(60_000))


@pytest.mark.parametrize("stop_at", [2, 3, 4, 5])
def test_interrupted_release_is_atomic_and_resumable(
    spark, tmp_path, monkeypatch, restart, stop_at
):
    new_df = spark.range(10, 14, 1, 2)
    Releases(spark, str(tmp_path)).publish(spark.range(0, 3, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_record(patch, stop_at)
        Releases(spark, str(tmp_path)).publish(new_df)

    restart()
    releases = Releases(spark, str(tmp_path))
    old_df = releases.read()
    assert releases.unfinished().number == 2
    if stop_at == 2:
        with pytest.raises(ReleaseError, match="give its rows again"):
            releases.finish()
    assert releases.finish(new_df if stop_at == 2 else None) == Release(
        2, "in_force", 2, 4, 1
    )
    assert releases.unfinished() is None and ids(old_df) == [0, 1, 2]
    assert (
        ids(releases.read())
        == read_raw_csv_ids(tmp_path / "release-000002")
        == [10, 11, 12, 13]
    )


def test_rollback_restores_previous_release_without_rewriting_data(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(ReleaseError):
        releases.read()
    for n_rows in (1, 2, 0):
        releases.publish(spark.range(0, n_rows, 1, 1))
    assert ids(releases.read()) == [] and releases.finish().number == 3
    assert releases.expirable_folders() == [f"file:{tmp_path}/release-000001"]

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.csv")}
    assert [releases.roll_back().number for _ in range(2)] == [2, 1]
    with pytest.raises(ReleaseError, match="no earlier release"):
        releases.roll_back()
    assert ids(releases.read()) == [0]
    assert [release.state for release in releases.history()] == [
        "in_force",
        *["rolled_back"] * 2,
    ]
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.csv")} == mtimes


def test_failed_or_corrupt_release_is_never_activated(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    releases.publish(spark.range(0, 1, 1, 1))
    files_before = read_files_recursively(tmp_path / "release-000001")
    releases.start(spark.range(0, 3, 1, 1))
    with pytest.raises(Exception, match="made to fail"):
        releases.publish(with_task_failure(spark.range(9)))
    with pytest.raises(ReleaseError, match="give its rows again"):
        releases.finish()
    assert releases.start(spark.range(0, 5, 1, 1)).number == 2
    (tmp_path / "release-000002/staged-part-000000.csv").write_text("id\n0\n")
    with pytest.raises(ReleaseError, match="damaged"):
        releases.finish()
    releases.abandon()
    assert [release.state for release in releases.history()] == [
        "in_force",
        "abandoned",
    ]
    assert read_files_recursively(tmp_path / "release-000001") == files_before
