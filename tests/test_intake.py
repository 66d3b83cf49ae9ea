"""Tests for file ingestion from a drop folder, using synthetic valid and malformed files."""

import pytest

from reelhouse.plans import intake as intake_module
from reelhouse.plans.intake import FileIngestion
from reelhouse.sources import files
from tests.comparing import collect_sorted_rows
from tests.tables import HEADER, build_csv_content, make_csv_record
from tests.test_files import EDGE_CASE_FILENAMES
from tests.test_incremental import inject_failure_at_commit
from tests.test_publishing import write_files
from tests.test_sinks import read_files_recursively

ONE = build_csv_content([make_csv_record("one")])
TWO = build_csv_content([make_csv_record("two", 'a,\n"b"')] * 2)


def get_file_outcomes(file_log_df) -> dict[str, tuple]:
    rows = file_log_df.collect()
    return {
        r.path: (r.sweep, r.outcome, r.duplicate_of or r.cause, r.n_records)
        for r in rows
    }


def test_deduplicates_files_by_content(spark, tmp_path):
    initial_files = {
        "z/_1.csv": ONE,
        "z/é": ONE,
        "z/zero": "",
        "z/header": HEADER,
        "z/cut": ONE[:-4],
    }
    drop_dir = write_files(tmp_path / "drop", initial_files)
    ingestion = FileIngestion(spark, f"{tmp_path}/target")
    (tmp_path / "drop/z/binary").write_bytes(b"\xff")
    assert get_file_outcomes(ingestion.sweep(drop_dir)) == {
        "z/_1.csv": (1, "loaded", None, 1),
        "z/é": (1, "duplicate", "z/_1.csv", 0),
        "z/zero": (1, "rejected", "empty", 0),
        "z/header": (1, "loaded", None, 0),
        "z/cut": (1, "rejected", "bad_field_count", 0),
        "z/binary": (1, "rejected", "unreadable", 0),
    }

    write_files(
        tmp_path / "drop", {"a/again": ONE, **dict.fromkeys(EDGE_CASE_FILENAMES, TWO)}
    )
    source_files = read_files_recursively(tmp_path / "drop")
    assert get_file_outcomes(
        FileIngestion(spark, f"{tmp_path}/target").sweep(drop_dir)
    ) == {
        **dict.fromkeys(EDGE_CASE_FILENAMES, (2, "duplicate", ".a.csv", 0)),
        ".a.csv": (2, "loaded", None, 2),
        "a/again": (2, "duplicate", "z/_1.csv", 0),
    }
    assert ingestion.sweep(drop_dir).isEmpty() and ingestion.register().count() == len(
        source_files
    )
    assert collect_sorted_rows(
        ingestion.records().select("path", "record_no", "video_id", "title")
    ) == [
        (".a.csv", 1, "two", 'a,\n"b"'),
        (".a.csv", 2, "two", 'a,\n"b"'),
        ("z/_1.csv", 1, "one", "t"),
    ]
    assert read_files_recursively(tmp_path / "drop") == source_files


@pytest.mark.parametrize("stop_at, sweep_of_later_files", [(2, 1), (3, 2)])
def test_interrupted_ingestion_loads_records_exactly_once(
    spark, tmp_path, monkeypatch, stop_at, sweep_of_later_files
):
    drop_dir = write_files(tmp_path, {"b": ONE})
    target_dir = f"{tmp_path}/target inside"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at_commit(patch, stop_at)
        FileIngestion(spark, target_dir).sweep(drop_dir)
    write_files(tmp_path, {"c": TWO, "d": ONE})
    ingestion = FileIngestion(spark, target_dir)
    ingestion.sweep(drop_dir)
    assert collect_sorted_rows(ingestion.records().select("video_id")) == [
        ("one",),
        ("two",),
        ("two",),
    ]
    assert get_file_outcomes(ingestion.register()) == {
        "b": (1, "loaded", None, 1),
        "c": (sweep_of_later_files, "loaded", None, 2),
        "d": (sweep_of_later_files, "duplicate", "b", 0),
    }


def test_large_files_are_deduplicated_by_full_content(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PIECE_BYTES", 100)
    large_csv = build_csv_content([make_csv_record(f"v{n}") for n in range(30)])
    contents = {
        "a": large_csv,
        "b": large_csv,
        "c": large_csv[:-2] + "4\n",
        "d": large_csv + '"',
    }
    ingestion = FileIngestion(spark, f"{tmp_path}/target")
    assert get_file_outcomes(
        ingestion.sweep(write_files(tmp_path / "drop", contents))
    ) == {
        "a": (1, "loaded", None, 30),
        "b": (1, "duplicate", "a", 0),
        "c": (1, "loaded", None, 30),
        "d": (1, "rejected", "bad_quoting", 0),
    }
    loaded_df = ingestion.records().where("path = 'a'").select("record_no", "video_id")
    assert sorted(loaded_df.collect()) == [(n + 1, f"v{n}") for n in range(30)]


def test_partially_written_file_is_deferred_to_next_run(spark, tmp_path, monkeypatch):
    def list_then_finish_upload(*args, **kwargs):
        listing = files.list_files(*args, **kwargs)
        write_files(tmp_path / "drop", {"upload": TWO})
        return listing

    drop_dir = write_files(tmp_path / "drop", {"upload": TWO[:20]})
    ingestion = FileIngestion(spark, f"{tmp_path}/target")
    monkeypatch.setattr(intake_module, "list_files", list_then_finish_upload)
    assert ingestion.sweep(drop_dir).isEmpty()
    assert get_file_outcomes(ingestion.sweep(drop_dir)) == {
        "upload": (2, "loaded", None, 2)
    }
    with pytest.raises(FileNotFoundError):
        ingestion.sweep(f"{tmp_path}/absent")
