"""Test that a bulk landing interrupted at any step is detected and can be resumed or rerun."""

import zlib
from argparse import Namespace

import pyarrow as pa
import pytest

from reelhouse import file_tasks
from tests.tables import make_landing_video_row
from tests.test_publishing import read_raw_csv_records
from tests.test_sinks import read_files_recursively

INITIAL_ROWS = [
    make_landing_video_row(1, "earlier"),
    make_landing_video_row(2, "old a", 1),
    make_landing_video_row(3, "old b", 1, "b"),
]
RERUN_ROWS = [
    make_landing_video_row(4, "new and longer a", 1),
    make_landing_video_row(5, "new c", 1, "c"),
]


def read_video_ids_on_disk(folder):
    return [fields[0] for fields in read_raw_csv_records(folder)]


def test_commit_is_idempotent_but_raises_on_lost_temp_file(tmp_path):
    def commit_file(content):
        metadata = {"n_bytes": [len(content)], "crc32": [zlib.crc32(content)]}
        batch = pa.record_batch(
            {"file_name": ["sub/a.csv"], "draft": ["d"], **metadata}
        )
        list(file_tasks.commit_temp_files([batch], str(tmp_path), str(tmp_path)))

    (tmp_path / "d").write_text("new")
    commit_file(b"new")
    commit_file(b"new")
    assert read_files_recursively(tmp_path) == {"sub/a.csv": b"new"}
    for mismatched_content in (b"newer", b"NEW"):
        with pytest.raises(FileNotFoundError, match="is lost"):
            commit_file(mismatched_content)
