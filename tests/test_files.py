"""Tests for listing and reading files of any name or size in Spark tasks. All corrupt data is synthetic."""

import csv
import io
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse import file_tasks
from reelhouse.sinks import csv_files
from reelhouse.sinks.publication import publish_csv_folder
from reelhouse.sources import files
from tests.comparing import collect_sorted_rows
from tests.tables import build_csv_content, read_csv_file, make_csv_record
from tests.test_publishing import write_files

EDGE_CASE_FILENAMES = [
    "_a.csv",
    ".a.csv",
    "a 10:00.csv",
    "[1]%20.CSV",
    "{a,b}*?.csv",
    "back\\slash#1",
    "no suffix",
    "not zipped.gz",
    "line\nbreak é😱+.csv",
    "_hidden/.deeper/x=1/a.csv",
]

EDGE_CASE_TITLES = [
    'a,\0"b',
    '\0"',
    "nul\0 in the middle of a long title, with a comma",
    "\ufeffmark",
    "\uffff",
    "lone\rreturn",
    "two\r\nlines\n\n",
    '""\n","',
    "# comment?",
    " \\",
    "NA",
    None,
]


def test_list_files_handles_edge_case_filenames(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in: 100%", {**dict.fromkeys(EDGE_CASE_FILENAMES, "abc"), "none": ""}
    )
    files_df = files.list_files(spark, input_dir).select("path", "n_bytes")
    expected_sizes = {**dict.fromkeys(EDGE_CASE_FILENAMES, 3), "none": 0}
    assert dict(files_df.collect()) == {
        f"file:{input_dir}/{name}": n for name, n in expected_sizes.items()
    }
    assert files.list_files(spark, f"{tmp_path}/absent").isEmpty()


def test_reads_non_utf8_filenames_and_avoids_symlink_loops(spark, tmp_path):
    names = [b"caf\xe9/\xff.csv", "caf\U0010fee9/\U0010feff.csv".encode()]
    input_dir = write_files(
        tmp_path, {os.fsdecode(name): str(n) for n, name in enumerate(names)}
    )
    (tmp_path / "loop").symlink_to(tmp_path)
    (tmp_path / "dangling").symlink_to(tmp_path / "absent")
    chunks_df = files.read_csv_chunks(files.list_files(spark, input_dir))
    assert collect_sorted_rows(chunks_df.select("content")) == [("0",), ("1",)]


def test_large_directory_listing_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ENTRIES_PER_TASK", 3)
    names = [f"{a}/{b}/{c}" for a in "abcde" for b in "xy" for c in "12"]
    input_dir = write_files(tmp_path, dict.fromkeys([*names, "skipped/1"], ""))
    files_df = files.list_files(
        spark, input_dir, skips=lambda path: path.endswith("/skipped")
    )
    assert sorted(row.path for row in files_df.collect()) == [
        f"file:{input_dir}/{n}" for n in names
    ]
    assert len(files_df.inputFiles()) > 2


def test_relative_path_can_contain_colon(spark):
    for path in ("a 10:00.csv", "10:00/a.csv"):
        uri = files.create_paths_df(spark, path).first().path
        assert uri.startswith("file:/") and uri.endswith(f"/{path}")


def generate_random_csv(rng: random.Random) -> str:
    """Generate landing CSV text with many quotes and line breaks, corrupted about half the time."""
    lengths = rng.choices(range(40), k=rng.randrange(9))
    titles = ["".join(rng.choices('ab",\n\ré', k=length)) for length in lengths]
    dialect = {
        "lineterminator": "\r\n",
        "quoting": rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    }
    text = build_csv_content(
        [make_csv_record(str(n), title) for n, title in enumerate(titles)], **dialect
    )
    text = "\n" * rng.choice([0, 0, 70]) + text + "\n" * rng.choice([0, 0, 90])
    offset = rng.randrange(len(text))
    corrupted_variants = [
        text[:offset],
        text[:offset] + rng.choice('",\r\n') + text[offset:],
    ]
    return rng.choice([text, text.rstrip(), *corrupted_variants])


@pytest.mark.parametrize("is_large", [False, True])
def test_edge_case_titles_round_trip_in_small_and_large_files(
    spark, tmp_path, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(files, "OWN_PIECE_BYTES", 16)
        monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 0)
    expected = list(enumerate(EDGE_CASE_TITLES, 1))
    df = spark.createDataFrame(expected, "n bigint, title string").select("title", "n")
    csv_files.write_single_csv(df, f"{tmp_path}/_one 10:00.csv", ["n"])
    single_file_df = files.read_single_csv(
        spark, f"{tmp_path}/_one 10:00.csv", df.schema
    )
    assert sorted(single_file_df.collect()) == [(n, title, n) for n, title in expected]
    published_df = publish_csv_folder(df, f"{tmp_path}/many")
    assert sorted(published_df.select("n", "title").collect()) == expected


def test_large_export_with_nul_and_quotes_round_trips(spark, tmp_path):
    rng = random.Random(0)
    weights = [20, 20, 1, 1, 1, 1, 1]
    titles = ["".join(rng.choices('aé,"\n\r\0', weights, k=40)) for _ in range(60_000)]
    df = spark.createDataFrame(pa.table({"n": range(len(titles)), "title": titles}))
    csv_files.write_single_csv(df, f"{tmp_path}/out.csv", ["n"])
    result = files.read_single_csv(spark, f"{tmp_path}/out.csv", df.schema).toArrow()
    assert result.sort_by("record_no")["title"].to_pylist() == titles
    assert [title for _, title in read_csv_file(tmp_path / "out.csv")[1:]] == titles


def test_file_changed_after_listing_is_stale(spark, tmp_path):
    input_dir = write_files(
        tmp_path, dict.fromkeys(["same", "grown", "gone"], "id\n1\n")
    )
    files_df = files.list_files(spark, input_dir)
    (tmp_path / "grown").write_text("id\n1\n2\n")
    (tmp_path / "gone").unlink()
    staleness_df = files.read_csv_chunks(files_df).select(
        F.substring_index("path", "/", -1), "is_stale"
    )
    assert dict(staleness_df.collect()) == {"same": False, "grown": True, "gone": True}
    with pytest.raises(Exception, match="is missing, has changed"):
        files.read_csv_files(files_df, "id int").count()


def test_remote_uris_preserve_special_characters(monkeypatch):
    requested_uris = []

    class FakeFileSystem:
        from_uri = staticmethod(
            lambda uri: requested_uris.append(uri) or (FakeFileSystem, "bucket/")
        )
        open_input_file = staticmethod(lambda path: path)

    monkeypatch.setattr(file_tasks, "FileSystem", FakeFileSystem)
    fs_client = file_tasks.FileSystemClient()
    assert [fs_client.open(f"s3a://bucket/{key}") for key in ("a b%20#?.csv", "c")] == [
        "bucket/a b%20#?.csv",
        "bucket/c",
    ]
    assert requested_uris == ["s3://bucket/"]
