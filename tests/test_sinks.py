"""Tests for CSV and table sink output, including the state left by failed writes."""

import os
import zlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelhouse.sinks import csv_files, scratch
from reelhouse.sinks.csv_files import write_named_csv_files, write_single_csv
from reelhouse.sinks.table import Table
from reelhouse.streaming.job import UpsertTable
from tests.comparing import collect_sorted_rows
from tests.tables import offset_date


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def with_task_failure(df):
    """Return ``df`` with an injected task failure that triggers on evaluation."""
    return df.repartition(2).where(
        F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull()
    )


def test_single_csv_matches_expected_bytes(spark, tmp_path):
    titles = ["$1,000", 'say "hi"', "a\r\nb", " pad ", "back\\", "é😱", "", None, "NA"]
    df = spark.createDataFrame(
        list(enumerate(titles)), "`n,` int, title string"
    ).repartition(4)
    write_single_csv(
        df, str(tmp_path / "new" / "folder" / "out.csv"), order_by=["`n,`"]
    )
    expected = (
        '"n,",title\n0,"$1,000"\n1,"say ""hi"""\n2,"a\r\nb"\n'
        "3, pad \n4,back\\\n5,é😱\n6,\n7,\n8,NA\n"
    )
    assert read_files_recursively(tmp_path) == {"new/folder/out.csv": expected.encode()}


@pytest.mark.parametrize("small_bytes", [0, csv_files.SMALL_FILE_BYTES])
def test_single_csv_preserves_order_across_partitions(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", small_bytes)
    write_single_csv(
        spark.range(0, 500, 1, 12), str(tmp_path / "out.csv"), header=False
    )
    assert read_files_recursively(tmp_path) == {
        "out.csv": "".join(f"{n}\n" for n in range(500)).encode()
    }


@pytest.mark.parametrize("header, expected", [(True, b"id\n"), (False, b"")])
def test_empty_export_overwrites_existing_file(spark, tmp_path, header, expected):
    (tmp_path / "out.csv").write_text("old")
    write_single_csv(spark.range(0), str(tmp_path / "out.csv"), header=header)
    assert read_files_recursively(tmp_path) == {"out.csv": expected}


def test_failed_export_preserves_existing_file_and_leaves_no_temp_files(
    spark, tmp_path
):
    (tmp_path / "out.csv").write_text("old")
    with pytest.raises(Exception, match="made to fail"):
        write_single_csv(with_task_failure(spark.range(9)), str(tmp_path / "out.csv"))
    assert os.listdir(tmp_path) == ["out.csv"]
    assert (tmp_path / "out.csv").read_text() == "old"


def test_export_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder" / "keep").write_text("kept")
    with pytest.raises(OSError):
        write_single_csv(spark.range(1), str(tmp_path / "folder"))
    assert read_files_recursively(tmp_path) == {"folder/keep": b"kept"}


def test_export_to_non_local_filesystem(spark, tmp_path, configure):
    configure("fs.viewfs.mounttable.elsewhere.link./out", tmp_path.as_uri())
    for n_rows in (30, 3):
        write_single_csv(
            spark.range(0, n_rows, 1, 3), "viewfs://elsewhere/out/new/ids.csv"
        )
    assert (tmp_path / "new" / "ids.csv").read_text() == "id\n0\n1\n2\n"
    assert [
        name for name in os.listdir(tmp_path / "new") if not name.startswith(".")
    ] == ["ids.csv"]


def test_writes_named_csv_files_and_returns_manifest(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("old")
    (tmp_path / "foreign.txt").write_text("kept")
    files_df = spark.createDataFrame(
        [("empty.csv",), ("sub/long.csv",)], "file_name string"
    )
    records_df = spark.range(25_000).select(
        F.lit("sub/long.csv").alias("file_name"), (-F.col("id")).alias("position"), "id"
    )
    manifest_df = write_named_csv_files(files_df, records_df, ["id"], str(tmp_path))
    long_csv = "".join(
        f"{line}\n" for line in ["id", *reversed(range(25_000))]
    ).encode()
    assert read_files_recursively(tmp_path) == {
        "empty.csv": b"id\n",
        "foreign.txt": b"kept",
        "sub/long.csv": long_csv,
    }
    assert sorted(os.listdir(tmp_path)) == ["empty.csv", "foreign.txt", "sub"]
    assert collect_sorted_rows(manifest_df) == [
        ("empty.csv", 3, 0, zlib.crc32(b"id\n")),
        ("sub/long.csv", len(long_csv), 25_000, zlib.crc32(long_csv)),
    ]


def test_table_stays_consistent_after_failed_write(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), batch_id=0)
    snapshot_df = table.read()
    with pytest.raises(Exception, match="made to fail"):
        table.replace(with_task_failure(spark.range(9)), batch_id=1)

    reopened = Table(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == [(0,), (1,)]
    assert not reopened.has_batch(1)
    reopened.replace(spark.range(5, 6), batch_id=1)
    assert collect_sorted_rows(table.read()) == [(5,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert table.unused_folders() and not set(table.unused_folders()) & set(
        table.folders()
    )


def test_table_append_is_idempotent_per_batch(spark, tmp_path):
    for batch_id in (0, 1, 1, 0):
        Table(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_replace_dates_overwrites_only_selected_partitions(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(
            [(n, offset_date(day)) for n, day in pairs], "n int, on date"
        )

    table = Table(spark, str(tmp_path), partition_by=["on"], file_format="csv")
    table.replace_dates(
        make_df((1, 0), (2, 1), (3, 2)),
        [offset_date(0), offset_date(1), offset_date(2)],
    )
    files_before = read_files_recursively(tmp_path)
    table.replace_dates(make_df((4, 1), (5, 0)), [offset_date(1), offset_date(2)])
    assert collect_sorted_rows(table.read()) == [
        (1, offset_date(0)),
        (4, offset_date(1)),
    ]
    assert table.dates() == {offset_date(0), offset_date(1), offset_date(2)}
    assert files_before.items() <= read_files_recursively(tmp_path).items()


def test_upsert_deltas_are_merged_and_compacted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_deltas=2)
    for batch_id, keys in enumerate(["abc", "b", "cd", "a", "d"]):
        table.upsert(
            spark.createDataFrame(
                [(key, batch_id) for key in keys], "key string, n int"
            ),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1), ("c", 2), ("d", 4)]
    assert len(table.table.folders()) == 2


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
