"""Tests for CSV publishing and exports, including the files external readers see after a rerun."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import exports
from reelhouse.sinks import csv_files
from reelhouse.sinks.publication import publish_csv_folder
from reelhouse.sources import files as file_source
from reelhouse.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.tables import create_df, make_landing_video_row, read_csv_file
from tests.test_sinks import with_task_failure, read_files_recursively


def read_raw_csv_records(folder: Path) -> list[list[str]]:
    """Read all CSV files recursively and return their sorted records, ignoring any metadata."""
    return sorted(
        fields for path in folder.rglob("*.csv") for fields in read_csv_file(path)[1:]
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_publish_overwrites_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    publish = lambda df: publish_csv_folder(df, str(tmp_path))
    publish(spark.range(0, 40, 1, 4))
    assert collect_sorted_rows(publish(spark.range(50, 52, 1, 1))) == [(50,), (51,)]
    assert collect_sorted_rows(spark.read.csv(f"{tmp_path}/*.csv", header=True)) == [
        ("50",),
        ("51",),
    ]

    files_before = read_files_recursively(tmp_path)
    with pytest.raises(Exception, match="made to fail"):
        publish(with_task_failure(spark.range(9)))
    assert read_files_recursively(tmp_path) == files_before
    publish(spark.range(0))
    visible_files = {
        name: content
        for name, content in read_files_recursively(tmp_path).items()
        if name[0] != "_"
    }
    assert visible_files == {"staged-part-000000.csv": b"id\n", "notes.txt": b"kept"}


def test_large_export_is_read_in_multiple_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_RECORDS_PER_PART", 7)
    path = f"{tmp_path}/catalog.csv"
    exports.export_catalog(read_table(spark, awkward_dir, "landing_videos"), path)
    single_partition_df = file_source.read_single_csv(
        spark, path, schemas.LANDING_SCHEMA
    )
    monkeypatch.setattr(file_source, "OWN_PIECE_BYTES", 300)
    multi_partition_df = file_source.read_single_csv(
        spark, path, schemas.LANDING_SCHEMA
    )
    assert multi_partition_df.select(F.spark_partition_id()).distinct().count() > 1
    assert multi_partition_df.dtypes == single_partition_df.dtypes
    assert collect_sorted_rows(multi_partition_df) == collect_sorted_rows(
        single_partition_df
    )


def test_large_channel_is_exported_in_parts(spark, tmp_path, monkeypatch, configure):
    rows = [
        make_landing_video_row(n, f"v{99 - n}", handle="big" if n % 10 else "small")
        for n in range(60)
    ]
    history_df = create_df(spark, "landing_videos", rows)
    exports.export_channels(history_df, f"{tmp_path}/plain")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(exports, "HOT_CHANNEL_RECORDS", 10)
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 0)
    files_df = exports.export_channels(history_df, f"{tmp_path}/split")
    assert files_df.where("handle = 'big'").first().n_parts > 2
    assert read_files_recursively(tmp_path / "split") == read_files_recursively(
        tmp_path / "plain"
    )
    summary_df = exports.summarise_channel_exports(files_df, f"{tmp_path}/split").drop(
        "path"
    )
    assert collect_sorted_rows(summary_df) == [
        ("big", 54, 54, "v98", "v40"),
        ("small", 6, 6, "v99", "v49"),
    ]
