"""Tests for staging from landing folders, backfills, and exports."""

import csv
from pathlib import Path

import pytest

from reelhouse import schemas
from reelhouse.plans import exports
from reelhouse.queries import sql
from reelhouse.queries.staging import channel_csv_export
from reelhouse.sinks.table import Table
from tests.comparing import assert_same_rows, collect_sorted_rows, query_duckdb_rows
from tests.tables import HEADER, build_csv_content, read_csv_file, make_csv_record


@pytest.fixture
def landing(tmp_path) -> str:
    """Create a landing folder with reruns, deliberately corrupt files, and an unpartitioned file."""
    files = {
        "snapshot_date=2024-03-01/1.1-of-1.a.csv": build_csv_content(
            [make_csv_record("replaced")]
        ),
        "snapshot_date=2024-03-01/10.1-of-1.a.csv": build_csv_content(
            [
                make_csv_record("a1", "NA", "PT1H2M3S"),
                make_csv_record("live", duration="P0D"),
                make_csv_record("a2", ' "x",\r\n'),
            ]
        ),
        "snapshot_date=2024-03-01/2.1-of-1.b.csv": build_csv_content(
            [make_csv_record("replaced")]
        ),
        "snapshot_date=2024-03-01/3.1-of-1.b.csv": HEADER + '\n"unclosed',
        "snapshot_date=2024-03-02/4.1-of-1.c.csv": build_csv_content(
            [make_csv_record("live", duration="P0D")]
        ),
        "old_script_2024-03-03.csv": build_csv_content(
            [make_csv_record("plain", "null")], quoting=csv.QUOTE_ALL
        ),
        "notes.csv": "not a snapshot",
    }
    for name, content in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    (tmp_path / "landing/snapshot_date=2024-03-01/5.1-of-1.d.csv").write_bytes(
        b"\xff\xfe"
    )
    return str(tmp_path / "landing")


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_channel_export_writes_staged_rows_to_one_file_per_handle(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = {
        handle: []
        for (handle,) in query_duckdb_rows(
            data_dir, "SELECT handle FROM landing_videos"
        )
    }
    latest_snapshot_sql = (
        "SELECT row_id, handle, video_id, title, total_seconds FROM staged "
    )
    latest_snapshot_sql += (
        "WHERE snapshot_date = (SELECT max(snapshot_date) FROM landing_videos)"
    )
    for _, handle, *values in sorted(
        query_duckdb_rows(data_dir, sql.with_shared_ctes(latest_snapshot_sql))
    ):
        expected[handle].append(values)

    manifest_df = channel_csv_export(spark, data_dir)
    expected_summaries = [
        (
            handle,
            len(rows),
            sum(row[2] or 0 for row in rows),
            *(rows[i][0] or None if rows else None for i in (0, -1)),
        )
        for handle, rows in expected.items()
    ]
    assert_same_rows(collect_sorted_rows(manifest_df.drop("path")), expected_summaries)
    paths = {
        handle: Path(path.removeprefix("file:"))
        for handle, path in manifest_df.select("handle", "path").collect()
    }
    assert len({str(path).lower() for path in paths.values()}) == len(expected)
    assert set(next(iter(paths.values())).parent.iterdir()) == set(paths.values())
    for handle, path in paths.items():
        header, *records = read_csv_file(path)
        assert header == list(schemas.NARROW_COLUMNS)
        assert [fields[:2] for fields in records] == [
            [row[0], row[1] or ""] for row in expected[handle]
        ]
