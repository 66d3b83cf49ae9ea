"""Tests for the CLI commands, run in the shared test SparkSession."""

import shutil

import pytest

from reelhouse import cli
from reelhouse.plans.catalog import VideoCatalog
from reelhouse.plans.snapshot_store import SnapshotStore
from reelhouse.queries import sql
from reelhouse.sinks.publication import PublishedFolder
from reelhouse.sinks.releases import Releases
from reelhouse.sinks.table import Table
from reelhouse.sources import live
from reelhouse.sources.tables import table_path
from reelhouse.streaming.milestones import ViewMilestones
from tests.comparing import assert_matches_sql, collect_sorted_rows, query_duckdb_rows
from tests.tables import build_csv_content, offset_date, read_csv_file, make_csv_record


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split())


def test_replay_then_stage(spark, run, awkward_dir, tmp_path):
    dir_args = f"--work {tmp_path}/work --landing {tmp_path}/landing"
    run(f"replay --data {awkward_dir} {dir_args} --through resolve")
    assert not (tmp_path / "landing").exists()
    run(f"replay --data {awkward_dir} {dir_args} --staged {tmp_path}/staged")
    staged = Table(spark, f"{tmp_path}/staged").read().toArrow()
    assert_matches_sql(staged, awkward_dir, sql.get_query_sql("extract_and_stage_job"))

    run(
        f"stage-wide --date {offset_date(0)} --landing {tmp_path}/landing --target {tmp_path}/wide.csv"
    )
    assert len(read_csv_file(tmp_path / "wide.csv")) - 1 == staged[
        "snapshot_date"
    ].to_pylist().count(offset_date(0))


def test_fetch_resumes_without_repeating_requests(run, tmp_path, monkeypatch, capsys):
    def unknown_channel_transport(url):
        with open(tmp_path / "journal", "a") as request_log:
            request_log.write(url + "\n")
        return 200, "{}"

    monkeypatch.setattr(live, "HttpTransport", lambda: unknown_channel_transport)
    dir_args = f"--archive {tmp_path}/calls --work {tmp_path}/work --landing {tmp_path}/landing"
    for _ in range(2):
        run(
            f"fetch @a @a --date {offset_date(0)} --api https://other.example/ {dir_args} --through resolve"
        )
    requested_urls = (tmp_path / "journal").read_text().splitlines()
    assert requested_urls == [
        "https://other.example/channels?part=contentDetails&forHandle=%40a"
    ]
    assert "not_found" in capsys.readouterr().out
    with pytest.raises(ValueError, match="other runs"):
        run(f"fetch @a --date {offset_date(1)} {dir_args}")


@pytest.mark.parametrize(
    "command, pattern",
    [
        ("stage-narrow --landing {data}/landing_files.parquet", "staged-part-*.csv"),
        ("load-warehouse --data {data}", "facts/commit=*/snapshot_date=*/*.parquet"),
        ("load-typed --data {data}", "commit=*/quarantined=true/*.parquet"),
        ("export-channels --data {data}", "channel-news-*.csv"),
        ("compact --data {data}", "commit=*/endpoint=videos/fetch_date=*/*.parquet"),
    ],
)
def test_commands_write_to_target_directory(
    run, awkward_dir, tmp_path, command, pattern
):
    run(f"{command.format(data=awkward_dir)} --target {tmp_path}")
    assert list(tmp_path.glob(pattern))


def test_backfill_date_range(spark, run, awkward_dir, tmp_path):
    run(
        f"backfill --data {awkward_dir} --target {tmp_path} --start {offset_date(1)} --end {offset_date(2)}"
    )
    assert Table(spark, str(tmp_path)).dates() == {offset_date(1), offset_date(2)}


def test_merge(spark, run, awkward_dir, tmp_path):
    run(f"merge catalog --data {awkward_dir} --target {tmp_path} --batches 2")
    catalog = VideoCatalog(spark, str(tmp_path)).read().toArrow()
    assert_matches_sql(catalog, awkward_dir, sql.get_query_sql("catalog_upsert_job"))


def test_load_files_from_directory(spark, run, tmp_path):
    (tmp_path / "landing").mkdir()
    for index, day_offset in enumerate([0, 1, 1]):
        content = build_csv_content([make_csv_record(f"v{index}")])
        (tmp_path / "landing" / f"news_{offset_date(day_offset)}.csv").write_text(
            content
        )
        run(f"load-files --landing {tmp_path}/landing --target {tmp_path}")
    stored_df = (
        SnapshotStore(spark, str(tmp_path))
        .read()
        .select("handle", "snapshot_date", "video_id")
    )
    assert collect_sorted_rows(stored_df) == [
        ("news", offset_date(0), "v0"),
        ("news", offset_date(1), "v2"),
    ]


def test_stage_files_accepts_explicit_path(run, tmp_path):
    (tmp_path / "download").write_text(build_csv_content([make_csv_record("v")]))
    run(f"stage-files {tmp_path}/download --target {tmp_path}/staged")
    assert read_csv_file(tmp_path / "staged" / "staged-part-000000.csv")[1][0] == "v"


def test_store_and_thin_history(run, awkward_dir, tmp_path, capsys, restart):
    run(f"store-history --data {awkward_dir} --target {tmp_path}")
    restart()
    run(f"thin-history --target {tmp_path} --keep-days 1")
    assert "/snapshot_date=" in capsys.readouterr().out


def test_land_clear_and_stage(spark, run, awkward_dir, tmp_path, capsys):
    landing_arg = f"--landing {tmp_path}/landing"
    run(
        f"land-days --data {awkward_dir} {landing_arg} --dates {offset_date(0)} {offset_date(1)}"
    )
    run(f"clear-date {landing_arg} --date {offset_date(1)}")
    run(f"ledger audit {landing_arg}")
    assert capsys.readouterr().out == ""
    run(f"ledger show {landing_arg}")
    assert "cleared" in capsys.readouterr().out
    run(f"stage-current {landing_arg} --target {tmp_path}/staged")
    dates_df = (
        Table(spark, f"{tmp_path}/staged").read().select("snapshot_date").distinct()
    )
    assert collect_sorted_rows(dates_df) == [(offset_date(0),)]


def test_release_finish_and_roll_back(spark, run, awkward_dir, tmp_path):
    source_args = f"--data {awkward_dir} --dates"
    for action in (
        f"publish {source_args} {offset_date(0)}",
        f"start {source_args} {offset_date(1)}",
        "finish",
        "roll-back",
    ):
        run(f"release {action} --target {tmp_path}")
    history = Releases(spark, str(tmp_path)).history()
    assert [release.state for release in history] == ["in_force", "rolled_back"]


def test_finish_publication(spark, run, tmp_path):
    PublishedFolder(spark, str(tmp_path)).prepare(spark.range(0, 1, 1, 1))
    run(f"finish-publication --target {tmp_path}")
    assert read_csv_file(tmp_path / "staged-part-000000.csv") == [["id"], ["0"]]


def test_sweep(run, tmp_path, capsys):
    (tmp_path / "_download").write_text(build_csv_content([make_csv_record("v")]))
    run(f"sweep --drop {tmp_path} --target {tmp_path}/intake")
    assert "loaded" in capsys.readouterr().out


def test_schedule(run, awkward_dir, tmp_path):
    run(f"schedule --data {awkward_dir} --quota 2 --target {tmp_path}/plan.csv")
    header, first_row, *_ = read_csv_file(tmp_path / "plan.csv")
    assert header[-3:] == ["place", "first_day", "last_day"] and first_row[-3:] == [
        "1",
        "1",
        "2",
    ]


def test_export_without_header(run, awkward_dir, tmp_path):
    run(
        f"export-catalog --data {awkward_dir} --target {tmp_path}/catalog.csv --no-header"
    )
    video_ids = sorted(
        v
        for (v,) in query_duckdb_rows(
            awkward_dir, "SELECT DISTINCT video_id FROM landing_videos"
        )
    )
    assert [
        fields[0] for fields in read_csv_file(tmp_path / "catalog.csv")
    ] == video_ids


def test_stream(spark, run, awkward_dir, tmp_path):
    (tmp_path / "landing_videos").mkdir()
    shutil.copy(table_path(awkward_dir, "landing_videos"), tmp_path / "landing_videos")
    run(f"stream milestones --inbox {tmp_path} --target {tmp_path}/job")
    milestones = ViewMilestones(spark, f"{tmp_path}/job").read().toArrow()
    assert_matches_sql(
        milestones, awkward_dir, sql.get_query_sql("stream_view_milestones")
    )


def test_query(spark, run, awkward_dir, tmp_path):
    run(f"query duration_audit --data {awkward_dir} --output {tmp_path}/audit")
    result = spark.read.parquet(f"{tmp_path}/audit").toArrow()
    assert_matches_sql(result, awkward_dir, sql.get_query_sql("duration_audit"))
