"""Collect, land, stage and analyse video catalogs."""

import argparse
import datetime as dt
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.endpoints import DEFAULT_BASE_URL
from reelhouse.operators.staging import to_narrow_schema
from reelhouse.plans import exports, landing, staging
from reelhouse.plans.archive import compact_archive
from reelhouse.plans.batches import merge_backlog
from reelhouse.plans.catalog import VideoCatalog
from reelhouse.plans.extraction import TASKS, Extraction
from reelhouse.plans.history import VideoHistory
from reelhouse.plans.intake import FileIngestion
from reelhouse.plans.retention import SnapshotHistory
from reelhouse.plans.snapshot_store import SnapshotStore
from reelhouse.plans.warehouse import Warehouse
from reelhouse.queries.directory import discover_queries
from reelhouse.reports.schedule import build_refresh_schedule
from reelhouse.sinks.csv_files import write_single_csv
from reelhouse.sinks.ledger import LandingLedger
from reelhouse.sinks.publication import PublishedFolder
from reelhouse.sinks.releases import Releases
from reelhouse.sinks.scratch import save
from reelhouse.sinks.storage import Storage
from reelhouse.sources.archive import ArchivedResponseSource
from reelhouse.sources.landing import find_landing_files
from reelhouse.sources.live import LiveResponseSource
from reelhouse.sources.tables import read_call_logs, read_table, stream_table
from reelhouse.streaming.errors import ErrorWindows
from reelhouse.streaming.files import StageLandingFiles
from reelhouse.streaming.matching import ListingDetailMatch
from reelhouse.streaming.milestones import ViewMilestones
from reelhouse.streaming.replies import FlattenReplies, LatestVideoStats

Arguments = argparse.Namespace

UPSERT_TABLES = {"catalog": VideoCatalog, "history": VideoHistory}

RELEASE_ACTIONS = ("publish", "start", "finish", "abandon", "roll-back", "list")

STREAMS = {
    "stage-files": StageLandingFiles,
    "flatten-replies": FlattenReplies,
    "latest-stats": LatestVideoStats,
    "error-windows": ErrorWindows,
    "milestones": ViewMilestones,
    "match-details": ListingDetailMatch,
}


def fetch(spark: SparkSession, args: Arguments) -> None:
    """Fetch channels from the live API and land today's snapshots."""
    handles = enumerate(
        dict.fromkeys(args.handles), _get_or_create_first_run_id(spark, args.work)
    )
    runs = spark.createDataFrame(
        [(run_id, handle, args.date) for run_id, handle in handles],
        "run_id bigint, handle string, run_date date",
    )
    source = LiveResponseSource(
        spark, args.archive, base_url=args.api, concurrency=args.concurrency
    )
    _run_extraction(Extraction(runs, source, args.work, args.landing), args)


def replay(spark: SparkSession, args: Arguments) -> None:
    """Land the snapshots of all runs from their archived calls."""
    runs = read_table(spark, args.data, "extract_runs")
    source = ArchivedResponseSource(read_call_logs(spark, args.data), runs)
    _run_extraction(Extraction(runs, source, args.work, args.landing), args)


def land_files(spark: SparkSession, args: Arguments) -> None:
    """Land the sound files of the packed table in a folder, and enter them in its ledger."""
    rejected = landing.land_files(
        read_table(spark, args.data, "landing_files"), args.landing
    )
    _show_if_not_empty(rejected.drop("content"))


def land_days(spark: SparkSession, args: Arguments) -> None:
    """Land the history's rows as CSV snapshots, each date in the place of its earlier landing."""
    landing.land_days(_read_landing_videos(spark, args), args.landing, args.dates)


def clear_date(spark: SparkSession, args: Arguments) -> None:
    """Withdraw a bad day, so that staging falls back to each channel's snapshot before it."""
    landing.clear_date(spark, args.landing, args.date)


def ledger(spark: SparkSession, args: Arguments) -> None:
    """Sum up or audit a landing folder's ledger, enter the files it lacks, or finish a landing."""
    if args.action == "finish":
        LandingLedger(spark, args.landing).finish()
    elif args.action == "adopt":
        landing.adopt_files(spark, args.landing, args.dates)
    elif args.action == "audit":
        _show_if_not_empty(
            landing.audit_ledger(spark, args.landing, args.dates, args.verify)
        )
    else:
        snapshots = LandingLedger(spark, args.landing).snapshots(args.dates)
        days = snapshots.groupBy("snapshot_date", "state").agg(
            F.count("*").alias("n_snapshots"), F.sum("n_records").alias("n_records")
        )
        _show_if_not_empty(days.orderBy(F.desc("snapshot_date"), "state"))


def repair_files(spark: SparkSession, args: Arguments) -> None:
    """Verify a landing folder, and write its damaged files again from the packed table."""
    files = read_table(spark, args.data, "landing_files")
    _show_if_not_empty(
        landing.repair_files(files, args.landing, args.dates).orderBy("repaired")
    )


def sweep(spark: SparkSession, args: Arguments) -> None:
    """Load the new files of a drop folder, each content once, and register all of them."""
    _show_if_not_empty(
        FileIngestion(spark, args.target)
        .sweep(args.drop)
        .groupBy("outcome", "cause")
        .count()
    )


def stage_wide(spark: SparkSession, args: Arguments) -> None:
    """Stage one date's files as a single CSV file of eleven columns."""
    _show_rejected(staging.stage_wide(spark, args.date, args.landing, args.target))


def stage_narrow(spark: SparkSession, args: Arguments) -> None:
    """Stage each channel's latest file as a folder of CSV files with eight columns."""
    _show_rejected(staging.stage_narrow(spark, args.landing, args.target, args.date))


def stage_current(spark: SparkSession, args: Arguments) -> None:
    """Stage each channel's current snapshot into a table that has its handle and date."""
    _show_rejected(staging.stage_current(spark, args.landing, args.target, args.date))


def stage_files(spark: SparkSession, args: Arguments) -> None:
    """Stage the named CSV files as a folder of eight columns, finding the columns by name."""
    _show_rejected(staging.stage_named_files(spark, args.files, args.target))


def finish_publication(spark: SparkSession, args: Arguments) -> None:
    """Complete a stopped publication of staged CSV files, and show what can be expired."""
    folder = PublishedFolder(spark, args.target)
    folder.finish()
    _show_if_not_empty(folder.leftovers())


def verify_publication(spark: SparkSession, args: Arguments) -> None:
    """Hold published CSV files against their recorded checksums, and fail if any is damaged."""
    damaged = save(PublishedFolder(spark, args.target).damaged_files(verify=True))
    if n_damaged := damaged.count():
        damaged.show(truncate=False)
        raise SystemExit(f"damaged files in {args.target}: {n_damaged}")


def release(spark: SparkSession, args: Arguments) -> None:
    """Publish staged rows as a release, finish or abandon a stopped one, or roll one back."""
    releases = Releases(spark, args.target)
    rows = None
    if args.data:
        wanted = F.col("snapshot_date").isin(args.dates) if args.dates else F.lit(True)
        rows = to_narrow_schema(_read_landing_videos(spark, args).where(wanted))
    elif args.action in ("publish", "start"):
        raise SystemExit(f"release {args.action} needs --data")
    if args.action in ("publish", "start", "finish"):
        getattr(releases, args.action)(rows)
    elif args.action == "roll-back":
        releases.roll_back(args.verify)
    elif args.action == "abandon":
        releases.abandon()
    print(*releases.history(), sep="\n")


def schedule(spark: SparkSession, args: Arguments) -> None:
    """Export the days on which each channel is extracted again within a daily quota of calls."""
    write_single_csv(
        build_refresh_schedule(_read_landing_videos(spark, args), args.quota),
        args.target,
        ["place"],
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Stage a range of the landed history by date, skipping the dates already done."""
    staging.backfill(
        _read_landing_videos(spark, args), args.target, args.start, args.end
    )


def load_typed(spark: SparkSession, args: Arguments) -> None:
    """Load the landed history as typed rows, with a quarantine for unreadable values."""
    staging.load_typed(_read_landing_videos(spark, args), args.target)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the landed rows that the catalog or the history of versions doesn't have yet."""
    merge_backlog(
        UPSERT_TABLES[args.table](spark, args.target),
        _read_landing_videos(spark, args),
        args.batches,
    )


def load_files(spark: SparkSession, args: Arguments) -> None:
    """Load the landed files that the snapshot store lacks, each replacing its snapshot."""
    files, strays = find_landing_files(spark, args.landing, args.dates)
    SnapshotStore(spark, args.target).load_backlog(files, args.batches)
    _show_if_not_empty(strays)


def load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load the new landed rows and the replies' categories into the reporting star."""
    calls = read_table(spark, args.data, "video_responses")
    Warehouse(spark, args.target).load(
        _read_landing_videos(spark, args), calls, args.batches
    )


def store_history(spark: SparkSession, args: Arguments) -> None:
    """Store the landed rows in a history by date, each date in the place of what it had."""
    SnapshotHistory(spark, args.target).store(_read_landing_videos(spark, args))


def thin_history(spark: SparkSession, args: Arguments) -> None:
    """Thin a history's old snapshots to weekly ones, and print the folders that can be expired."""
    for folder in SnapshotHistory(spark, args.target).thin(args.keep_days):
        print(folder)


def export_catalog(spark: SparkSession, args: Arguments) -> None:
    """Export the current catalog as one ordered CSV file."""
    exports.export_catalog(
        _read_landing_videos(spark, args), args.target, header=not args.no_header
    )


def export_channels(spark: SparkSession, args: Arguments) -> None:
    """Export the latest day as one staged CSV file per channel."""
    exports.export_channels(_read_landing_videos(spark, args), args.target)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the call logs as an archive with one call per request."""
    compact_archive(read_call_logs(spark, args.data), args.target)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[args.job](spark, args.target)
    inputs = (stream_table(spark, f"{args.inbox}/{name}", name) for name in job.inputs)
    job.start(*inputs, every=args.every).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and show the start of its result or write all of it as Parquet."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The cluster and its settings come from ``spark-submit`` or the defaults."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelhouse").setLevel(logging.INFO)
    args.command(SparkSession.builder.appName("reelhouse").getOrCreate(), args)


def _get_or_create_first_run_id(spark: SparkSession, work_dir: str) -> int:
    """An id from the clock, so above all earlier ones, and kept for resuming in the same folder."""
    storage = Storage(spark, work_dir)
    path = f"{work_dir}/first_run_id"
    if not storage.exists(path):
        storage.write_text(path, str(time.time_ns() // 1000))
    return int(storage.read_text(path))


def _read_landing_videos(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, args.data, "landing_videos")


def _run_extraction(extraction: Extraction, args: Arguments) -> None:
    extraction.run(args.through, args.all_or_nothing).failures().show(truncate=False)
    if args.staged and args.through == TASKS[-1]:
        _show_rejected(staging.extract_and_stage(extraction, args.staged))


def _show_rejected(staged: staging.Staged) -> None:
    _show_if_not_empty(staged.rejected.drop("content"))


def _show_if_not_empty(rows: DataFrame) -> None:
    if not rows.isEmpty():
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)
    folders = {
        "data": "folder of the input tables",
        "landing": "folder of the landed CSV files",
        "target": "where the result goes",
        "work": "folder for this extraction's saved tasks; give it again to resume",
        "archive": "folder in which every reply is archived",
        "inbox": "folder in which files arrive, in one subfolder per input table",
        "drop": "folder in which CSV files of any name are delivered",
    }

    def add(function: Callable, *required: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(function)
        name = function.__name__.replace("_", "-")
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(command=function)
        for option in required:
            command.add_argument(f"--{option}", required=True, help=folders[option])
        return command

    date = dt.date.fromisoformat
    today = dt.date.today()
    live = add(fetch, "archive", "work", "landing")
    live.add_argument("handles", nargs="+")
    live.add_argument(
        "--date", type=date, default=today, help="snapshot date (default: today)"
    )
    live.add_argument("--api", default=DEFAULT_BASE_URL, help="base address of the API")
    live.add_argument("--concurrency", type=int, default=8, help="most calls in flight")
    for command in (live, add(replay, "data", "work", "landing")):
        command.add_argument(
            "--through", choices=TASKS, default=TASKS[-1], help="last task to do"
        )
        command.add_argument(
            "--all-or-nothing", action="store_true", help="abort if any run fails"
        )
        command.add_argument(
            "--staged", help="also stage the landed dates into this table"
        )

    add(stage_wide, "landing", "target").add_argument(
        "--date", type=date, default=today
    )
    for stage in (stage_narrow, stage_current):
        add(stage, "landing", "target").add_argument("--date", type=date)
    add(land_files, "data", "landing")
    add(clear_date, "landing").add_argument("--date", type=date, required=True)
    keeping = add(ledger, "landing")
    releasing = add(release, "target")
    keeping.add_argument("action", choices=("show", "audit", "adopt", "finish"))
    releasing.add_argument("action", choices=RELEASE_ACTIONS)
    releasing.add_argument("--data", help=folders["data"])
    keeping.add_argument(
        "--verify", action="store_true", help="audit the checksums too"
    )
    releasing.add_argument(
        "--verify", action="store_true", help="check checksums to roll back"
    )
    repairing = add(repair_files, "data", "landing")
    add(sweep, "drop", "target")
    add(finish_publication, "target")
    add(verify_publication, "target")
    add(schedule, "data", "target").add_argument("--quota", type=int, required=True)
    add(stage_files, "target").add_argument("files", nargs="+")
    history = add(backfill, "data", "target")
    history.add_argument("--start", type=date, default=dt.date.min)
    history.add_argument("--end", type=date, default=dt.date.max)
    add(load_typed, "data", "target")
    merging = add(merge, "data", "target")
    loading = add(load_files, "landing", "target")
    merging.add_argument("table", choices=UPSERT_TABLES)
    for command in (
        loading,
        keeping,
        releasing,
        repairing,
        add(land_days, "data", "landing"),
    ):
        command.add_argument("--dates", type=date, nargs="+", help="default: all")
    for command in (merging, loading, add(load_warehouse, "data", "target")):
        command.add_argument(
            "--batches", type=int, default=1, help="commits for the backlog"
        )
    add(store_history, "data", "target")
    add(thin_history, "target").add_argument("--keep-days", type=int, default=10)
    add(export_catalog, "data", "target").add_argument(
        "--no-header", action="store_true"
    )
    add(export_channels, "data", "target")
    add(compact, "data", "target")

    streaming = add(stream, "inbox", "target")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--every", help='such as "1 minute" (default: stop after the backlog)'
    )
    named = add(query, "data")
    named.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    named.add_argument("--output", help="new folder for the result")
    return parser
