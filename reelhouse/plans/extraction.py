"""From channel handles to landed snapshots."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.endpoints import CHANNELS, PAGE_SIZE, PLAYLIST_ITEMS, VIDEOS
from reelhouse.functions.values import integer_divide
from reelhouse.operators import paging
from reelhouse.operators.channels import resolve_handles
from reelhouse.operators.details import get_batch_details, batch_video_ids
from reelhouse.operators.rows import collect_distinct_dates, lookup, newest
from reelhouse.plans.landing import FILE_KEY, land_records
from reelhouse.schemas import LANDING_COLUMNS, SNAPSHOT_KEY
from reelhouse.sinks.scratch import save
from reelhouse.sinks.table import Table
from reelhouse.sources.archive import ResponseSource

log = logging.getLogger(__name__)

TASKS = ("resolve", "list", "details", "land")

# A snapshot of more batches is landed in parts, so that no task writes or reads all of it.
BATCHES_PER_FILE = 2000


class ExtractionFailed(RuntimeError):
    """A run failed in an extraction that was asked to land all runs or none."""


class Extraction:
    """Extracts many runs at once, in four tasks that each save their output for the next.

    * ``resolve`` finds each handle's uploads playlist.
    * ``list`` follows the playlist's pages to its video ids.
    * ``details`` gets the videos in batches of 50.
    * ``land`` writes one CSV snapshot per handle and date, and enters it in the ledger.

    A run that fails in any task lands nothing and doesn't hold up the others. Of several runs
    for a handle and date, the latest that didn't fail is landed.

    Args:
        runs: ``run_id``, ``handle`` and ``run_date`` of each run. Later runs have higher ids.
        source: Answers the requests, live or from an archive.
        work_dir: Keeps the saved outputs of these runs. Given again, the extraction resumes.
        landing_dir: Gets the snapshots. A run's file supersedes those of earlier runs.
    """

    def __init__(
        self,
        runs: DataFrame,
        source: ResponseSource,
        work_dir: str,
        landing_dir: str,
        batches_per_file: int = BATCHES_PER_FILE,
    ):
        self._runs = runs.select("run_id", "handle", "run_date")
        self._source = source
        self._batches_per_file = batches_per_file
        self._saved = {
            task: Table(runs.sparkSession, f"{work_dir}/{task}") for task in TASKS
        }
        self._outcomes = Table(runs.sparkSession, f"{work_dir}/outcomes")
        self.landing_dir = landing_dir

    def run(self, through: str = "land", all_or_nothing: bool = False) -> "Extraction":
        """Start or resume the extraction, and stop once the task ``through`` is saved.

        With ``all_or_nothing``, any failed run raises ``ExtractionFailed`` before landing.
        """
        if self._saved["resolve"].exists():
            self._check_same_runs()
        steps = {
            "resolve": self._resolve,
            "list": self._list,
            "details": self._details,
            "land": lambda: self._land(all_or_nothing),
        }
        for task in TASKS[: TASKS.index(through) + 1]:
            if self._saved[task].exists():
                log.info("task %s is already saved", task)
            else:
                self._saved[task].replace(steps[task]())
        return self

    def outcomes(self) -> DataFrame:
        """Each run with its counts so far and, if it failed, the ``failed_task`` and ``cause``."""
        if self._outcomes.exists():
            return self._outcomes.read()
        runs = self._saved["resolve"].read()
        causes = {"resolve": F.nullif("outcome", F.lit("ok"))}
        n_listed = n_detailed = F.lit(None).cast("bigint")
        if self._saved["list"].exists():
            runs = runs.join(
                _summarise_listings(self._saved["list"].read()), "run_id", "left"
            )
            n_listed = F.col("n_listed")
            causes["list"] = F.when(n_listed.isNull(), "page_unavailable").otherwise(
                F.col("fault")
            )
        if self._saved["details"].exists():
            runs = runs.join(
                _summarise_details(self._saved["details"].read()), "run_id", "left"
            )
            n_detailed = F.coalesce("n_detailed", F.lit(0))
            causes["details"] = F.col("failure")
        failed_task = F.coalesce(
            *(F.when(c.isNotNull(), task) for task, c in causes.items())
        )
        return runs.select(
            *self._runs.columns,
            failed_task.alias("failed_task"),
            F.coalesce(*causes.values()).alias("cause"),
            n_listed.alias("n_listed"),
            n_detailed.alias("n_detailed"),
        )

    def failures(self) -> DataFrame:
        """The runs that land nothing, with the task that failed and why."""
        failed = self.outcomes().where(F.col("failed_task").isNotNull())
        return failed.select(*self._runs.columns, "failed_task", "cause")

    def task_states(self) -> DataFrame:
        """The ``state`` of each ``task`` of each run, and ``n_out``, what a success produced."""
        n_detailed = F.col("n_detailed")
        produced = (F.lit(1).cast("bigint"), F.col("n_listed"), n_detailed, n_detailed)

        def describe(index: int, task: str) -> Column:
            state = (
                F.when(F.col("failed_task") == task, "failed")
                .when(F.col("failed_task").isin(list(TASKS[:index])), "upstream_failed")
                .otherwise("success" if self._saved[task].exists() else "pending")
            )
            n_out = F.when(state == "success", produced[index])
            return F.struct(
                F.lit(task).alias("task"), state.alias("state"), n_out.alias("n_out")
            )

        tasks = F.inline(
            F.array(*(describe(index, task) for index, task in enumerate(TASKS)))
        )
        states = self.outcomes().select("run_id", "handle", tasks)
        return states.select("run_id", "task", "handle", "state", "n_out")

    def snapshots(self) -> DataFrame:
        """The run that supplies each handle and date, with its counts; empty snapshots too."""
        sound = self.outcomes().where(F.col("failed_task").isNull())
        latest = newest(
            sound.withColumnRenamed("run_date", "snapshot_date"), SNAPSHOT_KEY, "run_id"
        )
        return latest.select(*SNAPSHOT_KEY, "run_id", "n_listed", "n_detailed")

    def records(self) -> DataFrame:
        """The records of ``snapshots``, each with its ``pos`` in the playlist."""
        batches = lookup(self._saved["details"].read(), self.snapshots(), ["run_id"])
        records = batches.select(*SNAPSHOT_KEY, "run_id", F.inline("records"))
        return records.select(*SNAPSHOT_KEY, "pos", "run_id", *LANDING_COLUMNS)

    def _check_same_runs(self) -> None:
        """Saved tasks are skipped, so runs that they don't cover would be left out silently."""
        saved = self._saved["resolve"]
        if not self._runs.join(saved.read(), self._runs.columns, "anti").isEmpty():
            raise ValueError(
                f"{saved.root} was saved for other runs; choose a new work folder"
            )

    def _resolve(self) -> DataFrame:
        return resolve_handles(self._runs, self._source.calls(CHANNELS, self._runs))

    def _list(self) -> DataFrame:
        playlists = (
            self._saved["resolve"]
            .read()
            .where("outcome = 'ok'")
            .select(*paging.LISTING_KEY)
        )
        pages = paging.get_valid_pages(self._source.calls(PLAYLIST_ITEMS, playlists))
        return paging.traverse_pages(lookup(pages, playlists, paging.LISTING_KEY))

    def _details(self) -> DataFrame:
        entries = paging.explode_listing_entries(
            paging.filter_complete_listings(self._saved["list"].read())
        )
        batches = batch_video_ids(entries, ["run_id"])
        return get_batch_details(batches, self._source.calls(VIDEOS, batches))

    def _land(self, all_or_nothing: bool) -> DataFrame:
        if not self._outcomes.exists():
            self._outcomes.replace(self.outcomes())
        self._report_failures(all_or_nothing)

        def part_of(batch_no: Column) -> Column:
            return integer_divide(batch_no, self._batches_per_file) + 1

        n_parts = part_of(
            integer_divide(F.greatest(F.col("n_listed") - 1, F.lit(0)), PAGE_SIZE)
        )
        landings = self.snapshots().withColumns(
            {"file_id": F.col("run_id"), "n_parts": n_parts}
        )
        snapshots = save(landings.select(*SNAPSHOT_KEY, "run_id", "file_id", "n_parts"))
        files = snapshots.withColumn("part", F.explode(F.sequence(F.lit(1), "n_parts")))
        records = (
            lookup(self._saved["details"].read(), snapshots, ["run_id"])
            .withColumn("part", part_of(F.col("batch_no")))
            .select(*FILE_KEY, F.inline("records"))
            .withColumnRenamed("pos", "position")
        )
        return land_records(
            files, records, self.landing_dir, collect_distinct_dates(snapshots)
        )

    def _report_failures(self, abort: bool) -> None:
        causes = sorted(
            self.failures().groupBy("failed_task", "cause").count().collect()
        )
        summary = ", ".join(f"{n} in {task} ({cause})" for task, cause, n in causes)
        if causes and abort:
            raise ExtractionFailed(
                f"nothing was landed, because runs failed: {summary}"
            )
        if causes:
            log.warning(
                "failed runs land nothing: %s; see %s", summary, self._outcomes.root
            )


def _summarise_listings(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("page_no") == 0).select("run_id", "n_listed", "fault")


def _summarise_details(batches: DataFrame) -> DataFrame:
    failed_batch_no = F.when(F.col("failure").isNotNull(), F.col("batch_no"))
    return batches.groupBy("run_id").agg(
        F.min_by("failure", failed_batch_no).alias("failure"),
        F.sum(F.size("records.pos")).alias("n_detailed"),
    )
