"""Versioned releases of a multi-file CSV output, with atomic switchover for readers."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sinks.journal import Journal
from reelhouse.sinks.publication import Publication, PublishedFolder
from reelhouse.sinks.storage import Storage

# A release is pending in either of these two states. WRITTEN means its files are in place.
STARTED, WRITTEN = "started", "written"
IN_FORCE = "in_force"
REPLACED = "replaced"
ROLLED_BACK = "rolled_back"
ABANDONED = "abandoned"


class ReleaseError(RuntimeError):
    """Raised when there is no release to read, finish or roll back to, or its files are corrupt."""


@dataclass(frozen=True)
class Release:
    """Release metadata stored in the journal.

    Attributes:
        replaces: Number of the release that a rollback restores.
        outdated: Number of journal entries in its directory from previous attempts at this release.
    """

    number: int
    state: str
    n_files: int | None = None
    n_rows: int | None = None
    replaces: int | None = None
    outdated: int = 0


class Releases:
    """A single-writer sink with one directory of CSV files per release.

    The latest journal entry identifies the active release, and appending an entry is the only
    change visible to readers, so they see a complete release even after an interruption. All state
    is stored under the target. Once a release is activated, its files are never changed or deleted.
    """

    def __init__(self, spark: SparkSession, target: str):
        storage = Storage(spark, target)
        self._spark = spark
        self.target = storage.absolute(target)
        self._journal = Journal(storage, f"{self.target}/_releases")

    def history(self) -> list[Release]:
        """Return all releases ever started, oldest first."""
        return [
            Release(**fields) for fields in self._journal.last().get("releases", [])
        ]

    def in_force(self) -> Release | None:
        """Return the active release, if any."""
        return self._in_state(IN_FORCE)

    def unfinished(self) -> Release | None:
        """Return the pending release (started, but neither finished nor abandoned), if any."""
        return self._in_state(STARTED, WRITTEN)

    def folder(self, release: Release | None = None) -> PublishedFolder:
        """Return a release's directory of plain CSV files. Defaults to the active release."""
        if (release := release or self.in_force()) is None:
            raise ReleaseError(f"no release is in force at {self.target}")
        return PublishedFolder(
            self._spark, f"{self.target}/release-{release.number:06d}"
        )

    def read(self) -> DataFrame:
        """Read the active release. The result stays pinned to it even if another is published."""
        return self.folder().read()

    def publish(self, df: DataFrame) -> Release:
        """Publish ``df`` as the active release, reusing the pending release's number if any."""
        self.start(df)
        return self.finish()

    def start(self, df: DataFrame) -> Release:
        """Write a release's files. Readers don't see them until the release is finished."""
        pending = self.unfinished()
        release = Release(
            pending.number if pending else len(self.history()) + 1, STARTED
        )
        release = replace(release, outdated=self._n_records(release))
        self._record(release)
        return self._written(release, self.folder(release).publish(df))

    def finish(self, df: DataFrame | None = None) -> Release | None:
        """Activate the pending release, if any, and return the active release.

        Args:
            df: Used only if the release was interrupted before all of its rows were written.
        """
        if (release := self.unfinished()) is None:
            return self.in_force()
        folder = self.folder(release)
        is_prepared = self._n_records(release) > release.outdated
        if not is_prepared and df is None:
            raise ReleaseError(
                f"release {release.number} stopped early; give its rows again"
            )
        if release.state == STARTED:
            publication = folder.finish() if is_prepared else folder.publish(df)
            release = self._written(release, publication)
        active = self.in_force()
        return self._switch(
            replace(release, replaces=active and active.number), active, REPLACED
        )

    def roll_back(self, verify: bool = False) -> Release:
        """Restore the release that the active one replaced, without rewriting any data.

        Args:
            verify: Validate its file checksums as well as file sizes before restoring it.
        """
        active = self.in_force()
        if active is None or active.replaces is None:
            raise ReleaseError(
                f"there is no earlier release to return to at {self.target}"
            )
        return self._switch(
            self.history()[active.replaces - 1], active, ROLLED_BACK, verify
        )

    def abandon(self) -> None:
        """Mark the pending release, if any, as abandoned."""
        if release := self.unfinished():
            self._record(replace(release, state=ABANDONED))

    def expirable_folders(self, n_rollbacks: int = 1) -> list[str]:
        """List directories of releases that aren't active, pending or within ``n_rollbacks``."""
        history, release = self.history(), self.in_force()
        retained = {r.number for r in (release, self.unfinished()) if r}
        for _ in range(n_rollbacks):
            if release and release.replaces:
                release = history[release.replaces - 1]
                retained.add(release.number)
        return [self.folder(r).folder for r in history if r.number not in retained]

    def _in_state(self, *states: str) -> Release | None:
        return next(
            (release for release in self.history() if release.state in states), None
        )

    def _n_records(self, release: Release) -> int:
        entry = self.folder(release).last()
        return entry.number if entry else 0

    def _written(self, release: Release, entry: Publication) -> Release:
        release = replace(
            release, state=WRITTEN, n_files=entry.n_files, n_rows=entry.n_rows
        )
        self._record(release)
        return release

    def _switch(
        self,
        release: Release,
        outgoing: Release | None,
        outgoing_state: str,
        verify: bool = False,
    ) -> Release:
        if bad_file := self.folder(release).damaged_files(verify).first():
            raise ReleaseError(
                f"release {release.number} is damaged at {bad_file.path}"
            )
        release = replace(release, state=IN_FORCE)
        self._record(
            release, *([replace(outgoing, state=outgoing_state)] if outgoing else [])
        )
        return release

    def _record(self, *updates: Release) -> None:
        number = self._journal.last().get("number", 0) + 1
        releases = {
            release.number: asdict(release) for release in (*self.history(), *updates)
        }
        self._journal.add({"number": number, "releases": list(releases.values())})
