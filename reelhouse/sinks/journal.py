"""An append-only commit log of small numbered entries. The latest holds the current state."""

import json

from reelhouse.sinks.storage import Storage


class Journal:
    """A single-writer log of atomically written JSON entries."""

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self._folder = folder
        self._known = {}

    def last(self) -> dict:
        """Return the entry with the highest ``number``, or an empty dict if there is none."""
        if not self._known or self._storage.exists(
            self._path(self._known["number"] + 1)
        ):
            names = self._storage.names(self._folder)
            numbers = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            text = (
                self._storage.read_text(self._path(max(numbers))) if numbers else "{}"
            )
            self._known = json.loads(text)
        return self._known

    def add(self, entry: dict) -> None:
        """Append an entry, raising ``FileExistsError`` if another writer used its ``number``."""
        if not self._storage.claim(self._path(entry["number"]), json.dumps(entry)):
            raise FileExistsError(
                f"another writer changed {self._folder} during this write"
            )
        self._known = entry

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"
