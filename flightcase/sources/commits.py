"""Commit log that tracks the data folders of each table.

Each commit is a small manifest file in ``_commits`` listing the folders of every tracked table.
Only the latest commit is read, so multi-table changes are atomic, just like single-table changes.
A log supports only one writer process at a time.
"""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from flightcase.sources import files

# Serialize commits, since jobs in the same process write their tables concurrently.
_write_lock = threading.Lock()


class Version(NamedTuple):
    """A table snapshot: its subfolders and the labels of the writes they contain."""

    folders: list[str]
    labels: list[str]


class CommitLog:
    """Version log for one or more tables. ``on_commit`` is called with the changed table names."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        on_commit: Callable[[list[str]], None] | None = None,
    ):
        self._spark = spark
        self._folder = f"{location}/_commits"
        self._on_commit = on_commit
        self._pending: dict[str, Version] | None = None

    def versions(self) -> dict[str, Version]:
        """Return each table's current version, including this instance's uncommitted changes."""
        return self._latest()[1] | (self._pending or {})

    def record(self, table: str, version: Version) -> None:
        """Commit a new table version immediately, or add it to the open transaction, if any."""
        if self._pending is None:
            self._commit({table: version})
        else:
            self._pending[table] = version

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit all versions recorded in the block, or discard them if it raises."""
        if self._pending is not None:
            yield
            return
        changes = self._pending = {}
        try:
            yield
        finally:
            self._pending = None
        if changes:
            self._commit(changes)

    def _commit(self, changes: dict[str, Version]) -> None:
        with _write_lock:
            commit_number, versions = self._latest()
            manifest = {
                table: version._asdict()
                for table, version in (versions | changes).items()
            }
            path = f"{self._folder}/{commit_number + 1:010d}.json"
            files.write_text(self._spark, path, json.dumps(manifest, indent=1))
        if self._on_commit:
            self._on_commit(list(changes))

    def _latest(self) -> tuple[int, dict[str, Version]]:
        file_name = files.find_last_matching_name(self._spark, self._folder, "*.json")
        if file_name is None:
            return 0, {}
        manifest = json.loads(
            files.read_text(self._spark, f"{self._folder}/{file_name}")
        )
        versions = {table: Version(**entry) for table, entry in manifest.items()}
        return int(file_name.removesuffix(".json")), versions
