"""A versioned commit log that lets writers on any machine agree on a folder's contents."""

import json
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession

from pollcrew.errors import ConcurrentWriteError
from pollcrew.sources import storage


class CommitLog:
    """A log of small, immutable JSON entries, written atomically and versioned consecutively from 1.

    The latest version is found by exponential and binary search, so the folder is never listed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0

    def last(self) -> int:
        """Return the latest version, or 0 if the log is empty."""
        version, step = self._known, 1
        while self._has(version + step):
            version, step = version + step, 2 * step
        self._known = version + bisect_left(
            range(version + 1, version + step), True, key=lambda n: not self._has(n)
        )
        return self._known

    def read(self, version: int) -> dict:
        """Read the entry for the given version."""
        return json.loads(storage.read_small_file(self._spark, self._path(version)))

    def backwards(self, last_version: int) -> Iterator[dict]:
        """Lazily read the entries from `last_version` down to 1."""
        return map(self.read, range(last_version, 0, -1))

    def claim(self, version: int, entry: dict) -> bool:
        """Try to commit the version after the last one the writer saw. Return False if another writer already did."""
        return storage.create_if_absent(
            self._spark,
            self._path(version),
            json.dumps(entry, separators=(",", ":")).encode(),
        )

    def append(self, version: int, entry: dict) -> None:
        """Like `claim`, but for a single writer: raise `ConcurrentWriteError` on a conflict."""
        if not self.claim(version, entry):
            raise ConcurrentWriteError(f"another job is writing to {self._folder}")

    def _has(self, version: int) -> bool:
        return storage.exists(self._spark, self._path(version))

    def _path(self, version: int) -> str:
        # The leading underscores hide the log from readers of the tables in the same folder.
        return f"{self._folder}/_commits/_{version:012d}.json"
