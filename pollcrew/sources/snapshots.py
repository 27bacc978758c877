"""Store results as immutable snapshots, versioned by run stamp."""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.errors import MissingInputError, StampReusedError
from pollcrew.relational.grouping import union_all
from pollcrew.relational.tally import RowCounter
from pollcrew.session import new_scratch_path
from pollcrew.sources import storage
from pollcrew.sources.commits import CommitLog
from pollcrew.sources.layouts import Layout, read_table

_SUCCESS_MARKER = "_SUCCESS"
_WITHDRAWN_MARKER = "_WITHDRAWN"
_CLAIMS_DIR = "_claims"
_RETRY_SUFFIX = ".retry"


class _Commit(NamedTuple):
    """A run stamp and its snapshot's subdirectory. `subfolder` is None for a tombstone (a withdrawn result)."""

    stamp: str
    subfolder: str | None


class Snapshots:
    """Versioned snapshots of one result, each in a subdirectory named after its run stamp.

    A writer reserves a subdirectory, writes to it, and then records it in the commit log. Only committed
    snapshots are visible, so an interrupted job leaves the current version unchanged, and exactly one of
    several concurrent writers with the same stamp commits. The latest stamp is current and older ones are
    kept as history. Each log entry also records the latest commit so far, so finding it takes a single read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._log = CommitLog(spark, folder)

    def paths(self) -> dict[str, str]:
        """Return snapshot paths keyed by stamp, oldest first."""
        commits = (
            _Commit(*entry["commit"]) for entry in self._log.backwards(self._last())
        )
        return dict(
            sorted(
                (commit.stamp, self._path(commit))
                for commit in commits
                if commit.subfolder
            )
        )

    def publish(
        self,
        stamp: str,
        write: Callable[[str], None],
        read: Callable[[str], DataFrame] | None = None,
    ) -> str:
        """Write and commit a snapshot unless the stamp is already committed, and return the stamp's path.

        If `read` is given, verify that an existing snapshot has the same rows that `write` produces.
        """
        written_path = None
        if (
            commit := self._newest(self._last(), stamp)
        ) is None or commit.stamp != stamp:
            pending_commit = _Commit(stamp, self._claim_subfolder(stamp))
            write(written_path := self._path(pending_commit))
            storage.touch(self.spark, f"{written_path}/{_SUCCESS_MARKER}")
            commit = self._commit(pending_commit)
        if (path := self._path(commit)) is None:
            raise _stamp_reused_error(f"{self.folder}/{stamp}")
        if read is not None and path != written_path:
            if written_path is None:
                write(written_path := new_scratch_path(self.spark, "replay"))
            if _compute_checksum(read(written_path)) != _compute_checksum(read(path)):
                raise _stamp_reused_error(path)
        return path

    def withdraw(self, stamp: str) -> None:
        """Commit a tombstone, if needed, so that no older snapshot remains current as of this stamp."""
        if self.newest_path(stamp) is not None and (
            path := self._path(self._commit(_Commit(stamp, None)))
        ):
            raise _stamp_reused_error(path)

    def publish_table(
        self,
        stamp: str,
        df: DataFrame,
        layout: Layout = Layout(),
        tally: RowCounter | None = None,
    ) -> DataFrame:
        """Publish `df` as Parquet and return the stored snapshot. If given, `tally` counts rows during the write."""
        output_df = layout.arranged(df)
        output_df = output_df if tally is None else tally.counting(output_df)

        def read(path: str) -> DataFrame:
            return layout.read(self.spark, path, df.schema)

        return read(
            self.publish(stamp, lambda path: layout.write(output_df, path), read)
        )

    def newest_stamp(self) -> str | None:
        """Return the latest committed stamp, or None if there is none."""
        return (commit := self._newest(self._last())) and commit.stamp

    def newest_path(self, as_of: str | None = None) -> str | None:
        """Return the current snapshot's path, optionally as of a given stamp, or None if there is none."""
        return (commit := self._newest(self._last(), as_of)) and self._path(commit)

    def newest_table(self, as_of: str | None = None) -> DataFrame | None:
        """Read the table at `newest_path`, or return None if there is none."""
        path = self.newest_path(as_of)
        return None if path is None else read_table(self.spark, path)

    def history(self) -> DataFrame:
        """Return the union of all snapshots, with `run_stamp` and `is_current` columns added."""
        paths = self.paths()
        if not paths:
            raise MissingInputError(f"{self.folder} holds no complete snapshot")
        return union_all(
            read_table(self.spark, path).select(
                F.lit(stamp).alias("run_stamp"),
                "*",
                F.lit(stamp == max(paths)).alias("is_current"),
            )
            for stamp, path in paths.items()
        )

    def _path(self, commit: _Commit) -> str | None:
        return commit.subfolder and f"{self.folder}/{commit.subfolder}"

    def _claim_subfolder(self, stamp: str) -> str:
        """Atomically reserve a subdirectory name that no failed or concurrent writer has used."""
        for attempt in count():
            name = stamp + (f"{_RETRY_SUFFIX}{attempt}" if attempt else "")
            is_available = not storage.exists(self.spark, f"{self.folder}/{name}")
            if is_available and storage.create_if_absent(
                self.spark, f"{self.folder}/{_CLAIMS_DIR}/_{name}"
            ):
                return name

    def _commit(self, pending_commit: _Commit) -> _Commit:
        """Append the commit to the log unless its stamp is already there, and return the stamp's logged commit."""
        while True:
            log_version = self._log.last()
            if (
                existing := self._newest(log_version, pending_commit.stamp)
            ) and existing.stamp == pending_commit.stamp:
                return existing
            latest = max(
                pending_commit,
                self._newest(log_version) or pending_commit,
                key=lambda commit: commit.stamp,
            )
            if self._log.claim(
                log_version + 1, {"commit": pending_commit, "newest": latest}
            ):
                return pending_commit

    def _newest(self, log_version: int, as_of: str | None = None) -> _Commit | None:
        """Return the latest commit at or before `as_of`, scanning the log backwards only while later stamps remain."""
        candidates = []
        for entry in self._log.backwards(log_version):
            commit, latest = _Commit(*entry["commit"]), _Commit(*entry["newest"])
            if as_of is None or latest.stamp <= as_of:
                candidates.append(latest)
                break
            if commit.stamp <= as_of:
                candidates.append(commit)
        return max(candidates, key=lambda commit: commit.stamp, default=None)

    def _last(self) -> int:
        """Return the latest log version, first backfilling any snapshots that predate the commit log."""
        claims_dir = f"{self.folder}/{_CLAIMS_DIR}"
        if not storage.exists(self.spark, claims_dir):
            names = storage.subfolders_holding(self.spark, self.folder, _SUCCESS_MARKER)
            if names and not storage.exists(self.spark, claims_dir):
                for name in sorted(names):
                    is_withdrawn = storage.exists(
                        self.spark, f"{self.folder}/{name}/{_WITHDRAWN_MARKER}"
                    )
                    self._commit(
                        _Commit(
                            name.partition(_RETRY_SUFFIX)[0],
                            None if is_withdrawn else name,
                        )
                    )
                storage.create_if_absent(self.spark, f"{claims_dir}/_{max(names)}")
        return self._log.last()


def _compute_checksum(df: DataFrame):
    """Compute an order-independent checksum by summing the hashes of all rows."""
    return df.agg(
        F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    ).first()[0]


def _stamp_reused_error(path: str) -> StampReusedError:
    return StampReusedError(
        f"{path} holds the result of other inputs or options; start a run with a new stamp"
    )
