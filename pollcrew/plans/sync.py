"""Incrementally sync a sign-up table with a drop folder as exports are added, replaced and removed."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.model import SIGNUP_FIELDS
from pollcrew.relational.grouping import union_all
from pollcrew.relational.lookup import lookup_join
from pollcrew.sources import exports, sheets
from pollcrew.sources.commits import CommitLog
from pollcrew.sources.folder_changes import (
    ADDED,
    REMOVED,
    REPLACED,
    ChangeBatch,
    FolderChangeTracker,
)
from pollcrew.sources.upserts import BATCH, UpsertTable

log = logging.getLogger(__name__)

# Rows are keyed by their file's `name` in the folder. Each file version also has a marker row with
# `marks_version` set. A removed file has only this row, which acts as a tombstone.
_MIRROR_SCHEMA = (
    f"name string, {exports.SHEET_ROW_SCHEMA}, loaded_in_run int, marks_version boolean"
)


class SyncedExports:
    """A persistent mirror of a drop folder. All state from previous runs is stored in `folder`.

    A file's rows are replaced in one atomic commit, so an interruption never leaves duplicate or partial versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._runs = CommitLog(spark, f"{folder}/runs")
        self._rows = UpsertTable(
            spark, f"{folder}/rows", _MIRROR_SCHEMA, ["name"], _filter_latest_versions
        )

    def sync(
        self, drop_folder: str, files_per_batch: int | None = None, **options
    ) -> dict[str, int]:
        """Load exports that are new or whose content changed, and delete the rows of replaced or removed ones.

        Returns the `run_no` and the counts of added, replaced and removed files. An interrupted run
        keeps its number when retried. `options` are passed to `FolderChangeTracker`.

        All changes are processed in one distributed batch unless `files_per_batch` is set. Smaller batches
        lose less work on interruption, but each reads the file ledger and appends to every bucket of the table.
        """
        run_no = self._runs.last() + 1
        counts = Counter(dict.fromkeys([ADDED, REPLACED, REMOVED], 0))

        def upsert_batch(changes: ChangeBatch) -> None:
            rows = union_all(
                [changes.rows, changes.files.withColumn("marks_version", F.lit(True))]
            )
            self._rows.upsert(
                rows.withColumn("loaded_in_run", F.lit(run_no)), changes.batch_id
            )
            counts.update(dict(changes.files.groupBy("change").count().collect()))

        options |= {"mirrors": True, "files_per_batch": files_per_batch}
        tracker = FolderChangeTracker(
            self._spark, drop_folder, f"{self._folder}/progress", **options
        )
        tracker.catch_up(upsert_batch)
        self._runs.append(run_no, summary := {"run_no": run_no, **counts})
        log.info("synced %s: %s", drop_folder, summary)
        return summary

    def sheet_rows(self) -> DataFrame:
        """Return the sheet rows as of the last sync, each with the number of the run that loaded it."""
        return (
            self._rows.read()
            .filter(F.col("marks_version").isNull())
            .drop("name", "marks_version")
        )

    def records(self) -> DataFrame:
        """Return valid records with `source_file`, `record_no`, the sign-up fields and `loaded_in_run`."""
        records = sheets.filter_valid_records(self.sheet_rows()).withColumnRenamed(
            "file_name", "source_file"
        )
        return records.select(
            "source_file", "record_no", *SIGNUP_FIELDS, "loaded_in_run"
        )

    def overlong_records(self) -> DataFrame:
        """Return records quarantined for having more cells than their header."""
        return sheets.overlong_records(self.sheet_rows())

    def unreadable_files(self) -> DataFrame:
        """Return fully or partially unreadable files, each with its `reason`."""
        return sheets.unreadable_files(self.sheet_rows())


def _filter_latest_versions(rows: DataFrame) -> DataFrame:
    latest_batches = rows.groupBy("name").agg(F.max(BATCH).alias(BATCH))
    return lookup_join(rows, latest_batches, ["name", BATCH], "left_semi")
