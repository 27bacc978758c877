"""Detect added, replaced and removed exports in a drop folder across runs.

A file is identified by its name and content digest, which are recorded in a ledger. A scan lists the
folder once and stores a numbered backlog of the files whose size and change time match no settled ledger
entry. Only those files are opened, one batch at a time, with a cursor tracking progress.

Each batch is fully staged and committed to a journal, along with the cursor, before it is applied. After
an interruption it is replayed from the staged data, even if the source files have changed since.
"""

import hashlib
import time
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollcrew.errors import MissingInputError
from pollcrew.relational.grouping import union_all
from pollcrew.relational.lookup import lookup_join, repartition_evenly
from pollcrew.relational.numbering import with_row_number
from pollcrew.session import (
    ScratchFolderManager,
    checkpoint_dataframe,
    temporary_results_scope,
)
from pollcrew.sources import exports, storage
from pollcrew.sources.commits import CommitLog
from pollcrew.sources.files import FILE_COLUMNS, join_delivery_log, file_states
from pollcrew.sources.storage import open_file, get_file_state
from pollcrew.sources.upserts import UpsertTable

ADDED = "added"
REPLACED = "replaced"
REMOVED = "removed"

FILES_PER_BATCH = 10_000
# File timestamps are coarse and clocks can be skewed, so a file read just after a change could
# change again without its timestamp moving. Such a file is hashed again on the next scan.
SETTLE_SECONDS = 5.0

_BACKLOG_SCHEMA = "position long, name string, file_id long, file_name string"
_LEDGER_SCHEMA = (
    "name string, digest string, length long, changed_at long, is_settled boolean"
)
_INSPECTED_SCHEMA = f"{_LEDGER_SCHEMA}, file_id long, file_name string"

_UNREADABLE_DIGEST = "cannot be opened"
_DIGEST_CHUNK_BYTES = 1 << 20


class ChangeBatch(NamedTuple):
    """A batch of changed `files` with their `change` type, and the sheet `rows` of their new contents.

    Both have `file_id`, `file_name` and the stored `name`. The two names differ only when a delivery log is used.
    """

    batch_id: int
    files: DataFrame
    rows: DataFrame


class _Checkpoint(NamedTuple):
    """A journal entry. Backlog positions run up to `end` and keep increasing across scans."""

    backlog: str = ""
    cursor: int = 0
    end: int = 0
    staged: str = ""
    has_changes: bool = False


class FolderChangeTracker:
    """Track changes to the exports in `folder`, persisting state in `state_folder`.

    If `mirrors` is true, each file is compared with its previous version, and removals are reported. Otherwise
    each combination of name and content is reported only once. Rewriting identical bytes is not a change.
    If `files_per_batch` is None, the whole backlog is processed as one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state_folder: str,
        mirrors: bool,
        deliveries: DataFrame | None = None,
        files_per_batch: int | None = FILES_PER_BATCH,
        settle_seconds: float = SETTLE_SECONDS,
    ):
        self._spark = spark
        self._folder = storage.qualify_path(spark, folder)
        self._mirrors = mirrors
        self._deliveries = deliveries
        self._files_per_batch = files_per_batch
        self._settle_seconds = settle_seconds
        self._journal = CommitLog(spark, state_folder)
        self._work = ScratchFolderManager(spark, f"{state_folder}/work")
        key_columns = ["name"] if mirrors else ["name", "digest"]
        self._ledger = UpsertTable(
            spark,
            f"{state_folder}/ledger",
            _LEDGER_SCHEMA,
            key_columns,
            lookup_keys=["name"],
        )
        self._require_folder()

    def catch_up(self, process_batch: Callable[[ChangeBatch], object]) -> None:
        """Resume any unfinished run, scan the folder once, and call `process_batch` on each batch of changes.

        After an interruption, the last batch may be replayed with the same ID and rows.
        """
        checkpoint = _Checkpoint()
        if last_version := self._journal.last():
            checkpoint = _Checkpoint(**self._journal.read(last_version))
            if self._ledger.next_batch < last_version:
                self._hand_over(checkpoint, last_version - 1, process_batch)
        self._work_off(
            self._scan(self._work_off(checkpoint, process_batch)), process_batch
        )

    def _require_folder(self) -> None:
        if not storage.exists(self._spark, self._folder):
            raise MissingInputError(f"there is no drop folder {self._folder}")

    def _scan(self, done: _Checkpoint) -> _Checkpoint:
        """Store the files that may have changed as a new backlog, in order of arrival."""
        # An unmounted folder must not be mistaken for one whose files were all removed.
        self._require_folder()
        with temporary_results_scope(self._spark):
            listing_df = checkpoint_dataframe(file_states(self._spark, self._folder))
            ledger_df = self._ledger.read()
            candidates_df = listing_df.join(
                ledger_df.where("is_settled"),
                ["name", "length", "changed_at"],
                "left_anti",
            )
            if self._mirrors:
                removed_df = ledger_df.where(F.col("digest").isNotNull()).join(
                    listing_df, "name", "left_anti"
                )
                candidates_df = union_all(
                    [
                        candidates_df,
                        removed_df.select("name", F.col("name").alias("file_name")),
                    ]
                )
            if self._deliveries is not None:
                candidates_df = join_delivery_log(candidates_df, self._deliveries)
            candidates_df = checkpoint_dataframe(
                candidates_df.where(exports.is_export())
            )
            if not (candidate_count := candidates_df.count()):
                return done
            backlog_df = with_row_number(
                candidates_df, ["modified_at", "name"], "position", start=done.end + 1
            )
            if self._deliveries is None:
                backlog_df = backlog_df.withColumn("file_id", F.col("position"))
            backlog_name = self._work.new("backlog")
            backlog_df.select("position", "name", *FILE_COLUMNS).write.parquet(
                self._work.path(backlog_name)
            )
        return _Checkpoint(backlog_name, done.end, done.end + candidate_count)

    def _work_off(
        self, checkpoint: _Checkpoint, process_batch: Callable[[ChangeBatch], object]
    ) -> _Checkpoint:
        while checkpoint.cursor < checkpoint.end:
            batch_id = self._ledger.next_batch
            checkpoint = self._stage(checkpoint)
            self._journal.append(batch_id + 1, checkpoint._asdict())
            self._hand_over(checkpoint, batch_id, process_batch)
        self._work.release(checkpoint.backlog)
        return checkpoint

    def _stage(self, checkpoint: _Checkpoint) -> _Checkpoint:
        """Hash the next batch of backlog files, and stage the rows of those that changed.

        A file modified during staging is excluded from both the batch and the ledger, so the next scan picks it up.
        """
        cursor = min(
            checkpoint.cursor + (self._files_per_batch or checkpoint.end),
            checkpoint.end,
        )
        staging_name = self._work.new("batch")
        pending_df = self._read(checkpoint.backlog, _BACKLOG_SCHEMA).where(
            F.col("position").between(checkpoint.cursor + 1, cursor)
        )
        with temporary_results_scope(self._spark):
            files_df = checkpoint_dataframe(
                self._classified(
                    checkpoint_dataframe(
                        self._examined(repartition_evenly(pending_df, "position"))
                    )
                )
            )
            changed_df = files_df.where(F.col("change").isNotNull())
            if has_changes := not changed_df.isEmpty():
                path = F.concat(F.lit(f"{self._folder}/"), "name").alias("path")
                existing_df = changed_df.where(F.col("change") != REMOVED).select(
                    *FILE_COLUMNS, path, "length"
                )
                exports.read_exports(existing_df).write.parquet(
                    self._work.path(f"{staging_name}/rows")
                )
            self._still_as_examined(files_df).write.parquet(
                self._work.path(f"{staging_name}/files")
            )
        return checkpoint._replace(
            cursor=cursor, staged=staging_name, has_changes=has_changes
        )

    def _hand_over(
        self,
        checkpoint: _Checkpoint,
        batch_id: int,
        process_batch: Callable[[ChangeBatch], object],
    ) -> None:
        """Apply a staged batch. The ledger is upserted last, so it shows whether a journaled batch completed."""
        files_df = self._read(
            f"{checkpoint.staged}/files", f"{_INSPECTED_SCHEMA}, change string"
        )
        with temporary_results_scope(self._spark):
            if checkpoint.has_changes:
                changed_df = files_df.where(F.col("change").isNotNull()).select(
                    "name", *FILE_COLUMNS, "change"
                )
                rows_df = self._read(
                    f"{checkpoint.staged}/rows", exports.SHEET_ROW_SCHEMA
                )
                rows_df = lookup_join(
                    rows_df, changed_df.select("file_id", "name"), ["file_id"], "inner"
                )
                process_batch(ChangeBatch(batch_id, changed_df, rows_df))
            self._ledger.upsert(files_df, batch_id)
        self._work.release(checkpoint.staged)

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            storage.escape_glob(self._work.path(name))
        )

    def _examined(self, files_df: DataFrame) -> DataFrame:
        """Add each file's current state and `digest`, all null if the file no longer exists."""
        folder = self._folder
        settle_seconds = self._settle_seconds
        schema = to_arrow_schema(StructType.fromDDL(_INSPECTED_SCHEMA))

        def inspect_partition(batches):
            for batch in batches:
                inspected_rows = [
                    file_row
                    | _inspect_file(f"{folder}/{file_row['name']}", settle_seconds)
                    for file_row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(inspected_rows, schema)

        return files_df.mapInArrow(inspect_partition, _INSPECTED_SCHEMA)

    def _classified(self, inspected_df: DataFrame) -> DataFrame:
        """Add each file's `change` type, which is null for unchanged files."""
        digest = F.col("digest")
        known_digest = F.col("known_digest")
        known_digests_df = self._ledger.matching(inspected_df).select(
            "name", digest.alias("known_digest")
        )
        had_content = F.some(known_digest.isNotNull())
        change = (
            F.when(digest.isNull(), F.when(had_content & F.lit(self._mirrors), REMOVED))
            .when(~had_content, ADDED)
            .when(~F.some(known_digest.eqNullSafe(digest)), REPLACED)
        )
        return (
            inspected_df.join(known_digests_df, "name", "left")
            .groupBy(*inspected_df.columns)
            .agg(change.alias("change"))
        )

    def _still_as_examined(self, files_df: DataFrame) -> DataFrame:
        folder = self._folder

        def is_unchanged(file_row: dict) -> bool:
            state = get_file_state(f"{folder}/{file_row['name']}")
            return (file_row["length"], file_row["changed_at"]) == (
                (state.length, state.changed_at) if state else (None, None)
            )

        def filter_unchanged(batches):
            for batch in batches:
                yield batch.filter(
                    pa.array(map(is_unchanged, batch.to_pylist()), pa.bool_())
                )

        return files_df.mapInArrow(filter_unchanged, files_df.schema)


def _inspect_file(path: str, settle_seconds: float) -> dict:
    if (state := get_file_state(path)) is None:
        return {}
    is_settled = time.time_ns() - state.changed_at > settle_seconds * 1e9
    digest = _UNREADABLE_DIGEST
    with suppress(FileNotFoundError, PermissionError), open_file(path) as file:
        hasher = hashlib.sha256()
        while chunk := file.read(_DIGEST_CHUNK_BYTES):
            hasher.update(chunk)
        digest = hasher.hexdigest()
    return {
        "digest": digest,
        "length": state.length,
        "changed_at": state.changed_at,
        "is_settled": is_settled,
    }
