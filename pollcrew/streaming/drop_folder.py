"""Incrementally ingest exports from a drop folder.

Spark's file source skips some files based on their names and never reprocesses a path, so this job
detects changes by file content instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollcrew.errors import ConfigurationError
from pollcrew.model import SIGNUP_FIELDS
from pollcrew.session import run_concurrently
from pollcrew.sources import exports, sheets, storage
from pollcrew.sources.folder_changes import (
    FILES_PER_BATCH,
    ChangeBatch,
    FolderChangeTracker,
)
from pollcrew.streaming.job import StreamingJob, Target, at_each_trigger
from pollcrew.streaming.tables import AppendTable


class LoadedExports:
    """Output tables of `watch_drop_folder`: valid `records`, plus quarantined records and files."""

    def __init__(self, spark: SparkSession, target: Target):
        def make_table(name: str, columns_ddl: str) -> AppendTable:
            return AppendTable(
                spark,
                target.path(name),
                StructType.fromDDL(f"file_id long, {columns_ddl}"),
            )

        fields_ddl = ", ".join(f"{name} string" for name in SIGNUP_FIELDS)
        self.records = make_table(
            "records", f"record_no long, source_file string, {fields_ddl}"
        )
        self.overlong = make_table(
            "overlong_records", "file_name string, record_no long, cells array<string>"
        )
        self.unreadable = make_table(
            "unreadable_exports", "file_name string, reason string"
        )

    def append(self, changes: ChangeBatch) -> None:
        """Append a batch to each table, skipping tables that have already committed it."""
        batch_id, _, batch_df = changes
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.records.append(
                exports.get_valid_export_records(batch_df), batch_id
            ),
            lambda: self.overlong.append(sheets.overlong_records(batch_df), batch_id),
            lambda: self.unreadable.append(sheets.unreadable_files(batch_df), batch_id),
        )


def watch_drop_folder(
    spark: SparkSession,
    folder: str,
    target: Target,
    deliveries: DataFrame | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingJob:
    """Append each export's records to a table exactly once, when the file lands in the folder.

    An export is identified by its name and content, so an overwritten file is ingested again under a
    new `file_id`. Records are never deleted. Files must be fully written when they arrive.
    """
    if storage.exists(spark, target.path("ledger")):
        raise ConfigurationError(
            f"{target.folder} knows its files by name only; start in a new folder"
        )
    tracker = FolderChangeTracker(
        spark, folder, target.path("progress"), False, deliveries, files_per_batch
    )
    tables = LoadedExports(spark, target)
    return StreamingJob(
        at_each_trigger(spark, target, lambda: tracker.catch_up(tables.append)),
        tables.records.read,
    )
