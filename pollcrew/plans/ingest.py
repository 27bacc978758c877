"""Ingest externally supplied files from drop folders."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.errors import MissingInputError
from pollcrew.plans.run import Run
from pollcrew.plans.sync import SyncedExports
from pollcrew.session import checkpoint_dataframe, run_concurrently
from pollcrew.sources import alias_json, exports, sheets, storage
from pollcrew.sources.files import list_files
from pollcrew.sources.tables import SIGNUPS

log = logging.getLogger(__name__)

FILE_CHECKS = "file_checks"
SIGNUP_RECORDS = "signup_records"
SYNCED_EXPORTS = "synced_exports"
SYNC_SUMMARY = "sync_summary"
OVERLONG_RECORDS = "overlong_records"
UNREADABLE_EXPORTS = "unreadable_exports"
UNREADABLE_ALIAS_FILES = "unreadable_alias_files"


def _list_drop_folder_files(
    run: Run, folder: str, deliveries: DataFrame | None
) -> DataFrame:
    if not storage.exists(run.spark, folder):
        raise MissingInputError(f"there is no drop folder {folder}")
    return list_files(run.spark, folder, deliveries)


def _report_unreadable(run: Run, name: str, files: DataFrame) -> None:
    path = run.export(name, files)
    if not files.isEmpty():
        log.warning("some files could not be read; see %s", path)


def check_drop_folder(
    run: Run, folder: str, deliveries: DataFrame | None = None
) -> DataFrame:
    """Write and return each file's validation status without ingesting it."""
    files = _list_drop_folder_files(run, folder, deliveries)
    checks = checkpoint_dataframe(
        exports.check_files(files, exports.read_exports(files))
    )
    run.export(
        FILE_CHECKS,
        checks.withColumn("missing_columns", F.array_join("missing_columns", " ")),
    )
    return checks


def load_drop_folder(
    run: Run, folder: str, deliveries: DataFrame | None = None
) -> DataFrame:
    """Load a folder's exports into one table, quarantining malformed records and reporting unreadable files.

    Fails before writing anything if there are no exports or a required column is missing from all of them.
    """
    rows = checkpoint_dataframe(
        exports.read_exports(_list_drop_folder_files(run, folder, deliveries))
    )
    exports.validate_exports(rows, folder)
    records, *_ = run_concurrently(
        run.spark,
        lambda: run.publish(SIGNUP_RECORDS, exports.get_valid_export_records(rows)),
        lambda: run.publish(OVERLONG_RECORDS, sheets.overlong_records(rows)),
        lambda: _report_unreadable(
            run, UNREADABLE_EXPORTS, sheets.unreadable_files(rows)
        ),
    )
    return records


def sync_drop_folder(
    run: Run, folder: str, deliveries: DataFrame | None = None
) -> SyncedExports:
    """Incrementally sync a drop folder to its mirror table and report unreadable files."""
    synced = SyncedExports(run.spark, run.folder(SYNCED_EXPORTS))
    run.record(SYNC_SUMMARY, synced.sync(folder, deliveries=deliveries))
    _report_unreadable(
        run, UNREADABLE_EXPORTS, checkpoint_dataframe(synced.unreadable_files())
    )
    return synced


def load_signups(
    run: Run,
    drop_folder: str | None = None,
    deliveries: DataFrame | None = None,
    sync: bool = False,
) -> DataFrame:
    """Load sign-ups from the drop folder if one is given, otherwise from the input table.

    With `sync`, only exports that have changed since the last sync are read.
    """
    if drop_folder is None:
        return run.tables.required(SIGNUPS)
    if not sync:
        return exports.to_signups(load_drop_folder(run, drop_folder, deliveries))
    rows = sync_drop_folder(run, drop_folder, deliveries).sheet_rows()
    exports.validate_exports(rows, drop_folder)
    return exports.to_signups(exports.get_valid_export_records(rows))


def load_alias_folder(
    run: Run, folder: str, deliveries: DataFrame | None = None
) -> DataFrame:
    """Load aliases from a folder's JSON files and report unreadable files. A missing folder yields no rows."""
    parsed = checkpoint_dataframe(
        alias_json.parse_alias_files(list_files(run.spark, folder, deliveries))
    )
    _report_unreadable(run, UNREADABLE_ALIAS_FILES, alias_json.unreadable_files(parsed))
    return alias_json.extract_alias_rows(parsed).drop("record_no")
