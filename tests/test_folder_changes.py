"""Tests for tracking added, overwritten and deleted exports in a drop folder. Each run simulates a restart."""

import shutil

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from pollcrew.errors import MissingInputError
from pollcrew.plans.sync import SyncedExports
from pollcrew.sources import exports, folder_changes
from pollcrew.sources.folder_changes import FolderChangeTracker
from tests.support import to_multiset, record_calls, drop, stop


def export(*locations: str) -> str:
    return "\n".join(["Location", *locations])


def catch_up(
    spark, folder, stops_at: int | None = None, **options
) -> dict[int, list[str]]:
    """Process pending changes in `folder`/drop with a new tracker and return the locations by batch ID."""
    batches = {}

    def process_batch(changes) -> None:
        if changes.batch_id == stops_at:
            stop()
        batches[changes.batch_id] = sorted(
            row.location_text
            for row in exports.get_valid_export_records(changes.rows).collect()
        )

    FolderChangeTracker(
        spark, str(folder / "drop"), str(folder / "state"), mirrors=False, **options
    ).catch_up(process_batch)
    return batches


def test_backlog_is_listed_once_without_collecting_and_settled_files_are_not_reread(
    nimble, tmp_path, monkeypatch
):
    wards = [f"Ward {n:03d}" for n in range(120)]
    drop(tmp_path / "drop", {f"{ward[::-1]}.csv": export(ward) for ward in wards})
    listing_calls = record_calls(monkeypatch, folder_changes, "file_states")
    collected = []
    collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: collected.append(rows := collect(df)) or rows
    )
    batch_stats = []
    folders = (str(tmp_path / "drop"), str(tmp_path / "state"))

    def record_stats(changes) -> None:
        records_df = exports.get_valid_export_records(changes.rows)
        batch_stats.append(
            tuple(
                records_df.selectExpr(
                    "count(*)", "min(location_text)", "max(location_text)"
                ).first()
            )
        )

    FolderChangeTracker(
        nimble, *folders, mirrors=False, files_per_batch=50, settle_seconds=0
    ).catch_up(record_stats)
    assert batch_stats == [
        (50, wards[0], wards[49]),
        (50, wards[50], wards[99]),
        (20, wards[100], wards[119]),
    ]
    assert len(listing_calls) == 1 and max(map(len, collected)) <= 2

    monkeypatch.setattr(FolderChangeTracker, "_examined", stop)
    assert catch_up(nimble, tmp_path) == {}


def test_restart_replays_failed_batch_unchanged_and_resumes_backlog(nimble, tmp_path):
    drop(tmp_path / "drop", {"a.csv": export("Elm"), "b.csv": export("Ash")})
    with pytest.raises(RuntimeError, match="stopped"):
        catch_up(nimble, tmp_path, stops_at=0, files_per_batch=1)
    drop(tmp_path / "drop", {"a.csv": export("Oak", "Yew")})
    assert catch_up(nimble, tmp_path) == {0: ["Elm"], 1: ["Ash"], 2: ["Oak", "Yew"]}


class MirroredFolder:
    """A drop folder and the table synced from it."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._table = str(folder / "mirror")
        self.folder = folder / "drop"

    def reopened(self) -> SyncedExports:
        return SyncedExports(self._spark, self._table)

    def sync(self, files: dict) -> tuple[int, ...]:
        """Write and sync the files. Return the run number and the added, replaced and removed file counts."""
        return tuple(self.reopened().sync(drop(self.folder, files)).values())

    def records(self):
        return to_multiset(
            self.reopened()
            .records()
            .select("source_file", "location_text", "loaded_in_run")
        )


def test_sync_deletes_stale_records_and_reloads_only_changed_files(nimble, tmp_path):
    mirror = MirroredFolder(nimble, tmp_path)
    names = ["same.csv", "shorter.csv", "emptied.csv", "gone.csv"]
    assert mirror.sync(dict.fromkeys([*names, "notes.txt"], export("Elm", "Ash"))) == (
        1,
        4,
        0,
        0,
    )
    assert mirror.records() == to_multiset(
        (name, location, 1) for name in names for location in ("Elm", "Ash")
    )

    (mirror.folder / "gone.csv").unlink()
    overwritten_files = {
        "same.csv": export("Elm", "Ash"),
        "shorter.csv": export("Oak", "too,long"),
        "emptied.csv": "",
    }
    assert mirror.sync(overwritten_files | {"new.xlsx": "no workbook"}) == (2, 1, 2, 1)
    expected = [
        ("same.csv", "Elm", 1),
        ("same.csv", "Ash", 1),
        ("shorter.csv", "Oak", 2),
    ]
    assert mirror.records() == to_multiset(expected)
    assert to_multiset(
        mirror.reopened().unreadable_files().select("file_name")
    ) == to_multiset([["emptied.csv"], ["new.xlsx"]])
    assert [row.cells for row in mirror.reopened().overlong_records().collect()] == [
        ["too", "long"]
    ]

    assert mirror.sync({"gone.csv": export("Elm", "Ash")}) == (3, 1, 0, 0)
    shutil.move(mirror.folder, tmp_path / "unmounted")
    with pytest.raises(MissingInputError):
        mirror.reopened().sync(str(mirror.folder))
    assert mirror.records() == to_multiset(
        [*expected, ("gone.csv", "Elm", 3), ("gone.csv", "Ash", 3)]
    )
