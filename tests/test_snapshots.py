"""Test the commit log and its use in locating snapshots and resolving concurrent write conflicts."""

from pathlib import Path
from threading import Barrier

import pytest

from pollcrew.errors import StampReusedError
from pollcrew.sources import storage
from pollcrew.sources.commits import CommitLog
from pollcrew.sources.snapshots import Snapshots
from tests.support import record_calls, run_concurrently, stop


def make_note_writer(text: str):
    """Return a writer that creates a folder containing one text file."""

    def write(folder: str) -> None:
        Path(folder).mkdir(parents=True)
        Path(folder, "note.txt").write_text(text)

    return write


def read_note(folder: str) -> str:
    return Path(folder, "note.txt").read_text()


def test_exactly_one_concurrent_writer_claims_each_commit_number(spark, tmp_path):
    start_barrier = Barrier(6, timeout=60)

    def claim_all(writer_id: int) -> list[int]:
        log = CommitLog(spark, str(tmp_path))
        start_barrier.wait()
        return [
            number
            for number in range(1, 21)
            if log.claim(number, {"writer": writer_id})
        ]

    claimed = sorted(
        (n, writer_id)
        for writer_id, future in run_concurrently(claim_all, range(6)).items()
        for n in future.result()
    )
    log = CommitLog(spark, str(tmp_path))
    assert claimed == [
        (number, log.read(number)["writer"]) for number in range(1, log.last() + 1)
    ]
    assert len(claimed) == len(list(tmp_path.glob("*/*"))) == 20


def test_latest_snapshot_is_found_without_listing_or_reading_older_snapshots(
    spark, tmp_path, monkeypatch
):
    snapshots = Snapshots(spark, str(tmp_path))
    for day in range(50):
        snapshots.publish(f"{day:02d}", make_note_writer(f"day {day}"))

    monkeypatch.setattr(storage, "subfolders_holding", stop)
    monkeypatch.setattr(storage, "child_names", stop)
    exists_calls, read_calls = (
        record_calls(monkeypatch, storage, name)
        for name in ("exists", "read_small_file")
    )
    assert read_note(Snapshots(spark, str(tmp_path)).newest_path()) == "day 49"
    assert len(read_calls) == 1 and len(exists_calls) <= 1 + 2 * (50).bit_length()


def test_exactly_one_concurrent_publish_with_the_same_stamp_succeeds(spark, tmp_path):
    write_barrier = Barrier(2, timeout=60)

    def publish(text: str) -> str:
        def write(folder: str) -> None:
            make_note_writer(text)(folder)
            write_barrier.wait()

        return Snapshots(spark, str(tmp_path)).publish("1", write, spark.read.text)

    errors_by_text = {
        text: future.exception()
        for text, future in run_concurrently(publish, ["ours", "theirs"]).items()
    }
    snapshots = Snapshots(spark, str(tmp_path))
    assert errors_by_text.pop(read_note(snapshots.newest_path())) is None
    assert [type(error) for error in errors_by_text.values()] == [StampReusedError]
    assert list(snapshots.paths()) == ["1"]


def test_as_of_lookup_uses_stamp_order_not_commit_order(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    for stamp in "5183":
        snapshots.publish(stamp, make_note_writer(stamp))
    snapshots.withdraw("6")
    as_of_paths = [snapshots.newest_path(as_of) for as_of in "0123456789"]
    assert [path and read_note(path) for path in as_of_paths] == [
        None,
        *"11335",
        None,
        None,
        *"88",
    ]
    with pytest.raises(StampReusedError):
        snapshots.publish("6", make_note_writer("too late"))


def test_legacy_snapshots_are_migrated_to_the_commit_log(spark, tmp_path):
    for name, is_complete in {
        "1": True,
        "2": False,
        "2.retry1": True,
        "3": False,
    }.items():
        make_note_writer(name)(str(tmp_path / name))
        if is_complete:
            (tmp_path / name / "_SUCCESS").touch()
    snapshots = Snapshots(spark, str(tmp_path))
    assert read_note(snapshots.newest_path()) == "2.retry1"
    snapshots.publish("3", make_note_writer("resumed"))
    assert list(map(read_note, snapshots.paths().values())) == [
        "1",
        "2.retry1",
        "resumed",
    ]
