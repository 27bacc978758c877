"""Test helpers for building small input tables and comparing results."""

import csv
import os
import struct
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from pollcrew.model import SIGNUP_FIELDS
from pollcrew.queries.sql import build_statement
from pollcrew.sources.tables import COLUMNS

TABLE_COLUMNS = COLUMNS | {
    "signups": ("row_id", *SIGNUP_FIELDS, "source_file"),
    "signup_files": ("file_id", "file_name", "csv_text"),
}
_ID_COLUMNS = ("row_id", "line_no", "edit_id", "file_id")
_NUMBER_COLUMNS = (*_ID_COLUMNS, "past_volunteer_count", "past_count")

EXPORT_HEADER = (
    "Sign Up,Start Date/Time (mm/dd/yyyy),End Date/Time (mm/dd/yyyy),Location,Item,"
    "First Name,Last Name,Email,Phone,PhoneType,Sign Up Timestamp"
)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input table. IDs default to the 1-based row number and other omitted columns to null."""
    schema = pa.schema(
        (column, pa.int64() if column in _NUMBER_COLUMNS else pa.string())
        for column in TABLE_COLUMNS[name]
    )
    return pa.Table.from_pylist(
        [dict.fromkeys(_ID_COLUMNS, n) | row for n, row in enumerate(rows, start=1)],
        schema,
    )


def table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(name, rows))


def frame(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def drop(folder, files: dict[str, str | bytes]) -> str:
    """Write files to a drop folder, with increasing modification times to simulate arrival order."""
    folder.mkdir(exist_ok=True)
    for mtime, (name, content) in enumerate(files.items(), start=1):
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        os.utime(folder / name, (mtime, mtime))
    return str(folder)


def make_compound_file(name: str, content: bytes) -> bytes:
    """Build an OLE compound file (legacy Office) with one stream. Content under 4096 bytes uses mini sectors."""
    end_of_chain = 0xFFFFFFFE
    unused = 0xFFFFFFFF
    use_mini_stream = len(content) < 4096

    def pack_allocation_table(entries: list[int]) -> bytes:
        return struct.pack(f"<{len(entries)}I", *entries).ljust(512, b"\xff")

    def pack_dir_entry(entry_name: str, child: int, first_sector: int) -> bytes:
        entry_name = f"{entry_name}\0".encode("utf-16-le")
        return struct.pack(
            "<64sH2x3I36x2I4x",
            entry_name,
            len(entry_name),
            unused,
            unused,
            child,
            first_sector,
            len(content),
        )

    num_sectors, num_mini_sectors = (-(-len(content) // size) for size in (512, 64))
    signature = bytes.fromhex("d0cf11e0a1b11ae1")
    return b"".join(
        [
            struct.pack(
                "<8s22xH12x2I4x5I109I",
                signature,
                9,
                1,
                1,
                4096,
                2,
                1,
                end_of_chain,
                0,
                0,
                *[unused] * 108,
            ),
            pack_allocation_table(
                [
                    0xFFFFFFFD,
                    end_of_chain,
                    end_of_chain,
                    *range(4, 3 + num_sectors),
                    end_of_chain,
                ]
            ),
            (
                pack_dir_entry("Root Entry", 1, 3)
                + pack_dir_entry(name, unused, 0 if use_mini_stream else 3)
            ).ljust(512, b"\0"),
            pack_allocation_table(
                [*range(1, num_mini_sectors), end_of_chain] if use_mini_stream else []
            ),
            content.ljust(512 * num_sectors, b"\0"),
        ]
    )


def make_signup(name: str = "Ada Quill", **fields) -> dict:
    """Build a sign-up row for a morning shift at Old Mill in Elmwood, with `fields` overriding the defaults."""
    first_name, _, last_name = name.partition(" ")
    defaults = {
        "sign_up": "Elmwood 2024 Greeters",
        "start_datetime": "03/05/2024 06:00",
        "end_datetime": "03/05/2024 12:00",
        "location_text": "Old Mill High School",
        "item_text": "6am-12pm",
        "first_name": first_name,
        "last_name": last_name,
        "email": f"{first_name.lower()}@example.com",
        "phone": "555-0100",
        "phone_type": "Mobile",
        "sign_up_timestamp": "2024-01-15 10:00:00",
        "source_file": "elmwood.csv",
    }
    return defaults | fields


def precinct(
    number_name: str, district="Elmwood", polling_place=None, address=None
) -> dict:
    return {
        "number_name": number_name,
        "district": district,
        "polling_place": polling_place,
        "address": address,
    }


def make_seat(
    role_name,
    slot_time="",
    volunteer_key="__",
    assignment_type="Proposed",
    precinct="808 - OLD MILL",
) -> dict:
    return {
        "district": "ELMWOOD",
        "precinct": precinct,
        "assignment_type": assignment_type,
        "slot_time": slot_time,
        "role_name": role_name,
        "volunteer_key": volunteer_key,
    }


TWO_PRECINCTS = [
    precinct("808 - Old Mill", "Elmwood", "Old Mill High School", "431 Hay Loft Rd"),
    precinct(
        "116 - Quiet Brook", "Upper Vale", "Brookside Elementary", "42 Quiet Brook Rd"
    ),
]


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats to nine decimal places."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the folder's Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def run_sql_definition(folder: str, definition: str) -> list[dict]:
    """Run one of the library's SQL definitions and return its rows as dicts."""
    columns, rows = run_sql(folder, build_statement(definition))
    return [dict(zip(columns, row)) for row in rows]


def read_csv_rows(folder) -> list[dict]:
    """Read all rows from a folder of CSV part files, in order."""
    rows = []
    for part in sorted(Path(folder).glob("part-*")):
        with part.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_executed_plan(df) -> str:
    """Return a DataFrame's physical plan as a string, whether or not it has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    rows: int
    bytes: int


def get_shuffle_metrics(df) -> list[ShuffleMetrics]:
    """Return metrics for each shuffle in the plan. Write metrics are only populated once `df` is collected."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        name = (node := nodes.pop()).nodeName()
        if name == "Exchange":
            write_metrics = (
                node.metrics().apply(f"shuffle{unit}Written").value()
                for unit in ("Records", "Bytes")
            )
            shuffles.append(
                ShuffleMetrics(list(node.schema().fieldNames()), *write_metrics)
            )
        elif name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffles


def stop(*_) -> None:
    """Raise an error to simulate a job failure or to stub a step that must not be called."""
    raise RuntimeError("stopped")


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on `target.name` and return a list that records the arguments of each subsequent call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def run_concurrently(func, cases) -> dict[object, Future]:
    """Run `func` on the cases concurrently and return a future per case. One small Spark job leaves cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(func, case) for case in cases}
