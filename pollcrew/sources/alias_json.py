"""Read and write alias lists as JSON files, each a single object mapping locations to precincts."""

import json
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.relational.lookup import lookup_join
from pollcrew.sources.files import FILE_COLUMNS, has_suffix, flat_map_files, write_parts
from pollcrew.sources.json_members import iter_object_members

ENTRIES_PER_ROW = 1000


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce, with the Unicode replacement character."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _read_aliases(file: BinaryIO, _: dict) -> Iterator[dict]:
    """Yield the numbered entries of a JSON object in chunks. Non-string values become null.

    Spark's JSON parser is unsuitable: it loads the whole object, accepts trailing data and casts numbers to strings.
    """
    entries = (
        (
            record_no,
            _replace_lone_surrogates(key),
            _replace_lone_surrogates(value) if isinstance(value, str) else None,
        )
        for record_no, (key, value) in enumerate(iter_object_members(file), 1)
    )
    while chunk := list(islice(entries, ENTRIES_PER_ROW)):
        yield {"entries": chunk}


def parse_alias_files(files_df: DataFrame) -> DataFrame:
    """Parse the listed JSON files into rows of up to `ENTRIES_PER_ROW` `entries`, plus a `problem` row per bad file."""
    entry_type = pa.struct(
        {"record_no": pa.int64(), "alias_key": pa.string(), "precinct": pa.string()}
    )
    return flat_map_files(
        files_df.filter(has_suffix("file_name", "json")),
        _read_aliases,
        {"entries": pa.list_(entry_type)},
    )


def extract_alias_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one row of `file_id`, `record_no`, `alias_key` and `precinct` per key in each parsed file.

    A duplicate key takes the record number of its first entry and the value of its last, and is dropped if
    that value is not a string. A file with a problem produces no rows, wherever in the file the problem occurs.
    """
    valid_df = lookup_join(
        parsed_df,
        unreadable_files(parsed_df).select("file_id"),
        ["file_id"],
        "left_anti",
    )
    return (
        valid_df.select("file_id", F.inline("entries"))
        .groupBy("file_id", "alias_key")
        .agg(
            F.min("record_no").alias("record_no"),
            F.max_by("precinct", "record_no").alias("precinct"),
        )
        .filter(F.col("precinct").isNotNull())
        .select("file_id", "record_no", "alias_key", "precinct")
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that could not be read or parsed, each with the `reason`."""
    return parsed_df.filter(F.col("problem").isNotNull()).select(
        *FILE_COLUMNS, F.col("problem").alias("reason")
    )


def format_json_entry() -> Column:
    """Format `alias_key` and `precinct` as a JSON object member, escaped to ASCII so editors cannot corrupt it."""

    @F.arrow_udf("string")
    def format_members(keys: pa.Array, precincts: pa.Array) -> pa.Array:
        pairs = zip(keys.to_pylist(), precincts.to_pylist())
        return pa.array(
            (f"{json.dumps(key)}: {json.dumps(precinct)}" for key, precinct in pairs),
            pa.string(),
        )

    return format_members("alias_key", "precinct")


def write_alias_files(aliases_df: DataFrame, folder: str) -> None:
    """Write the aliases to a new folder, preserving their order. Each part file is a standalone JSON object."""
    write_parts(
        aliases_df.select(format_json_entry()),
        folder,
        ".json",
        "{\n  ",
        separator=",\n  ",
        foot="\n}\n",
        when_empty="{}\n",
    )
