"""Split CSV files into numbered records, and records into cells.

Spark's CSV reader uses one header for a whole folder, cannot number records and reads a file with
quoted line breaks in a single task. Exports need per-file headers, record numbers and parallel reads.

Every file is read in blocks, and each record belongs to the block in which it starts. A block cannot
tell whether it starts inside a quoted cell, so all but a file's last block are first scanned for both
cases. The actual quote state is then resolved from one summary row per block.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcrew.sources.files import FILE_COLUMNS, flat_map_files

BLOCK_BYTES = 16 << 20

# Only a quote at the start of a cell opens a quoted value, so the inch mark in 5" nails is literal text.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_OPEN_QUOTE}"?)?+[^,\n]*+'
_RECORD = re.compile(rf"(?!\r*+(?:\n|\Z)){_CELL}(?:,{_CELL})*+".encode())
_ENDS_IN_QUOTES = re.compile(rf"(?:{_CELL},)*+{_OPEN_QUOTE}".encode())

_UTF8_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()
_READ_CHUNK_BYTES = 4096
_SEARCH_BYTES = 1 << 16
_RECORDS_PER_ROW = 5000


def cells(record: Column | str) -> Column:
    """Split a CSV record into an array of unquoted values."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(cell, r'^"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    parsed_cells = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1),
        unquote,
    )
    return F.when(F.contains(record, F.lit('"')), parsed_cells).otherwise(
        F.split(record, ",")
    )


def read_records_from_files(
    files_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed files into chunks of consecutive `records`, each with its file's `header` and its `first_no`.

    The header is record 0, and empty lines are skipped. A record with an unterminated quote
    is reported as a `problem` instead. A file with no records produces one row of nulls.
    """
    files_df = files_df.select(*FILE_COLUMNS, "path", "length")
    block_size = F.lit(block_bytes).cast("long")
    block_ends = F.when(
        F.col("length") > block_size,
        F.sequence(block_size, F.col("length") - 1, block_size),
    )
    leading_blocks_df = files_df.withColumn("end", F.explode(block_ends)).withColumn(
        "start", F.col("end") - block_size
    )
    blocks_df = _with_initial_block_state(files_df).unionByName(
        _compute_block_end_states(leading_blocks_df).withColumnRenamed("end", "start")
    )
    return _read_records_from_blocks(
        blocks_df.withColumn("end", F.col("start") + block_size)
    )


def read_records_from_texts(texts_df: DataFrame) -> DataFrame:
    """Like `read_records_from_files`, but read each file's content from the `csv_text` column."""
    files_df = texts_df.select(
        *FILE_COLUMNS, F.coalesce("csv_text", F.lit("")).cast("binary").alias("content")
    )
    return _read_records_from_blocks(
        _with_initial_block_state(files_df).withColumn("end", F.length("content"))
    )


def _with_initial_block_state(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        {"start": F.lit(0), "inside": F.lit(False), "earlier": F.lit(0)}
    )


def _compute_block_end_states(blocks_df: DataFrame) -> DataFrame:
    """Compute whether each block's `end` is `inside` a quoted cell, and how many records start `earlier`.

    A block preserves the quote state, toggles it, or resets it to a fixed value. The state after a sequence
    of blocks is the value of the last reset, inverted once for each toggling block since then.
    """
    long_type, bool_type = pa.int64(), pa.bool_()
    passthrough_columns = {"path": pa.string(), "length": long_type, "end": long_type}
    summary_columns = {
        "open_from_outside": bool_type,
        "open_from_inside": bool_type,
        "records_from_outside": long_type,
        "records_from_inside": long_type,
    }
    from_outside = F.col("open_from_outside")
    from_inside = F.col("open_from_inside")
    flipped = F.col("flipped")
    file_window = Window.partitionBy("path").orderBy("end")
    starts_in_quotes = F.lag("inside", default=False).over(file_window)
    return (
        flat_map_files(
            blocks_df, _summarize_block, passthrough_columns | summary_columns
        )
        .filter(F.col("problem").isNull())
        .withColumn(
            "flipped",
            F.count_if(from_outside & ~from_inside).over(file_window) % 2 == 1,
        )
        .withColumn(
            "settled",
            F.last(
                F.when(from_outside == from_inside, from_outside != flipped), True
            ).over(file_window),
        )
        .withColumn("inside", F.coalesce("settled", F.lit(False)) != flipped)
        .withColumn(
            "own",
            F.when(starts_in_quotes, F.col("records_from_inside")).otherwise(
                F.col("records_from_outside")
            ),
        )
        .select(
            *FILE_COLUMNS,
            *passthrough_columns,
            "inside",
            F.sum("own").over(file_window).alias("earlier"),
        )
    )


def _summarize_block(file: BinaryIO, block: dict) -> Iterator[dict]:
    lines = _read_lines(file, block["start"], block["end"])
    summary = {}
    for start_state, in_quotes in (("outside", False), ("inside", True)):
        records = _RECORD.findall(b'"' * in_quotes + lines)
        summary[f"open_from_{start_state}"] = bool(
            records and _ENDS_IN_QUOTES.fullmatch(records[-1])
        )
        summary[f"records_from_{start_state}"] = len(records) - in_quotes
    yield summary


def _read_lines(file: BinaryIO, start: int, end: int) -> bytes:
    """Read the lines that start in the byte range, leaving the file positioned at the next line."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline(end - start + 1)
    lines = file.read(end - file.tell())
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    return lines if start else lines.removeprefix(_UTF8_BOM)


def _read_records(
    file: BinaryIO, start: int, end: int, in_quotes: bool
) -> list[str | None]:
    """Read in full each record that starts in the byte range. A record with an unterminated quote becomes None."""
    records = _RECORD.findall(b'"' * in_quotes + _read_lines(file, start, end))[
        in_quotes:
    ]
    if records and _ENDS_IN_QUOTES.fullmatch(records[-1]):
        resume_offset = file.tell()
        if (record_end := _find_quoted_record_end(file)) is None:
            return [*map(_text, records[:-1]), None]
        file.seek(resume_offset)
        records[-1] += file.read(record_end - resume_offset)
    return list(map(_text, records))


def _find_quoted_record_end(file: BinaryIO) -> int | None:
    """Scan from inside a quoted cell and return the record's end offset, or None if the quote is unterminated.

    Scanned chunks are discarded, so a stray quote doesn't load the rest of a large file into memory.
    """
    while chunk := file.read(_SEARCH_BYTES) + file.readline():
        if not _ENDS_IN_QUOTES.fullmatch(record_tail := _RECORD.match(b'"' + chunk)[0]):
            return file.tell() - len(chunk) + len(record_tail) - 1
    return None


def _text(record: bytes) -> str:
    return record.rstrip(b"\r").decode(errors="replace")


def _read_header(file: BinaryIO, end: int) -> str | None:
    record_chunks = (
        _read_records(file, start, start + _READ_CHUNK_BYTES, False)
        for start in range(0, end, _READ_CHUNK_BYTES)
    )
    return next(filter(None, record_chunks), [None])[0]


def _read_block(file: BinaryIO, block: dict) -> Iterator[dict]:
    end = min(block["end"], block.get("length", block["end"]))
    records = _read_records(file, block["start"], end, block["inside"])
    record_offset = block["earlier"]
    if not records:
        if not record_offset and end == block.get("length", end):
            yield {}
        return
    for index in (index for index, record in enumerate(records) if record is None):
        yield {
            "problem": f"record {record_offset + index} has a quote that is never closed"
        }
    if (
        header := _read_header(file, block["start"]) if record_offset else records[0]
    ) is not None:
        for chunk_start in range(0, len(records), _RECORDS_PER_ROW):
            yield {
                "header": header,
                "first_no": record_offset + chunk_start,
                "records": records[chunk_start : chunk_start + _RECORDS_PER_ROW],
            }


def _read_records_from_blocks(blocks_df: DataFrame) -> DataFrame:
    return flat_map_files(
        blocks_df,
        _read_block,
        {
            "header": pa.string(),
            "first_no": pa.int64(),
            "records": pa.list_(pa.string()),
        },
    )
