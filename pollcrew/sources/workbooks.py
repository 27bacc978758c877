"""Read the first sheet of .xlsx and .xls workbooks. The format is detected from the content, not the extension."""

import re
import struct
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import count, islice
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame

from pollcrew.sources.compound_files import SIGNATURE
from pollcrew.sources.files import UnreadableFileError, flat_map_files
from pollcrew.sources.legacy_workbooks import read_xls_rows
from pollcrew.sources.workbook_cells import (
    ISO_DATE,
    TEXT,
    Cell,
    number_cell,
    classify_number_format,
    boolean_cell,
)

# XLSX cell type codes, excluding the types that store their string in the cell itself.
_NUMBER = "n"
_SHARED_TEXT = "s"
_ISO_DATE = "d"
_TRUTH = "b"
_ERROR = "e"

_CHARACTER_ESCAPES = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    RuntimeError,
)

_RECORDS_PER_ROW = 1000
_RECORD_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))


def records_of_files(files_df: DataFrame) -> DataFrame:
    """Read the listed workbooks into batches of consecutive `records`, each with its sheet's `header` and `first_no`.

    The first non-empty row is the header and record 0. Empty rows and cells without a header are
    skipped. A corrupt or password-protected workbook is reported in `problem` and yields no records.
    """
    return flat_map_files(
        files_df,
        _read_workbook,
        {
            "header": _RECORD_TYPE,
            "first_no": pa.int64(),
            "records": pa.list_(_RECORD_TYPE),
        },
    )


def _read_workbook(file: BinaryIO, described: dict) -> Iterator[dict]:
    try:
        rows = _read_first_sheet_rows(file) if described["length"] else iter(())
        batch = list(islice(rows, _RECORDS_PER_ROW))
        # If the sheet exceeds one batch, parse all of it to detect corruption before yielding, then read it again.
        if deque(rows, maxlen=1):
            rows = islice(_read_first_sheet_rows(file), _RECORDS_PER_ROW, None)
    except UnreadableFileError:
        raise
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError("it is damaged or no workbook") from error
    if not batch:
        yield {}
        return
    header = batch[0]
    for first_record_no in count(0, _RECORDS_PER_ROW):
        records = [[row.get(column_index) for column_index in header] for row in batch]
        yield {
            "header": list(header.values()),
            "first_no": first_record_no,
            "records": records,
        }
        if not (batch := list(islice(rows, _RECORDS_PER_ROW))):
            return


def _read_first_sheet_rows(file: BinaryIO) -> Iterator[dict[int, Cell]]:
    """Return the first sheet's non-empty rows, each as a mapping of column index to non-empty cell."""
    file.seek(0)
    if file.read(len(SIGNATURE)) == SIGNATURE:
        return read_xls_rows(file)
    return filter(None, _read_xlsx_rows(ZipFile(file)))


def _read_xlsx_rows(workbook: ZipFile) -> Iterator[dict[int, Cell]]:
    rel_id = [
        value
        for key, value in _find_elements(workbook, "workbook.xml", "{*}sheets/*")[
            0
        ].items()
        if key.endswith("}id")
    ][0]
    target = {
        entry.get("Id"): entry.get("Target", "")
        for entry in _find_elements(workbook, "_rels/workbook.xml.rels", "*")
    }[rel_id]
    shared_strings = list(
        map(_read_rich_text, _find_elements(workbook, "sharedStrings.xml", "{*}si"))
    )
    number_kinds = _read_number_kinds(workbook)

    def parse_cell(cell: ElementTree.Element, namespace: str) -> Cell:
        cell_type = cell.get("t", _NUMBER)
        value = cell.findtext(f"{namespace}v")
        if not value or cell_type == _ERROR:
            return TEXT, "".join(map(_read_rich_text, cell.findall(f"{namespace}is")))
        if cell_type == _SHARED_TEXT:
            return TEXT, shared_strings[int(value)]
        if cell_type == _NUMBER:
            return number_cell(
                number_kinds.get(int(cell.get("s", 0)), TEXT), float(value)
            )
        if cell_type == _TRUTH:
            return boolean_cell(value not in ("0", "false"))
        return (ISO_DATE, value) if cell_type == _ISO_DATE else (TEXT, _unescape(value))

    with workbook.open(
        target[1:] if target.startswith("/") else f"xl/{target}"
    ) as sheet:
        for _, element in ElementTree.iterparse(sheet):
            if element.tag.endswith("}row"):
                row, column_index, namespace = {}, 0, element.tag.removesuffix("row")
                for cell in element.findall(f"{namespace}c"):
                    column_index = (
                        _parse_column_index(cell.get("r", "")) or column_index + 1
                    )
                    if (parsed_cell := parse_cell(cell, namespace))[1]:
                        row[column_index] = parsed_cell
                element.clear()
                yield row


def _find_elements(
    workbook: ZipFile, part: str, xpath: str
) -> list[ElementTree.Element]:
    return (
        ElementTree.fromstring(workbook.read(f"xl/{part}")).findall(xpath)
        if f"xl/{part}" in workbook.namelist()
        else []
    )


def _read_number_kinds(workbook: ZipFile) -> dict[int, str]:
    """Map each cell style index to the cell kind implied by its number format."""
    uses_1904 = any(
        entry.get("date1904") in ("1", "true")
        for entry in _find_elements(workbook, "workbook.xml", "{*}workbookPr")
    )
    formats = {
        int(custom_format.get("numFmtId", "")): custom_format.get("formatCode", "")
        for custom_format in _find_elements(workbook, "styles.xml", "{*}numFmts/*")
    }
    styles = enumerate(_find_elements(workbook, "styles.xml", "{*}cellXfs/*"))
    return {
        index: classify_number_format(int(style.get("numFmtId", 0)), formats, uses_1904)
        for index, style in styles
    }


def _parse_column_index(cell_ref: str) -> int:
    """Return a cell reference's 1-based column index (1 for 'A7', 28 for 'AB7'), or 0 if it has no column."""
    return sum(
        (ord(letter) - ord("@")) * 26**power
        for power, letter in enumerate(cell_ref.rstrip("0123456789")[::-1])
    )


def _read_rich_text(item: ElementTree.Element) -> str:
    runs = [item, *(run for run in item if run.tag.endswith("}r"))]
    return _unescape(
        "".join(
            child.text or ""
            for run in runs
            for child in run
            if child.tag.endswith("}t")
        )
    )


def _unescape(text: str) -> str:
    """Decode escape sequences such as '_x000D_', which XLSX uses for characters that XML cannot store."""
    return _CHARACTER_ESCAPES.sub(
        lambda match: bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        ),
        text,
    )
