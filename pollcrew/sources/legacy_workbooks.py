"""Read the first sheet of Excel 97-2003 workbooks (BIFF8, specified in [MS-XLS]).

The format limits a sheet to 65,536 rows, so the whole sheet is loaded into memory.
"""

import struct
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import BinaryIO

from pollcrew.sources.compound_files import CompoundFile
from pollcrew.sources.files import UnreadableFileError
from pollcrew.sources.workbook_cells import (
    TEXT,
    Cell,
    number_cell,
    classify_number_format,
    boolean_cell,
)


class _RecordType(IntEnum):
    """The BIFF8 record types used by this reader, with their IDs from the specification."""

    FORMULA = 0x0006
    END = 0x000A
    DATE_1904 = 0x0022
    PASSWORD = 0x002F
    CONTINUE = 0x003C
    SHEET = 0x0085
    SHORT_NUMBERS = 0x00BD
    RICH_LABEL = 0x00D6
    CELL_STYLE = 0x00E0
    SHARED_TEXTS = 0x00FC
    SHARED_LABEL = 0x00FD
    NUMBER = 0x0203
    LABEL = 0x0204
    TRUTH_OR_ERROR = 0x0205
    FORMULA_TEXT = 0x0207
    SHORT_NUMBER = 0x027E
    NUMBER_FORMAT = 0x041E
    BEGIN = 0x0809


# Also from the specification: the BIFF version, string option flags and formula result type markers.
_BIFF8 = 0x0600
_WIDE, _PHONETIC, _RICH = 0x01, 0x04, 0x08
_NO_NUMBER, _TRUTH_RESULT = b"\xff\xff", 1

_PASSWORD_PROTECTED_MESSAGE = "it is locked by a password"
_UNSUPPORTED_VERSION_MESSAGE = "it is older than Excel 97; save it as .xlsx"


class _Record:
    """Sequential reader for a record's payload, including its CONTINUE records."""

    def __init__(self, kind: int, payload: bytes):
        self.kind = kind
        self.pieces = deque([payload])
        self._at = 0

    def take(self, num_bytes: int) -> bytes:
        data = b""
        while len(data) < num_bytes:
            self._move_on()
            chunk = self.pieces[0][self._at : self._at + num_bytes - len(data)]
            data, self._at = data + chunk, self._at + len(chunk)
        return data

    def unpack(self, fmt: str) -> tuple:
        return struct.unpack(f"<{fmt}", self.take(struct.calcsize(f"<{fmt}")))

    def text(self) -> str:
        """Read a string, skipping its formatting. Each CONTINUE record it spans redeclares the character width."""
        remaining, flags = self.unpack("HB")
        (num_runs,) = self.unpack("H") if flags & _RICH else (0,)
        (phonetic_bytes,) = self.unpack("I") if flags & _PHONETIC else (0,)
        utf16 = b""
        while remaining:
            if self._move_on():
                (flags,) = self.take(1)
            width = 2 if flags & _WIDE else 1
            count = min(
                remaining, (len(self.pieces[0]) - self._at + width - 1) // width
            )
            chunk = self.take(count * width)
            utf16 = utf16 + (
                chunk if width == 2 else chunk.decode("latin-1").encode("utf-16-le")
            )
            remaining = remaining - count
        self.take(4 * num_runs + phonetic_bytes)
        return utf16.decode("utf-16-le", "replace")

    def _move_on(self) -> bool:
        """Advance to the next payload if the current one is exhausted, and return whether it was."""
        if is_exhausted := self._at == len(self.pieces[0]):
            self.pieces.popleft()
            self._at = 0
        return is_exhausted


@dataclass
class _WorkbookGlobals:
    """Workbook-level data shared by all sheets."""

    first_sheet: int
    texts: list[str]
    number_kinds: list[str]

    def number(self, style_index: int, value: float) -> Cell:
        return number_cell(
            (
                self.number_kinds[style_index]
                if style_index < len(self.number_kinds)
                else TEXT
            ),
            value,
        )


def read_xls_rows(file: BinaryIO) -> Iterator[dict[int, Cell]]:
    """Return the first sheet's rows in order, each as a mapping of column index to non-empty cell."""
    container = CompoundFile(file)
    if (stream := container.stream("Workbook")) is None:
        if container.stream("EncryptionInfo") is not None:
            raise UnreadableFileError(_PASSWORD_PROTECTED_MESSAGE)
        if container.stream("Book") is not None:
            raise UnreadableFileError(_UNSUPPORTED_VERSION_MESSAGE)
        raise ValueError("the compound file holds no workbook")
    workbook_globals = _read_globals(stream)
    rows = defaultdict(dict)
    for row, column, cell in _iter_cells(
        _iter_records(stream, workbook_globals.first_sheet), workbook_globals
    ):
        if cell[1]:
            rows[row][column] = cell
    return (dict(sorted(rows[row].items())) for row in sorted(rows))


def _iter_records(stream: bytes, offset: int) -> Iterator[_Record]:
    """Yield the records of the substream at `offset`, skipping nested substreams such as charts."""
    kind, _, version = struct.unpack_from("<3H", stream, offset)
    if kind != _RecordType.BEGIN:
        raise ValueError("a part of the workbook doesn't begin where it should")
    if version != _BIFF8 and not offset:
        raise UnreadableFileError(_UNSUPPORTED_VERSION_MESSAGE)
    depth, record = 0, None
    while True:
        kind, size = struct.unpack_from("<2H", stream, offset)
        payload = stream[offset + 4 : offset + 4 + size]
        offset = offset + 4 + size
        if kind == _RecordType.CONTINUE:
            record.pieces.append(payload)
            continue
        if depth == 1:
            yield record
        depth = depth + (kind == _RecordType.BEGIN) - (kind == _RecordType.END)
        record = _Record(kind, payload)
        if not depth:
            return


def _read_globals(stream: bytes) -> _WorkbookGlobals:
    sheet_offsets, shared_strings, format_ids, formats, uses_1904 = (
        [],
        [],
        [],
        {},
        False,
    )
    for record in _iter_records(stream, 0):
        match record.kind:
            case _RecordType.PASSWORD:
                raise UnreadableFileError(_PASSWORD_PROTECTED_MESSAGE)
            case _RecordType.DATE_1904:
                uses_1904 = record.unpack("H") == (1,)
            case _RecordType.NUMBER_FORMAT:
                (format_id,) = record.unpack("H")
                formats[format_id] = record.text()
            case _RecordType.CELL_STYLE:
                format_ids += record.unpack("2xH")
            case _RecordType.SHEET:
                sheet_offsets += record.unpack("I")
            case _RecordType.SHARED_TEXTS:
                shared_strings = [record.text() for _ in range(*record.unpack("4xI"))]
    return _WorkbookGlobals(
        sheet_offsets[0],
        shared_strings,
        [
            classify_number_format(format_id, formats, uses_1904)
            for format_id in format_ids
        ],
    )


def _iter_cells(
    records: Iterator[_Record], workbook_globals: _WorkbookGlobals
) -> Iterator[tuple[int, int, Cell]]:
    """Yield (row, column, cell) for each cell in a sheet, skipping errors and blanks."""
    formula_position = None
    for record in records:
        match record.kind:
            case _RecordType.SHARED_LABEL:
                row, column, value = record.unpack("2H2xI")
                yield row, column, (TEXT, workbook_globals.texts[value])
            case _RecordType.LABEL | _RecordType.RICH_LABEL:
                yield *record.unpack("2H2x"), (TEXT, record.text())
            case _RecordType.NUMBER:
                row, column, style_index, value = record.unpack("3Hd")
                yield row, column, workbook_globals.number(style_index, value)
            case _RecordType.SHORT_NUMBER | _RecordType.SHORT_NUMBERS:
                row, first_column = record.unpack("2H")
                for column in range(
                    first_column, first_column + (len(record.pieces[0]) - 4) // 6
                ):
                    style_index, rk = record.unpack("Hi")
                    yield row, column, workbook_globals.number(
                        style_index, _decode_rk_number(rk)
                    )
            case _RecordType.TRUTH_OR_ERROR:
                row, column, bool_value, is_error = record.unpack("2H2x2?")
                if not is_error:
                    yield row, column, boolean_cell(bool_value)
            case _RecordType.FORMULA:
                *formula_position, style_index, result = record.unpack("3H8s")
                if not result.endswith(_NO_NUMBER):
                    yield *formula_position, workbook_globals.number(
                        style_index, *struct.unpack("<d", result)
                    )
                elif result[0] == _TRUTH_RESULT:
                    yield *formula_position, boolean_cell(bool(result[2]))
            case _RecordType.FORMULA_TEXT if formula_position:
                yield *formula_position, (TEXT, record.text())


def _decode_rk_number(rk: int) -> float:
    """Decode an RK number.

    The upper 30 bits are an integer if bit 1 is set, otherwise the most significant bits of a double.
    If bit 0 is set, the value is divided by 100.
    """
    value = rk >> 2 if rk & 2 else struct.unpack("<d", struct.pack("<4xi", rk & ~3))[0]
    return value / 100 if rk & 1 else float(value)
