"""Format-independent representation of workbook cells as (kind, value) string pairs."""

import re
from collections.abc import Mapping
from itertools import chain

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Cell = tuple[str, str]

TEXT = "text"
ISO_DATE = "iso_date"
DAYS_FROM_1900 = "days_from_1900"
DAYS_FROM_1904 = "days_from_1904"

# Defined by the Excel formats: the built-in date format IDs, the days from each date system's epoch to the
# Unix epoch, and the serial number that the 1900 date system assigns to the nonexistent 29 February 1900.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_DAYS_TO_1970 = {DAYS_FROM_1900: 25_569, DAYS_FROM_1904: 24_107}
_PHANTOM_LEAP_DAY = 60

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_MAX_SERIAL_DAY = 2_950_000


def classify_number_format(
    format_id: int, custom_formats: Mapping[int, str], uses_1904: bool
) -> str:
    """Return the cell kind for a number format: the workbook's serial date kind for dates, otherwise TEXT."""
    if format_id in custom_formats:
        is_date = re.search(
            "[dmyhs]",
            _FORMAT_LITERALS.sub("", custom_formats[format_id]),
            re.IGNORECASE,
        )
    else:
        is_date = format_id in _DATE_FORMAT_IDS
    return (DAYS_FROM_1904 if uses_1904 else DAYS_FROM_1900) if is_date else TEXT


def number_cell(kind: str, value: float) -> Cell:
    """Build a cell with the number's shortest decimal form, so phone numbers never use scientific notation."""
    return kind, np.format_float_positional(value + 0.0, trim="-")


def boolean_cell(value: bool) -> Cell:
    """Build a text cell containing 'True' or 'False'."""
    return TEXT, str(value)


def cells(record: Column | str) -> Column:
    """Convert a record's cells to strings, with dates in the exports' format and rounded to the nearest second."""

    def format_cell(cell: Column) -> Column:
        kind, value = cell["kind"], cell["value"]
        days = value.try_cast("double")
        epoch_offset = F.create_map(*map(F.lit, chain(*_DAYS_TO_1970.items())))[kind]
        leap_day_correction = (
            (kind == DAYS_FROM_1900) & (days < _PHANTOM_LEAP_DAY)
        ).cast("int")
        seconds = F.round((days + leap_day_correction - epoch_offset) * 86_400).cast(
            "long"
        )
        serial_timestamp = F.lit("1970-01-01").cast("timestamp_ntz") + seconds.cast(
            "interval second"
        )
        iso_timestamp = value.try_cast("timestamp_ntz") + F.expr("INTERVAL 0.5 SECOND")
        return (
            F.when(
                kind == ISO_DATE,
                F.coalesce(iso_timestamp.cast("string").substr(1, 19), value),
            )
            .when(
                epoch_offset.isNotNull() & days.between(0, _MAX_SERIAL_DAY),
                serial_timestamp.cast("string"),
            )
            .otherwise(value)
        )

    return F.transform(record, format_cell)
