"""Column expressions for timestamps, times of day and slot labels. All use UTC regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollcrew.model import DAY_SLOTS, DAY_START, SLOT_MINUTES, clock_label

SECONDS_PER_DAY = 24 * 60 * 60

# Formats used in exports: 2024-03-25 18:00:00, 3/25/2024 6:00 PM and 03/25/2024 18:00.
_TIMESTAMP_FORMATS = "[yyyy-MM-dd HH:mm:ss][M/d/yyyy [h:mm a][H:mm]]"
_YEAR = "(?!0000)[0-9]{4}"
_TIMESTAMP_PATTERN = (
    rf"(?U)^\s*+({_YEAR}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    rf"|[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR} [0-9]{{1,2}}:[0-9]{{2}}(?: [AaPp][Mm])?)\s*+\z"
)

# Match the first two numbers in an item if both are valid 12-hour times.
_CLOCK_TIME = "(0?[1-9]|1[0-2])(?::([0-5][0-9]))? *+(?:am|(pm))"
_TIME_RANGE = f"(?i)^[^0-9]*+{_CLOCK_TIME}[^0-9]*+{_CLOCK_TIME}"


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in any of the export formats as UTC, returning null for other input."""
    # Spark's parser throws internally on invalid input, so filter out malformed values with a regex first.
    candidate = F.nullif(F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit(""))
    return F.try_to_timestamp(
        F.concat(candidate, F.lit("Z")), F.lit(f"{_TIMESTAMP_FORMATS}X")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def second_of_day(timestamp: Column | str) -> Column:
    """Return a timestamp's time of day in seconds since midnight."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)).cast("int")


def at_second_of_day(timestamp: Column | str, seconds: Column) -> Column:
    """Return the timestamp at `seconds` after midnight on the same date."""
    return F.timestamp_seconds(
        F.unix_seconds(timestamp) - second_of_day(timestamp) + seconds
    )


def item_time_range(item: Column | str) -> tuple[Column, Column]:
    """Start and end, in minutes after midnight, of an item such as '12pm to 3:00 PM'.

    Both are null unless the item's first two numbers each carry am or pm, so '6-8am' and
    'Shift 1: 6am-9am' state no range.
    """

    def extract_minutes(first_group: int) -> Column:
        hour, minute, pm = (
            F.regexp_extract(item, _TIME_RANGE, first_group + i) for i in range(3)
        )
        hour_24 = hour.cast("int") % 12 + F.when(pm == "", 0).otherwise(12)
        return F.when(
            F.rlike(item, F.lit(_TIME_RANGE)),
            hour_24 * 60 + F.lpad(minute, 2, "0").cast("int"),
        )

    return extract_minutes(1), extract_minutes(4)


def slot_label(minute: Column) -> Column:
    """Format minutes after midnight as a roster slot label, such as '6:15 AM'."""
    hour = F.floor(minute / 60)
    return F.concat(
        ((hour + 11) % 12 + 1).cast("string"),
        F.lit(":"),
        F.lpad((minute % 60).cast("string"), 2, "0"),
        F.when(hour < 12, " AM").otherwise(" PM"),
    )


def slot_number(label: Column) -> Column:
    """Return the half-hour slot index of a label (0 for '5:30 AM'), or null for an unknown label."""
    position = F.array_position(
        F.lit([clock_label(minute) for minute in DAY_SLOTS]), label
    )
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def slot_start_minute(number: Column) -> Column:
    """Convert a `slot_number` to the slot's start time in minutes after midnight."""
    return number * SLOT_MINUTES + DAY_START
