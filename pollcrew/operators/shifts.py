"""Parsing shift times from sign-ups and splitting shifts into half-hour slots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.times import (
    at_second_of_day,
    item_time_range,
    parse_timestamp,
    second_of_day,
    slot_label,
)
from pollcrew.model import DAY_END, DAY_START, GREETER_SLOTS, SLOT_MINUTES

SHIFT_FIELDS = ("start_datetime", "end_datetime", "item_text")


def with_shift(signups: DataFrame) -> DataFrame:
    """Replace the `SHIFT_FIELDS` with `start_at` and the shift's start and end in seconds since midnight.

    A time range in `item_text` takes precedence over the start and end columns, which often span the whole day.
    `shift_start` is null if the shift date is unknown, and `shift_end` is null if the end time is unknown.
    """
    item_start, item_end = item_time_range("item_text")
    parsed = signups.withColumn("start_at", parse_timestamp("start_datetime"))
    start = F.coalesce(item_start * 60, second_of_day("start_at"))
    end = F.coalesce(item_end * 60, second_of_day(parse_timestamp("end_datetime")))
    return parsed.withColumns(
        {"shift_start": F.when(F.col("start_at").isNotNull(), start), "shift_end": end}
    ).drop(*SHIFT_FIELDS)


def _clamp_to_election_day() -> tuple[Column, Column]:
    return F.greatest("shift_start", F.lit(DAY_START * 60)), F.least(
        "shift_end", F.lit(DAY_END * 60)
    )


def has_slots() -> Column:
    """Return whether the shift overlaps election day hours."""
    start, end = _clamp_to_election_day()
    return (
        F.col("shift_start").isNotNull()
        & F.col("shift_end").isNotNull()
        & (start < end)
    )


def slot_start_seconds() -> Column:
    """Return slot start times in seconds since midnight, aligned to the shift start (e.g. 6:15, then 6:45)."""
    start, end = _clamp_to_election_day()
    return F.when(has_slots(), F.sequence(start, end - 1, F.lit(SLOT_MINUTES * 60)))


def slot_minute(second: Column) -> Column:
    """Convert a slot's start time from seconds to whole minutes since midnight."""
    return F.floor(second / 60).cast("int")


def needs_greeters(minute: Column) -> Column:
    """Return whether a greeter slot starts at the given minute of the day."""
    return (minute % SLOT_MINUTES == 0) & minute.between(
        GREETER_SLOTS[0], GREETER_SLOTS[-1]
    )


def greeter_slot_bitmask() -> Column:
    """Return a bitmask of the shift's greeter slots (one bit per half-hour since midnight), or 0 if it has none."""
    start, end = _clamp_to_election_day()
    slot_seconds = SLOT_MINUTES * 60
    one = F.lit(1).cast("long")
    shift_start_slot = F.floor(start / slot_seconds)
    first_slot = F.greatest(shift_start_slot, F.lit(GREETER_SLOTS[0] // SLOT_MINUTES))
    last_slot = F.least(
        shift_start_slot + F.floor((end - 1 - start) / slot_seconds),
        F.lit(GREETER_SLOTS[-1] // SLOT_MINUTES),
    )
    start_bit, stop_bit = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in (first_slot, last_slot + 1)
    )
    is_on_grid = slot_minute(start) % SLOT_MINUTES == 0
    return F.when(
        has_slots() & is_on_grid & (first_slot <= last_slot), stop_bit - start_bit
    ).otherwise(0)


def has_slot_bit(mask_column: str) -> Column:
    """Return whether the bit for `slot_minute` is set in `mask_column`, encoded as in `greeter_slot_bitmask`."""
    return F.getbit(mask_column, (F.col("slot_minute") / SLOT_MINUTES).cast("int")) == 1


def with_slots(shifts: DataFrame) -> DataFrame:
    """Explode each shift into one row per slot, adding `slot_minute`, `slot_time` and `slot_start`."""
    second = F.col("slot_second")
    return shifts.withColumn(
        "slot_second", F.explode(slot_start_seconds())
    ).withColumns(
        {
            "slot_minute": slot_minute(second),
            "slot_time": slot_label(slot_minute(second)),
            "slot_start": at_second_of_day("start_at", second),
        }
    )
