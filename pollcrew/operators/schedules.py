"""Roster views by time and by volunteer: shifts, coverage gaps, double bookings and history.

A day has only 28 half-hour slots, so a volunteer's or precinct's slots fit in one integer bitmask. Runs of
consecutive slots are extracted from the bitmask after a single aggregation, with no sort or window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.numbers import null_to_zero
from pollcrew.functions.times import slot_number, slot_start_minute
from pollcrew.model import (
    BACKUP,
    CONTACT_COLUMNS,
    DAY_SLOTS,
    GREETER_SLOTS,
    PRECINCT_IDENTITY,
    PROPOSED,
)
from pollcrew.operators.coverage import is_filled
from pollcrew.operators.master import deduplicate_by_volunteer_key
from pollcrew.operators.roster import Seat, is_greeter
from pollcrew.operators.signups import has_volunteer_name
from pollcrew.relational.grouping import union_all
from pollcrew.relational.lookup import lookup_join
from pollcrew.session import stored

_GREETER_SLOTS_MASK = sum(1 << DAY_SLOTS.index(minute) for minute in GREETER_SLOTS)


def _slot_bit() -> Column:
    """Return the bit for a row's half-hour slot, or null if `slot_time` is not a slot label."""
    return F.call_function("shiftleft", F.lit(1), slot_number(F.col("slot_time")))


def _runs(slot_mask: Column) -> Column:
    """Generate one (`start_minute`, `end_minute`) row per run of consecutive set bits."""
    bit_positions = F.sequence(F.lit(0), F.lit(len(DAY_SLOTS)))
    shifted_mask = F.shiftleft(slot_mask, 1)

    def mask_to_minutes(mask: Column) -> Column:
        return F.transform(
            F.filter(bit_positions, lambda position: F.bit_get(mask, position) == 1),
            slot_start_minute,
        )

    starts = mask_to_minutes(slot_mask.bitwiseAND(F.bitwise_not(shifted_mask)))
    ends = mask_to_minutes(shifted_mask.bitwiseAND(F.bitwise_not(slot_mask)))
    return F.inline(F.arrays_zip(starts, ends)).alias("start_minute", "end_minute")


def find_coverage_gaps(roster: DataFrame) -> DataFrame:
    """Find the intervals within greeter hours in which a precinct has no proposed greeter."""
    is_covered = is_greeter() & is_filled() & (F.col("assignment_type") == PROPOSED)
    return (
        roster.dropna(subset=PRECINCT_IDENTITY)
        .groupBy(*PRECINCT_IDENTITY)
        .agg(null_to_zero(F.bit_or(F.when(is_covered, _slot_bit()))).alias("covered"))
        .select(
            *PRECINCT_IDENTITY,
            _runs(F.bitwise_not("covered").bitwiseAND(_GREETER_SLOTS_MASK))
        )
    )


def build_volunteer_schedules(roster: DataFrame) -> DataFrame:
    """Merge each volunteer's consecutive half-hour slots at a precinct into continuous shifts."""
    keys = ["volunteer_key", *PRECINCT_IDENTITY, "assignment_type"]
    return (
        roster.dropna(subset=PRECINCT_IDENTITY)
        .filter(has_volunteer_name() & F.col("assignment_type").isin(PROPOSED, BACKUP))
        .groupBy(*keys)
        .agg(null_to_zero(F.bit_or(_slot_bit())).alias("held"))
        .select(*keys, _runs(F.col("held")))
    )


def find_double_bookings(roster: DataFrame) -> DataFrame:
    """Find volunteers who are proposed for multiple seats in the same slot."""
    return (
        roster.dropna(subset=[*PRECINCT_IDENTITY, "role_name"])
        .filter(
            has_volunteer_name()
            & (F.col("assignment_type") == PROPOSED)
            & (F.col("slot_time") != "")
        )
        .groupBy("volunteer_key", "slot_time")
        .agg(
            F.count_distinct(*PRECINCT_IDENTITY, "role_name").alias("seats"),
            F.count_distinct(*PRECINCT_IDENTITY).alias("precincts"),
        )
        .filter(F.col("seats") > 1)
    )


def volunteer_history(
    volunteer_master: DataFrame, roster: DataFrame, volunteer_key: str | None = None
) -> DataFrame:
    """Return the details, seats and totals of every known volunteer, or only of `volunteer_key` if given.

    The result has one row per assigned seat, and a single row for each volunteer with no assignments.
    """
    volunteer_filter = (
        has_volunteer_name()
        if volunteer_key is None
        else has_volunteer_name() & (F.col("volunteer_key") == volunteer_key)
    )
    seat_columns = [*PRECINCT_IDENTITY, *Seat._fields]
    total_columns = ["total_assignments", "unique_precincts"]
    seats = roster.filter(volunteer_filter).select("volunteer_key", *seat_columns)
    totals = seats.groupBy("volunteer_key").agg(
        F.count("*").alias("total_assignments"),
        F.count_distinct("precinct").alias("unique_precincts"),
    )
    details = deduplicate_by_volunteer_key(
        volunteer_master.filter(volunteer_filter)
    ).select("volunteer_key", *CONTACT_COLUMNS, "past_volunteer_count")
    volunteers = stored(
        details.join(totals, "volunteer_key", "left").fillna(0, total_columns)
    )

    # Use an inner join and a union: an outer join could not split a skewed key (a coordinator's seats) across tasks.
    assigned = lookup_join(seats, volunteers, ["volunteer_key"], "inner")
    unassigned = volunteers.filter(F.col("total_assignments") == 0)
    return union_all([assigned, unassigned]).select(
        *details.columns, *seat_columns, *total_columns
    )
