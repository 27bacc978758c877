"""Roster construction: every seat at every precinct, with its assigned volunteer."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew import model
from pollcrew.functions.text import null_to_empty
from pollcrew.functions.times import slot_number
from pollcrew.model import BACKUP, UNASSIGNED, PRECINCT_IDENTITY, PROPOSED, clock_label
from pollcrew.operators.master import get_roster_details
from pollcrew.operators.precincts import (
    get_distinct_precincts,
    get_precinct_addresses,
    precinct_master,
)
from pollcrew.operators.roles import current_assignments
from pollcrew.operators.signups import has_volunteer_name
from pollcrew.relational.lookup import repartition_by_group, lookup_join


class Seat(NamedTuple):
    assignment_type: str
    slot_time: str
    role_name: str


SPECIAL_SEATS = (
    Seat(PROPOSED, "", model.CAPTAIN),
    Seat(PROPOSED, "", model.EQUIPMENT_DROP),
    Seat(PROPOSED, "", model.EQUIPMENT_PICKUP),
    *(
        Seat(assignment_type, clock_label(model.DAY_START), model.OPENER)
        for assignment_type in (PROPOSED, BACKUP)
    ),
    *(
        Seat(assignment_type, clock_label(model.DAY_END), model.CLOSER)
        for assignment_type in (PROPOSED, BACKUP)
    ),
)
ALL_SEATS = SPECIAL_SEATS + tuple(
    Seat(assignment_type, clock_label(minute), f"{model.GREETER} {index + 1}")
    for minute in model.GREETER_SLOTS
    for assignment_type in (PROPOSED, BACKUP)
    for index in range(model.GREETERS_PER_TYPE)
)
PROPOSED_SEATS = tuple(seat for seat in ALL_SEATS if seat.assignment_type == PROPOSED)

# Default values of the volunteer columns for an open seat.
OPEN_SEAT_DEFAULTS = {
    "volunteer_key": UNASSIGNED,
    "volunteer_name": UNASSIGNED,
    "past_count": 0,
    "last_signup_date": "",
}
UNSET_ELECTION_DATE = "TBD"

SEAT_ASSIGNMENT_COLUMNS = (*PRECINCT_IDENTITY, *Seat._fields, "volunteer_key")


def is_greeter() -> Column:
    """Return whether a roster row is a greeter seat."""
    return F.col("role_name").startswith(model.GREETER)


def with_seats(df: DataFrame, seats: Sequence[Seat] = ALL_SEATS) -> DataFrame:
    """Explode each row into one row per seat."""
    fields = ", ".join(f"{name}: string" for name in Seat._fields)
    seat_array = F.from_json(
        F.lit(json.dumps([seat._asdict() for seat in seats])),
        f"array<struct<{fields}>>",
    )
    return df.select("*", F.inline(seat_array))


def build_seat_assignments(
    precincts: DataFrame, assignments: DataFrame, greeters: DataFrame | None = None
) -> DataFrame:
    """Return the seats filled by role assignments at listed precincts, plus any greeter assignments.

    Openers and closers fill both the proposed and the backup seat for their role.
    """
    role_assignments = current_assignments(assignments).filter(
        F.col("volunteer_key") != UNASSIGNED
    )
    valid_assignments = lookup_join(
        role_assignments,
        get_distinct_precincts(precinct_master(precincts)),
        PRECINCT_IDENTITY,
        "left_semi",
    )
    seats = with_seats(
        valid_assignments.withColumnRenamed("role_name", "promised_role"), SPECIAL_SEATS
    )
    role_seats = seats.filter(F.col("role_name") == F.col("promised_role")).select(
        *SEAT_ASSIGNMENT_COLUMNS
    )
    return (
        role_seats
        if greeters is None
        else role_seats.unionByName(greeters.select(*SEAT_ASSIGNMENT_COLUMNS))
    )


def build_staffed_roster(
    precincts: DataFrame,
    seat_assignments: DataFrame,
    volunteer_master: DataFrame,
    seats: Sequence[Seat] = ALL_SEATS,
) -> DataFrame:
    """Return one row per precinct list entry and seat, filled from `build_seat_assignments` output or left open.

    Each precinct's assignees (at most one per seat) are aggregated into a single map and joined before
    the seats are exploded, so the full roster with all its open seats is never shuffled.
    """
    seat_key = F.concat_ws("|", *Seat._fields)
    assignees = (
        _with_volunteer_details(seat_assignments, volunteer_master)
        .groupBy(*PRECINCT_IDENTITY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(seat_key, F.struct(*OPEN_SEAT_DEFAULTS)))
            ).alias("holders")
        )
    )
    entries = get_precinct_addresses(precincts)
    entries = lookup_join(
        entries, get_distinct_precincts(precinct_master(precincts)), PRECINCT_IDENTITY
    )
    # The maps are by far the larger side of the join, so repartition the entries to match their partitioning.
    entries = repartition_by_group(entries, *PRECINCT_IDENTITY).join(
        assignees.hint("merge"), list(PRECINCT_IDENTITY), "left"
    )

    # If a precinct has duplicate entries, assign its greeters to the first entry only.
    assignee = F.when(
        ~is_greeter() | (F.col("line_no") == F.col("precinct_line")),
        F.try_element_at("holders", seat_key),
    )
    return (
        with_seats(entries, seats)
        .withColumn("holder", assignee)
        .withColumns(
            {
                name: F.coalesce(f"holder.{name}", F.lit(default))
                for name, default in OPEN_SEAT_DEFAULTS.items()
            }
        )
        .withColumns(
            {
                "election_date": F.lit(UNSET_ELECTION_DATE),
                "precinct_number_name": F.col("precinct"),
            }
        )
        .select("line_no", *model.ROSTER_COLUMNS)
    )


def _with_volunteer_details(
    seat_assignments: DataFrame, volunteer_master: DataFrame
) -> DataFrame:
    """Join volunteer master details. Unmatched greeters get their key as a name and a count of 1 for this sign-up."""
    return lookup_join(
        seat_assignments, get_roster_details(volunteer_master), ["volunteer_key"]
    ).withColumns(
        {
            "volunteer_name": F.coalesce(
                "volunteer_name", F.when(is_greeter(), F.col("volunteer_key"))
            ),
            "past_count": F.coalesce("past_count", F.when(is_greeter(), 1)),
        }
    )


def build_blank_template(roster: DataFrame) -> DataFrame:
    """Reset every roster seat to open, producing a sign-up sheet for the next election."""
    dtypes = dict(roster.dtypes)
    defaults = {
        name: F.lit(default).cast(dtypes[name])
        for name, default in OPEN_SEAT_DEFAULTS.items()
    }
    return roster.withColumns(defaults).select(*model.ROSTER_COLUMNS)


def roster_sort_order() -> list[Column]:
    """Return the sort keys for roster exports: proposed seats before backups, then by precinct and time of day."""
    assignment_type = F.col("assignment_type")
    keys = [
        F.when(assignment_type == PROPOSED, 0).when(assignment_type == BACKUP, 1),
        F.col("district"),
        F.col("precinct"),
        slot_number(F.col("slot_time")),
        F.col("role_name"),
        assignment_type,
        F.col("slot_time"),
        F.col("volunteer_key"),
    ]
    return [key.asc_nulls_last() for key in keys]


def diff_rosters(old_roster: DataFrame, new_roster: DataFrame) -> DataFrame:
    """Return the seat assignments added or removed between two rosters; a reassigned seat yields two rows."""

    def get_filled_seats(roster: DataFrame, is_new: bool) -> DataFrame:
        filled_seats = roster.filter(has_volunteer_name()).withColumn(
            "slot_time", null_to_empty("slot_time")
        )
        return filled_seats.select(
            *SEAT_ASSIGNMENT_COLUMNS, F.lit(is_new).alias("is_new")
        ).dropna()

    return (
        get_filled_seats(old_roster, False)
        .unionByName(get_filled_seats(new_roster, True))
        .groupBy(*SEAT_ASSIGNMENT_COLUMNS)
        .agg(
            F.when(F.every("is_new"), "added")
            .when(~F.some("is_new"), "removed")
            .alias("change")
        )
        .filter(F.col("change").isNotNull())
    )
