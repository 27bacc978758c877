"""Greeter seat assignment: sign-ups claim half-hour slots at a precinct, and the most recent take priority.

The functions take located shifts, i.e. the output of `get_latest_shifts` or `get_all_shifts` after
`LocationMatcher.locate`. Each shift is shuffled as a single row with a bitmask of its slots, and is
exploded into per-slot claims only in the task that assigns its precinct's seats.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pollcrew.functions.numbers import null_to_zero
from pollcrew.functions.text import extract_district
from pollcrew.functions.times import slot_label, utc_date
from pollcrew.model import (
    BACKUP,
    GREETER,
    GREETER_SEATS,
    GREETER_SLOTS,
    GREETERS_PER_TYPE,
    PRECINCT_IDENTITY,
    PROPOSED,
)
from pollcrew.operators.precincts import get_distinct_precincts
from pollcrew.operators.shifts import (
    SHIFT_FIELDS,
    greeter_slot_bitmask,
    has_slot_bit,
    has_slots,
    needs_greeters,
    slot_minute,
    slot_start_seconds,
    with_shift,
    with_slots,
)
from pollcrew.operators.signups import (
    has_volunteer_name,
    get_latest_per_volunteer,
    recency_sort_key,
)
from pollcrew.relational.allocation import allocate_in_order
from pollcrew.relational.grouping import prefilter_top_members, top_n_per_group
from pollcrew.relational.lookup import repartition_by_group, lookup_join
from pollcrew.session import stored

BOOKING_COLUMNS = (
    "row_id",
    "volunteer_key",
    "signed_up_at",
    "sign_up",
    "location_text",
    *SHIFT_FIELDS,
)
SEAT_COLUMNS = (
    "slot_time",
    "seat_rank",
    "assignment_type",
    "role_name",
    "volunteer_key",
    "row_id",
)

_SLOT_KEYS = ("precinct_line", "slot_minute")
_CLAIM_ORDER = ("staleness", "row_id")
_DAY_KEYS = ("election_day",)
_VOLUNTEER_DAY_KEYS = ("volunteer_key", *_DAY_KEYS)
# The day comes first so that each task's output is already sorted in storage order.
_PRECINCT_DAY_KEYS = (*_DAY_KEYS, "precinct_line")


def parse_shifts(bookings: DataFrame) -> DataFrame:
    """Parse the district and shift times from sign-ups that have the `BOOKING_COLUMNS`."""
    return (
        with_shift(bookings)
        .withColumn("district", extract_district("sign_up"))
        .drop("sign_up")
    )


def get_all_shifts(cleaned: DataFrame) -> DataFrame:
    """Return the parsed shift of every sign-up."""
    return parse_shifts(cleaned.select(*BOOKING_COLUMNS))


def get_latest_shifts(
    cleaned: DataFrame, *extra_columns: str, **totals: Column
) -> DataFrame:
    """Return the shift of each volunteer's latest sign-up, deduplicating before parsing."""
    return parse_shifts(
        get_latest_per_volunteer(
            cleaned.select(*BOOKING_COLUMNS, *extra_columns), **totals
        )
    )


def build_slot_claims(located_shifts: DataFrame) -> DataFrame:
    """Return one claim per slot of each shift with a resolved location, whether or not it gets a seat."""
    return with_slots(located_shifts.filter(F.col("precinct").isNotNull())).select(
        "volunteer_key", "slot_time", *PRECINCT_IDENTITY, "row_id", "signed_up_at"
    )


def build_greeter_claims(located_shifts: DataFrame) -> DataFrame:
    """Return the claims eligible for a seat: those with a named volunteer, a listed precinct and a greeter slot."""
    return _explode_to_claims(_get_greeter_shifts(located_shifts))


def _get_greeter_shifts(located_shifts: DataFrame) -> DataFrame:
    """Return the shifts eligible for greeter seats, with a bitmask of their greeter slots in `slots`."""
    return (
        located_shifts.filter(has_volunteer_name() & F.col("precinct_line").isNotNull())
        .select(
            utc_date("start_at").alias("election_day"),
            "precinct_line",
            *PRECINCT_IDENTITY,
            "volunteer_key",
            recency_sort_key().alias("staleness"),
            "row_id",
            greeter_slot_bitmask().alias("slots"),
        )
        .filter(F.col("slots") != 0)
    )


def _explode_to_claims(shifts: DataFrame) -> DataFrame:
    slots = shifts.withColumn("slot_minute", F.explode(F.lit(list(GREETER_SLOTS))))
    return slots.filter(has_slot_bit("slots")).drop("slots")


def _get_candidate_claims(
    shifts: DataFrame, group_keys: Sequence[str] = (), apart: Sequence[str] = ()
) -> DataFrame:
    """Return the claims that could win a seat, partitioned by precinct and `group_keys`.

    Among shifts with the same slot bitmask and the same values in the `apart` columns, only the top
    `GREETER_SEATS` can win a seat. The rest are dropped before the shuffle to limit skew from busy precincts.
    """
    top_shifts = top_n_per_group(
        shifts,
        ["precinct_line", *group_keys, "slots", *apart],
        _CLAIM_ORDER,
        GREETER_SEATS,
        "place",
    )
    return _explode_to_claims(
        repartition_by_group(
            top_shifts.drop("place", *apart), *PRECINCT_IDENTITY, *group_keys
        )
    )


def _slot_partition_keys(group_keys: Sequence[str]) -> list[str]:
    """Return a precinct slot's keys. `PRECINCT_IDENTITY` lets Spark reuse the `_get_candidate_claims` partitioning."""
    return ["precinct_line", *group_keys, "slot_minute", *PRECINCT_IDENTITY]


def _assign_seats(claims: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Assign each slot's seats to its highest-priority claims."""
    return _ranks_to_seats(
        top_n_per_group(
            claims,
            _slot_partition_keys(group_keys),
            _CLAIM_ORDER,
            GREETER_SEATS,
            "seat_rank",
        ),
        group_keys,
    )


def _ranks_to_seats(ranked_claims: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Map each `seat_rank` to a seat: proposed greeters first, then backups."""
    rank = F.col("seat_rank")
    return ranked_claims.withColumns(
        {
            "slot_time": slot_label(F.col("slot_minute")),
            "assignment_type": F.when(rank <= GREETERS_PER_TYPE, PROPOSED).otherwise(
                BACKUP
            ),
            "role_name": F.concat(
                F.lit(f"{GREETER} "),
                ((rank - 1) % GREETERS_PER_TYPE + 1).cast("string"),
            ),
        }
    ).select(*group_keys, *PRECINCT_IDENTITY, *SEAT_COLUMNS)


def place_greeters(located_shifts: DataFrame) -> DataFrame:
    """Assign greeter seats from one shift per volunteer, ignoring shift dates."""
    return _assign_seats(_get_candidate_claims(_get_greeter_shifts(located_shifts)))


def _claim_priority_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*_CLAIM_ORDER)


def _unclaimed_slots(*keys: str) -> Column:
    """Return a bitmask of the shift's slots not claimed by a higher-priority shift with the same keys."""
    claimed_mask = F.bit_or("slots").over(
        _claim_priority_window(*keys).rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col("slots").bitwiseAND(F.bitwise_not(null_to_zero(claimed_mask)))


def _deduplicate_volunteer_slots(shifts: DataFrame) -> DataFrame:
    """Trim shifts to each volunteer's highest-priority claim per election day, precinct and slot."""
    return shifts.withColumn(
        "slots", _unclaimed_slots(*_PRECINCT_DAY_KEYS, "volunteer_key")
    ).filter(F.col("slots") != 0)


def _get_winning_claims(shifts: DataFrame) -> DataFrame:
    """Return the winning claims with their `seat_rank`, sorting shifts rather than the more numerous claims.

    A shift gets the first seat in slots no higher-priority shift claims; its other slots compete for the next seat.
    """
    seat_columns = [f"seat_{rank}" for rank in range(1, GREETER_SEATS + 1)]
    for seat_column in seat_columns:
        shifts = shifts.withColumn(seat_column, _unclaimed_slots(*_PRECINCT_DAY_KEYS))
        shifts = shifts.withColumn(
            "slots", F.col("slots").bitwiseXOR(F.col(seat_column))
        )
    assigned_slots = shifts.drop("slots").select(
        "*", F.posexplode(F.array(*seat_columns)).alias("place", "slots")
    )
    return _explode_to_claims(assigned_slots.filter(F.col("slots") != 0)).withColumn(
        "seat_rank", F.col("place") + 1
    )


def place_by_election_day(located_shifts: DataFrame) -> DataFrame:
    """Assign greeter seats per election day from all shifts, so that all of a volunteer's bookings count.

    Requires one shuffle. Among shifts with the same slot bitmask, only those of the top `GREETER_SEATS`
    volunteers can win a seat. The rest are dropped before the shuffle to limit skew from busy precincts.
    """
    group_keys = ["precinct_line", *_DAY_KEYS, "slots"]
    top_shifts = prefilter_top_members(
        _get_greeter_shifts(located_shifts),
        group_keys,
        "volunteer_key",
        _CLAIM_ORDER,
        GREETER_SEATS,
    )
    return _ranks_to_seats(
        _get_winning_claims(
            _deduplicate_volunteer_slots(
                repartition_by_group(top_shifts, "precinct_line", *_DAY_KEYS)
            )
        ),
        _DAY_KEYS,
    )


def place_without_conflicts(located_shifts: DataFrame) -> DataFrame:
    """Assign seats like `place_by_election_day`, but prevent double bookings and reassign the freed seats."""
    claims = stored(_rank_candidate_claims(_get_greeter_shifts(located_shifts)))
    volunteer_slot_keys = [*_VOLUNTEER_DAY_KEYS, "slot_minute"]
    is_safe = F.col("is_safe")
    is_disputed = F.col("is_disputed")
    assigned_slots = claims.filter(is_safe & F.col("has_fallback")).select(
        volunteer_slot_keys
    )
    columns = [*_slot_partition_keys(_DAY_KEYS), "volunteer_key", *_CLAIM_ORDER]
    pending_claims = lookup_join(
        claims.filter(~is_safe).select(*columns, "room"),
        assigned_slots,
        volunteer_slot_keys,
        "left_anti",
    )
    accepted_claims = allocate_in_order(
        pending_claims, volunteer_slot_keys, [*_DAY_KEYS, *_SLOT_KEYS], _CLAIM_ORDER
    )
    disputed_seats = _assign_seats(
        claims.filter(is_safe & is_disputed)
        .select(columns)
        .unionByName(accepted_claims),
        _DAY_KEYS,
    )
    return _ranks_to_seats(claims.filter(~is_disputed), _DAY_KEYS).unionByName(
        disputed_seats
    )


def _rank_candidate_claims(shifts: DataFrame) -> DataFrame:
    """Return candidate claims with a provisional `seat_rank` that assumes all preceding claims in the slot are accepted.

    A volunteer's first choice for a half-hour is rejected only if the slot is full. A first choice ranked in the top
    `GREETER_SEATS` is therefore guaranteed (`is_safe`), and claims behind that many first choices are dropped.
    `is_disputed` flags slots that still have a non-safe claim, and `room` is the capacity left after safe claims.
    `has_fallback` flags claims whose volunteer claims the same half-hour at multiple precincts.
    """
    choices = _deduplicate_volunteer_slots(
        shifts.withColumn("first_choices", _unclaimed_slots(*_VOLUNTEER_DAY_KEYS))
    )
    fallback_mask = F.col("slots").bitwiseXOR(F.col("first_choices"))
    choices = choices.withColumns(
        {
            "fallbacks": F.bit_or(fallback_mask).over(
                Window.partitionBy(*_VOLUNTEER_DAY_KEYS)
            ),
            # A volunteer who may be assigned elsewhere must not displace others in the top-N prefilter.
            "unsure_row": F.when(fallback_mask != 0, F.col("row_id")),
        }
    )
    priority_window = _claim_priority_window(*_slot_partition_keys(_DAY_KEYS))
    slot_window = Window.partitionBy(*_slot_partition_keys(_DAY_KEYS))
    is_first_choice = has_slot_bit("first_choices")
    is_safe = F.col("is_safe")
    preceding_first_choices = F.count_if(is_first_choice).over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_capacity = (GREETER_SEATS - F.count_if(is_safe).over(slot_window)).cast(
        "int"
    )
    return (
        _get_candidate_claims(choices, _DAY_KEYS, apart=["unsure_row"])
        .withColumns(
            {
                "seat_rank": F.row_number().over(priority_window),
                "ahead": preceding_first_choices,
            }
        )
        .filter(F.col("ahead") < GREETER_SEATS)
        .withColumn("is_safe", is_first_choice & (F.col("seat_rank") <= GREETER_SEATS))
        .withColumns(
            {
                "is_disputed": F.some(~is_safe).over(slot_window),
                "room": remaining_capacity,
            }
        )
        .withColumn("has_fallback", has_slot_bit("fallbacks"))
        .drop("ahead", "first_choices", "fallbacks")
    )


def compute_signup_outcomes(
    cleaned: DataFrame, located_shifts: DataFrame, precinct_master: DataFrame
) -> DataFrame:
    """Return each sign-up's assigned seat count, or the first reason it received no seat.

    `located_shifts` must contain each volunteer's latest shift.
    """
    seat_counts = (
        place_greeters(located_shifts)
        .groupBy("row_id")
        .agg(F.count("*").alias("seats"))
    )
    known_precincts = precinct_master.select(
        "precinct", F.lit(True).alias("known")
    ).distinct()
    outcome = (
        F.when(~has_slots(), "no_slots")
        .when(F.col("precinct").isNull(), "unmatched")
        .when(F.col("known").isNull(), "unknown_precinct")
        .when(F.col("precinct_line").isNull(), "wrong_district")
        .when(
            ~F.exists(
                slot_start_seconds(), lambda second: needs_greeters(slot_minute(second))
            ),
            "off_grid",
        )
        .when(F.col("seats").isNull(), "outranked")
        .otherwise("placed")
    )
    shift_outcomes = (
        lookup_join(located_shifts, known_precincts, ["precinct"])
        .join(seat_counts, "row_id", "left")
        .select("row_id", outcome.alias("outcome"), "seats")
    )
    return (
        cleaned.select(
            "row_id", F.when(~has_volunteer_name(), "unnamed").alias("unnamed")
        )
        .join(shift_outcomes, "row_id", "left")
        .select(
            "row_id",
            F.coalesce("unnamed", "outcome", F.lit("superseded")).alias("outcome"),
            null_to_zero("seats").alias("seats"),
        )
    )


def compute_slot_supply(
    located_shifts: DataFrame, precinct_master: DataFrame
) -> DataFrame:
    """Compare greeter supply with seat capacity for each district and half-hour slot."""
    claim_counts = (
        build_greeter_claims(located_shifts)
        .groupBy("district", *_SLOT_KEYS)
        .agg(F.count("*").alias("claims"))
    )
    supply = claim_counts.groupBy("district", "slot_minute").agg(
        F.sum("claims").alias("claims"),
        F.sum(F.least("claims", F.lit(GREETER_SEATS))).alias("seated"),
        F.count("*").alias("claimed_precincts"),
    )
    demand = (
        get_distinct_precincts(precinct_master)
        .groupBy("district")
        .agg(F.count("*").alias("precincts"))
        .withColumn("slot_minute", F.explode(F.lit(list(GREETER_SLOTS))))
    )
    return demand.join(supply, ["district", "slot_minute"], "left").select(
        "district",
        slot_label(F.col("slot_minute")).alias("slot_time"),
        (F.col("precincts") * GREETER_SEATS).alias("seats"),
        null_to_zero("claims").alias("claims"),
        null_to_zero("seated").alias("seated"),
        (F.col("precincts") - null_to_zero("claimed_precincts")).alias(
            "empty_precincts"
        ),
    )
