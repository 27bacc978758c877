"""Small test cases with hand-calculated expected results."""

from datetime import datetime

import pytest

from pollcrew.errors import MissingColumnsError
from pollcrew.functions import similarity
from pollcrew.model import REQUIRED_SIGNUP_FIELDS
from pollcrew.operators import coverage, schedules
from pollcrew.operators.master import merge_master
from pollcrew.operators.matching import LocationMatcher, get_distinct_locations
from pollcrew.operators.placement import (
    get_all_shifts,
    get_latest_shifts,
    place_greeters,
    place_without_conflicts,
)
from pollcrew.operators.roster import ALL_SEATS, PROPOSED_SEATS
from pollcrew.operators.shifts import with_shift, with_slots
from pollcrew.operators.signups import clean_signups
from tests.support import (
    TWO_PRECINCTS,
    to_multiset,
    precinct,
    make_seat,
    make_signup,
    table,
)

MILL = "808 - OLD MILL"
BROOK = "116 - QUIET BROOK"
GREETER_1 = "Ballot Greeter 1"
GREETER_2 = "Ballot Greeter 2"


def collect_matches(
    spark, locations, precincts=TWO_PRECINCTS, aliases=(), **options
) -> dict:
    lookup_dfs = table(spark, "precincts", precincts), table(
        spark, "location_aliases", aliases
    )
    matcher = LocationMatcher(*lookup_dfs, **options)
    matches_df = matcher.match(
        get_distinct_locations(
            table(
                spark,
                "signups",
                [make_signup(location_text=text) for text in locations],
            )
        )
    )
    return {
        row.location_text: (row.match_type, row.precinct, row.match_score)
        for row in matches_df.collect()
    }


def test_locations_resolve_to_expected_match_type(spark):
    expected = {
        "Old Mill Barn": ("alias", BROOK, None),
        " old mill": ("exact", MILL, None),
        "Quiet Brook / Old Millers Hall": ("substring", MILL, None),
        "Brook Quiet Elementary": ("word_match", BROOK, None),
        "**Brookside** Elementary, gym": ("polling_place_fuzzy", BROOK, 100.0),
        "High School": ("polling_place_fuzzy", MILL, 100.0),
        "the gym at 431 Hay Loft Rd": ("address_fuzzy", MILL, 100.0),
        "431 Hay Loft Rd": ("no_match", None, None),
        "Somewhere past the orchard": ("no_match", None, None),
    }
    aliases = [{"alias_key": "old mill barn", "precinct": "116 - Quiet Brook "}]
    assert collect_matches(spark, expected, aliases=aliases) == expected


@pytest.mark.parametrize("threshold, fuzzy_matches", [(80, 2), (85, 1), (100, 0)])
def test_fuzzy_score_must_exceed_threshold(spark, threshold, fuzzy_matches):
    # The suffix 'hay loft rd side door' starts with 11 of the address's 15 characters: 200 * 11 / 26 = 84.6.
    matches = collect_matches(
        spark, ["431 Hay Loft Rd side door", "Brookside"], threshold=threshold
    )
    assert (
        sum(match_type != "no_match" for match_type, _, _ in matches.values())
        == fuzzy_matches
    )


def test_python_scorer_runs_only_on_addresses_of_locations_unmatched_by_name(
    spark, monkeypatch
):
    def mock_best_window_score(location_suffix: str, address: str) -> float:
        assert (location_suffix, address) == (
            "hay loft rd side door",
            "431 hay loft rd",
        )
        return 99.0

    monkeypatch.setattr(similarity, "best_window_score", mock_best_window_score)
    locations = [
        "Old Mill, 431 Hay Loft Rd by the back door",
        "Brookside Elementary gym",
        "the gym at 431 Hay Loft Rd",
    ]
    assert collect_matches(spark, [*locations, "431 Hay Loft Rd side door"])[
        "431 Hay Loft Rd side door"
    ] == ("address_fuzzy", MILL, 99)


def test_duplicate_precinct_name_keeps_first_position_and_last_number(spark):
    precincts = [precinct("1 - Elm"), precinct("2 - Elmville"), precinct("3 - elm")]
    assert collect_matches(spark, ["Elmville Plaza"], precincts) == {
        "Elmville Plaza": ("substring", "3 - ELM", None)
    }


def test_slots_are_clamped_to_polling_day_and_aligned_to_shift_start(spark):
    items = ["4am-6:30am", "6pm-11pm", "6pm-12am", "6:15am-7am", "no times"]
    signups_df = table(
        spark,
        "signups",
        [
            make_signup(item_text=item, end_datetime="3/9/2024 7:00 AM")
            for item in items
        ],
    )
    assert to_multiset(
        with_slots(with_shift(signups_df)).select("row_id", "slot_time")
    ) == to_multiset(
        [(1, "5:30 AM"), (1, "6:00 AM"), (2, "6:00 PM"), (2, "6:30 PM")]
        + [(4, "6:15 AM"), (4, "6:45 AM"), (5, "6:00 AM"), (5, "6:30 AM")]
    )


def test_missing_required_columns_raise_and_optional_columns_default_to_null(spark):
    signups_df = table(spark, "signups", [make_signup()])
    with pytest.raises(MissingColumnsError, match="item_text, last_name"):
        clean_signups(signups_df.drop("last_name", "item_text"))
    cleaned_df = clean_signups(signups_df.select(*REQUIRED_SIGNUP_FIELDS))
    assert cleaned_df.select(
        "volunteer_key", "email", "phone", "signed_up_at"
    ).collect() == [("ADA_QUILL_", None, "", None)]


def test_merge_master_keeps_max_count_and_is_idempotent(spark):
    volunteer_values = (
        "ADA_QUILL_5550100",
        "Ada",
        "Quill",
        "ada@example.com",
        "5550100",
    )
    record = dict(
        zip(
            ("volunteer_key", "first_name", "last_name", "email", "phone"),
            volunteer_values,
        )
    )
    dates = {"first_signup_date": "1/2/2019 8:00", "last_signup_date": "junk"}
    master_df = table(
        spark, "volunteer_master", [record | dates | {"past_volunteer_count": 4}] * 2
    )
    cleaned_df = clean_signups(
        table(spark, "signups", [make_signup(), make_signup("Bo Stone", email=None)])
    )
    merged_df = merge_master(master_df, cleaned_df)
    assert merged_df.collect() == [
        (*volunteer_values, 4, datetime(2019, 1, 2, 8), datetime(2024, 1, 15, 10))
    ]
    assert to_multiset(merge_master(merged_df, cleaned_df)) == to_multiset(merged_df)


def test_assigns_seats_to_four_most_recent_signups(spark):
    timestamps = [
        None,
        "1/1/2024 9:00",
        "1/3/2024 9:00",
        "1/3/2024 9:00",
        "1/2/2024 9:00",
    ]
    rows = [
        make_signup(f"P{n} Quill", item_text="6am-6:30am", sign_up_timestamp=ts)
        for n, ts in enumerate(timestamps)
    ]
    shifts_df = get_latest_shifts(clean_signups(table(spark, "signups", rows)))
    seats_df = place_greeters(
        LocationMatcher(table(spark, "precincts", TWO_PRECINCTS)).locate(shifts_df)
    )
    assert to_multiset(
        seats_df.select("row_id", "assignment_type", "role_name")
    ) == to_multiset(
        [
            (3, "Proposed", GREETER_1),
            (4, "Proposed", GREETER_2),
            (5, "Backup", GREETER_1),
            (2, "Backup", GREETER_2),
        ]
    )


def test_falls_back_to_older_signup_when_precinct_is_full(spark):
    def make_slot_signup(name, location, day):
        return make_signup(
            name,
            location_text=location,
            item_text="6am-6:30am",
            sign_up_timestamp=f"1/{day}/2024 9:00",
        )

    rows = [make_slot_signup(f"P{n} Quill", "Elm", 9) for n in range(4)]
    rows += [
        make_slot_signup("Bo Stone", "Elm", 5),
        make_slot_signup("Bo Stone", "Oak", 1),
        make_slot_signup("P0 Quill", "Oak", 2),
    ]
    matcher = LocationMatcher(
        table(spark, "precincts", [precinct("1 - Elm"), precinct("2 - Oak")])
    )
    seats_df = place_without_conflicts(
        matcher.locate(get_all_shifts(clean_signups(table(spark, "signups", rows))))
    )
    assert to_multiset(
        seats_df.select("precinct", "seat_rank", "row_id")
    ) == to_multiset([("1 - ELM", n, n) for n in (1, 2, 3, 4)] + [("2 - OAK", 1, 6)])


def test_precinct_has_111_seats_or_57_without_backups():
    assert (len(set(ALL_SEATS)), len(set(PROPOSED_SEATS))) == (111, 57)


def test_needs_report_scores_partially_staffed_precinct(spark):
    roster_rows = [
        make_seat("Precinct Captain", "", "CAPTAIN"),
        make_seat("Opener", "5:30 AM", "OPENER"),
        make_seat("Closer", "7:00 PM", "CLOSER"),
        make_seat("Equipment Drop Off"),
        make_seat("Equipment Pick Up"),
        make_seat(GREETER_1, "6:00 AM", "FIRST"),
        make_seat(GREETER_2, "6:30 AM", "SECOND"),
        make_seat(GREETER_1, "", "WITHOUT_A_SLOT"),
    ]
    assert coverage.needs_report(
        table(spark, "saved_roster", roster_rows)
    ).collect() == [
        (
            "ELMWOOD",
            MILL,
            24,
            36,
            66.7,
            33.3,
            "✅",
            "❌",
            "❌",
            "✅",
            "✅",
            2.0,
            "🟡 Needs Attention",
        )
    ]


def test_50_percent_health_is_not_critical_and_falls_in_second_bucket(spark):
    roster_df = table(
        spark,
        "saved_roster",
        [
            make_seat("Precinct Captain", "", "ADA"),
            make_seat("Equipment Drop Off", "", None),
        ],
    )
    assert coverage.dashboard_tiles(coverage.needs_report(roster_df)).collect() == [
        (1, 0, 1, 0, 0, 1, 0, 0)
    ]


def test_gaps_and_schedules_merge_consecutive_slots(spark):
    assigned_seats = [
        make_seat(GREETER_1, slot, "ADA") for slot in ("6:00 AM", "6:30 AM", "6:30 PM")
    ]
    roster_df = table(
        spark,
        "saved_roster",
        [
            *assigned_seats,
            make_seat("Closer", "7:00 PM", "ADA"),
            make_seat("Opener", precinct=BROOK),
        ],
    )
    assert to_multiset(
        schedules.find_coverage_gaps(roster_df).drop("district")
    ) == to_multiset([(MILL, 420, 1110), (BROOK, 360, 1140)])
    shifts_df = schedules.build_volunteer_schedules(roster_df)
    assert to_multiset(shifts_df.select("start_minute", "end_minute")) == to_multiset(
        [(360, 420), (1110, 1170)]
    )


@pytest.mark.parametrize(
    "key, totals", [("ADA", [(2, 2), (2, 2)]), ("BO", [(0, 0)]), ("STRANGER", [])]
)
def test_volunteer_history_counts_assignments_and_distinct_precincts(
    spark, key, totals
):
    master_df = table(
        spark, "volunteer_master", [{"volunteer_key": "ADA"}, {"volunteer_key": "BO"}]
    )
    seats = [
        make_seat("Opener", volunteer_key=volunteer_key, precinct=precinct_name)
        for volunteer_key in ("ADA", "STRANGER")
        for precinct_name in (MILL, BROOK)
    ]
    history_df = schedules.volunteer_history(
        master_df, table(spark, "saved_roster", seats), key
    )
    assert (
        history_df.select("total_assignments", "unique_precincts").collect() == totals
    )
