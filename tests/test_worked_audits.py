"""Test the audits and aggregations on small hand-computed cases covering every status and tie-breaking rule."""

from datetime import date

import pytest

from pollcrew.queries import (
    coverage,
    locations,
    precincts,
    recruitment,
    signups,
    volunteers,
)
from tests.support import (
    TWO_PRECINCTS,
    to_multiset,
    precinct,
    make_seat,
    make_signup,
    write_tables,
)

MILL = "808 - OLD MILL"
BROOK = "116 - QUIET BROOK"
ADA, BO = "ADA_QUILL_5550100", "BO_STONE_5550100"
GREETER_1 = "Ballot Greeter 1"
GREETER_2 = "Ballot Greeter 2"


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the given input tables and runs a query on them."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_signups_at_locations(*location_texts: str | None) -> list[dict]:
    return [make_signup(location_text=text) for text in location_texts]


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def test_alias_audit_reports_every_status(answer):
    cases = [
        ("barn", "116 - Quiet Brook", "overwritten", 0),
        ("barn", " 808 - Old Mill", "needed", 3),
        ("barn", None, "incomplete", 0),
        ("shed", "1 - Nowhere", "unknown_precinct", 1),
        ("Loft", MILL, "unused", 0),
        ("old mill gym", MILL, "redundant", 1),
        ("quiet brook hall", BROOK, "needed", 2),
    ]
    signup_rows = make_signups_at_locations(
        "Barn",
        "Barn",
        "*barn",
        "Shed",
        "Loft",
        "Old Mill Gym",
        "Quiet Brook Hall",
        "Qui*et Brook Hall",
    )
    audit_df = answer(
        locations.alias_audit,
        signups=signup_rows,
        precincts=TWO_PRECINCTS,
        location_aliases=rows("alias_key precinct", *cases),
    )
    assert to_multiset(audit_df) == to_multiset(
        (n, key, status, count)
        for n, (key, _, status, count) in enumerate(cases, start=1)
    )


def test_alias_edit_impact_includes_only_edits_that_change_the_precinct(answer):
    edits = [
        ("Barn", MILL),
        ("BARN ", "116 - Quiet Brook"),
        ("Barn", None),
        ("Old Mill", MILL),
        ("Old Mill Gym", BROOK),
    ]
    impact_df = answer(
        locations.alias_edit_impact,
        signups=make_signups_at_locations(
            "Barn", "Barn", "Old Mill", "Old Mill Gym", "Shed", "Loft", None
        ),
        precincts=TWO_PRECINCTS,
        location_aliases=rows("alias_key precinct", ("shed", BROOK), ("loft", BROOK)),
        alias_edits=rows(
            "location_text precinct", *edits, ("shed", MILL), (None, MILL)
        ),
    )
    assert to_multiset(impact_df) == to_multiset(
        [
            ("Barn", "no_match", None, BROOK, 2),
            ("Old Mill Gym", "substring", MILL, BROOK, 1),
            ("Shed", "alias", BROOK, MILL, 1),
        ]
    )


def test_location_is_ambiguous_only_within_its_match_tier(answer):
    names = [
        "1 - Elm",
        "2 - Elm",
        "3 - Oak",
        "3 - Oak",
        "4 - Red Hill",
        "5 - Hill Red",
        "6 - Oakville",
    ]
    precinct_rows = [
        *map(precinct, names),
        precinct("7 - Fir", "X", "Town Library"),
        precinct("8 - Yew", "X", "Library Annex"),
    ]
    signup_rows = make_signups_at_locations(
        "Elm",
        "Elm",
        "Oak",
        "Oakville",
        "Oak or Elm",
        "Hill of Red",
        "Library",
        "Annex",
        "Elm Hall",
    )
    ambiguous_df = answer(
        locations.ambiguous_locations,
        signups=signup_rows,
        precincts=precinct_rows,
        location_aliases=rows("alias_key precinct", ("elm hall", "1 - Elm")),
    )
    assert to_multiset(ambiguous_df) == to_multiset(
        [
            ("Elm", "exact", "2 - ELM", 2, 2),
            ("Oak or Elm", "substring", "2 - ELM", 3, 1),
            ("Hill of Red", "word_match", "4 - RED HILL", 2, 1),
            ("Library", "polling_place_fuzzy", "7 - FIR", 2, 1),
        ]
    )


def test_threshold_sweep_drops_address_match_at_85_and_polling_place_match_at_100(
    answer,
):
    # The address scores 84.6, and the polling place 100.
    signup_rows = make_signups_at_locations(
        "Old Mill",
        "Brookside",
        "Brookside",
        "431 Hay Loft Rd side door",
        "Nowhere",
        None,
    )
    assert to_multiset(
        answer(
            locations.fuzzy_threshold_sweep,
            signups=signup_rows,
            precincts=TWO_PRECINCTS,
        )
    ) == to_multiset(
        [
            *((t, 3, 2, 4) for t in (70, 75, 80)),
            *((t, 2, 1, 3) for t in (85, 90, 95)),
            (100, 1, 0, 1),
        ]
    )


def test_role_assignment_audit_reports_every_status(answer):
    cases = [
        ("elmwood", "808 - Old Mill", "Captain", ADA, "overwritten"),
        ("ELMWOOD", MILL, "Precinct Captain", ADA, "ok"),
        (None, MILL, "Captain", ADA, "incomplete"),
        ("Nowhere", MILL, "captain", ADA, "unknown_role"),
        ("Elmwood ", MILL, "Opener", None, "unknown_precinct"),
        ("Elmwood", BROOK, "Opener", ADA, "unknown_precinct"),
        ("Elmwood", MILL, "Opener", None, "vacant"),
        ("Elmwood", MILL, "Closer", "__", "vacant"),
        ("Elmwood", MILL, "Equipment_Drop", ADA.lower(), "unknown_volunteer"),
    ]
    audit_df = answer(
        precincts.role_assignment_audit,
        role_assignments=rows("district precinct role_name volunteer_key", *cases),
        precincts=TWO_PRECINCTS,
        volunteer_master=[{"volunteer_key": ADA}] * 2,
    )
    assert to_multiset(audit_df) == to_multiset(
        enumerate((case[-1] for case in cases), start=1)
    )


def test_precinct_list_audit_reports_every_status(answer):
    cases = [
        ("1 - Elm", "North", "1 Main St", "name_taken"),
        ("2 - Elm", "North", "2 Main St", "ok"),
        ("2 - elm", " north", "3 Main St", "repeated"),
        ("Oak", "North", "4 Main St", "malformed"),
        ("3 - Oak", None, "5 Main St", "no_district"),
        ("4 - Ash", "North", None, "no_address"),
    ]
    audit_df = answer(
        precincts.precinct_list_audit,
        precincts=rows("number_name district address", *cases),
    )
    assert to_multiset(audit_df) == to_multiset(
        (n, case[0], case[-1]) for n, case in enumerate(cases, start=1)
    )


def test_double_booking_requires_distinct_proposed_seats_at_the_same_time(answer):
    roster = [
        *(
            make_seat(role, "6:00 AM", ADA)
            for role in (GREETER_1, GREETER_1, GREETER_2)
        ),
        make_seat(GREETER_1, "6:00 AM", ADA, precinct=BROOK),
        *[make_seat(GREETER_1, "6:00 AM", BO)] * 2,
        make_seat(GREETER_2, "6:00 AM", BO, "Backup"),
        make_seat(GREETER_2, "6:00 AM", BO, precinct=None),
        make_seat(GREETER_2, "6:00 am", BO),
        *(
            make_seat(role, "", BO)
            for role in ("Precinct Captain", "Equipment Pick Up")
        ),
        *(
            make_seat(role, "7:00 AM", empty_key)
            for role in (GREETER_1, GREETER_2)
            for empty_key in ("", "__", None)
        ),
    ]
    assert answer(volunteers.double_bookings, saved_roster=roster).collect() == [
        (ADA, "6:00 AM", 3, 2)
    ]


def test_retention_counts_each_volunteer_once_per_election(answer):
    march = date(2024, 3, 5)
    november = date(2024, 11, 5)
    november_shift = {"start_datetime": "11/05/2024 06:00"}
    signup_rows = [
        *map(make_signup, ["Ada Quill", "Ada Quill", "Bo Stone", "Cy Marsh"]),
        make_signup(" ", phone=None),
    ]
    signup_rows += [
        make_signup(**november_shift),
        make_signup(**november_shift),
        make_signup("Di Fern", **november_shift),
        make_signup("Di Fern", start_datetime="soon"),
    ]
    assert to_multiset(
        answer(recruitment.volunteer_retention, signups=signup_rows)
    ) == to_multiset(
        [
            (march, march, 3, 3, 100.0),
            (march, november, 1, 3, 100 / 3),
            (november, november, 1, 1, 100.0),
        ]
    )


def test_duplicates_are_attributed_to_the_file_loaded_later(answer):
    invalid_signup = make_signup(
        start_datetime="soon",
        end_datetime=None,
        sign_up_timestamp="",
        email=None,
        phone="none",
    )
    signup_rows = [
        make_signup(),
        invalid_signup,
        make_signup(" ", phone=None, email=""),
    ]
    signup_rows += [
        row | {"source_file": "Elmwood.csv"}
        for row in (invalid_signup, invalid_signup, make_signup(first_name="Ada "))
    ]
    assert to_multiset(
        answer(signups.signup_quality_by_file, signups=signup_rows)
    ) == to_multiset(
        [
            ("elmwood.csv", 3, 1, 1, 1, 1, 2, 1, 0),
            ("Elmwood.csv", 3, 2, 2, 2, 2, 2, 0, 2),
        ]
    )


def test_call_list_ranks_top_three_unassigned_volunteers_by_signup_count_then_key(
    answer,
):
    signup_counts = {
        "Ada Quill": 5,
        "Zed Ash": 2,
        "Di Fern": 1,
        "Cy Marsh": 1,
        "Bo Stone": 1,
    }
    signup_rows = [
        make_signup(name, item_text=f"shift {n}")
        for name, count in signup_counts.items()
        for n in range(count)
    ]
    signup_rows += [signup_rows[7]] * 3 + [
        make_signup("Eve Holt", location_text="Quiet Brook")
    ]
    half_staffed = [
        make_seat(role, "", ADA, precinct=BROOK)
        for role in ("Precinct Captain", "Equipment Drop Off")
    ]
    roster = [
        make_seat("Opener"),
        make_seat("Opener", precinct="9 - UNVISITED"),
        *half_staffed,
    ]
    call_list_df = answer(
        volunteers.critical_precinct_call_list,
        signups=signup_rows,
        precincts=TWO_PRECINCTS,
        saved_roster=roster,
    )
    expected_ranking = [
        (1, "ZED_ASH_5550100", 2),
        (2, BO, 1),
        (3, "CY_MARSH_5550100", 1),
    ]
    assert to_multiset(call_list_df) == to_multiset(
        ("ELMWOOD", MILL, *entry, 100.0) for entry in expected_ranking
    )


def test_contact_clusters_are_transitive_and_ignore_contacts_shared_by_over_twenty_volunteers(
    answer,
):
    people = [
        ("C C", " Home@x.org", "1"),
        ("B B", "home@X.org", "2"),
        ("A A", None, "(2)"),
        ("D D", "1", ""),
        ("E E", "", None),
    ]
    people += [
        (f"{group} {n:02d}", f"{group}@x.org", None)
        for group, size in (("F", 20), ("G", 21))
        for n in range(size)
    ]
    signup_rows = [
        make_signup(name, email=email, phone=phone)
        for name, email, phone in [*people, (" ", "F@x.org", None)]
    ]
    expected = [(key, "A_A_2", 3) for key in ("C_C_1", "B_B_2", "A_A_2")] + [
        (f"F_{n:02d}_", "F_00_", 20) for n in range(20)
    ]
    expected += [
        (key, key, 1) for key in ("D_D_", "E_E_", *(f"G_{n:02d}_" for n in range(21)))
    ]
    assert to_multiset(
        answer(volunteers.volunteer_contact_clusters, signups=signup_rows)
    ) == to_multiset(expected)


def test_fill_rates_include_subtotals_and_count_null_keys_as_filled(answer):
    south = {"district": "SOUTH"}
    roster = [
        make_seat("Opener", "", ADA),
        make_seat("Opener", "", None),
        make_seat("Closer"),
        make_seat("Opener") | south,
        make_seat(None, "", ADA),
    ]
    assert to_multiset(
        answer(coverage.fill_rate_by_district_and_role, saved_roster=roster)
    ) == to_multiset(
        [
            ("both", "ELMWOOD", "Opener", 2, 2, 100.0),
            ("both", "ELMWOOD", "Closer", 1, 0, 0.0),
            ("both", "SOUTH", "Opener", 1, 0, 0.0),
            ("district", "ELMWOOD", "(all)", 3, 2, 200 / 3),
            ("district", "SOUTH", "(all)", 1, 0, 0.0),
            ("role", "(all)", "Opener", 3, 2, 200 / 3),
            ("role", "(all)", "Closer", 1, 0, 0.0),
            ("total", "(all)", "(all)", 4, 2, 50.0),
        ]
    )
