"""Small synthetic input tables sampled from edge-case values."""

import random

from pollcrew.model import DAY_SLOTS, clock_label
from tests.support import EXPORT_HEADER, precinct

NBSP = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LONG_NOTE = " ".join(f"note{n}" for n in range(300))
MILL_ADDRESS = "900 Mill Race Rd, Northtown, ZQ 00013"
ANNEX_ADDRESS = "7 Long Winding Country Lane Suite 4 Valeton"

PRECINCTS = [
    precinct("7-Elm", "North", "Elm Street School", "12 Elm St, Northtown, ZQ 00012"),
    precinct("12 - Elmville", "North", "Town Library", "1 Main St"),
    precinct(
        f" 012 - old mill{NBSP}", " north\t", "Old Mill Community Center", MILL_ADDRESS
    ),
    precinct(
        "3 - Twin Oaks",
        "Upper Vale",
        "Vale Community Center",
        "55 Café Ave #5/B ~ Lot C+D*",
    ),
    precinct(
        "4 - Twin Oaks", "North", "Vale Community Center", "55 Café Ave #5/B ~ Lot C+D*"
    ),
    precinct(
        "3 - Twin Oaks", "Upper Vale", "Vale Community Center Annex", ANNEX_ADDRESS
    ),
    precinct("5 - Oaks of Twin", "Upper Vale", "*", ""),
    precinct("6 - To Be", "North", "Fire Hall", None),
    precinct("8 - Ñandú-Side", "Ñorte", "Ñandú 🏫 Hall", "8 Калина St"),
    precinct("9 - Lost Creek", None, None, "9 Creek Rd"),
    precinct("12 - Elmville", "Upper Vale", "Town Library West", "2 Main St"),
    precinct("1000 - Q", "North", "Gym", "3 Q St"),
    precinct("13 - ", "North", "Nameless Hall", "13 Nowhere Rd"),
    precinct("Unnumbered", "North", "Unnumbered Hall", "14 Nowhere Rd"),
    precinct("15 - Two\nLines", "North", "Broken Hall", "15 Nowhere Rd"),
    precinct(None, None),
]

LOCATIONS = [
    *(
        None,
        "",
        " ",
        "*",
        "* *",
        "TBD",
        "tbd",
        "TBC",
        "TBCX",
        "a",
        "Hall",
        "Library",
        "Community Center",
    ),
    *(
        "elm",
        "Elmville Plaza",
        f"{IDEOGRAPHIC_SPACE}Old Mill\n",
        "Old  Mill",
        "mill, old",
        "MILL the OLD",
        "twin oaks",
    ),
    *(
        "Oaks Twin",
        "To Be",
        "Be To",
        "ñandú-side",
        "ñandú 🏫",
        "Lost Creek",
        "the barn",
        "* The Barn",
        "THE, BARN",
    ),
    *(
        "Town Libary",
        "Twn Libary West",
        "Fire Hull",
        "Vale Comunity Center",
        "Vale Community Center Annex gym",
    ),
    *(
        "Nameless Hall",
        "the depot",
        "the rink",
        f"{LONG_NOTE} Fire Hall",
        f"{LONG_NOTE} unknown",
        f"{LONG_NOTE} unknowm",
    ),
    *(
        f"meet at {MILL_ADDRESS}",
        f"at {MILL_ADDRESS} B",
        f"at {MILL_ADDRESS} side door",
        "look for us near 1 Main St",
    ),
    *("1 Main St then far to the left side", "in winding country lane suite 4"),
]
TITLES = ["North 2024 Fall"] * 4 + ["upper\tvale 2024"] * 3
TITLES += ["Upper Vale 116", "2024 North", "ñorte 2023 x", " ", None]
ITEMS = [
    *(
        "6am-9am",
        "6:00 AM to 8:30 am",
        "12pm to 3:00 PM",
        "6:15am-8am",
        "4am-6:30am",
        "6pm-11pm",
        "6pm-12am",
    ),
    *(
        "6-8am",
        "Shift 1: 6am-9am",
        "13:00pm-2pm",
        "6:75am-9am",
        "5am-6am",
        "Hand out flyers",
        "",
        None,
    ),
]
START_DATETIMES = [
    *(
        "03/05/2024 06:00",
        "3/5/2024 7:00 am",
        " 2024-03-05 06:00:30 ",
        "2023-11-07 17:00:00",
        "5/6/2025 6:00",
    ),
    *("03/10/2024 02:30", "02/30/2024 06:00", "TBD", None),
]
END_DATETIMES = [
    "03/05/2024 09:00",
    "3/6/2024 12:00 AM",
    "2024-03-05 20:00:00",
    "########",
    None,
]
SIGNUP_TIMESTAMPS = [
    *(
        "2024-01-15 10:00:00",
        "1/15/2024 10:00 AM",
        "01/16/2024 23:30",
        "2025-01-01 00:00:00",
        "2025-06-01 03:00:00",
    ),
    *("2026-02-02 08:00:00", "0000-00-00 00:00:00", "", None),
]
FIRST_NAMES = [
    "Ada",
    f" ada{NBSP}",
    "Adam",
    "Bo",
    "Zoë",
    "Иван",
    "𠮷",
    "Ａ",
    "Cy_D",
    "Dee",
    "Eve",
    "Flo",
    "",
    None,
]
LAST_NAMES = ["Quill", "QUILL\t", "Quil", "Stone", "Marsh", None]
PHONES = ["555-0100", "(555) 0100", "555.0199", "000", "", None]
EMAILS = [
    "ada@example.com",
    " ADA@example.com",
    "none@example.org",
    "5550100",
    "",
    None,
]
VOLUNTEER_KEYS = [
    "ADA_QUILL_5550100",
    "BO_STONE_5550199",
    "ZOË_MARSH_",
    "ada_quill_5550100",
    "STRANGER__1",
    "__",
    "__",
    "",
    None,
]
PRECINCT_LABELS = [
    "7 - ELM",
    "12 - ELMVILLE",
    "012 - OLD MILL",
    "3 - TWIN OAKS",
    "4 - TWIN OAKS",
    "99 - GONE",
]
ALIAS_TARGETS = [*PRECINCT_LABELS, " 7 - elm ", "", None]
ALIAS_KEYS = [
    "the barn",
    " the barn",
    "The Depot",
    "the rink",
    "elm",
    "twin oaks",
    "",
    "never used",
]
SPECIAL_ROLES = [
    "Precinct Captain",
    "Equipment Drop Off",
    "Equipment Pick Up",
    "Opener",
    "Closer",
]

EXPORTS = [
    (
        "plain.csv",
        f"{EXPORT_HEADER}\nNorth 2024,03/05/2024 06:00,,Elm,6am-9am,Ada,Quill,,555-0100,,\n",
    ),
    (
        "plain.csv",
        f'{BOM}{EXPORT_HEADER}\r\n\r\n"a ""b"", c\\",,,"two\r\n\r\nlines", x \r\n"",\r\n',
    ),
    (
        "SHOUTED.CSV",
        '\n" LOCATION ",item,Location,Extra\n,6am,Elm,x\nMill,,Elm\n1,2,3,4,5\n \nlast,5" nail',
    ),
    ("header only.csv", EXPORT_HEADER),
    ("empty.csv", ""),
    ("blank.csv", "\r\n\n"),
    ("notes.txt", f"{EXPORT_HEADER}\nskipped"),
    ("upcoming_Assignments.csv", "District,Precinct\nNORTH,7 - ELM"),
]


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def sample_rows(count: int, **choices) -> list[dict]:
        rows = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 10)

    return {
        "signups": sample_rows(
            900,
            sign_up=TITLES,
            start_datetime=START_DATETIMES,
            end_datetime=END_DATETIMES,
            location_text=LOCATIONS + ["Old Mill"] * 20,
            item_text=ITEMS,
            first_name=FIRST_NAMES,
            last_name=LAST_NAMES,
            email=EMAILS * 40 + [f"home{n}@example.com" for n in range(40)],
            phone=PHONES,
            sign_up_timestamp=SIGNUP_TIMESTAMPS,
            source_file=["a.csv", "b.csv", "B.csv"],
        ),
        "signup_files": [
            {"file_name": name, "csv_text": text} for name, text in EXPORTS
        ],
        "precincts": PRECINCTS,
        "location_aliases": [
            *sample_rows(16, alias_key=ALIAS_KEYS, precinct=ALIAS_TARGETS),
            {"alias_key": "elm", "precinct": "7 - Elm"},
        ],
        "alias_edits": sample_rows(20, location_text=LOCATIONS, precinct=ALIAS_TARGETS),
        "role_assignments": sample_rows(
            150,
            district=["North", "NORTH", "upper vale", "North ", None],
            precinct=[*PRECINCT_LABELS, "7 - Elm", None],
            role_name=[
                "Captain",
                "Equipment_Drop",
                "Equipment_Pickup",
                *SPECIAL_ROLES,
                "Ballot Greeter 1",
                "captain",
                None,
            ],
            volunteer_key=VOLUNTEER_KEYS,
        ),
        "volunteer_master": sample_rows(
            40,
            volunteer_key=[key for key in VOLUNTEER_KEYS if key != "STRANGER__1"]
            + ["IDLE_ONE_"],
            first_name=["Ada", "Bo", "", None],
            last_name=["Quill", "Quill", None],
            email=EMAILS,
            phone=["5550100", "", None],
            past_volunteer_count=[0, 3, 12, None],
            first_signup_date=SIGNUP_TIMESTAMPS,
            last_signup_date=SIGNUP_TIMESTAMPS,
        ),
        "saved_roster": sample_rows(
            700,
            district=["NORTH", "NORTH", "UPPER VALE", "(all)", None],
            precinct=[*PRECINCT_LABELS, "1000 - Q", None],
            assignment_type=["Proposed", "Proposed", "Backup", "Maybe", None],
            slot_time=[
                *map(clock_label, [*DAY_SLOTS[:5], *DAY_SLOTS[-3:]]),
                "6:15 AM",
                "06:00 AM",
                "",
                None,
            ],
            role_name=["Ballot Greeter 1", "Ballot Greeter 2"] * 8
            + [*SPECIAL_ROLES, "Ballot Greeters", "Runner", None],
            volunteer_key=VOLUNTEER_KEYS,
            volunteer_name=["__", LONG_NOTE, 'Ada "A, Q" Quill\n', None],
            past_count=[0, 4, None],
        ),
    }
