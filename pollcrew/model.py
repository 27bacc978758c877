"""Election-day domain constants: roles, seats, time slots and the columns of the main tables."""

# Sentinel volunteer key for an open seat, or for a sign-up with neither name nor phone.
UNASSIGNED = "__"

PROPOSED = "Proposed"
BACKUP = "Backup"

CAPTAIN = "Precinct Captain"
EQUIPMENT_DROP = "Equipment Drop Off"
EQUIPMENT_PICKUP = "Equipment Pick Up"
OPENER = "Opener"
CLOSER = "Closer"
GREETER = "Ballot Greeter"

# Maps special role names in the manually maintained role list to their roster names.
SPECIAL_ROLES = {
    "Captain": CAPTAIN,
    "Equipment_Drop": EQUIPMENT_DROP,
    "Equipment_Pickup": EQUIPMENT_PICKUP,
    "Opener": OPENER,
    "Closer": CLOSER,
}

# Times of day, in minutes after midnight.
SLOT_MINUTES = 30
DAY_START = 5 * 60 + 30
DAY_END = 19 * 60
DAY_SLOTS = range(DAY_START, DAY_END + 1, SLOT_MINUTES)
GREETER_SLOTS = DAY_SLOTS[1:-1]

GREETERS_PER_TYPE = 2
GREETER_SEATS = 2 * GREETERS_PER_TYPE

REQUIRED_SIGNUP_FIELDS = (
    "sign_up",
    "start_datetime",
    "end_datetime",
    "location_text",
    "item_text",
    "first_name",
    "last_name",
)
SIGNUP_FIELDS = (
    *REQUIRED_SIGNUP_FIELDS,
    "email",
    "phone",
    "phone_type",
    "sign_up_timestamp",
)

CONTACT_COLUMNS = ("first_name", "last_name", "email", "phone")
MASTER_IDENTITY = ("volunteer_key", *CONTACT_COLUMNS)

# Composite key, because precinct numbers and names are not unique across districts.
PRECINCT_IDENTITY = ("district", "precinct")

ROSTER_COLUMNS = (
    "election_date",
    "assignment_type",
    "district",
    "precinct",
    "precinct_number_name",
    "polling_place",
    "address",
    "maps_url",
    "slot_time",
    "role_name",
    "volunteer_key",
    "volunteer_name",
    "past_count",
    "last_signup_date",
)


def clock_label(minute: int) -> str:
    """Format minutes after midnight as a 12-hour roster time, e.g. 330 as '5:30 AM' and 720 as '12:00 PM'."""
    hour, minute_of_hour = divmod(minute, 60)
    return f"{hour % 12 or 12}:{minute_of_hour:02d} {'AM' if hour < 12 else 'PM'}"
