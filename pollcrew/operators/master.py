"""The volunteer master table: one entry per person and set of contact details, persisted across seasons."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.numbers import null_to_zero
from pollcrew.functions.text import null_to_empty
from pollcrew.functions.times import parse_timestamp, utc_date
from pollcrew.model import CONTACT_COLUMNS, MASTER_IDENTITY
from pollcrew.relational.grouping import first_row_per_group

_DATE_COLUMNS = ("first_signup_date", "last_signup_date")
MASTER_COLUMNS = (*MASTER_IDENTITY, "past_volunteer_count", *_DATE_COLUMNS)


def with_parsed_dates(master: DataFrame) -> DataFrame:
    """Parse any string-typed date columns in the master into timestamps."""
    string_date_columns = [
        name
        for name, dtype in master.dtypes
        if name in _DATE_COLUMNS and dtype == "string"
    ]
    return master.withColumns(
        {name: parse_timestamp(name) for name in string_date_columns}
    )


def get_entry_sort_columns(master: DataFrame) -> Sequence[str]:
    """Return the columns that order a key's entries: `line_no` if present, else `MASTER_IDENTITY` (merged master)."""
    return ["line_no"] if "line_no" in master.columns else MASTER_IDENTITY


def signups_to_entries(cleaned_signups: DataFrame) -> DataFrame:
    """Convert each sign-up to its own master entry."""
    return cleaned_signups.select(
        *MASTER_IDENTITY,
        F.lit(1).cast("long").alias("past_volunteer_count"),
        *(F.col("signed_up_at").alias(name) for name in _DATE_COLUMNS),
    )


def master_to_entries(master: DataFrame) -> DataFrame:
    """Convert a stored or merged master to the schema returned by `signups_to_entries`."""
    return with_parsed_dates(master).select(*MASTER_COLUMNS)


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries with the same identity. Taking the maximum count makes the merge idempotent."""
    return _aggregate_by_identity(entries, F.max)


def merge_master(
    stored_master: DataFrame | None, cleaned_signups: DataFrame
) -> DataFrame:
    """Upsert the sign-ups' volunteers into the stored master, or build a new master if there is none."""
    entries = signups_to_entries(cleaned_signups)
    if stored_master is not None:
        entries = entries.unionByName(master_to_entries(stored_master))
    return merge_entries(entries)


def build_master_from_history(cleaned_signups: DataFrame) -> DataFrame:
    """Build a new master in which each count is the volunteer's total number of sign-ups."""
    return _aggregate_by_identity(signups_to_entries(cleaned_signups), F.sum)


def _aggregate_by_identity(
    entries: DataFrame, aggregate_counts: Callable[[str], Column]
) -> DataFrame:
    """Aggregate to one entry per identity, dropping entries with a null identity column (e.g. no email)."""
    return (
        entries.dropna(subset=MASTER_IDENTITY)
        .groupBy(*MASTER_IDENTITY)
        .agg(
            aggregate_counts("past_volunteer_count").alias("past_volunteer_count"),
            F.min("first_signup_date").alias("first_signup_date"),
            F.max("last_signup_date").alias("last_signup_date"),
        )
    )


def deduplicate_by_volunteer_key(master: DataFrame) -> DataFrame:
    """Return the first entry for each volunteer key."""
    return first_row_per_group(
        master.drop("first_signup_date"),
        ["volunteer_key"],
        get_entry_sort_columns(master),
    )


def filter_by_volunteers(master: DataFrame, volunteers: DataFrame) -> DataFrame:
    """Return the entries whose volunteer key is in `volunteers`. A master bucketed by key is not shuffled."""
    return master.join(
        volunteers.select("volunteer_key").distinct(), "volunteer_key", "left_semi"
    )


def get_roster_details(master: DataFrame) -> DataFrame:
    """Return the roster fields for each volunteer key: name, past volunteer count and last sign-up date."""
    return with_parsed_dates(deduplicate_by_volunteer_key(master)).select(
        "volunteer_key",
        F.concat_ws(" ", null_to_empty("first_name"), null_to_empty("last_name")).alias(
            "volunteer_name"
        ),
        null_to_zero("past_volunteer_count").alias("past_count"),
        null_to_empty(utc_date("last_signup_date").cast("string")).alias(
            "last_signup_date"
        ),
    )


def get_contact_details(master: DataFrame) -> DataFrame:
    """Return all recorded contact details for each volunteer key."""
    return master.select("volunteer_key", *CONTACT_COLUMNS)
