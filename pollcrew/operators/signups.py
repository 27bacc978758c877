"""Sign-up cleaning, deduplication and volunteer identity resolution."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.errors import MissingColumnsError
from pollcrew.functions.numbers import null_to_zero
from pollcrew.functions.text import (
    extract_digits,
    null_to_empty,
    extract_district,
    trim_whitespace,
)
from pollcrew.functions.times import parse_timestamp
from pollcrew.model import (
    CONTACT_COLUMNS,
    UNASSIGNED,
    REQUIRED_SIGNUP_FIELDS,
    SIGNUP_FIELDS,
)
from pollcrew.relational.bloom import BloomFilter
from pollcrew.relational.grouping import first_row_per_group
from pollcrew.session import stored

LATEST_SIGNUP_COLUMNS = (
    "volunteer_key",
    "row_id",
    *CONTACT_COLUMNS,
    "signed_up_at",
    "sign_up",
    "location_text",
    "item_text",
)

_MAX_TIME_SENTINEL = 2**62


def enforce_signup_schema(signups: DataFrame) -> DataFrame:
    """Validate that the required sign-up columns exist, and add missing optional columns as nulls."""
    missing_columns = [name for name in SIGNUP_FIELDS if name not in signups.columns]
    if missing_required := [
        name for name in missing_columns if name in REQUIRED_SIGNUP_FIELDS
    ]:
        raise MissingColumnsError("the sign-up table", missing_required)
    return (
        signups.withColumns(
            {name: F.lit(None).cast("string") for name in missing_columns}
        )
        if missing_columns
        else signups
    )


def clean_signups(signups: DataFrame) -> DataFrame:
    """Normalize names and phone numbers, and add the volunteer key, parsed timestamps and the title's district.

    The key has the form FIRST_LAST_phonedigits, so it is insensitive to case, surrounding whitespace
    and phone number formatting.
    """
    normalized = enforce_signup_schema(signups).withColumns(
        {
            "first_name": null_to_empty(trim_whitespace("first_name")),
            "last_name": null_to_empty(trim_whitespace("last_name")),
            "phone": extract_digits("phone"),
            "start_at": parse_timestamp("start_datetime"),
            "end_at": parse_timestamp("end_datetime"),
            "signed_up_at": parse_timestamp("sign_up_timestamp"),
            "district": extract_district("sign_up"),
        }
    )
    return normalized.withColumn(
        "volunteer_key", F.upper(F.concat_ws("_", "first_name", "last_name", "phone"))
    )


def has_volunteer_name() -> Column:
    """Return whether the volunteer key identifies a person, i.e. is neither empty nor `UNASSIGNED`."""
    return ~F.col("volunteer_key").isin(UNASSIGNED, "")


def is_before_or_undated(cutoff: datetime) -> Column:
    """Return whether a cleaned sign-up was made before `cutoff` or has no timestamp."""
    return F.coalesce(F.col("signed_up_at") < F.lit(cutoff), F.lit(True))


def recency_sort_key() -> Column:
    """Return a sort key that orders sign-ups from newest to oldest, with null timestamps last."""
    return F.coalesce(-F.unix_seconds("signed_up_at"), F.lit(_MAX_TIME_SENTINEL))


def most_recent_first() -> list[Column]:
    """Return ascending sort keys that put the latest sign-up first, breaking ties by load order."""
    return [recency_sort_key(), F.col("row_id")]


def get_latest_per_volunteer(cleaned: DataFrame, **totals: Column) -> DataFrame:
    """Return the latest sign-up for each volunteer key, across all shifts and locations."""
    return first_row_per_group(
        cleaned, ["volunteer_key"], most_recent_first(), **totals
    )


def find_duplicate_keys(cleaned: DataFrame) -> DataFrame:
    """Find volunteer keys with multiple sign-ups, and count their distinct emails and source files."""
    return (
        cleaned.groupBy("volunteer_key")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("email").alias("emails"),
            F.count_distinct("source_file").alias("source_files"),
        )
        .filter(F.col("entries") > 1)
    )


def deduplicate_signups(signups: DataFrame) -> DataFrame:
    """Deduplicate sign-ups that are identical in every field, as produced by overlapping exports.

    Rows are wide and duplicates are rare, so the first pass shuffles only row hashes. A Bloom filter of the
    duplicate hashes then selects the rows to compare field by field; all other rows skip the shuffle.
    """
    hashed_signups = enforce_signup_schema(signups).select(
        *SIGNUP_FIELDS, "row_id", F.xxhash64(*SIGNUP_FIELDS).alias("hash")
    )
    duplicate_hashes = stored(
        hashed_signups.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    bloom_filter = BloomFilter(duplicate_hashes, "hash", duplicate_hashes.count())
    deduplicated = (
        bloom_filter.screened(hashed_signups)
        .groupBy(*SIGNUP_FIELDS)
        .agg(F.min("row_id").alias("row_id"))
    )
    return deduplicated.unionByName(bloom_filter.rejected(hashed_signups).drop("hash"))


def extract_title_districts(signups: DataFrame) -> DataFrame:
    """Return each sign-up page title with its extracted district and sign-up count."""
    titles = (
        signups.filter(F.col("sign_up").isNotNull())
        .groupBy("sign_up")
        .agg(F.count("*").alias("signups"))
    )
    return titles.select(
        "sign_up", extract_district("sign_up").alias("district"), "signups"
    )


def compute_quality_by_file(signups: DataFrame) -> DataFrame:
    """Count the rows per source file that lack timestamps or contact details, or duplicate an earlier row."""
    quality_checks = {
        "no_start": F.col("start_at").isNull(),
        "no_end": F.col("end_at").isNull(),
        "no_timestamp": F.col("signed_up_at").isNull(),
        "no_email": F.col("email").isNull(),
        "no_phone": F.col("phone") == "",
        "unnamed": ~has_volunteer_name(),
    }
    profile = (
        clean_signups(signups)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    first_occurrences = first_row_per_group(
        enforce_signup_schema(signups).select(*SIGNUP_FIELDS, "row_id", "source_file"),
        SIGNUP_FIELDS,
        ["row_id"],
    )
    deduplicated_counts = first_occurrences.groupBy("source_file").agg(
        F.count("*").alias("originals")
    )
    return profile.join(deduplicated_counts, "source_file", "left").select(
        *profile.columns,
        (F.col("records") - null_to_zero("originals")).alias("repeats"),
    )
