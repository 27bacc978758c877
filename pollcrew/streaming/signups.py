"""Streaming jobs for sign-ups.

Sign-ups can arrive years late, so these jobs use no watermarks and their state never expires.
"""

from pyspark.sql import DataFrame

from pollcrew.model import MASTER_IDENTITY, SIGNUP_FIELDS
from pollcrew.operators import recruitment
from pollcrew.operators.master import (
    merge_entries,
    signups_to_entries,
    master_to_entries,
)
from pollcrew.operators.signups import (
    LATEST_SIGNUP_COLUMNS,
    clean_signups,
    get_latest_per_volunteer,
    enforce_signup_schema,
)
from pollcrew.sources.upserts import BUCKET_ROWS, INITIAL_BATCH, UpsertTable
from pollcrew.streaming.job import (
    StreamingJob,
    Target,
    for_each_batch,
    keep_aggregate,
    keep_appending,
    without_repeats,
)


def append_distinct_signups(signups: DataFrame, target: Target) -> StreamingJob:
    """Deduplicate sign-ups and append the first occurrence of each to a table."""
    return keep_appending(
        without_repeats(enforce_signup_schema(signups).select(*SIGNUP_FIELDS)), target
    )


def upsert_latest_signups(
    signups: DataFrame, target: Target, bucket_rows: int = BUCKET_ROWS
) -> StreamingJob:
    """Upsert each volunteer's latest sign-up, ordered by event time rather than arrival time.

    The table is the only state, so state scales by splitting buckets and is not tied to a fixed partition count.
    """
    cleaned_df = clean_signups(signups).select(*LATEST_SIGNUP_COLUMNS)
    spark = signups.sparkSession
    keys = ["volunteer_key"]
    table = UpsertTable(
        spark,
        target.path("table"),
        cleaned_df.schema,
        keys,
        get_latest_per_volunteer,
        bucket_rows=bucket_rows,
    )
    return StreamingJob(for_each_batch(cleaned_df, target, table.upsert), table.read)


def maintain_volunteer_master(
    signups: DataFrame,
    initial_master: DataFrame,
    target: Target,
    bucket_rows: int = BUCKET_ROWS,
) -> StreamingJob:
    """Merge incoming sign-ups into the volunteer master table. The table is the only state."""
    entries = signups_to_entries(clean_signups(signups))
    spark = signups.sparkSession
    path = target.path("master")
    table = UpsertTable(
        spark,
        path,
        entries.schema,
        MASTER_IDENTITY,
        merge_entries,
        bucket_rows=bucket_rows,
    )
    table.upsert(master_to_entries(initial_master), INITIAL_BATCH)
    return StreamingJob(for_each_batch(entries, target, table.upsert), table.read)


def maintain_daily_counts(signups: DataFrame, target: Target) -> StreamingJob:
    """Maintain exact sign-up and volunteer counts per district and sign-up day."""
    activity = recruitment.extract_daily_activity(clean_signups(signups))
    totals = recruitment.compute_daily_totals(activity, without_repeats(activity))
    return keep_aggregate(totals, ["district", "signup_day"], target)
