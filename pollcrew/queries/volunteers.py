"""Queries on volunteers: the master table, identity resolution and assignments."""

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pollcrew.operators import affinity, identity, schedules
from pollcrew.plans import reports, upkeep
from pollcrew.plans.run import Run
from pollcrew.queries import inputs
from pollcrew.sources.tables import VOLUNTEER_MASTER

NEW_YEAR_RUNS = tuple(
    datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2025, 2026)
)


def merge_volunteer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert volunteers from the sign-ups into the stored master and publish a snapshot."""
    return upkeep.update_master(
        Run.one_off(spark, data_dir), inputs.load_raw_signups(spark, data_dir)
    )


def publish_master_snapshots(
    spark: SparkSession, data_dir: str, run_times: Iterable[datetime] = NEW_YEAR_RUNS
) -> DataFrame:
    """Backfill a master snapshot for each run time and read the snapshots back."""
    return upkeep.backfill_master(
        Run.one_off(spark, data_dir),
        inputs.load_raw_signups(spark, data_dir),
        run_times,
    )


def master_from_all_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master from all sign-ups, recomputing each volunteer's count and dates, and publish a snapshot."""
    return upkeep.rebuild_master(
        Run.one_off(spark, data_dir), inputs.load_raw_signups(spark, data_dir)
    )


def near_duplicate_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volunteer keys that share a phone number and differ only by a misspelled name."""
    return identity.find_near_duplicates(inputs.load_cleaned_signups(spark, data_dir))


def volunteer_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster volunteer keys connected by shared emails or phone numbers."""
    return identity.cluster_by_contact(inputs.load_cleaned_signups(spark, data_dir))


def volunteer_history(
    spark: SparkSession, data_dir: str, volunteer_key: str | None = None
) -> DataFrame:
    """Return details, seats and totals for all known volunteers, or only for `volunteer_key` if given."""
    master = inputs.table(spark, data_dir, VOLUNTEER_MASTER)
    return schedules.volunteer_history(
        master, inputs.saved_roster(spark, data_dir), volunteer_key
    )


def volunteer_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each volunteer's slots in the saved roster into continuous shifts."""
    return schedules.build_volunteer_schedules(inputs.saved_roster(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volunteers proposed for multiple seats at the same time in the saved roster."""
    return schedules.find_double_bookings(inputs.saved_roster(spark, data_dir))


def volunteer_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each volunteer's precinct affinity from the saved roster and export suggestion and review lists."""
    run = Run.one_off(spark, data_dir)
    return reports.export_suggestions(run, reports.current_roster(run))


def _compute_signup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.signup_counts(
        inputs.load_raw_signups(spark, data_dir), inputs.build_matcher(spark, data_dir)
    )


def signup_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each volunteer's precinct affinity across all their sign-ups."""
    return affinity.signup_affinity(_compute_signup_counts(spark, data_dir))


def critical_precinct_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked volunteer call list for each critically understaffed precinct."""
    return affinity.call_list(
        _compute_signup_counts(spark, data_dir), inputs.saved_roster(spark, data_dir)
    )


def staff_open_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each vacant special role to an available volunteer with sign-ups at that precinct, if any remain."""
    return affinity.staff_open_roles(
        _compute_signup_counts(spark, data_dir), inputs.saved_roster(spark, data_dir)
    )
