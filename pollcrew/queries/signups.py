"""Queries on sign-up records and their data quality."""

from pyspark.sql import DataFrame, SparkSession

from pollcrew.functions.times import item_time_range
from pollcrew.model import MASTER_IDENTITY
from pollcrew.operators import shifts, signups
from pollcrew.queries import inputs
from pollcrew.sources import exports, sheets
from pollcrew.sources.tables import SIGNUP_FILES


def check_signup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pending export's status, missing columns and record counts before ingestion."""
    files = inputs.table(spark, data_dir, SIGNUP_FILES)
    return exports.check_files(files, exports.read_export_texts(files))


def overlong_signup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of pending export records that ingestion would quarantine, for manual correction."""
    return sheets.overlong_records(
        exports.read_export_texts(inputs.table(spark, data_dir, SIGNUP_FILES))
    )


def clean_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-up with normalized names and phone number, parsed timestamps and its volunteer key."""
    return inputs.load_cleaned_signups(spark, data_dir).select(
        "row_id", *MASTER_IDENTITY, "start_at", "end_at", "signed_up_at"
    )


def latest_signup_per_volunteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volunteer's most recent sign-up."""
    return signups.get_latest_per_volunteer(
        inputs.load_cleaned_signups(spark, data_dir).select(
            *signups.LATEST_SIGNUP_COLUMNS
        )
    )


def duplicate_volunteer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volunteer keys with multiple sign-ups and report how much their records differ."""
    return signups.find_duplicate_keys(inputs.load_cleaned_signups(spark, data_dir))


def signup_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable timestamps, missing contact details and duplicate rows per export."""
    return signups.compute_quality_by_file(inputs.load_raw_signups(spark, data_dir))


def title_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the district from each sign-up page title."""
    return signups.extract_title_districts(inputs.load_raw_signups(spark, data_dir))


def parse_shift_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time range, if any, from each sign-up's item text."""
    start, end = item_time_range("item_text")
    return inputs.load_raw_signups(spark, data_dir).select(
        "row_id", start.alias("start_minute"), end.alias("end_minute")
    )


def shift_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each sign-up into its half-hour slots within the election day."""
    slots = shifts.with_slots(
        shifts.with_shift(inputs.load_raw_signups(spark, data_dir))
    )
    return slots.select("row_id", "slot_start", "slot_time")
