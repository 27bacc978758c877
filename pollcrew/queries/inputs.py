"""Input loaders and helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from pollcrew.operators.matching import (
    DEFAULT_THRESHOLD,
    LocationMatcher,
    get_distinct_locations,
)
from pollcrew.operators.signups import clean_signups
from pollcrew.sources.tables import ALIASES, PRECINCTS, SAVED_ROSTER, SIGNUPS, Tables


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a required input table."""
    return Tables(spark, data_dir).required(name)


def load_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table, or return an empty DataFrame if it is missing."""
    return Tables(spark, data_dir).or_empty(name)


def load_raw_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sign-ups."""
    return table(spark, data_dir, SIGNUPS)


def load_cleaned_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sign-ups with normalized contact details, parsed timestamps and volunteer keys."""
    return clean_signups(load_raw_signups(spark, data_dir))


def precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw precinct list."""
    return table(spark, data_dir, PRECINCTS)


def saved_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster saved by a previous run."""
    return table(spark, data_dir, SAVED_ROSTER)


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations across all sign-ups."""
    return get_distinct_locations(load_raw_signups(spark, data_dir))


def build_matcher(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> LocationMatcher:
    """Build a location matcher from the precinct list and aliases."""
    return LocationMatcher(
        precincts(spark, data_dir),
        load_table_or_empty(spark, data_dir, ALIASES),
        threshold,
    )


def match_signup_locations(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Match the distinct sign-up locations to precincts."""
    return build_matcher(spark, data_dir, threshold).match(locations(spark, data_dir))
