"""Queries on recruitment: trends, sketch-based estimates and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from pollcrew.operators import recruitment
from pollcrew.plans import learn
from pollcrew.plans.run import Run
from pollcrew.queries import inputs
from pollcrew.sources.tables import ALIAS_EDITS

PREDICTED_YEAR = 2025


def volunteer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention at later elections for each election's cohort of new volunteers."""
    return recruitment.compute_retention(inputs.load_cleaned_signups(spark, data_dir))


def district_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct volunteer and location counts per district."""
    return recruitment.estimate_district_reach(
        inputs.load_cleaned_signups(spark, data_dir)
    )


def frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that account for at least 0.1% of all sign-ups, with estimated counts."""
    return recruitment.find_frequent_locations(inputs.load_raw_signups(spark, data_dir))


def lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-district quantiles of the lead time between sign-up and shift start."""
    return recruitment.estimate_lead_time_quantiles(
        inputs.load_cleaned_signups(spark, data_dir)
    )


def learned_location_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a precinct for each location in the alias edits, using a model trained on the aliases."""
    return learn.train_location_model(
        Run.one_off(spark, data_dir), inputs.table(spark, data_dir, ALIAS_EDITS)
    ).predictions


def learned_precinct_suggestions(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Suggest three precincts per volunteer for `year`."""
    return learn.train_preference_model(
        Run.one_off(spark, data_dir), inputs.load_raw_signups(spark, data_dir), year
    ).predictions


def learned_volunteer_return(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Predict each volunteer's probability of serving again in `year`."""
    return learn.train_return_model(
        Run.one_off(spark, data_dir), inputs.load_raw_signups(spark, data_dir), year
    ).predictions
