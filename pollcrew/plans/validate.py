"""Validation checks to run before or after the main job. None modifies the master or the roster."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.operators import match_audit, placement
from pollcrew.operators.matching import DEFAULT_THRESHOLD, get_distinct_locations
from pollcrew.operators.precincts import precinct_master, get_rejected_precincts
from pollcrew.operators.signups import clean_signups, enforce_signup_schema
from pollcrew.plans.process import REJECTED_PRECINCTS, location_matcher
from pollcrew.plans.run import Run
from pollcrew.session import checkpoint_dataframe
from pollcrew.sources.tables import PRECINCTS

UNPLACED_SIGNUPS = "unplaced_signups"


@dataclass(frozen=True)
class ValidationResult:
    """Location matching results: a single-row summary, the top unmatched locations and matches to review."""

    summary: DataFrame
    top_unmatched: DataFrame
    review_lists: DataFrame


def validate_locations(
    run: Run, signups: DataFrame, fuzzy_threshold: float = DEFAULT_THRESHOLD
) -> ValidationResult:
    """Match the locations of all sign-ups, including superseded ones, and export the validation reports."""
    matcher = location_matcher(run, fuzzy_threshold)
    matches = checkpoint_dataframe(
        matcher.match(get_distinct_locations(enforce_signup_schema(signups)))
    )
    validation = ValidationResult(
        checkpoint_dataframe(match_audit.summarize_matches(matches, signups)),
        match_audit.top_unmatched(matches),
        match_audit.review_lists(matches),
    )
    run.export_all(
        {
            "validation_summary": validation.summary,
            "validation_top_unmatched": validation.top_unmatched,
            "validation_review_lists": validation.review_lists.orderBy(
                "match_type", "list_rank"
            ),
        }
    )
    return validation


def parse_precinct_list(run: Run) -> DataFrame:
    """Build the precinct master and export malformed entries for manual correction."""
    precincts = run.tables.required(PRECINCTS)
    run.export(REJECTED_PRECINCTS, get_rejected_precincts(precincts))
    return precinct_master(precincts)


def explain_signups(
    run: Run, signups: DataFrame, fuzzy_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each sign-up's placement outcome and publish the full unplaced records with their reasons."""
    matcher = location_matcher(run, fuzzy_threshold)
    cleaned = clean_signups(signups)
    located = checkpoint_dataframe(
        matcher.locate(checkpoint_dataframe(placement.get_latest_shifts(cleaned)))
    )
    outcomes = checkpoint_dataframe(
        placement.compute_signup_outcomes(cleaned, located, matcher.master)
    )
    unplaced = outcomes.filter(F.col("seats") == 0).select("row_id", "outcome")
    run.publish(UNPLACED_SIGNUPS, signups.join(unplaced, "row_id"))
    return outcomes
