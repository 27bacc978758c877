"""Queries on matching free-text locations to precincts."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.operators import match_audit, matching, spelling
from pollcrew.operators.aliases import apply_edits
from pollcrew.operators.signups import is_before_or_undated
from pollcrew.plans import upkeep, validate
from pollcrew.plans.process import resolve_through_store
from pollcrew.plans.run import Run
from pollcrew.queries import inputs
from pollcrew.relational.grouping import union_all
from pollcrew.sources.alias_json import format_json_entry
from pollcrew.sources.tables import ALIAS_EDITS, ALIASES

FIRST_RUN = datetime(2025, 1, 1, tzinfo=timezone.utc)


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct location with the normalized forms used for matching."""
    normalized = matching.with_normalized_forms(inputs.locations(spark, data_dir))
    return normalized.select(
        "location_text", "location_upper", "location_norm", "address_tail", "signups"
    )


def match_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that match an alias."""
    normalized = matching.with_normalized_forms(inputs.locations(spark, data_dir))
    matches = matching.match_by_alias(
        normalized, inputs.load_table_or_empty(spark, data_dir, ALIASES)
    )
    return matches.select("location_text", "precinct")


def _get_tier_matches(spark: SparkSession, data_dir: str, tier: str) -> DataFrame:
    matcher = matching.LocationMatcher(inputs.precincts(spark, data_dir), tiers=[tier])
    return matcher.match(inputs.locations(spark, data_dir)).filter(
        F.col("match_type") == tier
    )


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that exactly match a precinct name."""
    return _get_tier_matches(spark, data_dir, matching.EXACT).select(
        "location_text", "precinct"
    )


def match_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that contain a precinct name."""
    return _get_tier_matches(spark, data_dir, matching.SUBSTRING).select(
        "location_text", "precinct"
    )


def match_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that contain all significant words of a precinct name."""
    return _get_tier_matches(spark, data_dir, matching.WORDS).select(
        "location_text", "precinct"
    )


def match_polling_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that contain a polling place name or are a substring of one."""
    return _get_tier_matches(spark, data_dir, matching.POLLING_PLACE).select(
        "location_text", "line_no", "precinct"
    )


def match_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long location strings whose trailing words fuzzy-match a precinct address."""
    matches = _get_tier_matches(spark, data_dir, matching.ADDRESS)
    return matches.select("location_text", "line_no", "precinct", "match_score")


def match_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's precinct and match tier."""
    matcher = inputs.build_matcher(spark, data_dir)
    return matcher.with_buildings(
        matcher.match(inputs.locations(spark, data_dir))
    ).select(
        "location_text",
        "match_type",
        "precinct",
        "match_score",
        "polling_place",
        "address",
        "maps_url",
        "signups",
    )


def reuse_location_matches(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the location matches of three runs that share a match cache, flagging cache hits.

    The first run processes sign-ups up to its start time and the second processes all of them. Before
    the third, pending edits are applied to the aliases, which invalidates the cache if any alias changes.
    """
    run = Run.one_off(spark, data_dir)
    signups = inputs.load_raw_signups(spark, data_dir)
    matcher = inputs.build_matcher(spark, data_dir)
    updated_matcher = replace(
        matcher,
        aliases=apply_edits(
            matcher.aliases, inputs.table(spark, data_dir, ALIAS_EDITS)
        ),
    )
    initial_signups = inputs.load_cleaned_signups(spark, data_dir).filter(
        is_before_or_undated(first_run)
    )
    results = []
    for run_no, (run_matcher, run_signups) in enumerate(
        [(matcher, initial_signups), (matcher, signups), (updated_matcher, signups)],
        start=1,
    ):
        matches = resolve_through_store(
            replace(run, started_at=first_run + timedelta(days=run_no - 1)),
            run_matcher,
            run_signups,
        )
        results.append(matches.withColumn("run_no", F.lit(run_no)))
    return union_all(results).select(
        "run_no", "location_text", "match_type", "precinct", "match_score", "reused"
    )


def signup_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-up's district and precinct, and whether the precinct is in that district."""
    located = inputs.build_matcher(spark, data_dir).locate(
        inputs.load_cleaned_signups(spark, data_dir)
    )
    district_agrees = F.col("precinct_line").isNotNull()
    return located.select(
        "row_id",
        "district",
        "precinct",
        "match_type",
        district_agrees.alias("district_agrees"),
    )


def validate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run location validation, export its reports and return the single-row summary."""
    return validate.validate_locations(
        Run.one_off(spark, data_dir), inputs.load_raw_signups(spark, data_dir)
    ).summary


def top_unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thirty unmatched locations with the most sign-ups."""
    return match_audit.top_unmatched(inputs.match_signup_locations(spark, data_dir))


def match_review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inexact matches that need manual review."""
    return match_audit.review_lists(inputs.match_signup_locations(spark, data_dir))


def fuzzy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched locations and sign-ups at each fuzzy threshold."""
    return match_audit.sweep_fuzzy_thresholds(
        inputs.match_signup_locations(
            spark, data_dir, min(match_audit.SWEEP_THRESHOLDS)
        )
    )


def ambiguous_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that match multiple precincts equally well."""
    matcher = inputs.build_matcher(spark, data_dir)
    return match_audit.find_ambiguous_locations(
        matcher.match(inputs.locations(spark, data_dir)), matcher.master
    )


def upsert_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending edits to the alias list and publish the result as a snapshot."""
    return _apply_alias_edits(spark, data_dir).drop("entry_no")


def export_alias_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the updated aliases as JSON for manual editing and return each with its position and JSON text."""
    return (
        _apply_alias_edits(spark, data_dir)
        .drop("change")
        .withColumn("json_entry", format_json_entry())
    )


def _apply_alias_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.update_aliases(
        Run.one_off(spark, data_dir), inputs.table(spark, data_dir, ALIAS_EDITS)
    )


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alias as broken, unused, redundant or needed."""
    aliases = inputs.table(spark, data_dir, ALIASES)
    return match_audit.audit_aliases(
        inputs.locations(spark, data_dir), inputs.precincts(spark, data_dir), aliases
    )


def alias_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that pending alias edits would remap to another precinct."""
    return match_audit.compute_alias_edit_impact(
        inputs.match_signup_locations(spark, data_dir),
        inputs.table(spark, data_dir, ALIAS_EDITS),
    )


def alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for misspelled polling places."""
    matcher = inputs.build_matcher(spark, data_dir)
    return spelling.find_alias_candidates(
        matcher.match(inputs.locations(spark, data_dir)), matcher.master
    )


def unmatched_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched locations by spelling so that each cluster can be aliased as a group."""
    return spelling.cluster_spellings(inputs.match_signup_locations(spark, data_dir))


def similar_polling_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling places similar to each unmatched location."""
    matcher = inputs.build_matcher(spark, data_dir)
    return spelling.find_similar_polling_places(
        matcher.match(inputs.locations(spark, data_dir)), matcher.master
    )
