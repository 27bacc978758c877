"""Audit location matching: unmatched locations, matches that need manual review and alias usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.numbers import null_to_zero, percent
from pollcrew.operators.aliases import edits_as_aliases, get_latest_edits
from pollcrew.operators.matching import (
    ADDRESS,
    ALIAS,
    EXACT,
    NO_MATCH,
    POLLING_PLACE,
    SUBSTRING,
    WORDS,
    LocationMatcher,
    get_alias_targets,
    building_terms,
    match_by_alias,
    name_terms,
    filter_by_tiers,
    explode_texts_by_tier,
    unmatched,
    with_normalized_forms,
)
from pollcrew.relational.containment import SubstringIndex
from pollcrew.relational.grouping import top_n_overall, top_n_per_group, union_all
from pollcrew.relational.lookup import lookup_join
from pollcrew.relational.numbering import with_row_number_in_group
from pollcrew.relational.word_sets import WordSetIndex
from pollcrew.session import checkpoint_dataframe

SWEEP_THRESHOLDS = (70, 75, 80, 85, 90, 95, 100)
UNMATCHED_LIMIT = 30

# Tiers whose review lists are shown in full, and row limits for the others.
_FULL_REVIEW_TIERS = (ALIAS, WORDS)
_REVIEW_LIMITS_BY_TIER = {SUBSTRING: 10, POLLING_PLACE: 20, ADDRESS: 10}

_TIER_COUNT_COLUMNS = {
    ALIAS: "alias_matches",
    EXACT: "exact_matches",
    SUBSTRING: "substring_matches",
    WORDS: "word_matches",
    POLLING_PLACE: "polling_place_matches",
    ADDRESS: "address_matches",
    NO_MATCH: "unmatched",
}


def summarize_matches(matches: DataFrame, signups: DataFrame) -> DataFrame:
    """Return a single row with location counts per tier, the match rate and whether every location matched."""
    tier_counts = matches.agg(
        F.count("*").alias("locations"),
        *(
            F.count_if(F.col("match_type") == tier).alias(name)
            for tier, name in _TIER_COUNT_COLUMNS.items()
        ),
    )
    location_count = F.col("locations")
    unmatched_count = F.col("unmatched")
    return tier_counts.select(
        signups.agg(F.count("*")).scalar().alias("signups"),
        "*",
        percent(location_count - unmatched_count, location_count).alias("match_rate"),
        (unmatched_count == 0).alias("passed"),
    )


def top_unmatched(matches: DataFrame, limit: int = UNMATCHED_LIMIT) -> DataFrame:
    """Return the unmatched locations with the most sign-ups, breaking ties by first occurrence."""
    ranked = top_n_overall(
        unmatched(matches), [F.desc("signups"), "first_row_id"], limit, "list_rank"
    )
    return ranked.select("list_rank", "location_text", "signups")


def review_lists(matches: DataFrame) -> DataFrame:
    """Rank inexact matches for manual review: fuzzy tiers by score, the others alphabetically."""
    tier = F.col("match_type")
    score = F.col("match_score")
    matches = checkpoint_dataframe(
        matches.select(
            "match_type", "location_text", "precinct", "match_score", "first_row_id"
        )
    )
    order_by = [
        score.desc(),
        F.when(score.isNotNull(), F.col("first_row_id")),
        "location_text",
    ]
    tier_limit = F.coalesce(
        *(F.when(tier == name, limit) for name, limit in _REVIEW_LIMITS_BY_TIER.items())
    )
    max_limit = max(_REVIEW_LIMITS_BY_TIER.values())
    ranked_dfs = [
        with_row_number_in_group(
            matches.filter(tier.isin(*_FULL_REVIEW_TIERS)),
            ["match_type"],
            order_by,
            "list_rank",
        ),
        top_n_per_group(
            matches.filter(tier_limit.isNotNull()),
            ["match_type"],
            order_by,
            max_limit,
            "list_rank",
        ).filter(F.col("list_rank") <= tier_limit),
    ]
    return union_all(ranked_dfs).select(
        "match_type", "list_rank", "location_text", "precinct", "match_score"
    )


def sweep_fuzzy_thresholds(
    matches: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the locations and sign-ups that would match at each fuzzy threshold.

    `matches` must be computed at the lowest threshold. A location's best candidate does not depend
    on the threshold, so a single matching pass is enough.
    """

    def build_threshold_metrics(threshold: int):
        score = F.col("match_score")
        is_matched = F.coalesce(score > threshold, F.col("match_type") != NO_MATCH)
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(is_matched).alias("matched_locations"),
            F.count_if(score > threshold).alias("fuzzy_locations"),
            null_to_zero(F.sum(F.when(is_matched, F.col("signups")))).alias(
                "matched_signups"
            ),
        )

    return matches.agg(
        F.array(*map(build_threshold_metrics, thresholds)).alias("outcomes")
    ).select(F.inline("outcomes"))


def find_ambiguous_locations(matches: DataFrame, master: DataFrame) -> DataFrame:
    """Return locations whose selected tier matches multiple precincts, so only list order broke the tie."""
    match_text = F.when(
        F.col("match_type") == POLLING_PLACE, F.col("location_norm")
    ).otherwise(F.col("location_upper"))
    resolved = checkpoint_dataframe(
        matches.filter(
            F.col("match_type").isin(EXACT, SUBSTRING, WORDS, POLLING_PLACE)
        ).select(
            "location_text",
            F.col("match_type").alias("field"),
            match_text.alias("text"),
            "precinct",
            "signups",
        )
    )
    texts = _with_text_ids(resolved.select("field", "text").distinct())
    candidate_counts = (
        _find_matching_groups(texts, _with_text_ids(_build_precinct_groups(master)))
        .groupBy("text_id")
        .agg(F.sum("precincts").alias("candidates"))
        .filter(F.col("candidates") > 1)
    )
    return lookup_join(
        resolved, texts.join(candidate_counts, "text_id"), ["field", "text"], "inner"
    ).select(
        "location_text",
        F.col("field").alias("match_type"),
        "precinct",
        "candidates",
        "signups",
    )


def _with_text_ids(texts: DataFrame) -> DataFrame:
    return checkpoint_dataframe(
        texts.withColumn("text_id", F.monotonically_increasing_id())
    )


def _build_precinct_groups(master: DataFrame) -> DataFrame:
    """Count the `precincts` for each search term, split into disjoint groups keyed by `bundle`.

    Precincts with only one term in a tier are grouped by that term, so a building shared by
    thousands is still a single row. A precinct listed with multiple buildings gets its own group,
    which prevents it from being counted once per building.
    """
    terms = name_terms() | {POLLING_PLACE: building_terms()[POLLING_PLACE]}
    entries = explode_texts_by_tier(master, terms, "precinct").distinct()
    multi_term_flags = entries.groupBy("field", "precinct").agg(
        (F.count("*") > 1).alias("several")
    )
    group_key = F.struct(
        "several", F.when(F.col("several"), F.col("precinct")).otherwise(F.col("text"))
    )
    return (
        lookup_join(entries, multi_term_flags, ["field", "precinct"])
        .groupBy("field", "text", group_key.alias("bundle"))
        .agg(F.count("*").alias("precincts"))
    )


def _find_matching_groups(texts: DataFrame, precinct_groups: DataFrame) -> DataFrame:
    """Return the distinct precinct groups that match each text under that text's tier."""
    terms = precinct_groups.drop("text_id")
    patterns = filter_by_tiers(texts, POLLING_PLACE).withColumnRenamed(
        "text_id", "needle_id"
    )
    containing_groups = SubstringIndex(patterns).occurrences(
        filter_by_tiers(precinct_groups, POLLING_PLACE)
    )
    match_dfs = [
        filter_by_tiers(texts, EXACT).join(terms, ["field", "text"]),
        WordSetIndex(filter_by_tiers(terms, WORDS)).occurrences(
            filter_by_tiers(texts, WORDS)
        ),
        SubstringIndex(filter_by_tiers(terms, SUBSTRING, POLLING_PLACE)).occurrences(
            texts
        ),
        containing_groups.withColumn("text_id", F.col("needle_id")),
    ]
    return union_all(
        df.select("text_id", "bundle", "precincts") for df in match_dfs
    ).distinct()


def audit_aliases(
    locations: DataFrame, precincts: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Assign a status to each row of the alias list and count the sign-ups it resolves.

    An alias is redundant if all its locations resolve to the same precinct without aliases.
    """
    baseline_matcher = LocationMatcher(precincts)
    alias_matches = match_by_alias(with_normalized_forms(locations), aliases).select(
        *locations.columns,
        F.col("line_no").alias("alias_line"),
        F.col("precinct").alias("target"),
    )
    usage = (
        baseline_matcher.match(alias_matches)
        .groupBy(F.col("alias_line").alias("line_no"))
        .agg(
            F.sum("signups").alias("signups"),
            F.every(F.col("precinct").eqNullSafe(F.col("target"))).alias("agrees"),
        )
    )
    known_precincts = baseline_matcher.master.select(
        "precinct", F.lit(True).alias("known")
    ).distinct()
    active_aliases = lookup_join(
        get_alias_targets(aliases), known_precincts, ["precinct"]
    ).select("line_no", F.col("known").isNotNull().alias("known"))
    status = (
        F.when(F.col("precinct").isNull(), "incomplete")
        .when(F.col("known").isNull(), "overwritten")
        .when(~F.col("known"), "unknown_precinct")
        .when(F.col("signups").isNull(), "unused")
        .when(F.col("agrees"), "redundant")
        .otherwise("needed")
    )
    return (
        aliases.join(active_aliases, "line_no", "left")
        .join(usage, "line_no", "left")
        .select(
            "line_no",
            "alias_key",
            status.alias("status"),
            null_to_zero("signups").alias("signups"),
        )
    )


def compute_alias_edit_impact(matches: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the locations whose precinct would change if the alias edits were applied.

    Edits never remove an alias and aliases take precedence over every other tier, so only the
    edited keys can change and matching does not need to be rerun.
    """
    edited_targets = get_alias_targets(
        get_latest_edits(edits_as_aliases(edits))
    ).select("location_norm", F.col("precinct").alias("new_precinct"))
    return (
        lookup_join(matches, edited_targets, ["location_norm"], "inner")
        .filter(~F.col("precinct").eqNullSafe(F.col("new_precinct")))
        .select(
            "location_text",
            F.col("match_type").alias("old_match_type"),
            F.col("precinct").alias("old_precinct"),
            "new_precinct",
            "signups",
        )
    )
