"""Recommend precincts to volunteers based on their own history and that of similar volunteers.

The next visit is modelled as a mixture of revisiting a precinct, weighted by the volunteer's visit
counts, and exploring a new one. The exploration probability and the destination distribution for
each home precinct are both estimated from the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.operators.matching import LocationMatcher
from pollcrew.operators.signups import clean_signups, has_volunteer_name
from pollcrew.relational.grouping import first_row_per_group, top_n_per_group, union_all
from pollcrew.relational.lookup import lookup_join
from pollcrew.session import checkpoint_dataframe

NUM_SUGGESTIONS = 3

# Share of the exploration weight given to the globally most popular precincts. This fallback gives
# every volunteer a full list, even if nobody from their home precinct has served elsewhere.
_POPULAR_SHARE = 0.1


def visits(signups: DataFrame, matcher: LocationMatcher) -> DataFrame:
    """Return `volunteer_key`, `precinct` and `start_at` for sign-ups with a name, a precinct and a date."""
    cleaned = clean_signups(signups).select(
        "volunteer_key", "location_text", "start_at"
    )
    resolved = lookup_join(cleaned, matcher.resolutions(signups), ["location_text"])
    return (
        checkpoint_dataframe(resolved.select("volunteer_key", "precinct", "start_at"))
        .filter(has_volunteer_name())
        .dropna()
    )


def _visit_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("volunteer_key", "precinct").agg(
        F.count("*").alias("visits")
    )


def _get_home_precincts(counts: DataFrame) -> DataFrame:
    """Return each volunteer's most visited precinct (`home`) and total visit count (`all_visits`)."""
    most_visited = first_row_per_group(
        counts,
        ["volunteer_key"],
        [-F.col("visits"), "precinct"],
        all_visits=F.sum("visits"),
    )
    return most_visited.select(
        "volunteer_key", F.col("precinct").alias("home"), "all_visits"
    )


def suggest(history: DataFrame, top_n: int = NUM_SUGGESTIONS) -> DataFrame:
    """Return the `top_n` most likely next precincts per volunteer, with `suggestion_rank` and `score`."""
    counts = checkpoint_dataframe(_visit_counts(history))
    visit_stats = checkpoint_dataframe(
        lookup_join(counts, _get_home_precincts(counts), ["volunteer_key"])
    )
    is_home = F.col("precinct") == F.col("home")
    num_volunteers, num_pairs, num_visits = visit_stats.agg(
        F.count_if(is_home), F.count("*"), F.sum("visits")
    ).first()
    exploration_rate = (num_pairs - num_volunteers + 1) / (
        (num_visits or 0) - num_volunteers + 2
    )

    top_precincts = (
        counts.groupBy("precinct")
        .count()
        .orderBy(F.desc("count"), "precinct")
        .limit(top_n)
    )
    popular_shares = top_precincts.agg(
        F.collect_list(
            F.struct("precinct", (F.col("count") / num_pairs).alias("share"))
        )
    ).scalar()
    homes = visit_stats.filter(is_home).select("volunteer_key", "home")
    revisit_candidates = visit_stats.withColumn(
        "share", F.col("visits") / F.col("all_visits")
    )
    peer_candidates = lookup_join(
        homes,
        _get_top_destinations(visit_stats.filter(~is_home), top_n),
        ["home"],
        "inner",
    )
    popular_candidates = homes.withColumn("popular", popular_shares).select(
        "volunteer_key", F.inline("popular")
    )
    weighted_candidates = [
        (revisit_candidates, 1 - exploration_rate),
        (peer_candidates, exploration_rate * (1 - _POPULAR_SHARE)),
        (popular_candidates, exploration_rate * _POPULAR_SHARE),
    ]
    scores = (
        union_all(
            df.select(
                "volunteer_key", "precinct", (F.col("share") * weight).alias("score")
            )
            for df, weight in weighted_candidates
        )
        .groupBy("volunteer_key", "precinct")
        .agg(F.round(F.sum("score"), 9).alias("score"))
    )
    ranked = top_n_per_group(
        scores,
        ["volunteer_key"],
        [F.desc("score"), "precinct"],
        top_n,
        "suggestion_rank",
    )
    return ranked.select("volunteer_key", "suggestion_rank", "precinct", "score")


def _get_top_destinations(non_home_visits: DataFrame, limit: int) -> DataFrame:
    """Return the most common non-home precincts for each `home`, with their smoothed `share`."""
    transitions = non_home_visits.groupBy("home", "precinct").agg(
        F.count("*").alias("people")
    )
    home_totals = transitions.groupBy("home").agg(F.sum("people").alias("leavers"))
    top_destinations = top_n_per_group(
        transitions, ["home"], [F.desc("people"), "precinct"], limit, "place"
    )
    return top_destinations.join(home_totals, "home").select(
        "home", "precinct", (F.col("people") / (F.col("leavers") + 1)).alias("share")
    )


def evaluate(
    suggestions: DataFrame, history: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row with the hit rates of the suggestions and a home-precinct baseline for returning volunteers."""
    actual_visits = lookup_join(
        _visit_counts(holdout),
        _get_home_precincts(_visit_counts(history)),
        ["volunteer_key"],
        "inner",
    )
    return (
        actual_visits.join(suggestions, ["volunteer_key", "precinct"], "left")
        .groupBy("volunteer_key")
        .agg(
            F.some(F.col("score").isNotNull()).alias("hit"),
            F.some(F.col("precinct") == F.col("home")).alias("usual"),
        )
        .agg(
            F.count("*").alias("volunteers"),
            F.avg(F.col("hit").cast("double")).alias("hit_rate"),
            F.avg(F.col("usual").cast("double")).alias("baseline_hit_rate"),
        )
    )
