"""Fuzzy matching and clustering of unmatched locations, most of which are misspellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.text import normalize_location
from pollcrew.operators.matching import unmatched
from pollcrew.relational.components import connected_components
from pollcrew.relational.edit_distance import find_close_pairs, find_close_pairs_among
from pollcrew.relational.grouping import first_row_per_group
from pollcrew.relational.lookup import lookup_join
from pollcrew.relational.trigrams import find_similar_pairs
from pollcrew.session import checkpoint_dataframe, stored

MAX_EDIT_DISTANCE = 2
MIN_SIMILARITY = 0.75


def _get_unmatched_spellings(matches: DataFrame) -> DataFrame:
    """Return the distinct normalized unmatched locations as `text`, with their sign-up counts."""
    spellings = (
        unmatched(matches)
        .groupBy(F.col("location_norm").alias("text"))
        .agg(F.sum("signups").alias("signups"))
    )
    return stored(spellings.filter(F.col("text") != ""))


def _get_polling_places(precinct_master: DataFrame) -> DataFrame:
    polling_places = precinct_master.select(
        normalize_location("polling_place").alias("text"), "line_no", "precinct"
    )
    return polling_places.filter(F.col("text") != "")


def find_alias_candidates(
    matches: DataFrame,
    precinct_master: DataFrame,
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Suggest an alias for each unmatched spelling within `max_distance` edits of a polling place."""
    spellings = _get_unmatched_spellings(matches)
    polling_places = checkpoint_dataframe(
        first_row_per_group(_get_polling_places(precinct_master), ["text"], ["line_no"])
    )
    pairs = find_close_pairs(spellings, polling_places, max_distance).toDF(
        "alias_key", "text", "distance"
    )
    nearest = first_row_per_group(
        lookup_join(pairs, polling_places, ["text"]).drop("text"),
        ["alias_key"],
        ["distance", "line_no"],
    )
    return nearest.join(spellings.toDF("alias_key", "signups"), "alias_key").select(
        "alias_key", "precinct", "distance", "signups"
    )


def cluster_spellings(matches: DataFrame) -> DataFrame:
    """Cluster unmatched spellings into connected components at edit distance 1, labeled by their most frequent spelling."""
    spellings = _get_unmatched_spellings(matches)
    edges = find_close_pairs_among(spellings, 1).drop("distance")
    members = checkpoint_dataframe(
        spellings.join(
            connected_components(edges).toDF("text", "component"), "text", "left"
        ).withColumn("component", F.coalesce("component", "text"))
    )
    clusters = members.groupBy("component").agg(
        F.min_by("text", F.struct(-F.col("signups"), "text")).alias("main_spelling"),
        F.sum("signups").alias("cluster_signups"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        F.col("text").alias("location_norm"),
        "signups",
        "main_spelling",
        "cluster_signups",
    )


def find_similar_polling_places(
    matches: DataFrame,
    precinct_master: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Pair unmatched spellings with precinct entries whose polling place meets the trigram similarity threshold."""
    polling_places = _get_polling_places(precinct_master)
    pairs = find_similar_pairs(
        _get_unmatched_spellings(matches),
        polling_places.select("text").distinct(),
        min_similarity,
    )
    return lookup_join(
        polling_places,
        pairs.toDF("location_norm", "text", "similarity"),
        ["text"],
        "inner",
    ).select("location_norm", "line_no", "precinct", "similarity")
