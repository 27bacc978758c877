"""Resolve free-text locations to precincts.

Six tiers are tried in priority order and the first match is used; ties within a tier are broken by
precinct list order. Matching runs once per distinct location, and every tier is an equi-join, so
neither the locations nor the precinct list has to fit on one machine. The two fuzzy tiers are the
most expensive, so they run only on locations that the other four leave unmatched.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.similarity import partial_ratio
from pollcrew.functions.text import (
    address_tail,
    maps_url,
    normalize_location,
    normalize_name,
    words,
)
from pollcrew.model import PRECINCT_IDENTITY
from pollcrew.operators.aliases import get_active_aliases
from pollcrew.operators.precincts import (
    get_distinct_precincts,
    build_name_lookup,
    precinct_master,
)
from pollcrew.relational.containment import SubstringIndex
from pollcrew.relational.grouping import first_row_per_group, union_all
from pollcrew.relational.lookup import lookup_join
from pollcrew.relational.word_sets import WordSetIndex
from pollcrew.session import (
    checkpoint_dataframe,
    run_concurrently,
    persistent_results_scope,
    stored,
)

ALIAS = "alias"
EXACT = "exact"
SUBSTRING = "substring"
WORDS = "word_match"
POLLING_PLACE = "polling_place_fuzzy"
ADDRESS = "address_fuzzy"
NO_MATCH = "no_match"

TIERS = (ALIAS, EXACT, SUBSTRING, WORDS, POLLING_PLACE, ADDRESS)
FUZZY_TIERS = (POLLING_PLACE, ADDRESS)
_SUBSTRING_TIERS = (SUBSTRING, *FUZZY_TIERS)

RESOLUTION_COLUMNS = (
    "location_text",
    "signups",
    "first_row_id",
    "match_type",
    "precinct",
)

DEFAULT_THRESHOLD = 85
MAX_SCORE = 100.0
MIN_SIGNIFICANT_WORD_LENGTH = 3


def get_distinct_locations(signups: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per location with its `signups` count, `first_row_id` and any `extra_aggs`."""
    return (
        signups.filter(F.col("location_text").isNotNull())
        .groupBy("location_text")
        .agg(
            F.count("*").alias("signups"),
            F.min("row_id").alias("first_row_id"),
            *extra_aggs
        )
    )


def with_normalized_forms(locations: DataFrame) -> DataFrame:
    """Add the normalised location columns used for matching."""
    return locations.withColumns(
        {
            "location_upper": normalize_name("location_text"),
            "location_norm": normalize_location("location_text"),
        }
    ).withColumn("address_tail", address_tail("location_norm"))


def unmatched(matches: DataFrame) -> DataFrame:
    """Return the locations that no tier resolved."""
    return matches.filter(F.col("match_type") == NO_MATCH)


def explode_texts_by_tier(
    df: DataFrame, tier_texts: dict[str, Column], *passthrough_columns: Column | str
) -> DataFrame:
    """Explode each row into one row per tier (`field`) with the `text` to compare, dropping empty texts."""
    entries = F.array(
        *(
            F.struct(F.lit(tier).alias("field"), text.alias("text"))
            for tier, text in tier_texts.items()
        )
    )
    return df.select(*passthrough_columns, F.inline(entries)).filter(
        F.col("text") != ""
    )


def filter_by_tiers(texts: DataFrame, *tiers: str) -> DataFrame:
    """Filter the output of `explode_texts_by_tier` to the given tiers."""
    return texts.filter(F.col("field").isin(*tiers))


def name_terms() -> dict[str, Column]:
    """Return the search term expression for each tier that matches on precinct name."""
    name = F.col("precinct_name")
    significant_words = F.array_join(
        F.sort_array(words(name, MIN_SIGNIFICANT_WORD_LENGTH)), " "
    )
    return {EXACT: name, SUBSTRING: name, WORDS: significant_words}


def building_terms() -> dict[str, Column]:
    """Return the search term expressions for the polling place and address tiers."""
    return {
        POLLING_PLACE: normalize_location("polling_place"),
        ADDRESS: normalize_location("address"),
    }


def get_alias_targets(aliases: DataFrame) -> DataFrame:
    """Return the active alias rows keyed by `location_norm`, with the target `precinct` normalised."""
    active_aliases = get_active_aliases(aliases).withColumnRenamed(
        "alias_key", "location_norm"
    )
    return active_aliases.withColumn("precinct", normalize_name("precinct"))


def match_by_alias(locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the locations resolved by an alias. `locations` must already have its normalised columns."""
    return lookup_join(
        locations, get_alias_targets(aliases), ["location_norm"], "inner"
    )


class PrecinctIndex(NamedTuple):
    """The search `terms` of each tier, each mapped to one precinct entry, and the indexes built on them."""

    terms: DataFrame
    substrings: SubstringIndex | None
    word_sets: WordSetIndex | None


@dataclass(frozen=True)
class LocationMatcher:
    """Match locations against a precinct list and its aliases, reusing one index across batches.

    A fuzzy match needs a score strictly above `threshold`. `tiers` selects which tiers are enabled.
    """

    precincts: DataFrame
    aliases: DataFrame | None = None
    threshold: float = DEFAULT_THRESHOLD
    tiers: Collection[str] = TIERS

    @cached_property
    def master(self) -> DataFrame:
        """The well-formed entries of the precinct list."""
        return precinct_master(self.precincts)

    @cached_property
    @persistent_results_scope()
    def index(self) -> PrecinctIndex:
        """The search index over the precinct list, built on first use."""
        names = build_name_lookup(self.master).withColumnRenamed(
            "first_line", "line_no"
        )
        entries = explode_texts_by_tier(
            names, name_terms(), "line_no", "precinct"
        ).unionByName(
            explode_texts_by_tier(self.master, building_terms(), "line_no", "precinct")
        )
        terms = stored(
            first_row_per_group(
                filter_by_tiers(entries, *self.tiers), ["field", "text"], ["line_no"]
            )
        )
        substrings, word_sets = run_concurrently(
            terms.sparkSession,
            lambda: (
                SubstringIndex(filter_by_tiers(terms, *_SUBSTRING_TIERS))
                if self._uses(*_SUBSTRING_TIERS)
                else None
            ),
            lambda: (
                WordSetIndex(filter_by_tiers(terms, WORDS))
                if self._uses(WORDS)
                else None
            ),
        )
        return PrecinctIndex(terms, substrings, word_sets)

    def match(self, locations: DataFrame) -> DataFrame:
        """Resolve the output of `get_distinct_locations` to precincts.

        Adds the normalised location columns, `match_type`, `precinct`, the precinct's `line_no`
        and, for the fuzzy tiers, `match_score`.
        """
        spark = locations.sparkSession
        locations, _ = run_concurrently(
            spark,
            partial(checkpoint_dataframe, with_normalized_forms(locations)),
            lambda: self.index,
        )
        texts = locations.withColumnRenamed("first_row_id", "text_id")
        candidate_dfs = self._hits(texts, fuzzy=False)
        if candidate_dfs and self._uses(*FUZZY_TIERS):
            candidate_dfs = [stored(union_all(candidate_dfs).hint("rebalance"))]
            matched_ids = candidate_dfs[0].select(
                F.col("first_row_id").alias("text_id")
            )
            unmatched_texts = texts.join(matched_ids, "text_id", "left_anti")
            texts = stored(
                unmatched_texts.select("text_id", "location_norm", "address_tail")
            )
        candidate_dfs += self._hits(texts, fuzzy=True)
        score = F.col("match_score")
        tier_rank = F.array_position(F.lit(list(TIERS)), F.col("match_type"))
        best_candidates = first_row_per_group(
            union_all(candidate_dfs), ["first_row_id"], [tier_rank, -score, "line_no"]
        )
        # A later tier never scores higher than an earlier one, so if the best candidate fails the threshold, all do.
        accepted = best_candidates.filter(score.isNull() | (score > self.threshold))
        return locations.join(accepted, "first_row_id", "left").fillna(
            NO_MATCH, ["match_type"]
        )

    def with_buildings(self, matches: DataFrame) -> DataFrame:
        """Add the polling place, address and map URL to each fuzzy match."""
        buildings = self.master.select(
            F.col("line_no").alias("building_line"),
            "polling_place",
            "address",
            maps_url("address").alias("maps_url"),
        )
        fuzzy_line_no = F.when(F.col("match_type").isin(*FUZZY_TIERS), F.col("line_no"))
        return lookup_join(
            matches.withColumn("building_line", fuzzy_line_no),
            buildings,
            ["building_line"],
        )

    def resolutions(self, signups: DataFrame) -> DataFrame:
        """Match the sign-ups' distinct locations and materialise `RESOLUTION_COLUMNS` for joining back."""
        return stored(
            self.match(get_distinct_locations(signups)).select(*RESOLUTION_COLUMNS)
        )

    def locate(
        self, signups: DataFrame, resolutions: DataFrame | None = None
    ) -> DataFrame:
        """Add `match_type`, `precinct` and `precinct_line` to sign-ups, which must have a `district` column.

        `precinct_line` is null unless the precinct is listed in the sign-up's district.
        """
        if resolutions is None:
            resolutions = self.resolutions(signups)
        matched = lookup_join(
            signups,
            resolutions.select("location_text", "match_type", "precinct"),
            ["location_text"],
        )
        return lookup_join(
            matched.fillna(NO_MATCH, ["match_type"]),
            get_distinct_precincts(self.master),
            PRECINCT_IDENTITY,
        )

    def _uses(self, *tiers: str) -> bool:
        return any(tier in self.tiers for tier in tiers)

    def _hits(self, locations: DataFrame, fuzzy: bool) -> list[DataFrame]:
        """Return candidate matches from the enabled fuzzy tiers, or the non-fuzzy ones if `fuzzy` is false."""
        if fuzzy:
            enabled_by_search = {
                self._polling_places_inside: self._uses(POLLING_PLACE),
                self._addresses_inside: self._uses(ADDRESS),
                self._buildings_around: self._uses(*FUZZY_TIERS),
            }
        else:
            enabled_by_search = {
                self._aliases_equal: self._uses(ALIAS) and self.aliases is not None,
                self._names_equal: self._uses(EXACT),
                self._names_inside: self._uses(SUBSTRING),
                self._words_among: self._uses(WORDS),
            }
        searches = (
            partial(search, locations)
            for search, is_enabled in enabled_by_search.items()
            if is_enabled
        )
        return run_concurrently(locations.sparkSession, *searches)

    def _aliases_equal(self, locations: DataFrame) -> DataFrame:
        """Match locations whose normalised form equals an alias key."""
        alias_matches = match_by_alias(locations, self.aliases)
        return _to_match_schema(
            alias_matches.withColumns(
                {"field": F.lit(ALIAS), "line_no": F.lit(None).cast("long")}
            )
        )

    def _names_equal(self, locations: DataFrame) -> DataFrame:
        """Match locations that equal a precinct name."""
        texts = locations.select("text_id", F.col("location_upper").alias("text"))
        return _to_match_schema(
            lookup_join(
                texts, filter_by_tiers(self.index.terms, EXACT), ["text"], "inner"
            )
        )

    def _words_among(self, locations: DataFrame) -> DataFrame:
        """Match locations that contain every significant word of a precinct name."""
        texts = locations.select("text_id", F.col("location_upper").alias("text"))
        return _to_match_schema(self.index.word_sets.occurrences(texts))

    def _names_inside(self, locations: DataFrame) -> DataFrame:
        """Match locations that contain a precinct name as a substring."""
        texts = explode_texts_by_tier(
            locations, {SUBSTRING: F.col("location_upper")}, "text_id"
        )
        return _to_match_schema(self.index.substrings.occurrences(texts))

    def _polling_places_inside(self, locations: DataFrame) -> DataFrame:
        """Match locations that contain a polling place as a substring."""
        texts = explode_texts_by_tier(
            locations, {POLLING_PLACE: F.col("location_norm")}, "text_id"
        )
        return _to_match_schema(self.index.substrings.occurrences(texts))

    def _addresses_inside(self, locations: DataFrame) -> DataFrame:
        """Match locations that have an `address_tail` and contain an address. Only these are scored in Python."""
        tail, text = F.col("address_tail"), F.col("text")
        texts = explode_texts_by_tier(
            locations.filter(tail.isNotNull()),
            {ADDRESS: F.col("location_norm")},
            "text_id",
            tail,
        )
        is_partial_match = ~tail.contains(text) & ~text.contains(tail)
        score = F.coalesce(
            partial_ratio(F.when(is_partial_match, tail), text), F.lit(MAX_SCORE)
        )
        return _to_match_schema(self.index.substrings.occurrences(texts), score)

    def _buildings_around(self, locations: DataFrame) -> DataFrame:
        """Find polling places that contain an entire location, and addresses that contain its `address_tail`.

        A common substring such as 'Library' occurs in many polling places, so each fragment is
        deduplicated to its first entry before the join to the locations to avoid fan-out.
        """
        tier_texts = {
            POLLING_PLACE: F.col("location_norm"),
            ADDRESS: F.col("address_tail"),
        }
        patterns = filter_by_tiers(
            explode_texts_by_tier(locations, tier_texts, "text_id"), *self.tiers
        )
        buildings = filter_by_tiers(self.index.terms, *FUZZY_TIERS).withColumnRenamed(
            "line_no", "text_id"
        )
        fragments = (
            SubstringIndex(patterns)
            .fragments(buildings)
            .withColumnRenamed("text_id", "line_no")
        )
        first_entries = first_row_per_group(fragments, ["field", "text"], ["line_no"])
        return _to_match_schema(
            lookup_join(patterns, first_entries, ["field", "text"], "inner")
        )


def _to_match_schema(
    candidates: DataFrame, score_override: Column | None = None
) -> DataFrame:
    """Project a tier's candidates to the common match schema. Fuzzy substring matches default to `MAX_SCORE`."""
    default_score = F.when(F.col("field").isin(*FUZZY_TIERS), MAX_SCORE)
    return candidates.select(
        F.col("text_id").alias("first_row_id"),
        F.col("field").alias("match_type"),
        "line_no",
        "precinct",
        (default_score if score_override is None else score_override).alias(
            "match_score"
        ),
    )
