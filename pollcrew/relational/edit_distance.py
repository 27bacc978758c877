"""Exact joins on edit distance.

Two texts within k edits of each other can be reduced to the same string by deleting up to k
characters from each (Bocek et al., 2007). Joining on these deletion variants pairs only texts that
are similar overall, even if many share a suffix such as 'elementary school'.

Long texts have too many variants, but the same property holds for any window taken from both at
the same offset. A long text is therefore joined on the variants of its most selective window,
which avoids joining on boilerplate that many texts share.
"""

from collections.abc import Sequence
from itertools import count
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.numbers import null_to_zero
from pollcrew.relational.lookup import lookup_join, repartition_evenly
from pollcrew.session import checkpoint_dataframe

# A text is considered long if the total length of its deletion variants would exceed this.
_VARIANT_BUDGET = 2**17

# Windows overlap by half, so that a name falls entirely within one of them.
_WINDOW, _STRIDE = 24, 12


def find_close_pairs(
    left: DataFrame, right: DataFrame, max_distance: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return all pairs of texts at most `max_distance` edits apart that match on the `within` columns.

    Both inputs must have a deduplicated `text` column. The result has the `within` columns,
    `left_text`, `right_text` and `distance`.
    """
    left = _assign_text_ids(left, within)
    right = _assign_text_ids(right, within)
    return _verify_pairs(
        generate_candidate_pairs(left, right, max_distance, within),
        left,
        right,
        max_distance,
        within,
    )


def find_close_pairs_among(
    texts: DataFrame, max_distance: int, within: Sequence[str] = ()
) -> DataFrame:
    """Self-join version of `find_close_pairs`. Each pair of distinct texts appears once, in either order."""
    texts = _assign_text_ids(texts, within)
    candidates = generate_candidate_pairs(texts, texts, max_distance, within).filter(
        F.col("left_id") < F.col("right_id")
    )
    return _verify_pairs(candidates, texts, texts, max_distance, within)


def max_short_text_length(edits: int) -> int:
    """Return the maximum length at which a text is joined on its full deletion variants rather than a window."""
    return next(
        length
        for length in count()
        if (length + 1) * comb(length + 1, edits) > _VARIANT_BUDGET
    )


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, edits: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the `text_id`s of every close pair as `left_id` and `right_id`, plus a few false positives."""
    max_short_length = max_short_text_length(edits)
    length = F.length("text")
    short_keys = (
        _generate_deletion_keys(
            df.filter(length <= max_short_length + edits), edits, within
        )
        for df in (left, right)
    )
    pairs = _join_on_key(*short_keys)
    long_left = left.filter(length > max_short_length)
    long_right = right.filter(length > max_short_length)
    if not (long_left.isEmpty() or long_right.isEmpty()):
        pairs = pairs.union(
            _join_on_substring_window(long_left, long_right, edits, within)
        )
    return pairs.distinct()


def _assign_text_ids(texts: DataFrame, within: Sequence[str]) -> DataFrame:
    distinct_texts = repartition_evenly(texts.select(*within, "text"), *within, "text")
    return checkpoint_dataframe(
        distinct_texts.withColumn("text_id", F.monotonically_increasing_id())
    )


def _generate_deletion_keys(
    texts: DataFrame, max_deletions: int, within: Sequence[str]
) -> DataFrame:
    """Generate a join `key` for each variant with up to `max_deletions` characters deleted, left to right."""
    text = F.col("text")
    position = F.col("place")
    prev_position = F.col("previous")
    is_run_start = text.substr(position, F.lit(1)) != text.substr(
        position - 1, F.lit(1)
    )
    variants = texts.withColumn("place", F.lit(1))
    for _ in range(max_deletions):
        # Deleting past the last character is a no-op. Within a run of identical characters
        # only the first is deleted, since the others would produce duplicate variants.
        variants = (
            variants.withColumnRenamed("place", "previous")
            .withColumn(
                "place", F.explode(F.sequence(prev_position, F.length(text) + 1))
            )
            .filter((position == prev_position) | is_run_start)
            .select(
                *within,
                "text_id",
                "place",
                F.overlay(text, F.lit(""), position, F.lit(1)).alias("text")
            )
        )
    return variants.select(*within, "text_id", F.xxhash64(*within, "text").alias("key"))


def _join_on_key(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    left = left_keys.select("key", F.col("text_id").alias("left_id"))
    right = right_keys.select("key", F.col("text_id").alias("right_id"))
    # Spark's size estimates ignore the fan-out from exploding keys; the hint prevents a broadcast join.
    return left.join(right.hint("merge"), "key").drop("key")


def _join_on_substring_window(
    left: DataFrame, right: DataFrame, edits: int, within: Sequence[str]
) -> DataFrame:
    def generate_window_keys(texts: DataFrame, margin: int) -> DataFrame:
        starts = F.explode(
            F.sequence(F.lit(1), F.length("text") - margin, F.lit(_STRIDE))
        )
        windows = texts.withColumn("start", starts).withColumn(
            "text", F.substring("text", F.col("start"), _WINDOW)
        )
        return _generate_deletion_keys(windows, edits, [*within, "start"])

    # A left window must start at an offset that exists even in the shortest possible match.
    left_keys = generate_window_keys(left, margin=edits)
    right_keys = generate_window_keys(right, margin=0)
    key_counts = right_keys.groupBy("key").agg(F.count("*").alias("users"))
    rarest_windows = (
        lookup_join(left_keys, key_counts.hint("merge"), ["key"])
        .groupBy("text_id", "start")
        .agg(null_to_zero(F.sum("users")).alias("users"))
        .groupBy("text_id")
        .agg(F.min_by("start", F.struct("users", "start")).alias("start"))
    )
    return _join_on_key(
        left_keys.join(rarest_windows, ["text_id", "start"], "left_semi"), right_keys
    )


def _verify_pairs(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    edits: int,
    within: Sequence[str],
) -> DataFrame:
    pairs = lookup_join(pairs, left.toDF(*within, "left_text", "left_id"), ["left_id"])
    pairs = lookup_join(
        pairs, right.drop(*within).toDF("right_text", "right_id"), ["right_id"]
    )
    distance = F.levenshtein("left_text", "right_text", edits)
    return pairs.select(
        *within, "left_text", "right_text", distance.alias("distance")
    ).filter(F.col("distance") >= 0)
