"""Precinct classifier for free-text locations that the matching tiers cannot resolve.

The model is a table of hashed text features (the `clue` column), weighted per precinct. Each
location is assigned the precinct with the highest total feature weight. Features common to many
precincts, such as 'school', get no weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.numbers import null_to_zero
from pollcrew.functions.text import normalize_name, words
from pollcrew.operators.matching import get_alias_targets
from pollcrew.relational.grouping import first_row_per_group
from pollcrew.relational.lookup import lookup_join, repartition_evenly
from pollcrew.session import checkpoint_dataframe

_NGRAM_LENGTHS = (4, 6, 9)
_TYPO_PRONE_LENGTHS = (5, 20)

# Drop a feature-precinct pair if the precinct has less than this share of the feature's occurrences.
_MIN_SHARE = 0.15

# Pseudocount added to denominators so that fewer observations give lower confidence.
_CONFIDENCE_SMOOTHING = 0.5


def _extract_features(texts: DataFrame) -> DataFrame:
    """Explode each `text` into hashed `clue` features: character n-grams, words and their one-character deletions."""
    normalized = F.col("plain")
    ngrams = [
        F.regexp_extract_all(normalized, F.lit(f"(?=(.{{{length}}}))."), 1)
        for length in _NGRAM_LENGTHS
    ]
    deletions = F.transform(
        F.filter(
            words(normalized), lambda word: F.length(word).between(*_TYPO_PRONE_LENGTHS)
        ),
        lambda word: F.transform(
            F.sequence(F.lit(1), F.length(word) + 1),
            lambda pos: F.overlay(word, F.lit(""), pos, F.lit(1)),
        ),
    )
    padded = F.concat(F.lit(" "), F.lower("text"), F.lit(" "))
    return (
        repartition_evenly(texts, *texts.columns)
        .withColumn("plain", F.regexp_replace(padded, r"(?U)\W+", " "))
        .select(
            *texts.columns,
            F.explode(F.array_distinct(F.concat(*ngrams, F.flatten(deletions)))).alias(
                "clue"
            ),
        )
        .withColumn("clue", F.xxhash64("clue"))
    )


def train(aliases: DataFrame, precinct_master: DataFrame) -> DataFrame:
    """Train on the aliases and precinct master, returning rows of `clue`, `precinct` and `weight`."""
    valid_aliases = lookup_join(
        get_alias_targets(aliases),
        precinct_master.select("precinct").distinct(),
        ["precinct"],
        "inner",
    )
    master_texts = precinct_master.select(
        "precinct", F.explode(F.array("precinct_name", "polling_place", "address"))
    )
    examples = (
        valid_aliases.select("precinct", "location_norm")
        .union(master_texts)
        .toDF("precinct", "text")
        .dropna()
        .distinct()
    )

    support = checkpoint_dataframe(
        _extract_features(examples)
        .groupBy("clue", "precinct")
        .agg(F.count("*").alias("support"))
    )
    feature_totals = support.groupBy("clue").agg(F.sum("support").alias("seen"))
    share = F.col("support") / (F.col("seen") + _CONFIDENCE_SMOOTHING)
    selected_features = lookup_join(
        support, feature_totals.hint("merge"), ["clue"]
    ).filter(share >= _MIN_SHARE)
    return selected_features.select("clue", "precinct", (share**2).alias("weight"))


def predict(model: DataFrame, locations: DataFrame) -> DataFrame:
    """Predict `precinct` and `confidence` per distinct `location_text`; null and 0 if no features match."""
    texts = checkpoint_dataframe(
        locations.select(F.col("location_text").alias("text"))
        .dropna()
        .distinct()
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    scores = (
        lookup_join(_extract_features(texts).select("text_id", "clue"), model, ["clue"])
        .groupBy("text_id", "precinct")
        .agg(F.round(null_to_zero(F.sum("weight")), 9).alias("votes"))
    )
    predictions = first_row_per_group(
        scores, ["text_id"], [-F.col("votes"), "precinct"], all_votes=F.sum("votes")
    )
    confidence = null_to_zero(
        F.round(F.col("votes") / (F.col("all_votes") + _CONFIDENCE_SMOOTHING), 6)
    )
    return texts.join(predictions, "text_id", "left").select(
        F.col("text").alias("location_text"), "precinct", confidence.alias("confidence")
    )


def evaluate(
    predictions: DataFrame, corrections: DataFrame, precinct_master: DataFrame
) -> DataFrame:
    """Return one row with the `accuracy` on corrections to known precincts. Null predictions count as incorrect."""
    labels = corrections.select(
        "location_text", normalize_name("precinct").alias("meant")
    ).dropna()
    known_precincts = precinct_master.select(
        F.col("precinct").alias("meant")
    ).distinct()
    eval_df = lookup_join(
        lookup_join(labels, known_precincts, ["meant"], "left_semi"),
        predictions,
        ["location_text"],
    )
    is_correct = F.col("precinct").eqNullSafe(F.col("meant"))
    return eval_df.agg(
        F.count("*").alias("corrections"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )
