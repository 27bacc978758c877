"""An exact join on the Jaccard similarity of character trigrams.

With trigrams in a global order, rarest first, two sets that overlap enough must share several
trigrams in their prefixes (the extended prefix filter of Wang, Li and Feng, 2012). Combinations of
these rare trigrams serve as blocking keys, so common words such as 'school' generate no candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.relational.lookup import lookup_join, repartition_evenly
from pollcrew.session import checkpoint_dataframe

# Maps a maximum trigram set size to the number of trigrams per blocking key. Wider keys are more
# selective, but a long text would generate too many of them.
_KEY_WIDTHS = {40: 4, 200: 2}
_MAX_KEY_WIDTH = max(_KEY_WIDTHS.values())


def trigrams(text: Column | str) -> Column:
    """Return the distinct three-character substrings of `text`."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def find_similar_pairs(
    left: DataFrame, right: DataFrame, min_similarity: float
) -> DataFrame:
    """Return all pairs of texts whose trigram sets have a Jaccard similarity of at least `min_similarity`.

    Both inputs must have a deduplicated `text` column. The result has `left_text`, `right_text` and
    `similarity`. Texts shorter than three characters never match.
    """
    combined = left.select("text", F.lit(True).alias("is_left")).union(
        right.select("text", F.lit(False))
    )
    texts = checkpoint_dataframe(
        repartition_evenly(combined, "text").withColumns(
            {"grams": trigrams("text"), "text_id": F.monotonically_increasing_id()}
        )
    )
    pairs = _candidates(
        checkpoint_dataframe(
            repartition_evenly(_get_prefix_trigrams(texts, min_similarity), "text_id")
        ),
        min_similarity,
    )
    for side in ("left", "right"):
        side_texts = texts.select("text_id", "text", "grams").toDF(
            f"{side}_id", f"{side}_text", f"{side}_grams"
        )
        pairs = lookup_join(pairs, side_texts.hint("shuffle_hash"), [f"{side}_id"])
    overlap = F.size(F.array_intersect("left_grams", "right_grams"))
    similarity = overlap / (F.size("left_grams") + F.size("right_grams") - overlap)
    return pairs.select(
        "left_text", "right_text", similarity.alias("similarity")
    ).filter(F.col("similarity") >= min_similarity)


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up after subtracting a small epsilon, so that floating-point error cannot drop a valid pair."""
    return F.ceil(value - 1e-9).cast("int")


def _get_prefix_trigrams(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return each text's set `size` and rarest trigrams, with null for those absent from the other side."""
    is_left, size = F.col("is_left"), F.col("size")
    grams = texts.select(
        "text_id",
        "is_left",
        F.size("grams").alias("size"),
        F.explode("grams").alias("gram"),
    )
    pair_counts = grams.groupBy("gram").agg(
        (F.count_if(is_left).cast("double") * F.count_if(~is_left)).alias("pairings")
    )
    sort_entry = F.struct(
        "pairings", F.when(F.col("pairings") > 0, F.col("gram")).alias("gram")
    )
    rarest_first = F.sort_array(F.collect_list(sort_entry))["gram"]
    prefix = F.slice(
        rarest_first,
        1,
        size - _ceil_with_tolerance(size * min_similarity) + _MAX_KEY_WIDTH,
    )
    return (
        lookup_join(grams, pair_counts, ["gram"])
        .groupBy("text_id", "is_left", "size")
        .agg(prefix.alias("leading"))
    )


def _candidates(prefixes: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs that share a blocking key early enough in both prefixes to reach the required overlap."""

    def get_key_width(size: Column) -> Column:
        max_width = F.coalesce(
            *(
                F.when(size <= max_size, width)
                for max_size, width in _KEY_WIDTHS.items()
            ),
            F.lit(1),
        )
        return F.least(max_width, _ceil_with_tolerance(size * min_similarity))

    # The left text determines the key width, so a right text needs keys for every size a match could have.
    size, is_left = F.col("size"), F.col("is_left")
    match_sizes = F.sequence(
        _ceil_with_tolerance(size * min_similarity),
        F.ceil(size / min_similarity).cast("int"),
    )
    match_widths = F.array_distinct(F.transform(match_sizes, get_key_width))
    left = prefixes.filter(is_left).withColumn("width", get_key_width(size))
    right = prefixes.filter(~is_left).withColumn("width", F.explode(match_widths))
    min_overlap = _ceil_with_tolerance(
        (F.col("left_size") + F.col("right_size"))
        * (min_similarity / (1 + min_similarity))
    )
    return (
        _generate_blocking_keys(left, min_similarity, "left")
        .join(
            _generate_blocking_keys(right, min_similarity, "right").hint("merge"), "key"
        )
        .filter(F.least("left_most", "right_most") >= min_overlap)
        .select("left_id", "right_id")
        .distinct()
    )


def _generate_blocking_keys(
    texts: DataFrame, min_similarity: float, side: str
) -> DataFrame:
    """Generate a key per combination of `width` prefix trigrams, and the maximum overlap if no earlier ones match."""
    size = F.col("size")
    width = F.col("width")
    position = F.col("place")
    gram = F.try_element_at("leading", position)
    combinations = texts.withColumns({"key": F.xxhash64(width), "place": F.lit(0)})
    for step in range(1, _MAX_KEY_WIDTH + 1):
        next_positions = F.sequence(
            position + 1, size - _ceil_with_tolerance(size * min_similarity) + step
        )
        combinations = (
            combinations.withColumn(
                "place",
                F.explode(
                    F.when(width >= step, next_positions).otherwise(F.array(position))
                ),
            )
            .filter(gram.isNotNull())
            .withColumn("key", F.xxhash64("key", gram))
        )
    return combinations.select("key", "text_id", size, size - position + width).toDF(
        "key", f"{side}_id", f"{side}_size", f"{side}_most"
    )
