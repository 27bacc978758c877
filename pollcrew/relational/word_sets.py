"""A set containment join that finds the texts containing all words of a pattern, in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.text import words
from pollcrew.relational.grouping import union_all
from pollcrew.relational.lookup import lookup_join
from pollcrew.session import stored

# Maximum number of word sets that share a one-word key before it is extended with another word. A text
# has far more word combinations than words, so the limit is lower for longer keys.
SETS_PER_KEY = 8


def _extended(key: Column | str, word: Column | str) -> Column:
    return F.xxhash64(key, word)


class WordSetIndex:
    """A reusable prefix tree index over patterns whose words are in the column `text`.

    A pattern is indexed by its rarest word. If too many share that key, its two rarest words are
    used, and so on. A search traverses the tree one word of the text at a time, so each key it
    reaches yields only a few candidates to verify, however small the vocabulary is.
    """

    def __init__(self, patterns: DataFrame, sets_per_key: int = SETS_PER_KEY):
        self._needles = patterns
        postings = patterns.select(
            F.sort_array(words("text")).alias("word_set"),
            F.explode(words("text")).alias("word"),
        )
        word_counts = postings.groupBy("word").agg(F.count("*").alias("sharing"))
        by_rarity = F.sort_array(
            F.collect_set(F.struct("sharing", -F.length("word"), "word"))
        )
        level = (
            lookup_join(postings, word_counts, ["word"])
            .groupBy("word_set")
            .agg(by_rarity["word"].alias("way"), F.min("sharing").alias("sharing"))
            .withColumn("key", _extended(F.lit(0), F.col("way")[0]))
        )
        # For each depth, the word sets indexed there and the keys of nodes that have children.
        self._filed: list[DataFrame] = []
        self._forks: list[DataFrame] = []
        while True:
            level, depth = stored(level), len(self._filed) + 1
            needs_longer_key = (
                F.col("sharing") > max(sets_per_key // depth**2, 1)
            ) & (F.size("way") > depth)
            self._filed.append(
                level.filter(~needs_longer_key).select("key", "word_set")
            )
            if (overflow := level.filter(needs_longer_key).drop("sharing")).isEmpty():
                break
            self._forks.append(overflow.select("key").distinct())
            next_level = overflow.withColumn(
                "key", _extended("key", F.col("way")[depth])
            )
            level = lookup_join(
                next_level,
                next_level.groupBy("key").agg(F.count("*").alias("sharing")),
                ["key"],
            )

    def candidates(self, texts: DataFrame) -> DataFrame:
        """Pair each `text_id` and its `own_words` with every `word_set` whose index words the text contains."""
        texts = texts.select("text_id", words("text").alias("own_words"))

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            exploded = frontier.select(
                "text_id", "key", F.explode("own_words").alias("word")
            )
            return exploded.select("text_id", _extended("key", "word").alias("key"))

        frontiers = [expand_frontier(texts.withColumn("key", F.lit(0)))]
        for branch_keys in self._forks:
            frontiers.append(
                expand_frontier(
                    lookup_join(frontiers[-1], branch_keys, ["key"], "left_semi").join(
                        texts, "text_id"
                    )
                )
            )
        return (
            union_all(frontiers)
            .join(union_all(self._filed), "key")
            .join(texts, "text_id")
            .drop("key")
        )

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Match each text (`text_id`, `text`) to the patterns whose words all appear in it.

        The result has `text_id` and the pattern columns.
        """
        matches = self.candidates(texts).filter(
            F.size(F.array_except("word_set", "own_words")) == 0
        )
        patterns = self._needles.withColumn("word_set", F.sort_array(words("text")))
        return lookup_join(matches, patterns, ["word_set"], "inner").select(
            "text_id", *self._needles.columns
        )
