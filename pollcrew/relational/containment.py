"""Substring search between two potentially large tables, using only equi-joins.

Each pattern is indexed by its anchor: its first 8 bytes, or 4, 2 or 1 if it is shorter. The
anchor table has one row per anchor, with the lengths of the patterns that share it. Looking up
each sliding window of a text in that table gives the possible start positions and lengths of
matches. The substrings at those positions are then compared with the patterns for equality.

No occurrence is missed, and whole texts are never paired with patterns, so the cost per text does
not depend on how many patterns share a prefix. Positions are UTF-8 byte offsets, which allow
constant-time slicing; for valid UTF-8, byte and character containment are equivalent.

A text has one window per byte, and few of them match an anchor. When the anchor table is too
large to broadcast, a Bloom filter built from it drops non-matching windows before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.relational.bloom import BloomFilter
from pollcrew.relational.grouping import union_all
from pollcrew.relational.lookup import lookup_join
from pollcrew.session import get_broadcast_threshold, checkpoint_dataframe

ANCHOR_WIDTHS = (8, 4, 2, 1)

# Base size of an anchor table row, and the additional size per pattern length it holds.
_ANCHOR_BYTES, _LENGTH_BYTES = 48, 4


class SubstringIndex:
    """A reusable substring search index over literal patterns with the columns `field` and `text`.

    Searched texts have `field`, `text` and a `text_id` that is unique within a field. They are only
    matched against patterns for the same field. Null and empty patterns never match.
    """

    def __init__(self, patterns: DataFrame):
        byte_length = F.octet_length("text")
        width = F.coalesce(*(F.when(byte_length >= w, w) for w in ANCHOR_WIDTHS))
        anchors = checkpoint_dataframe(
            patterns.filter(byte_length > 0)
            .groupBy(
                _anchor_hash(F.col("text").cast("binary"), F.lit(1), width),
                width.alias("width"),
            )
            .agg(F.collect_set(byte_length).alias("lengths"))
        )
        row_bytes = _ANCHOR_BYTES + _LENGTH_BYTES * F.size("lengths")
        width_stats = (
            anchors.groupBy("width")
            .agg(F.sum(row_bytes).alias("bytes"), F.count("*").alias("rows"))
            .collect()
        )
        self._needles, self._anchors = patterns, anchors

        # Broadcast as many widths as fit within the broadcast threshold, smallest total size first.
        self._broadcast_widths = []
        self._shuffled_widths = []
        remaining_bytes = get_broadcast_threshold(patterns.sparkSession)
        for stats in sorted(width_stats, key=lambda stats: stats.bytes):
            remaining_bytes -= stats.bytes
            (
                self._broadcast_widths
                if remaining_bytes >= 0
                else self._shuffled_widths
            ).append(stats.width)

        self._filter = None
        if self._shuffled_widths and get_broadcast_threshold(patterns.sparkSession) > 0:
            anchor_count = sum(
                stats.rows
                for stats in width_stats
                if stats.width in self._shuffled_widths
            )
            self._filter = BloomFilter(
                anchors.filter(F.col("width").isin(self._shuffled_widths)),
                "anchor",
                anchor_count,
            )

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Return one row per occurrence of a pattern in a text, with the columns of both; `text` is the pattern."""
        return lookup_join(
            self.fragments(texts), self._needles, ["field", "text"], "inner"
        )

    def fragments(self, texts: DataFrame) -> DataFrame:
        """Explode `texts` to one row per candidate substring, replacing `text` with that substring."""
        text = F.col("text")
        start = F.col("start")
        length = F.col("length")
        encoded = texts.withColumn("text", text.cast("binary"))
        anchor_matches = []
        if self._broadcast_widths:
            windows, anchors = self._windows_and_anchors(
                encoded, self._broadcast_widths
            )
            anchor_matches.append(windows.join(F.broadcast(anchors), "anchor"))
        if self._shuffled_widths:
            # Shuffle windows without their text, then join it back only to those that matched an anchor.
            windows, anchors = self._windows_and_anchors(encoded, self._shuffled_widths)
            if self._filter is not None:
                windows = self._filter.screened(windows)
            matched = windows.select("field", "text_id", "start", "anchor").join(
                anchors.hint("shuffle_hash"), "anchor"
            )
            anchor_matches.append(
                matched.join(encoded.hint("merge"), ["text_id", "field"])
            )
        if not anchor_matches:
            return texts.limit(0)

        fragment = text.substr(start, length).cast("string").alias("text")
        return union_all(
            matches.withColumn("length", F.explode("lengths"))
            .filter(start + length - 1 <= F.octet_length(text))
            .select(*(fragment if name == "text" else name for name in texts.columns))
            for matches in anchor_matches
        )

    def _windows_and_anchors(
        self, encoded: DataFrame, widths: list[int]
    ) -> tuple[DataFrame, DataFrame]:
        byte_length = F.octet_length("text")
        width = F.col("width")
        windows = (
            encoded.withColumn("width", F.explode(F.lit(widths)))
            .withColumn(
                "start",
                F.explode(
                    F.when(
                        byte_length >= width,
                        F.sequence(F.lit(1), byte_length - width + 1),
                    )
                ),
            )
            .withColumn("anchor", _anchor_hash(F.col("text"), F.col("start"), width))
        )
        return windows, self._anchors.filter(width.isin(widths)).drop("width")


def _anchor_hash(encoded: Column, start: Column, width: Column) -> Column:
    return F.xxhash64("field", encoded.substr(start, width)).alias("anchor")
