"""Detect periodic runs of words (tandem repeats), as produced by looping generators and broken templates.

A run of period q matches itself at a lag of q words, over a span with a known minimum length. Every
run therefore contains a seed: two occurrences of the same k-gram, q words apart. Seeds are looked up
in a k-gram index and extended along their diagonal. Tracking the furthest position covered at each
lag avoids extending a diagonal twice.

A run with a long period has many consecutive seeds, so long lags are seeded with a larger stride. A
text of n words therefore yields at most about n log n pairs, even if it is a single repeated word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.errors import ConfigurationError
from pollcrew.llm.batches import mix64, lengths_to_offsets, ragged_range, slice_batches
from pollcrew.llm.frames import select_id_and_text, limit_arrow_batch_size

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `runs` sorted by start and period, and `collapsed` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span
    (`start`, `length`) with smallest `period` q, containing at least `min_words` words and at least
    `min_repeats` full periods. Runs may overlap and nest. Collapsing drops every word that falls
    after the first period of a run containing it, and joins the rest with single spaces.

    Null or blank text has no words or runs and collapses to ''. Rows are processed independently,
    regardless of id, with no shuffle. Other columns are ignored, and empty input gives empty output.
    """
    if min_repeats < 3:
        raise ConfigurationError("a run repeats its period at least three times")
    limit_arrow_batch_size(docs.sparkSession)
    finder = _PeriodicRunFinder(min_words, min_repeats)

    def find_runs(batches):
        for batch in slice_batches(batches):
            words, text_offsets = _split_words(batch["text"])
            runs = finder.runs(
                words.dictionary_encode().indices.to_numpy(), text_offsets
            )
            columns = [
                np.diff(text_offsets),
                _group_runs_by_text(runs, text_offsets),
                _collapse_runs(words, text_offsets, runs),
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", "n_words", "runs", "collapsed"]
            )

    return select_id_and_text(docs).mapInArrow(find_runs, _RESULT_SCHEMA)


def longest_run(runs: Column) -> Column:
    """Return the longest run, taking the first on ties, or null if there are no runs."""
    return F.get(
        runs,
        (F.array_position(runs["length"], F.array_max(runs["length"])) - 1).cast("int"),
    )


@dataclass(frozen=True)
class _PeriodicRunFinder:
    """Find runs in the dictionary-encoded words of a batch of texts, where text t starts at `text_offsets[t]`."""

    min_words: int
    min_repeats: int

    def least_length(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    @property
    def gram_words(self) -> int:
        """The k-gram size: the minimum self-overlap guaranteed for a run of any period."""
        return min(
            self.least_length(period) - period
            for period in range(1, max(self.min_words, 1) + 1)
        )

    def runs(self, words: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return all runs as sorted (start, period, length) rows.

        Lags are processed in ranges that double in size, so a run is found before multiples of its period
        are tried. A seed whose two periods lie within a known run is skipped, as it would only find that run again.
        """
        index = self._gram_index(words, text_offsets)
        run_ends = np.zeros(len(words), dtype="int64")
        runs = []
        min_lag = 1
        while len(index) and min_lag * self.min_repeats <= np.diff(text_offsets).max():
            seeds, lags = self.seeds(index, text_offsets, min_lag)
            # The word that ends a known run is the most likely to break a longer period, so check it first.
            probes = seeds + (run_ends[seeds] - seeds) % lags
            is_candidate = (seeds + 2 * lags > run_ends[seeds]) & (
                words[probes] == words[probes + lags]
            )
            for start, period, length in self._extended(
                words, text_offsets, seeds[is_candidate], lags[is_candidate]
            ):
                run_ends_view = run_ends[start : start + length]
                np.maximum(run_ends_view, start + length, out=run_ends_view)
                runs.append((start, period, length))
            min_lag *= 2
        return np.array(sorted(runs), dtype="int64").reshape(-1, 3)

    def _gram_index(self, words: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Build a sorted index of the k-grams that repeat within their text.

        Each entry packs a hash of the k-gram and text index into the high 32 bits and the position into the low 32.
        Hash collisions only add seeds that fail to extend.
        """
        n_grams = max(len(words) - self.gram_words + 1, 0)
        hashes = np.repeat(
            np.arange(len(text_offsets) - 1, dtype="uint64"), np.diff(text_offsets)
        )[:n_grams]
        word_hashes = mix64(words.astype("uint64") + 1)
        for offset in range(self.gram_words):
            hashes = hashes * 31 + word_hashes[offset : offset + n_grams]
        index = np.sort(
            mix64(hashes) >> 33 << 32 | np.arange(n_grams, dtype="uint64")
        ).view("int64")
        matches_next = np.diff(index >> 32, append=-1) == 0
        return index[matches_next | np.roll(matches_next, 1)]

    def seeds(
        self, index: np.ndarray, text_offsets: np.ndarray, min_lag: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and lags of seeds with `min_lag <= lag < 2 * min_lag`, sorted by position.

        The stride guarantees that each run with such a period has a seed with two full periods ahead of it.
        """
        stride = max((self.min_repeats - 2) * min_lag - self.gram_words + 1, 1)
        entries = index[(index & 0xFFFFFFFF) % stride == 0]
        positions = entries & 0xFFFFFFFF
        n_remaining = (
            text_offsets[np.searchsorted(text_offsets, positions, "right")] - positions
        )
        starts = np.searchsorted(index, entries + min_lag)
        counts = np.maximum(
            np.searchsorted(
                index, entries + np.minimum(2 * min_lag, n_remaining // 2 + 1)
            )
            - starts,
            0,
        )
        lags = index[np.repeat(starts, counts) + ragged_range(counts)] - np.repeat(
            entries, counts
        )
        seeds = np.repeat(positions, counts)
        order = seeds.argsort()
        return seeds[order], lags[order]

    def _extended(
        self,
        words: np.ndarray,
        text_offsets: np.ndarray,
        seeds: np.ndarray,
        lags: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Extend the seeds in both directions and yield the resulting runs as (start, period, length)."""
        end_idx = np.searchsorted(text_offsets, seeds, "right")
        covered_until = {}
        for seed, lag, text_start, text_end in zip(
            *map(
                memoryview,
                (seeds, lags, text_offsets[end_idx - 1], text_offsets[end_idx]),
            )
        ):
            if seed < covered_until.get(lag, 0):
                continue
            n_forward = _agreement(
                words[seed : text_end - lag], words[seed + lag : text_end]
            )
            covered_until[lag] = seed + n_forward
            if n_forward >= lag:
                n_backward = _agreement(
                    words[text_start:seed][::-1],
                    words[text_start + lag : seed + lag][::-1],
                )
                if n_backward + n_forward + lag >= self.least_length(lag):
                    yield seed - n_backward, lag, n_backward + n_forward + lag


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """Return the common prefix length. Exponentially growing chunks keep the cost proportional to that length."""
    n_matched = 0
    while n_matched < len(one):
        mismatches = (
            one[n_matched : 4 * n_matched + 64] != other[n_matched : 4 * n_matched + 64]
        )
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return n_matched + first_mismatch
        n_matched += len(mismatches)
    return n_matched


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the offsets of the text boundaries."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_offsets(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


def _group_runs_by_text(runs: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    starts, periods, lengths = runs.T
    run_offsets = np.searchsorted(starts, text_offsets)
    fields = [
        starts - np.repeat(text_offsets[:-1], np.diff(run_offsets)),
        lengths,
        periods,
    ]
    return pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(fields, _RUN_FIELDS)
    )


def _collapse_runs(
    words: pa.Array, text_offsets: np.ndarray, runs: np.ndarray
) -> pa.Array:
    keep_mask = np.ones(len(words), dtype=bool)
    for start, period, length in runs.tolist():
        keep_mask[start + period : start + length] = False
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[text_offsets], words.filter(keep_mask)
        ),
        " ",
    )
