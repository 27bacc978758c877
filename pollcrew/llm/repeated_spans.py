"""Deduplicate repeated passages with a sliding window of sentences, following C4 (Raffel et al., 2020)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.errors import ConfigurationError
from pollcrew.llm.batches import (
    Words,
    is_space,
    lengths_to_offsets,
    to_byte_buffer,
    slice_batches,
)
from pollcrew.llm.frames import (
    stashed_name,
    limit_arrow_batch_size,
    restore_columns,
    stash_columns,
    materialize,
)
from pollcrew.relational.lookup import lookup_join

# Sentence terminators, the punctuation that may follow them, and terminators for scripts without spaces.
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_FULLWIDTH_TERMINATORS = "。！？"
_BLANKS = b" \t"

# An unbroken run counts as ceil(bytes / _BYTES_PER_WORD) words, so scripts without spaces get a usable word count.
_BYTES_PER_WORD = 24


@dataclass(frozen=True)
class SpanRule:
    """Span size thresholds: a span covers `sentences` consecutive sentences, extended until it has `min_words`.

    The minimum excludes coincidental matches such as 'Yes. No. Thanks.' A span ends early once it has
    `enough_words`, so passages of one or two long sentences are also detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ConfigurationError(
                "a span needs a sentence and a word, and enough_words must reach min_words"
            )

    def spans(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each span's `row`, the `hash` of its words, and its `start` and `end` byte offsets in the text.

        A sentence ends at a terminator or at the end of a line. Hashes ignore whitespace and ASCII case.
        """
        data, offsets = to_byte_buffer(pc.ascii_lower(texts))
        fullwidth_ends = _find_char_end_offsets(data, _FULLWIDTH_TERMINATORS)
        words = Words(data, offsets, ~is_space(data), fullwidth_ends)
        last_byte = words.ends - 1
        last_byte -= np.isin(data[last_byte], _CLOSING_PUNCTUATION) & (
            last_byte > words.starts
        )
        starts_sentence = np.concatenate(
            [[True], np.isin(data[last_byte], _SENTENCE_TERMINATORS)]
        )
        starts_sentence[
            np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
        ] = True
        starts_sentence[np.searchsorted(words.starts, fullwidth_ends)] = True
        starts_sentence[words.bounds] = True
        bounds = np.flatnonzero(starts_sentence)

        cum_words = lengths_to_offsets(
            -((words.starts - words.ends) // _BYTES_PER_WORD)
        )[bounds]
        end = np.maximum(
            np.arange(len(bounds)) + self.sentences,
            np.searchsorted(cum_words, cum_words + self.min_words),
        )
        end = np.minimum(end, np.searchsorted(cum_words, cum_words + self.enough_words))
        start, end = bounds[end < len(bounds)], bounds[end[end < len(bounds)]]
        row = np.searchsorted(words.bounds, start, side="right") - 1
        row, start, end = (
            values[end <= words.bounds[row + 1]] for values in (row, start, end)
        )
        return {
            "row": row,
            "hash": words.run_hashes(start, end).view("int64"),
            "start": (words.starts[start] - offsets[row]).astype("int32"),
            "end": (words.ends[end - 1] - offsets[row]).astype("int32"),
        }


def _find_char_end_offsets(data: np.ndarray, characters: str) -> np.ndarray:
    """Return the byte offset just past each occurrence of the given three-byte UTF-8 characters."""
    starts = np.flatnonzero(data[:-2] >= 0xE0)
    codes = (
        data[starts].astype("int32") << 16
        | data[starts + 1].astype("int32") << 8
        | data[starts + 2]
    )
    return (
        starts[
            np.isin(
                codes,
                [int.from_bytes(character.encode(), "big") for character in characters],
            )
        ]
        + 3
    )


def _document_key() -> dict[str, Column]:
    """Return key columns that order documents by id, nulls last, and distinguish texts that share an id."""
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo("int64").max))
    return {"order": order, "version": F.xxhash64("text")}


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return every span that duplicates an earlier one in the corpus, by document order and then offset."""

    def extract_spans(batches):
        for batch in slice_batches(batches):
            spans = rule.spans(batch["text"])
            row = spans.pop("row")
            yield pa.record_batch(
                {name: batch[name].take(row) for name in ("order", "version")} | spans
            )

    limit_arrow_batch_size(docs.sparkSession)
    keyed = docs.select(
        "text", *(column.alias(name) for name, column in _document_key().items())
    )
    spans = materialize(
        keyed.mapInArrow(
            extract_spans, "order long, version long, hash long, start int, end int"
        )
    )
    duplicate_hashes = materialize(
        spans.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    occurrences = materialize(spans.join(duplicate_hashes, "hash", "left_semi"))
    position = F.struct("order", "version", "start")
    first_positions = occurrences.groupBy("hash").agg(F.min(position).alias("first"))
    return (
        lookup_join(occurrences, first_positions, ["hash"], "inner")
        .filter(position != F.col("first"))
        .drop("first")
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences covered by repeated spans, keeping the first occurrence of each span.

    The first occurrence is the earliest one in the document with the smallest `doc_id`, so repeats within
    a document are also removed. Rows with the same id and text count as one document and get the same result.

    All rows and columns are preserved, so empty input gives empty output. Null texts and texts without repeats
    are unchanged, and fully duplicated texts become empty. Otherwise only one separator is removed per range.
    `removed_chars` holds the number of characters removed and overwrites any existing column of that name.
    Spans are compared by 64-bit hash.
    """
    removal_ranges = (
        find_repeated_spans(docs, rule)
        .groupBy("order", "version")
        .agg(
            F.flatten(F.sort_array(F.collect_set(F.array("start", "end")))).alias(
                "cuts"
            )
        )
    )

    @F.arrow_udf("string")
    def remove_ranges_udf(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_ranges, texts.cast(pa.binary()).to_pylist(), cuts.to_pylist()),
            pa.string(),
        )

    text = F.col(stashed_name("text"))
    joined = stash_columns(docs, **_document_key()).join(
        materialize(removal_ranges), ["order", "version"], "left"
    )
    # Mark the UDF nondeterministic, or a downstream filter would re-evaluate it in a second Python worker per task.
    deduplicated_text = remove_ranges_udf.asNondeterministic()(
        F.when(F.col("cuts").isNotNull(), text), "cuts"
    )
    joined = joined.withColumn("kept", F.coalesce(deduplicated_text, text))
    removed_chars = F.coalesce(F.length(text) - F.length("kept"), F.lit(0)).cast("long")
    return restore_columns(joined, text=F.col("kept"), removed_chars=removed_chars)


def _remove_ranges(text: bytes | None, cuts: list[int] | None) -> str | None:
    """Remove the sorted byte ranges in `cuts` from the text, along with one separator each.

    Whole lines are removed with their indentation and line break. Any other range is removed with its trailing
    blanks, or its leading blanks at the end of a line, and a line break inside it is preserved.
    """
    if text is None:
        return None
    segments, position = [], 0
    for start, end in _merge_ranges(text, cuts):
        left, right = position + len(text[position:start].rstrip(_BLANKS)), end
        while right < len(text) and text[right] in _BLANKS:
            right += 1
        line_break = next(
            (eol for eol in (b"\n", b"\r\n") if text.startswith(eol, right)), b""
        )
        starts_line = text[left - 1 : left] in (b"", b"\n")
        ends_line = line_break or right == len(text)
        if starts_line and line_break:
            segment, right = text[position:left], right + len(line_break)
        elif starts_line and ends_line:
            segment = text[position:left].removesuffix(b"\n").removesuffix(b"\r")
        elif ends_line:
            segment, right = text[position:left], end
        elif not starts_line and text.find(b"\n", start, end) >= 0:
            segment = text[position:left] + b"\n"
        else:
            segment = text[position:start]
        segments.append(segment)
        position = right
    result = b"".join([*segments, text[position:]])
    return "" if result.isspace() else result.decode(errors="replace")


def _merge_ranges(text: bytes, cuts: list[int]) -> list[list[int]]:
    """Merge ranges that overlap or are separated only by whitespace."""
    merged = []
    for start, end in zip(cuts[::2], cuts[1::2]):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
