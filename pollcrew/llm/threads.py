"""Reconstruct conversation threads from messages that quote each other, as on mailing lists and forums.

Each message has a `message_id` that increases over time, a `role` and a `text`. Quotes are non-code
lines that start with '>', with one marker per nesting level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcrew.llm.frames import IdRanges, let, materialize
from pollcrew.relational.grouping import top_n_per_group, union_all
from pollcrew.relational.lookup import lookup_join
from pollcrew.relational.numbering import with_row_number_in_group
from pollcrew.session import persistent_results_scope, temporary_results_scope

# Size of the word n-grams used to match quotes that were truncated mid-sentence.
NGRAM_WORDS = 4
TURNS_PER_SAMPLE = 64
TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_QUOTE_MARKS = r"^[ \t]*>[ \t>]*"
# A quoted line, including any preceding attribution line such as 'On Monday, Kim wrote:'.
_QUOTED_LINE = r"(?md)^(?:[^\n]*\b(?:wrote|writes):[ \t]*\n\s*+>|[ \t]*+>)[^\n]*\n?"
_ATTRIBUTION_LINE = r"(?md)^[^\n]*\b(?:wrote|writes):[ \t]*$(?=\s*>)"
_SENTENCE_END = r"(?<=[.!?])\s+"
_NON_WORD_CHARS = r"[^\p{L}\p{N}\p{So}]+"

_CODE_FENCE = "\n```"
_SHALLOW_QUOTE = r"(?md)^[ \t]*+(?:>[ \t]*+){1,2}+(?!>)"
# Marks code lines during quote parsing. This is a Unicode noncharacter, reserved for internal use.
_CODE_SENTINEL = "\ufdd0"


def _mark_code_lines(text: Column) -> Column:
    """Normalize line endings to LF and prepend `_CODE_SENTINEL` to lines whose leading '>' is not a quote marker.

    This covers fenced code blocks, '>=', and '>>> ' prompts. If the text also has level 1 or 2 quotes,
    '>>> ' is treated as a level 3 quote instead.
    """

    def mark_lines(segment: Column, prefix: str) -> Column:
        return F.regexp_replace(segment, rf"(?md)^(?=[ \t]*+{prefix})", _CODE_SENTINEL)

    def mark_segment(segment: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, mark_lines(segment, ">")).otherwise(
            mark_lines(segment, ">=")
        )

    lines = F.concat(
        F.lit("\n"), F.regexp_replace(F.coalesce(text, F.lit("")), r"\r\n?", "\n")
    )
    lines = F.substr(
        F.array_join(
            F.transform(F.split(lines, _CODE_FENCE), mark_segment), _CODE_FENCE
        ),
        F.lit(2),
    )
    return let(
        lines,
        lambda body: F.when(body.rlike(_SHALLOW_QUOTE), body).otherwise(
            mark_lines(body, ">>> ")
        ),
    )


def strip_quotes(text: Column) -> Column:
    """Remove quotes and their attribution lines from a message, preserving code. Null becomes an empty string."""
    unquoted = F.regexp_replace(
        F.regexp_replace(_mark_code_lines(text), _QUOTED_LINE, ""), r"\n{3,}", "\n\n"
    )
    return F.btrim(F.replace(unquoted, F.lit(_CODE_SENTINEL)), F.lit(" \t\n"))


def split_paragraphs(text: Column) -> Column:
    """Split a message into paragraphs, each with its quote `level` (0 if unquoted) and unwrapped text in `wording`."""

    def parse_line(line: Column) -> Column:
        markers = F.regexp_extract(line, _QUOTE_MARKS, 0)
        content = F.btrim(F.regexp_replace(line, _QUOTE_MARKS, ""), F.lit(" \t"))
        return F.struct(
            F.length(F.translate(markers, " \t", "")).alias("level"),
            content.alias("wording"),
        )

    def unwrap_lines(lines: Column) -> Column:
        def prepend_separator(line: Column, index: Column) -> Column:
            previous = F.get(lines, index - 1)
            is_wrapped = (previous["level"] == line["level"]) & (
                previous["wording"] != ""
            )
            sep = F.when(is_wrapped, " ").otherwise(
                F.concat(F.lit("\n"), line["level"].cast("string"), F.lit(" "))
            )
            return F.concat(sep, line["wording"])

        return F.array_join(F.transform(lines, prepend_separator), "")

    def parse_paragraph(paragraph: Column) -> Column:
        level = F.substring_index(paragraph, " ", 1)
        return F.struct(
            level.try_cast("int").alias("level"),
            F.substr(paragraph, F.length(level) + 2).alias("wording"),
        )

    lines = F.transform(
        F.split(F.regexp_replace(_mark_code_lines(text), _ATTRIBUTION_LINE, ""), "\n"),
        parse_line,
    )
    paragraphs = F.transform(F.split(let(lines, unwrap_lines), "\n"), parse_paragraph)
    return F.filter(paragraphs, lambda paragraph: F.trim(paragraph["wording"]) != "")


def _explode_paragraphs(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", F.inline(split_paragraphs(F.col("text"))))


def _hash_sentences(paragraphs: DataFrame) -> DataFrame:
    """Hash each paragraph and each of its sentences, returning `message_id`, `level`, `hash` and `length`.

    Text is lowercased and reduced to letters, digits and symbols, so a quote still matches after being
    rewrapped or trimmed to a subset of its sentences.
    """
    sentences = F.transform(
        F.split(F.lower("wording"), _SENTENCE_END),
        lambda sentence: F.regexp_replace(sentence, _NON_WORD_CHARS, ""),
    )
    passages = let(
        sentences,
        lambda parts: F.array_distinct(F.array_append(parts, F.array_join(parts, ""))),
    )
    return (
        paragraphs.select("message_id", "level", F.explode(passages).alias("wording"))
        .filter(F.col("wording") != "")
        .select(
            "message_id",
            "level",
            F.xxhash64("wording").alias("hash"),
            F.length("wording").alias("length"),
        )
    )


def _hash_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Like `_hash_sentences`, but for n-grams of `NGRAM_WORDS` words. `length` is the length of the first word."""

    def build_ngrams(words: Column) -> Column:
        def hash_ngram(first_word: Column, start: Column) -> Column:
            ngram_hash = F.xxhash64(F.slice(words, start + 1, NGRAM_WORDS))
            return F.struct(
                ngram_hash.alias("hash"), F.length(first_word).alias("length")
            )

        return F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - NGRAM_WORDS + 1, F.lit(0))),
            hash_ngram,
        )

    words = F.array_remove(F.split(F.lower("wording"), _NON_WORD_CHARS), "")
    return paragraphs.select("message_id", "level", F.inline(let(words, build_ngrams)))


def find_quotations(messages: DataFrame) -> DataFrame:
    """Match quotes to their sources, returning `message_id`, quote `level`, `original_id` and the overlap `weight`.

    The source of a passage is the latest earlier message that contains it unquoted. Quotes with no sentence
    match fall back to word n-grams, of which the source must contain at least half by weight.
    """
    id_ranges = IdRanges(messages, "message_id")
    quote_key = ["message_id", "level"]
    with temporary_results_scope(messages.sparkSession):
        sentences = materialize(_hash_sentences(_explode_paragraphs(messages)))
        matches = materialize(
            _find_quote_sources(
                sentences, sentences.filter(F.col("level") > 0), id_ranges
            )
        )
        unmatched = materialize(
            sentences.filter(F.col("level") > 0)
            .select(quote_key)
            .distinct()
            .join(matches, quote_key, "left_anti")
        )
        if not unmatched.isEmpty():
            truncated = _explode_paragraphs(
                messages.join(unmatched, "message_id", "left_semi")
            ).join(unmatched, quote_key, "left_semi")
            ngrams = materialize(_hash_ngrams(truncated))
            candidates = _find_quote_sources(
                _hash_ngrams(_explode_paragraphs(messages).filter(F.col("level") == 0)),
                ngrams,
                id_ranges,
            )
            candidates = candidates.join(
                ngrams.groupBy(quote_key).agg(F.sum("length").alias("quoted")),
                quote_key,
            )
            matches = matches.union(
                candidates.filter(2 * F.col("weight") >= F.col("quoted")).select(
                    matches.columns
                )
            )
        with persistent_results_scope():
            return materialize(matches)


def _find_quote_sources(
    candidates: DataFrame, quotes: DataFrame, id_ranges: IdRanges
) -> DataFrame:
    """Match each quoted hash to the latest earlier message that contains it unquoted.

    The lookup covers the message's own id range plus one summary row per earlier range, so a very common
    passage causes neither a quadratic join nor skew onto a single task.
    """
    sources = lookup_join(
        candidates.filter(F.col("level") == 0),
        quotes.select("hash").distinct(),
        ["hash"],
        "left_semi",
    )
    occurrences = (
        materialize(sources)
        .unionByName(quotes)
        .withColumn("range", id_ranges.index(F.col("message_id")))
    )
    source_id = F.when(F.col("level") == 0, F.col("message_id"))
    earlier_ranges = (
        Window.partitionBy("hash")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sources = (
        occurrences.groupBy("hash", "range")
        .agg(F.max(source_id).alias("latest"))
        .select(
            "hash",
            "range",
            F.max("latest").over(earlier_ranges).alias("message_id"),
            F.lit(0).alias("level"),
        )
        .filter(F.col("message_id").isNotNull())
    )
    within_range = Window.partitionBy("hash", "range").orderBy(
        "message_id", F.desc("level")
    )
    return (
        union_all([occurrences, prior_sources])
        .withColumn(
            "original_id",
            F.max(source_id).over(
                within_range.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter((F.col("level") > 0) & F.col("original_id").isNotNull())
        .groupBy("message_id", "level", "original_id")
        .agg(F.sum("length").alias("weight"))
    )


def _with_roots(replies: DataFrame) -> DataFrame:
    """Add `root` and `depth` to each reply (`message_id`, `parent_id`).

    Uses pointer jumping, so each iteration doubles the distance covered.
    """
    paths = materialize(
        replies.withColumns(
            {"root": F.col("parent_id"), "depth": F.lit(1), "done": F.lit(False)}
        )
    )
    while not (unresolved := paths.filter(~F.col("done"))).isEmpty():
        ancestors = paths.select(
            F.col("message_id").alias("root"),
            F.struct("root", "depth", "done").alias("above"),
        )
        extended_paths = unresolved.join(ancestors, "root", "left").select(
            "message_id",
            "parent_id",
            F.coalesce("above.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
            F.coalesce("above.done", F.lit(True)).alias("done"),
        )
        paths = materialize(paths.filter("done").unionByName(extended_paths))
    return paths.drop("done")


def link_conversations(messages: DataFrame) -> DataFrame:
    """Group messages into conversations, returning one row per message.

    The columns are `conversation_id`, `turn`, `message_id`, `parent_id`, `depth`, `role` and `text` without quotes.

    A message's parent is the one it quotes most at the outermost quote level with a known source, with ties
    going to the latest. A message with no parent starts a conversation, and its id becomes the `conversation_id`.
    Turns are numbered from 0 by depth and then by id, so each reply comes after its parent.

    Rows with a null id are dropped, and duplicate ids keep the first row ordered by text and role. Null texts
    become empty, null roles stay null, other columns are ignored, and empty input gives empty output.
    """
    messages = messages.select(F.col("message_id").cast("long"), "role", "text").filter(
        F.col("message_id").isNotNull()
    )
    messages = materialize(
        top_n_per_group(messages, ["message_id"], ["text", "role"], 1, "place").drop(
            "place"
        )
    )
    best_parent = F.max_by(
        "original_id", F.struct(-F.col("level"), "weight", "original_id")
    )
    replies = _with_roots(
        find_quotations(messages)
        .groupBy("message_id")
        .agg(best_parent.alias("parent_id"))
    )
    threaded = messages.select("message_id").join(replies, "message_id", "left")
    threaded = threaded.withColumn(
        "conversation_id", F.coalesce("root", "message_id")
    ).fillna({"depth": 0})
    turns = with_row_number_in_group(
        materialize(threaded), ["conversation_id"], ["depth", "message_id"], "turn"
    )
    return turns.join(messages, "message_id").select(
        "conversation_id",
        (F.col("turn") - 1).alias("turn"),
        "message_id",
        "parent_id",
        "depth",
        "role",
        strip_quotes(F.col("text")).alias("text"),
    )


def build_chat_samples(
    turns: DataFrame,
    turns_per_sample: int = TURNS_PER_SAMPLE,
    template: str = TURN_TEMPLATE,
) -> DataFrame:
    """Render linked turns as training samples with `conversation_id`, `part`, `message_ids` and `text`.

    `template` is formatted with each turn's role ('user' if null) and text. Conversations with more than
    `turns_per_sample` turns are split into multiple parts.
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("user")), "text"
    ).alias("text")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "message_id", rendered)))
    parts = turns.groupBy(
        "conversation_id", F.floor(F.col("turn") / turns_per_sample).alias("part")
    )
    return parts.agg(
        ordered["message_id"].alias("message_ids"),
        F.array_join(ordered["text"], "").alias("text"),
    )
