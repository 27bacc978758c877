"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

Two texts that share a run of `window + gram - 1` words are sure to share a mark within that run,
and a run of fewer than `gram` words never makes a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.errors import ConfigurationError
from pollcrew.llm.frames import select_id_and_text, let, materialize
from pollcrew.relational.lookup import lookup_join

NGRAM_WORDS = 4
WINDOW_NGRAMS = 5

# A word is a run of letters and digits. In scripts without spaces each character is one, and so is each symbol.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD = (
    rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]+|[{_UNSPACED_SCRIPTS}\p{{So}}]"
)

_POSITION_MASK = (1 << 31) - 1


def word_hashes(text: Column) -> Column:
    """A hash of each word, ignoring case and punctuation. A text of punctuation alone is one word; null has none."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)
    whole = F.filter(F.array(text), lambda value: value.rlike(r"\S"))
    return F.transform(
        let(words, lambda found: F.when(F.size(found) > 0, found).otherwise(whole)),
        _hash_word,
    )


def _hash_word(word: Column) -> Column:
    return F.xxhash64(word)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _window_starts(values: Column, width: int) -> Column:
    """The start of each stretch of `width` values, of which there must be one."""
    return F.sequence(F.lit(0), F.size(values) - width)


def ngram_hashes(words: Column, gram: int = NGRAM_WORDS) -> Column:
    """The rolling hash of each run of `gram` word hashes; fewer words are one run.

    The hash is a cyclic polynomial: rolling on rotates it by one bit, cancels the word that leaves
    and adds the one that enters. Array functions carry no state, so it is written in closed form.
    """

    def rolled(hashes: Column) -> Column:
        def at(start: Column) -> Column:
            earlier = (
                _rotate_left(hashes[start + back], gram - 1 - back)
                for back in range(gram - 1)
            )
            return reduce(
                lambda total, word: total.bitwiseXOR(word),
                earlier,
                hashes[start + (gram - 1)],
            )

        whole = F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda total, word: _rotate_left(total, 1).bitwiseXOR(word),
        )
        return (
            F.when(
                F.size(hashes) >= gram, F.transform(_window_starts(hashes, gram), at)
            )
            .when(F.size(hashes) > 0, F.array(whole))
            .otherwise(hashes)
        )

    return let(words, rolled)


def winnow(grams: Column, window: int = WINDOW_NGRAMS) -> Column:
    """The least hash of every `window` in a row, the rightmost of equals, as marks (`hash`, `position`) in order.

    Hashes are ranked by their upper 33 bits. The lower ones make way for the inverted position, so
    that a plain minimum also settles ties. Fewer hashes than a window count as one window.
    """

    def least_of_windows(keys: Column) -> Column:
        def least_from(start: Column) -> Column:
            return (
                F.least(*(keys[start + ahead] for ahead in range(window)))
                if window > 1
                else keys[start]
            )

        return F.when(
            F.size(keys) >= window,
            F.transform(_window_starts(keys, window), least_from),
        ).otherwise(F.slice(F.sort_array(keys), 1, 1))

    def marks(hashes: Column) -> Column:
        def mark(key: Column) -> Column:
            position = F.bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(hashes[position].alias("hash"), position.alias("position"))

        keys = F.transform(
            hashes,
            lambda value, position: value.bitwiseOR(_POSITION_MASK).bitwiseXOR(
                position
            ),
        )
        return F.transform(F.array_distinct(let(keys, least_of_windows)), mark)

    return let(grams, marks)


def fingerprint(
    text: Column, gram: int = NGRAM_WORDS, window: int = WINDOW_NGRAMS
) -> Column:
    """The marks of a whole text: each chosen `hash` with the `position` of its first word, counted from 0.

    Null, empty and blank texts have no marks; every other text has at least one.
    """
    if not 1 <= gram < 64 or window < 1:
        raise ConfigurationError(
            "a gram has 1 to 63 words, and a window at least one gram"
        )
    return winnow(ngram_hashes(word_hashes(text), gram), window)


def written(marks: Column) -> Column:
    """A fingerprint as text that can be stored and passed on: 'hash:position' for each mark, hashes in hexadecimal."""
    return F.array_join(
        F.transform(
            marks, lambda mark: F.concat_ws(":", F.hex(mark["hash"]), mark["position"])
        ),
        " ",
    )


def parse_fingerprint(text: Column) -> Column:
    """The marks of a `written` fingerprint."""

    def mark(entry: Column) -> Column:
        value, position = (F.substring_index(entry, ":", side) for side in (1, -1))
        return F.struct(
            F.conv(value, 16, -10).cast("long").alias("hash"),
            position.cast("int").alias("position"),
        )

    return F.transform(F.array_remove(F.split(text, " "), ""), mark)


def jaccard_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two without marks are alike."""
    union = F.size(F.array_union(first["hash"], second["hash"]))
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(first["hash"], second["hash"])), union),
        F.lit(1.0),
    )


def find_fingerprint_matches(
    docs: DataFrame, gram: int = NGRAM_WORDS, window: int = WINDOW_NGRAMS
) -> DataFrame:
    """Where documents repeat earlier ones: `doc_id`, `position`, `source_doc_id` and `source_position`.

    Each mark is paired with its first occurrence in the corpus only, so a passage that many
    documents share costs one row per document and mark. Rows without an id take no part.
    """
    docs = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    marks = materialize(
        docs.select("doc_id", F.inline(fingerprint(F.col("text"), gram, window)))
    )
    sources = marks.groupBy("hash").agg(
        F.min(F.struct("doc_id", "position")).alias("source")
    )
    return (
        lookup_join(marks, sources, ["hash"], "inner")
        .filter(F.col("doc_id") != F.col("source.doc_id"))
        .select(
            "doc_id",
            "position",
            *(
                F.col(f"source.{name}").alias(f"source_{name}")
                for name in ("doc_id", "position")
            ),
        )
    )
