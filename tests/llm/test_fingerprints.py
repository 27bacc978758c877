import pytest
from pyspark.sql import functions as F

from pollcrew.llm.fingerprints import (
    NGRAM_WORDS,
    WINDOW_NGRAMS,
    find_fingerprint_matches,
    fingerprint,
    jaccard_similarity,
    parse_fingerprint,
    word_hashes,
    written,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_dataframe
from tests.support import frame, get_executed_plan

MASK_64 = (1 << 64) - 1


def reference_winnow(
    words: list[int], ngram_size: int, window: int
) -> list[tuple[int, int]]:
    """Compute rolling n-gram hashes and select the rightmost minimum in each window."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | (value & MASK_64) >> (64 - bits)) & MASK_64

    hashes, rolling_hash = [], 0
    for index, word in enumerate(words):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ (word & MASK_64)
            ^ (
                rotate_left(words[index - ngram_size], ngram_size)
                if index >= ngram_size
                else 0
            )
        )
        if index >= min(ngram_size, len(words)) - 1:
            hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, bool(hashes)))
    )
    selected = {
        min(positions, key=lambda position: (hashes[position] >> 31, -position))
        for positions in windows
    }
    return [(hashes[position], position) for position in sorted(selected)]


@pytest.mark.parametrize(
    ("gram", "window"), [(NGRAM_WORDS, WINDOW_NGRAMS), (1, 1), (2, 9)]
)
def test_fingerprint_matches_reference_winnowing(spark, gram, window):
    generator = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        "tie " * 30,
        "ab ba " * 20,
        *(" ".join(generator.words(n)) for n in [*range(14), 80, 100_000]),
    ]
    text_col = F.col("text")
    result_df = make_dataframe(spark, "documents", enumerate(texts)).select(
        word_hashes(text_col), fingerprint(text_col, gram, window), text_col
    )
    for words, actual, text in result_df.collect():
        assert list(map(tuple, actual)) == reference_winnow(words, gram, window)
        assert bool(actual) == bool((text or "").strip())
    assert "Python" not in get_executed_plan(result_df)


def test_locates_matches_of_guaranteed_length_and_ignores_short_ones(spark):
    generator = TextGenerator(vocabulary=50_000)
    guaranteed_length = NGRAM_WORDS + WINDOW_NGRAMS - 1
    source = [f"w{n}" for n in range(400)]
    rows = [(0, " ".join(source)), (None, " ".join(source)), (999, None)]
    for n in range(1, 300):
        excerpt = source[n : n + (guaranteed_length if n % 2 else NGRAM_WORDS - 1)]
        rows.append(
            (
                n,
                " ".join(
                    [
                        *generator.words(20),
                        ", ".join(excerpt).upper(),
                        *generator.words(20),
                    ]
                ),
            )
        )
    matches = find_fingerprint_matches(
        make_dataframe(spark, "documents", rows)
    ).collect()
    assert {row.doc_id for row in matches} == set(range(1, 300, 2))
    assert {row.doc_id for row in matches if row.source_doc_id == 0} == set(
        range(1, 300, 2)
    )

    def to_source_position(doc_id: int, position: int) -> int:
        return position + (doc_id - 20 if doc_id else 0)

    assert all(
        to_source_position(*row[:2]) == to_source_position(*row[2:]) for row in matches
    )
    assert (
        find_fingerprint_matches(make_dataframe(spark, "documents", [])).collect() == []
    )


def test_fingerprint_serialization_round_trip(spark):
    fingerprint_col = fingerprint(F.col("text"))
    docs_df = make_dataframe(
        spark, "documents", enumerate([*EDGE_CASE_TEXTS, TextGenerator().text(50)])
    )
    for original, serialized, parsed in docs_df.select(
        fingerprint_col,
        written(fingerprint_col),
        parse_fingerprint(written(fingerprint_col)),
    ).collect():
        assert (
            serialized
            == " ".join(
                f"{value & MASK_64:X}:{position}" for value, position in original
            )
            and parsed == original
        )


def test_jaccard_similarity_decreases_as_more_text_is_replaced(spark):
    generator = TextGenerator()
    words = generator.words(2000)
    variants = [
        " ".join(words[:prefix_length] + generator.words(2000 - prefix_length))
        for prefix_length in (2000, 1500, 500, 0)
    ]
    pairs_df = frame(spark, one=[" ".join(words)] * 5 + [None], two=[*variants, "", ""])
    scores = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(fingerprint(F.col("one")), fingerprint(F.col("two")))
        ).collect()
    ]
    assert scores == pytest.approx([1, 0.6, 1 / 7, 0, 0, 1], abs=0.03)
