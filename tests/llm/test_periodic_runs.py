"""Tests for periodic run detection. All repetitive texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollcrew.errors import ConfigurationError
from pollcrew.llm import periodic_runs
from pollcrew.llm.periodic_runs import find_periodic_runs, longest_run
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_dataframe
from tests.support import to_multiset, get_executed_plan


def make_nested_repeats(generator: TextGenerator, depth: int) -> list[str]:
    """Generate nested repeats over a three-word vocabulary, truncated at random positions."""
    if not depth:
        return generator.choices("abA", k=generator.randint(1, 4))
    unit = [
        word
        for _ in range(generator.randint(1, 2))
        for word in make_nested_repeats(generator, depth - 1)
    ]
    return (unit * 8)[: generator.randint(len(unit), 6 * len(unit) + 2)]


def make_fibonacci_words(count: int) -> list[str]:
    previous, current = ["b"], ["a"]
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (1, 3), (20, 5)])
def test_runs_match_brute_force(spark, min_words, min_repeats):
    generator = TextGenerator(min_words)
    texts = [
        " ".join(
            make_nested_repeats(generator, n % 4)
            + make_nested_repeats(generator, n % 3)
        )
        for n in range(600)
    ]
    texts += [" ".join(generator.choices("ab", k=200)) for _ in range(50)] + [
        " ".join(make_fibonacci_words(900))
    ]
    for period in range(1, 70):
        min_length = max(min_words, min_repeats * period)
        texts += [
            " ".join(
                generator.words(period % 7)
                + (generator.words(period) * 20)[: min_length - shortfall]
            )
            for shortfall in (0, 1)
        ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, "a\ta\na\x0ba\x0ca\r a a"),
        *[(7, "x x x x x x x")] * 2,
    ]
    expected = []
    for doc_id, text in rows:
        runs = by_hand.periodic_runs(
            words := by_hand.split_words(text), min_words, min_repeats
        )
        expected.append((doc_id, len(words), runs, by_hand.collapse_runs(words, runs)))
    assert to_multiset(
        find_periodic_runs(
            make_dataframe(spark, "documents", rows), min_words, min_repeats
        )
    ) == to_multiset(expected)


def test_collapses_nested_runs_and_selects_first_longest_run(spark):
    texts = [
        "so " + "ha ha ha ha ha ha no " * 4 + "end",
        "a " * 6 + "b " * 6,
        "one two three",
    ]
    runs_df = find_periodic_runs(
        make_dataframe(spark, "documents", enumerate(texts))
    ).orderBy("doc_id")
    assert runs_df.select(
        F.size("runs"), longest_run(F.col("runs")), "collapsed"
    ).collect() == [
        (5, (1, 28, 7), "so ha no end"),
        (2, (0, 6, 1), "a b"),
        (0, None, "one two three"),
    ]


@pytest.mark.parametrize(
    ("unit", "expected"),
    [([0], 1), ([0, 1, 2], 1), ([0] * 49_999 + [1], 5)],
    ids=["one word", "three words", "long stutters"],
)
def test_comparison_count_is_linear_for_long_runs(monkeypatch, unit, expected):
    words = np.resize(unit, 200_000)
    match_lengths = []
    original_agreement = periodic_runs._agreement
    monkeypatch.setattr(
        periodic_runs,
        "_agreement",
        lambda *args: match_lengths.append(original_agreement(*args))
        or match_lengths[-1],
    )
    assert (
        len(
            periodic_runs._PeriodicRunFinder(6, 4).runs(
                words, np.array([0, len(words)])
            )
        )
        == expected
    )
    assert sum(match_lengths) + len(match_lengths) < 5 * len(words)


def test_handles_empty_input_without_shuffle_and_rejects_low_min_repeats(spark):
    assert find_periodic_runs(make_dataframe(spark, "documents", [])).collect() == []
    runs_df = find_periodic_runs(
        spark.range(1).selectExpr("id AS doc_id", "CAST(NULL AS string) AS text")
    )
    assert runs_df.collect() == [
        (0, 0, [], "")
    ] and "Exchange" not in get_executed_plan(runs_df)
    with pytest.raises(ConfigurationError):
        find_periodic_runs(runs_df, min_repeats=2)
