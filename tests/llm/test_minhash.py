import numpy as np
import pytest

from pollcrew.errors import ConfigurationError
from pollcrew.llm.minhash import CirculantHash, CandidateVerifier, near_duplicate_groups
from pollcrew.llm.queries import near_duplicate_documents
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_dataframe
from tests.support import to_multiset, read_table


def test_signatures_use_circular_shifts_of_one_permutation():
    hasher = CirculantHash(bands=4, rows=3)
    initial_perm, rank = hasher.permutations()
    assert all(
        (np.sort(permutation) == np.arange(len(rank))).all()
        for permutation in (initial_perm, rank)
    )
    boundary_set = np.flatnonzero(initial_perm == len(rank) - 1)
    sets = [np.random.default_rng(1).integers(-(2**62), 2**62, 300), boundary_set]
    expected = [
        [
            np.roll(rank, -shift)[initial_perm[hashes % len(rank)]].min()
            for shift in range(12)
        ]
        for hashes in sets
    ]
    assert hasher.signatures(sets, initial_perm, rank).tolist() == expected


def test_signature_and_band_collision_rates_match_jaccard_similarity():
    hasher = CirculantHash()
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 2**62, (2000, 50))
    permutations = hasher.permutations()
    left, right = (
        hasher.signatures(list(sets), *permutations)
        for sets in (hashes[:, :45], hashes[:, 5:])
    )
    same_bucket = hasher.buckets(left) == hasher.buckets(right)
    assert (left == right).mean() == pytest.approx(0.8, abs=0.005)
    assert same_bucket.mean() == pytest.approx(0.8**hasher.rows, abs=0.005)
    assert same_bucket.any(axis=1).all() and hasher.miss_chance(0.8) < 1e-6


def make_mixed_corpus() -> list[tuple]:
    """Build clusters near the threshold, a transitive chain, pairs at and just below the threshold, and edge cases."""
    generator, texts = TextGenerator(), []
    for word_count, cluster_size in [(6, 10), (30, 150), (120, 60), (3000, 3)]:
        words = generator.words(word_count)
        texts += [
            " ".join(
                generator.edited(words, generator.randint(0, 1 + word_count // 10))
            )
            for _ in range(cluster_size)
        ]
    chain = generator.words(400)
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 300, 5)]
    numbers = list(map(str, range(200)))
    texts += [
        " ".join(words)
        for words in (numbers[:51], numbers[:41], numbers[100:151], numbers[100:140])
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "ÜNÏCODE",
        "ünïcode",
        *[texts[20].upper()] * 100,
    ]
    return [
        *enumerate(texts),
        (None, texts[30]),
        (None, "all by itself"),
        (3, "an id twice"),
        (4, texts[4]),
    ]


@pytest.mark.parametrize(
    ("session", "width", "percent", "steering"),
    [
        ("spark", 2, 80, {}),
        ("unbroadcast", 2, 80, {"tile_weight": 4000, "crowded_bucket": 3}),
        ("spark", 5, 90, {}),
    ],
    ids=["word pairs", "small tiles", "five words"],
)
def test_groups_match_brute_force(request, session, width, percent, steering):
    rows = make_mixed_corpus()
    docs_df = make_dataframe(request.getfixturevalue(session), "documents", rows)
    groups_df = near_duplicate_groups(docs_df, width, percent / 100, **steering)
    assert to_multiset(groups_df) == to_multiset(
        by_hand.near_duplicate_groups(rows, width, percent)
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert to_multiset(near_duplicate_documents(spark, sample_dir)) == to_multiset(
        by_hand.near_duplicate_groups(rows, 2, 80)
    )


@pytest.mark.parametrize(
    ("slots", "groups"), [(2, 1), (7, 3000)], ids=["near copies", "near misses"]
)
def test_templated_documents_mostly_skip_tiled_verification(
    spark, monkeypatch, slots, groups
):
    template = TextGenerator().words(100)
    assignment_counts = []
    original_seats = CandidateVerifier.seats

    def spy_seats(*args):
        assignment_counts.append((assignments_df := original_seats(*args)).count())
        return assignments_df

    def render_template(doc_id: int) -> str:
        slot_positions = range(5, 10 * slots, 10)
        return " ".join(
            f"{doc_id}-{position}" if position in slot_positions else word
            for position, word in enumerate(template)
        )

    monkeypatch.setattr(CandidateVerifier, "seats", spy_seats)
    groups_df = near_duplicate_groups(
        make_dataframe(
            spark, "documents", [(n, render_template(n)) for n in range(3000)]
        ),
        width=2,
    )
    assert groups_df.filter("kept").count() == groups and assignment_counts[0] < 300


def test_handles_tables_without_shingles_and_rejects_zero_threshold(spark):
    assert near_duplicate_groups(make_dataframe(spark, "documents", [])).collect() == []
    groups_df = near_duplicate_groups(
        make_dataframe(spark, "documents", [(1, None), (2, None), (3, " ")])
    )
    assert to_multiset(groups_df) == to_multiset((n, 0, n, True) for n in (1, 2, 3))
    with pytest.raises(ConfigurationError):
        near_duplicate_groups(make_dataframe(spark, "documents", []), threshold=0)
