"""Test the generic joins and rankings against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from pollcrew.relational import allocation
from pollcrew.relational.allocation import (
    allocate_in_order,
    allocate_maximally,
    iter_allocation_passes,
    iter_allocation_rounds,
)
from pollcrew.relational.components import connected_components
from pollcrew.relational.containment import SubstringIndex
from pollcrew.relational.edit_distance import (
    find_close_pairs,
    find_close_pairs_among,
    max_short_text_length,
)
from pollcrew.relational.numbering import with_row_number, with_row_number_in_group
from pollcrew.relational.trigrams import find_similar_pairs
from pollcrew.relational.word_sets import WordSetIndex
from tests import brute_force
from tests.support import to_multiset, record_calls, frame, get_executed_plan

# The claimant key, site key and sort columns of a claim.
CLAIM_KEY_COLUMNS = ["person"], ["site"], ["turn"]


def random_texts(
    rng: random.Random, count: int, alphabet: str, min_length: int, max_length: int
) -> list[str]:
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
            for _ in range(count)
        }
    )


def add_typos(rng: random.Random, text: str, num_typos: int) -> str:
    for _ in range(num_typos):
        position = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:position]
            + rng.choice(["", "a", "🏫"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "2k", "-1"])
def test_substring_index_matches_brute_force(spark, broadcast_threshold):
    spark, rng = spark.newSession(), random.Random(1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    texts = random_texts(rng, 150, "abé🏫 ", 0, 30) + ["x" * 50_000 + "the very end"]
    patterns = sorted(
        {t[rng.randint(0, 6) : rng.randint(0, 30)] for t in texts[:-1]}
        | {"", "b", "the very end"}
    )
    fields = [rng.choice("uv") for _ in texts[:-1]] + ["u"]
    index = SubstringIndex(
        frame(spark, text=[*patterns, None]).withColumn("field", F.lit("u"))
    )
    matches_df = index.occurrences(
        frame(spark, text_id=range(len(texts)), field=fields, text=texts)
    )
    expected = {
        (i, p)
        for i, t in enumerate(texts)
        for p in patterns
        if p and p in t and fields[i] == "u"
    }
    assert set(to_multiset(matches_df.select("text_id", "text"))) == expected


@pytest.mark.parametrize("sets_per_key", [0, 8])
def test_word_set_index_matches_brute_force(spark, sets_per_key):
    rng = random.Random(2)
    texts = random_texts(rng, 200, "ab \t", 0, 16)
    patterns = random_texts(rng, 80, "ab ", 0, 7)
    index = WordSetIndex(frame(spark, text=patterns), sets_per_key)
    matches_df = index.occurrences(frame(spark, text_id=range(len(texts)), text=texts))
    expected = [
        (i, p)
        for i, t in enumerate(texts)
        for p in patterns
        if p.split() and set(p.split()) <= set(t.split())
    ]
    assert to_multiset(matches_df) == to_multiset(expected)


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_close_pairs_match_brute_force_for_short_and_long_texts(spark, limit):
    rng = random.Random(3)
    length_threshold = max_short_text_length(limit)
    originals = [
        *random_texts(rng, 40, "abé", 0, 6),
        *random_texts(rng, 40, "abcdefgh", length_threshold - 3, length_threshold + 4),
        *random_texts(
            rng, 15, "abcdefgh", length_threshold + 36, length_threshold + 66
        ),
    ]
    left = sorted(
        {
            add_typos(rng, text, num_typos)
            for text in originals
            for num_typos in range(2)
        }
    )
    right = sorted(
        {
            add_typos(rng, text, num_typos)
            for text in originals
            for num_typos in range(4)
        }
    )

    def compute_expected(pairs):
        return to_multiset(
            (a, b, brute_force.edit_distance(a, b))
            for a, b in pairs
            if brute_force.within_edit_distance(a, b, limit)
        )

    assert to_multiset(
        find_close_pairs(frame(spark, text=left), frame(spark, text=right), limit)
    ) == compute_expected(product(left, right))
    self_join_rows = find_close_pairs_among(frame(spark, text=right), limit).collect()
    assert to_multiset(
        (*sorted([a, b]), distance) for a, b, distance in self_join_rows
    ) == compute_expected(combinations(right, 2))


def test_close_pairs_stay_within_their_group(spark):
    names_df = frame(spark, phone=["1", "1", "2"], text=["ada", "adam", "ida"])
    pairs_df = find_close_pairs(names_df, names_df, 2, within=["phone"]).filter(
        "distance > 0"
    )
    assert to_multiset(pairs_df) == to_multiset(
        [("1", "ada", "adam", 1), ("1", "adam", "ada", 1)]
    )


@pytest.mark.parametrize("least", [0.4, 0.75])
def test_similar_pairs_match_brute_force(spark, least):
    rng = random.Random(4)
    left = random_texts(rng, 40, "ab", 0, 7) + [
        f"{name} school" for name in random_texts(rng, 60, "abc\n", 2, 25)
    ]
    left += random_texts(rng, 20, "abcdefgh", 30, 55) + random_texts(
        rng, 8, "abcdefghijkl", 170, 260
    )
    right = sorted(
        {
            add_typos(rng, text, num_typos)
            for text in left
            for num_typos in (0, 1, 2, len(text) // 15)
        }
    )
    scored_pairs = (
        (a, b, brute_force.trigram_similarity(a, b)) for a, b in product(left, right)
    )
    pairs_df = find_similar_pairs(
        frame(spark, text=left), frame(spark, text=right), least
    )
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in scored_pairs if pair[2] >= least
    )


@pytest.mark.parametrize("links_per_batch", [1, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, links_per_batch):
    spark, rng = spark.newSession(), random.Random(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    edges = {(n, n + 1) for n in range(200)} | {(300, n) for n in range(301, 400)}
    edges |= {tuple(rng.sample(range(500, 700), 2)) for _ in range(110)}
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(sorted(edges))
    ).collect():
        nodes_by_component[component].add(node)
    nodes = {node for edge in edges for node in edge}
    expected = brute_force.clusters(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert set(map(frozenset, nodes_by_component.values())) == expected


@pytest.mark.parametrize("task_claims", [20, 10_000])
def test_ordered_allocation_matches_sequential_greedy_allocation(spark, task_claims):
    rng = random.Random(6)
    claim_keys = rng.sample(list(product(range(3), range(40), range(12))), 450)
    claims = [
        (pool, person, site, site % 4 + 1, rank)
        for rank, (pool, person, site) in enumerate(claim_keys)
    ]
    claims_df = spark.createDataFrame(
        claims, "pool int, person int, site int, room int, turn int"
    )
    accepted_df = allocate_in_order(
        claims_df, ["pool", "person"], ["pool", "site"], ["turn"], task_claims
    )
    expected = brute_force.allocate_greedily(
        claims, lambda c: c[:2], lambda c: (c[0], c[2]), lambda c: c[3]
    )
    assert to_multiset(accepted_df.select("turn")) == to_multiset(
        claim[4:] for claim in expected
    )


def test_long_rejection_chain_and_large_pool_are_allocated_in_one_pass(spark):
    rng = random.Random(7)
    chain = [(-i - offset - 1, -i - 1, 1) for i in range(200) for offset in (0, 1)]
    pool = {
        (rng.randrange(40_000), 0 if n % 3 == 0 else rng.randrange(8000), 4)
        for n in range(150_000)
    }
    claims = [
        (*claim, rank)
        for rank, claim in enumerate([*chain, *rng.sample(sorted(pool), len(pool))])
    ]
    (accepted_df,) = iter_allocation_passes(
        make_claims_df(spark, claims), *CLAIM_KEY_COLUMNS
    )
    expected = brute_force.allocate_greedily(
        claims, lambda c: c[0], lambda c: c[1], lambda c: c[2]
    )
    assert to_multiset(accepted_df.select("turn")) == to_multiset(
        claim[3:] for claim in expected
    )


def make_claims_df(spark, claims):
    return frame(
        spark, **dict(zip(("person", "site", "room", "turn"), map(list, zip(*claims))))
    )


@pytest.mark.parametrize("people", [256, 65_536])
def test_giant_component_is_allocated_maximally_in_few_rounds_without_python_udfs(
    spark, monkeypatch, people
):
    rng = random.Random(8)
    chain_edges = {
        (person, person // 2 + offset) for person in range(people) for offset in (0, 1)
    }
    extra_edges = {
        (person, site)
        for person in range(people)
        for site in (0, rng.randrange(people // 2))
    }
    claims = [
        (person, site, site % 3 + 1, rank)
        for rank, (person, site) in enumerate(sorted(chain_edges | extra_edges))
    ]
    stored_calls = record_calls(monkeypatch, allocation, "stored")
    rounds = [
        accepted_df.collect()
        for accepted_df in iter_allocation_rounds(
            make_claims_df(spark, claims), *CLAIM_KEY_COLUMNS
        )
    ]

    accepted = [claim[:2] for round_claims in rounds for claim in round_claims]
    assigned_people = {claim[0] for claim in accepted}
    site_counts = Counter(claim[1] for claim in accepted)
    assert set(accepted) <= chain_edges | extra_edges and len(assigned_people) == len(
        accepted
    )
    assert all(
        site_counts[site] == capacity
        or (site_counts[site] < capacity and person in assigned_people)
        for person, site, capacity, _ in claims
    )
    assert len(rounds) <= people.bit_length() / 2 + 1
    assert not any("MapIn" in get_executed_plan(df) for (df,) in stored_calls)


def test_maximal_allocation_respects_person_and_site_preferences(spark):
    claims_df = make_claims_df(
        spark,
        [(1, 10, 1, 1), (2, 10, 1, 2), (2, 20, 1, 9), (3, 30, 1, 3), (3, 40, 1, 4)],
    )
    assert to_multiset(
        allocate_maximally(claims_df, *CLAIM_KEY_COLUMNS).drop("turn")
    ) == to_multiset([(1, 10), (2, 20), (3, 30)])
    assert allocate_maximally(claims_df.limit(0), *CLAIM_KEY_COLUMNS).collect() == []


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values_df = session.range(5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("value")
    )
    numbered_df = with_row_number(values_df, ["value"], "position", start=0)
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert numbered_df.collect() == [(n, n) for n in range(5000)]

    grouped_df = with_row_number_in_group(
        values_df.withColumn("group", F.col("value") % 3),
        ["group"],
        ["value"],
        "position",
    )
    assert to_multiset(grouped_df.select("value", "position")) == to_multiset(
        (n, n // 3 + 1) for n in range(5000)
    )
