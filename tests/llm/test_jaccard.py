from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Row

from pollcrew.llm.jaccard import JaccardJoin, find_min_cost_boundary
from pollcrew.llm.queries import similar_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_dataframe
from tests.support import to_multiset, read_table, run_concurrently


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_links(
    rows, width: int, threshold: float
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the intersection and union sizes of similar rows, keyed by row index pair in both directions."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    links = {}
    min_similarity = Fraction(str(threshold))
    for i, shingle_set in enumerate(shingle_sets):
        for j, overlap in Counter(
            other for shingle in shingle_set for other in inverted_index[shingle]
        ).items():
            union_size = len(shingle_set) + len(shingle_sets[j]) - overlap
            if i != j and overlap >= min_similarity * union_size:
                links[i, j] = overlap, union_size
    return links


def reference_groups(rows, width: int, threshold: float) -> list[tuple]:
    """Return each row's id, shingle count, component id, component size, degree and lowest row index in its component."""
    neighbors = defaultdict(set)
    for i, j in reference_links(rows, width, threshold):
        neighbors[i].add(j)
    result = []
    for index, (doc_id, text) in enumerate(rows):
        component, frontier = {index}, {index}
        while (
            frontier := set().union(*(neighbors[member] for member in frontier))
            - component
        ):
            component |= frontier
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        result.append(
            (
                doc_id,
                len(shingles(text, width)),
                min_id,
                len(component),
                len(neighbors[index]),
                min(component),
            )
        )
    return result


def make_near_duplicate_rows() -> list[tuple]:
    """Generate near-threshold duplicates of varying length, a chain, a dense cluster, a shared passage and edge cases."""
    generator, texts = TextGenerator(3), []
    for length in [*range(1, 30), *range(30, 400, 23)]:
        base = generator.words(length)
        texts += [
            base,
            base[:-1],
            *(
                generator.edited(base, generator.randint(0, 1 + length // 40))
                for _ in range(3)
            ),
        ]
    chain = generator.words(300)
    cluster_base = generator.words(90)
    passage = generator.words(60)
    texts += [chain[start : start + 100] for start in range(0, 200, 6)]
    texts += [
        generator.edited(cluster_base, generator.randint(0, 3)) for _ in range(150)
    ]
    texts += [passage + generator.words(generator.randint(2, 30)) for _ in range(40)]
    texts += [generator.choices("ab", k=generator.randint(1, 12)) for _ in range(60)]
    texts += [long_doc := generator.words(30_000), generator.edited(long_doc, 100)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ÄB CD",
        "äb cd",
        "Äb\tcd",
    ]
    generator.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[0],
        rows[0],
        (1, rows[2][1]),
        (None, rows[3][1]),
        (None, "nobody has this"),
        (None, "nobody has this"),
    ]


NEAR_DUPLICATE_ROWS = make_near_duplicate_rows()
# Shingle width, threshold, boundary and block weight.
SETTINGS = [
    (4, 0.85, None, 400_000),
    (5, 0.8, 0, 5000),
    (4, 0.85, 500, 1),
    (2, 0.5, 12, 3000),
    (3, 1, None, 400_000),
]


@pytest.fixture(scope="module")
def joins(unbroadcast):
    def run_join(settings):
        join = JaccardJoin(
            make_dataframe(unbroadcast, "documents", NEAR_DUPLICATE_ROWS), *settings
        )
        return join, join.groups().collect()

    return run_concurrently(run_join, SETTINGS)


@pytest.mark.parametrize("settings", SETTINGS, ids=str)
def test_groups_match_brute_force_for_any_boundary_and_block_size(joins, settings):
    assert to_multiset(joins[settings].result()[1]) == to_multiset(
        row[:4] for row in reference_groups(NEAR_DUPLICATE_ROWS, *settings[:2])
    )


@pytest.mark.parametrize("settings", [SETTINGS[0], SETTINGS[3]], ids=str)
def test_link_counts_match_brute_force(joins, settings):
    expected = [
        (row[0], row[4]) for row in reference_groups(NEAR_DUPLICATE_ROWS, *settings[:2])
    ]
    assert to_multiset(joins[settings].result()[0].link_counts()) == to_multiset(
        expected
    )


def test_large_cluster_avoids_all_pairs_comparison(spark):
    generator = TextGenerator()
    base = generator.words(300)
    rows = [(n, " ".join(generator.edited(base, 2))) for n in range(3000)]
    join = JaccardJoin(make_dataframe(spark, "documents", rows), block_weight=20_000)
    tile_counts = join._tiles(join._families()).count().collect()
    assert sum(tile["count"] for tile in tile_counts) < 3 * len(rows)


def test_prunes_templated_candidates_without_losing_similar_pairs(spark):
    generator = TextGenerator()
    template = generator.words(300)
    page_edits = (
        dict(zip(generator.sample(range(300), 5), generator.words(5)))
        for _ in range(1200)
    )
    pages = [
        [edits.get(index, word) for index, word in enumerate(template)]
        for edits in page_edits
    ]
    pages += [
        page + generator.words(num_extra)
        for num_extra, page in enumerate(pages[:30], 30)
    ]
    rows = list(enumerate(map(" ".join, pages)))
    join = JaccardJoin(
        make_dataframe(spark, "documents", rows),
        width=4,
        threshold=0.85,
        block_weight=20_000,
    )
    # Each page's block is replicated to about 40 tiles.
    assert sum(tile["count"] for tile in join._tiles().count().collect()) < len(rows)

    shingle_ids = {}
    masks = [
        sum(
            1 << shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text, 4)
        )
        for _, text in rows
    ]
    expected = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if 100 * (masks[i] & masks[j]).bit_count()
        >= 85 * (masks[i] | masks[j]).bit_count()
    ]
    assert len(expected) >= 20
    assert to_multiset(join.pairs().select("doc_id", "other_id")) == to_multiset(
        expected
    )


def test_pairs_returns_each_similar_pair_of_distinct_texts_once(joins):
    min_id_by_text = {}
    for doc_id, text in NEAR_DUPLICATE_ROWS:
        if doc_id is not None:
            min_id_by_text[text or ""] = min(
                doc_id, min_id_by_text.get(text or "", doc_id)
            )
    distinct_rows = [(doc_id, text) for text, doc_id in min_id_by_text.items()]
    links = reference_links(distinct_rows, *SETTINGS[1][:2]).items()
    expected = [
        (*sorted([distinct_rows[i][0], distinct_rows[j][0]]), *sizes)
        for (i, j), sizes in links
        if i < j
    ]
    assert to_multiset(joins[SETTINGS[1]].result()[0].pairs()) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, joins):
    deduplicated_df = joins[SETTINGS[0]].result()[0].without_near_duplicates()
    min_id_by_group = {
        group: min_id
        for _, _, min_id, *_, group in reference_groups(
            NEAR_DUPLICATE_ROWS, *SETTINGS[0][:2]
        )
    }
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_id_by_group.values()
    )
    assert deduplicated_df.columns == make_dataframe(spark, "documents", []).columns


def test_boundary_increases_with_inverted_list_length():
    def make_size_classes(list_length: int) -> list[Row]:
        return [
            Row(size=size, subsets=size * size / 2, scan=size * list_length)
            for size in (4, 40, 400, 4000)
        ]

    assert [
        find_min_cost_boundary(make_size_classes(length), 0.8)
        for length in (1, 10, 100, 1000)
    ] == [0, 6, 51, 501]
    assert find_min_cost_boundary([], 0.8) == 0


def test_groups_match_reference_on_sample_and_empty_input(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert to_multiset(similar_documents(spark, sample_dir)) == to_multiset(
        row[:4] for row in reference_groups(rows, 4, 0.85)
    )
    assert JaccardJoin(make_dataframe(spark, "documents", [])).groups().collect() == []
