import math
from collections import defaultdict

import numpy as np
import pytest

from pollcrew.errors import ConfigurationError
from pollcrew.llm.neighbours import NeighbourIndex
from pollcrew.llm.queries import nearest_embeddings
from tests.llm.corpus import make_dataframe, write_corpus
from tests.support import read_table


def reference_nearest_neighbours(
    vectors: dict[int, list], query_ids, k: int
) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), dtype="float32").astype("float64")
    nearest = {}
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).cumsum(axis=1)[:, -1]
        nearest[query_id] = [
            (ids[row], scores[row])
            for row in np.lexsort((ids, -scores))
            if ids[row] != query_id
        ][:k]
    return nearest


def group_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    hits_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        hits_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(hits_by_query[row.query_id])
    return hits_by_query


def recall(actual: dict, expected: dict) -> float:
    return sum(
        len(set(actual[query]) & set(hits)) for query, hits in expected.items()
    ) / sum(map(len, expected.values()))


def test_unnormalized_clustered_vectors_reach_target_recall_with_few_probes(
    unbroadcast,
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.3 * rng.normal(
        size=(6000, 16)
    )
    vectors = dict(enumerate((points * rng.uniform(0.5, 2, (6000, 1))).tolist()))
    embeddings_df = make_dataframe(unbroadcast, "embeddings", vectors.items())
    index = NeighbourIndex(
        embeddings_df, sample_rows=3000, leaf_rows=20, shard_rows=500
    )
    calibration = index.calibrate(embeddings_df.filter("vec_id % 20 = 1"), 10)
    held_out_hits = group_by_query(
        index.search(embeddings_df.filter("vec_id % 20 = 0"), 10, calibration.visits)
    )
    assert calibration.recall >= 0.95 and calibration.visits < calibration.leaves / 4
    assert (
        recall(
            held_out_hits, reference_nearest_neighbours(vectors, range(0, 6000, 20), 10)
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_ties_between_duplicate_vectors(unbroadcast):
    points = np.random.default_rng(2).normal(size=(1500, 7))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_dataframe(unbroadcast, "embeddings", vectors.items())
    actual = group_by_query(
        NeighbourIndex(embeddings_df, shard_rows=100).search(
            embeddings_df, 5, visits=10_000
        )
    )
    assert actual == reference_nearest_neighbours(vectors, vectors, 5)


def test_query_cost_scales_sublinearly_beyond_sample_size(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(20, 8))[rng.integers(20, size=20_000)] + 0.3 * rng.normal(
        size=(20_000, 8)
    )
    mean_comparisons = []
    for num_rows in (2000, 20_000):
        vectors = dict(enumerate(points[:num_rows].tolist()))
        embeddings_df = make_dataframe(spark, "embeddings", vectors.items())
        index = NeighbourIndex(
            embeddings_df, sample_rows=1000, leaf_rows=16, shard_rows=2000
        )
        leaf_sizes = [row.size for row in index.leaf_sizes().collect()]
        assert sum(leaf_sizes) == num_rows and max(leaf_sizes) <= 3 * 16

        beam_widths = index.calibrate(
            embeddings_df.filter("vec_id % 10 = 1"), 10
        ).widths
        held_out_df = embeddings_df.filter("vec_id % 10 = 0 AND vec_id < 2000")
        actual = group_by_query(index.search(held_out_df, 10, beam_widths))
        assert (
            recall(
                actual, reference_nearest_neighbours(vectors, range(0, 2000, 10), 10)
            )
            >= 0.9
        )
        mean_comparisons.append(
            np.mean(
                [
                    row.compared
                    for row in index.effort(held_out_df, 10, beam_widths).collect()
                ]
            )
        )
    assert mean_comparisons[1] < 4 * mean_comparisons[0]


def test_multilevel_tree_indexes_all_vectors_and_only_duplicates_exceed_leaf_limit(
    unbroadcast,
):
    points = np.random.default_rng(4).normal(size=(900, 5))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_dataframe(unbroadcast, "embeddings", vectors.items())
    # Each 24-row sample yields about ten leaves, so 600 distinct vectors need at least three levels.
    index = NeighbourIndex(embeddings_df, sample_rows=24, leaf_rows=4, shard_rows=100)
    *other_leaf_sizes, duplicate_leaf_size = sorted(
        row.size for row in index.leaf_sizes().collect()
    )
    assert max(other_leaf_sizes) <= 3 * 4 and 300 <= duplicate_leaf_size < 300 + 4

    queries_df = embeddings_df.filter("vec_id % 4 = 0")
    assert group_by_query(
        index.search(queries_df, 5, visits=900)
    ) == reference_nearest_neighbours(vectors, range(0, 900, 4), 5)
    assert [
        len(hits)
        for hits in group_by_query(index.search(queries_df, 30, visits=1)).values()
    ] == [30] * 225
    with pytest.raises(ConfigurationError):
        index.search(queries_df, 5, visits=[10, 10])


def test_unclustered_sample_embeddings_reach_target_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(sample_dir, "embeddings")
    }
    actual = group_by_query(nearest_embeddings(spark, sample_dir))
    assert {len(hits) for hits in actual.values()} == {20}
    assert (
        recall(
            actual,
            reference_nearest_neighbours(
                vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
            ),
        )
        >= 0.9
    )


INVALID_VECTORS = [
    (20, None),
    (40, [0, 0]),
    (60, [1, None]),
    (80, [math.nan, 1]),
    (100, [-math.inf, 1]),
    (120, []),
    (None, [9, 9]),
]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], {}),
        ([(0, [1, 2]), *INVALID_VECTORS], {}),
        (
            [
                (0, [1, 2]),
                (0, [1, 2]),
                (1, [-3]),
                (2, [4, 4]),
                (2, [1, 1]),
                *INVALID_VECTORS,
            ],
            {0: [(2, 3.0), (1, -3.0)]},
        ),
    ],
    ids=["empty", "alone", "repeated and short"],
)
def test_handles_empty_input_invalid_vectors_and_duplicate_ids(
    spark, tmp_path, rows, expected
):
    assert (
        group_by_query(
            nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
        )
        == expected
    )
