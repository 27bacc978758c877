import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pollcrew.llm.parity import difference_lower_bounds, parity_sketch

SETS = st.lists(st.frozensets(st.integers(0, 600), max_size=80), max_size=4)


def bounds(left_sets, right_sets) -> np.ndarray:
    return difference_lower_bounds(
        *(
            [parity_sketch(np.fromiter(values, "int64")) for values in sets]
            for sets in (left_sets, right_sets)
        )
    )


def symmetric_difference_sizes(left_sets, right_sets) -> np.ndarray:
    return np.array(
        [len(left ^ right) for left in left_sets for right in right_sets]
    ).reshape(len(left_sets), len(right_sets))


@settings(deadline=None, derandomize=True)
@given(SETS, SETS)
def test_lower_bound_never_exceeds_symmetric_difference(left_sets, right_sets):
    assert (
        bounds(left_sets, right_sets)
        <= symmetric_difference_sizes(left_sets, right_sets)
    ).all()


def test_lower_bound_is_tight_for_similar_sets_with_different_sketch_lengths():
    hashes = np.random.default_rng(0).integers(1 << 58, size=1200).tolist()
    left_sets = [set(hashes[:1000]), set(hashes[:1050])]
    right_sets = [set(hashes[100:1100]), set(hashes[100:])]
    assert (
        len({len(parity_sketch(np.fromiter(values, "int64"))) for values in left_sets})
        == 2
    )
    lower_bounds = bounds(left_sets, right_sets)
    exact = symmetric_difference_sizes(left_sets, right_sets)
    assert (0.8 * exact <= lower_bounds).all() and (lower_bounds <= exact).all()
    assert not bounds(left_sets, left_sets).diagonal().any()
