"""Parity sketches: bitmap filters that rule out dissimilar sets (Sandes, Teodoro and Melo, 2020).

A sketch uses a few bits per element, and each element flips one bit. Shared elements cancel out, so
the Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
difference. The bound is guaranteed, not an estimate.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np

_WORD_BITS = 64
_MIN_BITS_PER_ELEMENT = 2


def parity_sketch(hashes: np.ndarray) -> bytes:
    """Build a sketch from distinct hashes. Its length is a power of two, so it can be XOR-folded to match a shorter one."""
    n_bits = max(_WORD_BITS, 1 << (_MIN_BITS_PER_ELEMENT * len(hashes)).bit_length())
    return np.packbits(
        np.bincount(hashes & (n_bits - 1), minlength=n_bits).astype("uint8") & 1
    ).tobytes()


def difference_lower_bounds(
    left_sketches: Sequence[bytes], right_sketches: Sequence[bytes]
) -> np.ndarray:
    """Return a matrix of lower bounds on the symmetric difference size, one per pair of left and right sketches."""
    lower_bounds = np.zeros((len(left_sketches), len(right_sketches)), dtype="int64")
    for (rows, left), (columns, right) in product(
        _group_by_length(left_sketches), _group_by_length(right_sketches)
    ):
        n_words = min(left.shape[1], right.shape[1])
        differing_bits = _fold_sketches(left, n_words)[:, None] ^ _fold_sketches(
            right, n_words
        )
        lower_bounds[np.ix_(rows, columns)] = np.bitwise_count(differing_bits).sum(
            axis=2
        )
    return lower_bounds


def _group_by_length(sketches: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group sketches by length, returning each group's indices and its sketches as rows of 64-bit words."""
    lengths = np.fromiter(map(len, sketches), "int64")
    groups = (np.flatnonzero(lengths == length) for length in np.unique(lengths))
    return [
        (
            indices,
            np.stack([np.frombuffer(sketches[index], "uint64") for index in indices]),
        )
        for indices in groups
    ]


def _fold_sketches(sketches: np.ndarray, n_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, n_words), axis=1)
