"""Fuzzy similarity scoring for the address tier, the only matching step that runs in Python."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _prefix_lcs_lengths(
    char_masks: dict[str, int], width: int, text: str
) -> Iterator[int]:
    """Yield the longest common subsequence length of a pattern and each prefix of `text` (Hyyrö, 2004)."""
    full_mask = unmatched = (1 << width) - 1
    for char in text:
        matched = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        yield width - unmatched.bit_count()


def _char_bitmasks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in `pattern`."""
    masks: dict[str, int] = {}
    for index, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << index
    return masks


def _window_scores(shorter: str, longer: str) -> Iterator[float]:
    """Score `shorter` against each sliding window of `longer`, including partial windows at both ends."""
    width = len(shorter)
    forward_masks = _char_bitmasks(shorter)
    for masks, edge in (
        (forward_masks, longer[:width]),
        (_char_bitmasks(shorter[::-1]), longer[::-1][:width]),
    ):
        for overlap, lcs_length in enumerate(
            _prefix_lcs_lengths(masks, width, edge), start=1
        ):
            yield 200 * lcs_length / (width + overlap)
    for start in range(1, len(longer) - width):
        yield 100 * max(
            _prefix_lcs_lengths(forward_masks, width, longer[start : start + width])
        ) / width


def best_window_score(left: str | None, right: str | None) -> float | None:
    """Return the best similarity (0-100) between the shorter string and any window of the longer one."""
    if not left or not right:
        return None
    shorter, longer = sorted((left, right), key=len)
    if shorter in longer:
        return 100.0
    score = max(_window_scores(shorter, longer))
    return (
        max(score, *_window_scores(longer, shorter))
        if len(shorter) == len(longer)
        else score
    )


def partial_ratio(left: Column, right: Column) -> Column:
    """Apply `best_window_score` to two columns, returning null if either value is null or empty."""

    @F.arrow_udf("double")
    def window_score(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return pa.array(
            (None if None in pair else best_window_score(*pair) for pair in pairs),
            pa.float64(),
        )

    return window_score(left, right)
