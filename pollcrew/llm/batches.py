"""Vectorized word splitting and hashing on the byte buffers of Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Intermediate arrays use about 30x as much memory.
SLICE_BYTES = 2 << 20

# The constants of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype="uint64")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about `size` bytes of `column`.

    Releases unused Arrow memory to the OS when done, since the worker may stay idle for a long time.
    """
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype("int64")
        )
        starts = np.flatnonzero(
            np.diff((lengths.cumsum() - lengths) // size, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, "int64", len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", "uint8")[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `to_byte_buffer`. Offsets count elements of `data`, which may be wider than a byte."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype("int64") * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype="int64")])


def ragged_range(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each `n` in `counts`."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, dtype="uint64").cumprod()


class Words:
    """Word boundaries in a buffer from `to_byte_buffer`. A word is a run of bytes where the `inside` mask is true.

    Words are also split at each offset in `breaks`. Word `i` is `data[starts[i]:ends[i]]`, and text
    `t` contains the words from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        inside: np.ndarray,
        breaks: np.ndarray | None = None,
    ):
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = inside[:-1] & inside[1:]
        continues_word[offsets] = False
        if breaks is not None:
            continues_word[breaks] = False
        self.starts = np.flatnonzero(inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        padded = np.concatenate([data, np.zeros(8, dtype="uint8")])
        self._eight_bytes_at = np.ndarray(
            len(data), dtype="<u8", buffer=padded, strides=1
        )

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return (
            self._eight_bytes_at[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * ragged_range(
            chunk_counts
        )
        remaining_bytes = np.repeat(self.ends, chunk_counts) - chunk_starts
        values = (
            self._eight_bytes_at[chunk_starts]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return np.add.reduceat(
            mix64(values + remaining_bytes.view("uint64") * _GAMMA),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def run_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word span `[start, end)`, using prefix sums for O(1) per span."""
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, dtype="uint64")
        np.cumsum(self.hashes() * _powers(_GAMMA, num_words), out=prefix_sums[1:])
        return mix64(
            (prefix_sums[end] - prefix_sums[start])
            * _powers(pow(_GAMMA, -1, 1 << 64), num_words)[start]
        )

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `width`-word shingle hashes and per-text offsets. A shorter, non-empty text forms one shingle."""
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        starts = np.repeat(self.bounds[:-1], counts) + ragged_range(counts)
        return self.run_hashes(
            starts, starts + np.repeat(np.minimum(lengths, width), counts)
        ), lengths_to_offsets(counts)
