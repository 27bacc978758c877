import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pollcrew.llm.batches import (
    Words,
    from_byte_buffer,
    is_space,
    to_byte_buffer,
    slice_batches,
)

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x00", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(0, 3))
def test_words_and_hashes_match_builtin_split(texts, start_row):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string())[start_row:])
    words = Words(data, offsets, ~is_space(data))
    expected = [(text or "").encode().split() for text in texts[start_row:]]
    actual = [data[start:end].tobytes() for start, end in zip(words.starts, words.ends)]
    assert actual == sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


@settings(deadline=None)
@given(st.text("ab ", max_size=30))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(text):
    data, offsets = to_byte_buffer(pa.array([text]))
    starts, ends = np.triu_indices(len(text.split()) + 1, 1)
    hashes = Words(data, offsets, ~is_space(data)).run_hashes(starts, ends)
    ngrams = [tuple(text.split()[start:stop]) for start, stop in zip(starts, ends)]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_slice_batches_preserves_rows_and_order(texts, size):
    batches = list(
        slice_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], size=size
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(len(to_byte_buffer(batch["text"][:-1])[0]) < size for batch in batches)


@settings(deadline=None)
@given(TEXTS)
def test_byte_buffer_round_trip(texts):
    assert from_byte_buffer(
        *to_byte_buffer(pa.array(texts, pa.string()))
    ).to_pylist() == [(text or "").encode() for text in texts]
