import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pollcrew.llm import bpe
from pollcrew.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trip
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_dataframe
from tests.support import to_multiset, read_table

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)

FRAGMENTS = st.sampled_from(
    [
        *"ab1'=. \n\t\r\x1c\x85\xa0  　̣́éΣİ山🙂가",
        "'s",
        "'ll",
        "the",
        " The",
        "<|endoftext|>",
    ]
)
SHORT_TEXTS = st.lists(FRAGMENTS, max_size=30).map("".join)
RUNS = st.lists(
    st.tuples(
        st.lists(FRAGMENTS, min_size=1, max_size=3),
        st.sampled_from([1, 2, 9, 150, 700]),
    ),
    max_size=8,
)


@cache
def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(bpe.tokenizer_file(name))


@cache
def load_codec(name: str) -> bpe.Codec:
    return bpe.Codec(Path(bpe.tokenizer_file(name)).read_text(encoding="utf-8"))


def expected_encoding(tokenizer: Tokenizer, text: str | None) -> tuple[int, bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, "<u4").tobytes(),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


@parametrize_tokenizers
@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | SHORT_TEXTS | st.text(), max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids = load_codec(name).encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), load_codec(name).decode(ids).to_pylist())) == [
        expected_encoding(load_reference_tokenizer(name), t)[1:] for t in texts
    ]


@parametrize_tokenizers
@settings(deadline=None, max_examples=150)
@given(RUNS, st.sampled_from([40, 333, 1100]))
def test_chunked_encoding_matches_full_encoding_for_any_split(name, runs, chunk_size):
    text = "".join("".join(fragments) * repeats for fragments, repeats in runs)
    chunks = [
        (chunk, load_codec(name).encode_one(chunk))
        for chunk in bpe.split_text(text, chunk_size)
    ]
    concatenated, ids = bpe.concatenate(load_codec(name), chunks)
    assert (concatenated, ids.tobytes()) == (
        text,
        expected_encoding(load_reference_tokenizer(name), text)[1],
    )


@parametrize_tokenizers
def test_concatenate_reencodes_only_boundary_windows_in_text_without_spaces(
    name, monkeypatch
):
    text = "".join(TextGenerator().words(20_000))
    reencoded_lengths = []
    chunks = [
        (chunk, load_codec(name).encode_one(chunk))
        for chunk in bpe.split_text(text, 30_000)
    ]
    encode_one = load_codec(name).encode_one
    monkeypatch.setattr(
        load_codec(name),
        "encode_one",
        lambda window: reencoded_lengths.append(len(window)) or encode_one(window),
    )
    assert (
        bpe.concatenate(load_codec(name), chunks)[1].tobytes()
        == expected_encoding(load_reference_tokenizer(name), text)[1]
    )
    assert sum(reencoded_lengths) < len(text) / 10


def test_encodes_full_text_when_normalizer_spans_words():
    definition = json.loads(load_reference_tokenizer(BYTE_TOKENIZER).to_str())
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "good day"},
        "content": "hello",
    }
    ids = bpe.Codec(json.dumps(definition)).encode(pa.array(["a good day"]))
    assert ids.to_pylist() == [
        expected_encoding(load_reference_tokenizer(BYTE_TOKENIZER), "a hello")[1]
    ]


@parametrize_tokenizers
def test_encodes_and_decodes_each_document_regardless_of_length(spark, name):
    generator = TextGenerator()
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generator.text(3000),
                "".join(generator.words(3000)),
                "a" * 5001,
                " " * 3000,
            ]
        )
    )
    rows += [
        rows[3],
        rows[-3],
        rows[-3],
        (None, rows[-2][1]),
        (rows[-3][0], generator.text(50)),
    ]
    encoded_df = bpe.encode_documents(
        make_dataframe(spark, "documents", rows),
        bpe.tokenizer_file(name),
        700,
        with_decoded=True,
    )
    expected = [
        (doc_id, *expected_encoding(load_reference_tokenizer(name), text))
        for doc_id, text in rows
    ]
    assert to_multiset(encoded_df) == to_multiset(expected)
    assert to_multiset(
        bpe.decode_documents(encoded_df, bpe.tokenizer_file(name))
    ) == to_multiset((row[0], row[3]) for row in expected)
    assert name != BYTE_TOKENIZER or [row[3] for row in expected] == [
        text or "" for _, text in rows
    ]
    assert (
        bpe.encode_documents(
            make_dataframe(spark, "documents", []), bpe.tokenizer_file(name)
        ).collect()
        == []
    )


def test_round_trip_digests_match_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in read_table(sample_dir, "documents"):
        token_count, ids, decoded = expected_encoding(
            load_reference_tokenizer(WORD_TOKENIZER), row["text"]
        )
        expected.append(
            (
                row["doc_id"],
                token_count,
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest(),
            )
        )
    assert to_multiset(token_round_trip(spark, sample_dir)) == to_multiset(expected)
