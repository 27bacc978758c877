"""Tests for parsing JSON objects in chunks. The malformed inputs are synthetic."""

import io
import json
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollcrew.sources import alias_json
from pollcrew.sources.files import UnreadableFileError, list_files
from pollcrew.sources.json_members import iter_object_members
from tests.support import to_multiset, drop

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=30),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=5,
)
ALL_TOKENS_JSON = ' {"caf\\u00e9 é" : "\\ud83d\\ude42\\n",\r\n"a":-1.5e+10 , "b":[true,false,null,{"c":"}"}],"a":"x"}\n'


def parse_in_chunks(content: bytes, chunk_chars: int) -> list | None:
    try:
        return list(dict(iter_object_members(io.BytesIO(content), chunk_chars)).items())
    except UnreadableFileError:
        return None


def parse_whole_document(content: bytes) -> list | None:
    try:
        document = json.loads(content.decode(), parse_constant=int, parse_int=float)
    except ValueError:
        return None
    return list(document.items()) if isinstance(document, dict) else None


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.text(max_size=30), VALUES, max_size=5),
    st.booleans(),
    st.integers(1, 40),
)
def test_chunked_parsing_matches_json_loads(document, ensure_ascii, chunk_chars):
    content = json.dumps(
        document, ensure_ascii=ensure_ascii, indent=20 if ensure_ascii else None
    ).encode()
    assert parse_in_chunks(content, chunk_chars) == parse_whole_document(content)


@pytest.mark.parametrize("chunk_chars", [1, 3, 7, 1000])
def test_chunked_parsing_matches_json_loads_on_truncated_or_mutated_input(chunk_chars):
    original = ALL_TOKENS_JSON.encode()
    assert len(parse_in_chunks(original, chunk_chars)) == 3
    for offset in range(len(original) + 1):
        mutations = (
            original[:offset] + byte + original[offset + 1 :]
            for byte in (b"", b",", b"}", b'"', b"\\", b"1", b"\xff")
        )
        for content in (original[:offset], *mutations):
            assert parse_in_chunks(content, chunk_chars) == parse_whole_document(
                content
            ), content


def test_peak_memory_is_bounded_for_valid_and_malformed_files():
    members = ", ".join(f'"hall {n}": "{n} - Elm"' for n in range(40_000))
    valid_file, malformed_file = (
        io.BytesIO(f"{{{prefix}{members}}}".encode()) for prefix in ("", "oops, ")
    )
    tracemalloc.start()
    try:
        assert sum(1 for _ in iter_object_members(valid_file, 4096)) == 40_000
        with pytest.raises(UnreadableFileError, match="not valid JSON"):
            list(iter_object_members(malformed_file, 4096))
        assert tracemalloc.get_traced_memory()[1] < len(members) / 4
    finally:
        tracemalloc.stop()


def test_duplicate_keys_and_parse_errors_apply_across_rows_of_large_file(
    unbroadcast, tmp_path
):
    count = 2 * alias_json.ENTRIES_PER_ROW + 500
    members = ", ".join(f'"hall {n}": "{n} - Elm"' for n in range(1, count + 1))
    files = {
        "1.json": f'{{{members}, "hall 1": "moved", "hall 2": null}}',
        "2.json": f"{{{members}, oops}}",
    }
    parsed_df = alias_json.parse_alias_files(
        list_files(unbroadcast, drop(tmp_path, files))
    )
    assert (
        parsed_df.agg(F.max(F.array_size("entries"))).first()[0]
        == alias_json.ENTRIES_PER_ROW
    )
    unchanged_rows = [(1, n, f"hall {n}", f"{n} - Elm") for n in range(3, count + 1)]
    assert to_multiset(alias_json.extract_alias_rows(parsed_df)) == to_multiset(
        [(1, 1, "hall 1", "moved"), *unchanged_rows]
    )
    assert to_multiset(alias_json.unreadable_files(parsed_df)) == to_multiset(
        [(2, "2.json", "it is not valid JSON")]
    )
