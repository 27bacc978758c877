import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from pollcrew.errors import MissingInputError
from pollcrew.llm.bpe import tokenizer_file
from pollcrew.llm.queries import BYTE_TOKENIZER, token_file_contents
from pollcrew.llm.token_files import read_index, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_dataframe,
    write_corpus,
)
from tests.support import to_multiset, frame, read_table


def reference_token_layout(rows, eos_id: int = 0) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    token_offset = 0
    result = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        result.append(
            (doc_id, token_offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        token_offset += len(token_ids)
    return result


@pytest.mark.parametrize(("end_id", "width"), [(0, 2), (70_000, 4)])
def test_token_files_round_trip_in_order_and_are_standard_zstd(
    spark, tmp_path, end_id, width
):
    generator = TextGenerator()
    rows = [
        (7 * n - 50, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, generator.text(9000), *map(generator.text, range(90))]
        )
    ]
    rows += [rows[20], (rows[20][0], "same id"), (None, "no id"), (0, "zero")]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        make_dataframe(spark, "documents", rows),
        tokenizer_file(BYTE_TOKENIZER),
        output_dir,
        end_id,
        documents_per_file=5,
    )
    expected = reference_token_layout(rows, end_id)
    assert to_multiset(read_token_files(spark, output_dir)) == to_multiset(expected)

    compressed = b"".join(
        path.read_bytes() for path in sorted(Path(output_dir).glob("part-*"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, f"<u{width}").astype(
        "<u4"
    ).tobytes() == b"".join(row[3] for row in expected)


def test_reads_only_requested_frames_and_detects_corruption(spark, tmp_path):
    rows = list(enumerate(map(TextGenerator().text, range(1, 30))))
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_dataframe(spark, "documents", rows),
        tokenizer_file(BYTE_TOKENIZER),
        output_dir,
    )
    # Simulate corruption: first flip one bit in document 5, then truncate the file.
    entry = read_index(spark, output_dir).filter("doc_id = 5").first()
    path = Path(output_dir, Path(entry.path).name)
    content = bytearray(path.read_bytes())
    content[entry.offset + entry.stored // 2] ^= 1
    path.write_bytes(content)

    adjacent_docs_df = read_token_files(
        spark, output_dir, frame(spark, doc_id=[4, 6, 6, 999, None])
    )
    assert to_multiset(adjacent_docs_df) == to_multiset(
        row for row in reference_token_layout(rows) if row[0] in (4, 6)
    )
    with pytest.raises(PythonException, match="document 5 .* is damaged"):
        read_token_files(spark, output_dir).collect()
    path.write_bytes(content[:-1])
    with pytest.raises(PythonException, match="does not end in a seek table"):
        read_index(spark, output_dir)


def test_rejects_incomplete_output_directory(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))


def test_handles_sample_documents_and_empty_input(spark, small_dir, tmp_path):
    expected = reference_token_layout(
        [(row["doc_id"], row["text"]) for row in read_table(small_dir, "documents")]
    )
    assert to_multiset(token_file_contents(spark, small_dir)) == to_multiset(
        (*row[:3], zlib.crc32(row[3])) for row in expected
    )
    assert (
        token_file_contents(spark, write_corpus(tmp_path, documents=[])).collect() == []
    )
