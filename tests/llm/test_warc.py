"""Tests for WARC reading and writing. All pages and records are synthetic, and any corruption is intentional."""

import gzip
import hashlib
import random

import pytest

from pollcrew.llm import warc
from pollcrew.llm.queries import archived_pages
from tests.llm.corpus import TextGenerator, make_dataframe, write_corpus
from tests.support import to_multiset, read_table


def reference_inventory(pages) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    rows = []
    for page_id, payload in payloads:
        original_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and original_id not in (None, page_id)
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    return rows


def make_gzip_member(block: bytes, *headers: str) -> bytes:
    header_text = "\r\n".join(
        ["WARC/1.0", "WARC-Type: resource", *headers, f"Content-Length: {len(block)}"]
    )
    return gzip.compress(
        header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=0
    )


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, tmp_path):
    generator = TextGenerator()
    duplicate_text = generator.text(9)
    pages = [
        (
            n,
            f"http://example.com/{n}",
            duplicate_text if n % 3 == 2 else generator.text(20),
        )
        for n in range(60)
    ]
    pages += [
        (70, None, None),
        (71, "http://example.com/\r\nWARC-Type: revisit\r\n\r\n", ""),
        *((72 + n, "short", "x" * 99) for n in range(2)),
        *((75 - n, "just long enough", "é" * 50) for n in range(2)),
        (76, "blank lines", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (77, "long", generator.text(30_000)),
        (None, "no id", duplicate_text),
        (None, "no id", generator.text(9)),
        pages[2],
        pages[5],
    ]
    warc.write_pages(
        make_dataframe(spark, "pages", pages),
        output_dir := str(tmp_path / "crawl [1] 100%"),
    )
    records_df = warc.read_records(spark, output_dir, split_bytes=20_000)
    assert to_multiset(warc.page_inventory(records_df)) == to_multiset(
        reference_inventory(pages)
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(duplicate_text.encode()) == 2
    with pytest.raises(FileExistsError):
        warc.write_pages(make_dataframe(spark, "pages", []), output_dir)


@pytest.mark.parametrize("split_bytes", [997, 40_000, 1 << 30])
def test_reads_each_record_once_across_splits_with_nested_archives_and_corruption(
    spark, tmp_path, split_bytes
):
    random_bytes = random.Random(1).randbytes
    nested_archive = b"".join(make_gzip_member(random_bytes(3000)) for _ in range(40))
    blocks = [
        b"",
        *(random_bytes(2000) + b"\x1f\x8b\x08" for _ in range(45)),
        nested_archive,
        b"last before damage",
    ]
    corrupt_member = bytearray(make_gzip_member(random_bytes(500)))
    corrupt_member[200] ^= 1
    parts = [(make_gzip_member(block), block) for block in blocks]
    parts += [(bytes(corrupt_member) + gzip.compress(b"no record"), None)]
    parts += [
        (make_gzip_member(block), block)
        for block in (random_bytes(70_000), b"one", b"two")
    ]
    parts += [(make_gzip_member(random_bytes(500))[:-20], None)]
    content = b"".join(compressed for compressed, _ in parts)
    assert nested_archive[5000:30_000] in content
    (tmp_path / "mixed.warc.gz").write_bytes(content)

    records = sorted(
        warc.read_records(spark, str(tmp_path), split_bytes).collect(),
        key=lambda row: row.offset,
    )
    assert [(row.length, row.payload) for row in records] == [
        (len(compressed), block) for compressed, block in parts
    ]
    assert all(
        (row.record_type == warc.DAMAGED) == (row.payload is None) for row in records
    )


def test_handles_split_boundary_at_any_byte_offset(spark, tmp_path):
    headers = (
        "WARC-Concurrent-To: <a>",
        "warc-concurrent-to: <b>",
        "Note: folded",
        " line",
    )
    (tmp_path / "small.warc.gz").write_bytes(
        b"".join(make_gzip_member(block, *headers) for block in (b"a", b"b", b"c"))
    )
    records = warc.read_records(spark, str(tmp_path), split_bytes=1).collect()
    assert sorted(row.payload for row in records) == [b"a", b"b", b"c"]
    assert {
        (row.headers["warc-concurrent-to"], row.headers["note"]) for row in records
    } == {("<a>, <b>", "folded line")}


@pytest.mark.parametrize("split_bytes", [50, 1 << 30])
def test_reads_hidden_files_and_multi_record_members_and_reports_corruption(
    spark, tmp_path, split_bytes
):
    def merge_members(*members: bytes) -> bytes:
        return gzip.compress(b"".join(map(gzip.decompress, members)))

    (tmp_path / "_segment").mkdir()
    (tmp_path / "_b.warc.gz").write_bytes(
        make_gzip_member(b"one")
        + merge_members(make_gzip_member(b"two"), make_gzip_member(b"three"))
        + make_gzip_member(b"four")
    )
    (tmp_path / "_segment" / ".c.warc.gz").write_bytes(
        merge_members(make_gzip_member(b"five"), gzip.compress(b"no record"))
    )
    (tmp_path / "_draft-1").write_bytes(make_gzip_member(b"unfinished"))
    records_df = warc.read_records(spark, str(tmp_path), split_bytes)
    assert to_multiset(records_df.select("payload")) == to_multiset(
        zip([b"one", b"two", b"three", b"four", b"five", None])
    )
    assert warc.page_inventory(records_df).collect() == [
        (None, None, None, warc.DAMAGED, None)
    ]


def test_handles_sample_pages_and_empty_input(spark, small_dir, tmp_path):
    pages = [tuple(page.values()) for page in read_table(small_dir, "pages")]
    assert to_multiset(archived_pages(spark, small_dir)) == to_multiset(
        reference_inventory(pages)
    )
    assert archived_pages(spark, write_corpus(tmp_path, pages=[])).collect() == []
