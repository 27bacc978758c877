"""Web archives (WARC 1.1, one gzip member per record): a deduplicating writer and a splittable reader."""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pollcrew.llm.batches import SLICE_BYTES
from pollcrew.llm.frames import list_files, limit_arrow_batch_size, materialize
from pollcrew.relational.lookup import lookup_join, repartition_evenly
from pollcrew.sources import storage
from pollcrew.sources.storage import open_file, open_atomic_output

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"

# Below this payload size, the overhead of a revisit record exceeds the space it saves.
MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 32 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535
_READ_BYTES, _STEP_BYTES = 1 << 20, 1 << 13

_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = b"WARC/"
_RECORD_SEPARATOR = re.compile(rb"\s*")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a new directory, one archive per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written
    as a response and its duplicates as revisit records. Null html is treated as empty. A page with a
    null id is never a revisit target, and all rows tied for the smallest id are responses. Other
    columns are ignored. Empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    warc_date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = pages.join(materialize(originals), "digest", "left").select(
        _format_record(warc_date).alias("record")
    )
    output_dir = storage.create_folder(spark, output_dir)

    def write_archive(batches):
        record_iter = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        if (first_record := next(record_iter, None)) is not None:
            path = f"{output_dir}/part-{TaskContext.get().partitionId():07d}.warc.gz"
            with open_atomic_output(path) as archive:
                for record in chain([first_record], record_iter):
                    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
                    archive.write(compressor.compress(record) + compressor.flush())
            yield pa.record_batch({"path": [path]})

    records.mapInArrow(write_archive, "path string").count()
    storage.touch(spark, f"{output_dir}/_SUCCESS")


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID, so a revisit record can reference its response without a lookup."""
    name_hash = F.md5(F.concat_ws(":", id_col, "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(warc_date: str) -> Column:
    """Serialise a page as an uncompressed WARC record, omitting headers with null values."""
    is_revisit = F.col("original_id").isNotNull() & ~F.col("original_id").eqNullSafe(
        F.col("page_id")
    )
    http_head = F.format_string(_HTTP_HEAD, F.length("payload")).cast("binary")
    block = F.when(is_revisit, http_head).otherwise(F.concat(http_head, "payload"))
    headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.regexp_replace(
            F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original_id")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.length(block),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast("binary")
    return F.concat(warc_header, F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE))


def read_records(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from a directory's `.warc.gz` files in parallel, in splits of `split_bytes`.

    Each row has the gzip member's `path`, `offset` and `length`, the `record_type`, the `headers` keyed
    by lowercase name, and the content block as `http_head` (if present) and `payload`. An unparseable
    byte range produces a 'damaged' row, and reading resumes after it. A member containing multiple
    records produces one row per record, but is fully decompressed by a single task.
    """
    split_offsets = F.sequence(
        F.lit(0),
        F.greatest(F.col("length") - 1, F.lit(0)),
        F.lit(split_bytes).cast("long"),
    )
    splits = list_files(spark, input_dir, ".warc.gz").select(
        "path", F.explode(split_offsets).alias("start")
    )

    def read_splits(batches):
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(split["path"]) as file:
                for record in _ArchiveReader(file).records(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append(record | {"path": split["path"]})
                    buffered_bytes += record["length"] + len(record.get("payload", b""))
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    return repartition_evenly(splits, "path", "start").mapInArrow(
        read_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )


def page_inventory(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response or revisit.

    Size and SHA-256 are computed from the stored payload. A revisit inherits them from the response it
    references, whose page id is `refers_to`; all three are null if that response is missing from the input.
    Each corrupt byte range may have contained pages, so it is retained as a row with only `record_type` set.
    """
    headers = F.col("headers")
    pages = materialize(
        records.where(F.col("record_type").isin(RESPONSE, REVISIT, DAMAGED)).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    page_metadata = F.struct("page_id", "payload_bytes", "payload_digest")
    is_revisit = F.col("record_type") == REVISIT
    responses = (
        pages.where(~is_revisit)
        .groupBy("response_id")
        .agg(F.min(page_metadata).alias("response"))
    )
    resolved_metadata = F.when(is_revisit, F.col("response")).otherwise(page_metadata)
    return lookup_join(pages, responses, ["response_id"]).select(
        "page_id",
        resolved_metadata["payload_bytes"].alias("payload_bytes"),
        resolved_metadata["payload_digest"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
    )


class _ArchiveReader:
    """Buffered WARC reader that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield records from the first entry point in the split up to the first one at or after `end`.

        In a valid file every record is an entry point, so this yields the records that start in the split.
        Records just before a corrupt range are not entry points and belong to the task that reaches them sequentially.
        """
        offset = start and next(
            filter(self._is_entry_point, self._candidates(start, end)), self._size
        )
        while offset < self._size and (
            offset < end or not self._is_entry_point(offset)
        ):
            if not (records := self._records_at(offset)):
                resume_offset = next(
                    filter(self._records_at, self._candidates(offset + 1, self._size)),
                    self._size,
                )
                records = [
                    {
                        "offset": offset,
                        "length": resume_offset - offset,
                        "record_type": DAMAGED,
                    }
                ]
            yield from records
            offset += records[0]["length"]

    def _is_entry_point(self, start: int) -> bool:
        """Check whether `start` begins a top-level record rather than one from an archive nested in a payload.

        A nested archive's raw bytes are contiguous only within one stored deflate block. Consecutive
        records that span more than one block, or reach the end of the file, cannot be nested.
        """
        offset = start
        while offset < self._size and offset - start <= _STORED_BLOCK_BYTES:
            if not (records := self._records_at(offset)):
                return False
            offset += records[0]["length"]
        return True

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        """Yield the offset of each gzip magic number in the byte range."""
        for offset in range(start, min(end, self._size), _STEP_BYTES):
            window = self._bytes(
                offset, min(_STEP_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            match_index = window.find(_GZIP_MAGIC)
            while match_index >= 0:
                yield offset + match_index
                match_index = window.find(_GZIP_MAGIC, match_index + 1)

    def _records_at(self, offset: int) -> list[dict]:
        """Parse the gzip member at `offset`. Return no records if its checksum or first WARC header is invalid."""
        decompressor, content, end = (
            zlib.decompressobj(_GZIP_FORMAT),
            bytearray(),
            offset,
        )
        while not decompressor.eof:
            chunk = self._bytes(end, _STEP_BYTES)
            end += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return []
            if not chunk or not _RECORD_START.startswith(content[: len(_RECORD_START)]):
                return []
        byte_range = {
            "offset": offset,
            "length": end - len(decompressor.unused_data) - offset,
        }
        return [fields | byte_range for fields in _parse_records(bytes(content))]

    def _bytes(self, offset: int, count: int) -> bytes:
        if offset < self._buffer_start or min(
            offset + count, self._size
        ) > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + count
        ]


def _parse_records(content: bytes) -> Iterator[dict]:
    """Yield the records in a decompressed member, plus a 'damaged' record if unparseable bytes follow them."""
    start = 0
    while parsed := _parse_record(content, start):
        fields, start = parsed
        yield fields
    if 0 < start < len(content):
        yield {"record_type": DAMAGED}


def _parse_record(content: bytes, start: int) -> tuple[dict, int] | None:
    """Parse the record at `start` and return its fields and the next offset, or None if it is invalid.

    Values of repeated headers are joined with commas.
    """
    if (
        not content.startswith(_RECORD_START, start)
        or (header_end := content.find(_BLANK_LINE, start)) < 0
    ):
        return None
    warc_header = content[start:header_end]
    block_start = header_end + len(_BLANK_LINE)
    headers = {}
    for line in (
        warc_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or (block_end := block_start + int(length)) > len(content)
    ):
        return None
    if (
        (next_offset := _RECORD_SEPARATOR.match(content, block_end).end())
        == block_end
        < len(content)
    ):
        return None
    http_head = None
    payload = content[block_start:block_end]
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
        http_head = http_head.decode("latin-1")
    fields = {
        "record_type": headers["warc-type"],
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
    }
    return fields, next_offset
