"""Read and write token ids as seekable Zstandard files, with random access to individual documents.

Files follow the published Zstandard seekable format, so any `zstd` tool can decompress them to raw ids.
Each file contains:

- one independent frame per document, holding its token ids as little-endian integers of two or four bytes;
- a skippable frame (the catalogue) with that byte width and each document's id;
- the seek table: each frame's sizes and checksum, followed by the frame count and a magic number.
"""

import struct
from itertools import accumulate, chain, count, groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.errors import MissingInputError
from pollcrew.llm.batches import (
    SLICE_BYTES,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    slice_batches,
)
from pollcrew.llm.bpe import ID_TYPE, broadcast_codec, token_count
from pollcrew.llm.frames import (
    list_files,
    select_id_and_text,
    limit_arrow_batch_size,
    materialize,
    shuffle_partitions,
)
from pollcrew.relational.lookup import repartition_evenly
from pollcrew.sources import storage
from pollcrew.sources.storage import open_file, open_atomic_output

# Limits the size of the seek table that a writer or reader holds in memory.
DOCUMENTS_PER_FILE = 1_000_000

_SUFFIX = ".tokens.zst"

# Magic numbers and binary layouts for the seekable format and the catalogue frame of document ids.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CATALOGUE_MAGIC = 0x184D2A50
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_CATALOGUE_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_INDEX_SCHEMA = "doc_id long, start long, path string, offset long, stored long, plain long, checksum long, width long"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 0,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    File names preserve this order across files. Null texts are treated as empty, null ids sort first, and rows
    with the same id are ordered by text. Other columns are ignored. Task retries are idempotent, and
    readers accept the folder only once the `_SUCCESS` marker is written.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    codec = broadcast_codec(spark, tokenizer_path)
    folder = storage.create_folder(spark, folder)

    def encode_batches(batches, id_width: int):
        for batch in slice_batches(batches, size=2 * SLICE_BYTES):
            data, offsets = to_byte_buffer(codec().encode(batch["text"]))
            ends = offsets // ID_TYPE.itemsize
            ids = np.insert(
                data.view(ID_TYPE).astype(f"<u{id_width}"), ends[1:], end_id
            )
            yield from zip(
                batch["doc_id"].to_pylist(),
                from_byte_buffer(ids, ends + np.arange(len(ends))).to_pylist(),
            )

    def write_partition(batches):
        id_width = 2 if max(codec().largest_id, end_id) < 1 << 16 else 4
        encoded_docs = encode_batches(batches, id_width)
        for file_index in count():
            if (first_doc := next(encoded_docs, None)) is None:
                return
            path = f"{folder}/part-{TaskContext.get().partitionId():07d}-{file_index:05d}{_SUFFIX}"
            _write_file(
                path,
                chain([first_doc], islice(encoded_docs, documents_per_file - 1)),
                id_width,
            )
            yield pa.record_batch({"path": [path]})

    texts = select_id_and_text(docs)
    ordered = texts.repartitionByRange(
        shuffle_partitions(texts), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write_partition, "path string").count()
    storage.touch(spark, f"{folder}/_SUCCESS")


def _write_file(path: str, documents, id_width: int) -> None:
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    seek_table, catalogue = bytearray(), bytearray([id_width])
    with open_atomic_output(path) as file:

        def write_frame(frame: bytes, uncompressed: bytes) -> None:
            file.write(frame)
            seek_table.extend(
                struct.pack(
                    "<III", len(frame), len(uncompressed), _checksum(uncompressed)
                )
            )

        for doc_id, uncompressed in documents:
            write_frame(compressor.compress(uncompressed), uncompressed)
            catalogue += struct.pack("<q?", doc_id or 0, doc_id is None)
        write_frame(
            struct.pack(_SKIPPABLE_HEADER, _CATALOGUE_MAGIC, len(catalogue))
            + catalogue,
            b"",
        )
        seek_table += struct.pack(
            _FOOTER,
            len(seek_table) // _SEEK_ENTRY.itemsize,
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        )
        file.write(
            struct.pack(_SKIPPABLE_HEADER, _SEEK_TABLE_MAGIC, len(seek_table))
            + seek_table
        )


def _read_tables(path: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Read the seek table and catalogue entries for the file's documents, and the byte width of a token id."""
    with open_file(path) as file:
        footer_offset = max(file.size() - _FOOTER_BYTES, 0)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset).ljust(_FOOTER_BYTES)
        )
        table_offset = footer_offset - n_frames * _SEEK_ENTRY.itemsize
        if (
            (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC)
            or not n_frames
            or table_offset < 0
        ):
            raise OSError(f"{path} does not end in a seek table")
        seek_table = np.frombuffer(
            file.read_at(footer_offset - table_offset, table_offset), _SEEK_ENTRY
        )
        offsets = lengths_to_offsets(seek_table["stored"])
        if offsets[-1] + _HEADER_BYTES != table_offset:
            raise OSError(f"the seek table of {path} does not fit its frames")
        catalogue = file.read_at(int(seek_table["stored"][-1]), int(offsets[-2]))[
            _HEADER_BYTES:
        ]
    return (
        seek_table[:-1],
        np.frombuffer(catalogue, _CATALOGUE_ENTRY, offset=1),
        catalogue[0],
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's location using only file metadata. `start` is the document's global token offset.

    Only one token count per file is collected to the driver.
    """
    if not storage.exists(spark, f"{folder}/_SUCCESS"):
        raise MissingInputError(f"{folder} holds no complete set of token files")

    @F.arrow_udf("long")
    def count_tokens(paths: pa.Array) -> pa.Array:
        tables = map(_read_tables, paths.to_pylist())
        return pa.array(
            [
                table["plain"].sum(dtype="int64") // id_width
                for table, _, id_width in tables
            ],
            pa.int64(),
        )

    def list_documents(batches):
        for file in (file for batch in batches for file in batch.to_pylist()):
            seek_table, catalogue, id_width = _read_tables(file["path"])
            index = {
                "doc_id": pa.array(
                    catalogue["doc_id"].copy(), mask=catalogue["is_null"].copy()
                ),
                "start": file["start"]
                + lengths_to_offsets(seek_table["plain"])[:-1] // id_width,
                "path": pa.repeat(file["path"], len(seek_table)),
                "offset": lengths_to_offsets(seek_table["stored"])[:-1],
                **{
                    name: seek_table[name].astype("int64") for name in _SEEK_ENTRY.names
                },
                "width": np.full(len(seek_table), id_width),
            }
            yield from pa.table(index).to_batches(10_000)

    counts = sorted(
        repartition_evenly(list_files(spark, folder, _SUFFIX), "path")
        .select("path", count_tokens("path"))
        .collect()
    )
    starts = list(accumulate((n_tokens for _, n_tokens in counts), initial=0))[:-1]
    files = pa.table(
        {
            "path": pa.array([path for path, _ in counts], pa.string()),
            "start": pa.array(starts, pa.int64()),
        }
    )
    return repartition_evenly(spark.createDataFrame(files), "path").mapInArrow(
        list_documents, _INDEX_SCHEMA
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and packed `ids` for all documents, or those whose `doc_id` is in `doc_ids`.

    Only the selected documents' frames are read and decompressed. A checksum mismatch fails the job.
    """
    index = materialize(read_index(spark, folder))
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")

    def read_frames(batches):
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            row_offset = 0
            for (path, _), entries in groupby(
                batch.to_pylist(), lambda entry: (entry["path"], entry["stretch"])
            ):
                with open_file(path) as file:
                    ids = pa.array(
                        [_read_frame(file, decompressor, entry) for entry in entries],
                        pa.binary(),
                    )
                yield batch.select(["doc_id", "start"]).slice(
                    row_offset, len(ids)
                ).append_column("ids", ids)
                row_offset += len(ids)

    chunked_index = index.withColumn(
        "stretch", F.floor(F.col("start") / (SLICE_BYTES // ID_TYPE.itemsize))
    )
    ordered = repartition_evenly(chunked_index, "stretch").sortWithinPartitions("start")
    frames = ordered.mapInArrow(read_frames, "doc_id long, start long, ids binary")
    return frames.select(
        "doc_id", "start", token_count(F.col("ids")).alias("n_tokens"), "ids"
    )


def _read_frame(
    file: pa.NativeFile, decompressor: zstandard.ZstdDecompressor, entry: dict
) -> bytes:
    try:
        uncompressed = decompressor.decompress(
            file.read_at(entry["stored"], entry["offset"])
        )
    except zstandard.ZstdError:
        uncompressed = None
    if uncompressed is None or (len(uncompressed), _checksum(uncompressed)) != (
        entry["plain"],
        entry["checksum"],
    ):
        raise OSError(
            f"the frame of document {entry['doc_id']} in {entry['path']} is damaged"
        )
    return np.frombuffer(uncompressed, f"<u{entry['width']}").astype(ID_TYPE).tobytes()
