"""Byte-pair encoding and decoding of whole documents, producing the same token ids as the `tokenizers` library.

Long texts are split recursively at their midpoint, regardless of token boundaries. The pieces are
encoded in parallel on the cluster, then merged pairwise up the same tree. Token ids are packed into
one binary value per document, four little-endian bytes each.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pollcrew.errors import ConfigurationError
from pollcrew.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    slice_batches,
)
from pollcrew.llm.frames import select_id_and_text, limit_arrow_batch_size
from pollcrew.relational.lookup import repartition_evenly

ID_TYPE = np.dtype("<u4")
# Maximum text length, in characters, that is encoded without splitting.
PIECE_CHARS = 32_768

# Consecutive matching tokens needed to align two encodings; spans more than any special token or lookahead.
_MIN_MATCHING_TOKENS = 32
_INITIAL_WINDOW_RADIUS = 256

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 2048
# The published pre-tokenizer regex that matches words and drops the whitespace between them.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return str(Path(directory, name))


class Codec:
    """Tokenizer wrapper for Arrow arrays that does not add special tokens, truncate or pad.

    If tokens cannot span word boundaries, each distinct word is encoded only once.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _respects_word_boundaries(config)
        self._token_bytes = _token_bytes(config) if self._by_word else None
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.binary())

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return len(self._tokens) - 1

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, treating null as empty."""
        data, offsets = to_byte_buffer(texts)
        boundaries = np.zeros(len(data) + 1, dtype=bool)
        boundaries[offsets] = True
        if self._by_word:
            boundaries[_word_ends(data)] = True
        boundaries = np.flatnonzero(boundaries)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids, word_offsets = to_byte_buffer(
            self._encode_distinct(words.dictionary).take(words.indices)
        )
        return from_byte_buffer(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def encode_one(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID_TYPE
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed ids to text, including special tokens. Unknown ids are skipped and null decodes as empty."""
        data, offsets = to_byte_buffer(packed_ids)
        ids = pa.ListArray.from_arrays(
            (offsets // ID_TYPE.itemsize).astype("int32"), data.view(ID_TYPE)
        )
        if (
            self._tokenizer.decoder is None
            and data.view(ID_TYPE).max(initial=0) <= self.largest_id
        ):
            if not (tokens := self._tokens.take(ids.values)).null_count:
                return pc.binary_join(
                    pa.ListArray.from_arrays(ids.offsets, tokens), " "
                )
        return pa.array(
            (
                self._tokenizer.decode(row.as_py(), skip_special_tokens=False)
                for row in ids
            ),
            pa.string(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct word, using an LRU cache."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), dtype=bool)
        is_new[hit_indices] = False
        new = words.filter(is_new)
        encode = (
            self._encode_apart if self._token_bytes is None else self._encode_together
        )
        encoded = [self._word_ids.filter(match_indices.is_valid())]
        encoded += (
            encode(new[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new), _WORDS_PER_CALL)
        )
        order = np.empty(len(words), dtype="int64")
        order[np.concatenate([hit_indices, np.flatnonzero(is_new)])] = np.arange(
            len(words)
        )
        ids = pa.concat_arrays(encoded).take(order)

        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        self._words, self._word_ids = (
            pa.concat_arrays(
                [recent.filter(is_cacheable), cached.filter(match_indices.is_null())]
            )[:_MAX_CACHED_WORDS]
            for recent, cached in ((words, self._words), (ids, self._word_ids))
        )
        return ids

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated text, which is twice as fast, then split the ids per word by byte offset."""
        data, offsets = to_byte_buffer(words)
        texts = from_byte_buffer(
            data, np.setdiff1d(offsets, _word_ends(data), assume_unique=True)
        ).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return from_byte_buffer(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, dtype="int64"), minlength=len(words)
        )
        return from_byte_buffer(
            np.array(encoding.ids, dtype=ID_TYPE), lengths_to_offsets(counts)
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of periods and commas after a-z, and of spaces and newlines after non-whitespace."""
    current, previous = data[3:], data[2:-1]
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    follows_non_space = (
        (previous > ord(" ")) & (data[1:-2] != 0xC2) & (data[:-3] - np.uint8(0xE1) > 2)
    )
    space_mask = ((current == ord(" ")) | (current == ord("\n"))) & follows_non_space
    punctuation_mask = ((current == ord(".")) | (current == ord(","))) & (
        previous - np.uint8(ord("a")) < 26
    )
    return np.flatnonzero(space_mask | punctuation_mask) + 3


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether every tokenizer step is known not to cross the boundaries found by `_word_ends`."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(sequence_key, [step]) if step else []

    def is_word_splitter(step: dict) -> bool:
        word_split = {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        return step == word_split or (
            step["type"] == "ByteLevel"
            and step.get("use_regex", True)
            and not step["add_prefix_space"]
        )

    def is_local_normalizer(step: dict) -> bool:
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return step == collapse_whitespace or step["type"] in (
            "NFC",
            "NFD",
            "Lowercase",
        )

    def is_boundary_safe(token: dict) -> bool:
        return not token["rstrip"] and not re.search(r"[\s.,]", token["content"])

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and is_word_splitter(pre_tokenizers[0])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(map(is_local_normalizer, get_steps("normalizer", "normalizers")))
        and all(map(is_boundary_safe, definition.get("added_tokens", [])))
    )


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer may not preserve every input byte."""
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    marks_words = (
        model["type"] != "BPE"
        or model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
    )
    changes_text = definition.get("normalizer") or any(
        token["lstrip"] for token in added_tokens
    )
    if (
        marks_words
        or changes_text
        or definition["pre_tokenizer"]["type"] != "ByteLevel"
    ):
        return None
    if not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Callable[[], Codec]:
    """Broadcast the tokenizer file and return a getter that lazily builds one `Codec` per worker."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_codec() -> Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec


def split_text(text: str, max_chars: int) -> list[str]:
    """Recursively split the text in half until no piece is longer than `max_chars`."""
    mid = len(text) // 2
    return (
        [text]
        if len(text) <= max_chars
        else split_text(text[:mid], max_chars) + split_text(text[mid:], max_chars)
    )


def concatenate(
    codec: Codec, pieces: Sequence[tuple[str, np.ndarray]]
) -> tuple[str, np.ndarray]:
    """Merge consecutive, independently encoded pieces and return the combined text and token ids.

    A window around each boundary is encoded as a whole, and each side of it separately. If a side's
    tokens match the window's from the outer end and the piece's from the inner end, and the two
    matches overlap, then the piece and window are aligned there and can be spliced. The window
    doubles until both sides align; in the worst case it covers the whole text.
    """
    if len(pieces) == 1:
        return pieces[0]
    mid = len(pieces) // 2
    (left, left_ids), (right, right_ids) = concatenate(
        codec, pieces[:mid]
    ), concatenate(codec, pieces[mid:])
    radius = _INITIAL_WINDOW_RADIUS
    while True:
        before, after = left[-radius:], right[:radius]
        window = codec.encode_one(before + after)
        head = (
            _splice(window, codec.encode_one(before), left_ids)
            if radius < len(left)
            else (0, 0)
        )
        tail = (
            _splice(window[::-1], codec.encode_one(after)[::-1], right_ids[::-1])
            if radius < len(right)
            else (0, 0)
        )
        if head and tail and head[1] + tail[1] <= len(window):
            parts = (
                left_ids[: head[0]],
                window[head[1] : len(window) - tail[1]],
                right_ids[len(right_ids) - tail[0] :],
            )
            return left + right, np.concatenate(parts)
        radius *= 2


def _splice(
    window: np.ndarray, side: np.ndarray, piece: np.ndarray
) -> tuple[int, int] | None:
    """Return (piece tokens to keep, window tokens to skip) from the outer end, or None if the overlap is too short."""
    prefix_length = _common_prefix_length(side, window)
    if (
        prefix_length + _common_prefix_length(side[::-1], piece[::-1])
        < len(side) + _MIN_MATCHING_TOKENS
    ):
        return None
    skip_count = prefix_length - _MIN_MATCHING_TOKENS // 2
    return len(piece) - len(side) + skip_count, skip_count


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    piece_chars: int = PIECE_CHARS,
    with_decoded: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document into a row of `doc_id`, `n_tokens`, packed `ids` and, optionally, `decoded` text.

    Null text is treated as empty and yields no tokens. Duplicate rows and null document ids are
    preserved, and empty input gives empty output. Other columns are dropped, except for the integer
    passthrough columns in `carried`. Row order is not preserved for long texts. `piece_chars` affects
    only how the work is distributed, never the token ids.
    """
    if piece_chars < 1:
        raise ConfigurationError("a piece has at least one character")
    limit_arrow_batch_size(docs.sparkSession)
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)
    keys = ["doc_id", *carried]
    key_fields = ", ".join(f"{name} long" for name in keys)
    schema = f"{key_fields}, ids binary" + ", decoded string" * with_decoded

    def build_batch(batch: pa.RecordBatch, ids: pa.Array) -> pa.RecordBatch:
        encoded = batch.select(keys).append_column("ids", ids)
        return (
            encoded.append_column("decoded", get_codec().decode(ids))
            if with_decoded
            else encoded
        )

    def encode_short_docs(batches):
        for batch in slice_batches(batches):
            yield build_batch(batch, get_codec().encode(batch["text"]))

    def split_long_docs(batches):
        for batch in slice_batches(batches):
            pieces = pa.array(
                [split_text(text, piece_chars) for text in batch["text"].to_pylist()]
            )
            yield batch.drop_columns("text").append_column("pieces", pieces)

    def encode_pieces(batches):
        for batch in slice_batches(batches):
            yield batch.append_column("ids", get_codec().encode(batch["text"]))

    def merge_pieces(batches):
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            pieces = [
                (piece["text"], np.frombuffer(piece["ids"], ID_TYPE))
                for piece in row["pieces"][0].as_py()
            ]
            merged = build_batch(
                row, pa.array([concatenate(get_codec(), pieces)[1].tobytes()])
            )
            for _ in range(row["copies"][0].as_py()):
                yield merged

    docs = select_id_and_text(docs, *carried)
    is_long = F.length("text") > piece_chars
    pieces_df = (
        docs.filter(is_long)
        .select(*keys, F.md5("text").alias("version"), "text")
        .mapInArrow(
            split_long_docs, f"{key_fields}, version string, pieces array<string>"
        )
        .select(*keys, "version", F.posexplode("pieces").alias("place", "text"))
        .groupBy(*keys, "version", "place", "text")
        .agg(F.count("*").alias("copies"))
    )
    merged_df = (
        repartition_evenly(pieces_df, *keys, "version", "place")
        .mapInArrow(
            encode_pieces,
            f"{key_fields}, version string, place int, text string, copies long, ids binary",
        )
        .groupBy(*keys, "version", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "ids"))).alias(
                "pieces"
            )
        )
        .mapInArrow(merge_pieces, schema)
    )
    encoded_df = (
        docs.filter(~is_long).mapInArrow(encode_short_docs, schema).union(merged_df)
    )
    return encoded_df.select(
        *keys,
        token_count(F.col("ids")).alias("n_tokens"),
        *encoded_df.columns[len(keys) :],
    )


def token_count(ids: Column) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.length(ids) / ID_TYPE.itemsize).cast("long")


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's packed `ids`, returning `doc_id` and `text`. Null `ids` decode to an empty string."""
    get_codec = broadcast_codec(encoded_df.sparkSession, tokenizer_path)

    def decode(batches):
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    return encoded_df.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
        decode, "doc_id long, text string"
    )
