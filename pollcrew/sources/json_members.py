"""Stream the members of a single JSON object without loading the whole file into memory."""

import io
import json
import re
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

from pollcrew.sources.files import UnreadableFileError

CHUNK_CHARS = 1 << 20

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
# A literal, number or escape truncated at a chunk boundary fails to parse within this many characters of it.
_TRUNCATION_MARGIN_CHARS = 16


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


class _ChunkedReader:
    """A text reader that buffers only as much of a file as the next parsing step needs."""

    def __init__(self, file: BinaryIO, chunk_chars: int):
        self._file = io.TextIOWrapper(file, "utf-8", newline="")
        self._chunk_chars = chunk_chars
        self._text, self._at = "", 0

    def next_character(self) -> str:
        """Skip whitespace and peek at the next character. Return an empty string at EOF."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def take(self, parse_fn: Callable[..., tuple[Any, int]], *args):
        """Consume and return the value parsed by `parse_fn(text, start, *args)`, retrying with more text if truncated."""
        while True:
            try:
                result, self._at = parse_fn(self._text, self._at, *args)
                return result
            except json.JSONDecodeError as error:
                may_be_truncated = (
                    error.msg.startswith("Unterminated string")
                    or error.pos >= len(self._text) - _TRUNCATION_MARGIN_CHARS
                )
                if not (may_be_truncated and self._read_more()):
                    raise

    def _read_more(self) -> bool:
        """Read enough to at least double the unread buffer, so that a long member is not decoded many times."""
        chunk = self._file.read(max(self._chunk_chars, len(self._text) - self._at))
        self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)


def _parse_delimiter(text: str, at: int, allowed: str) -> tuple[str, int]:
    at = _WHITESPACE_PATTERN.match(text, at).end()
    if not text.startswith(tuple(allowed), at):
        raise json.JSONDecodeError(f"Expecting one of {allowed}", text, at)
    return text[at], at + 1


def _parse_member(
    text: str, at: int, decoder: json.JSONDecoder
) -> tuple[tuple[str, Any, str], int]:
    """Parse a key, its value and the trailing comma or brace, which confirms that a number was not truncated."""
    key, at = decoder.raw_decode(text, _parse_delimiter(text, at, '"')[1] - 1)
    value, at = decoder.raw_decode(
        text, _WHITESPACE_PATTERN.match(text, _parse_delimiter(text, at, ":")[1]).end()
    )
    delimiter, at = _parse_delimiter(text, at, ",}")
    return (key, value, delimiter), at


def iter_object_members(
    file: BinaryIO, chunk_chars: int = CHUNK_CHARS
) -> Iterator[tuple[str, Any]]:
    """Yield key-value pairs in file order, including duplicate keys.

    Input that is not exactly one valid UTF-8 JSON object raises `UnreadableFileError` when parsing reaches the error.
    """
    reader = _ChunkedReader(file, chunk_chars)
    decoder = json.JSONDecoder(parse_constant=_reject_constant, parse_int=float)
    try:
        if reader.next_character() != "{":
            raise UnreadableFileError("it is not a JSON object")
        delimiter = reader.take(_parse_delimiter, "{")
        if reader.next_character() == "}":
            delimiter = reader.take(_parse_delimiter, "}")
        while delimiter != "}":
            key, value, delimiter = reader.take(_parse_member, decoder)
            yield key, value
        if reader.next_character():
            raise ValueError("text follows the object")
    except UnreadableFileError:
        raise
    except (ValueError, RecursionError) as error:
        raise UnreadableFileError("it is not valid JSON") from error
