"""Read streams from a compound file, the container format of legacy Office documents, as specified in [MS-CFB]."""

import io
import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

# From the specification: the file signature, allocation table markers and fixed sizes.
SIGNATURE = b"\xd0\xcf\x11\xe0"
_END_OF_CHAIN, _UNUSED = 0xFFFFFFFE, 0xFFFFFFFF
_HEADER_FORMAT = "<30xH12xII4xII4xII109I"
_DIRECTORY_ENTRY_FORMAT = "<64sH2xIII36xII4x"
_SECTOR_SHIFTS = (9, 12)
_MINI_SECTOR_BYTES = 64


class _DirectoryEntry(NamedTuple):
    name: bytes
    name_bytes: int
    left: int
    right: int
    child: int
    first_sector: int
    size: int


class CompoundFile:
    """A compound file reader. Corrupt or truncated input raises ValueError, LookupError or struct.error."""

    def __init__(self, file: BinaryIO):
        self._file = file
        length = self._length = file.seek(0, io.SEEK_END)
        file.seek(0)
        (
            sector_shift,
            num_fat_sectors,
            directory_sector,
            self._cutoff,
            self._mini_table,
            difat_sector,
            num_difat_sectors,
            *fat_sectors,
        ) = struct.unpack(_HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT)))
        if (
            sector_shift not in _SECTOR_SHIFTS
            or max(num_fat_sectors, num_difat_sectors) << sector_shift > length
        ):
            raise ValueError("the header is not that of a compound file")
        self._sector_bytes = 1 << sector_shift
        for _ in range(num_difat_sectors):
            *difat_entries, difat_sector = _unpack_uint32s(self._sector(difat_sector))
            fat_sectors += difat_entries
        self._table = _unpack_uint32s(
            b"".join(map(self._sector, fat_sectors[:num_fat_sectors]))
        )
        if any(
            fat_entry != _UNUSED
            for fat_entry in self._table[(length - 1) >> sector_shift :]
        ):
            raise ValueError("sectors in use lie beyond the end of the file")
        self._entries = [
            _DirectoryEntry(*entry)
            for entry in struct.iter_unpack(
                _DIRECTORY_ENTRY_FORMAT, self._whole(directory_sector)
            )
        ]

    def stream(self, name: str) -> bytes | None:
        """Return the content of the named top-level stream (case-insensitive), or None if it does not exist."""
        if (entry := self._top_level().get(name.upper())) is None:
            return None
        if entry.size >= self._cutoff:
            content = self._whole(entry.first_sector)
        else:
            mini_stream = self._whole(self._entries[0].first_sector)
            mini_fat = _unpack_uint32s(self._whole(self._mini_table))
            offsets = (
                sector * _MINI_SECTOR_BYTES
                for sector in _iter_sector_chain(mini_fat, entry.first_sector)
            )
            content = b"".join(
                mini_stream[offset : offset + _MINI_SECTOR_BYTES] for offset in offsets
            )
        if len(content) < entry.size:
            raise ValueError(f"the stream {name} is cut off")
        return content[: entry.size]

    def _top_level(self) -> dict[str, _DirectoryEntry]:
        """Collect the root's children by traversing their binary tree. Embedded documents are nested deeper."""
        visited, stack = {}, [self._entries[0].child]
        while stack:
            if (entry_id := stack.pop()) != _UNUSED and entry_id not in visited:
                visited[entry_id] = entry = self._entries[entry_id]
                stack += [entry.left, entry.right]
        return {
            entry.name[: entry.name_bytes - 2].decode("utf-16-le").upper(): entry
            for entry in visited.values()
        }

    def _sector(self, sector: int) -> bytes:
        if (offset := (sector + 1) * self._sector_bytes) >= self._length:
            raise ValueError("a sector lies beyond the end of the file")
        self._file.seek(offset)
        return self._file.read(self._sector_bytes)

    def _whole(self, first_sector: int) -> bytes:
        return b"".join(
            map(self._sector, _iter_sector_chain(self._table, first_sector))
        )


def _unpack_uint32s(data: bytes) -> Sequence[int]:
    return struct.unpack(f"<{len(data) // 4}I", data)


def _iter_sector_chain(allocation_table: Sequence[int], sector: int) -> Iterator[int]:
    for _ in range(len(allocation_table) + 1):
        if sector == _END_OF_CHAIN:
            return
        next_sector = allocation_table[sector]
        yield sector
        sector = next_sector
    raise ValueError("a chain of sectors runs in a circle")
