"""Locate the members of a ZIP archive by parsing its central directory with a few range reads."""

import io
import zlib
from collections.abc import Iterator
from struct import calcsize, iter_unpack, unpack
from typing import BinaryIO, NamedTuple

from pyarrow import NativeFile

STORED, DEFLATED = 0, 8


class Member(NamedTuple):
    """A ZIP member: ``stored_size`` bytes at offset ``start`` that decompress to ``size`` bytes."""

    name: str
    method: int
    start: int
    stored_size: int
    size: int


class _ZipStruct(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + calcsize(self.layout)

    def fields(self, data: bytes) -> tuple[int, ...]:
        if len(data) < self.size or not data.startswith(self.signature):
            raise ValueError("the ZIP directory is damaged")
        return unpack(self.layout, data[len(self.signature) : self.size])


# ZIP record layouts. Unused fields are skipped.
_EOCD = _ZipStruct(b"PK\x05\x06", "<6xHIIH")
_ZIP64_EOCD_LOCATOR = _ZipStruct(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _ZipStruct(b"PK\x06\x06", "<28xQQQ")
_CENTRAL_DIRECTORY_ENTRY = _ZipStruct(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<22xHH")
_EXTRA_FIELD = _ZipStruct(b"", "<HH")

_ZIP64_FIELD, _IN_ZIP64_FIELD = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF


def iter_members(file: NativeFile) -> Iterator[Member]:
    """Yield the members of a ZIP or ZIP64 archive. Raise ``ValueError`` if corrupt or encrypted."""
    entry_count, length, offset = _locate_central_directory(file)
    directory = io.BufferedReader(_RangeStream(file, offset, length))
    for _ in range(entry_count):
        entry = _CENTRAL_DIRECTORY_ENTRY.fields(
            directory.read(_CENTRAL_DIRECTORY_ENTRY.size)
        )
        flags, method, stored_size, size, *lengths, header_offset = entry
        raw_name, extra, _ = map(directory.read, lengths)
        name = raw_name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        size, stored_size, header_offset = _resolve_zip64_values(
            extra, size, stored_size, header_offset
        )
        # The local header has its own name and extra fields, which may differ in length.
        local_lengths = _LOCAL_HEADER.fields(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + sum(local_lengths),
            stored_size,
            size,
        )


def open_member(file: NativeFile, member: Member) -> BinaryIO:
    """Open a stored or deflated member as a stream that is read on demand."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    raw = _RangeStream(file, member.start, member.stored_size)
    return io.BufferedReader(
        raw if member.method == STORED else _InflateStream(raw), 2**20
    )


def _locate_central_directory(file: NativeFile) -> tuple[int, ...]:
    """Return the entry count, length and offset of the central directory."""
    length = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(length, file.size() - length)
    # The signature can also appear in a comment. The real EOCD's comment ends exactly at EOF.
    pos = tail.rfind(
        _EOCD.signature, 0, max(0, length - _EOCD.size + len(_EOCD.signature))
    )
    while pos >= 0 and pos + _EOCD.size + _EOCD.fields(tail[pos:])[-1] != length:
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise ValueError("the file has no central directory")
    locator = tail[:pos][-_ZIP64_EOCD_LOCATOR.size :]
    if locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
        return _ZIP64_EOCD.fields(
            file.read_at(_ZIP64_EOCD.size, *_ZIP64_EOCD_LOCATOR.fields(locator))
        )
    return _EOCD.fields(tail[pos:])[:-1]


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= _EXTRA_FIELD.size:
        header_id, length = _EXTRA_FIELD.fields(extra)
        field, extra = (
            extra[_EXTRA_FIELD.size :][:length],
            extra[_EXTRA_FIELD.size + length :],
        )
        if header_id == _ZIP64_FIELD:
            zip64_values = (
                value for (value,) in iter_unpack("<Q", field[: len(field) // 8 * 8])
            )
            return [
                next(zip64_values, value) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
    return list(values)


class _RangeStream(io.RawIOBase):
    def __init__(self, file: NativeFile, start: int, length: int):
        self._file = file
        self._next = start
        self._end = start + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._file.read_at(min(len(buffer), self._end - self._next), self._next)
        buffer[: len(data)] = data
        self._next += len(data)
        return len(data)


class _InflateStream(io.RawIOBase):
    def __init__(self, deflated: _RangeStream):
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._deflated.read(
                len(buffer)
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise ValueError("a deflated member is cut off")
        buffer[: len(data)] = data
        return len(data)
