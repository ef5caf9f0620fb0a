"""Serialize and parse WARC records (ISO 28500) and their Zstandard container.

An archive may begin with a skippable frame that holds a compression dictionary, which may itself be compressed. Each
record is one Zstandard frame, so it can be decoded independently and a corrupt record does not affect the others.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# RFC 8878 magic numbers: a standard frame, the 16 skippable frame types, and the type WARC uses for dictionaries.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# Supported WARC versions, and the header fields that the standard requires in every record.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

BLANK_LINE = b"\r\n\r\n"
DICTIONARY_BYTES = 32 * 1024
# A frame that decompresses to more than this is reported as an error, since it would not fit in a Spark row.
MAX_RECORD_BYTES = 1024**3
# Number of bytes fetched per range read of an archive.
RANGE_BYTES = 8 * 1024 * 1024

_SKIPPABLE_HEADER_FORMAT = "<II"
_RLE_BLOCK_TYPE = 1
_SEARCH_BYTES = 16 * 1024


class InvalidRecordError(ValueError):
    """Raised when a frame or record is malformed."""


class ArchiveEntry(NamedTuple):
    """A frame's offset and size, with either its parsed record (field names lowercased) or an error message."""

    offset: int
    frame_bytes: int
    fields: dict[str, str]
    block: bytes
    error: str | None = None


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC fields, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A record with those of the fields that are not ``None``, and its ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_fields(lines: Sequence[str]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name. Leading whitespace marks a continuation line."""
    fields, name = {}, None
    for line in lines:
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise InvalidRecordError("a header line has no colon")
        name = name.lower()
        fields[name] = value.strip(" \t")
    return fields


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its header fields and content block."""
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    if version not in VERSIONS:
        raise InvalidRecordError("the record does not start with a known WARC version")
    fields = parse_fields(lines)
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise InvalidRecordError(f"the record lacks {', '.join(missing)}")
    if not body.endswith(BLANK_LINE) or parse_int64(fields["content-length"]) != len(
        body
    ) - len(BLANK_LINE):
        raise InvalidRecordError("the block is not as long as its Content-Length says")
    return fields, body[: -len(BLANK_LINE)]


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning ``None`` if it is invalid or out of range."""
    try:
        number = int(value)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    """Wrap ``content`` in a skippable frame, which Zstandard decoders ignore."""
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def build_archive_compressor(
    samples: Sequence[bytes],
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return an archive's dictionary frame and record compressor. With too few samples, no dictionary is used."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=1024, d=8
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    dictionary_frame = build_skippable_frame(DICTIONARY_MAGIC, compressed)
    return dictionary_frame, zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    )


def iter_archive_entries(source: bytes | BinaryIO) -> Iterator[ArchiveEntry]:
    """Yield an archive's records one frame at a time, resuming at the next frame after undecodable bytes.

    For a seekable file, only a buffer of ``RANGE_BYTES`` and the current frame are held in memory.
    """
    archive = _RangeReader(io.BytesIO(source) if isinstance(source, bytes) else source)
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            end, magic = _find_frame_end(archive, offset), archive[offset : offset + 4]
            if magic == FRAME_MAGIC:
                yield _parse_entry(
                    offset, end, _decompress(decompressor, archive[offset:end])
                )
            elif int.from_bytes(magic, "little") == DICTIONARY_MAGIC:
                decompressor = _build_decompressor(
                    archive[offset + struct.calcsize(_SKIPPABLE_HEADER_FORMAT) : end]
                )
        except (InvalidRecordError, zstandard.ZstdError) as exc:
            end = archive.next_magic(offset + 1)
            yield ArchiveEntry(offset, end - offset, {}, b"", str(exc))
        offset = end


class _RangeReader:
    """A seekable file wrapper that supports bytes-style slicing and buffers one range at a time."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._start = 0
        self._held = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            self._start = self._file.seek(start)
            self._held = self._file.read(
                min(max(stop - start, RANGE_BYTES), self._size - start)
            )
        return self._held[start - self._start : stop - self._start]

    def next_magic(self, offset: int) -> int:
        """Return the offset of the first frame magic number at or after ``offset``, or the file size if none."""
        for start in range(offset, self._size, _SEARCH_BYTES):
            if (
                index := self[
                    start : start + _SEARCH_BYTES + len(FRAME_MAGIC) - 1
                ].find(FRAME_MAGIC)
            ) >= 0:
                return start + index
        return self._size


def _parse_entry(offset: int, end: int, record: bytes) -> ArchiveEntry:
    try:
        return ArchiveEntry(offset, end - offset, *parse_record(record))
    except InvalidRecordError as exc:
        return ArchiveEntry(offset, end - offset, {}, b"", str(exc))


def _find_frame_end(archive: _RangeReader, offset: int) -> int:
    """Compute the frame's end offset from the sizes in its block headers."""
    if int.from_bytes(archive[offset : offset + 4], "little") in SKIPPABLE_MAGICS:
        end = offset + 8 + int.from_bytes(archive[offset + 4 : offset + 8], "little")
    elif archive[offset : offset + 4] == FRAME_MAGIC:
        frame_header = archive[offset : offset + 18]
        end = offset + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise InvalidRecordError("no frame starts here")
    if end > len(archive):
        raise InvalidRecordError("the frame is cut off")
    return end


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > MAX_RECORD_BYTES:
            raise InvalidRecordError(
                f"the frame expands to more than {MAX_RECORD_BYTES} bytes"
            )
    return bytes(content)


def _build_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC):
        content = _decompress(zstandard.ZstdDecompressor(), content)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
