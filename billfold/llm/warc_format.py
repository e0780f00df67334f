"""Serialization and parsing of WARC 1.1 records and Zstandard archives (``.warc.zst``).

An archive starts with a skippable frame containing the compression dictionary. Each record follows
in its own frame, so it can be read from its offset without decompressing earlier records.
"""

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = b"\r\n"
_BLANK_LINE = _LINE_END * 2


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null header fields. Values must not contain line breaks."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return _LINE_END.join([b"WARC/1.1", *lines]) + _BLANK_LINE + block + _BLANK_LINE


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP 200 response header for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % payload_bytes
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the archive's leading dictionary frame, or empty bytes if there is no dictionary."""
    return (
        DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary
        if dictionary
        else b""
    )


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes each record as one frame with its size and checksum."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    dictionary = _read_dictionary(archive)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True)
    )
    while version := stream.readline():
        fields = read_fields(stream)
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError(
                "the archive holds something other than a whole WARC record"
            )
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a WARC record is cut short")
        yield fields, block


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``Name: value`` lines up to the next blank line into a dict keyed by lowercase name."""
    fields = {}
    while line := stream.readline().rstrip(_LINE_END):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    return fields


def _read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Consume and return the archive's dictionary, if present, decompressing it if needed."""
    if archive.read(4) != DICTIONARY_FRAME:
        archive.seek(0)
        return None
    (size,) = struct.unpack("<I", archive.read(4))
    content = archive.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)
