"""Serialize and parse WARC 1.1 records in the IIPC Zstandard file format (.warc.zst).

Each record is a separate Zstandard frame, which allows random access by offset. Small frames
compress poorly on their own, so a dictionary is trained on the file's records and stored in a
skippable frame at the start of the file.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

DICTIONARY_BYTES = 64 << 10
# Approximate cap on dictionary training data per file, sampled from evenly spaced records.
TRAINING_BYTES = 2 << 20
_TRAINING_BYTES_PER_RECORD = 32 << 10
COMPRESSION_LEVEL = 3

# Magic numbers for the skippable dictionary frame and for a regular Zstandard frame.
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_ZSTANDARD_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DOUBLE_CRLF = b"\r\n\r\n"


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(("WARC/1.1", *header_lines, f"Content-Length: {len(block)}"))
    return b"".join((header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF))


def compress(records: Sequence[bytes]) -> tuple[bytes, list[bytes]]:
    """Compress records, returning the dictionary frame and one frame per record."""
    samples = [entry[:_TRAINING_BYTES_PER_RECORD] for entry in records]
    samples = samples[:: sum(map(len, samples)) // TRAINING_BYTES + 1]
    dictionary_size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 20))
    # Training needs a minimum number of samples, so repeat them for very small files.
    samples *= 16 // len(samples) + 1
    dictionary = zstandard.train_dictionary(
        dictionary_size, samples, k=256, d=8, level=COMPRESSION_LEVEL
    )
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data=dictionary, write_checksum=True
    )
    dictionary_frame = (
        _DICTIONARY_FRAME_MAGIC
        + struct.pack("<I", len(compressed_dict))
        + compressed_dict
    )
    return dictionary_frame, [compressor.compress(entry) for entry in records]


def parse(
    file: BinaryIO, offset: int | None = None
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) for each record, starting at the frame at `offset` if given.

    Field names are lowercased. A corrupt record raises ValueError or ZstdError.
    """
    dictionary = None
    if file.read(4) == _DICTIONARY_FRAME_MAGIC:
        content = file.read(struct.unpack("<I", file.read(4))[0])
        if content.startswith(_ZSTANDARD_FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    else:
        file.seek(0)
    if offset is not None:
        file.seek(offset)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError("a record does not start with the WARC version")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", "none")))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError("a record does not end where its length says")
        yield fields, block


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML payload."""
    lines = "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"
    return (
        "\r\n".join((*lines, f"Content-Length: {payload_bytes}")).encode()
        + _DOUBLE_CRLF
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_DOUBLE_CRLF)[2]
