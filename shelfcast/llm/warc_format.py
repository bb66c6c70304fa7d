"""Serialize and parse Zstandard WARC files: a dictionary frame followed by one frame per record.

See ISO 28500:2017 for the record format and the IIPC's "Zstandard Compression for WARC Files 1.0".
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

import zstandard

SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_MAGICS[0], 0)
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 4 << 20
SAMPLE_BYTES = 128 << 10
MIN_SAMPLES = 16
MAX_RECORD_BYTES = 1 << 30
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when a frame or record is malformed."""


class WarcRecord(NamedTuple):
    """A parsed record with lowercase header names, or a parse ``error``, at a byte ``offset``."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of ``content`` in WARC digest header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = b"".join(
        ["\r\n".join([VERSIONS[-1], *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )
    if len(record) > MAX_RECORD_BYTES:
        raise WarcError(
            f"a record of over {MAX_RECORD_BYTES} bytes could not be read back"
        )
    return record


def serialize_archive(records: Sequence[bytes]) -> bytes:
    """Compress one or more records into an archive, prefixed with a dictionary trained on them."""
    stride = sum(map(len, records)) // TRAINING_BYTES + 1
    samples = [record[:SAMPLE_BYTES] for record in records[::stride]]
    samples *= -(-MIN_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    dict_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dict_frame, *map(compressor.compress, records)])


def _read_uint_le(archive: bytes, offset: int, size: int) -> int:
    if offset + size > len(archive):
        raise WarcError("the file ends inside a frame")
    return int.from_bytes(archive[offset : offset + size], "little")


def _find_frame_end(archive: bytes, start: int) -> int:
    """Compute a frame's end offset from its block sizes, without decompressing it."""
    if _read_uint_le(archive, start, 4) in SKIPPABLE_MAGICS:
        end = start + 8 + _read_uint_le(archive, start + 4, 4)
    else:
        frame_header = archive[start : start + 18]
        checksum_size = 4 * zstandard.get_frame_parameters(frame_header).has_checksum
        end = start + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last:
            block_header = _read_uint_le(archive, end, 3)
            is_last = block_header & 1
            is_rle = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle else block_header >> 3)
        end += checksum_size
    if end > len(archive):
        raise WarcError("the file ends inside a frame")
    return end


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    chunks, size = [], 0
    for chunk in decompressor.read_to_iter(frame):
        chunks.append(chunk)
        size += len(chunk)
        if size > MAX_RECORD_BYTES:
            raise WarcError("the record is too large for a row")
    return b"".join(chunks)


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise WarcError(f"{name} does not match")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes | None]:
    """Validate a single record and return its headers and payload (None for a revisit)."""
    header_bytes, _, body = record.partition(BLANK_LINE)
    unfolded = header_bytes.decode().replace("\r\n ", " ").replace("\r\n\t", " ")
    version, *lines = unfolded.split("\r\n")
    if version not in VERSIONS:
        raise WarcError("the frame does not begin with a WARC version")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise WarcError("a header line has no colon")
        headers.setdefault(name.lower(), value.strip())
    for name in REQUIRED_HEADERS + REQUIRED_BY_TYPE.get(headers.get("warc-type"), ()):
        if not headers.get(name):
            raise WarcError(f"{name} is missing")
    datetime.fromisoformat(headers["warc-date"])

    block = body.removesuffix(BLANK_LINE)
    length = headers["content-length"]
    if len(block) == len(body) or not length.isdigit() or int(length) != len(block):
        raise WarcError("content-length does not match")
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] == "revisit":
        return headers, None
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def read_records(archive: bytes) -> Iterator[WarcRecord]:
    """Yield every record in an archive. After a corrupt frame, resume at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        record = None
        try:
            magic, end = _read_uint_le(archive, start, 4), _find_frame_end(
                archive, start
            )
            if start == 0 and magic == DICTIONARY_MAGIC:
                dict_data = archive[8:end]
                if dict_data.startswith(zstandard.FRAME_HEADER):
                    dict_data = _decompress_frame(decompressor, dict_data)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dict_data)
                )
            elif magic not in SKIPPABLE_MAGICS:
                record = _decompress_frame(decompressor, archive[start:end])
                yield WarcRecord(start, *parse_record(record))
        except (ValueError, zstandard.ZstdError) as error:
            yield WarcRecord(start, {}, error=str(error))
            if record is None:
                next_frame_start = archive.find(zstandard.FRAME_HEADER, start + 1)
                end = next_frame_start if next_frame_start >= 0 else len(archive)
        start = end
