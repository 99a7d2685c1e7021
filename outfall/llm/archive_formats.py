"""Web archive record formats: a reader for ARC versions 1 and 2, and a reader and writer for WARC 1.1."""

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

# ARC record header patterns by version. Old crawlers left spaces in URLs and content types, so anchor on the date.
_COMMON_FIELDS = rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>.*)"
_ARC_HEADERS = {
    b"1": re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,15})\r?\n"),
    b"2": re.compile(
        _COMMON_FIELDS + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,15})\r?\n"
    ),
}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_PRINTABLE = bytes(range(0x21, 0x7F))
_READ_BYTES = 1 << 20
_LINE_BYTES = 1 << 16

# The WARC 1.1 revisit profile for records with identical payloads.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def digest(data: bytes) -> str:
    """Return the SHA-256 digest in WARC's ``algorithm:value`` format."""
    return "sha256:" + hashlib.sha256(data).hexdigest()


def split_response(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header and payload. The header is empty if the block is not an HTTP response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = match.end() if (match := _BLANK_LINE.search(block)) else len(block)
    return block[:header_end], block[header_end:]


@dataclass
class Capture:
    """A single ARC record. ``skipped`` is the number of unparseable bytes that follow it."""

    archive: str
    offset: int
    url: str
    ip: str
    captured_at: datetime | None
    content_type: str
    http_header: bytes
    payload: bytes
    truncated: bool
    skipped: int = 0

    @property
    def record_type(self) -> str:
        """The type of the equivalent WARC record."""
        return (
            "warcinfo"
            if self.url.startswith("filedesc:")
            else "response" if self.http_header else "resource"
        )

    @cached_property
    def payload_digest(self) -> str:
        """The digest of the payload, excluding the HTTP header."""
        return digest(self.payload)

    @property
    def record_id(self) -> str:
        """A deterministic record ID that is stable across conversions."""
        record_key = f"{self.archive} {self.offset} {self.url} {self.payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"

    @property
    def date(self) -> str:
        """The capture time in WARC date format. Invalid timestamps fall back to the Unix epoch."""
        return (
            (self.captured_at or datetime.fromtimestamp(0, UTC))
            .isoformat()
            .replace("+00:00", "Z")
        )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the file size."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_capture_time(digits: bytes) -> datetime | None:
    with suppress(ValueError):
        return datetime.fromisoformat(
            f"{digits[:8].decode()}T{digits[8:14].decode():0<6}Z"
        )
    return None


def arc_records(stream: BinaryIO, archive: str) -> Iterator[Capture]:
    """Yield the records of an ARC file. Records are delimited by their declared length, regardless of content.

    Each version block sets the format of the headers after it, so files of different versions may be concatenated.
    Invalid header lines are skipped and counted. Raises ValueError if the file does not start with a version block.
    """
    version_pattern, offset, capture = None, 0, None
    while line := stream.readline(_LINE_BYTES):
        start = offset
        offset = offset + len(line)
        is_version_block = line.startswith(b"filedesc:")
        if line.isspace():
            continue
        # Headers of both versions end with the length, so the version 1 pattern is enough to read a version block.
        pattern = _ARC_HEADERS[b"1"] if is_version_block else version_pattern
        if not (header := pattern and pattern.fullmatch(line)):
            if not capture:
                raise ValueError(f"{archive} is not an ARC file.")
            capture.skipped += len(line)
            continue
        if capture:
            yield capture
        block = _read_block(stream, int(header["length"]))
        offset += len(block)
        if is_version_block and not (
            version_pattern := _ARC_HEADERS.get(block.partition(b" ")[0])
        ):
            raise ValueError(f"{archive} has an unknown ARC version at byte {start}.")
        url = quote(header["url"], _PRINTABLE)
        ip = quote(header["ip"], _PRINTABLE)
        content_type = (
            "text/plain"
            if is_version_block
            else quote(header["type"], _PRINTABLE + b" ")
        )
        metadata = (
            archive,
            start,
            url,
            ip,
            _parse_capture_time(header["date"]),
            content_type,
        )
        capture = Capture(
            *metadata,
            *split_response(block),
            truncated=len(block) < int(header["length"]),
        )
    if capture:
        yield capture


def build_warc_record(
    capture: Capture, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialize a capture as a WARC record, or as a revisit given an ``original`` (``record_id``, ``url``, ``date``)."""
    block = capture.http_header if original else capture.http_header + capture.payload
    fields = {
        "WARC-Type": "revisit" if original else capture.record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
    }
    if capture.record_type != "warcinfo":
        fields |= {
            "WARC-Target-URI": capture.url,
            "WARC-Payload-Digest": capture.payload_digest,
        }
        if capture.ip not in ("-", "0", "0.0.0.0"):
            fields["WARC-IP-Address"] = capture.ip
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
        }
        fields |= {
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    if capture.truncated:
        fields["WARC-Truncated"] = "unspecified"
    fields["Content-Type"] = (
        "application/http;msgtype=response"
        if capture.http_header
        else capture.content_type
    )
    fields |= {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def warc_records(
    stream: BinaryIO, archive: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields (keyed by lowercase name) and block. Raises ValueError if malformed."""
    while line := stream.readline(_LINE_BYTES):
        if line.isspace():
            continue
        fields = {}
        name = ""
        is_record = line.startswith(b"WARC/")
        while is_record and (
            field := stream.readline().decode(errors="replace").rstrip("\r\n")
        ):
            if field[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {field.strip()}"
            else:
                name, _, value = field.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(
            block := _read_block(stream, int(length))
        ) < int(length):
            raise ValueError(
                f"{archive} has a broken WARC record: {fields.get('warc-record-id', line[:40])}"
            )
        yield fields, block
