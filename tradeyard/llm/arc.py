"""Reader for legacy ARC files (Burner and Kahle, 1996), versions 1 and 2."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

from tradeyard.llm.archive_files import CorruptArchiveError, read_block
from tradeyard.llm.warc import digest, split_http_message

# Header line patterns per version. Old crawlers left unescaped spaces in URLs and content types.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}|\d{8}) (?P<content_type>.*?) "
)
_V2_FIELDS_PATTERN = (
    rb"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ "
)
_HEADER_PATTERNS = {
    b"1": re.compile(_HEADER_PREFIX_PATTERN + rb"(?P<length>\d+)\r?\n"),
    b"2": re.compile(
        _HEADER_PREFIX_PATTERN + _V2_FIELDS_PATTERN + rb"(?P<length>\d+)\r?\n"
    ),
}
_NULL_VALUES = (None, b"", b"-", b"no-type")
_PRINTABLE = bytes(range(0x21, 0x7F))
_MAX_LINE_BYTES = 16 << 20


class ArcRecord:
    """An ARC record. ``offset`` is the byte offset of its header line in the decompressed file."""

    def __init__(self, offset: int, header: re.Match, block: bytes) -> None:
        fields = header.groupdict()
        self.offset = offset
        self.url = quote(fields["url"], safe=_PRINTABLE)
        self.ip = _parse_ip_address(fields["ip"])
        self.captured_at = _parse_timestamp(fields["date"])
        self.content_type, self.status, self.checksum, self.location = (
            None if value in _NULL_VALUES else quote(value, safe=b" " + _PRINTABLE)
            for value in map(
                fields.get, ("content_type", "status", "checksum", "location")
            )
        )
        is_http = block.startswith(b"HTTP/")
        self.http_headers, self.payload = (
            split_http_message(block) if is_http else (b"", block)
        )
        self.payload_digest = digest(self.payload)


def iter_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the ``filedesc`` record, followed by the capture records.

    Record boundaries come only from declared lengths, so content may safely resemble a header line.
    """
    line = stream.readline(_MAX_LINE_BYTES)
    if not line:
        return
    file_header = _HEADER_PATTERNS[b"1"].fullmatch(line)
    if not line.startswith(b"filedesc:") or not file_header:
        raise CorruptArchiveError("the file does not start with an ARC version block")
    block = read_block(stream, int(file_header["length"]))
    header_pattern = _HEADER_PATTERNS.get(block.partition(b" ")[0])
    if header_pattern is None:
        raise CorruptArchiveError("the ARC version is neither 1 nor 2")
    yield ArcRecord(0, header_pattern.fullmatch(line) or file_header, block)

    # Writers disagree on whether the blank line after the version block is part of its length.
    offset = len(line) + len(block)
    seen_separator = True
    while line := stream.readline(_MAX_LINE_BYTES):
        if line in (b"\n", b"\r\n"):
            offset, seen_separator = offset + len(line), True
            continue
        header = header_pattern.fullmatch(line) if seen_separator else None
        if not header:
            raise CorruptArchiveError(
                f"no header line at byte {offset}; is the length before it right?"
            )
        block = read_block(stream, int(header["length"]))
        yield ArcRecord(offset, header, block)
        offset = offset + len(line) + len(block)
        seen_separator = False


def _parse_timestamp(digits: bytes) -> datetime:
    text = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{text[:8]}T{text[8:]}").replace(tzinfo=UTC)
    except ValueError:
        raise CorruptArchiveError(f"{digits.decode()} is no date") from None


def _parse_ip_address(field: bytes) -> str | None:
    try:
        address = ipaddress.ip_address(field.decode("latin-1"))
    except ValueError:
        return None
    return None if address.is_unspecified else str(address)
