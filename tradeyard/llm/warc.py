"""Serialize WARC 1.1 records (ISO 28500) and read directories of WARC files."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tradeyard.llm.archive_files import (
    CorruptArchiveError,
    list_archives,
    opened,
    read_block,
    to_record_batches,
)
from tradeyard.schemas import as_struct

RECORD_SCHEMA = """
    path string, record_id string, record_type string, url string, captured_at timestamp,
    content_type string, refers_to string, payload_digest string, http_headers string,
    payload binary
"""
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_SHA1_DIGEST_PATTERN = re.compile(r"sha1:[A-Z2-7]{32}")
_MAX_LINE_BYTES = 16 << 20


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC's ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers (including the trailing blank line) and payload."""
    match = _END_OF_HEADERS.search(block)
    return (block[: match.end()], block[match.end() :]) if match else (block, b"")


def serialize_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block digest and content length."""
    headers = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])


def read_warc(spark: SparkSession, source: str) -> DataFrame:
    """Read the WARC files at or under ``source`` into one ``RECORD_SCHEMA`` row per record.

    Content lengths and SHA-1 digests are verified, and any mismatch fails the job. Missing fields
    are null. A revisit record has an empty payload and the payload digest of the record it refers to.
    """
    schema = to_arrow_schema(as_struct(RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with opened(path) as stream:
                    rows = (
                        _record_to_row(path, fields, block)
                        for fields, block in _iter_records(stream)
                    )
                    yield from to_record_batches(rows, schema)

    return list_archives(spark, source, "warc").mapInArrow(read_files, RECORD_SCHEMA)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with its WARC version")
        fields, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                raw_name, _, value = line.partition(":")
                fields[name := raw_name.lower()] = value.strip(" \t")
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record declares no length")
        block = read_block(stream, int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise CorruptArchiveError("a record does not end at its declared length")
        yield fields, block


def _record_to_row(path: str, fields: dict[str, str], block: bytes) -> dict[str, Any]:
    is_http = fields.get("content-type", "").startswith("application/http")
    headers, payload = split_http_message(block) if is_http else (b"", block)
    _verify_digest(fields, "warc-block-digest", block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    # WARC writers disagree on whether the digest of a chunked payload includes the chunk framing.
    is_chunked = b"chunked" in headers.lower()
    if not (is_partial or is_chunked or fields.get("warc-type") == "revisit"):
        _verify_digest(fields, "warc-payload-digest", payload)
    date = fields.get("warc-date")
    return {
        "path": path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "captured_at": datetime.fromisoformat(date) if date else None,
        "content_type": fields.get("content-type"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "http_headers": headers.decode("latin-1") if is_http else None,
        "payload": payload,
    }


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    expected = fields.get(field_name, "")
    if _SHA1_DIGEST_PATTERN.fullmatch(expected) and expected != digest(content):
        raise CorruptArchiveError(
            f"record {fields.get('warc-record-id')} does not match its {field_name}"
        )
