"""Convert legacy ARC files to WARC, deduplicating payloads with revisit records.

The first pass lists the captures with their digests, and an aggregation selects the original
capture of each payload. The second pass streams each file alongside its sorted revisits. Payloads
are never shuffled, and no task is overloaded even if one payload makes up a third of the archives.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema

from tradeyard.llm.arc import ArcRecord, iter_arc_records
from tradeyard.llm.archive_files import (
    CorruptArchiveError,
    list_archives,
    opened,
    to_record_batches,
    write_archive,
)
from tradeyard.llm.warc import HTTP_RESPONSE_CONTENT_TYPE, serialize_warc_record
from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime import filesystem
from tradeyard.runtime.workspace import materialize, scratch_tables
from tradeyard.schemas import as_struct

CAPTURE_SCHEMA = """
    path string, offset bigint, record_id string, url string, captured_at timestamp,
    http_headers string, payload_digest string, payload_bytes bigint
"""
_SUMMARY_SCHEMA = "source string, target string, records bigint, damage string"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    revisit_from_bytes: int = 0,
    first_by: Column | None = None,
    salvage: bool = False,
    compression_level: int = 4,
) -> DataFrame:
    """Convert each ARC file under ``source`` to WARC; return ``source, target, records, damage``.

    The version block becomes a ``warcinfo`` record, HTTP captures become ``response`` records and
    other captures become ``resource`` records. Among HTTP captures with the same payload, the
    first stays a response and the rest become ``revisit`` records with only their HTTP headers.
    This also applies to empty payloads and duplicate captures. An empty source produces an empty
    target. File names and record IDs depend only on the input, so retries and reruns are
    idempotent. A corrupt file fails the job before anything is written. Records are converted in
    full regardless of length.

    Args:
        revisit_from_bytes: Minimum payload size to deduplicate. Smaller ones are always stored.
        first_by: Sort expression over the ``CAPTURE_SCHEMA`` columns that selects the original
            capture. Defaults to capture time. Nulls sort last; ties are broken by path and offset.
        salvage: Convert a corrupt file up to the first error and report the error in ``damage``.
            The last record before the error is also dropped, as it may be the cause. Revisits
            never refer to a dropped record.
    """
    filesystem.require_disjoint_paths(spark, source, target)
    source_root, target_dir = (
        filesystem.qualify_path(spark, path) for path in (source, target)
    )
    capture_schema, summary_schema = (
        to_arrow_schema(as_struct(schema))
        for schema in (CAPTURE_SCHEMA, _SUMMARY_SCHEMA)
    )

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                converter = _ArcConverter(source_root, path, salvage)
                yield from to_record_batches(converter.captures(), capture_schema)

    def convert_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, revisits in groupby(rows, itemgetter("path")):
            converter = _ArcConverter(source_root, path, salvage)
            warc_path = f"{target_dir}/{converter.warc_name}"
            count = write_archive(
                warc_path, converter.records(revisits), compression_level
            )
            yield pa.record_batch(
                [[path], [warc_path], [count], [converter.damage]], summary_schema
            )

    files_df = list_archives(spark, source, "arc")
    with scratch_tables() as store:
        captures_df = files_df.mapInArrow(list_captures, CAPTURE_SCHEMA)
        sort_key = col("captured_at") if first_by is None else first_by
        candidates_df = captures_df.where(col("payload_bytes") >= revisit_from_bytes)
        candidates_df = store(
            candidates_df.withColumn("order", sort_key).drop("http_headers"), "captures"
        )
        revisits_df = _find_revisits(
            candidates_df, store(_find_original_captures(candidates_df), "originals")
        )
        # Add a null-offset sentinel row per file so that files without revisits are converted too.
        plan_df = revisits_df.unionByName(files_df, allowMissingColumns=True)
        partitioned_df = plan_df.repartition(max(files_df.count(), 1), "path")
        sorted_df = partitioned_df.sortWithinPartitions(
            "path", asc_nulls_last("offset")
        )
        filesystem.create_folder(spark, target)
        return materialize(
            sorted_df.mapInArrow(convert_files, _SUMMARY_SCHEMA), "conversions"
        )


def _find_original_captures(captures_df: DataFrame) -> DataFrame:
    """Return the first capture of each payload that was captured more than once."""
    sort_key = struct(col("order").isNull(), "order", "path", "offset")
    original = min_by(struct("record_id", "url", "captured_at"), sort_key).alias(
        "original"
    )
    payloads_df = captures_df.groupBy("payload_digest").agg(
        original, F.count("*").alias("captures")
    )
    return payloads_df.where(col("captures") > 1).drop("captures")


def _find_revisits(captures_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    duplicates_df = skew_aware_join(
        captures_df, originals_df, "payload_digest", "inner"
    )
    revisits_df = duplicates_df.where(col("record_id") != col("original.record_id"))
    return revisits_df.select("path", "offset", "original")


class _ArcConverter:
    """Runs the capture listing and WARC conversion passes for a single ARC file."""

    def __init__(self, source_root: str, path: str, salvage: bool) -> None:
        self._path = path
        self._salvage = salvage
        self.damage: str | None = None
        file_name = path.rpartition("/")[2]
        relative_path = path.removeprefix(source_root).lstrip("/") or file_name
        self._file_id = hashlib.sha1(relative_path.encode()).hexdigest()[:16]
        stem = re.sub(r"[^\w.-]", "_", re.sub(r"\.arc(\.gz)?$", "", file_name))
        self.warc_name = f"{stem}-{self._file_id}.warc.gz"

    def captures(self) -> Iterator[dict[str, Any]]:
        """Yield the HTTP captures as rows of ``CAPTURE_SCHEMA``."""
        for record in self._sound_records():
            if record.http_headers:
                yield {
                    "path": self._path,
                    "offset": record.offset,
                    "record_id": self._record_id(record),
                    "url": record.url,
                    "captured_at": record.captured_at,
                    "http_headers": record.http_headers.decode("latin-1"),
                    "payload_digest": record.payload_digest,
                    "payload_bytes": len(record.payload),
                }

    def records(self, revisits: Iterator[dict[str, Any]]) -> Iterator[bytes]:
        """Yield serialized WARC records.

        ``revisits`` must be sorted by offset and end with a null-offset sentinel row.
        """
        revisit, warcinfo_id = next(revisits), None
        for record in self._sound_records():
            if warcinfo_id is None:
                warcinfo_id = self._record_id(record)
                yield self._info(record)
            elif record.offset == revisit["offset"]:
                yield self._capture(record, warcinfo_id, revisit["original"])
                revisit = next(revisits)
            else:
                yield self._capture(record, warcinfo_id, None)

    def _sound_records(self) -> Iterator[ArcRecord]:
        """Yield valid records using a one-record lookahead.

        A bad length or checksum is only detected after the affected record has been read.
        """
        try:
            with opened(self._path) as stream:
                for record, _ in pairwise(chain(iter_arc_records(stream), [None])):
                    yield record
        except CorruptArchiveError as error:
            if not self._salvage:
                raise
            self.damage = str(error)

    def _record_id(self, record: ArcRecord) -> str:
        location = f"{self._file_id}:{record.offset}"
        name = f"{record.url} {record.captured_at} {record.payload_digest} {location}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def _info(self, record: ArcRecord) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(record),
            "WARC-Date": _format_warc_date(record.captured_at),
            "WARC-Filename": self.warc_name,
            "Content-Type": "application/warc-fields",
        }
        lines = [
            b"format: WARC File Format 1.1",
            b"converted-from: " + record.url.encode(),
        ]
        lines += [
            b"arc-description: " + line for line in record.payload.splitlines() if line
        ]
        return serialize_warc_record(fields, b"".join(line + b"\r\n" for line in lines))

    def _capture(
        self, record: ArcRecord, warcinfo_id: str, original: dict[str, Any] | None
    ) -> bytes:
        is_http = bool(record.http_headers)
        payload_type = record.content_type or "application/octet-stream"
        fields = {
            "WARC-Type": "response" if is_http else "resource",
            "WARC-Record-ID": self._record_id(record),
            "WARC-Date": _format_warc_date(record.captured_at),
            "WARC-Target-URI": record.url,
            "WARC-IP-Address": record.ip,
            "WARC-Warcinfo-ID": warcinfo_id,
            "WARC-Payload-Digest": record.payload_digest,
            "Content-Type": HTTP_RESPONSE_CONTENT_TYPE if is_http else payload_type,
            "ARC-Result-Code": record.status,
            "ARC-Checksum": record.checksum,
            "ARC-Location": record.location,
        }
        if original is None:
            return serialize_warc_record(fields, record.http_headers + record.payload)
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": _format_warc_date(original["captured_at"]),
            "WARC-Truncated": "length",
        }
        return serialize_warc_record(fields, record.http_headers)


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")
