"""Tests for ARC-to-WARC conversion and reading WARC files as rows. All captures are synthetic."""

import gzip
import io
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import snapshot_files
from tradeyard.llm.arc import iter_arc_records
from tradeyard.llm.arc_conversion import convert_arc_to_warc
from tradeyard.llm.archive_files import CorruptArchiveError
from tradeyard.llm.warc import digest, read_warc, serialize_warc_record

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\n\nhttp://x.example/ 0 19990101000000 text/html 3\nWARC/1.1\r\n\r\n\xff\x00"
)


def build_arc(version, *captures):
    """Return the bytes of an ARC file containing the given ``(url, year, block)`` captures."""
    v2_fields = b" 200 0123abcd - 0 some.arc" if version == 2 else b""
    filedesc_record = (
        "filedesc://some.arc",
        1996,
        b"%d 0 Tests\nURL IP-address ...\n" % version,
    )
    return b"".join(
        b"%s 192.0.2.7 %d0102030405 text/html; charset=x%s %d\n%s\n"
        % (url.encode(), year, v2_fields, len(block), block)
        for url, year, block in (filedesc_record, *captures)
    )


@pytest.fixture
def archives(tmp_path):
    archive_dir = tmp_path / "old crawl 100%"
    (archive_dir / "deep").mkdir(parents=True)
    arc_v1 = build_arc(
        1,
        ("http://a.example/late copy", 2003, HTTP_HEADERS + b"same"),
        ("http://a.example/tricky", 2000, HTTP_HEADERS + RECORD_LIKE_PAYLOAD),
        ("dns:a.example", 2000, b"same"),
        ("http://a.example/empty", 2000, HTTP_HEADERS),
        ("http://a.example/empty", 2000, HTTP_HEADERS),
    )
    arc_v2 = build_arc(
        2,
        ("http://b.example/é", 2001, b"HTTP/1.0 200 OK\n\nsame"),
        ("http://b.example/long", 2001, HTTP_HEADERS + b"long " * 1_000_000),
    )
    (archive_dir / "crawl.arc").write_bytes(arc_v1)
    (archive_dir / "deep" / "crawl.arc.gz").write_bytes(gzip.compress(arc_v2))
    (archive_dir / "notes.txt").write_text("not an archive")
    return str(archive_dir)


def records(spark, warc_dir):
    return read_warc(spark, warc_dir).toArrow().to_pylist()


def test_converts_arc_v1_and_v2_with_payloads_intact(spark, archives, target):
    summary_df = convert_arc_to_warc(spark, archives, target)
    assert sorted(row.records for row in summary_df.collect()) == [3, 6]
    warc_records = records(spark, target)
    assert sorted(
        (r["url"], r["record_type"], r["payload"]) for r in warc_records if r["url"]
    ) == [
        ("dns:a.example", "resource", b"same"),
        ("http://a.example/empty", "response", b""),
        ("http://a.example/empty", "revisit", b""),
        ("http://a.example/late%20copy", "revisit", b""),
        ("http://a.example/tricky", "response", RECORD_LIKE_PAYLOAD),
        ("http://b.example/%C3%A9", "response", b"same"),
        ("http://b.example/long", "response", b"long " * 1_000_000),
    ]
    assert len({r["record_id"] for r in warc_records}) == 9
    by_url = {r["url"]: r for r in warc_records}
    original = by_url["http://b.example/%C3%A9"]
    revisit = by_url["http://a.example/late%20copy"]
    assert revisit["refers_to"] == original["record_id"]
    assert revisit["payload_digest"] == original["payload_digest"] == digest(b"same")
    assert revisit["http_headers"] == HTTP_HEADERS.decode()
    assert revisit["captured_at"] == datetime(2003, 1, 2, 3, 4, 5, tzinfo=UTC)
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_conversion_is_idempotent_and_writes_one_gzip_member_per_record(
    spark, archives, target
):
    convert_arc_to_warc(spark, archives, target)
    snapshot = snapshot_files(target)
    convert_arc_to_warc(spark, archives, target)
    assert snapshot_files(target) == snapshot and len(snapshot) == 2
    for path, content in snapshot.items():
        first_member = zlib.decompressobj(31).decompress(content)
        assert path.name.endswith(".warc.gz") and first_member.count(b"WARC-Type") == 1
    assert any(
        b"ARC-Checksum: 0123abcd" in gzip.decompress(data) for data in snapshot.values()
    )


def test_deduplication_size_threshold_and_ordering_are_configurable(
    spark, archives, target
):
    convert_arc_to_warc(
        spark, archives, target, revisit_from_bytes=4, first_by=col("url")
    )
    revisit_urls = [
        r["url"] for r in records(spark, target) if r["record_type"] == "revisit"
    ]
    assert revisit_urls == ["http://b.example/%C3%A9"]


def test_empty_input_directory_produces_no_records(spark, tmp_path, target):
    (tmp_path / "none").mkdir()
    assert convert_arc_to_warc(spark, str(tmp_path / "none"), target).count() == 0
    assert records(spark, target) == []


VALID_ARC = build_arc(
    1, ("http://a.example/", 2000, b"12345"), ("http://b.example/", 2000, b"678")
)


@pytest.mark.parametrize(
    "damaged",
    [
        VALID_ARC[:-3],
        VALID_ARC.replace(b" 5\n", b" 4\n"),
        VALID_ARC.replace(b" 5\n", b" 9\n"),
        VALID_ARC.replace(b" 5\n", b" 99999999999999\n"),
        VALID_ARC.replace(b"20000102", b"20001302"),
        VALID_ARC.replace(b"1 0 Tests", b"2 0 Tests"),
        VALID_ARC.replace(b"1 0 Tests", b"3 0 Tests"),
        b"something else\n",
    ],
    ids=[
        "cut",
        "short",
        "long",
        "huge",
        "date",
        "other version",
        "unknown version",
        "no archive",
    ],
)
def test_rejects_corrupt_arc_file(damaged):
    assert len(list(iter_arc_records(io.BytesIO(VALID_ARC)))) == 3
    with pytest.raises(CorruptArchiveError):
        list(iter_arc_records(io.BytesIO(damaged)))


def test_corrupt_file_fails_job_before_writing(spark, archives, target):
    Path(archives, "cut.arc").write_bytes(VALID_ARC[:-3])
    with pytest.raises(Exception, match="cut.arc"):
        convert_arc_to_warc(spark, archives, target)
    assert not Path(target).exists()


def test_salvage_recovers_leading_valid_records_from_corrupt_files(
    spark, tmp_path, target
):
    def build_host_arc(host, year):
        pages = (
            (f"http://{host}/{name}", name.encode())
            for name in (host, "suspect", "last")
        )
        return build_arc(
            1, *((url, year, HTTP_HEADERS + payload) for url, payload in pages)
        )

    # The first three files are deliberately corrupt: truncated, wrong record length, invalid gzip.
    length_field = b" %d\n" % len(HTTP_HEADERS + b"suspect")
    files = {
        "cut.arc": build_host_arc("cut", 2000)[:-3],
        "short.arc": build_host_arc("short", 2000).replace(
            length_field, b" %d\n" % (len(HTTP_HEADERS) + 2)
        ),
        "packed.arc.gz": gzip.compress(b"")[:10] + b"\xff" * 20,
        "sound.arc": build_host_arc("sound", 2001),
    }
    (tmp_path / "crawl").mkdir()
    for name, content in files.items():
        (tmp_path / "crawl" / name).write_bytes(content)

    summary = convert_arc_to_warc(
        spark, str(tmp_path / "crawl"), target, salvage=True
    ).collect()
    assert {
        Path(row.source).name: (row.records, bool(row.damage)) for row in summary
    } == {
        "cut.arc": (2, True),
        "short.arc": (2, True),
        "packed.arc.gz": (0, True),
        "sound.arc": (4, False),
    }
    assert {r["url"]: r["payload"] for r in records(spark, target) if r["url"]} == {
        "http://cut/cut": b"cut",
        "http://short/short": b"short",
        "http://sound/sound": b"sound",
        "http://sound/suspect": b"suspect",
        "http://sound/last": b"last",
    }


def test_read_warc_detects_digest_mismatch(spark, tmp_path):
    record = serialize_warc_record({"WARC-Type": "resource"}, b"payload")
    (tmp_path / "changed.warc").write_bytes(record.replace(b"payload", b"PAYLOAD"))
    with pytest.raises(Exception, match="does not match"):
        records(spark, str(tmp_path))
