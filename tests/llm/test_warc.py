"""Tests for WARC round trips and format compliance. All pages and corrupt files are synthetic."""

import hashlib
import io
import struct
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard

from billfold.llm import warc_format
from billfold.llm.warc import ArchiveSettings, read_archives, write_archives
from tests.llm.corpus import prose, table
from tests.support.frames import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def test_edge_case_pages_round_trip_and_duplicates_refer_to_min_id(
    spark, tmp_path, no_broadcast
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_text = "\r\n\r\nWARC/1.1\r\n\0" * 200_000
    cases = [
        (7, "http://a.test/7", at_threshold, 3),
        (3, "http://a.test/3", at_threshold, None),
        (3, "http://a.test/3", at_threshold, None),
        (None, None, at_threshold, 3),
        (1, "http://a.test/\r\nWARC-Type: revisit", below_threshold, None),
        (2, "", below_threshold, None),
        (4, None, None, None),
        (5, "http://é.test/", "", None),
        (6, "http://a.test/6", long_text, None),
        *[(i, f"http://a.test/{i}", at_threshold, 3) for i in range(10, 300)],
    ]
    index = write_archives(
        table(spark, PAGES_SCHEMA, cases), f"file://{tmp_path}/100% new", NOON
    )
    expected = []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        stored = ("revisit", None) if original_id else ("response", payload)
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, original_id, len(payload), digest, *stored))
    columns = (
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
    )
    assert_rows(read_archives(index), expected, *columns)


def test_each_record_is_a_separate_zstd_frame_using_the_embedded_dictionary(
    spark, tmp_path
):
    boilerplate = f"<nav>{prose(0, 200)}</nav>"
    rows = [(i, f"http://a.test/{i}", boilerplate + prose(i, 30)) for i in range(400)]
    settings = ArchiveSettings(
        dictionary_bytes=8192, sample_records=100, archive_bytes=30_000
    )
    index = write_archives(
        table(spark, PAGES_SCHEMA, rows), str(tmp_path), NOON, settings
    ).collect()
    assert {entry.archive for entry in index} == set(map(str, tmp_path.iterdir()))
    assert len(list(tmp_path.glob("*.warc.zst"))) > 3

    for entry in index:
        content = Path(entry.archive).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frame = content[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert magic == 0x184D2A5D and record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert b"\r\nWARC-Date: 2025-03-01T12:00:00Z\r\n" in record
        assert record.endswith(f"\r\n\r\n{rows[entry.page_id][2]}\r\n\r\n".encode())
        assert len(frame) < len(zstandard.compress(record, settings.level)) / 2


@pytest.mark.parametrize(
    "damage", [lambda record: record[:-9], lambda record: b"junk" + record]
)
def test_rejects_corrupt_archive(damage):
    record = warc_format.serialize_record({"WARC-Type": "response"}, b"a whole block")
    with pytest.raises(ValueError, match="WARC record"):
        list(warc_format.read_records(io.BytesIO(zstandard.compress(damage(record)))))


def test_empty_input_writes_no_files_and_single_page_needs_no_dictionary(
    spark, tmp_path
):
    assert read_archives(
        write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path), NOON)
    ).isEmpty()
    assert not list(tmp_path.iterdir())
    page = table(spark, PAGES_SCHEMA, [(1, "http://a.test/a b", "hi")])
    index = write_archives(page, str(tmp_path), NOON)
    assert_rows(
        read_archives(index), [("http://a.test/a%20b", b"hi")], "url", "payload"
    )
