"""Tests for reading and writing WARC archives. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime
from itertools import repeat
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.support import collect_by_id, create_docs_df, random_text
from wardlight.llm import warc, warc_format

SCHEMA = "page_id bigint, url string, html string"
LONG_TEXT = "é😀 " + random_text(60_000, 0)
PAGES = [
    (7, "https://a.example/", "<p>same</p>"),
    (3, "https://b.example/ü x\r\nWARC-Type: forged", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "https://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (8, "https://d.example/", LONG_TEXT),
    (9, "https://d.example/", LONG_TEXT),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(pages_df, output_dir, **options):
    return warc.record_index(
        warc.read_chunks(
            warc.write_archives(warc.page_chunks(pages_df, **options), output_dir)
        )
    )


def test_round_trip_index_has_full_payload_metadata(spark, out):
    records_by_id = collect_by_id(
        round_trip(create_docs_df(spark, PAGES, SCHEMA), out), "page_id"
    )
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = {7: 3, 5: 4, 9: 8}.get(page_id)
        assert records_by_id[page_id][1:5] == (
            len(payload),
            digest(payload),
            "revisit" if original_id else "response",
            original_id,
        )
    assert (
        all(row.intact for row in records_by_id.values())
        and records_by_id[8].chunks > 4
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, out):
    records = round_trip(
        create_docs_df(spark, PAGES, SCHEMA), out, revisit_from_bytes=12
    ).collect()
    assert [row.page_id for row in records if row.record_type == "revisit"] == [9]


def test_chunks_reassemble_payloads_and_have_running_digests(spark, tmp_path):
    output_dir = str(tmp_path / "with space%20")
    files_df = warc.write_archives(
        warc.page_chunks(create_docs_df(spark, PAGES, SCHEMA), chunk_bytes=999),
        output_dir,
        file_bytes=1,
    )
    assert [row.records for row in files_df.collect()] == [1] * len(PAGES)
    payloads = {}
    for chunk in (
        warc.read_chunks(warc.list_archives(spark, output_dir), 50_000)
        .orderBy("chunk_no")
        .collect()
    ):
        partial_payload = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 50_000
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(partial_payload),
            digest(partial_payload),
        )
    assert set(payloads.values()) == {(html or "").encode() for _, _, html in PAGES}


def test_output_is_deterministic_and_follows_warc_spec(spark, out):
    chunks_df = warc.page_chunks(create_docs_df(spark, PAGES[:1], SCHEMA))
    for _ in range(2):
        warc.write_archives(chunks_df, out, datetime(2020, 1, 2, tzinfo=UTC))
    first, second = (path.read_bytes() for path in Path(out).rglob("*.warc.gz"))
    header, block = gzip.decompress(first).split(b"\r\n\r\n", 1)
    assert first == second and header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 2020-01-02T00:00:00Z" in header and header.endswith(
        b"Content-Length: %d" % (len(block) - 4)
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n<p>same</p>\r\n\r\n"
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    path = tmp_path / "huge.warc.gz"
    chunk = b"x" * (1 << 16)
    num_chunks = 1000
    tracemalloc.start()
    with path.open("wb") as file:
        warc_format.write_record(
            file,
            {"WARC-Type": "resource"},
            b"",
            repeat(chunk, num_chunks),
            num_chunks * len(chunk),
        )
    with gzip.open(path) as file:
        payload_bytes = max(
            record_chunk.payload_bytes
            for _, record_chunk in warc_format.read_records(file, len(chunk))
        )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert payload_bytes == num_chunks * len(chunk) and peak_memory < payload_bytes / 20


def test_reads_uncompressed_external_archives_and_rejects_truncated_ones(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: two\r\n lines\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record)
    (chunk,) = warc.read_chunks(warc.list_archives(spark, str(tmp_path))).collect()
    assert (chunk.data, chunk.fields["x-note"]) == (b"hello", "two lines")
    (tmp_path / "cut.warc").write_bytes(record[:-7])
    with pytest.raises(PythonException, match="cut.warc: a record is cut short"):
        warc.read_chunks(warc.list_archives(spark, str(tmp_path))).collect()


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark, out):
    pages_df = create_docs_df(
        spark,
        [
            (1, "u", LONG_TEXT),
            (1, "u", LONG_TEXT),
            (1, "u", "other"),
            (None, "u", "other"),
        ],
        SCHEMA,
    )
    index_df = round_trip(
        pages_df.selectExpr(
            "*", "1 AS record_id", "2 AS payload", "3 AS refers_to", "4 AS data"
        ),
        out,
    )
    result_df = index_df.select(
        "page_id", "payload_bytes", "refers_to", "intact"
    ).orderBy("page_id", "payload_bytes")
    assert result_df.collect() == [
        (None, 5, 1, True),
        (1, 5, None, True),
        (1, len(LONG_TEXT.encode()), None, True),
    ]
    assert round_trip(create_docs_df(spark, [], SCHEMA), out).collect() == []
