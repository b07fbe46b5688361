"""Tests for the content-addressed archive and WARC I/O. All pages and records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import datetime, timezone
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, substring

from hydrospark.llm import queries, warc, web_archive
from hydrospark.llm.web_archive import WebArchive
from tests.compare import assert_same_rows
from tests.llm.corpus import scattered, fetch_sql_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def make_warc_record(
    record_type, block, content_type="application/http;msgtype=response"
):
    fields = f"warc-type:{record_type}\r\nX-Odd:  kept \r\ncontent-type: {content_type}"
    header = f"WARC/1.0\r\n{fields}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.fixture
def archive(spark, tmp_path):
    return WebArchive(spark, str(tmp_path / "archive"))


def test_stores_pages_as_response_and_revisit_records(spark, archive, tmp_path):
    rows = [
        (5, "http://a/", WARC_LIKE_PAYLOAD),
        (2, "http://b/ x\r\nWARC-Type: bad", WARC_LIKE_PAYLOAD),
    ]
    rows += [
        (None, "http://c/", WARC_LIKE_PAYLOAD),
        (7, None, None),
        (8, "http://d/", ""),
    ]
    rows += [(9, "http://e/", "long " * 400_000)] * 2
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    captured_at = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)
    archive.store_pages(pages, min_revisit_bytes=1, captured_at=captured_at)
    warc.write_warc(archive.records(), str(tmp_path / "two words"))
    records = warc.read_warc(spark, str(tmp_path / "two words"))

    field_names = (
        "Page-ID",
        "WARC-Type",
        "WARC-Target-URI",
        "WARC-Refers-To-Target-URI",
    )
    original_uri = "http://b/%20x%0D%0AWARC-Type:%20bad"
    assert_same_rows(
        records.select(*map(warc.field, field_names), col("payload").cast("string")),
        [
            ("2", "response", original_uri, None, WARC_LIKE_PAYLOAD),
            ("5", "revisit", "http://a/", original_uri, ""),
            (None, "revisit", "http://c/", original_uri, ""),
            ("7", "response", "about:blank", None, ""),
            ("8", "response", "http://d/", None, ""),
            *[("9", "response", "http://e/", None, "long " * 400_000)] * 2,
        ],
    )
    field_names = (
        "Page-ID",
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Payload-Digest",
        "WARC-Date",
    )
    fields_by_page = {
        page_id: values
        for page_id, *values in records.select(*map(warc.field, field_names)).collect()
    }
    digest = base64.b32encode(
        hashlib.sha1(WARC_LIKE_PAYLOAD.encode()).digest()
    ).decode()
    assert fields_by_page["5"][1:] == [
        fields_by_page["2"][0],
        f"sha1:{digest}",
        "2025-01-02T12:00:00Z",
    ]
    assert archive.payloads().count() == 3


def test_external_warc_files_round_trip_byte_for_byte(spark, archive, tmp_path):
    def make_response(index, payload):
        return make_warc_record(
            "response", f"HTTP/1.0 200 Fine\nX-N: {index}\n\n".encode() + payload
        )

    contents = {
        "a.warc": make_warc_record(
            "warcinfo", b"software: none\r\n\r\n", "application/warc-fields"
        )
        + b"".join(make_response(n, bytes(range(256))) for n in range(100)),
        "b.warc.gz": make_response(0, WARC_LIKE_PAYLOAD.encode())
        + make_warc_record("request", b"GET / HTTP/1.1") * 2,
    }
    (tmp_path / "a.warc").write_bytes(contents["a.warc"])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(contents["b.warc.gz"]))
    with scattered(spark):
        archive.store_records(warc.read_warc(spark, str(tmp_path)))
        rows = sorted(archive.records().collect())
    for name, content in contents.items():
        file_records = (
            row.head + row.payload + warc.RECORD_END
            for row in rows
            if row.file.endswith(name)
        )
        assert b"".join(file_records) == content
    assert archive.payloads().count() == 4


def test_detects_corrupt_payload_and_truncated_file(spark, archive, tmp_path):
    archive.store_pages(
        spark.createDataFrame([(1, "http://a/", "right")], PAGES_SCHEMA)
    )
    [path] = (
        p
        for p in tmp_path.glob("archive/payloads/*.parquet")
        if pq.read_table(p).num_rows
    )
    pq.write_table(
        pq.read_table(path).set_column(1, "payload", pa.array([b"wrong"])), path
    )
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="intact payload"):
        archive.records().collect()

    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", b"0123456789")[:-8]
    )
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_rejects_payload_hash_collision(spark, archive):
    pages = spark.createDataFrame(
        [(1, "http://a/", "one"), (2, "http://b/", "other")], PAGES_SCHEMA
    )
    weak_hash_patch = patch.object(
        web_archive, "_address", lambda payload: substring(payload, 1, 1)
    )
    with weak_hash_patch, pytest.raises(Exception, match="two payloads share"):
        archive.store_pages(pages)


def test_archives_empty_table_and_rejects_overwrite(spark, archive, tmp_path):
    archive.store_pages(spark.createDataFrame([], PAGES_SCHEMA))
    warc.write_warc(archive.records(), str(tmp_path / "files"))
    assert warc.read_warc(spark, str(tmp_path / "files")).collect() == []
    with pytest.raises(FileExistsError):
        archive.store_pages(spark.createDataFrame([], PAGES_SCHEMA))


def test_archived_pages_query_matches_reference_sql(spark, realistic_dir):
    expected = fetch_sql_rows(realistic_dir, "archived_pages")
    assert_same_rows(queries.archived_pages(spark, realistic_dir), expected)
