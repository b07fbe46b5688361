"""A content-addressed archive of WARC records.

``payloads`` stores deduplicated payloads keyed by SHA-256. ``headers`` stores the raw bytes that
precede each record's payload. Joining the two tables reconstructs the original records.

Payloads with the same digest are compared in full on write to detect hash collisions, and each
payload is rehashed on read to verify its integrity. Payloads are shuffled once and bucketed by
digest, so later joins only need to shuffle the headers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    format_string,
    length,
    lit,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from hydrospark.distributed.joins import join_aggregate
from hydrospark.llm import storage, warc
from hydrospark.sources import files

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class WebArchive:
    """A write-once archive in a folder, populated by `store_pages` or `store_records`."""

    spark: SparkSession
    folder: str

    def store_pages(
        self,
        pages: DataFrame,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> None:
        """Store one record per page, with the UTF-8 encoded HTML as its payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the first by id
        (nulls last) and then URL becomes a response record, and the rest become revisit records
        that refer to it. Rows with the same id, URL and HTML each produce an identical record.

        Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace in
        URLs is percent-encoded. Other columns are ignored. Empty input produces an empty archive.
        """
        capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
        captures = pages.select(
            struct(
                col(id_col).isNull().alias("unnamed"),
                col(id_col).cast("long").alias("id"),
                _sanitize_url(coalesce(url_col, lit("about:blank"))).alias("url"),
            ).alias("page"),
            coalesce(col(html_col).cast("binary"), lit(b"")).alias("payload"),
        ).withColumn("sha256", _address(col("payload")))
        payloads = self._store_payloads(captures, F.min("page").alias("first"))

        page_metadata = captures.select(
            "page",
            "sha256",
            length("payload").alias("size"),
            warc.sha1_base32(col("payload")).alias("sha1"),
        ).join(payloads.drop("payload"), "sha256")
        is_revisit = (col("page") != col("first")) & (col("size") >= min_revisit_bytes)
        self._store_headers(
            page_metadata.select(
                lit(None).cast("string").alias("file"),
                col("page.id").alias("position"),
                _build_page_headers(
                    is_revisit, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
                ).alias("head"),
                when(~is_revisit, col("sha256")).alias("sha256"),
                "shared",
            )
        )

    def store_records(self, records: DataFrame) -> None:
        """Store records from `warc.read_warc` unchanged, including duplicates."""
        payload = coalesce("payload", lit(b""))
        hashed = records.select(
            "file",
            "position",
            "head",
            payload.alias("payload"),
            _address(payload).alias("sha256"),
        )
        payloads = self._store_payloads(hashed)
        self._store_headers(
            hashed.drop("payload").join(payloads.drop("payload"), "sha256")
        )

    def records(self) -> DataFrame:
        """Reconstruct records byte for byte as ``file``, ``position``, ``head`` and ``payload``."""
        headers = self.spark.read.parquet(self._path("headers"))
        payloads = self.payloads()
        with_digest = headers.filter(col("sha256").isNotNull())
        # Shared payloads are shuffled despite the bucketing so that a skewed join can be split.
        parts = (
            with_digest.filter("NOT shared").join(
                payloads.filter("NOT shared"), "sha256", "left"
            ),
            join_aggregate(
                with_digest.filter("shared"), payloads.filter("shared"), ["sha256"]
            ),
        )
        valid_payload = when(_address(col("payload")) == col("sha256"), col("payload"))
        verified = valid_payload.otherwise(
            _raise_digest_error("the archive lacks an intact payload for ")
        )
        header_cols = ("file", "position", "head")
        unshared, shared = (
            part.select(*header_cols, verified.alias("payload")) for part in parts
        )
        header_only = headers.filter(col("sha256").isNull()).select(
            *header_cols, lit(b"").alias("payload")
        )
        return unshared.union(shared).union(header_only)

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload``, its ``sha256`` and whether it is ``shared``."""
        num_buckets = self.spark.read.parquet(self._path("layout")).first().buckets
        with self._passing_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (sha256 binary, payload binary, shared boolean)"
                f" USING parquet CLUSTERED BY (sha256) INTO {num_buckets} BUCKETS LOCATION :path",
                {"path": self._path("payloads")},
            )
            return self.spark.table(table)

    def _store_payloads(self, rows: DataFrame, *extra_aggs: Column) -> DataFrame:
        storage.create_dir(self.spark, self.folder)
        deduplicated = rows.groupBy("sha256").agg(
            collect_set("payload").alias("payload"),
            (count("*") > 1).alias("shared"),
            *extra_aggs,
        )
        unique_payload = when(size("payload") == 1, col("payload")[0])
        verified = deduplicated.withColumn(
            "payload",
            unique_payload.otherwise(_raise_digest_error("two payloads share ")),
        )
        # Use one bucket per shuffle partition so the rows are already partitioned for the write.
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        with self._passing_table() as table:
            verified.write.bucketBy(num_buckets, "sha256").saveAsTable(
                table, "parquet", path=self._path("payloads"), compression="zstd"
            )
        layout = self.spark.range(1, numPartitions=1).select(
            lit(num_buckets).alias("buckets")
        )
        layout.write.parquet(self._path("layout"))
        return self.spark.read.schema(verified.schema).parquet(self._path("payloads"))

    def _store_headers(self, headers: DataFrame) -> None:
        headers.write.parquet(self._path("headers"), compression="zstd")

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its data files.

        Spark only tracks bucketing metadata through the catalog.
        """
        name = f"web_archive_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _path(self, table: str) -> str:
        return files.qualify_path(self.spark, files.join_path(self.folder, table))


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _raise_digest_error(message: str) -> Column:
    return raise_error(concat(lit(f"{message}the digest "), F.hex("sha256")))


def _sanitize_url(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _make_record_id(page_col: str) -> Column:
    """Derive a deterministic version 8 UUID from the page and payload, stable across retries."""
    digest = sha2(concat(to_json(page_col).cast("binary"), "sha256"), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_page_headers(is_revisit: Column, date: str) -> Column:
    http_header = format_string(_HTTP_HEADER, "size")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _make_record_id("page"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _make_record_id("first")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Truncated": when(is_revisit, "length"),
        PAGE_ID_FIELD: col("page.id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(warc.build_header(fields), http_header).cast("binary")
