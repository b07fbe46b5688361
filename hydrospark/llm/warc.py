"""Read and write WARC files (ISO 28500) as DataFrames with one row per record.

``head`` holds the raw bytes preceding the ``payload``: the WARC header and any HTTP header. A
serialized record is ``head``, then ``payload``, then a blank line.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sha1,
    substring_index,
    transform,
    translate,
)

from hydrospark.llm import batches, storage, tasks
from hydrospark.sources import files

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


def build_header(fields: Mapping[str, Column]) -> Column:
    """Build a WARC header, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(LINE_END, lit("WARC/1.1"), *lines, lit(LINE_END))


def field(name: str, head: str = "head") -> Column:
    """Extract a field from a record's WARC header, returning null if it is missing."""
    warc_header = substring_index(col(head).cast("string"), 2 * LINE_END, 1)
    value = regexp_extract(warc_header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest as 32 uppercase Base32 characters, as used in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(array_join(base32_chunks, ""), _SPARK_DIGITS, _BASE32_DIGITS)


def write_warc(records: DataFrame, folder: str, compression_level: int = 1) -> None:
    """Write records to a new folder, one ``.warc.gz`` file per non-empty partition.

    Each record is a separate gzip member so that readers can seek to it.
    """
    spark = records.sparkSession
    folder = storage.create_dir(spark, folder)

    def write_partition(record_batches: tasks.Batches) -> tasks.Batches:
        members = (
            zlib.compress(record.as_py() + RECORD_END, compression_level, _GZIP_WINDOW)
            for batch in record_batches
            for record in batch["record"]
        )
        if first_member := next(members, None):
            name = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
            with storage.create_file(folder, name) as out:
                out.writelines(chain([first_member], members))
            yield pa.record_batch({"file": [name]})

    serialized = records.select(
        concat("head", coalesce("payload", lit(b""))).alias("record")
    )
    tasks.map_batches(serialized, write_partition, "file string").write.format(
        "noop"
    ).mode("append").save()
    files.touch(spark, files.join_path(folder, "_SUCCESS"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's WARC records as rows of ``file``, ``position``, ``head`` and ``payload``.

    Files may be plain or gzipped, and each is streamed by one task. A corrupt file fails the job.
    """

    def read_partition(path_batches: tasks.Batches) -> tasks.Batches:
        for path in (
            path for batch in path_batches for path in batch["path"].to_pylist()
        ):
            rows, batch_bytes = [], 0
            for position, (head, payload) in enumerate(_iter_records(path)):
                if batch_bytes > batches.SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, batch_bytes = [], 0
                rows.append(
                    {
                        "file": path,
                        "position": position,
                        "head": head,
                        "payload": payload,
                    }
                )
                batch_bytes += len(head) + len(payload)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = reader.load(folder).select("path")
    return tasks.map_batches(
        paths, read_partition, "file string, position long, head binary, payload binary"
    )


def _iter_records(path: str) -> Iterator[tuple[bytes, bytes]]:
    with storage.open_file(path) as source:
        is_gzip = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        source.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(source, "gzip") if is_gzip else source
        )
        while line := stream.readline():
            if line.strip():
                yield _read_record(line, stream, path)


def _read_record(first_line: bytes, stream: BinaryIO, path: str) -> tuple[bytes, bytes]:
    lines = [first_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    head = b"".join(lines)
    length_match = _CONTENT_LENGTH_PATTERN.search(head)
    if not (head.startswith(b"WARC/") and length_match):
        raise ValueError(f"{path} has no WARC header at {first_line[:40]!r}")
    block = stream.read(int(length_match[1]))
    if len(block) < int(length_match[1]):
        raise ValueError(f"{path} ends within a record")
    payload_offset = 0
    if _HTTP_CONTENT_TYPE_PATTERN.search(head):
        blank_line = _BLANK_LINE_PATTERN.search(block)
        payload_offset = blank_line.end() if blank_line else len(block)
    return head + block[:payload_offset], block[payload_offset:]
