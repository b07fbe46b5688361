"""Test content-defined chunking against a byte-by-byte reference, and fingerprint containment."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from hydrospark.llm.fingerprints import (
    format_fingerprint,
    containment,
    fingerprint,
    fingerprint_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def build_reference_chunks(text, target_size):
    data = (text or "").encode()
    chunks = set()
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (
            2 * rolling_hash + (xxhash.xxh32_intdigest(bytes([byte])) >> 16)
        ) % 2**16
        size = end - start
        boundary_prob = (
            1 / (2 * target_size) if size <= target_size else 2 / target_size
        )
        is_boundary = size >= target_size // 2 and rolling_hash < boundary_prob * 2**16
        if is_boundary or size == 8 * target_size or end == len(data):
            chunks.add(
                f"{xxhash.xxh3_64_intdigest(data[start:end]) >> 16:012X}{size:04X}"
            )
            start = end
    return chunks


@pytest.mark.parametrize("usual", [32, 256])
def test_chunks_match_per_document_reference(spark, usual):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, n) for n in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    fingerprinted = fingerprint_documents(
        documents(spark, texts).coalesce(1), chunk_bytes=usual
    )
    rows = fingerprinted.select(
        "text", format_fingerprint(col("fingerprint"))
    ).collect()
    assert len(rows) == len(texts)
    for text, formatted in rows:
        chunks = [formatted[i : i + 16] for i in range(len("cdc:"), len(formatted), 16)]
        assert sorted(chunks) == sorted(build_reference_chunks(text, usual))


def test_containment_is_shift_resistant_and_length_weighted(spark):
    rng = random.Random(1)
    text = generate_text(rng, 3000)
    other = generate_text(rng, 3000)
    cases = [
        (text, text, 1.0),
        (text, f"x{text}", 1.0),
        (text, f"{other} {text} {other}", 1.0),
        (f"{text} {other}", other, 0.5),
        (text, text[: 2 * len(text) // 3] + other, 2 / 3),
        (text, other, 0.0),
        (None, "", 1.0),
        ("", text, 0.0),
        (text, None, 0.0),
    ]
    pairs = spark.createDataFrame(cases, "part string, whole string, expected double")
    score = containment(fingerprint(col("part")), fingerprint(col("whole")))
    for actual, expected in pairs.select(score, "expected").collect():
        assert actual == pytest.approx(expected, abs=0.02)


def test_empty_input_returns_no_rows_and_invalid_chunk_size_raises(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        fingerprint(col("text"), 100)
