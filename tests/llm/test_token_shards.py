"""Tests for Elias-Fano encoding and token shard parity with the tokenizers library."""

from __future__ import annotations

import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hydrospark.llm import elias_fano, queries
from hydrospark.llm.storage import get_tokenizer_path
from hydrospark.llm.token_shards import (
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, scattered


def build_expected_shard_rows(tokenizer_name, docs, end_id=0):
    """Build the expected shard rows by encoding each full text with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0, doc[1] or ""))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in docs
    )
    sequences = [[*encoding.ids, end_id] for encoding in encodings]
    starts = accumulate(map(len, sequences), initial=0)
    return [
        (doc[0], start, len(ids), ids)
        for doc, start, ids in zip(docs, starts, sequences)
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 40), min_size=600))
def test_elias_fano_select_returns_all_encoded_values(values):
    values = sorted(values)
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert encoded.select(np.arange(len(encoded))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded.select([len(values)])


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).geometric(1 / 1000, 100_000).cumsum()
    encoded = elias_fano.encode(offsets)
    assert (
        8 * len(encoded) / len(offsets) < math.log2(offsets[-1] / len(offsets)) + 2.25
    )
    assert (
        elias_fano.EliasFano(encoded).select(np.arange(len(offsets))) == offsets
    ).all()


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.BYTE_TOKENIZER, 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, name, end_id
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, 40) for _ in range(60)),
    ]
    texts += ["".join(rng.choices(" \n  's1é.", k=30)) for _ in range(100)]
    edge_case_ids = [None, -(2**63), 2**63 - 1, 5]
    ids = [rng.choice([*edge_case_ids, *range(n, n + 20)]) for n in range(len(texts))]
    output_dir = str(tmp_path / "two words 100%")
    with scattered(spark):
        docs = documents(spark, texts, ids)
        tokenizer_path = get_tokenizer_path(name)
        manifest = write_token_shards(
            docs, output_dir, tokenizer_path, end_id=end_id, shard_tokens=2000
        )
    assert manifest.count() > 8
    assert_same_rows(
        read_token_shards(spark, output_dir),
        build_expected_shard_rows(name, zip(ids, texts), end_id),
    )


def test_reads_single_document_and_rejects_truncated_shard(spark, tmp_path):
    docs = [(-(2**63), "first"), (7, "the second one"), (2**63 - 1, "third")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    write_token_shards(
        df, str(tmp_path / "ids"), get_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    [content] = (path.read_bytes() for path in (tmp_path / "ids").glob("*.bin"))
    shard = TokenShard(pa.BufferReader(content))
    for index, (doc_id, start, n_tokens, ids) in enumerate(
        build_expected_shard_rows(queries.BYTE_TOKENIZER, docs)
    ):
        tokens, offsets = shard.tokens(index, index + 1)
        assert (tokens.tolist(), offsets.tolist()) == (ids, [start, start + n_tokens])
        assert shard.doc_ids(index, index + 1).to_pylist() == [doc_id]
    with pytest.raises(ValueError, match="not as long"):
        TokenShard(pa.BufferReader(content[:-2]))


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "ids"),
        get_tokenizer_path(queries.BYTE_TOKENIZER),
    )
    write_token_shards(*args)
    assert read_token_shards(spark, str(tmp_path / "ids")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(*args)


def test_query_offsets_and_checksums_match_library(spark, half_year_dir):
    docs = (
        queries.read_table(spark, half_year_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = build_expected_shard_rows(queries.BYTE_TOKENIZER, docs)
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in rows]
    assert_same_rows(queries.token_offsets(spark, half_year_dir), expected)
