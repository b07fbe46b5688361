"""Parity tests for the BPE encoder and decoder against the sentencepiece library."""

from __future__ import annotations

import copy
import hashlib
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hydrospark.llm import batches, queries
from hydrospark.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from hydrospark.llm.storage import get_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceModel(model_file)


def encode_with_library(model, text):
    return model.library.encode(text or "", add_bos=True, add_eos=True)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text("  ▁\n\raeinst=-é日🌧", max_size=90), min_size=1, max_size=20
    )
)
def test_batch_encoding_matches_library(model, texts):
    encoded = batches.to_list_array(*model.encode(pa.array(texts)))
    assert encoded.to_pylist() == [encode_with_library(model, text) for text in texts]


def test_edge_case_and_duplicate_rows_round_trip(spark, model, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 50_000),
    ]
    rows = encode_pieces(documents(spark, texts), model_file, decode=True).collect()
    assert len(rows) == len(texts) and rows[0].key == "extra"
    for row in rows:
        assert row.ids == encode_with_library(model, row.text) and row.n_tokens == len(
            row.ids
        )
        assert row.decoded == model.library.decode(row.ids)


def test_decoding_arbitrary_ids_matches_library(spark, model, model_file):
    rng = random.Random(1)
    candidate_ids = [0, *range(3, 300), model.library.piece_to_id("▁")]
    sequences = [
        [1] * (n % 2) + rng.choices(candidate_ids, k=n % 9) + [2] for n in range(300)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, [], None]], "ids array<int>"
    )
    for row in decode_pieces(ids_df, model_file).collect():
        assert row.decoded == model.library.decode(row.ids or [])
    invalid_ids_df = spark.sql("SELECT array(-1, NULL, 99999) AS ids")
    assert decode_pieces(
        invalid_ids_df, model_file
    ).first().decoded == model.library.decode([0, 0, 0])


def test_check_raises_on_library_mismatch(model):
    texts = pa.array(["one text", "another"])
    ids, offsets = model.encode(texts)
    ids[-2] += 1
    with pytest.raises(RuntimeError, match="another"):
        model.check(texts, ids, offsets, None, 1)


def test_mismatch_in_any_row_fails_job(spark, model, model_file):
    # Inject a synthetic fault that only affects text encoded with byte fallback.
    faulty_model = copy.copy(model)
    faulty_model.byte_ids = np.roll(model.byte_ids, 1)
    docs = documents(spark, ["one text", "rare \U0010fffd", "another"]).coalesce(1)
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", return_value=sc.broadcast(faulty_model)):
        encoded = encode_pieces(docs, model_file)
    with pytest.raises(PythonException, match="encodes 'rare"):
        encoded.collect()


def test_empty_table_returns_no_rows(spark, model_file):
    assert encode_pieces(documents(spark, []), model_file).collect() == []


def test_round_trip_query_digests_match_library(spark, model, realistic_dir):
    def build_expected_row(doc_id, text):
        ids = encode_with_library(model, text)
        contents = np.array(ids, "<u4"), model.library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    docs = (
        queries.read_table(spark, realistic_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.piece_round_trip(spark, realistic_dir),
        [build_expected_row(*d) for d in docs],
    )
