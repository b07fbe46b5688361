"""Test the GRU against a token-by-token reference, and corpus scoring on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hydrospark.llm import batches, gru, queries
from hydrospark.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, fetch_sql_rows

BASELINE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture(scope="module")
def weights():
    initial_weights = gru.init_weights(np.ones(gru.VOCAB_SIZE), 0)
    return initial_weights + np.random.default_rng(0).normal(
        0, 0.3, len(initial_weights)
    )


def compute_reference_log_likelihood(flat_weights, token_ids):
    w = gru.unpack_weights(flat_weights)
    state = np.zeros(gru.HIDDEN_SIZE)
    prev_id = gru.EOS_ID
    total = 0.0
    for token_id in token_ids:
        state = state * (prev_id != gru.EOS_ID)
        input_proj = (
            w["input"] @ w["embedding"][:, prev_id] + w["gate_bias"][:, 0]
        ).reshape(3, -1)
        hidden_proj = (w["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(token_id, gru.MEMBERS)
        class_logits = w["class"] @ state + w["class_bias"][:, 0]
        member_logits = w["member"][class_id] @ state + w["member_bias"][class_id, :, 0]
        total += class_logits[class_id] - np.logaddexp.reduce(class_logits)
        total += member_logits[member_id] - np.logaddexp.reduce(member_logits)
        prev_id = token_id
    return total


def test_hidden_state_resets_only_at_document_boundaries(weights):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, gru.VOCAB_SIZE, n), gru.EOS_ID]
        for n in [0, 0, 3000, *range(70), 0]
    ]
    offsets = batches.lengths_to_offsets([len(seq) for seq in sequences])
    actual = gru.compute_log_likelihoods(weights, np.concatenate(sequences), offsets)
    assert actual == pytest.approx(
        [compute_reference_log_likelihood(weights, seq) for seq in sequences]
    )


def test_gradient_matches_finite_differences(weights):
    sequences = np.array([[5, 900, 0, 77, 5, 40], [33, 33, 1000, 0, 1, 2]])
    inputs = np.pad(sequences.T, ((1, 0), (0, 0)))[:-1]
    mask = np.arange(6)[:, None] < [6, 4]
    gradient, _ = gru.compute_gradient(
        weights, inputs, sequences.T, mask, np.zeros((gru.HIDDEN_SIZE, 2))
    )

    def loss(flat_weights):
        return -sum(
            compute_reference_log_likelihood(flat_weights, seq)
            for seq in (sequences[0], sequences[1, :4])
        )

    for name in gru.unpack_weights(weights):
        delta = np.zeros_like(weights)
        param_delta = gru.unpack_weights(delta)[name]
        param_delta[:] = np.random.default_rng(2).normal(0, 1e-6, param_delta.shape)
        assert 2 * gradient @ delta == pytest.approx(
            loss(weights + delta) - loss(weights - delta), 1e-4
        )


def compute_reference_baseline(docs):
    sequences = [[*(text or "").encode().lower().split(), None] for _, text in docs]
    held_out = [doc_id is None or doc_id % 4 == 0 for doc_id, _ in docs]
    counts = Counter(
        token
        for seq, is_held_out in zip(sequences, held_out)
        if not is_held_out
        for token in seq
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, _), seq, is_held_out in zip(docs, sequences, held_out):
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in seq
        )
        yield doc_id, is_held_out, len(seq), sum(
            token in counts for token in seq
        ), counts.total(), base_score


def test_counts_are_exact_for_broadcast_and_joined_words(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        generate_text(rng, 20_000),
        *(generate_text(rng, 80, "cc") for _ in range(40)),
    ]
    ids = [rng.choice([None, 1, *range(n, n + 9)]) for n in range(len(texts))]
    docs = documents(spark, texts, ids)
    rows = score_documents(docs, col("doc_id") % 4 > 0, broadcast_words=1).collect()
    assert_same_rows(
        [row[:-1] for row in rows], compute_reference_baseline(list(zip(ids, texts)))
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(0)
    texts = [[f"w{(start + n) % 12}" for n in range(60)] for start in range(600)]
    texts += [texts[0], rng.sample(texts[0], 60)]
    docs = documents(spark, [" ".join(text) for text in texts]).coalesce(2)
    scored = score_documents(docs, col("doc_id") < 600)
    ordered, shuffled = sorted(scored.where("held_out").collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert all(
        a < b
        for a, b in pairwise([shuffled.score, ordered.base_score, 3 * ordered.score])
    )


def test_scoring_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(documents(spark, ["two words"]), lit(False)).collect()
    assert row[:-1] == (0, True, 3, 0, 0, pytest.approx(0)) and row.score < 0
    assert score_documents(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_beats_baseline_on_held_out_text(
    spark, realistic_dir
):
    scored = queries.document_likelihoods(spark, realistic_dir)
    assert_same_rows(
        scored.select(*BASELINE_COLUMNS),
        fetch_sql_rows(realistic_dir, "unigram_scores"),
    )
    held_out = scored.where("held_out").toPandas()
    assert (held_out.score > held_out.base_score).mean() > 0.95
