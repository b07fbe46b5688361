"""Tests that raking matches the target marginals and sampling follows the fitted probabilities."""

from __future__ import annotations

import random

import pytest

from hydrospark.llm import queries
from hydrospark.llm.mixing import add_token_count_and_topic, fit_mixture, mix_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

METADATA_SCHEMA = "doc_id long, source string, lang string, topic long, n_tokens long"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1, "absent": 9},
    "lang": {"aa": 0.6, "bb": 0.4},
    "topic": {0: 1, 1: 1},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    rows = [(None, "web", "aa", 0, None), (None, "web", "aa", 0, -5)]
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 6 + ["books", "books", None, "spam"])
        lang = rng.choice(["aa", "bb", "aa" if source == "web" else "bb"])
        rows.append((doc_id, source, lang, int(rng.random() < 0.3), rng.randrange(200)))
    return with_conflicting_columns(spark.createDataFrame(rows, METADATA_SCHEMA))


def compute_token_shares(sample, dimension, weight_col):
    tokens = (sample.n_tokens.clip(0) * sample[weight_col]).groupby(
        sample[dimension].fillna("none")
    )
    return (tokens.sum() / tokens.sum().sum()).to_dict()


def test_raking_matches_all_target_marginals(docs):
    mixture = fit_mixture(docs, targets=TARGETS)
    sample = mixture.sample(docs).toPandas()
    assert mixture.gap <= 1e-3 and len(sample) == docs.count()
    assert sample.probability.between(0, 1).all() and set(sample.cell) == {"extra"}
    expected_shares = TARGETS | {
        "source": {"web": 0.5, "books": 0.25, "none": 0.25, "spam": 0},
        "topic": {0: 0.5, 1: 0.5},
    }
    for dimension, expected in expected_shares.items():
        assert compute_token_shares(sample, dimension, "probability") == pytest.approx(
            expected, abs=1e-3
        )
        assert compute_token_shares(sample, dimension, "kept") == pytest.approx(
            expected, abs=0.02
        )

    repartitioned_sample = (
        mixture.sample(docs.repartition(3))
        .where("kept")
        .dropna(subset="doc_id")
        .toPandas()
    )
    assert set(repartitioned_sample.doc_id) == set(sample.doc_id[sample.kept].dropna())


def test_distributed_raking_matches_local_raking(docs):
    local, distributed = (
        fit_mixture(
            docs, ("source", "lang"), budget=1e5, tolerance=0.02, max_local_cells=limit
        )
        for limit in (100, 0)
    )
    assert_same_rows(
        *(m.cells.select("cell.*", "probability") for m in (local, distributed))
    )
    assert local.gap == pytest.approx(distributed.gap)


def test_flattening_redistributes_small_source_shortfall(spark):
    sizes = {"large": 40_000, "medium": 10_000, "tiny": 10}
    docs = spark.createDataFrame(
        [(0, name, None, None, n) for name, n in sizes.items()], METADATA_SCHEMA
    )
    sample = fit_mixture(docs, budget=9009).sample(docs)
    assert_same_rows(
        sample.select("source", "probability"), zip(sizes, [0.15, 0.3, 0.9])
    )


def test_conflicting_targets_do_not_converge(spark):
    docs = spark.createDataFrame(
        [(0, "web", "aa", 0, 9), (1, "books", "bb", 1, 9)], METADATA_SCHEMA
    )
    mixture = fit_mixture(docs, targets=TARGETS)
    assert mixture.gap > 0.1
    assert all(0 <= row.probability <= 1 for row in mixture.sample(docs).collect())


@pytest.mark.parametrize("rows", [[], [(0, None, None, None, 0)]])
def test_samples_nothing_when_corpus_has_no_tokens(spark, rows):
    docs = spark.createDataFrame(rows, METADATA_SCHEMA)
    assert [row.kept for row in fit_mixture(docs).sample(docs).collect()] == [
        False
    ] * len(rows)


def test_counts_whitespace_tokens_and_assigns_topic_by_keyword(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a rivers gauges RIVERS", "rivers"]
    annotated_rows = add_token_count_and_topic(
        documents(spark, texts), topics=10**6
    ).collect()
    assert [row.n_tokens for row in annotated_rows] == [
        len((t or "").encode().split()) for t in texts
    ]
    topics = {row.text: row.topic for row in annotated_rows}
    assert topics[texts[-2]] == topics["rivers"] != topics["x" * 5000]
    assert topics[None] is topics["two words"] is None


def test_source_mixture_query_rebalances_languages(spark, realistic_dir):
    sample = (
        queries.source_mixture(spark, realistic_dir).toPandas().assign(everything=1)
    )
    before, after = (
        compute_token_shares(sample, "lang", weight_col)
        for weight_col in ("everything", "probability")
    )
    assert max(after.values()) < max(before.values()) - 0.1
    assert 0.5 < sample.kept.mean() < 0.7


def test_mix_documents_preserves_columns_and_avoids_shuffling_text(spark):
    rows = [
        (
            n,
            f"keyword{n % 7} " * (1 + n % 5),
            "ab"[n % 2],
            "xyyy"[n % 4],
            -1,
            "own",
            None,
        )
        for n in range(300)
    ]
    rows += [*rows[:40], (None, None, None, None, None, None, None)]
    base_schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(
        rows, f"{base_schema}, n_tokens long, topic string, kept boolean"
    )
    annotated_df = add_token_count_and_topic(docs)
    sampled_rows = (
        fit_mixture(annotated_df).sample(annotated_df).where("kept").collect()
    )
    sampled_ids = {row.doc_id for row in sampled_rows}
    mixed_df = mix_documents(docs)
    assert 100 < len(sampled_ids) < 260 and mixed_df.dtypes == docs.dtypes
    assert sorted(map(tuple, mixed_df.collect())) == sorted(
        row for row in rows if row[0] in sampled_ids
    )
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert mix_documents(docs.limit(0)).collect() == []
