"""Test language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hydrospark.llm import queries
from hydrospark.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ("aa", "bb", "cc")
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 40, lang), lang) for lang in LANGUAGES * 60 + ("aa",) * 200
    ]
    rows += [(text, None) for text in EDGE_CASE_TEXTS] + [
        (None, "aa"),
        ("1 2 3", "zz"),
        *rows[:1] * 200,
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_documents=200)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, rng.randint(3, 30), lang).upper(), lang)
        for lang in LANGUAGES * 30
    ]
    rows.append(
        (f"{generate_text(rng, 5000, 'aa')} {generate_text(rng, 50_000, 'bb')}", "bb")
    )
    predictions = identify_language(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def test_non_alphabetic_text_is_undetermined_and_unknown_language_is_rejected(
    spark, model
):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "12 + ½ = ?", "日本語のテキスト", "kalomi natu kape"] * 2,
    )
    predictions = identify_language(docs, model).collect()
    assert len(predictions) == docs.count()
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row.score <= 1 and row.rejected == (row.score < 0.8)
    identified = drop_unidentified(docs, model)
    assert identified.columns == docs.columns
    texts = {row.text for row in identified.collect()}
    assert "kalomi natu kape" in texts and not texts & {"日本語のテキスト", None, ""}


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(labelled.repartition(3), max_documents=200)
    assert refitted.languages == LANGUAGES and np.array_equal(
        refitted.votes, model.votes
    )


@pytest.mark.parametrize("filler", ["schung berkeit", "1 2 3"])
def test_minority_language_is_sampled_despite_duplicate_or_non_alphabetic_rows(
    spark, filler
):
    rng = random.Random(2)
    rows = [(generate_text(rng, 20, lang), lang) for lang in ("aa", "bb") * 30] + [
        (filler, "bb")
    ]
    baseline, skewed = (
        fit_language_model(
            spark.createDataFrame(train_rows, LABELLED_SCHEMA), max_documents=40
        )
        for train_rows in (rows, rows + rows[-1:] * 9939)
    )
    assert skewed.languages == ("aa", "bb") and np.array_equal(
        skewed.votes, baseline.votes
    )
    assert np.exp(skewed.log_prior) == pytest.approx([0.003, 0.997])


def test_learns_languages_missed_by_first_scan(spark):
    languages = tuple(f"l{i:02}" for i in range(40))
    rows = [(f"{lang} text {i}", lang) for lang in languages for i in range(30)]
    model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_documents=40
    )
    assert model.languages == languages


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([("ka", None)], ["und"]), ([("ka", "aa")], ["aa"])],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    docs = spark.createDataFrame(rows, LABELLED_SCHEMA)
    predictions = identify_language(docs, fit_language_model(docs)).collect()
    assert [row.lang_pred for row in predictions] == expected


def test_held_out_accuracy_and_single_word_score_calibration(spark, realistic_dir):
    docs = queries.read_table(spark, realistic_dir, "documents")
    predictions = queries.document_languages(spark, realistic_dir).join(docs, "doc_id")
    held_out = predictions.where("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
    assert np.mean([row.rejected for row in held_out]) <= 0.02

    rows = [
        (word, row.lang) for row in held_out for word in row.text.split()[10:200:19]
    ]
    model = fit_language_model(
        docs.where(~docs.doc_id.isin([row.doc_id for row in held_out]))
    )
    word_predictions = identify_language(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model
    ).toPandas()
    for _, group in word_predictions.groupby("rejected"):
        assert (group.lang_pred == group.lang).mean() == pytest.approx(
            group.score.mean(), abs=0.15
        )
