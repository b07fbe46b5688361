"""Tests for each corpus pipeline stage, using synthetic documents with injected duplicates."""

from __future__ import annotations

import random

import corpus_pipeline
from hydrospark.llm.frames import materialize_parquet
from tests.llm.corpus import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_drops_only_expected_documents(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(rng, 100, lang),
            lang,
            rng.choice(["web"] * 8 + ["books", None]),
        )
        for n, lang in enumerate(["aa", "aa", "bb", "cc"] * 100)
    ]
    rows += [(400, generate_text(rng, 30_000), None, "web")]
    no_language = [
        (500, None, "aa", "web"),
        (501, "", None, None),
        (None, "1 + 2", "bb", "web"),
    ]
    duplicates = [
        rows[0],
        (510, rows[1][1].replace(" ", "\n"), "aa", "web"),
        (511, *rows[2][1:]),
    ]
    near_duplicates = [
        (520, f"{rows[3][1]} qui", "cc", "web"),
        (521, rows[4][1].upper(), "aa", None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(
            rows + no_language + duplicates + near_duplicates, DOCUMENTS_SCHEMA
        )
    )

    ids_by_stage, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_parquet(stage(spark, docs, "unused"), name)
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )

    for actual_ids, expected_rows in zip(
        ids_by_stage,
        [rows + duplicates + near_duplicates, rows + near_duplicates, rows],
    ):
        assert actual_ids == sorted(row[0] for row in expected_rows)
    assert ids_by_stage[3] == ids_by_stage[4] and set(ids_by_stage[3]) < set(
        ids_by_stage[2]
    )

    def compute_retention_rate(source):
        ids = {row[0] for row in rows if row[3] == source}
        return len(ids & set(ids_by_stage[3])) / len(ids)

    assert compute_retention_rate("web") < compute_retention_rate("books")
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in docs.collect())


def test_pipeline_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
