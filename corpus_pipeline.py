"""Pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output and the source table directory.
Every stage except the last filters rows and leaves the columns unchanged. Handling of nulls,
duplicates and empty input follows the underlying operator in ``hydrospark.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from hydrospark.llm.exact_dedup import drop_exact_duplicates
from hydrospark.llm.frames import materialize_parquet
from hydrospark.llm.jaccard_join import drop_near_duplicates
from hydrospark.llm.language_id import drop_unidentified, fit_language_model
from hydrospark.llm.mixing import mix_documents
from hydrospark.llm.queries import SENTENCEPIECE_MODEL, read_table
from hydrospark.llm.sentence_pieces import encode_pieces
from hydrospark.llm.storage import get_tokenizer_path
from hydrospark.session import apply_defaults


def identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is uncertain, including any that contain no letters.

    The model is trained on the ``lang`` column. If it is entirely null, all documents are dropped.
    """
    apply_defaults(spark)
    return drop_unidentified(docs, fit_language_model(docs))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace; keep the longest, breaking ties by smallest ID."""
    apply_defaults(spark)
    return drop_exact_duplicates(docs, prefer=coalesce(length("text"), lit(0)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    apply_defaults(spark)
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance token counts across sources, languages and topics."""
    apply_defaults(spark)
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and flag whether the round trip is lossless."""
    apply_defaults(spark)
    encoded = encode_pieces(docs, get_tokenizer_path(SENTENCEPIECE_MODEL), decode=True)
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "ids", lossless.alias("lossless")
    )


STAGES = [
    ("language_id", identified_languages),
    ("exact_dedup", without_exact_copies),
    ("ngram_jaccard_join", without_near_copies),
    ("source_mixing", mixed_sources),
    ("sentencepiece", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
