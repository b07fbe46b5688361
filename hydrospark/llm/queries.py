"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables.

Where a result, or its model-independent part, can be expressed in plain SQL, ``sql/`` contains an
equivalent DuckDB query. The tests compare the two outputs.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, when

from hydrospark.distributed.execution import create_scratch_dir
from hydrospark.distributed.joins import join_aggregate
from hydrospark.llm import storage, warc
from hydrospark.llm.exact_dedup import find_exact_duplicate_groups
from hydrospark.llm.frames import in_fold, materialize_parquet
from hydrospark.llm.jaccard_join import find_near_duplicate_groups
from hydrospark.llm.language_id import fit_language_model, identify_language
from hydrospark.llm.lm_scoring import score_documents
from hydrospark.llm.mixing import (
    DEFAULT_DIMENSIONS,
    add_token_count_and_topic,
    fit_mixture,
)
from hydrospark.llm.sentence_pieces import encode_pieces
from hydrospark.llm.token_shards import read_token_shards, write_token_shards
from hydrospark.llm.web_archive import PAGE_ID_FIELD, WebArchive
from hydrospark.session import apply_defaults
from hydrospark.sources import files

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

_SMALL_FILE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages`` or ``conversations``.

    A table stored as a single small file is repartitioned across all cores, since it would
    otherwise be processed by one task.
    """
    uri = files.join_path(data_dir, f"{name}.parquet")
    df = apply_defaults(spark).read.parquet(files.escape_glob(uri))
    file_system, path = files.resolve_hadoop_path(spark, uri)
    status = file_system.getFileStatus(path)
    if status.isFile() and status.getLen() <= _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def get_validation_sql(name: str) -> str:
    """Load the named DuckDB query, which expects views named after the corpus tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and their decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = encode_pieces(
        docs, storage.get_tokenizer_path(SENTENCEPIECE_MODEL), packed=True, decode=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and ``kept`` flags that rebalance source, language and topic."""
    features_df = add_token_count_and_topic(read_table(spark, data_dir, "documents"))
    features_df = materialize_parquet(
        features_df.select("doc_id", *DEFAULT_DIMENSIONS, "n_tokens"), "described"
    )
    return fit_mixture(features_df).sample(features_df)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pages in a content-addressed archive, export it to WARC and read the records back."""
    scratch_dir = create_scratch_dir(spark, "warc")
    archive = WebArchive(spark, files.join_path(scratch_dir, "archive"))
    archive.store_pages(read_table(spark, data_dir, "pages"))
    warc.write_warc(archive.records(), files.join_path(scratch_dir, "files"))
    records = warc.read_warc(spark, files.join_path(scratch_dir, "files")).select(
        warc.field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        warc.field("WARC-Type").alias("record_type"),
        coalesce(warc.field("WARC-Refers-To"), warc.field("WARC-Record-ID")).alias(
            "response"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(col("payload")).alias("payload_digest"),
    )
    records = materialize_parquet(records, "records")
    is_revisit = col("record_type") == "revisit"
    responses = (
        records.filter(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("page_id", "first")
    )
    pages = records.select("page_id", "record_type", "response")
    return join_aggregate(pages, responses.distinct(), ["response"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("first")).alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, preferring the longest in each group."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicate_groups(
        docs, prefer=coalesce(length("text"), lit(0))
    ).drop("key")


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the binary token shards and a checksum of its stored ids."""
    shard_dir = files.join_path(create_scratch_dir(spark, "tokens"), "shards")
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(docs, shard_dir, storage.get_tokenizer_path(BYTE_TOKENIZER))
    return read_token_shards(spark, shard_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), ~in_fold("doc_id", 1)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), ngram=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the corpus from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 0)
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
