"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hydrospark.llm.queries import get_validation_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "A",
    "two words",
    "Two  WORDS ",
    "  leading and trailing   ",
    "line\nbreaks \n\n and\r\n returns \r",
    "▁marks ▁▁ in▁ the text▁",
    "wide  spaces   and　 \u0085 more       end\x1c \x1f  x",
    "é è ç ñ ü ß İ É  àà  日本語  のテキスト 🌧🌧 \U0010fffd �",
    "<s> </s> <unk> <0x41> a  <|endoftext|>  b<|endoftext|>",
    "it's they're  'll 12345 3.14 !!! ???",
    "nul\x00byte \x00",
    " " * 70,
    "x" * 5000,
    "unbrokenwordwithoutanyspace" * 300,
    "ha " * 2000,
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "n_tokens",
    "score",
    "content",
    "size",
    "kept",
    "cell",
    "place",
    "part",
)

_SYLLABLES = {
    "aa": ("ka", "lo", "mi", "na", "tu", "pe"),
    "bb": ("sch", "ung", "ber", "keit", "ö", "tz"),
    "cc": ("eau", "é", "qui", "ment", "ç", "oi"),
}


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    """Generate `count` random words in a synthetic language."""
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "aa") -> str:
    """Generate a text of `count` space-separated random words."""
    return " ".join(words(rng, count, language))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns. IDs default to 0, 1, 2, ..."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CONFLICTING_COLUMNS` to check that operators handle name collisions."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def fetch_sql_rows(data_dir: str, query_name: str) -> list[tuple]:
    """Run the named corpus validation query in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(get_validation_sql(query_name)).fetchall()


@contextmanager
def scattered(spark: SparkSession) -> Iterator[None]:
    """Simulate a large table: tiny Arrow batches, no partition coalescing and no auto-broadcast."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
