"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, to_json, xxhash64

from hydrospark.distributed.execution import create_scratch_dir
from hydrospark.sources import files


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch storage, so it survives executor loss.

    Unlike a checkpoint, the result supports column pruning.
    """
    path = files.join_path(create_scratch_dir(df.sparkSession, label), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the given struct fields as columns, replacing any columns with the same names."""
    return df.withColumns({name: struct[name] for name in names})


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact key that distinguishes documents even when ids are duplicated or null.

    Keys sort by id, with nulls last. The fields are nullable to match the schema of a stored key;
    otherwise, joining the two would require a cast and an extra shuffle.
    """
    return F.struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).cast("long").alias("id"),
        xxhash64(text_col).alias("text_hash"),
    ).cast("struct<unnamed: boolean, id: long, text_hash: long>")


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each `row_key` in ``keys_df.key``."""
    keyed_df = docs.select(
        row_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )
    tiebreaker = to_json(col("row").dropFields(text_col))
    # Spark also applies this one-row-per-key limit before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated_df = keyed_df.withColumn("place", row_number).filter(col("place") == 1)
    return deduplicated_df.join(keys_df.select("key").distinct(), "key").select("row.*")


def in_fold(id_col: str, fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` is ``fold``; false for null."""
    checksum = crc32(col(id_col).cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
