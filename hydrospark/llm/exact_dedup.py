"""Sort-based exact deduplication.

The normalised bytes are range-partitioned using sampled boundaries, Spark's external sort makes
equal texts adjacent, and adjacent rows are compared in full. Equality never relies on a hash.

The partition key also includes each row's rank among its duplicates, so a duplicate group of any
size can be split across as many tasks as needed. Runs at batch boundaries are merged afterwards,
again by comparing their full content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    substring,
    xxhash64,
)

from hydrospark.distributed.joins import join_aggregate
from hydrospark.llm import batches, tasks
from hydrospark.llm.frames import filter_by_row_keys, row_key, materialize_parquet

WHITESPACE = " \t\n\v\f\r"

# Partition on a prefix of this length plus a full-text checksum to keep the boundary sample small.
_SPLITTER_BYTES = 24


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text. Null becomes an empty string."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return coalesce(text, lit(""))


def find_exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    content: Column | None = None,
    prefer: Column | None = None,
) -> DataFrame:
    """Group exact duplicates and select one row to keep from each group.

    Returns each row's id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``key``.

    Rows are duplicates if they have equal ``content``, which defaults to the text after
    `remove_whitespace`; null is treated as empty. Exactly one row per group is ``kept``: the one
    with the highest numeric ``prefer`` value, if given, then the smallest id, with nulls last.
    Fully identical rows are treated like any other duplicates. Other columns are ignored, and
    empty input returns no rows.
    """
    content = remove_whitespace(col(text_col)) if content is None else content
    rank = lit(0.0) if prefer is None else -prefer.cast("double")
    keyed_df = docs.select(
        coalesce(content.cast("binary"), lit(b"")).alias("content"),
        struct(
            coalesce(rank, lit(float("inf"))).alias("rank"),
            row_key(id_col, text_col).alias("key"),
        ).alias("claim"),
    ).withColumns(
        {
            "lead": substring("content", 1, _SPLITTER_BYTES),
            "checksum": xxhash64("content"),
        }
    )
    sorted_df = (
        keyed_df.repartitionByRange("lead", "checksum", "claim")
        .sortWithinPartitions("lead", "checksum", "content", "claim")
        .select(
            "content",
            "checksum",
            col("claim").withField("row", monotonically_increasing_id()).alias("claim"),
            sha2("content", 256).alias("text_sha256"),
        )
    )
    priority_type = sorted_df.schema["claim"].dataType.simpleString()
    schema = f"claim {priority_type}, text_sha256 string, leader {priority_type}, run_size long, edge binary"
    runs_df = materialize_parquet(
        tasks.map_batches(sorted_df, _label_duplicate_runs, schema), "runs"
    )

    canonical_row = coalesce("winner", "leader")
    runs_df = runs_df.withColumn("run", col("leader.row"))
    return runs_df.join(_merge_boundary_runs(runs_df), "run", "left").select(
        col("claim.key.id").alias(id_col),
        canonical_row["key"]["id"].alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (canonical_row["row"] == col("claim.row")).alias("kept"),
        "text_sha256",
        col("claim.key").alias("key"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    content: Column | None = None,
    prefer: Column | None = None,
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicate_groups`, with all columns unchanged."""
    groups_df = find_exact_duplicate_groups(
        docs, id_col, text_col, content=content, prefer=prefer
    )
    return filter_by_row_keys(docs, groups_df.filter("kept"), id_col, text_col)


def _label_duplicate_runs(in_order: tasks.Batches) -> tasks.Batches:
    """Label each row with the first row and size of its run of consecutive duplicates.

    If a run may continue in another batch, its first row retains its content in ``edge``.
    """
    for batch in in_order:
        content = batch["content"]
        checksums = batch["checksum"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[True], content_changed])
        offsets = np.append(np.flatnonzero(is_run_start), len(batch))
        run_ids = batches.list_parent_indices(offsets)
        starts_boundary_run = is_run_start & np.isin(checksums, checksums[[0, -1]])
        yield pa.record_batch(
            {
                "claim": batch["claim"],
                "text_sha256": batch["text_sha256"],
                "leader": batch["claim"].take(offsets[run_ids]),
                "run_size": np.diff(offsets)[run_ids],
                "edge": content.take(
                    pa.array(np.arange(len(batch)), mask=~starts_boundary_run)
                ),
            }
        )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Return the row to keep (``winner``) and ``group_size`` for each ``run`` at a batch boundary."""
    boundary_df = runs_df.filter(col("edge").isNotNull())
    groups_df = boundary_df.groupBy("edge").agg(
        F.min("leader").alias("winner"), F.sum("run_size").alias("group_size")
    )
    return join_aggregate(boundary_df.select("edge", "run"), groups_df, ["edge"]).drop(
        "edge"
    )
