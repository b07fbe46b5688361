"""A log-structured Parquet table whose write cost is roughly proportional to micro-batch size.

Each batch writes only its own rows, to its own directory. Compaction is tiered: every eighth batch
also merges the previous seven directories, every 64th the seven compacted ones too, and so on. The
active directories therefore follow from the base-8 digits of the batch count, and a replayed batch
finds its inputs unchanged and overwrites its own directory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from hydrospark.sources import files
from hydrospark.sources.monthly_table import MONTH, create_empty_df, month_key

FAN_IN = 8
BUCKETS = 1024
ROWS_PER_PAGE = 1000

_NULL_DAY_KEY = -(2**31)


@dataclass(frozen=True)
class PartitionLayout:
    """File layout for lookups by ``day`` and by hash bucket of the station or site column."""

    owner: str
    day: Column

    def place(self) -> dict[str, Column]:
        """Return expressions for the month partition key and the sort keys within a partition."""
        return {
            MONTH: month_key(self.day),
            "_day": coalesce(unix_date(self.day), lit(_NULL_DAY_KEY)),
            "_bucket": pmod(F.hash(self.owner), BUCKETS),
        }

    def arrange(self, rows: DataFrame, in_ranges: bool) -> DataFrame:
        """Add the `place` columns and sort by them, splitting large months across tasks.

        ``in_ranges`` uses range partitioning so that a month's files do not overlap and a lookup
        reads a page from one file instead of every file. Sampling the range bounds evaluates the
        input twice, which is worthwhile for long-lived directories.
        """
        layout_columns = self.place()
        if in_ranges:
            partitioned_df = rows.withColumns(layout_columns).repartitionByRange(
                *layout_columns, xxhash64(*rows.columns)
            )
        else:
            partitioned_df = (
                rows.withColumn(MONTH, layout_columns[MONTH])
                .hint("rebalance", MONTH)
                .withColumns(layout_columns)
            )
        return partitioned_df.sortWithinPartitions(*layout_columns)


@dataclass(frozen=True)
class BatchTable:
    """A table stored under ``path``. Every batch must call `add` once, in order, starting at 0.

    ``merge`` combines rows across batches, for example by reducing partial sums to totals.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    layout: PartitionLayout | None = None

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows. They become visible to readers only after the write completes."""
        old_dirs = self._folders(batch_id)
        new_dirs = self._folders(batch_id + 1)
        [target_dir], dirs_to_compact = new_dirs - old_dirs, old_dirs - new_dirs
        existing_df = self._scan(dirs_to_compact)
        rows = existing_df.unionByName(rows)
        rows = (self._merged(rows) if dirs_to_compact else rows).to(existing_df.schema)
        writer = rows.write
        if self.layout:
            writer = (
                self.layout.arrange(rows, in_ranges=bool(dirs_to_compact))
                .write.partitionBy(MONTH)
                .option("parquet.page.row.count.limit", ROWS_PER_PAGE)
            )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            target_dir
        )
        files.write_text(self.spark, self._count_file, str(batch_id + 1))

    def read(
        self, near: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the merged rows of all committed batches, or of those with IDs below ``before``.

        If ``near`` is given, read only the days and buckets that occur in it: other month
        partitions are never listed, and Parquet statistics prune the remaining pages.
        """
        if before is None:
            before = int(files.read_text(self.spark, self._count_file, default="0"))
        batch_dirs = self._folders(before)
        if near is None or not batch_dirs:
            return self._merged(self._scan(batch_dirs))
        # Safe to collect: these sets are bounded by the date range and the bucket count.
        months, days, buckets = near.agg(
            *map(collect_set, self.layout.place().values())
        ).first()
        partition_dirs = (
            files.join_path(path, f"{MONTH}={month}")
            for path in batch_dirs
            for month in months
        )
        existing_dirs = [
            path for path in partition_dirs if files.exists(self.spark, path)
        ]
        return self._merged(
            self._scan(
                existing_dirs, col("_day").isin(days) & col("_bucket").isin(buckets)
            )
        )

    @property
    def _count_file(self) -> str:
        return files.join_path(self.path, "_BATCHES")

    def _folders(self, batch_count: int) -> set[str]:
        batch_dirs, batches_per_dir = set(), 1
        while batches_per_dir <= batch_count:
            slots = range(batch_count // batches_per_dir % FAN_IN)
            batch_dirs |= {
                files.join_path(self.path, f"of-{batches_per_dir}-batches-{slot}")
                for slot in slots
            }
            batches_per_dir *= FAN_IN
        return batch_dirs

    def _scan(self, paths: Iterable[str], predicate: Column | None = None) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, _day int, _bucket int")
        rows = reader.parquet(*sorted(paths), recursiveFileLookup=True)
        return (rows if predicate is None else rows.filter(predicate)).drop(
            "_day", "_bucket"
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows).select(*rows.columns) if self.merge else rows
