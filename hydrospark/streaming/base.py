"""Base class and helpers for streaming jobs: checkpointing and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from hydrospark.distributed.execution import cached
from hydrospark.distributed.joins import filter_new_rows
from hydrospark.sources import files
from hydrospark.sources.batch_table import BatchTable, PartitionLayout

MergeFn = Callable[[DataFrame], DataFrame]


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same ID. For exactly-once
    semantics, `apply` must be idempotent regardless of where the previous attempt stopped.
    """

    # Source tables passed to `prepare` as streams, and to the constructor as static DataFrames.
    STREAMED_TABLES: tuple[str, ...] = ("rain_readings",)
    STATIC_TABLES: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Parse, filter and project the sources into one stream using stateless transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is the trigger interval. If omitted, process all available data and stop.
        """
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", files.join_path(self.folder, "progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the `result`."""
        self.start(*streams).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        merge_fn: MergeFn | None = None,
        layout: PartitionLayout | None = None,
    ) -> BatchTable:
        """Return a `BatchTable` stored under the job's directory."""
        return BatchTable(
            self.spark, files.join_path(self.folder, name), schema, merge_fn, layout
        )


def merge_aggregates(
    keys: Sequence[str], **agg_fns: Callable[[str], Column]
) -> MergeFn:
    """Build a merge function that combines partial aggregates using one function per column."""
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    return lambda df: df.groupBy(*keys).agg(*agg_exprs)


def merge_latest(keys: Sequence[str]) -> MergeFn:
    """Build a merge function that keeps the row with the highest ``batch_id`` for each key."""

    def get_latest_rows(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), "batch_id").alias("row")
        return df.groupBy(*keys).agg(latest_row).select("row.*")

    return get_latest_rows


def insert_new_keys(
    table: BatchTable, df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Insert rows whose keys are not in any earlier batch. Expects one row per key."""
    # Skip caching for the first batch: it is often a full backlog, needs no lookup and is used once.
    with cached(df) if batch_id else nullcontext():
        table.add(
            filter_new_rows(df, table.read(near=df, before=batch_id), keys), batch_id
        )
