"""A Parquet table partitioned by month, so that updates rewrite only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, month, year

from hydrospark.sources import files

MONTH = "month_key"
_NULL_MONTH_KEY = 0


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def month_key(date_column: Column | str) -> Column:
    """Return the month partition key of a date or timestamp, such as 202501."""
    return coalesce(year(date_column) * 100 + month(date_column), lit(_NULL_MONTH_KEY))


def collect_month_keys(df: DataFrame, date_column: str) -> list[int]:
    """Collect the distinct month keys in ``df``. The result size is bounded by the date range."""
    return sorted(
        row[0] for row in df.select(month_key(date_column)).distinct().collect()
    )


def build_monthly_writer(df: DataFrame, date_column: str) -> DataFrameWriter:
    """Build a month-partitioned writer that produces evenly sized files sorted by date.

    Large months are split across tasks.
    """
    return (
        df.withColumn(MONTH, month_key(date_column))
        .hint("rebalance", MONTH)
        .sortWithinPartitions(MONTH, date_column)
        .write.format("parquet")
        .partitionBy(MONTH)
    )


class MonthlyTable:
    """A month-partitioned table stored under ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.date_column = date_column
        self._saved_rows = files.join_path(path, "_undo", "rows")

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``months``. A missing table reads as empty."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(f"{self.schema}, {MONTH} int").parquet(self.path)
        if months is not None:
            df = df.filter(col(MONTH).isin(list(months)))
        return df.drop(MONTH)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        build_monthly_writer(df, self.date_column).mode("append").save(self.path)

    def overwrite_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``, leaving the others unchanged."""
        writer = build_monthly_writer(df, self.date_column)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )

    def update(
        self,
        months: Sequence[int],
        transform: Callable[[DataFrame], DataFrame],
        change_id: int | str | None = None,
    ) -> None:
        """Rewrite the given months by applying ``transform``, which must not leave any empty.

        Overwriting Parquet directories is not atomic, so the rows are backed up first and the
        update reads from the backup. Retrying the latest ``change_id`` reuses that backup, which
        makes even an additive update idempotent.
        """
        if not months:
            return
        started_marker = self._marker(
            f"STARTED_{uuid.uuid4().hex if change_id is None else change_id}"
        )
        if not files.exists(self.spark, started_marker):
            self.recover()
            self.read(months).write.mode("overwrite").parquet(self._saved_rows)
            files.touch(self.spark, self._marker("SAVED"))
            files.touch(self.spark, started_marker)
        self.overwrite_months(transform(self._read_saved()))
        files.touch(self.spark, self._marker("FINISHED"))

    def recover(self) -> None:
        """Roll back an interrupted `update` by restoring its months from the backup."""
        saved_marker = self._marker("SAVED")
        finished_marker = self._marker("FINISHED")
        if files.exists(self.spark, saved_marker) and not files.exists(
            self.spark, finished_marker
        ):
            self.overwrite_months(self._read_saved())
            files.touch(self.spark, finished_marker)

    def _read_saved(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._saved_rows)

    def _marker(self, name: str) -> str:
        return files.join_path(self._saved_rows, f"_{name}")
