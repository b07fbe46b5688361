"""Named Parquet tables in the bronze, silver and gold schemas of the session's catalog.

Each table's schema and comments are also saved to a JSON sidecar file next to its directory, so
that a session with an in-memory catalog can restore the table definitions.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from hydrospark.distributed.execution import cached, create_scratch_dir
from hydrospark.distributed.joins import filter_new_rows
from hydrospark.session import GAUGE_PARTITION_SETTINGS, apply_defaults
from hydrospark.sources import files
from hydrospark.sources.monthly_table import (
    MONTH,
    MonthlyTable,
    build_monthly_writer,
    collect_month_keys,
)

LAYERS = ("bronze", "silver", "gold")

_CODEC = "zstd"


class SchemaMismatchError(ValueError):
    """Raised when a write does not match the target table's column names or types."""


@dataclass(frozen=True)
class Table:
    """A table's name, as ``layer.table``, and its partitioning.

    A table is partitioned by the month of the date column ``month_of``, or by the column given in
    ``partition`` as a (name, type) pair. If neither is set, it is unpartitioned.
    """

    name: str
    month_of: str | None = None
    partition: tuple[str, str] | None = None

    @property
    def partition_column(self) -> str | None:
        """The partition column name, or None if the table is unpartitioned."""
        if self.month_of:
            return MONTH
        return self.partition[0] if self.partition else None


class Warehouse:
    """The three layers under one root directory. ``prefix`` namespaces them in a shared catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a prefix may hold only letters, digits and underscores: {prefix!r}"
            )
        self.spark = apply_defaults(spark, GAUGE_PARTITION_SETTINGS)
        self.root = files.qualify_path(spark, str(root))
        self.prefix = f"{prefix}_" if prefix else ""
        for layer in LAYERS:
            self._create_schema(self.prefix + layer, files.join_path(self.root, layer))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, deleted on application exit."""
        return cls(
            spark, create_scratch_dir(spark, "warehouse"), f"scratch_{uuid.uuid4().hex}"
        )

    def catalog_name(self, table: Table) -> str:
        """Return the qualified table name for use in SQL."""
        return self.prefix + table.name

    def location(self, table: Table) -> str:
        """Return the table's data directory."""
        return files.join_path(self.root, *table.name.split("."))

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, registering it if it is only present in storage."""
        return self.spark.catalog.tableExists(self.catalog_name(table)) or self._adopt(
            table
        )

    def read_table(self, table: Table) -> DataFrame:
        """Read a table through the catalog."""
        if not self.exists(table):
            raise LookupError(f"{table.name} has not been written below {self.root}")
        return self.spark.table(self.catalog_name(table)).drop(MONTH)

    def replace_table(self, df: DataFrame, table: Table) -> None:
        """Replace a table's data and schema, keeping comments on it and on retained columns."""
        table_comment, column_comments = (
            self.comments(table)
            if self.exists(table)
            else self._recall(table)["comments"]
        )
        column_metadata = {
            name: {"comment": comment} for name, comment in column_comments.items()
        }
        commented_df = df.select(
            *(
                col(name).alias(name, metadata=column_metadata.get(name, {}))
                for name in df.columns
            )
        )
        self._overwriter(commented_df, table, "static").saveAsTable(
            self.catalog_name(table)
        )
        if table_comment is not None:
            self.comment_table(table, table_comment)
        self._remember(table)

    def overwrite_table(self, df: DataFrame, table: Table) -> None:
        """Create a table or overwrite its data; raise `SchemaMismatchError` if columns differ."""
        self.replace_table(
            self._conform(df, table) if self.exists(table) else df, table
        )

    def overwrite_partitions(self, df: DataFrame, table: Table) -> None:
        """Like `overwrite_table`, but overwrite only the partitions present in ``df``."""
        if self.exists(table):
            self._overwriter(self._conform(df, table), table, "dynamic").save()
            self.refresh(table)
        else:
            self.replace_table(df, table)

    def overwrite_partition(
        self, df: DataFrame, table: Table, partition_value: int
    ) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty."""
        column, data_type = table.partition
        partition_df = df.withColumn(column, lit(partition_value).cast(data_type))
        if self.exists(table):
            partition_dir = files.join_path(
                self.location(table), f"{column}={partition_value:d}"
            )
            writer = (
                self._conform(partition_df, table).drop(column).write.mode("overwrite")
            )
            writer.parquet(partition_dir, compression=_CODEC)
            self.refresh(table)
        else:
            self.replace_table(partition_df, table)

    def append_unseen(self, df: DataFrame, table: Table, keys: Sequence[str]) -> None:
        """Append only rows with new keys to a month-partitioned table. Retries are idempotent."""
        if not self.exists(table):
            self.replace_table(df, table)
            return
        target_table = self.monthly(table)
        with cached(self._conform(df, table)) as incoming_df:
            target_table.append(
                filter_new_rows(
                    incoming_df,
                    target_table.read(collect_month_keys(incoming_df, table.month_of)),
                    keys,
                )
            )
        self.refresh(table)

    def monthly(self, table: Table) -> MonthlyTable:
        """Return a `MonthlyTable` over the table's files. Call `refresh` after updating it."""
        schema = _build_schema_ddl(self.read_table(table))
        return MonthlyTable(self.spark, self.location(table), schema, table.month_of)

    def refresh(self, table: Table) -> None:
        """Sync the catalog with the table's current files and partitions."""
        if table.partition_column:
            self.spark.catalog.recoverPartitions(self.catalog_name(table))
        self.spark.catalog.refreshTable(self.catalog_name(table))

    def comments(self, table: Table) -> tuple[str | None, dict[str, str]]:
        """Return the table comment and any column comments, keyed by column name."""
        column_comments = {
            field.name: field.metadata["comment"]
            for field in self.read_table(table).schema
            if field.metadata.get("comment")
        }
        table_comment = self.spark.catalog.getTable(
            self.catalog_name(table)
        ).description
        return table_comment or None, column_comments

    def comment_table(self, table: Table, comment: str) -> None:
        """Set the table comment."""
        self.spark.sql(
            f"COMMENT ON TABLE {self.catalog_name(table)} IS :comment",
            args={"comment": comment},
        )
        self._remember(table)

    def comment_columns(self, table: Table, comments: Mapping[str, str]) -> None:
        """Set or replace the comments on the given columns."""
        _, existing_comments = self.comments(table)
        for column, comment in comments.items() - existing_comments.items():
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name(table)} ALTER COLUMN `{column}` COMMENT :comment",
                args={"comment": comment},
            )
        self._remember(table)

    def _remember(self, table: Table) -> None:
        metadata = {
            "columns": _build_schema_ddl(self.read_table(table)),
            "comments": self.comments(table),
        }
        files.write_text(
            self.spark, f"{self.location(table)}.json", json.dumps(metadata)
        )

    def _recall(self, table: Table) -> dict:
        metadata_json = files.read_text(
            self.spark, f"{self.location(table)}.json", default=""
        )
        return (
            json.loads(metadata_json)
            if metadata_json
            else {"columns": None, "comments": (None, {})}
        )

    def _create_schema(self, name: str, location: str) -> None:
        if not self.spark.catalog.databaseExists(name):
            self.spark.sql(
                f"CREATE SCHEMA {name} LOCATION :folder", args={"folder": location}
            )
        elif (
            existing_location := self.spark.catalog.getDatabase(name).locationUri
        ) != location:
            raise ValueError(
                f"schema {name} already lies at {existing_location}; choose another prefix"
            )

    def _overwriter(
        self, df: DataFrame, table: Table, partition_mode: str
    ) -> DataFrameWriter:
        if table.month_of:
            writer = build_monthly_writer(df, table.month_of)
        elif table.partition:
            writer = df.write.format("parquet").partitionBy(table.partition_column)
        else:
            writer = df.write.format("parquet")
        return writer.mode("overwrite").options(
            path=self.location(table),
            partitionOverwriteMode=partition_mode,
            compression=_CODEC,
        )

    def _conform(self, df: DataFrame, table: Table) -> DataFrame:
        existing_df = self.read_table(table)
        extra_columns = set(df.dtypes) - set(existing_df.dtypes)
        missing_columns = set(existing_df.dtypes) - set(df.dtypes)
        if extra_columns or missing_columns:
            raise SchemaMismatchError(
                f"{table.name} would gain {sorted(extra_columns)} and lose {sorted(missing_columns)}"
            )
        return df.select(*existing_df.columns)

    def _adopt(self, table: Table) -> bool:
        """Register a fully written table directory that is missing from an in-memory catalog."""
        location = self.location(table)
        if not files.exists(self.spark, files.join_path(location, "_SUCCESS")):
            return False
        metadata = self._recall(table)
        try:
            existing_df = self.spark.read.parquet(location)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            if metadata["columns"] is None:
                return False
            month_ddl = f", {MONTH} int" if table.month_of else ""
            existing_df = self.spark.createDataFrame(
                [], metadata["columns"] + month_ddl
            )
        if table.partition:
            column, data_type = table.partition
            existing_df = existing_df.withColumn(column, col(column).cast(data_type))
        partition_clause = (
            f"PARTITIONED BY ({table.partition_column})"
            if table.partition_column
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.catalog_name(table)} ({_build_schema_ddl(existing_df)}) USING parquet {partition_clause} "
            "LOCATION :folder",
            args={"folder": location},
        )
        self.refresh(table)
        table_comment, column_comments = metadata["comments"]
        self.comment_columns(
            table,
            {k: v for k, v in column_comments.items() if k in existing_df.columns},
        )
        if table_comment is not None:
            self.comment_table(table, table_comment)
        return True


def _build_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
