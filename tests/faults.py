"""Fault injection helpers that fail a job partway through a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame

from hydrospark.sources.batch_table import BatchTable
from hydrospark.sources.monthly_table import MonthlyTable


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_halfway() -> Iterator[None]:
    """Make `MonthlyTable` writes fail after writing a single row.

    For an overwrite, the month's other rows are lost.
    """

    def inject_failure(write):
        def write_one_row(table: MonthlyTable, df: DataFrame) -> None:
            write(table, df.limit(1))
            raise Stopped

        return write_one_row

    with patch.multiple(
        MonthlyTable,
        append=inject_failure(MonthlyTable.append),
        overwrite_months=inject_failure(MonthlyTable.overwrite_months),
    ):
        yield


@contextmanager
def stop_within_batch(table_name: str) -> Iterator[None]:
    """Make a micro-batch fail after writing a single row to the named table."""
    original_add = BatchTable.add

    def add_one_row(table: BatchTable, df: DataFrame, batch_id: int) -> None:
        if not table.path.endswith(table_name):
            return original_add(table, df, batch_id)
        original_add(table, df.limit(1), batch_id)
        raise Stopped

    with patch.object(BatchTable, "add", add_one_row):
        yield
