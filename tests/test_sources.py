"""Tests for CSV reading and table storage. The malformed files are synthetic."""

from __future__ import annotations

import csv
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from hydrospark.sources import batch_table
from hydrospark.sources.monthly_table import MonthlyTable
from hydrospark.sources.warehouse import SchemaMismatchError, Table, Warehouse
from tests.compare import assert_same_rows
from tests.faults import Stopped, stop_halfway

HEADER = "nomeEstacao;datahora;valorMedida"
NUMBERS_TABLE = Table("silver.numbers")


def test_overwrite_enforces_schema_and_replace_allows_schema_change(spark, warehouse):
    warehouse.overwrite_table(spark.sql("SELECT 1 AS a, 'x' AS b"), NUMBERS_TABLE)
    warehouse.overwrite_table(spark.sql("SELECT 'y' AS b, 2 AS a"), NUMBERS_TABLE)
    for columns in ("2.5 AS a, 'z' AS b", "3 AS a", "3 AS a, 'z' AS b, 4 AS c"):
        with pytest.raises(SchemaMismatchError):
            warehouse.overwrite_table(spark.sql(f"SELECT {columns}"), NUMBERS_TABLE)
    assert warehouse.read_table(NUMBERS_TABLE).collect() == [(2, "y")]
    warehouse.replace_table(spark.sql("SELECT 4 AS c"), NUMBERS_TABLE)
    assert warehouse.read_table(NUMBERS_TABLE).collect() == [(4,)]


def test_replace_table_preserves_latest_comments(spark, warehouse):
    warehouse.replace_table(spark.sql("SELECT 1 AS a, 2 AS b"), NUMBERS_TABLE)
    warehouse.comment_table(NUMBERS_TABLE, "It's a table")
    warehouse.comment_columns(NUMBERS_TABLE, {"a": "draft", "b": "dropped later"})
    warehouse.comment_columns(NUMBERS_TABLE, {"a": "final"})
    warehouse.replace_table(spark.sql("SELECT 1.5 AS a, 3 AS c"), NUMBERS_TABLE)
    assert warehouse.comments(NUMBERS_TABLE) == ("It's a table", {"a": "final"})


@pytest.mark.parametrize(
    "table",
    [
        NUMBERS_TABLE,
        Table("gold.days", month_of="day"),
        Table("bronze.loads", partition=("n", "bigint")),
    ],
)
def test_read_table_recovers_table_missing_from_catalog(spark, warehouse, table):
    df = spark.sql(
        "SELECT * FROM VALUES (DATE '2025-01-01', 1L), (NULL, 2L) AS t (day, n)"
    )
    new_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.prefix}later")
    with pytest.raises(LookupError):
        new_warehouse.read_table(table)
    warehouse.replace_table(df, table)
    assert new_warehouse.read_table(table).dtypes == df.dtypes
    assert_same_rows(new_warehouse.read_table(table), df)


def test_warehouse_roots_cannot_share_prefix(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(
            spark, str(tmp_path / "elsewhere"), warehouse.prefix.removesuffix("_")
        )


class TestMonthlyTable:
    ROWS = [
        (date(2025, 1, 1), 1),
        (date(2025, 1, 2), 1),
        (date(2025, 2, 1), 1),
        (None, 1),
    ]

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = MonthlyTable(spark, str(tmp_path / "table"), "day date, n int", "day")
        assert table.read().collect() == []
        table.append(spark.createDataFrame(self.ROWS, table.schema))
        return table

    @staticmethod
    def add_one(df):
        return df.withColumn("n", col("n") + 1)

    def test_update_does_not_rewrite_other_partitions(self, table, tmp_path):
        february_files = set((tmp_path / "table" / "month_key=202502").iterdir())
        table.update([202501, 0], self.add_one)
        assert [row.n for row in table.read().orderBy("day").collect()] == [2, 2, 2, 1]
        assert (
            set((tmp_path / "table" / "month_key=202502").iterdir()) == february_files
        )

    def test_update_with_change_id_is_idempotent(self, table):
        with stop_halfway(), pytest.raises(Stopped):
            table.update([202501], self.add_one, change_id=7)
        for _ in range(2):
            table.update([202501], self.add_one, change_id=7)
        assert [row.n for row in table.read().orderBy("day").collect()] == [1, 2, 2, 1]

    def test_interrupted_update_is_rolled_back_before_next_update(self, table):
        with stop_halfway(), pytest.raises(Stopped):
            table.update([202501], self.add_one)
        assert table.read().count() < len(self.ROWS)
        table.update([202502], self.add_one)
        assert [row.n for row in table.read().orderBy("day").collect()] == [1, 1, 1, 2]


def test_batches_are_counted_once_across_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    def sum_by_site_and_day(df):
        return df.groupBy("site", "day").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(batch_table, "FAN_IN", 2)
    schema = "site int, day date, n long"
    layout = batch_table.PartitionLayout("site", col("day"))
    table = batch_table.BatchTable(
        spark, str(tmp_path), schema, sum_by_site_and_day, layout
    )
    batch_df = spark.sql(
        "VALUES (1, DATE '2025-01-01', 1L), (2, NULL, 1L) AS t (site, day, n)"
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5):
        table.add(batch_df, batch_id)
        assert table.read(near=batch_df.filter("site = 2")).collect() == [
            (2, None, batch_id + 1)
        ]
    assert_same_rows(table.read(before=5), [(1, date(2025, 1, 1), 5), (2, None, 5)])
    assert len(list(tmp_path.glob("of-*"))) == 3
