"""Validate rain data at ingestion and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hydrospark.distributed.execution import run_concurrently
from hydrospark.operators.cleaning import validate_readings
from hydrospark.operators.register import backfill_register
from hydrospark.plans import tables
from hydrospark.schemas import DEPTH, RAW_TIME, READING_TIME
from hydrospark.session import setting
from hydrospark.sources import bulletins
from hydrospark.sources.warehouse import Warehouse


class UnreadableReadingError(ValueError):
    """Raised in strict mode when a gauge line's timestamp or value cannot be parsed."""


def quarantine_readings(
    warehouse: Warehouse, gauge_lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Write gauge lines as valid or quarantined in one pass, and return the quarantined rows.

    If ``strict``, check for unparseable cells first. Finding one raises `UnreadableReadingError`
    and leaves the stored table unchanged.
    """
    validated = validate_readings(gauge_lines)
    reason = col("reason")
    if strict:
        unparseable_time = (reason == "bad_time") & col(RAW_TIME).isNotNull()
        if bad_row := validated.filter(
            unparseable_time | (reason == "bad_value")
        ).first():
            raise UnreadableReadingError(f"unreadable cell in {bad_row}")
    outcome = when(reason.isNull(), "valid").otherwise("quarantined")
    # Allow more concurrent writers than there are outcomes, or each task sorts its rows first.
    with setting(warehouse.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        warehouse.replace_table(
            validated.withColumn("outcome", outcome), tables.VALIDATED_READINGS
        )
    return _read_by_outcome(warehouse, "quarantined").drop(READING_TIME, DEPTH)


def read_valid_readings(warehouse: Warehouse) -> DataFrame:
    """Read the lines that `quarantine_readings` marked valid, with raw and parsed columns."""
    return _read_by_outcome(warehouse, "valid").drop("reason")


def ingest_bulletins(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append a batch's accepted lines to bronze, quarantine the rest, and return the accepted lines.

    Lines retain all their ``cells``. Earlier batches are preserved, and re-ingestion is idempotent.
    """
    bulletin_keys = ["file_name", "received_at"]
    accepted = bulletins.accepted_lines(batch, all_columns=True)
    rejected = bulletins.rejections(batch)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_unseen(
            accepted, tables.BULLETIN_LINES, [*bulletin_keys, "line_no"]
        ),
        lambda: warehouse.append_unseen(
            rejected, tables.BULLETIN_QUARANTINE, [*bulletin_keys, "line_no"]
        ),
    )
    return warehouse.read_table(tables.BULLETIN_LINES).join(
        batch, bulletin_keys, "semi"
    )


def refresh_register(warehouse: Warehouse, gauges: DataFrame) -> DataFrame:
    """Publish the station register, backfilled from all bulletins ingested so far."""
    register = backfill_register(gauges, warehouse.read_table(tables.BULLETIN_LINES))
    warehouse.replace_table(register, tables.GAUGE_REGISTER)
    return warehouse.read_table(tables.GAUGE_REGISTER)


def _read_by_outcome(warehouse: Warehouse, outcome: str) -> DataFrame:
    readings = warehouse.read_table(tables.VALIDATED_READINGS)
    return readings.filter(col("outcome") == outcome).drop("outcome")
