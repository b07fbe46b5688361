"""Sample reloads after data corrections or field protocol changes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from hydrospark.operators.corrections import apply_corrections, get_corrected_cells
from hydrospark.operators.sample_rain import STATION_DATE
from hydrospark.plans import medallion, tables
from hydrospark.schemas import DAILY_MM, STATION
from hydrospark.sources.warehouse import SchemaMismatchError, Table, Warehouse


@dataclass(frozen=True)
class WriteReport:
    """Outcome of `overwrite_with_schema_check` and the resulting table statistics."""

    outcome: str
    row_count: int
    column_count: int
    sites: int


def reload_corrected(
    warehouse: Warehouse,
    base_load: int,
    reports: DataFrame,
    notes: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Apply corrections to a stored version of the parsed samples and rebuild all layers.

    The reload is idempotent: it always reads ``base_load`` and writes version ``base_load + 1``,
    so a retry neither swaps values back nor adds a version. Returns an audit trail of the changed
    cells, each with the daily rainfall from its rebuilt gold row.
    """
    versions = medallion.sample_versions(warehouse)
    base = versions.read(base_load)
    note = f"load {base_load} with reported swaps undone and labels filled from field notes"
    versions.reload_snapshot(
        apply_corrections(base, reports, notes), base_load + 1, loaded_at, note
    )

    warehouse.replace_table(versions.read(base_load + 1), tables.BRONZE_SAMPLES)
    medallion.publish_silver_samples(warehouse)
    daily_rain = (
        medallion.publish_gold(warehouse).select(*STATION_DATE, DAILY_MM).distinct()
    )

    cells = get_corrected_cells(base, reports, notes)
    return cells.join(daily_rain, STATION_DATE, "left").select(
        *cells.drop(STATION).columns, DAILY_MM
    )


def overwrite_with_schema_check(
    warehouse: Warehouse, samples: DataFrame, table: Table, replace_schema: bool = False
) -> WriteReport:
    """Overwrite a samples table, rejecting schema changes unless ``replace_schema`` is set.

    The outcome is ``created``, ``overwritten``, ``replaced`` or ``refused``. A refused write leaves
    the table unchanged.
    """
    outcome = "replaced" if replace_schema else "overwritten"
    if not warehouse.exists(table):
        outcome = "created"
    write = warehouse.replace_table if replace_schema else warehouse.overwrite_table
    try:
        write(samples, table)
    except SchemaMismatchError:
        outcome = "refused"
    stored = warehouse.read_table(table)
    row_count, site_count = stored.agg(count("*"), count_distinct("site_id")).first()
    return WriteReport(outcome, row_count, len(stored.columns), site_count)
