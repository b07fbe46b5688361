"""Incremental updates to the silver and gold tables for late-arriving rainfall data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from hydrospark.distributed.execution import materialize, run_concurrently
from hydrospark.distributed.joins import broadcast_if_small, prefilter_by_keys
from hydrospark.operators import rainfall
from hydrospark.operators.sample_rain import STATION_DATE, build_quality_fact_by_station
from hydrospark.plans.tables import (
    BULLETIN_TOTALS,
    DAILY_REVISIONS,
    GOLD_FACT,
    SILVER_DAILY,
)
from hydrospark.schemas import (
    DAILY_MM,
    DAY,
    DAYS_SINCE_RAIN,
    RAIN_CONTEXT,
    SAMPLE_DATE,
    SITE,
    STATION,
    STATION_DAY,
)
from hydrospark.session import setting
from hydrospark.sources.monthly_table import month_key, collect_month_keys
from hydrospark.sources.warehouse import Warehouse

_KEY = list(STATION_DAY)


def upsert_daily_rainfall(warehouse: Warehouse, bulletin_lines: DataFrame) -> DataFrame:
    """Upsert accepted bulletin lines into the daily table, keyed by station and day.

    Each key takes its total from the latest file across all merges, so the result is independent
    of delivery order. Returns the stored revisions for this merge, each with its ``action`` and
    source ``file_name``. Only affected month partitions are rewritten, and no rows are deleted.
    """
    daily_table = warehouse.monthly(SILVER_DAILY)
    daily_table.recover()
    candidates = incoming = materialize(rainfall.compute_file_totals(bulletin_lines))
    months = collect_month_keys(incoming, DAY)
    if warehouse.exists(BULLETIN_TOTALS):
        previous_totals = warehouse.monthly(BULLETIN_TOTALS).read(months)
        candidates = incoming.unionByName(previous_totals.join(incoming, _KEY, "semi"))

    existing, _ = _split_merge_candidates(daily_table.read(months), incoming, DAY)
    existing_keys = existing.select(*_KEY, lit("updated").alias("action"))
    latest = rainfall.get_latest_file_totals(candidates).join(
        existing_keys, _KEY, "left"
    )
    dedup_keys = [*_KEY, "received_at", "file_name"]
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_unseen(incoming, BULLETIN_TOTALS, dedup_keys),
        lambda: warehouse.replace_table(
            latest.fillna({"action": "inserted"}), DAILY_REVISIONS
        ),
    )
    revisions = warehouse.read_table(DAILY_REVISIONS)

    def merge_revisions(target: DataFrame) -> DataFrame:
        merge_candidates, unaffected = _split_merge_candidates(target, revisions, DAY)
        return unaffected.unionByName(
            rainfall.apply_revisions(merge_candidates, revisions)
        )

    daily_table.update(months, merge_revisions)
    warehouse.refresh(SILVER_DAILY)
    return revisions


def read_daily_with_merge_actions(warehouse: Warehouse) -> DataFrame:
    """Read the daily table with the action the latest merge applied to each row."""
    actions = warehouse.read_table(DAILY_REVISIONS).select(*_KEY, "action", "file_name")
    return (
        warehouse.read_table(SILVER_DAILY)
        .join(actions, _KEY, "left")
        .fillna({"action": "kept"})
    )


def refresh_gold(warehouse: Warehouse, revisions: DataFrame | None = None) -> DataFrame:
    """Recompute the gold rainfall columns from the daily table and return the changed samples.

    ``revisions`` limits the refresh to the stations it contains. Their full history is scanned,
    because changing a day's wet flag also changes days since rain for later samples. Rainfall is
    cleared for samples whose day is no longer in the daily table. Only month partitions with
    changed samples are rewritten, so a repeated refresh writes nothing.
    """
    gold = warehouse.monthly(GOLD_FACT)
    gold.recover()
    daily, samples = warehouse.read_table(SILVER_DAILY), gold.read().dropna(
        subset=STATION_DATE
    )
    if revisions is not None:
        stations = broadcast_if_small(revisions.select(STATION).distinct())
        daily, samples = (df.join(stations, STATION, "semi") for df in (daily, samples))
    previous = samples.select(SITE, *STATION_DATE, struct(*RAIN_CONTEXT).alias("old"))
    # Reuse the station partitioning from the rain context step to avoid a shuffle in the join.
    with setting(
        warehouse.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        changes = materialize(
            build_quality_fact_by_station(previous, daily)
            .select(SITE, *STATION_DATE, "old", struct(*RAIN_CONTEXT).alias("new"))
            .filter(col("old") != col("new"))
        )

    def apply_changes(target: DataFrame) -> DataFrame:
        new = col("new")
        updated_columns = {
            name: when(new.isNull(), col(name)).otherwise(new[name])
            for name in RAIN_CONTEXT
        }
        updates = changes.select(*STATION_DATE, "new").distinct()
        merge_candidates, unaffected = _split_merge_candidates(
            target, changes, SAMPLE_DATE
        )
        joined = merge_candidates.join(updates, STATION_DATE, "left")
        return unaffected.unionByName(
            joined.withColumns(updated_columns).select(*target.columns)
        )

    gold.update(collect_month_keys(changes, SAMPLE_DATE), apply_changes)
    warehouse.refresh(GOLD_FACT)
    old_columns = (
        col("old")[name].alias(f"old_{name}") for name in (DAILY_MM, DAYS_SINCE_RAIN)
    )
    return changes.select(SITE, *STATION_DATE, "new.*", *old_columns)


def _split_merge_candidates(
    target: DataFrame, changes: DataFrame, date_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows that may match a change on station and month, and all other rows.

    Only the first group needs to be shuffled for a join with ``changes``.
    """
    return prefilter_by_keys(target, changes, [col(STATION), month_key(date_col)])
