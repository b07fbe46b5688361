"""Cluster heavy-rain days at neighbouring gauges into regional storms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    explode,
    lit,
    struct,
    when,
)

from hydrospark.distributed.components import EDGES_PER_TASK, connected_components
from hydrospark.distributed.execution import materialize
from hydrospark.distributed.joins import join_aggregate
from hydrospark.distributed.proximity import (
    MAX_PLACES_PER_CELL,
    find_nearest_candidates,
)
from hydrospark.functions import geo
from hydrospark.operators.rainfall import filter_dated_rows
from hydrospark.schemas import DAILY_MM, DAY, STATION, STATION_DAY


def regional_storms(
    daily: DataFrame,
    gauges: DataFrame,
    heavy_mm: float = 20.0,
    radius_km: float = 15.0,
    max_gauges_per_cell: int = MAX_PLACES_PER_CELL,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Assign each heavy-rain station-day to a storm.

    Two station-days are connected if they are at most one day and ``radius_km`` apart, and a storm
    is a connected component. A station without a position connects only to itself.

    Grid cells are small enough that any two gauges in a cell are within range of each other. Each
    cell-day is therefore a single node regardless of its gauge count, and the graph has bounded
    degree.
    """
    cell_size_km = 0.999 * geo.chord_km(radius_km) / math.sqrt(3)
    area = when(
        col("position").isNotNull(),
        _build_cell_id(geo.grid_cell("position", cell_size_km)),
    ).otherwise(concat(lit("station "), STATION))
    heavy_days = materialize(
        filter_dated_rows(daily)
        .filter(col(DAILY_MM) >= heavy_mm)
        .join(
            gauges.select(STATION, geo.make_position().alias("position")),
            STATION,
            "left",
        )
        .select(*STATION_DAY, DAILY_MM, "position", area.alias("area"))
        .withColumn("node", _build_node_id(col(DAY), col("area")))
    )
    edges = _build_next_day_edges(heavy_days).union(
        _build_neighbour_edges(heavy_days, cell_size_km, radius_km, max_gauges_per_cell)
    )
    members = heavy_days.join(
        connected_components(edges.distinct(), links_per_task), "node", "left"
    ).select(*STATION_DAY, DAILY_MM, coalesce("component", "node").alias("storm"))
    storms = members.groupBy("storm").agg(
        F.min(DAY).alias("storm_start"),
        F.max(DAY).alias("storm_end"),
        F.min(struct(DAY, STATION))[STATION].alias("storm_station"),
        count("*").alias("storm_size"),
    )
    return join_aggregate(members, storms, ["storm"], "inner").drop("storm")


def _build_cell_id(cell: Column) -> Column:
    return concat_ws(" ", lit("cell"), *(cell[axis] for axis in geo.AXES))


def _build_node_id(day: Column, area: Column) -> Column:
    """Build a date-prefixed node ID, so that connected nodes sort close together."""
    return concat_ws(" ", day, area)


def _build_next_day_edges(heavy_days: DataFrame) -> DataFrame:
    candidate_edges = heavy_days.select(
        col("node").alias("a"), _build_node_id(date_add(DAY, 1), col("area")).alias("b")
    )
    return (
        candidate_edges.distinct()
        .join(heavy_days.select(col("node").alias("b")).distinct(), "b")
        .select("a", "b")
    )


def _build_neighbour_edges(
    heavy_days: DataFrame,
    cell_size_km: float,
    radius_km: float,
    max_gauges_per_cell: int,
) -> DataFrame:
    """Build edges between different cells, probing each pair only from the smaller cell ID."""
    geolocated = heavy_days.filter(col("position").isNotNull()).select(
        "node", DAY, "area", "position"
    )
    occupied_cells = geolocated.select(col("area").alias("neighbour")).distinct()
    neighbour_cells = (
        geolocated.select("position", "area")
        .distinct()
        .withColumn(
            "cell",
            explode(geo.cells_within_radius("position", radius_km, cell_size_km)),
        )
        .withColumn("neighbour", _build_cell_id(col("cell")))
        .filter(col("neighbour") > col("area"))
    )
    probes = (
        geolocated.distinct()
        .join(
            join_aggregate(neighbour_cells, occupied_cells, ["neighbour"], "semi"),
            ["position", "area"],
        )
        .withColumn("shift", explode(lit([-1, 0, 1])))
        .select(
            col("node").alias("a"),
            _build_node_id(date_add(DAY, col("shift")), col("neighbour")).alias("b"),
            col("position").alias("origin"),
            "cell",
        )
    )
    targets = geolocated.select(col("node").alias("b"), "position").distinct()
    return (
        find_nearest_candidates(
            probes, targets, ["b"], cell_size_km, radius_km, max_gauges_per_cell
        )
        .filter(col("distance_km") <= radius_km)
        .select("a", "b")
    )
