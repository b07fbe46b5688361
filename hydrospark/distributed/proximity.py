"""Nearest-neighbour search that avoids all-pairs comparisons in dense areas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, lit, sqrt

from hydrospark.distributed.execution import materialize
from hydrospark.distributed.joins import (
    broadcast_if_small,
    materialize_small,
    join_aggregate,
)
from hydrospark.functions import prevent_pushdown, geo

MAX_PLACES_PER_CELL = 128

_SUBDIVISION_FACTOR = 4
# Distances that differ by less than this may tie when rounded to a millimetre.
_TIE_TOLERANCE_KM = 2e-6


def find_nearest_candidates(
    probes: DataFrame,
    places: DataFrame,
    keys: Sequence[str],
    cell_size_km: float,
    radius_km: float,
    max_places: int = MAX_PLACES_PER_CELL,
) -> DataFrame:
    """Join each probe to a small candidate set that includes all its nearest places in the radius.

    ``places`` has one row per ``keys`` and ``position``, and is read more than once. ``probes`` has
    the ``keys``, an ``origin`` and one row per ``cell`` to search in the ``cell_size_km`` grid.
    The result has the columns of both inputs, except ``cell``, plus ``distance_km``.

    Cells with at most ``max_places`` places are joined directly. Denser cells are subdivided,
    pruning for each probe those that cannot contain anything nearer than a place already found.
    """
    join_keys = [*keys, "cell"]
    candidate_dfs = []
    while True:
        places = places.withColumn("cell", geo.grid_cell("position", cell_size_km))
        dense_cells = materialize_small(
            places.groupBy(*join_keys).count().filter(col("count") > max_places)
        )
        if dense_cells.isEmpty() or cell_size_km < _TIE_TOLERANCE_KM:
            candidate_dfs.append(probes.join(places, join_keys))
            break
        dense_cells = broadcast_if_small(dense_cells)
        candidate_dfs.append(
            probes.join(places.join(dense_cells, join_keys, "anti"), join_keys)
        )
        places = materialize(places.join(dense_cells, join_keys, "semi"))
        cell_size_km /= _SUBDIVISION_FACTOR
        probes = materialize(
            _subdivide_dense_cells(probes, places, join_keys, cell_size_km, radius_km)
        )
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .drop("cell")
        .withColumn(
            "distance_km", prevent_pushdown(geo.distance_km("origin", "position"))
        )
        .filter(col("distance_km") <= radius_km + _TIE_TOLERANCE_KM)
    )


def _subdivide_dense_cells(
    probes: DataFrame,
    places: DataFrame,
    join_keys: Sequence[str],
    cell_size_km: float,
    radius_km: float,
) -> DataFrame:
    """Prune each probe's dense cells by bounding-box distance and subdivide the rest."""
    coordinates = geo.to_cartesian("position")
    bounding_boxes = places.groupBy(*join_keys).agg(
        array(*map(F.min, coordinates)).alias("low"),
        array(*map(F.max, coordinates)).alias("high"),
        _to_cartesian_array(F.min("position")).alias("example"),
    )
    probe_cols = [name for name in probes.columns if name != "cell"]
    start = col("start")
    low = _get_coordinates(col("low"))
    high = _get_coordinates(col("high"))
    nearest_box_point = array(
        *(
            least(greatest(c, a), b)
            for c, a, b in zip(_get_coordinates(start), low, high)
        )
    )
    upper_bound_km = F.min(_euclidean_distance_km(start, col("example"))).over(
        Window.partitionBy(*probe_cols)
    )
    return (
        join_aggregate(
            probes.withColumn("start", _to_cartesian_array("origin")),
            bounding_boxes,
            join_keys,
            "inner",
        )
        .withColumn(
            "reach_km", least(upper_bound_km, lit(radius_km)) + _TIE_TOLERANCE_KM
        )
        .filter(_euclidean_distance_km(start, nearest_box_point) <= col("reach_km"))
        .select(
            *probe_cols,
            explode(geo.cells_in_box(low, high, cell_size_km)).alias("cell"),
        )
    )


def _to_cartesian_array(position: Column | str) -> Column:
    return array(*geo.to_cartesian(position))


def _get_coordinates(point: Column) -> list[Column]:
    return [point[axis] for axis in range(len(geo.AXES))]


def _euclidean_distance_km(a: Column, b: Column) -> Column:
    """Return the Euclidean distance, which gives the same ordering as great-circle distance."""
    x, y, z = (p - q for p, q in zip(_get_coordinates(a), _get_coordinates(b)))
    return sqrt(x * x + y * y + z * z)
