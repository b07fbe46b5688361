"""Geospatial functions on a spherical Earth, with a grid index for proximity search.

The grid uses 3D Cartesian cubes rather than map squares, so cells have the same size
everywhere and neither the poles nor the antimeridian need special handling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    flatten,
    floor,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

from hydrospark.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def make_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Build a latitude/longitude struct, or return null if either is missing or out of range."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return when(
        latitude.between(-90, 90) & longitude.between(-180, 180),
        struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )


def distance_km(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the great-circle distance between two positions with the haversine formula."""
    (lat_a, lon_a), (lat_b, lon_b) = _to_radians(a), _to_radians(b)
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def to_cartesian(position: ColumnOrName) -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates in kilometres."""
    latitude, longitude = _to_radians(position)
    return [
        EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    ]


def grid_cell(position: ColumnOrName, cell_size_km: float) -> Column:
    """Return the grid cell that contains a position."""
    return _make_cell(
        [floor(coordinate / cell_size_km) for coordinate in to_cartesian(position)]
    )


def cells_in_box(
    min_corner: Sequence[Column], max_corner: Sequence[Column], cell_size_km: float
) -> Column:
    """Return an array of the grid cells that overlap a bounding box."""
    xs, ys, zs = (
        sequence(floor(start / cell_size_km), floor(end / cell_size_km))
        for start, end in zip(min_corner, max_corner)
    )
    nested = transform(
        xs,
        lambda x: transform(
            ys, lambda y: transform(zs, lambda z: _make_cell([x, y, z]))
        ),
    )
    return flatten(flatten(nested))


def cells_within_radius(
    position: ColumnOrName, radius_km: float, cell_size_km: float
) -> Column:
    """Return an array of grid cells covering all points within ``radius_km`` of a position."""
    centre = to_cartesian(position)
    return cells_in_box(
        [c - radius_km for c in centre], [c + radius_km for c in centre], cell_size_km
    )


def _to_radians(position: ColumnOrName) -> tuple[Column, Column]:
    position = as_column(position)
    return radians(position["latitude"]), radians(position["longitude"])


def _make_cell(indexes: Sequence[Column]) -> Column:
    return struct(*(index.alias(axis) for index, axis in zip(indexes, AXES)))
