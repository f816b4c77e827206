"""Geospatial functions for a spherical Earth model.

Points use Earth-centered Cartesian coordinates (x, y, z) in meters, so a cubic grid works globally
with no special cases at the poles or the antimeridian.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    getbit,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_point(latitude: Column, longitude: Column) -> Column:
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    coordinates = (
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_M,
    )
    return struct(*(value.alias(axis) for axis, value in zip(AXES, coordinates)))


def vector_norm(components: Iterable[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return vector_norm(point_a[axis] - point_b[axis] for axis in AXES)


def great_circle_distance(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two points, in meters."""
    return asin(chord_distance(point_a, point_b) / (2 * EARTH_RADIUS_M)) * (
        2 * EARTH_RADIUS_M
    )


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the grid cell containing a point."""
    return struct(*(floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def neighboring_cells(point: Column, cell_size: float) -> Column:
    """Return the eight grid cells that cover a radius of `cell_size / 2` around a point."""

    def get_cell(index: Column) -> Column:
        coords = (
            floor(point[axis] / cell_size - 0.5) + getbit(index, lit(bit))
            for bit, axis in enumerate(AXES)
        )
        return struct(*(coord.alias(axis) for axis, coord in zip(AXES, coords)))

    return transform(sequence(lit(0), lit(7)), get_cell)
