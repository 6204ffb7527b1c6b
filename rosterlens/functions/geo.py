"""Coordinates, distances and map tiles. Angles are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def has_coordinates() -> Column:
    """Check that neither ``latitude`` nor ``longitude`` is null or NaN. Never returns null."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ~F.isnan(latitude)
        & ~F.isnan(longitude)
    )


def has_plottable_coordinates() -> Column:
    """Check that both coordinates are present and nonzero, as editors enter 0 for "unknown". Never returns null."""
    return has_coordinates() & (F.col("latitude") != 0) & (F.col("longitude") != 0)


def has_usable_coordinates(max_latitude: float = 90) -> Column:
    """Check that both coordinates are plottable and within the valid range. Never returns null."""
    in_range = F.col("latitude").between(-max_latitude, max_latitude) & F.col(
        "longitude"
    ).between(-180, 180)
    return has_plottable_coordinates() & in_range


def to_cartesian(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, which are continuous across the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(lon_rad),
        "y": axis_distance * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def great_circle_distance(dx: Column, dy: Column, dz: Column) -> Column:
    """Return the great-circle distance between two points from their Cartesian deltas, all in metres."""
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M)
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def mercator_tile(
    latitude: Column, longitude: Column, zoom: int
) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing a point."""
    tiles_per_axis = 2**zoom
    tile_x = F.least(
        F.floor((longitude + 180) / 360 * tiles_per_axis), F.lit(tiles_per_axis - 1)
    )
    tile_y = F.floor(
        (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2 * tiles_per_axis
    )
    return tile_x, tile_y
