"""Great-circle distance and space cells on the Earth sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for every distance.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees; null if any input is null."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))


def sphere_xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in km of a point on the sphere."""
    rlat, rlon = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(rlat) * F.cos(rlon), r * F.cos(rlat) * F.sin(rlon), r * F.sin(rlat)


def sphere_cell(lat: Column, lon: Column, cell_km: float) -> Column:
    """Struct (cx, cy, cz) of the cube of side `cell_km` holding the point.

    Points within `cell_km` of each other along the surface are also within `cell_km` in a straight
    line, so they lie in the same or neighbouring cubes; this works across the 180th meridian and at
    the poles, where latitude/longitude grids do not.
    """
    x, y, z = sphere_xyz(lat, lon)
    size = F.lit(float(cell_km))
    return F.struct(
        F.floor(x / size).alias("cx"), F.floor(y / size).alias("cy"), F.floor(z / size).alias("cz")
    )


def neighbour_offsets() -> list[tuple[int, int, int]]:
    """The 27 cube offsets (including the cube itself)."""
    return [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def clique_cell_km(link_km: float) -> float:
    """Side of a cube in which any two surface points are within `link_km` great-circle distance."""
    return link_km / math.sqrt(3.0) * 0.999
