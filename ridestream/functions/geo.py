"""Geometry as Spark column expressions: great-circle distance, grid cells, polygons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG), used by every distance in this package.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = phi2 - phi1
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    root = F.sqrt(a)
    # Clamp rounding overshoot above 1; a null input stays null.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def grid_cell(coord: Column, cells_per_degree: int = 100) -> Column:
    """Integer grid index ``floor(coord * cells_per_degree)``."""
    return F.floor(coord * F.lit(cells_per_degree)).cast("int")


def point_in_ring(lat: Column, lon: Column, ring: Column) -> Column:
    """Even-odd rule for a point against a ring of ``struct<lat, lon>`` vertices.

    Edges are straight lines in the (lon, lat) degree plane and the last vertex
    closes back to the first. Evaluated with a higher-order ``aggregate`` over
    the vertex indices, so it stays in the JVM.
    """
    n = F.size(ring)

    def toggle(inside: Column, i: Column) -> Column:
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i - 1, n))
        ya, xa, yb, xb = a["lat"], a["lon"], b["lat"], b["lon"]
        straddles = (ya > lat) != (yb > lat)
        x_cross = (xb - xa) * (lat - ya) / (yb - ya) + xa
        crosses = F.when(straddles, lon < x_cross).otherwise(F.lit(False))
        return inside != crosses

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(False), toggle)
