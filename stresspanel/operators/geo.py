"""Region geometry as nested arrays: boundary checks and equal-area centroids.

A geometry is ``array<array<array<struct<lon, lat>>>>``: polygons, each a
list of closed rings, the first ring the shell and later rings holes.  All
work is done with higher-order array functions on the region's own row, so
neither checks nor centroids shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Lambert azimuthal equal-area projection used for label anchors:
# centre 45N, 100W, sphere radius 6,370,997 m, no false origin.
LAEA_LAT0 = 45.0
LAEA_LON0 = -100.0
LAEA_RADIUS = 6370997.0


def ring_closed(ring: Column) -> Column:
    return F.element_at(ring, 1) == F.element_at(ring, -1)


def boundary_stats(geometry: Column) -> dict[str, Column]:
    """Polygon, ring, hole and vertex counts, closure and validity of a multipolygon."""
    rings = F.flatten(geometry)
    return {
        "polygons": F.size(geometry).cast("int"),
        "rings": F.size(rings).cast("int"),
        "holes": F.aggregate(geometry, F.lit(0), lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0))).cast("int"),
        "vertices": F.aggregate(rings, F.lit(0).cast("bigint"), lambda acc, r: acc + F.size(r)),
        "closed": F.forall(rings, lambda r: (F.size(r) > 0) & ring_closed(r)),
        "min_ring": F.aggregate(rings, F.lit(2 ** 31 - 1), lambda acc, r: F.least(acc, F.size(r))),
    }


def laea(point: Column, lat0: float = LAEA_LAT0, lon0: float = LAEA_LON0, radius: float = LAEA_RADIUS) -> Column:
    """Project a (lon, lat) point in degrees to struct(x, y) in metres."""
    phi = F.radians(point["lat"])
    dlam = F.radians(point["lon"]) - F.lit(math.radians(lon0))
    s1, c1 = math.sin(math.radians(lat0)), math.cos(math.radians(lat0))
    cos_c = F.lit(s1) * F.sin(phi) + F.lit(c1) * F.cos(phi) * F.cos(dlam)
    k = F.sqrt(F.lit(2.0) / (F.lit(1.0) + cos_c))
    x = F.lit(radius) * k * F.cos(phi) * F.sin(dlam)
    y = F.lit(radius) * k * (F.lit(c1) * F.sin(phi) - F.lit(s1) * F.cos(phi) * F.cos(dlam))
    return F.struct(x.alias("x"), y.alias("y"))


def _ring_moments(ring: Column) -> Column:
    """struct(a, mx, my): signed shoelace area and first moments of a projected ring."""
    n = F.size(ring)
    a = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    b = F.slice(ring, 2, F.greatest(n - 1, F.lit(0)))
    cross = F.zip_with(a, b, lambda p, q: F.struct(
        (p["x"] * q["y"] - q["x"] * p["y"]).alias("c"), (p["x"] + q["x"]).alias("sx"), (p["y"] + q["y"]).alias("sy")))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(cross, zero, lambda acc, t: F.struct(
        (acc["a"] + t["c"] / 2.0).alias("a"), (acc["mx"] + t["c"] * t["sx"] / 6.0).alias("mx"),
        (acc["my"] + t["c"] * t["sy"] / 6.0).alias("my")))


def area_centroid(geometry: Column) -> Column:
    """struct(x, y, area_m2): area-weighted centroid of the projected multipolygon.

    Shells count positive and holes negative whatever their orientation; a
    ring's moments change sign with its orientation together with its area,
    so each is normalised by the sign of its own area.
    """
    projected = F.transform(geometry, lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda pt: laea(pt))))
    per_ring = F.flatten(F.transform(projected, lambda poly: F.transform(
        poly, lambda ring, i: F.struct(_ring_moments(ring).alias("m"), F.when(i == 0, F.lit(1.0))
                                       .otherwise(F.lit(-1.0)).alias("w")))))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(acc, r):
        m, w = r["m"], r["w"]
        sign = F.when(m["a"] < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * w
        return F.struct((acc["a"] + sign * m["a"]).alias("a"), (acc["mx"] + sign * m["mx"]).alias("mx"),
                        (acc["my"] + sign * m["my"]).alias("my"))

    tot = F.aggregate(per_ring, zero, add)
    return F.struct(F.try_divide(tot["mx"], tot["a"]).alias("x"), F.try_divide(tot["my"], tot["a"]).alias("y"), tot["a"].alias("area_m2"))
