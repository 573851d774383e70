"""Planar and spherical geometry as Spark column expressions.

Rings are ``array<struct<lon,lat>>``; edges are ``array<struct<x1,y1,x2,y2>>``.
Everything runs inside whole-stage code generation; no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per degree of latitude used by the fence distances.
METERS_PER_DEGREE = 111320.0
EARTH_RADIUS_M = 6371000.0


def open_ring(boundary: Column) -> Column:
    """Vertices in order without a closing repeat of the first one."""
    n = F.size(boundary)
    closed = (n > 1) & (F.get(boundary, n - 1) == F.get(boundary, F.lit(0)))
    return F.when(closed, F.slice(boundary, 1, n - 1)).otherwise(boundary)


def ring_edges(boundary: Column) -> Column:
    """Edges of the ring closed from last to first, zero-length edges dropped."""
    ring = open_ring(boundary)
    m = F.size(ring)
    idx = F.sequence(F.lit(0), m - 1)
    edges = F.transform(idx, lambda i: F.struct(
        F.get(ring, i)["lon"].alias("x1"), F.get(ring, i)["lat"].alias("y1"),
        F.get(ring, F.pmod(i + 1, m))["lon"].alias("x2"), F.get(ring, F.pmod(i + 1, m))["lat"].alias("y2")))
    return F.filter(edges, lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"]))


def _segment_distance(px: Column, py: Column, e: Column) -> Column:
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    t = ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / (dx * dx + dy * dy)
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    qx = e["x1"] + t * dx
    qy = e["y1"] + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def edge_distance_deg(px: Column, py: Column, edges: Column) -> Column:
    """Least planar distance in degrees from (px, py) to any edge."""
    return F.array_min(F.transform(edges, lambda e: _segment_distance(px, py, e)))


def crossings(px: Column, py: Column, edges: Column) -> Column:
    """Number of edges a ray from the point towards +x crosses (even-odd rule)."""
    def crosses(e):
        straddle = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return F.when(straddle & (px < x_at), 1).otherwise(0)
    return F.aggregate(F.transform(edges, crosses), F.lit(0), lambda acc, x: acc + x)


def strictly_inside(px: Column, py: Column, edges: Column, dist_deg: Column) -> Column:
    """Inside by the even-odd rule; points on an edge count as outside."""
    return (F.pmod(crossings(px, py, edges), F.lit(2)) == 1) & (dist_deg > 0)


def latitude_factor(lat: Column) -> Column:
    """Metres per degree at a latitude, as the fence distances define it."""
    return F.lit(METERS_PER_DEGREE) * (1 + F.cos(F.radians(lat))) / 2


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlam = F.radians(lon2) - F.radians(lon1)
    y = F.sin(dlam) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlam)
    return F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))


# WGS84 ellipsoid and UTM scale (transverse Mercator series after Snyder, 1987).
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996


def utm_xy(lon: Column, lat: Column, zone: Column) -> tuple[Column, Column]:
    """Projected UTM easting and northing (without false offsets) of a point."""
    e2 = WGS84_F * (2 - WGS84_F)
    ep2 = e2 / (1 - e2)
    e4, e6 = e2 * e2, e2 * e2 * e2
    phi = F.radians(lat)
    lon0 = F.radians((zone - 1) * 6 - 180 + 3)
    sin_p, cos_p, tan_p = F.sin(phi), F.cos(phi), F.tan(phi)
    n = F.lit(WGS84_A) / F.sqrt(1 - e2 * sin_p * sin_p)
    t = tan_p * tan_p
    c = ep2 * cos_p * cos_p
    a = cos_p * (F.radians(lon) - lon0)
    m = WGS84_A * ((1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
                   - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * F.sin(2 * phi)
                   + (15 * e4 / 256 + 45 * e6 / 1024) * F.sin(4 * phi)
                   - (35 * e6 / 3072) * F.sin(6 * phi))
    x = UTM_K0 * n * (a + (1 - t + c) * F.pow(a, 3) / 6
                      + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * F.pow(a, 5) / 120)
    y = UTM_K0 * (m + n * tan_p * (a * a / 2 + (5 - t + 9 * c + 4 * c * c) * F.pow(a, 4) / 24
                                   + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * F.pow(a, 6) / 720))
    return x, y


def shoelace(points: Column) -> Column:
    """Signed area of a ring of ``struct<x,y>`` points (open ring), shifted to
    its first vertex for precision."""
    m = F.size(points)
    x0, y0 = F.get(points, F.lit(0))["x"], F.get(points, F.lit(0))["y"]
    terms = F.transform(F.sequence(F.lit(0), m - 1), lambda i: (
        (F.get(points, i)["x"] - x0) * (F.get(points, F.pmod(i + 1, m))["y"] - y0)
        - (F.get(points, F.pmod(i + 1, m))["x"] - x0) * (F.get(points, i)["y"] - y0)))
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v) / 2


def planar_centroid(ring: Column) -> tuple[Column, Column, Column]:
    """(signed area, centroid lon, centroid lat) of an open ring of lon/lat vertices."""
    m = F.size(ring)
    x0, y0 = F.get(ring, F.lit(0))["lon"], F.get(ring, F.lit(0))["lat"]

    def term(i):
        xi, yi = F.get(ring, i)["lon"] - x0, F.get(ring, i)["lat"] - y0
        xj, yj = F.get(ring, F.pmod(i + 1, m))["lon"] - x0, F.get(ring, F.pmod(i + 1, m))["lat"] - y0
        cr = xi * yj - xj * yi
        return F.struct(cr.alias("c"), ((xi + xj) * cr).alias("cx"), ((yi + yj) * cr).alias("cy"))

    sums = F.aggregate(F.transform(F.sequence(F.lit(0), m - 1), term),
                       F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy")),
                       lambda acc, v: F.struct((acc["c"] + v["c"]).alias("c"), (acc["cx"] + v["cx"]).alias("cx"),
                                               (acc["cy"] + v["cy"]).alias("cy")))
    area = sums["c"] / 2
    cx = F.when(area != 0, sums["cx"] / (6 * area) + x0)
    cy = F.when(area != 0, sums["cy"] / (6 * area) + y0)
    return area, cx, cy


def grid_cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")
