"""Spherical geometry on lon/lat columns (degrees)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def haversine_km(lon1, lat1, lon2, lat2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lon, lat) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a lon/lat pair."""
    la, lo = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def chord_for_km(d_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line (chord) length on the unit sphere spanning a great-circle distance."""
    theta = min(d_km / radius_km, math.pi)
    return 2.0 * math.sin(theta / 2.0)


def in_polygon(lon, lat, vertices: list[tuple[float, float]]) -> Column:
    """Point strictly inside a simple polygon (even-odd crossing rule, edges straight in lon/lat).

    ``vertices`` is the ring of (lon, lat) pairs; a closing repeat of the
    first vertex is optional. A bounding-box test runs first so most points
    are rejected before the edge terms.
    """
    ring = list(vertices)
    if len(ring) > 1 and ring[0] == ring[-1]:
        ring = ring[:-1]
    x, y = _c(lon), _c(lat)
    xs, ys = [p[0] for p in ring], [p[1] for p in ring]
    box = (x > min(xs)) & (x < max(xs)) & (y > min(ys)) & (y < max(ys))
    crossings = F.lit(0)
    n = len(ring)
    for i in range(n):
        xi, yi = ring[i]
        xj, yj = ring[(i + 1) % n]
        if yi == yj:
            continue
        straddles = (y < F.lit(yi)) != (y < F.lit(yj))
        x_at = F.lit(xi) + (y - F.lit(yi)) * F.lit((xj - xi) / (yj - yi))
        crossings = crossings + F.when(straddles & (x < x_at), 1).otherwise(0)
    return box & (F.pmod(crossings, F.lit(2)) == 1)
