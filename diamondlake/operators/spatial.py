"""Spatial joins without a cartesian product.

``near_pairs`` finds every pair of points within a great-circle distance.
Points become unit vectors; two points within distance d are within chord
length c of each other, so a 3-D grid of cell size c puts every such pair
in the same or an adjacent cell. Each point is written once under its home
cell and probes the 27 cells around it; an equi-join on the cell id finds
candidates, and the exact distance refines them. Work grows with the points
and their true neighbours, not with all pairs. A crowded cell (a swarm of
aftershocks) is a skewed join key, which AQE splits at run time.

``nearest_place`` and ``place_distances`` compare points with a small,
fixed set of places (ballparks): the places ride along as one literal
array, so no join is needed; the size of that array is checked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_vector

MAX_LITERAL_PLACES = 10_000

_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def _cell_id(ix, iy, iz):
    # Pack three signed cell indices (|i| < 2^20) into one long key.
    off = F.lit(1 << 20)
    return ((ix + off) * F.lit(1 << 42)) + ((iy + off) * F.lit(1 << 21)) + (iz + off)


def near_pairs(points: DataFrame, d_km: float, id_col: str = "id", lon: str = "lon", lat: str = "lat",
               radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Unordered pairs (id_a < id_b) of points whose great-circle distance is at most ``d_km``."""
    c = max(chord_for_km(d_km, radius_km), 1e-9)
    if 2.0 / c > (1 << 19):
        # Keep cell indices inside the packed key range for very small distances.
        c = 2.0 / (1 << 19)
    x, y, z = unit_vector(lon, lat)
    base = points.select(F.col(id_col).alias("_id"), F.col(lon).alias("_lon"), F.col(lat).alias("_lat"),
                         F.floor(x / c).alias("_ix"), F.floor(y / c).alias("_iy"), F.floor(z / c).alias("_iz"))
    home = base.select("_id", "_lon", "_lat", _cell_id(F.col("_ix"), F.col("_iy"), F.col("_iz")).alias("_cell"))
    offs = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(k)) for a, b, k in _OFFSETS])
    probe = (base.select("_id", "_lon", "_lat", "_ix", "_iy", "_iz", F.explode(offs).alias("_o"))
             .select(F.col("_id").alias("_pid"), F.col("_lon").alias("_plon"), F.col("_lat").alias("_plat"),
                     _cell_id(F.col("_ix") + F.col("_o")[0], F.col("_iy") + F.col("_o")[1],
                              F.col("_iz") + F.col("_o")[2]).alias("_cell")))
    cand = probe.join(home, "_cell").filter(F.col("_pid") < F.col("_id"))
    dist = haversine_km("_plon", "_plat", "_lon", "_lat", radius_km)
    return (cand.select(F.col("_pid").alias(f"{id_col}_a"), F.col("_id").alias(f"{id_col}_b"),
                        dist.alias("distance_km"))
            .filter(F.col("distance_km") <= F.lit(d_km)))


def _places_literal(places: DataFrame, id_col: str, name_col: str, lon: str, lat: str):
    n = places.count()
    if n > MAX_LITERAL_PLACES:
        raise ValueError(f"{n} places is more than {MAX_LITERAL_PLACES}; use near_pairs-style grid join")
    rows = places.select(id_col, name_col, lon, lat).orderBy(id_col).collect()
    return F.array(*[F.struct(F.lit(r[0]).alias("pid"), F.lit(r[1]).alias("pname"),
                              F.lit(float(r[2])).alias("plon"), F.lit(float(r[3])).alias("plat"))
                     for r in rows])


def place_distances(points: DataFrame, places: DataFrame, id_col: str, name_col: str,
                    lon: str = "lon", lat: str = "lat", place_lon: str = "lon", place_lat: str = "lat",
                    radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """``points`` with an array column ``_d`` of (distance_km, place id, place name) per place."""
    arr = _places_literal(places, id_col, name_col, place_lon, place_lat)
    return points.withColumn("_d", F.transform(arr, lambda p: F.struct(
        haversine_km(F.col(lon), F.col(lat), p["plon"], p["plat"], radius_km).alias("distance_km"),
        p["pid"].alias("place_id"), p["pname"].alias("place_name"))))


def nearest_place(points: DataFrame, places: DataFrame, id_col: str, name_col: str,
                  lon: str = "lon", lat: str = "lat", place_lon: str = "lon", place_lat: str = "lat",
                  radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Nearest place per point (ties: smallest place id) as columns place_id, place_name, distance_km."""
    d = place_distances(points, places, id_col, name_col, lon, lat, place_lon, place_lat, radius_km)
    best = F.array_min(F.col("_d"))  # structs compare by distance first, then id
    return (d.withColumn("_best", best)
            .withColumn("place_id", F.col("_best.place_id"))
            .withColumn("place_name", F.col("_best.place_name"))
            .withColumn("distance_km", F.col("_best.distance_km"))
            .drop("_d", "_best"))


def bounding_box_deg(lat: float, d_km: float, radius_km: float = EARTH_RADIUS_KM) -> tuple[float, float]:
    """Half-widths (dlon, dlat) in degrees of a box holding every point within ``d_km`` of ``lat``."""
    dlat = math.degrees(d_km / radius_km)
    c = math.cos(math.radians(min(89.999, abs(lat) + dlat)))
    return (180.0 if c <= 0 else min(180.0, dlat / c)), dlat
