"""Earthquake feed: latest revision per event, enrichment, regional and ballpark summaries, spatial queries.

The flattened feed holds revisions (same quake_id, later updated_ms) and
exact repeats. ``latest_quakes`` keeps the newest revision of each quake and
drops those without magnitude or position.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.functions.codes import tier
from diamondlake.functions.geo import in_polygon
from diamondlake.operators.dedupe import latest_per_key
from diamondlake.operators.spatial import near_pairs, nearest_place, place_distances
from diamondlake.sources.tables import read_table, work_dir

QUAKE_COLUMNS = ["quake_id", "mag", "mag_type", "place", "time_ms", "updated_ms", "lon", "lat", "depth_km",
                 "status", "net", "tsunami", "sig", "felt", "alert"]

# Magnitude classes: (exclusive upper bound, label); at or above 8 is 'Great'.
MAGNITUDE_CLASSES = [(2, "Micro"), (4, "Minor"), (5, "Light"), (6, "Moderate"), (7, "Strong"), (8, "Major")]
TOP_MAGNITUDE_CLASS = "Great"
# Depth classes in km: (exclusive upper bound, label); 300 km and deeper is 'Deep'.
DEPTH_CLASSES = [(0, "Above surface"), (70, "Shallow"), (300, "Intermediate")]
TOP_DEPTH_CLASS = "Deep"
# Distance bands in km from a ballpark: (exclusive upper bound, label).
DISTANCE_BANDS = [(50, "0-50 km"), (100, "50-100 km"), (200, "100-200 km"), (500, "200-500 km")]
TOP_DISTANCE_BAND = "500+ km"

# Example polygon (lon, lat): a box around southern California.
DEFAULT_POLYGON = [(-121.0, 32.0), (-114.0, 32.0), (-114.0, 36.5), (-121.0, 36.5), (-121.0, 32.0)]
DEFAULT_PAIR_KM = 10.0


def latest_quakes(raw: DataFrame) -> DataFrame:
    """Newest revision per quake_id, with a revision count; quakes lacking mag or position dropped."""
    revisions = raw.groupBy("quake_id").agg(F.count_distinct("updated_ms").alias("revisions"))
    latest = latest_per_key(raw.select(*QUAKE_COLUMNS), ["quake_id"], [F.col("updated_ms").desc()])
    return (latest.filter(F.col("mag").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .join(revisions, "quake_id"))


def quake_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest revision of each landed quake with typed event and update times."""
    return typed_latest(read_table(spark, base_dir, "quake_events"))


def typed_latest(revisions: DataFrame) -> DataFrame:
    q = latest_quakes(revisions)
    return q.select("quake_id", "mag", "mag_type", "place",
                    F.timestamp_millis("time_ms").alias("event_time"),
                    F.timestamp_millis("updated_ms").alias("updated_time"),
                    "lon", "lat", "depth_km", "status", "tsunami", "sig", "net", "felt", "alert", "revisions")


_LATEST_SQL = """
WITH latest AS (
  SELECT q.*, r.revisions FROM (
    SELECT *, row_number() OVER (PARTITION BY quake_id ORDER BY updated_ms DESC) AS rn FROM quake_events) q
  JOIN (SELECT quake_id, count(DISTINCT updated_ms) AS revisions FROM quake_events GROUP BY 1) r
    ON r.quake_id = q.quake_id
  WHERE rn = 1 AND mag IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL)
"""

QUAKE_LATEST_SQL = _LATEST_SQL + """
SELECT quake_id, mag, mag_type, place, make_timestamp(time_ms * 1000) AS event_time,
       make_timestamp(updated_ms * 1000) AS updated_time, lon, lat, depth_km, status, tsunami, sig, net, felt,
       alert, revisions
FROM latest
"""


def enrich(latest: DataFrame) -> DataFrame:
    """Magnitude and depth classes, region label and flags."""
    place = F.col("place")
    region = F.when(F.instr(place, ",") > 0, F.trim(F.substring_index(place, ",", -1))).otherwise(place)
    return latest.select(
        "quake_id", "mag", F.lower("mag_type").alias("mag_type"), "depth_km",
        tier("mag", MAGNITUDE_CLASSES, TOP_MAGNITUDE_CLASS).alias("magnitude_category"),
        tier("depth_km", DEPTH_CLASSES, TOP_DEPTH_CLASS).alias("depth_category"),
        region.alias("region"),
        F.col("felt").isNotNull().alias("has_felt_reports"),
        (F.col("tsunami") == 1).alias("has_tsunami_warning"),
        (F.col("status") == "reviewed").alias("is_reviewed"))


def quake_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest quakes with categories, region and flags."""
    return enrich(latest_quakes(read_table(spark, base_dir, "quake_events")))


_ENRICH_SQL = _LATEST_SQL + """
, enriched AS (
  SELECT quake_id, mag, lower(mag_type) AS mag_type, depth_km,
         CASE WHEN mag < 2 THEN 'Micro' WHEN mag < 4 THEN 'Minor' WHEN mag < 5 THEN 'Light'
              WHEN mag < 6 THEN 'Moderate' WHEN mag < 7 THEN 'Strong' WHEN mag < 8 THEN 'Major' ELSE 'Great' END
           AS magnitude_category,
         CASE WHEN depth_km IS NULL THEN NULL WHEN depth_km < 0 THEN 'Above surface' WHEN depth_km < 70 THEN 'Shallow'
              WHEN depth_km < 300 THEN 'Intermediate' ELSE 'Deep' END AS depth_category,
         CASE WHEN strpos(place, ',') > 0 THEN trim(regexp_extract(place, ',([^,]*)$', 1)) ELSE place END AS region,
         felt IS NOT NULL AS has_felt_reports, tsunami = 1 AS has_tsunami_warning, status = 'reviewed' AS is_reviewed
  FROM latest)
"""

QUAKE_ENRICH_SQL = _ENRICH_SQL + "SELECT * FROM enriched"


def quake_region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, magnitudes, depth and reviewed count per region and magnitude class."""
    e = quake_enrich(spark, base_dir)
    return (e.groupBy("region", "magnitude_category")
            .agg(F.count(F.lit(1)).alias("quakes"), F.avg("mag").alias("avg_mag"), F.max("mag").alias("max_mag"),
                 F.avg("depth_km").alias("avg_depth_km"), F.count_if("is_reviewed").alias("reviewed")))


QUAKE_REGION_SUMMARY_SQL = _ENRICH_SQL + """
SELECT region, magnitude_category, count(*) AS quakes, avg(mag) AS avg_mag, max(mag) AS max_mag,
       avg(depth_km) AS avg_depth_km, count(*) FILTER (WHERE is_reviewed) AS reviewed
FROM enriched GROUP BY 1, 2
"""


def quake_nearest_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest ballpark per quake (ties: smallest venue_id) and its great-circle distance."""
    q = latest_quakes(read_table(spark, base_dir, "quake_events")).select("quake_id", "lon", "lat")
    venues = read_table(spark, base_dir, "venues")
    n = nearest_place(q, venues, "venue_id", "venue_name")
    return n.select("quake_id", F.col("place_id").cast("int").alias("venue_id"),
                    F.col("place_name").alias("venue_name"), "distance_km")


_HAVERSINE_SQL = ("2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(v.lat - q.lat) / 2), 2) + "
                  "cos(radians(q.lat)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - q.lon) / 2), 2))))")

QUAKE_NEAREST_VENUE_SQL = _LATEST_SQL + f"""
SELECT quake_id, venue_id, venue_name, distance_km FROM (
  SELECT q.quake_id, v.venue_id, v.venue_name, {_HAVERSINE_SQL} AS distance_km,
         row_number() OVER (PARTITION BY q.quake_id ORDER BY {_HAVERSINE_SQL}, v.venue_id) AS r
  FROM latest q, venues v) WHERE r = 1
"""


def quake_venue_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ballpark and distance band: quake count, average and max magnitude."""
    q = latest_quakes(read_table(spark, base_dir, "quake_events")).select("quake_id", "lon", "lat", "mag")
    venues = read_table(spark, base_dir, "venues")
    d = place_distances(q, venues, "venue_id", "venue_name")
    x = d.select("mag", F.explode("_d").alias("_p"))
    return (x.groupBy(F.col("_p.place_id").cast("int").alias("venue_id"),
                      tier(F.col("_p.distance_km"), DISTANCE_BANDS, TOP_DISTANCE_BAND).alias("band"))
            .agg(F.count(F.lit(1)).alias("earthquake_count"), F.avg("mag").alias("avg_magnitude"),
                 F.max("mag").alias("max_magnitude")))


QUAKE_VENUE_BANDS_SQL = _LATEST_SQL + f"""
SELECT venue_id, band, count(*) AS earthquake_count, avg(mag) AS avg_magnitude, max(mag) AS max_magnitude FROM (
  SELECT v.venue_id, q.mag,
         CASE WHEN d < 50 THEN '0-50 km' WHEN d < 100 THEN '50-100 km' WHEN d < 200 THEN '100-200 km'
              WHEN d < 500 THEN '200-500 km' ELSE '500+ km' END AS band
  FROM (SELECT q.*, v.venue_id AS vid, {_HAVERSINE_SQL} AS d FROM latest q, venues v) q
  JOIN venues v ON v.venue_id = q.vid) t
GROUP BY 1, 2
"""


def quake_in_polygon(spark: SparkSession, base_dir: str,
                     polygon: list[tuple[float, float]] | None = None) -> DataFrame:
    """Quakes whose epicentre lies inside ``polygon`` (lon, lat vertices)."""
    poly = polygon or DEFAULT_POLYGON
    q = latest_quakes(read_table(spark, base_dir, "quake_events"))
    return q.filter(in_polygon("lon", "lat", poly)).select("quake_id", "lon", "lat", "mag")


QUAKE_IN_POLYGON_SQL = _LATEST_SQL + """
SELECT quake_id, lon, lat, mag FROM latest WHERE lon > -121 AND lon < -114 AND lat > 32 AND lat < 36.5
"""


def quake_near_pairs(spark: SparkSession, base_dir: str, d_km: float = DEFAULT_PAIR_KM) -> DataFrame:
    """All unordered pairs of latest quakes within ``d_km`` of each other."""
    q = latest_quakes(read_table(spark, base_dir, "quake_events")).select("quake_id", "lon", "lat")
    return near_pairs(q, d_km, id_col="quake_id")


QUAKE_NEAR_PAIRS_SQL = _LATEST_SQL + f"""
SELECT quake_id_a, quake_id_b, distance_km FROM (
  SELECT q.quake_id AS quake_id_a, v.quake_id AS quake_id_b, {_HAVERSINE_SQL} AS distance_km
  FROM latest q JOIN latest v ON q.quake_id < v.quake_id) WHERE distance_km <= 10.0
"""


def map_points(quakes: DataFrame) -> DataFrame:
    """Quakes as WKT points and GeoJSON features, longitude first."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("geometry"),
        F.struct("quake_id", "mag", "place", "depth_km").alias("properties"))
    return quakes.select("quake_id", F.format_string("POINT (%s %s)", F.col("lon").cast("string"), F.col("lat").cast("string")).alias("wkt"),
                         F.to_json(feature, {"ignoreNullFields": "false"}).alias("geojson"), "lon", "lat")


def quake_map_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest quakes as map-ready points, written as one GeoJSON feature per line and read back as a check."""
    path = f"{work_dir(spark, base_dir, 'quake_map')}/{uuid.uuid4().hex}"
    points = map_points(latest_quakes(read_table(spark, base_dir, "quake_events")))
    points.select("geojson").write.text(path)
    read = F.from_json("value", "geometry struct<coordinates:array<double>>, properties struct<quake_id:string>")
    back = spark.read.text(path).select(read.alias("f")).select(
        F.col("f.properties.quake_id").alias("id"), F.col("f.geometry.coordinates").alias("at"))
    wrong = points.join(back, F.col("quake_id") == F.col("id"), "left").filter(~F.array("lon", "lat").eqNullSafe(F.col("at"))).count()
    if wrong:
        raise ValueError(f"{wrong} quakes have other coordinates in {path} than in the table")
    return points.select("quake_id", "wkt", "geojson")
