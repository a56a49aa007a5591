"""Pitch silver table, pitch star schema and pitch marts.

The raw ``pitch_log`` holds every received pitch record: exact repeats,
corrections (same ``pitch_id``, later ``ingest_ts``), late rows and codes in
mixed case. ``pitch_silver`` reduces it to the latest version of each pitch
with canonical codes; every mart below starts from it.

Each public function takes ``(spark, base_dir, ...)`` where ``base_dir`` is
the folder holding the landed tables, and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the landed
tables (views named like the tables); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondlake.functions.codes import canonical_side, clean_code, in_zone, pitch_family
from diamondlake.functions.keys import surrogate_key
from diamondlake.operators.dedupe import latest_per_key
from diamondlake.operators.joins import lookup
from diamondlake.sources.tables import read_table

PITCH_COLUMNS = [
    "pitch_id", "game_id", "game_date", "inning", "at_bat_index", "pitch_number",
    "pitcher_id", "batter_id", "pitcher_hand", "pitch_type", "pitch_family", "call_code",
    "is_strike", "start_speed", "spin_rate", "plate_x", "plate_z", "sz_top", "sz_bot",
    "batting_avg", "event_ts", "ingest_ts", "source",
]

# Plausible pitch speed window (mph) used by speed statistics.
SPEED_MIN, SPEED_MAX = 40.0, 110.0


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------

def silver_from_raw(raw: DataFrame) -> DataFrame:
    """Latest version of each pitch (greatest ingest_ts) with canonical codes."""
    latest = latest_per_key(raw, ["pitch_id"], [F.col("ingest_ts").desc()])
    return (latest
            .withColumn("pitch_type", clean_code("pitch_type"))
            .withColumn("call_code", clean_code("call_code"))
            .withColumn("pitcher_hand", canonical_side("pitcher_hand"))
            .withColumn("pitch_family", pitch_family("pitch_type"))
            .select(*PITCH_COLUMNS))


def pitch_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver pitch table computed from the landed ``pitch_log``."""
    return silver_from_raw(read_table(spark, base_dir, "pitch_log"))


PITCH_SILVER_SQL = """
SELECT pitch_id, game_id, game_date, inning, at_bat_index, pitch_number, pitcher_id, batter_id,
       CASE WHEN upper(trim(pitcher_hand)) IN ('L', 'R') THEN upper(trim(pitcher_hand)) ELSE 'U' END
         AS pitcher_hand,
       upper(trim(pitch_type)) AS pitch_type,
       CASE WHEN pitch_type IS NULL THEN 'unknown'
            WHEN upper(trim(pitch_type)) IN ('FF','FT','FA','SI','FC') THEN 'fastball'
            WHEN upper(trim(pitch_type)) IN ('SL','CU','KC','SV','ST') THEN 'breaking'
            WHEN upper(trim(pitch_type)) IN ('CH','FS','EP','SC') THEN 'offspeed'
            ELSE 'other' END AS pitch_family,
       upper(trim(call_code)) AS call_code,
       is_strike, start_speed, spin_rate, plate_x, plate_z, sz_top, sz_bot, batting_avg,
       event_ts, ingest_ts, source
FROM (SELECT *, row_number() OVER (PARTITION BY pitch_id ORDER BY ingest_ts DESC, {tiebreak}) AS rn
      FROM pitch_log) t
WHERE rn = 1
""".format(tiebreak=", ".join(
    f"{c} ASC NULLS FIRST" for c in PITCH_COLUMNS if c not in ("pitch_id", "pitch_family")))

_WITH_SILVER = f"WITH silver AS ({PITCH_SILVER_SQL})\n"


def write_pitch_silver(spark: SparkSession, base_dir: str, table_dir: str) -> str:
    """Full refresh of the silver pitch table: commits a new version atomically."""
    from diamondlake.sources.tables import overwrite_table
    return overwrite_table(pitch_silver(spark, base_dir), table_dir, cluster_by=["game_date"])


# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------

def pitcher_leaderboard(spark: SparkSession, base_dir: str, min_pitches: int = 200) -> DataFrame:
    """Pitchers with at least ``min_pitches`` pitches, by strike percentage."""
    silver = pitch_silver(spark, base_dir).filter(F.col("pitcher_id").isNotNull())
    agg = (silver.groupBy("pitcher_id")
           .agg(F.count(F.lit(1)).alias("pitches"),
                F.count_if(F.coalesce(F.col("is_strike"), F.lit(False))).alias("strikes"),
                F.avg("start_speed").alias("avg_velocity"))
           .filter(F.col("pitches") >= min_pitches))
    players = read_table(spark, base_dir, "players").select(
        F.col("player_id").alias("pitcher_id"), F.col("full_name").alias("pitcher_name"))
    return (lookup(agg, players, "pitcher_id")
            .select("pitcher_id", "pitcher_name", "pitches", "strikes",
                    F.round(F.col("strikes") * 100.0 / F.col("pitches"), 2).alias("strike_pct"),
                    "avg_velocity")
            .orderBy(F.col("strike_pct").desc(), F.col("pitcher_id").asc()))


PITCHER_LEADERBOARD_SQL = _WITH_SILVER + """
SELECT s.pitcher_id, p.full_name AS pitcher_name, count(*) AS pitches,
       count(*) FILTER (WHERE is_strike) AS strikes,
       round(100.0 * count(*) FILTER (WHERE is_strike) / count(*), 2) AS strike_pct,
       avg(start_speed) AS avg_velocity
FROM silver s LEFT JOIN players p ON p.player_id = s.pitcher_id
WHERE s.pitcher_id IS NOT NULL
GROUP BY s.pitcher_id, p.full_name
HAVING count(*) >= 200
ORDER BY strike_pct DESC, pitcher_id
"""


def games_by_pitch_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games ranked by number of pitches recorded."""
    per_game = (pitch_silver(spark, base_dir).groupBy("game_id")
                .agg(F.count(F.lit(1)).alias("pitches"),
                     F.count_distinct("pitcher_id").alias("pitchers")))
    games = read_table(spark, base_dir, "games").select(
        "game_id", "official_date", "home_team_id", "away_team_id")
    return (per_game.join(games, "game_id", "inner")
            .select("game_id", "official_date", "home_team_id", "away_team_id", "pitches", "pitchers")
            .orderBy(F.col("pitches").desc(), F.col("game_id").asc()))


GAMES_BY_PITCH_COUNT_SQL = _WITH_SILVER + """
SELECT g.game_id, g.official_date, g.home_team_id, g.away_team_id,
       count(*) AS pitches, count(DISTINCT s.pitcher_id) AS pitchers
FROM silver s JOIN games g ON g.game_id = s.game_id
GROUP BY ALL
ORDER BY pitches DESC, game_id
"""


def pitch_mix_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each pitch type per season, with average speed and strike rate."""
    games = read_table(spark, base_dir, "games").select("game_id", "season")
    per_type = (pitch_silver(spark, base_dir).join(games, "game_id", "inner")
                .groupBy("season", "pitch_type")
                .agg(F.count(F.lit(1)).alias("pitches"),
                     F.avg("start_speed").alias("avg_speed"),
                     F.count_if(F.coalesce(F.col("is_strike"), F.lit(False))).alias("_strikes")))
    season_total = F.sum("pitches").over(Window.partitionBy("season"))
    return per_type.select(
        "season", "pitch_type", "pitches",
        (F.col("pitches") * 100.0 / season_total).alias("pct_of_season"),
        "avg_speed",
        (F.col("_strikes") * 100.0 / F.col("pitches")).alias("strike_pct"))


PITCH_MIX_BY_SEASON_SQL = _WITH_SILVER + """
SELECT season, pitch_type, pitches,
       100.0 * pitches / sum(pitches) OVER (PARTITION BY season) AS pct_of_season,
       avg_speed, strike_pct
FROM (SELECT g.season, s.pitch_type, count(*) AS pitches, avg(s.start_speed) AS avg_speed,
             100.0 * count(*) FILTER (WHERE s.is_strike) / count(*) AS strike_pct
      FROM silver s JOIN games g ON g.game_id = s.game_id
      GROUP BY g.season, s.pitch_type) t
"""


def team_pitching_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pitcher's team and season: volume, distinct pitchers and games, strike rate, speed."""
    games = read_table(spark, base_dir, "games").select("game_id", "season")
    players = (read_table(spark, base_dir, "players")
               .filter(F.col("team_id").isNotNull())
               .select(F.col("player_id").alias("pitcher_id"), "team_id"))
    return (pitch_silver(spark, base_dir)
            .join(games, "game_id", "inner")
            .join(players, "pitcher_id", "inner")
            .groupBy("team_id", "season")
            .agg(F.count(F.lit(1)).alias("pitches"),
                 F.count_distinct("pitcher_id").alias("pitchers"),
                 F.count_distinct("game_id").alias("games"),
                 (F.count_if(F.coalesce(F.col("is_strike"), F.lit(False))) * 100.0
                  / F.count(F.lit(1))).alias("strike_pct"),
                 F.avg("start_speed").alias("avg_speed")))


TEAM_PITCHING_SUMMARY_SQL = _WITH_SILVER + """
SELECT p.team_id, g.season, count(*) AS pitches, count(DISTINCT s.pitcher_id) AS pitchers,
       count(DISTINCT s.game_id) AS games,
       100.0 * count(*) FILTER (WHERE s.is_strike) / count(*) AS strike_pct,
       avg(s.start_speed) AS avg_speed
FROM silver s JOIN games g ON g.game_id = s.game_id
JOIN players p ON p.player_id = s.pitcher_id
WHERE p.team_id IS NOT NULL
GROUP BY p.team_id, g.season
"""


def velocity_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily pitch count, average fastball velocity and strike rate."""
    s = pitch_silver(spark, base_dir).filter(F.col("game_date").isNotNull())
    fast = F.col("pitch_family") == "fastball"
    ok_speed = F.col("start_speed").between(SPEED_MIN, SPEED_MAX)
    return (s.groupBy("game_date")
            .agg(F.count(F.lit(1)).alias("pitches"),
                 F.count_if(fast).alias("fastballs"),
                 F.avg(F.when(fast & ok_speed, F.col("start_speed"))).alias("avg_fastball_speed"),
                 (F.count_if(F.coalesce(F.col("is_strike"), F.lit(False))) * 100.0
                  / F.count(F.lit(1))).alias("strike_pct")))


VELOCITY_BY_DATE_SQL = _WITH_SILVER + """
SELECT game_date, count(*) AS pitches,
       count(*) FILTER (WHERE pitch_family = 'fastball') AS fastballs,
       avg(start_speed) FILTER (WHERE pitch_family = 'fastball' AND start_speed BETWEEN 40 AND 110)
         AS avg_fastball_speed,
       100.0 * count(*) FILTER (WHERE is_strike) / count(*) AS strike_pct
FROM silver WHERE game_date IS NOT NULL
GROUP BY game_date
"""


def pitch_speed_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median, 95th and 99th percentile of plausible pitch speeds per pitch type.

    Spark's exact ``percentile`` keeps a value -> count map per group, so a
    pitch type holding a third of all rows costs memory in distinct speeds
    (a few thousand), not in rows, and partial maps merge map-side.
    """
    s = pitch_silver(spark, base_dir).filter(F.col("start_speed").between(SPEED_MIN, SPEED_MAX))
    pct = F.percentile(F.col("start_speed"), F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    return (s.groupBy("pitch_type")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("pitch_type", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                    F.col("_p")[2].alias("p99")))


PITCH_SPEED_PERCENTILES_SQL = _WITH_SILVER + """
SELECT pitch_type, count(*) AS n,
       quantile_cont(start_speed, 0.5) AS p50,
       quantile_cont(start_speed, 0.95) AS p95,
       quantile_cont(start_speed, 0.99) AS p99
FROM silver WHERE start_speed BETWEEN 40 AND 110
GROUP BY pitch_type
"""


def pitch_location_grid(spark: SparkSession, base_dir: str, cell_ft: float = 0.25) -> DataFrame:
    """Binned pitch locations over the plate with counts and strike rate per cell."""
    s = pitch_silver(spark, base_dir).filter(
        F.col("plate_x").isNotNull() & F.col("plate_z").isNotNull())
    return (s.groupBy(F.floor(F.col("plate_x") / cell_ft).cast("int").alias("x_bin"),
                      F.floor(F.col("plate_z") / cell_ft).cast("int").alias("z_bin"))
            .agg(F.count(F.lit(1)).alias("pitches"),
                 F.count_if(F.coalesce(F.col("is_strike"), F.lit(False))).alias("strikes"))
            .withColumn("strike_pct", F.col("strikes") * 100.0 / F.col("pitches")))


PITCH_LOCATION_GRID_SQL = _WITH_SILVER + """
SELECT CAST(floor(plate_x / 0.25) AS INTEGER) AS x_bin, CAST(floor(plate_z / 0.25) AS INTEGER) AS z_bin,
       count(*) AS pitches, count(*) FILTER (WHERE is_strike) AS strikes,
       100.0 * count(*) FILTER (WHERE is_strike) / count(*) AS strike_pct
FROM silver WHERE plate_x IS NOT NULL AND plate_z IS NOT NULL
GROUP BY 1, 2
"""


def pitch_metric_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline pitch KPIs as labelled rows, computed in one pass over silver."""
    s = pitch_silver(spark, base_dir)
    ok_speed = F.col("start_speed").between(SPEED_MIN, SPEED_MAX)
    zone = in_zone()
    one = s.agg(
        F.count(F.lit(1)).cast("double").alias("total_pitches"),
        F.count_distinct("pitcher_id").cast("double").alias("distinct_pitchers"),
        F.count_distinct("game_id").cast("double").alias("distinct_games"),
        F.avg(F.when(ok_speed, F.col("start_speed"))).alias("avg_speed"),
        F.max(F.when(ok_speed, F.col("start_speed"))).alias("max_speed"),
        F.try_divide(F.count_if(F.coalesce(F.col("is_strike"), F.lit(False))) * 100.0, F.count(F.lit(1))).alias("strike_pct"),
        F.try_divide(F.count_if(F.coalesce(zone, F.lit(False))) * 100.0, F.count(zone)).alias("in_zone_pct"))
    names = ["total_pitches", "distinct_pitchers", "distinct_games", "avg_speed", "max_speed",
             "strike_pct", "in_zone_pct"]
    stack = "stack({}, {}) as (metric, value)".format(
        len(names), ", ".join(f"'{n}', {n}" for n in names))
    return one.selectExpr(stack)


PITCH_METRIC_STACK_SQL = _WITH_SILVER + """
, k AS (
  SELECT CAST(count(*) AS DOUBLE) AS total_pitches,
         CAST(count(DISTINCT pitcher_id) AS DOUBLE) AS distinct_pitchers,
         CAST(count(DISTINCT game_id) AS DOUBLE) AS distinct_games,
         avg(start_speed) FILTER (WHERE start_speed BETWEEN 40 AND 110) AS avg_speed,
         max(start_speed) FILTER (WHERE start_speed BETWEEN 40 AND 110) AS max_speed,
         100.0 * count(*) FILTER (WHERE is_strike) / count(*) AS strike_pct,
         100.0 * count(*) FILTER (WHERE sz_bot <= plate_z AND plate_z <= sz_top AND abs(plate_x) <= 0.83)
           / count(*) FILTER (WHERE plate_x IS NOT NULL AND plate_z IS NOT NULL
                              AND sz_top IS NOT NULL AND sz_bot IS NOT NULL) AS in_zone_pct
  FROM silver)
SELECT 'total_pitches' AS metric, total_pitches AS value FROM k
UNION ALL SELECT 'distinct_pitchers', distinct_pitchers FROM k
UNION ALL SELECT 'distinct_games', distinct_games FROM k
UNION ALL SELECT 'avg_speed', avg_speed FROM k
UNION ALL SELECT 'max_speed', max_speed FROM k
UNION ALL SELECT 'strike_pct', strike_pct FROM k
UNION ALL SELECT 'in_zone_pct', in_zone_pct FROM k
"""


def strike_rate_by_speed_bin(spark: SparkSession, base_dir: str, min_n: int = 30) -> DataFrame:
    """Called-strike rate per 1 mph speed bin, keeping bins with more than ``min_n`` pitches."""
    s = pitch_silver(spark, base_dir).filter(
        F.col("start_speed").between(SPEED_MIN, SPEED_MAX) & F.col("is_strike").isNotNull())
    return (s.groupBy(F.floor("start_speed").cast("int").alias("speed_bin"))
            .agg(F.count(F.lit(1)).alias("pitches"), F.count_if("is_strike").alias("strikes"))
            .filter(F.col("pitches") > min_n)
            .withColumn("strike_rate", F.col("strikes") / F.col("pitches")))


STRIKE_RATE_BY_SPEED_BIN_SQL = _WITH_SILVER + """
SELECT CAST(floor(start_speed) AS INTEGER) AS speed_bin, count(*) AS pitches,
       count(*) FILTER (WHERE is_strike) AS strikes,
       count(*) FILTER (WHERE is_strike) / count(*) AS strike_rate
FROM silver WHERE start_speed BETWEEN 40 AND 110 AND is_strike IS NOT NULL
GROUP BY 1 HAVING count(*) > 30
"""

CORRELATION_MEASURES = ["start_speed", "spin_rate", "plate_x", "plate_z", "sz_top", "sz_bot",
                        "batting_avg"]


def pitch_feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each pitch measure with the strike outcome (pairwise non-null)."""
    s = pitch_silver(spark, base_dir)
    y = F.col("is_strike").cast("double")
    aggs = []
    for m in CORRELATION_MEASURES:
        x = F.col(m)
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.count_if(both).alias(f"n_{m}"), F.corr(x, y).alias(f"c_{m}")]
    one = s.agg(*aggs)
    stack = "stack({}, {}) as (measure, n, corr)".format(
        len(CORRELATION_MEASURES),
        ", ".join(f"'{m}', n_{m}, c_{m}" for m in CORRELATION_MEASURES))
    return (one.selectExpr(stack)
            .withColumn("abs_corr", F.abs("corr"))
            .orderBy(F.col("abs_corr").desc_nulls_last(), F.col("measure")))


PITCH_FEATURE_CORRELATIONS_SQL = _WITH_SILVER + ", t AS (SELECT *, CAST(is_strike AS DOUBLE) AS y FROM silver)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{m}' AS measure, count(*) FILTER (WHERE {m} IS NOT NULL AND y IS NOT NULL) AS n, "
        f"corr({m}, y) AS corr, abs(corr({m}, y)) AS abs_corr FROM t"
        for m in CORRELATION_MEASURES) + "\nORDER BY abs_corr DESC NULLS LAST, measure"


# ---------------------------------------------------------------------------
# Star schema
# ---------------------------------------------------------------------------

def dim_pitcher(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pitcher dimension derived from the pitch fact: name, usual hand and activity span."""
    s = pitch_silver(spark, base_dir).filter(F.col("pitcher_id").isNotNull())
    # Most frequent hand per pitcher: count per (pitcher, hand) first, so the
    # hot pitcher is reduced map-side to three rows before any window.
    hand_counts = s.groupBy("pitcher_id", "pitcher_hand").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("pitcher_id").orderBy(F.col("_n").desc(), F.col("pitcher_hand").asc())
    usual_hand = (hand_counts.withColumn("_r", F.row_number().over(w))
                  .filter("_r = 1").select("pitcher_id", "pitcher_hand"))
    span = s.groupBy("pitcher_id").agg(F.count(F.lit(1)).alias("pitches"),
                                       F.min("game_date").alias("first_date"),
                                       F.max("game_date").alias("last_date"))
    players = read_table(spark, base_dir, "players").select(
        F.col("player_id").alias("pitcher_id"),
        F.regexp_replace(F.trim("full_name"), r"\s+", " ").alias("pitcher_name"))
    return (span.join(usual_hand, "pitcher_id")
            .join(players, "pitcher_id", "left")
            .select(surrogate_key("pitcher_id").alias("pitcher_sk"), "pitcher_id", "pitcher_name",
                    "pitcher_hand", "pitches", "first_date", "last_date"))


DIM_PITCHER_SQL = _WITH_SILVER + """
, hands AS (SELECT pitcher_id, pitcher_hand, count(*) AS n FROM silver
            WHERE pitcher_id IS NOT NULL GROUP BY 1, 2),
usual AS (SELECT pitcher_id, pitcher_hand FROM (
            SELECT *, row_number() OVER (PARTITION BY pitcher_id ORDER BY n DESC, pitcher_hand) AS r
            FROM hands) WHERE r = 1)
SELECT md5(CAST(s.pitcher_id AS VARCHAR)) AS pitcher_sk, s.pitcher_id,
       regexp_replace(trim(p.full_name), '\\s+', ' ', 'g') AS pitcher_name,
       u.pitcher_hand, count(*) AS pitches, min(s.game_date) AS first_date, max(s.game_date) AS last_date
FROM silver s JOIN usual u ON u.pitcher_id = s.pitcher_id
LEFT JOIN players p ON p.player_id = s.pitcher_id
GROUP BY s.pitcher_id, p.full_name, u.pitcher_hand
"""


def fact_pitch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold pitch fact: surrogate keys to the dimensions, measures and the zone flag."""
    games = read_table(spark, base_dir, "games").select(
        "game_id", "official_date", "season", "home_team_id", "away_team_id", "venue_id")
    return (pitch_silver(spark, base_dir).join(games, "game_id", "inner")
            .select(surrogate_key("pitch_id").alias("pitch_sk"), "pitch_id",
                    surrogate_key("game_id").alias("game_sk"),
                    F.date_format("official_date", "yyyyMMdd").cast("int").alias("date_key"),
                    "season", "home_team_id", "away_team_id", "venue_id",
                    surrogate_key("pitcher_id").alias("pitcher_sk"),
                    surrogate_key("batter_id").alias("batter_sk"),
                    "pitch_type", "pitch_family", "call_code", "is_strike", "start_speed",
                    "spin_rate", in_zone().alias("in_zone")))


FACT_PITCH_SQL = _WITH_SILVER + """
SELECT md5(CAST(s.pitch_id AS VARCHAR)) AS pitch_sk, s.pitch_id, md5(CAST(s.game_id AS VARCHAR)) AS game_sk,
       CAST(strftime(g.official_date, '%Y%m%d') AS INTEGER) AS date_key, g.season,
       g.home_team_id, g.away_team_id, g.venue_id,
       md5(CAST(s.pitcher_id AS VARCHAR)) AS pitcher_sk, md5(CAST(s.batter_id AS VARCHAR)) AS batter_sk,
       s.pitch_type, s.pitch_family, s.call_code, s.is_strike, s.start_speed, s.spin_rate,
       CASE WHEN s.plate_x IS NOT NULL AND s.plate_z IS NOT NULL AND s.sz_top IS NOT NULL
                 AND s.sz_bot IS NOT NULL
            THEN s.sz_bot <= s.plate_z AND s.plate_z <= s.sz_top AND abs(s.plate_x) <= 0.83 END AS in_zone
FROM silver s JOIN games g ON g.game_id = s.game_id
"""


def write_fact_pitch(spark: SparkSession, base_dir: str, table_dir: str) -> str:
    """Write the fact clustered by season and date so date filters skip files."""
    from diamondlake.sources.tables import overwrite_table
    return overwrite_table(fact_pitch(spark, base_dir), table_dir, cluster_by=["season", "date_key"])


# ---------------------------------------------------------------------------
# Checks over pitches
# ---------------------------------------------------------------------------

def pitch_count_anomaly(spark: SparkSession, base_dir: str, lo: int = 150, hi: int = 320) -> DataFrame:
    """Games whose latest-version pitch count is below ``lo`` or above ``hi`` (0 when none)."""
    counts = (latest_per_key(read_table(spark, base_dir, "pitch_log").select(
        "pitch_id", "game_id", "ingest_ts"), ["pitch_id"], [F.col("ingest_ts").desc()])
        .groupBy("game_id").agg(F.count(F.lit(1)).alias("pitches")))
    games = read_table(spark, base_dir, "games").select("game_id", "official_date")
    return (games.join(counts, "game_id", "left")
            .select("game_id", "official_date",
                    F.coalesce(F.col("pitches"), F.lit(0)).cast("bigint").alias("pitches"))
            .filter((F.col("pitches") < lo) | (F.col("pitches") > hi)))


PITCH_COUNT_ANOMALY_SQL = _WITH_SILVER + """
SELECT g.game_id, g.official_date, count(s.pitch_id) AS pitches
FROM games g LEFT JOIN silver s ON s.game_id = g.game_id
GROUP BY g.game_id, g.official_date
HAVING count(s.pitch_id) < 150 OR count(s.pitch_id) > 320
"""


def pitch_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pitch ids on more than one row, with row and distinct-version counts."""
    raw = read_table(spark, base_dir, "pitch_log").filter(F.col("pitch_id").isNotNull())
    row_hash = F.xxhash64(*[F.col(c) for c in raw.columns])
    # Distinct versions per id without collecting: first reduce to distinct
    # (id, full row) pairs, then count per id. Both steps combine map-side.
    versions = (raw.groupBy("pitch_id", row_hash.alias("_h"))
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.min("ingest_ts").alias("_first"), F.max("ingest_ts").alias("_last")))
    return (versions.groupBy("pitch_id")
            .agg(F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 F.min("_first").alias("first_ingest"), F.max("_last").alias("last_ingest"))
            .filter(F.col("n_rows") > 1))


PITCH_DUPLICATE_KEYS_SQL = """
SELECT pitch_id, count(*) AS n_rows, count(DISTINCT p) AS n_versions,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM (SELECT pitch_id, ingest_ts, pitch_log AS p FROM pitch_log) t
WHERE pitch_id IS NOT NULL
GROUP BY pitch_id HAVING count(*) > 1
"""


def pitch_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Deterministic sample by pitch id: all rows of an id kept or dropped together.

    The decision is a hash of (seed, id) compared with the fraction, so it
    does not depend on partitioning, and a larger fraction keeps a superset.
    """
    raw = read_table(spark, base_dir, "pitch_log").filter(F.col("pitch_id").isNotNull())
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("pitch_id")), F.lit(1 << 53)).cast("double")
         / float(1 << 53))
    return (raw.filter(u < F.lit(fraction))
            .select("pitch_id", "game_id", "pitcher_id", "pitch_type", "start_speed",
                    "is_strike", "ingest_ts"))


CORRELATED = ["start_speed", "spin_rate", "plate_x", "plate_z", "sz_top", "sz_bot", "batting_avg"]


def pitch_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of pitch measures, in one pass; null where one of them does not vary."""
    pairs = [(a, b) for i, a in enumerate(CORRELATED) for b in CORRELATED[i:]]
    both = [F.col(a).isNotNull() & F.col(b).isNotNull() for a, b in pairs]
    one = pitch_silver(spark, base_dir).agg(*[F.struct(
        F.count_if(known).alias("n"), F.corr(a, b).alias("corr"),
        (F.min(F.when(known, F.col(a))) < F.max(F.when(known, F.col(a)))).alias("a_varies"),
        (F.min(F.when(known, F.col(b))) < F.max(F.when(known, F.col(b)))).alias("b_varies")).alias(f"p{i}")
        for i, ((a, b), known) in enumerate(zip(pairs, both))])
    rows = []
    for i, (a, b) in enumerate(pairs):
        value = F.lit(1.0) if a == b else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"p{i}.corr")))
        value = F.when(F.col(f"p{i}.a_varies") & F.col(f"p{i}.b_varies"), value)
        rows += [F.struct(F.lit(x).alias("measure_a"), F.lit(y).alias("measure_b"), F.col(f"p{i}.n").alias("n"), value.alias("corr"))
                 for x, y in {(a, b), (b, a)}]
    return one.select(F.inline(F.array(*rows)))
