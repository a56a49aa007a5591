"""Game-level marts, dimensions and leak-free pre-game features.

``games`` has one row per scheduled game with messy statuses ("Final ",
"final", "Completed Early", "Postponed"). A game counts as final when its
trimmed, lower-cased status is ``final`` or ``completed early`` and both
scores are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondlake.functions.keys import surrogate_key
from diamondlake.functions.timeparts import utc_hour
from diamondlake.operators.joins import lookup
from diamondlake.sources.tables import read_table

FINAL_STATUSES = ["final", "completed early"]


def is_final() -> Column:
    return (F.lower(F.trim(F.col("status"))).isin(*FINAL_STATUSES)
            & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


_FINAL_SQL = ("lower(trim(status)) IN ('final', 'completed early') "
              "AND home_score IS NOT NULL AND away_score IS NOT NULL")


def final_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "games").filter(is_final())


def team_games(games: DataFrame) -> DataFrame:
    """One row per (game, side): team, runs for and against, won flag."""
    cols = ["game_id", "season", "official_date", "game_type"]
    home = games.select(*cols, F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                        F.col("home_score").alias("runs_for"), F.col("away_score").alias("runs_against"))
    away = games.select(*cols, F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"),
                        F.col("away_score").alias("runs_for"), F.col("home_score").alias("runs_against"))
    return home.unionByName(away).withColumn(
        "won", (F.col("runs_for") > F.col("runs_against")).cast("int"))


# ---------------------------------------------------------------------------

def home_advantage_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final games per season and type: home wins, home win %, average runs and margin."""
    g = final_games(spark, base_dir)
    hw = F.col("home_score") > F.col("away_score")
    return (g.groupBy("season", "game_type")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(hw).alias("home_wins"),
                 (F.count_if(hw) * 100.0 / F.count(F.lit(1))).alias("home_win_pct"),
                 F.avg(F.col("home_score") + F.col("away_score")).cast("double").alias("avg_total_runs"),
                 F.avg(F.col("home_score") - F.col("away_score")).cast("double").alias("avg_home_margin")))


HOME_ADVANTAGE_BY_SEASON_SQL = f"""
SELECT season, game_type, count(*) AS games, count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       100.0 * count(*) FILTER (WHERE home_score > away_score) / count(*) AS home_win_pct,
       avg(home_score + away_score) AS avg_total_runs, avg(home_score - away_score) AS avg_home_margin
FROM games WHERE {_FINAL_SQL}
GROUP BY season, game_type
"""


def standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular-season standings per division: wins, losses, pct, games back, rank."""
    g = final_games(spark, base_dir).filter(F.col("game_type") == "R")
    rec = (team_games(g).groupBy("season", "team_id")
           .agg(F.sum("won").cast("bigint").alias("wins"),
                F.sum(1 - F.col("won")).cast("bigint").alias("losses")))
    teams = read_table(spark, base_dir, "teams").select("team_id", "league", "division")
    rec = lookup(rec, teams, "team_id", bounded=True)
    div = Window.partitionBy("season", "division")
    diff = F.col("wins") - F.col("losses")
    return (rec.withColumn("pct", F.col("wins") / (F.col("wins") + F.col("losses")))
            .withColumn("games_back", (F.max(diff).over(div) - diff) / 2.0)
            .withColumn("division_rank", F.rank().over(div.orderBy(F.col("pct").desc())))
            .select("season", "team_id", "league", "division", "wins", "losses", "pct",
                    "games_back", "division_rank"))


STANDINGS_SQL = f"""
WITH g AS (SELECT * FROM games WHERE {_FINAL_SQL} AND game_type = 'R'),
tg AS (SELECT season, home_team_id AS team_id, CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS won FROM g
       UNION ALL
       SELECT season, away_team_id, CASE WHEN away_score > home_score THEN 1 ELSE 0 END FROM g),
rec AS (SELECT season, team_id, sum(won) AS wins, sum(1 - won) AS losses FROM tg GROUP BY 1, 2)
SELECT r.season, r.team_id, t.league, t.division, CAST(r.wins AS BIGINT) AS wins,
       CAST(r.losses AS BIGINT) AS losses,
       r.wins / (r.wins + r.losses) AS pct,
       (max(r.wins - r.losses) OVER (PARTITION BY r.season, t.division) - (r.wins - r.losses)) / 2.0
         AS games_back,
       CAST(rank() OVER (PARTITION BY r.season, t.division ORDER BY r.wins / (r.wins + r.losses) DESC)
            AS INTEGER) AS division_rank
FROM rec r LEFT JOIN teams t ON t.team_id = r.team_id
"""


_WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def attendance_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average attendance by weekday and day/night, Monday first."""
    g = read_table(spark, base_dir, "games").filter(F.col("attendance").isNotNull())
    out = (g.groupBy(F.date_format("official_date", "EEEE").alias("weekday"), "day_night")
           .agg(F.count(F.lit(1)).alias("games"),
                F.round(F.avg("attendance"), 0).alias("avg_attendance"),
                F.max("attendance").alias("max_attendance")))
    order = F.array_position(F.array(*[F.lit(d) for d in _WEEKDAYS]), F.col("weekday"))
    return out.orderBy(order, F.col("day_night").asc_nulls_last())


ATTENDANCE_BY_WEEKDAY_SQL = """
SELECT dayname(official_date) AS weekday, day_night, count(*) AS games,
       round(avg(attendance), 0) AS avg_attendance, max(attendance) AS max_attendance
FROM games WHERE attendance IS NOT NULL
GROUP BY 1, 2
ORDER BY (isodow(min(official_date))), day_night NULLS LAST
"""


def day_night_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill null day/night labels with the venue-and-hour mode, then the venue mode, then 'unknown'."""
    g = read_table(spark, base_dir, "games").select(
        "game_id", "venue_id", utc_hour("start_ts").alias("hour"), "day_night")
    labelled = g.filter(F.col("day_night").isNotNull())

    def mode_by(keys, name):
        counts = labelled.groupBy(*keys, "day_night").agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col("day_night").asc())
        return (counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
                .select(*keys, F.col("day_night").alias(name)))

    by_hour = mode_by(["venue_id", "hour"], "_hour_mode")
    by_venue = mode_by(["venue_id"], "_venue_mode")
    return (g.join(by_hour, ["venue_id", "hour"], "left").join(by_venue, ["venue_id"], "left")
            .select("game_id", "venue_id", "hour",
                    F.coalesce("day_night", "_hour_mode", "_venue_mode", F.lit("unknown")).alias("day_night"),
                    F.col("day_night").isNull().alias("imputed")))


DAY_NIGHT_IMPUTE_SQL = """
WITH g AS (SELECT game_id, venue_id, CAST(hour(start_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, day_night
           FROM games),
hc AS (SELECT venue_id, hour, day_night, count(*) AS n FROM g WHERE day_night IS NOT NULL GROUP BY ALL),
hm AS (SELECT venue_id, hour, day_night AS m FROM (
        SELECT *, row_number() OVER (PARTITION BY venue_id, hour ORDER BY n DESC, day_night) AS r FROM hc)
       WHERE r = 1),
vc AS (SELECT venue_id, day_night, count(*) AS n FROM g WHERE day_night IS NOT NULL GROUP BY ALL),
vm AS (SELECT venue_id, day_night AS m FROM (
        SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY n DESC, day_night) AS r FROM vc)
       WHERE r = 1)
SELECT g.game_id, g.venue_id, g.hour, coalesce(g.day_night, hm.m, vm.m, 'unknown') AS day_night,
       g.day_night IS NULL AS imputed
FROM g LEFT JOIN hm ON hm.venue_id = g.venue_id AND hm.hour = g.hour
LEFT JOIN vm ON vm.venue_id = g.venue_id
"""


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per calendar day from the first to the last game date."""
    games = read_table(spark, base_dir, "games")
    bounds = games.agg(F.min("official_date").alias("lo"), F.max("official_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    game_days = games.select(F.col("official_date").alias("full_date")).distinct() \
        .withColumn("_game", F.lit(True))
    d = F.col("full_date")
    return (days.join(game_days, "full_date", "left")
            .select(F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
                    F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                    F.dayofmonth(d).alias("day_of_month"), F.dayofweek(d).alias("day_of_week"),
                    F.date_format(d, "EEEE").alias("day_name"),
                    F.date_format(d, "MMMM").alias("month_name"),
                    F.weekofyear(d).alias("week_of_year"),
                    F.dayofweek(d).isin(1, 7).alias("is_weekend"),
                    F.coalesce("_game", F.lit(False)).alias("is_game_day")))


DIM_DATE_SQL = """
WITH b AS (SELECT min(official_date) AS lo, max(official_date) AS hi FROM games),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b),
gd AS (SELECT DISTINCT official_date FROM games)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day_of_month,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
       monthname(full_date) AS month_name, CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       dayofweek(full_date) IN (0, 6) AS is_weekend, gd.official_date IS NOT NULL AS is_game_day
FROM d LEFT JOIN gd ON gd.official_date = d.full_date
"""


def dim_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team dimension from both game roles, with attributes, games per role and span."""
    g = read_table(spark, base_dir, "games")
    roles = (g.select(F.col("home_team_id").alias("team_id"), F.lit(1).alias("_h"), F.lit(0).alias("_a"),
                      "official_date")
             .unionByName(g.select(F.col("away_team_id").alias("team_id"), F.lit(0).alias("_h"),
                                   F.lit(1).alias("_a"), "official_date")))
    per_team = (roles.groupBy("team_id")
                .agg(F.sum("_h").cast("bigint").alias("home_games"),
                     F.sum("_a").cast("bigint").alias("away_games"),
                     F.min("official_date").alias("first_game"),
                     F.max("official_date").alias("last_game")))
    teams = read_table(spark, base_dir, "teams").select("team_id", "abbrev", "team_name", "league", "division")
    return (lookup(per_team, teams, "team_id", bounded=True)
            .select(surrogate_key("team_id").alias("team_sk"), "team_id", "abbrev", "team_name",
                    "league", "division", "home_games", "away_games", "first_game", "last_game"))


DIM_TEAM_SQL = """
WITH r AS (SELECT home_team_id AS team_id, 1 AS h, 0 AS a, official_date FROM games
           UNION ALL SELECT away_team_id, 0, 1, official_date FROM games),
p AS (SELECT team_id, CAST(sum(h) AS BIGINT) AS home_games, CAST(sum(a) AS BIGINT) AS away_games,
             min(official_date) AS first_game, max(official_date) AS last_game FROM r GROUP BY team_id)
SELECT md5(CAST(p.team_id AS VARCHAR)) AS team_sk, p.team_id, t.abbrev, t.team_name, t.league, t.division,
       p.home_games, p.away_games, p.first_game, p.last_game
FROM p LEFT JOIN teams t ON t.team_id = p.team_id
"""


# ---------------------------------------------------------------------------
# Pre-game features (leak-free)
# ---------------------------------------------------------------------------

def pregame_features(spark: SparkSession, base_dir: str, min_games: int = 5) -> DataFrame:
    """Per final game, each side's form from strictly earlier games of the same season.

    Windows are partitioned by (team, season), a bounded group (one
    schedule), and frames end one row before the current game, so no
    feature can see the game itself or a later one.
    """
    g = final_games(spark, base_dir)
    tg = team_games(g)
    order = Window.partitionBy("team_id", "season").orderBy("official_date", "game_id")
    prior = order.rowsBetween(Window.unboundedPreceding, -1)
    feats = tg.select(
        "game_id", "side",
        F.count(F.lit(1)).over(prior).alias("gp"),
        F.avg(F.col("won").cast("double")).over(prior).alias("win_pct"),
        F.avg((F.col("runs_for") - F.col("runs_against")).cast("double")).over(prior).alias("avg_margin"),
        F.coalesce(F.datediff("official_date", F.lag("official_date").over(order)), F.lit(3))
         .alias("rest_days"))
    h = feats.filter(F.col("side") == "home").drop("side")
    a = feats.filter(F.col("side") == "away").drop("side")
    h = h.select("game_id", *[F.col(c).alias(f"h_{c}") for c in ("gp", "win_pct", "avg_margin", "rest_days")])
    a = a.select("game_id", *[F.col(c).alias(f"a_{c}") for c in ("gp", "win_pct", "avg_margin", "rest_days")])
    return (g.select("game_id", "season", "official_date",
                     (F.col("home_score") > F.col("away_score")).cast("int").alias("home_win"))
            .join(h, "game_id").join(a, "game_id")
            .filter((F.col("h_gp") >= min_games) & (F.col("a_gp") >= min_games))
            .select("game_id", "season", "official_date", "home_win",
                    F.col("h_gp").alias("home_gp"), F.col("a_gp").alias("away_gp"),
                    (F.col("h_win_pct") - F.col("a_win_pct")).alias("win_pct_diff"),
                    (F.col("h_avg_margin") - F.col("a_avg_margin")).alias("margin_diff"),
                    (F.col("h_rest_days") - F.col("a_rest_days")).alias("rest_diff"),
                    F.col("h_win_pct").alias("home_win_pct"), F.col("a_win_pct").alias("away_win_pct")))


def assert_no_leakage(spark: SparkSession, base_dir: str, min_games: int = 5) -> None:
    """Raise if any feature row counts more prior games than strictly earlier games exist.

    Recounts, per game and side, the earlier final games of the team in the
    season with an independent join-free formulation (rank within the
    ordering) and checks ``gp`` equals it.
    """
    g = final_games(spark, base_dir)
    tg = team_games(g)
    w = Window.partitionBy("team_id", "season").orderBy("official_date", "game_id")
    earlier = tg.select("game_id", "side", (F.row_number().over(w) - 1).alias("n_earlier"))
    f = pregame_features(spark, base_dir, min_games)
    bad = (f.join(earlier.filter("side = 'home'").select("game_id", F.col("n_earlier").alias("h")), "game_id")
           .join(earlier.filter("side = 'away'").select("game_id", F.col("n_earlier").alias("a")), "game_id")
           .filter((F.col("home_gp") != F.col("h")) | (F.col("away_gp") != F.col("a"))).limit(1).count())
    if bad:
        raise AssertionError("pre-game features use the game itself or a later game")


PREGAME_FEATURES_SQL = f"""
WITH g AS (SELECT * FROM games WHERE {_FINAL_SQL}),
tg AS (SELECT game_id, season, official_date, 'home' AS side, home_team_id AS team_id,
              home_score AS rf, away_score AS ra FROM g
       UNION ALL
       SELECT game_id, season, official_date, 'away', away_team_id, away_score, home_score FROM g),
f AS (SELECT game_id, side,
        count(*) OVER w AS gp,
        avg(CASE WHEN rf > ra THEN 1.0 ELSE 0.0 END) OVER w AS win_pct,
        avg(CAST(rf - ra AS DOUBLE)) OVER w AS avg_margin,
        coalesce(CAST(official_date - lag(official_date) OVER o AS INTEGER), 3) AS rest_days
      FROM tg
      WINDOW o AS (PARTITION BY team_id, season ORDER BY official_date, game_id),
             w AS (PARTITION BY team_id, season ORDER BY official_date, game_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT g.game_id, g.season, g.official_date, CAST(g.home_score > g.away_score AS INTEGER) AS home_win,
       h.gp AS home_gp, a.gp AS away_gp, h.win_pct - a.win_pct AS win_pct_diff,
       h.avg_margin - a.avg_margin AS margin_diff, h.rest_days - a.rest_days AS rest_diff,
       h.win_pct AS home_win_pct, a.win_pct AS away_win_pct
FROM g JOIN f h ON h.game_id = g.game_id AND h.side = 'home'
JOIN f a ON a.game_id = g.game_id AND a.side = 'away'
WHERE h.gp >= 5 AND a.gp >= 5
"""


def season_holdout_split(spark: SparkSession, base_dir: str, holdout_season: int | None = None) -> DataFrame:
    """Feature rows labelled train (earlier seasons) or test (the held-out season)."""
    f = pregame_features(spark, base_dir).select("game_id", "season")
    if holdout_season is None:
        # A single scalar comes back to the driver; the rows stay distributed.
        holdout_season = f.agg(F.max("season")).first()[0]
    hold = F.lit(holdout_season)
    return (f.filter(F.col("season") <= hold)
            .select("game_id", "season",
                    F.when(F.col("season") == hold, "test").otherwise("train").alias("split")))


SEASON_HOLDOUT_SPLIT_SQL = f"""
WITH f AS ({PREGAME_FEATURES_SQL})
SELECT game_id, season, CASE WHEN season = (SELECT max(season) FROM f) THEN 'test' ELSE 'train' END AS split
FROM f
"""
