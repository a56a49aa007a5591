"""Attendance of played games, completed from corrections and from the other game of a doubleheader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from diamondlake.plans.games import DAY_NIGHT_IMPUTE_SQL, FINAL_STATUSES, day_night_impute
from diamondlake.sources.tables import read_table


def game_attendance(spark: SparkSession, base_dir: str, overrides: dict[int, int] | None = None) -> DataFrame:
    """One row per played game with its teams, venue, attendance and where that number comes from.

    A corrected number (``overrides``, by game) goes before the reported one; without either, the number of another
    game of the same home team and day is taken. Other dates are never used to guess.
    """
    played = read_table(spark, base_dir, "games").where(F.lower(F.trim("status")).isin(*FINAL_STATUSES)).select(
        "game_id", "official_date", "home_team_id", "away_team_id", "venue_id", F.col("attendance").alias("reported"))
    corrected = spark.createDataFrame(list((overrides or {}).items()), "game_id long, override int")
    own = F.coalesce("override", "reported")
    day = Window.partitionBy("home_team_id", "official_date")
    partner = F.min(F.when(own.isNotNull(), F.struct("game_id", own.alias("attendance")))).over(day)["attendance"]
    filled = played.join(corrected, "game_id", "left").withColumns({
        "partner": partner, "is_doubleheader": F.count(F.lit(1)).over(day) > 1})
    source = F.coalesce(*[F.when(F.col(c).isNotNull(), c) for c in ("override", "reported", "partner")], F.lit("missing"))
    teams = read_table(spark, base_dir, "teams").dropDuplicates(["team_id"])
    named = lambda side: teams.select(F.col("team_id").alias(f"{side}_team_id"), F.col("team_name").alias(f"{side}_team"))
    venues = read_table(spark, base_dir, "venues").dropDuplicates(["venue_id"]).select("venue_id", "venue_name", "capacity")
    return (filled.withColumns({"attendance": F.coalesce(own, "partner"), "attendance_source": source})
            .join(named("home"), "home_team_id", "left").join(named("away"), "away_team_id", "left").join(venues, "venue_id", "left")
            .join(day_night_impute(spark, base_dir).select("game_id", "day_night"), "game_id")
            .select("game_id", "official_date", "home_team", "away_team", "venue_name", "day_night", "is_doubleheader",
                    F.col("attendance").cast("int"), "attendance_source",
                    F.try_divide(100.0 * F.col("attendance"), F.nullif("capacity", F.lit(0))).alias("capacity_pct")))


GAME_ATTENDANCE_SQL = f"""
WITH labels AS ({DAY_NIGHT_IMPUTE_SQL}),
played AS (SELECT * FROM games WHERE lower(trim(status)) IN ('final', 'completed early')),
filled AS (SELECT p.*, count(*) OVER w > 1 AS is_doubleheader,
    arg_min(attendance, CASE WHEN attendance IS NOT NULL THEN game_id END) OVER w AS partner
  FROM played p WINDOW w AS (PARTITION BY home_team_id, official_date))
SELECT f.game_id, official_date, h.team_name AS home_team, a.team_name AS away_team, venue_name, l.day_night, is_doubleheader,
       CAST(coalesce(attendance, partner) AS INTEGER) AS attendance,
       CASE WHEN attendance IS NOT NULL THEN 'reported' WHEN partner IS NOT NULL THEN 'partner' ELSE 'missing' END AS attendance_source,
       100.0 * coalesce(attendance, partner) / nullif(capacity, 0) AS capacity_pct
FROM filled f JOIN labels l USING (game_id) LEFT JOIN teams h ON h.team_id = home_team_id LEFT JOIN teams a ON a.team_id = away_team_id
LEFT JOIN venues v ON v.venue_id = f.venue_id
"""
