"""Batting rates from the plays of landed game feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.plans.feeds import bronze_rows, newest_valid
from diamondlake.sources.tables import read_table

PLAYS = ("struct<liveData:struct<plays:struct<allPlays:array<struct<"
         "matchup:struct<batter:struct<id:bigint>>,result:struct<event:string>{more}>>>>>")
PITCHES = (",hitData:struct<batSpeed:double>,playEvents:array<struct<isPitch:boolean,"
           "details:struct<call:struct<code:string>>>>")
# Bases of each kind of hit, and plate appearances that are no at-bats.
HIT_BASES = {"single": 1, "double": 2, "triple": 3, "home run": 4}
WALKS = ("walk", "intent walk")
NO_AT_BAT = (*WALKS, "hit by pitch", "sac fly", "sac bunt", "catcher interference")
# Call codes of swings; the first three hit nothing.
SWINGS = ("S", "W", "M", "F", "T", "X")
TIERS = ((0.300, "Elite"), (0.270, "Above Average"), (0.240, "Average"), (0.200, "Below Average"))


def rate(part: Column, whole: Column) -> Column:
    """``part / whole`` to three decimals, 0 where ``whole`` is 0."""
    return F.round(F.coalesce(F.try_divide(part, whole), F.lit(0.0)), 3)


def plate_appearances(spark: SparkSession, base_dir: str, more: str = "") -> DataFrame:
    """Plays with a batter and an event from the newest valid file of each game; ``more`` names further fields to read."""
    files = newest_valid(bronze_rows(read_table(spark, base_dir, "game_feeds")))
    plays = files.select(F.explode(F.from_json("body", PLAYS.format(more=more))["liveData"]["plays"]["allPlays"]).alias("p")).select(
        F.col("p.matchup.batter.id").alias("batter_id"), F.lower("p.result.event").alias("event"), "p")
    return plays.filter("batter_id IS NOT NULL AND event IS NOT NULL")


def batter_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, on-base, slugging and OPS per batter from the newest valid file of each game."""
    event = F.col("event")
    bases = F.coalesce(*[F.when(event == name, n) for name, n in HIT_BASES.items()], F.lit(0))
    counts = plate_appearances(spark, base_dir).groupBy("batter_id").agg(
        F.count(F.lit(1)).alias("plate_appearances"), F.count_if(~event.isin(*NO_AT_BAT)).alias("at_bats"),
        F.count_if(event.isin(*HIT_BASES)).alias("hits"), F.sum(bases).alias("bases"),
        F.count_if(event.isin(*WALKS, "hit by pitch")).alias("reached"), F.count_if(event == "sac fly").alias("flies"))
    rates = counts.withColumns({
        "avg": rate(F.col("hits"), F.col("at_bats")), "slg": rate(F.col("bases"), F.col("at_bats")),
        "obp": rate(F.col("hits") + F.col("reached"), F.col("at_bats") + F.col("reached") + F.col("flies"))})
    tier = F.coalesce(*[F.when(F.col("avg") >= least, name) for least, name in TIERS], F.lit("Struggling"))
    return rates.select("batter_id", "plate_appearances", "at_bats", "hits", "avg", "obp", "slg",
                        F.round(F.col("obp") + F.col("slg"), 3).alias("ops"), tier.alias("tier"))


def batter_discipline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walks against strikeouts, swings and misses, and bat speed per batter."""
    event = F.trim("event")
    codes = F.transform(F.filter("p.playEvents", lambda e: e["isPitch"]), lambda e: F.upper(F.trim(e["details"]["call"]["code"])))
    plays = plate_appearances(spark, base_dir, PITCHES).withColumn("codes", F.coalesce(codes, F.array().cast("array<string>")))
    among = lambda wanted: F.sum(F.size(F.filter("codes", lambda code: code.isin(*wanted))))
    counts = plays.groupBy("batter_id").agg(
        F.count(F.lit(1)).alias("plate_appearances"), F.count_if(event.isin(*WALKS)).alias("walks"),
        F.count_if(event.startswith("strikeout")).alias("strikeouts"), F.sum(F.size("codes")).alias("pitches"),
        among(SWINGS).alias("swings"), among(SWINGS[:3]).alias("misses"), F.avg("p.hitData.batSpeed").alias("avg_bat_speed"))
    share = lambda part, whole: F.try_divide(100.0 * F.col(part), F.nullif(whole, F.lit(0)))
    return counts.withColumns({"walk_pct": share("walks", "plate_appearances"), "strikeout_pct": share("strikeouts", "plate_appearances")}).select(
        "batter_id", "plate_appearances", "walks", "strikeouts", "pitches", "swings", "misses", "walk_pct", "strikeout_pct",
        (F.col("walk_pct") - F.col("strikeout_pct")).alias("walk_minus_strikeout"), share("misses", "swings").alias("miss_pct"), "avg_bat_speed")
